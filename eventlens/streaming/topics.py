"""Topic-to-topic streaming jobs."""

from __future__ import annotations


# Topic to topic --------------------------------------------------------------------------------

def sensor_topic_etl_stream(spark, bootstrap_servers: str, checkpoint: str, source_topic: str = "test",
                            sink_topic: str = "sinkTest"):
    """Consume sensor CSV messages from ``source_topic``, format valid ones as reading records
    and publish them to ``sink_topic``; the checkpoint tracks offsets (at-least-once)."""
    from eventlens.plans.sensors import sensor_topic_etl
    from eventlens.sinks.topics import publish_stream, read_topic, topic_records

    lines = read_topic(spark, source_topic, bootstrap_servers)
    return publish_stream(topic_records(sensor_topic_etl(lines)), sink_topic, bootstrap_servers, checkpoint)
