"""Writers: files, JDBC tables, key-value hashes, search indexes and message topics."""

from eventlens.sinks.documents import index_documents
from eventlens.sinks.files import stream_text_by_bucket, write_csv, write_outputs, write_text
from eventlens.sinks.jdbc import jdbc_append, jdbc_upsert, upsert_each_batch
from eventlens.sinks.keyvalue import write_hash
from eventlens.sinks.topics import publish, publish_stream, read_topic, topic_records

__all__ = [
    "index_documents",
    "stream_text_by_bucket",
    "write_csv",
    "write_outputs",
    "write_text",
    "jdbc_append",
    "jdbc_upsert",
    "upsert_each_batch",
    "write_hash",
    "publish",
    "publish_stream",
    "read_topic",
    "topic_records",
]
