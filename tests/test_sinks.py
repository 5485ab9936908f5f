"""Sinks: real round trips for files and an in-process JDBC database, recording clients for the
key-value and search-index sinks."""

from __future__ import annotations

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from eventlens.plans import basics, sensors, traffic
from eventlens.sinks import files, jdbc, topics
from eventlens.sinks.documents import index_documents
from eventlens.sinks.keyvalue import write_hash
from eventlens.sources.tables import read_table
from eventlens.sources.text import read_csv_columns, read_text


def test_text_copy_counts_rows(spark, tiny_dir, scratch_dir):
    lines = read_table(spark, tiny_dir, "socket_lines")
    out = os.path.join(scratch_dir, "copy")
    counter = basics.counted_text_copy(lines, out).collect()
    assert counter[0].counter == "ele-counts-scala" and counter[0].value == lines.count()
    assert sorted(r.value for r in read_text(spark, out).collect()) == sorted(r.value for r in lines.collect())


def test_csv_round_trip_keeps_nulls(spark, odd_dir, scratch_dir):
    ub = read_table(spark, odd_dir, "user_behavior")
    out = os.path.join(scratch_dir, "csv")
    files.write_csv(ub, out)
    back = read_csv_columns(spark, out, {0: ("user_id", "BIGINT"), 1: ("item_id", "BIGINT"), 3: ("behavior", "STRING")}, 5)
    assert back.exceptAll(ub.select("user_id", "item_id", "behavior")).count() == 0
    assert back.count() == ub.count()


def test_tagged_outputs_one_folder_per_tag(spark, tiny_dir, scratch_dir):
    routed = traffic.modulo_route(read_table(spark, tiny_dir, "user_behavior"))
    out = os.path.join(scratch_dir, "buckets")
    files.write_outputs(routed, "bucket", out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*"))) == ["bucket=0", "bucket=1"]
    assert spark.read.parquet(out).count() == routed.count()


def test_jdbc_append_and_idempotent_upsert(spark, tiny_dir):
    url = f"jdbc:derby:memory:ev{uuid.uuid4().hex[:8]};create=true"
    students = basics.student_table_rows(read_table(spark, tiny_dir, "student_lines"))
    jdbc.jdbc_append(students, url, "student")
    assert spark.read.jdbc(url, "student").count() == students.count()

    readings = read_table(spark, tiny_dir, "sensor_readings")
    jdbc.execute_statement(readings, url, "CREATE TABLE temperatures (sensor VARCHAR(64) PRIMARY KEY, temp DOUBLE, "
                                 "version VARCHAR(40))", {})
    versioned = readings.where(F.col("temperature").isNotNull()).select(
        F.col("sensor_id").alias("sensor"), F.col("temperature").alias("temp"), "epoch_ms", "seq",
        F.concat(F.lpad(F.col("epoch_ms").cast("string"), 20, "0"), F.lpad(F.col("seq").cast("string"), 20, "0"))
        .alias("version"))
    run = jdbc.upsert_each_batch(url, "temperatures", "sensor", ["temp"], ["epoch_ms", "seq"], "version",
                                 staging_types="sensor VARCHAR(64), version VARCHAR(40)")
    halves = versioned.randomSplit([0.5, 0.5], seed=7)
    run(halves[1], 0)
    run(halves[0], 1)
    run(halves[1], 2)  # a replayed batch changes nothing
    got = {r.SENSOR: r.TEMP for r in spark.read.jdbc(url, "temperatures").collect()}
    want = {r.sensor: r.temp for r in sensors.sensor_latest_upsert(readings).collect()}
    assert got == want


def test_hash_and_document_sinks(spark, tiny_dir, scratch_dir):
    readings = read_table(spark, tiny_dir, "sensor_readings")
    record_dir = os.path.join(scratch_dir, "calls")
    os.makedirs(record_dir)

    def recording_factory():
        class Recorder:  # records calls in files, standing in for a server in this test
            def __init__(self):
                self.path = os.path.join(record_dir, f"{uuid.uuid4().hex}.jsonl")

            def hset(self, name, mapping):
                with open(self.path, "a") as fh:
                    fh.write(json.dumps({"hset": name, "mapping": mapping}) + "\n")

            def bulk(self, index, docs):
                with open(self.path, "a") as fh:
                    for doc_id, doc in docs:
                        fh.write(json.dumps({"index": index, "id": doc_id, "doc": doc}) + "\n")

        return Recorder()

    kv = sensors.sensor_kv_hash(readings)
    write_hash(kv, "sensor_temperature", "field", "value", recording_factory, batch_size=7)
    docs = sensors.sensor_documents(readings)
    index_documents(docs, "sensor", "doc_id", recording_factory, batch_size=50)
    index_documents(docs, "sensor", "doc_id", recording_factory, batch_size=50)  # a retry

    hashed, indexed = {}, {}
    for path in glob.glob(os.path.join(record_dir, "*.jsonl")):
        with open(path) as fh:
            for line in fh:
                call = json.loads(line)
                if "hset" in call:
                    hashed.update(call["mapping"])
                else:
                    indexed[call["id"]] = call["doc"]
    assert hashed == {r.field: r.value for r in kv.collect()}
    assert len(indexed) == docs.count()
    one = docs.first()
    assert indexed[one.doc_id] == {"sensor_id": one.sensor_id, "temperature": one.temperature, "ts": one.ts}


def test_topic_records_shape(spark, tiny_dir):
    msgs = topics.topic_records(traffic.behavior_messages(read_table(spark, tiny_dir, "user_behavior")))
    assert msgs.columns == ["value"]
    first = msgs.first().value
    assert first.count(",") == 4
