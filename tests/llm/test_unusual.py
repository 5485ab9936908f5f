"""Unusual input of the corpus operators: no labels, control characters, repeated rows, odd folders, other models."""

from __future__ import annotations

import os

import pytest
from brute import near_duplicates

from eventlens.llm import minhash, passages, pieces, secrets, toxicity, warc


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "any text"), (2, None)], "doc_id long, text string")
    assert all(r.score < toxicity.REJECT_FROM for r in toxicity.score_toxicity(docs, model).collect())


def test_a_zero_character_is_part_of_a_word(spark):
    texts = {1: "a\x00b c d e f", 2: "a b c d e f"}
    got = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == near_duplicates(texts) == {1: (1, 1), 2: (2, 2)}


def test_repeated_rows_have_the_same_secrets_once(spark):
    # A made-up credential for the test.
    row = (1, "x password=abcdefgh1234")
    once = secrets.secret_report(spark.createDataFrame([row], "doc_id long, text string")).collect()
    assert secrets.secret_report(spark.createDataFrame([row, row], "doc_id long, text string")).collect() == once * 2
    assert once[0].spans.startswith("assign:2:23")


def test_archives_are_read_by_several_tasks(spark, scratch_dir):
    pages = spark.range(400).selectExpr("id as page_id", "concat('http://x/', id) as url", "repeat(cast(id as string), 40) as html")
    files = warc.archive_pages(pages.repartition(2), os.path.join(scratch_dir, "with space"))
    tasks = warc.read_warc(files, range_bytes=2000).selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 400


def test_a_busy_anchor_over_many_batches_loses_nothing(spark):
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        passage = "".join(chr(97 + i * i % 23) for i in range(70))
        docs = spark.createDataFrame([(i, f"{i:04d}{passage}{i:04d}") for i in range(40)], "doc_id long, text string")
        got = passages.remove_repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert {(r.doc_id, r.n_removed >= 70) for r in got} == {(i, i > 0) for i in range(40)}


def test_a_model_that_normalises_texts_is_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="a", score=0.0)
    model.normalizer_spec.precompiled_charsmap = b"x"
    (tmp_path / "m.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        pieces.Vocabulary.load(str(tmp_path / "m.model"))
