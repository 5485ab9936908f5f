"""Exact and near copies, repeated lines and passages equal their slow, plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import brute
import pytest
from pyspark.sql import functions as F

from eventlens.llm import exact, groups, lines, minhash, passages, storage
from eventlens.session import work_folder


def test_exact_duplicates(documents, texts):
    same: dict = {}
    for i, t in texts.items():
        same.setdefault(re.sub("[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.exact_duplicates(documents).collect()}
    assert got == want


def test_overfull_buckets_split(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    slots = exact.directory(keys, capacity=300)
    held = keys.selectExpr("cast(shiftrightunsigned(key, 48) as int) as slot").join(slots, "slot").groupBy("bucket").count()
    assert held.selectExpr("sum(count)", "max(count) <= 300", "count(*) >= 14").first()[:] == (4000, True, True)


def test_near_duplicates(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents).collect()}
    assert got == brute.near_duplicates(texts)


def test_many_copies_around_the_limit(spark):
    """Copies with up to seven replaced words: some link only to the original, some to nothing."""
    pick = random.Random(5)
    base = [f"w{pick.randrange(500)}" for _ in range(150)]
    texts = {}
    for i in range(240):
        words = list(base)
        for at in pick.sample(range(150), i % 8):
            words[at] = f"new{i}x{at}"
        texts[(i + 120) % 240] = " ".join(words[:150 - i % 5])
    got = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute.near_duplicates(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.item: r.root for r in groups.components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distances(edits):
    pick = random.Random(edits)
    a = ["".join(pick.choice("abé") for _ in range(pick.randrange(12))) for _ in range(1500)]
    b = [x[:k] + pick.choice(["", "a", "bé"]) + x[k + pick.randrange(3):] for x in a for k in [pick.randrange(len(x) + 1)]]
    got = lines.edit_distances(a, b, edits)
    assert [min(x, edits + 1) for x in got] == [min(brute.edit_distance(x, y), edits + 1) for x, y in zip(a, b)]


def test_repeated_lines(spark, documents, texts):
    near = {200: "This line is long enough to count as a copied line.", 201: "This line is long enuogh to count as a copied line.",
            202: "short\nThis line is long enough to count as copied lines.\nThat line is long enough to count as a copied line!"}
    docs = texts | near
    table = documents.select("doc_id", "text").union(spark.createDataFrame(list(near.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(table).collect()}
    assert got == brute.without_repeated_lines(docs, lines.LEAST_CHARS, lines.EDITS)


def test_short_lines_go_only_if_equal(spark):
    docs = {1: "All rights reserved.\n\nChapter 1\n \t", 2: "Chapter 2\n\nAll rights reserved.\n \t", 3: "All rights reserved.",
            4: "all rights reserved.\nEnd\nEnd"}
    got = lines.deduplicate_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {
        1: (docs[1], 0), 2: ("Chapter 2\n\n \t", 1), 3: ("", 1), 4: ("all rights reserved.\nEnd", 1)}


def test_line_deduplication_leaves_only_its_result_on_disk(spark, documents):
    before = set(os.listdir(work_folder(spark)))
    drop = lines.repeated_lines(documents.selectExpr("doc_id as id", "text"))
    left = set(os.listdir(work_folder(spark))) - before
    assert [name.rsplit("-", 1)[0] for name in left] == ["repeated-lines"]
    assert drop.count() > 0


def test_lines_without_copies_save_few_keys(spark, monkeypatch):
    """Saved rows stay well below the twelve keys of eight bytes that a line has."""
    saved = []

    def save(df, label, keep=False):
        out = storage.save(df, label, keep)
        saved.append(sum(os.path.getsize(path.removeprefix("file://")) for path in out.inputFiles()))
        return out

    monkeypatch.setattr(lines, "save", save)
    docs = spark.range(20_000).selectExpr("id", "concat(sha2(string(id), 256), sha2(string(-id), 256)) as text")
    assert lines.repeated_lines(docs).isEmpty()
    assert sum(saved) < 60 * 20_000


def test_repeated_passages(documents, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.remove_repeated_passages(documents).collect()}
    assert got == brute.passages(texts)


@pytest.mark.parametrize("operator", [exact.exact_duplicates, minhash.near_duplicates, lines.deduplicate_lines,
                                      passages.remove_repeated_passages])
def test_empty_tables_give_no_rows(documents, operator):
    assert operator(documents.limit(0)).isEmpty()


def test_many_lines_that_differ_in_a_word_or_two_letters(spark):
    """Invented lines around one original: some within two edits of another one, others a whole word apart."""
    pick = random.Random(9)
    base = [f"w{pick.randrange(500)}" for _ in range(20)]
    docs = {}
    for i in range(150):
        words = list(base)
        at = pick.randrange(20)
        words[at] = f"new{i}x" if i % 3 else words[at][:-1] + pick.choice("abc")
        docs[i] = " ".join(words)[i % 4 // 3:]
    got = lines.deduplicate_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == brute.without_repeated_lines(docs, lines.LEAST_CHARS, lines.EDITS)


def test_key_filters_fit_their_keys(spark):
    for n in (0, 50, 200_000):
        known = storage.KeyFilter(spark.range(n).selectExpr("xxhash64(id) as key"), "key")
        passed = spark.range(400_000).where(known.may_contain(F.xxhash64("id"))).selectExpr("count_if(id < %d)" % n, "count(*)").first()
        assert passed[0] == n and passed[1] - n <= 0.03 * (400_000 - n)
