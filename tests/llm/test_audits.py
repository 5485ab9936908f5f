"""Source comparison, filter orders and near-duplicate vectors equal their slow, plain versions."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from brute import ASCII_LOWER, Groups

from eventlens.llm import divergence, interactions, vectors


def rows_of(spark, n=400, seed=3):
    """Invented texts in three languages, with copies, NULLs, a source without terms and a rare language."""
    pick = random.Random(seed)
    words = [w + str(i % 3) * (i % 2) for i, w in enumerate(["sun", "Moon", "été", "señal", "AND", "the", "of", "x#y", "día"] * 5)]
    rows = []
    for i in range(n):
        lang = pick.choice(["en", "en", "es", None])
        source = pick.choice(["a", "b", "b", "c", None])
        text = " ".join(pick.choice(words[:20 + 5 * ord((source or "a")[0]) % 25]) + pick.choice(["", ".", "$", "1"])
                        for _ in range(pick.randrange(160)))
        rows.append((i, pick.choice([text, text.upper(), None, "same text"]) if i % 3 else text, lang, source))
    rows += [(n, "12 34 #", "en", "numbers"), (n + 1, "only one", "fi", "a"), (n + 2, "", "fi", "b")]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, item string, n int")


def plain_divergence(rows):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        sources[lang].add(source)
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]
        whole = sum((uses[lang, s] for s in names), Counter())

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(uses[lang, s]) for s in names}
        usual = shares(whole)
        for s in names:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            own = [(-differ(p[s][t], usual[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > usual[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(own)[:10]):
                out |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(found, 1)}
    return out


def test_source_divergence(spark, monkeypatch):
    rows, docs = rows_of(spark)
    want = plain_divergence(rows)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want
    monkeypatch.setattr(divergence, "TASK_POSTINGS", 20)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want


def plain_interactions(rows, labels):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": i > first[text]}
        failed[lang or ""].append((frozenset(f for f in fails if fails[f]), *labels.get(i, (0, 0))))
    out = set()
    for part, docs in failed.items():
        steps, gone_by = [], Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                gone_by[f] += len(gone)
                steps.append(("".join(order), step, f, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                              sum(d[0] == {f} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out |= {(part, s[0], s[1], *s[3:], gone_by[s[2]]) for s in steps}
    return out


def test_filter_interactions(spark):
    rows, docs = rows_of(spark, 300)
    pick = random.Random(1)
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 300, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = interactions.filter_interactions(docs, table).collect()
    assert len(got) == 600 * 4
    assert {tuple(r) for r in got} == plain_interactions(rows, labels)


def test_copies_with_repeated_or_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a a", "x"), (1, "a a", "x"), (2, "a a", "x"), (3, "a a", "y"), (None, "a a", "y")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 0, 1), (2, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.removed, r.good_lost, r.toxic_lost)
           for r in interactions.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert got == {("x", 1, 1, 1), ("y", 1, 0, 0)}


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        for at in [None, *interactions.adjacent_swaps(n)]:
            if at is not None:
                order[at:at + 2] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n)


def plain_vectors(rows, least=0.93):
    usable = {i: (label, np.array(v, float)) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links, groups = Counter(), Groups([i for i, *_ in rows])
    for (i, (la, a)), (j, (lb, b)) in itertools.combinations(usable.items(), 2):
        if la == lb and len(a) == len(b) and a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= least:
            links.update((i, j))
            groups.join(i, j)
    return {i: (links[i], groups.root(i), groups.root(i) == i) for i, *_ in rows}


@pytest.fixture(scope="module")
def vector_rows():
    """Chains of slowly turning vectors, exact copies, other lengths, and vectors that cannot be compared."""
    rng, rows = np.random.default_rng(4), []
    for start in rng.normal(size=(12, 6)):
        for _ in range(25):
            rows.append(start)
            start = start + rng.normal(size=6) * 0.25
    rows = [(int(i), [float(x) for x in v * rng.choice([1e-3, 1, 50])], int(i) % 3) for i, v in zip(rng.permutation(300), rows)]
    copies = [(400 + i, rows[7][1], rows[7][2]) for i in range(9)] + [(420, rows[7][1], None), (421, [1.0, 2.0], 1), (422, [1.0, 2.1], 1)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 6, [1.0, None, 0, 0, 0, 0], [nan] * 6, [inf, 0.0, 0, 0, 0, 0]]
    return rows + copies + [(500 + i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(odd)]


@pytest.mark.parametrize("numbers", [vectors.INTERVAL_NUMBERS, 60])
def test_near_duplicate_vectors(spark, vector_rows, numbers):
    """Small intervals give the same links as one that holds everything."""
    table = spark.createDataFrame([(*r, 5) for r in vector_rows], "vec_id long, embedding array<double>, label int, id int")
    got = vectors.near_duplicate_vectors(table, interval_numbers=numbers, block=4)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == plain_vectors(vector_rows)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.source_divergence(docs).isEmpty()
    assert interactions.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()


def test_repeated_vector_ids_are_one_item(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.01], 1), (3, [0.01, 1.0], 1)],
                                  "vec_id long, embedding array<float>, label int")
    got = vectors.near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1)]
