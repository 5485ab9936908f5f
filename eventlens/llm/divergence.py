"""Which sources of a language use other words than the rest, and which words these are."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import save
from eventlens.operators.ranking import top_k
from eventlens.sources import read_table

#: Terms in fewer documents of a language are left out.
LEAST_DOCS = 10
#: So many of a source's own terms are reported.
TOP_TERMS = 10
#: Shares are whole numbers of this unit, so that sums do not depend on their order.
UNIT = 1_000_000_000
#: Postings that one task holds at a time, and counts that it gathers before it hands them on.
TASK_POSTINGS, TASK_COUNTS = 500_000, 300_000

#: Byte table: terms are runs of ASCII letters and characters outside ASCII; only A-Z change case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term binary, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per term, added up within the task."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            in_docs = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([in_docs[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_TERM_BYTES).split()
            uses[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > TASK_COUNTS:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), in exact decimals."""
    whole = "decimal(20,0)"
    part = F.lit(UNIT).cast(whole) * (n + 2).cast(whole)
    return F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast(whole)) + 1


def _difference(p, q):
    """floor((p - q) ** 2 / (p + q)) for Spark columns."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _accumulate(postings: pa.Table) -> pa.Table:
    """Differences between all sources of one language over one part of its terms.

    ``postings`` has (lang, part, source, term, share); rows without a term hold what a source gives
    to terms that it does not use. Each source in turn is one row of a sparse product: it scatters its
    terms through the index from terms to sources into one dense vector with a sum per peer. Terms that
    a peer lacks are first taken at the peer's zero share for all peers at once, then corrected where
    the index shows that the peer has them. What only the peer has comes from the peer's own row.
    """
    zeros = postings.filter(pc.is_null(postings["term"]))
    used = postings.filter(pc.is_valid(postings["term"]))
    names, zero = zeros["source"].combine_chunks(), zeros["share"].to_numpy()
    source = pc.index_in(used["source"], value_set=names).to_numpy().astype(np.int64)
    term = used["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], used["share"].to_numpy()[order]
    n_terms = int(term[-1]) + 1 if len(term) else 0
    first = np.searchsorted(term, np.arange(n_terms + 1))
    n_used = np.bincount(source, minlength=len(names))
    by_source = np.argsort(source, kind="stable")
    ends = np.cumsum(n_used)
    sums = []
    for row in range(len(names)):
        mine = by_source[ends[row] - n_used[row]:ends[row]]
        peers = np.zeros(len(names), np.int64)
        levels, times = np.unique(share[mine], return_counts=True)
        step = max(1, (1 << 20) // len(names))
        for at in range(0, len(levels), step):
            peers += times[at:at + step] @ _differences(levels[at:at + step, None], zero[None, :])
        length = first[term[mine] + 1] - first[term[mine]]
        reach = np.repeat(first[term[mine]] - np.cumsum(length) + length, length) + np.arange(length.sum())
        own, peer, theirs = np.repeat(share[mine], length), source[reach], share[reach]
        later = peer > row
        own, peer, theirs = own[later], peer[later], theirs[later]
        np.add.at(peers, peer, _differences(own, theirs) - _differences(own, zero[peer]) - _differences(zero[row], theirs)
                  + _differences(zero[row], zero[peer]))
        rest = (n_terms - n_used[row] - n_used) * _differences(zero[row], zero)
        sums.append(peers + np.where(np.arange(len(names)) > row, rest, 0))
    n = len(names)
    return pa.table({"lang": pa.array([postings["lang"][0].as_py()] * (n * n), pa.string()),
                     "source": names.take(pa.array(np.repeat(np.arange(n), n))),
                     "item": names.take(pa.array(np.tile(np.arange(n), n))),
                     "value": np.concatenate(sums)})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that compare the word use of sources.

    Part ``pair`` has every other source of the language with the summed difference to it, largest first.
    Part ``term`` has the terms that a source uses more than its language does. Terms in fewer than
    ``least_docs`` documents of a language do not count. Each of the others has a share of all uses in a
    source, with two more uses added so that no share is zero; p and q differ by (p - q) ** 2 / (p + q).

    NULL in text, lang or source counts as empty text, and each row as a document, repeated or not. A source
    without any term still has its pairs. A table without rows gives none. Other columns do not matter.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, _COUNTS)
    same_term = Window.partitionBy("lang", "term")
    postings = save(
        counts.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "term", "source", "n", F.sum("docs").over(same_term).alias("docs"), F.sum("n").over(same_term).alias("of_lang"),
                (F.col("source") == F.min("source").over(same_term)).alias("first"))
        .where(F.col("docs") >= least_docs), "term-counts")
    langs = postings.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = save(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .na.fill(0, ["terms", "lang_total", "total"]), "sources")

    shares = postings.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = _share(F.col("of_lang"), F.col("lang_total"), F.col("terms"))
    own = shares.where(F.col("share") > usual).select("lang", "source", F.col("term").alias("item"),
                                                      _difference(F.col("share"), usual).alias("value"))
    own = top_k(own, ["lang", "source"], [F.col("value").desc(), F.col("item")], top_terms)

    parts = postings.count() // TASK_POSTINGS + 1
    zeros = sources.select("lang", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "source",
                           F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    parted = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part"), "source", "term", "share")
    sums = parted.union(zeros).groupBy("lang", "part").applyInArrow(_accumulate, "lang string, source string, item string, value long")
    pairs = (sums.where("source != item").groupBy("lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b"))
             .agg(F.sum("value").alias("value")))
    both = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value")
    ranked = both.select("lang", "pair.*", "value").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked.withColumn("part", F.lit("pair")).select(*columns)
            .union(own.withColumn("part", F.lit("term")).select(*columns)))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all sources of the whole ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
