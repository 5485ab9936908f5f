"""Near-duplicate documents: fast similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.groups import link_candidates
from eventlens.llm.storage import KeyFilter, save
from eventlens.llm.words import BETWEEN_SPACES, hash_words, mix, shingles, text_chunks
from eventlens.sources import read_table

SHINGLE_WORDS = 5
#: Documents are linked from this similarity on: 100 * common shingles >= SIMILARITY * all shingles.
SIMILARITY = 75
#: Two documents become candidates if all ``ROWS`` coordinates of one of ``BANDS`` bands are equal.
#: At the least similarity, a pair is missed with a probability of (1 - 0.75 ** 3) ** 32, 2e-8.
BANDS, ROWS = 32, 3
#: Shingles of more documents than this are compared last. It changes the order of work, not the result.
RARE = 20


def _seed(number: int) -> np.uint64:
    """The number of a hash function, spread over 64 bits."""
    return np.uint64(number * 0xA24BAED4963EE407 % 2**64)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes.

    In each round every item falls into one of ``size`` bins and an empty bin takes the smallest
    hash that it receives. After ``size`` rounds at most, bins that are still empty take the
    smallest hash of all items. Two sets agree in a bin with a probability of their Jaccard
    similarity, and the share of equal bins is concentrated around it. Sets of more than
    size * log(size) items mostly need one round.
    """
    bins = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    for turn in range(size):
        hashes = mix(items + _seed(turn + 1))
        fresh = np.full(size, np.iinfo(np.uint64).max)
        np.minimum.at(fresh, ((hashes >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24), mix(hashes))
        bins = np.where(empty, fresh, bins)
        empty &= fresh == np.iinfo(np.uint64).max
        if not empty.any():
            return bins
    for at in np.flatnonzero(empty):
        bins[at] = mix(items + _seed(size + int(at) + 1)).min()
    return bins


def _bands(bins: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in bins.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Distinct shingles of every document, sorted."""
    for batch in text_chunks(batches, "text"):
        words = hash_words(batch.column("text"), BETWEEN_SPACES)
        yield batch, [np.unique(shingles(words.hashes[a:b], SHINGLE_WORDS)) for a, b in zip(words.first, words.first[1:])]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches):
        twice = [[int(x) for x in (mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum())] for s in sets]
        bands = [_bands(sketch(s, BANDS * ROWS)).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
        keys = np.array(twice, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "set_check", "bands"])


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                         ["id", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id that it reaches over links)
    and kept (it is that smallest one).

    Two documents are linked if their sets of five-word shingles reach ``SIMILARITY``. Shorter texts
    count as one shingle; NULL and blank texts have none and stay alone. Documents with equal sets
    are one class with one representative, so exact copies cost nothing further on. Ids are whole
    numbers without repeats.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = save(texts.mapInArrow(_sketches, "id long, n_shingles long, set_key long, set_check long, bands array<long>"),
                    "sketches")
    same = ["set_key", "set_check", "n_shingles"]
    classes = save(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first")), "classes")
    leaders = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    def shingle_sets(items: DataFrame) -> DataFrame:
        chosen = texts.join(items.withColumnRenamed("item", "id"), "id", "left_semi")
        return chosen.mapInArrow(_shingle_lists, "id long, shingles array<long>").toDF("item", "content")

    def similar(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.where(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * SIMILARITY)

    def rare_shingles(contents: DataFrame) -> DataFrame:
        """The shingles that a linked document must share one of, in one order for all: rare ones first.

        If two documents have their first common shingle after ``at`` others, at most size - at are
        common, which bounds the other's size: common * 100 >= (size + other size - common) * SIMILARITY."""
        each = contents.select("item", F.explode("content").alias("shingle"))
        frequent = KeyFilter(each.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > RARE), "shingle")
        rare = (each.where(~frequent.may_contain(F.col("shingle"))).groupBy("item")
                .agg(F.array_sort(F.collect_list("shingle")).alias("rare")))
        contents = contents.join(rare, "item", "left").withColumn("rare", F.coalesce("rare", F.array().cast("array<long>")))
        size = F.size("content")
        least = F.ceil(size * SIMILARITY / 100)
        ordered = F.concat("rare", F.array_except("content", "rare"))
        first = contents.select("item", size.alias("size"), least.alias("least"),
                                F.posexplode(F.slice(ordered, F.lit(1), (size - least + 1).cast("int"))).alias("at", "key"))
        most = F.floor((F.col("size") - F.col("at")) * (100 + SIMILARITY) / SIMILARITY - F.col("size"))
        return first.select("item", "key", "size", "least", most.alias("most"))

    members = leaders.select(F.explode("bands").alias("bucket"), F.col("id").alias("item"))
    roots = link_candidates(members, shingle_sets, similar, rare_shingles)
    labels = classes.join(roots, F.col("first") == F.col("item"), "left").select(*same, F.coalesce("root", "first").alias("root"))
    component = F.coalesce("root", "id")
    return (sketches.select("id", *same).join(labels, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, with all columns."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
