"""Exact deduplication with an extendible-hash index kept on shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import KeyFilter, save
from eventlens.sources import read_table

#: The directory has at most 2 ** 16 slots; a key's slot is its first 16 bits.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """NULL as empty, every run of blanks, tabs and line ends as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The index directory, one row (slot, bucket) per used slot.

    All keys start in one bucket. While a bucket holds more than ``capacity`` keys, the directory
    doubles and the overfull buckets split in two by the next bit. A bucket is named by its first
    slot, so each bucket owns one range of keys.
    """
    slots = save(keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("held"))
                 .withColumn("bucket", F.lit(0)), "directory")
    for depth in range(1, MAX_DEPTH + 1):
        full = F.sum("held").over(Window.partitionBy("bucket")) > capacity
        if slots.select(full.alias("full")).where("full").isEmpty():
            break
        next_bit = F.col("slot").bitwiseAND(1 << (MAX_DEPTH - depth))
        slots = save(slots.withColumn("bucket", F.when(full, F.col("bucket") + next_bit).otherwise(F.col("bucket"))),
                     "directory")
    return slots.select("slot", "bucket")


def build_index(texts: DataFrame, fingerprints: DataFrame, capacity: int = 50_000) -> DataFrame:
    """One entry per different text: bucket, key, text_sha256, keep_id (smallest id), group_size.

    Only texts whose 64-bit key occurs more than once travel: they are grouped by key and bytes, so
    colliding keys chain as separate entries. Spark combines equal texts before the shuffle, so a
    text that fills a third of the table costs one row per task. Owner tasks each take ranges of
    buckets and write them to the index files.
    """
    counts = fingerprints.groupBy("key").agg(F.count("*").alias("n"))
    repeated = KeyFilter(counts.where("n > 1"), "key")
    chained = (texts.where(repeated.may_contain(F.col("key"))).groupBy("key", "content")
               .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    single = (fingerprints.where(~repeated.may_contain(F.col("key")))
              .select("key", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    owners = directory(counts, capacity)
    entries = chained.union(single).withColumn("slot", _slot(F.col("key"))).join(owners, "slot").drop("slot")
    return save(entries.repartitionByRange("bucket", "key"), "exact-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents repeat the text of another one, apart from the kind and number of spaces.

    Returns one row per input row: id, keep_id (smallest id with this text), group_size, kept and
    text_sha256 (of the normalised text). NULL and empty texts are equal to each other. An empty
    table gives no rows; other columns of ``docs`` are not read.
    """
    texts = (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
             .withColumn("key", F.xxhash64("content")))
    fingerprints = save(texts.select("id", "key", F.sha2("content", 256).alias("text_sha256")), "fingerprints")
    index = build_index(texts, fingerprints)
    return (fingerprints.join(index, ["key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
