"""Benchmark decontamination: spaced-seed hashes find passages even where words were replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import KeyFilter, save
from eventlens.sources import read_table

#: Word positions that each mask reads; it ignores the others, so a replaced word there does no harm.
#: Items use the masks under the largest number of words that they reach. However the words that
#: ``LEAST_SHARE`` lets differ are spread over a passage, one of these masks fits between them.
MASKS = {12: [(0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 3, 6, 7), (0, 1, 3, 10, 11)],
         3: [(0, 1, 2), (0, 1, 3), (0, 2, 3)], 2: [(0, 1)], 1: [(0,)]}
#: A passage counts if, of so many neighbouring words (or of the whole item, if it is shorter), this
#: share stands at the same places.
OVERLAP_WORDS, LEAST_SHARE = 20, 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _item_class(size: Column) -> Column:
    """The key of ``MASKS`` for items of so many words."""
    return F.coalesce(*[F.when(size >= least, least) for least in sorted(MASKS, reverse=True)])


def _seeds(texts: DataFrame, classes: list[int]) -> DataFrame:
    """One row per place of (id, words) and mask that fits there: at, class, mask, seed (a hash)."""
    hashed = texts.where(F.get("words", F.lit(0)) != "").withColumn("coded", F.transform("words", lambda word: F.xxhash64(word)))
    at = F.explode(F.sequence(F.lit(0), F.size("words") - 1))
    seeds = [F.struct(F.lit(least).alias("class"), F.lit(i).alias("mask"), F.when(
        F.col("at") + mask[-1] < F.size("coded"), F.xxhash64(F.lit(least), F.lit(i), *[F.get("coded", F.col("at") + k) for k in mask])).alias("seed"))
        for least in classes for i, mask in enumerate(MASKS[least])]
    return (hashed.select("id", "words", "coded", at.alias("at"))
            .select("id", "words", "at", F.inline(F.array(*seeds))).where("seed is not null"))


def _best_overlap(item: Column, text: Column, size: Column, least: Column) -> Column:
    """Most equal words in any ``size`` neighbouring places of two aligned word lists; NULL if all
    places together have fewer than ``least``."""
    equal = F.zip_with(item, text, lambda a, b: F.when(a == b, 1).otherwise(0))
    total = lambda places: F.aggregate(places, F.lit(0), lambda x, y: x + y)
    starts = F.sequence(F.lit(1), F.greatest(F.size(item) - size + 1, F.lit(1)))
    return F.when(total(equal) >= least, F.array_max(F.transform(starts, lambda s: total(F.slice(equal, s, size)))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (id, text) that hold passages of benchmark items (id, text): one row per document
    and item with doc_id, item_id, overlap (equal words of the best ``OVERLAP_WORDS``) and word_at.

    Hashes of the test texts fill two filters of fixed size. Of the documents' places only those that
    pass both are joined with the hashes, together with the words around them, and compared word by
    word. One filter alone lets about one foreign place in a hundred pass, which in a large corpus
    outnumber the true ones and their words outweigh the documents. Texts and items that are NULL or have no words give no rows.
    """
    tests = benchmark.select("id", words("text").alias("words")).where(F.get("words", F.lit(0)) != "")
    own = _item_class(F.size("words"))
    classes = sorted(r[0] for r in tests.select(own).distinct().collect()) or [max(MASKS)]
    items = save(_seeds(tests, classes).where(F.col("class") == own), "benchmark-seeds")
    known = KeyFilter(items, "seed")
    again = KeyFilter(items.select(F.xxhash64("seed").alias("key")), "key")
    around = OVERLAP_WORDS
    places = _seeds(docs.select("id", words("text").alias("words")), classes)
    hits = save(places.where(known.may_contain(F.col("seed")) & again.may_contain(F.xxhash64("seed"))).select(
        "id", "at", "class", "mask", "seed", F.least(F.col("at"), F.lit(around)).alias("before"),
        F.slice("words", F.greatest(F.col("at") - around, F.lit(0)) + 1, F.least(F.col("at"), F.lit(around)) + around).alias("near")), "seed-hits")
    test = items.select("class", "mask", "seed", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("words").alias("item"))
    pairs = hits.join(test, ["class", "mask", "seed"]).withColumn("back", F.least("before", "item_at"))
    aligned = pairs.select(
        F.col("id").alias("doc_id"), "item_id", F.col("at").alias("word_at"), F.size("item").alias("item_size"),
        F.slice("item", F.col("item_at") - F.col("back") + 1, F.col("back") + around).alias("item_part"),
        F.slice("near", F.col("before") - F.col("back") + 1, F.col("back") + around).alias("doc_part"))
    size = F.least(F.col("item_size"), F.lit(OVERLAP_WORDS))
    least = F.ceil(size * LEAST_SHARE)
    return (aligned.withColumn("overlap", _best_overlap(F.col("item_part"), F.col("doc_part"), size, least))
            .where(F.col("overlap") >= least).groupBy("doc_id", "item_id")
            .agg(F.max("overlap").alias("overlap"), F.min("word_at").alias("word_at")))


def _tables(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    items = read_table(spark, folder, "benchmark")
    return benchmark_overlaps(docs.select(F.col("doc_id").alias("id"), "text"), items.select(F.col("item_id").alias("id"), "text"))


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return _tables(spark, read_table(spark, folder, "documents"), folder)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages, with all their columns."""
    found = save(_tables(spark, docs, folder).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
