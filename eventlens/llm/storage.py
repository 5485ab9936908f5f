"""Intermediate tables in the shared work folder, and a fixed-size key filter."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import work_folder


#: Folders that ``save`` made within the innermost ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables saved within this block at its end, but for those saved with ``keep``.

    They then take no disk while later steps run. What leaves the block must not read them any more.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        context = spark.sparkContext
        for folder in made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def save(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks that were running.
    """
    path = f"{work_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    made = _passing.get()
    if made is not None and not keep:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class KeyFilter:
    """A Bloom filter over 64-bit keys, built and probed by SQL expressions.

    It drops most rows without a partner before a join shuffles them. It grows with its keys, so that
    about one foreign key in a hundred passes, up to ``MOST_BITS`` (8 MB in every task), which lets
    one in fifteen pass at ten million keys. Beyond that more rows pass, and the join that follows decides.
    """

    #: Base-2 logarithm of the number of bits, at most.
    MOST_BITS = 26

    def __init__(self, keys: DataFrame, column: str):
        sparse = save(self._words(keys.select(F.explode(F.array(*self._slots(F.col(column), self.MOST_BITS))).alias("slot"))
                                  .select(F.shiftright("slot", 6).alias("word"),
                                          F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))), "key-bits")
        held = sparse.agg(F.sum(F.bit_count("bits"))).first()[0] or 0
        self.log2_bits = min(self.MOST_BITS, max(12, (8 * held).bit_length()))
        words = 1 << (self.log2_bits - 6)
        folded = self._words(sparse.select(F.col("word").bitwiseAND(words - 1).alias("word"), "bits"))
        part = (keys.sparkSession.range(words).withColumnRenamed("id", "word").join(folded, "word", "left")
                .groupBy(F.shiftright("word", 10).alias("part"))
                .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
                     .getField("bits").alias("bits")))
        self.bits = save(part.agg(F.flatten(F.array_sort(F.collect_list(F.struct("part", "bits"))).getField("bits")).alias("bits")),
                         "key-filter")

    @staticmethod
    def _words(bits: DataFrame) -> DataFrame:
        return bits.groupBy("word").agg(F.bit_or("bits").alias("bits"))

    @staticmethod
    def _slots(key: Column, log2_bits: int) -> list[Column]:
        """Two places of a key; those of a smaller filter are the low bits of those of a larger one."""
        low = (1 << log2_bits) - 1
        return [key.bitwiseAND(low), F.shiftrightunsigned(key, 32).bitwiseAND(low)]

    def may_contain(self, key: Column) -> Column:
        """False only for keys that were not in the filter."""
        bits = self.bits.scalar()
        tests = [F.get(bits, F.shiftright(slot, 6).cast("int"))
                 .bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))) != 0
                 for slot in self._slots(key, self.log2_bits)]
        return tests[0] & tests[1]
