"""The running number of an hour's visitors while the stream advances.

Two steps: keyed state finds each visitor's first view of the hour, in event-time order; then every
micro-batch adds the new visitors of its seconds to the count so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.streaming.ordered import Detector, detect, timed

COUNTED = "window_start BIGINT, epoch_s BIGINT, visitors BIGINT, emitted BOOLEAN"


class _FirstView(Detector):
    remembers = "seen BOOLEAN"
    emits = "window_start BIGINT, epoch_s BIGINT, new_visitors INT"

    def event(self, key, memory, time, seq):
        hour, user_id = key
        new = user_id is not None and not memory["seen"]
        memory |= {"seen": True, "deadline": (hour + 3600) * 1000}
        yield hour, time // 1000, int(new)

    def expire(self, key, memory, deadline):
        memory["seen"] = None
        return ()


def first_views_stream(views: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Every view with its hour, and 1 if it is the visitor's first in that hour. Views come out in time order."""
    keys = ["window_start", "user_id"]
    hourly = views.withColumn("window_start", F.expr("epoch_s div 3600 * 3600"))
    return detect(timed(hourly, keys, F.col("epoch_s") * 1000, F.lit(0).cast("long"), [], delay), keys, _FirstView())


def count_visitors(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for :func:`first_views_stream`: one row per second with a view, with the hour's
    visitors so far.

    All seconds of a batch come after those of the batch before, so only the last hour's count is carried on, as a
    row of its own that :func:`read_visitors` leaves out. A repeated batch overwrites its own folder."""
    root = path.rstrip("/")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seconds = batch.groupBy("window_start", "epoch_s").agg(F.sum("new_visitors").alias("visitors"))
        before = spark.createDataFrame([], COUNTED)
        if batch_id:
            before = spark.read.schema(COUNTED).parquet(f"{root}/batch_id={batch_id - 1}").where("not emitted")
        rows = seconds.withColumn("emitted", F.lit(True)).unionByName(before)
        so_far = Window.partitionBy("window_start").orderBy("epoch_s", "emitted").rowsBetween(Window.unboundedPreceding, 0)
        counted = rows.withColumn("visitors", F.sum("visitors").over(so_far)).persist()
        try:
            last = counted.orderBy(F.col("epoch_s").desc(), F.col("emitted").desc()).limit(1).withColumn("emitted", F.lit(False))
            counted.where("emitted").unionByName(last).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        finally:
            counted.unpersist()

    return count


def read_visitors(spark: SparkSession, path: str) -> DataFrame:
    """All counts so far: window_start, epoch_s, visitors."""
    return spark.read.schema(COUNTED).parquet(path).where("emitted").drop("emitted", "batch_id")
