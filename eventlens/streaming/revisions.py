"""URL rankings of sliding windows that are revised while late lines arrive.

Spark keeps one count per window and URL in its state store. Each micro-batch hands on the counts
that changed, and only those windows are ranked again. Counts never fall, so a URL can only enter a
window's ranking in a batch that counts it; the ranking before the batch and the changed counts are
therefore enough, and no task needs all URLs of a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_counts, top_k

RANKED = "window_end BIGINT, url STRING, views BIGINT, rank INT, revision INT, emitted BOOLEAN, seen BIGINT"


def changed_url_counts_stream(requests: DataFrame, size: int = 600, slide: int = 5, delay: int = 1, lateness: int = 60) -> DataFrame:
    """Counts per window and URL that changed, to be run in update mode with :func:`revise_rankings`.

    A window takes lines until event time is ``delay + lateness`` seconds past its end."""
    t = F.unix_seconds("ts")
    first = t - F.pmod(t, F.lit(slide)) + F.lit(slide)
    ends = requests.select("url", t.alias("t"), F.explode(F.sequence(first, first + F.lit(size - slide), F.lit(slide))).alias("window_end"))
    timed = ends.withColumn("end_ts", F.timestamp_seconds("window_end")).withWatermark("end_ts", f"{size + delay + lateness} seconds")
    return (timed.groupBy("window_end", "end_ts", "url").agg(F.count("*").alias("views"), F.max("t").alias("seen"))
            .select("window_end", "url", "views", "seen"))


def revise_rankings(path: str, k: int = 5, delay: int = 1, lateness: int = 60) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that ranks the top ``k`` URLs of each window once event time has passed
    its end by ``delay``, as revision 0, and again with the next number whenever late lines change its counts.

    Batch ``n`` writes ``<path>/batch_id=n``: the rankings that it emits and those of the windows still open,
    from which the next batch goes on. A repeated batch overwrites its own folder."""
    root = path.rstrip("/")

    def rank(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = batch.sparkSession.createDataFrame([], RANKED)
            if batch_id:
                before = batch.sparkSession.read.schema(RANKED).parquet(f"{root}/batch_id={batch_id - 1}")
            seen = batch.select("seen").union(before.select("seen")).agg(F.max("seen")).first()[0]
            closed = F.col("window_end") <= F.lit(seen).cast("bigint") - delay
            over = F.col("window_end") <= F.col("seen") - (delay + lateness)
            known = before.where(~over).select("window_end", "url", "views", "revision", F.lit(False).alias("changed"))
            new = top_counts(batch, "window_end", "views", "url", k).select(
                "window_end", "url", "views", F.lit(None).cast("int").alias("revision"), F.lit(True).alias("changed"))
            of_window = Window.partitionBy("window_end")
            counts = (new.union(known).withColumn("revision", F.max("revision").over(of_window))
                      .withColumn("changed", F.max("changed").over(of_window))
                      .groupBy("window_end", "url", "revision", "changed").agg(F.max("views").alias("views")))
            due = closed & (F.col("revision").isNull() | F.col("changed"))
            ranked = top_k(counts, ["window_end"], [F.col("views").desc(), F.col("url")], k).select(
                "window_end", "url", "views", "rank",
                F.when(due, F.coalesce(F.col("revision") + 1, F.lit(0))).otherwise(F.col("revision")).alias("revision"),
                due.alias("emitted"), F.lit(seen).cast("bigint").alias("seen"))
            ranked.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return rank


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """All rankings emitted so far: window_end, revision, url, views, rank."""
    return spark.read.schema(RANKED).parquet(path).where("emitted").select("window_end", "revision", "url", "views", "rank")
