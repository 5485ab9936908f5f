"""Windowed streaming aggregations: watermarked windows, exploded window ends for fine
slides, per-batch rankings of closed windows, SQL on a streaming view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_k


# Hot items ------------------------------------------------------------------------------------

def item_window_counts_stream(views: DataFrame, delay: str = "2 hours", size: str = "1 hour",
                              slide: str = "5 minutes") -> DataFrame:
    """Views per item and sliding window; each window is emitted once, when the watermark
    (largest event time minus ``delay``) passes its end. ``views`` needs ``epoch_s``."""
    timed = views.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", delay)
    counts = timed.groupBy(F.window("ts", size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.unix_seconds(F.col("w.end")).alias("window_end"), "item_id", "views")


def rank_each_batch(k: int, write: Callable[[DataFrame, int], None], max_window_end: int | None = None,
                    key_col: str = "item_id", count_col: str = "views") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function ranking the closed windows of a batch of window counts
    (top ``k`` by ``count_col``, ties to the smaller key) and passing the ranking to ``write``.
    Every key of a window arrives in the batch that closes it, so the ranking is final.
    ``max_window_end`` drops windows at or after an end-of-input marker."""

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = batch if max_window_end is None else batch.where(F.col("window_end") < max_window_end)
        ranked = top_k(counts, ["window_end"], [F.col(count_col).desc(), F.col(key_col).asc()], k)
        write(ranked.select("window_end", key_col, count_col, "rank"), batch_id)

    return run


# Fine sliding windows on streams ---------------------------------------------------------------

def sliding_count_stream(stream: DataFrame, time_col: str, keys: list[str], size: int, slide: int, delay: int,
                         out_col: str = "count", unit: str = "s") -> DataFrame:
    """Counts per key and sliding window of a stream, without one projection per window.

    Each row is expanded to the window ends it falls in, the watermark is kept on the window
    end with a delay of ``size + delay`` (so a window closes once event time passes its end by
    ``delay``, in effect rounded to whole slides), and rows are counted per key and window end.
    In append mode each window is emitted once, when it closes. ``time_col`` holds epoch
    seconds (``unit='s'``) or milliseconds (``'ms'``); sizes are in the same unit.
    """
    t = F.col(time_col)
    first = t - F.pmod(t, F.lit(slide)) + F.lit(slide)
    ends = stream.select(*keys, F.explode(F.sequence(first, first + F.lit(size - slide), F.lit(slide))).alias("window_end"))
    to_ts = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    per_second = 1 if unit == "s" else 1000
    timed = ends.withColumn("end_ts", to_ts("window_end")).withWatermark(
        "end_ts", f"{(size + delay) * 1000 // per_second} milliseconds")
    counts = timed.groupBy(*keys, "window_end", "end_ts").agg(F.count(F.lit(1)).alias(out_col))
    return counts.select(*keys, "window_end", out_col)


def url_view_counts_stream(requests: DataFrame, size: int = 600, slide: int = 5, delay: int = 61) -> DataFrame:
    """Requests per URL in 10 min windows sliding by 5 s, each emitted when it closes."""
    timed = requests.select("url", F.unix_seconds("ts").alias("t"))
    return sliding_count_stream(timed, "t", ["url"], size, slide, delay, "views")


def marketing_by_channel_stream(events: DataFrame, size: int = 3_600_000, slide: int = 10_000,
                                delay: int = 0) -> DataFrame:
    """Marketing events per channel and behaviour in 1 h windows sliding by 10 s (epoch ms)."""
    rows = events.where((F.col("behavior") != "UNINSTALL") & F.col("channel").isNotNull())
    counts = sliding_count_stream(rows, "epoch_ms", ["channel", "behavior"], size, slide, delay, "events", "ms")
    return counts.select((F.col("window_end") - size).alias("window_start"), "window_end", "channel", "behavior",
                         "events")


# Windows on built-in streaming aggregation ----------------------------------------------------

def sensor_window_min_stream(readings: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                             delay: str = "1 second") -> DataFrame:
    """Minimum temperature per sensor and sliding window, with a bounded-delay watermark."""
    timed = readings.withColumn("ts", F.timestamp_millis("epoch_ms")).withWatermark("ts", delay)
    # Readings without a temperature still advance event time; windows holding only such
    # readings are dropped after the aggregation.
    mins = (timed.groupBy("sensor_id", F.window("ts", size, slide).alias("w"))
            .agg(F.min("temperature").alias("min_temperature")).where(F.col("min_temperature").isNotNull()))
    return mins.select("sensor_id", F.unix_millis(F.col("w.start")).alias("window_start"),
                       F.unix_millis(F.col("w.end")).alias("window_end"), "min_temperature")


def cdn_traffic_stream(events: DataFrame, size: str = "60 seconds", delay: str = "3500 milliseconds") -> DataFrame:
    """Error traffic per domain and tumbling minute with the window's latest event time."""
    timed = events.withWatermark("ts", delay)
    agg = timed.groupBy("domain", F.window("ts", size).alias("w")).agg(
        F.sum("traffic").alias("traffic"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"))
    return agg.select("domain", F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.unix_seconds(F.col("w.end")).alias("window_end"), "traffic",
                      F.unix_seconds("last").alias("last_event_time"), "events")


def unique_visitors_stream(views: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Distinct visitors per tumbling hour: a distinct (hour, user) aggregation chained into a
    count per hour, both closed by the watermark (no distinct-count state over raw rows)."""
    timed = views.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", delay)
    pairs = timed.groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    hours = pairs.groupBy("w").agg(F.count("user_id").alias("visitors"))
    return hours.select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                        F.unix_seconds(F.col("w.end")).alias("window_end"), "visitors")


# Continuous SQL and text ------------------------------------------------------------------------

def continuous_avg_stream(readings: DataFrame, view: str = "sensor_readings_stream") -> DataFrame:
    """SQL over a streaming view: per-sensor average and count, to be run in update mode."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(
        f"SELECT sensor_id, avg(temperature) AS avg_temperature, count(1) AS readings FROM {view} GROUP BY sensor_id")


def windowed_word_count_stream(lines: DataFrame, size: str = "10 seconds", delay: str = "10 seconds",
                               time_col: str = "received_at") -> DataFrame:
    """Word counts per tumbling window of receive time, emitted once each window closes."""
    from eventlens.plans.basics import windowed_word_count

    return windowed_word_count(lines.withWatermark(time_col, delay), time_col, size)


def punctuated_window_min_stream(readings: DataFrame, marker: str = "sensor_1", size: str = "10 seconds",
                                 slide: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Sliding-window minimums where only ``marker`` readings advance event time.

    Marker readings carry a watermark of ``delay``; the others carry one so far behind that it
    never leads. The query must run with ``spark.sql.streaming.multipleWatermarkPolicy=max``, so
    the global watermark follows the marker stream."""
    timed = readings.withColumn("ts", F.timestamp_millis("epoch_ms"))
    marks = timed.where(F.col("sensor_id") == marker).withWatermark("ts", delay)
    others = timed.where((F.col("sensor_id") != marker) | F.col("sensor_id").isNull()).withWatermark("ts", "3650 days")
    both = marks.unionByName(others)
    mins = (both.groupBy("sensor_id", F.window("ts", size, slide).alias("w"))
            .agg(F.min("temperature").alias("min_temperature")).where(F.col("min_temperature").isNotNull()))
    return mins.select("sensor_id", F.unix_millis(F.col("w.start")).alias("window_start"),
                       F.unix_millis(F.col("w.end")).alias("window_end"), "min_temperature")



def sensor_window_avg_stream(readings: DataFrame, size: str = "10 seconds", delay: str = "1 millisecond") -> DataFrame:
    """Mean temperature per sensor and tumbling window for input whose event time rises; the
    1 ms delay keeps a reading whose time equals the watermark."""
    timed = readings.withColumn("ts", F.timestamp_millis("epoch_ms")).withWatermark("ts", delay)
    agg = (timed.groupBy("sensor_id", F.window("ts", size).alias("w"))
           .agg(F.avg("temperature").alias("avg_temperature"), F.count("temperature").alias("readings"))
           .where(F.col("readings") > 0))
    return agg.select("sensor_id", F.unix_millis(F.col("w.start")).alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end"), "avg_temperature", "readings")


def page_views_stream(views: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Views per tumbling hour, each hour emitted once it closes."""
    timed = views.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", delay)
    agg = timed.groupBy(F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views"))
    return agg.select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.unix_seconds(F.col("w.end")).alias("window_end"), "views")



PASSING_CLICKS = "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT, msg STRING"


def capped_province_counts_stream(spark, passing_folder: str, size: int = 3600, slide: int = 5,
                                  delay: int = 0) -> DataFrame:
    """Second stage of the capped click counts: read the passing clicks that a click-cap stream
    commits per micro-batch (``tagged_batch_writer(passing_folder, "output")``) and count them
    per province in sliding windows. The two stages are separate queries joined by files, so
    the cap state and the window state are kept apart and each scales on its own."""
    passing = spark.readStream.schema(PASSING_CLICKS).parquet(f"{passing_folder.rstrip('/')}/*/output=pass")
    counts = sliding_count_stream(passing, "epoch_s", ["province"], size, slide, delay, "clicks")
    return counts.select((F.col("window_end") - size).alias("window_start"), "window_end", "province", "clicks")
