"""Temperature sensors: ingestion, windowed statistics, alerts, changelogs and routing.

``sensor_readings`` rows are ``seq, sensor_id, epoch_ms, temperature`` (``seq`` is the arrival
position). Per-sensor sequences run in ``(epoch_ms, seq)`` order and are cut into one-minute
buckets (:mod:`eventlens.operators.sequence`) so one busy sensor is spread over many tasks.
Temperatures are compared and summed as exact one-decimal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parsing import field, is_decimal_text, is_integer_text, split_fields, strip_control
from eventlens.functions.text import double_text
from eventlens.functions.time import utc_day, utc_text
from eventlens.operators.arrival import with_prior_max
from eventlens.operators.sequence import order_key, with_history, with_previous, with_running_sums
from eventlens.operators.spans import timed_spans
from eventlens.operators.windows import sliding_agg, tumbling_start
from eventlens.sinks.files import write_outputs
from eventlens.sinks.outputs import deliver, new_folder, set_aside
from eventlens.sources.tables import read_table

BUCKET_MS = 60_000  # time buckets per sensor: a hot sensor is spread over one task per active minute
EXACT = "decimal(28,9)"
SUM_EXACT = "decimal(38,9)"


def _bucket(bucket_ms: int = BUCKET_MS) -> Column:
    return F.expr(f"epoch_ms div {int(bucket_ms)}")


def _exact(c: str = "temperature") -> Column:
    return F.col(c).cast(EXACT)


# Ingestion ----------------------------------------------------------------------------------

def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Split ``sensor_id,epoch_seconds,temperature`` messages at commas.

    Each field is stripped of U+0000..U+0020 at both ends. ``valid``: at least 3 fields, a
    non-empty id, an integer time and a finite decimal temperature; further fields are ignored.
    """
    f = split_fields("line", ",")
    parsed = lines.select("*", f.alias("_f"))
    sid, sec, temp = (strip_control(field(F.col("_f"), i)) for i in range(3))
    epoch = F.when(is_integer_text(sec), sec.try_cast("bigint"))
    number = temp.try_cast("double")
    value = F.when(is_decimal_text(temp) & (F.abs(number) < F.lit(float("inf"))), number)
    valid = (F.size("_f") >= 3) & (F.coalesce(sid, F.lit("")) != "") & epoch.isNotNull() & value.isNotNull()
    return parsed.select(*[c for c in lines.columns], sid.alias("sensor_id"), epoch.alias("epoch_s"),
                         value.alias("temperature"), valid.alias("valid"))


def ingest_sensor_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid messages."""
    return (parse_sensor_lines(lines).where("valid")
            .select("msg_offset", "published_at", "sensor_id", "epoch_s", "temperature"))


def sensor_rejects(lines: DataFrame) -> DataFrame:
    """Invalid messages, set aside with their offset."""
    return parse_sensor_lines(lines).where(~F.col("valid")).select("msg_offset", "line")


def sensor_topic_etl(lines: DataFrame) -> DataFrame:
    """Re-publish valid messages as ``SensorReading(id,epoch_seconds,temperature)`` records."""
    r = ingest_sensor_lines(lines)
    value = F.concat(F.lit("SensorReading("), F.col("sensor_id"), F.lit(","), F.col("epoch_s").cast("string"),
                     F.lit(","), double_text(F.col("temperature")), F.lit(")"))
    return r.select("msg_offset", value.alias("value"))


def union_sensor_feeds(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed readings plus parsed topic messages, duplicates kept, tagged by ``source``."""
    a = readings.select(F.lit("readings").alias("source"), "sensor_id", "epoch_ms", "temperature")
    b = ingest_sensor_lines(lines).select(F.lit("lines").alias("source"), "sensor_id",
                                          (F.col("epoch_s") * 1000).alias("epoch_ms"), "temperature")
    return a.unionByName(b)


def time_bucketed(lines: DataFrame) -> DataFrame:
    """Tag every message with the UTC minute of its publish time (``yyyy-MM-dd--HHmm``), the
    folder it is written to."""
    bucket = utc_text(F.unix_seconds("published_at"), date_time_sep="--", time_sep="", seconds=False)
    return lines.select(bucket.alias("bucket"), "msg_offset", "line")


# Routing and side outputs -------------------------------------------------------------------

def sensor_health_merge(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Merge a high-temperature stream (warnings with the temperature) and a low-temperature
    stream (healthy notices without it). NULL temperatures belong to neither."""
    high = F.col("temperature") > threshold
    return readings.where(F.col("temperature").isNotNull()).select(
        "seq", "sensor_id", F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, "high temperature warning").otherwise("healthy").alias("status"))


def temperature_split_select(readings: DataFrame, threshold: float = 30.0,
                             select: Sequence[str] = ("high", "low")) -> DataFrame:
    """Label readings ``high`` (above ``threshold``) or ``low`` and keep the selected labels."""
    labelled = readings.where(F.col("temperature").isNotNull()).withColumn(
        "label", F.when(F.col("temperature") > threshold, "high").otherwise("low"))
    return (labelled.where(F.col("label").isin(list(select)))
            .select("seq", "sensor_id", "epoch_ms", "temperature", "label"))


def _alert_msg() -> Column:
    return F.concat(F.lit("freezing alert for "), F.col("sensor_id"))


def freezing_alert_copy(readings: DataFrame, below: float = 32.0) -> DataFrame:
    """Every reading in the ``main`` output, plus an ``alert`` copy for readings below ``below``;
    both outputs come from one pass."""
    main = F.struct(F.lit("main").alias("output"), F.lit(None).cast("string").alias("msg"))
    alert = F.when(F.col("temperature") < below, F.struct(F.lit("alert").alias("output"), _alert_msg().alias("msg")))
    out = readings.select("seq", "sensor_id", "epoch_ms", "temperature",
                          F.explode(F.filter(F.array(main, alert), lambda x: x.isNotNull())).alias("_o"))
    return out.select("seq", "sensor_id", "epoch_ms", "temperature", "_o.output", "_o.msg")


def freezing_alert_divert(readings: DataFrame, below: float = 42.0) -> DataFrame:
    """Readings below ``below`` leave the main output for the ``alert`` output."""
    cold = F.coalesce(F.col("temperature") < below, F.lit(False))
    return readings.select("seq", "sensor_id", "epoch_ms", "temperature",
                           F.when(cold, "alert").otherwise("main").alias("output"),
                           F.when(cold, _alert_msg()).alias("msg"))


# Running aggregates and changelogs ----------------------------------------------------------

def sensor_running_sum(readings: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Cumulative temperature per sensor, one row per reading (NULL until a temperature)."""
    r = with_running_sums(readings, ["sensor_id"], ["epoch_ms", "seq"],
                          {"running_sum": F.col("temperature").cast(SUM_EXACT)}, _bucket(bucket_ms))
    return r.select("seq", "sensor_id", "epoch_ms", F.col("running_sum").cast("double").alias("running_sum"))


def sensor_running_reduce(readings: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Rolling fold: the first reading passes unchanged; the k-th gives the first time + k - 1
    and its own temperature + 10."""
    r = readings.where(F.col("temperature").isNotNull())
    r = with_history(r, ["sensor_id"], ["epoch_ms", "seq"], _bucket(bucket_ms), sums={"_k": F.lit(1).cast("long")}, first=["epoch_ms"])
    return r.select("seq", "sensor_id", (F.col("first_epoch_ms") + F.col("_k") - 1).alias("epoch_ms"),
                    F.when(F.col("_k") == 1, F.col("temperature")).otherwise(F.col("temperature") + 10.0)
                    .alias("temperature"))


def sensor_continuous_avg(readings: DataFrame, view: str = "sensor_readings_view") -> DataFrame:
    """Average temperature and reading count per sensor, answered by SQL over a view.

    On a streaming input the same text gives a continuously updated result (update mode)."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(
        f"SELECT sensor_id, avg(temperature) AS avg_temperature, count(1) AS readings FROM {view} GROUP BY sensor_id")


def sensor_retract_changelog(readings: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Retraction changelog of the per-sensor average: for each reading, withdraw the previous
    result (except on a sensor's first reading) and add the new one."""
    t = F.col("temperature").cast(SUM_EXACT)
    r = with_running_sums(readings, ["sensor_id"], ["epoch_ms", "seq"], {
        "_s": t, "_c": F.col("temperature").isNotNull().cast("long"), "_r": F.lit(1).cast("long")}, _bucket(bucket_ms))
    prev_s = F.col("_s") - F.coalesce(t, F.lit(0))
    prev_c = F.col("_c") - F.col("temperature").isNotNull().cast("long")
    new = F.struct(F.lit(True).alias("is_add"),
                   F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c")).alias("avg_temperature"),
                   F.col("_r").alias("readings"))
    old = F.when(F.col("_r") > 1, F.struct(F.lit(False).alias("is_add"),
                                           F.when(prev_c > 0, prev_s.cast("double") / prev_c).alias("avg_temperature"),
                                           (F.col("_r") - 1).alias("readings")))
    out = r.select("seq", "sensor_id", F.explode(F.filter(F.array(old, new), lambda x: x.isNotNull())).alias("_e"))
    return out.select("seq", "sensor_id", "_e.is_add", "_e.avg_temperature", "_e.readings")


def latest_temperature(readings: DataFrame) -> DataFrame:
    """Each sensor's last non-NULL temperature in ``(epoch_ms, seq)`` order (an aggregate)."""
    return (readings.where(F.col("temperature").isNotNull()).groupBy("sensor_id")
            .agg(F.max_by("temperature", order_key(["epoch_ms", "seq"])).alias("temperature")))


def sensor_latest_upsert(readings: DataFrame) -> DataFrame:
    """Final content of the ``temperatures`` table: ``sensor, temp``."""
    return latest_temperature(readings).select(F.col("sensor_id").alias("sensor"), F.col("temperature").alias("temp"))


def sensor_kv_hash(readings: DataFrame) -> DataFrame:
    """Final content of the ``sensor_temperature`` hash: ``field, value`` (text)."""
    return latest_temperature(readings).select(F.col("sensor_id").alias("field"),
                                               double_text(F.col("temperature")).alias("value"))


def sensor_documents(readings: DataFrame) -> DataFrame:
    """One all-string document per reading with a temperature; ``doc_id`` is the stable ``seq``."""
    return readings.where(F.col("temperature").isNotNull()).select(
        F.col("seq").cast("string").alias("doc_id"), "sensor_id",
        double_text(F.col("temperature")).alias("temperature"), F.col("epoch_ms").cast("string").alias("ts"))


# Windows ------------------------------------------------------------------------------------

def sensor_window_avg(readings: DataFrame, size: int = 10_000) -> DataFrame:
    """Mean temperature per sensor per tumbling window (epoch ms). Event time must rise: a
    reading whose window has ended by the largest earlier event time (any reading) is late."""
    timed = with_prior_max(readings, "seq", F.col("epoch_ms"), "seen")
    kept = (timed.where(F.col("temperature").isNotNull())
            .withColumn("window_start", tumbling_start(F.col("epoch_ms"), size))
            .where(F.col("seen").isNull() | (F.col("window_start") + size > F.col("seen"))))
    return (kept.groupBy("sensor_id", "window_start")
            .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", "window_start", (F.col("window_start") + size).alias("window_end"),
                    "avg_temperature", "readings"))


def sensor_window_min(readings: DataFrame, size: int = 10_000, slide: int = 5_000, delay: int = 1_000) -> DataFrame:
    """Minimum temperature per sensor in sliding windows with a bounded-delay watermark: a
    window ending at ``e`` accepts a reading while ``e > M - delay + 1`` (``M`` the largest
    earlier event time, the watermark ``M - delay`` closing windows with ``e <= watermark``)."""
    timed = with_prior_max(readings, "seq", F.col("epoch_ms"), "seen")
    mins = sliding_agg(timed, "epoch_ms", ["sensor_id"], size, slide, F.col("temperature"), "min",
                       "min_temperature", lower_bound=F.col("seen") - F.lit(delay - 1))
    return mins.select("sensor_id", (F.col("window_end") - size).alias("window_start"), "window_end", "min_temperature")


def sensor_window_punctuated(readings: DataFrame, marker: str = "sensor_1", size: int = 10_000,
                             slide: int = 5_000, delay: int = 1_000) -> DataFrame:
    """As :func:`sensor_window_min`, but only ``marker`` readings advance event time, to their
    time minus ``delay``; the watermark ``W`` closes windows with ``e <= W + 1``."""
    mark = F.when(F.col("sensor_id") == marker, F.col("epoch_ms") - F.lit(delay))
    timed = with_prior_max(readings, "seq", mark, "mark")
    mins = sliding_agg(timed, "epoch_ms", ["sensor_id"], size, slide, F.col("temperature"), "min",
                       "min_temperature", lower_bound=F.col("mark") + F.lit(1))
    return mins.select("sensor_id", (F.col("window_end") - size).alias("window_start"), "window_end", "min_temperature")


def sensor_hourly_series(readings: DataFrame, step: int = 3_600_000) -> DataFrame:
    """The last temperature of every hour from a sensor's first to its last reading, and the hour's readings.

    A silent hour repeats the hour before it, however long the silence lasts. Readings are first reduced to one row
    per sensor and hour; each of these rows then fills the gap to the next one.
    """
    hours = (readings.where(F.col("temperature").isNotNull()).groupBy("sensor_id", tumbling_start(F.col("epoch_ms"), step).alias("hour"))
             .agg(F.max_by("temperature", order_key(["epoch_ms", "seq"])).alias("temperature"), F.count("*").alias("n")))
    following = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    until = F.coalesce(following - step, F.col("hour"))
    filled = hours.withColumn("until", until).select(
        "sensor_id", "hour", F.explode(F.sequence("hour", "until", F.lit(step).cast("long"))).alias("hour_start"), "temperature", "n")
    return filled.select("sensor_id", "hour_start", "temperature",
                         F.when(F.col("hour_start") == F.col("hour"), F.col("n")).otherwise(0).alias("readings"))


# Alerts -------------------------------------------------------------------------------------

def temperature_jump(readings: DataFrame, threshold: float = 10.0, initial: float | None = None,
                     bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Alert when a reading differs from the sensor's previous reading by more than
    ``threshold`` degrees. The first reading never alerts unless ``initial`` gives it a
    previous value."""
    r = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "seq", "epoch_ms", "temperature")
    p = with_previous(r, ["sensor_id"], ["epoch_ms", "seq"], ["temperature"], _bucket(bucket_ms))
    prev = F.col("prev_temperature")
    if initial is not None:
        prev = F.coalesce(prev, F.lit(float(initial)))
    jump = F.abs(F.col("temperature").cast(EXACT) - prev.cast(EXACT)) > F.lit(threshold).cast(EXACT)
    return p.where(prev.isNotNull() & jump).select("sensor_id", "seq", "epoch_ms", prev.alias("previous_temperature"),
                                                   "temperature")


def temperature_rising(readings: DataFrame, delay_ms: int = 5_000, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Alert when a rise is not followed by a drop within ``delay_ms``.

    A strict rise arms a timer at ``t + delay_ms`` unless one is armed; a strict drop disarms
    it; a reading at the deadline is handled before the timer; firing disarms. So a rise opens a
    span of ``delay_ms``, and an alert is a span that no drop stops. Pending timers fire at the end
    of input.
    """
    r = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "seq", "epoch_ms", "temperature")
    p = with_previous(r, ["sensor_id"], ["epoch_ms", "seq"], ["temperature"], _bucket(bucket_ms))
    t, prev = F.col("temperature").cast(EXACT), F.col("prev_temperature").cast(EXACT)
    armed = timed_spans(p, ["sensor_id"], "epoch_ms", "seq", t > prev, t < prev, delay_ms, bucket_ms).where(~F.col("stopped"))
    return armed.select("sensor_id", F.col("span_start").alias("armed_at"), (F.col("span_start") + delay_ms).alias("fired_at"))


def sensor_alert_digest(readings: DataFrame, jump_threshold: float = 10.0, freezing: float = 32.0,
                        bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per sensor and UTC day: readings, jump alerts, rising alerts (by arming time), freezing
    readings, and the temperature range."""
    day = utc_day(F.col("epoch_ms"), "ms")
    base = readings.withColumn("day", day).groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("temperature") < freezing, 1)).alias("freezing"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    jumps = (temperature_jump(readings, jump_threshold, bucket_ms=bucket_ms).withColumn("day", day)
             .groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("jumps")))
    rising = (temperature_rising(readings, bucket_ms=bucket_ms)
              .withColumn("day", utc_day(F.col("armed_at"), "ms"))
              .groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("rising")))
    out = base.join(jumps, ["sensor_id", "day"], "left").join(rising, ["sensor_id", "day"], "left")
    return out.select("sensor_id", "day", "readings", F.coalesce("jumps", F.lit(0)).cast("long").alias("jumps"),
                      F.coalesce("rising", F.lit(0)).cast("long").alias("rising"), "freezing",
                      "min_temperature", "max_temperature")


# Jobs ----------------------------------------------------------------------------------------

def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def ingest_sensor_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings; invalid messages are set aside with their offset."""
    return (set_aside(parse_sensor_lines(_lines(spark, folder)), "sensor-lines", out)
            .select("msg_offset", "published_at", "sensor_id", "epoch_s", "temperature"))


def sensor_topic_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_topic_etl(_lines(spark, folder))


def union_sensor_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_sensor_feeds(_readings(spark, folder), _lines(spark, folder))


def time_bucketed_files_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the messages as text, one folder per minute, and return them with their folder."""
    tagged = time_bucketed(_lines(spark, folder))
    write_outputs(tagged.select("bucket", "line").repartition("bucket"), "bucket", out or new_folder(tagged, "minutes"), "text")
    return tagged


def sensor_health_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_health_merge(_readings(spark, folder))


def temperature_split_select_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return deliver(temperature_split_select(_readings(spark, folder)), "label", "temperature-labels", out)


def freezing_alert_copy_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return deliver(freezing_alert_copy(_readings(spark, folder)), "output", "freezing-copies", out)


def freezing_alert_divert_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return deliver(freezing_alert_divert(_readings(spark, folder)), "output", "freezing-diverted", out)


def sensor_running_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_running_sum(_readings(spark, folder))


def sensor_running_reduce_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_running_reduce(_readings(spark, folder))


def sensor_retract_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_retract_changelog(_readings(spark, folder))


def sensor_latest_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_latest_upsert(_readings(spark, folder))


def sensor_kv_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_kv_hash(_readings(spark, folder))


def sensor_document_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_documents(_readings(spark, folder))


def sensor_hourly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_hourly_series(_readings(spark, folder))


def sensor_window_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_window_avg(_readings(spark, folder))


def sensor_window_min_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_window_min(_readings(spark, folder))


def sensor_window_punctuated_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_window_punctuated(_readings(spark, folder))


def temperature_jump_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_jump(_readings(spark, folder))


def temperature_rising_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_rising(_readings(spark, folder))


def sensor_alert_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_alert_digest(_readings(spark, folder))
