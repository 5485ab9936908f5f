"""Web-server and CDN logs: ingestion of raw lines, request counts, hot URLs, CDN traffic.

Raw lines carry an arrival position (``line_id``, a topic offset). Late lines are judged the way
a bounded-delay watermark would judge them when the lines are consumed in that order: a line
counts in a window only while the window is still open given the largest event time that
arrived before it (:func:`eventlens.operators.arrival.with_prior_max`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import field, is_integer_text, split_fields
from eventlens.functions.time import parse_utc
from eventlens.operators.arrival import with_prior_max
from eventlens.operators.ranking import top_k
from eventlens.operators.sequence import with_running_sums
from eventlens.operators.windows import sliding_count, tumbling_start
from eventlens.sinks.outputs import set_aside
from eventlens.sources.tables import read_table

ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
CDN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ORDER_BUCKET = 1 << 16  # arrival positions per bucket when numbering rows of a key


# Access log --------------------------------------------------------------------------------

def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Split ``ip user - time zone method url`` lines at single spaces.

    Returns every line with its typed fields and a ``valid`` flag: at least 7 fields and a real
    ``dd/MM/yyyy:HH:mm:ss`` time in field 3, read as UTC (the zone field is ignored).
    """
    f = split_fields("line", " ")
    parsed = lines.select("line_id", "line", f.alias("_f"))
    ts = parse_utc(field(F.col("_f"), 3), ACCESS_TIME_PATTERN)
    return parsed.select(
        "line_id", "line",
        field(F.col("_f"), 0).alias("ip"), field(F.col("_f"), 1).alias("user_id"),
        ts.alias("ts"), field(F.col("_f"), 5).alias("method"), field(F.col("_f"), 6).alias("url"),
        ((F.size("_f") >= 7) & ts.isNotNull()).alias("valid"))


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Typed request events of the valid lines: ``line_id, ip, user_id, ts, method, url``."""
    return (parse_access_lines(lines).where("valid")
            .select("line_id", "ip", "user_id", "ts", "method", "url"))


def access_rejects(lines: DataFrame) -> DataFrame:
    """The invalid lines, set aside with their ``line_id``."""
    return parse_access_lines(lines).where(~F.col("valid")).select("line_id", "line")


def url_view_counts(requests: DataFrame, size: int = 600, slide: int = 5, delay: int = 1,
                    lateness: int = 60) -> DataFrame:
    """Requests per URL in sliding windows, dropping lines that arrive after their window closed.

    A window ending at ``e`` accepts a line while ``e > M - (delay + lateness)``, where ``M`` is
    the largest event time of earlier lines.
    """
    timed = requests.select("line_id", "url", F.unix_seconds("ts").alias("t"))
    timed = with_prior_max(timed, "line_id", F.col("t"), "seen")
    counts = sliding_count(timed, "t", ["url"], size, slide,
                           lower_bound=F.col("seen") - F.lit(delay + lateness), out_col="views")
    return counts.select("window_end", "url", "views")


def hot_urls(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` URLs per window; ties go to the URL smaller in code-point order."""
    ranked = top_k(counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], k)
    return ranked.select("window_end", "url", "views", "rank")


# CDN log -----------------------------------------------------------------------------------

def parse_cdn_lines(lines: DataFrame) -> DataFrame:
    """Split ``vendor country level time ip domain traffic`` lines at tabs.

    ``valid``: at least 7 fields, a real ``yyyy-MM-dd HH:mm:ss`` time (UTC) in field 3 and a
    decimal integer traffic in field 6.
    """
    f = split_fields("line", "\t")
    parsed = lines.select("line_id", "line", f.alias("_f"))
    ts = parse_utc(field(F.col("_f"), 3), CDN_TIME_PATTERN)
    traffic_text = field(F.col("_f"), 6)
    traffic = F.when(is_integer_text(traffic_text), traffic_text.try_cast("bigint"))
    return parsed.select(
        "line_id", "line", field(F.col("_f"), 2).alias("level"), ts.alias("ts"),
        field(F.col("_f"), 5).alias("domain"), traffic.alias("traffic"),
        ((F.size("_f") >= 7) & ts.isNotNull() & traffic.isNotNull()).alias("valid"))


def ingest_cdn_log(lines: DataFrame, level: str = "E") -> DataFrame:
    """Valid lines of one level (exactly ``'E'`` by default): ``line_id, ts, domain, traffic``."""
    return (parse_cdn_lines(lines).where(F.col("valid") & (F.col("level") == level))
            .select("line_id", "ts", "domain", "traffic"))


def cdn_rejects(lines: DataFrame) -> DataFrame:
    """Invalid CDN lines, set aside with their ``line_id``."""
    return parse_cdn_lines(lines).where(~F.col("valid")).select("line_id", "line")


def cdn_traffic(events: DataFrame, size: int = 60, delay_ms: int = 3500) -> DataFrame:
    """Traffic per domain per tumbling window, with the window's latest event time.

    A row is late when its window end is at or below the watermark ``M - delay`` (``M`` the
    largest earlier event time); on whole seconds a 3.5 s delay drops ends ``<= M - 4``.
    """
    delay = -(-delay_ms // 1000)
    timed = events.select("line_id", "domain", "traffic", F.unix_seconds("ts").alias("t"))
    timed = with_prior_max(timed, "line_id", F.col("t"), "seen")
    start = tumbling_start(F.col("t"), size)
    kept = timed.withColumn("window_start", start).where(
        F.col("seen").isNull() | (F.col("window_start") + size > F.col("seen") - delay))
    return (kept.groupBy("domain", "window_start").agg(
        F.sum("traffic").alias("traffic"), F.max("t").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"))
        .select("domain", "window_start", (F.col("window_start") + size).alias("window_end"),
                "traffic", "last_event_time", "events"))


def count_window_avg(events: DataFrame, key: str, order_col: str, value: str, n: int = 2,
                     bucket: Column | None = None) -> DataFrame:
    """Integer mean of every ``n`` consecutive rows of a key; an incomplete last group emits
    nothing. Returns ``key, group_no, avg_<value>``.

    Rows are numbered per key with a bucketed running count, so a hot key is numbered by many
    tasks; the groups are then ordinary aggregates.
    """
    bucket = bucket if bucket is not None else F.expr(f"`{order_col}` div {ORDER_BUCKET}")
    numbered = with_running_sums(events, [key], [order_col], {"_n": F.lit(1).cast("long")}, bucket)
    grouped = numbered.withColumn("group_no", F.expr(f"(_n - 1) div {n} + 1"))
    return (grouped.groupBy(key, "group_no").agg(F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"))
            .where(F.col("_c") == n)
            .select(key, "group_no", F.expr(f"_s div {n}").alias(f"avg_{value}")))


def cdn_domain_hourly_top(events: DataFrame, k: int = 3, size: int = 3600) -> DataFrame:
    """Top ``k`` domains by traffic per tumbling hour; ties go to the smaller domain."""
    per = (events.withColumn("window_start", tumbling_start(F.unix_seconds("ts"), size))
           .groupBy("window_start", "domain").agg(F.sum("traffic").alias("traffic")))
    ranked = top_k(per, ["window_start"], [F.col("traffic").desc(), F.col("domain").asc()], k)
    return ranked.select("window_start", "domain", "traffic", "rank")


def cdn_traffic_anomalies(events: DataFrame, factor: int = 2, size: int = 3600, day: int = 86400) -> DataFrame:
    """Hours in which a domain's traffic is more than ``factor`` times what is usual at that time of day.

    Usual is the median of the same hour on the three days before, where silence counts as 0. Hours
    without three full days of log before them are not judged. Each hourly sum is also dealt to the
    three later hours that it is a measure for, so one aggregate brings an hour and its past together.
    """
    hourly = (events.withColumn("hour", tumbling_start(F.unix_seconds("ts"), size))
              .groupBy("domain", "hour").agg(F.sum("traffic").alias("sum")))
    dealt = hourly.select("domain", "hour", "sum", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("days"))
    past = [F.coalesce(F.sum(F.when(F.col("days") == n, F.col("sum"))), F.lit(0)) for n in (1, 2, 3)]
    hours = dealt.groupBy("domain", (F.col("hour") + F.col("days") * day).alias("window_start")).agg(
        F.sum(F.when(F.col("days") == 0, F.col("sum"))).alias("traffic"), F.sort_array(F.array(*past))[1].alias("usual"))
    judged_from = events.agg(tumbling_start(F.min(F.unix_seconds("ts")), size) + 3 * day).scalar()
    return hours.where((F.col("traffic") > 0) & (F.col("traffic") > factor * F.col("usual")) & (F.col("window_start") >= judged_from)).select(
        "domain", "window_start", "traffic", "usual")


# Jobs ----------------------------------------------------------------------------------------

def ingest_access_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed requests to a table, invalid lines next to it, and return the requests."""
    return (set_aside(parse_access_lines(read_table(spark, folder, "access_lines")), "access-log", out)
            .select("line_id", "ip", "user_id", "ts", "method", "url"))


def url_view_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return url_view_counts(ingest_access_log(read_table(spark, folder, "access_lines")))


def hot_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_urls(url_view_counts_job(spark, folder))


def _cdn_events(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_cdn_log(read_table(spark, folder, "cdn_lines"))


def ingest_cdn_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Error-level events; invalid lines are set aside with their line id."""
    parsed = parse_cdn_lines(read_table(spark, folder, "cdn_lines"))
    return set_aside(parsed.where("not valid or level = 'E'"), "cdn-log", out).select("line_id", "ts", "domain", "traffic")


def cdn_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return cdn_traffic(_cdn_events(spark, folder))


def cdn_count_window_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_window_avg(_cdn_events(spark, folder), "domain", "line_id", "traffic", 2)


def cdn_domain_hourly_top_job(spark: SparkSession, folder: str) -> DataFrame:
    return cdn_domain_hourly_top(_cdn_events(spark, folder))


def cdn_traffic_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return cdn_traffic_anomalies(_cdn_events(spark, folder))
