"""Login security: repeated failures, failure bursts, failure patterns and daily risk.

Events of a user are taken in ``(epoch_s, seq)`` order; ``seq`` is the arrival position and
breaks ties. A failure is an event of type exactly ``'fail'``; anything else is a non-failure
and breaks a run of failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.sequence import order_key, with_history, with_previous
from eventlens.operators.spans import timed_spans
from eventlens.sources.tables import read_table

BUCKET_SECONDS = 60  # time buckets per user: a hot user is spread over one task per active minute


def _bucket(bucket_seconds: int) -> Column:
    return F.expr(f"epoch_s div {int(bucket_seconds)}")


def _with_previous_event(events: DataFrame, bucket_seconds: int) -> DataFrame:
    base = events.select("user_id", "seq", "epoch_s", (F.col("event_type") == "fail").alias("is_fail"))
    return with_previous(base, ["user_id"], ["epoch_s", "seq"], ["is_fail", "epoch_s", "seq"],
                         _bucket(bucket_seconds))


def login_fail_consecutive(events: DataFrame, within: int = 2, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Alert when a failure directly follows a failure of the same user and
    ``epoch_s < earlier epoch_s + within``. Three quick failures give two alerts."""
    p = _with_previous_event(events, bucket_seconds)
    hit = F.col("is_fail") & F.col("prev_is_fail") & (F.col("epoch_s") < F.col("prev_epoch_s") + within)
    return p.where(hit).select(
        "user_id", F.col("prev_seq").alias("first_seq"), F.col("prev_epoch_s").alias("first_fail_time"),
        F.col("seq").alias("last_seq"), F.col("epoch_s").alias("last_fail_time"),
        F.lit(f"login fail in {within} seconds.").alias("msg"))


def login_fail_pattern(events: DataFrame, within: int = 3, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Pattern ``fail`` directly followed by ``fail`` within ``within`` seconds (strict bound);
    overlapping matches are all reported."""
    p = _with_previous_event(events, bucket_seconds)
    hit = F.col("is_fail") & F.col("prev_is_fail") & (F.col("epoch_s") - F.col("prev_epoch_s") < within)
    return p.where(hit).select(
        "user_id", F.col("prev_seq").alias("first_seq"), F.col("prev_epoch_s").alias("first_fail_time"),
        F.col("seq").alias("second_seq"), F.col("epoch_s").alias("second_fail_time"))


def login_takeovers(events: DataFrame, within: int = 2, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Successes directly after an unbroken run of failures of which two neighbours are less than
    ``within`` seconds apart: a guessed password. Any other event ends a run without a row.

    Each event that is no failure closes a run, so the count of such events before it numbers the
    run, and one aggregate over the runs finds both its failures and what closed it.
    """
    closes = (F.col("event_type") != "fail").cast("long")
    order = ["epoch_s", "seq"]
    runs = with_history(events, ["user_id"], order, _bucket(bucket_seconds), previous=["event_type", "epoch_s"], sums={"closed": closes})
    fail, success = F.col("event_type") == "fail", F.col("event_type") == "success"
    rapid = fail & (F.col("prev_event_type") == "fail") & (F.col("epoch_s") - F.col("prev_epoch_s") < within)
    found = runs.groupBy("user_id", (F.col("closed") - closes).alias("run")).agg(
        F.max(F.when(success, F.col("seq"))).alias("success_seq"), F.max(F.when(success, F.col("epoch_s"))).alias("success_time"),
        F.max(F.when(success, F.col("ip"))).alias("ip"), F.count(F.when(fail, 1)).alias("fails"),
        F.min(F.when(fail, F.col("epoch_s"))).alias("first_fail_time"),
        F.max(F.when(fail, F.col("epoch_s"))).alias("last_fail_time"), F.max(rapid).alias("rapid"))
    return found.where("rapid and success_seq is not null").select(
        "success_seq", "user_id", "success_time", "ip", "fails", "first_fail_time", "last_fail_time")


def login_fail_burst(events: DataFrame, min_fails: int = 2, span: int = 2,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Bursts of failures: a failure outside any open burst opens one over ``[t, t + span]``;
    failures inside join it; a non-failure inside cancels it. Closed, uncancelled bursts with
    at least ``min_fails`` failures are reported."""
    is_fail = F.col("event_type") == "fail"
    bursts = timed_spans(events, ["user_id"], "epoch_s", "seq", is_fail, ~is_fail, span, bucket_seconds)
    return bursts.where(~F.col("stopped") & (F.col("span_events") >= min_fails)).select(
        "user_id", F.col("span_start_id").alias("first_seq"), F.col("span_start").alias("first_fail_time"),
        F.col("span_last").alias("last_fail_time"), F.col("span_events").alias("fails"))


def login_risk_daily(events: DataFrame, within: int = 2, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per user and UTC day: attempts, failures, successes, distinct IPs and
    consecutive-failure alerts (dated by the later failure)."""
    daily = events.withColumn("day", utc_day(F.col("epoch_s"))).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "fail", 1)).alias("fails"),
        F.count(F.when(F.col("event_type") == "success", 1)).alias("successes"),
        F.countDistinct("ip").alias("distinct_ips"))
    alerts = (login_fail_consecutive(events, within, bucket_seconds)
              .withColumn("day", utc_day(F.col("last_fail_time")))
              .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("alerts")))
    return (daily.join(alerts, ["user_id", "day"], "left")
            .select("user_id", "day", "events", "fails", "successes", "distinct_ips",
                    F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))


def password_spraying(events: DataFrame, gap: int = 3600, min_users: int = 3, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Addresses that fail on at least ``min_users`` accounts in one run, and how many of these they entered.

    A run of an address lasts while each failure comes at most ``gap`` seconds after the one before.
    An account counts as entered if a success follows its first failure in the run, at most ``gap``
    seconds after the run's last failure. Runs lie further apart than that, so each success belongs to
    the run that began last, and it is in time if the address failed at most ``gap`` seconds before it.
    """
    order, bucket = ["epoch_s", "seq"], _bucket(bucket_seconds)
    events = events.where(F.col("ip").isNotNull()).select("ip", "user_id", *order, "event_type")
    fails = with_previous(events.where("event_type = 'fail'"), ["ip"], order, ["epoch_s"], bucket)
    opens = F.coalesce(F.col("epoch_s") - F.col("prev_epoch_s") > gap, F.lit(True)).cast("long")
    both = (fails.select("ip", "user_id", *order, F.col("epoch_s").alias("fail_time"), opens.alias("opens"))
            .union(events.where("event_type = 'success'").select("ip", "user_id", *order, F.lit(None).cast("long"), F.lit(0).cast("long"))))
    # A failure's own time comes back as latest_fail_time, so failures are told apart by fail_time.
    runs = with_history(both, ["ip"], order, bucket, sums={"run": F.col("opens")}, latest=["fail_time"])
    place, failed = order_key(order), F.col("fail_time").isNotNull()
    in_time = ~failed & (F.col("epoch_s") - F.col("latest_fail_time") <= gap)
    accounts = runs.groupBy("ip", "run", "user_id").agg(
        F.min("fail_time").alias("first"), F.max("fail_time").alias("last"), F.count("fail_time").alias("fails"),
        F.min(F.when(failed, place)).alias("failed_at"), F.max(F.when(in_time, place)).alias("entered_at"))
    found = accounts.where("fails > 0").groupBy("ip", "run").agg(
        F.min("first").alias("first_fail_time"), F.max("last").alias("last_fail_time"), F.sum("fails").alias("fails"),
        F.count("user_id").alias("users"), F.count_if(F.col("user_id").isNotNull() & (F.col("entered_at") > F.col("failed_at"))).alias("entered"))
    return found.where(F.col("users") >= min_users).drop("run")


# Jobs ----------------------------------------------------------------------------------------

def login_fail_consecutive_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_fail_consecutive(read_table(spark, folder, "login_events"))


def login_fail_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_fail_pattern(read_table(spark, folder, "login_events"))


def login_takeovers_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_takeovers(read_table(spark, folder, "login_events"))


def login_fail_burst_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_fail_burst(read_table(spark, folder, "login_events"))


def login_risk_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_risk_daily(read_table(spark, folder, "login_events"))


def password_spraying_job(spark: SparkSession, folder: str) -> DataFrame:
    return password_spraying(read_table(spark, folder, "login_events"))
