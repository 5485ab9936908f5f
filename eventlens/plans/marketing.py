"""App marketing and ad clicks: channel counts, click-fraud cap, clicks per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.arrival import with_prior_max
from eventlens.operators.ranking import top_k
from eventlens.operators.sequence import with_history
from eventlens.operators.windows import sliding_count
from eventlens.sinks.outputs import deliver
from eventlens.sources.tables import read_table

HOUR_MS = 3_600_000


def marketing_events(app_marketing: DataFrame) -> DataFrame:
    """Events whose behavior is not exactly ``'UNINSTALL'``."""
    return app_marketing.where(F.col("behavior") != "UNINSTALL")


def marketing_by_channel(events: DataFrame, size: int = HOUR_MS, slide: int = 10_000) -> DataFrame:
    """Events per channel and behavior in sliding windows (epoch ms); NULL channels skipped."""
    counts = sliding_count(events.where(F.col("channel").isNotNull()), "epoch_ms", ["channel", "behavior"],
                           size, slide, out_col="events")
    return counts.select((F.col("window_end") - size).alias("window_start"), "window_end",
                         "channel", "behavior", "events")


def marketing_total(events: DataFrame, size: int = HOUR_MS, slide: int = 10_000) -> DataFrame:
    """All events in sliding windows, labelled ``'app marketing'`` / ``'total'``.

    There is no key: the work after the partial count is one row per pane of the time span.
    """
    counts = sliding_count(events, "epoch_ms", [], size, slide, out_col="events")
    return counts.select((F.col("window_end") - size).alias("window_start"), "window_end",
                         F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior"), "events")


def channel_install_funnel(app_marketing: DataFrame) -> DataFrame:
    """Per channel and UTC day: clicks, downloads, installs, uninstalls and installs per click.
    Events without a channel are left out."""
    kinds = {"clicks": "CLICK", "downloads": "DOWNLOAD", "installs": "INSTALL", "uninstalls": "UNINSTALL"}
    counted = (app_marketing.where(F.col("channel").isNotNull())
               .withColumn("day", utc_day(F.col("epoch_ms"), "ms")).groupBy("channel", "day")
               .agg(*[F.count(F.when(F.col("behavior") == v, 1)).alias(k) for k, v in kinds.items()]))
    return counted.select("channel", "day", *kinds,
                          F.when(F.col("clicks") > 0, F.col("installs") / F.col("clicks")).alias("install_rate"))


def install_attribution(app_marketing: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """Installs per UTC day, channel of the user's last click before the install, and own channel.

    A click at the same millisecond counts, however old the last click is; of several clicks at one time, the
    smaller channel gets the credit. Without any click the credited channel is NULL. Clicks and installs of a user
    are walked together in time buckets, so a busy user is spread over tasks.
    """
    clicks = (app_marketing.where("behavior = 'CLICK' and channel is not null").groupBy("user_id", "epoch_ms")
              .agg(F.min("channel").alias("click_channel")))
    installs = app_marketing.where("behavior = 'INSTALL'").groupBy("user_id", "epoch_ms", "channel").agg(F.count("*").alias("installs"))
    both = (clicks.select("user_id", "epoch_ms", F.lit(0).cast("long").alias("kind"), "click_channel",
                          F.lit(None).cast("string").alias("install_channel"), F.lit(None).cast("long").alias("installs"))
            .union(installs.select("user_id", "epoch_ms", F.lit(1), F.lit(None), "channel", "installs")))
    walked = with_history(both, ["user_id"], ["epoch_ms", "kind"], F.expr(f"epoch_ms div {int(bucket_ms)}"), latest=["click_channel"])
    return (walked.where("kind = 1").groupBy(utc_day(F.col("epoch_ms"), "ms").alias("day"),
                                             F.col("latest_click_channel").alias("click_channel"), "install_channel")
            .agg(F.sum("installs").alias("installs")))


def click_cap(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """Number each user's clicks per ad and UTC day in ``(epoch_s, seq)`` order and tag them.

    ``output`` is ``'pass'`` for clicks 1..cap and ``'blacklist'`` for click cap+1, the one that
    raises the warning; later clicks are dropped. Only cap+1 rows per group survive the map
    side of the shuffle, so a click bot's group stays small.
    """
    with_day = clicks.withColumn("day", utc_day(F.col("epoch_s")))
    numbered = top_k(with_day, ["user_id", "ad_id", "day"], [F.col("epoch_s"), F.col("seq")],
                     cap + 1, rank_col="click_no")
    return numbered.withColumn("output", F.when(F.col("click_no") <= cap, "pass").otherwise("blacklist"))


def click_cap_filter(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """Clicks that pass the daily cap, unchanged."""
    return (click_cap(clicks, cap).where(F.col("output") == "pass")
            .select("seq", "user_id", "ad_id", "province", "city", "epoch_s"))


def click_blacklist(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """One warning per user, ad and day, on the first click over the cap."""
    return _warnings(click_cap(clicks, cap), cap)


def _warnings(capped: DataFrame, cap: int = 100) -> DataFrame:
    return (capped.where(F.col("output") == "blacklist")
            .select("user_id", "ad_id", "day", "seq", "epoch_s",
                    F.lit(f"Click over {cap} times today.").alias("msg")))


def ad_bot_suspects(clicks: DataFrame, cap: int = 100, min_days: int = 2) -> DataFrame:
    """Users who pass the daily click cap on one ad on at least ``min_days`` UTC days: the
    repeat offenders among the blacklist warnings, with their first and last such day."""
    warned = click_blacklist(clicks, cap)
    return (warned.groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("days_over_cap"),
                                                   F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where(F.col("days_over_cap") >= min_days))


def ad_clicks_by_province(clicks: DataFrame, cap: int = 100, size: int = 3600, slide: int = 5) -> DataFrame:
    """Capped clicks per province in sliding windows; event time must rise (no delay).

    The watermark is the largest event time of all earlier clicks (capped or not), so it is
    computed before the cap; a window ending at ``e`` accepts a click while ``e > M``.
    """
    return _province_counts(click_cap(with_prior_max(clicks, "seq", F.col("epoch_s"), "seen"), cap), size, slide)


def _province_counts(capped: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    passing = capped.where(F.col("output") == "pass")
    counts = sliding_count(passing, "epoch_s", ["province"], size, slide,
                           lower_bound=F.col("seen"), out_col="clicks")
    return counts.select((F.col("window_end") - size).alias("window_start"), "window_end", "province", "clicks")


# Jobs ----------------------------------------------------------------------------------------

def marketing_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_by_channel(marketing_events(read_table(spark, folder, "app_marketing")))


def marketing_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_total(marketing_events(read_table(spark, folder, "app_marketing")))


def channel_install_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_install_funnel(read_table(spark, folder, "app_marketing"))


def install_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return install_attribution(read_table(spark, folder, "app_marketing"))


def click_cap_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return click_cap_filter(read_table(spark, folder, "ad_clicks"))


def click_blacklist_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Warnings, written next to the passing clicks."""
    return _warnings(deliver(click_cap(read_table(spark, folder, "ad_clicks")), "output", "capped-clicks", out))


def ad_bot_suspects_job(spark: SparkSession, folder: str) -> DataFrame:
    return ad_bot_suspects(read_table(spark, folder, "ad_clicks"))


def ad_clicks_by_province_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Counts of the passing clicks, which are written next to the blacklist warnings."""
    timed = with_prior_max(read_table(spark, folder, "ad_clicks"), "seq", F.col("epoch_s"), "seen")
    return _province_counts(deliver(click_cap(timed), "output", "capped-clicks", out))
