"""Shop clickstream traffic: page views, visitors, item popularity.

Input is the ``user_behavior`` table (``user_id, item_id, category_id, behavior, epoch_s``).
A *view* is a row whose behavior is exactly ``'pv'``. Every view counts, late or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import ranking_report
from eventlens.functions.time import utc_day
from eventlens.operators.ranking import top_counts, top_k
from eventlens.operators.windows import sliding_count, tumbling_start
from eventlens.sinks.outputs import deliver
from eventlens.sources.tables import read_table

HOUR = 3600


def views(user_behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly ``'pv'`` (``'PV'`` is not a view)."""
    return user_behavior.where(F.col("behavior") == "pv")


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", tumbling_start(F.col("epoch_s"), HOUR))


def page_views(v: DataFrame) -> DataFrame:
    """Views per tumbling hour: ``window_start, window_end, views``."""
    return (_hourly(v).groupBy("window_start").agg(F.count(F.lit(1)).alias("views"))
            .select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "views"))


def unique_visitors(v: DataFrame) -> DataFrame:
    """Exact distinct non-NULL visitors per tumbling hour (0 when every view is anonymous).

    Planned as a distinct on ``(hour, user)`` followed by a count per hour, so the work is
    spread by user rather than funnelled through one task per hour.
    """
    return (_hourly(v).groupBy("window_start").agg(F.countDistinct("user_id").alias("visitors"))
            .select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "visitors"))


def unique_visitors_bitmap(v: DataFrame, bits: int = 29) -> DataFrame:
    """Visitors per hour as the number of distinct one-hash bitmap offsets.

    Never above the exact count: two users sharing an offset count once. The offset is computed
    once per visitor and hour, not once per view.
    """
    counted = _hourly(v).select("window_start", "user_id").distinct().groupBy("window_start").agg(
        F.countDistinct(bitmap_offset(F.col("user_id"), bits)).alias("visitors"))
    return counted.select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "visitors")


def unique_visitors_approx(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per hour with a HyperLogLog++ sketch of fixed size.

    The sketch is mergeable, so partial sketches are built before the shuffle; the estimate
    does not depend on row order or repeats. ``rsd`` is the relative standard deviation.
    """
    return (_hourly(v).groupBy("window_start")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors"))
            .select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "visitors"))


def unique_visitors_running(v: DataFrame) -> DataFrame:
    """For every second with a view, the hour's distinct visitors so far.

    Each visitor is counted at its first view second of the hour; the running sum of those
    first sightings over the hour's view seconds is the count so far.
    """
    hourly = _hourly(v)
    firsts = (hourly.where(F.col("user_id").isNotNull())
              .groupBy("window_start", "user_id").agg(F.min("epoch_s").alias("epoch_s"))
              .groupBy("window_start", "epoch_s").agg(F.count(F.lit(1)).alias("new_visitors")))
    seconds = hourly.select("window_start", "epoch_s").distinct()
    upto = Window.partitionBy("window_start").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, 0)
    return (seconds.join(firsts, ["window_start", "epoch_s"], "left")
            .select("window_start", "epoch_s",
                    F.sum(F.coalesce("new_visitors", F.lit(0))).over(upto).cast("long").alias("visitors")))


def item_view_counts(v: DataFrame, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Views per item in sliding windows: ``window_end, item_id, views``."""
    counts = sliding_count(v, "epoch_s", ["item_id"], size, slide, out_col="views")
    return counts.select("window_end", "item_id", "views")


def hot_items(v: DataFrame, k: int = 3, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Top ``k`` items per sliding window by views; ties go to the smaller item id."""
    ranked = top_counts(item_view_counts(v, size, slide), "window_end", "views", "item_id", k)
    return ranked.select("window_end", "item_id", "views", "rank")


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text report per window end from a ``hot_items`` result."""
    grouped = ranked.groupBy("window_end").agg(F.array_sort(F.collect_list(
        F.struct(F.col("rank"), F.col("item_id").alias("key"), F.col("views").alias("count")))).alias("ranked"))
    return grouped.select("window_end", ranking_report(F.col("window_end"), F.col("ranked"),
                                                       "item_id", "views").alias("report"))


def integer_average_time(v: DataFrame) -> DataFrame:
    """Mean view time per item by integer division (exact decimal sum), as a DOUBLE."""
    return v.groupBy("item_id").agg(
        F.expr("sum(cast(epoch_s as decimal(38,0))) div count(1)").cast("double").alias("mean_epoch_s"))


def traffic_hourly_summary(v: DataFrame, bits: int = 29) -> DataFrame:
    """One row per hour: views, exact and bitmap visitors, and the most viewed item."""
    hourly = _hourly(v)
    base = hourly.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("visitors"),
        F.countDistinct(bitmap_offset(F.col("user_id"), bits)).alias("bitmap_visitors"))
    per_item = hourly.groupBy("window_start", "item_id").agg(F.count(F.lit(1)).alias("item_views"))
    top = top_k(per_item, ["window_start"], [F.col("item_views").desc(), F.col("item_id").asc()], 1)
    return (base.join(top, "window_start", "left")
            .select("window_start", "views", "visitors", "bitmap_visitors",
                    F.col("item_id").alias("top_item"), F.col("item_views").alias("top_item_views")))


def category_hot_hourly(v: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` categories by views per tumbling hour; unknown (NULL) categories are left out
    and ties go to the smaller category id."""
    per = (_hourly(v).where(F.col("category_id").isNotNull())
           .groupBy("window_start", "category_id").agg(F.count(F.lit(1)).alias("views")))
    ranked = top_k(per, ["window_start"], [F.col("views").desc(), F.col("category_id").asc()], k)
    return ranked.select("window_start", "category_id", "views", "rank")


def behavior_funnel_hourly(user_behavior: DataFrame) -> DataFrame:
    """The shop funnel per tumbling hour: views, carts, favourites and purchases (behaviour
    text exactly ``pv``, ``cart``, ``fav``, ``buy``), distinct buyers, and purchases per view."""
    kinds = ["pv", "cart", "fav", "buy"]
    counted = _hourly(user_behavior).groupBy("window_start").agg(
        *[F.count(F.when(F.col("behavior") == k, 1)).alias(k) for k in kinds],
        F.countDistinct(F.when(F.col("behavior") == "buy", F.col("user_id"))).alias("buyers"))
    return counted.select("window_start", *kinds, "buyers",
                          F.when(F.col("pv") > 0, F.col("buy") / F.col("pv")).alias("buy_per_view"))


def visitor_sessions(user_behavior: DataFrame, gap: int = 1800, bucket_seconds: int = HOUR) -> DataFrame:
    """Sessions of each known visitor: a new one starts more than ``gap`` seconds after the event before.

    Events are shuffled once by visitor and time bucket and cut into sessions there. One small row per bucket
    that goes on with a session of earlier ones then brings the start of that session.
    """
    kind = F.when(F.col("behavior") == "pv", 1).when(F.col("behavior") == "buy", 2).otherwise(0).cast("byte")
    bucket = ["user_id", "bucket"]
    in_bucket, in_user = Window.partitionBy(*bucket).orderBy("epoch_s"), Window.partitionBy("user_id").orderBy("bucket")
    before = F.lag("epoch_s").over(in_bucket)
    events = (user_behavior.where(F.col("user_id").isNotNull())
              .select("user_id", F.expr(f"epoch_s div {int(bucket_seconds)}").alias("bucket"), "epoch_s", "item_id", kind.alias("kind"))
              .repartition(*bucket).withColumn("opens", F.when(before.isNull() | (F.col("epoch_s") - before > gap), F.col("epoch_s")))
              .withColumn("start", F.last("opens", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    edges = events.groupBy(*bucket).agg(F.min("epoch_s").alias("first"), F.max("start").alias("last_start"), F.max("epoch_s").alias("last"))
    edges = edges.withColumn("goes_on", F.coalesce(F.col("first") - F.lag("last").over(in_user) <= gap, F.lit(False)))
    own_start = F.when(~F.col("goes_on") | (F.col("last_start") > F.col("first")), F.col("last_start"))
    earlier = F.last("own_start", ignorenulls=True).over(in_user.rowsBetween(Window.unboundedPreceding, -1))
    carried = edges.withColumn("own_start", own_start).withColumn("earlier", earlier).where("goes_on").select(*bucket, "first", "earlier")
    session = F.when(F.col("start") == F.col("first"), F.col("earlier")).otherwise(F.col("start"))
    items = (events.join(carried, bucket, "left").groupBy("user_id", session.alias("session_start"), "item_id")
             .agg(F.max("epoch_s").alias("session_end"), F.count("*").alias("events"), F.count(F.when(F.col("kind") == 1, 1)).alias("views"),
                  F.count(F.when(F.col("kind") == 2, 1)).alias("purchases")))
    return (items.groupBy("user_id", "session_start")
            .agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.sum("views").alias("views"),
                 F.count("item_id").alias("items"), F.sum("purchases").alias("purchases")))


def items_bought_together(user_behavior: DataFrame, k: int = 3, share: int = 1000) -> DataFrame:
    """For every purchased item the ``k`` other items that most of its buyers also bought.

    Repeated purchases of a user count once. A heavy buyer's items are dealt into parts of about ``share`` items, and
    each part meets all items of the buyer in a task of its own, so no task holds all pairs of one buyer.
    """
    bought = user_behavior.where("behavior = 'buy' and user_id is not null").select("user_id", "item_id").distinct()
    parts = (F.floor(F.col("items") / share) + 1).cast("int")
    sized = bought.join(bought.groupBy("user_id").agg(F.count("*").alias("items")), "user_id").where("items > 1")
    ones = sized.select("user_id", F.pmod(F.xxhash64("item_id"), parts).cast("int").alias("part"), "item_id")
    others = sized.select("user_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("item_id").alias("other_item_id"))
    pairs = (ones.join(others, ["user_id", "part"]).where("item_id < other_item_id").groupBy("item_id", "other_item_id")
             .agg(F.count("*").alias("shared_buyers")))
    both = pairs.select(F.explode(F.array(F.struct("item_id", "other_item_id"), F.struct(
        F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))).alias("pair"), "shared_buyers")
    ranked = top_k(both.select("pair.*", "shared_buyers"), ["item_id"], [F.col("shared_buyers").desc(), F.col("other_item_id")], k)
    return ranked.select("item_id", "rank", "other_item_id", "shared_buyers")


def visitor_retention(user_behavior: DataFrame) -> DataFrame:
    """How many of each day's new visitors have a view on each later UTC day (0: the first day).

    Views are first reduced to one row per visitor and day, so the busiest visitor has few rows.
    """
    days = (user_behavior.where((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
            .select("user_id", utc_day(F.col("epoch_s")).alias("day")).distinct())
    visits = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = visits.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    new = counts.where("days_later = 0").select("first_day", F.col("returned").alias("new_visitors"))
    return counts.join(new, "first_day").select("first_day", "days_later", "new_visitors", "returned")


def modulo_route(user_behavior: DataFrame, buckets: int = 2) -> DataFrame:
    """Tag every row with ``bucket = item_id mod buckets`` (non-negative)."""
    return user_behavior.withColumn("bucket", F.pmod(F.col("item_id"), F.lit(buckets)).cast("int"))


def route_summary(routed: DataFrame) -> DataFrame:
    """Rows and distinct items per bucket of a routed clickstream."""
    return routed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("item_id").alias("items"))


def behavior_messages(user_behavior: DataFrame) -> DataFrame:
    """One comma-separated message per row; NULL becomes an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(""))
             for c in ("user_id", "item_id", "category_id", "behavior", "epoch_s")]
    return user_behavior.select(F.concat_ws(",", *parts).alias("value"))


def abandoned_carts(user_behavior: DataFrame, age: int = 86400) -> DataFrame:
    """Items that a visitor last put into the cart at least ``age`` seconds before the end of the log and
    has not bought since; a purchase in the same second counts. NULL visitors have no cart."""
    last = {kind: F.max(F.when(F.col("behavior") == kind, F.col("epoch_s"))) for kind in ("cart", "buy")}
    items = (user_behavior.where(F.col("user_id").isNotNull() & F.col("behavior").isin("cart", "buy"))
             .groupBy("user_id", "item_id").agg(last["cart"].alias("cart_time"), last["buy"].alias("bought")))
    log_end = user_behavior.agg(F.max("epoch_s")).scalar()
    return (items.where((F.col("bought").isNull() | (F.col("bought") < F.col("cart_time"))) & (F.col("cart_time") <= log_end - age))
            .drop("bought"))


# Jobs over a folder of tables -------------------------------------------------------------

def _views(spark: SparkSession, folder: str) -> DataFrame:
    return views(read_table(spark, folder, "user_behavior"))


def page_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_views(_views(spark, folder))


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors(_views(spark, folder))


def unique_visitors_bitmap_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_bitmap(_views(spark, folder))


def unique_visitors_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_approx(_views(spark, folder))


def unique_visitors_running_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_running(_views(spark, folder))


def item_view_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_view_counts(_views(spark, folder))


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items(_views(spark, folder))


def hot_items_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items_report(hot_items(_views(spark, folder)))


def integer_average_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return integer_average_time(_views(spark, folder))


def traffic_hourly_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_hourly_summary(_views(spark, folder))


def category_hot_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_hot_hourly(_views(spark, folder))


def behavior_funnel_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return behavior_funnel_hourly(read_table(spark, folder, "user_behavior"))


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(read_table(spark, folder, "user_behavior"))


def items_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return items_bought_together(read_table(spark, folder, "user_behavior"))


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_retention(read_table(spark, folder, "user_behavior"))


def modulo_route_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each bucket's rows to its own folder and sum up what was written."""
    return route_summary(deliver(modulo_route(read_table(spark, folder, "user_behavior")), "bucket", "routes", out))


def behavior_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return behavior_messages(read_table(spark, folder, "user_behavior"))


def abandoned_carts_job(spark: SparkSession, folder: str) -> DataFrame:
    return abandoned_carts(read_table(spark, folder, "user_behavior"))
