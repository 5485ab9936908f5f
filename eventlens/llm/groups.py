"""Linking similar items: from candidate buckets to connected components, without all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import KeyFilter, save


def components(links: DataFrame) -> DataFrame:
    """(item, root) for every item of ``links`` (a, b); root is the smallest item that it reaches.

    Alternating large-star and small-star steps: neighbours move to the smallest neighbour until
    each component is a star around its root. The number of steps grows with the logarithm of the
    longest path; every step is saved, so a lost executor does not repeat the ones before.
    """
    edges = save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(),
                 "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        large = save(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = save(small.select("u", F.col("m").alias("v"))
                     .union(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("item"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("item"), F.col("v").alias("root")).distinct())


def link_candidates(members: DataFrame, content: Callable[[DataFrame], DataFrame], linked: Callable[[DataFrame], DataFrame],
                    finer: Callable[[DataFrame], DataFrame], alike: str = "true") -> DataFrame:
    """Connected components (item, root) of the true links between items that share a bucket.

    ``members`` has (bucket, item), ``content`` adds the content of some items as (item, content),
    and ``linked`` keeps the truly linked rows of (a, b, of_a, of_b). In a bucket, all members are
    first compared with the one that has most company in all its buckets, mostly the original of the
    copies, then with another one. This joins large groups of copies at a cost that grows with their
    size, not its square. What is then still apart is joined with members of other components by finer
    keys: ``finer`` gives (item, key, size, least, most) for some contents, and linked items have a
    key in common under which their sizes lie within each other's ``least`` and ``most``. Further columns
    of ``finer`` serve ``alike``, a cheap condition on both sides (named with _a and _b) that holds for
    all linked items; only pairs that meet it leave the join.
    """
    shared = save(members.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high"), F.count("*").alias("company"))
                  .where("low < high").select("bucket", "company"), "shared-buckets")
    in_shared = KeyFilter(shared, "bucket").may_contain(F.col("bucket"))
    open_members = save(members.where(in_shared).distinct().join(shared, "bucket").select("bucket", "item", "company"), "bucket-members")
    contents = save(content(open_members.select("item").distinct()), "contents")
    company = open_members.groupBy("item").agg((-F.sum("company")).alias("order"))
    checked = links = None

    def check(pairs: DataFrame) -> None:
        """Compare the pairs that were not compared before and remember the links."""
        nonlocal checked, links
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
        new = save(pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"), "pairs")
        both = new.join(contents.toDF("b", "of_b"), "b").join(contents.toDF("a", "of_a"), "a")
        found = save(linked(both.select("a", "b", "of_a", "of_b")).select("a", "b"), "links")
        checked = new if checked is None else checked.union(new)
        links = found if links is None else links.union(found)

    for ordered in (open_members.join(company, "item"), open_members.withColumn("order", F.xxhash64("item"))):
        leaders = ordered.groupBy("bucket").agg(F.min(F.struct("order", "item")).getField("item").alias("leader"))
        check(open_members.join(leaders, "bucket").select(F.col("leader").alias("a"), F.col("item").alias("b")))
    roots = save(components(links), "roots")
    labelled = save(open_members.join(roots, "item", "left").select("bucket", "item", F.coalesce("root", "item").alias("root")),
                    "labelled")
    sizes = labelled.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).getField("root").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    apart = save(labelled.join(main, "bucket").groupBy("item", "root").agg(F.max(F.col("root") != F.col("main")).alias("minor")), "apart")
    keys = save(finer(contents.join(apart, "item", "left_semi")).where("most >= least").join(apart, "item"), "finer-keys")
    described = [c for c in keys.columns if c != "key"]
    classes = F.explode(F.sequence(_size_class("least"), _size_class("most")))
    ones = keys.where("minor").select("key", *[F.col(c).alias(f"{c}_a") for c in described], classes.alias("class"))
    others = keys.select("key", *[F.col(c).alias(f"{c}_b") for c in described], _size_class("size").alias("class"))
    possible = F.expr("root_a != root_b and (item_a < item_b or not minor_b) and size_b between least_a and most_a "
                      f"and size_a between least_b and most_b and {alike}")
    check(ones.join(others, ["key", "class"]).where(possible).select(F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    return save(components(links), "roots")


def _size_class(size: str) -> Column:
    """Sizes in steps of a tenth, so that a join meets only similar ones."""
    return F.floor(F.log(F.greatest(F.col(size), F.lit(1))) / math.log(1.1))
