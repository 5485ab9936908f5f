"""Join operators: time-band joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              before: int, after: int) -> DataFrame:
    """Inner join on ``key`` where ``left_time - before <= right_time <= left_time + after``.

    Both sides are also keyed by a time bucket one band wide, so one busy key (many copies of a
    transaction id) is spread over as many join tasks as it has time buckets. Each left row is
    sent to the (at most two) buckets its band touches; each right row to one bucket.
    The output carries ``key`` once and every other column of both sides.
    """
    width = max(before + after, 1)
    lb = F.explode(F.sequence(F.floor((F.col(left_time) - before) / width).cast("long"),
                              F.floor((F.col(left_time) + after) / width).cast("long")))
    lhs = left.withColumn("_band", lb)
    rhs = right.withColumn("_band", F.floor(F.col(right_time) / width).cast("long")).withColumnRenamed(key, "_band_key")
    cond = ((lhs[key] == rhs["_band_key"]) & (lhs["_band"] == rhs["_band"])
            & rhs[right_time].between(lhs[left_time] - before, lhs[left_time] + after))
    return lhs.join(rhs, cond, "inner").drop("_band", "_band_key")
