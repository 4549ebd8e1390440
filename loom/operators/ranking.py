"""Running totals over an order without sorting a whole group in one task.

Rows are cut into range buckets of the ordering value (bucket edges from an
approximate-quantile aggregation, which has bounded memory), per-bucket totals give
each bucket an offset, and the running sum is windowed within ``(keys, bucket)``
only. The result equals a plain running-sum window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                   descending: bool = False, buckets: int = 64) -> DataFrame:
    """Add ``cum_<col>``: inclusive running sums of ``cols`` per ``keys`` in ``order``.

    ``order`` must be numeric and distinct within a group (aggregate ties first).
    """
    keys = list(keys)
    drop_key = not keys
    if drop_key:
        df = df.withColumn("_k", F.lit(0))
        keys = ["_k"]
    o = -F.col(order).cast("double") if descending else F.col(order).cast("double")
    keyed = df.withColumn("_o", o)
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = keyed.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("_o", cuts, 10000)).alias("_bounds"))
    bucketed = keyed.join(F.broadcast(bounds), keys).withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x <= F.col("_o")))).drop("_bounds")
    per_bucket = bucketed.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b", *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0))
                                              .alias(f"_off_{c}") for c in cols])
    within = Window.partitionBy(*keys, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    out = bucketed.join(F.broadcast(offsets), [*keys, "_b"])
    out = out.select(*[c for c in bucketed.columns if not c.startswith("_off_")],
                     *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])
    out = out.drop("_o", "_b")
    return out.drop("_k") if drop_key else out
