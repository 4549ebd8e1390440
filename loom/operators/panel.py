"""Panels of monthly series: tidy names, calendars, ids, hold-outs, lags, windows, packing.

A panel is a long DataFrame ``(item, month, value, ...)``. Every operator works per
item with partitioned windows or joins on ``(item, month)``; a series only ever
needs its own rows, so the work spreads over as many tasks as there are series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.session import checkpointed


def normalize_columns(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """Lower-case names, remove spaces, then apply ``rename``; fail on a name collision."""
    rename = rename or {}
    names = [rename.get(c.lower().replace(" ", ""), c.lower().replace(" ", "")) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dupes}")
    return df.toDF(*names)


def uninformative_columns(df: DataFrame, keep: Sequence[str] = ()) -> list[str]:
    """Columns that are NULL in every row, or NULL-free with a single value.

    One aggregation pass of null count, min and max per column (min = max with no
    NULL means a single value); ``keep`` columns are never reported.
    """
    cols = [c for c in df.columns if c not in keep]
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        nulls = row[f"n{i}"]
        if nulls == row["rows"] or (nulls == 0 and row[f"lo{i}"] == row[f"hi{i}"]):
            out.append(c)
    return out


def monthly_sum(df: DataFrame, keys: Sequence[str], month: str, value: str,
                out: str = "amount") -> DataFrame:
    """One row per key and month: sum of non-null values (NULL when all are NULL), row count."""
    present = F.col(month).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present).groupBy(*keys, month)
            .agg(F.sum(value).alias(out), F.count(F.lit(1)).cast("long").alias("postings")))


def months_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first days of months)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def calendar_index(panel: DataFrame, item: str, month: str, value: str,
                   mode: str = "calendar") -> DataFrame:
    """Every month from each item's first to last month; missing months get NULL values.

    Adds ``position`` (0-based months since the item's first month). Spans come from
    one aggregation per item; months are generated per item, then joined back.
    ``mode="positional"`` instead dates the k-th present value k months after the
    first, ignoring gaps (later points shift earlier), as date-by-position packing does.
    """
    if mode == "positional":
        w = Window.partitionBy(item).orderBy(month)
        first = F.min(month).over(Window.partitionBy(item))
        pos = (F.row_number().over(w) - 1).cast("int")
        return panel.select(item, F.add_months(first, pos).alias(month), pos.alias("position"), value)
    spans = panel.groupBy(item).agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    months = spans.select(item, "_first", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(month))
    return (months.join(panel.select(item, month, value), [item, month], "left")
            .select(item, month, months_between(month, "_first").alias("position"), value))


def dense_ids(panel: DataFrame, item: str, month: str) -> DataFrame:
    """``(item, first_month, series_id)``: 0-based ids ordered by first month, then item.

    Items are sorted in ranges, each by a task of its own. An item's id is its place in its range plus the sizes of the ranges before.
    """
    firsts = panel.groupBy(item).agg(F.min(month).alias("first_month"))
    order = ["first_month", item]
    placed = checkpointed(firsts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each range.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft("_part", 33)
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(item, "first_month", place.cast("int").alias("series_id"))


def from_end(cal: DataFrame, item: str, month: str) -> Column:
    """1 for the item's last calendar month, 2 for the one before, and so on."""
    last = F.max(month).over(Window.partitionBy(item))
    return (months_between(last, F.col(month)) + 1).cast("int")


def calendar_lags(cal: DataFrame, item: str, month: str, value: str, lags: Sequence[int]) -> DataFrame:
    """Adds ``lag_k``: the value k calendar months earlier (NULL before the start or in a gap)."""
    w = Window.partitionBy(item).orderBy(month)
    return cal.select("*", *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags])


def rolling_windows(cal: DataFrame, item: str, month: str, value: str, context: int,
                    horizon: int, usable: Column | None = None) -> DataFrame:
    """``(item, start, context, target)`` for every run of ``context + horizon`` usable months.

    A month is usable when its value is non-NULL and ``usable`` holds; windows slide
    one month at a time over each item's calendar.
    """
    size = context + horizon
    ok = F.col(value).isNotNull() & (usable if usable is not None else F.lit(True))
    w = Window.partitionBy(item).orderBy(month).rowsBetween(0, size - 1)
    win = cal.select(item, month, F.collect_list(F.struct(ok.alias("ok"), F.col(value).alias("v")))
                     .over(w).alias("_w"))
    full = win.where((F.size("_w") == size) & F.forall("_w", lambda s: s["ok"]))
    vals = F.transform("_w", lambda s: s["v"])
    return full.select(item, F.col(month).alias("start"), F.slice(vals, 1, context).alias("context"),
                       F.slice(vals, context + 1, horizon).alias("target"))


def pack_series(cal: DataFrame, item: str, month: str, value: str,
                covariates: Sequence[str] = ()) -> DataFrame:
    """One row per item: first month, values in month order, and one array per covariate.

    Arrays are built with ``sort_array(collect_list(struct(month, ...)))`` per item,
    so their order is by month regardless of partitioning.
    """
    fields = [F.col(month).alias("m"), F.col(value).alias("v")] + [
        F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(covariates)]
    grouped = cal.groupBy(item).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_s"))
    cols = [item, F.col("_s")[0]["m"].alias("first_month"),
            F.transform("_s", lambda s: s["v"]).alias("target")]
    if covariates:
        cols.append(F.array(*[F.transform("_s", _field(f"c{i}")) for i in range(len(covariates))])
                    .alias("dynamic_feat"))
    else:
        cols.append(F.lit(None).cast("array<array<double>>").alias("dynamic_feat"))
    return grouped.select(*cols)


def _field(name: str):
    def get(s: Column) -> Column:
        return s[name]
    return get
