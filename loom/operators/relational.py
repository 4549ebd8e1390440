"""Relational building blocks: size-checked broadcasts, key multiplicities, ranked lists.

These are thin on purpose: each one is the DataFrame call a Spark user would write,
plus the guard that keeps it safe at scale (a proven size bound before a broadcast,
a bounded list per group, a tie-break that makes ranks deterministic).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a dimension may have and still be shipped whole to every task. Dimension
# rows here are a few short strings, so this stays well under executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    The check stops reading once it has seen ``max_rows + 1`` rows, so it costs at
    most that many rows of the (small) dimension, never a scan of a fact table.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is proven small.

    Beyond the bound the hint is left off, and the planner falls back to a
    shuffled sort-merge join (with AQE free to switch strategy at run time).
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def contains_text(col: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL input never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains(text), F.lit(False))


def key_multiplicity(dim: DataFrame, key: str, name: str = "mult") -> DataFrame:
    """Rows per key of a dimension: how many times an inner join to it repeats a fact row."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, by ``order``; include a unique tie-break in ``order``.

    ``row_number() <= n`` is planned as a group limit, so each task keeps only n
    rows per group before the window is evaluated.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ordered_list(df: DataFrame, keys: Sequence[str], value: str, rank_col: str = "rank",
                 sep: str = ", ", out: str = "items") -> DataFrame:
    """One row per group: ``'[a, b, c]'`` of ``value`` in ``rank_col`` order.

    Meant for groups already cut to a few rows by ``top_n_per_group``, so the
    collected list per group is bounded.
    """
    ranked = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                                  F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(
        F.concat(F.lit("["), F.array_join(F.transform(ranked, lambda x: x["v"]), sep),
                 F.lit("]")).alias(out))
