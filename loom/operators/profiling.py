"""Column profiles and summary statistics over whole tables.

Wide profiles (one statistic per column) are computed by unpivoting to a long
``(column, value)`` form and aggregating once, so the work is one partial-aggregated
shuffle however many columns there are. Exact quantiles are found by rank without
gathering a column into one task: distinct values are range-bucketed, ranked within
buckets, and shifted by per-bucket offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.operators.relational import bounded_broadcast
from loom.session import checkpointed


def long_form(df: DataFrame, cols: Sequence[str], as_text: bool = True,
              exprs: dict[str, Column] | None = None, keep: Sequence[str] = (),
              name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(keep..., name, value)`` rows.

    ``exprs`` replaces a column by an expression (e.g. text read as a number);
    ``as_text`` casts every value to string so mixed types share one column.
    """
    exprs = exprs or {}
    items = []
    for c in cols:
        v = exprs.get(c, F.col(c))
        v = v.cast("string") if as_text else v.cast("double")
        items.append(F.struct(F.lit(c).alias(name), v.alias(value)))
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(
        *keep, f"_kv.{name}", f"_kv.{value}")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None,
                missing: dict[str, Column] | None = None) -> DataFrame:
    """``(column, nulls)``: NULL rows per column, or rows where ``missing[col]`` holds."""
    cols = list(cols or df.columns)
    missing = missing or {}
    conds = [missing.get(c, F.col(c).isNull()) for c in cols]
    one_row = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, cond in enumerate(conds)])
    pairs = ", ".join(f"'{c}', `_{i}`" for i, c in enumerate(cols))
    return one_row.select(F.expr(f"stack({len(cols)}, {pairs}) as (column, nulls)")).select(
        "column", F.col("nulls").cast("long"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None,
                    exprs: dict[str, Column] | None = None) -> DataFrame:
    """``(column, distinct_values)``: exact distinct non-null values, compared as stored.

    Values are compared as text; floating columns first map -0.0 to 0.0 so that
    numerically equal values count once.
    """
    cols = list(cols or df.columns)
    exprs = dict(exprs or {})
    for f in df.schema.fields:
        if f.name in cols and f.name not in exprs and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs[f.name] = F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name))
    values = (long_form(df, cols, exprs=exprs).where(F.col("value").isNotNull())
              .select("column", "value").distinct())
    counted = values.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(counted, "column", "left")
            .select("column", F.coalesce("distinct_values", F.lit(0)).cast("long")
                    .alias("distinct_values")))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, rows)`` for each column and each value as text, NULL included."""
    return long_form(df, cols).groupBy("column", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def level_outcomes(df: DataFrame, cols: Sequence[str], outcome: Column) -> DataFrame:
    """``(column, level, rows, positives)`` per column and level (NULL its own level)."""
    return (long_form(df.withColumn("_y", outcome), cols, keep=["_y"], value="level")
            .groupBy("column", "level")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(F.col("_y") == 1).cast("long").alias("positives"),
                 F.count_if(F.col("_y") == 0).cast("long").alias("negatives")))


def counted_values(rows: DataFrame, value: str, keys: Sequence[str] = (), count: str = "n") -> DataFrame:
    """``(keys, value, n)``: every distinct non-null value as a double and how often it occurs, stored.

    Fits and quantiles that look at a column many times read this table instead, so the source is scanned once.
    """
    v = F.col(value).cast("double")
    return checkpointed(rows.where(v.isNotNull()).groupBy(*keys, v.alias(value)).agg(F.count(F.lit(1)).alias(count)))


def exact_quantiles(long: DataFrame, probs: Sequence[float], key: str = "measure",
                    value: str = "value", buckets: int = 64, count: str | None = None) -> DataFrame:
    """``(key, p, q)``: the value at position ``(n-1)p`` of the sorted values, interpolated.

    Rows count as often as their column ``count`` says, if one is named.

    Runs as ordinary aggregations and joins: distinct values with their counts are
    cut into range buckets (from approximate quantiles), each bucket is ranked on
    its own, and bucket offsets turn local ranks into global ones. Only one bucket
    of distinct values is ever sorted in one task.
    """
    times = F.col(count) if count else F.lit(1)
    vals = long.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("v"), times.alias("c"))
    counts = vals.groupBy(key, "v").agg(F.sum("c").alias("c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(key).agg(
        F.array_distinct(F.percentile_approx("v", cuts, 10000)).alias("bounds"))
    bucketed = counts.join(F.broadcast(bounds), key).select(
        key, "v", "c", F.size(F.filter("bounds", lambda b: b <= F.col("v"))).alias("bucket"))
    per_bucket = bucketed.groupBy(key, "bucket").agg(F.sum("c").alias("bc"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_bucket.select(
        key, "bucket", F.coalesce(F.sum("bc").over(before), F.lit(0)).alias("offset"),
        F.sum("bc").over(Window.partitionBy(key)).alias("n"), "bc")
    ranges = ranges.withColumn("end", F.col("offset") + F.col("bc"))
    within = Window.partitionBy(key, "bucket").orderBy("v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (bucketed.join(F.broadcast(ranges.select(key, "bucket", "offset")), [key, "bucket"])
              .select(key, "bucket", "v",
                      (F.sum("c").over(within) + F.col("offset")).alias("last_rank"), "c")
              .withColumn("first_rank", F.col("last_rank") - F.col("c") + 1))
    # Wanted 1-based ranks per key and p: floor((n-1)p)+1 and the next one.
    targets = (ranges.select(key, "n").distinct()
               .select(key, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
               .withColumn("pos", (F.col("n") - 1) * F.col("p"))
               .withColumn("r_lo", (F.floor("pos") + 1).cast("long"))
               .withColumn("r_hi", F.least(F.floor("pos") + 2, F.col("n")).cast("long")))
    located = (targets.select(key, "p", F.explode(F.array("r_lo", "r_hi")).alias("r"))
               .join(F.broadcast(ranges), key)
               .where((F.col("r") > F.col("offset")) & (F.col("r") <= F.col("end")))
               .select(key, "p", "r", "bucket").distinct())
    hits = (located.join(ranked, [key, "bucket"])
            .where((F.col("r") >= F.col("first_rank")) & (F.col("r") <= F.col("last_rank")))
            .select(key, "p", "r", "v"))
    lo = hits.select(key, "p", F.col("r").alias("r_lo"), F.col("v").alias("v_lo"))
    hi = hits.select(key, "p", F.col("r").alias("r_hi"), F.col("v").alias("v_hi"))
    out = targets.join(lo, [key, "p", "r_lo"]).join(hi, [key, "p", "r_hi"])
    frac = F.col("pos") - F.floor("pos")
    return out.select(key, "p", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("q"))


def describe(long: DataFrame, key: str = "measure", value: str = "value") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure."""
    stats = long.groupBy(key).agg(  # a measure without values keeps its row, with n = 0
        F.count(value).cast("long").alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"))
    q = exact_quantiles(long, [0.25, 0.5, 0.75], key, value)
    wide = q.groupBy(key).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.toDF(key, "q25", "q50", "q75")
    return stats.join(wide, key, "left").select(
        key, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def pair_correlations(df: DataFrame, names: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
    """``(x, y, n, corr)`` for every ordered pair, pairwise-complete Pearson correlation.

    One aggregation of co-moments per unordered pair; NULL when fewer than two rows
    or a zero variance among the rows used. The mirror pair gets the same value.
    """
    cols = {n: exprs.get(n, F.col(n)).cast("double") for n in names}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    for i, (a, b) in enumerate(pairs):
        x, y = cols[a], cols[b]
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        corr = F.when((F.col(f"n{i}") >= 2) & (denom > 0), F.col(f"sxy{i}") / denom)
        corr = F.when(F.lit(a == b) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
        for x, y in {(a, b), (b, a)}:
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.col(f"n{i}").cast("long").alias("n"), corr.alias("corr")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(200)


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom.

    With ``t = sqrt(dof) tan(u)`` the density becomes a power of cos(u), which is integrated from
    the tail's start to where it has vanished.
    """
    start = math.atan(abs(t) / math.sqrt(dof))
    stop = min(math.pi / 2, start + 10 / math.sqrt(dof))
    u = (start + stop) / 2 + (stop - start) / 2 * _NODES
    area = (stop - start) / 2 * float(_NODE_WEIGHTS @ np.cos(u) ** (dof - 1))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return min(1.0, 2 * scale * area)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided Student-t tail probability, vectorised over a batch of statistics."""
    out = [None if (pd.isna(a) or pd.isna(b) or b <= 0) else student_t_two_sided(float(a), float(b))
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def histogram_bins(df: DataFrame, keys: list[str], value: str, weight: str | None,
                   bins: int = 10, count_name: str = "rows") -> DataFrame:
    """Equal-width histogram per group: [lo+(b-1)w, lo+bw), last bin closed, all bins listed.

    Bin edges come from each group's min and max; a constant group puts every value
    in bin 1 with lower = upper = lo. Edges are computed once and values are placed
    by comparing with those same edges, so a value on an edge lands in the upper bin.
    """
    w_col = F.col(weight) if weight else F.lit(1)
    v = F.col(value).cast("double")
    bounds = checkpointed(df.groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi")))
    width = (F.col("hi") - F.col("lo")) / bins
    edges = (bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
             .select(*keys, "bin",
                     F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                     .otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                     F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                     .otherwise(F.col("lo") + F.col("bin") * width).alias("upper")))
    first_guess = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1),
                F.floor((v - F.col("lo")) / width).cast("int") + 1)))
    placed = (df.where(v.isNotNull()).join(bounded_broadcast(bounds), keys)
              .select(*keys, v.alias("_v"), w_col.alias("_w"), first_guess.alias("_b"),
                      width.alias("_width"), "lo", "hi"))
    lower_b = F.col("lo") + (F.col("_b") - 1) * F.col("_width")
    upper_b = F.col("lo") + F.col("_b") * F.col("_width")
    adjusted = (F.when(F.col("hi") == F.col("lo"), F.col("_b"))
                .when(F.col("_v") < lower_b, F.col("_b") - 1)
                .when((F.col("_v") >= upper_b) & (F.col("_b") < bins), F.col("_b") + 1)
                .otherwise(F.col("_b")))
    counts = (placed.select(*keys, adjusted.alias("bin"), "_w")
              .groupBy(*keys, "bin").agg(F.sum("_w").cast("long").alias(count_name)))
    return (edges.join(counts, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


def equal_width_histogram(long: DataFrame, key: str, value: str, bins: int = 10,
                          count_name: str = "rows") -> DataFrame:
    """Per group, ``bins`` equal-width bins from min to max, last one closed, empty bins listed."""
    return histogram_bins(long, [key], value, None, bins, count_name)


def gaussian_kde_grid(values: DataFrame, key: str, value: str, points: int = 50) -> DataFrame:
    """Kernel density and fitted normal density on an even grid from min to max, per group.

    ``values`` holds each value once, with its number of rows in ``n`` (see ``counted_values``). Bandwidth is Scott's rule
    ``sd_sample * n^(-1/5)``. Each grid point is one sum over the values, so no group's values are
    collected and none is repeated for the grid.
    """
    known = values.where(F.col(value).isNotNull())
    size = F.sum("n")
    means = known.groupBy(key).agg(size.alias("rows"), (F.sum(F.col("n") * F.col(value)) / size).alias("mean"),
                                   F.min(value).alias("lo"), F.max(value).alias("hi"))
    spread = known.join(F.broadcast(means), key).groupBy(key).agg(
        F.sum(F.col("n") * F.pow(F.col(value) - F.col("mean"), 2)).alias("ss"))
    stats = checkpointed(means.join(spread, key).select("*", F.sqrt(F.col("ss") / F.col("rows")).alias("sd"), F.when(
        F.col("rows") > 1, F.sqrt(F.col("ss") / F.nullif(F.col("rows") - 1, F.lit(0))) * F.pow("rows", F.lit(-0.2))).alias("h")))
    at = lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    kernel = lambda i: F.exp(-0.5 * F.pow((at(i) - F.col(value)) / F.nullif("h", F.lit(0.0)), 2))
    sums = known.join(F.broadcast(stats), key).groupBy(key).agg(F.array(*(F.sum(F.col("n") * kernel(i)) for i in range(points))).alias("_sums"))
    grid = sums.select(key, F.posexplode("_sums").alias("grid_index", "ksum")).join(F.broadcast(stats), key).withColumn("x", at(F.col("grid_index")))
    norm_pdf = (F.exp(-0.5 * F.pow((F.col("x") - F.col("mean")) / F.nullif("sd", F.lit(0.0)), 2))
                / (F.nullif("sd", F.lit(0.0)) * F.lit(math.sqrt(2 * math.pi))))
    return grid.select(
        key, F.col("grid_index").cast("int"), "x",
        (F.col("ksum") / (F.col("rows") * F.nullif("h", F.lit(0.0)) * F.lit(math.sqrt(2 * math.pi)))).alias("kde"),
        norm_pdf.alias("normal_pdf"), "mean", "sd")


def weighted_skewness(values: DataFrame, columns: dict[str, Column], count: str = "n") -> dict[str, float | None]:
    """Population skewness of each expression over rows that count ``count`` times; None if all are equal."""
    n = F.sum(count)
    means = values.agg(*((F.sum(F.col(count) * c) / n).alias(name) for name, c in columns.items())).first()
    parts = [F.sum(F.col(count) * F.pow(c - F.lit(means[name]), k)).alias(f"{name}{k}") for name, c in columns.items() for k in (2, 3)]
    sums = values.agg(n.alias("_rows"), *parts).first()
    return {name: math.sqrt(sums["_rows"]) * sums[f"{name}3"] / sums[f"{name}2"] ** 1.5 if sums[f"{name}2"] else None for name in columns}


def box_cox_lambda(values: DataFrame, value: str, with_llf: bool = True, count: str | None = None) -> tuple[float, float | None, int]:
    """Maximum-likelihood Box-Cox lambda of positive ``value``: ``(lambda, llf, n)``.

    llf(L) = (L-1) sum(ln x) - n/2 ln(var_pop(y_L)). Each pass computes the variance for nine
    evenly spaced lambdas in one aggregation; values are divided by their geometric mean to keep powers in
    range. The range doubles until the best lambda lies inside it, then closes in on it, and a
    parabola through the last three points gives the estimate. ``with_llf=False`` skips the pass that
    evaluates the log-likelihood at the final lambda. Values that are all equal give lambda 1.

    The passes read distinct values with their counts: ``values`` itself if it names its ``count`` column, else a stored summary of it.
    """
    counted = values if count else counted_values(values, value)
    base = counted.select(F.col(value).cast("double").alias("x"), F.col(count or "n").alias("c")).where("x is not null")
    first = base.agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.log("x")).alias("slog"),
                     F.min("x").alias("mn"), F.max("x").alias("mx")).collect()[0]
    n, slog = int(first["n"] or 0), float(first["slog"] or 0.0)
    if n == 0:
        raise ValueError("Box-Cox needs at least one value")
    if first["mn"] <= 0:
        raise ValueError("Box-Cox needs positive values")
    log_mean = slog / n
    scaled = base.select((F.col("x") / F.lit(math.exp(log_mean))).alias("z"), "c")

    def llf(lambdas: list[float]) -> list[float]:
        y = [F.log("z") if abs(lam) < 1e-12 else (F.pow("z", F.lit(lam)) - 1) / F.lit(lam) for lam in lambdas]
        sums = scaled.agg(*(F.sum(F.col("c") * c).alias(f"s{i}") for i, c in enumerate(y)),
                          *(F.sum(F.col("c") * c * c).alias(f"q{i}") for i, c in enumerate(y))).first()
        found = [sums[f"q{i}"] / n - (sums[f"s{i}"] / n) ** 2 for i in range(len(y))]
        # The variance of y on x is that on x / mean times mean^(2 lambda).
        return [(lam - 1) * slog - n / 2 * (math.log(var) + 2 * lam * log_mean)
                if var > 0 and math.isfinite(var) else -math.inf for lam, var in zip(lambdas, found)]

    if first["mn"] == first["mx"]:
        return 1.0, None, n
    centre, step = 0.0, 0.5
    while True:
        tries = [centre + k * step for k in range(-4, 5)]
        heights = llf(tries)
        best = max(range(9), key=heights.__getitem__)
        if best in (0, 8):
            centre, step = tries[best], 2 * step
        elif step > 0.0006:
            centre, step = tries[best], step / 4
        else:
            break
    low, top, high = heights[best - 1:best + 2]
    lam = tries[best] + (step * 0.5 * (low - high) / (low - 2 * top + high) if low - 2 * top + high < 0 else 0.0)
    return lam, (llf([lam])[0] if with_llf else None), n


def box_cox_column(c: str | Column, lam: float) -> Column:
    """``(x^lam - 1)/lam``, or ``ln x`` at lambda 0; NULL for non-positive x."""
    x = F.col(c) if isinstance(c, str) else c
    y = F.log(x) if abs(lam) < 1e-12 else (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)
    return F.when(x > 0, y)
