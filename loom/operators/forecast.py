"""A probabilistic forecaster shared by all series of a monthly panel.

One model serves every series: each series' recent history is scaled by
``1 + mean(|context|)``, so large and small series share coefficients, and each series
has a level of its own. For each horizon step a ridge regression predicts the
scaled value from the scaled context, the known covariates of the target month and
the month of year; the spread of its training residuals gives a Gaussian
quantile band.

The regression is solved exactly. One pass over the training examples adds up products of all features, and
sums per series. A series' level follows from its sums once the shared coefficients are known, so it is
eliminated from their equations. These are as many as there are features, and only they reach Spark's driver; the levels
stay in a table, however many series there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.operators.panel import months_between
from loom.session import checkpointed


def _features(ctx: Column, scale: Column, covs: Sequence[Column], moy: Column) -> Column:
    parts = [F.transform(ctx, lambda v: v / scale)]
    parts.append(F.array(*[c.cast("double") for c in covs]) if covs else F.array().cast("array<double>"))
    parts.append(F.array(*[(moy == m).cast("double") for m in range(1, 13)]))
    return F.concat(*parts)


def context_frame(cal: DataFrame, item: str, month: str, target: str, context: int,
                  usable: Column) -> DataFrame:
    """Per item and month: the last ``context`` usable values up to it (NULL-free) and their scale."""
    w = Window.partitionBy(item).orderBy(month).rowsBetween(-(context - 1), 0)
    good = usable & F.col(target).isNotNull()
    rows = cal.select("*", F.collect_list(F.struct(good.alias("ok"), F.col(target).alias("v")))
                      .over(w).alias("_ctx"))
    full = (F.size("_ctx") == context) & F.forall("_ctx", lambda s: s["ok"])
    ctx = F.transform("_ctx", lambda s: s["v"].cast("double"))
    scale = 1 + F.aggregate(ctx, F.lit(0.0), lambda acc, v: acc + F.abs(v)) / context
    return rows.select("*", full.alias("_full"), ctx.alias("ctx"), scale.alias("scale")).drop("_ctx")


SUMS = "h int, cat long, v array<double>"
_SUMS = pa.schema([("h", pa.int32()), ("cat", pa.int64()), ("v", pa.list_(pa.float64()))])


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _example_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per step, sums of ``(features, 1, label)`` for every series, and as rows without ``cat`` the sums of their products."""
    products: dict[int, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        steps, cats, values = np.asarray(batch.column("h")), np.asarray(batch.column("cat")), _matrix(batch.column("v"))
        for h in np.unique(steps):
            rows, series = values[steps == h], cats[steps == h]
            products[h] = products.get(h, 0) + rows.T @ rows
            found, group = np.unique(series, return_inverse=True)
            sums = np.zeros((len(found), rows.shape[1]))
            np.add.at(sums, group, rows)
            yield pa.record_batch([pa.array([h] * len(found), pa.int32()), pa.array(found), pa.array(list(sums), _SUMS.field("v").type)], schema=_SUMS)
    for h, total in products.items():
        yield pa.record_batch([pa.array([h], pa.int32()), pa.array([None], pa.int64()), pa.array([total.ravel()], _SUMS.field("v").type)], schema=_SUMS)


def _added_up(products: DataFrame) -> dict[int, np.ndarray]:
    """The total of the square matrices in ``v``, per step."""
    cells = products.select("h", F.posexplode("v").alias("at", "x")).groupBy("h", "at").agg(F.sum("x").alias("x")).collect()
    found: dict[int, dict[int, float]] = {}
    for r in cells:
        found.setdefault(r.h, {})[r["at"]] = r.x
    return {h: np.array([x[i] for i in range(len(x))]).reshape(int(len(x) ** 0.5), -1) for h, x in found.items()}


def _shrinkage(rows: np.ndarray | float, n: float, penalty: float) -> np.ndarray | float:
    """How much of a series' mean residual its level takes up, from its number of examples."""
    share = rows / n
    return rows / (rows + penalty * n * share * (1 - share) * n / (n - 1))


class PooledForecaster:
    """Fit with :meth:`fit`; forecasts come from :class:`PooledForecastModel`."""

    def __init__(self, item: str = "region", month: str = "month", target: str = "amount",
                 covariates: Sequence[str] = (), cat: str = "cat", context: int = 6,
                 horizon: int = 3, reg: float = 0.05):
        self.item, self.month, self.target, self.cat = item, month, target, cat
        self.covariates, self.context, self.horizon, self.reg = list(covariates), context, horizon, reg

    def examples(self, cal: DataFrame, usable: Column) -> DataFrame:
        """``(h, cat, v)`` rows: ``v`` is the features at an origin, a 1 and the scaled value h months later."""
        ctx = context_frame(cal, self.item, self.month, self.target, self.context, usable).withColumn(
            "_next", usable & F.col(self.target).isNotNull())
        w = Window.partitionBy(self.item).orderBy(self.month)
        ahead = []
        for h in range(1, self.horizon + 1):
            later = F.lead(F.struct("_next", self.month, self.target, *self.covariates), h).over(w)
            ahead.append(F.struct(F.lit(h).alias("h"), later.alias("to")))
        rows = ctx.withColumn("_ahead", F.array(*ahead)).where("_full").select(
            F.col(self.cat).cast("long").alias("cat"), self.month, "ctx", "scale", F.explode("_ahead").alias("_a"))
        to = F.col("_a.to")
        v = F.concat(_features(F.col("ctx"), F.col("scale"), [to[c] for c in self.covariates], F.month(to[self.month])),
                     F.array(F.lit(1.0), to[self.target] / F.col("scale")))
        wanted = to["_next"] & (months_between(to[self.month], F.col(self.month)) == F.col("_a.h"))
        return rows.where(wanted & F.col("cat").isNotNull()).select(F.col("_a.h").alias("h"), "cat", v.alias("v")).where(~F.exists("v", F.isnull))

    def fit(self, cal: DataFrame, usable: Column) -> "PooledForecastModel":
        sums = checkpointed(self.examples(cal, usable).mapInArrow(_example_sums, SUMS))
        whole = _added_up(sums.where("cat is null"))
        missing = [h for h in range(1, self.horizon + 1) if h not in whole or whole[h][-2, -2] < 2]
        if missing:
            raise ValueError(f"no series is long enough to learn {missing[0]} months ahead")
        width = len(whole[1])
        n = {h: g[-2, -2] for h, g in whole.items()}
        variance = {h: np.maximum(np.diag(g) - g[-2] ** 2 / n[h], 0) / (n[h] - 1) for h, g in whole.items()}
        # Features count in units of their own spread, and the penalty in units of the label's.
        penalty = {h: self.reg / max(v[-1] ** 0.5, 1e-12) for h, v in variance.items()}

        def level_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                steps, rows = np.asarray(batch.column("h")), _matrix(batch.column("v"))
                for h in np.unique(steps):
                    own = rows[steps == h]
                    k = _shrinkage(own[:, -2], n[h], penalty[h])
                    # What the levels take from the equations, and from the squared residuals.
                    for part, weight in ((h, k), (-h, 2 * k - k * k)):
                        total = (own * (weight / own[:, -2])[:, None]).T @ own
                        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([None], pa.int64()), pa.array([total.ravel()], _SUMS.field("v").type)], schema=_SUMS)

        series = sums.where("cat is not null").groupBy("h", "cat").agg(F.array(*(F.sum(F.col("v")[i]) for i in range(width))).alias("v"))
        taken = _added_up(series.mapInArrow(level_parts, SUMS))
        steps = {}
        for h in range(1, self.horizon + 1):
            # A feature that never changes is left out, like the label in the last place.
            used = np.append(np.flatnonzero(variance[h][:-2] > 1e-12), width - 2)
            left = whole[h] - taken[h]
            equations = left[np.ix_(used, used)] + np.diag(np.where(used < width - 2, n[h] * penalty[h] * variance[h][used], 0))
            found = np.zeros(width)
            found[used] = np.linalg.lstsq(equations, left[used, -1], rcond=None)[0]
            residual = np.append(-found[:-1], 1.0)
            squares = residual @ (whole[h] - taken[-h]) @ residual
            steps[h] = {"coefficients": found[:-2].tolist(), "intercept": float(found[-2]), "sigma": float(max(squares, 0) / n[h]) ** 0.5}
        k = lambda h: _shrinkage(F.col("v")[width - 2], float(n[h]), float(penalty[h]))
        level = lambda h: k(h) * F.aggregate(F.zip_with("v", F.lit([*(-c for c in steps[h]["coefficients"]), -steps[h]["intercept"], 1.0]), lambda x, c: x * c),
                                             F.lit(0.0), lambda a, x: a + x) / F.col("v")[width - 2]
        by_step = F.when(F.col("h") == 1, level(1))
        for h in range(2, self.horizon + 1):
            by_step = by_step.when(F.col("h") == h, level(h))
        return PooledForecastModel(self, steps, checkpointed(series.select("h", "cat", by_step.alias("level"))))


class PooledForecastModel:
    """``steps`` holds each step's coefficients, intercept and sigma; ``levels`` is a table ``(h, cat, level)``."""

    def __init__(self, spec: PooledForecaster, steps: dict[int, dict], levels: DataFrame):
        self.spec, self.steps, self.levels = spec, steps, levels

    def forecast(self, cal: DataFrame, usable: Column, future: DataFrame,
                 quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
        """Quantile forecasts for the ``horizon`` months after each item's last usable month.

        ``future`` gives ``(item, month, covariates...)`` for the forecast months. The
        context is the last ``context`` usable months; a NULL among them takes the mean
        of the others. Items with fewer usable months than ``context`` are skipped. An item that the model
        doesn't know has level 0.
        """
        s = self.spec
        hist = cal.where(usable)
        w = Window.partitionBy(s.item).orderBy(F.desc(s.month))
        last = (hist.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= s.context))
        ctx = last.groupBy(s.item).agg(
            F.sort_array(F.collect_list(F.struct(s.month, F.col(s.target).cast("double").alias("v"))))
            .alias("_s"), F.max(s.month).alias("origin"), F.first(s.cat).alias(s.cat),
            F.count(F.lit(1)).alias("_n"))
        ctx = ctx.where(F.col("_n") == s.context)
        vals = F.transform("_s", lambda x: x["v"])
        mean_ok = F.aggregate(F.filter(vals, lambda v: v.isNotNull()), F.lit(0.0), lambda a, v: a + v) / \
            F.greatest(F.size(F.filter(vals, lambda v: v.isNotNull())), F.lit(1))
        ctx = ctx.select(s.item, "origin", F.col(s.cat).cast("long").alias("cat"),
                         F.transform(vals, lambda v: F.coalesce(v, mean_ok)).alias("ctx"))
        ctx = ctx.withColumn("scale", 1 + F.aggregate("ctx", F.lit(0.0), lambda a, v: a + F.abs(v)) / s.context)
        steps = cal.sparkSession.createDataFrame([(h, m["coefficients"], m["intercept"], m["sigma"]) for h, m in self.steps.items()],
                                                 "h int, _coefficients array<double>, _intercept double, _sigma double")
        fut = future.select(s.item, F.col(s.month).alias("_m"), *s.covariates)
        # One row per step of the horizon on the broadcast side.
        rows = (ctx.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(s.horizon)))).join(F.broadcast(steps), "h")
                .withColumn("_m", F.add_months("origin", F.col("h"))).join(fut, [s.item, "_m"], "left").join(self.levels, ["h", "cat"], "left"))
        feats = _features(F.col("ctx"), F.col("scale"), [F.coalesce(F.col(c), F.lit(0.0)) for c in s.covariates], F.month("_m"))
        shared = F.aggregate(F.zip_with(feats, "_coefficients", lambda x, c: x * c), F.lit(0.0), lambda a, x: a + x)
        scored = rows.withColumn("_middle", shared + F.col("_intercept") + F.coalesce("level", F.lit(0.0)))
        bands = [((F.col("_middle") + NormalDist().inv_cdf(q) * F.col("_sigma")) * F.col("scale")).alias(f"p{int(round(q * 100))}") for q in quantiles]
        return scored.select(s.item, F.col("h").alias("step"), F.col("_m").alias(s.month), *bands)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``(step, position, coefficient, sigma)``: the intercept at -1, the features from 0, then the levels by series id."""
        rows = []
        for h, m in self.steps.items():
            rows += [(h, i, float(c), m["sigma"]) for i, c in enumerate([m["intercept"], *m["coefficients"]], -1)]
        shared = spark.createDataFrame(rows, "step int, position long, coefficient double, sigma double")
        width = len(self.steps[1]["coefficients"])
        sigmas = shared.where("position = -1").select("step", "sigma")
        levels = self.levels.select(F.col("h").alias("step"), (F.col("cat") + width).alias("position"), F.col("level").alias("coefficient"))
        return shared.union(levels.join(F.broadcast(sigmas), "step").select(*shared.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")
        meta = {"steps": self.steps, "spec": {key: getattr(self.spec, key) for key in
                                              ("item", "month", "target", "covariates", "cat", "context", "horizon", "reg")}}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledForecastModel":
        meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
        return cls(PooledForecaster(**meta["spec"]), {int(h): m for h, m in meta["steps"].items()}, spark.read.parquet(f"{path}/levels"))
