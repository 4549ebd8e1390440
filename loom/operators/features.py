"""Feature engineering: fitted cleaning stages, indicator encoding and seeded splits.

The churn cleaning is an MLlib ``Estimator``: fitting computes the charges mean, the
category levels and the Box-Cox lambda with Spark aggregations (only those small
results reach the driver), and the fitted ``Transformer`` applies them as native
column expressions. It saves and loads inside a ``PipelineModel``, so the exact
cleaning used in training also runs on batch and streaming scoring input.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.columns import numeric_text, seeded_unit_hash
from loom.operators.profiling import box_cox_column, box_cox_lambda, long_form

def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null text levels of each column (code-point order)."""
    rows = long_form(df, cols).where(F.col("value").isNotNull()).select("column", "value").distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        levels[r["column"]].append(r["value"])
    for vals in levels.values():
        vals.sort(key=lambda s: s.encode("utf-8"))
    return levels


def indicator_columns(levels: dict[str, list[str]], drop_first: bool = True
                      ) -> list[tuple[str, Column]]:
    """``(name, 0/1 column)`` per kept level; NULL or unseen text gives 0 everywhere."""
    out = []
    for c, vals in levels.items():
        for v in (vals[1:] if drop_first else vals):
            out.append((f"{c}_{v}", F.when(F.col(c).cast("string") == F.lit(v), 1.0).otherwise(0.0)))
    return out


class _ChurnCleanerParams(Params):
    categoricals = Param(Params._dummy(), "categoricals", "categorical columns, in order",
                         TypeConverters.toListString)
    numerics = Param(Params._dummy(), "numerics", "numeric columns used as they are",
                     TypeConverters.toListString)
    chargesCol = Param(Params._dummy(), "chargesCol", "charges text column",
                       TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "features array column",
                      TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "features vector column",
                      TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(chargesCol="TotalCharges", outputCol="features",
                         vectorCol="features_vec")


class ChurnCleaner(Estimator, _ChurnCleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the charges mean, the category levels and the Box-Cox lambda.

    ``fit`` expects rows that are already deduplicated when the caller wants the
    levels and lambda fitted on merged rows; ``fit_mean`` may be given separately
    because the mean is taken over all stored rows before deduplication.
    """

    @keyword_only
    def __init__(self, *, categoricals=None, numerics=None, chargesCol="TotalCharges",
                 outputCol="features", vectorCol="features_vec"):
        super().__init__()
        self._set(**self._input_kwargs)
        self.fit_mean: float | None = None

    def _fit(self, df: DataFrame) -> "ChurnCleanerModel":
        charges = self.getOrDefault("chargesCol")
        if self.fit_mean is None:
            mean = df.agg(F.avg(numeric_text(charges))).collect()[0][0]
        else:
            mean = self.fit_mean
        cats = self.getOrDefault("categoricals")
        levels = fit_levels(df, cats)
        filled = df.select(F.coalesce(numeric_text(charges), F.lit(mean)).alias("x"))
        lam, _, _ = box_cox_lambda(filled, "x", with_llf=False)
        model = ChurnCleanerModel(categoricals=cats, numerics=self.getOrDefault("numerics"),
                                  chargesCol=charges, outputCol=self.getOrDefault("outputCol"),
                                  vectorCol=self.getOrDefault("vectorCol"),
                                  chargesMean=float(mean), boxCoxLambda=float(lam),
                                  levelsJson=json.dumps(levels))
        return model


class ChurnCleanerModel(Model, _ChurnCleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted cleaning: impute charges, Box-Cox them, expand indicators."""

    chargesMean = Param(Params._dummy(), "chargesMean", "fitted charges mean",
                        TypeConverters.toFloat)
    boxCoxLambda = Param(Params._dummy(), "boxCoxLambda", "fitted Box-Cox lambda",
                         TypeConverters.toFloat)
    levelsJson = Param(Params._dummy(), "levelsJson", "fitted levels per column, JSON",
                       TypeConverters.toString)

    @keyword_only
    def __init__(self, *, categoricals=None, numerics=None, chargesCol="TotalCharges",
                 outputCol="features", vectorCol="features_vec", chargesMean=None,
                 boxCoxLambda=None, levelsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault("levelsJson"))

    def feature_names(self) -> list[str]:
        base = list(self.getOrDefault("numerics")) + [self.getOrDefault("chargesCol")]
        return base + [name for name, _ in indicator_columns(self.levels)]

    def feature_columns(self) -> list[Column]:
        charges = F.coalesce(numeric_text(self.getOrDefault("chargesCol")),
                             F.lit(self.getOrDefault("chargesMean")))
        cols = [F.col(c).cast("double") for c in self.getOrDefault("numerics")]
        cols.append(box_cox_column(charges, self.getOrDefault("boxCoxLambda")))
        cols += [expr for _, expr in indicator_columns(self.levels)]
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.array(*self.feature_columns())
        out = df.withColumn(self.getOrDefault("outputCol"), arr)
        complete = F.forall(F.col(self.getOrDefault("outputCol")), lambda x: x.isNotNull())
        return out.withColumn(self.getOrDefault("vectorCol"),
                              F.when(complete, array_to_vector(self.getOrDefault("outputCol"))))


def exact_split(df: DataFrame, id_col: str, seed: int, cuts: Sequence[float],
                names: Sequence[str], buckets: int = 1024, rank_col: str | None = None) -> DataFrame:
    """Seeded shuffle cut at ``floor(cut * n)``: adds ``split`` with exact sizes.

    Each row's place in the shuffle is the md5 of ``seed:id`` (ties by id), so the
    result depends only on the ids, not on partitioning. The global rank comes from
    hash-range buckets: per-bucket counts give offsets, and rows are ranked within
    their own bucket, so no task ever sorts the whole table.
    """
    h = seeded_unit_hash(seed, F.col(id_col))
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.floor(F.col("_h") * buckets).cast("int"))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bc").over(Window.partitionBy()).alias("_n"))
    within = Window.partitionBy("_bucket").orderBy("_h", id_col)
    ranked = (keyed.join(F.broadcast(offsets), "_bucket")
              .withColumn("_rank", F.row_number().over(within) + F.col("_off")))
    split = F.lit(names[len(cuts)])
    for cut, name in reversed(list(zip(cuts, names))):
        split = F.when(F.col("_rank") <= F.floor(F.col("_n") * F.lit(cut)), F.lit(name)).otherwise(split)
    out = ranked.withColumn("split", split)
    if rank_col:
        out = out.withColumn(rank_col, F.col("_rank"))
    return out.drop("_h", "_bucket", "_bc", "_off", "_n", "_rank")
