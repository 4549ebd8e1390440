"""Regional sales forecasting: packed series, a shared probabilistic model and its error.

Series are the regional panel on each region's calendar (gaps stay NULL). Weather
covariates are joined by region and month and zero-filled; ``series_id`` is the
category of the shared model. The last three calendar months of each region are
held out; the model sees only earlier amounts, so changing hold-out amounts can
never change a forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import period_month
from loom.operators.forecast import PooledForecaster, PooledForecastModel
from loom.operators.panel import calendar_index, dense_ids, from_end, pack_series
from loom.operators.relational import bounded_broadcast
from loom.plans.sales import (WEATHER_MEASURES, join_covariates, region_panel, series_ids,
                              weather_covariates)
from loom.session import checkpointed, work_dir
from loom.sources.sinks import write_table
from loom.sources.tables import load_table

COVARIATE_SETS = {"none": [], "high": ["high"], "rainfall": ["rainfall"], "all": list(WEATHER_MEASURES)}
HORIZON = 3
CONTEXT = 6
PACKED_SCHEMA = "start string, target array<double>, cat int, dynamic_feat array<array<double>>"


def forecast_panel(spark: SparkSession, root: str) -> DataFrame:
    """``(region, month, amount, covariates..., cat, from_end)`` on each region's calendar.

    Covariates come from the weather join on panel rows and are 0 in gap months.
    """
    # One row per region and month, used several times below: the ledger is read once.
    regions = checkpointed(region_panel(spark, root))
    panel = join_covariates(regions, weather_covariates(spark, root))
    cal = calendar_index(panel.select("region", "month", "amount"), "region", "month", "amount")
    covs = panel.select("region", "month", *WEATHER_MEASURES)
    ids = dense_ids(regions, "region", "month").select("region", F.col("series_id").alias("cat"))
    out = (cal.join(covs, ["region", "month"], "left").join(ids, "region")
           .withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in WEATHER_MEASURES}))
    return out.withColumn("from_end", from_end(out, "region", "month"))


# ---------------------------------------------------------------------------
# Packed series


def packed_series(spark: SparkSession, root: str) -> DataFrame:
    panel = checkpointed(forecast_panel(spark, root))
    outs = []
    for name, covs in COVARIATE_SETS.items():
        for split, keep in (("train", F.col("from_end") > HORIZON), ("test", F.lit(True))):
            packed = pack_series(panel.where(keep), "region", "month", "amount", covs)
            cats = panel.select("region", "cat").distinct()
            outs.append(packed.join(cats, "region").select(
                F.lit(name).alias("covariate_set"), F.lit(split).alias("split"), "region",
                F.date_format(F.last_day("first_month"), "yyyy-MM-dd 00:00:00").alias("start"),
                F.col("cat").cast("int").alias("cat"), "target", "dynamic_feat"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out.where(F.size("target") > 0)


def prepare_forecast_data(spark: SparkSession, root: str) -> DataFrame:
    """Packed per-region series for each covariate set and split ('train' without the last
    three months, 'test' whole).
    """
    return packed_series(spark, root)


def check_packed(packed: DataFrame) -> None:
    """Fail when a covariate array has a NULL or a length other than the target's."""
    bad = F.exists(F.coalesce("dynamic_feat", F.array().cast("array<array<double>>")),
                   lambda a: (F.size(a) != F.size("target")) | F.exists(a, lambda x: x.isNull()))
    if packed.where(bad).limit(1).count():
        raise ValueError("covariates must be NULL-free and as long as the target")


def run_prepare_forecast_data(spark: SparkSession, root: str, out: str) -> None:
    """One JSON Lines set per covariate set and split; absent fields are omitted."""
    packed = packed_series(spark, root)
    check_packed(packed)
    (packed.select("covariate_set", "split", "start", "target", "cat", "dynamic_feat")
     .write.mode("overwrite").partitionBy("covariate_set", "split").json(out))


def read_series(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Packed series (JSON Lines or Parquet) back to long rows ``(cat, month, value)``.

    NULL and NaN targets are missing values.
    """
    packed = spark.read.schema(PACKED_SCHEMA).format(fmt).load(path)
    first = F.trunc(F.to_date(F.substring("start", 1, 10)), "month")
    rows = packed.select("cat", first.alias("first"), F.posexplode("target").alias("pos", "v"))
    return rows.select("cat", F.add_months("first", F.col("pos")).alias("month"),
                       F.when(~F.isnan("v"), F.col("v")).alias("value"))


def read_packed_series(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: write the packed sets, read set 'all' / split 'test' back as a long panel."""
    out = work_dir(spark, "packed-series")
    run_prepare_forecast_data(spark, root, out)
    long = read_series(spark, f"{out}/covariate_set=all/split=test")
    ids = series_ids(spark, root).select("region", F.col("series_id").alias("cat"))
    return long.join(bounded_broadcast(ids), "cat").select("region", "month", "value")


def pack_forecast_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per region: training target history and five covariates covering it plus the horizon."""
    panel = checkpointed(forecast_panel(spark, root))
    history = pack_series(panel.where(F.col("from_end") > HORIZON), "region", "month", "amount")
    covs = pack_series(panel, "region", "month", "amount", WEATHER_MEASURES)
    cats = panel.select("region", "cat").distinct()
    return (history.select("region", F.col("first_month").alias("start"), "target")
            .join(covs.select("region", "dynamic_feat"), "region").join(cats, "region")
            .select("region", "start", F.col("cat").cast("int").alias("cat"), "target", "dynamic_feat"))


def run_pack_forecast_inputs(spark: SparkSession, root: str, out: str) -> None:
    """One JSON request body per region (start as a date, target, cat, covariates)."""
    inputs = pack_forecast_inputs(spark, root)
    body = F.to_json(F.struct(F.date_format("start", "yyyy-MM-dd").alias("start"), "target", "cat",
                              "dynamic_feat"))
    inputs.select("region", body.alias("request")).write.mode("overwrite").json(out)


# ---------------------------------------------------------------------------
# Model, forecasts and error


def fit_panel_model(panel: DataFrame, covariates: list[str], usable: Column) -> PooledForecastModel:
    spec = PooledForecaster("region", "month", "amount", covariates, "cat", CONTEXT, HORIZON)
    return spec.fit(panel, usable)


def holdout_forecasts(spark: SparkSession, panel: DataFrame, covariates: list[str],
                      hidden: int = HORIZON) -> tuple[PooledForecastModel, DataFrame]:
    """Fit on months before each region's last ``hidden`` months; forecast the next three."""
    usable = F.col("from_end") > hidden
    model = fit_panel_model(panel, covariates, usable)
    future = panel.select("region", "month", *covariates)
    return model, model.forecast(panel, usable, future)


def region_mape(forecasts: DataFrame, panel: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: points (non-NULL, non-zero actuals) and MAPE of p50 over them."""
    actual = panel.select("region", "month", F.col("amount").alias("actual"))
    joined = forecasts.join(actual, ["region", "month"], "left")
    ok = F.col("actual").isNotNull() & (F.col("actual") != 0)
    return joined.groupBy(*keys).agg(
        F.count_if(ok).cast("long").alias("points"),
        (100 * F.avg(F.when(ok, F.abs((F.col("actual") - F.col("p50")) / F.col("actual"))))).alias("mape"))


def forecast_experiment(spark: SparkSession, root: str) -> DataFrame:
    """p10, p50 and p90 for the three held-out months of every region, from the shared model
    (saved on the way).
    """
    panel = checkpointed(forecast_panel(spark, root))
    model, fc = holdout_forecasts(spark, panel, COVARIATE_SETS["all"])
    model.save(spark, work_dir(spark, "forecaster"))
    return fc.select("region", "step", "month", "p10", "p50", "p90")


def run_forecast_experiment(spark: SparkSession, root: str, out: str) -> None:
    """Save the model, write forecasts and per-region plus overall MAPE."""
    panel = checkpointed(forecast_panel(spark, root))
    model, fc = holdout_forecasts(spark, panel, COVARIATE_SETS["all"])
    model.save(spark, f"{out}/model")
    write_table(fc, f"{out}/forecasts", replace_all=True)
    per = region_mape(spark.read.parquet(f"{out}/forecasts"), panel, ["region"])
    write_table(per, f"{out}/mape_by_region", replace_all=True)
    write_table(per.agg(F.avg("mape").alias("mape"), F.count("mape").alias("regions")),
                f"{out}/mape", replace_all=True)


def compare_covariate_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per covariate set: regions forecast, mean per-region MAPE and rank."""
    panel = checkpointed(forecast_panel(spark, root))
    rows = []
    for name, covs in COVARIATE_SETS.items():
        _, fc = holdout_forecasts(spark, panel, covs)
        per = region_mape(fc, panel, ["region"])
        rows.append(per.agg(F.count(F.lit(1)).cast("long").alias("regions"), F.avg("mape").alias("mape"))
                    .select(F.lit(name).alias("covariate_set"), "regions", "mape"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    # Four rows: ranking them in one partition is fine.
    from pyspark.sql import Window
    w = Window.orderBy(F.asc_nulls_last("mape"), "covariate_set")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def backtest(spark: SparkSession, root: str, origins: int = 3) -> DataFrame:
    """Per forecast origin (last 3, 4, 5 months hidden) and region: points and MAPE of the
    median.
    """
    panel = checkpointed(forecast_panel(spark, root))
    outs = []
    for o in range(origins):
        _, fc = holdout_forecasts(spark, panel, COVARIATE_SETS["all"], hidden=HORIZON + o)
        per = region_mape(fc, panel, ["region"])
        outs.append(per.select(F.lit(o).cast("int").alias("origin"), "region", "points", "mape"))
    out = outs[0]
    for r in outs[1:]:
        out = out.unionByName(r)
    return out


def fit_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Fit on each region's training months, save the model, and list its coefficients."""
    panel = checkpointed(forecast_panel(spark, root))
    model = fit_panel_model(panel, COVARIATE_SETS["all"], F.col("from_end") > HORIZON)
    path = work_dir(spark, "forecaster")
    model.save(spark, path)
    return PooledForecastModel.load(spark, path).coefficients(spark)


def what_if_forecast(spark: SparkSession, root: str, last_month: str = "2011-12-01") -> DataFrame:
    """Early-2012 forecasts under each weather scenario, and the change from 'baseline'."""
    panel = checkpointed(forecast_panel(spark, root))
    model = fit_panel_model(panel, COVARIATE_SETS["all"], F.lit(True))
    ending = (panel.groupBy("region").agg(F.max("month").alias("last"))
              .where(F.col("last") == F.to_date(F.lit(last_month))).select("region"))
    outlook = (load_table(spark, root, "weather_outlook")
               .select("scenario", F.col("Region").alias("region"), period_month("Month").alias("month"),
                       *[F.col(c).cast("double").alias(c.lower()) for c in
                         ("High", "Low", "RainFall", "Snowfall", "Daylight_Hours")])
               .dropDuplicates(["scenario", "region", "month"]))
    scenarios = [r[0] for r in outlook.select("scenario").distinct().collect()]
    hist = panel.join(ending, "region", "left_semi")
    outs = []
    for sc in scenarios:
        future = outlook.where(F.col("scenario") == sc).drop("scenario")
        fc = model.forecast(hist, F.lit(True), future)
        outs.append(fc.join(future.select("region", "month"), ["region", "month"])
                    .select(F.lit(sc).alias("scenario"), "region", "month", "p50"))
    if not outs:
        return spark.createDataFrame([], "scenario string, region string, month date, p50 double, delta double")
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    base = out.where(F.col("scenario") == "baseline").select("region", "month", F.col("p50").alias("_base"))
    return out.join(base, ["region", "month"]).select(
        "scenario", "region", "month", "p50", (F.col("p50") - F.col("_base")).alias("delta"))
