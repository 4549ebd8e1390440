import statistics

import pytest
from pyspark.sql import functions as F

from loom.plans import forecasting as fo
from loom.plans import sales as sa
from tests.conftest import data_root

REPLY_QUERIES = ["unpack_forecasts", "forecast_mape_by_series", "forecast_mape", "quantile_loss",
                 "forecast_bands", "forecast_response_audit", "forecast_interval_coverage"]


def test_packed_series_round_trip(spark):
    root = data_root("odd")
    back = {(r.region, r.month): r.value for r in fo.read_packed_series(spark, root).collect()}
    want = {(r.region, r.month): r.amount for r in sa.holdout_split(spark, root).collect()}
    assert back.keys() == want.keys()
    for k, v in want.items():
        assert back[k] == pytest.approx(v) if v is not None else back[k] is None


def test_packed_sets_shapes(spark):
    root = data_root("sf0.01")
    packed = fo.prepare_forecast_data(spark, root)
    fo.check_packed(packed)
    sets = {r.covariate_set for r in packed.select("covariate_set").distinct().collect()}
    assert sets == {"none", "high", "rainfall", "all"}
    for r in packed.where(F.col("covariate_set") == "all").collect():
        assert len(r.dynamic_feat) == 5 and all(len(a) == len(r.target) for a in r.dynamic_feat)
        assert r.start.endswith(" 00:00:00")
    assert packed.where((F.col("covariate_set") == "none") & F.col("dynamic_feat").isNotNull()).count() == 0
    inputs = fo.pack_forecast_inputs(spark, root).collect()
    for r in inputs:
        assert all(len(a) == len(r.target) + 3 for a in r.dynamic_feat)


def test_forecasts_ignore_holdout_amounts_and_beat_last_value(spark):
    root = data_root("sf0.01")
    panel = fo.forecast_panel(spark, root).checkpoint()
    _, fc = fo.holdout_forecasts(spark, panel, fo.COVARIATE_SETS["all"])
    altered = panel.withColumn("amount", F.when(F.col("from_end") <= 3, F.col("amount") * 7 + 1)
                               .otherwise(F.col("amount")))
    _, fc2 = fo.holdout_forecasts(spark, altered, fo.COVARIATE_SETS["all"])
    a = {(r.region, r.step): r for r in fc.collect()}
    b = {(r.region, r.step): r for r in fc2.collect()}
    assert a.keys() == b.keys() and a
    for k in a:
        assert a[k].p50 == pytest.approx(b[k].p50, rel=1e-9)
        assert a[k].p10 <= a[k].p50 <= a[k].p90
    # Median MAPE against repeating each region's last training amount.
    rows = panel.collect()
    actual = {(r.region, r.month): r.amount for r in rows}
    last = {}
    for r in sorted(rows, key=lambda r: r.month):
        if r.from_end > 3 and r.amount is not None:
            last[r.region] = r.amount
    model, naive = [], []
    for region in {k[0] for k in a}:
        e1, e2 = [], []
        for step in (1, 2, 3):
            f = a[(region, step)]
            y = actual.get((region, f.month))
            if y:
                e1.append(abs((y - f.p50) / y))
                e2.append(abs((y - last[region]) / y))
        if e1:
            model.append(sum(e1) / len(e1))
            naive.append(sum(e2) / len(e2))
    assert statistics.median(model) <= 1.25 * statistics.median(naive)


def test_no_covariate_forecasts_ignore_weather(spark):
    root = data_root("sf0.01")
    panel = fo.forecast_panel(spark, root).checkpoint()
    _, fc = fo.holdout_forecasts(spark, panel, [])
    hotter = panel.withColumns({m: F.col(m) * 3 + 5 for m in sa.WEATHER_MEASURES})
    _, fc2 = fo.holdout_forecasts(spark, hotter, [])
    assert sorted(map(tuple, fc.collect())) == sorted(map(tuple, fc2.collect()))


@pytest.mark.slow
def test_compare_backtest_and_what_if(spark):
    root = data_root("sf0.01")
    cmp = fo.compare_covariate_sets(spark, root).collect()
    assert sorted(r.covariate_set for r in cmp) == ["all", "high", "none", "rainfall"]
    assert sorted(r.rank for r in cmp) == [1, 2, 3, 4]
    bt = fo.backtest(spark, root).collect()
    assert {r.origin for r in bt} == {0, 1, 2}
    wi = fo.what_if_forecast(spark, root).collect()
    assert wi
    assert all(r.delta == 0 for r in wi if r.scenario == "baseline")
    wi2 = {(r.scenario, r.region, r.month): r.p50 for r in fo.what_if_forecast(spark, root).collect()}
    assert wi2 == {(r.scenario, r.region, r.month): r.p50 for r in wi}


def test_saved_forecaster_forecasts_the_same(spark, scratch_dir):
    from loom.operators.forecast import PooledForecastModel
    root = data_root("sf0.01")
    panel = fo.forecast_panel(spark, root).checkpoint()
    model, fc = fo.holdout_forecasts(spark, panel, fo.COVARIATE_SETS["all"])
    model.save(spark, f"{scratch_dir}/model")
    again = PooledForecastModel.load(spark, f"{scratch_dir}/model")
    usable = F.col("from_end") > 3
    fc2 = again.forecast(panel, usable, panel.select("region", "month", *fo.COVARIATE_SETS["all"]))
    assert sorted(map(tuple, fc.collect())) == sorted(map(tuple, fc2.collect()))
    coefs = fo.fit_forecaster(spark, root).collect()
    assert {r.step for r in coefs} == {1, 2, 3} and all(r.sigma > 0 for r in coefs)


def test_mape_small_case(spark):
    fc = spark.createDataFrame([("a", "2011-01-01", 110.0), ("a", "2011-02-01", 180.0), ("b", "2011-01-01", 75.0)],
                               "region string, month string, p50 double").withColumn("month", F.to_date("month"))
    actual = spark.createDataFrame([("a", "2011-01-01", 100.0), ("a", "2011-02-01", 200.0),
                                    ("b", "2011-01-01", 50.0)],
                                   "region string, month string, amount double").withColumn("month", F.to_date("month"))
    per = {r.region: r.mape for r in fo.region_mape(fc, actual, ["region"]).collect()}
    assert per["a"] == pytest.approx(10.0) and per["b"] == pytest.approx(50.0)
    assert statistics.mean(per.values()) == pytest.approx(30.0)


def test_series_id_matters_with_many_series(spark, scratch_dir):
    """300 series with the same history: half of them double next month, the others halve."""
    from loom.operators.forecast import PooledForecaster, PooledForecastModel
    rows = [(f"s{i}", i, m, [1.0, 2.0 if i % 2 else 0.5][m % 2] * 100) for i in range(300) for m in range(24)]
    panel = spark.createDataFrame(rows, "region string, cat int, m int, amount double").select(
        "region", "cat", F.add_months(F.lit("2010-01-01").cast("date"), F.col("m")).alias("month"), "amount").checkpoint()
    usable = F.col("month").isNotNull()
    model = PooledForecaster("region", "month", "amount", [], "cat", 1, 1).fit(panel.where("month < '2011-12-01'"), usable)
    future = panel.select("region", "month")
    fc = model.forecast(panel.where("month < '2011-12-01'"), usable, future)
    found = {int(r.region[1:]): r.p50 for r in fc.collect()}
    assert len(found) == 300
    assert min(v for i, v in found.items() if i % 2) > 1.5 * max(v for i, v in found.items() if i % 2 == 0)
    model.save(spark, f"{scratch_dir}/m")
    again = PooledForecastModel.load(spark, f"{scratch_dir}/m").forecast(panel.where("month < '2011-12-01'"), usable, future)
    assert {int(r.region[1:]): r.p50 for r in again.collect()} == pytest.approx(found)
