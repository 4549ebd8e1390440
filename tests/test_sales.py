import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.functions.columns import period_month
from loom.operators.panel import calendar_index, normalize_columns, uninformative_columns
from loom.operators.stationarity import adf_by_series, adf_pvalue, adf_test
from loom.plans import sales as sa
from tests.conftest import data_root

SQL_QUERIES = {"clean_sales_ledger": sa.clean_sales_ledger, "item_panel": sa.item_panel,
               "region_panel": sa.region_panel, "calendar_index": sa.calendar_index_query,
               "series_ids": sa.series_ids, "holdout_split": sa.holdout_split,
               "series_span_report": sa.series_span_report, "sample_series": sa.sample_series,
               "weather_measure_export": sa.weather_measure_export,
               "join_weather_covariates": sa.join_weather_covariates,
               "sales_weather_coverage": sa.sales_weather_coverage,
               "time_features": sa.time_features, "holiday_features": sa.holiday_features,
               "make_stationary": sa.make_stationary, "weather_profile": sa.weather_profile,
               "sales_column_profile": sa.sales_column_profile}


def test_uninformative_columns_small(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 1, None)], "a int, b int, c int")
    assert uninformative_columns(df) == ["a", "b"]


def test_name_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`U D1` int, `ud1` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_period_month(spark):
    df = spark.createDataFrame([("2010M1",), ("2010M12",), ("2010M13",), ("2010M01",), (None,)], "t string")
    got = [r[0] for r in df.select(period_month("t")).collect()]
    assert [str(g) if g else None for g in got] == ["2010-01-01", "2010-12-01", None, "2010-01-01", None]


def test_calendar_index_fills_gap(spark):
    df = spark.createDataFrame([("a", "2010-01-01", 1.0), ("a", "2010-02-01", 2.0), ("a", "2010-04-01", 4.0)],
                               "item string, month string, amount double").withColumn("month", F.to_date("month"))
    rows = calendar_index(df, "item", "month", "amount").orderBy("month").collect()
    assert [(str(r.month), r.position, r.amount) for r in rows] == [
        ("2010-01-01", 0, 1.0), ("2010-02-01", 1, 2.0), ("2010-03-01", 2, None), ("2010-04-01", 3, 4.0)]


def test_adf_separates_noise_walk_and_constant(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    rows = ([("noise", i, float(v)) for i, v in enumerate(noise)]
            + [("walk", i, float(v)) for i, v in enumerate(walk)]
            + [("flat", i, 3.0) for i in range(200)])
    df = spark.createDataFrame(rows, "item string, t int, value double")
    got = {r.item: r for r in adf_by_series(df, ["item"], "t", "value").collect()}
    assert got["noise"].stationary and got["noise"].p < 0.01
    assert not got["walk"].stationary
    assert got["flat"].p is None and not got["flat"].stationary


def test_adf_against_direct_least_squares():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=40)) + 0.3 * rng.normal(size=40)
    lag, stat, p = adf_test(y)
    n = len(y)
    m = min(int(np.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)

    def fit(k, start):
        rows, target = [], []
        for t in range(start, n + 1):
            rows.append([1.0, y[t - 2]] + [y[t - 1 - j] - y[t - 2 - j] for j in range(1, k + 1)])
            target.append(y[t - 1] - y[t - 2])
        X, z = np.array(rows), np.array(target)
        beta = np.linalg.solve(X.T @ X, X.T @ z)
        r = z - X @ beta
        return X, beta, float(r @ r)

    aics = []
    for k in range(m + 1):
        X, _, ssr = fit(k, m + 2)
        aics.append(len(X) * np.log(ssr / len(X)) + 2 * (k + 2))
    assert lag == int(np.argmin(aics))
    X, beta, ssr = fit(lag, lag + 2)
    se = np.sqrt(ssr / (len(X) - X.shape[1]) * np.linalg.inv(X.T @ X)[1, 1])
    assert stat == pytest.approx(beta[1] / se, rel=1e-9)
    assert p == pytest.approx(adf_pvalue(stat))


def test_adf_pvalue_critical_points():
    assert adf_pvalue(-3.43) == pytest.approx(0.01, abs=1.5e-3)
    assert adf_pvalue(-2.86) == pytest.approx(0.05, abs=3e-3)
    assert adf_pvalue(-20) == 0.0 and adf_pvalue(3) == 1.0


def test_stationarity_counts_consistent(spark):
    root = data_root("sf0.01")
    counts = {r.measure: r for r in sa.stationarity_counts(spark, root).collect()}
    assert set(counts) == {"amount", "high", "low", "rainfall", "snowfall", "daylight_hours"}
    sales = sa.sales_stationarity(spark, root)
    assert counts["amount"].series == sales.count()
    for r in counts.values():
        assert r.stationary + r.non_stationary == r.series
        assert r.undefined <= r.non_stationary


def test_training_windows_use_training_months_only(spark):
    root = data_root("sf0.01")
    wins = sa.training_windows(spark, root).collect()
    flags = {(r.region, r.month): r for r in sa.holdout_split(spark, root).collect()}
    assert wins
    for w in wins:
        assert len(w.context) == 6 and len(w.target) == 3
        assert flags[(w.region, w.start)].in_train


def test_profiles(spark):
    root = data_root("odd")
    prof = {r.column: r for r in sa.sales_column_profile(spark, root).collect()}
    assert prof["annotation"].dropped and not prof["amount"].dropped
    weather = {r.column: r for r in sa.weather_profile(spark, root).collect()}
    assert set(weather) == {"Region", "Month", "High", "Low", "RainFall", "Snowfall", "Daylight_Hours"}


def test_weather_stationarity_matches_direct_test(spark):
    root = data_root("sf0.01")
    got = {(r.region, r.measure): r for r in sa.weather_stationarity(spark, root).collect()}
    series = {}
    for r in sa.weather_measure_export(spark, root).collect():
        if r.value is not None and r.month is not None:
            series.setdefault((r.region, r.measure), []).append((r.month, r.value))
    assert got.keys() == series.keys()
    for key, pts in series.items():
        lag, stat, p = adf_test([v for _, v in sorted(pts)])
        assert got[key].n == len(pts) and got[key].lag == lag
        assert (got[key].stat is None and stat is None) or got[key].stat == pytest.approx(stat, rel=1e-9)


def test_training_windows_brute_force(spark):
    root = data_root("odd")
    got = sorted((r.region, r.start, tuple(r.context), tuple(r.target))
                 for r in sa.training_windows(spark, root).collect())
    by = {}
    for r in sa.holdout_split(spark, root).collect():
        by.setdefault(r.region, []).append(r)
    want = []
    for region, rows in by.items():
        rows.sort(key=lambda r: r.month)
        for i in range(len(rows) - 8):
            win = rows[i:i + 9]
            if all(w.in_train and w.amount is not None for w in win):
                want.append((region, win[0].month, tuple(w.amount for w in win[:6]),
                             tuple(w.amount for w in win[6:])))
    assert got == sorted(want)
    sampled = sa.training_windows(spark, root, fraction=0.5).collect()
    assert 0 < len(sampled) < len(got)


def test_calendar_positional_mode(spark):
    df = spark.createDataFrame([("a", "2010-01-01", 1.0), ("a", "2010-02-01", 2.0), ("a", "2010-04-01", 4.0)],
                               "item string, month string, amount double").withColumn("month", F.to_date("month"))
    rows = calendar_index(df, "item", "month", "amount", mode="positional").orderBy("position").collect()
    assert [(str(r.month), r.amount) for r in rows] == [
        ("2010-01-01", 1.0), ("2010-02-01", 2.0), ("2010-03-01", 4.0)]


def test_training_window_weights(spark):
    wins = sa.training_windows(spark, data_root("sf0.01"), half_life=6).collect()
    by = {}
    for w in wins:
        by.setdefault(w.region, []).append(w)
    for rows in by.values():
        rows.sort(key=lambda r: r.start)
        assert rows[-1].weight == pytest.approx(1.0)
        assert all(a.weight <= b.weight for a, b in zip(rows, rows[1:]))
