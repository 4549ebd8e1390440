import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loom.operators.features import exact_split
from loom.operators.profiling import exact_quantiles
from loom.operators.ranking import running_totals
from loom.plans import churn, flights, responses, sales
from tests.conftest import data_root

# Queries that touch fact-sized inputs: none may run a row-at-a-time Python UDF or a
# window without a partition key (that would put a whole input in one task).
FACT_QUERIES = {
    "departure_delay_stats": flights.departure_delay_stats,
    "popular_aircraft_types": flights.popular_aircraft_types,
    "ingest_flight_records": flights.ingest_flight_records,
    "delay_distribution": flights.delay_distribution,
    "monthly_delay_trend": flights.monthly_delay_trend,
    "feed_lateness": flights.feed_lateness,
    "churn_describe": churn.churn_describe,
    "churn_crosstabs": churn.churn_crosstabs,
    "churn_average_precision": churn.churn_average_precision,
    "churn_calibration": churn.churn_calibration,
    "item_panel": sales.item_panel,
    "time_features": sales.time_features,
    "make_stationary": sales.make_stationary,
    "holiday_features": sales.holiday_features,
    "unpack_forecasts": responses.unpack_forecasts,
    "quantile_loss": responses.quantile_loss,
    "forecast_interval_coverage": responses.forecast_interval_coverage,
}


def window_is_partitioned(line: str) -> bool:
    """Whether a physical Window node has a partition key.

    The node prints ``[functions], [partition keys], [ordering]`` and leaves out an
    empty list, so two groups mean either no ordering or no partition key; an
    ordering is recognised by its ASC/DESC markers.
    """
    text = line[line.index("Window [") + len("Window "):]
    depth, groups, current = 0, [], ""
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = ""
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(current)
                continue
        if depth >= 1:
            current += ch
    if len(groups) >= 3:
        return True
    return len(groups) == 2 and " ASC" not in groups[1] and " DESC" not in groups[1]


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_fact_plans_stay_distributed(spark, name):
    df = FACT_QUERIES[name](spark, data_root("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all(window_is_partitioned(line) for line in windows), windows


def test_flight_scan_prunes_columns(spark):
    plan = flights.top_model_families(spark, data_root("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<tail_number:string>" in plan or "tail_number:string>" in plan
    assert "remarks" not in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=80, unique=True),
       cut=st.floats(min_value=0.05, max_value=0.95))
def test_exact_split_sizes_property(spark, ids, cut):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    out = exact_split(df, "id", 7, [cut], ["a", "b"], buckets=8).collect()
    n = len(ids)
    assert sorted(r.id for r in out) == sorted(ids)
    assert sum(r.split == "a" for r in out) == math.floor(cut * n)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=120),
       probs=st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=4, unique=True))
def test_exact_quantiles_property(spark, values, probs):
    df = spark.createDataFrame([("m", float(v)) for v in values], "measure string, value double")
    got = {round(r.p, 12): r.q for r in exact_quantiles(df, probs, buckets=5).collect()}
    for p in probs:
        assert got[round(p, 12)] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=60, unique=True))
def test_running_totals_property(spark, values):
    df = spark.createDataFrame([(float(v), 1) for v in values], "score double, c int")
    got = {r.score: r.cum_c for r in running_totals(df, [], "score", ["c"], descending=True,
                                                     buckets=4).collect()}
    ordered = sorted(values, reverse=True)
    for rank, v in enumerate(ordered, start=1):
        assert got[float(v)] == rank


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-30, max_value=30), min_size=1, max_size=80))
def test_histogram_matches_numpy(spark, values):
    from loom.operators.profiling import equal_width_histogram
    df = spark.createDataFrame([("m", float(v)) for v in values], "measure string, value double")
    rows = sorted(equal_width_histogram(df, "measure", "value", 10).collect(), key=lambda r: r.bin)
    assert len(rows) == 10
    lo, hi = min(values), max(values)
    if lo == hi:
        assert [r.rows for r in rows] == [len(values)] + [0] * 9
    else:
        counts, _ = np.histogram(values, bins=10, range=(lo, hi))
        assert [r.rows for r in rows] == list(counts)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.one_of(st.none(), st.integers(-20, 20)),
                                st.one_of(st.none(), st.integers(-20, 20))), min_size=1, max_size=60))
def test_pairwise_correlation_matches_numpy(spark, pairs):
    from loom.operators.profiling import pair_correlations
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a int, b int")
    got = {(r.x, r.y): r for r in pair_correlations(df, ["a", "b"], {}).collect()}
    both = [(a, b) for a, b in pairs if a is not None and b is not None]
    r = got[("a", "b")]
    assert r.n == len(both) and got[("b", "a")].corr == r.corr
    xs, ys = np.array([p[0] for p in both], float), np.array([p[1] for p in both], float)
    if len(both) < 2 or xs.std() == 0 or ys.std() == 0:
        assert r.corr is None
    else:
        assert r.corr == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]), abs=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=1, max_size=60))
def test_average_precision_matches_direct(spark, rows):
    from loom.operators.metrics import average_precision
    df = spark.createDataFrame([(y, s / 6) for y, s in rows], "y int, s double")
    got = average_precision(df, "y", "s").collect()[0]
    positives = sum(y for y, _ in rows)
    if positives == 0:
        assert got.average_precision is None
        return
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        hit = [y for y, s in rows if s >= t]
        precision, recall = sum(hit) / len(hit), sum(hit) / positives
        ap += (recall - prev_recall) * precision
        prev_recall = recall
    assert got.average_precision == pytest.approx(ap, abs=1e-12)


def test_top_types_limit_before_the_shuffle(spark):
    plan = flights.popular_aircraft_types(spark, data_root("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
