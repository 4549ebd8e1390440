"""Inputs that a feed may deliver but rarely does; all rows are made up for the tests."""

import numpy as np
import pytest

from loom.functions.columns import clock_seconds
from loom.operators.panel import dense_ids
from loom.operators.profiling import box_cox_lambda, describe
from loom.operators.stationarity import adf_by_series
from loom.plans.responses import with_parsed_replies

REPLY = '{"predictions":[{"quantiles":{"0.1":[1,2,3],"0.5":[1.5,2,3],"0.9":[2,3,4]}}]}'


@pytest.mark.parametrize("text, valid", [
    (REPLY, True), (f" {REPLY}\n", True), ('{"predictions":[]}', False), ('{"error":"busy"}', False), (REPLY[:-4], False),
    (REPLY + " trailing", False), (REPLY + "}", False), (REPLY + "]", False), (f"{REPLY},{REPLY}", False),
    (REPLY.replace("1.5", '"NaN"'), False), (REPLY.replace("[1,2,3]", "[1,2]"), False), (None, False)])
def test_only_whole_replies_with_numbers_are_valid(spark, text, valid):
    row = with_parsed_replies(spark.createDataFrame([(text,)], "response string")).first()
    assert (row.reason is None) == valid
    assert not valid or row.q50 == [1.5, 2.0, 3.0]


def test_measures_and_series_without_values_keep_their_row(spark):
    rows = [("empty", i, None) for i in range(5)] + [("full", i, float(i * i * 7919 % 101)) for i in range(30)]
    df = spark.createDataFrame(rows, "measure string, month int, value double")
    assert {r.measure: (r.n, r.q50 is None) for r in describe(df).collect()} == {"empty": (0, True), "full": (30, False)}
    tests = {r.measure: (r.n, r.p is None) for r in adf_by_series(df, ["measure"], "month", "value").collect()}
    assert tests == {"empty": (0, True), "full": (30, False)}


@pytest.mark.parametrize("true", [5.0, -5.0, 0.3])
def test_box_cox_finds_lambdas_of_any_size(spark, true):
    normal = np.random.default_rng(1).normal(10, 1, 4000)
    x = (true * normal + 1) ** (1 / true) if true > 0 else normal ** (1 / true)
    lam, llf, n = box_cox_lambda(spark.createDataFrame([(float(v),) for v in x], "x double"), "x")

    def height(k):
        return (k - 1) * np.log(x).sum() - len(x) / 2 * np.log(np.var((x ** k - 1) / k))

    assert n == len(x) and llf == pytest.approx(height(lam))
    assert height(lam) >= max(height(lam + d) for d in (-0.01, 0.01))
    assert abs(lam) > 3 if abs(true) > 3 else abs(lam) < 2


def test_clock_text_ends_with_its_seconds(spark):
    df = spark.createDataFrame([("09:05:00",), ("09:05:00\n",)], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == [32700, None]


@pytest.mark.parametrize("ranges", [1, 7])
def test_series_ids_are_dense_across_ranges(spark, ranges):
    rows = [(f"item {i * 37 % 200}", f"2010-0{1 + i % 3}-01") for i in range(200)] + [(None, "2010-02-01")]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = dense_ids(spark.createDataFrame(rows, "item string, month string"), "item", "month").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    ordered = sorted(found, key=lambda r: r.series_id)
    assert [r.series_id for r in ordered] == list(range(201))
    assert [(r.first_month, r["item"] or "") for r in ordered] == sorted((month, item or "") for item, month in rows)
