import json
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loom.operators.features import ChurnCleanerModel
from loom.plans import churn as ch
from loom.plans import forecasting as fo
from loom.plans import responses as rp
from loom.plans import sales as sa
from tests.conftest import data_root


def part_lines(folder):
    out = []
    for dirpath, _, files in os.walk(folder):
        for f in sorted(files):
            if f.startswith("part-"):
                out += open(os.path.join(dirpath, f)).read().splitlines()
    return out


def test_prepare_churn_writes_label_first_sets(spark, scratch_dir):
    root = data_root("sf0.01")
    model = ch.run_prepare_churn(spark, root, scratch_dir)
    width = len(model.feature_names())
    for split in ("train", "validation", "test"):
        lines = part_lines(os.path.join(scratch_dir, "sets", f"split={split}"))
        assert lines and all(len(line.split(",")) == width + 1 for line in lines)
        assert {line.split(",")[0] for line in lines} <= {"0.0", "1.0"}
    unlabelled = part_lines(os.path.join(scratch_dir, "test_unlabelled"))
    assert len(unlabelled) == len(part_lines(os.path.join(scratch_dir, "sets", "split=test")))
    assert all(len(line.split(",")) == width for line in unlabelled)
    loaded = ChurnCleanerModel.load(os.path.join(scratch_dir, "cleaning"))
    assert loaded.feature_names() == model.feature_names()
    assert loaded.getOrDefault("boxCoxLambda") == model.getOrDefault("boxCoxLambda")
    ch.run_prepare_churn(spark, root, os.path.join(scratch_dir, "svm"), fmt="libsvm")
    svm = spark.read.format("libsvm").load(os.path.join(scratch_dir, "svm", "sets"))
    assert svm.count() == ch.prepare_churn(spark, root).count()


def test_collapsed_levels_give_fewer_features(spark):
    root = data_root("sf0.01")
    full, _ = ch.prepared_rows(spark, root)
    collapsed, _ = ch.prepared_rows(spark, root, collapse=True)
    assert len(collapsed.feature_names()) == len(full.feature_names()) - 7


def test_weather_export_files(spark, scratch_dir):
    root = data_root("odd")
    sa.run_weather_measure_export(spark, root, scratch_dir)
    measures = sorted(d for d in os.listdir(os.path.join(scratch_dir, "by_measure")) if d.startswith("measure="))
    assert measures == [f"measure={m}" for m in sorted(sa.WEATHER_MEASURES)]
    lines = part_lines(os.path.join(scratch_dir, "by_measure", "measure=high"))
    assert lines and all(len(line.split(",")) == 3 for line in lines)
    wide = part_lines(os.path.join(scratch_dir, "wide"))
    assert len(wide) == sa.weather_rows(spark, root).count()


def test_packed_json_omits_absent_fields(spark, scratch_dir):
    root = data_root("sf0.01")
    fo.run_prepare_forecast_data(spark, root, scratch_dir)
    none = [json.loads(x) for x in part_lines(os.path.join(scratch_dir, "covariate_set=none", "split=train"))]
    assert none and all(set(r) == {"start", "target", "cat"} for r in none)
    every = [json.loads(x) for x in part_lines(os.path.join(scratch_dir, "covariate_set=all", "split=test"))]
    assert all(len(r["dynamic_feat"]) == 5 for r in every)


def test_unpack_quarantines_with_reason(spark, scratch_dir):
    root = data_root("odd")
    out, bad = os.path.join(scratch_dir, "fc"), os.path.join(scratch_dir, "bad")
    rp.run_unpack_forecasts(spark, root, out, bad)
    rejected = spark.read.parquet(bad)
    assert rejected.count() > 0 and rejected.where(F.col("reason").isNull()).count() == 0
    assert spark.read.parquet(out).count() == rp.unpack_forecasts(spark, root).count()


@pytest.mark.slow
def test_churn_experiment_writes_model_predictions_and_metrics(spark, scratch_dir):
    root = data_root("sf0.01")
    preds = ch.run_churn_experiment(spark, root, scratch_dir)
    metrics = spark.read.parquet(os.path.join(scratch_dir, "metrics")).collect()
    assert len(metrics) == 1 and metrics[0].tp + metrics[0].fp + metrics[0].tn + metrics[0].fn == preds.count()
    losses = spark.read.parquet(os.path.join(scratch_dir, "validation_loss")).count()
    model = PipelineModel.load(os.path.join(scratch_dir, "model")).stages[-1]
    assert losses == model.getNumTrees == 200


def test_forecast_requests_and_parquet_series(spark, scratch_dir):
    root = data_root("sf0.01")
    fo.run_pack_forecast_inputs(spark, root, os.path.join(scratch_dir, "requests"))
    reqs = spark.read.json(os.path.join(scratch_dir, "requests")).collect()
    inputs = {r.region: r for r in fo.pack_forecast_inputs(spark, root).collect()}
    assert {r.region for r in reqs} == set(inputs)
    for r in reqs:
        body = json.loads(r.request)
        assert len(body["target"]) == len(inputs[r.region].target)
        assert all(len(a) == len(body["target"]) + 3 for a in body["dynamic_feat"])
    packed = fo.prepare_forecast_data(spark, root).where("covariate_set = 'all' AND split = 'test'")
    packed.select("start", "target", "cat", "dynamic_feat").write.parquet(os.path.join(scratch_dir, "pq"))
    back = fo.read_series(spark, os.path.join(scratch_dir, "pq"), fmt="parquet")
    assert back.count() == sum(len(r.target) for r in packed.collect())
