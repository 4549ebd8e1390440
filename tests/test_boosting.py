import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from loom.operators import boosting
from loom.plans.churn import AveragePrecisionEvaluator, probability_of_churn

SETTINGS = {"featuresCol": "features_vec", "labelCol": "label", "seed": 7}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: two measures, a count, two flags, of which one repeats the other, and three folds."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(900, 2)), rng.integers(0, 70, 900), np.repeat(rng.integers(0, 2, (900, 1)), 2, axis=1)])
    y = (x[:, 0] + x[:, 3] * x[:, 1] + rng.normal(size=900) > 0.5).astype(int)
    return spark.createDataFrame([(Vectors.dense(v), int(c), i % 3) for i, (v, c) in enumerate(zip(x, y))],
                                 ["features_vec", "label", "fold"]).cache()


def probabilities(model, rows):
    return [r[0] for r in model.transform(rows).select(probability_of_churn(rows)).collect()]


@pytest.mark.parametrize("setting", [{"maxDepth": 3}, {"maxDepth": 2, "minInstancesPerNode": 60, "minInfoGain": 0.01, "maxBins": 8}])
def test_trees_equal_those_of_mllib(rows, setting, tmp_path):
    ours = boosting.SharedPassGBTClassifier(**SETTINGS, maxIter=5, stepSize=0.3, **setting).fit(rows)
    theirs = GBTClassifier(**SETTINGS, maxIter=5, stepSize=0.3, **setting).fit(rows)
    assert probabilities(ours, rows) == pytest.approx(probabilities(theirs, rows), abs=1e-6)
    ours.save(f"{tmp_path}/model")
    assert probabilities(GBTClassificationModel.load(f"{tmp_path}/model"), rows) == probabilities(ours, rows)


def test_search_trains_all_folds_in_the_same_passes(rows, monkeypatch):
    runs = []
    boost = boosting.boost
    monkeypatch.setattr(boosting, "boost", lambda *args: runs.append(args[2]) or boost(*args))

    def search(trees, validator):
        gbt = trees(**SETTINGS, maxIter=3)
        grid = ParamGridBuilder().addGrid(gbt.maxDepth, [1, 3]).build()
        return validator(estimator=gbt, estimatorParamMaps=grid, evaluator=AveragePrecisionEvaluator(), foldCol="fold", numFolds=3).fit(rows)

    ours = search(boosting.SharedPassGBTClassifier, boosting.SharedPassCrossValidator)
    theirs = search(GBTClassifier, CrossValidator)
    assert runs == [[0, 1, 2, boosting.NO_FOLD] * 2]
    assert ours.avgMetrics == pytest.approx(theirs.avgMetrics, abs=1e-6)
    assert probabilities(ours.bestModel, rows) == pytest.approx(probabilities(theirs.bestModel, rows), abs=1e-6)


def test_bins_of_many_values_hold_equally_many_rows():
    values = np.random.default_rng(1).normal(size=100_000)
    parts = [np.unique(part, return_counts=True) for part in np.split(values, 4)]
    merged = parts[0]
    for part in parts[1:]:
        merged = boosting.merged_counts(merged, part)
    assert merged[1].sum() == pytest.approx(len(values))
    sizes = np.bincount(np.searchsorted(boosting.cut_points(*merged, 32), values))
    assert len(sizes) == 32 and sizes.min() > 0.97 * len(values) / 32
