import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from loom.operators.features import exact_split, fit_levels, indicator_columns
from loom.operators.metrics import average_precision, binary_metrics, roc_auc
from loom.operators.profiling import exact_quantiles, student_t_two_sided
from loom.plans import churn as ch
from loom.sources.tables import CHURN_CUSTOMERS
from tests.conftest import data_root
from tests.oracle import duck_rows

SQL_QUERIES = ["churn_null_counts", "churn_distinct_counts", "churn_distinct_values",
               "churn_crosstabs", "churn_rate_by_level", "churn_describe", "churn_histograms",
               "churn_correlation_matrix", "churn_duplicate_report", "collapse_service_levels",
               "churn_binary_metrics", "churn_class_report", "churn_average_precision",
               "compare_churn_models", "churn_calibration"]


def test_exact_quantiles_interpolate(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 10]] + [("b", 5.0)] + [("c", float(v % 7))
                                                                      for v in range(1000)]
    df = spark.createDataFrame(rows, "measure string, value double")
    got = {(r.measure, r.p): r.q for r in exact_quantiles(df, [0.25, 0.5, 0.9], buckets=4).collect()}
    for key, vals in (("a", [1, 2, 3, 4, 10]), ("b", [5.0]), ("c", [v % 7 for v in range(1000)])):
        for p in (0.25, 0.5, 0.9):
            assert got[(key, p)] == pytest.approx(np.quantile(vals, p))


def test_qq_table_against_numpy(spark):
    root = data_root("sf0.01")
    qq = ch.churn_qq_table(spark, root).where(F.col("measure") == "tenure").collect()
    _, vals = duck_rows("SELECT CAST(tenure AS DOUBLE) FROM churn_customers", root)
    x = np.array([v[0] for v in vals])
    assert len(qq) == 99
    for r in qq:
        q = np.quantile(x, r.p)
        assert r.sample_q == pytest.approx(q)
        assert r.sample_z == pytest.approx((q - x.mean()) / x.std(ddof=1))
    normal = {round(r.p, 2): r.normal_q for r in qq}
    assert normal[0.5] == pytest.approx(0.0, abs=1e-12)
    assert normal[0.99] == pytest.approx(2.3263478740, rel=1e-9)


def test_student_t_tail():
    assert student_t_two_sided(2.228138851986274, 10) == pytest.approx(0.05, rel=1e-6)
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    # Brute force: integrate the t density numerically over the two tails.
    dof, t = 30.0, 2.0
    grid = np.linspace(t, 200.0, 2_000_001)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    tail = np.trapezoid(c * (1 + grid ** 2 / dof) ** (-(dof + 1) / 2), grid)
    assert student_t_two_sided(-t, dof) == pytest.approx(2 * tail, rel=1e-6)


def test_point_biserial_consistent(spark):
    rows = ch.churn_point_biserial(spark, data_root("sf0.01")).collect()
    corr = {(r.x, r.y): r.corr for r in ch.churn_correlation_matrix(spark, data_root("sf0.01")).collect()}
    assert {r.measure for r in rows} == set(ch.MEASURES)
    for r in rows:
        assert r.r == pytest.approx(corr[("churn", r.measure)])
        assert r.t == pytest.approx(r.r * math.sqrt((r.n - 2) / (1 - r.r ** 2)))
        assert 0.0 <= r.p <= 1.0


def test_box_cox_small_and_brute_force(spark):
    from loom.operators.profiling import box_cox_column
    df = spark.createDataFrame([(4.0,)], "x double")
    assert df.select(box_cox_column("x", 0.5)).collect()[0][0] == pytest.approx(2.0)
    root = data_root("sf0.01")
    fit = ch.box_cox_fit(spark, root).collect()[0]
    _, vals = duck_rows("SELECT TRY_CAST(trim(TotalCharges) AS DOUBLE) v FROM churn_customers "
                        "WHERE TRY_CAST(trim(TotalCharges) AS DOUBLE) > 0", root)
    x = np.array([v[0] for v in vals])

    def llf(lam):
        y = np.log(x) if lam == 0 else (x ** lam - 1) / lam
        return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())

    grid = np.linspace(-2, 2, 40001)
    best = grid[np.argmax([llf(g) for g in grid])]
    assert fit.n == len(x)
    assert fit["lambda"] == pytest.approx(best, abs=2e-4)
    assert fit.llf == pytest.approx(llf(fit["lambda"]), rel=1e-9)
    y = (x ** fit["lambda"] - 1) / fit["lambda"]

    def skew(v):
        return ((v - v.mean()) ** 3).mean() / v.std() ** 3

    assert fit.skew_before == pytest.approx(skew(x), rel=1e-6)
    assert fit.skew_after == pytest.approx(skew(y), rel=1e-6, abs=1e-9)


def test_density_fit_shape(spark):
    rows = ch.churn_density_fit(spark, data_root("sf0.01")).collect()
    assert {r.transform for r in rows} == {"raw", "log", "boxcox"}
    assert len(rows) == 150
    for t in ("raw", "log", "boxcox"):
        pts = sorted((r for r in rows if r.transform == t), key=lambda r: r.grid_index)
        xs = np.array([r.x for r in pts])
        area = np.trapezoid([r.kde for r in pts], xs)
        assert 0.8 < area < 1.05


def test_one_hot_levels_drop_first(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    levels = fit_levels(df, ["k"])
    assert levels == {"k": ["a", "b", "c"]}
    cols = indicator_columns(levels)
    assert [n for n, _ in cols] == ["k_b", "k_c"]
    got = df.select(*[c.alias(n) for n, c in cols]).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_exact_split_sizes_and_layout_independence(spark):
    df = spark.range(7021).select(F.col("id").cast("string").alias("cid"))
    a = exact_split(df, "cid", 1729, [0.7, 0.9], ["train", "validation", "test"], buckets=16)
    sizes = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sizes == {"train": 4914, "validation": 1404, "test": 703}
    b = exact_split(df.repartition(7), "cid", 1729, [0.7, 0.9], ["train", "validation", "test"],
                    buckets=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_binary_metrics_and_average_precision_small(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.1)], "y int, s double")
    df = df.withColumn("p", (F.col("s") >= 0.5).cast("int")).withColumn(
        "q", (F.col("s") > 0.5).cast("int"))
    m = binary_metrics(df, "y", "p").collect()[0]
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 1, 0)
    m = binary_metrics(df, "y", "q").collect()[0]
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 1, 1, 1)
    ap = average_precision(df, "y", "s").collect()[0]
    assert ap.average_precision == pytest.approx(5 / 6)
    assert roc_auc(df, "y", "s") == pytest.approx(0.75)


def test_prepare_churn_order_and_split(spark):
    root = data_root("odd")
    rows = ch.prepare_churn(spark, root)
    assert rows.columns == ["customerID", "split", "label", "features"]
    attrs = [c for c in ch.customers(spark, root).columns if c != "customerID"]
    _, kept = duck_rows(
        "WITH t AS (SELECT * REPLACE (coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), "
        "(SELECT avg(TRY_CAST(trim(TotalCharges) AS DOUBLE)) FROM churn_customers)) AS TotalCharges) "
        f"FROM churn_customers) SELECT min(customerID) FROM t GROUP BY {', '.join(attrs)}", root)
    n = rows.count()
    assert n == rows.select("customerID").distinct().count()
    assert sorted(r.customerID for r in rows.select("customerID").collect()) == sorted(k[0] for k in kept)
    sizes = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert sizes["train"] == math.floor(0.7 * n)
    assert sizes["validation"] == math.floor(0.9 * n) - math.floor(0.7 * n)
    widths = {len(r.features) for r in rows.collect()}
    assert len(widths) == 1
    again = ch.prepare_churn(spark, root)
    assert sorted(map(tuple, rows.select("customerID", "split").collect())) == \
        sorted(map(tuple, again.select("customerID", "split").collect()))


def test_logistic_matches_newton(spark):
    root = data_root("sf0.01")
    coefs = ch.train_logistic_churn(spark, root).collect()
    rows = ch.prepare_churn(spark, root).collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    A = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(A.shape[1])
    pen = np.ones(A.shape[1])
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y) + pen * w
        H = (A * (p * (1 - p))[:, None]).T @ A + np.diag(pen)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    got = {r.position: r.coefficient for r in coefs}
    for i in range(X.shape[1]):
        assert got[i] == pytest.approx(w[i], rel=1e-3, abs=1e-4)
    assert got[-1] == pytest.approx(w[-1], rel=1e-3, abs=1e-4)


@pytest.mark.slow
def test_churn_experiment_recovers_signal(spark):
    root = data_root("sf0.01")
    preds = ch.churn_experiment(spark, root)
    prepared = ch.prepare_churn(spark, root).where(F.col("split") == "test")
    assert preds.count() == prepared.count()
    joined = preds.join(prepared.select("customerID", F.col("label").alias("l2")), "customerID")
    assert joined.where(F.col("label") != F.col("l2")).count() == 0
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert preds.where(F.col("predicted") != (F.col("probability") >= 0.5).cast("int")).count() == 0
    assert roc_auc(preds, "label", "probability") >= 0.70


@pytest.mark.slow
def test_forest_recovers_signal(spark):
    preds = ch.train_forest_churn(spark, data_root("sf0.01"))
    assert roc_auc(preds, "label", "probability") >= 0.70


def test_density_fit_against_numpy(spark):
    root = data_root("sf0.01")
    rows = [r for r in ch.churn_density_fit(spark, root).collect() if r.transform == "log"]
    _, vals = duck_rows("SELECT ln(TRY_CAST(trim(TotalCharges) AS DOUBLE)) FROM churn_customers "
                        "WHERE TRY_CAST(trim(TotalCharges) AS DOUBLE) > 0", root)
    v = np.array([x[0] for x in vals])
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min(), v.max(), 50)
    for r in rows:
        g = grid[r.grid_index]
        assert r.x == pytest.approx(g)
        kde = np.mean(np.exp(-0.5 * ((g - v) / h) ** 2)) / (h * math.sqrt(2 * math.pi))
        assert r.kde == pytest.approx(kde, rel=1e-9)
        pdf = math.exp(-0.5 * ((g - v.mean()) / v.std()) ** 2) / (v.std() * math.sqrt(2 * math.pi))
        assert r.normal_pdf == pytest.approx(pdf, rel=1e-9)
        assert r.mean == pytest.approx(v.mean()) and r.sd == pytest.approx(v.std())


def test_quantiles_approx_rank_error(spark):
    root = data_root("sf0.01")
    got = ch.churn_quantiles_approx(spark, root).collect()
    assert len(got) == 27
    _, vals = duck_rows("SELECT CAST(tenure AS DOUBLE) FROM churn_customers", root)
    x = np.sort(np.array([v[0] for v in vals]))
    n = len(x)
    for r in got:
        if r.measure != "tenure":
            continue
        ks = np.nonzero(x == r.value)[0] + 1
        assert ks.size and np.min(np.abs(ks - r.p * n)) <= 0.01 * n + 1


def test_saved_pipeline_scores_identically(spark):
    root = data_root("sf0.01")
    model, rows = ch.train_boosted_pipeline(spark, root, {"maxIter": 10})
    test = rows.where(F.col("split") == "test")
    before = {r.customerID: r.probability for r in ch.score_rows(model, test, ["customerID"]).collect()}
    reloaded = ch.save_and_reload(spark, model, "test-model")
    after = {r.customerID: r.probability for r in ch.score_rows(reloaded, test, ["customerID"]).collect()}
    assert before.keys() == after.keys() and before
    assert all(abs(before[k] - after[k]) <= 1e-12 for k in before)


def test_training_rows_are_dealt_evenly_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts, expected in ((1, cores), (cores + 1, cores), (2 * cores + 1, 2 * cores)):
        kept = ch.training_rows(spark.range(0, 1000, 1, parts))
        sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == expected and max(sizes) - min(sizes) <= parts
        assert sorted(r.id for r in kept.collect()) == list(range(1000))


@pytest.mark.slow
def test_tuning_and_continued_boosting(spark):
    root = data_root("sf0.01")
    stages = [{"maxDepth": [2, 3]}, {"stepSize": [0.1, 0.3]}]
    tuned = ch.tune_boosted_churn(spark, root, folds=2, rounds=5, stages=stages).collect()
    assert len(tuned) == 5
    saved = next(r for r in tuned if r.stage == 0)
    assert PipelineModel.load(saved.setting).stages[-1].getNumTrees == 200
    for stage in (1, 2):
        rows = [r for r in tuned if r.stage == stage]
        assert sum(r.chosen for r in rows) == 1
        assert max(rows, key=lambda r: r.mean_average_precision).mean_average_precision == \
            next(r for r in rows if r.chosen).mean_average_precision
    assert all(0 <= r.mean_average_precision <= 1 for r in tuned)
    cont = ch.continue_training_churn(spark, root, rounds=5).collect()
    n_test = ch.prepare_churn(spark, root).where(F.col("split") == "test").count()
    assert len(cont) == n_test
    assert all(0 < r.probability_before < 1 and 0 < r.probability_after < 1 for r in cont)
    assert any(abs(r.probability_before - r.probability_after) > 1e-9 for r in cont)


@pytest.mark.slow
def test_tuning_trains_equal_settings_once(spark, monkeypatch):
    trained = []
    fit = CrossValidator.fit
    monkeypatch.setattr(CrossValidator, "fit", lambda cv, rows: trained.append(len(cv.getEstimatorParamMaps())) or fit(cv, rows))
    monkeypatch.setitem(ch.GBT_PARAMS, "maxIter", 3)
    # 0.1 is the default rate, so the second search holds the first one's winner again.
    stages = [{"maxDepth": [1, 2]}, {"stepSize": [0.1, 0.3]}, {"stepSize": [0.1, 0.3]}]
    tuned = ch.tune_boosted_churn(spark, data_root("sf0.01"), folds=2, rounds=2, stages=stages).collect()
    assert trained == [2, 1]
    assert [sum(r.stage == s for r in tuned) for s in (0, 1, 2, 3)] == [1, 2, 2, 2]
    winner = next(r for r in tuned if r.stage == 1 and r.chosen)
    again = next(r for r in tuned if r.stage == 2 and r.setting == "stepSize=0.1")
    assert again.mean_average_precision == winner.mean_average_precision


def test_continued_model_keeps_its_first_trees(spark):
    model, rows = ch.train_boosted_pipeline(spark, data_root("sf0.01"), {"maxIter": 10, "stepSize": 0.1})
    train = rows.where(F.col("split") == "train")
    more = ch.continue_boosting(model.stages[-1], train, 5, 0.1)
    saved = ch.save_and_reload(spark, PipelineModel(stages=[model.stages[0], more]), "test-continued").stages[-1]
    assert saved.getNumTrees == 15 and saved.treeWeights[:10] == model.stages[-1].treeWeights
    losses = saved.evaluateEachIteration(train)
    assert losses[:10] == pytest.approx(model.stages[-1].evaluateEachIteration(train))
    assert all(b < a for a, b in zip(losses[9:], losses[10:]))


def small_customers(spark, rows):
    # Made-up customer rows for the cleaning cases.
    return spark.createDataFrame(rows, CHURN_CUSTOMERS)


def customer_row(cid, charges, tenure=5, churn="No"):
    return (cid, "Female", 0, "Yes", "No", tenure, "Yes", "No", "DSL", "No", "Yes", "No", "No", "No",
            "No", "Month-to-month", "Yes", "Electronic check", 50.0, charges, churn)


def test_charges_mean_fill_and_merge_small(spark):
    df = small_customers(spark, [customer_row("1", "10", tenure=1), customer_row("2", " ", tenure=2),
                                 customer_row("3", "30", tenure=3),
                                 customer_row("5", "30", tenure=3)])
    mean = df.agg(F.avg(ch.numeric_text("TotalCharges"))).collect()[0][0]
    assert mean == pytest.approx((10 + 30 + 30) / 3)
    merged = sorted(ch.merge_customers(df, mean).select("customerID", "TotalCharges").collect())
    assert [(r.customerID, r.TotalCharges) for r in merged] == [("1", 10.0), ("2", pytest.approx(mean)),
                                                                ("3", 30.0)]
    three = small_customers(spark, [customer_row("a", "10"), customer_row("b", " "), customer_row("c", "30")])
    m3 = three.agg(F.avg(ch.numeric_text("TotalCharges"))).collect()[0][0]
    filled = {r.customerID: r.TotalCharges for r in ch.merge_customers(three, m3).collect()}
    assert filled == {"a": 10.0, "b": 20.0, "c": 30.0}


def test_non_positive_charges_fail_preparation(spark):
    from loom.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    df = small_customers(spark, [customer_row("1", "10"), customer_row("2", "-5", tenure=3)])
    with pytest.raises(Exception, match="positive"):
        ch.fit_preparation(df)


def test_fit_on_train_uses_only_training_rows(spark):
    root = data_root("sf0.01")
    model, rows = ch.prepared_rows(spark, root, fit_on="train")
    train = rows.where(F.col("split") == "train")
    mean = train.agg(F.avg(ch.numeric_text("TotalCharges"))).collect()[0][0]
    assert model.getOrDefault("chargesMean") == pytest.approx(mean)
    sizes = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    n = sum(sizes.values())
    assert sizes["train"] == math.floor(0.7 * n)
    assert rows.where(F.col("features_vec").isNull()).count() == 0


def test_class_weighting_raises_predicted_churners(spark):
    root = data_root("sf0.01")
    plain, rows = ch.train_boosted_pipeline(spark, root, {"maxIter": 10, "stepSize": 0.3})
    weighted, _ = ch.train_boosted_pipeline(spark, root, {"maxIter": 10, "stepSize": 0.3},
                                            class_weighted=True)
    test = rows.where(F.col("split") == "test")

    def positives(model):
        scored = ch.score_rows(model, test, ["customerID"])
        return scored.where(F.col("probability") >= 0.5).count()

    assert positives(weighted) >= positives(plain)


def test_trees_are_fitted_to_rows_prepared_once(spark, monkeypatch):
    """MLlib reads its input several times, so it must not be the whole preparation each time."""
    plans = []

    class Trees:
        def fit(self, rows):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(ch, "boosted_trees", lambda *_: Trees())
    ch.train_boosted_pipeline(spark, data_root("sf0.001"))
    assert len(plans) == 1 and "Window" not in plans[0] and "Join" not in plans[0]
