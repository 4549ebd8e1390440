"""Customer churn: profiling, cleaning, splitting, training, scoring and evaluation.

The cleaning runs in a fixed order: charges text to numbers, the
mean of all stored rows fills missing charges, rows equal in everything but the id
merge (the smallest id survives), categories become indicators with the first
level dropped, and charges get a Box-Cox transform with the maximum-likelihood
lambda. The fitted values live in a ``ChurnCleanerModel`` stage, so the same
cleaning runs inside every saved scoring pipeline.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.columns import label_from, numeric_text
from loom.operators.boosting import SharedPassCrossValidator, SharedPassGBTClassifier
from loom.operators.features import ChurnCleaner, ChurnCleanerModel, exact_split
from loom.operators.metrics import average_precision, binary_metrics, class_report
from loom.operators.profiling import (box_cox_column, box_cox_lambda, counted_values, describe, distinct_counts,
                                      equal_width_histogram, exact_quantiles,
                                      gaussian_kde_grid, level_outcomes, long_form, weighted_skewness,
                                      normal_quantile, null_counts, pair_correlations,
                                      t_two_sided_p, value_counts)
from loom.session import checkpointed, work_dir
from loom.sources.sinks import write_headerless_csv, write_table
from loom.sources.tables import load_table

ID = "customerID"
LABEL = "Churn"
# Categorical predictors, in the order their indicators enter the feature vector.
CATEGORICALS = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
                "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
                "PaperlessBilling", "PaymentMethod"]
# Numeric predictors used as they are, before the transformed charges.
NUMERICS = ["SeniorCitizen", "tenure", "MonthlyCharges"]
# Categorical predictors as profiled (SeniorCitizen is a 0/1 category there).
PROFILED_CATEGORICALS = ["gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
                         "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                         "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
                         "Contract", "PaperlessBilling", "PaymentMethod"]
MEASURES = ["tenure", "MonthlyCharges", "TotalCharges"]
# "No service" levels merged into "No" by the collapsing variant of the cleaning.
SERVICE_LEVELS = {"MultipleLines": "No phone service",
                  "OnlineSecurity": "No internet service", "OnlineBackup": "No internet service",
                  "DeviceProtection": "No internet service", "TechSupport": "No internet service",
                  "StreamingTV": "No internet service", "StreamingMovies": "No internet service"}
SPLIT_SEED = 1729
SPLIT_CUTS = (0.7, 0.9)
SPLIT_NAMES = ("train", "validation", "test")
# Boosted trees of the churn experiment: depth 3, rate 0.02, 200 rounds.
GBT_PARAMS = {"maxDepth": 3, "stepSize": 0.02, "maxIter": 200}


def churn_label() -> Column:
    return (F.col(LABEL) == "Yes").cast("int")


def measure_exprs() -> dict[str, Column]:
    return {"TotalCharges": numeric_text("TotalCharges")}


def customers(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "churn_customers")


# ---------------------------------------------------------------------------
# Profiling


def churn_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(column, nulls)`` for every churn column; charges count as missing when not a number."""
    df = customers(spark, root)
    return null_counts(df, missing={"TotalCharges": numeric_text("TotalCharges").isNull()})


def churn_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(column, distinct_values)``: exact distinct non-null values of every churn column."""
    return distinct_counts(customers(spark, root))


def churn_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """``(column, value, rows)``: each categorical column's levels as text, NULL included."""
    return value_counts(customers(spark, root), PROFILED_CATEGORICALS + [LABEL])


def churn_crosstabs(spark: SparkSession, root: str) -> DataFrame:
    """``(column, level, stayed, churned)`` for every level of every categorical predictor."""
    lv = level_outcomes(customers(spark, root), PROFILED_CATEGORICALS, churn_label())
    return lv.select("column", "level", F.col("negatives").alias("stayed"),
                     F.col("positives").alias("churned"))


def churn_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    """``(column, level, customers, churn_rate)`` for every level of every categorical predictor."""
    lv = level_outcomes(customers(spark, root), PROFILED_CATEGORICALS, churn_label())
    return lv.select("column", "level", F.col("rows").alias("customers"),
                     (F.col("positives") / F.col("rows")).alias("churn_rate"))


def measures_long(spark: SparkSession, root: str) -> DataFrame:
    return long_form(customers(spark, root), MEASURES, as_text=False, exprs=measure_exprs(),
                     name="measure")


def churn_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of tenure, monthly
    and total charges.
    """
    return describe(measures_long(spark, root))


def churn_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of tenure, monthly and total charges, empty bins included."""
    return equal_width_histogram(measures_long(spark, root), "measure", "value", 10)


def churn_qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Sample quantiles at p = 0.01..0.99, standardised, beside standard normal quantiles."""
    values = counted_values(measures_long(spark, root), "value", ["measure"])
    probs = [round(i / 100, 2) for i in range(1, 100)]
    q = exact_quantiles(values, probs, count="n")
    n, x = F.sum("n"), F.col("value")
    means = values.groupBy("measure").agg(n.alias("rows"), (F.sum(F.col("n") * x) / n).alias("mean"))
    squares = F.sum(F.col("n") * F.pow(x - F.col("mean"), 2))
    stats = values.join(F.broadcast(means), "measure").groupBy("measure", "mean", "rows").agg(squares.alias("ss")).select(
        "measure", "mean", F.sqrt(F.col("ss") / F.nullif(F.col("rows") - 1, F.lit(0))).alias("sd"))
    normal = q.sparkSession.createDataFrame([(p, normal_quantile(p)) for p in probs],
                                            "p double, normal_q double")
    return (q.join(F.broadcast(stats), "measure").join(F.broadcast(normal), "p")
            .select("measure", "p", F.col("q").alias("sample_q"),
                    F.when(F.col("sd") > 0, (F.col("q") - F.col("mean")) / F.col("sd"))
                    .alias("sample_z"), "normal_q"))


def churn_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Deciles from a bounded-memory sketch (rank error about 1/accuracy of n)."""
    long = measures_long(spark, root).where(F.col("value").isNotNull())
    probs = [round(i / 10, 1) for i in range(1, 10)]
    qs = long.groupBy("measure").agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
    return qs.select("measure", F.posexplode("qs").alias("i", "value")).select(
        "measure", ((F.col("i") + 1) / 10).cast("double").alias("p"), "value")


def churn_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric columns and the churn label."""
    names = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen", "churn"]
    exprs = {"TotalCharges": numeric_text("TotalCharges"), "churn": churn_label()}
    return pair_correlations(customers(spark, root), names, exprs)


def churn_point_biserial(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the churn label with each numeric column, its t statistic and two-sided
    p-value.
    """
    df = customers(spark, root).select(churn_label().alias("y"),
                                       *[measure_exprs().get(m, F.col(m)).alias(m) for m in MEASURES])
    corr = pair_correlations(df, ["y", *MEASURES], {}).where(F.col("x") == "y").where(
        F.col("y") != "y")
    r, n = F.col("corr"), F.col("n")
    t = F.when(r.isNotNull() & (F.abs(r) < 1) & (n >= 3), r * F.sqrt((n - 2) / (1 - r * r)))
    out = corr.select(F.col("y").alias("measure"), "n", r.alias("r"), t.alias("t"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(),
                                      t_two_sided_p(F.col("t"), (F.col("n") - 2).cast("double"))))


def positive_charges(spark: SparkSession, root: str) -> DataFrame:
    x = numeric_text("TotalCharges")
    return customers(spark, root).select(x.alias("x")).where(F.col("x") > 0)


def box_cox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda of positive total charges, its log-likelihood and the
    skew before and after.
    """
    values = counted_values(positive_charges(spark, root), "x")
    lam, llf, n = box_cox_lambda(values, "x", count="n")
    skews = weighted_skewness(values, {"before": F.col("x"), "after": box_cox_column("x", lam)})
    return spark.createDataFrame([(n, lam, llf, skews["before"], skews["after"])],
                                 "n long, lambda double, llf double, skew_before double, skew_after double")


def churn_density_fit(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    """Kernel density and fitted normal density of total charges (raw, logged, Box-Cox) on a
    50-point grid.
    """
    values = counted_values(positive_charges(spark, root), "x")
    lam, _, _ = box_cox_lambda(values, "x", with_llf=False, count="n")
    long = values.select("n", F.explode(F.array(
        F.struct(F.lit("raw").alias("transform"), F.col("x").alias("v")),
        F.struct(F.lit("log").alias("transform"), F.log("x").alias("v")),
        F.struct(F.lit("boxcox").alias("transform"), box_cox_column("x", lam).alias("v")),
    )).alias("t")).select("n", "t.*")
    return gaussian_kde_grid(long, "transform", "v", points)


def churn_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers equal in everything but the id: the id kept, group size, distinct ids."""
    df = customers(spark, root)
    attrs = [c for c in df.columns if c != ID]
    groups = df.groupBy(*attrs).agg(F.min(ID).alias("kept_id"),
                                    F.count(F.lit(1)).cast("long").alias("rows"),
                                    F.count_distinct(ID).cast("long").alias("distinct_ids"))
    return groups.where(F.col("rows") >= 2).select("kept_id", "rows", "distinct_ids")


def collapse_levels(df: DataFrame, mapping: dict[str, str], to: str = "No") -> DataFrame:
    """Replace the exact text ``mapping[col]`` by ``to`` in each mapped column."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(v), F.lit(to)).otherwise(F.col(c))
                           for c, v in mapping.items()})


def collapse_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """The churn table with 'No phone service' / 'No internet service' merged into 'No'."""
    return collapse_levels(customers(spark, root), SERVICE_LEVELS)


# ---------------------------------------------------------------------------
# Preparation


def merge_customers(raw: DataFrame, mean: float | None) -> DataFrame:
    """Fill charges with ``mean`` (unless None) and merge rows equal in everything but the id."""
    charges = numeric_text("TotalCharges")
    filled = raw.withColumn("TotalCharges", charges if mean is None else F.coalesce(charges, F.lit(mean)))
    attrs = [c for c in raw.columns if c != ID]
    merged = filled.groupBy(*attrs).agg(F.min(ID).alias(ID))
    return merged.select(ID, *attrs)


def fit_preparation(raw: DataFrame) -> tuple[ChurnCleanerModel, DataFrame]:
    """Fitted cleaning stage and the merged, checkpointed customer rows."""
    mean = raw.agg(F.avg(numeric_text("TotalCharges"))).collect()[0][0]
    merged = checkpointed(merge_customers(raw, mean))
    # The Box-Cox fit inside the cleaner fails the job on non-positive charges.
    cleaner = ChurnCleaner(categoricals=CATEGORICALS, numerics=NUMERICS)
    cleaner.fit_mean = float(mean)
    return cleaner.fit(merged), merged


def prepared_rows(spark: SparkSession, root: str, collapse: bool = False, fit_on: str = "all"
                  ) -> tuple[ChurnCleanerModel, DataFrame]:
    """Merged customers with ``split``, ``label``, ``features`` and ``features_vec``.

    ``collapse=True`` first merges the "no service" levels into "No", which gives
    fewer indicator columns.
    ``fit_on="all"`` is the standard order: the charges mean over all stored rows,
    then the merge, then levels and lambda over all merged rows. ``fit_on="train"``
    merges first, splits, and fits the mean, levels and lambda on 'train' rows only,
    so nothing about validation or test customers leaks into the cleaning.
    """
    work_dir(spark, "prepare")  # makes sure a shared checkpoint folder is configured
    raw = customers(spark, root)
    if collapse:
        raw = collapse_levels(raw, SERVICE_LEVELS)
    if fit_on == "train":
        merged = checkpointed(merge_customers(raw, None))
        split = checkpointed(exact_split(merged, ID, SPLIT_SEED, SPLIT_CUTS, SPLIT_NAMES))
        train = split.where(F.col("split") == "train")
        cleaner = ChurnCleaner(categoricals=CATEGORICALS, numerics=NUMERICS)
        cleaner.fit_mean = float(train.agg(F.avg("TotalCharges")).collect()[0][0])
        model = cleaner.fit(train)
        return model, model.transform(split).withColumn("label", churn_label())
    if fit_on != "all":
        raise ValueError("fit_on must be 'all' or 'train'")
    model, merged = fit_preparation(raw)
    split = exact_split(merged, ID, SPLIT_SEED, SPLIT_CUTS, SPLIT_NAMES)
    out = model.transform(split).withColumn("label", churn_label())
    return model, out


def prepare_churn(spark: SparkSession, root: str) -> DataFrame:
    """Merged customers with their split, label and numeric features, in the preparation order."""
    _, rows = prepared_rows(spark, root)
    return rows.select(ID, "split", "label", "features")


def run_prepare_churn(spark: SparkSession, root: str, out: str, fmt: str = "csv") -> ChurnCleanerModel:
    """Write label-first headerless train, validation and test sets, the unlabelled test
    set, and the fitted cleaning stage for scoring new rows. ``fmt="libsvm"`` writes
    the labelled sets in LibSVM format instead of CSV."""
    model, rows = prepared_rows(spark, root)
    width = len(model.feature_names())
    flat = rows.select("split", F.col("label").cast("double").alias("label"),
                       *[F.col("features")[i].alias(f"f{i}") for i in range(width)])
    if fmt == "libsvm":
        (rows.select("split", F.col("label").cast("double").alias("label"),
                     F.col("features_vec").alias("features"))
         .write.mode("overwrite").format("libsvm").partitionBy("split").save(f"{out}/sets"))
    else:
        write_headerless_csv(flat, f"{out}/sets", partition_by=["split"])
    write_headerless_csv(flat.where(F.col("split") == "test").drop("split", "label"),
                         f"{out}/test_unlabelled")
    write_table(rows.select(ID, "split"), f"{out}/membership")
    model.write().overwrite().save(f"{out}/cleaning")
    return model


# ---------------------------------------------------------------------------
# Models


def probability_of_churn(df: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def boosted_trees(params: dict | None = None, weight_col: str | None = None) -> GBTClassifier:
    """The boosted-tree classifier of the churn jobs. It always trains every round: MLlib stops early
    when given validation rows, so those are scored round by round afterwards."""
    p = dict(GBT_PARAMS, **(params or {}))
    if weight_col:
        p["weightCol"] = weight_col
    return GBTClassifier(featuresCol="features_vec", labelCol="label", seed=SPLIT_SEED, **p)


def class_weights(rows: DataFrame) -> Column:
    """A weight per row that gives each class half of the total weight of 'train'."""
    counts = {r["label"]: r["count"] for r in rows.where(F.col("split") == "train")
              .groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        raise ValueError("the training rows need both churners and stayers")
    total = sum(counts.values())
    return F.when(F.col("label") == 1, F.lit(total / (2.0 * counts[1]))).otherwise(F.lit(total / (2.0 * counts[0])))


def training_rows(rows: DataFrame) -> DataFrame:
    """``rows`` checkpointed for MLlib's trees, in equal parts, as many as the cores or a multiple of them.

    MLlib goes over its input several times before it keeps it, then makes a few short jobs a round over the same parts. Nine parts
    on eight cores would take each of these jobs the time of two parts.
    """
    kept = checkpointed(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = kept.rdd.getNumPartitions()
    return kept if parts == cores else checkpointed(kept.repartition(cores * max(1, round(parts / cores))))


def train_boosted_pipeline(spark: SparkSession, root: str, params: dict | None = None,
                           class_weighted: bool = False, prepared: tuple | None = None
                           ) -> tuple[PipelineModel, DataFrame]:
    """Boosted trees on 'train'; returns the scoring pipeline (cleaning stage plus trees) and the
    prepared rows. Unweighted unless ``class_weighted``, which balances churners and stayers in the
    training loss. ``prepared`` passes on what ``prepared_rows`` gave before."""
    cleaner, rows = prepared or prepared_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    weight_col = None
    if class_weighted:
        train, weight_col = train.withColumn("weight", class_weights(rows)), "weight"
    train = training_rows(train.select("label", "features_vec", *([weight_col] if weight_col else [])))
    trees = boosted_trees(params, weight_col).fit(train)
    return PipelineModel(stages=[cleaner, trees]), rows


def write_validation_loss(model: PipelineModel, rows: DataFrame, out: str) -> None:
    """``(round, validation_log_loss)`` of the 'validation' rows after every boosting round."""
    # A model trained with weights looks for them here too; every validation row counts once.
    held_out = rows.where(F.col("split") == "validation").withColumn("weight", F.lit(1.0))
    losses = model.stages[-1].evaluateEachIteration(held_out)
    rows.sparkSession.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)],
                                      "round int, validation_log_loss double").write.mode("overwrite").parquet(out)


def save_and_reload(spark: SparkSession, model: PipelineModel, purpose: str) -> PipelineModel:
    path = work_dir(spark, purpose)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_rows(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Churn probability of each row (cleaning applied by the pipeline's first stage)."""
    scored = model.transform(rows.drop("features", "features_vec"))
    return scored.select(*keep, probability_of_churn(scored).alias("probability"))


def churn_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split churn probabilities of 200 boosted trees trained on 'train', scored by the saved
    and reloaded model. Predictions, metrics and validation losses are written to a new work folder.
    """
    return run_churn_experiment(spark, root, work_dir(spark, "churn-experiment")).select(ID, "label", "probability", "predicted")


def run_churn_experiment(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Train, save, reload and score the test set; write the model, predictions, their
    metrics, and the validation log-loss after every boosting round."""
    model, rows = train_boosted_pipeline(spark, root)
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    test = rows.where(F.col("split") == "test")
    preds = score_rows(reloaded, test, [ID, "label"]).select(
        ID, "label", "probability", label_from("probability").alias("predicted"))
    write_table(preds, f"{out}/predictions", replace_all=True)
    write_table(binary_metrics(spark.read.parquet(f"{out}/predictions"), "label", "predicted"),
                f"{out}/metrics", replace_all=True)
    write_validation_loss(reloaded, rows, f"{out}/validation_loss")
    return spark.read.parquet(f"{out}/predictions")


def score_churn_batch(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every unlabelled test customer from a saved and reloaded scoring
    pipeline.
    """
    model, rows = train_boosted_pipeline(spark, root)
    path = work_dir(spark, "churn-gbt")
    model.write().overwrite().save(path)
    unlabelled = rows.where(F.col("split") == "test").drop("label", LABEL)
    return score_rows(PipelineModel.load(path), unlabelled, [ID])


def train_forest_churn(spark: SparkSession, root: str, trees: int = 100) -> DataFrame:
    """Test-split churn probabilities of a random forest trained on the 'train' split."""
    _, rows = prepared_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="label", numTrees=trees,
                                    maxDepth=6, seed=SPLIT_SEED).fit(train)
    scored = forest.transform(rows.where(F.col("split") == "test"))
    return scored.select(ID, "label", probability_of_churn(scored).alias("probability")).withColumn(
        "predicted", label_from("probability"))


def train_logistic_churn(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression over every merged customer, penalty 0.5|w|^2 on the summed loss.

    MLlib minimises mean loss + regParam/2 |w|^2, so regParam = 1/n gives that objective;
    features stay unscaled and the intercept is not penalised.
    """
    cleaner, rows = prepared_rows(spark, root)
    n = rows.count()
    lr = LogisticRegression(featuresCol="features_vec", labelCol="label", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    fitted = lr.fit(rows)
    names = cleaner.feature_names()
    coefs = [(i, names[i], float(c)) for i, c in enumerate(fitted.coefficients.toArray())]
    coefs.append((-1, "intercept", float(fitted.intercept)))
    return spark.createDataFrame(coefs, "position int, name string, coefficient double")


def stratified_folds(rows: DataFrame, folds: int, seed: int = SPLIT_SEED) -> DataFrame:
    """A ``fold`` column balanced per label: seeded rank within each label, modulo folds."""
    parts = [exact_split(rows.where(F.col("label") == y), ID, seed, [], ["all"], rank_col="_r")
             for y in (0, 1)]
    ranked = parts[0].unionByName(parts[1])
    return ranked.withColumn("fold", (F.col("_r") % folds).cast("int")).drop("split", "_r")


class AveragePrecisionEvaluator(Evaluator):
    """Step-wise average precision of the churn probability, as an MLlib evaluator."""

    def __init__(self, labelCol: str = "label", probabilityCol: str = "probability"):
        super().__init__()
        self.label_col, self.probability_col = labelCol, probabilityCol

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(F.col(self.label_col).alias("y"),
                                probability_of_churn(dataset, self.probability_col).alias("p"))
        ap = average_precision(scored, "y", "p").collect()[0]["average_precision"]
        return float(ap) if ap is not None else 0.0

    def evaluate_models(self, scores: DataFrame) -> dict[int, float]:
        """Average precision of many models at once, from rows counted by model and probability."""
        found = average_precision(scores, "positives", "probability", ["model"], count="rows").collect()
        return {r["model"]: r["average_precision"] or 0.0 for r in found}

    def isLargerBetter(self) -> bool:
        return True


# Staged searches over boosted-tree settings: each stage varies a group of settings
# and keeps the best value of the earlier stages (tree shape, split gain, row
# sampling, then learning rate with rounds).
TUNING_STAGES = [
    {"maxDepth": [2, 3], "minInstancesPerNode": [1, 5]},
    {"minInfoGain": [0.0, 0.01]},
    {"subsamplingRate": [0.8, 1.0]},
    {"stepSize": [0.1, 0.3]},
]


def tune_boosted_churn(spark: SparkSession, root: str, folds: int = 5, rounds: int = 10,
                       stages: list[dict] | None = None, parallelism: int = 4, out: str | None = None) -> DataFrame:
    """Cross-validated staged grid searches scored by average precision; refits the best.

    Each stage is an MLlib ``CrossValidator`` over a stratified fold column of the
    'train' split, whose candidates and folds train in the same passes. Returns one row per stage and
    candidate with its mean average precision and whether it won its stage. Candidates
    train ``rounds`` rounds each; the final model is refitted on all of 'train' with every stage's
    winner and all rounds, saved under ``out`` (by default a new work folder) and loaded again.
    Its average precision on 'test' is the row of stage 0, whose setting names its folder.
    """
    from pyspark.ml.tuning import ParamGridBuilder
    stages = stages or TUNING_STAGES
    cleaner, rows = prepared_rows(spark, root)
    train = training_rows(stratified_folds(rows.where(F.col("split") == "train"), folds).select("label", "features_vec", "fold"))
    best: dict = {"maxIter": rounds}
    found = []
    scores: dict[frozenset, float] = {}  # mean average precision by all settings of a candidate
    for stage_no, grid_spec in enumerate(stages, start=1):
        gbt = SharedPassGBTClassifier(featuresCol="features_vec", labelCol="label", seed=SPLIT_SEED, **best)
        builder = ParamGridBuilder()
        for name, values in grid_spec.items():
            builder = builder.addGrid(gbt.getParam(name), values)
        grid = builder.build()
        # The winner so far is often a candidate again, by a default value; the same settings, seed and folds give the same score.
        settings = [frozenset((p.name, v) for p, v in gbt.extractParamMap(params).items()) for params in grid]
        new = {s: params for s, params in zip(settings, grid) if s not in scores}
        if new:
            cv = SharedPassCrossValidator(estimator=gbt, estimatorParamMaps=list(new.values()), evaluator=AveragePrecisionEvaluator(),
                                          foldCol="fold", numFolds=folds, parallelism=parallelism, seed=SPLIT_SEED)
            scores.update(zip(new, cv.fit(train).avgMetrics))
        metrics = [float(scores[s]) for s in settings]
        winner = max(range(len(grid)), key=lambda i: (metrics[i], -i))
        for i, params in enumerate(grid):
            setting = ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda kv: kv[0].name))
            found.append((stage_no, setting, metrics[i], i == winner))
        best.update({p.name: v for p, v in grid[winner].items()})
    out_path = out or work_dir(spark, "churn-tuned")
    tuned = boosted_trees(dict(best, maxIter=GBT_PARAMS["maxIter"])).fit(train)
    PipelineModel(stages=[cleaner, tuned]).write().overwrite().save(out_path)
    test = PipelineModel.load(out_path).stages[-1].transform(rows.where(F.col("split") == "test"))
    found.append((0, out_path, AveragePrecisionEvaluator().evaluate(test), True))
    return spark.createDataFrame(found, "stage int, setting string, mean_average_precision double, "
                                      "chosen boolean")


def train_boosted_churn_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Test-split churn probabilities of class-balanced boosted trees beside those of the plain ones."""
    return run_weighted_churn(spark, root, work_dir(spark, "churn-weighted"))


def run_weighted_churn(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Train both models, save and reload the balanced one; write it, its validation loss, the
    predictions of both, and their metrics."""
    cleaner, rows = prepared_rows(spark, root)
    rows = checkpointed(rows)
    test = rows.where(F.col("split") == "test")
    # Most rounds are short jobs, so the two models train side by side.
    train = inheritable_thread_target(spark)(
        lambda weighted: train_boosted_pipeline(spark, root, class_weighted=weighted, prepared=(cleaner, rows))[0])
    with ThreadPoolExecutor(2) as pool:
        plain, weighted = pool.map(train, [False, True])
    weighted.write().overwrite().save(f"{out}/model")
    weighted = PipelineModel.load(f"{out}/model")
    write_validation_loss(weighted, rows, f"{out}/validation_loss")
    found = score_rows(weighted, test, [ID, "label"]).join(
        score_rows(plain, test, [ID]).withColumnRenamed("probability", "plain_probability"), ID)
    write_table(found.select(ID, "label", "probability", label_from("probability").alias("predicted"), "plain_probability",
                             label_from("plain_probability").alias("plain_predicted")), f"{out}/predictions", replace_all=True)
    found = spark.read.parquet(f"{out}/predictions")
    long = found.select("label", F.inline(F.array(*(
        F.struct(F.lit(name).alias("model_name"), F.col(column).alias("predicted"))
        for name, column in (("weighted", "predicted"), ("plain", "plain_predicted"))))))
    write_table(binary_metrics(long, "label", "predicted", ["model_name"]), f"{out}/metrics", replace_all=True)
    return found


def continue_boosting(start: GBTClassificationModel, rows: DataFrame, rounds: int, step: float,
                      depth: int = 3) -> GBTClassificationModel:
    """``start`` with ``rounds`` more trees, fitted to ``rows``; its own trees stay as they are.

    Each further tree is fitted to the log-loss gradient at the margins reached so far and
    added with weight ``step``, as in MLlib's own rounds.
    """
    spark = rows.sparkSession
    scored = start.transform(rows.select("features_vec", "label"))
    now = checkpointed(scored.select("features_vec", "label", vector_to_array("rawPrediction")[1].alias("margin")))
    y = 2 * F.col("label") - 1
    trees, weights = list(start.trees), list(start.treeWeights)
    for r in range(rounds):
        target = 4 * y / (1 + F.exp(2 * y * F.col("margin")))
        tree = DecisionTreeRegressor(featuresCol="features_vec", labelCol="target", maxDepth=depth,
                                     seed=SPLIT_SEED + r).fit(now.withColumn("target", target))
        trees.append(tree)
        weights.append(step)
        now = tree.transform(now).withColumn("margin", F.col("margin") + step * F.col("prediction")).drop("prediction")
        if r % 5 == 4:
            now = checkpointed(now)  # cuts the lineage that grows with every tree
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    tree_array = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        tree_array[i], weight_array[i] = tree._java_obj, float(weight)
    built = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{start.uid}_continued", tree_array, weight_array))
    return built.setFeaturesCol("features_vec")


def run_continued_churn(spark: SparkSession, root: str, out: str, rounds: int = 50) -> DataFrame:
    """Train, save and load the churn model, train it further on 'train', save and load it again; write
    both models, the validation loss of every round, all customers' scores and the test metrics."""
    model, rows = train_boosted_pipeline(spark, root)
    model.write().overwrite().save(f"{out}/start_model")
    start = PipelineModel.load(f"{out}/start_model")
    more = continue_boosting(start.stages[-1], rows.where(F.col("split") == "train"), rounds, GBT_PARAMS["stepSize"],
                             GBT_PARAMS["maxDepth"])
    PipelineModel(stages=[start.stages[0], more]).write().overwrite().save(f"{out}/model")
    continued = PipelineModel.load(f"{out}/model")
    write_validation_loss(continued, rows, f"{out}/validation_loss")
    before = score_rows(start, rows, [ID, "split", "label"]).withColumnRenamed("probability", "start_probability")
    found = before.join(score_rows(continued, rows, [ID]), ID)
    write_table(found.withColumn("predicted", label_from("probability")), f"{out}/predictions", replace_all=True)
    found = spark.read.parquet(f"{out}/predictions")
    test = found.where(F.col("split") == "test").select("label", F.inline(F.array(*(
        F.struct(F.lit(name).alias("model_name"), F.col(column).alias("probability"))
        for name, column in (("start", "start_probability"), ("continued", "probability")))))).withColumn(
        "predicted", label_from("probability"))
    write_table(binary_metrics(test, "label", "predicted", ["model_name"]).join(
        average_precision(test, "label", "probability", ["model_name"]).select("model_name", "average_precision"), "model_name"),
        f"{out}/metrics", replace_all=True)
    return found


def score_continued_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's churn probability before and after 50 more rounds of the saved churn model."""
    return run_continued_churn(spark, root, work_dir(spark, "churn-continued")).select(
        ID, "split", "label", "start_probability", "probability", "predicted")


def continue_training_churn(spark: SparkSession, root: str, rounds: int = 20, step: float = 0.1) -> DataFrame:
    """Boost a saved model further on new rows without refitting its trees.

    A small model trained on 'train' is saved, loaded, and trained on 'validation' as the new rows.
    Returns the test rows with their churn probability before and after the extra rounds.
    """
    model, rows = train_boosted_pipeline(spark, root, {"stepSize": 0.1, "maxIter": 20})
    saved = save_and_reload(spark, model, "churn-gbt-base")
    more = continue_boosting(saved.stages[-1], rows.where(F.col("split") == "validation"), rounds, step)
    continued = save_and_reload(spark, PipelineModel(stages=[saved.stages[0], more]), "churn-gbt-more")
    test = rows.where(F.col("split") == "test")
    before = score_rows(saved, test, [ID, "label"]).withColumnRenamed("probability", "probability_before")
    return before.join(score_rows(continued, test, [ID]).withColumnRenamed("probability", "probability_after"), ID)


# ---------------------------------------------------------------------------
# Metrics over stored scores


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per (customer, model) with a non-null probability and a known label."""
    labels = customers(spark, root).select(ID, churn_label().alias("label")).dropDuplicates([ID])
    scores = (load_table(spark, root, "churn_scores").where(F.col("probability").isNotNull())
              .select(ID, "model_name", "probability").dropDuplicates([ID, "model_name"]))
    return scores.join(labels, ID).withColumn("predicted", label_from("probability"))


def churn_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring model: confusion counts, precision, recall, F1 and accuracy at threshold 0.5."""
    return binary_metrics(labelled_scores(spark, root), "label", "predicted", ["model_name"])


def churn_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring model: precision, recall, F1 and support for each class, with macro and
    weighted means.
    """
    return class_report(labelled_scores(spark, root), "label", "predicted", ["model_name"])


def churn_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring model: scored rows, positives and step-wise average precision."""
    return average_precision(labelled_scores(spark, root), "label", "probability", ["model_name"])


def compare_churn_models(spark: SparkSession, root: str) -> DataFrame:
    """Scoring models ranked by average precision on the customers every model scored, with F1
    and accuracy.
    """
    scored = checkpointed(labelled_scores(spark, root))
    # The number of models is a small scalar; customers scored by all of them qualify.
    n_models = load_table(spark, root, "churn_scores").select("model_name").distinct().count()
    per_customer = scored.groupBy(ID).agg(F.count(F.lit(1)).alias("scored_by"))
    common = per_customer.where(F.col("scored_by") == n_models).select(ID)
    rows = scored.join(common, ID, "left_semi")
    ap = average_precision(rows, "label", "probability", ["model_name"])
    m = binary_metrics(rows, "label", "predicted", ["model_name"])
    out = ap.join(m, "model_name").select("model_name", F.col("rows").alias("customers"),
                                          "average_precision", "f1", "accuracy")
    # One row per model: ranking this small table in one partition is fine.
    w = Window.orderBy(F.desc_nulls_last("average_precision"), F.asc("model_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def churn_calibration(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Per scoring model and probability bin (tenths, 1.0 in the last): rows, mean predicted
    probability and observed churn rate, to see whether scores mean what they say."""
    scored = labelled_scores(spark, root)
    b = F.least(F.floor(F.col("probability") * bins) + 1, F.lit(bins)).cast("int")
    return scored.groupBy("model_name", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("churn_rate"))
