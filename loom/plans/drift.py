"""How far the customers that arrive for scoring differ from those the churn models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import numeric_text
from loom.operators.ranking import running_totals
from loom.plans.scoring import watched_lines
from loom.session import checkpointed
from loom.sources.tables import CHURN_PREDICTORS, load_table

MEASURES = ["tenure", "MonthlyCharges", "TotalCharges"]
LEVELS = [name for name, _ in CHURN_PREDICTORS if name not in MEASURES]


def value_counts_by_side(trained: DataFrame, arrived: DataFrame) -> DataFrame:
    """``(predictor, number, level, trained, arrived)``: how often each value occurs on either side.

    Measures are in ``number``, levels as exact text in ``level``; both are null for missing values.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        none = F.lit(None)
        number = lambda c: F.when(~F.isnan(numeric_text(c)), numeric_text(c))
        cells = [F.struct(F.lit(c).alias("predictor"), number(c).alias("number"), none.cast("string").alias("level")) for c in MEASURES]
        cells += [F.struct(F.lit(c).alias("predictor"), none.cast("double").alias("number"), F.col(c).cast("string").alias("level")) for c in LEVELS]
        counted = rows.select(F.inline(F.array(*cells))).groupBy("predictor", "number", "level").agg(F.count(F.lit(1)).alias("n"))
        return counted.select("predictor", "number", "level", *(F.when(F.lit(side == s), F.col("n")).otherwise(0).alias(s) for s in ("trained", "arrived")))

    both = values(trained, "trained").union(values(arrived, "arrived"))
    return both.groupBy("predictor", "number", "level").agg(F.sum("trained").alias("trained"), F.sum("arrived").alias("arrived"))


def distribution_distances(counts: DataFrame) -> DataFrame:
    """One row per predictor: values and nulls on both sides, their distance from 0 to 1, and arrived values of unseen levels.

    Measures are compared by the largest gap between their running shares, levels by half the sum of the gaps between shares. Running
    shares come from counts per value, summed in ranges, so no column is sorted in one task.
    """
    missing = F.col("number").isNull() & F.col("level").isNull()
    of = lambda side, null: F.coalesce(F.sum(F.when(missing if null else ~missing, F.col(side))), F.lit(0)).alias(f"{side}_{'nulls' if null else 'rows'}")
    unseen = F.coalesce(F.sum(F.when(F.col("level").isNotNull() & (F.col("trained") == 0), F.col("arrived"))), F.lit(0))
    totals = counts.groupBy("predictor").agg(of("trained", False), of("arrived", False), of("trained", True), of("arrived", True), unseen.alias("unseen"))
    names = counts.sparkSession.createDataFrame([(c, c in MEASURES) for c in MEASURES + LEVELS], "predictor string, measure boolean")
    share = lambda side, rows: F.col(side) / F.nullif(F.col(rows), F.lit(0))
    # One row for each of the 19 predictors.
    sizes = F.broadcast(totals.select("predictor", "trained_rows", "arrived_rows"))
    running = running_totals(counts.where("number is not null"), ["predictor"], "number", ["trained", "arrived"]).join(sizes, "predictor")
    gap = F.abs(share("cum_trained", "trained_rows") - share("cum_arrived", "arrived_rows"))
    levels = counts.where("level is not null").join(sizes, "predictor")
    apart = F.abs(share("trained", "trained_rows") - share("arrived", "arrived_rows"))
    distances = running.groupBy("predictor").agg(F.max(gap).alias("distance")).union(levels.groupBy("predictor").agg((F.sum(apart) / 2).alias("distance")))
    found = F.broadcast(names).join(totals, "predictor", "left").join(distances, "predictor", "left")
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trained_rows", "arrived_rows", "trained_nulls", "arrived_nulls")]
    return found.select("predictor", *counted, "distance", F.when(~F.col("measure"), F.coalesce("unseen", F.lit(0))).cast("long").alias("unseen"))


def arrival_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Distance between arriving and trained customers for each of the 19 predictors."""
    trained = load_table(spark, root, "churn_customers").dropDuplicates(["customerID"])
    return distribution_distances(checkpointed(value_counts_by_side(trained, watched_lines(spark, root))))
