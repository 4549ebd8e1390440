"""Classification metrics as aggregations: confusion counts, class report, average precision.

Everything is computed per group (for example per model) in one or two passes; only
the final small tables are ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.operators.ranking import running_totals


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def binary_metrics(df: DataFrame, label: str, pred: str, keys: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn, precision, recall, f1 and accuracy for class 1 (0 on empty denominators)."""
    y, p = F.col(label), F.col(pred)
    counts = df.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return counts.select(
        *keys, "tp", "fp", "tn", "fn", precision.alias("precision"), recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
        _safe_div(tp + tn, tp + fp + tn + fn).alias("accuracy"))


def class_report(df: DataFrame, label: str, pred: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per class 0 and 1: precision, recall, f1, support; plus macro and weighted averages."""
    m = binary_metrics(df, label, pred, keys)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    f0, f1 = _safe_div(2 * p0 * r0, p0 + r0), _safe_div(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, total), _safe_div(r0 * s0 + r1 * s1, total),
            _safe_div(f0 * s0 + f1 * s1, total), total))
    return m.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


def average_precision(df: DataFrame, label: str, score: str, keys: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Step-wise average precision per group: sum over distinct scores of recall gain x precision.

    Tied scores enter together. Rows collapse to one per distinct score, and the
    running counts come from ``running_totals``, which never sorts a whole group in
    one task. With ``count``, a row stands for so many and ``label`` holds the positives among them.
    """
    per_score = df.groupBy(*keys, score).agg(
        (F.sum(count) if count else F.count(F.lit(1))).alias("cnt"), F.sum(F.col(label).cast("long")).alias("pos"))
    running = running_totals(per_score, keys, score, ["cnt", "pos"], descending=True)
    agg = running.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("rows"), F.sum("pos").cast("long").alias("positives"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_cnt")).alias("_ap_num"))
    return agg.select(*keys, "rows", "positives",
                      F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives"))
                      .alias("average_precision"))


def roc_auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve with ties counted half (rank-sum form)."""
    per_score = df.groupBy(score).agg(F.sum(F.col(label).cast("long")).alias("pos"),
                                      F.count(F.lit(1)).alias("cnt"))
    per_score = per_score.withColumn("neg", F.col("cnt") - F.col("pos"))
    running = running_totals(per_score, [], score, ["neg"])
    r = running.agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)).alias("u"),
                    F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
    if not r["p"] or not r["n"]:
        return float("nan")
    return float(r["u"]) / (float(r["p"]) * float(r["n"]))
