"""Replies of a forecasting service: validation, unpacking and hold-out error.

Each reply is JSON text with 0.1, 0.5 and 0.9 quantile arrays for three months
after the series' history. Replies are parsed with a declared schema (anything
that does not fit becomes NULL and is set aside), retried requests are resolved to
the latest valid reply, and forecasts are scored against the item panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.plans.sales import item_panel, ledger
from loom.sources.sinks import write_table
from loom.sources.tables import load_table

QUANTILES = ["0.1", "0.5", "0.9"]
STEPS = 3
REPLY_SCHEMA = "struct<predictions: array<struct<quantiles: map<string, array<double>>>>>"


def parsed_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every reply with its parsed quantiles and a ``reason`` (NULL when valid)."""
    return with_parsed_replies(load_table(spark, root, "forecast_responses"))


def with_parsed_replies(raw: DataFrame) -> DataFrame:
    """``raw`` with ``q10``, ``q50``, ``q90`` and ``reason``, from its ``response`` text."""
    # The parser stops after the first JSON value, so text behind it goes unnoticed. Inside brackets
    # of either kind, anything behind the reply breaks the JSON around it.
    replies = F.from_json(F.concat(F.lit("["), "response", F.lit("]")), f"array<{REPLY_SCHEMA}>")
    inside = F.from_json(F.concat(F.lit('{"reply":'), "response", F.lit("}")), f"struct<reply: {REPLY_SCHEMA}>")
    reply = F.when((F.size(replies) == 1) & inside["reply"].isNotNull(), F.get(replies, F.lit(0)))
    q = F.get(reply["predictions"], F.lit(0))["quantiles"]
    arrays = [q[k] for k in QUANTILES]

    def ok(a: Column) -> Column:
        # The text "NaN" or "Infinity" is read as a number that isn't finite.
        return a.isNotNull() & (F.size(a) == STEPS) & F.forall(
            a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    valid = ok(arrays[0]) & ok(arrays[1]) & ok(arrays[2])
    reason = (F.when(F.col("response").isNull(), F.lit("empty reply"))
              .when(q.isNull(), F.lit("not a forecast (unparseable, truncated or error)"))
              .when(~valid, F.lit("missing or malformed quantile arrays")))
    return raw.select("*", *[a.alias(f"q{k}") for k, a in zip(("10", "50", "90"), arrays)],
                      reason.alias("reason"))


def winning_replies(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid reply per (series, covariate set); equal times keep the smaller text.

    Chosen with ``min_by`` over (negated request time, response text): an aggregate
    that combines map-side, so a heavily retried series never gathers in one task.
    """
    valid = parsed_replies(spark, root).where(F.col("reason").isNull())
    rank = F.struct((-F.unix_micros("requested_at")).alias("t"), F.col("response").alias("r"))
    payload = [c for c in valid.columns if c not in ("series_key", "covariate_set")]
    best = valid.groupBy("series_key", "covariate_set").agg(
        F.min_by(F.struct(*payload), rank).alias("w"))
    return best.select("series_key", "covariate_set", "w.*")


def unpack_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Winning forecast replies as rows per series, covariate set, quantile and step, dated."""
    wins = winning_replies(spark, root)
    items = [F.struct(F.lit(k).alias("quantile"), F.col(f"q{c}").alias("vals"))
             for k, c in zip(QUANTILES, ("10", "50", "90"))]
    long = wins.select("series_key", "covariate_set", "history_end",
                       F.explode(F.array(*items)).alias("qv"))
    return long.select("series_key", "covariate_set", "qv.quantile",
                       F.posexplode("qv.vals").alias("i", "value"), "history_end").select(
        "series_key", "covariate_set", "quantile", (F.col("i") + 1).cast("int").alias("step"),
        F.add_months("history_end", F.col("i") + 1).alias("month"), "value")


def run_unpack_forecasts(spark: SparkSession, root: str, out: str, quarantine: str) -> None:
    """Write unpacked forecasts and the replies set aside, each with its reason."""
    write_table(unpack_forecasts(spark, root), out, replace_all=True)
    bad = parsed_replies(spark, root).where(F.col("reason").isNotNull())
    write_table(bad.select("series_key", "covariate_set", "history_end", "requested_at",
                           "response", "reason"), quarantine, replace_all=True)


def forecast_points(spark: SparkSession, root: str) -> DataFrame:
    """Winning forecasts, wide by quantile, beside the item-panel actual of that month."""
    steps = F.posexplode(F.arrays_zip("q10", "q50", "q90")).alias("i", "q")
    wide = winning_replies(spark, root).select("series_key", "covariate_set", "history_end", steps).select(
        "series_key", "covariate_set", (F.col("i") + 1).cast("int").alias("step"),
        F.add_months("history_end", F.col("i") + 1).alias("month"),
        F.col("q.q10").alias("p10"), F.col("q.q50").alias("p50"), F.col("q.q90").alias("p90"))
    actual = item_panel(spark, root).select(F.col("item").alias("series_key"), "month",
                                            F.col("amount").alias("actual"))
    return wide.join(actual, ["series_key", "month"], "left")


def forecast_mape_by_series(spark: SparkSession, root: str) -> DataFrame:
    """MAPE of the median forecast per covariate set and series, with points and zero actuals."""
    pts = forecast_points(spark, root)
    usable = F.col("actual").isNotNull() & (F.col("actual") != 0)
    ape = F.when(usable, F.abs((F.col("actual") - F.col("p50")) / F.col("actual")))
    return pts.groupBy("covariate_set", "series_key").agg(
        F.count_if(usable).cast("long").alias("points"),
        F.count_if(F.col("actual") == 0).cast("long").alias("zero_actuals"),
        (100 * F.avg(ape)).alias("mape"))


def forecast_mape(spark: SparkSession, root: str) -> DataFrame:
    """Per covariate set: the unweighted mean of per-series MAPE, with totals of points and
    zero actuals.
    """
    per = forecast_mape_by_series(spark, root)
    return per.groupBy("covariate_set").agg(
        F.count("mape").cast("long").alias("series"), F.sum("points").cast("long").alias("points"),
        F.sum("zero_actuals").cast("long").alias("zero_actuals"), F.avg("mape").alias("mape")
    ).select("covariate_set", "series", "points", "zero_actuals", "mape")


def pinball(q: float, y: Column, f: Column) -> Column:
    return F.greatest(q * (y - f), (q - 1) * (y - f))


def quantile_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per covariate set: weighted quantile loss at 0.1, 0.5 and 0.9, their mean, and RMSE of
    the median.
    """
    pts = forecast_points(spark, root).where(F.col("actual").isNotNull())
    y = F.col("actual")
    agg = pts.groupBy("covariate_set").agg(
        F.count(F.lit(1)).cast("long").alias("points"), F.sum(F.abs(y)).alias("_scale"),
        F.sum(pinball(0.1, y, F.col("p10"))).alias("_l10"),
        F.sum(pinball(0.5, y, F.col("p50"))).alias("_l50"),
        F.sum(pinball(0.9, y, F.col("p90"))).alias("_l90"),
        F.sqrt(F.avg(F.pow(y - F.col("p50"), 2))).alias("rmse"))
    wql = {k: F.when(F.col("_scale") != 0, 2 * F.col(f"_l{k}") / F.col("_scale")) for k in ("10", "50", "90")}
    return agg.select("covariate_set", "points", wql["10"].alias("wql_10"), wql["50"].alias("wql_50"),
                      wql["90"].alias("wql_90"),
                      ((wql["10"] + wql["50"] + wql["90"]) / 3).alias("mean_wql"), "rmse")


def forecast_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per covariate set: points with an actual, and the share inside the forecast's 80% band
    (p10 <= actual <= p90), below it and above it; a calibrated band holds about 0.8."""
    pts = forecast_points(spark, root).where(F.col("actual").isNotNull())
    y = F.col("actual")
    return pts.groupBy("covariate_set").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.avg(((y >= F.col("p10")) & (y <= F.col("p90"))).cast("double")).alias("inside"),
        F.avg((y < F.col("p10")).cast("double")).alias("below"),
        F.avg((y > F.col("p90")).cast("double")).alias("above"))


def regional_forecast_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Median forecasts of single products added up per covariate set, region and month, beside actual sales.

    ``compared`` forecasts have an actual amount; ``error_pct`` is that of their sums. Months still to come have none. A series
    that the ledger doesn't know has no region and is left out.
    """
    regions = (ledger(spark, root).where("item is not null").groupBy(F.col("item").alias("series_key"))
               .agg(F.min("region").alias("region")))
    both = F.col("actual").isNotNull()
    totals = forecast_points(spark, root).join(regions, "series_key").groupBy("covariate_set", "region", "month").agg(
        F.count(F.lit(1)).alias("series"), F.sum("p50").alias("forecast"), F.count_if(both).alias("compared"),
        F.sum(F.when(both, F.col("p50"))).alias("compared_forecast"), F.sum("actual").alias("actual"))
    error = 100 * F.abs(F.col("actual") - F.col("compared_forecast")) / F.abs("actual")
    return totals.withColumn("error_pct", F.when(F.abs("actual") >= 0.005, error))


def forecast_bands(spark: SparkSession, root: str, history: int = 6) -> DataFrame:
    """Per winning reply: six months of actuals to the history end and the three forecast
    months with p10, p50, p90.
    """
    wins = winning_replies(spark, root).select("series_key", "covariate_set", "history_end")
    months = wins.select("series_key", "covariate_set", "history_end", F.explode(F.sequence(
        F.add_months("history_end", -(history - 1)), F.add_months("history_end", STEPS),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    fc = forecast_points(spark, root).select("series_key", "covariate_set", "month", "p10", "p50", "p90")
    actual = item_panel(spark, root).select(F.col("item").alias("series_key"), "month",
                                            F.col("amount").alias("actual"))
    return (months.join(actual, ["series_key", "month"], "left")
            .join(fc, ["series_key", "covariate_set", "month"], "left")
            .select("series_key", "covariate_set", "month", "actual", "p10", "p50", "p90"))


def forecast_response_audit(spark: SparkSession, root: str, min_months: int = 12) -> DataFrame:
    """Per covariate set: replies, valid, invalid, retried, crossed winners and long items
    without a valid reply.
    """
    parsed = parsed_replies(spark, root)
    per_set = parsed.groupBy("covariate_set").agg(
        F.count(F.lit(1)).cast("long").alias("replies"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("valid"))
    retried = (parsed.groupBy("covariate_set", "series_key").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("covariate_set").agg(F.count_if(F.col("n") > 1).cast("long").alias("retried")))
    wins = winning_replies(spark, root)
    cross = F.exists(F.sequence(F.lit(0), F.lit(STEPS - 1)),
                     lambda i: (F.col("q10")[i] > F.col("q50")[i]) | (F.col("q50")[i] > F.col("q90")[i]))
    crossed = wins.groupBy("covariate_set").agg(F.count_if(cross).cast("long").alias("crossed"))
    # The covariate sets are a handful of labels; each long-enough item is checked in each.
    sets = [r[0] for r in parsed.select("covariate_set").distinct().collect()]
    items = (item_panel(spark, root).groupBy("item").agg(F.count(F.lit(1)).alias("m"))
             .where(F.col("m") >= min_months).select(F.col("item").alias("series_key")))
    wanted = items.select("series_key", F.explode(F.array(*[F.lit(s) for s in sets])).alias("covariate_set"))
    answered = parsed.where(F.col("reason").isNull()).select("series_key", "covariate_set").distinct()
    missing = (wanted.join(answered, ["series_key", "covariate_set"], "left_anti")
               .groupBy("covariate_set").agg(F.count(F.lit(1)).cast("long").alias("missing_series")))
    out = (per_set.join(retried, "covariate_set", "left").join(crossed, "covariate_set", "left")
           .join(missing, "covariate_set", "left"))
    return out.select("covariate_set", "replies", "valid", (F.col("replies") - F.col("valid")).alias("invalid"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("retried", "crossed", "missing_series")])
