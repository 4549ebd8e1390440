"""Sales ledger and weather: cleaning, panels, coverage, stationarity and features.

The raw ledger is a planning-system export: one row per posting, many constant or
empty columns, months as ``2010M1`` text. It is tidied once into a typed ledger,
then summed into two panels: per product-region-retailer item and per sales
region (the series that are forecast). Weather is a small monthly table per region
that is split by measure and joined to the regional panel as covariates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import composite_key, period_month, seeded_unit_hash
from loom.operators.panel import (calendar_index, calendar_lags, dense_ids, from_end,
                                  months_between, monthly_sum, normalize_columns,
                                  rolling_windows, uninformative_columns)
from loom.operators.profiling import distinct_counts, null_counts
from loom.operators.relational import bounded_broadcast
from loom.operators.stationarity import adf_by_series
from loom.sources.sinks import write_headerless_csv, write_table
from loom.sources.tables import load_table

LEDGER_RENAME = {"time": "month", "ud2": "product", "ud3": "region", "ud4": "retailer"}
LEDGER_COLUMNS = ["month", "entity", "scenario", "account", "product", "region", "retailer",
                  "amount", "item"]
WEATHER_MEASURES = ["high", "low", "rainfall", "snowfall", "daylight_hours"]


# ---------------------------------------------------------------------------
# Ledger


def typed_ledger(raw: DataFrame) -> DataFrame:
    """Normalised names, typed month, spaceless retailer and the item key."""
    df = normalize_columns(raw, LEDGER_RENAME)
    df = df.withColumn("month", period_month("month")).withColumn(
        "retailer", F.regexp_replace("retailer", " ", ""))
    return df.withColumn("item", composite_key("product", "region", "retailer"))


def tidy_ledger(raw: DataFrame) -> DataFrame:
    """The typed ledger without its uninformative columns (found in one aggregation pass)."""
    df = typed_ledger(raw)
    protected = LEDGER_COLUMNS
    return df.drop(*uninformative_columns(df, keep=protected))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger for jobs that name their columns, and so don't need :func:`tidy_ledger`'s pass
    for uninformative ones."""
    return typed_ledger(load_table(spark, root, "sales_ledger"))


def clean_sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The tidied ledger: month, entity, scenario, account, product, region, retailer, amount,
    item.
    """
    return ledger(spark, root).select(*LEDGER_COLUMNS)


def run_clean_sales_ledger(spark: SparkSession, root: str, out: str) -> None:
    write_table(clean_sales_ledger(spark, root), out, replace_all=True)


def sales_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger column: nulls, distinct values and whether it is uninformative."""
    raw = load_table(spark, root, "sales_ledger")
    df = raw.toDF(*[c.lower().replace(" ", "") for c in raw.columns])
    rows = df.agg(F.count(F.lit(1))).collect()[0][0]
    prof = null_counts(df).join(distinct_counts(df), "column")
    dropped = (F.col("nulls") == rows) | ((F.col("nulls") == 0) & (F.col("distinct_values") == 1))
    return prof.select("column", "nulls", "distinct_values", dropped.alias("dropped"))


def item_panel(spark: SparkSession, root: str) -> DataFrame:
    """Summed amount and posting count per product-region-retailer item and month."""
    return monthly_sum(ledger(spark, root), ["item"], "month", "amount")


def region_panel(spark: SparkSession, root: str) -> DataFrame:
    """Summed amount and posting count per sales region and month."""
    return monthly_sum(ledger(spark, root), ["region"], "month", "amount")


def region_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Regional panel on each region's own monthly calendar, gaps as NULL amounts."""
    return calendar_index(region_panel(spark, root), "region", "month", "amount")


def calendar_index_query(spark: SparkSession, root: str) -> DataFrame:
    """Every item on its own monthly calendar, first to last month, gaps as NULL amounts."""
    cal = calendar_index(item_panel(spark, root), "item", "month", "amount")
    return cal.select("item", "month", "position", "amount")


def series_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based region ids ordered by first month, then region text."""
    return dense_ids(region_panel(spark, root), "region", "month")


def holdout_flags(cal: DataFrame, item: str = "region", horizon: int = 3, context: int = 6) -> DataFrame:
    fe = from_end(cal, item, "month")
    return cal.select(item, "month", "amount", fe.alias("from_end")).select(
        item, "month", "amount", "from_end", (F.col("from_end") > horizon).alias("in_train"),
        F.col("from_end").between(horizon + 1, horizon + context).alias("in_context"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per region and calendar month: months from the end, and the training and context flags."""
    return holdout_flags(region_calendar(spark, root))


def series_span_report(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Per item: first and last month, months present, span, gaps, training months and
    non-positive months.
    """
    panel = item_panel(spark, root)
    spans = panel.groupBy("item").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("long").alias("months"),
        F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)).cast("long").alias("non_positive"))
    span = (months_between("last_month", "first_month") + 1).cast("int")
    return spans.select("item", "first_month", "last_month", "months", span.alias("span"),
                        (span - F.col("months")).cast("int").alias("gaps"),
                        F.greatest(span - horizon, F.lit(0)).cast("int").alias("train_months"),
                        "non_positive")


def sample_series(spark: SparkSession, root: str, ratio: float = 0.2, seed: int = 1729) -> DataFrame:
    """Items kept by a seeded hash below ``ratio``, with their number of months."""
    panel = item_panel(spark, root)
    kept = panel.where(seeded_unit_hash(seed, F.col("item")) < ratio)
    return kept.groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("months"))


# ---------------------------------------------------------------------------
# Weather


def weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct weather rows with lower-case names and a typed month."""
    raw = load_table(spark, root, "monthly_weather")
    df = normalize_columns(raw).distinct()
    return df.withColumn("month", period_month("month"))


def weather_measure_export(spark: SparkSession, root: str) -> DataFrame:
    """Distinct weather rows split into ``(measure, month, value, region)``."""
    wide = weather_rows(spark, root)
    items = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in WEATHER_MEASURES]
    return wide.select("month", "region", F.explode(F.array(*items)).alias("kv")).select(
        "kv.measure", "month", "kv.value", "region")


def run_weather_measure_export(spark: SparkSession, root: str, out: str) -> None:
    """One headerless ``(month, value, region)`` set per measure, plus the wide set."""
    long = weather_measure_export(spark, root)
    write_headerless_csv(long.select("measure", "month", "value", "region"), f"{out}/by_measure",
                         partition_by=["measure"])
    wide = weather_rows(spark, root).select("month", *WEATHER_MEASURES, "region")
    write_headerless_csv(wide, f"{out}/wide")


def weather_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw weather column: nulls, distinct values, smallest and largest value as text."""
    raw = load_table(spark, root, "monthly_weather")
    nulls = null_counts(raw)
    distinct = distinct_counts(raw)
    extremes = raw.agg(*[F.min(c).cast("string").alias(f"lo_{c}") for c in raw.columns],
                       *[F.max(c).cast("string").alias(f"hi_{c}") for c in raw.columns])
    pairs = ", ".join(f"'{c}', `lo_{c}`, `hi_{c}`" for c in raw.columns)
    ext = extremes.select(F.expr(f"stack({len(raw.columns)}, {pairs}) as (column, min_value, max_value)"))
    return nulls.join(distinct, "column").join(ext, "column").select(
        "column", "nulls", "distinct_values", "min_value", "max_value")


def weather_covariates(spark: SparkSession, root: str) -> DataFrame:
    return weather_rows(spark, root).select("region", "month", *[F.col(m).cast("double").alias(m)
                                                                 for m in WEATHER_MEASURES])


def join_covariates(panel: DataFrame, weather: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Left join on region and month; a missing or NULL covariate becomes 0.

    The weather table is one row per region and month, so it is broadcast when it
    is proven small and shuffled on the same keys otherwise.
    """
    joined = panel.join(bounded_broadcast(weather), ["region", "month"], "left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in measures})


def join_weather_covariates(spark: SparkSession, root: str) -> DataFrame:
    """The regional panel with its five weather covariates, zero where missing."""
    joined = join_covariates(region_panel(spark, root), weather_covariates(spark, root))
    return joined.select("region", "month", "amount", *WEATHER_MEASURES)


def sales_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Regions and months found in sales and in weather, with rows on each side."""
    panel = region_panel(spark, root)
    raw = load_table(spark, root, "monthly_weather").distinct()
    weather = raw.select(F.col("Region").alias("region"), period_month("Month").alias("month"))

    def side(df: DataFrame, kind: str, col, name: str) -> DataFrame:
        return (df.select(F.lit(kind).alias("kind"), col.alias("value")).where(F.col("value").isNotNull())
                .groupBy("kind", "value").agg(F.count(F.lit(1)).cast("long").alias(name)))

    s = side(panel, "region", F.col("region"), "sales_rows").unionByName(
        side(panel, "month", F.date_format("month", "yyyy-MM-dd"), "sales_rows"))
    w = side(weather, "region", F.col("region"), "weather_rows").unionByName(
        side(weather, "month", F.date_format("month", "yyyy-MM-dd"), "weather_rows"))
    both = s.join(w, ["kind", "value"], "full_outer")
    return both.select("kind", "value", F.col("sales_rows").isNotNull().alias("in_sales"),
                       F.col("weather_rows").isNotNull().alias("in_weather"),
                       F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows"),
                       F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"))


# ---------------------------------------------------------------------------
# Stationarity and features


def sales_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every item's monthly sales, stationary at the 1% level."""
    return adf_by_series(item_panel(spark, root), ["item"], "month", "amount").select(
        "item", "n", "lag", "stat", "p", "stationary")


def weather_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every region's series of each weather measure."""
    return adf_by_series(weather_measure_export(spark, root), ["region", "measure"], "month",
                         "value").select("region", "measure", "n", "lag", "stat", "p", "stationary")


def stationarity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per measure: tested series, stationary, non-stationary and undefined counts."""
    tests = (sales_stationarity(spark, root).select(F.lit("amount").alias("measure"), "p", "stationary")
             .unionByName(weather_stationarity(spark, root).select("measure", "p", "stationary")))
    return tests.groupBy("measure").agg(
        F.count(F.lit(1)).cast("long").alias("series"),
        F.count_if("stationary").cast("long").alias("stationary"),
        F.count_if(~F.col("stationary")).cast("long").alias("non_stationary"),
        F.count_if(F.col("p").isNull()).cast("long").alias("undefined"))


def make_stationary(spark: SparkSession, root: str) -> DataFrame:
    """Log, first difference over the calendar, and the running-sum inverse."""
    from pyspark.sql import Window
    cal = region_calendar(spark, root)
    log_amount = F.when(F.col("amount") > 0, F.log("amount"))
    w = Window.partitionBy("region").orderBy("month")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = cal.select("region", "month", "amount", log_amount.alias("log_amount"))
    df = df.withColumn("diff", F.col("log_amount") - F.lag("log_amount", 1).over(w))
    df = df.withColumn("_first", F.first("log_amount").over(run)).withColumn(
        "_is_first", F.row_number().over(w) == 1)
    missing = F.sum(F.when(~F.col("_is_first") & F.col("diff").isNull(), 1).otherwise(0)).over(run)
    total = F.sum(F.coalesce("diff", F.lit(0.0))).over(run)
    restored = F.when((missing == 0) & F.col("_first").isNotNull(), F.exp(F.col("_first") + total))
    return df.select("region", "month", "amount", "log_amount", "diff", restored.alias("restored"))


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar lags 1, 2, 3 and 12 of each regional panel row, with month of year and year."""
    cal = region_calendar(spark, root)
    panel = region_panel(spark, root).select("region", "month")
    lagged = calendar_lags(cal, "region", "month", "amount", [1, 2, 3, 12])
    return lagged.join(panel, ["region", "month"]).select(
        "region", "month", "amount", *[F.col(f"lag_{k}").cast("double") for k in (1, 2, 3, 12)],
        F.month("month").cast("int").alias("month_of_year"), F.year("month").cast("int").alias("year"))


def holiday_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holidays and promotions per region and month; all-region events count everywhere."""
    panel = region_panel(spark, root).select("region", "month")
    events = (load_table(spark, root, "event_calendar").distinct()
              .select(F.col("Region").alias("ev_region"), F.trunc("event_date", "month").alias("month"),
                      "event_date", "event_name", "kind"))
    events = bounded_broadcast(events)
    matched = panel.join(events, (panel.month == events.month)
                         & (events.ev_region.isNull() | (events.ev_region == panel.region)))
    counts = matched.groupBy(panel.region, panel.month).agg(
        F.count_distinct(F.when(F.col("kind") == "holiday", F.struct("event_date", "event_name")))
        .alias("holidays"),
        F.count_distinct(F.when(F.col("kind") == "promotion", F.struct("event_date", "event_name")))
        .alias("promotions"))
    return panel.join(counts, ["region", "month"], "left").select(
        "region", "month", F.coalesce("holidays", F.lit(0)).cast("long").alias("holidays"),
        F.coalesce("promotions", F.lit(0)).cast("long").alias("promotions"))


def training_windows(spark: SparkSession, root: str, context: int = 6, horizon: int = 3,
                     fraction: float = 1.0, seed: int = 1729,
                     half_life: float | None = None) -> DataFrame:
    """Adjacent context and prediction windows over training months.

    ``fraction`` below 1 keeps a reproducible sample of windows by a seeded hash of
    ``(region, start)``, independent of partitioning. ``half_life`` (in months) adds a
    ``weight`` that halves for every ``half_life`` months a window starts before the
    region's latest window, so recent behaviour counts more in training.
    """
    flags = holdout_flags(region_calendar(spark, root))
    wins = rolling_windows(flags, "region", "month", "amount", context, horizon,
                           usable=F.col("in_train"))
    if fraction < 1.0:
        key = F.concat_ws("|", F.col("region"), F.col("start").cast("string"))
        wins = wins.where(seeded_unit_hash(seed, key) < fraction)
    if half_life:
        from pyspark.sql import Window
        latest = F.max("start").over(Window.partitionBy("region"))
        age = months_between(latest, F.col("start"))
        wins = wins.withColumn("weight", F.pow(F.lit(0.5), age / F.lit(float(half_life))))
    return wins
