"""The planning review: monthly and year-to-date sales against last year, from the ledger's raw export."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.plans.sales import typed_ledger
from loom.sources.sinks import write_table
from loom.sources.tables import SALES_LEDGER, read_csv_table

DIMENSIONS = ["product", "region", "retailer"]
LEVELS = [list(kept) for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)]


def _sum_until(months: Column, last: Column) -> Column:
    """The sum of the amounts of a year's months up to ``last``; null if there are none."""
    amounts = F.transform(F.filter(months, lambda m: (m["month"] <= last) & m["amount"].isNotNull()), lambda m: m["amount"])
    return F.when(F.size(amounts) > 0, F.round(F.aggregate(amounts, F.lit(0.0), lambda total, x: total + x), 2))


def reviewed_sales(ledger: DataFrame) -> DataFrame:
    """``(product, region, retailer, month, series, amount, year_to_date, last_year)`` of a typed ledger.

    Every combination of the three is totalled: a null product, region or retailer stands for all of them. ``last_year``
    covers the same months as ``year_to_date``, one year before. Postings without a month are left out; those
    without a product, say, count in totals over all products only.

    Postings are first added up per series and month. A combination then is one row per year with its months in
    a list, so even the grand total, which holds everything, is a few rows long.
    """
    panel = (ledger.where("month is not null").groupBy("month", *DIMENSIONS).agg(F.sum("amount").alias("amount")))
    totals = panel.groupingSets([["month", *kept] for kept in LEVELS], "month", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("series"), F.sum("amount").alias("amount"), *[F.grouping(d).alias(f"all_{d}") for d in DIMENSIONS])
    for d in DIMENSIONS:
        totals = totals.where((F.col(f"all_{d}") == 1) | F.col(d).isNotNull())
    years = totals.groupBy(*DIMENSIONS, F.year("month").alias("year")).agg(
        F.collect_list(F.struct(F.month("month").alias("month"), "series", "amount")).alias("months"))
    before = F.lag(F.struct("year", "months")).over(Window.partitionBy(*DIMENSIONS).orderBy("year"))
    rows = years.withColumn("before", before).select("*", F.explode("months").alias("now"))
    last_year = F.when(F.col("before.year") == F.col("year") - 1, _sum_until(F.col("before.months"), F.col("now.month")))
    return rows.select(*DIMENSIONS, F.make_date("year", "now.month", F.lit(1)).alias("month"), "now.series",
                       F.round("now.amount", 2).alias("amount"), _sum_until(F.col("months"), F.col("now.month")).alias("year_to_date"),
                       last_year.alias("last_year"))


def run_sales_review(spark: SparkSession, export: str, out: str, encoding: str = "ISO-8859-1", multiline: bool = False) -> DataFrame:
    """Write the review of a headed CSV export of the ledger as a table at ``out``, replacing an earlier one."""
    raw = read_csv_table(spark, export, encoding, SALES_LEDGER, multiline)
    write_table(reviewed_sales(typed_ledger(raw)), out, replace_all=True)
    return spark.read.parquet(out)
