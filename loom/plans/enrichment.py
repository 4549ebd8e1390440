"""Clean flights with the airline that flew them and the aircraft as registered on that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.columns import blank_to_null
from loom.operators.relational import BROADCAST_MAX_ROWS, bounded_broadcast, fits_broadcast
from loom.plans.flights import clean_flights
from loom.session import work_dir
from loom.sources.sinks import write_table
from loom.sources.tables import load_table


def airline_names(carriers: DataFrame) -> DataFrame:
    """``(carrier_code, airline)``: one name per code, of an active carrier if there is one, then the smallest."""
    best = F.min(F.struct(F.coalesce(F.col("active") != "Y", F.lit(True)), "name"))
    rows = carriers.select(blank_to_null("carrier_code").alias("carrier_code"), "active", "name").where("carrier_code is not null")
    return rows.groupBy("carrier_code").agg(best.alias("_best")).select("carrier_code", F.col("_best.name").alias("airline"))


def registration_periods(aircraft: DataFrame) -> DataFrame:
    """``(tail_number, issued, replaced, manufacturer, model)``: what a tail number stood for, and from when until when.

    Of several registrations of one day the smallest manufacturer counts, then the smallest model, nulls last. ``replaced`` is
    the date of the next registration, null for the latest. Rows without a proper ``MM/DD/YYYY`` date are left out.
    """
    text = F.col("issue_date")
    issued = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_timestamp(text, F.lit("MM/dd/yyyy")).cast("date"))
    rows = aircraft.select(blank_to_null("tail_number").alias("tail_number"), issued.alias("issued"), "manufacturer", "model")
    # A missing text sorts behind every other one.
    order = F.struct(F.col("manufacturer").isNull(), "manufacturer", F.col("model").isNull(), "model")
    days = (rows.where("tail_number is not null and issued is not null").groupBy("tail_number", "issued")
            .agg(F.min(order).alias("_first")))
    later = F.lead("issued").over(Window.partitionBy("tail_number").orderBy("issued"))
    return days.select("tail_number", "issued", later.alias("replaced"), "_first.manufacturer", "_first.model")


def with_registration(flights: DataFrame, aircraft: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``flights`` with ``registered, manufacturer, model`` of the latest registration on or before ``flight_date``.

    A registry of proven size is sent to every task, so flights aren't shuffled. A larger one is looked up once per tail number
    and day. Then flights meet the answers by both, which spreads a tail that flies very often over many tasks.
    """
    periods = registration_periods(aircraft).select(
        F.col("tail_number").alias("_tail"), "issued", "replaced", "manufacturer", "model", F.lit(True).alias("_found"))
    current = ((F.col("tail_number") == F.col("_tail")) & (F.col("flight_date") >= F.col("issued"))
               & (F.col("replaced").isNull() | (F.col("flight_date") < F.col("replaced"))))
    if fits_broadcast(aircraft, broadcast_rows):
        found = flights.join(F.broadcast(periods), current, "left")
    else:
        days = flights.select("tail_number", "flight_date").where("tail_number is not null").distinct()
        answers = days.join(periods, current).select("tail_number", "flight_date", "manufacturer", "model", "_found")
        found = flights.join(answers, ["tail_number", "flight_date"], "left")
    return found.select(*flights.columns, F.coalesce("_found", F.lit(False)).alias("registered"), "manufacturer", "model")


def enriched_flights(flights: DataFrame, aircraft: DataFrame, carriers: DataFrame,
                     broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every valid flight of the raw feed once, with its airline and aircraft; both are null if unknown."""
    clean = clean_flights(flights).select("record_id", "flight_date", "carrier_code", "tail_number", "cancelled")
    named = clean.join(bounded_broadcast(airline_names(carriers), broadcast_rows), "carrier_code", "left")
    return with_registration(named, aircraft, broadcast_rows).select(
        "record_id", "flight_date", "carrier_code", "airline", "tail_number", "registered", "manufacturer", "model", "cancelled")


def run_enrich_flights(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the enriched flights as a table at ``out``, replacing an earlier one."""
    tables = [load_table(spark, root, name) for name in ("flight_records", "aircraft_registry", "carriers")]
    write_table(enriched_flights(*tables), out, replace_all=True)
    return spark.read.parquet(out)


def enrich_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights with airline and aircraft, written to a new work folder and read back."""
    return run_enrich_flights(spark, root, work_dir(spark, "enriched-flights"))
