"""Flight analytics: delay report, model families, popular aircraft types, feed hygiene.

Join semantics follow the feed as delivered: flights join the aircraft registry on
tail number and the carrier list on carrier code by plain equality, so a repeated
flight row, a reused carrier code or a twice-registered tail multiplies the rows
it touches. That is kept on purpose (the reports count matching combinations).

Scale plan. Flights are the only large input. When the registry and carrier
dimensions are proven small (``fits_broadcast``) they are broadcast and the facts
never shuffle before the final, tiny aggregation by airline or family. When the
registry is too large to ship, the facts are first aggregated on the join keys
(map-side partial aggregation absorbs a hot carrier or tail), and only that
summary meets the registry in a shuffled join. Both plans give the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import (blank_to_null, clock_seconds, delay_minutes,
                                    departure_seconds, flexible_date, model_family)
from loom.operators.profiling import histogram_bins
from loom.operators.relational import (BROADCAST_MAX_ROWS, contains_text, fits_broadcast,
                                       key_multiplicity, ordered_list, top_n_per_group)
from loom.session import checkpointed
from loom.sources.sinks import write_result_text, write_table
from loom.sources.tables import (AIRCRAFT_REGISTRY, CARRIERS, FLIGHT_RECORDS, load_table,
                                 read_positional, table_path)

# Field positions of the three inputs in the feed and registry exports.
FLIGHT_FIELDS = {1: "carrier_code", 3: "flight_date", 6: "tail_number",
                 7: "scheduled_departure", 9: "actual_departure"}
AIRCRAFT_FIELDS = {0: "tail_number", 2: "manufacturer", 4: "model"}
CARRIER_FIELDS = {0: "carrier_code", 1: "name", 2: "country"}


def read_flight_inputs(spark: SparkSession, root: str, fmt: str = "parquet"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flights, aircraft and carriers by field position with explicit schemas."""
    def path(name: str) -> str:
        return table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    flights = read_positional(spark, path("flight_records"), FLIGHT_RECORDS, FLIGHT_FIELDS, fmt)
    aircraft = read_positional(spark, path("aircraft_registry"), AIRCRAFT_REGISTRY,
                               AIRCRAFT_FIELDS, fmt)
    carriers = read_positional(spark, path("carriers"), CARRIERS, CARRIER_FIELDS, fmt)
    return flights, aircraft, carriers


def year_filter(col: str, year: str):
    """First four characters of the date text equal ``year``; null or short text drops.

    For a four-character year this is a prefix test, which Parquet can push down.
    """
    if len(year) == 4:
        return F.col(col).startswith(year)
    return F.substring(F.col(col), 1, 4) == F.lit(year)


# ---------------------------------------------------------------------------
# Delay report


def delayed_flights(flights: DataFrame, year: str, wrap_hour: bool = False,
                    accept_timestamps: bool = False) -> DataFrame:
    """Flights of ``year`` with a departure delay of at least one minute.

    Unparseable clock text (blank, null, ``NA``) means cancelled and drops the row.
    ``accept_timestamps`` also reads full ``yyyy-MM-dd HH:mm:ss`` departure times.
    """
    # Clocks are parsed once per row in their own projection; the delay arithmetic
    # then works on the parsed seconds.
    clocks = (flights.where(year_filter("flight_date", year))
              .select("carrier_code", "tail_number",
                      departure_seconds("scheduled_departure", accept_timestamps).alias("_sched"),
                      departure_seconds("actual_departure", accept_timestamps).alias("_actual")))
    return (clocks.select("carrier_code", "tail_number",
                          delay_minutes("_sched", "_actual", wrap_hour).alias("delay"))
            .where(F.col("delay").isNotNull()))


def delay_report(flights: DataFrame, aircraft: DataFrame, carriers: DataFrame, year: str,
                 country: str, wrap_hour: bool = False,
                 broadcast_rows: int = BROADCAST_MAX_ROWS, semi: bool = False,
                 accept_timestamps: bool = False) -> DataFrame:
    """Per airline name: delays, integer mean, min and max delay in minutes, by name.

    Carriers are kept when their country contains ``country``; every matching
    (flight, registry row, carrier row) combination counts. ``semi=True`` only
    requires the tail to be registered, so a twice-registered tail counts once.
    """
    kept = carriers.where(contains_text("country", country)).select("carrier_code", "name")
    tails = key_multiplicity(aircraft, "tail_number", "tail_mult")
    if semi:
        tails = tails.withColumn("tail_mult", F.lit(1).cast("long"))
    delayed = delayed_flights(flights, year, wrap_hour, accept_timestamps)
    kept_small = fits_broadcast(kept, broadcast_rows)
    kept_side = F.broadcast(kept) if kept_small else kept
    # Tail multiplicities have at most as many rows as the registry, so the cheaper
    # check on the registry itself bounds them.
    if kept_small and fits_broadcast(aircraft, broadcast_rows):
        rows = (delayed.join(kept_side, "carrier_code")
                .join(F.broadcast(tails), "tail_number")
                .select("name", F.col("tail_mult").alias("w"),
                        (F.col("delay") * F.col("tail_mult")).alias("sw"),
                        F.col("delay").alias("lo"), F.col("delay").alias("hi")))
    else:
        codes = kept.select("carrier_code").distinct()
        per_pair = (delayed.join(F.broadcast(codes) if kept_small else codes, "carrier_code", "left_semi")
                    .groupBy("carrier_code", "tail_number")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("s"),
                         F.min("delay").alias("lo"), F.max("delay").alias("hi")))
        rows = (per_pair.join(tails, "tail_number").join(kept_side, "carrier_code")
                .select("name", (F.col("n") * F.col("tail_mult")).alias("w"),
                        (F.col("s") * F.col("tail_mult")).alias("sw"), "lo", "hi"))
    agg = rows.groupBy(F.col("name").alias("airline")).agg(
        F.sum("w").cast("long").alias("delays"), F.sum("sw").cast("long").alias("total"),
        F.min("lo").cast("long").alias("min_delay"), F.max("hi").cast("long").alias("max_delay"))
    return agg.select("airline", "delays",
                      F.expr("total div delays").cast("long").alias("avg_delay"),
                      "min_delay", "max_delay").orderBy("airline")


def departure_delay_stats(spark: SparkSession, root: str, year: str = "2004",
                          country: str = "United States") -> DataFrame:
    """Delay report for one country's airlines and one year, true minutes."""
    return delay_report(*read_flight_inputs(spark, root), year, country)


def departure_delay_stats_wrapped(spark: SparkSession, root: str, year: str = "2004",
                                  country: str = "United States") -> DataFrame:
    """Delay report with each delay taken modulo 60 minutes: 75 minutes count as 15, 60 as 0."""
    return delay_report(*read_flight_inputs(spark, root), year, country, wrap_hour=True)


def run_delay_report(spark: SparkSession, root: str, out: str, year: str = "2004",
                     country: str = "United States", wrap_hour: bool = False) -> None:
    """Write ``(airline,delays,avg_delay,min_delay,max_delay)`` lines, globally ordered."""
    report = delay_report(*read_flight_inputs(spark, root), year, country, wrap_hour)
    write_result_text(report, out, order=["airline"])


def delay_distribution(spark: SparkSession, root: str, year: str = "2004",
                       country: str = "United States", bins: int = 10,
                       broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Ten equal-width bins of the delay report's delays, per airline, empty bins included."""
    flights, aircraft, carriers = read_flight_inputs(spark, root)
    kept = carriers.where(contains_text("country", country)).select("carrier_code", "name")
    tails = key_multiplicity(aircraft, "tail_number", "tail_mult")
    delayed = delayed_flights(flights, year)
    # Facts collapse to (carrier, tail, delay) counts before meeting the dimensions.
    per_value = (delayed.groupBy("carrier_code", "tail_number", "delay")
                 .agg(F.count(F.lit(1)).alias("n")))
    tails_side = F.broadcast(tails) if fits_broadcast(aircraft, broadcast_rows) else tails
    kept_side = F.broadcast(kept) if fits_broadcast(kept, broadcast_rows) else kept
    weighted = (per_value.join(tails_side, "tail_number").join(kept_side, "carrier_code")
                .groupBy(F.col("name").alias("airline"), "delay")
                .agg(F.sum(F.col("n") * F.col("tail_mult")).alias("w")))
    # The bins need the range first: keep this small table instead of reading the flights twice.
    return histogram_bins(checkpointed(weighted), ["airline"], "delay", "w", bins, count_name="flights")


def monthly_delay_trend(spark: SparkSession, root: str, country: str = "United States",
                        broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per airline and flight month (all years): delays, integer mean, min and max, counted as
    the delay report counts them, to see how delays move over time."""
    flights, aircraft, carriers = read_flight_inputs(spark, root)
    kept = carriers.where(contains_text("country", country)).select("carrier_code", "name")
    tails = key_multiplicity(aircraft, "tail_number", "tail_mult")
    month = F.trunc(flexible_date("flight_date"), "month")
    clocks = flights.select("carrier_code", "tail_number", month.alias("month"),
                            clock_seconds("scheduled_departure").alias("_sched"),
                            clock_seconds("actual_departure").alias("_actual"))
    delayed = (clocks.select("carrier_code", "tail_number", "month",
                             delay_minutes("_sched", "_actual").alias("delay"))
               .where(F.col("delay").isNotNull() & F.col("month").isNotNull()))
    # Facts collapse to (carrier, tail, month) summaries before meeting the dimensions.
    per_key = delayed.groupBy("carrier_code", "tail_number", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay").alias("s"), F.min("delay").alias("lo"),
        F.max("delay").alias("hi"))
    tails_side = F.broadcast(tails) if fits_broadcast(aircraft, broadcast_rows) else tails
    kept_side = F.broadcast(kept) if fits_broadcast(kept, broadcast_rows) else kept
    rows = per_key.join(tails_side, "tail_number").join(kept_side, "carrier_code")
    agg = rows.groupBy(F.col("name").alias("airline"), "month").agg(
        F.sum(F.col("n") * F.col("tail_mult")).cast("long").alias("delays"),
        F.sum(F.col("s") * F.col("tail_mult")).cast("long").alias("total"),
        F.min("lo").cast("long").alias("min_delay"), F.max("hi").cast("long").alias("max_delay"))
    return agg.select("airline", "month", "delays", F.expr("total div delays").cast("long").alias("avg_delay"),
                      "min_delay", "max_delay")


# ---------------------------------------------------------------------------
# Model families and aircraft types


def model_families(flights: DataFrame, aircraft: DataFrame, manufacturer: str, prefix: str,
                   k: int = 3, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The ``k`` model families of ``manufacturer`` with the most flights (all years)."""
    fam = (aircraft.where(F.col("manufacturer") == manufacturer)
           .select("tail_number", model_family("model", prefix).alias("family"))
           .where(F.col("family").isNotNull()))
    if fits_broadcast(fam, broadcast_rows):
        counted = flights.join(F.broadcast(fam), "tail_number").groupBy("family").agg(
            F.count(F.lit(1)).alias("flights"))
    else:
        per_tail = flights.groupBy("tail_number").agg(F.count(F.lit(1)).alias("n"))
        counted = per_tail.join(fam, "tail_number").groupBy("family").agg(
            F.sum("n").alias("flights"))
    return (counted.select("family", F.col("flights").cast("long"))
            .orderBy(F.desc("flights"), F.asc("family")).limit(k))


def top_model_families(spark: SparkSession, root: str, manufacturer: str = "KESTREL",
                       prefix: str = "Kestrel ", k: int = 3) -> DataFrame:
    """The ``k`` model families of one manufacturer with the most flights: ``(family, flights)``."""
    flights, aircraft, _ = read_flight_inputs(spark, root)
    return model_families(flights, aircraft, manufacturer, prefix, k)


def run_top_model_families(spark: SparkSession, root: str, out: str,
                           manufacturer: str = "KESTREL", prefix: str = "Kestrel ",
                           k: int = 3) -> None:
    """Write ``(family,flights)`` lines, most flown first."""
    write_result_text(top_model_families(spark, root, manufacturer, prefix, k), out,
                      order=[F.desc("flights"), F.asc("family")])


def aircraft_types(flights: DataFrame, aircraft: DataFrame, carriers: DataFrame,
                   country: str | None, n: int = 5,
                   broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per airline name, its ``n`` most flown aircraft types as ``'[t1, t2, ...]'``.

    ``country=None`` keeps every carrier row. Types rank by flights, then type text.
    """
    kept = carriers if country is None else carriers.where(contains_text("country", country))
    kept = kept.select("carrier_code", "name")
    types = (aircraft.select("tail_number",
                             F.concat(F.col("manufacturer"), F.lit(" "), F.col("model")).alias("type"))
             .where(F.col("type").isNotNull()))
    kept_small = fits_broadcast(kept, broadcast_rows)
    kept_side = F.broadcast(kept) if kept_small else kept
    if kept_small and fits_broadcast(types, broadcast_rows):
        counted = (flights.join(kept_side, "carrier_code")
                   .join(F.broadcast(types), "tail_number")
                   .groupBy("name", "type").agg(F.count(F.lit(1)).alias("flights")))
    else:
        codes = kept.select("carrier_code").distinct()
        per_pair = (flights.join(F.broadcast(codes) if kept_small else codes, "carrier_code", "left_semi")
                    .groupBy("carrier_code", "tail_number").agg(F.count(F.lit(1)).alias("c")))
        counted = (per_pair.join(types, "tail_number").join(kept_side, "carrier_code")
                   .groupBy("name", "type").agg(F.sum("c").alias("flights")))
    top = top_n_per_group(counted, ["name"], [F.desc("flights"), F.asc("type")], n)
    return (ordered_list(top, ["name"], "type", out="aircraft_types")
            .select(F.col("name").alias("airline"), "aircraft_types").orderBy("airline"))


def popular_aircraft_types(spark: SparkSession, root: str, country: str = "United States",
                           n: int = 5) -> DataFrame:
    """Per airline of carriers whose country contains ``country``: its ``n`` most flown types
    as ``'[t1, t2]'``.
    """
    return aircraft_types(*read_flight_inputs(spark, root), country, n)


def popular_aircraft_types_all_countries(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Ranked type lists for every carrier row, with no country filter at all."""
    return aircraft_types(*read_flight_inputs(spark, root), None, n)


def run_popular_aircraft_types(spark: SparkSession, root: str, out: str,
                               country: str | None = "United States", n: int = 5) -> None:
    """Write ``(airline,[types])`` lines ordered by airline."""
    write_result_text(aircraft_types(*read_flight_inputs(spark, root), country, n), out,
                      order=["airline"])


# ---------------------------------------------------------------------------
# Feed validation and hygiene

CLEAN_FLIGHT_COLUMNS = ["record_id", "carrier_code", "flight_date", "tail_number",
                        "scheduled_departure_s", "actual_departure_s", "cancelled",
                        "distance", "loaded_at"]


def parse_flight_records(raw: DataFrame, *more: str | Column) -> DataFrame:
    """Typed flight rows with a ``reject_reason`` (NULL for valid rows), and ``more`` columns of the feed.

    Dates accept ``YYYY-MM-DD`` and ``YYYY/MM/DD``; clocks become seconds since
    midnight; carrier and tail are trimmed with blank as NULL; a row is valid with a
    carrier, a date and a scheduled departure.
    """
    actual = clock_seconds("actual_departure")
    distance_text = F.col("distance")
    typed = raw.select(
        "record_id",
        blank_to_null("carrier_code").alias("carrier_code"),
        flexible_date("flight_date").alias("flight_date"),
        blank_to_null("tail_number").alias("tail_number"),
        clock_seconds("scheduled_departure").alias("scheduled_departure_s"),
        actual.alias("actual_departure_s"),
        actual.isNull().alias("cancelled"),
        F.when(distance_text.rlike(r"^[0-9]+\z"), distance_text.try_cast("int")).alias("distance"),
        "loaded_at",
        *more,
    )
    return typed.withColumn("reject_reason", reject_reason())


def reject_reason():
    """Why a typed flight row is invalid, or NULL when it is valid."""
    return (F.when(F.col("carrier_code").isNull(), F.lit("missing carrier_code"))
            .when(F.col("flight_date").isNull(), F.lit("unparseable flight_date"))
            .when(F.col("scheduled_departure_s").isNull(),
                  F.lit("unparseable scheduled_departure")))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Valid rows, one per record id (re-deliveries of a record are identical)."""
    parsed = parse_flight_records(raw)
    return (parsed.where(F.col("reject_reason").isNull())
            .dropDuplicates(["record_id"]).select(*CLEAN_FLIGHT_COLUMNS))


def ingest_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """The validated, typed flight feed: one row per record id among valid rows."""
    return clean_flights(load_table(spark, root, "flight_records"))


def run_ingest_flight_records(spark: SparkSession, root: str, out: str, quarantine: str) -> None:
    """Write valid rows partitioned by flight year, and rejected rows with their reason.

    Both writes replace all earlier output, so a rerun gives the same tables.
    """
    raw = load_table(spark, root, "flight_records")
    parsed = parse_flight_records(raw)
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    clean = clean_flights(raw).withColumn("flight_year", F.year("flight_date"))
    write_table(clean, out, partition_by=["flight_year"], replace_all=True)
    write_table(rejected, quarantine, replace_all=True)


def feed_lateness(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per carrier code: feed rows with a readable flight date, rows delivered more than
    ``late_days`` days after the flight, their share, and the largest delivery delay in days."""
    raw = load_table(spark, root, "flight_records").select("carrier_code", "flight_date", "loaded_at")
    days = F.datediff(F.to_date("loaded_at"), flexible_date("flight_date"))
    rows = raw.where(F.col("carrier_code").isNotNull()).select("carrier_code", days.alias("days"))
    rows = rows.where(F.col("days").isNotNull())
    return rows.groupBy("carrier_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("days") > late_days).cast("long").alias("late_rows"),
        F.avg((F.col("days") > late_days).cast("double")).alias("late_share"),
        F.max("days").cast("int").alias("max_days_late"))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tail number in either table: flight rows, registrations and which side has it."""
    flights = load_table(spark, root, "flight_records").select("tail_number")
    registry = load_table(spark, root, "aircraft_registry").select("tail_number")
    usable = F.col("tail_number").isNotNull() & (F.trim(F.col("tail_number")) != "")
    f = flights.where(usable).groupBy("tail_number").agg(F.count(F.lit(1)).alias("flight_rows"))
    r = registry.where(usable).groupBy("tail_number").agg(
        F.count(F.lit(1)).alias("registrations"))
    both = f.join(r, "tail_number", "full_outer").select(
        "tail_number",
        F.coalesce("flight_rows", F.lit(0)).cast("long").alias("flight_rows"),
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"))
    side = (F.when((F.col("flight_rows") > 0) & (F.col("registrations") > 0), "both")
            .when(F.col("flight_rows") > 0, "flights_only").otherwise("registry_only"))
    return both.withColumn("side", side)


def duplicate_tail_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Tails registered more than once, with distinct rows and distinct manufacturer texts."""
    registry = load_table(spark, root, "aircraft_registry")
    # Distinct complete rows first (grouping treats nulls as equal), then per tail.
    rows = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("c"))
    per_tail = rows.groupBy("tail_number").agg(
        F.sum("c").cast("long").alias("registrations"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct("manufacturer").cast("long").alias("manufacturers"))
    return per_tail.where(F.col("registrations") > 1)


def distinct_tails_per_carrier_approx(spark: SparkSession, root: str,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tails per carrier code, in one partial-aggregated pass."""
    flights = load_table(spark, root, "flight_records").select("carrier_code", "tail_number")
    tail = F.when(F.trim(F.col("tail_number")) != "", F.col("tail_number"))
    return (flights.where(F.col("carrier_code").isNotNull()).groupBy("carrier_code")
            .agg(F.approx_count_distinct(tail, rsd).cast("double").alias("tails_approx")))
