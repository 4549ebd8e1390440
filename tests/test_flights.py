import os

import pytest
from pyspark.sql import functions as F

from loom.plans import flights as fl
from tests.conftest import data_root

SQL_QUERIES = ["departure_delay_stats", "departure_delay_stats_wrapped", "top_model_families",
               "popular_aircraft_types", "popular_aircraft_types_all_countries",
               "delay_distribution", "duplicate_tail_registrations", "registry_coverage",
               "ingest_flight_records", "monthly_delay_trend", "feed_lateness"]


def small_inputs(spark):
    carriers = spark.createDataFrame(
        [("AA", "Alder Air", "United States"), ("BB", "Birch Air", "Canada")],
        "carrier_code string, name string, country string")
    aircraft = spark.createDataFrame(
        [("N1", "CESSNA", "172S"), ("N2", "CESSNA", "T210-N"), ("N3", "ORION", "X9")],
        "tail_number string, manufacturer string, model string")
    rows = [
        ("AA", "2004-01-01", "N1", "08:00:00", "08:10:00"),
        ("AA", "2004-01-02", "N1", "08:00:00", "09:15:00"),
        ("AA", "2004-01-03", "N2", "08:00:00", "09:00:00"),
        ("AA", "2004-01-04", "N2", "08:00:00", None),
        ("AA", "2004-01-05", "N3", "23:50:00", "00:10:00"),
        ("AA", "2004-01-06", "N3", "08:00:00", "08:00:30"),
        ("AA", "2004-01-07", "N9", "08:00:00", "08:20:00"),
        ("AA", "2005-01-01", "N1", "08:00:00", "08:30:00"),
        ("BB", "2004-01-01", "N1", "08:00:00", "08:05:00"),
    ]
    flights = spark.createDataFrame(
        rows, "carrier_code string, flight_date string, tail_number string, "
              "scheduled_departure string, actual_departure string")
    return flights, aircraft, carriers


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_delay_report_small_case(spark, broadcast_rows):
    flights, aircraft, carriers = small_inputs(spark)
    plain = fl.delay_report(flights, aircraft, carriers, "2004", "United States",
                            broadcast_rows=broadcast_rows).collect()
    assert [tuple(r) for r in plain] == [("Alder Air", 3, 48, 10, 75)]
    wrapped = fl.delay_report(flights, aircraft, carriers, "2004", "United States",
                              wrap_hour=True, broadcast_rows=broadcast_rows).collect()
    assert [tuple(r) for r in wrapped] == [("Alder Air", 2, 12, 10, 15)]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_families_and_types_small_case(spark, broadcast_rows):
    flights, aircraft, carriers = small_inputs(spark)
    fams = fl.model_families(flights, aircraft, "CESSNA", "Cessna ", 3,
                             broadcast_rows=broadcast_rows).collect()
    assert [tuple(r) for r in fams] == [("Cessna 172", 4), ("Cessna 210", 2)]
    us = fl.aircraft_types(flights, aircraft, carriers, "United States",
                           broadcast_rows=broadcast_rows).collect()
    assert [tuple(r) for r in us] == [("Alder Air", "[CESSNA 172S, CESSNA T210-N, ORION X9]")]
    every = fl.aircraft_types(flights, aircraft, carriers, None,
                              broadcast_rows=broadcast_rows).collect()
    assert [tuple(r) for r in every] == [("Alder Air", "[CESSNA 172S, CESSNA T210-N, ORION X9]"),
                                         ("Birch Air", "[CESSNA 172S]")]


def test_fallback_plans_match_broadcast_plans(spark):
    root = data_root("odd")
    flights, aircraft, carriers = fl.read_flight_inputs(spark, root)
    for wrap in (False, True):
        a = fl.delay_report(flights, aircraft, carriers, "2004", "United States", wrap).collect()
        b = fl.delay_report(flights, aircraft, carriers, "2004", "United States", wrap,
                            broadcast_rows=0).collect()
        assert a == b
    a = fl.aircraft_types(flights, aircraft, carriers, None).collect()
    b = fl.aircraft_types(flights, aircraft, carriers, None, broadcast_rows=0).collect()
    assert a == b


def test_report_text_written_in_order(spark, scratch_dir):
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "delays")
    fl.run_delay_report(spark, root, out)
    fl.run_delay_report(spark, root, out)  # a rerun replaces, never appends
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = [line for p in parts for line in open(os.path.join(out, p)).read().splitlines()]
    expected = fl.departure_delay_stats(spark, root).collect()
    assert lines == [f"({r.airline},{r.delays},{r.avg_delay},{r.min_delay},{r.max_delay})"
                     for r in expected]


def test_delay_filters_reach_the_scan(spark):
    root = data_root("sf0.01")
    plan = fl.departure_delay_stats(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(flight_date,2004)" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_delay_distribution_matches_report(spark):
    root = data_root("sf0.01")
    dist = fl.delay_distribution(spark, root)
    report = {r.airline: r for r in fl.departure_delay_stats(spark, root).collect()}
    rows = dist.collect()
    assert len(rows) == 10 * len(report)
    per = {}
    for r in rows:
        per.setdefault(r.airline, []).append(r)
    for airline, bins in per.items():
        rep = report[airline]
        assert sum(b.flights for b in bins) == rep.delays
        bins.sort(key=lambda b: b.bin)
        assert bins[0].lower == rep.min_delay
        assert bins[-1].upper == pytest.approx(rep.max_delay)


def test_registry_coverage_and_duplicates(spark):
    root = data_root("odd")
    cov = fl.registry_coverage(spark, root)
    assert cov.where(F.col("side") == "both").count() > 0
    assert cov.where((F.col("flight_rows") == 0) & (F.col("side") != "registry_only")).count() == 0
    dups = fl.duplicate_tail_registrations(spark, root).collect()
    assert all(d.registrations > 1 and 1 <= d.distinct_rows <= d.registrations for d in dups)


def test_ingest_one_row_per_valid_record(spark, scratch_dir):
    root = data_root("odd")
    clean = fl.ingest_flight_records(spark, root)
    assert clean.count() == clean.select("record_id").distinct().count()
    assert clean.where(F.col("carrier_code").isNull() | F.col("flight_date").isNull()
                       | F.col("scheduled_departure_s").isNull()).count() == 0
    out, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "rejected")
    fl.run_ingest_flight_records(spark, root, out, quarantine)
    fl.run_ingest_flight_records(spark, root, out, quarantine)
    assert spark.read.parquet(out).count() == clean.count()
    assert spark.read.parquet(quarantine).where(F.col("reject_reason").isNull()).count() == 0


def test_clock_parsing_edge_cases(spark):
    from loom.functions.columns import clock_seconds
    df = spark.createDataFrame([("24:10:00",), ("9:05:00",), ("NA",), ("",), (None,),
                                ("123:00:00",), ("08:00",)], "t string")
    got = [r[0] for r in df.select(clock_seconds("t")).collect()]
    assert got == [87000, 32700, None, None, None, None, None]


def test_approx_tails_within_tolerance(spark):
    root = data_root("sf0.01")
    approx = {r.carrier_code: r.tails_approx
              for r in fl.distinct_tails_per_carrier_approx(spark, root).collect()}
    from tests.oracle import duck_rows
    _, exact = duck_rows("SELECT carrier_code, count(DISTINCT CASE WHEN trim(tail_number) <> '' "
                         "THEN tail_number END) FROM flight_records WHERE carrier_code IS NOT NULL "
                         "GROUP BY 1", root)
    assert len(exact) == len(approx)
    for code, n in exact:
        assert abs(approx[code] - n) <= 0.05 * n


def test_positional_csv_reader_skips_short_lines(spark, scratch_dir):
    from loom.sources.tables import read_positional_csv
    # Made-up feed lines: a header, two good lines, one short line and a quoted field.
    path = os.path.join(scratch_dir, "feed.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d\n1,AA,x,08:00:00\n2,BB,y\n3,\"C,C\",z,09:00:00\n")
    rows = read_positional_csv(spark, path, {1: "carrier", 3: "clock"}).collect()
    assert sorted(map(tuple, rows)) == [("AA", "08:00:00"), ("C,C", "09:00:00")]


def test_semi_join_counts_twice_registered_tails_once(spark):
    flights, aircraft, carriers = small_inputs(spark)
    twice = aircraft.unionByName(aircraft.where("tail_number = 'N1'"))
    multiplied = fl.delay_report(flights, twice, carriers, "2004", "United States").collect()
    once = fl.delay_report(flights, twice, carriers, "2004", "United States", semi=True).collect()
    assert multiplied[0].delays == 5 and once[0].delays == 3


def test_full_timestamps_cross_midnight(spark):
    flights, aircraft, carriers = small_inputs(spark)
    stamped = spark.createDataFrame(
        [("AA", "2004-01-05", "N3", "2004-01-05 23:50:00", "2004-01-06 00:10:00")],
        flights.schema)
    clock_only = fl.delay_report(flights, aircraft, carriers, "2004", "United States").collect()
    both = flights.unionByName(stamped)
    with_stamps = fl.delay_report(both, aircraft, carriers, "2004", "United States",
                                  accept_timestamps=True).collect()
    assert clock_only[0].delays == 3
    assert with_stamps[0].delays == 4 and with_stamps[0].min_delay == 10
    plain = fl.delay_report(both, aircraft, carriers, "2004", "United States").collect()
    assert plain[0].delays == 3  # full timestamps are not clock text unless asked for
