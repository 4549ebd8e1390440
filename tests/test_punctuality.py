import random

import numpy as np
import pytest

from loom.plans import punctuality
from loom.sources.tables import FLIGHT_RECORDS
from tests.conftest import data_root


def test_moments_around_midnight(spark):
    """Flights made up for the test."""
    cases = [("23:50:00", "00:10:00", "00:10:00", 1200, 86400), ("00:10:00", "23:50:00", "01:00:00", -1200, 4200),
             ("06:00:00", "18:00:00", "18:00:01", 43200, 1), ("24:10:00", "00:10:00", "03:00:00", 0, 10200), ("06:00:00", None, "07:00:00", None, None)]
    rows = [dict(record_id=i, carrier_code="AA", flight_date="2004-05-01", scheduled_departure=s, actual_departure=a, actual_arrival=l)
            for i, (s, a, l, _, _) in enumerate(cases)]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHT_RECORDS) for r in rows], FLIGHT_RECORDS)
    found = punctuality.flight_times(raw).orderBy("record_id").collect()
    assert [(r.delay, r.landed and r.landed - r.left) for r in found] == [c[3:] for c in cases]


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_overlaps_match_every_pair_compared(spark):
    """Flights made up for the test: many around midnight, some with equal times; T0 has half of them."""
    rng = random.Random(5)
    rows = [("T0", 0, 86400), ("T0", 86400, 86401), ("lone", 80000, 90000), ("lone", 90000, 172801), ("lone", 172801, 172802), (None, 5, 9), (None, 5, 9), ("T1", 7, None)]
    for i in range(400):
        left = 86400 * rng.randrange(-1, 40) + rng.choice([0, 1, 40000, 86399, rng.randrange(86400)])
        rows.append((f"T{0 if i % 2 else rng.randrange(30)}", left, left + rng.choice([1, 3600, 20000, 86400])))
    wanted = {}
    for tail in {t for t, _, _ in rows if t}:
        own = [(a, b) for t, a, b in rows if t == tail and b is not None]
        met = [sum(a < d and c < b for c, d in own) for a, b in own]
        if max(met, default=0) > 1:
            wanted[tail] = (len(own), sum(m > 1 for m in met), max(sum(c <= a < d for c, d in own) for a, _ in own))
    found = punctuality.overlapping_flights(spark.createDataFrame(rows, "tail_number string, left long, landed long").repartition(5))
    assert {r.tail_number: tuple(r)[1:] for r in found.collect()} == wanted and len(wanted) > 9


def test_overlaps_move_each_flight_once(spark):
    """Once to its tail and day; the other two exchanges hold sums."""
    flights = spark.createDataFrame([("T0", 5, 9)], "tail_number string, left long, landed long")
    assert exchanges(punctuality.overlapping_flights(flights)) == 3


def test_repeated_and_incomplete_flights_of_a_tail(spark):
    """Flights made up for the test; the first is delivered three times, and those without an id count as one."""
    rows = [(1, "N1", "10:00:00", "12:00:00")] * 3 + [(2, "N2", "10:00:00", "12:00:00"), (3, " N2 ", "11:00:00", "13:00:00"), (4, "N2", "11:30:00", None),
            (5, "N2", None, "12:00:00"), (6, " ", "10:00:00", "12:00:00"), (7, "", "10:00:00", "12:00:00"), (8, None, "10:00:00", "12:00:00"),
            (None, "N3", "10:00:00", "12:00:00"), (None, "N3", "10:00:00", "12:00:00")]
    given = [dict(record_id=i, carrier_code="AA", flight_date="2004-05-01", tail_number=t, scheduled_departure="10:00:00", actual_departure=d, actual_arrival=a)
             for i, t, d, a in rows]
    for more in ([], given):
        raw = spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHT_RECORDS) for r in more], FLIGHT_RECORDS)
        found = punctuality.overlapping_flights(punctuality.flight_times(raw)).collect()
        assert [tuple(r) for r in found] == ([("N2", 2, 2, 2)] if more else [])


VISITS = "origin string, destination string, planned long, left long, scheduled_landing long, landed long"


def test_connections_match_every_pair_compared(spark):
    """Flights made up for the test: half of all visits are at one airport, many at equal times; some flights are cancelled or lack an airport or a clock."""
    rng = random.Random(7)
    rows = []
    for _ in range(500):
        origin, destination = (rng.choice(["hub", "hub", "hub", "A", "B", None]) for _ in range(2))
        planned = rng.randrange(-40, 120) * 1800
        left = rng.choice([None, planned, planned, planned + 2700, planned - 600])
        due = rng.choice([None, *[planned + 5400] * 6])
        rows.append((origin, destination, planned, left, due, rng.choice([None, left + 5400, left + 9000]) if left is not None else None))
    rows += rows[:100]
    wanted = {}
    for _, airport, _, _, due, landed in rows:
        for origin, _, planned, left, _, _ in rows:
            if airport is not None and origin == airport and due is not None and 1800 <= planned - due <= 14400:
                found = wanted.setdefault(airport, [0, 0, 0])
                found[0] += 1
                found[1] += landed is None or left is None
                found[2] += landed is not None and left is not None and left - landed < 1800
    report = punctuality.connection_report(spark.createDataFrame(rows, VISITS).repartition(5)).collect()
    assert {r.airport: list(r)[1:4] for r in report} == wanted and len(wanted) == 3
    assert all(r.missed_share == pytest.approx(r.missed / (r.connections - r.cancelled)) for r in report)


def test_connections_of_cancelled_flights_have_no_share(spark):
    rows = [("A", "B", 0, None, 3600, None), ("B", "C", 5400, 5400, 9000, 9000), ("C", "A", 10799, 10799, 20000, 20000)]
    found = punctuality.connection_report(spark.createDataFrame(rows, VISITS))
    assert [tuple(r) for r in found.collect()] == [("B", 1, 1, 0, None)]
    assert punctuality.connection_report(spark.createDataFrame([], VISITS)).count() == 0


def test_connections_read_the_feed_once_and_move_each_visit_once(spark):
    """Besides the visits of both kinds, only unique records and sums per airport are exchanged."""
    raw = spark.read.schema(FLIGHT_RECORDS).parquet(f"{data_root('odd')}/flight_records.parquet")
    report = punctuality.connection_report(punctuality.flight_times(raw))
    report.collect()
    ran = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and ran.count("- Exchange ") == 4


def test_effects_match_a_direct_solution(spark):
    """One airport has a third of all rows; some levels occur once."""
    rng = random.Random(3)
    rows = [(rng.choice("ABC"), rng.randrange(4), "hub" if i % 3 == 0 else f"P{int(rng.paretovariate(0.7))}", rng.gauss(5, 20)) for i in range(500)]
    found = punctuality.additive_effects(spark.createDataFrame(rows + [(None, 1, "hub", 1.0), ("A", 1, "hub", None)], "c string, h int, o string, y double"),
                                         ["c", "h", "o"], "y").collect()
    levels = sorted({(f, str(r[k])) for r in rows for k, f in enumerate("cho")})
    design = np.array([[1.0] + [str(r["cho".index(f)]) == level for f, level in levels] for r in rows])
    penalty = np.diag([0.0] + [1.0] * len(levels))
    y = np.array([r[3] for r in rows])
    wanted = dict(zip(levels, np.linalg.solve(design.T @ design + penalty, design.T @ y)[1:]))
    assert {(r.factor, r.level): r.effect for r in found} == pytest.approx(wanted)
    for r in found:
        values = [row[3] for row in rows if str(row["cho".index(r.factor)]) == r.level]
        assert (r.rows, r["mean"]) == (len(values), pytest.approx(np.mean(values)))
    for factor in "cho":
        assert abs(sum(r.effect for r in found if r.factor == factor)) < 1e-6
    assert punctuality.additive_effects(spark.createDataFrame([], "c string, h int, o string, y double"), ["c", "h", "o"], "y").count() == 0


def test_effects_fetch_a_row_per_level_not_per_pair(spark, monkeypatch):
    """60 airlines by 50 airports and 2 hours, in either order."""
    rows = spark.range(6000).selectExpr("id % 60 as c", "id div 60 % 50 as o", "id div 3000 as h", "cast(id * id % 37 as double) as y").localCheckpoint()
    fetched = []
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(rows), name, lambda self, get=getattr(type(rows), name): fetched.append(len(found := get(self))) or found)
    results = [{(r.factor, r.level): r.effect for r in punctuality.additive_effects(rows, factors, "y").collect()}
               for factors in (["c", "o", "h"], ["h", "o", "c"])]
    assert len(results[0]) == 112 and results[0] == pytest.approx(results[1], abs=1e-6)
    assert max(fetched) <= 112
