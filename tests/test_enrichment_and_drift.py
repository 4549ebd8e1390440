import datetime
import random

import pytest

from loom.plans import drift, enrichment, query_sql
from loom.sources.tables import AIRCRAFT_REGISTRY, CARRIERS, CHURN_CUSTOMERS, FLIGHT_RECORDS, SCORE_ARRIVALS, load_table
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_enriched_flights_match_sql(spark, sf):
    root = data_root(sf)
    assert_matches(enrichment.enrich_flights(spark, root), query_sql("enrich_flights"), root)
    tables = [load_table(spark, root, name) for name in ("flight_records", "aircraft_registry", "carriers")]
    assert_matches(enrichment.enriched_flights(*tables, broadcast_rows=0), query_sql("enrich_flights"), root)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_a_flight_takes_the_registration_of_its_day(spark, broadcast_rows):
    """A tail with a third of all flights and many registrations, beside ties, blanks and bad dates; made up for the test."""
    rng = random.Random(1)
    start = datetime.date(2004, 1, 1)
    day = lambda: start + datetime.timedelta(rng.randrange(400))
    registry = [(" HOT ", "", rng.choice(["Kestrel", "Swift", None]), f"{day():%m/%d/%Y}", rng.choice(["A1", "B2", None])) for _ in range(60)]
    registry += [("T1", "", "Kestrel", text, "X") for text in ("02/30/2004", "2004-01-01", "1/2/2004", None, "")] + [("", "", "K", "01/01/2004", "X")]
    flights = [(i, rng.choice([" AA", "BB ", "CC"]), f"{day():%Y-%m-%d}", "HOT" if i % 3 == 0 else rng.choice(["T1", " ", None, "hot"])) for i in range(300)]
    carriers = [("AA", "Old", "N"), ("AA ", "Beta", "Y"), ("AA", "Alpha", "Y"), ("BB", "Only", "N"), (" ", "Blank", "Y")]

    def frame(schema, names, rows):
        return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in rows], schema)

    flown = frame(FLIGHT_RECORDS, ["record_id", "carrier_code", "flight_date", "tail_number", "scheduled_departure"], [(*f, "10:00:00") for f in flights] * 2)
    aircraft = frame(AIRCRAFT_REGISTRY, ["tail_number", "owner_type", "manufacturer", "issue_date", "model"], registry)
    found = enrichment.enriched_flights(flown, aircraft, frame(CARRIERS, ["carrier_code", "name", "active"], carriers), broadcast_rows).collect()
    assert len(found) == len(flights)
    by_id = {r.record_id: r for r in found}
    for i, code, date, tail in flights:
        issued = [(datetime.datetime.strptime(d, "%m/%d/%Y").date(), maker, model) for t, _, maker, d, model in registry if t.strip() == tail == "HOT"]
        known = [r for r in issued if r[0] <= datetime.date.fromisoformat(date)]
        latest = [r[1:] for r in known if r[0] == max(k[0] for k in known)]
        best = min(latest, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or ""), default=(None, None))
        r = by_id[i]
        assert (r.registered, r.manufacturer, r.model) == (bool(known), *best)
        assert r.airline == {"AA": "Alpha", "BB": "Only", "CC": None}[code.strip()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_report_matches_sql(spark, sf):
    root = data_root(sf)
    assert_matches(drift.arrival_drift_report(spark, root), query_sql("arrival_drift_report"), root)


def test_drift_of_missing_sides(spark):
    nobody, none = spark.createDataFrame([], CHURN_CUSTOMERS), spark.createDataFrame([], SCORE_ARRIVALS)
    found = drift.distribution_distances(drift.value_counts_by_side(nobody, none)).collect()
    assert len(found) == 19 and all(r.distance is None and r.trained_rows == r.arrived_nulls == 0 for r in found)
