"""Compare a Spark result with DuckDB running a query's SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flight_records", "aircraft_registry", "carriers", "churn_customers", "score_arrivals",
          "churn_scores", "sales_ledger", "monthly_weather", "weather_outlook", "event_calendar",
          "forecast_responses"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_matches(df, sql: str, root: str, ordered: bool = False, rel: float = 1e-6):
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duck_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    assert len(spark_rows) == len(duck), (len(spark_rows), len(duck))
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck = sorted(duck, key=_key)
    for a, b in zip(spark_rows, duck):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
