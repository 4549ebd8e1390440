"""Explicit schemas of the input tables and a loader for a folder of them.

Every job reads its inputs with a declared schema, so a changed or mistyped column
fails at the scan instead of deep inside a plan, and Parquet can prune to the
columns a job uses.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLIGHT_RECORDS = _schema(
    ("record_id", L), ("carrier_code", S), ("flight_number", S), ("flight_date", S),
    ("origin", S), ("destination", S), ("tail_number", S), ("scheduled_departure", S),
    ("scheduled_arrival", S), ("actual_departure", S), ("actual_arrival", S),
    ("cancellation_code", S), ("distance", S), ("remarks", S), ("loaded_at", TS))

AIRCRAFT_REGISTRY = _schema(
    ("tail_number", S), ("owner_type", S), ("manufacturer", S), ("issue_date", S),
    ("model", S), ("status", S), ("aircraft_type", S), ("engine_type", S), ("year", S))

CARRIERS = _schema(("carrier_code", S), ("name", S), ("country", S), ("callsign", S),
                   ("active", S))

CHURN_PREDICTORS = [
    ("gender", S), ("SeniorCitizen", I), ("Partner", S), ("Dependents", S), ("tenure", I),
    ("PhoneService", S), ("MultipleLines", S), ("InternetService", S), ("OnlineSecurity", S),
    ("OnlineBackup", S), ("DeviceProtection", S), ("TechSupport", S), ("StreamingTV", S),
    ("StreamingMovies", S), ("Contract", S), ("PaperlessBilling", S), ("PaymentMethod", S),
    ("MonthlyCharges", D), ("TotalCharges", S)]

CHURN_CUSTOMERS = _schema(("customerID", S), *CHURN_PREDICTORS, ("Churn", S))

SCORE_ARRIVALS = _schema(("file_key", S), ("line_no", I), ("arrived_at", TS),
                         ("customerID", S), *CHURN_PREDICTORS)

CHURN_SCORES = _schema(("customerID", S), ("model_name", S), ("probability", D),
                       ("scored_at", TS))

SALES_LEDGER = _schema(
    ("Time", S), ("Entity", S), ("Scenario", S), ("Account", S), ("Parent", S), ("Cons", S),
    ("View", S), ("Flow", S), ("Origin", S), ("IC", S), ("UD1", S), ("UD2", S), ("UD3", S),
    ("UD4", S), ("UD5", S), ("UD6", S), ("UD7", S), ("UD8", S), ("Amount", D), ("HasData", S),
    ("Annotation", S), ("Assumptions", S), ("AuditComment", S), ("Footnote", S),
    ("VarianceExplanation", S))

MONTHLY_WEATHER = _schema(("Region", S), ("Month", S), ("High", L), ("Low", L),
                          ("RainFall", L), ("Snowfall", L), ("Daylight_Hours", L))

WEATHER_OUTLOOK = _schema(("scenario", S), ("Region", S), ("Month", S), ("High", L),
                          ("Low", L), ("RainFall", L), ("Snowfall", L), ("Daylight_Hours", L))

EVENT_CALENDAR = _schema(("event_date", DT), ("Region", S), ("event_name", S), ("kind", S))

FORECAST_RESPONSES = _schema(("series_key", S), ("covariate_set", S), ("history_end", DT),
                             ("requested_at", TS), ("response", S))

SCHEMAS: dict[str, T.StructType] = {
    "flight_records": FLIGHT_RECORDS,
    "aircraft_registry": AIRCRAFT_REGISTRY,
    "carriers": CARRIERS,
    "churn_customers": CHURN_CUSTOMERS,
    "score_arrivals": SCORE_ARRIVALS,
    "churn_scores": CHURN_SCORES,
    "sales_ledger": SALES_LEDGER,
    "monthly_weather": MONTHLY_WEATHER,
    "weather_outlook": WEATHER_OUTLOOK,
    "event_calendar": EVENT_CALENDAR,
    "forecast_responses": FORECAST_RESPONSES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_positional(spark: SparkSession, path: str, schema: T.StructType,
                    positions: dict[int, str], fmt: str = "parquet",
                    header: bool = True) -> DataFrame:
    """Read chosen field positions of a file set with an explicit schema.

    ``positions`` maps a 0-based field position to the output column name. For CSV
    the schema binds names to positions, so malformed lines keep their shape: the
    reader is permissive and short lines give nulls, which later validation rejects.
    """
    if fmt == "csv":
        return read_positional_csv(spark, path, positions, header)
    df = spark.read.schema(schema).format(fmt).load(path)
    cols = df.columns
    return df.select(*[df[cols[p]].alias(name) for p, name in sorted(positions.items())])


def read_positional_csv(spark: SparkSession, path: str, positions: dict[int, str],
                        header: bool = True, sep: str = ",") -> DataFrame:
    """Chosen fields of a CSV file set as text, by 0-based position.

    Lines are read as text and kept only when they have at least as many fields as
    the widest position asked for; the kept lines are then parsed with ``from_csv``.
    Unlike the CSV reader's malformed-line mode, which fields are kept never depends
    on which columns a query happens to select. With ``header`` the header line
    (the first line, the same in every file) is skipped.
    """
    width = max(positions) + 1
    lines = spark.read.text(path)
    if header:
        first = lines.first()
        if first is not None:
            lines = lines.where(F.col("value") != F.lit(first["value"]))
    fields = F.size(F.split(F.col("value"), re.escape(sep), -1))
    ddl = ", ".join(f"_c{i} string" for i in range(width))
    parsed = lines.where(fields >= width).select(
        F.from_csv(F.col("value"), ddl, {"sep": sep, "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select(*[F.col(f"r._c{p}").alias(name) for p, name in sorted(positions.items())])


def read_csv_table(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """A headed CSV export (Latin-1 by default) from any Hadoop path.

    With a schema the columns are found by their header names, in any order, and typed as declared;
    a value that doesn't fit its type becomes NULL. Without one, types are inferred in an extra pass over
    the files. Quotes within a quoted value are doubled, and a quoted empty value is empty text, not NULL.
    ``multiline`` allows line breaks within values; each file is then read by one task.
    """
    # Only a value that isn't there counts as missing: it gets a mark that no text holds.
    reader = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"').option("nullValue", "\u0000")
              .option("multiLine", multiline).option("inferSchema", schema is None))
    df = reader.csv(path)
    if schema is None:
        return df
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV file set without a header, columns named and typed by ``schema``."""
    return spark.read.schema(schema).option("header", False).csv(path)
