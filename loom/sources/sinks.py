"""Writers for job results.

All writers replace earlier output at the target path and never write through the
driver: every task writes its own part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tuple_lines(df: DataFrame, cols: Sequence[str] | None = None, out: str = "value") -> DataFrame:
    """One ``(a,b,...)`` text value per row, fields in column order."""
    cols = list(cols or df.columns)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias(out))


def write_result_text(df: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """Write one ``(a,b,...)`` line per row to folder ``path``, replacing earlier output.

    With ``order`` the rows are range-partitioned and sorted, so reading the part
    files in name order gives the global order; no single task sorts everything.
    """
    if order:
        df = df.orderBy(*order)
    tuple_lines(df).write.mode("overwrite").text(path)


def write_headerless_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Headerless CSV, replacing earlier output (optionally one folder per partition value)."""
    writer = df.write.mode("overwrite").option("header", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", replace_all: bool = False) -> None:
    """Write a table, replacing earlier output.

    With ``partition_by`` and dynamic partition overwrite (the library default),
    only the partitions present in ``df`` are replaced; ``replace_all`` replaces
    the whole table instead.
    """
    writer = df.write.mode("overwrite").format(fmt)
    writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
