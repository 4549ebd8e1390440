"""End-to-end jobs. Each query function takes ``(spark, root)``, where ``root`` is a
folder of input tables, and returns a DataFrame; ``run_*`` functions also write.

Where a result can be stated in SQL, the statement sits in ``sql/<query>.sql`` and
the test suite checks the Spark plan against it on DuckDB.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str | None:
    """The SQL statement of query ``name`` over tables named as inputs, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def sql_queries() -> dict[str, str]:
    """Every query that has an SQL statement, by name."""
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
