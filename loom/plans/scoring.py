"""Batch side of scoring on arrival: the arrival audit and chunked scoring with merge-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.plans.churn import train_boosted_pipeline
from loom.session import work_dir
from loom.sources.tables import load_table
from loom.streaming.scoring import accepted, arrival_file_audit, read_score_files, score, score_and_merge, write_score_files

__all__ = ["arrival_file_audit", "score_and_merge_query", "score_files_query", "watched_lines"]


def watched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows of accepted files, one per ``(file_key, line_no)``."""
    rows = load_table(spark, root, "score_arrivals").where(accepted(F.col("file_key")))
    return rows.dropDuplicates(["file_key", "line_no"]).drop("arrived_at")


def score_and_merge_query(spark: SparkSession, root: str, chunk_rows: int = 10000) -> DataFrame:
    """Score all watched lines in chunks of at most ``chunk_rows`` and merge with the inputs."""
    model, _ = train_boosted_pipeline(spark, root)
    return score_and_merge(spark, watched_lines(spark, root), model, work_dir(spark, "score-merge"),
                           chunk_rows)


def score_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Write one text file of scores per watched file, read them back, and set each line beside its input line."""
    model, _ = train_boosted_pipeline(spark, root)
    lines, out = watched_lines(spark, root), work_dir(spark, "score-files")
    write_score_files(score(model, lines, ["file_key", "line_no"]), out)
    # A file's lines are numbered in one task, like the one that writes the file.
    place = F.row_number().over(Window.partitionBy("file_key").orderBy("line_no"))
    numbered = lines.select("file_key", "line_no", "customerID", place.alias("position"))
    return numbered.join(read_score_files(spark, out), ["file_key", "position"], "full_outer").select(
        "file_key", "position", "line_no", "customerID", "text")
