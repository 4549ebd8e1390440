"""Reading input tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.session import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage, so a lost executor costs a re-read instead of a recomputation,
    and it runs the plan behind ``df`` exactly once. The files stay in the folder named by
    ``spark.checkpoint.dir``, because the returned frame still reads them.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, ``most`` of them at most: what a model of fixed size keeps.

    Rows are taken by classes of similar ``n``, each wholly or not at all.
    """
    low = F.when(F.col("n") < 32, F.col("n")).otherwise(F.pow(F.lit(2.0), F.floor(F.log2("n"))).cast("long"))
    classes = counts.groupBy(low.alias("low")).agg(F.count(F.lit(1)).alias("size")).collect()
    least, size = 0, 0
    for low_n, rows in sorted(classes, reverse=True):
        size += rows
        if size > most:
            break
        least = low_n
    else:
        return counts
    return counts.where(F.col("n") >= least) if least else counts.limit(0)
