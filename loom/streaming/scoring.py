"""Scoring customer files as they land.

Files land under a folder; only keys that start with ``incoming/`` and end with
``.csv`` (case-sensitive) are for scoring. A file-source stream picks up new files,
each micro-batch is scored with a saved pipeline (cleaning stage plus model), and
results go to a separate output keyed by ``(file_key, line_no)``. The stream's
checkpoint records which files were processed, and every micro-batch overwrites
its own output partitions, so a replayed batch replaces rather than duplicates.

Files can come again, whole or in part, hours or months later. The scores written so far are the ledger of
lines already delivered: each batch looks its files up there and scores only lines that are new.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.session import checkpointed
from loom.sources.tables import CHURN_PREDICTORS, load_table

PREFIX = "incoming/"
SUFFIX = ".csv"
# Columns of a landed scoring file: the feed's line counter, the id and the predictors.
LANDED_SCHEMA = T.StructType([T.StructField("line_no", T.IntegerType()),
                              T.StructField("customerID", T.StringType())]
                             + [T.StructField(n, t) for n, t in CHURN_PREDICTORS])


def accepted(file_key: Column) -> Column:
    """The watcher's rule: key under ``incoming/`` with a ``.csv`` suffix, case-sensitive."""
    return file_key.startswith(PREFIX) & file_key.endswith(SUFFIX)


def arrival_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: accepted or not, lines, deliveries, repeats, arrival span, customers."""
    rows = load_table(spark, root, "score_arrivals")
    per = rows.groupBy("file_key").agg(
        F.count_distinct("line_no").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("delivered"),
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("customerID").cast("long").alias("distinct_customers"))
    return per.select("file_key", accepted(F.col("file_key")).alias("accepted"), "lines", "delivered",
                      (F.col("delivered") - F.col("lines")).alias("repeated"),
                      "first_arrival", "last_arrival", "distinct_customers")


def file_key_from_path(landing: str) -> Column:
    """Object key of a landed file: its path below the landing folder.

    Spark jobs land each file as a folder ``file_key=<key>`` with the rows in it; then the key is taken
    from the folder's name, where slashes and other special characters are escaped.
    """
    name = landing.rstrip("/").split("/")[-1]
    below = F.regexp_extract(F.col("_metadata.file_path"), rf"^.*?/{re.escape(name)}/(.*)$", 1)
    unescaped = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(below, r"(?:^|/)file_key=([^/]+)/", 1)
    return F.when(folder != "", unescaped(unescaped(folder))).otherwise(below)


def land_files(rows: DataFrame, landing: str) -> None:
    """Write rows with a ``file_key`` as landed CSV files, one for each key."""
    (rows.select("file_key", *LANDED_SCHEMA.fieldNames()).repartition("file_key").sortWithinPartitions("file_key", "line_no")
     .write.mode("append").partitionBy("file_key").option("header", True).csv(landing))


# A micro-batch takes files of this size together, however many they are. Each has fixed costs of seconds.
BATCH_BYTES = 4 << 30


def watch_folder(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Streaming rows of every accepted CSV file under ``landing``, with its ``file_key``.

    A micro-batch takes ``BATCH_BYTES`` of files, or ``max_files`` of them if given.
    """
    reader = (spark.readStream.schema(LANDED_SCHEMA).option("header", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", f"*{SUFFIX}"))
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    rows = reader.csv(landing)
    return rows.select(file_key_from_path(landing).alias("file_key"), *LANDED_SCHEMA.fieldNames()) \
        .where(accepted(F.col("file_key")))


def with_probability(cleaner, classifier, rows: DataFrame) -> DataFrame:
    """``rows`` cleaned, with the ``probability`` of churn; NULL if the cleaned features are incomplete.

    Incomplete rows are scored on zeros and blanked afterwards, so the input is read once.
    """
    cleaned = cleaner.transform(rows)
    vec = cleaner.getOrDefault("vectorCol")
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), len(cleaner.feature_names())))
    scored = classifier.transform(cleaned.withColumn("_complete", F.col(vec).isNotNull())
                                  .withColumn(vec, F.coalesce(F.col(vec), zeros)))
    return scored.withColumn("probability", F.when(F.col("_complete"), vector_to_array("probability")[1]))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of churn per row; rows whose cleaned features are incomplete get NULL.

    The pipeline's first stage is the fitted cleaning, the last the classifier.
    """
    return with_probability(model.stages[0], model.stages[-1], rows).select(*keep, "probability")


# Scores are kept in this many groups of files, so a batch looks up only the groups its files belong to.
LEDGER_GROUPS = 64


def _ledger(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The table at ``out``, which may not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def _score_once(batch: DataFrame, batch_id: int, out: str, scored) -> None:
    """Write ``scored(lines)`` for the lines of a batch that no earlier batch has delivered.

    Later batches are left out of the look-up too, so a batch that runs again finds what it found before.
    """
    lines = batch.dropDuplicates(["file_key", "line_no"]).withColumn("file_group", F.pmod(F.hash("file_key"), F.lit(LEDGER_GROUPS)))
    groups = [r[0] for r in lines.select("file_group").distinct().collect()]
    keys = T.StructType([T.StructField("file_key", T.StringType()), T.StructField("line_no", T.IntegerType()),
                         T.StructField("file_group", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    known = _ledger(batch.sparkSession, out, keys).where(F.col("file_group").isin(groups) & (F.col("batch_id") < batch_id))
    fresh = lines.join(known, ["file_group", "file_key", "line_no"], "left_anti")
    (scored(fresh).withColumn("file_group", F.pmod(F.hash("file_key"), F.lit(LEDGER_GROUPS))).withColumn("batch_id", F.lit(batch_id))
     .repartition("file_group").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_group", "batch_id").parquet(out))


def score_arrivals(spark: SparkSession, landing: str, model: PipelineModel, out: str,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Score every accepted line once, however often and in whatever parts it is delivered.

    Runs until the files present now are done. The first delivery of a line counts.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        _score_once(batch, batch_id, out, lambda lines: score(model, lines, ["file_key", "line_no", "customerID"]))

    query = (watch_folder(spark, landing, max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch_id", "file_group")


SCORED_FILES = T.StructType([T.StructField("file_key", T.StringType()), T.StructField("line_no", T.IntegerType()),
                             T.StructField("customerID", T.StringType()), T.StructField("probability", T.DoubleType()),
                             T.StructField("source_file", T.StringType())])


def score_new_files(spark: SparkSession, landing: str, model: PipelineModel, out: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Batch-score files that arrived since the last run: one output folder per input file.

    The checkpoint records processed files, so a later run skips them. A file that comes again is scored again, and its
    folder is replaced; lines that only earlier deliveries had stay in it.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_key", "line_no"])
        scored = score(model, lines, ["file_key", "line_no", "customerID"]).withColumn("source_file", F.col("file_key"))
        # Spark's driver has listed the files of this batch, so it can hold their names.
        files = [r[0] for r in batch.select("file_key").distinct().collect()]
        earlier = _ledger(spark, out, SCORED_FILES).where(F.col("source_file").isin(files))
        kept = earlier.join(lines.select("file_key", "line_no"), ["file_key", "line_no"], "left_anti")
        # Written aside first, as these folders are read and replaced.
        whole = checkpointed(scored.unionByName(kept))
        (whole.repartition("source_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(out))

    query = (watch_folder(spark, landing, max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def score_and_merge(spark: SparkSession, rows: DataFrame, model: PipelineModel, work: str,
                    chunk_rows: int = 10000) -> DataFrame:
    """Cut the input into files of at most ``chunk_rows`` rows, score every chunk in
    parallel, then merge all scores with their input rows in one read."""
    lines = rows.dropDuplicates(["file_key", "line_no"])
    lines.write.mode("overwrite").option("maxRecordsPerFile", chunk_rows).parquet(f"{work}/chunks")
    inputs = spark.read.parquet(f"{work}/chunks")
    score(model, inputs, ["file_key", "line_no"]).write.mode("overwrite").parquet(f"{work}/scores")
    merged = inputs.join(spark.read.parquet(f"{work}/scores"), ["file_key", "line_no"])
    return merged.select("file_key", "line_no", "customerID", "tenure", "MonthlyCharges", "Contract",
                         "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def write_score_files(scores: DataFrame, out: str) -> None:
    """Scores as plain text: a folder per ``file_key`` with one file, and in it one probability per line, in ``line_no`` order.

    A line without a score is left empty, so positions hold. Only the folders of the files in ``scores`` are replaced. One task writes a
    file, as the order of its lines asks for; it sorts on disk and holds no file in memory.
    """
    lines = scores.select("file_key", "line_no", F.coalesce(F.col("probability").cast("string"), F.lit("")).alias("value"))
    (lines.repartition("file_key").sortWithinPartitions("file_key", "line_no").select("file_key", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 0).partitionBy("file_key").text(out))


def read_score_files(spark: SparkSession, out: str) -> DataFrame:
    """``(file_key, position, text)`` of every line in the score files, positions from 1.

    Large files are read in blocks. A line's position is its place in the block plus the lines in the blocks before it.
    """
    rows = spark.read.text(out).select(file_key_from_path(out).alias("file_key"), F.col("_metadata.file_block_start").alias("_block"),
                                       F.col("value").alias("text"), F.monotonically_increasing_id().alias("_id"))
    rows = checkpointed(rows)
    blocks = rows.groupBy("file_key", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_key", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return rows.join(offsets, ["file_key", "_block"]).select("file_key", place.cast("int").alias("position"), "text")


def clean_and_score(spark: SparkSession, landing: str, cleaning, classifier, out: str,
                    checkpoint: str) -> None:
    """Apply saved cleaning to raw arriving rows, then score; features are kept in the output."""
    def each(batch: DataFrame, batch_id: int) -> None:
        features = F.when(F.col("_complete"), F.col(cleaning.getOrDefault("outputCol"))).alias("features")
        _score_once(batch, batch_id, out, lambda lines: with_probability(cleaning, classifier, lines).select(
            "file_key", "line_no", "customerID", features, "probability"))

    query = (watch_folder(spark, landing).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
