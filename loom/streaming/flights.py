"""The flight feed as a stream: a deduplicated flight table and a live delay report.

Feed rows arrive in ``loaded_at`` order, some months after their flight, some
delivered twice. The clean table is keyed by ``record_id``; each micro-batch adds
the records not seen before, into its own partition. Re-running a batch after a
failure gives the same table. The delay report keeps its aggregation
state in the stream's checkpoint and republishes the full result every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.columns import clock_seconds, delay_minutes
from loom.operators.relational import bounded_broadcast, contains_text, key_multiplicity
from loom.plans.flights import CLEAN_FLIGHT_COLUMNS, parse_flight_records, year_filter
from loom.sources.tables import FLIGHT_RECORDS


# A micro-batch takes files of this size together, however many they are: each commits all partitions of the state.
BATCH_BYTES = 4 << 30
# Keeps stream state on local disk rather than in memory, with copies in the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def flight_feed(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Streaming flight records from Parquet files landing anywhere below ``landing``.

    A micro-batch takes ``BATCH_BYTES`` of files, or ``max_files`` of them if given.
    """
    reader = spark.readStream.schema(FLIGHT_RECORDS).option("recursiveFileLookup", True)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(landing)


def upsert_flights(spark: SparkSession, feed: DataFrame, target: str, quarantine: str,
                   checkpoint: str) -> None:
    """Keep ``target`` equal to the clean, deduplicated feed; runs until current files are done.

    Copies of a record are identical, so merging means adding records not seen before. The ids seen are
    the stream's own state, kept on disk and in the checkpoint: a batch never reads the target. Each batch
    writes its own partition, which a replay replaces. Rejected rows go to ``quarantine`` the same way.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    parsed = parse_flight_records(feed)
    clean = parsed.where(F.col("reject_reason").isNull()).dropDuplicates(["record_id"]).select(*CLEAN_FLIGHT_COLUMNS)

    def into(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
        return write

    streams = [(clean, target, "clean"), (parsed.where(F.col("reject_reason").isNotNull()), quarantine, "rejected")]
    for rows, path, name in streams:
        (rows.writeStream.foreachBatch(into(path)).option("checkpointLocation", f"{checkpoint}/{name}")
         .trigger(availableNow=True).start().awaitTermination())


def read_flight_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*CLEAN_FLIGHT_COLUMNS)


def delay_report_stream(feed: DataFrame, aircraft: DataFrame, carriers: DataFrame, year: str,
                        country: str) -> DataFrame:
    """The delay report as a streaming aggregation over the feed (static dimensions joined)."""
    kept = carriers.where(contains_text("country", country)).select("carrier_code", "name")
    tails = key_multiplicity(aircraft, "tail_number", "tail_mult")
    delay = delay_minutes(clock_seconds("scheduled_departure"), clock_seconds("actual_departure"))
    delayed = (feed.where(year_filter("flight_date", year))
               .select("carrier_code", "tail_number", delay.alias("delay"))
               .where(F.col("delay").isNotNull()))
    rows = delayed.join(bounded_broadcast(kept), "carrier_code").join(bounded_broadcast(tails), "tail_number")
    return rows.groupBy(F.col("name").alias("airline")).agg(
        F.sum("tail_mult").cast("long").alias("delays"),
        F.sum(F.col("delay") * F.col("tail_mult")).cast("long").alias("total"),
        F.min("delay").cast("long").alias("min_delay"), F.max("delay").cast("long").alias("max_delay"))


def publish_delay_report(spark: SparkSession, feed: DataFrame, aircraft: DataFrame,
                         carriers: DataFrame, out: str, checkpoint: str, year: str = "2004",
                         country: str = "United States") -> None:
    """Run the streaming report until current files are done, republishing after each batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        report = batch.select("airline", "delays", F.expr("total div delays").cast("long").alias("avg_delay"),
                              "min_delay", "max_delay")
        report.write.mode("overwrite").parquet(out)

    agg = delay_report_stream(feed, aircraft, carriers, year, country)
    query = (agg.writeStream.outputMode("complete").foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
