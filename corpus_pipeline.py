"""From raw documents to a training mix, in five stages.

    run(spark, "/data/tables").write.parquet("/data/mix")

Each stage takes ``(spark, docs, root)`` with what the stage before it kept, and returns the documents to go
on with. All but the last keep the columns as they are. Rows are told apart by id and text together, so
missing and repeated ids do no harm. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.benchmark_alignment import find_benchmark_items
from loom.llm.circulant_minhash import near_duplicates
from loom.llm.language_models import identify_languages
from loom.llm.secret_ledger import redacted, with_secrets
from loom.llm.tables import read_table, stored
from loom.llm.temperature_mixing import mix_sources


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents under a key for each distinct row, in place of their id."""
    return docs.select(_key().alias("doc_id"), *(c for c in docs.columns if c != "doc_id"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not in ``keys.doc_id``."""
    keys = keys.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _key()).join(keys, "_key", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages of the corpus; texts without letters and in other languages go.

    If no document names its language, there is nothing to judge by and all stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    return _without(docs, identify_languages(_keyed(docs), F.lit(False)).where("rejected"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, and one of equal rows."""
    ids = docs.select("doc_id", _key().alias("key"))
    groups = near_duplicates(_keyed(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    placed = stored(ids.join(groups, "key"), "groups")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    others = placed.select(F.col("key").alias("doc_id")).distinct().join(
        first.select(F.col("first.key").alias("doc_id")), "doc_id", "left_anti")
    left = _without(docs, others)
    repeated = placed.groupBy(F.col("key").alias("doc_id")).count().where("count > 1")
    again = (docs.withColumn("_key", _key()).join(repeated.select(F.col("doc_id").alias("_key")), "_key", "left_semi")
             .dropDuplicates(["_key"]).select(docs.columns))
    return _without(left, repeated).union(_without(again, others))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, neither exactly nor edited."""
    return _without(docs, find_benchmark_items(_keyed(docs), read_table(spark, root, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    clean = with_secrets(docs).withColumn("text", redacted())
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the final mix, one row for each time they are read."""
    return mix_sources(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the table ``documents`` under ``root``, each stored before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
