"""Secret scanning of every text version, with a ledger that spares texts already scanned.

Texts are content-addressed: equal texts are one blob, whatever document, path or date they
come from. The ledger holds one row per scanned blob and rule version with the secrets found. A run
scans only pairs of blob and rule version that the ledger lacks, appends them to it, and joins
the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.llm.words import slices

# Raise this whenever RULES change: blobs are then scanned again.
RULE_VERSION = 2

# Kind, pattern over the UTF-8 bytes, the group whose length counts, and its least length. A match
# that is too short is dropped, and the search goes on behind it. The first three are the
# common forms of credentials, the others have a fixed shape of their own.
RULES = [
    ("assign", rb"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", rb"AKIA[A-Z0-9]+", 0, 16),
    ("hex", rb"[0-9a-f]{32,}", 0, 32),
    ("private_key", rb"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END (?:[A-Z]+ )?PRIVATE KEY-----)?", 0, 60),
    ("web_token", rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]
KINDS = [kind for kind, *_ in RULES]

_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]

SCANNED = "blob binary, version int, findings array<struct<kind:string,start:long,stop:long>>"


def find_secrets(text: bytes) -> list[dict]:
    """Secrets in one text as ``{kind, start, stop}`` in code points, by start and then by rule."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(_COMPILED):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    if not found:
        return []
    if text.isascii():
        at = lambda i: i
    else:
        # Code points before each byte, counted once for all hits.
        before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, dtype=np.int32)])
        at = lambda i: int(before[i])
    return [{"kind": kind, "start": at(start), "stop": at(stop)} for start, _, kind, stop in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts = batch.column("text").cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob"), pa.array([RULE_VERSION] * len(batch), pa.int32()),
             pa.array([find_secrets(t.as_py()) for t in texts], kind)], ["blob", "version", "findings"])


def blob_id(text: str = "text") -> Column:
    """Content address of a text: its SHA-256 digest; a null text has that of the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows ``(blob, version, findings)`` for the texts of ``docs`` that ``ledger`` lacks.

    Copies of a text are merged before they are shuffled, so a text that fills much of the table
    is sent once by each task and scanned once.
    """
    blobs = (docs.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("version") == RULE_VERSION).select("blob"), "blob", "left_anti")
    return blobs.mapInArrow(_scan, SCANNED)


def with_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``docs`` with ``findings``: the secrets in each row's ``text`` as ``{kind, start, stop}``.

    ``ledger_path`` names a folder that keeps the ledger between runs; a run reads it, appends
    what it had to scan, and uses both. Without it, every distinct text is scanned. Positions
    count code points, ends are exclusive. A null or empty text has no findings; repeated rows each
    get theirs. A column of ``docs`` named ``findings`` is replaced.
    """
    spark = docs.sparkSession
    if ledger_path is None:
        ledger = stored(scan_unseen(docs), "ledger")
    else:
        spark.createDataFrame([], SCANNED).write.mode("append").parquet(ledger_path)
        fresh = stored(scan_unseen(docs, spark.read.schema(SCANNED).parquet(ledger_path)), "ledger")
        fresh.write.mode("append").parquet(ledger_path)
        ledger = spark.read.schema(SCANNED).parquet(ledger_path).where(F.col("version") == RULE_VERSION)
        ledger = ledger.dropDuplicates(["blob"])
    # Few texts hold secrets, so only their blobs take part in the join.
    hits = ledger.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), "findings")
    found = docs.drop("findings").withColumn("_blob", blob_id()).join(hits, "_blob", "left").drop("_blob")
    return found.withColumn("findings", F.coalesce("findings", F.from_json(F.lit("[]"), found.schema["findings"].dataType)))


def redacted(text: str = "text", findings: str = "findings") -> Column:
    """The text with every finding replaced by ``[kind]``; overlapping findings become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    source = F.col(text)

    def step(state: Column, hit: Column) -> Column:
        fresh = hit["start"] >= state["at"]
        gap = F.substring(source, (state["at"] + 1).cast("int"), (hit["start"] - state["at"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(state["done"], gap, F.lit("["), hit["kind"], F.lit("]")))
                        .otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], hit["stop"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(source, (state["at"] + 1).cast("int"), F.length(source)))
    return F.when(F.size(findings) > 0, F.aggregate(F.col(findings), start, step, rest)).otherwise(source)


def _spelled(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the three common kinds, a digest of their spans, and all spans."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.filter("findings", lambda f: f["kind"] == kind)
    common = F.filter("findings", lambda f: f["kind"].isin(KINDS[:3]))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_spelled(common), 256).alias("base_sha256"), _spelled(F.col("findings")).alias("spans"))
