"""Removal of word passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is cut into reference blocks. The cuts follow the text itself: each window of
``window`` words picks the smallest hash among its short word runs as its anchor, and
neighbouring windows with the same anchor form one block. So the same passage is cut in the same
way wherever it stands, except near its two ends, and blocks that overlap in a whole window
always have the same anchor.

A document is then parsed greedily against the blocks of all documents with smaller ids. A factor
grows block by block as long as whole blocks repeat. At its two boundaries, where a
block repeats only in part, single windows are looked up. Only the first owner of a block
offers its windows there, so a passage repeated in very many documents is indexed once. The
factors, each at least ``window`` words long, are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.llm.words import hash_words, mix, ngram_hashes, power_tables, slices, text_buffer

# Words in the runs from which anchors are picked.
ANCHOR = 10

PARSED = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,stop:long>>, kept_text string"


class Spans:
    """Hashes of any runs of one document's words, from prefix sums."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = power_tables(len(words) + 1)
        self.prefix = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.up[:len(words)], out=self.prefix[1:])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        sums = (self.prefix[stop] - self.prefix[start]) * self.down[start]
        return mix(sums ^ (stop - start).astype(np.uint64)).view(np.int64)


def lowest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling the span."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Spans]:
    """Anchor, content hash, first window and end (exclusive) of the windows of each block."""
    run = min(ANCHOR, window)
    lowest = lowest_in_window(ngram_hashes(words, run), window - run + 1)
    cuts = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    first, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(lowest)]])
    spans = Spans(words)
    return lowest[first].view(np.int64), spans.hashes(first, end + window - 1), first, end, spans


def _texts(batches: Iterator[pa.RecordBatch]):
    """Each slice of a batch with its word hashes and the word offsets of its texts."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words, at, _ = hash_words(batch.column("text"))
        yield batch, words, at


def _columns(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Whole-number columns, each joined from its piece in every part."""
    joined = [np.concatenate(pieces) for pieces in zip(*parts)] if parts else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in joined], names)


def _indexed(window: int):
    def run(batches):
        for batch, words, at in _texts(batches):
            parts = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                if at[i + 1] - at[i] >= window:
                    anchor, content, *_ = blocks(words[at[i]:at[i + 1]], window)
                    parts.append((np.full(len(anchor), doc_id), anchor, content))
            yield _columns(["doc_id", "anchor", "content"], parts)
    return run


def _boundary_windows(window: int):
    def run(batches):
        for batch, words, at in _texts(batches):
            parts = []
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("contents"))
            for i, (doc_id, contents) in enumerate(rows):
                if at[i + 1] - at[i] >= window:
                    _, content, first, end, spans = blocks(words[at[i]:at[i + 1]], window)
                    open_blocks = np.flatnonzero(np.isin(content, contents.values.to_numpy()))
                    if len(open_blocks):
                        starts = np.concatenate([np.arange(first[k], end[k]) for k in open_blocks])
                        found = np.unique(spans.hashes(starts, starts + window))
                        parts.append((np.full(len(found), doc_id), found))
            yield _columns(["doc_id", "repeated"], parts)
    return run


def covered_words(words: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a repeated window; ``repeated`` has hashes of whole blocks and of windows."""
    _, content, first, end, spans = blocks(words, window)
    starts = np.arange(end[-1])
    whole = np.repeat(np.isin(content, repeated), end - first)
    hit = whole | np.isin(spans.hashes(starts, starts + window), repeated)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[starts[hit]] += 1
    steps[starts[hit] + window] -= 1
    return np.cumsum(steps[:-1]) > 0


def _parsed(window: int):
    def run(batches):
        for batch, words, at in _texts(batches):
            raw, bounds = text_buffer(batch.column("text"))
            removed, spans, kept = [], [], []
            for i, repeated in enumerate(batch.column("repeated")):
                tokens = raw[bounds[i]:bounds[i + 1]].tobytes().split()
                edges = []
                if repeated.is_valid and len(tokens) >= window:
                    covered = covered_words(words[at[i]:at[i + 1]], repeated.values.to_numpy(), window)
                    tokens = [tokens[k] for k in np.flatnonzero(~covered)]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist()
                removed.append(int(at[i + 1] - at[i]) - len(tokens))
                spans.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(b" ".join(tokens).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "spans", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, spans, kept_text)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    ASCII white space and compared unchanged. A word is removed when it lies in ``window``
    consecutive words that also stand in a document with a smaller id. All comparisons look at the
    texts as given, not at what is left of them. ``spans`` has the removed runs as word positions,
    end exclusive; ``kept_text`` joins the other words with single spaces.

    A null text counts as empty. A row without an id keeps all its words and removes none elsewhere.
    Rows that repeat an id are one document, so they remove nothing from each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where(F.col("doc_id").isNotNull())
    index = stored(known.mapInArrow(_indexed(window), "doc_id long, anchor long, content long"), "blocks")
    # Anchors that stand in one place only can't be part of a repeated window.
    place = F.xxhash64("doc_id", "content")
    shared = index.groupBy("anchor").agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
    met = stored(index.join(shared.where("lo != hi").select("anchor"), "anchor"), "blocks")
    owners = stored(met.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner")), "blocks")
    whole = (met.join(owners, ["anchor", "content"]).where(F.col("doc_id") > F.col("owner"))
             .select("doc_id", F.col("content").alias("repeated")))

    partly = owners.groupBy("anchor").agg(F.min("content").alias("lo"), F.max("content").alias("hi"))
    edges = (owners.join(partly.where("lo != hi").select("anchor"), "anchor")
             .groupBy(F.col("owner").alias("doc_id")).agg(F.collect_set("content").alias("contents")))
    windows = stored(known.join(edges, "doc_id").mapInArrow(_boundary_windows(window), "doc_id long, repeated long"),
                     "windows")
    first = windows.groupBy("repeated").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    partial = (windows.join(first.where("owner < last"), "repeated").where(F.col("doc_id") > F.col("owner"))
               .select("doc_id", "repeated"))

    found = whole.union(partial).groupBy("doc_id").agg(F.collect_set("repeated").alias("repeated"))
    return texts.join(found, "doc_id", "left").mapInArrow(_parsed(window), PARSED)


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words each document loses to passages of 50 words that earlier documents hold, and a digest of the rest."""
    parsed = remove_repeated_passages(read_table(spark, root, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
