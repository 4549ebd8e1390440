"""Benchmark items inside training documents, found by shared word runs and scored by local alignment.

Every run of three words of a benchmark item is a seed, so an edited copy is found by any three words in a row that
the edits left alone. Wherever
a document holds a seed, the words around it are aligned with the item by the Smith-Waterman method, which
also scores copies with words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table
from loom.llm.words import hash_words, ngram_hashes, slices

SEED_WORDS = 3
# Items searched for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000

ALIGNED = "doc_id long, item_id long, score double, start long, stop long"


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in ``passage``.

    A match scores 1; a mismatch, and a word missing on either side, costs 1.
    """
    steps = np.arange(len(passage) + 1)
    above, best, stop = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        # A run of left-out passage words costs its length: a running maximum along the row.
        row = np.maximum(row, np.maximum.accumulate(row + steps) - steps)
        if row.max() > best:
            best, stop = int(row.max()), int(row.argmax())
        above = row
    return best, stop


class Benchmark:
    """The texts of one pass: their item ids, their words, and all their word runs as seeds: ``(hash, text, place)`` in order of hash."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words, at, _ = hash_words(texts, lower=True, bare=True)
        self.ids = ids
        self.items = {i: words[a:b] for i, (a, b) in enumerate(zip(at[:-1], at[1:])) if b - a >= SEED_WORDS}
        self.seeds = sorted((run, item, place) for item, own in self.items.items()
                            for place, run in enumerate(ngram_hashes(own, SEED_WORDS).tolist()))
        self.runs = np.array([run for run, _, _ in self.seeds], dtype=np.uint64)
        self.sieve = np.zeros(1 << 20, dtype=bool)
        self.sieve[self.runs >> np.uint64(44)] = True

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Positions in ``runs`` whose hash is among those of the benchmark."""
        some = np.flatnonzero(self.sieve[runs >> np.uint64(44)])
        return some[np.isin(runs[some], self.runs)]


def _texts(batches: Iterator[pa.RecordBatch]):
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words, at, _ = hash_words(batch.column("text"), lower=True, bare=True)
        yield batch, words, at, ngram_hashes(words, SEED_WORDS)


def find_items(words: np.ndarray, seeds: list[tuple[int, int]], benchmark: Benchmark, least: float) -> list[tuple]:
    """``(item, score, start, stop)`` of the best alignment of each item found in one text.

    ``seeds`` has each place where a seed stands, and its number in ``benchmark.seeds``.
    """
    regions: dict[int, list[list[int]]] = {}
    everywhere, possible = set(words.tolist()), {}
    for place, k in seeds:
        _, item, offset = benchmark.seeds[k]
        size = len(benchmark.items[item])
        if item not in possible:
            # No alignment can match more words than are there.
            possible[item] = sum(word in everywhere for word in benchmark.items[item].tolist()) >= least * size
        if not possible[item]:
            continue
        begin, end = max(0, place - offset - size // 2), min(len(words), place - offset + size + size // 2)
        known = regions.setdefault(item, [])
        if known and begin <= known[-1][1] and end - min(begin, known[-1][0]) <= 8 * size:
            known[-1] = [min(begin, known[-1][0]), max(end, known[-1][1])]
        else:
            known.append([begin, end])
    found: dict[int, tuple] = {}
    for item, spans in regions.items():
        wanted, best = benchmark.items[item], (0.0, 0, 0)
        for begin, end in spans:
            passage = words[begin:end]
            there = set(passage.tolist())
            if sum(word in there for word in wanted.tolist()) >= least * len(wanted):
                score, stop = local_alignment(wanted, passage)
                if score / len(wanted) > best[0]:
                    start = end - local_alignment(wanted[::-1], passage[::-1])[1]
                    best = score / len(wanted), start, begin + stop
        if best[0] >= least:
            found[benchmark.ids[item]] = max(found.get(benchmark.ids[item], best), best)
    return [(item, *best) for item, best in found.items()]


def _aligned(benchmark: Benchmark, least: float):
    def run(batches):
        for batch, words, at, runs in _texts(batches):
            places = benchmark.hits(runs)
            texts = np.searchsorted(at, places, side="right") - 1
            inside = places + SEED_WORDS <= at[texts + 1]
            places, texts = places[inside], texts[inside]
            first = np.searchsorted(benchmark.runs, runs[places], side="left").tolist()
            last = np.searchsorted(benchmark.runs, runs[places], side="right").tolist()
            seeds: dict[int, list[tuple[int, int]]] = {}
            for text, place, a, b in zip(texts.tolist(), (places - at[texts]).tolist(), first, last):
                seeds.setdefault(text, []).extend((place, k) for k in range(a, b))
            rows = [(batch.column("doc_id")[i].as_py(), *x) for i, own in seeds.items()
                    for x in find_items(words[at[i]:at[i + 1]], own, benchmark, least)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.float64() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "item_id", "score", "start", "stop"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5,
                         items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, item_id, score, start, stop)`` for every benchmark item that a document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z counting as a-z.
    ``score`` is the best local alignment score divided by the item's words, 1 for an exact copy; only scores
    of at least ``least`` are returned. ``start`` and ``stop`` give the passage in words, end exclusive.

    Null and empty texts hold nothing. Items of fewer than three words are not searched for. Each repeated
    row of ``docs`` gets its own findings, a row without an id too. Of several texts with one ``item_id`` all are searched for, and the
    best alignment counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    passes = -(-items.count() // items_per_pass)
    found = spark.createDataFrame([], ALIGNED)
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").toArrow()
        searched = Benchmark(some["item_id"].to_pylist(), some["text"])
        found = found.union(texts.mapInArrow(_aligned(searched, least), ALIGNED))
    return found


def benchmark_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or edited, with its alignment score."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
