"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct word shingles. Two fixed permutations of the 32-bit
integers give all signature coordinates: the first scatters the shingles, the second is applied
after a circular shift by 0, 1, 2, ... and its minimum over the set is one coordinate. Documents
whose signatures agree in a whole band become candidates.

Candidates are gathered into families (everything connected through shared bands), and inside a
family links are decided on the full shingle sets. A family is searched outwards from one member
at a time and members already reached are never compared again, so a family of near copies costs
little more than one pass. Families beyond ``FAMILY_SHINGLES`` are cut into blocks and every pair of
blocks is searched, so no task holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.graph import connected_components
from loom.llm.tables import read_table, stored
from loom.llm.words import hash_words, mix, ngram_hashes, slices

# 64 bands of 7 coordinates miss a pair of similarity 0.8 with a probability of 3e-7.
BANDS, ROWS = 64, 7
# Shingles of the documents that are searched together in one task.
FAMILY_SHINGLES = 4_000_000

SIGNED = "doc_id long, n_shingles long, high long, low long, bands array<long>"


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes, sorted; a shorter text is one shingle, an empty one has none."""
    if len(words) == 0:
        return words
    return np.unique(ngram_hashes(words, min(size, len(words))))


def _permute(x: np.ndarray) -> np.ndarray:
    """The second permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    scattered = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(scattered), 256):
        part = _permute(scattered[None, at:at + 256] - shifts)
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    table = coordinates.reshape(bands, rows).astype(np.uint64)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + table[:, i]
    return mix(total)


def _signed(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, at, _ = hash_words(batch.column("text"), lower=True)
            counts, digests, keys = [], np.zeros((len(batch), 2), dtype=np.uint64), []
            for i in range(len(batch)):
                found = shingle_set(words[at[i]:at[i + 1]], size)
                counts.append(len(found))
                if len(found):
                    digests[i] = found.sum(), mix(found + np.uint64(1)).sum()
                    keys.append(band_keys(signature(found, bands * rows), bands, rows).view(np.int64))
                else:
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests[:, 0].view(np.int64)),
                 pa.array(digests[:, 1].view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "high", "low", "bands"])
    return run


def search_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: ``(smaller id, larger id)`` pairs.

    Two sets are linked when ``100 * |A & B| >= percent * |A | B|``.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, dtype=bool)
    left = np.arange(len(ids))
    flat, starts, links, frontier = codes, begins[:-1], [], []
    waiting = np.ones(len(ids), dtype=bool)
    seeds = iter(np.argsort(ids, kind="stable"))
    while waiting.any():
        if not frontier:
            frontier = [next(i for i in seeds if waiting[i])]
            waiting[frontier[0]] = False
        now = frontier.pop()
        if waiting.sum() < 0.7 * len(left):  # from here on, look only at what is still to be reached
            left = np.flatnonzero(waiting)
            if not len(left):
                break
            flat = np.concatenate([codes[begins[i]:begins[i + 1]] for i in left])
            starts = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
        own = codes[begins[now]:begins[now + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own] = False
        linked = left[(100 * shared >= percent * (len(own) + sizes[left] - shared)) & waiting[left]]
        waiting[linked] = False
        frontier.extend(linked)
        links.extend((min(ids[now], ids[i]), max(ids[now], ids[i])) for i in linked)
    return links


def _searched(size: int, percent: int):
    """Links of each run of rows with equal ``family``, ``i`` and ``j``; rows come sorted by these."""
    def close(ids, sets):
        links = search_links(np.array(ids), sets, percent) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([int(x[k]) for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, at, _ = hash_words(batch.column("text"), lower=True)
            keys = zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j", "class_id")))
            for k, (family, i, j, class_id) in enumerate(keys):
                if (family, i, j) != current:
                    yield close(ids, sets)
                    current, ids, sets = (family, i, j), [], []
                ids.append(class_id)
                sets.append(shingle_set(words[at[k]:at[k + 1]], size))
        yield close(ids, sets)
    return run


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80, bands: int = BANDS,
                    rows: int = ROWS, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Letters A-Z count as
    a-z. Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest id reachable through links.

    A null or empty text, or one without words, has no shingles and is linked with nothing.
    A row without an id has a null ``component_id`` and is kept. Rows that repeat an id are
    one document as far as links go, and each of them is returned.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed(shingle_size, bands, rows), SIGNED), "signatures")
    # Equal sets become one class, so exact copies cost nothing from here on.
    usable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = usable.groupBy("high", "low", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands"))
    classes = stored(classes, "classes")
    members = (usable.join(classes.drop("bands"), ["high", "low", "n_shingles"])
               .where(F.col("doc_id") != F.col("class_id"))
               .select(F.col("class_id").alias("a"), F.col("doc_id").alias("b")))

    keys = classes.select("class_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("class_id").alias("a"), F.max("class_id").alias("z"))
    met = keys.join(shared.where(F.col("a") < F.col("z")), "key").select("a", F.col("class_id").alias("b"))
    families = stored(connected_components(met.distinct()), "families")

    sized = families.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(family_shingles)).cast("int").alias("blocks"))
    placed = (families.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("component").alias("family"), F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"), F.col("node").alias("class_id")))
    grouped = (placed.join(texts.withColumnRenamed("doc_id", "class_id"), "class_id")
               .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "class_id"))
    links = grouped.mapInArrow(_searched(shingle_size, percent), "a long, b long")

    components = connected_components(links.union(members)).withColumnsRenamed(
        {"node": "doc_id", "component": "component_id"})
    found = signed.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more.

    At this similarity, 40 bands miss a pair with a probability of 2e-7.
    """
    return near_duplicates(read_table(spark, root, "documents"), shingle_size=3, percent=85, bands=40)
