"""Language identification with one Kneser-Ney character model per language.

A model is an interpolated Kneser-Ney model over runs of four characters, learned from all labelled
texts. Letters are taken in lower case and everything between them counts as one space, so
layout, digits and symbols don't matter. The models are sorted arrays of packed character runs
and their values. They keep every run, however rare, and so grow with the different runs of the corpus. A text gets the language whose model needs the fewest bits per character;
it is rejected if even that model fits it about as badly as text of other languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.llm.words import slices, text_buffer

ORDER = 4
# Counts that a task gathers before it merges them, and passes them on if most are of different runs.
GATHERED = 2_000_000
# Average-length characters that a text is taken to have besides its own when it is judged for
# rejection, so that a few unusual letters don't reject a very short text.
PRIOR_CHARACTERS = 20.0

UNKNOWN = "und"
SPACE = 32
SCORED = "doc_id long, held_out boolean, lang string, best int, characters long, bits array<double>"


def _symbols() -> np.ndarray:
    """For each 16-bit code point: its lower-case letter, or a space if it is no letter."""
    return np.array([ord(chr(i).lower()[0]) & 0xFFFF if chr(i).isalpha() else SPACE for i in range(1 << 16)],
                    dtype=np.uint64)


_SYMBOLS = _symbols()
# Letters beyond 16 bits share the values that no character has: surrogates and those for private use.
_SPARE, _N_SPARE = 0xD800, 0xF900 - 0xD800


def _as_symbols(points: np.ndarray) -> np.ndarray:
    high = points > 0xFFFF
    found = _SYMBOLS[np.where(high, SPACE, points)]
    if high.any():
        distinct, which = np.unique(points[high], return_inverse=True)
        found[high] = np.array([_SPARE + ord(c.lower()[0]) % _N_SPARE if c.isalpha() else SPACE for c in map(chr, distinct.tolist())], np.uint64)[which]
    return found


def character_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of ``ORDER`` characters, one ending at each character of each text, and text offsets."""
    raw, bounds = text_buffer(texts)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    at = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[bounds]
    found = _as_symbols(points)
    # Every text begins behind a space, so a space counts only if it follows a letter.
    begins = at[:-1][at[:-1] < len(found)]
    kept = found != SPACE
    kept[1:] |= found[:-1] != SPACE
    kept[begins] = found[begins] != SPACE
    offsets = np.concatenate([[0], np.cumsum(kept)])[at]
    pad = ORDER - 1
    padded = np.full(int(offsets[-1]) + pad * len(texts), SPACE, dtype=np.uint64)
    place = np.arange(offsets[-1]) + pad * np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))
    padded[place] = found[kept]
    runs = padded[place]
    for back in range(1, ORDER):
        runs |= padded[place - back] << np.uint64(16 * back)
    return runs, offsets


def _count(languages: list[str]):
    def merged(parts: list[pd.Series]) -> list[pd.Series]:
        return [pd.concat(parts).groupby(level=[0, 1]).sum()] if parts else []

    def rows(part: pd.Series) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(part.index.get_level_values(0), pa.int32()), pa.array(part.index.get_level_values(1), pa.int64()),
             pa.array(part.to_numpy(), pa.int64())], ["language", "run", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in (part for whole in batches for part in slices(whole, "text", 2 << 20)):
            runs, offsets = character_runs(batch.column("text"))
            spoken = np.repeat(pd.Index(languages).get_indexer(batch.column("lang").to_pylist()), np.diff(offsets))
            for k in np.unique(spoken):
                keys, counts = np.unique(runs[spoken == k], return_counts=True)
                index = pd.MultiIndex.from_arrays([np.full(len(keys), k), keys.view(np.int64)])
                parts.append(pd.Series(counts, index=index))
            if sum(map(len, parts)) > GATHERED:
                parts = merged(parts)
                if len(parts[0]) > GATHERED // 2:
                    yield rows(parts.pop())
        for part in merged(parts):
            yield rows(part)
    return run


class KneserNey:
    """Interpolated Kneser-Ney probabilities of a character after the ``ORDER - 1`` before it."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        for size in range(ORDER, 0, -1):
            order = np.argsort(runs)
            runs, counts = runs[order], counts[order].astype(float)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, which = np.unique(runs >> np.uint64(16), return_inverse=True)
            total = np.bincount(which, counts)
            left = discount * np.bincount(which) / total
            self.levels.append((runs, (counts - discount) / total[which], contexts, left))
            # Shorter runs count once for each character that stands before them.
            shorter = runs & np.uint64((1 << 16 * (size - 1)) - 1)
            runs, counts = np.unique(shorter, return_counts=True)
        self.floor = 1.0 / (len(self.levels[-1][0]) + 1)

    @staticmethod
    def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        chance = np.full(len(runs), self.floor)
        for size, (keys, own, contexts, left) in enumerate(reversed(self.levels), start=1):
            tail = runs & np.uint64((1 << 16 * size) - 1)
            chance = (self._look_up(keys, own, tail, 0.0)
                      + self._look_up(contexts, left, tail >> np.uint64(16), 1.0) * chance)
        return -np.log2(chance)


def learn(labelled: DataFrame) -> dict[str, KneserNey]:
    """One model per ``lang`` of ``labelled``, from counts over all its texts."""
    spoken = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(r.lang for r in spoken.select("lang").distinct().collect())
    counts = stored(spoken.select("text", "lang").mapInArrow(_count(languages), "language int, run long, n long")
                    .groupBy("language", "run").agg(F.sum("n").alias("n")), "character-runs")
    table = counts.toArrow().to_pandas()
    return {languages[k]: KneserNey(part["run"].to_numpy().view(np.uint64), part["n"].to_numpy())
            for k, part in table.groupby("language")}


def _score(models: list[KneserNey]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 2 << 20)):
            runs, offsets = character_runs(batch.column("text"))
            which, distinct = pd.factorize(runs)
            length = np.diff(offsets)
            filled = np.flatnonzero(length)
            bits = np.zeros((len(batch), len(models)))
            for k, model in enumerate(models):
                if len(filled):
                    bits[filled, k] = np.add.reduceat(model.bits(distinct)[which], offsets[filled]) / length[filled]
            best = [int(row.argmin()) if n and len(models) else None for row, n in zip(bits, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("lang"), pa.array(best, pa.int32()),
                 pa.array(length, pa.int64()), pa.array(list(bits), pa.list_(pa.float64()))],
                ["doc_id", "held_out", "lang", "best", "characters", "bits"])
    return run


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, bits_per_character, rejected)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. Models are
    learned from rows with a ``lang`` for which ``held_out`` is false; ``lang`` plays no part in
    the prediction. ``score`` is the share of the predicted language when the languages are weighed by
    their cross-entropies over 20 characters. ``rejected`` marks texts that fit their best model no
    better than halfway between its own language's texts and those of the other languages.

    A text that is null or has no letter gets ``und``, score 0, and is rejected; so does every text if
    no row has a language. A null ``held_out`` counts as false, but its row is not learned from.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", held_out.alias("held_out"))
    models = learn(texts.where(~F.col("held_out")))
    languages = list(models)
    scored = stored(texts.mapInArrow(_score(list(models.values())), SCORED), "language-scores")

    side = F.coalesce("held_out", F.lit(False)).alias("held_out")
    if not languages:
        return scored.select("doc_id", side, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                             F.lit(None).cast("double").alias("bits_per_character"), F.lit(True).alias("rejected"))

    # What each model needs for its own language's texts, and for those of the other languages.
    known = scored.where(~F.col("held_out") & F.col("lang").isNotNull() & (F.col("characters") > 0))
    means = known.agg(*(F.avg(F.when(same, F.col("bits")[k])).alias(f"{kind}{k}") for k, name in enumerate(languages)
                        for kind, same in (("own", F.col("lang") == name), ("other", F.col("lang") != name)))).first()
    usual = [means[f"own{k}"] or 0.0 for k in range(len(languages))]
    limits = [u + 0.75 * ((means[f"other{k}"] or 16.0) - u) for k, u in enumerate(usual)]
    pick = lambda values: F.when(F.col("best").isNotNull(), F.element_at(F.array(*map(F.lit, values)), F.col("best") + 1))
    lowest = F.array_min("bits")
    weights = F.aggregate("bits", F.lit(0.0), lambda total, b: total + F.pow(F.lit(2.0), 20 * (lowest - b)))
    judged = (lowest * F.col("characters") + pick(usual) * PRIOR_CHARACTERS) / (F.col("characters") + PRIOR_CHARACTERS)
    return scored.select(
        "doc_id", side,
        F.coalesce(pick(languages), F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(F.col("best").isNull(), 0.0).otherwise(1 / weights).alias("score"),
        F.when(F.col("best").isNotNull(), lowest).alias("bits_per_character"),
        F.coalesce(judged > pick(limits), F.lit(True)).alias("rejected"))


def every_fourth(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, by checksum: the documents held out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models learned on three quarters of them."""
    return identify_languages(read_table(spark, root, "documents"), every_fourth())
