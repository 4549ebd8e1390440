"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages. Each passage is encoded by how often one kind of character follows
another, which tells prose from tables, shouting and symbol noise in any language. A gated attention
network, learned from labels of whole documents, weighs the passages and scores their weighted mean, so
one bad passage can count against a long text without any label on the passage itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.tables import read_table
from loom.llm.words import slices, text_buffer

PASSAGE_BYTES = 512
# Labelled documents that the network is fitted on, with all their passages.
FIT_DOCUMENTS = 8_000
HIDDEN, GATES, EPOCHS, BATCH = 24, 12, 30, 64


# Kinds of characters; a byte in none of these strings is of kind 0, and bytes beyond ASCII are letters.
_ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n",
              ".,;:", "'\"()-", "!?", "|", "*$%&#<>=/\\_@+~^[]{}`"]
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[128:] = 1
for _kind, _alphabet in enumerate(_ALPHABETS, start=1):
    _KINDS[list(_alphabet.encode())] = _kind
_N = len(_ALPHABETS) + 1
WIDTH = _N * _N


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Passage vectors of all texts, and the n + 1 passage offsets; an empty text has one zero passage.

    Characters are paired only within a passage, so a text's vectors don't depend on the texts around it.
    """
    raw, bounds = text_buffer(texts)
    length = np.diff(bounds)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(1, -(-length // PASSAGE_BYTES)))])
    own = np.arange(len(raw)) - np.repeat(bounds[:-1], length)
    passage = np.repeat(offsets[:-1], length) + own // PASSAGE_BYTES
    kinds = _KINDS[raw]
    pairs = (passage[:-1] * WIDTH + kinds[:-1] * _N + kinds[1:])[passage[:-1] == passage[1:]]
    counts = np.bincount(pairs, minlength=offsets[-1] * WIDTH).reshape(-1, WIDTH).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Encoder layer, gated attention over the passages of a bag, and a logistic output."""

    def __init__(self, width: int = WIDTH, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encoder": draw(width, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
                        "content": draw(HIDDEN, GATES), "gate": draw(HIDDEN, GATES), "attention": draw(GATES, 1),
                        "output": draw(HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def forward(self, passages: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bag = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(passages))))
        hidden = np.tanh(passages @ w["encoder"] + w["shift"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        raw = (content * gate @ w["attention"])[:, 0]
        share = np.exp(raw - np.maximum.reduceat(raw, begins)[bag])
        share /= np.add.reduceat(share, begins)[bag]
        pooled = np.add.reduceat(share[:, None] * hidden, begins)
        score = _sigmoid(pooled @ w["output"] + w["bias"])[:, 0]
        return {"bag": bag, "hidden": hidden, "content": content, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss of the bags."""
        w, f = self.weights, self.forward(passages, begins)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)[:, None]
        to_pooled = (error @ w["output"].T)[f["bag"]]
        gain = (to_pooled * f["hidden"]).sum(axis=1)
        to_raw = (f["share"] * (gain - np.add.reduceat(f["share"] * gain, begins)[f["bag"]]))[:, None]
        to_content = to_raw * w["attention"].T * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_raw * w["attention"].T * f["content"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["share"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_input = to_hidden * (1 - f["hidden"] ** 2)
        return {"encoder": passages.T @ to_input, "shift": to_input.sum(axis=0),
                "content": f["hidden"].T @ to_content, "gate": f["hidden"].T @ to_gate,
                "attention": (f["content"] * f["gate"]).T @ to_raw,
                "output": f["pooled"].T @ error, "bias": error.sum(axis=0)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> AttentionNetwork:
        """Adam over shuffled batches of bags."""
        rng, step = np.random.default_rng(1), 0
        slow = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), BATCH):
                some, step = order[at:at + BATCH], step + 1
                begins = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])[:-1]
                for k, g in self.gradients(np.concatenate([bags[i] for i in some]), begins, labels[some]).items():
                    slow[k] = 0.9 * slow[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    fall = slow[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)
                    self.weights[k] -= (rate * fall).astype(np.float32)
        return self


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        vectors, offsets = encode(batch.column("text"))
        bags = [vectors[a:b].astype(np.float16).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bags, pa.binary())], ["label", "bag"])


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> AttentionNetwork:
    """The network fitted on at most ``documents`` labelled rows, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``; if an id has several labels, their mean decides.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = rows.mapInArrow(_bags, "label int, bag binary").toArrow()
    bags = [np.frombuffer(b.as_py(), np.float16).reshape(-1, WIDTH).astype(np.float32) for b in found["bag"]]
    return AttentionNetwork().fit(bags, found["label"].to_numpy().astype(np.float32)) if bags else AttentionNetwork()


def _scored(network: AttentionNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
            vectors, offsets = encode(batch.column("text"))
            scores = network.forward(vectors, offsets[:-1])["score"].astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             ["doc_id", "held_out", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Only rows for which ``held_out`` is
    false are learned from. A null text is scored like an empty one, as a single blank passage.
    A row without an id is scored, counts as not held out, and is not learned from. Without any label the
    scores come from an unfitted network.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    network = fit_quality(texts.where(~F.col("held_out")), labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality"))
    scored = texts.mapInArrow(_scored(network), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a fixed fifth of them, by checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), held_out)
