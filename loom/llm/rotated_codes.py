"""Near-duplicate vectors through binary codes from iterative quantisation.

A rotation is learned that brings the vectors close to the corners of a cube; the signs of the
rotated coordinates are their codes. Codes are split into four parts, each part indexed in its own
table under its value and all values one bit away. Two codes meet if some part differs in at most two
bits. Pairs that meet with similar codes are decided by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.graph import connected_components
from loom.llm.tables import read_table, stored

# Vectors the rotation is learned from, chosen by hash; every vector is indexed.
FIT_ROWS = 20_000
PARTS, PART_BITS = 4, 16
# Pairs whose codes differ in more bits aren't compared. At a cosine of 0.93 about 8 of 64 bits differ.
MOST_BITS = 24


def learn_rotation(vectors: np.ndarray, bits: int = PARTS * PART_BITS, rounds: int = 40) -> np.ndarray:
    """Projection of unit vectors to the coordinates whose signs are their codes.

    Principal axes first, then a rotation found by turns: take the signs, then the rotation that brings the
    coordinates closest to these signs. Vectors with fewer dimensions than ``bits`` have shorter codes.
    """
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :bits]
    flat = vectors @ axes
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    return axes @ turn


def _coded(projection: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, codes = batch.column("vector"), np.zeros(len(batch), dtype=np.uint64)
            usual = np.flatnonzero(np.diff(lists.offsets.to_numpy()) == len(projection))
            if len(usual):
                rows = lists.take(pa.array(usual)).flatten().to_numpy().reshape(len(usual), -1)
                signs = (rows @ projection > 0).astype(np.uint64)
                codes[usual] = (signs << np.arange(signs.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))],
                                             [*batch.schema.names, "code"])
    return run


def _part(code: Column, table: Column) -> Column:
    moved = F.call_function("shiftrightunsigned", code, (table * PART_BITS).cast("int"))
    return moved.bitwiseAND((1 << PART_BITS) - 1)


def _first_meeting(a: Column, b: Column, table: Column, value: Column) -> Column:
    """True for one of the places where two codes meet: the first table, and one value in it."""
    differing = lambda t: _part(a.bitwiseXOR(b), t)
    earlier = F.lit(True)
    for t in range(PARTS - 1):
        earlier &= (F.lit(t) >= table) | (F.bit_count(differing(F.lit(t))) > 2)
    x = differing(table)
    between = _part(a, table).bitwiseXOR(F.when(F.bit_count(x) == 2, x.bitwiseAND(-x)).otherwise(F.lit(0).cast("long")))
    return earlier & (value == between)


def _cosine(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Two vectors are
    linked when their labels are equal and not null and their cosine, in double precision, is at least
    ``least_cosine``. ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest id reachable through links.

    Vectors that are null, empty, zero, or hold a null or a component that isn't finite are linked with
    nothing; so are vectors of different lengths, and rows without an id, whose ``component_id`` is null.
    Equal rows are one vector; rows that repeat an id with another vector add up their links.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", wide.alias("wide"))
              .where("vec_id is not null and label is not null and size(wide) > 0")
              .where(~F.exists("wide", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
              .withColumn("length", length).where("length > 0")
              .select("vec_id", "label", F.transform("wide", lambda x: x / F.col("length")).alias("vector")))
    # Equal vectors become one class that stands for all of them.
    classes = usable.distinct().groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.withColumn("node", F.xxhash64("label", "vector")), "vector-classes")
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(FIT_ROWS).toArrow()["vector"]
    rows = [np.array(x) for x in sample.to_pylist()]
    sizes = np.bincount([len(x) for x in rows]) if rows else np.array([0, 1])
    same = [x for x in rows if len(x) == sizes.argmax()]
    projection = learn_rotation(np.stack(same)) if same else np.zeros((1, 1))
    label = classes.schema["label"].dataType.simpleString()
    coded = stored(classes.select("node", "label", F.size("vector").alias("size"), "vector")
                   .mapInArrow(_coded(projection), f"node long, label {label}, size int, vector array<double>, code long")
                   .drop("vector"), "vector-codes")

    flips = F.array(*(F.lit(bit).cast("long") for bit in (0, *(1 << i for i in range(PART_BITS)))))

    def entries(t: int) -> Column:
        own = _part(F.col("code"), F.lit(t))
        return F.transform(flips, lambda f: F.struct(F.lit(t).alias("t"), own.bitwiseXOR(f).alias("value")))

    places = F.flatten(F.array(*map(entries, range(PARTS))))
    index = coded.withColumn("place", F.explode(places)).select("label", "size", "place.t", "place.value", "node", "code")
    a, b = index.alias("a"), index.alias("b")
    met = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.t") == F.col("b.t"))
                  & (F.col("a.value") == F.col("b.value")) & (F.col("a.node") < F.col("b.node"))
                  & (F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= MOST_BITS)
                  & _first_meeting(F.col("a.code"), F.col("b.code"), F.col("a.t"), F.col("a.value")))
           .select(F.col("a.node").alias("left"), F.col("b.node").alias("right")))

    end = lambda side: classes.select(F.col("node").alias(side), F.col("vector").alias(f"{side}_vector"),
                                      F.col("class_id").alias(f"{side}_id"), F.col("copies").alias(f"{side}_copies"))
    links = stored(met.join(end("left"), "left").join(end("right"), "right")
                   .where(_cosine("left_vector", "right_vector") >= least_cosine)
                   .select("left", "right", "left_id", "right_id", "left_copies", "right_copies"), "vector-links")
    counts = (links.select(F.col("left").alias("node"), F.col("right_copies").alias("n"))
              .union(links.select(F.col("right").alias("node"), F.col("left_copies").alias("n")))
              .groupBy("node").agg(F.sum("n").alias("n")))
    members = usable.distinct().withColumn("node", F.xxhash64("label", "vector")).select("vec_id", "node")
    placed = stored(members.join(classes.select("node", "class_id", "copies"), "node").join(counts, "node", "left"), "vector-members")
    components = connected_components(links.select(F.col("left_id").alias("a"), F.col("right_id").alias("b"))
                                      .union(placed.select("class_id", "vec_id")))
    direct = placed.groupBy("vec_id").agg(F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(direct, "vec_id", "left")
             .join(components.withColumnsRenamed({"node": "vec_id", "component": "component_id"}), "vec_id", "left"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings with equal labels and a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))
