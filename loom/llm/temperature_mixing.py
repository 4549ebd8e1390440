"""Mixing of text sources by temperature, realised as whole documents within a token budget.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, so that small
sources are raised and large ones lowered. The exponent is bisected until the weights reach a target
entropy, and raised again if a source would then be repeated too often. The weights are
realised by permutations: each source is read in a random order, as often as its part of the budget
allows, and the last reading stops where that part is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.operators.relational import bounded_broadcast

# The random order of a source is cut into 2**12 slices, whose tokens are summed before single documents are
# looked at.
BLOCK_BITS = 12
HALVINGS = 4  # of the exponent's range in one pass over the sources
PASSES = 6


def count_words(text: str = "text") -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _block(order: Column) -> Column:
    return F.shiftrightunsigned(order, 64 - BLOCK_BITS).cast("int")


def _highest_exponent(sources: DataFrame, fits: Callable) -> float:
    """The highest exponent in 0..1 that ``fits``, which must hold from 0 up to some exponent.

    ``fits(e, z, s, top)`` gets the exponent, the sum z of all ``share**e``, the sum s of ``share**e * ln(share)``, and the most
    readings of a source per token of budget share. Each pass sums over the sources for many exponents at once.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tries = [low + (high - low) * k / 2 ** HALVINGS for k in range(2 ** HALVINGS + 1)]
        sums = sources.agg(*(x.alias(f"{name}{k}") for k, e in enumerate(tries) for name, x in (
            ("z", F.sum(F.pow("share", F.lit(e)))), ("s", F.sum(F.pow("share", F.lit(e)) * F.log("share"))),
            ("top", F.max(F.pow("share", F.lit(e - 1))))))).first()
        good = [e for k, e in enumerate(tries) if fits(e, sums[f"z{k}"], sums[f"s{k}"], sums[f"top{k}"])]
        if not good or good[-1] == high:
            return good[-1] if good else low
        low, high = good[-1], good[-1] + (high - low) / 2 ** HALVINGS
    return low


def choose_exponent(sources: DataFrame, evenness: float, most_readings: float, budget_share: float) -> float:
    """Exponent for sources with token ``share``s.

    ``evenness`` places the target entropy between that of the shares (0) and that of equal weights (1).
    ``budget_share`` is the budget divided by all tokens. If even the plain shares repeat a source more than
    ``most_readings`` times, because the budget is that large, they are used.
    """
    entropy = sources.agg((-F.sum(F.col("share") * F.log("share"))).alias("h"), F.log(F.count(F.lit(1))).alias("even")).first()
    target = entropy.h + evenness * (entropy.even - entropy.h)
    even_enough = _highest_exponent(sources, lambda e, z, s, top: log(z) - e * s / z >= target - 1e-12)
    # The higher the exponent, the fewer repetitions: the limit sets the lowest exponent allowed.
    too_often = _highest_exponent(sources, lambda e, z, s, top: budget_share * top / z > most_readings + 1e-9)
    repeats = sources.agg(F.max(F.pow("share", F.lit(even_enough - 1))) / F.sum(F.pow("share", F.lit(even_enough)))).first()[0]
    return even_enough if budget_share * repeats <= most_readings + 1e-9 else min(1.0, too_often + 16.0 ** -PASSES)


def mix_sources(docs: DataFrame, budget: int | None = None, evenness: float = 0.5, most_readings: float = 4.0,
                seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that make up the mix, one for each time they are read.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, and keeps all its columns. Added are ``n_tokens`` (words),
    ``reading`` (0 for the first time a document is read) and ``block``: reading the blocks in order, each
    shuffled, gives a random order of the whole mix. ``budget`` is the number of tokens wanted, by default as
    many as ``docs`` has; every source meets its part to within one document.

    Rows without words are left out. Rows without a source form a source of their own. Equal rows are
    read together. Columns that are named like the added ones are replaced.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(docs.select(F.struct("source").alias("of"), order.alias("order"), count_words().alias("n")).where("n > 0"), "sizes")
    sources = sized.groupBy("of").agg(F.sum("n").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return docs.limit(0).withColumns({"n_tokens": F.lit(0).cast("long"), "reading": F.lit(0), "block": F.lit(0)})
    wanted = total if budget is None else budget
    sources = stored(sources.withColumn("share", F.col("tokens") / total), "sources")
    exponent = choose_exponent(sources, evenness, most_readings, wanted / total)
    norm = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    readings = F.pow("share", F.lit(exponent)) / norm * wanted / F.col("tokens")
    plan = sources.select("of", F.floor(readings).alias("whole"), ((readings - F.floor(readings)) * F.col("tokens")).alias("rest"))

    # Where the last reading of each source stops: first the block, then the document in it.
    block = _block(F.col("order"))
    blocks = sized.groupBy("of", block.alias("b")).agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("of").orderBy("b")) - F.col("n")
    last_block = (blocks.withColumn("before", so_far).join(plan, "of").where("before < rest")
                  .groupBy("of").agg(F.max(F.struct("b", "before", "rest")).alias("last")).select("of", "last.*"))
    inside = sized.withColumn("b", block).join(bounded_broadcast(last_block), ["of", "b"])
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("of").orderBy("order")) - F.col("n")
    stop = (inside.withColumn("reached", reached).where("reached < rest").groupBy("of", "b")
            .agg(F.max("order").alias("stop")))
    plan = stored(plan.join(stop, "of", "left").select("of", "whole", F.col("b").alias("stop_block"), "stop"), "mix-plan")

    mine = docs.select(*(c for c in docs.columns if c not in ("n_tokens", "reading", "block")),
                       F.struct("source").alias("_of"), order.alias("_order"), count_words().alias("n_tokens"))
    plan = plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns if c != "of"}).withColumnRenamed("of", "_with")
    joined = mine.where("n_tokens > 0").join(bounded_broadcast(plan), F.col("_of") == F.col("_with"))
    own = _block(F.col("_order"))
    partly = (own < F.col("_stop_block")) | ((own == F.col("_stop_block")) & (F.col("_order") <= F.col("_stop")))
    times = F.col("_whole") + F.coalesce(partly, F.lit(False)).cast("int")
    return (joined.where(times > 0)
            .withColumn("reading", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))))
            .withColumn("block", _block(F.xxhash64("_order", "reading")))
            .drop("_of", "_order", "_with", "_whole", "_stop_block", "_stop"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a mix of all sources reads, and how often, with as many tokens as there are."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "n_tokens", "reading", "block")
