"""Phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

Every word position gives one run of words: the longest one, of ``longest`` words, or what is left
before the piece of text ends. Counting these runs is the only pass over the corpus. The longest runs
are the edges of the graph; each links two overlapping nodes, its first and its last
``longest - 1`` words. How often a shorter phrase occurs is not counted again: it is what flows out of its node,
plus the pieces that end with it.

A node with one way in and one way out that carry all its occurrences is part of a fixed passage. Such
paths are compacted, which tells stock phrases of a few words from boilerplate.

Words are counted by 64-bit hashes that include the language, and spelled out at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.llm.tables import read_table, stored
from loom.llm.words import hash_words, mix, slices, text_buffer

# Bytes that end a piece of text, and those that end a word.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
# Bytes of text whose runs are added up before they are shuffled.
COUNTED_AT_ONCE = 12 << 20
# Groups are ranked in this many parts first, so one large group isn't sorted in one task.
RANK_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _first(words: int | Column) -> Column:
    return F.substring_index("phrase", " ", words) if isinstance(words, int) else F.call_function("substring_index", "phrase", F.lit(" "), words)


def _starts_of_groups(columns: list[np.ndarray]) -> np.ndarray:
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _spelled(raw: np.ndarray, starts: np.ndarray, text_ends: np.ndarray) -> pa.Array:
    """The words that start at these bytes, in lower case; ``text_ends`` says where the text of each ends."""
    gaps = np.append(np.flatnonzero(GAPS[raw]), len(raw))
    sizes = np.minimum(gaps[np.searchsorted(gaps, starts)], text_ends) - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    letters = _LOWER[raw[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))


def _runs(batch: pa.RecordBatch, longest: int) -> pa.RecordBatch:
    texts, langs = batch.column("text"), batch.column("lang").fill_null("und").dictionary_encode()
    raw, bounds = text_buffer(texts)
    words, offsets, starts = hash_words(texts, lower=True, gaps=GAPS)
    row = np.repeat(np.arange(len(batch)), np.diff(offsets))
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    lang = np.asarray(langs.indices)[row]
    words = mix(words ^ salts[lang]).view(np.int64)
    # A word past the end of a text may start in the next text, so texts count as pieces too.
    piece = np.cumsum(BREAKS[raw], dtype=np.int64)[starts] + row
    run = [words]
    for k in range(1, longest):
        later = np.zeros_like(words)
        later[:-k or None] = np.where(piece[k:] == piece[:-k], words[k:], 0) if k < len(words) else 0
        run.append(later)
    # Runs with equal first words end up side by side, and among them those with equal second ones, so they compress well.
    top = lambda hashes, bits: hashes.view(np.uint64) >> np.uint64(64 - bits)
    whole = mix(sum(w.view(np.uint64) * np.uint64(2 * k + 3) for k, w in enumerate(run)))
    order = np.argsort(top(words, 24) << np.uint64(40) | top(run[1], 20) << np.uint64(20) | top(whole, 20))
    run = [w[order] for w in run]
    new = _starts_of_groups(run)
    counts = np.diff(np.append(new, len(order)))
    run = [w[new] for w in run]
    named = _starts_of_groups(run[:1])
    place = order[new[named]]
    word = pc.binary_join_element_wise(_spelled(raw, starts[place], bounds[row[place] + 1]), langs.dictionary.take(pa.array(lang[place])), " ")
    at = np.zeros(len(new), dtype=np.int64)
    at[named] = np.arange(len(named))
    unnamed = np.ones(len(new), dtype=bool)
    unnamed[named] = False
    return pa.record_batch([*map(pa.array, run), pa.array(counts), word.take(pa.array(at, mask=unnamed))],
                           names=[*(f"w{k}" for k in range(longest)), "n", "word"])


def count_runs(docs: DataFrame, longest: int = 3) -> DataFrame:
    """``(w0, w1, ..., n, word)``: counts of the runs of ``longest`` words, and of the shorter ones that end a piece.

    Missing words of shorter runs are 0. Counts are partial sums. Some run of each first word spells it in ``word``,
    with the language behind a space. Letters A-Z are lower-cased. Pieces end at punctuation and line breaks, words at spaces and tabs. A null
    language is ``und``; a null text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_AT_ONCE):
                runs = _runs(part, longest)
                for at in range(0, len(runs), 50_000):
                    yield runs.slice(at, 50_000)

    keys = ", ".join(f"w{k} long" for k in range(longest))
    return docs.select("text", "lang").mapInArrow(count, f"{keys}, n long, word string")


def flows(runs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Like ``runs``, with totals for all phrases of two words or more met ``least`` times, and partial sums for single words.

    Runs are dealt by their first two words and sorted. Each run's total then flows into that of the phrase one word
    shorter, so one shuffle serves all lengths.
    """
    keys = [f"w{k}" for k in range(longest)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(k, pa.int64()) for k in keys] + [("n", pa.int64()), ("word", pa.string())])
        held: list[pa.Table | None] = [None] * longest

        def level(rows: pa.Table, size: int, last: bool) -> Iterator[pa.RecordBatch]:
            if held[size - 1] is not None:
                rows = pa.concat_tables([held[size - 1], rows])
            if not len(rows):
                return
            columns = [rows[k].to_numpy() for k in keys[:size]]
            new = _starts_of_groups(columns)
            sums = np.add.reduceat(rows["n"].to_numpy(), new)
            # One spelling a group is enough.
            spelled = np.flatnonzero(rows["word"].is_valid().to_numpy())
            group = np.searchsorted(new, spelled, side="right") - 1
            at, none = np.zeros(len(new), dtype=np.int64), np.ones(len(new), dtype=bool)
            at[group], none[group] = spelled, False
            zero = np.zeros(len(new), dtype=np.int64)
            done = pa.table([*(c[new] for c in columns), *[zero] * (longest - size), sums, rows["word"].take(pa.array(at, mask=none))], schema=schema)
            held[size - 1] = None if last else done.slice(len(done) - 1)
            done = done if last else done.slice(0, len(done) - 1)
            full = done[keys[size - 1]].to_numpy() != 0
            if size > 1:
                yield from done.filter(pa.array(full & (done["n"].to_numpy() >= least))).to_batches()
                yield from level(done, size - 1, last)
            else:
                yield from done.to_batches()

        for batch in batches:
            yield from level(pa.Table.from_batches([batch], schema=schema), longest, False)
        yield from level(schema.empty_table(), longest, True)

    dealt = runs.repartition(*keys[:2]).sortWithinPartitions(*keys)
    return dealt.mapInArrow(add_up, runs.schema)


def phrase_counts(totals: DataFrame, words: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``(lang, phrase, size, n)``: the phrases of ``totals`` spelled out, down to single words."""
    common = words.where(F.col("n") >= least)
    phrases = totals.where(F.col("w1") != 0).drop("word")
    for k in range(longest):
        word = common.select(F.col("w0").alias(f"w{k}"), F.col("word").alias(f"s{k}"), *["lang"] * (k == 0))
        phrases = phrases.join(word, f"w{k}", "left" if k > 1 else "inner")
    spelled = [f"s{k}" for k in range(longest)]
    size = sum(F.col(s).isNotNull().cast("int") for s in spelled)
    return (phrases.select("lang", F.concat_ws(" ", *spelled).alias("phrase"), size.alias("size"), "n")
            .union(common.select("lang", "word", F.lit(1), "n")))


def fixed_paths(counts: DataFrame, longest: int = 3) -> DataFrame:
    """``(lang, phrase, path, place)`` for the longest phrases that lie on a compacted path of two edges or more.

    ``path`` is the path's first phrase, ``place`` the phrase's place on it from 0. Every edge looks back along its
    path, twice as far in each pass, so a passage of n words takes about log2(n) passes. A path can't be a closed
    ring, because every text begins somewhere.
    """
    edges = counts.where(F.col("size") == longest)
    nodes = counts.where(F.col("size") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", F.substring_index("phrase", " ", 1 - longest).alias("node"), "n", F.col("phrase").alias("back"))
    out = edges.select("lang", F.substring_index("phrase", " ", longest - 1).alias("node"), "n", "phrase")
    links = stored(nodes.join(into, ["lang", "node", "n"]).join(out, ["lang", "node", "n"]).select("lang", "phrase", "back"), "paths")
    heads = links.select("lang", F.col("back").alias("phrase")).join(links.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    steps = links.withColumn("place", F.lit(1).cast("long")).union(
        heads.select("lang", "phrase", F.col("phrase").alias("back"), F.lit(0).cast("long")))
    total = None
    while True:
        steps = stored(steps, "paths")
        before, total = total, steps.agg(F.sum("place")).first()[0]
        if total == before:
            return steps.select("lang", "phrase", F.col("back").alias("path"), "place")
        ahead = steps.select("lang", F.col("phrase").alias("back"), F.col("back").alias("far"), F.col("place").alias("more"))
        steps = steps.join(ahead, ["lang", "back"]).select("lang", "phrase", F.col("far").alias("back"), (F.col("place") + F.col("more")).alias("place"))


def fixed_passages(counts: DataFrame, longest: int = 3) -> DataFrame:
    """``(lang, passage, n_words, n)``: word sequences that always occur as a whole, by compacting unary paths."""
    on = fixed_paths(counts, longest).join(counts.select("lang", "phrase", "n"), ["lang", "phrase"])
    last = F.struct("place", F.substring_index("phrase", " ", -1).alias("word"))
    joined = on.groupBy("lang", "path").agg(F.sort_array(F.collect_list(last)).alias("words"), F.first("n").alias("n"))
    rest = F.array_join(F.transform(F.slice("words", 2, F.size("words")), lambda w: w["word"]), " ")
    return joined.select("lang", F.concat_ws(" ", "path", rest).alias("passage"), (F.size("words") + longest - 1).alias("n_words"), "n")


def collocations(counts: DataFrame, longest: int = 3) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for the phrases of two words or more in ``counts``.

    A phrase is cut in two where its parts fit together worst: ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts
    do, and the score ``floor(10^6 a^2 / (l r))`` is lowest there, at the first such cut. A phrase is left out if
    one longer phrase holds at least half of its occurrences.
    """
    phrases = counts.where(F.col("size") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("*", _first(F.col("cut")).alias("left"), _first(F.col("cut") - F.col("size")).alias("right"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    # The products have up to 38 digits.
    ratio = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", ratio)
    worst = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    if longest > 2:
        inner = None
        for k in range(2, longest):
            for start in range(longest - k + 1):
                part_of = phrases.where(F.col("size") >= k + start).where(F.col("size") > k)
                one = part_of.select("lang", F.substring_index(_first(k + start), " ", -k).alias("phrase"), F.col("a").alias("held"))
                inner = one if inner is None else inner.union(one)
        held = inner.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
        worst = worst.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("held") < 50 * F.col("a"), F.lit(True)))
    return worst.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def _best(scored: DataFrame, most: int) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    near = scored.withColumn("_place", F.row_number().over(part)).where(F.col("_place") <= most).drop("_place")
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language.

    Columns: ``lang, rank, phrase, a, l, r, n, score, fixed_words``. ``n`` counts all words of the language;
    ``fixed_words`` is the length of the fixed passage that the phrase always stands in, null if it stands in
    none. Rows with equal texts count each time. No documents give no rows.
    """
    totals = stored(flows(count_runs(docs, longest), longest, least), "phrase-flows")
    spelled = totals.where(F.col("w1") == 0).groupBy("w0").agg(F.sum("n").alias("n"), F.max("word").alias("word"))
    words = stored(spelled.select("w0", F.substring_index("word", " ", 1).alias("word"),
                                  F.expr("substring(word, locate(' ', word) + 1)").alias("lang"), "n"), "phrase-words")
    counts = stored(phrase_counts(totals, words, longest, least), "phrase-counts")
    words = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = _best(collocations(counts, longest), most)
    paths = fixed_paths(counts, longest)
    lengths = paths.groupBy("lang", "path").agg((F.count(F.lit(1)) + longest - 1).alias("fixed_words"))
    fixed = paths.join(lengths, ["lang", "path"]).select("lang", "phrase", "fixed_words")
    return (best.join(F.broadcast(words), "lang").join(fixed, ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"), "fixed_words"))


def phrases_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The first 2000 collocations of 2 to 3 words per language of the documents, each met at least 10 times."""
    return mine_phrases(read_table(spark, root, "documents").select("lang", "text"))
