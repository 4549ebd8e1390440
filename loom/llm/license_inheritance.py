"""Licences of files: stated in the file itself, or inherited from the nearest licence file above it.

Headers, whole licence files and single sentences are compared with known licences by the cosine of sparse TF-IDF vectors.
A file named like a licence covers its directory and everything below, up to the next such file.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.llm.license_texts import LICENSE_TEXTS
from loom.llm.tables import stored

# Only passages with one of these are compared; every known text has one.
KEYWORDS = r"(?i)licen[cs]e|rights reserved|permission|redistribution|public domain|\bcc0"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"
# A notice file may state a licence, but need not.
STATING_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([._-].*)?$"
COMMENT_MARK = r"(?m)^[ \t]*+(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)?[ \t]*+"
CODE_LINE = r"(?m)^(?![ \t]*+(?://|#|;|--|\r?$))"


def _passages(text: Column, whole: Column) -> Column:
    """What may state a licence: each line, each sentence across lines, the comment at the top, and where ``whole`` holds all of ``text``.

    Comment marks are taken out, and line breaks within a paragraph become spaces.
    """
    plain = F.regexp_replace(text, COMMENT_MARK, "")
    paragraphs = F.split(plain, r"\r?\n\s*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(F.regexp_replace(p, r"\s+", " "), r"(?<=[.!?]) ")))
    lines = F.split(plain, r"[\r\n]+|(?<=[.!?])\s+")
    code = F.regexp_instr(text, F.lit(CODE_LINE))
    header = (F.when(F.ltrim(text).startswith("/*"), F.substring_index(text, "*/", 1))
              .when(code > 0, F.left(text, code - 1)).otherwise(text))
    blocks = F.array(F.regexp_replace(header, COMMENT_MARK, ""), F.when(whole, plain).otherwise(""))
    return F.filter(F.array_distinct(F.concat(lines, sentences, blocks)), lambda p: p.rlike(KEYWORDS))


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0))


def _cosines(passages: DataFrame, texts: DataFrame, known: dict[str, list[str]]) -> DataFrame:
    """``(path, passage, license, similarity)`` for each passage and each known text it shares a term with.

    ``passage`` is the hash of its text. A licence with a version is only compared with passages that name this version.
    """
    rows = [(name, text) for name, notices in known.items() for text in notices]
    rows = [F.struct(F.lit(k).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("notice")) for k, (name, text) in enumerate(rows)]
    notices = texts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    terms = notices.select("template", "license", F.explode(_terms(F.col("notice"))).alias("term"))
    vocabulary = sorted(r.term for r in terms.select("term").distinct().collect())

    # In how many texts each term of the templates stands; a word of no template weighs as much as one met nowhere.
    met = texts.select(F.explode(F.array_intersect(F.split(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"),
                                                   F.array(*map(F.lit, vocabulary)))).alias("term"))
    total = texts.count()
    weight = F.log((1 + F.lit(total)) / (1 + F.coalesce("texts", F.lit(0)))) + 1
    rarity = stored(terms.select("term").distinct().join(met.groupBy("term").agg(F.count(F.lit(1)).alias("texts")), "term", "left")
                    .select("term", weight.alias("weight")), "term-weights")
    unknown = F.log(1 + F.lit(total)) + 1

    model = (terms.groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(rarity), "term")
             .withColumn("w", F.col("n") * F.col("weight")))
    model = model.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("template"))))
    model = model.groupBy("term").agg(F.collect_list(F.struct("template", "license", "w")).alias("uses"))

    counted = (passages.select("path", F.xxhash64("passage").alias("passage"), F.explode(_terms(F.col("passage"))).alias("term"))
               .groupBy("path", "passage", "term").agg(F.count(F.lit(1)).alias("n"))
               .join(F.broadcast(rarity), "term", "left").join(F.broadcast(model), "term", "left")
               .withColumn("v", F.col("n") * F.coalesce("weight", unknown)))
    length = counted.groupBy("path", "passage").agg(
        F.sqrt(F.sum(F.col("v") ** 2)).alias("length"),
        F.collect_set(F.when(F.col("term").rlike(r"^v?[0-9.]+$"), F.regexp_replace("term", r"^v|\.0$", ""))).alias("versions"))
    dots = (counted.select("path", "passage", "v", F.explode("uses").alias("use"))
            .groupBy("path", "passage", "use.template", "use.license").agg(F.sum(F.col("v") * F.col("use.w")).alias("dot")))
    version = F.regexp_replace(F.regexp_extract("license", r"-([0-9.]+)$", 1), r"\.0$", "")
    return (dots.join(length, ["path", "passage"]).where((version == "") | F.array_contains("versions", version))
            .select("path", "passage", "license", F.least(F.lit(1.0), F.col("dot") / F.col("length")).alias("similarity")))


def _clearest() -> Column:
    """Sorts the clearest statement first; that all rights are reserved stands above many a free licence, so it comes last."""
    return F.struct((F.col("license") == "Proprietary").alias("reserved"), (-F.col("similarity")).alias("order"), "license")


def stated_licenses(files: DataFrame, least: float = 0.7, known: dict[str, list[str]] = LICENSE_TEXTS) -> DataFrame:
    """``(path, license, similarity)``: the licence each file states most clearly, for files that state one."""
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    passages = (files.where(F.col("text").rlike(KEYWORDS))
                .select("path", F.explode(_passages(F.col("text"), named)).alias("passage")))
    return (_cosines(passages, files.select("text"), known).where(F.col("similarity") >= least)
            .groupBy("path").agg(F.min(_clearest()).alias("best")).select("path", "best.license", (-F.col("best.order")).alias("similarity")))


def licenses(files: DataFrame, least: float = 0.7) -> DataFrame:
    """``(path, license, similarity, stated_in)``, one row per row of ``files``.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; other columns are ignored. A licence
    stated in the file itself comes first, then that of the nearest licence file in its directory or above.
    ``stated_in`` is the path of the file that states it. Without either, the three columns are null. If the nearest
    licence file has a text that isn't recognised, ``stated_in`` names it and the licence is null.

    Whole texts are searched. Null and empty texts state nothing but inherit; a null path inherits nothing and
    has no licence. Rows that repeat a path share the clearest statement in any of them. Equally
    similar templates are decided by the order of their names.
    """
    files = files.select("path", "text")
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    stated = stored(stated_licenses(files.where("path is not null"), least), "stated-licenses")
    name = F.element_at(parts, -1)
    unknown = (files.where(name.rlike(LICENSE_FILE) & (F.trim("text") != "")).select("path").distinct().join(stated, "path", "left_anti")
               .select("path", F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("similarity")))
    covering = (stated.where(name.rlike(STATING_FILE)).union(unknown).groupBy(directory.alias("above"))
                .agg(F.min(F.struct(F.col("license").isNull(), _clearest().alias("best"), "path")).alias("given"))
                .select("above", F.struct("given.best.license", (-F.col("given.best.order")).alias("similarity"), "given.path").alias("given")))

    # Directories are joined with all their ancestors once, however many files they hold.
    directories = files.where("path is not null").select(directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    inherited = (directories.select("directory", F.posexplode(F.array_distinct(above)).alias("depth", "above")).join(covering, "above")
                 .groupBy("directory").agg(F.max_by("given", "depth").alias("given")))

    own = stated.select("path", F.struct("license", "similarity", F.col("path").alias("stated_in")).alias("own"))
    from_above = F.when(F.col("given").isNotNull(), F.struct(
        F.col("given.license").alias("license"), F.col("given.similarity").alias("similarity"), F.col("given.path").alias("stated_in")))
    found = (files.select("path", directory.alias("directory")).join(own, "path", "left").join(inherited, "directory", "left")
             .select("path", F.coalesce("own", from_above).alias("found")))
    return found.select("path", "found.license", "found.similarity", "found.stated_in")
