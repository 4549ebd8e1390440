import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loom.llm import phrase_graph
from loom.llm.phrase_graph import count_runs, fixed_passages, flows, mine_phrases
from tests.llm.conftest import prose


def phrases_by_hand(rows, longest, least, most):
    """The ranked phrases of every language, by counting each phrase of each length."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    ranked = defaultdict(list)
    for (lang, *words), a in candidates.items():
        held = max((b for (other, *longer), b in candidates.items() if other == lang and len(longer) > len(words)
                    and any(longer[i:i + len(words)] == words for i in range(len(longer)))), default=0)
        if 100 * held >= 50 * a:
            continue
        parts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (l, r) = min((10 ** 6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1)}


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_match_counting_every_length(make_documents, odd_rows, monkeypatch, longest):
    monkeypatch.setattr(phrase_graph, "COUNTED_AT_ONCE", 3000)
    rng = random.Random(3)
    stock = ["in no uncertain terms", "as soon as", "New York", "É à la carte", "a a a a"]
    texts = [" ".join(rng.choice([prose(rng, 3), rng.choice(stock), ",", "\n", "to\tbe"]) for _ in range(60)) for _ in range(60)]
    rows = [(i, text, rng.choice(["en", "fr", None, "und", "a b"])) for i, text in enumerate(texts)] + [(i, t, "en") for i, t in odd_rows]
    found = mine_phrases(make_documents(rows), longest, least=6, most=25).collect()
    assert {tuple(r)[:8] for r in found} == phrases_by_hand([(r[2], r[1]) for r in rows], longest, 6, 25)
    assert mine_phrases(make_documents([])).count() == 0


def test_fixed_passages_are_compacted(make_documents):
    passage = "all rights to this text are kept by those who wrote it"
    rows = [(i, f"word{i} {passage} word{i + 1}", "en") for i in range(12)] + [(20, "those who wrote other texts. " * 12, "en")]
    docs = make_documents(rows)
    found = mine_phrases(docs, most=100).collect()
    assert {r.fixed_words for r in found if r.phrase in passage} == {10, None}
    totals = flows(count_runs(docs))
    words = totals.where("w1 = 0").groupBy("w0").agg(F.sum("n").alias("n"), F.max("word").alias("word"))
    words = words.select("w0", F.substring_index("word", " ", 1).alias("word"), F.lit("en").alias("lang"), "n")
    passages = {(r.passage, r.n_words, r.n) for r in fixed_passages(phrase_graph.phrase_counts(totals, words)).collect()}
    assert ("all rights to this text are kept by those who", 10, 12) in passages
