import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loom.llm import attention_quality
from loom.llm.attention_quality import PASSAGE_BYTES, WIDTH, AttentionNetwork, encode, score_quality
from loom.llm.language_models import character_runs, every_fourth, identify_languages
from tests.llm.conftest import prose


def odd_id():
    return F.col("doc_id") % 2 == 1


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_languages_of_held_out_texts(make_documents, odd_rows):
    rng = random.Random(6)
    sounds = {"aa": ["ta", "ri", "mon", "sel"], "bb": ["ost", "urk", "gri", "ent"], "cc": ["ñao", "lle", "quí", "dad"]}
    rows = [(i, prose(rng, 30, s), name) for i, (name, s) in enumerate(list(sounds.items()) * 60)]
    foreign = [(1000, "щука жюри эхо " * 20, None), (1001, "123 -- 456", "aa"), (1002, None, "bb")]
    found = {r.doc_id: r for r in identify_languages(make_documents(rows + foreign), every_fourth()).collect()}
    held_out = [r for r in rows if found[r[0]].held_out]
    assert len(held_out) > 20 and all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in held_out)
    assert found[1000].rejected and found[1000].lang_pred != "und"
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].rejected for i in (1001, 1002))
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = identify_languages(make_documents(odd_rows), every_fourth()).collect()
    assert len(unlabelled) == len(odd_rows) and {r.lang_pred for r in unlabelled} == {"und"}
    assert identify_languages(make_documents([]), every_fourth()).count() == 0


def test_small_language_beside_millions_of_runs(make_documents):
    # Random characters made up for this test: over two million runs of one language, and one short text of another.
    def letters(seed, first, kinds, length):
        return "".join(map(chr, np.random.default_rng(seed).integers(first, first + kinds, length)))

    rows = [(i, letters(i, 0x4E00, 20_000, 60_000), "big") for i in range(40)]
    rows += [(100, letters(100, 0x10D0, 33, 300), "small"), (101, letters(101, 0x10D0, 33, 100), None)]
    found = identify_languages(make_documents(rows), F.col("doc_id") == 101).where("held_out").first()
    assert found.lang_pred == "small" and not found.rejected


def test_character_runs_skip_what_is_no_letter():
    runs, at = character_runs(pa.array(["Ab, 9c", "", None, "--"]))
    assert at.tolist() == [0, 4, 4, 4, 4]
    assert [chr(int(r) & 0xFFFF) for r in runs] == ["a", "b", " ", "c"]


def noise(rng, words):
    """Made-up junk: shouting with symbols, as in texts of low quality."""
    return " ".join(w.upper() + rng.choice(["!!", "$$$", "***"]) for w in prose(rng, words).split())


def test_quality_of_held_out_texts(spark, make_documents, odd_rows):
    rng = random.Random(8)
    rows = [(i, prose(rng, 300) if i % 3 else prose(rng, 150) + noise(rng, 150)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 5 == 0
    found = score_quality(make_documents(rows), labels, held_out).where("held_out").collect()
    assert len(found) == 60 and sum(r.predicted == (r.doc_id % 3 > 0) for r in found) >= 57
    odd = score_quality(make_documents(odd_rows), labels, held_out).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(make_documents([]), labels.limit(0), held_out).count() == 0


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    passages, begins, labels = rng.random((7, WIDTH)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        score = network.forward(passages, begins)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in network.gradients(passages, begins, labels).items():
        weight = network.weights[name]
        place = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        before = weight[place]
        weight[place] = before + 1e-5
        up = loss()
        weight[place] = before - 1e-5
        slope = (up - loss()) / 2e-5
        weight[place] = before
        assert slope == pytest.approx(gradient[place], rel=1e-3, abs=1e-7), name


def test_text_vectors_depend_on_the_text_alone():
    texts = ["hello world.", "", "x", "A long text. " * 200, None, "é!"]
    alone = [encode(pa.array([t], pa.string()))[0] for t in texts]
    for order in ([0, 1, 2, 3, 4, 5], [5, 3, 4, 0, 2, 1]):
        vectors, offsets = encode(pa.array([texts[i] for i in order], pa.string()))
        for i, a, b in zip(order, offsets[:-1], offsets[1:]):
            assert np.array_equal(vectors[a:b], alone[i])


def test_fitting_sees_every_passage(make_documents):
    """Only the 101st passage of some documents tells their label; the texts are made up for the test."""
    plain, odd = "plain words here " * 30, "#|*#|*#|*" * 57
    text = lambda bad: "".join((odd if bad and k == 100 else plain)[:PASSAGE_BYTES] for k in range(150))
    batch = pa.record_batch([pa.array([text(True), text(False)]), pa.array([0, 1], pa.int32())], names=["text", "label"])
    bags = next(attention_quality._bags(iter([batch]))).column("bag")
    assert [len(b.as_py()) // (2 * WIDTH) for b in bags] == [150, 150] and bags[0] != bags[1]


def test_letters_beyond_sixteen_bits():
    adlam, emoji = "\U0001E900\U0001E922 \U0001E923", "\U0001F914 \U0001F600"
    _, offsets = character_runs(pa.array([adlam, emoji, "ab"]))
    assert np.diff(offsets).tolist() == [4, 0, 2]
    upper, _ = character_runs(pa.array(["\U0001E900"]))
    lower, _ = character_runs(pa.array(["\U0001E922"]))
    assert upper.tolist() == lower.tolist()
