import random

import corpus_pipeline
from tests.llm.conftest import prose


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(12)
    item = prose(rng, 40)
    texts = [prose(rng, 60) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, texts[3]), (51, texts[4] + " more"), (7, texts[7]), (None, texts[8]), (52, "?! 123"), (53, None),
                                                     (54, prose(rng, 20) + " " + item), (55, prose(rng, 50) + " password=madeupvalue1")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    full = [(i, t, "aa", f"s{k % 3}" if k % 7 else None, len(t or "")) for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(full, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in mix} <= {*range(40), 55}
    assert all("madeupvalue1" not in r.text for r in mix)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == [*range(40), 55]
    assert next(r.text for r in kept if r.doc_id == 55).endswith(" [assign]")


def test_empty_corpus(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
