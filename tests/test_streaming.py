import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from loom.operators.features import ChurnCleaner
from loom.plans import query_sql
from loom.plans import scoring as sp
from loom.plans.churn import CATEGORICALS, NUMERICS
from loom.streaming import flights as fs
from loom.streaming import scoring as sc
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_arrival_file_audit_matches_sql(spark, sf):
    root = data_root(sf)
    assert_matches(sp.arrival_file_audit(spark, root), query_sql("arrival_file_audit"), root)


def write_csv(path, rows):
    # Customer rows made up for the test.
    os.makedirs(os.path.dirname(path), exist_ok=True)
    header = ",".join(sc.LANDED_SCHEMA.fieldNames())
    with open(path, "w") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join(str(x) for x in r) + "\n")


def customer(line, cid, tenure, charges):
    return (line, cid, "Female", 0, "Yes", "No", tenure, "Yes", "No", "DSL", "No", "Yes", "No",
            "No", "No", "No", "Month-to-month", "Yes", "Electronic check", 50.0, charges)


@pytest.fixture
def tiny_model(spark):
    rows = [customer(i, f"C{i}", i % 30 + 1, f"{(i % 30 + 1) * 50.0}") for i in range(40)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sc.LANDED_SCHEMA.fields[1:])
    df = spark.createDataFrame([r[1:] for r in rows], schema)
    df = df.withColumn("label", (F.col("tenure") < 10).cast("double"))
    cleaner = ChurnCleaner(categoricals=CATEGORICALS, numerics=NUMERICS).fit(df)
    lr = LogisticRegression(featuresCol="features_vec", labelCol="label").fit(cleaner.transform(df))
    return PipelineModel(stages=[cleaner, lr])


def test_watch_score_and_restart(spark, scratch_dir, tiny_model):
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "scores"), os.path.join(scratch_dir, "ckpt")
    write_csv(f"{landing}/incoming/a.csv", [customer(1, "A1", 5, "250"), customer(2, "A2", 20, "1000"),
                                            customer(2, "A2", 20, "1000")])
    write_csv(f"{landing}/incoming/skip.txt", [customer(1, "T1", 5, "250")])
    write_csv(f"{landing}/tmp/b.csv", [customer(1, "T2", 5, "250")])
    write_csv(f"{landing}/incoming/UPPER.CSV", [customer(1, "T3", 5, "250")])
    sc.score_arrivals(spark, landing, tiny_model, out, ckpt)
    first = sc.read_scores(spark, out).collect()
    assert sorted((r.file_key, r.line_no) for r in first) == [("incoming/a.csv", 1), ("incoming/a.csv", 2)]
    write_csv(f"{landing}/incoming/c.csv", [customer(1, "C1", 3, " ")])
    sc.score_arrivals(spark, landing, tiny_model, out, ckpt)
    sc.score_arrivals(spark, landing, tiny_model, out, ckpt)  # nothing new: no duplicates
    rows = sc.read_scores(spark, out).collect()
    assert sorted((r.file_key, r.line_no) for r in rows) == [
        ("incoming/a.csv", 1), ("incoming/a.csv", 2), ("incoming/c.csv", 1)]
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_upsert_keeps_one_row_per_record(spark, scratch_dir):
    root = data_root("odd")
    raw = spark.read.parquet(os.path.join(root, "flight_records.parquet"))
    landing = os.path.join(scratch_dir, "feed")
    target, ckpt = os.path.join(scratch_dir, "flights"), os.path.join(scratch_dir, "ckpt")
    half = raw.where(F.col("record_id") % 2 == 0)
    half.write.parquet(f"{landing}/w0")
    fs.upsert_flights(spark, fs.flight_feed(spark, landing, 1), target, f"{scratch_dir}/bad", ckpt)
    raw.write.parquet(f"{landing}/w1")  # everything again: even records are re-delivered
    fs.upsert_flights(spark, fs.flight_feed(spark, landing, 1), target, f"{scratch_dir}/bad", ckpt)
    from loom.plans.flights import ingest_flight_records
    got = sorted(map(tuple, fs.read_flight_table(spark, target).collect()))
    want = sorted(map(tuple, ingest_flight_records(spark, root).collect()))
    assert got == want


def test_replayed_batch_adds_nothing(spark, scratch_dir):
    root = data_root("odd")
    raw = spark.read.parquet(os.path.join(root, "flight_records.parquet"))
    landing, target, ckpt = (os.path.join(scratch_dir, name) for name in ("feed", "flights", "ckpt"))
    raw.repartition(3).write.parquet(landing)
    fs.upsert_flights(spark, fs.flight_feed(spark, landing, 1), target, f"{scratch_dir}/bad", ckpt)
    before = sorted(map(tuple, fs.read_flight_table(spark, target).collect()))
    # Forget that the last batch was finished, as after a crash: it runs again.
    done = [n for n in os.listdir(f"{ckpt}/clean/commits") if n.isdigit()]
    last = max(done, key=int)
    os.remove(f"{ckpt}/clean/commits/{last}")
    if os.path.exists(f"{ckpt}/clean/commits/.{last}.crc"):
        os.remove(f"{ckpt}/clean/commits/.{last}.crc")
    fs.upsert_flights(spark, fs.flight_feed(spark, landing, 1), target, f"{scratch_dir}/bad", ckpt)
    assert len(done) > 1 and os.path.exists(f"{ckpt}/clean/commits/{last}")
    assert sorted(map(tuple, fs.read_flight_table(spark, target).collect())) == before


def test_files_landed_by_spark_keep_their_keys(spark, scratch_dir, tiny_model):
    keys = ["incoming/a b+c=d.csv", "incoming/x.csv", "incoming/x.txt", "other/y.csv"]
    schema = "file_key string, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sc.LANDED_SCHEMA.fields)
    rows = spark.createDataFrame([(k, *customer(i, f"L{i}", 5 + i, "250")) for k in keys for i in range(3)], schema)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/scores"
    sc.land_files(rows, landing)
    sc.score_arrivals(spark, landing, tiny_model, out, f"{scratch_dir}/ckpt")
    assert sorted((r.file_key, r.line_no) for r in sc.read_scores(spark, out).collect()) == [(k, i) for k in keys[:2] for i in range(3)]
    sc.write_score_files(sc.read_scores(spark, out), f"{scratch_dir}/lines")
    assert spark.read.text(f"{scratch_dir}/lines").where("value between '0' and '1.0'").count() == 6


def test_new_files_get_one_output_each_and_reruns_replace(spark, scratch_dir, tiny_model):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "scores")
    write_csv(f"{landing}/incoming/a.csv", [customer(1, "A1", 5, "250"), customer(2, "A2", 20, "1000")])
    write_csv(f"{landing}/incoming/b.csv", [customer(1, "B1", 7, "350")])
    sc.score_new_files(spark, landing, tiny_model, out, os.path.join(scratch_dir, "ckpt1"))
    folders = sorted(d for d in os.listdir(out) if d.startswith("source_file="))
    assert len(folders) == 2
    write_csv(f"{landing}/incoming/c.csv", [customer(1, "C1", 9, "450")])
    sc.score_new_files(spark, landing, tiny_model, out, os.path.join(scratch_dir, "ckpt1"))
    assert spark.read.parquet(out).count() == 4
    # A fresh checkpoint reprocesses every file: each file's folder is replaced, nothing doubles.
    sc.score_new_files(spark, landing, tiny_model, out, os.path.join(scratch_dir, "ckpt2"))
    rows = spark.read.parquet(out).collect()
    assert sorted((r.file_key, r.line_no) for r in rows) == [
        ("incoming/a.csv", 1), ("incoming/a.csv", 2), ("incoming/b.csv", 1), ("incoming/c.csv", 1)]


def test_clean_and_score_matches_batch(spark, scratch_dir, tiny_model):
    landing = os.path.join(scratch_dir, "landing")
    write_csv(f"{landing}/incoming/a.csv", [customer(1, "A1", 5, "250"), customer(2, "A2", 20, " "),
                                            customer(3, "A3", 2, "-5")])
    cleaning, classifier = tiny_model.stages[0], tiny_model.stages[-1]
    out = os.path.join(scratch_dir, "scores")
    sc.clean_and_score(spark, landing, cleaning, classifier, out, os.path.join(scratch_dir, "ckpt"))
    got = {r.line_no: r for r in sc.read_scores(spark, out).collect()}
    batch = spark.read.schema(sc.LANDED_SCHEMA).option("header", True).csv(f"{landing}/incoming/a.csv")
    want = {r.line_no: r for r in sc.score(tiny_model, batch, ["line_no"]).collect()}
    feats = {r.line_no: r.features for r in cleaning.transform(batch).collect()}
    assert got.keys() == want.keys() == {1, 2, 3}
    for k in (1, 2):
        assert got[k].features == pytest.approx(feats[k])
        assert got[k].probability == pytest.approx(want[k].probability, abs=1e-12)
    assert got[3].features is None and got[3].probability is None  # non-positive charges


def test_each_line_is_scored_once_however_it_is_delivered(spark, scratch_dir, tiny_model):
    """Deliveries come whole, repeated, in parts and late, in several runs; the parts are made up for the test."""
    landing = os.path.join(scratch_dir, "landing")
    lines = [customer(i, f"A{i}", i % 20 + 1, "250" if i % 7 else "-1") for i in range(1, 41)]
    waves = [[("a", lines[:20]), ("b", lines[:5])], [("a", lines[10:30])], [("a", lines), ("b", lines[:5])], [("a", lines[35:]), ("c", lines[:1])]]
    cleaning, classifier = tiny_model.stages
    jobs = {"arrivals": lambda out, ckpt: sc.score_arrivals(spark, landing, tiny_model, out, ckpt, max_files=1),
            "files": lambda out, ckpt: sc.score_new_files(spark, landing, tiny_model, out, ckpt, max_files=1),
            "cleaned": lambda out, ckpt: sc.clean_and_score(spark, landing, cleaning, classifier, out, ckpt)}
    schema = "file_key string, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sc.LANDED_SCHEMA.fields)
    for wave in waves:
        sc.land_files(spark.createDataFrame([(f"incoming/{name}.csv", *row) for name, part in wave for row in part], schema), landing)
        for name, run in jobs.items():
            run(f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-checkpoint")
    want = sorted([("incoming/a.csv", i) for i in range(1, 41)] + [("incoming/b.csv", i) for i in range(1, 6)] + [("incoming/c.csv", 1)])
    found = {}
    for name in jobs:
        rows = spark.read.parquet(f"{scratch_dir}/{name}").collect()
        assert sorted((r.file_key, r.line_no) for r in rows) == want, name
        found[name] = {(r.file_key, r.line_no): r.probability for r in rows}
    assert found["arrivals"] == found["files"] == found["cleaned"]


def test_score_files_hold_their_lines_in_order(spark, scratch_dir):
    rows = [(f"incoming/{name} 1.csv", i, None if i % 5 == 0 else i / 1000) for name, n in (("a", 900), ("b", 1), ("c", 7)) for i in range(n)]
    scores, out = spark.createDataFrame(rows, "file_key string, line_no int, probability double").repartition(7), f"{scratch_dir}/texts"
    sc.write_score_files(scores, out)
    sc.write_score_files(scores.where("file_key like '%c 1%' and line_no < 6"), out)
    for block in ("128m", "200b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        try:
            found = sc.read_score_files(spark, out).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        want = {(key, i + 1, "" if p is None else str(p)) for key, i, p in rows if "c 1" not in key or i < 6}
        assert {(r.file_key, r.position, r.text) for r in found} == want and len(found) == len(want)
    assert all(len([f for f in os.listdir(f"{out}/{d}") if f.startswith("part")]) == 1 for d in os.listdir(out) if d.startswith("file_key"))
