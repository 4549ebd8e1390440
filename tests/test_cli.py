import os
import subprocess
import sys

from loom import cli
from loom.plans import flights
from tests.conftest import data_root


def test_cli_lists_and_writes(spark, scratch_dir, capsys):
    cli.main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "departure_delay_stats" in listed and "score_and_merge" in listed
    assert {"run_churn_experiment", "score_arrivals", "upsert_flights"} <= set(listed)
    root = data_root("sf0.01")
    out = os.path.join(scratch_dir, "delays")
    cli.main(["departure_delay_stats", "--root", root, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, flights.departure_delay_stats(spark, root).collect()))
    text = os.path.join(scratch_dir, "delays_text")
    cli.main(["top_model_families", "--root", root, "--out", text, "--format", "text"])
    lines = spark.read.text(text).collect()
    assert len(lines) == 3 and all(r.value.startswith("(") for r in lines)


def test_cli_starts_on_its_own_with_parameters(spark, scratch_dir):
    out = os.path.join(scratch_dir, "delays")
    command = [sys.executable, cli.__file__, "departure_delay_stats", "--root", data_root("sf0.01"), "--out", out, "--year", "2003"]
    done = subprocess.run(command, capture_output=True, text=True, cwd=scratch_dir, timeout=300,
                          env=os.environ | {"SPARK_LOCAL_IP": "127.0.0.1", "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"})
    assert done.returncode == 0, done.stderr[-2000:]
    expected = flights.departure_delay_stats(spark, data_root("sf0.01"), year="2003")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))


def test_cli_rejects_unknown_options(capsys):
    for argv in (["no_such_job"], ["departure_delay_stats", "--root", "x"], ["departure_delay_stats", "--root", "x", "--out", "y", "--colour", "z"]):
        try:
            cli.main(argv)
        except SystemExit as stop:
            assert stop.code == 2
        else:
            raise AssertionError(argv)
