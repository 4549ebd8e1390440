import os
import subprocess
import sys
import textwrap

from tests.conftest import data_root


def test_checkpointing_jobs_run_in_a_session_without_a_checkpoint_folder(tmp_path):
    # A fresh Spark application that names no checkpoint folder, as a plain
    # spark-submit would: jobs must resolve a shared folder themselves.
    script = textwrap.dedent(f"""
        from pyspark.sql import SparkSession
        from loom.plans import churn, forecasting
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.sql.warehouse.dir", {str(tmp_path / "warehouse")!r})
                 .config("spark.ui.enabled", "false").getOrCreate())
        assert spark.sparkContext.getCheckpointDir() is None
        print(churn.prepare_churn(spark, {data_root("sf0.001")!r}).count())
        print(forecasting.forecast_experiment(spark, {data_root("sf0.001")!r}).count())
        spark.stop()
    """)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tmp_path / "conf"  # no spark-defaults: the application names no checkpoint folder
    conf_dir.mkdir()
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]),
               SPARK_CONF_DIR=str(conf_dir))
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600,
                          cwd=str(tmp_path), env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    assert (tmp_path / "warehouse" / "_loom_checkpoints").exists()
