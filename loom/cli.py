"""Run one job by name, with any of its parameters.

    python loom/cli.py --list
    spark-submit loom/cli.py departure_delay_stats --root /data/tables --out /data/delays --year 2005
    spark-submit loom/cli.py run_churn_experiment --root /data/tables --out /data/churn
    spark-submit loom/cli.py score_arrivals --landing /data/landing --model /data/churn/model --out /data/scores --checkpoint /data/state

Jobs are the public functions of ``loom.plans`` and ``loom.streaming``; their arguments are options
of the same name. The result of a query goes to ``--out`` as Parquet (or ``--format csv|json|text``), replacing
earlier output; jobs with an ``out`` of their own write there themselves. Tables and saved models
are given by their paths.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from pathlib import Path
from typing import Any, get_type_hints

if not __package__:  # started by its path: the package is not on the search path yet
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loom.plans import churn, drift, enrichment, flights, forecasting, punctuality, responses, review, sales, scoring
from loom.sources.sinks import tuple_lines
from loom.streaming import flights as flight_streams
from loom.streaming import scoring as scoring_streams


def catalog() -> dict[str, Callable]:
    """Every public function of the plans and streams that starts from tables or files."""
    found = {}
    for module in (scoring_streams, flight_streams, churn, drift, enrichment, flights, forecasting, punctuality,
                   responses, review, sales, scoring):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            inputs = list(inspect.signature(function).parameters)[:2]
            if function.__module__ == module.__name__ and name[0] != "_" and inputs in (
                    ["spark", "root"], ["spark", "landing"], ["spark", "feed"], ["spark", "export"]):
                found[name.removesuffix("_query")] = function
    return found


def convert(spark: SparkSession, name: str, kind: Any, text: str) -> Any:
    """The value of an option for a parameter of type ``kind``."""
    if name == "feed":
        return flight_streams.flight_feed(spark, text)
    if kind is PipelineModel:
        return PipelineModel.load(text)
    if kind is DataFrame:
        return spark.read.parquet(text)
    if kind is bool:
        return text.lower() in ("true", "yes", "1")
    for number in (int, float):
        if kind is number or kind == number | None:
            return number(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"])
    parser.add_argument("--list", action="store_true")
    args, rest = parser.parse_known_args(argv)
    jobs = catalog()
    if args.list or not args.job:
        print("\n".join(f"{name} {' '.join('--' + p for p in list(inspect.signature(f).parameters)[1:])}" for name, f in sorted(jobs.items())))
        return
    if args.job not in jobs:
        parser.error(f"no job named {args.job}; --list shows them all")
    if len(rest) % 2 or not all(x.startswith("--") for x in rest[::2]):
        parser.error("every option needs a value")
    options = {name[2:].replace("-", "_"): value for name, value in zip(rest[::2], rest[1::2])}
    job, parameters = jobs[args.job], inspect.signature(jobs[args.job]).parameters
    out = options.pop("out", None) if "out" not in parameters else options.get("out")
    missing = [p for p, x in parameters.items() if x.default is x.empty and p != "spark" and p not in options]
    unknown = [p for p in options if p not in parameters]
    if missing or unknown or not out and "target" not in parameters:
        parser.error(f"missing: {missing or ['out']}" if not unknown else f"{args.job} has no {unknown}")
    kinds = get_type_hints(job)
    spark = SparkSession.builder.appName(f"loom-{args.job}").getOrCreate()
    result = job(spark, **{p: convert(spark, p, kinds.get(p, str), text) for p, text in options.items()})
    if "out" in parameters or not isinstance(result, DataFrame):
        return
    if args.format == "text":
        tuple_lines(result).write.mode("overwrite").text(out)
    else:
        result.write.mode("overwrite").format(args.format).option("header", True).save(out)


if __name__ == "__main__":
    main()
