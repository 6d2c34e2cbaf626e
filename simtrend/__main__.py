"""Run one job and save its result as Parquet.

    python -m simtrend books.term_counts /data/tables /data/out/term_counts
    spark-submit --py-files simtrend.zip simtrend/__main__.py search.similarity_join /data/tables /data/out/pairs t=0.9

JOB is ``<module>.<function>`` of ``simtrend.plans`` or ``simtrend.streaming``.
Extra ``name=value`` arguments are passed to the job as keyword parameters
(converted to the parameter's type). The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from typing import get_args

from pyspark.sql import SparkSession

PACKAGES = ("simtrend.plans", "simtrend.streaming")


def resolve(job: str):
    module, _, name = job.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {job!r}; use <module>.<function>, e.g. books.term_counts")


def parameters(fn, given: list[str]) -> dict:
    """``name=value`` arguments, each converted to the type that the job declares for it."""
    declared = inspect.signature(fn, eval_str=True).parameters
    values = {}
    for name, text in (item.split("=", 1) for item in given):
        if name not in declared:
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        kinds = get_args(declared[name].annotation) or (declared[name].annotation,)
        cast = next((k for k in (int, float) if k in kinds), str)
        values[name] = text.lower() in ("1", "true", "yes") if bool in kinds else cast(text)
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="simtrend", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding the <table>.parquet files")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    params = parameters(fn, args.params)
    spark = SparkSession.builder.appName(f"simtrend {args.job}").getOrCreate()
    fn(spark, args.tables, **params).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
