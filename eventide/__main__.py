"""Run one job from the command line and write its result as Parquet.

    python -m eventide clickstream.buys_per_hour /data/shop /data/out/buys_per_hour

The job is named as ``<module in eventide.plans or eventide.streaming>.<function>``; it
reads the tables in the given folder and its result is written to the output folder, which
must not exist yet. The session comes from ``spark-submit`` or, locally, from
``build_session``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from eventide.session import build_session, prepare


def _job(name: str):
    module, _, func = name.rpartition(".")
    for package in ("eventide.plans", "eventide.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), func)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run one eventide job.")
    parser.add_argument("job", help="module.function, for example clickstream.buys_per_hour")
    parser.add_argument("base", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="output folder for the result (Parquet)")
    parser.add_argument("--local", default=None, help="run on a local session, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.local) if args.local else prepare(SparkSession.builder.getOrCreate())
    _job(args.job)(spark, args.base).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
