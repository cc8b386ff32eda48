"""Runs one job over a folder of tables and writes its result as Parquet.

    python -m ratingforge <job> <table folder> <output path> [--master local[8]]

The session reads ``spark.checkpoint.dir`` from the usual Spark settings;
set it to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from ratingforge.plans import crawl, export, parse, reports, increments, stored, train
from ratingforge.session import build_session
from ratingforge.streaming import jobs as streams

MODULES = (crawl, reports, parse, increments, stored, train, export, streams)


def _arguments(job: Callable) -> tuple[list[str], list[str]]:
    """Names of all arguments, and of those without a default."""
    given = inspect.signature(job).parameters
    return list(given), [name for name, p in given.items() if p.default is p.empty]


def find_jobs() -> dict[str, Callable]:
    """Every public function over (spark, folder) of the job modules; ``run_x`` of the streams is ``stream_x``."""
    found = {}
    for module in MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            names, needed = _arguments(job)
            if job.__module__ == module.__name__ and names[:2] == needed == ["spark", "folder"]:
                found[name.replace("run_", "stream_", 1) if module is streams else name] = job
    return {name: job for name, job in found.items() if not name.startswith("_")}


def main() -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="ratingforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where the result is written as Parquet (replaced)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    jobs[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
