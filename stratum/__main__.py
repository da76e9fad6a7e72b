"""Run one job and write its result as Parquet.

    python -m stratum <job> <folder> <output> [--master local[8]]

``<job>`` is a job function name from ``stratum.plans`` or
``stratum.streaming.jobs`` (for example ``revenue_by_store``); ``<folder>``
holds the bronze tables. Jobs that write their own tables use the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from .plans import bootstrap, feed_health, lifecycle, model, refresh, reports, segments, silver
from .session import build_session
from .streaming import jobs as streams

MODULES = (silver, model, reports, feed_health, bootstrap, refresh, lifecycle, segments, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stratum", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"stratum-{args.job}", master=args.master)
    find_job(args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
