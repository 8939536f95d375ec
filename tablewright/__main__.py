"""Command-line runner: ``python -m tablewright <job> <folder> [--out PATH] [--show N]``.

``<job>`` is ``<module>.<function>`` from the runnable jobs, for example
``taxi.courses_per_car``, ``photos.likes_comments``, ``audits.foreign_keys`` or
``streaming.hourly_rides_stream``. The result is written as Parquet to
``--out`` or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tablewright.session import build_session

MODULES = {
    "taxi": "tablewright.taxi.queries",
    "photos": "tablewright.photos.queries",
    "audits": "tablewright.audits",
    "streaming": "tablewright.streaming.queries",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. taxi.courses_per_car")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(MODULES[module_name]), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
