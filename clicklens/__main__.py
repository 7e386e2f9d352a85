"""Run one report from the command line.

    python -m clicklens --list
    python -m clicklens top_categories /data/shop            # print the result
    python -m clicklens top_categories /data/shop --out /data/reports/top_categories

A report name is the name of a ``<name>_job(spark, tables_dir)`` function of a
``clicklens.plans`` module. With ``--out`` the result is written as Parquet (replacing
earlier output there); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

from clicklens import plans
from clicklens.session import build_session


def report_jobs() -> dict[str, Callable]:
    """Every ``*_job`` function of the plan modules, by report name."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name.endswith("_sql") or info.name == "common":
            continue
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clicklens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    jobs = report_jobs()
    if args.list or not args.report:
        print("\n".join(sorted(jobs)))
        return
    if args.report not in jobs or not args.tables_dir:
        parser.error(f"unknown report {args.report!r} or missing tables_dir; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.report](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
