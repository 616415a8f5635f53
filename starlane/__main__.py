"""Run one job from the command line.

    python -m starlane arrival_summary /data/raw --show 20
    python -m starlane build_warehouse /data/raw --output /lake/reports/build

Without ``--output`` the result is printed; with it the result is written as
Parquet (overwriting that folder). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starlane import jobs


def job_names() -> list[str]:
    """Public functions of ``starlane.jobs`` that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") \
                and params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starlane", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names)}) and a data folder")
    from starlane.session import build_session
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
