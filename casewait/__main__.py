"""Run one job from the command line.

    python -m casewait JOB TABLES_DIR [key=value ...] [--out PATH] [--show N]

JOB is any job in ``casewait.plans`` (for example ``form_history`` or
``daily_collection``); ``key=value`` pairs become its keyword parameters
(``actors`` takes a comma-separated list). With ``--out`` the result is
written as Parquet to a new folder; otherwise up to ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from casewait.plans import catalog_jobs, collection_jobs, order_jobs, reports, streaming_jobs
from casewait.session import apply_recommended_conf

MODULES = (reports, collection_jobs, catalog_jobs, order_jobs, streaming_jobs)


def jobs() -> dict:
    """Every runnable job by name: public functions taking (spark, tables_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value.split(",") if key == "actors" else (None if value == "" else value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m casewait", description="Run one casewait job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="keyword parameters as key=value")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"casewait-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    df = jobs()[args.job](spark, args.tables_dir, **_params(args.params))
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
