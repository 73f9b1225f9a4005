"""Run one job from the command line.

    python -m nextoffer recommendations.next_purchase_recommendations /data/extracts \
        --out /data/exports/recommendations --format csv

The job is named by its module and function under ``nextoffer.plans``; its
result is shown, or exported with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from nextoffer.sources.tables import export_table


def resolve(job: str):
    """The plan function ``<module>.<function>`` of ``nextoffer.plans``."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, e.g. quality.source_validation")
    fn = getattr(importlib.import_module(f"nextoffer.plans.{module}"), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="nextoffer", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", help="<module>.<function> under nextoffer.plans")
    ap.add_argument("source_dir", help="folder holding the source extracts")
    ap.add_argument("--out", help="export the result to this path")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--show", type=int, default=20, help="rows to print when not exporting")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"nextoffer {args.job}").getOrCreate()
    df = resolve(args.job)(spark, args.source_dir)
    if args.out:
        export_table(df, args.out, args.format)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
