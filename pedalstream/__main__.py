"""Run one job from the command line (for example under spark-submit).

    spark-submit --py-files pedalstream.zip -m pedalstream daily_trip_metrics /data/bikes \
        --output /data/reports/daily --format parquet

Options after ``--set`` are passed to the job, e.g. ``--set length=3600 --set slide=600``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pedalstream.jobs import catalog, run


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pedalstream", description="Run a bike-share feed job.")
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="job option")
    args = parser.parse_args(argv)
    if not args.job or not args.folder:
        print("\n".join(sorted(catalog())))
        return 0
    options = dict(item.split("=", 1) for item in args.set)
    spark = SparkSession.builder.appName(f"pedalstream-{args.job}").getOrCreate()
    result = run(spark, args.job, args.folder, **{k: _value(v) for k, v in options.items()})
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
