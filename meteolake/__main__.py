"""Command line: run the layer jobs, e.g. with spark-submit.

    spark-submit --py-files meteolake.zip -m meteolake raw-to-gold \
        --landing s3://bucket/landing/ --root s3://bucket/layers
    python -m meteolake rebuild-month --root /data/layers --year 2022 --month 6

Paths are folders: the landing tree of yearly ZIP archives, and a root under
which the raw (bronze/), cleaned (silver/) and daily (gold/) layers live.
"""

from __future__ import annotations

import argparse
import json
import logging

from meteolake import profile as P
from meteolake.plans import jobs
from meteolake.session import session
from meteolake.sources.archives import read_landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteolake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("raw-to-bronze", "raw-to-gold"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--first-year", type=int, default=P.recent_years()[0])
        p.add_argument("--last-year", type=int, default=P.recent_years()[1])
    for name in ("bronze-to-silver", "silver-to-gold"):
        sub.add_parser(name).add_argument("--root", required=True)
    p = sub.add_parser("rebuild-month")
    p.add_argument("--root", required=True)
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--month", type=int, required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = session("meteolake")
    root = args.root.rstrip("/")
    bronze, silver, gold = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    result: object = None
    if args.command in ("raw-to-bronze", "raw-to-gold"):
        years = (args.first_year, args.last_year)
        landing = read_landing(spark, args.landing)
        if args.command == "raw-to-bronze":
            result = jobs.raw_to_bronze(landing, bronze, years)
        else:
            jobs.raw_to_gold(spark, landing, root, years)
    elif args.command == "bronze-to-silver":
        result = jobs.bronze_to_silver_job(jobs.read_bronze(spark, bronze), silver,
                                           order_cols=jobs.READ_ORDER)
    elif args.command == "silver-to-gold":
        jobs.silver_to_gold_job(jobs.read_silver(spark, silver), gold)
    else:
        jobs.rebuild_gold_month(spark, silver, gold, args.year, args.month)
    if result is not None:
        print(json.dumps(result))


if __name__ == "__main__":
    main()
