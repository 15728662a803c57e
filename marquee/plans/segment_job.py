"""Command-line entry point of the segment job, for ``spark-submit``.

Reads the two visit feeds and the ranked catalog (either delivered text files
or landed-line tables), matches venue names within each city and state,
overwrites one CSV folder per segment under the output root, and prints each
segment's device count.  The session, its master and its storage settings
come from ``spark-submit``.

Examples::

    zip -r marquee.zip marquee
    spark-submit --py-files marquee.zip marquee/plans/segment_job.py --text \\
        --feed-a 's3a://bucket/partner_a/*/*.tsv.gz' --feed-b 's3a://bucket/partner_b/*/*.csv.gz' \\
        --catalog s3a://bucket/theaters.txt --out s3a://bucket/segments

    python -m marquee.plans.segment_job --landed /data/landed --out /data/segments \\
        --bounds 99 249 --threshold 0.2 --rule venue

    python -m marquee.plans.segment_job --landed /data/landed --out /data/week --anchor 2025-08-15

With ``--anchor`` it delivers one week instead: for each segment, the devices to add, keep and
remove, comparing the seven days before that date with the seven days before those.  With
``--new-catalog`` it delivers the devices to add and remove when that catalog replaces the old one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from marquee.operators.joins import released_join_sides
from marquee.plans.deliveries import (
    CATALOG_ACTIONS,
    catalog_changes,
    deliver_actions,
    weekly_changes,
)
from marquee.plans.reports import run_segment_export
from marquee.plans.venue_matching import MatchParams, VenueMatching
from marquee.sources.lines import read_text_lines


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--landed", help="folder with the landed-line tables (parquet)")
    src.add_argument("--text", action="store_true", help="read delivered text files")
    p.add_argument("--feed-a", help="partner A files (tab-separated, plain or gzip; globs)")
    p.add_argument("--feed-b", help="partner B files (pipe-separated, plain or gzip; globs)")
    p.add_argument("--catalog", help="ranked theater catalog text file")
    p.add_argument("--out", required=True, help="output root; one folder per segment")
    p.add_argument("--bounds", nargs=2, type=int, default=[99, 249], metavar=("LOW", "HIGH"))
    p.add_argument("--threshold", type=float, default=0.2)
    p.add_argument("--rule", choices=["name", "venue"], default="name")
    p.add_argument("--one-per-block", action="store_true")
    p.add_argument("--multi-file", action="store_true", help="let large segments use many files")
    p.add_argument("--anchor", type=dt.date.fromisoformat, help="deliver the week before this date")
    p.add_argument("--new-catalog", help="deliver what this catalog file changes in the segments")
    args = p.parse_args(argv)
    if args.anchor and args.new_catalog:
        p.error("--anchor and --new-catalog are different deliveries")
    if (args.anchor or args.new_catalog) and (args.rule != "name" or args.multi_file):
        p.error("changes are found by name and written as one file a list")
    if args.text and not (args.feed_a and args.feed_b and args.catalog):
        p.error("--text needs --feed-a, --feed-b and --catalog")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("theater-segments").getOrCreate()
    params = MatchParams(
        bounds=tuple(args.bounds), threshold=args.threshold, one_per_block=args.one_per_block
    )
    if args.text:
        job = VenueMatching.from_text(spark, args.feed_a, args.feed_b, args.catalog, params)
    else:
        job = VenueMatching.from_landed(spark, args.landed, params)
    with released_join_sides():
        if args.anchor:
            sizes = deliver_actions(weekly_changes(job, args.anchor), args.out)
        elif args.new_catalog:
            new_catalog = read_text_lines(spark, args.new_catalog, numbered=True)
            sizes = deliver_actions(catalog_changes(job, new_catalog), args.out, CATALOG_ACTIONS)
        else:
            sizes = run_segment_export(job, args.out, args.rule, single_file=not args.multi_file)
        for row in sizes.collect():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
