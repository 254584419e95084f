"""Command-line entry for the ingest jobs.

    python -m logbeam.plans.cli overwrite ROOT TARGET START END [--max-records N]
    python -m logbeam.plans.cli append ROOT TABLE START END
    python -m logbeam.plans.cli overwrite-dates ROOT TARGET START END [--margin-days N]
    python -m logbeam.plans.cli compact SOURCE DEST [--max-files N]

``overwrite`` loads the raw day folders ``ROOT/yy-MM-dd`` for the ISO
dates in ``[START, END)`` (one day if equal) into the partitioned dataset
at ``TARGET``, replacing only the date-hour partitions the run holds.
``append`` adds the same rows to the existing catalog table ``TABLE``.
``overwrite-dates`` loads the request dates ``[START, END)`` instead, reading
a margin of day folders on each side so late lines are kept.
``compact`` rewrites the log dataset at ``SOURCE`` into year, month and day
partitions at ``DEST`` (which must not exist), files in time order.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logbeam.plans import ingest
from logbeam.plans.sinks import DEFAULT_MAX_RECORDS, compact_dataset


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logbeam-repack", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="mode", required=True)
    over = sub.add_parser("overwrite", help="replace the date-hour partitions of the range")
    over.add_argument("root")
    over.add_argument("target")
    over.add_argument("start")
    over.add_argument("end")
    over.add_argument("--max-records", type=int, default=DEFAULT_MAX_RECORDS)
    app = sub.add_parser("append", help="append the range to an existing catalog table")
    app.add_argument("root")
    app.add_argument("table")
    app.add_argument("start")
    app.add_argument("end")
    dates = sub.add_parser("overwrite-dates", help="replace the request dates of the range, keeping late lines")
    dates.add_argument("root")
    dates.add_argument("target")
    dates.add_argument("start")
    dates.add_argument("end")
    dates.add_argument("--margin-days", type=int, default=1)
    dates.add_argument("--max-records", type=int, default=DEFAULT_MAX_RECORDS)
    comp = sub.add_parser("compact", help="rewrite a log dataset into day partitions")
    comp.add_argument("source")
    comp.add_argument("dest")
    comp.add_argument("--max-files", type=int, default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logbeam-repack-{args.mode}").getOrCreate()
    if args.mode == "overwrite":
        ingest.repack_overwrite(spark, args.root, args.target, args.start, args.end, args.max_records)
    elif args.mode == "append":
        ingest.repack_append(spark, args.root, args.table, args.start, args.end)
    elif args.mode == "overwrite-dates":
        spill = ingest.repack_by_request_date(
            spark, args.root, args.target, args.start, args.end, args.margin_days, args.max_records
        )
        for row in spill.orderBy("requestdate").collect():
            print(f"{row.requestdate}: {row.lines} lines of other dates in these folders")
    else:
        compact_dataset(spark, args.source, args.dest, args.max_files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
