"""Command line: run a refresh cycle or the landing stream.

    python -m skyledger refresh --landing L --warehouse W [--archive A] [--history H]
    python -m skyledger stream  --landing L --warehouse W --checkpoint C [--tracks] [--marts] [--alerts] [--positions] [--every S | --once]

Launched with spark-submit, the session takes its settings from the cluster;
spark.checkpoint.dir must name a folder shared by all executors.  --archive and
--history name existing Parquet tables (raw state vectors, stored trajectory
points) that the warehouse reads in place as its base rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.plans.curation import curate_dates
from skyledger.plans.refresh import refresh_cycle
from skyledger.sources.store import Warehouse
from skyledger.streaming.curated import start_landing_stream
from skyledger.streaming.landing import landed_files, landed_stream


def _bases(spark: SparkSession, args) -> dict:
    bases = {}
    if getattr(args, "archive", None):
        bases["raw"] = spark.read.schema(schemas.RAW).parquet(args.archive)
    if getattr(args, "history", None):
        bases["tracks"] = spark.read.schema(schemas.TRACKS).parquet(args.history)
    return bases


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": f"{args.every} seconds"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="one batch cycle over the landing folder")
    stream = sub.add_parser("stream", help="keep curating landed files as they arrive")
    for p in (refresh, stream):
        p.add_argument("--landing", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--archive")
        p.add_argument("--history")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", type=int, default=600)
    stream.add_argument("--once", action="store_true")
    stream.add_argument("--tracks", action="store_true")
    stream.add_argument("--marts", action="store_true")
    stream.add_argument("--alerts", action="store_true")
    stream.add_argument("--positions", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"skyledger-{args.command}").getOrCreate()
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse, _bases(spark, args))
        refresh_cycle(wh, landed_files(spark, args.landing)).show(truncate=False)
    else:
        wh = Warehouse(spark, args.warehouse, _bases(spark, args))
        if args.archive and wh.read("curated").isEmpty():
            curate_dates(wh)  # once, as the stream only adds the rows that the archive lacks
        query = start_landing_stream(
            landed_stream(spark, args.landing), wh, args.checkpoint,
            tracks=wh if args.tracks else None, marts=args.marts, trigger=_trigger(args), alerts=args.alerts, positions=args.positions,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
