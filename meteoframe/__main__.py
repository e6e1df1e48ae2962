"""Command line: ``python -m meteoframe <command> ...``.

Commands:

* ``ingest`` -- plan, fetch and land one hourly run (optionally for a given
  date range, as a backfill).
* ``refresh`` -- the transform run into a warehouse folder.
* ``check`` -- all data checks on a folder of landed tables.
* ``stream`` -- run one streaming job over the files that arrived since its
  last run.

``refresh`` and ``check`` end with status 1 if a data check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from meteoframe.plans import ingest, jobs, quality
from meteoframe.sources import schemas, tables
from meteoframe.sources.sinks import layer_namespace
from meteoframe.streaming import aggregates, feeds, hubs, landing, trends
from meteoframe.streaming import fact as stream_fact

STREAMS = {
    "raw_change_feed": feeds.raw_change_feed,
    "city_stats": aggregates.stream_city_stats,
    "daily_stats": aggregates.stream_daily_stats,
    "quality_counts": aggregates.stream_quality_counts,
    "new_hub_cities": hubs.stream_new_hub_cities,
    "raw_to_fact": stream_fact.stream_raw_to_fact,
    "weather_trends": trends.stream_weather_trends,
    "land_payloads": landing.stream_land_payloads,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoframe")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="one hourly ingest run")
    p.add_argument("--locations", required=True, help="Parquet table of configured places")
    p.add_argument("--landing", required=True, help="folder for raw_weather, failed_requests and replies")
    p.add_argument("--start-date")
    p.add_argument("--end-date")

    p = sub.add_parser("refresh", help="transform run into a warehouse folder")
    p.add_argument("--source", required=True, help="folder of landed tables")
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("check", help="run all data checks")
    p.add_argument("--source", required=True, help="folder of landed tables")

    p = sub.add_parser("stream", help="run one streaming job over new files")
    p.add_argument("job", choices=sorted(STREAMS))
    p.add_argument("--source", required=True)
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"meteoframe-{args.command}").getOrCreate()
    checks = None
    if args.command == "ingest":
        places = tables.load_seed(spark, args.locations, schemas.LOCATIONS)
        report = ingest.ingest_run(
            spark, places, f"{args.landing}/raw_weather", f"{args.landing}/failed_requests",
            f"{args.landing}/replies", start=args.start_date, end=args.end_date,
        )
    elif args.command == "refresh":
        report = jobs.refresh(spark, args.source, args.warehouse)
        checks = spark.read.parquet(f"{args.warehouse}/{layer_namespace('quality')}/quality_report")
    elif args.command == "check":
        report = checks = quality.quality_report(spark, args.source)
    else:
        report = STREAMS[args.job](spark, args.source, args.output)
    report.show(truncate=False)
    return 0 if checks is None else quality.totals(checks).first()["exit_status"]


if __name__ == "__main__":
    sys.exit(main())
