"""Command-line entry: run the jobs against paths on any Spark-readable storage.

    python -m farebox load --source local --dir D --store S
    python -m farebox refresh --trips T --zones Z --store S
    python -m farebox build-marts --trips T --zones Z --store S [--start ..] [--end ..]
    python -m farebox zone-summary --store S --date 2024-01-15 [--borough B] [--top N] [--order-by K]
    python -m farebox monthly-report --store S --month 2024-01

The session comes from ``spark-submit`` or the environment; settings such as
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from farebox.operators.serving import ZONE_SORT_KEYS
from farebox.operators.staging import DEFAULT_END, DEFAULT_START


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farebox")
    sub = p.add_subparsers(dest="command", required=True)

    def source(cmd):
        cmd.add_argument("--trips", required=True, help="trip parquet file, folder or glob")
        cmd.add_argument("--zones", required=True, help="zone lookup CSV or parquet")

    load = sub.add_parser("load", help="replace the raw tables from a local, fixture or cloud source")
    load.add_argument("--source", choices=["local", "fixture", "cloud"], default="local")
    load.add_argument("--dir", help="folder of the local or fixture source")
    load.add_argument("--connection-string", help="cloud storage connection string")
    load.add_argument("--container", help="cloud storage container")
    load.add_argument("--trips-file", default="yellow_tripdata.parquet")
    load.add_argument("--zones-file", default="taxi_zone_lookup.csv")
    load.add_argument("--store", required=True)
    refresh = sub.add_parser("refresh", help="load raw tables, rebuild marts, run and store all checks")
    source(refresh)
    build = sub.add_parser("build-marts", help="rebuild and store the four marts")
    source(build)
    for cmd in (refresh, build):
        cmd.add_argument("--store", required=True)
        cmd.add_argument("--start", default=DEFAULT_START)
        cmd.add_argument("--end", default=DEFAULT_END)

    zs = sub.add_parser("zone-summary", help="top pickup zones of a date from the stored marts")
    zs.add_argument("--store", required=True)
    zs.add_argument("--date", required=True)
    zs.add_argument("--borough")
    zs.add_argument("--top", type=int, default=10)
    zs.add_argument("--order-by", default="total_trips", choices=ZONE_SORT_KEYS)

    mr = sub.add_parser("monthly-report", help="the four monthly report tables from the stored marts")
    mr.add_argument("--store", required=True)
    mr.add_argument("--month", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv``, run the command and return the exit status."""
    args = _parser().parse_args(argv)
    from farebox.operators import serving
    from farebox.plans import jobs
    from farebox.session import build_session
    from farebox.sources import readers, store

    spark = build_session()
    if args.command == "load":
        settings = {
            "local_dir": args.dir,
            "fixture_dir": args.dir,
            "connection_string": args.connection_string,
            "container": args.container,
        }
        trips_uri, zones_uri = readers.resolve_source(spark, args.source, settings, args.trips_file, args.zones_file)
        trips, zones = readers.read_trips(spark, trips_uri), readers.read_zones(spark, zones_uri)
        store.load_raw(spark, trips, zones, args.store).show(truncate=False)
    elif args.command == "refresh":
        jobs.refresh_and_test(spark, args.trips, args.zones, args.store, args.start, args.end).show(100, truncate=False)
    elif args.command == "build-marts":
        trips, zones = readers.read_trips(spark, args.trips), readers.read_zones(spark, args.zones)
        jobs.build_marts(spark, trips, zones, args.store, args.start, args.end).show(truncate=False)
    elif args.command == "zone-summary":
        summary = store.read_marts(spark, args.store, ["mart_trip_summary"])["mart_trip_summary"]
        rows = serving.zone_summary(summary, args.date, args.borough, args.top, args.order_by)
        if rows.isEmpty():
            print(f"No trips on {args.date}.")
        else:
            rows.show(args.top, truncate=False)
    elif args.command == "monthly-report":
        m = store.read_marts(spark, args.store)
        report = jobs.monthly_report(m["mart_daily_kpis"], m["mart_trip_summary"], m["mart_hourly_patterns"], args.month)
        for name in ("kpis", "trend", "top_zones", "hourly"):
            print(name)
            getattr(report, name).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
