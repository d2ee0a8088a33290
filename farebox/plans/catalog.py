"""Every job of the library as a function of (spark, data_dir).

``data_dir`` holds the input tables as parquet: ``trip_records``,
``zone_lookup`` and ``issue_exports``. Each function reads them, runs the
job with its default parameters (the January 2024 pickup period) and returns
a DataFrame. Jobs that store tables write under the session's store root
(``farebox.store.dir``, else the warehouse folder), in a folder dedicated to
``data_dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import ntz, parse_month
from farebox.operators import audit, demand
from farebox.operators import digests as D
from farebox.operators import marts as M
from farebox.operators import movement, percentiles
from farebox.operators import quality as Q
from farebox.operators import serving as S
from farebox.operators import threads as T
from farebox.operators.enrich import enrich_trips as _enrich
from farebox.operators.enrich import trip_measures
from farebox.operators.staging import DEFAULT_END, DEFAULT_START, narrow_period
from farebox.operators.staging import rejected_trip_counts as _rejected
from farebox.operators.staging import stage_trips as _stage_trips
from farebox.operators.staging import stage_zones as _stage_zones
from farebox.plans import deliveries, jobs
from farebox.sources import readers, store
from farebox.streaming.daily_kpis import run_daily_kpis_stream, run_trip_summary_stream, stream_names


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip records of ``data_dir``, every column as the file carries it."""
    return readers.read_trips(spark, _path(data_dir, "trip_records"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of ``data_dir`` with the declared zone schema."""
    return readers.read_zones(spark, _path(data_dir, "zone_lookup"))


def issue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported issue snapshots of ``data_dir``."""
    return readers.read_issue_exports(spark, _path(data_dir, "issue_exports"))


def _store(spark: SparkSession, data_dir: str) -> str:
    return store.scoped_root(spark, data_dir)


# Raw layer and builds -------------------------------------------------------


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw trip and zone tables with copies of the inputs; row counts."""
    return store.load_raw(spark, trips(spark, data_dir), zones(spark, data_dir), _store(spark, data_dir))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the trip and zone inputs, as a load reports them."""
    return store.raw_row_counts({"yellow_trips": trips(spark, data_dir), "taxi_zones": zones(spark, data_dir)})


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the four marts; one row count per mart."""
    return jobs.build_marts(spark, trips(spark, data_dir), zones(spark, data_dir), _store(spark, data_dir))


def mart_incremental_refresh_on(spark: SparkSession, data_dir: str, delivery_date: str) -> DataFrame:
    """Build the marts from all trips that ended before ``delivery_date``, then add that
    date's delivery; its trip dates with their trips added and their new totals."""
    raw_trips, raw_zones, target = trips(spark, data_dir), zones(spark, data_dir), _store(spark, data_dir)
    earlier = raw_trips.where(F.col("tpep_dropoff_datetime") < ntz(f"{delivery_date} 00:00:00"))
    deliveries.start_marts(spark, earlier, raw_zones, target)
    return deliveries.add_delivery(spark, raw_trips, raw_zones, target, delivery_date)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivery of 2024-01-15 to marts of all earlier ones."""
    return mart_incremental_refresh_on(spark, data_dir, "2024-01-15")


# Staging and enrichment -----------------------------------------------------


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup under standard column names, nothing filtered."""
    return _stage_zones(zones(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the default period, renamed, with minute durations, minus invalid and implausible rows."""
    return _stage_trips(trips(spark, data_dir))


def rejected_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw trips each staging rule group removes, plus the kept count."""
    return _rejected(trips(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with zone names, time grains, payment method, tip rate, speed and airport flag."""
    return _enrich(stage_trips(spark, data_dir), stage_zones(spark, data_dir))


# Marts ----------------------------------------------------------------------


def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored partials from which every mart follows, so that a job that needs
    several marts scans the trips once."""
    return store.cut_lineage(M.trip_rollup(stage_trips(spark, data_dir), stage_zones(spark, data_dir)))


def mart_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and pickup zone: trips, rounded means and revenue."""
    return M.mart_trip_summary(M.by_pickup_zone(stage_trips(spark, data_dir), stage_zones(spark, data_dir), ["trip_date"]))


def mart_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: trips, revenue, tips, mean fare, duration and tip rate, airport share."""
    return M.mart_daily_kpis(enrich_trips(spark, data_dir))


def weekday_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and weekday: how many dates have at least one trip."""
    return M.weekday_occurrences(trip_measures(stage_trips(spark, data_dir)))


def mart_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, weekday and hour: trips, trips per observed date, mean fare and tip rate."""
    return M.mart_hourly_patterns(trip_measures(stage_trips(spark, data_dir)))


def mart_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, payment method and hour: trips, mean tip and tip rate, share of the borough-hour."""
    keys = ["payment_method", "pickup_hour"]
    return M.mart_payment_mix(M.by_pickup_zone(stage_trips(spark, data_dir), stage_zones(spark, data_dir), keys))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup and dropoff zone: trips, usual and slow travel times, mean fare and revenue."""
    return movement.zone_flows(stage_trips(spark, data_dir), stage_zones(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the most trips under way at once, and their mean number."""
    return movement.trips_in_progress(stage_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per zone and hour in the week after the period."""
    return demand.demand_forecast(stage_trips(spark, data_dir), stage_zones(spark, data_dir))


def near_repeat_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records that nearly repeat an earlier one, within a minute and a dollar."""
    return audit.near_repeat_trips(stage_trips(spark, data_dir))


def unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged far more or less than their borough's fares for such miles and minutes."""
    return audit.unusual_fares(enrich_trips(spark, data_dir))


def fleet_chaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and zone: cabs that start and end there in a plan with the fewest cabs."""
    return movement.fleet_plan(stage_trips(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone hours of the first quarter of 2024 with far more or fewer pickups than usual."""
    period = ("2024-01-01 00:00:00", "2024-04-01 00:00:00")
    return demand.demand_anomalies(_stage_trips(trips(spark, data_dir), *period), *period)


def period_percentiles_on(spark: SparkSession, data_dir: str, first: str, last: str) -> DataFrame:
    """Sketch every date of the default period, then answer one range from the sketches."""
    path = store.table_path(_store(spark, data_dir), "percentiles", "daily")
    percentiles.store_sketches(enrich_trips(spark, data_dir), path)
    return percentiles.period_percentiles(spark, path, first, last)


def period_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile fares and durations per borough in January 2024."""
    return period_percentiles_on(spark, data_dir, "2024-01-01", "2024-01-31")


# Serving --------------------------------------------------------------------


def _summary_of_dates(spark: SparkSession, data_dir: str, lo: str, hi: str) -> DataFrame:
    """mart_trip_summary rows of dates in [lo, hi) only, staging just those pickups."""
    start, end = narrow_period(DEFAULT_START, DEFAULT_END, lo, hi)
    staged = _stage_trips(trips(spark, data_dir), start, end)
    return M.mart_trip_summary(M.by_pickup_zone(staged, stage_zones(spark, data_dir), ["trip_date"]))


def _day(date: str) -> tuple[str, str]:
    d = dt.date.fromisoformat(date)
    return f"{d} 00:00:00", f"{d + dt.timedelta(days=1)} 00:00:00"


def _month(month: str) -> tuple[str, str]:
    first, following = parse_month(month)
    return f"{first} 00:00:00", f"{following} 00:00:00"


def _daily_of_month(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    start, end = narrow_period(DEFAULT_START, DEFAULT_END, *_month(month))
    staged = _stage_trips(trips(spark, data_dir), start, end)
    return M.mart_daily_kpis(_enrich(staged, stage_zones(spark, data_dir)))


def zone_summary_on(
    spark: SparkSession,
    data_dir: str,
    date: str = S.DEFAULT_DATE,
    borough: str | None = None,
    top: int = 10,
    order_by: str = "total_trips",
) -> DataFrame:
    """Top pickup zones of one date, staging only that date's pickups."""
    if order_by not in S.ZONE_SORT_KEYS:
        raise ValueError(f"order_by must be one of {', '.join(S.ZONE_SORT_KEYS)}; got {order_by!r}")
    return S.zone_summary(_summary_of_dates(spark, data_dir, *_day(date)), date, borough, top, order_by)


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of 2024-01-01."""
    return zone_summary_on(spark, data_dir)


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of 2024-01-01, without the date column."""
    return S.busiest_zones(_summary_of_dates(spark, data_dir, *_day(S.DEFAULT_DATE)))


def daily_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every date, its ten busiest pickup zones with their rank."""
    return S.daily_top_zones(mart_trip_summary(spark, data_dir))


def explore_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default date depends on the mart's date range, so the summary is
    written once and both the range and the rows are read from it."""
    return S.explore_zones(store.cut_lineage(mart_trip_summary(spark, data_dir)))


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the most revenue over all dates, equal names merged."""
    return S.top_zones_by_revenue(mart_trip_summary(spark, data_dir))


def month_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the most revenue in January 2024."""
    return S.month_top_zones(_summary_of_dates(spark, data_dir, *_month(S.DEFAULT_MONTH)))


def monthly_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, its ten top zones by revenue with their rank."""
    return S.monthly_top_zones(mart_trip_summary(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of the daily mart."""
    return S.date_bounds(mart_daily_kpis(spark, data_dir))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup boroughs of the summary mart, sorted, NULL last."""
    return S.distinct_boroughs(mart_trip_summary(spark, data_dir))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months of the hourly mart, sorted."""
    return S.distinct_months(mart_hourly_patterns(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over every date: trips, revenue, tips, trip-weighted fare and duration."""
    return S.overall_kpis(mart_daily_kpis(spark, data_dir))


def month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of January 2024 from the daily mart."""
    return S.month_kpis(_daily_of_month(spark, data_dir, S.DEFAULT_MONTH))


def monthly_kpis_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every month at once."""
    return S.monthly_kpis_all(mart_daily_kpis(spark, data_dir))


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup borough with its share, largest first."""
    return S.borough_revenue(mart_trip_summary(spark, data_dir))


def airport_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and non-airport trips rebuilt from daily trips and rounded shares."""
    return S.airport_split(mart_daily_kpis(spark, data_dir))


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 trips as a weekday x hour matrix, Monday first."""
    return S.demand_matrix(mart_hourly_patterns(spark, data_dir))


def tip_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 mean tip rate by weekday and hour, Monday first."""
    return S.tip_curve(mart_hourly_patterns(spark, data_dir))


def hourly_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly-pattern row of January 2024."""
    return S.hourly_for_month(mart_hourly_patterns(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily KPI row in date order."""
    return S.daily_series(mart_daily_kpis(spark, data_dir))


def month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue of January 2024 in date order."""
    return S.month_trend(_daily_of_month(spark, data_dir, S.DEFAULT_MONTH))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and payment method: trips, weighted mean tip, share of the borough."""
    return S.payment_mix_by_borough(mart_payment_mix(spark, data_dir))


def payment_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and payment method: trips and share of the hour."""
    return S.payment_mix_by_hour(mart_payment_mix(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January 2024 board-report tables, stacked long; the three marts it
    reads come from one checkpointed rollup of the trips."""
    rollup = _rollup(spark, data_dir)
    report = jobs.monthly_report(
        M.mart_daily_kpis(rollup), M.mart_trip_summary(rollup), M.mart_hourly_patterns(rollup), S.DEFAULT_MONTH
    )
    return jobs.stack_report(report)


# Data quality ---------------------------------------------------------------


def _stages(spark: SparkSession, data_dir: str):
    staged = stage_trips(spark, data_dir)
    zones_staged = stage_zones(spark, data_dir)
    return staged, zones_staged, _enrich(staged, zones_staged)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the enriched columns that must never be NULL."""
    return Q.dq_not_null(enrich_trips(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids listed more than once."""
    return Q.dq_unique(stage_zones(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted lists of eight coded columns, with row counts."""
    staged, zones_staged, enriched = _stages(spark, data_dir)
    rollup = _rollup(spark, data_dir)
    marts = {name: M.MART_BUILDERS[name](rollup) for name in ("mart_payment_mix", "mart_hourly_patterns")}
    return Q.dq_accepted_values(staged, zones_staged, enriched, marts)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trip zone ids without a zone row, per location column."""
    return Q.dq_relationships(stage_trips(spark, data_dir), stage_zones(spark, data_dir))


def dq_filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips that break a staging rule (none when staging is right)."""
    return Q.dq_filter_bounds(stage_trips(spark, data_dir))


def dq_short_trip_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips under two minutes that are longer than three miles."""
    return Q.dq_short_trip_cap(stage_trips(spark, data_dir))


def dq_hour_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips whose pickup hour is missing or outside 0-23."""
    return Q.dq_hour_bounds(enrich_trips(spark, data_dir))


def dq_speed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips of two minutes or more with a speed outside 0-80 mph."""
    return Q.dq_speed_bounds(enrich_trips(spark, data_dir))


def dq_tip_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with a negative tip rate."""
    return Q.dq_tip_not_negative(enrich_trips(spark, data_dir))


def dq_zero_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched zero-minute trips that carry a speed."""
    return Q.dq_zero_duration_speed(enrich_trips(spark, data_dir))


def dq_metrics_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with no trips or non-positive revenue."""
    return Q.dq_metrics_positive(mart_trip_summary(spark, data_dir))


def dq_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows dated outside January 2024."""
    return Q.dq_date_range(mart_trip_summary(spark, data_dir))


def dq_summary_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (date, pickup zone) keys of the summary mart."""
    return Q.dq_summary_grain(mart_trip_summary(spark, data_dir))


def dq_daily_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated dates of the daily mart."""
    return Q.dq_daily_grain(mart_daily_kpis(spark, data_dir))


def dq_hourly_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (month, weekday, hour) keys of the hourly mart."""
    return Q.dq_hourly_grain(mart_hourly_patterns(spark, data_dir))


def dq_payment_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (borough, method, hour) keys of the payment mix mart."""
    return Q.dq_payment_grain(mart_payment_mix(spark, data_dir))


def dq_shares_sum_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough-hours whose rounded payment shares do not add up to one."""
    return Q.dq_shares_sum_to_one(mart_payment_mix(spark, data_dir))


def dq_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row if enrichment changed the number of trips."""
    staged, _, enriched = _stages(spark, data_dir)
    return Q.dq_no_fanout(staged, enriched)


def dq_count_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row if the summary mart's trips differ from the enriched count."""
    return Q.dq_count_reconciles(mart_trip_summary(spark, data_dir), enrich_trips(spark, data_dir))


def dq_revenue_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row if summary revenue and trip revenue differ beyond rounding."""
    return Q.dq_revenue_reconciles(mart_trip_summary(spark, data_dir), enrich_trips(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full check suite; marts come from a checkpointed rollup of the trips."""
    staged, zones_staged, enriched = _stages(spark, data_dir)
    rollup = _rollup(spark, data_dir)
    marts = {name: build(rollup) for name, build in M.MART_BUILDERS.items()}
    return Q.dq_report(staged, zones_staged, enriched, marts)


def refresh_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: load raw tables, rebuild the marts, run every check on the
    stored tables and store the report, which is returned."""
    return jobs.refresh_and_test(
        spark, _path(data_dir, "trip_records"), _path(data_dir, "zone_lookup"), _store(spark, data_dir)
    )


# Issue threads --------------------------------------------------------------


def latest_issue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every export into the stored current-issues table and return it."""
    path = store.table_path(_store(spark, data_dir), "issues", "current")
    return T.merge_issue_exports(spark, path, issue_exports(spark, data_dir))


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each issue held each summary, description, number of
    comments and approval."""
    return T.issue_history(issue_exports(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latest_issue_exports(issue_exports(spark, data_dir))


def _threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.issue_threads(_latest(spark, data_dir))


def explode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered comment rows of each issue's latest export, bodies as plain text."""
    return T.explode_comments(_threads(spark, data_dir))


def flatten_rich_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each issue's description tree."""
    return T.flatten_descriptions(_latest(spark, data_dir))


def comments_before_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue, the comments before its last approval, approvals removed."""
    return T.comments_before_approval(_threads(spark, data_dir))


def thread_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue, the comment transcript and the refinement bullets."""
    return T.thread_digest(_threads(spark, data_dir))


# Digests --------------------------------------------------------------------


def daily_zone_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every date, a text digest of its busiest pickup zones."""
    return D.daily_zone_digest(mart_trip_summary(spark, data_dir))


def _daily_and_summary(spark: SparkSession, data_dir: str):
    """Both marts from one checkpointed rollup, so the trips are scanned once."""
    rollup = _rollup(spark, data_dir)
    return M.mart_daily_kpis(rollup), M.mart_trip_summary(rollup)


def monthly_kpi_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, its headline figures and top revenue zones as text."""
    return D.monthly_kpi_digest(*_daily_and_summary(spark, data_dir))


def overall_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text summary of all dates with the five top revenue zones."""
    return D.overall_digest(*_daily_and_summary(spark, data_dir))


# Streaming ------------------------------------------------------------------


def _run_stream(run: Callable[..., DataFrame], name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    source = f"{data_dir.rstrip('/')}/trip_records*.parquet"
    folder = stream_names(name, source, DEFAULT_START, DEFAULT_END)
    root = _store(spark, data_dir)
    output, checkpoint = (store.table_path(root, "stream", f"{part}{folder}") for part in ("", "_checkpoints/"))
    return run(spark, source, zones(spark, data_dir), output, checkpoint)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs from the trip records consumed as a file stream."""
    return _run_stream(run_daily_kpis_stream, "daily_kpis", spark, data_dir)


def stream_daily_kpis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip summary per date and pickup zone from the trip records consumed as a file stream."""
    return _run_stream(run_trip_summary_stream, "trip_summary", spark, data_dir)
