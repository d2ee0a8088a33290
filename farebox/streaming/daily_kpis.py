"""Daily trip KPIs, in all or by pickup zone, kept current while trip files arrive.

The stream runs the batch staging and enrichment on each micro-batch and
keeps, per trip date (and zone), the additive partials of the mart (counts and
exact long sums) in Spark's state store. Partials make the result
independent of file order and batch split; rows outside the pickup period
are filtered before they reach the state, however late they arrive, so the
state holds at most one row per date (and zone) and needs no watermark.

The sink rewrites the whole (small) table for every micro-batch, so a
replayed batch after a restart writes the same table again: together with the
query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.enrich import checked_broadcast, enrich_trips, join_pickup_zone, trip_measures
from farebox.operators.marts import mart_daily_kpis, mart_trip_summary, partials
from farebox.operators.staging import DEFAULT_END, DEFAULT_START, stage_trips, stage_zones
from farebox.sources import store


def daily_kpis_of_stream(
    trips_stream: DataFrame, raw_zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """A streaming DataFrame of the daily mart over a stream of raw trips
    (stream-static join with the zone lookup); use complete output mode."""
    enriched = enrich_trips(stage_trips(trips_stream, start, end), stage_zones(raw_zones))
    return mart_daily_kpis(enriched)


def run_daily_kpis_stream(
    spark: SparkSession,
    trips_source: str,
    raw_zones: DataFrame,
    output_path: str,
    checkpoint_path: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    **options: int,
) -> DataFrame:
    """Keep ``output_path`` equal to the daily mart of every trip file consumed so
    far; see ``consume_trips``."""

    def build(trips: DataFrame) -> DataFrame:
        return daily_kpis_of_stream(trips, raw_zones, start, end)

    return consume_trips(spark, trips_source, build, lambda kpis: kpis, output_path, checkpoint_path, **options)


def run_trip_summary_stream(
    spark: SparkSession,
    trips_source: str,
    raw_zones: DataFrame,
    output_path: str,
    checkpoint_path: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    **options: int,
) -> DataFrame:
    """Keep ``output_path`` equal to the trip summary per date and pickup zone of
    every trip file consumed so far; see ``consume_trips``.

    The state holds partials per date and zone id. Names join the finished groups,
    so a renamed zone shows its new name on all dates from the next batch on.
    """
    zones = checked_broadcast(stage_zones(raw_zones))

    def build(trips: DataFrame) -> DataFrame:
        return partials(trip_measures(stage_trips(trips, start, end)), ["trip_date", "pickup_location_id"])

    def finish(groups: DataFrame) -> DataFrame:
        return mart_trip_summary(join_pickup_zone(groups, zones))

    return consume_trips(spark, trips_source, build, finish, output_path, checkpoint_path, **options)


def consume_trips(
    spark: SparkSession,
    trips_source: str,
    build: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 100,
    state_partitions: int = 16,
) -> DataFrame:
    """Consume every trip file now available under ``trips_source`` (a folder
    or glob of parquet files) and return the table at ``output_path``.

    ``build`` aggregates the stream of raw trips; ``finish`` turns all groups
    found so far into the rows of the table, which is replaced per micro-batch.
    ``checkpoint_path`` holds the stream's progress and state; keep it on
    shared storage next to the output, since the two describe the same
    consumed files. A rerun with the same checkpoint resumes where the last
    run stopped: files already consumed are neither lost nor counted twice.
    """
    schema = spark.read.parquet(trips_source).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # By default the source ignores files a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(trips_source)
    )
    groups = build(stream)

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        store.write_table(finish(batch).coalesce(1), output_path)

    # The state holds a row per group, so a few state partitions suffice
    # whatever the input volume (micro-batches are combined map-side first).
    # A query copies the session settings when it starts; the caller's value
    # is restored right after. A resumed query keeps its first run's count.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (
            groups.writeStream.outputMode("complete")
            .foreachBatch(replace_table)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    try:
        return store.read_table(spark, output_path)
    except store.StoreNotFoundError:
        # No file has arrived yet: no groups.
        return finish(spark.createDataFrame([], groups.schema))


def stream_names(name: str, *parts: str) -> str:
    """A stable folder name for one stream's checkpoint and output."""
    return f"{name}-" + hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]
