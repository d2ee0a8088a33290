"""The physical plans are the ones the design promises."""

import contextlib
import io

from pyspark.sql import functions as F

from farebox.operators.marts import mart_trip_summary
from farebox.plans import catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trip_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_text(catalog.mart_trip_summary(spark, sf001))
    blocks = plan.split("\n\n")
    (scan,) = [b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b and "trip_records" in b]
    for pushed in ["GreaterThanOrEqual(tpep_pickup_datetime", "LessThan(tpep_pickup_datetime", "GreaterThan(fare_amount"]:
        assert pushed in scan
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ["RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "VendorID", "extra"]:
        assert unused not in read_schema


def test_summary_looks_up_zones_once_per_group_and_shuffles_once(spark, sf001):
    df = catalog.mart_trip_summary(spark, sf001)
    plan = plan_text(df)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 1
    # The tree is printed from the result down: trips are grouped below the lookup.
    assert "HashAggregate" in tree.split("BroadcastHashJoin")[1]
    assert "SortMergeJoin" not in tree
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1


def test_hourly_patterns_need_no_zones(spark, sf001):
    assert "Join" not in plan_text(catalog.mart_hourly_patterns(spark, sf001)).split("\n\n")[0]


def test_no_python_on_the_trip_path(spark, sf001):
    for fn in [catalog.enrich_trips, catalog.mart_daily_kpis, catalog.dq_report, catalog.daily_zone_digest]:
        plan = plan_text(fn(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_rollup_feeds_every_mart(spark, sf001):
    from farebox.operators.marts import MART_BUILDERS, trip_rollup

    rollup = trip_rollup(catalog.stage_trips(spark, sf001), catalog.stage_zones(spark, sf001))
    for name, build in MART_BUILDERS.items():
        plan = plan_text(build(rollup))
        assert "trip_records.parquet" in plan, name
    summary = mart_trip_summary(rollup)
    assert "HashAggregate" in plan_text(summary)


def test_large_dimension_is_not_broadcast(spark, sf001):
    from farebox.operators.enrich import enrich_trips
    from farebox.operators.staging import stage_trips, stage_zones

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich_trips(stage_trips(catalog.trips(spark, sf001)), stage_zones(catalog.zones(spark, sf001)), broadcast_max_rows=10)
        plan = plan_text(df)
        assert "BroadcastHashJoin" not in plan
        assert df.count() == catalog.enrich_trips(spark, sf001).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_checked_broadcast_hints_only_small_sides(spark):
    from farebox.operators.enrich import checked_broadcast

    small = spark.range(5).withColumnRenamed("id", "k")
    large = spark.range(50).withColumnRenamed("id", "k")
    facts = spark.range(1000).select((F.col("id") % 50).alias("k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_text(facts.join(checked_broadcast(small, max_rows=10), "k"))
        plain = plan_text(facts.join(checked_broadcast(large, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain


def test_broadcast_check_follows_a_growing_table(spark, tmp_path):
    from farebox.operators.enrich import checked_broadcast

    path = str(tmp_path / "dimension")
    for rows, small in ((5, True), (50, False)):
        spark.range(rows).write.mode("overwrite").parquet(path)
        hinted = checked_broadcast(spark.read.parquet(path), max_rows=10)
        assert ("ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()) == small
