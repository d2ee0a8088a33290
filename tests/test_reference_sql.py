"""Every query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from farebox.operators import  quality_sql
from farebox.plans import catalog
from tests.oracle import compare


DQ_CASES = {
    name: (getattr(catalog, name), getattr(quality_sql, name.upper() + "_SQL"), False)
    for name in [
        "dq_not_null", "dq_unique", "dq_accepted_values", "dq_relationships", "dq_filter_bounds",
        "dq_short_trip_cap", "dq_hour_bounds", "dq_speed_bounds", "dq_tip_not_negative",
        "dq_zero_duration_speed", "dq_metrics_positive", "dq_date_range", "dq_summary_grain",
        "dq_daily_grain", "dq_hourly_grain", "dq_payment_grain", "dq_shares_sum_to_one",
        "dq_no_fanout", "dq_count_reconciles", "dq_revenue_reconciles",
    ]
}


@pytest.mark.parametrize("name", sorted(DQ_CASES))
def test_checks_match_reference_sql(spark, sf01, name):
    fn, sql, ordered = DQ_CASES[name]
    assert compare(fn(spark, sf01), sf01, sql, ordered=ordered) == []
