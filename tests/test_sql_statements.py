"""Each job checked against an independent SQL statement of what it computes."""

from __future__ import annotations

import pytest

from cabflow.jobs import analytics_jobs, sql_statements as R, trips
from cabflow.operators.deliveries import MONTH_COVERAGE_SQL
from tests.compare import assert_same_rows, duck

CASES = [
    ("filter_valid_trips", trips.filter_valid_trips, R.FILTER_VALID_TRIPS_SQL),
    ("decode_trip_codes", trips.decode_trip_codes, R.DECODE_TRIP_CODES_SQL),
    ("trip_surrogate_key", trips.trip_surrogate_key, R.TRIP_SURROGATE_KEY_SQL),
    ("clean_trips_month", trips.clean_trips_month_frame, R.CLEAN_TRIPS_MONTH_SQL),
    ("clean_trips_drop_nulls", trips.clean_trips_drop_nulls, R.CLEAN_TRIPS_DROP_NULLS_SQL),
    ("clean_backfill", trips.clean_backfill_frame, R.CLEAN_BACKFILL_SQL),
    ("warehouse_fact", trips.warehouse_fact_frame, R.WAREHOUSE_FACT_SQL),
    ("payment_count_per_type", trips.payment_count_per_type, R.PAYMENT_COUNT_PER_TYPE_SQL),
    ("total_revenue_per_day", trips.total_revenue_per_day, R.TOTAL_REVENUE_PER_DAY_SQL),
    ("total_tips_per_2_hours", trips.total_tips_per_2_hours, R.TOTAL_TIPS_PER_2_HOURS_SQL),
    ("total_trip_per_day_and_hour", trips.total_trip_per_day_and_hour, R.TOTAL_TRIP_PER_DAY_AND_HOUR_SQL),
    ("pickup_zone_count", trips.pickup_zone_count, R.PICKUP_ZONE_COUNT_SQL),
    ("clean_zone_lookup", analytics_jobs.clean_zone_lookup, R.CLEAN_ZONE_LOOKUP_SQL),
    ("trip_stage_counts", analytics_jobs.trip_stage_counts, R.TRIP_STAGE_COUNTS_SQL),
    ("revenue_by_month_and_zone", analytics_jobs.revenue_by_month_and_zone, R.REVENUE_BY_MONTH_AND_ZONE_SQL),
    ("daily_trip_counts", analytics_jobs.daily_trip_counts, R.DAILY_TRIP_COUNTS_SQL),
    ("vendor_monthly_summary", analytics_jobs.vendor_monthly_summary, R.VENDOR_MONTHLY_SUMMARY_SQL),
    ("fare_per_mile_by_ratecode", analytics_jobs.fare_per_mile_by_ratecode, R.FARE_PER_MILE_BY_RATECODE_SQL),
    ("trip_duration_quantiles", analytics_jobs.trip_duration_quantiles, R.TRIP_DURATION_QUANTILES_SQL),
    ("busiest_hour_per_zone", analytics_jobs.busiest_hour_per_zone, R.BUSIEST_HOUR_PER_ZONE_SQL),
    ("top_routes", analytics_jobs.top_routes, R.TOP_ROUTES_SQL),
    ("late_trip_rows", analytics_jobs.late_trip_rows, R.LATE_TRIP_ROWS_SQL),
    ("monthly_quality_profile", analytics_jobs.monthly_quality_profile, R.MONTHLY_QUALITY_PROFILE_SQL),
    ("rejected_trip_rows", analytics_jobs.rejected_trip_rows, R.REJECTED_TRIP_ROWS_SQL),
    ("tip_rate_by_hour_and_payment", analytics_jobs.tip_rate_by_hour_and_payment, R.TIP_RATE_BY_HOUR_AND_PAYMENT_SQL),
    ("airport_trip_summary", analytics_jobs.airport_trip_summary, R.AIRPORT_TRIP_SUMMARY_SQL),
    ("duplicate_trip_keys", analytics_jobs.duplicate_trip_keys, R.DUPLICATE_TRIP_KEYS_SQL),
    ("trip_month_coverage", analytics_jobs.trip_month_coverage, MONTH_COVERAGE_SQL),
    ("dashboard_subtotals", analytics_jobs.dashboard_subtotals, R.DASHBOARD_SUBTOTALS_SQL),
    ("redelivery_changes", analytics_jobs.redelivery_changes, R.REDELIVERY_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
