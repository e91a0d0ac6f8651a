"""Web-traffic jobs against direct DuckDB computations over the events."""

import pytest

from cumulo.plans import traffic as T
from cumulo.plans import traffic_sql as S
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    (T.run_daily_active_devices, S.DAILY_ACTIVE_DEVICES_SQL),
    (T.run_user_devices_daily_load, S.USER_DEVICES_STATE_2023_01_31_SQL),
    (T.run_user_devices_backfill, S.USER_DEVICES_STATES_SQL),
    (T.run_user_activity_mask, S.USER_ACTIVITY_MASK_SQL),
    (T.run_user_weekly_activity_mask, S.USER_WEEKLY_ACTIVITY_MASK_SQL),
    (T.run_user_activity_mask_as_written, S.USER_ACTIVITY_MASK_AS_WRITTEN_SQL),
    (T.run_activity_calendar, S.ACTIVITY_CALENDAR_SQL),
    (T.run_daily_host_traffic, S.DAILY_HOST_TRAFFIC_SQL),
    (T.run_host_metric_daily_load, S.HOST_METRIC_STATE_2023_01_03_SQL),
    (T.run_host_metric_backfill, S.HOST_METRIC_STATES_SQL),
    (T.run_host_metric_aligned, S.HOST_METRIC_ALIGNED_SQL),
    (T.run_host_metric_unpack, S.HOST_METRIC_UNPACK_SQL),
    (T.run_host_monthly_reduced_load, S.HOST_MONTHLY_REDUCED_2023_01_03_SQL),
    (T.run_host_monthly_reduced_backfill, S.HOST_MONTHLY_REDUCED_2023_03_31_SQL),
    (T.run_host_monthly_reduced_dense, S.HOST_MONTHLY_REDUCED_DENSE_SQL),
    (T.run_active_user_counts_daily, S.ACTIVE_USER_COUNTS_DAILY_SQL),
    (T.run_user_retention_by_cohort, S.USER_RETENTION_BY_COHORT_SQL),
    (T.run_browser_daily_users, S.BROWSER_DAILY_USERS_SQL),
    (T.run_user_growth_accounting, S.USER_GROWTH_ACCOUNTING_SQL),
    (T.run_user_activity_summary, S.USER_ACTIVITY_SUMMARY_SQL),
    (T.run_device_key_violations, S.DEVICE_KEY_VIOLATIONS_SQL),
    (T.run_top_hosts_monthly, S.TOP_HOSTS_MONTHLY_SQL),
    (T.run_host_activity_summary, S.HOST_ACTIVITY_SUMMARY_SQL),
    (T.run_host_monthly_totals, S.HOST_MONTHLY_TOTALS_SQL),
    (T.run_web_events_daily_quality, S.WEB_EVENTS_DAILY_QUALITY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (T.run_monthly_active_users_approx, S.MONTHLY_ACTIVE_USERS_EXACT_SQL),
    (T.run_daily_unique_visitors_approx, S.DAILY_UNIQUE_VISITORS_EXACT_SQL),
], ids=["monthly_active_users_approx", "daily_unique_visitors_approx"])
def test_estimates_within_ten_percent(spark, sf_dir, job, sql):
    got, want = spark_rows(job(spark, sf_dir)), duck_rows(sf_dir, sql)
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    for g, w in zip(got, want):
        assert abs(g[-1] - w[-1]) <= 0.1 * w[-1], (g, w)


@pytest.mark.parametrize("day", ["2023-01-01", "2023-02-01", "2023-03-15"])
def test_monthly_load_on_other_days(spark, sf_dir, day):
    assert_same(T.run_host_monthly_reduced_load(spark, sf_dir, day), sf_dir, S.monthly_reduced_sql(day))
