"""The line-by-line checks of the web and app jobs, on the copy of the tables
with nulls, repeated rows and repeated keys."""

import pyarrow.parquet as pq
import pytest

from tests import test_apps as apps_checks
from tests import test_web as web_checks


@pytest.fixture(scope="module")
def odd_lines(odd):
    return pq.read_table(f"{odd}/tracking_log.parquet").column("line").to_pylist()


@pytest.fixture(scope="module")
def odd_envelopes(odd):
    return pq.read_table(f"{odd}/app_envelopes.parquet").to_pylist()


@pytest.mark.parametrize("check", [
    web_checks.test_parse_matches_line_by_line_reading, web_checks.test_sessions_match_sequential_scan,
    web_checks.test_validation_matches_rules, web_checks.test_new_users_by_platform_exact,
    web_checks.test_new_users_by_browser_exact, web_checks.test_platform_keys_exact,
    web_checks.test_column_filter_exact, web_checks.test_approx_visitors_within_two_percent])
def test_web_on_odd_rows(spark, odd, odd_lines, check):
    check(spark, odd, odd_lines)


def test_daily_store_on_odd_rows(spark, odd, odd_lines, tmp_path):
    web_checks.test_daily_store_exact(spark, odd, odd_lines, tmp_path)


@pytest.mark.parametrize("check", [
    apps_checks.test_quarantine_matches_strict_parser, apps_checks.test_explode_matches_records,
    apps_checks.test_fanout_values_equal_source_records, apps_checks.test_collect_job_corrects_skew,
    apps_checks.test_new_devices_week])
def test_apps_on_odd_rows(spark, odd, odd_envelopes, check):
    check(spark, odd, odd_envelopes)


@pytest.mark.parametrize("threshold", [100, 4])
def test_blacklist_on_odd_rows(spark, odd, tmp_path, threshold):
    from tests import test_streams as stream_checks
    rows = pq.read_table(f"{odd}/ad_click_log.parquet").to_pylist()
    stream_checks.test_dynamic_blacklist_matches_minute_replay(spark, rows, tmp_path, threshold)


def test_service_logs_on_odd_rows(spark, odd, tmp_path):
    from tests import test_streams as stream_checks
    stream_checks.test_service_records_and_windows(spark, odd, tmp_path)
