"""Run every query end to end and compare with DuckDB where reference SQL exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_sql,
    make_message,
    record,
    settings,
    write_dataset,
)
from wardlens.catalog import discover_queries, get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that change plan when a group is too large for one task or a table too large to broadcast.
SIZE_AWARE_QUERIES = [
    "admission_history",
    "admission_key_conflicts",
    "admissions_report",
    "billing_outliers",
    "care_episodes",
    "cohort_histograms",
    "condition_share",
    "csv_scan",
    "describe_numeric",
    "facility_dashboard",
    "feed_drift",
    "hospital_readmission_ranking",
    "kde_curve",
    "measure_correlations",
    "outcome_dashboard",
    "refresh_monthly_outcomes",
    "repeat_visit_readmissions",
    "risk_adjusted_outcomes",
    "stream_stay_alerts",
    "upsert_corrections",
]

DATE_HEAVY_QUERIES = [
    "admission_timestamp",
    "clean_recent",
    "stay_daily_trend",
    "stream_feed_quality",
    "stream_readmission_windows",
    "upsert_corrections",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory):
    null_record = dict.fromkeys(record())
    return write_dataset(
        tmp_path_factory.mktemp("nulls"),
        admissions=[null_record] * 2,
        admissions_extract=[null_record],
        admission_feed=[make_message(1, **null_record)],
        export_lines=[{"file_id": 1, "line_no": 1, "line_text": ""}],
        saved_filters=[
            {"filter_id": 1, "dashboard": "facility"},
            {"filter_id": 2, "dashboard": "outcome"},
        ],
    )


@pytest.fixture
def unusual_session(spark):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="module")
def finished():
    return {}


@pytest.fixture
def check(spark, request, finished):
    """Check one query. A test's first case runs all of its selected cases concurrently."""

    def validate_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        reference_sql = get_reference_sql(QUERIES[name])
        if reference_sql:
            assert_matches_sql(result_df, reference_sql, data_dir)
        else:
            assert len(result_df.collect()) <= 3

    def check_case(name, data_dir):
        test_func = request.function
        if test_func not in finished:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished[test_func] = {
                    query_name: pool.submit(validate_query, query_name, data_dir)
                    for query_name in query_names
                }
        finished[test_func][name].result()

    return check_case


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_data(check, medium_dir, name):
    check(name, medium_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_edge_case_data(check, odd_dir, name):
    check(name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(check, empty_dir, name):
    check(name, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_on_all_null_rows(check, nulls_dir, name):
    check(name, nulls_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_with_large_data_plans(check, odd_dir, as_if_huge, name):
    check(name, odd_dir)


@pytest.mark.parametrize("name", DATE_HEAVY_QUERIES)
def test_with_non_default_session_config(check, odd_dir, unusual_session, name):
    check(name, odd_dir)
