"""End-to-end tests for the CLI jobs."""

from datetime import date

import pytest

from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows_equal,
    make_csv_line,
    run_sql,
    to_sorted_tuples,
    values,
)
from wardlens import Store
from wardlens.cli import main
from wardlens.plans import charts_sql, dashboards_sql, profile_sql
from wardlens.plans.cleaning_sql import CLEAN_BASIC
from wardlens.schema import MEASURES


@pytest.fixture
def run(spark, tmp_path):
    def run_job(*args):
        main([*map(str, args), f"{tmp_path}/store"], spark)
        return Store(spark, tmp_path / "store")

    return run_job


def test_report_writes_all_chart_tables(run, odd_dir):
    store = run("report", "main", f"{odd_dir}/admissions.parquet")
    reference_queries = {
        "statistics": profile_sql.DESCRIBE_NUMERIC,
        "histograms": profile_sql.HISTOGRAM,
        "densities": profile_sql.KDE_CURVE,
        "stay_boxes": profile_sql.STAY_BOX_STATS,
        "condition_shares": charts_sql.CONDITION_SHARE,
        "stay_trend": charts_sql.STAY_DAILY_TREND,
        "stay_by_gender": charts_sql.CHART_STAY_BY_GENDER,
    }
    for table, query in reference_queries.items():
        assert_matches_sql(store.read(table), query, odd_dir)
    bar_chart_queries = {
        "avg_stay": charts_sql.CHART_STAY_BY_CONDITION,
        "success_rate": charts_sql.CHART_TREATMENT_SUCCESS,
        "survivors": charts_sql.CHART_SURVIVOR_COUNT,
        "readmission_rate": charts_sql.CHART_READMISSION,
    }
    for metric, query in bar_chart_queries.items():
        metric_df = store.read("condition_outcomes").select("medical_condition", metric)
        assert_matches_sql(metric_df, query, odd_dir)
    median_selects = (
        f"SELECT '{m}', count({m}), quantile_disc({m}, 0.5) FROM clean"
        for m in MEASURES
    )
    medians_query = (
        f"WITH clean AS ({CLEAN_BASIC}) {' UNION ALL '.join(median_selects)}"
    )
    assert_rows_equal(
        store.read("medians"), to_sorted_tuples(run_sql(medians_query, odd_dir))
    )
    outlier_count = sum(values(store.read("outlier_points"), "n"))
    assert outlier_count == sum(values(store.read("stay_boxes"), "n_outliers")) > 0


def test_report_accepts_csv_input_and_cutoff_date(run, tmp_path, capsys):
    lines = [HEADER, make_csv_line(), make_csv_line(date_of_admission="01/06/2022")]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    store = run("report", "--since", "2022-01-06", "recent", tmp_path / "export.csv")
    assert values(store.read("stay_steps"), "valid_from") == [date(2022, 1, 6)]
    assert f"report: {store.folder}/report/v000001" in capsys.readouterr().out


def test_statistics_include_extra_numeric_csv_columns(run, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"{HEADER},ICU days,Ward\n{make_csv_line()},3,B\n"
    )
    stats_df = run("report", "main", tmp_path / "export.csv").read("statistics")
    extra_stats_df = stats_df.where("column_name IN ('ICU_days', 'Ward')")
    assert to_sorted_tuples(extra_stats_df.select("column_name", "mean")) == [
        ("ICU_days", 3.0)
    ]


def test_choose_command_does_not_require_raw_export(spark, run, tmp_path):
    lines = [
        make_csv_line(room_number=i, treatment=t)
        for i, t in enumerate(["Surgery", None, "Other"])
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    main(["clean", "display", f"{tmp_path}/export.csv", f"{tmp_path}/clean"], spark)
    (tmp_path / "export.csv").unlink()
    for treatments_json, expected_rooms in (('["Surgery", null]', [0, 1]), ("[]", [])):
        selection_json = f'{{"treatment": {treatments_json}}}'
        store = run(
            "choose", "--values", selection_json, "facility", tmp_path / "clean"
        )
        assert (
            sorted(values(store.read("cohort_rows"), "room_number")) == expected_rooms
        )
        assert values(store.read("condition_outcomes"), "n") == [2] * bool(
            expected_rooms
        )


def test_dashboard_writes_charts_per_cohort(run, odd_dir):
    inputs = f"{odd_dir}/admissions_extract.parquet", f"{odd_dir}/saved_filters.parquet"
    store = run("dashboard", "--opened", 10, "outcome", *inputs)
    for table, query in dashboards_sql.OUTCOME_CHARTS.items():
        assert_matches_sql(store.read(table), query, odd_dir)
    options_query = f"FROM ({dashboards_sql.FACET_VALUES}) WHERE facet NOT IN ('hospital', 'treatment')"
    assert_rows_equal(
        store.read("options"), to_sorted_tuples(run_sql(options_query, odd_dir))
    )
    assert set(values(store.read("cohort_rows"), "medical_condition")) == {None}


def test_dashboard_outlier_rows_match_box_plot_counts(run, odd_dir):
    inputs = f"{odd_dir}/admissions.parquet", f"{odd_dir}/saved_filters.parquet"
    store = run("dashboard", "facility", *inputs)
    outlier_count = sum(
        values(store.read("stay_boxes").where("filter_id = 0"), "n_outliers")
    )
    assert store.read("stay_outliers").count() == outlier_count > 0
    with pytest.raises(LookupError, match="no saved filter 99"):
        run("dashboard", "--opened", 99, "facility", *inputs)


def test_job_exits_with_error_naming_missing_column(run, odd_dir, capsys):
    inputs = f"{odd_dir}/admissions_extract.parquet", f"{odd_dir}/saved_filters.parquet"
    with pytest.raises(SystemExit, match="1"):
        run("dashboard", "facility", *inputs)
    assert "missing columns: treatment" in capsys.readouterr().err


@pytest.mark.parametrize(
    "commands, table",
    [
        (["clean signed {export}"], "clean"),
        (["quarantine {export}"], "passed"),
        (["merge {export} {extract}"], "merged"),
        (["validate-csv {inbox}"], "verdicts"),
        (["load-csv {inbox}"], "records"),
        (["describe-csv {inbox}"], "statistics"),
        (["upsert --batches 1 {extract} {feed}"], "admissions"),
        (["monthly --batches 1 {export} {feed}"], "monthly_outcomes"),
        (["history {feed}"], "history"),
        (["watch scorecard {feed}"], "scorecard"),
        (["watch-alerts {feed} {export}"], "alerts"),
        (["watch-filters {feed} {filters}"], "filter_counts"),
        (["watch-csv {inbox}"], "readmission_rates"),
        (["train stay {export}", "score stay {feed}"], "scores"),
        (["query headers_title {data}"], "headers_title"),
    ],
)
def test_each_job_populates_output_table(run, odd_dir, tmp_path, commands, table):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.csv").write_text(f"{HEADER}\n{make_csv_line()}\n")
    paths = {
        "data": odd_dir,
        "export": f"{odd_dir}/admissions.parquet",
        "extract": f"{odd_dir}/admissions_extract.parquet",
        "feed": f"{odd_dir}/admission_feed.parquet",
        "filters": f"{odd_dir}/saved_filters.parquet",
        "inbox": tmp_path / "inbox",
    }
    for command in commands:
        store = run(*(arg.format(**paths) for arg in command.split()))
    assert not store.read(table).isEmpty()
