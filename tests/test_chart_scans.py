"""Test that chart queries avoid unnecessary scans. All admission records are synthetic."""

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    measure_rows_read,
    settings,
    to_sorted_tuples,
    values,
)
from wardlens import Store, clean
from wardlens.operators.cleaning import BASIC
from wardlens.operators.skew import ROWS_PER_TASK_SETTING
from wardlens.plans.chart_data import Charts
from wardlens.plans.dashboards import FACILITY, write_adhoc_selection
from wardlens.plans.reports import MAIN_REPORT
from wardlens.plans.tables import materialize

N_ROWS = 500


@pytest.fixture
def export(spark):
    return create_df(spark, [record(billing_amount=float(i)) for i in range(N_ROWS)])


@pytest.mark.parametrize(
    "first, further", [("stay_boxes", "outlier_points"), ("statistics", "medians")]
)
def test_subsequent_chart_does_not_rescan_billing_value_counts(
    spark, export, first, further
):
    with settings(spark, {ROWS_PER_TASK_SETTING: str(N_ROWS // 2)}):
        charts = Charts(clean(export, BASIC), MAIN_REPORT.charts)
        charts[first].collect()
        assert (
            0
            < measure_rows_read(spark, lambda: charts[further].collect())
            < N_ROWS / 50
        )


@pytest.mark.parametrize("rows_per_task", ["2", "1000"])
def test_charts_handle_nulls_and_duplicates(spark, rows_per_task):
    rows = [
        record(billing_amount=amount, age=None)
        for amount in (1.0, 1.0, 2.0, 4.0, float("nan"))
    ]
    rows += [record(billing_amount=9.0, age=None, discharge_date="03/06/2022")]
    rows += [dict.fromkeys(record())] * 2
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        charts = Charts(clean(create_df(spark, rows), BASIC), MAIN_REPORT.charts)
        medians_df = charts["medians"]
        stats_df = charts["statistics"]
    assert_rows_equal(
        medians_df,
        [("age", 0, None), ("billing_amount", 4, 2), ("length_of_stay", 5, 3)],
    )
    expected_billing_stats = (
        "billing_amount",
        4,
        4,
        (38 / 3) ** 0.5,
        1,
        1.75,
        3,
        5.25,
        9,
    )
    assert_rows_equal(
        stats_df.where("column_name = 'billing_amount'"), [expected_billing_stats]
    )
    assert to_sorted_tuples(charts["outlier_points"]) == [("Asthma", 60, "high", 1)]


def test_charts_handle_empty_input(spark):
    charts = Charts(clean(create_df(spark, []), BASIC), MAIN_REPORT.charts)
    assert to_sorted_tuples(charts["medians"].drop("column_name")) == [(0, None)] * 3
    assert charts["outlier_points"].isEmpty()


def test_adhoc_selection_scans_clean_table_once(spark, tmp_path):
    treatments = ["Surgery"] * 5 + ["Medication", "Therapy"] * (N_ROWS // 2)
    rows = [record(room_number=i, treatment=name) for i, name in enumerate(treatments)]
    source = Store(spark, tmp_path / "clean")
    target = Store(spark, tmp_path / "choice")
    source.replace("clean", clean(create_df(spark, rows), FACILITY.rules).coalesce(1))
    selection = {"treatment": ["Surgery"]}
    assert measure_rows_read(
        spark, lambda: write_adhoc_selection(source, FACILITY, selection, target)
    ) < 2 * len(rows)
    assert values(target.read("condition_outcomes"), "n") == [5]


def test_adhoc_selection_handles_nulls_duplicates_and_empty_selection(spark, tmp_path):
    rows = [record(room_number=i, hospital=None) for i in (1, 1, 2, 3, 4)]
    rows += [record(room_number=5, hospital=None, discharge_date="03/06/2022")]
    rows += [record(discharge_date="04/01/2022"), dict.fromkeys(record())]
    source = Store(spark, tmp_path / "clean")
    target = Store(spark, tmp_path / "choice")
    materialize(create_df(spark, rows), source, FACILITY.rules)

    tables = write_adhoc_selection(source, FACILITY, {"hospital": [None]}, target)
    assert_rows_equal(
        tables["cohort_rows"].select("room_number"), zip([1, 2, 3, 4, 5, None])
    )
    assert values(tables["stay_outliers"], "room_number") == [5]
    assert_rows_equal(tables["condition_outcomes"].select("n", "avg_stay"), [(5, 14.4)])

    tables = write_adhoc_selection(source, FACILITY, {"hospital": []}, target)
    assert target.snapshot().tables() == sorted(
        [*FACILITY.panels, "cohort_rows", "stay_outliers"]
    )
    assert all(target.read(name).isEmpty() for name in tables)
