"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date, datetime
from itertools import count

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    make_message,
    record,
    write_dataset,
)
from wardlens.catalog import discover_queries
from wardlens.plans.hospitals import rank_by_readmission

_ROOM_COUNTER = count()


def make_admissions(n=1, nights=3, **overrides):
    """Return ``n`` distinct admission records, admitted on 5 January 2022 by default."""
    discharge = {"discharge_date": f"01/{5 + nights}/2022"}
    return [
        record(**discharge | {"room_number": next(_ROOM_COUNTER)} | overrides)
        for _ in range(n)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, admissions=(), **tables: discover_queries()[name](
        spark, write_dataset(tmp_path, admissions=admissions, **tables)
    )


def test_hospital_scorecard(run):
    rows = make_admissions(nights=1, readmission="Yes") + make_admissions(
        nights=2, billing_amount=-5.0, survived="No"
    )
    rows += make_admissions(
        nights=9, doctor=None, billing_amount=None, survived="?", test_results=None
    )
    overall_metrics = (3, 4.0, 2.0, 50.0, 1 / 3, 1 / 3, 1 / 3, 2 / 3)
    expected = [
        ("doctor", "North", "Bo Ray", 2, 1.5, 1.5, 50.0, 0.5, 0.5, 0.5, 1.0),
        ("doctor", "North", None, 1, 9.0, 9.0, None, 0.0, 0.0, 0.0, 0.0),
        ("hospital", "North", None, *overall_metrics),
        ("all", None, None, *overall_metrics),
    ]
    assert_rows_equal(
        run("hospital_scorecard", [*rows, rows[0] | {"age": 99}]), expected
    )


def test_empty_input_returns_grand_total_rows(run):
    assert_rows_equal(run("hospital_scorecard"), [("all", None, None, 0, *[None] * 7)])
    assert_rows_equal(run("approx_distinct_patients"), [(None, 0, 0)])


def test_hospital_readmission_ranking(run, spark):
    rows = []
    hospital_counts = {
        "b": (10, 5),
        "a": (10, 5),
        "c": (20, 10),
        "d": (9, 9),
        None: (11, 0),
    }
    for hospital, (n, n_readmitted) in hospital_counts.items():
        rows += make_admissions(n_readmitted, hospital=hospital, readmission="Yes")
        rows += make_admissions(n - n_readmitted, hospital=hospital)
    expected = [(1, "c", 20), (2, "a", 10), (3, "b", 10)]
    expected = [("Asthma", *row, 0.5, 29 / 49) for row in expected]
    assert_rows_equal(run("hospital_readmission_ranking", rows), expected)
    assert_rows_equal(rank_by_readmission(create_df(spark, rows), top=2), expected[:2])


def test_risk_adjusted_outcomes(run):
    rows = (
        make_admissions(age=40, survived="No")
        + make_admissions(3, age=49, hospital=None)
        + make_admissions(age=50)
    )
    expected = [
        ("North", 2, 1, 0.25, 4.0, 0, 0.0, None),
        (None, 3, 0, 0.75, 0.0, 0, 0.0, None),
    ]
    assert_rows_equal(run("risk_adjusted_outcomes", rows), expected)


def test_hospital_peak_census(run):
    stays = [(5, 8), (7, 9), (8, 10), (20, 21), (25, 25)]
    rows = [
        make_admissions(
            nights=discharge_day - 5, date_of_admission=f"1/{admission_day}/2022"
        )[0]
        for admission_day, discharge_day in stays
    ]
    assert_rows_equal(
        run("hospital_peak_census", rows), [("North", 4, 8, 6, 2, date(2022, 1, 7))]
    )


def test_quarantine_admissions(run):
    rows = (
        make_admissions()
        + make_admissions(nights=-1, billing_amount=-0.001, survived="yes") * 2
    )
    rows += make_admissions(
        age=None, date_of_admission="2022-01-05", billing_amount=-math.inf
    )
    expected = [
        (2, "negative_stay,negative_bill,odd_survived"),
        (1, "missing_age,bad_admission_date,missing_bill"),
    ]
    assert_rows_equal(
        run("quarantine_admissions", rows).select("copies", "faults"), expected
    )


def test_duplicate_audit_and_key_conflicts(run):
    rows = (
        [record()] * 3 + [record(age=None), record(age=7)] + [record(name="Other")] * 2
    )
    assert_rows_equal(run("duplicate_audit", rows), [("North", 7, 4, 2, 1, 3)])
    conflicts_df = run("admission_key_conflicts", rows)
    variants_df = conflicts_df.select("age", "copies", "n_variants", "variant_no")
    assert_rows_equal(variants_df, [(7, 1, 3, 1), (40, 3, 3, 2), (None, 1, 3, 3)])


def test_reconcile_exports(run):
    main_rows = [
        record(),
        record(age=39),
        record(name="B", survived=None),
        record(name="C"),
    ]
    extract_rows = [
        record(),
        record(name="B", survived=None, readmission=None),
        record(hospital=None),
    ]
    expected = [("North", 1, 0, 2, 1, 1, 0), (None, 0, 1, 0, 0, 0, 0)]
    assert_rows_equal(
        run("reconcile_exports", main_rows, admissions_extract=extract_rows), expected
    )


def test_compare_cleanings(run):
    old_record = record(date_of_admission="12/30/2021", billing_amount=-50.0)
    rows = [record(), record(), record(readmission="Yes"), old_record]
    expected = [
        ("basic", "Asthma", 3, 5.0, 200 / 3, 1 / 3),
        ("signed", "Asthma", 3, 5.0, 50.0, 1 / 3),
        ("recent", "Asthma", 2, 3.0, 100.0, 0.5),
        ("keyed", "Asthma", 2, 6.0, 50.0, 0.0),
    ]
    assert_rows_equal(run("compare_cleanings", rows), expected)


def test_missing_by_hospital(run):
    rows = [record(gender=" ")] * 2 + [
        record(billing_amount=math.nan, discharge_date="soon")
    ]
    result_df = run("missing_by_hospital", rows)
    incomplete_columns = ("billing_amount", "discharge_date", "length_of_stay")
    assert result_df.count() == 17
    assert_rows_equal(
        result_df.where("n_missing > 0"),
        [("North", name, 2, 1, 0.5) for name in incomplete_columns],
    )


def test_spelling_variants(run):
    rows = (
        make_admissions(3)
        + make_admissions(2, blood_type="o +")
        + make_admissions(gender="F")
        + make_admissions(hospital="north") * 9
    )
    expected = [("blood_type", "o +", 2, "O+", 5), ("hospital", "north", 1, "North", 6)]
    assert_rows_equal(run("spelling_variants", rows), expected)


def test_insurer_billing_by_year(run):
    bills = [
        ("A", 2019, 100.0),
        ("A", 2020, 150.004),
        ("A", 2020, -20.0),
        (None, 2020, 50.0),
    ]
    rows = [
        record(
            insurance_provider=insurer,
            date_of_admission=f"1/1/{year}",
            billing_amount=bill,
        )
        for insurer, year, bill in [*bills, ("A", 2021, None), ("A", 2022, 0.0)]
    ]
    expected = [
        ("A", 2019, 1, 100.0, 100.0, 0.0, 1.0, None),
        ("A", 2020, 2, 150.0, 75.0, -20.0, 0.75, 1.5),
        ("A", 2022, 1, 0.0, 0.0, 0.0, None, None),
        (None, 2020, 1, 50.0, 50.0, 0.0, 0.25, None),
    ]
    assert_rows_equal(run("insurer_billing_by_year", rows), expected)


def test_treatment_outcomes(run):
    rows = (
        make_admissions(3)
        + make_admissions(test_results=None)
        + make_admissions(treatment=None)
        + make_admissions(treatment="Surgery")
    )
    rows += make_admissions(
        3, treatment="Surgery", test_results="Abnormal"
    ) + make_admissions(medical_condition="Flu")
    expected = [
        ("Asthma", "Therapy", 4, 0.75, 4, 0.25, math.sqrt(2)),
        ("Asthma", "Surgery", 4, 0.25, 4, 0.75, -math.sqrt(2)),
        ("Flu", "Therapy", 1, 1.0, 0, None, None),
    ]
    assert_rows_equal(run("treatment_outcomes", rows), expected)


def test_admission_history(run):
    messages = [
        make_message(5, 3),
        make_message(1, 0),
        make_message(2, 1),
        make_message(4, 3, age=None),
        make_message(1, 0),
    ]
    created_at = datetime(2025, 1, 1)
    updated_at = datetime(2025, 1, 1, 3)
    history_df = run("admission_history", admission_feed=messages)
    expected = [
        (1, 40, 1, created_at, updated_at),
        (4, None, 2, updated_at, updated_at),
        (5, 40, 3, updated_at, None),
    ]
    assert_rows_equal(
        history_df.select("message_id", "age", *history_df.columns[-3:]), expected
    )


def test_outcome_filter_cube_and_saved_filter_totals(run):
    rows = make_admissions(
        survived=None, discharge_date=None, billing_amount=1.005, test_results=""
    )
    rows += make_admissions(2)
    cube_df = run("outcome_filter_cube", rows).where(
        "all_conditions AND all_readmissions"
    )
    expected = [
        (False, "Yes", 2, 2, 2, 6, 2, 200.0),
        (False, None, 1, 0, 0, None, 1, 1.01),
        (True, None, 3, 2, 2, 6, 3, 201.01),
    ]
    assert_rows_equal(cube_df.select("all_survivals", *cube_df.columns[5:]), expected)

    selections = {1: None, 2: [None], 3: []}
    filters = [
        {"filter_id": i, "dashboard": "outcome", "survivals": selected}
        for i, selected in selections.items()
    ]
    expected = [(1, 3, 2 / 3, 3.0, 201.01 / 3), (2, 1, 0.0, None, 1.01)]
    assert_rows_equal(run("saved_filter_totals", rows, saved_filters=filters), expected)


def test_survival_curves(run):
    rows = (
        make_admissions(nights=0, survived="No")
        + make_admissions(2, nights=2)
        + make_admissions(nights=5, survived="No")
    )
    std_error = 0.75 * math.sqrt(1 / 12)
    expected = [
        (0, 4, 1, 0, 0.75, std_error),
        (2, 3, 0, 2, 0.75, std_error),
        (5, 1, 1, 0, 0.0, None),
    ]
    result_df = run(
        "survival_curves",
        rows + make_admissions(nights=-1) + make_admissions(survived="N"),
    )
    assert_rows_equal(result_df, [("Asthma", *row) for row in expected])


def test_feed_drift(run):
    baseline_rows = make_admissions(age=10) + make_admissions(age=20, gender="Male")
    messages = [make_message(1, age=20, gender=None)] * 2
    result_df = run("feed_drift", baseline_rows, admission_feed=messages)
    gender_psi = 2 * (3 / 7 - 1 / 5) * math.log(15 / 7) + (1 / 7 - 3 / 5) * math.log(
        5 / 21
    )
    expected = [("age", 2, 1, 2, math.log(3) / 4), ("gender", 2, 1, 3, gender_psi)]
    assert result_df.count() == 12
    assert_rows_equal(result_df.where("psi > 1e-12").drop("sent_month"), expected)
