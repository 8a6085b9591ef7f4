"""Unit tests for the cleaning steps, using hand-picked inputs."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, record, to_sorted_tuples, values
from wardlens import BASIC, DISPLAY, FULL, RECENT, SIGNED, clean
from wardlens.operators import cleaning
from wardlens.operators.dedup import deduplicate_rows, first_per_key, latest_per_key
from wardlens.operators.headers import rename_headers
from wardlens.schema import ADMITTED, BILL, STAY, SchemaError

NAN, INFINITY = float("nan"), float("inf")


def apply_step_to_values(spark, step, column, inputs, **options):
    return values(
        step(create_df(spark, [record(**{column: v}) for v in inputs]), **options),
        column,
    )


def test_normalize_name_capitalizes_after_ascii_spaces_only(spark):
    names = {
        "aNN__lEE": "Ann Lee",
        "mARY-jANE o'nEIL": "Mary-jane O'neil",
        "_éVA łUK ": " Éva Łuk ",
        "ann\u00a0LEE": "Ann\u00a0lee",
        None: None,
    }
    assert apply_step_to_values(spark, cleaning.normalize_name, "name", names) == list(
        names.values()
    )
    assert apply_step_to_values(
        spark, cleaning.normalize_name, "name", ["a__b"], collapse=False
    ) == ["A  B"]


def test_parse_dates_accepts_format_variants_and_nulls_invalid_dates(spark):
    valid = [
        "01/05/2022",
        "1/5/2022",
        "01/05/2022 10:30",
        " \t01/05/2022",
        "1/5/2022\nnote",
    ]
    invalid = [
        "02/30/2022",
        "13/01/2022",
        "01/05/22",
        "01/05/20221",
        "2022-01-05",
        "01/01/0000",
    ]
    invalid += ["001/05/2022", "on 1/5/2022", "note\n1/5/2022", "", None]
    parsed = apply_step_to_values(
        spark, cleaning.parse_dates, ADMITTED, valid + invalid
    )
    assert parsed == [date(2022, 1, 5)] * len(valid) + [None] * len(invalid)


def test_typed_dates_pass_through(spark):
    cleaned_df = clean(create_df(spark, [record()]))
    assert to_sorted_tuples(clean(cleaned_df.drop(STAY))) == to_sorted_tuples(
        cleaned_df
    )
    assert values(cleaning.as_timestamp(cleaned_df), ADMITTED) == [datetime(2022, 1, 5)]


def test_round_amount_rounds_decimal_value_half_away_from_zero(spark):
    amounts = [1.005, 0.285, -1.005, -0.004, NAN, INFINITY, -INFINITY, None]
    assert apply_step_to_values(spark, cleaning.round_amount, BILL, amounts) == [
        1.01,
        0.29,
        -1.01,
        0,
        *[None] * 4,
    ]


def test_clamp_min_preserves_nulls(spark):
    assert apply_step_to_values(
        spark, cleaning.clamp_min, BILL, [-5.0, 0.0, 7.5, None]
    ) == [0, 0, 7.5, None]


def test_length_of_stay_includes_leap_days_and_can_be_negative(spark):
    discharge_dates = ["03/01/2024", "02/28/2024", "02/26/2024", None]
    df = create_df(
        spark,
        [
            record(date_of_admission="02/28/2024", discharge_date=d)
            for d in discharge_dates
        ],
    )
    assert values(cleaning.clean_values(df), STAY) == [2, 0, -2, None]


def test_flags_match_exactly_and_are_never_null(spark):
    df = create_df(
        spark, [record(readmission=text) for text in ("Yes", "yes", "Yes ", None)]
    )
    assert values(cleaning.with_flag(df, "readmission", "Yes", "flag"), "flag") == [
        1,
        0,
        0,
        0,
    ]


def test_cutoff_date_is_inclusive_and_configurable(spark):
    df = create_df(
        spark, [record(date_of_admission=d) for d in ("12/31/2021", "1/1/2022", None)]
    )
    assert values(clean(df, RECENT), ADMITTED) == [date(2022, 1, 1)]
    assert clean(df, replace(RECENT, since=date(2021, 12, 31))).count() == 2


def test_deduplicates_on_raw_values_before_cleaning(spark):
    df = create_df(
        spark, [record(name=name, doctor=None) for name in ("ann_lee", "ANN_LEE") * 2]
    )
    for rules in (BASIC, SIGNED, FULL):
        assert values(clean(df, rules), "name") == ["Ann Lee"] * 2
    assert sorted(values(clean(df, DISPLAY), "name")) == ["ANN_LEE", "ann_lee"]


def test_dedup_keeps_entire_first_row_per_key_with_nulls_last(spark):
    versions = [
        (41, "No", "No"),
        (None, "No", "No"),
        (40, None, "No"),
        (40, "Yes", None),
    ]
    df = create_df(
        spark, [record(age=a, readmission=r, survived=s) for a, r, s in versions]
    )
    assert to_sorted_tuples(clean(df).select("age", "readmission", "survived")) == [
        (40, "Yes", None)
    ]
    assert values(clean(df, columns=["survived"]), "survived") == [None]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[st.none() | st.integers(0, 2)] * 2), max_size=20),
    st.integers(1, 5),
)
def test_dedup_is_idempotent_and_independent_of_partitioning(spark, pairs, partitions):
    df = create_df(spark, [record(room_number=room, age=age) for room, age in pairs])
    deduped_df = cleaning.deduplicate_admissions(
        df.repartition(partitions), one_per_key=True
    )
    pairs_by_age_desc = sorted(
        pairs, key=lambda pair: (pair[1] is None, pair[1] or 0), reverse=True
    )
    assert set(to_sorted_tuples(deduped_df.select("room_number", "age"))) == set(
        dict(pairs_by_age_desc).items()
    )
    assert to_sorted_tuples(
        cleaning.deduplicate_admissions(deduped_df, one_per_key=True)
    ) == to_sorted_tuples(deduped_df)


def test_fingerprint_dedup_matches_value_dedup(spark):
    distinct_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("", "a", 1.0),
        ("a", "", 1.0),
        ("a", "", None),
    ]
    duplicate_rows = [
        ("b", "b", 0.0),
        ("b", "b", -0.0),
        ("c", "c", NAN),
        ("c", "c", -NAN),
    ]
    df = spark.createDataFrame(
        [(0, *row) for row in distinct_rows + duplicate_rows], ["k", "x", "y", "z"]
    )
    assert deduplicate_rows(df, keep=["k"]).count() == deduplicate_rows(df).count() == 7


def test_first_and_latest_rows_per_key(spark):
    versions = [(None, None, "a"), (None, 2, "b"), (None, 1, "c")]
    df = spark.createDataFrame(versions, "k int, v int, x string")
    assert to_sorted_tuples(first_per_key(df, ["k"])) == [(None, 1, "c")]
    assert to_sorted_tuples(first_per_key(df, ["k"], order_by=["x"])) == [
        (None, None, "a")
    ]
    assert to_sorted_tuples(latest_per_key(df, ["k"], ["v"])) == [(None, 2, "b")]


@pytest.mark.parametrize("rules, wards", [(BASIC, ["a", "b"]), (FULL, ["a"])])
def test_unknown_columns_pass_through(spark, rules, wards):
    df = create_df(spark, [record()]).selectExpr(
        "*", "explode(array('b', 'a')) AS `Ward.``No`"
    )
    assert sorted(values(clean(df, rules), "Ward.`No")) == wards


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(SchemaError, match="doctor, hospital"):
        clean(create_df(spark, [record()]).drop("doctor", "hospital"))


def test_header_styles(spark):
    df = spark.createDataFrame([(1, 2)], ["Date of Admission", "ICU day_count"])
    assert rename_headers(df, "underscore").columns == [
        "Date_of_Admission",
        "ICU_day_count",
    ]
    assert rename_headers(df, "title").columns == ["Date Of Admission", "Icu Day Count"]
    assert rename_headers(df, "canonical").columns == [
        "date_of_admission",
        "ICU_day_count",
    ]


@pytest.mark.parametrize("style", ["underscore", "title", "canonical"])
def test_rename_headers_rejects_name_collisions(spark, style):
    with pytest.raises(SchemaError, match="Ward Code, ward_code"):
        rename_headers(
            spark.createDataFrame([(1, 2)], ["Ward Code", "ward_code"]), style
        )
