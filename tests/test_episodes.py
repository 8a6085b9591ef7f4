"""Tests that care episodes shuffle the rows once and give the same results with or without skew handling."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    settings,
    measure_shuffle_bytes,
    to_sorted_tuples,
    values,
)
from wardlens.operators.joins import split_oversized_groups
from wardlens.operators.skew import ROWS_PER_TASK_SETTING
from wardlens.plans.visits import build_care_episodes
from wardlens.sources import dataset


# All patients and hospitals in these tests are synthetic.
def make_admission(came, left, **overrides):
    return record(
        date_of_admission=f"{came}/2022", discharge_date=f"{left}/2022", **overrides
    )


def test_episodes_shuffle_fewer_bytes_than_full_repartition(spark, medium_dir):
    raw_df = dataset.admissions(spark, medium_dir)
    repartition_bytes = measure_shuffle_bytes(spark, raw_df.repartition("name").toArrow)
    assert (
        measure_shuffle_bytes(spark, lambda: build_care_episodes(raw_df).toArrow())
        < repartition_bytes
    )


@pytest.mark.parametrize("rows_per_task", ["1", "4", "1000"])
def test_episodes_handle_nulls_duplicates_and_ties_at_any_skew_threshold(
    spark, rows_per_task
):
    null_fields = {
        "gender": None,
        "blood_type": None,
        "hospital": None,
        "billing_amount": None,
    }
    rows = [
        make_admission("01/01", "01/04", billing_amount=None, survived="No"),
        *[make_admission("01/01", "01/04", billing_amount=20.005)] * 2,
        make_admission("01/01", "01/04", billing_amount=5.0, name="ANN__lee"),
        make_admission("01/01", "01/09", hospital=None),
        make_admission("01/01", "01/02", hospital="", billing_amount=float("nan")),
        make_admission("02/08", "02/10"),
        make_admission("03/13", "03/13", billing_amount=-1.0),
        *[make_admission("01/02", "01/03", **null_fields)] * 2,
        make_admission("01/09", "01/08"),
        make_admission("02/30", "03/01"),
        *(make_admission("01/01", "01/02", name=name) for name in (None, "", "_")),
        dict.fromkeys(record()),
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        episodes_df = build_care_episodes(create_df(spark, rows))
    patient_key = "ann lee", "Female", "O+"
    expected = [
        (*patient_key, date(2022, 1, 1), date(2022, 2, 10), 4, 2, 10, 220.01, True),
        (*patient_key, date(2022, 3, 13), date(2022, 3, 13), 1, 1, 0, 0.0, False),
        (
            "ann lee",
            None,
            None,
            date(2022, 1, 2),
            date(2022, 1, 3),
            1,
            0,
            1,
            None,
            False,
        ),
    ]
    assert_rows_equal(episodes_df, expected)


def test_split_oversized_groups_keeps_each_group_intact(spark, as_if_huge):
    df = spark.range(60).select(F.expr("if(id < 50, NULL, id % 2)").alias("k"))
    regular_df, oversized_df = split_oversized_groups(df, ["k"])
    assert (
        to_sorted_tuples(regular_df) == [(0,)] * 5 + [(1,)] * 5
        and values(oversized_df, "k") == [None] * 50
    )
