"""Patient identity resolution: shuffle volume and skew handling. All names are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    record,
    settings,
    measure_shuffle_bytes,
    to_sorted_tuples,
    values,
)
from wardlens.operators import joins
from wardlens.operators.skew import ROWS_PER_TASK_SETTING
from wardlens.plans import patients
from wardlens.plans.tables import merge_exports
from wardlens.scratch import stage_to_parquet

NO_BROADCAST = {
    joins.BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def population_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("population")
    name_expr = (
        "concat(left(md5(string(id % 101)), 8), ' ', left(sha(string(id % 149)), 10))"
    )
    columns = {column: F.lit(value) for column, value in record().items()}
    columns |= {"name": F.expr(name_expr), "billing_amount": F.sqrt("id")}
    for table, id_range in {
        "admissions": (0, 16_000),
        "admissions_extract": (12_000, 18_000),
    }.items():
        df = spark.range(*id_range, 1, 2).withColumns(columns).drop("id")
        df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def measure_query_shuffle_bytes(query, spark, data_dir):
    with settings(spark, NO_BROADCAST):
        return measure_shuffle_bytes(spark, lambda: query(spark, data_dir).toArrow())


def test_identity_resolution_shuffles_less_than_4x_merge(spark, population_dir):
    merge_bytes = measure_query_shuffle_bytes(merge_exports, spark, population_dir)
    assert (
        0
        < measure_query_shuffle_bytes(
            patients.resolve_patient_identities, spark, population_dir
        )
        < 4 * merge_bytes
    )


def test_patient_counts_shuffle_less_than_4x_merge(spark, population_dir):
    merge_bytes = measure_query_shuffle_bytes(merge_exports, spark, population_dir)
    assert (
        0
        < measure_query_shuffle_bytes(
            patients.patients_by_condition, spark, population_dir
        )
        < 4 * merge_bytes
    )


def test_matches_typos_across_birth_decades_and_in_first_letter(spark):
    cases = [
        ("Dorna Vell", 1939, "Xorna Vell", 1940, 1),
        ("Kesia Brun", 1950, "esia Brun", 1949, 1),
        ("Milo Tarn", 1969, "zMilo Tarn", 1970, 1),
        ("Pavo Lind", 1980, "aPvo Lind", 1979, 1),
        ("Runa Holm", 1989, "una Holmr", 1990, 1),
        ("Sela Wick", 1999, "Sela Wock", 2001, 2),
    ]
    rows = [
        record(name=name, age=2022 - year, room_number=i)
        for i, (correct_name, birth_year, typo_name, typo_birth_year, _) in enumerate(
            cases
        )
        for name, year in [(correct_name, birth_year)] * 3
        + [(typo_name, typo_birth_year)]
    ]
    grouped = patients.identify_patients(create_df(spark, rows)).groupBy("room_number")
    expected = [(i, case[-1]) for i, case in enumerate(cases)]
    assert to_sorted_tuples(grouped.agg(F.count_distinct("patient_id"))) == expected


def test_skew_handling_preserves_patient_ids(spark):
    rng = random.Random(7)
    names = ["Ann Lee"] * 6 + [
        "Ann Lee - moved",
        "Ann Lee - Ray",
        "Bo Ray",
        "Unknown",
        None,
    ]

    def make_admission(i):
        rare_names = [f"Ann L{i}", f"Ann Lee - bed {i}", f"Ann Le{chr(0x4E00 + i)}"]
        return record(
            name=rng.choice(names + rare_names),
            age=rng.choice([None, *range(40, 46), 70]),
            blood_type=rng.choice(["O+"] * 6 + ["A-", None]),
            room_number=i,
        )

    rows = [make_admission(i) for i in range(600)] + [record()] * 50
    exports = create_df(spark, rows), create_df(spark, rows[::3], "admissions_extract")
    expected = to_sorted_tuples(patients.identify_patients_across_exports(*exports))
    with settings(spark, {ROWS_PER_TASK_SETTING: "30"}):
        assert (
            to_sorted_tuples(patients.identify_patients_across_exports(*exports))
            == expected
        )
    assert len(expected) == 601 and len({row[-1] for row in expected}) == 4


@pytest.mark.parametrize("name", ["Ann Lee", "Unknown Patient", None])
def test_skewed_name_is_spread_across_partitions(spark, as_if_huge, name):
    df = create_df(
        spark, [record(name=name, room_number=min(i, 300)) for i in range(600)]
    )
    partitioned_df = patients._partition_by_name(df, merging=True)
    assert (
        max(values(partitioned_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 40
    )


def test_prefiltered_lookup_does_not_shuffle_unmatched_rows(spark):
    df = stage_to_parquet(
        spark.range(20_000).selectExpr("nullif(id, 7) AS k", "sha(string(id)) AS text")
    )
    lookup_df = stage_to_parquet(
        spark.range(10).selectExpr("nullif(id, 7) AS k", "id AS figure")
    )
    expected = to_sorted_tuples(joins.look_up(df, lookup_df, ["k"], "left"))
    with settings(spark, NO_BROADCAST):
        result_df = joins.prefiltered_lookup(df, lookup_df, ["k"])
        assert measure_shuffle_bytes(spark, result_df.toArrow) < 20_000
        assert to_sorted_tuples(result_df) == expected
