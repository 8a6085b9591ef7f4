"""Tests for skew handling, broadcast size checks, and the scans and shuffles in query plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    get_executed_plan,
    record,
    settings,
    to_sorted_tuples,
    values,
)
from wardlens import Store
from wardlens.catalog import discover_queries
from wardlens.operators.joins import (
    KeySet,
    fits_broadcast,
    join_on,
    look_up,
    with_group_sums,
)
from wardlens.operators.sequences import Sequences
from wardlens.operators.skew import ROWS_PER_TASK_SETTING, find_skewed_groups
from wardlens.operators.upserts import upsert_changes
from wardlens.plans.tables import materialize
from wardlens.plans.visits import flag_return_visits
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset


@pytest.fixture
def lopsided(spark):
    """Skewed data: a third of rows have a null key, a third key 0, and the rest form small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 40 + 1 END AS k"
    return spark.range(0, 600, 1, 10).selectExpr(key_expr, "id", "id % 7 AS v")


def get_max_partition_size(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("keys", [["k"], []])
def test_split_groups_match_native_window_functions(lopsided, as_if_huge, keys):
    v = F.col("v")
    predicate = "id NOT BETWEEN 100 AND 400 AND v > 0"
    window = Window.partitionBy(*keys)
    expected_df = lopsided.where(predicate).select(
        "*",
        *(
            f.over(window.orderBy("id"))
            for f in (F.lag(v), F.lead(v), F.row_number(), F.sum(v))
        ),
        F.sum(v).over(window),
    )
    sequences = Sequences.of(lopsided, keys, ["id"])
    assert max(values(sequences.blocks.groupBy(*keys, "_block").count(), "count")) <= 30
    sequences = (
        sequences.where(predicate)
        .with_previous("a", v)
        .with_next("b", v)
        .with_position("c")
    )
    assert to_sorted_tuples(
        sequences.with_running_total("d", v).with_totals(e=v).rows
    ) == to_sorted_tuples(expected_df)


def test_small_groups_use_one_shuffle_and_no_join(lopsided):
    plan = get_executed_plan(
        Sequences.of(lopsided, ["k"], ["id"]).with_position("place").rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_small_lookup_table_is_broadcast(lopsided):
    plan = get_executed_plan(
        look_up(lopsided, stage_to_parquet(lopsided.groupBy("k").count()), ["k"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(lopsided, as_if_huge, how):
    lookup_df = stage_to_parquet(
        lopsided.where("k IS NULL OR k < 20").groupBy("k").count()
    )
    salted_df, expected_df = (
        join(lopsided, lookup_df, ["k"], how) for join in (look_up, join_on)
    )
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(expected_df)


def test_identical_rows_of_skewed_key_are_spread_across_partitions(spark, as_if_huge):
    df = spark.range(0, 1200, 1, 12).selectExpr("id DIV 2000 AS k")
    assert (
        get_max_partition_size(
            look_up(df, stage_to_parquet(df.groupBy("k").count()), ["k"])
        )
        <= 400
    )


@pytest.mark.parametrize("note", ["{}", "array(struct({}))", "map(1, binary({}))"])
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, note):
    lookup_df = stage_to_parquet(
        spark.range(20_000).selectExpr("id", note.format("repeat('x', 3600)") + " note")
    )
    assert not fits_broadcast(lookup_df) and fits_broadcast(lookup_df.select("id"))
    assert "Broadcast" not in get_executed_plan(
        look_up(stage_to_parquet(spark.range(9)), lookup_df, ["id"], "left")
    )


def test_long_keys_are_broadcast_as_hashes(spark):
    df = spark.range(20_000).selectExpr(
        "id", "repeat('x', 3600) AS note", "1 AS version"
    )
    plan = get_executed_plan(
        upsert_changes(
            stage_to_parquet(df.limit(5)),
            stage_to_parquet(df),
            ["id", "note"],
            ["version"],
        )
    )
    broadcasts = [line for line in plan.splitlines() if "BroadcastExchange" in line]
    assert broadcasts and not [line for line in broadcasts if "string" in line]


def test_key_set_too_large_to_broadcast_filters_exactly(lopsided, as_if_huge):
    batch_df = stage_to_parquet(lopsided.where("k IS NULL OR k BETWEEN 5 AND 9"))
    key_set = KeySet(batch_df, ["k"])
    assert "bit_or" in get_executed_plan(key_set.members(lopsided))
    assert to_sorted_tuples(key_set.members(lopsided)) == to_sorted_tuples(batch_df)
    assert to_sorted_tuples(key_set.others(lopsided)) == to_sorted_tuples(
        lopsided.where("k NOT BETWEEN 5 AND 9")
    )


def test_skewed_group_in_small_file_is_split(spark):
    df = spark.range(0, 2_000_000, 1, 1).selectExpr(
        "0 k", "id DIV 1000 a", "id % 1000 b"
    )
    sequences = Sequences.of(stage_to_parquet(df), ["k"], ["a", "b"])
    assert max(values(sequences.blocks.groupBy("_block").count(), "count")) <= 250_000


def test_detects_all_skewed_groups(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: "2"}):
        skewed_groups_df = find_skewed_groups(
            spark.range(90_000).selectExpr("id DIV 3 AS k"), ["k"]
        )
        assert skewed_groups_df.count() == 30_000


def test_visits_with_placeholder_name_are_spread_across_partitions(spark, request):
    visits = [record(name="Unknown Patient", hospital=str(i)) for i in range(1200)]
    visits = create_df(
        spark, [*visits, visits[0] | {"date_of_admission": "01/08/2022"}]
    )
    expected = to_sorted_tuples(flag_return_visits(visits))
    request.getfixturevalue("as_if_huge")
    flagged_df = flag_return_visits(visits)
    assert (
        to_sorted_tuples(flagged_df) == expected
        and get_max_partition_size(flagged_df) <= 600
    )


@pytest.mark.parametrize(
    "name, most",
    [("admissions_report", 33), ("outcome_dashboard", 42), ("facility_dashboard", 22)],
)
def test_reports_and_dashboards_stay_within_job_limit(spark, small_dir, name, most):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        discover_queries()[name](spark, small_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(name)) <= most


def test_group_sums_match_window_sums(lopsided, as_if_huge):
    expected_df = lopsided.withColumn("total", F.sum("v").over(Window.partitionBy("k")))
    assert to_sorted_tuples(
        with_group_sums(lopsided, ["k"], {"total": "v"})
    ) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_basic", 1),
        ("clean_full", 1),
        ("condition_scorecard", 2),
        ("grouped_report", 2),
        ("missing_by_hospital", 2),
        ("approx_frequent_values", 2),
        ("stay_box_stats", 3),
        ("hospital_peak_census", 3),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(spark, small_dir, name, shuffles):
    plan = get_executed_plan(discover_queries()[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|Arrow|Join|Cartesian", plan)


def test_aggregation_does_not_shuffle_name_column(spark, small_dir):
    plan = get_executed_plan(discover_queries()["stay_by_condition"](spark, small_dir))
    assert not [
        line for line in plan.splitlines() if "Exchange" in line and "name#" in line
    ]


def test_hospital_ranking_applies_partial_top_n_before_shuffle(spark, small_dir):
    plan = get_executed_plan(
        discover_queries()["hospital_readmission_ranking"](spark, small_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_each_date_is_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(
            discover_queries()["stay_rolling_trend"](spark, small_dir)
        ).count("(?!0000)")
        == 2
    )


def test_pushes_down_hospital_filter_but_not_treatment_filter(spark, small_dir):
    scan = get_executed_plan(
        discover_queries()["cohort_facility"](spark, small_dir)
    ).split("FileScan")[1]
    pushed_filters = scan.split("PushedFilters")[1].split("ReadSchema")[0]
    assert "hospital" in pushed_filters and "treatment" not in pushed_filters


def test_materialized_table_supports_partition_and_column_pruning(
    spark, small_dir, tmp_path
):
    materialized_df = materialize(
        dataset.admissions(spark, small_dir), Store(spark, tmp_path)
    )
    plan = get_executed_plan(
        materialized_df.where("admission_year = 2022").select("age")
    )
    assert "ReadSchema: struct<age:int>" in plan and re.search(
        r"PartitionFilters: \[.*2022", plan
    )
