"""Test grouped aggregates, distributions and cohorts against known values, NumPy and pandas."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, create_df, record, to_sorted_tuples, values
from wardlens import cohort
from wardlens.functions.measures import DIED, SURVIVED
from wardlens.operators import boxes, distributions, grouping, profiling, trends
from wardlens.operators.cohorts import facet_values
from wardlens.operators.correlation import compute_correlations
from wardlens.schema import ADMITTED, STAY, SchemaError

SKEWED_VALUES = [1, 2, 3, 4, 5, 6, 7, 31]

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
amounts = st.integers(-300, 300).map(lambda cents: cents / 100)


def create_numeric_df(spark, observations):
    rows = [("g", None if value is None else float(value)) for value in observations]
    return spark.createDataFrame(rows, "k string, v double")


def test_rate_denominator_includes_all_rows(spark):
    df = create_df(
        spark, [record(survived=text) for text in ("Yes", "Yes", "No", None, "no")]
    )
    assert to_sorted_tuples(grouping.group_rate(df, ["hospital"], DIED)) == [
        ("North", 0.2)
    ]
    assert to_sorted_tuples(grouping.group_rate(df, ["hospital"], SURVIVED)) == [
        ("North", 0.4)
    ]


def test_null_keys_form_a_group_unless_dropped(spark):
    df = spark.createDataFrame(
        [("a", 2.0), ("a", 3.0), ("a", np.nan), (None, 9.0)], ["k", "v"]
    )
    assert to_sorted_tuples(grouping.group_mean(df, ["k"], "v", scale=0)) == [
        ("a", 3.0),
        (None, 9.0),
    ]
    assert to_sorted_tuples(
        grouping.group_mean(df, ["k"], "v", drop_null_keys=True)
    ) == [("a", 2.5)]
    assert to_sorted_tuples(grouping.group_count(df, ["k"])) == [("a", 3), (None, 1)]


def test_group_mean_rounds_half_up(spark):
    df = spark.range(1000, 3000).selectExpr("id DIV 2 AS k", "id / 100 AS v")
    means = to_sorted_tuples(grouping.group_mean(df, ["k"], "v", scale=2))
    assert means == [(k, (2 * k + 1) / 100) for k in range(500, 1500)]


def test_group_count_if_returns_zero_without_matches(spark):
    df = create_df(spark, [record(survived="No")])
    assert to_sorted_tuples(grouping.group_count_if(df, ["hospital"], SURVIVED)) == [
        ("North", 0)
    ]


def test_value_frequencies_exclude_nulls_and_break_ties_by_value(spark):
    df = spark.createDataFrame(
        [(k,) for k in ("b", None, "c", "a", "c", "B", "c")], ["k"]
    )
    expected = [
        (1, "c", 3, 50.0),
        (2, "B", 1, 16.7),
        (3, "a", 1, 16.7),
        (4, "b", 1, 16.7),
    ]
    assert to_sorted_tuples(grouping.compute_value_frequencies(df, "k")) == expected
    assert to_sorted_tuples(grouping.head(df, ["k"], 2)) == [(1, None), (2, "B")]


def test_profiling_handles_single_row_and_empty_input(spark):
    assert to_sorted_tuples(
        profiling.summary_stats(create_numeric_df(spark, [2.345]), ["v"])
    ) == [(1, 2.35, None)]
    assert to_sorted_tuples(
        profiling.summary_stats(create_numeric_df(spark, []), ["v"])
    ) == [(0, None, None)]
    assert to_sorted_tuples(
        profiling.approx_median(create_numeric_df(spark, []), ["v"])
    ) == [("v", 0, None)]
    assert to_sorted_tuples(distributions.describe(create_numeric_df(spark, [2]))) == [
        ("v", 1, 2, None, *[2] * 5)
    ]
    for empty_sample in ([], [None]):
        assert to_sorted_tuples(
            distributions.describe(create_numeric_df(spark, empty_sample))
        ) == [("v", 0, *[None] * 7)]
        assert distributions.histogram(
            create_numeric_df(spark, empty_sample), ["v"]
        ).isEmpty()


def test_nan_counts_as_missing(spark):
    assert to_sorted_tuples(
        profiling.null_counts(create_numeric_df(spark, [1, None, np.nan]))
    ) == [("k", 0), ("v", 2)]


def test_approx_median_is_observed_value_and_exact_median_is_interpolated(spark):
    assert values(
        profiling.approx_median(create_numeric_df(spark, SKEWED_VALUES), ["v"]),
        "median",
    ) == [4]
    assert values(
        distributions.describe(create_numeric_df(spark, SKEWED_VALUES)), "p50"
    ) == [4.5]


def test_histogram_keeps_empty_bins_and_widens_range_for_constant_input(spark):
    skewed_df = distributions.histogram(
        create_numeric_df(spark, SKEWED_VALUES), ["v"], bins=3
    )
    constant_df = distributions.histogram(
        create_numeric_df(spark, [5, 5]), ["v"], bins=3
    )
    assert to_sorted_tuples(skewed_df) == [
        ("v", 0, 1, 11, 7),
        ("v", 1, 11, 21, 0),
        ("v", 2, 21, 31, 1),
    ]
    assert_rows_equal(
        constant_df.select("lo", "n"), [(4.5, 0), (4.5 + 1 / 3, 2), (4.5 + 2 / 3, 0)]
    )


def test_value_on_bin_edge_falls_into_upper_bin(spark):
    edge_values_df = create_numeric_df(spark, [(10 + 7 * i) / 100 for i in range(31)])
    assert values(
        distributions.histogram(edge_values_df, ["v"]).orderBy("bin"), "n"
    ) == [1] * 29 + [2]


def test_kde_endpoints_match_known_densities(spark):
    densities = values(
        distributions.kde(create_numeric_df(spark, SKEWED_VALUES), ["v"]).orderBy("i"),
        "density",
    )
    assert (len(densities), densities[0], densities[-1]) == pytest.approx(
        (200, 0.046878933, 0.007765702)
    )
    assert distributions.kde(create_numeric_df(spark, [5, 5, None]), ["v"]).isEmpty()


def test_whiskers_stay_between_quartiles_and_iqr_fences(spark):
    skewed_df = create_numeric_df(spark, SKEWED_VALUES)
    mostly_zero_df = create_numeric_df(spark, [0, 0, 0, 100])
    assert to_sorted_tuples(boxes.box_stats(skewed_df, ["k"], "v")) == [
        ("g", 8, 2.75, 4.5, 6.25, 1, 7, 1)
    ]
    assert to_sorted_tuples(boxes.box_stats(mostly_zero_df, ["k"], "v")) == [
        ("g", 4, 0, 0, 25, 0, 25, 1)
    ]
    assert to_sorted_tuples(
        boxes.find_box_outliers(
            create_numeric_df(spark, [*SKEWED_VALUES, np.nan]), ["k"], "v"
        )
    ) == [("g", 31)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_numeric_df(spark, [0.1, 0.1, 0.2, 0.3, 0.6])
    assert to_sorted_tuples(boxes.compute_iqr_fences(df, ["k"], "v")) == [
        ("g", -0.2, 0.6)
    ]
    assert values(boxes.approx_box_stats(df, ["k"], "v"), "n_outliers") == [0]


def test_step_intervals_skip_null_stays_and_rolling_mean_uses_calendar_days(spark):
    days = [date(2022, 1, day) for day in (1, 3, 30, 31)]
    stays = [("g", day, stay) for day, stay in zip(days, (2, None, 4, 9))]
    df = spark.createDataFrame(stays, ["k", ADMITTED, STAY])
    steps_df = trends.step_intervals(trends.daily_trend(df, ["k"]), ["k"]).drop("k")
    assert to_sorted_tuples(steps_df) == [
        (days[0], days[2], 2),
        (days[2], days[3], 4),
        (days[3], None, 9),
    ]
    rolling_df = trends.rolling_trend(df, ["k"]).select(
        ADMITTED, "n_30d", "avg_stay_30d"
    )
    assert to_sorted_tuples(rolling_df) == [
        (days[0], 1, 2),
        (days[2], 2, 3),
        (days[3], 2, 6.5),
    ]


@pytest.mark.parametrize(
    "choice, size", [(None, 4), ([], 0), (["a"], 2), (["a", "a", None], 3), ([None], 1)]
)
def test_cohort_filters_by_selected_values(spark, choice, size):
    df = create_df(spark, [record(hospital=name) for name in ("a", None, "b", "a")])
    assert cohort(df, {"hospital": choice}).count() == size


def test_selecting_all_facet_values_returns_all_rows(spark):
    df = create_df(
        spark, [record(hospital=name) for name in ("a", None, "A", "a ", "")]
    )
    options = values(facet_values(df, ["hospital"]), "facet_value")
    assert cohort(df, {"hospital": options}).count() == len(options) == 5


def test_cohort_rejects_invalid_filters(spark):
    with pytest.raises(TypeError):
        cohort(create_df(spark, []), {"hospital": "North"})
    with pytest.raises(SchemaError, match="treatment"):
        cohort(create_df(spark, [], "admissions_extract"), {"treatment": ["Surgery"]})


@few_examples
@given(st.lists(amounts, min_size=2, max_size=60))
def test_statistics_match_pandas(spark, observed):
    frequencies = distributions.Frequencies.of(
        create_numeric_df(spark, observed), ["v"]
    )
    assert_rows_equal(frequencies.describe(), [("v", *pd.Series(observed).describe())])
    assert sum(values(frequencies.histogram(), "n")) == len(observed)


@few_examples
@given(
    st.lists(st.tuples(st.none() | amounts, st.none() | st.integers(0, 3)), max_size=40)
)
def test_correlations_match_pandas(spark, points):
    complete_pairs = pd.DataFrame(points, columns=["a", "b"], dtype=float).dropna()
    has_variance = complete_pairs.nunique().min() > 1
    expected = [
        pdf.a.corr(pdf.b) if has_variance else None
        for pdf in (complete_pairs, complete_pairs.rank())
    ]
    result_df = compute_correlations(
        spark.createDataFrame(points, "a double, b int"), ["a", "b"]
    )
    assert to_sorted_tuples(result_df) == [
        pytest.approx(("a", "b", len(complete_pairs), *expected), abs=1e-12)
    ]
