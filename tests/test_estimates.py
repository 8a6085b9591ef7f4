"""Tests that each estimate is within its stated error bound of the exact result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, record, run_sql, to_sorted_tuples, values
from wardlens.operators.sampling import bootstrap_mean, stratified_sample
from wardlens.operators.sketches import frequent_values
from wardlens.plans import estimates
from wardlens.plans.cleaning_sql import CLEAN_BASIC
from wardlens.schema import BILL, CONDITION, INSURER, MEASURES, NUMERIC_COLUMNS, STAY
from wardlens.sources import dataset


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(data_dir):
    return run_sql(CLEAN_BASIC, data_dir).to_pandas()


def assert_near_rank(estimate, observed, quantile):
    min_rank = (observed < estimate).sum() + 1
    max_rank = (observed <= estimate).sum()
    n = len(observed)
    assert min_rank <= max_rank, "the estimate is not an observed value"
    assert (
        min_rank <= quantile * n + 0.01 * n + 1
        and max_rank >= quantile * n - 0.01 * n - 1
    )


def test_approx_medians_are_observed_values_within_rank_error(spark, data_dir, exact):
    medians = estimates.approx_medians(spark, data_dir).collect()
    assert [row.column_name for row in medians] == list(MEASURES)
    for row in medians:
        observed = exact[row.column_name].dropna()
        assert row.n == len(observed)
        assert_near_rank(row.median, observed, 0.5)


def test_statistics_per_condition_are_exact_except_quartiles(spark, data_dir, exact):
    stats = estimates.approx_describe_by_condition(spark, data_dir).collect()
    assert len(stats) == exact[CONDITION].nunique() * len(NUMERIC_COLUMNS)
    for condition, column, n, mean, std, minimum, *quartiles, maximum in stats:
        observed = exact[exact[CONDITION] == condition][column].dropna()
        assert n == len(observed)
        if not n:
            assert {mean, std, minimum, *quartiles, maximum} == {None}
            continue
        assert (mean, minimum, maximum) == pytest.approx(
            (observed.mean(), observed.min(), observed.max())
        )
        assert std == (pytest.approx(observed.std()) if n > 1 else None)
        assert quartiles == sorted(quartiles)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, observed, quantile)


def test_billing_box_plot_whiskers_and_outliers_match_quartiles(spark, data_dir, exact):
    bills = dict(list(exact.dropna(subset=BILL).groupby("hospital")[BILL]))
    boxes = estimates.approx_hospital_billing_box(spark, data_dir).collect()
    assert sorted(box.hospital for box in boxes) == sorted(bills)
    for box in boxes:
        observed = bills[box.hospital]
        for estimate, quantile in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert_near_rank(estimate, observed, quantile)
        q1, q3 = round(box.q1 * 100), round(box.q3 * 100)
        cents = (observed * 100).round()
        inliers = observed[cents.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        assert (box.n, box.n_outliers) == (len(observed), len(observed) - len(inliers))
        assert (box.whisker_lo, box.whisker_hi) == (inliers.min(), inliers.max())


def test_billing_density_matches_exact_kde_within_tolerance(spark, data_dir, exact):
    points = estimates.approx_billing_density(spark, data_dir).toPandas()
    curves = dict(list(points.groupby(INSURER)))
    bills = {
        insurer: v.dropna().to_numpy() for insurer, v in exact.groupby(INSURER)[BILL]
    }
    assert set(curves) == {
        insurer for insurer, observed in bills.items() if len(set(observed)) > 1
    }
    for insurer, curve in curves.items():
        curve, observed = curve.sort_values("i"), bills[insurer]
        grid = np.linspace(observed.min(), observed.max(), 200)
        bandwidth = observed.std(ddof=1) * len(observed) ** -0.2
        kernels = np.exp(-(((grid[:, None] - observed) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.to_numpy() == pytest.approx(grid) and set(curve.n) == {
            len(observed)
        }
        assert np.abs(curve.density - exact_density).max() <= exact_density.max() / 1000


def test_approx_distinct_patients_is_within_tolerance(spark, data_dir):
    patient_counts_sql = """
        SELECT hospital, count(*), count(DISTINCT
            (trim(regexp_replace(lower(name), '[_ ]+', ' ', 'g'), ' '), gender, blood_type))
        FROM admissions WHERE name IS NOT NULL AND hospital IS NOT NULL
        GROUP BY ROLLUP (hospital)"""
    estimated = to_sorted_tuples(estimates.approx_distinct_patients(spark, data_dir))
    expected = to_sorted_tuples(run_sql(patient_counts_sql, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimated, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_patient_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    raw_df = dataset.admissions(spark, large_dir)
    duplicated_df = (
        raw_df.union(raw_df).repartition(13).sortWithinPartitions("room_number")
    )
    expected_df, actual_df = (
        estimates.patients_per_hospital(df)
        for df in (raw_df.coalesce(1), duplicated_df)
    )
    assert to_sorted_tuples(expected_df.drop("n_rows")) == to_sorted_tuples(
        actual_df.drop("n_rows")
    )


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, large_dir, odd_dir
):
    for data_dir in (large_dir, odd_dir):
        raw_pdf = run_sql(
            "SELECT name, doctor, hospital FROM admissions", data_dir
        ).to_pandas()
        frequent_pdf = estimates.approx_frequent_values(spark, data_dir).toPandas()
        assert set(frequent_pdf.n_total) == {len(raw_pdf)}
        for column in raw_pdf:
            counts = raw_pdf[column].value_counts()
            approx_counts = (
                frequent_pdf[frequent_pdf.column_name == column]
                .set_index("frequent_value")
                .approx_count
            )
            assert set(counts[counts >= 0.001 * len(raw_pdf)].index) <= set(
                approx_counts.index
            )
            assert (counts[approx_counts.index] >= 0.0005 * len(raw_pdf)).all()
            assert (
                (counts[approx_counts.index] - approx_counts).abs()
                <= 0.0005 * len(raw_pdf)
            ).all()


def test_frequent_values_are_retained_when_sketch_exceeds_capacity(spark):
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 1000 = 0, -1, id) v", "NULL gap"
    )
    ((column, value, count, total),) = frequent_values(df, ["v", "gap"]).collect()
    assert (column, value, total) == ("v", "-1", 400_000) and abs(count - 400) <= 50


def test_stratified_sample_has_clean_rows_with_expected_sizes_and_weights(
    spark, data_dir, exact
):
    sample_df = estimates.sample_by_condition(spark, data_dir, size=50)
    assert set(to_sorted_tuples(sample_df.drop("weight"))) <= set(
        to_sorted_tuples(run_sql(CLEAN_BASIC, data_dir))
    )
    sample_strata = (
        sample_df.toArrow().to_pandas().fillna({CONDITION: "-"}).groupby(CONDITION)
    )
    population_strata = exact.fillna({CONDITION: "-"}).groupby(CONDITION)
    assert (
        sample_strata.size().to_dict()
        == population_strata.size().clip(upper=50).to_dict()
    )
    assert sample_strata.weight.sum().to_dict() == pytest.approx(
        population_strata.size().to_dict()
    )
    standard_errors = population_strata.age.std() / sample_strata.age.count() ** 0.5
    z_scores = (
        sample_strata.age.mean() - population_strata.age.mean()
    ).abs() / standard_errors
    assert z_scores.max() < 5


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    df = create_df(spark, [record(room_number=i) for i in range(3000)])
    duplicated_df = df.union(df.where("room_number < 100")).repartition(7)

    def sample_rooms(input_df, seed):
        return sorted(
            values(stratified_sample(input_df, [CONDITION], 30, seed), "room_number")
        )

    assert sample_rooms(df, 1) == sample_rooms(duplicated_df, 1) != sample_rooms(df, 2)
    assert len(set(sample_rooms(duplicated_df, 1))) == 30


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir, exact):
    stays = dict(list(exact.dropna(subset=STAY).groupby(CONDITION)[STAY]))
    intervals = estimates.stay_bootstrap_intervals(spark, data_dir).collect()
    assert sorted(row[CONDITION] for row in intervals) == sorted(stays)
    rng = np.random.default_rng(1)
    for condition, n, mean, lower, upper in intervals:
        observed = stays[condition].to_numpy()
        assert (n, mean) == (len(observed), pytest.approx(observed.mean()))
        assert observed.min() <= lower <= upper <= observed.max()
        if n >= 30:
            means = rng.choice(observed, (5000, n)).mean(axis=1)
            lower_min, lower_max, upper_min, upper_max = np.quantile(
                means, [0.005, 0.05, 0.95, 0.995]
            )
            assert lower_min <= lower <= lower_max and upper_min <= upper <= upper_max


def test_bootstrap_is_deterministic_for_a_given_seed(spark):
    df = spark.range(500).select(
        (F.col("id") % 2).alias("k"), (F.col("id") % 37).alias("days")
    )
    baseline, same_seed_result, other_seed_result = (
        to_sorted_tuples(
            bootstrap_mean(df.repartition(num_partitions), ["k"], "days", seed)
        )
        for num_partitions, seed in ((1, 5), (9, 5), (1, 6))
    )
    assert baseline == same_seed_result != other_seed_result
