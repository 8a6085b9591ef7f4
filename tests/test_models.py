"""Tests that validate the models against NumPy reference solutions and held-out admissions."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    make_message,
    record,
    run_sql,
    to_sorted_tuples,
    values,
)
from wardlens import BASIC, Store, clean
from wardlens.models import (
    calibration,
    forecast,
    predictor,
    risk_factors,
    scoring,
    segments,
    smoothing,
)
from wardlens.models.stay_effects import compute_adjusted_stays, hospital_stay_effects
from wardlens.operators.cleaning import since
from wardlens.plans.cleaning_sql import CLEAN_BASIC, CLEAN_DISPLAY
from wardlens.schema import ADMITTED, BILL, CONDITION, STAY
from wardlens.sources import dataset
from wardlens.streaming.records_sql import STREAM_CLEAN_INGEST

NEW_MESSAGES_SQL = (
    f"FROM ({STREAM_CLEAN_INGEST}) WHERE date_of_admission >= DATE '2025-01-01'"
)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(query, data_dir):
    return run_sql(query, data_dir).to_pandas()


def read_new_messages(spark, data_dir):
    return since(dataset.feed(spark, data_dir), cutoff=date(2025, 1, 1))


def join_messages(scores, data_dir, filter_messages=lambda messages: messages):
    messages = filter_messages(table(NEW_MESSAGES_SQL, data_dir))
    scores = scores.drop(CONDITION).toPandas()
    assert sorted(scores.message_id) == sorted(messages.message_id)
    return messages.merge(scores, on="message_id", suffixes=("", "_scored"))


def predict_condition_means(train_pdf, target, test_pdf):
    return (
        test_pdf[CONDITION]
        .map(target.groupby(train_pdf[CONDITION]).mean())
        .fillna(target.mean())
    )


def roc_area(labels, scores):
    positive_ranks = scores.rank()[labels == 1]
    n_positive = (labels == 1).sum()
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (labels == 0).sum()
    )


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_readmission_model_beats_condition_rate_baseline(
    spark, request, size, tmp_path
):
    data_dir = request.getfixturevalue(size)
    store = Store(spark, tmp_path)
    scoring.train_readmission_risk(dataset.admissions(spark, data_dir), store)
    scores_df = scoring.score_readmission_risk(
        read_new_messages(spark, data_dir), store
    )
    scored_pdf = join_messages(scores_df, data_dir)
    assert scored_pdf.risk.between(0, 1).all()
    assert scored_pdf.actual.equals(scored_pdf.readmission.map({"Yes": 1.0, "No": 0.0}))

    train_pdf = table(CLEAN_DISPLAY, data_dir).query("readmission in ('Yes', 'No')")
    test_pdf = scored_pdf.dropna(subset="actual")
    baseline_risk = predict_condition_means(
        train_pdf, train_pdf.readmission == "Yes", test_pdf
    )
    baseline_metrics, model_metrics = (
        (
            len(test_pdf),
            roc_area(test_pdf.actual, risk),
            ((test_pdf.actual - risk) ** 2).mean(),
        )
        for risk in (baseline_risk, test_pdf.risk)
    )
    assert (
        model_metrics[1] > baseline_metrics[1] + 0.02
        and model_metrics[2] < baseline_metrics[2]
    )
    reported = to_sorted_tuples(scoring.evaluate_readmission_risk(scores_df, store))
    assert [row[1:] for row in reported] == [
        pytest.approx(x, 1e-11) for x in (baseline_metrics, model_metrics)
    ]


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_stay_model_beats_condition_mean_baseline(spark, request, size, tmp_path):
    data_dir = request.getfixturevalue(size)
    store = Store(spark, tmp_path)
    scoring.train_stay(dataset.admissions(spark, data_dir), store)
    scores_df = scoring.score_stay(read_new_messages(spark, data_dir), store)
    scored_pdf = join_messages(scores_df, data_dir)
    assert scored_pdf.predicted_stay.between(
        0, 1000
    ).all() and scored_pdf.actual_stay.equals(scored_pdf[STAY])

    train_pdf = table(CLEAN_DISPLAY, data_dir).query(f"{STAY} >= 0")
    test_pdf = scored_pdf.query("actual_stay >= 0")
    baseline_mae, model_mae = (
        (test_pdf.actual_stay - predicted).abs().mean()
        for predicted in (
            predict_condition_means(train_pdf, train_pdf[STAY], test_pdf),
            test_pdf.predicted_stay,
        )
    )
    assert model_mae <= 0.95 * baseline_mae
    expected = [
        ("baseline", len(test_pdf), baseline_mae),
        ("model", len(test_pdf), model_mae),
    ]
    assert_rows_equal(scoring.evaluate_stay(scores_df, store), expected)


def test_billing_model_beats_median_baseline(spark, medium_dir):
    scores_df = scoring.billing_anomaly_scores(spark, medium_dir)
    scored_pdf = join_messages(
        scores_df, medium_dir, lambda messages: messages[messages[BILL] > 0]
    )
    ratio = scored_pdf[BILL] / scored_pdf.expected_billing
    assert scored_pdf.score.to_numpy() == pytest.approx(np.log(ratio).to_numpy())
    assert scored_pdf.flagged.equals((ratio > 3) | (ratio < 1 / 3))
    median = table(CLEAN_DISPLAY, medium_dir).query(f"{BILL} > 0")[BILL].median()
    assert (
        scored_pdf.score.abs().mean()
        <= 0.6 * np.log(scored_pdf[BILL] / median).abs().mean()
    )


@pytest.mark.parametrize(
    "train, score, result, unknown",
    [
        (
            scoring.train_readmission_risk,
            scoring.score_readmission_risk,
            "risk",
            ["readmission"],
        ),
        (scoring.train_cost, scoring.score_bills, "expected_billing", [BILL]),
        (
            scoring.train_stay,
            scoring.score_stay,
            "predicted_stay",
            ["discharge_date", BILL, "test_results", "readmission", "survived"],
        ),
    ],
)
def test_predictions_have_no_target_leakage_or_nulls(
    spark, odd_dir, tmp_path, train, score, result, unknown
):
    outcomes = {"discharge_date": "03/01/2022", BILL: 9e5, "test_results": "Abnormal"}
    outcomes |= {"readmission": "Yes", "survived": "No"}
    messages = [
        *[make_message(1)] * 2,
        make_message(
            2, name="Other", **{column: outcomes[column] for column in unknown}
        ),
        make_message(3, **dict.fromkeys(record()) | {BILL: 1.0}),
        make_message(4, hospital="New", medical_condition="New", age=2**31 - 1),
    ]
    train(dataset.admissions(spark, odd_dir), Store(spark, tmp_path))
    scores_df = score(
        create_df(spark, messages, "admission_feed"), Store(spark, tmp_path)
    )
    original, modified, *edge_cases = values(scores_df.orderBy("message_id"), result)
    assert (
        original == modified
        and len(edge_cases) == 2
        and all(0 <= value < math.inf for value in edge_cases)
    )


@pytest.mark.parametrize("history", [[], [record()]])
def test_model_trains_on_empty_or_single_row_input(spark, tmp_path, history):
    store = Store(spark, tmp_path)
    scoring.train_readmission_risk(create_df(spark, history), store)
    scores_df = scoring.score_readmission_risk(
        create_df(spark, [make_message(1)], "admission_feed"), store
    )
    assert 0 <= scores_df.first().risk <= 1


def test_success_probabilities_are_calibrated_on_holdout_year(spark, medium_dir):
    holdout_pdf = table(
        f"FROM ({CLEAN_DISPLAY}) WHERE {ADMITTED} >= DATE '2024-01-01'", medium_dir
    )
    bins_pdf = (
        calibration.treatment_success_calibration(spark, medium_dir)
        .orderBy("band")
        .toPandas()
    )
    assert (
        list(bins_pdf.band) == list(range(1, 11))
        and bins_pdf.n.max() - bins_pdf.n.min() <= 1
    )
    assert bins_pdf.n.sum() == len(holdout_pdf)
    assert bins_pdf.n_success.sum() == (holdout_pdf.test_results == "Normal").sum()
    observed_rates = bins_pdf.n_success / bins_pdf.n
    assert bins_pdf.mean_predicted.is_monotonic_increasing
    assert (observed_rates - bins_pdf.mean_predicted).abs().mean() <= 0.05
    assert observed_rates.iloc[-1] - observed_rates.iloc[0] >= 0.4


def test_calibration_splits_ties_evenly_and_omits_empty_bins(spark, as_if_huge):
    predictions = [(0.5, i % 2) for i in range(40)] + [
        (0.6 + i / 1000, 1) for i in range(40)
    ]
    bins_df = calibration.compute_calibration_bins(
        spark.createDataFrame(predictions, ["predicted", "label"]), 4
    )
    expected = [
        (1, 20, 10, 0.5),
        (2, 20, 10, 0.5),
        (3, 20, 20, 0.6095),
        (4, 20, 20, 0.6295),
    ]
    assert_rows_equal(bins_df, expected)
    sparse_bins_df = calibration.compute_calibration_bins(
        spark.createDataFrame(predictions[:3], ["predicted", "label"])
    )
    assert (
        values(sparse_bins_df, "n") == [1, 1, 1]
        and sum(values(sparse_bins_df, "n_success")) == 1
    )


def assert_matches_newton_solution(odds_ratios_df, pdf):
    terms = {("intercept", None): np.ones(len(pdf)), ("age", None): pdf.age / 10}
    for factor in risk_factors.FACTORS:
        terms |= {
            (factor, value): pdf[factor] == value for value in set(pdf[factor].dropna())
        }
    x = np.column_stack(list(terms.values()))
    died = (pdf.survived == "No").to_numpy()
    ridge = np.diag([0] + [0.001] * (len(terms) - 1))
    weights = np.zeros(len(terms))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - died) / len(x) + ridge @ weights)

    fitted = {row[:2]: row for row in odds_ratios_df.collect()}
    assert set(fitted) == set(terms)
    assert [fitted[term].odds_ratio for term in terms] == pytest.approx(
        np.exp(weights), rel=1e-5
    )
    assert [fitted[term].n for term in terms] == [len(x), len(x), *x[:, 2:].sum(axis=0)]


def test_odds_ratios_match_newtons_method(spark, data_dir):
    pdf = (
        table(CLEAN_BASIC, data_dir)
        .dropna(subset="age")
        .query("survived in ('Yes', 'No')")
    )
    assert_matches_newton_solution(
        risk_factors.mortality_risk_factors(spark, data_dir), pdf
    )


@pytest.fixture
def largest_collect(spark, monkeypatch):
    """Return a callable that reports the most rows collected to the driver in one call so far."""
    row_counts, df_class = [0], type(spark.range(0))

    def track_row_count(method):
        return lambda df: row_counts.append(len(collected := method(df))) or collected

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, track_row_count(getattr(df_class, name)))
    return lambda: max(row_counts)


@pytest.fixture
def long_tail():
    rng, n = np.random.default_rng(2), 6000
    conditions = np.where(
        rng.random(n) < 0.85, rng.integers(0, 3, n), rng.integers(3, 400, n)
    )
    return pd.DataFrame(
        {
            "hospital": rng.integers(0, 300, n).astype(str),
            CONDITION: conditions.astype(str),
            "admission_type": np.minimum(rng.zipf(4.5, n), 30).astype(str),
            "gender": rng.choice(["Female", "Male"], n),
            "age": rng.integers(0, 99, n),
            "survived": np.where(
                rng.random(n) < 0.05 + conditions % 2 / 10, "No", "Yes"
            ),
            STAY: conditions % 7 + rng.integers(0, 5, n),
        }
    )


def test_rare_categories_are_fitted_without_collecting_to_driver(
    spark, long_tail, largest_collect
):
    odds_ratios_df = risk_factors.fit_mortality_odds_ratios(
        spark.createDataFrame(long_tail), slots_per_factor=4
    )
    assert largest_collect() <= 14 * 14
    assert_matches_newton_solution(odds_ratios_df, long_tail)


def test_odds_ratios_require_both_outcome_classes(spark):
    assert risk_factors.fit_mortality_odds_ratios(
        create_df(spark, [record(), record(survived="no")])
    ).isEmpty()
    null_factors = dict.fromkeys(risk_factors.FACTORS)
    df = create_df(
        spark,
        [record(survived=outcome, **null_factors) for outcome in ("Yes", "Yes", "No")],
    )
    age, intercept = to_sorted_tuples(risk_factors.fit_mortality_odds_ratios(df))
    assert (age[3], intercept[3]) == pytest.approx((1, 0.5), rel=1e-4)


def reference_ridge_solution(pdf):
    x = pd.get_dummies(pdf[["hospital", CONDITION]], prefix_sep="=").astype(float)
    mean = pdf[STAY].mean()
    effects = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (pdf[STAY] - mean)
    )
    effects = dict(zip(x.columns, effects))
    return [
        (name, len(stays), stays.mean(), mean + effects[f"hospital={name}"])
        for name, stays in pdf.groupby("hospital")[STAY]
    ]


def test_stay_effects_match_ridge_solution(spark, data_dir):
    pdf = table(CLEAN_BASIC, data_dir).dropna(subset=["hospital", CONDITION, STAY])
    expected = reference_ridge_solution(pdf)
    actual = to_sorted_tuples(hospital_stay_effects(spark, data_dir))
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_stay_effects_converge_when_hospitals_share_few_conditions(spark):
    rows = [(f"h{i}", f"c{i}", 5 * i + j % 3) for i in range(8) for j in range(400)]
    rows += [(f"h{i}", f"c{i + 1}", 0) for i in range(7)]
    pdf = pd.DataFrame(rows, columns=["hospital", CONDITION, STAY])
    actual = to_sorted_tuples(compute_adjusted_stays(spark.createDataFrame(pdf)))
    assert actual == [
        pytest.approx(row, abs=1e-6) for row in reference_ridge_solution(pdf)
    ]


def test_stay_effects_are_not_collected_to_driver(spark, long_tail, largest_collect):
    adjusted_df = compute_adjusted_stays(spark.createDataFrame(long_tail))
    assert largest_collect() == 1
    assert to_sorted_tuples(adjusted_df) == [
        pytest.approx(row, abs=1e-6) for row in reference_ridge_solution(long_tail)
    ]


@pytest.mark.parametrize(
    "model",
    [
        scoring.READMISSION_PREDICTOR,
        scoring.COST_PREDICTOR,
        calibration.SUCCESS_PREDICTOR,
    ],
)
def test_fit_converges_or_raises(spark, small_dir, monkeypatch, model):
    train_df = model.labelled(clean(dataset.admissions(spark, small_dir)))
    losses = model.fit(train_df).stages[-1].summary.objectiveHistory
    assert (
        len(losses) < predictor.MAX_ITERATIONS
        and losses[-3] - losses[-1] < 1e-6 * losses[0]
    )
    monkeypatch.setattr(predictor, "MAX_ITERATIONS", 3)
    with pytest.raises(ArithmeticError, match="did not settle"):
        model.fit(train_df)


def test_beta_prior_maximizes_marginal_likelihood(spark, data_dir):
    rates_df = smoothing.smoothed_readmission_rates(spark, data_dir)
    counts_sql = f"""SELECT hospital, count(*), count(*) FILTER (readmission = 'Yes')
                 FROM ({CLEAN_BASIC}) WHERE hospital IS NOT NULL GROUP BY ALL"""
    rows = to_sorted_tuples(rates_df)
    assert [row[:3] for row in rows] == to_sorted_tuples(run_sql(counts_sql, data_dir))
    ((a, b),) = {row[3:5] for row in rows}
    assert all(
        rate == pytest.approx((k + a) / (n + a + b)) for _, n, k, _, _, rate in rows
    )

    def log_likelihood(a, b):
        def log_beta(x, y):
            return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

        return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for _, n, k, *_ in rows)

    grid = np.geomspace(0.01, 10_000, 30)
    scales = (0.99, 1, 1.01)
    candidates = [(x, y) for x in grid for y in grid] + [
        (a * x, b * y) for x in scales for y in scales
    ]
    max_log_likelihood = max(
        log_likelihood(*candidate) for candidate in np.clip(candidates, 0.01, 10_000)
    )
    assert (
        0.01 <= min(a, b)
        and max(a, b) <= 10_000
        and log_likelihood(a, b) >= max_log_likelihood - 1e-7
    )


def test_segment_clustering_converges(spark, data_dir):
    points = (
        table(CLEAN_BASIC, data_dir)[list(segments.FEATURE_CENTRE_COLUMNS)]
        .dropna()
        .to_numpy(float)
    )
    clusters = np.array(to_sorted_tuples(segments.admission_segments(spark, data_dir)))
    points, centres = (
        x / points.std(axis=0, ddof=1) for x in (points, clusters[:, 2:])
    )
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert list(clusters[:, 0]) == list(range(6)) and list(clusters[:, 1]) == list(
        np.bincount(assignments)
    )
    for i, centre in enumerate(centres):
        assert np.linalg.norm(points[assignments == i].mean(axis=0) - centre) <= 0.051
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "bills, sizes",
    [
        ([], []),
        ([0.1] * 3, [3]),
        ([0.1, 0.1, 0.11, 9e6], [1, 1, 2]),
        ([0.01, 0.02, 0.03, 0.04, 0.05, 9e6], [1] * 6),
    ],
)
def test_small_input_yields_one_segment_per_distinct_point(spark, bills, sizes):
    df = create_df(
        spark, [record(billing_amount=b, room_number=i) for i, b in enumerate(bills)]
    )
    clusters = to_sorted_tuples(segments.find_segments(clean(df, BASIC)))
    assert [row[0] for row in clusters] == list(range(len(sizes)))
    assert sorted(row[1] for row in clusters) == sizes


def test_forecast_beats_trailing_year_mean_baseline(spark, large_dir):
    start_date = date(2024, 12, 4)
    pdf = table(CLEAN_DISPLAY, large_dir).dropna(subset=[ADMITTED, CONDITION])
    last_year_pdf = pdf[
        pdf[ADMITTED].between(start_date - timedelta(364), start_date, inclusive="left")
    ]
    daily_means = last_year_pdf.groupby(CONDITION).size() / 364
    daily_counts = pdf.value_counts([CONDITION, ADMITTED])
    forecast_pdf = forecast.admissions_forecast(spark, large_dir).toPandas()
    keys = list(zip(forecast_pdf[CONDITION], forecast_pdf.forecast_date))
    assert sorted(keys) == [
        (condition, start_date + timedelta(i))
        for condition in daily_means.index
        for i in range(28)
    ]
    assert list(forecast_pdf.actual) == [daily_counts.get(key, 0) for key in keys]
    errors = [
        ((forecast_pdf.actual - x) ** 2).sum()
        for x in (forecast_pdf.predicted, forecast_pdf[CONDITION].map(daily_means))
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_is_finite_and_has_no_lookahead_bias(spark, data_dir):
    df = clean(dataset.admissions(spark, data_dir))
    start_date = date(2024, 12, 4)
    actual_df, expected_df = (
        forecast.forecast_admissions(input_df, start_date).drop("actual")
        for input_df in (df, df.where(F.col(ADMITTED) < F.lit(start_date)))
    )
    assert_rows_equal(actual_df, to_sorted_tuples(expected_df))
    assert all(0 <= predicted < 1000 for predicted in values(actual_df, "predicted"))
    assert forecast.forecast_admissions(df, date(2000, 1, 1)).isEmpty()
