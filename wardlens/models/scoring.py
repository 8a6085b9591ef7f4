"""Train models on an export and score new admissions from the feed.

Each ``train_*`` function saves its model in a store, and the matching ``score_*`` function loads it
from there, so the two can run as separate jobs.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.predictor import (
    AGE,
    LOG_STAY,
    Feature,
    Predictor,
    categorical_feature,
)
from wardlens.operators.cleaning import (
    DISPLAY,
    clean,
    clean_values,
    since,
    source_columns,
)
from wardlens.operators.joins import look_up
from wardlens.operators.sequences import Sequences
from wardlens.schema import ADMITTED, BILL, CONDITION, INSURER, STAY
from wardlens.scratch import stage_to_parquet
from wardlens.session import run_concurrently
from wardlens.sources import dataset
from wardlens.sources.store import Store

SCORING_START_DATE = date(2025, 1, 1)
ANOMALY_RATIO = 3

_CASE_FEATURES = {
    "age": AGE,
    "condition": categorical_feature(CONDITION),
    "admission_type": categorical_feature("admission_type"),
    "treatment": categorical_feature("treatment"),
}

READMISSION_PREDICTOR = Predictor(
    label=Feature(
        "CASE readmission WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END", ("readmission",)
    ),
    features={
        **_CASE_FEATURES,
        "stay": LOG_STAY,
        "test_results": categorical_feature("test_results"),
        "survived": categorical_feature("survived"),
    },
    is_probability=True,
    ridge=10,
)

# Length of stay and billing amounts are skewed. Training on the log scale targets the median,
# which minimises absolute error.
LENGTH_OF_STAY_PREDICTOR = Predictor(
    label=Feature(f"if({STAY} >= 0, log1p({STAY}), NULL)", (STAY,)),
    features=_CASE_FEATURES,
    is_probability=False,
    ridge=5,
)
COST_PREDICTOR = Predictor(
    label=Feature(f"if({BILL} > 0, ln({BILL}), NULL)", (BILL,)),
    features={
        **_CASE_FEATURES,
        "stay": LOG_STAY,
        "insurer": categorical_feature(INSURER),
    },
    is_probability=False,
    ridge=3,
)


def train_readmission_risk(raw: DataFrame, store: Store) -> None:
    """Train the readmission risk model on features available at discharge."""
    _train(READMISSION_PREDICTOR, raw, store, baseline_of="label")


def score_readmission_risk(messages: DataFrame, store: Store) -> DataFrame:
    """Return each distinct message's predicted ``risk`` and, if reported, ``actual`` outcome."""
    actual = f"{READMISSION_PREDICTOR.label.sql} AS actual"
    scored = _score(READMISSION_PREDICTOR, messages, store)
    return scored.selectExpr("message_id", CONDITION, actual, "predicted AS risk")


def evaluate_readmission_risk(scores: DataFrame, store: Store) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and the baseline.

    The baseline is each condition's readmission rate in the training data. Rows are counted per
    distinct risk, and ranking those counts is distributed over as many tasks as needed.
    """
    risk_counts = stage_to_parquet(
        _stack_with_baseline(scores.where("actual IS NOT NULL"), "risk", store)
        .groupBy("predictor", "predicted")
        .agg(
            F.sum("actual").alias("yes"),
            F.expr("sum(1 - actual)").alias("no"),
            F.expr("sum(pow(predicted - actual, 2))").alias("squares"),
        )
    )
    by_risk = Sequences.of(risk_counts, ["predictor"], ["predicted"])
    ranked = by_risk.with_running_total("up_to", F.col("no"))
    return (
        ranked.rows.withColumn("outranked", F.col("up_to") - F.col("no") / 2)
        .groupBy("predictor")
        .agg(
            F.expr("sum(yes + no)").alias("n"),
            F.expr(
                "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS roc_area"
            ),
            F.expr("sum(squares) / sum(yes + no)").alias("mean_squared_error"),
        )
    )


def train_stay(raw: DataFrame, store: Store) -> None:
    """Train the length-of-stay model on features available at admission."""
    _train(LENGTH_OF_STAY_PREDICTOR, raw, store, baseline_of=STAY)


def score_stay(messages: DataFrame, store: Store) -> DataFrame:
    """Return each distinct message's ``predicted_stay`` and, if available, ``actual_stay``."""
    predicted = "greatest(expm1(predicted), 0) AS predicted_stay"
    scored = _score(LENGTH_OF_STAY_PREDICTOR, messages, store)
    return scored.selectExpr(
        "message_id", CONDITION, f"{STAY} AS actual_stay", predicted
    )


def evaluate_stay(scores: DataFrame, store: Store) -> DataFrame:
    """Compute mean absolute error for the model and for the per-condition training mean."""
    mae = F.expr("avg(abs(predicted - actual_stay))").alias("mean_absolute_error")
    stacked = _stack_with_baseline(
        scores.where("actual_stay >= 0"), "predicted_stay", store
    )
    return stacked.groupBy("predictor").agg(F.count("*").alias("n"), mae)


def train_cost(raw: DataFrame, store: Store) -> None:
    """Train a model of the typical cost of a stay."""
    _train(COST_PREDICTOR, raw, store, baseline_of=BILL)


def score_bills(
    messages: DataFrame, store: Store, ratio: float = ANOMALY_RATIO
) -> DataFrame:
    """Score positive bills against expected cost, flagging any off by a factor above ``ratio``."""
    billed = _score(COST_PREDICTOR, messages, store).where(F.col(BILL) > 0)
    bill_ratio = F.col(BILL) / F.col("expected_billing")
    return billed.select(
        "message_id", BILL, F.exp("predicted").alias("expected_billing")
    ).select(
        "*",
        F.ln(bill_ratio).alias("score"),
        (~bill_ratio.between(1 / ratio, ratio)).alias("flagged"),
    )


def _train(
    predictor: Predictor, raw: DataFrame, store: Store, baseline_of: str
) -> None:
    """Fit and save the ``model``, its ``hospital_effects`` and the evaluation ``baseline``."""
    labelled = stage_to_parquet(
        predictor.labelled(clean(raw, DISPLAY, ["hospital", *predictor.inputs]))
    )
    model = predictor.fit(labelled)
    effects = predictor.hospital_effects(model, labelled)
    aggregates = F.sum(baseline_of).alias("total"), F.count("*").alias("n")
    baseline = labelled.groupBy(CONDITION).agg(*aggregates)
    with store.commit() as commit:
        jobs = {
            "model": lambda: model.save(commit.new_artifact("model")),
            "effects": lambda: commit.replace("hospital_effects", effects),
            "baseline": lambda: commit.replace("baseline", baseline),
        }
        run_concurrently(store.spark, jobs)


def _score(predictor: Predictor, messages: DataFrame, store: Store) -> DataFrame:
    snapshot = store.snapshot()
    model = PipelineModel.load(snapshot.artifact("model"))
    effects = snapshot.read("hospital_effects")
    deduplicated = messages.select(
        "message_id", "hospital", *source_columns(predictor.inputs)
    ).distinct()
    return predictor.predict(model, clean_values(deduplicated, DISPLAY), effects)


def _stack_with_baseline(
    scores: DataFrame, prediction_col: str, store: Store
) -> DataFrame:
    """Unpivot each row into one ``predicted`` value per ``predictor``: model and baseline."""
    baseline = store.read("baseline")
    global_mean = baseline.selectExpr("try_divide(sum(total), sum(n))").scalar()
    condition_means = baseline.where(f"{CONDITION} IS NOT NULL").selectExpr(
        CONDITION, "total / n AS usual"
    )
    unpivot_expr = f"stack(2, 'model', {prediction_col}, 'baseline', usual) AS (predictor, predicted)"
    return (
        look_up(scores, condition_means, [CONDITION], "left")
        .withColumn("usual", F.coalesce("usual", global_mean))
        .selectExpr("*", unpivot_expr)
    )


def _read_new_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return since(dataset.feed(spark, data_dir), ADMITTED, SCORING_START_DATE)


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict readmission risk for new feed admissions, and store the scores and evaluation."""
    store = Store.scratch(spark, "readmission-model")
    train_readmission_risk(dataset.admissions(spark, data_dir), store)
    messages = _read_new_admissions(spark, data_dir)
    scores = store.replace("scores", score_readmission_risk(messages, store))
    store.replace("evaluation", evaluate_readmission_risk(scores, store))
    return scores.drop(CONDITION)


def stay_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict length of stay for new feed admissions, and store the scores and evaluation."""
    store = Store.scratch(spark, "stay-model")
    train_stay(dataset.admissions(spark, data_dir), store)
    scores = store.replace(
        "scores", score_stay(_read_new_admissions(spark, data_dir), store)
    )
    store.replace("evaluation", evaluate_stay(scores, store))
    return scores.drop(CONDITION)


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new bill in the feed by its deviation from the expected cost of the stay."""
    store = Store.scratch(spark, "cost-model")
    train_cost(dataset.admissions(spark, data_dir), store)
    return score_bills(_read_new_admissions(spark, data_dir), store)
