"""Admission-level linear models as MLlib pipelines, with optional per-hospital effects."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import look_up
from wardlens.schema import STAY
from wardlens.scratch import stage_to_parquet

# Feature hashing needs no vocabulary, and unseen values contribute nothing to a prediction.
FEATURE_SLOTS = 1 << 14

# Convergence tolerance on the relative decrease in loss. Reaching the iteration limit is an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class Feature:
    """A SQL expression over cleaned columns. Strings are categorical and nulls are ignored."""

    sql: str
    inputs: tuple[str, ...]


def categorical_feature(*names: str) -> Feature:
    """Build a trimmed, lowercased categorical feature from one column or a cross of several."""
    return Feature(" || '|' || ".join(f"lower(trim({name}))" for name in names), names)


# Numeric features are binned so that similar rows aggregate together. They are centred and scaled
# to roughly unit size, so a missing value is treated as a typical one.
AGE = Feature("if(age BETWEEN 0 AND 120, (age DIV 10 - 5) / 4, NULL)", ("age",))
LOG_STAY = Feature(f"if({STAY} >= 0, (rint(3 * log1p({STAY})) - 6) / 6, NULL)", (STAY,))


@dataclass(frozen=True)
class Predictor:
    """A model specification: label, features and regularisation.

    ``label`` is null for rows to exclude from training. ``ridge`` shrinks every effect towards 0.
    It is equivalent to that many pseudo-observations for regression, or about six times as many
    for classification.
    """

    label: Feature
    features: Mapping[str, Feature]
    is_probability: bool
    ridge: float

    @property
    def inputs(self) -> list[str]:
        """The cleaned columns required by the label and the features."""
        expressions = (self.label, *self.features.values())
        return list(
            dict.fromkeys(name for feature in expressions for name in feature.inputs)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add ``label`` to cleaned rows and drop those where it is null."""
        return df.selectExpr("*", f"double({self.label.sql}) AS label").where(
            "label IS NOT NULL"
        )

    def fit(self, labelled: DataFrame) -> PipelineModel:
        """Fit a pipeline that includes the feature expressions, so it can score cleaned rows.

        Rows with identical features are aggregated into weighted examples without changing the
        optimum. The admissions are therefore read once, however many passes the optimiser makes.
        """
        feature_cols = [f"feature_{name}" for name in self.features]
        feature_exprs = [
            f"{feature.sql} AS {name}"
            for name, feature in zip(feature_cols, self.features.values())
        ]
        group_cols = [*feature_cols, "label"] if self.is_probability else feature_cols
        examples = stage_to_parquet(
            labelled.selectExpr(*feature_exprs, "label")
            .groupBy(*group_cols)
            .agg(F.avg("label").alias("target"), F.count("*").alias("weight"))
        )
        (n_rows,) = examples.selectExpr("ifnull(sum(weight), 1)").first()
        # Two low-weight rows without features keep the fit defined for empty or single-label input.
        pseudo_rows = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
            "id AS target", "1e-3 AS weight"
        )
        hasher = FeatureHasher(
            numFeatures=FEATURE_SLOTS, inputCols=feature_cols, outputCol="features"
        )
        estimator = (LogisticRegression if self.is_probability else LinearRegression)(
            labelCol="target",
            weightCol="weight",
            regParam=self.ridge / n_rows,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        fitted = estimator.fit(
            hasher.transform(
                examples.unionByName(pseudo_rows, allowMissingColumns=True)
            )
        )
        if fitted.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit did not settle in {MAX_ITERATIONS} iterations"
            )
        sql_transformer = SQLTransformer(
            statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
        )
        return PipelineModel([sql_transformer, hasher, fitted])

    def hospital_effects(self, model: PipelineModel, labelled: DataFrame) -> DataFrame:
        """Compute each hospital's ``effect``: its shrunken mean residual on the linear scale.

        The number of hospitals grows with the data, so their effects are stored in a table rather
        than as model coefficients.
        """
        total_weight = (
            "sum(predicted * (1 - predicted))" if self.is_probability else "count(*)"
        )
        effect = F.expr(
            f"sum(label - predicted) / ({total_weight} + {self.ridge}) AS effect"
        )
        scored = self.predict(model, labelled.where("hospital IS NOT NULL"))
        return scored.groupBy("hospital").agg(effect)

    def predict(
        self,
        model: PipelineModel,
        df: DataFrame,
        stored_effects: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``predicted`` to cleaned rows: a probability, or the label's expected value."""
        scored = model.transform(df)
        linear_score = (
            vector_to_array("rawPrediction")[1]
            if self.is_probability
            else F.col("prediction")
        )
        scored = scored.select(*df.columns, linear_score.alias("predicted"))
        if stored_effects is not None:
            scored = look_up(scored, stored_effects, ["hospital"], "left")
            scored = scored.withColumn(
                "predicted", F.expr("predicted + ifnull(effect, 0)")
            )
        if self.is_probability:
            scored = scored.withColumn("predicted", F.expr("1 / (1 + exp(-predicted))"))
        return scored.drop("effect")
