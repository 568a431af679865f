"""Logistic regression baseline for checking that prepared features carry signal before building a full model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.functions.names import quoted
from chartprep.functions.numbers import double_sql
from chartprep.operators.scaling import (
    Scaler,
    fill_non_finite_with_zero,
    fit_scaler,
    standardize,
)
from chartprep.sources.files import read_json, write_json

# A minimal L2 penalty keeps the solution unique when features are collinear or perfectly separate the classes.
_RIDGE = 1e-6


@dataclass(frozen=True)
class BaselineModel:
    """Logistic regression weights for the standardized features, in the scaler's feature order."""

    scaler: Scaler
    weights: Sequence[float]
    intercept: float

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the predicted ``probability`` that the label is 1."""
        scaled_df = standardize(
            fill_non_finite_with_zero(df, self.scaler.features), self.scaler
        )
        terms = [
            f"{double_sql(w)} * {quoted(name)}"
            for name, w in zip(self.scaler.features, self.weights, strict=True)
        ]
        log_odds = f"nanvl({' + '.join(terms)}, 0D) + {double_sql(self.intercept)}"
        return scaled_df.withColumn(
            "probability", F.expr(f"1 / (1 + exp(-({log_odds})))")
        ).drop(*self.scaler.features)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the feature order, the scaler and ``model.json``."""
        self.scaler.save(spark, folder)
        write_json(
            spark,
            f"{folder}/model.json",
            {"weights": list(self.weights), "intercept": self.intercept},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BaselineModel":
        """Load a model written by ``save``."""
        return cls(
            Scaler.load(spark, folder), **read_json(spark, f"{folder}/model.json")
        )


def fit_baseline(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> BaselineModel:
    """Fit a model for a 0/1 ``label``, triggering Spark jobs. If a class is absent, it predicts the smoothed prior."""
    filled_df = fill_non_finite_with_zero(train_df, features)
    scaler = fit_scaler(filled_df, features)
    n_positive = filled_df.filter(F.col(label) == 1).count()
    n_negative = scaler.train_rows - n_positive
    if not n_positive or not n_negative:
        return BaselineModel(
            scaler, [0.0] * len(features), math.log((n_positive + 1) / (n_negative + 1))
        )
    examples_df = standardize(filled_df, scaler).select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(*map(quoted, features))).alias("features"),
    )
    model = LogisticRegression(regParam=_RIDGE, tol=1e-9, maxIter=200).fit(examples_df)
    return BaselineModel(scaler, model.coefficients.toArray().tolist(), model.intercept)
