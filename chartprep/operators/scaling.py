"""Standardize features using only train split statistics, to prevent leakage from held-out data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.functions.names import quoted
from chartprep.functions.numbers import double_sql, number_sql
from chartprep.functions.stats import stable_stddev
from chartprep.operators.reshaping import (
    melt_numeric,
    get_numeric_features,
    column_name_for_slot,
)
from chartprep.sources.files import read_json, write_json


@dataclass(frozen=True)
class Scaler:
    """Feature order and per-feature train mean and population standard deviation (None if train was empty)."""

    features: Sequence[str]
    train_rows: int
    mean: Mapping[str, float | None]
    std: Mapping[str, float | None]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write ``feature_order.json`` and ``scaler.json``."""
        write_json(
            spark,
            f"{directory}/feature_order.json",
            {"feature_order": list(self.features)},
        )
        write_json(
            spark,
            f"{directory}/scaler.json",
            {"train_rows": self.train_rows, "mean": self.mean, "std": self.std},
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        saved = read_json(spark, f"{directory}/scaler.json")
        mean, std = (
            {
                name: None if value is None else float(value)
                for name, value in saved[statistic].items()
            }
            for statistic in ("mean", "std")
        )
        return cls(
            read_json(spark, f"{directory}/feature_order.json")["feature_order"],
            saved["train_rows"],
            mean,
            std,
        )


def _zero_fill_sql(df: DataFrame, name: str) -> str:
    value_sql = number_sql(df.schema[name])
    return f"if({value_sql} IS NULL, 0D, {value_sql})"


def fill_missing_with_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double, replacing null, NaN and unparseable values with 0."""
    return df.withColumns({name: F.expr(_zero_fill_sql(df, name)) for name in features})


def fill_non_finite_with_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the numeric features to double, replacing null, NaN and infinite values with 0."""
    cast_exprs = {name: f"CAST({quoted(name)} AS DOUBLE)" for name in features}
    infinity = double_sql(math.inf)
    return df.withColumns(
        {
            name: F.expr(f"if(abs({expr}) < {infinity}, {expr}, 0D)")
            for name, expr in cast_exprs.items()
        }
    )


def fit_scaler(train_df: DataFrame, features: Sequence[str] | None = None) -> Scaler:
    """Fit a scaler on the zero-filled features, by default all numeric non-id columns. Triggers one Spark job."""
    features = get_numeric_features(train_df) if features is None else list(features)
    if not features:
        raise ValueError("there is no numeric feature to scale")
    long_df = fill_missing_with_zero(melt_numeric(train_df, features), ["value"])
    stats = (
        long_df.groupBy("slot")
        .agg(F.count("*"), F.avg("value"), stable_stddev("value"))
        .collect()
    )
    train_rows = 0
    mean = dict.fromkeys(features)
    std = dict.fromkeys(features)
    for index, row_count, feature_mean, feature_std in stats:
        train_rows, mean[features[index]], std[features[index]] = (
            row_count,
            feature_mean,
            feature_std,
        )
    return Scaler(features, train_rows, mean, std)


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with its z-score, or with 0.0 if its train standard deviation is zero or undefined."""
    require_columns(df, scaler.features, "the table to scale")

    def build_z_score_sql(name: str) -> str:
        mean, std = scaler.mean[name], scaler.std[name]
        if std is None or not 0 < std < math.inf:
            return "0D"
        return f"({_zero_fill_sql(df, name)} - {double_sql(mean)}) / {double_sql(std)}"

    return df.withColumns(
        {name: F.expr(build_z_score_sql(name)) for name in scaler.features}
    )


def compute_feature_balance(df: DataFrame) -> DataFrame:
    """Compute the mean difference from train per held-out ``split`` and feature, in train standard deviations."""
    features = get_numeric_features(df)
    split_stats_df = (
        fill_non_finite_with_zero(melt_numeric(df, features, keep=["split"]), ["value"])
        .groupBy("split", "slot")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("split_mean"),
            stable_stddev("value").alias("std"),
        )
    )

    def get_train_statistic(statistic: str):
        return F.max(F.when(F.col("split") == "train", F.col(statistic))).over(
            Window.partitionBy("slot")
        )

    return (
        split_stats_df.withColumns(
            {
                "train_mean": get_train_statistic("split_mean"),
                "train_std": get_train_statistic("std"),
            }
        )
        .filter("split <> 'train'")
        .withColumn("feature", column_name_for_slot(features))
        .withColumn(
            "scaled_gap",
            F.expr("coalesce(try_divide(split_mean - train_mean, train_std), 0D)"),
        )
        .select(
            "split", "feature", "row_count", "split_mean", "train_mean", "scaled_gap"
        )
    )
