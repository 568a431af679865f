"""Queries for the feature table, severity features and one-hot encoding.

Pass ``output_dir`` to persist a vocabulary for later runs.
"""

from pyspark.sql import DataFrame, SparkSession

from chartprep.operators.cleaning import standardize_columns, select_valid_stays
from chartprep.operators.cohort import with_gender
from chartprep.operators.encoding import Vocabulary, decode, encode, fit_vocabulary
from chartprep.operators.features import with_severity
from chartprep.operators.splitting import with_split
from chartprep.plans.featurize import VOCABULARY_FILE, featurize, load_vocabulary
from chartprep.presets import ONE_HOT_COLUMNS
from chartprep.sources.scratch import materialize, create_scratch_folder
from chartprep.sources.store import write_table
from chartprep.sources.tables import (
    read_source,
    read_sources,
    create_small_dataframe,
    spread,
)


def engineer_features(
    spark: SparkSession, data_dir: str, with_sections: bool = False
) -> DataFrame:
    """Build features from the cleaned cohort extract, listing the active one-hot columns in ``indicators``."""
    cleaned = materialize(
        standardize_columns(
            select_valid_stays(read_source(spark, data_dir, "cohort_extract"))
        )
    )
    folder = create_scratch_folder(spark, "features")
    features = featurize(
        spark, spread(cleaned, "hadm_id"), folder, with_sections, formats=["csv"]
    )
    vocabulary = load_vocabulary(spark, folder)
    one_hot_columns = [indicator.name for indicator in vocabulary.indicators]
    return features.withColumn("indicators", vocabulary.encoded_labels()).drop(
        *one_hot_columns
    )


def engineer_section_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``engineer_features`` with section flags and negation density enabled."""
    return engineer_features(spark, data_dir, with_sections=True)


def severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal lab ratio, distinct diagnosis count and comorbidity score per cohort extract row."""
    stays = with_severity(read_source(spark, data_dir, "cohort_extract"))
    severity_columns = [
        "abnormal_lab_ratio",
        "diagnosis_unique_count",
        "comorbidity_score",
    ]
    return stays.select("row_id", "total_labs", "abnormal_lab_count", *severity_columns)


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on all admissions, returning each indicator with its ordinal and row count."""
    vocabulary = fit_vocabulary(
        with_gender(*read_sources(spark, data_dir, "admissions", "patients"))
    )
    vocabulary.save(
        spark,
        f"{output_dir or create_scratch_folder(spark, 'vocabulary')}/{VOCABULARY_FILE}",
    )
    rows = [
        (
            indicator.column,
            indicator.category,
            indicator.label,
            ordinal,
            indicator.row_count,
        )
        for ordinal, indicator in enumerate(vocabulary.indicators, start=1)
    ]
    schema = "column_name STRING, category STRING, indicator STRING, ordinal BIGINT, row_count BIGINT"
    return create_small_dataframe(spark, rows, schema)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and write the admissions, returning each row's active indicators and full encoded array."""
    admissions = with_gender(*read_sources(spark, data_dir, "admissions", "patients"))
    vocabulary = fit_vocabulary(admissions)
    encoded = encode(admissions.select("hadm_id", *vocabulary.prefixes), vocabulary)
    stored = write_table(
        encoded, f"{create_scratch_folder(spark, 'encoded')}/admissions"
    )
    return stored.select(
        "hadm_id",
        vocabulary.encoded_labels().alias("indicators"),
        vocabulary.encoded().alias("encoded"),
    )


def one_hot_from_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the train split only, then return the indicators for every cohort extract row."""
    stays = with_split(
        *read_sources(spark, data_dir, "cohort_extract", "frozen_splits"), how="left"
    )
    path = (
        f"{output_dir or create_scratch_folder(spark, 'vocabulary')}/{VOCABULARY_FILE}"
    )
    fit_vocabulary(stays.filter("split = 'train'"), always_other=True).save(spark, path)
    return stays.select(
        "row_id", "split", Vocabulary.load(spark, path).labels().alias("indicators")
    )


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the five one-hot encoded categorical columns of the feature extract, tolerating invalid indicators."""
    features = read_source(spark, data_dir, "feature_extract")
    labels = [
        decode(features, f"{spec.prefix}_").alias(spec.column)
        for spec in ONE_HOT_COLUMNS
    ]
    return features.select("row_id", *labels)
