"""Data profiling queries for the source tables and extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.functions.numbers import parse_plain_number
from chartprep.functions.text import char_count
from chartprep.operators import profiling
from chartprep.operators.cleaning import coerce_numbers
from chartprep.operators.cohort import DEMOGRAPHICS, with_gender, with_lab_labels
from chartprep.operators.reshaping import (
    get_numeric_features,
    union_with_label,
    union_all,
)
from chartprep.presets import UNKNOWN
from chartprep.sources.tables import read_source, read_sources


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions for each value of each demographic column, ranked by descending frequency."""
    admissions = with_gender(*read_sources(spark, data_dir, "admissions", "patients"))
    return profiling.with_frequency_rank(
        profiling.value_counts(admissions, DEMOGRAPHICS)
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent ethnicities, diagnosis codes and lab tests."""
    admissions, diagnoses, labs, lab_items = read_sources(
        spark, data_dir, "admissions", "diagnoses_icd", "labevents", "d_labitems"
    )
    lab_counts = with_lab_labels(labs.groupBy("itemid").count(), lab_items)
    counts = union_all(
        [
            profiling.value_counts(admissions, ["ethnicity"]),
            profiling.value_counts(diagnoses, ["icd9_code"]),
            profiling.value_counts(lab_counts, ["label"], weight="count"),
        ]
    )
    return profiling.get_top_categories(counts, k).select(
        "column_name", "place", "category", "row_count"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric feature in the feature extract."""
    features = read_source(spark, data_dir, "feature_extract")
    return profiling.describe(features, get_numeric_features(features))


def describe_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the cohort extract's note lengths, ages and counts."""
    stays = coerce_numbers(read_source(spark, data_dir, "cohort_extract"))
    return profiling.describe(stays, get_numeric_features(stays))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of the source tables and the cohort extract."""
    tables = (
        "noteevents",
        "admissions",
        "patients",
        "labevents",
        "d_labitems",
        "diagnoses_icd",
        "cohort_extract",
    )
    return union_with_label(
        {
            name: profiling.profile_nulls(read_source(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness of ``hadm_id`` in each table that contains it."""
    tables = (
        "admissions",
        "noteevents",
        "labevents",
        "diagnoses_icd",
        "cohort_extract",
        "feature_extract",
    )
    profiles = {
        name: profiling.profile_key(read_source(spark, data_dir, name), "hadm_id")
        for name in tables
    }
    return union_with_label(profiles, "table_name")


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate note length quartiles by note category and ethnicity."""
    notes, admissions = read_sources(spark, data_dir, "noteevents", "admissions")
    group_columns = ["category", "ethnicity"]
    lengths = notes.select(
        "hadm_id", "category", char_count("text").alias("length")
    ).join(admissions, "hadm_id")
    return profiling.approx_quartiles(
        lengths.fillna(UNKNOWN, group_columns), group_columns, "length"
    )


def approx_lab_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate quartiles of each lab test's numeric results."""
    labs = read_source(spark, data_dir, "labevents").filter("itemid IS NOT NULL")
    return profiling.approx_quartiles(
        labs.withColumn("value", parse_plain_number(F.col("value"))),
        ["itemid"],
        "value",
    )


def approx_lab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per lab test, the number of admissions tested and the number with an abnormal result."""
    return profiling.approx_lab_coverage(
        *read_sources(spark, data_dir, "labevents", "d_labitems")
    )


def approx_frequent_diagnoses(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find diagnosis codes that account for at least ``min_share`` of all diagnoses (0.5% by default)."""
    frequent_codes = profiling.find_frequent_values(
        read_source(spark, data_dir, "diagnoses_icd"), "icd9_code", min_share
    )
    return frequent_codes.withColumnRenamed("row_count", "estimated_count")
