"""Queries for cleaning a cohort extract."""

from pyspark.sql import DataFrame, SparkSession

from chartprep.operators import cleaning
from chartprep.plans.preprocess import preprocess
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import read_source, get_source_path, spread


def load_cleaned_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``preprocess_notes`` without writing any output."""
    return cleaning.clean_notes(spread(read_source(spark, data_dir, "cohort_extract")))


def preprocess_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text, drop short notes, deduplicate by admission and cast the numeric columns."""
    return preprocess(
        spark,
        get_source_path(data_dir, "cohort_extract"),
        create_scratch_folder(spark, "cleaned"),
        formats=["csv"],
    )


def coerce_extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the extract's four numeric columns and count the failed casts in each row."""
    coerced = cleaning.coerce_and_count_failures(
        read_source(spark, data_dir, "cohort_extract")
    )
    return coerced.select("row_id", "hadm_id", *cleaning.NUMBER_COLUMNS, "unreadable")


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract rows that cleaning drops as too short, drops as duplicates, and keeps."""
    return cleaning.cleaning_summary(read_source(spark, data_dir, "cohort_extract"))
