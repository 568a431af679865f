"""Data quality checks for the source tables and extracts."""

from pyspark.sql import DataFrame, SparkSession

from chartprep.functions.text import char_count
from chartprep.operators import integrity, joins, validation
from chartprep.operators.cohort import filter_discharge_summaries
from chartprep.operators.profiling import find_outliers
from chartprep.operators.reshaping import union_with_label
from chartprep.plans.validate import audit, validate
from chartprep.presets import ID_COLUMNS
from chartprep.queries.cleaning import load_cleaned_extract
from chartprep.sources.scratch import materialize, create_scratch_folder
from chartprep.sources.store import write_table
from chartprep.sources.tables import (
    Hospital,
    read_source,
    read_sources,
    create_small_dataframe,
    get_source_path,
)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feature extract and return one count per metric."""
    folder = create_scratch_folder(spark, "validation")
    report = validate(
        spark,
        get_source_path(data_dir, "feature_extract"),
        f"{folder}/report.json",
        f"{folder}/issues",
    )
    return create_small_dataframe(
        spark, list(report.metrics().items()), "metric STRING, observed BIGINT"
    )


def row_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid feature extract row with the validation rules it fails."""
    issues = validation.find_row_issues(read_source(spark, data_dir, "feature_extract"))
    if not issues.isEmpty():
        issues = write_table(
            issues,
            f"{create_scratch_folder(spark, 'validation')}/issues",
            ["csv"],
            quote_all=False,
        )
    return issues.select(*ID_COLUMNS, validation.issue_names(issues).alias("issues"))


def ingest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort extract's row and column counts, with warnings for empty notes and duplicate admissions."""
    return integrity.run_ingest_checks(read_source(spark, data_dir, "cohort_extract"))


def health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run health checks on the cleaned cohort extract."""
    return integrity.health_checks(load_cleaned_extract(spark, data_dir))


def one_to_one_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would make ``joins.join_one_to_one`` fail on the cohort and feature extracts."""
    join_keys = ["hadm_id", "subject_id"]
    stays, features = read_sources(spark, data_dir, "cohort_extract", "feature_extract")
    return joins.find_one_to_one_violations(stays, features, join_keys).selectExpr(
        *join_keys,
        "left_rows AS cohort_rows",
        "right_rows AS feature_rows",
        "merged_rows",
        "CASE WHEN right_rows <= 1 THEN 'cohort' WHEN left_rows <= 1 THEN 'features' ELSE 'both' END AS repeats_in",
    )


def record_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the cohort extract for missing fields, out-of-range note lengths, duplicates and multi-patient admissions."""
    return audit(
        spark,
        get_source_path(data_dir, "cohort_extract"),
        create_scratch_folder(spark, "audit"),
    )


def overall_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort extract's quality score (0 to 100, higher is better) and its five component scores."""
    return integrity.quality_score(read_source(spark, data_dir, "cohort_extract"))


def identifier_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or orphaned foreign keys for each relationship between the source tables."""
    hospital = Hospital.from_folder(spark, data_dir)
    orphan_counts = {
        "admission_patient": integrity.count_orphans(
            hospital.admissions, hospital.patients, ["subject_id"]
        ),
        "note_admission": integrity.count_orphans(
            hospital.notes, hospital.admissions, ["hadm_id"]
        ),
        "note_owner": integrity.count_orphans(
            hospital.notes, hospital.admissions, ["hadm_id", "subject_id"]
        ),
        "lab_admission": integrity.count_orphans(
            hospital.labs, hospital.admissions, ["hadm_id"]
        ),
        "lab_test": integrity.count_orphans(
            hospital.labs, hospital.lab_items, ["itemid"]
        ),
        "diagnosis_admission": integrity.count_orphans(
            hospital.diagnoses, hospital.admissions, ["hadm_id"]
        ),
    }
    return union_with_label(orphan_counts, "link")


def note_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discharge summaries whose length is an outlier under the interquartile range (IQR) rule."""
    summaries = filter_discharge_summaries(read_source(spark, data_dir, "noteevents"))
    lengths = materialize(
        summaries.select("row_id", "hadm_id", char_count("text").alias("text_chars"))
    )
    return find_outliers(lengths, "text_chars")
