"""Queries that create, extend and validate patient-level splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators import splitting
from chartprep.operators.scaling import compute_feature_balance
from chartprep.plans.split import (
    extend_split,
    read_exported_splits,
    split,
    split_as_assigned,
    split_linked,
    verify_handover,
    write_split_report,
)
from chartprep.presets import ID_COLUMNS
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import read_source, read_sources, get_source_path


def load_assigned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature extract rows for patients with a frozen ``split`` assignment."""
    return splitting.with_split(
        *read_sources(spark, data_dir, "feature_extract", "frozen_splits")
    )


def _split_feature_extract(
    spark: SparkSession, data_dir: str, stratify: bool
) -> DataFrame:
    source_path = get_source_path(data_dir, "feature_extract")
    return split(
        spark,
        source_path,
        create_scratch_folder(spark, "splits"),
        stratify=stratify,
        formats=["csv"],
    )


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature extract 70/15/15 by patient and return each row's assignment."""
    return _split_feature_extract(spark, data_dir, stratify=False).select(
        *ID_COLUMNS, "split"
    )


def split_dataset_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split as in ``split_dataset``, stratified by admission type."""
    return _split_feature_extract(spark, data_dir, stratify=True).select(
        *ID_COLUMNS, "stratum", "split"
    )


def split_linked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split as in ``split_dataset``, grouping patients who share an admission into one split to prevent leakage."""
    source_path = get_source_path(data_dir, "feature_extract")
    stored = split_linked(
        spark, source_path, create_scratch_folder(spark, "splits"), formats=["csv"]
    )
    return stored.select(*ID_COLUMNS, "group_id", "group_size", "split")


def _export_frozen_splits(
    spark: SparkSession, data_dir: str, table: str, **options
) -> str:
    folder = create_scratch_folder(spark, "splits")
    split_as_assigned(
        spark,
        *read_sources(spark, data_dir, table, "frozen_splits"),
        folder,
        ["csv"],
        **options
    )
    return folder


def export_frozen_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature extract to one CSV path per frozen split and read the rows back."""
    exported = read_exported_splits(
        spark, _export_frozen_splits(spark, data_dir, "feature_extract")
    )
    return exported.select(*ID_COLUMNS, "split", "report_rows", "report_patients")


def verify_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort extract, including notes, by frozen split and run integrity and leakage checks on the output."""
    return verify_handover(
        spark,
        _export_frozen_splits(spark, data_dir, "cohort_extract", checksums=True),
        strict=False,
    )


def patient_main_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most frequent admission type, breaking ties by earliest admission."""
    tie_breaker = F.expr("struct(admittime IS NULL, admittime, hadm_id)")
    labels = splitting.get_most_frequent_label(
        read_source(spark, data_dir, "admissions"), F.col("admission_type"), tie_breaker
    )
    return labels.toDF("subject_id", "main_type", "type_admissions", "all_admissions")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and admission type distribution per frozen split and overall."""
    report = splitting.build_split_report(
        *read_sources(spark, data_dir, "feature_extract", "frozen_splits")
    ).toArrow()
    write_split_report(spark, report, create_scratch_folder(spark, "report"))
    return spark.createDataFrame(report)


def split_admission_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort extract's stays by admission type and frozen split."""
    stays = splitting.with_split(
        *read_sources(spark, data_dir, "cohort_extract", "frozen_splits")
    )
    return splitting.count_labels_by_split(stays)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate admissions in the feature extract and flag those that appear in more than one split."""
    return splitting.detect_leakage(
        *read_sources(spark, data_dir, "feature_extract", "frozen_splits")
    )


def split_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature means of each held-out split with those of the train split."""
    return compute_feature_balance(load_assigned_features(spark, data_dir))


def extend_frozen_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new patients to a stored copy of the frozen assignment and return each patient's previous and current split."""
    features, frozen_splits = read_sources(
        spark, data_dir, "feature_extract", "frozen_splits"
    )
    extended = extend_split(
        spark,
        features,
        create_scratch_folder(spark, "assignment"),
        start_from=frozen_splits,
    )
    previous = frozen_splits.withColumnRenamed("split", "previous_split")
    return splitting.with_split(extended, previous, "left").select(
        "subject_id", "previous_split", "split"
    )
