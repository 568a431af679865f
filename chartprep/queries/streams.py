"""Output of each streaming job after replaying its source tables, with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartprep.operators.reshaping import melt_numeric, column_name_for_slot
from chartprep.operators.scaling import fit_scaler
from chartprep.operators.splitting import with_split
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import read_source, read_sources
from chartprep.streaming import features as feature_jobs
from chartprep.streaming import monitors
from chartprep.streaming import notes as note_jobs
from chartprep.streaming.replay import replay


def _scratch_table_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_folder(spark, 'stream')}/{name}"


def stream_clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of discharge summaries."""
    table_path = _scratch_table_path(spark, "cleaned_summaries")
    replay(
        spark,
        data_dir,
        ["noteevents"],
        partial(note_jobs.clean_summaries, table=table_path),
    )
    return spark.read.parquet(table_path)


def stream_longest_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's longest discharge summary, kept current as notes arrive."""
    table_path = _scratch_table_path(spark, "longest_summaries")
    replay(
        spark,
        data_dir,
        ["noteevents"],
        partial(note_jobs.track_longest_summaries, table=table_path),
    )
    return note_jobs.longest_summary_table(table_path).read(spark)


def stream_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of stays, keeping the first valid note per admission."""
    table_path = _scratch_table_path(spark, "delivered_stays")
    replay(
        spark,
        data_dir,
        ["cohort_extract"],
        partial(note_jobs.merge_deliveries, table=table_path),
    )
    return note_jobs.merged_stay_table(table_path).read(spark)


def stream_new_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the discharge summary stream to the admissions stream."""
    table_path = _scratch_table_path(spark, "paired_summaries")
    start_query = partial(
        note_jobs.pair_with_admissions,
        patients=read_source(spark, data_dir, "patients"),
        table=table_path,
    )
    replay(spark, data_dir, ["admissions", "noteevents"], start_query)
    return note_jobs.append_only_table(table_path).read(spark)


def stream_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate lab counts per admission."""
    table_path = _scratch_table_path(spark, "lab_counts")
    start_query = partial(
        monitors.track_lab_counts,
        lab_items=read_source(spark, data_dir, "d_labitems"),
        table=table_path,
    )
    replay(spark, data_dir, ["labevents"], start_query)
    return monitors.lab_count_table(table_path).read(spark)


def stream_bias_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly discharge summary lengths by gender, kept current as notes arrive."""
    table_path = _scratch_table_path(spark, "monthly_lengths")
    start_query = partial(
        monitors.track_monthly_lengths,
        patients=read_source(spark, data_dir, "patients"),
        table=table_path,
    )
    replay(spark, data_dir, ["noteevents"], start_query)
    monthly_stats = monitors.monthly_length_table(table_path).read(spark)
    return monthly_stats.select(
        "month_start", "gender", "note_count", "mean_length", "std_length"
    )


def stream_validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed feature row's validation failure counts and whether it was accepted or quarantined."""
    accepted_path = _scratch_table_path(spark, "accepted")
    quarantine_path = _scratch_table_path(spark, "quarantine")
    start_query = partial(
        feature_jobs.screen_features,
        accepted_table=accepted_path,
        quarantine_table=quarantine_path,
    )
    replay(spark, data_dir, ["feature_extract"], start_query)
    quarantined_df = spark.read.parquet(quarantine_path).selectExpr(
        "row_id",
        "hadm_id",
        "range_faults",
        "indicator_faults",
        "'quarantine' AS destination",
    )
    return quarantined_df.union(
        spark.read.parquet(accepted_path).selectExpr(
            "row_id", "hadm_id", "0L", "0L", "'accepted'"
        )
    )


def stream_scale_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize streamed features of patients outside the frozen splits, using saved training set statistics."""
    features, frozen_splits = read_sources(
        spark, data_dir, "feature_extract", "frozen_splits"
    )
    model_dir = create_scratch_folder(spark, "scaler")
    table_path = _scratch_table_path(spark, "scaled")
    scaler = fit_scaler(with_split(features, frozen_splits).filter("split = 'train'"))
    scaler.save(spark, model_dir)
    start_query = partial(
        feature_jobs.scale_new_patients,
        assignment=frozen_splits,
        model_dir=model_dir,
        table=table_path,
    )
    replay(spark, data_dir, ["feature_extract"], start_query)
    melted_df = melt_numeric(
        spark.read.parquet(table_path), scaler.features, keep=["row_id", "subject_id"]
    )
    return melted_df.withColumn(
        "feature", column_name_for_slot(scaler.features)
    ).selectExpr("row_id", "subject_id", "feature", "value AS scaled_value")
