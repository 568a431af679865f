"""Streaming jobs for clinical notes and incoming stay records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartprep.operators import cohort
from chartprep.operators.cleaning import (
    drop_short_notes,
    deduplicate_admissions,
    with_normalized_text,
)
from chartprep.sources.keyed import KeyedTable
from chartprep.sources.scratch import RollingCheckpoint
from chartprep.sources.store import get_current_version, write_table
from chartprep.streaming.io import append_stream, for_each_batch, upsert_stream


def clean_summaries(
    notes: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Append each discharge summary that is not a stub, free of markers and normalized."""
    cleaned_df = with_normalized_text(
        drop_short_notes(
            cohort.remove_deid_markers(cohort.filter_discharge_summaries(notes))
        )
    )
    columns = [
        "row_id",
        "subject_id",
        "hadm_id",
        "charttime",
        "cleaned_text",
        "text_chars",
        "text_tokens",
    ]
    return append_stream(cleaned_df.select(*columns), table, every)


def longest_summary_table(table: str) -> KeyedTable:
    """Return the keyed table maintained by ``track_longest_summaries``."""
    return KeyedTable(table, cohort.keep_longest)


def track_longest_summaries(
    notes: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Keep each admission's longest discharge summary, free of markers, current as addenda and rewrites arrive."""
    columns = [
        "hadm_id",
        "row_id",
        "subject_id",
        "cleaned_text",
        "original_length",
        "cleaned_length",
    ]
    summaries_df = cohort.remove_deid_markers(
        cohort.get_discharge_summaries(notes)
    ).select(*columns)
    return upsert_stream(summaries_df, longest_summary_table(table), every)


def _deduplicate_stays_with_count(stays: DataFrame) -> DataFrame:
    # A struct join key is null-safe and lets the deduplicated rows join their counts without an extra shuffle.
    counts_df = stays.groupBy(F.struct("hadm_id").alias("hadm_id")).agg(
        F.sum("deliveries").alias("deliveries")
    )
    deduplicated_df = deduplicate_admissions(
        stays.drop("deliveries").withColumn("hadm_id", F.struct("hadm_id"))
    )
    return deduplicated_df.join(counts_df, "hadm_id").withColumn(
        "hadm_id", F.col("hadm_id.hadm_id")
    )


def merged_stay_table(table: str) -> KeyedTable:
    """Return the keyed table maintained by ``merge_deliveries``."""
    return KeyedTable(table, _deduplicate_stays_with_count)


def merge_deliveries(
    stays: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate stays by admission, keeping the row with the lowest ``row_id`` and normalizing its text.

    Rows with short notes are dropped first. ``deliveries`` counts the valid rows received for each admission.
    """
    valid_df = drop_short_notes(stays).selectExpr(
        "hadm_id", "row_id", "subject_id", "cleaned_text", "1L AS deliveries"
    )
    # Each batch is read twice, to deduplicate and to count. Normalizing within the batch lets the count skip that step.
    return upsert_stream(
        valid_df,
        merged_stay_table(table),
        every,
        lambda batch_df: with_normalized_text(batch_df).drop("text_tokens"),
    )


def append_only_table(table: str) -> KeyedTable:
    """Return an append-only table for ``pair_with_admissions``. Keys are unique, so no merge logic is needed."""
    return KeyedTable(table, lambda df: df)


def pair_with_admissions(
    admissions: DataFrame,
    notes: DataFrame,
    patients: DataFrame,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each discharge summary with its admission's demographics, whichever of the two arrives first.

    Either may be any amount late. So ``<table>_stays`` holds each stay once, and ``<table>_waiting`` the summaries
    that have no stay yet; neither holds text. A batch scans the stays once, for those that its summaries and the
    waiting ones name, and joins only these. They are joined as ordinary tables, where Spark can split a hot key.
    """
    join_keys = ["hadm_id", "subject_id"]
    columns = [
        "subject_id",
        "hadm_id",
        "gender",
        "admission_type",
        "admittime",
        "age_at_admission",
    ]
    stays_table = append_only_table(f"{table}_stays")
    output_table = append_only_table(table)
    pending_table = f"{table}_waiting"
    keys_checkpoint = RollingCheckpoint()
    stays_checkpoint = RollingCheckpoint()

    def join_batch(batch_df: DataFrame, batch_name: str) -> None:
        # The pending table is overwritten last, so a batch retried before then sees the same rows and matches.
        spark = batch_df.sparkSession
        pending_version = get_current_version(spark, pending_table)
        if pending_version and pending_version.details["batch"] == batch_name:
            return
        batch_df.persist()
        try:
            admissions_df, summaries_df = (
                batch_df.filter(F.isnotnull(side)).select(f"{side}.*")
                for side in batch_df.columns
            )
            stays_table.upsert(
                cohort.demographics(admissions_df, patients).select(*columns),
                batch_name,
                remember=1,
            )
            if pending_version:
                summaries_df = summaries_df.unionByName(pending_version.read(spark))
            stays_df = stays_checkpoint.advance(
                stays_table.read(
                    spark,
                    keys_checkpoint.advance(summaries_df.select("hadm_id").distinct()),
                )
            )
            output_table.upsert(
                summaries_df.join(stays_df, join_keys).select(
                    "row_id", *columns, "original_length"
                ),
                batch_name,
                remember=1,
            )
            write_table(
                summaries_df.join(stays_df, join_keys, "left_anti"),
                pending_table,
                details={"batch": batch_name},
            )
        finally:
            batch_df.unpersist()

    valid_summaries_df = cohort.get_discharge_summaries(notes).filter(
        "subject_id IS NOT NULL"
    )
    events_df = admissions.select(F.struct("*").alias("admission")).unionByName(
        valid_summaries_df.select(
            F.struct("row_id", *join_keys, "original_length").alias("summary")
        ),
        allowMissingColumns=True,
    )
    return for_each_batch(events_df, table, join_batch, every)
