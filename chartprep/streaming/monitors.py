"""Streaming jobs that maintain running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartprep.functions.demographics import fill_unknown
from chartprep.operators import cohort
from chartprep.sources.keyed import KeyedTable
from chartprep.streaming.io import upsert_stream


def _sum_lab_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hadm_id").agg(
        F.expr("sum(total_labs) AS total_labs"),
        F.expr("sum(abnormal_lab_count) AS abnormal_lab_count"),
        F.expr("sum(abnormal_lab_count) / sum(total_labs) AS abnormal_lab_ratio"),
        F.expr("max(last_charttime) AS last_charttime"),
    )


def lab_count_table(table: str) -> KeyedTable:
    """Return the keyed table maintained by ``track_lab_counts``."""
    return KeyedTable(table, _sum_lab_counts)


def track_lab_counts(
    labs: DataFrame, lab_items: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each admission's total and abnormal counts, abnormal ratio and latest chart time for known lab tests."""
    partial_counts_df = cohort.with_lab_labels(
        cohort.lab_tallies(labs), lab_items
    ).selectExpr(
        "hadm_id",
        "total_labs",
        "abnormal_lab_count",
        "double(abnormal_lab_count) AS abnormal_lab_ratio",
        "first_charttime AS last_charttime",
    )
    return upsert_stream(partial_counts_df, lab_count_table(table), every)


def _aggregate_length_stats(
    sums: DataFrame, keys: tuple[str, ...] = ("month_start", "gender")
) -> DataFrame:
    # Integer sums are exact, so the statistics do not depend on how the notes were batched.
    variance_numerator = (
        "note_count * square_sum - CAST(length_sum AS DECIMAL(19)) * length_sum"
    )
    return (
        sums.groupBy(*keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("note_count", "length_sum", "square_sum")
            ]
        )
        .withColumn("mean_length", F.expr("length_sum / note_count"))
        .withColumn(
            "std_length",
            F.expr(
                f"sqrt(try_divide(double({variance_numerator}) / note_count, note_count - 1))"
            ),
        )
    )


def monthly_length_table(table: str) -> KeyedTable:
    """Return the keyed table maintained by ``track_monthly_lengths``."""
    return KeyedTable(table, _aggregate_length_stats)


def track_monthly_lengths(
    notes: DataFrame, patients: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Keep the count, mean and deviation of discharge summary lengths current, by month and gender.

    A late note corrects its own month. The table also holds the sums from which the figures follow.
    """
    summaries_df = cohort.filter_discharge_summaries(notes).filter(
        "text IS NOT NULL AND charttime IS NOT NULL"
    )
    partial_sums_df = summaries_df.selectExpr(
        "trunc(date(charttime), 'month') AS month_start",
        "subject_id",
        "1L AS note_count",
        "bigint(length(text)) AS length_sum",
        "CAST(bigint(length(text)) * length(text) AS DECIMAL(38)) AS square_sum",
    )

    def aggregate_and_add_gender(batch_df: DataFrame) -> DataFrame:
        patient_stats_df = _aggregate_length_stats(
            batch_df, ("month_start", "subject_id")
        )
        return (
            cohort.with_gender(patient_stats_df, patients)
            .withColumn("gender", fill_unknown("gender"))
            .drop("subject_id")
        )

    return upsert_stream(
        partial_sums_df, monthly_length_table(table), every, aggregate_and_add_gender
    )
