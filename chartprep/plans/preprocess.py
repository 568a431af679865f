"""Cleaning stage: build the cleaned table from a raw cohort."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartprep.operators.cleaning import (
    cleaning_summary,
    standardize_columns,
    select_valid_stays,
)
from chartprep.operators.integrity import health_checks
from chartprep.presets import MIN_NOTE_CHARS
from chartprep.sources.files import write_json
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    TableVersion,
    commit,
    read_table,
    stage_table,
)

CLEANED_TABLE = "cleaned"
INTERMEDIATE_TABLE = "deduplicated"
REPORT_FILE = "cleaning_report.json"

logger = logging.getLogger(__name__)


def save_cleaning_report(
    spark: SparkSession, version: TableVersion, cleaned: DataFrame, summary: dict
) -> None:
    """Run health checks on a staged version's rows, and write the results and the summary to its directory."""
    logger.info("Cleaning: %s", summary)
    checks = [check.asDict() for check in health_checks(cleaned).collect()]
    write_json(spark, version.locate(REPORT_FILE), {**summary, "health_checks": checks})
    for check in checks:
        if not check["passed"]:
            logger.warning(
                "Health check %(check_name)s failed with %(observed)s", check
            )


def preprocess(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    min_chars: int = MIN_NOTE_CHARS,
    formats: Sequence[str] = STAGE_FORMATS,
    keep_intermediate: bool = True,
) -> DataFrame:
    """Clean a raw cohort: normalize text, drop short notes, deduplicate admissions and cast numeric columns.

    Writes ``cleaned``, ``cleaning_report.json`` and ``deduplicated`` (the valid rows with all their columns, exported
    as ``deduplicated.parquet``). All outputs are staged before any is replaced. The only required input column is
    ``cleaned_text``. A failed health check logs a warning and never raises.
    """
    raw_df = read_table(spark, source)
    # With no minimum length, the summary reads only IDs. If they are unique, the text is read once and not shuffled.
    summary = cleaning_summary(raw_df, 0).first().asDict()
    if summary["dropped_duplicates"]:
        summary = cleaning_summary(raw_df, min_chars).first().asDict()

    output_metrics = Observation()
    stays_df = select_valid_stays(
        raw_df, min_chars, summary["dropped_duplicates"] > 0
    ).observe(output_metrics, F.count("*").alias("rows"))
    if keep_intermediate:
        intermediate_version = stage_table(
            stays_df, f"{output_dir}/{INTERMEDIATE_TABLE}", exports=Exports(["parquet"])
        )
        stays_df = intermediate_version.read(spark)
    exports = Exports.into(output_dir, REPORT_FILE, formats=["csv"])
    version = stage_table(
        standardize_columns(stays_df),
        f"{output_dir}/{CLEANED_TABLE}",
        formats,
        details={"min_chars": min_chars},
        exports=exports,
    )
    summary["dropped_short"] += summary["rows_out"] - output_metrics.get["rows"]
    summary["rows_out"] = output_metrics.get["rows"]
    # The checks need only a few narrow columns, which can be read from the intermediate Parquet without parsing text.
    save_cleaning_report(
        spark,
        version,
        standardize_columns(stays_df) if keep_intermediate else version.read(spark),
        summary,
    )
    if keep_intermediate:
        commit(spark, intermediate_version)
    return commit(spark, version).read(spark)
