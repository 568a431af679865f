"""Ingestion: build the raw cohort from the six source tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators.cohort import build_cohort
from chartprep.operators.integrity import run_ingest_checks
from chartprep.sources.files import write_json
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    TableVersion,
    commit,
    stage_table,
)
from chartprep.sources.tables import Hospital

COHORT_TABLE = "cohort"
REPORT_FILE = "ingest_report.json"

logger = logging.getLogger(__name__)


def save_ingest_report(spark: SparkSession, version: TableVersion) -> None:
    """Run the ingest checks on a staged cohort version and write the report to its directory."""
    # Identify empty notes from the stored lengths to avoid rereading the text column.
    without_text_df = version.read(spark).withColumn(
        "cleaned_text", F.when(F.col("cleaned_length") == 0, "")
    )
    report = run_ingest_checks(without_text_df).first().asDict()
    write_json(spark, version.locate(REPORT_FILE), report)
    logger.log(
        logging.INFO if report["is_valid"] else logging.WARNING,
        "Raw cohort: %s",
        report,
    )


def acquire(
    spark: SparkSession,
    source: str | Hospital,
    output_dir: str,
    limit: int | None = None,
    formats: Sequence[str] = STAGE_FORMATS,
) -> DataFrame:
    """Build the raw cohort, one row per admission that has a discharge summary.

    Stores ``cohort`` and ``ingest_report.json``. ``limit`` keeps only that many of the smallest admission ids. A key
    that repeats in the demographics fails the job before it writes; empty notes only cause a warning.
    """
    hospital = (
        source if isinstance(source, Hospital) else Hospital.from_folder(spark, source)
    )
    table_path = f"{output_dir}/{COHORT_TABLE}"
    exports = Exports.into(output_dir, REPORT_FILE, formats=["csv"])
    version = stage_table(
        build_cohort(hospital, limit),
        table_path,
        formats,
        details={"limit": limit},
        exports=exports,
    )
    save_ingest_report(spark, version)
    return commit(spark, version).read(spark)
