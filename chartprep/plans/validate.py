"""Feature table validation and data quality auditing of a cohort extract."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chartprep.errors import ValidationError
from chartprep.operators import validation
from chartprep.operators.integrity import quality_score, check_record_integrity
from chartprep.sources.files import is_file, write_json
from chartprep.sources.store import (
    Exports,
    commit,
    get_current_version,
    read_table,
    stage_table,
    stage_empty_version,
)
from chartprep.sources.tables import create_small_dataframe

_REPORT_FILE = "validation_report.json"
_AUDIT_FILE = "integrity_report.json"

logger = logging.getLogger(__name__)


def validate(
    spark: SparkSession,
    source: str | DataFrame,
    report_path: str,
    issues_table: str,
    strict: bool = False,
    rules: validation.ValidationRules = validation.DEFAULT_RULES,
) -> validation.ValidationReport:
    """Check a feature table for required columns, unique admissions, value ranges and valid indicator columns.

    Writes the report as JSON and any failing rows as CSV with one flag per rule. If no row fails, an empty version
    supersedes any previous issues. The report and issues are replaced together, so they must share a file system. In
    ``strict`` mode it then raises ``ValidationError``, but only for a missing critical column or a duplicate admission.
    """
    features = read_table(spark, source)
    report = validation.validate(features, rules)
    report_data = {
        "metrics": report.metrics(),
        "missing_columns": report.missing_columns,
        "issues_table": issues_table if report.has_failing_rows else None,
    }
    version = None
    exports = Exports(["csv"], {_REPORT_FILE: report_path})
    if report.has_failing_rows:
        if is_file(spark, report_path) and not get_current_version(spark, issues_table):
            # A passing run's report is unversioned. Attach it to a version so it is removed before issues are exported.
            commit(
                spark,
                replace(
                    stage_empty_version(spark, issues_table, exports),
                    away=[_REPORT_FILE],
                ),
            )
        issues = validation.find_row_issues(
            features, rules, keys_repeat=bool(report.duplicate_keys)
        )
        version = stage_table(
            issues, issues_table, ["csv"], quote_all=False, exports=exports
        )
    elif get_current_version(spark, issues_table):
        version = stage_empty_version(spark, issues_table, exports)
    write_json(
        spark, version.locate(_REPORT_FILE) if version else report_path, report_data
    )
    if version:
        commit(spark, version)
    level = (
        logging.WARNING
        if report.is_critical or report.has_failing_rows
        else logging.INFO
    )
    logger.log(level, "Validation: %s", report_data)
    if strict and report.is_critical:
        error_details = f"missing columns {report.missing_columns}, {report.duplicate_keys} repeats of {report.key}"
        raise ValidationError(
            f"the feature table failed strict validation: {error_details}", report
        )
    return report


def audit(spark: SparkSession, source: str | DataFrame, output_dir: str) -> DataFrame:
    """Score a cohort's quality and count missing fields, implausible note lengths, duplicates and admission conflicts.

    Writes ``integrity_report.json`` and stores the counts in the ``integrity_summary`` table.
    """
    cohort = read_table(spark, source)
    counts = check_record_integrity(cohort).first().asDict()
    scores = quality_score(cohort).first().asDict()
    summary = create_small_dataframe(
        spark, list(counts.items()), "metric STRING, observed BIGINT"
    ).coalesce(1)
    exports = Exports.into(output_dir, _AUDIT_FILE, formats=["csv"])
    version = stage_table(
        summary,
        f"{output_dir}/integrity_summary",
        ["csv"],
        quote_all=False,
        exports=exports,
    )
    write_json(
        spark, version.locate(_AUDIT_FILE), {"findings": counts, "scores": scores}
    )
    return commit(spark, version).read(spark)
