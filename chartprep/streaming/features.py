"""Streaming jobs for feature validation and scaling."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartprep.errors import require_columns
from chartprep.operators.reshaping import select_existing
from chartprep.operators.scaling import standardize
from chartprep.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    with_violations,
)
from chartprep.plans.pack import load_scaler
from chartprep.presets import ID_COLUMNS
from chartprep.streaming.io import append_stream


def screen_features(
    features: DataFrame,
    accepted_table: str,
    quarantine_table: str,
    every: str | None = None,
    rules: ValidationRules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Append valid rows to ``accepted_table`` and invalid rows, with their violations, to ``quarantine_table``.

    Starts one query per table. Fails at startup if a critical column is missing.
    """
    require_columns(features, rules.critical_columns, "the feature stream")
    accepted_df = features.filter(f"NOT {rules.any_fault(features)}")
    quarantined_df = with_violations(features.filter(rules.any_fault(features)), rules)
    return [
        append_stream(accepted_df, accepted_table, every),
        append_stream(quarantined_df, quarantine_table, every),
    ]


def scale_new_patients(
    features: DataFrame,
    assignment: DataFrame,
    model_dir: str,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append standardized features for patients not assigned to a split, using the scaler saved in ``model_dir``.

    Fails at startup if the stream is missing any of the scaler's features.
    """
    scaler = load_scaler(features.sparkSession, model_dir)
    unassigned_df = features.filter("subject_id IS NOT NULL").join(
        assignment, "subject_id", "left_anti"
    )
    return append_stream(
        select_existing(
            standardize(unassigned_df, scaler), [*ID_COLUMNS, *scaler.features]
        ),
        table,
        every,
    )
