"""Check source tables and cohorts for missing, duplicate, implausible and orphaned records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.functions.names import quoted
from chartprep.functions.numbers import total
from chartprep.operators.cleaning import NUMBER_COLUMNS, coerce_and_count_failures
from chartprep.operators.profiling import duplicate_count_sql

RECORD_COLUMNS = ("subject_id", "hadm_id", "cleaned_text")

# Minimum and maximum plausible length of a discharge summary.
PLAUSIBLE_NOTE_CHARS = (100, 100_000)

MAX_PLAUSIBLE_AGE = 110

# Weight of each data quality dimension in the quality score, out of 100.
QUALITY_WEIGHTS = {
    "completeness": 30,
    "note_length": 20,
    "numbers": 15,
    "uniqueness": 20,
    "consistency": 15,
}

# Checks on the cleaned table, as (required column, metric SQL, pass condition).
HEALTH_CHECKS = {
    "min_text_chars": ("text_chars", "min(text_chars)", ">= 20"),
    "duplicate_hadm_id": ("hadm_id", duplicate_count_sql("hadm_id"), "= 0"),
    "min_age": ("age_at_admission", "min(age_at_admission)", ">= 0"),
    "max_age": ("age_at_admission", "max(age_at_admission)", f"<= {MAX_PLAUSIBLE_AGE}"),
    "mean_tokens": ("text_tokens", "avg(text_tokens)", ">= 50"),
    "missing_lab_share": ("lab_summary", "avg(int(lab_summary IS NULL))", "<= 0.15D"),
}


def _metric_or_null_sql(df: DataFrame, column: str, metric_sql: str) -> str:
    return metric_sql if column in df.columns else "max(bigint(NULL))"


def run_ingest_checks(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of a raw cohort: shape, empty texts, duplicate admissions and warning count."""
    empty_texts_sql = _metric_or_null_sql(
        raw, "cleaned_text", "count_if(cleaned_text = '')"
    )
    duplicates_sql = _metric_or_null_sql(raw, "hadm_id", duplicate_count_sql("hadm_id"))
    return (
        raw.selectExpr(
            "count(*) AS total_rows",
            f"{len(raw.drop('row_id').columns)}L AS total_columns",
            f"{empty_texts_sql} AS empty_texts",
            f"{duplicates_sql} AS duplicate_hadm_ids",
        )
        .withColumn(
            "warnings",
            F.expr("if(empty_texts > 0, 1L, 0L) + if(duplicate_hadm_ids > 0, 1L, 0L)"),
        )
        .withColumn("is_valid", F.expr("warnings = 0"))
    )


def health_checks(
    cleaned: DataFrame, checks: Mapping[str, tuple[str, str, str]] = HEALTH_CHECKS
) -> DataFrame:
    """Return one row per check, plus one for missing columns, with the ``observed`` value and a ``passed`` flag.

    A check passes if its metric is null.
    """
    missing_count = sum(
        name not in cleaned.columns for name in ("hadm_id", "cleaned_text")
    )
    metrics = [
        f"{_metric_or_null_sql(cleaned, column, metric)} AS {name}"
        for name, (column, metric, _) in checks.items()
    ]
    observed = cleaned.selectExpr(f"{missing_count} AS missing_columns", *metrics)
    rules = {"missing_columns": "= 0"} | {
        name: rule for name, (_, _, rule) in checks.items()
    }
    rows_sql = ", ".join(
        f"'{name}', double({name}), ({name} {rule}) IS NOT FALSE"
        for name, rule in rules.items()
    )
    return observed.selectExpr(
        f"stack({len(rules)}, {rows_sql}) AS (check_name, observed, passed)"
    )


def check_record_integrity(
    raw: DataFrame, length_bounds: tuple[int, int] = PLAUSIBLE_NOTE_CHARS
) -> DataFrame:
    """Count missing required fields, out-of-range note lengths, exact duplicates and multi-patient admissions."""
    require_columns(raw, RECORD_COLUMNS, "the cohort")
    min_chars, max_chars = length_bounds
    # Compare texts by length and SHA-256 digest to avoid shuffling them.
    group_columns = [
        quoted(name) for name in raw.columns if name not in ("row_id", "cleaned_text")
    ]
    records = raw.groupBy(
        *group_columns,
        F.length("cleaned_text").alias("_chars"),
        F.sha2("cleaned_text", 256),
    ).agg(F.count("*").alias("_copies"))
    count_exprs = {
        "rows": "_copies",
        "missing_subject_id": "if(subject_id IS NULL, _copies, 0)",
        "missing_hadm_id": "if(hadm_id IS NULL, _copies, 0)",
        "missing_text": "if(_chars > 0, 0, _copies)",
        "text_too_short": f"if(_chars > 0 AND _chars < {min_chars}, _copies, 0)",
        "text_too_long": f"if(_chars > {max_chars}, _copies, 0)",
        "duplicate_records": "_copies - 1",
    }
    per_admission = records.groupBy("hadm_id").agg(
        *[
            F.expr(f"sum({count_sql}) AS {name}")
            for name, count_sql in count_exprs.items()
        ],
        F.expr("min(subject_id) < max(subject_id) AS contested"),
    )
    return per_admission.agg(
        *[total(name).alias(name) for name in count_exprs],
        F.expr(
            "count_if(contested AND hadm_id IS NOT NULL) AS admissions_with_several_patients"
        ),
    )


def quality_score(
    raw: DataFrame, weights: Mapping[str, float] = QUALITY_WEIGHTS
) -> DataFrame:
    """Return one row with a ``quality_score`` from 0 to 100: the weighted mean of each dimension's row pass rate.

    - ``completeness``: the row has a patient id, an admission id and a note.
    - ``note_length``: the note, if present, is of plausible length.
    - ``numbers``: numeric values, if present, are parseable and in range.
    - ``uniqueness``: the row is not an extra row for the same ``hadm_id``.
    - ``consistency``: the admission is not associated with another patient.

    An empty cohort is unusable and scores 0.
    """
    require_columns(raw, RECORD_COLUMNS, "the cohort")
    missing_columns = {
        name: F.lit(None).cast("long")
        for name in NUMBER_COLUMNS
        if name not in raw.columns
    }
    stays = coerce_and_count_failures(raw.withColumns(missing_columns)).withColumn(
        "_chars", F.length("cleaned_text")
    )
    min_chars, max_chars = PLAUSIBLE_NOTE_CHARS
    failure_exprs = {
        "completeness": "count_if(subject_id IS NULL OR hadm_id IS NULL OR coalesce(_chars, 0) = 0)",
        "note_length": f"count_if(_chars > 0 AND _chars NOT BETWEEN {min_chars} AND {max_chars})",
        "numbers": f"""count_if(unreadable > 0 OR least({", ".join(NUMBER_COLUMNS)}) < 0
            OR age_at_admission > {MAX_PLAUSIBLE_AGE} OR abnormal_lab_count > total_labs)""",
        "uniqueness": "greatest(count(hadm_id) - 1, 0)",
        "consistency": "if(min(subject_id) < max(subject_id), count(hadm_id), 0)",
    }
    per_admission = stays.groupBy("hadm_id").agg(
        F.count("*").alias("n"),
        *[
            F.expr(f"{failure_exprs[dimension]} AS {dimension}")
            for dimension in weights
        ],
    )
    scores = per_admission.selectExpr(
        *[
            f"coalesce(100 - try_divide(100 * sum({dimension}), sum(n)), 0) AS {dimension}"
            for dimension in weights
        ],
        "coalesce(sum(n), 0) AS row_count",
    )
    overall_score = sum(
        F.col(dimension) * weight for dimension, weight in weights.items()
    ) / sum(weights.values())
    return scores.select(overall_score.alias("quality_score"), "*")


def count_orphans(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of foreign key counts: child rows, rows with a null in the key, and orphaned rows and keys.

    The child is pre-aggregated by key, so a hot key cannot skew the join.
    """
    key_counts = child.groupBy(*keys).agg(F.count("*").alias("n"))
    parent_keys = parent.select(*keys).distinct().withColumn("found", F.lit(True))
    not_null_sql = " AND ".join(f"{key} IS NOT NULL" for key in map(quoted, keys))
    return key_counts.join(parent_keys, list(keys), "left").selectExpr(
        "coalesce(sum(n), 0) AS child_rows",
        f"coalesce(sum(n) FILTER (WHERE NOT ({not_null_sql})), 0) AS null_rows",
        f"coalesce(sum(n) FILTER (WHERE {not_null_sql} AND found IS NULL), 0) AS orphan_rows",
        f"count_if({not_null_sql} AND found IS NULL) AS orphan_keys",
    )
