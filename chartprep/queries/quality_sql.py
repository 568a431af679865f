"""DuckDB SQL equivalents of the ``quality`` queries."""

from chartprep.presets import CRITICAL_FEATURE_COLUMNS, FEATURE_BOUNDS
from chartprep.queries import shared_sql as sql
from chartprep.queries.cleaning_sql import CLEANED_NOTES, COERCED_NUMBERS


def _column_count(table: str, condition: str) -> str:
    return f"(SELECT count(*) FROM (DESCRIBE {table}) WHERE {condition})"


def _metrics_sql(table: str, metrics: dict[str, str]) -> str:
    counts = ", ".join(f"({count})::BIGINT" for count in metrics.values())
    return f"""SELECT unnest({list(metrics)}) AS metric, unnest(counts) AS observed
               FROM (SELECT [{counts}] AS counts FROM {table})"""


_IS_CRITICAL_COLUMN = f"column_name IN {CRITICAL_FEATURE_COLUMNS}"

VALIDATION_METRICS = _metrics_sql(
    "feature_extract",
    {
        "rows": "count(*)",
        "columns": _column_count("feature_extract", "column_name <> 'row_id'"),
        "missing_columns": f"{len(CRITICAL_FEATURE_COLUMNS)} - {_column_count('feature_extract', _IS_CRITICAL_COLUMN)}",
        "duplicate_hadm_id": sql.duplicate_count("hadm_id"),
        **{
            f"range_{name}": sql.count_where(sql.out_of_range(name))
            for name in FEATURE_BOUNDS
        },
        "ohe_cols": _column_count(
            "feature_extract",
            "regexp_matches(column_name, '^(gender|eth|ins|adm|lang)_')",
        ),
        "ohe_non_binary_count": " + ".join(
            sql.count_where(sql.non_binary(name)) for name in sql.INDICATORS
        ),
        "ohe_nan_count": " + ".join(
            sql.count_where(f"{name} IS NULL") for name in sql.INDICATORS
        ),
    },
)

_ISSUE_CONDITIONS = {
    "hadm_id__duplicate": "copies > 1",
    **{f"{name}__bad": sql.out_of_range(name) for name in FEATURE_BOUNDS},
    **{f"{name}__nonbinary": sql.non_binary(name) for name in sql.INDICATORS},
    **{f"{name}__nan": f"{name} IS NULL" for name in sql.INDICATORS},
}

ROW_ISSUES = f"""
WITH checked AS (
    SELECT row_id, subject_id, hadm_id,
           [{", ".join(f"CASE WHEN {condition} THEN '{name}' END" for name, condition in _ISSUE_CONDITIONS.items())}] AS found
    FROM (SELECT *, count(*) OVER (PARTITION BY hadm_id) AS copies FROM feature_extract)
)
SELECT row_id, subject_id, hadm_id, list_sort(list_distinct(found)) AS issues FROM checked WHERE list_count(found) > 0
"""

INGEST_CHECKS = f"""
WITH counted AS (
    SELECT count(*) AS total_rows, {_column_count("cohort_extract", "column_name <> 'row_id'")} AS total_columns,
           {sql.count_where("cleaned_text = ''")} AS empty_texts, {sql.duplicate_count("hadm_id")} AS duplicate_hadm_ids
    FROM cohort_extract
)
SELECT *, (empty_texts > 0)::BIGINT + (duplicate_hadm_ids > 0)::BIGINT AS warnings, warnings = 0 AS is_valid
FROM counted
"""

_HEALTH_CHECK_SPECS = {
    "missing_columns": ("0 * count(*)", "= 0"),
    "min_text_chars": ("min(text_chars)", ">= 20"),
    "duplicate_hadm_id": (sql.duplicate_count("hadm_id"), "= 0"),
    "min_age": ("min(age_at_admission)", ">= 0"),
    "max_age": ("max(age_at_admission)", "<= 110"),
    "mean_tokens": ("avg(text_tokens)", ">= 50"),
    "missing_lab_share": ("avg((lab_summary IS NULL)::INT)", "<= 0.15"),
}

HEALTH_CHECKS = f"WITH cleaned AS MATERIALIZED ({CLEANED_NOTES})\n" + sql.union_all(
    f"""SELECT '{name}' AS check_name, ({value})::DOUBLE AS observed, coalesce({value} {comparison}, true) AS passed
        FROM cleaned"""
    for name, (value, comparison) in _HEALTH_CHECK_SPECS.items()
)

ONE_TO_ONE_VIOLATIONS = """
WITH stays AS (SELECT hadm_id, subject_id, count(*) AS n FROM cohort_extract GROUP BY ALL),
features AS (SELECT hadm_id, subject_id, count(*) AS n FROM feature_extract GROUP BY ALL)
SELECT hadm_id, subject_id, coalesce(stays.n, 0) AS cohort_rows, coalesce(features.n, 0) AS feature_rows,
       cohort_rows * feature_rows AS merged_rows,
       CASE WHEN stays.n > 1 AND features.n > 1 THEN 'both' WHEN stays.n > 1 THEN 'cohort' ELSE 'features' END
           AS repeats_in
FROM stays FULL JOIN features USING (hadm_id, subject_id)
WHERE hadm_id IS NOT NULL AND subject_id IS NOT NULL AND (stays.n > 1 OR features.n > 1)
"""

RECORD_INTEGRITY = _metrics_sql(
    "cohort_extract",
    {
        "rows": "count(*)",
        "missing_subject_id": sql.count_where("subject_id IS NULL"),
        "missing_hadm_id": sql.count_where("hadm_id IS NULL"),
        "missing_text": sql.count_where("coalesce(cleaned_text, '') = ''"),
        "text_too_short": sql.count_where("length(cleaned_text) BETWEEN 1 AND 99"),
        "text_too_long": sql.count_where("length(cleaned_text) > 100000"),
        "duplicate_records": """count(*) - (SELECT count(*) FROM (
            SELECT DISTINCT * EXCLUDE (row_id) FROM cohort_extract))""",
        "admissions_with_several_patients": """SELECT count(hadm_id) FROM (
            SELECT hadm_id FROM cohort_extract GROUP BY hadm_id HAVING count(DISTINCT subject_id) > 1)""",
    },
)

_QUALITY_FAILURE_CONDITIONS = {
    "completeness": "subject_id IS NULL OR hadm_id IS NULL OR coalesce(cleaned_text, '') = ''",
    "note_length": "length(cleaned_text) BETWEEN 1 AND 99 OR length(cleaned_text) > 100000",
    "numbers": """unreadable > 0 OR age_at_admission NOT BETWEEN 0 AND 110 OR total_labs < 0 OR diagnosis_count < 0
        OR abnormal_lab_count < 0 OR abnormal_lab_count > total_labs""",
    "uniqueness": "hadm_id IS NOT NULL AND row_number() OVER (PARTITION BY hadm_id) > 1",
    "consistency": "hadm_id IS NOT NULL AND count(DISTINCT subject_id) OVER (PARTITION BY hadm_id) > 1",
}

QUALITY_SCORE = f"""
WITH checked AS (
    SELECT {", ".join(f"if({condition}, 0, 100) AS {dimension}" for dimension, condition in _QUALITY_FAILURE_CONDITIONS.items())}
    FROM ({COERCED_NUMBERS}) JOIN (SELECT row_id, subject_id, cleaned_text FROM cohort_extract) USING (row_id)
),
aspects AS (
    SELECT {", ".join(f"coalesce(avg({dimension}), 0) AS {dimension}" for dimension in _QUALITY_FAILURE_CONDITIONS)}, count(*) AS row_count
    FROM checked
)
SELECT 0.3 * completeness + 0.2 * note_length + 0.15 * numbers + 0.2 * uniqueness + 0.15 * consistency
           AS quality_score, *
FROM aspects
"""

_FOREIGN_KEYS = {
    "admission_patient": ("admissions", "patients", "[subject_id]"),
    "note_admission": ("noteevents", "admissions", "[hadm_id]"),
    "note_owner": ("noteevents", "admissions", "[hadm_id, subject_id]"),
    "lab_admission": ("labevents", "admissions", "[hadm_id]"),
    "lab_test": ("labevents", "d_labitems", "[itemid]"),
    "diagnosis_admission": ("diagnoses_icd", "admissions", "[hadm_id]"),
}

IDENTIFIER_INTEGRITY = sql.union_all(
    f"""SELECT '{relationship}' AS link, count(*) AS child_rows, {sql.count_where("incomplete")} AS null_rows,
               {sql.count_where("NOT incomplete AND unmatched")} AS orphan_rows,
               count(DISTINCT ids) FILTER (WHERE NOT incomplete AND unmatched) AS orphan_keys
        FROM (SELECT {key} AS ids, list_count({key}) < len({key}) AS incomplete,
                     {key}::VARCHAR NOT IN (SELECT {key}::VARCHAR FROM {parent}) AS unmatched FROM {child})"""
    for relationship, (child, parent, key) in _FOREIGN_KEYS.items()
)

NOTE_LENGTH_OUTLIERS = f"""
WITH measured AS (
    SELECT row_id, hadm_id, length(text) AS text_chars, quantile_cont(length(text), 0.25) OVER () AS q1,
           quantile_cont(length(text), 0.75) OVER () AS q3
    FROM {sql.DISCHARGE_SUMMARIES}
)
SELECT row_id, hadm_id, text_chars, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN text_chars < lower_fence THEN 'low' ELSE 'high' END AS side
FROM measured
WHERE text_chars NOT BETWEEN lower_fence AND upper_fence
"""
