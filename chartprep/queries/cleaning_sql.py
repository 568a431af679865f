"""DuckDB equivalents of the queries in ``cleaning``."""

from chartprep.queries.shared_sql import (
    TYPED_EXTRACT,
    count_where,
    normalize_whitespace,
    token_count,
)

_NUMERIC_COLUMNS = (
    "age_at_admission",
    "total_labs",
    "abnormal_lab_count",
    "diagnosis_count",
)

VALID_EXTRACT_ROWS = f"""
SELECT * FROM (SELECT * REPLACE ({normalize_whitespace("cleaned_text")} AS cleaned_text) FROM {TYPED_EXTRACT})
WHERE length(cleaned_text) >= 50
"""

CLEANED_NOTES = f"""
SELECT subject_id, hadm_id, nullif(gender, '') AS gender, nullif(ethnicity, '') AS ethnicity,
       nullif(insurance, '') AS insurance, coalesce(nullif(language, ''), 'UNKNOWN') AS language,
       nullif(marital_status, '') AS marital_status, nullif(admission_type, '') AS admission_type, age_at_admission,
       cleaned_text, length(cleaned_text) AS text_chars, {token_count("cleaned_text")} AS text_tokens,
       nullif(lab_summary, '') AS lab_summary, total_labs, abnormal_lab_count, diagnosis_count,
       nullif(top_diagnoses, '') AS top_diagnoses
FROM ({VALID_EXTRACT_ROWS})
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id) = 1
"""

COERCED_NUMBERS = f"""
SELECT row_id, typed.hadm_id, {", ".join(f"typed.{name}" for name in _NUMERIC_COLUMNS)},
       {" + ".join(f"(coalesce(raw.{name}, '') <> '' AND typed.{name} IS NULL)::BIGINT" for name in _NUMERIC_COLUMNS)}
           AS unreadable
FROM {TYPED_EXTRACT} AS typed JOIN cohort_extract AS raw USING (row_id)
"""

CLEANING_SUMMARY = f"""
WITH checked AS (SELECT hadm_id, length({normalize_whitespace("cleaned_text")}) >= 50 AS usable FROM cohort_extract)
SELECT count(*) AS rows_in, {count_where("NOT usable")} AS dropped_short,
       {count_where("usable")} - count(DISTINCT [hadm_id]) FILTER (WHERE usable) AS dropped_duplicates,
       count(DISTINCT [hadm_id]) FILTER (WHERE usable) AS rows_out
FROM checked
"""
