"""DuckDB SQL equivalents of the ``profiling`` queries that return exact results."""

from collections.abc import Iterable

from chartprep.queries import shared_sql as sql


def _ranked_counts_sql(table: str, column: str) -> str:
    return f"""SELECT '{column}' AS column_name, {column} AS category, count(*) AS row_count,
                      row_number() OVER (ORDER BY count(*) DESC, {column}) AS place
               FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


CATEGORY_COUNTS = sql.union_all(
    _ranked_counts_sql(sql.ADMISSIONS_WITH_GENDER, column)
    for column in (
        "gender",
        "ethnicity",
        "insurance",
        "language",
        "marital_status",
        "admission_type",
    )
)

TOP_CATEGORIES = f"""
SELECT column_name, place, category, row_count
FROM (
    {_ranked_counts_sql("admissions", "ethnicity")}
    UNION ALL {_ranked_counts_sql("diagnoses_icd", "icd9_code")}
    UNION ALL {_ranked_counts_sql("labevents JOIN d_labitems USING (itemid)", "label")}
)
WHERE place <= 10
"""


def _describe_sql(table: str, columns: Iterable[str]) -> str:
    return f"""
    SELECT feature AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS maximum
    FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS x FROM {sql.cells(table, columns, "row_id")})
    GROUP BY feature
    """


FEATURE_STATISTICS = _describe_sql("feature_extract", sql.FEATURES)

COHORT_STATISTICS = _describe_sql(
    sql.TYPED_EXTRACT,
    (
        "original_length",
        "cleaned_length",
        "age_at_admission",
        "abnormal_lab_count",
        "total_labs",
        "diagnosis_count",
    ),
)

NULL_PROFILE = sql.union_all(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) - filled AS null_count,
               filled AS non_null_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)"""
    for table in (
        "noteevents",
        "admissions",
        "patients",
        "labevents",
        "d_labitems",
        "diagnoses_icd",
        "cohort_extract",
    )
)

KEY_PROFILE = sql.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT hadm_id) AS distinct_keys,
               {sql.count_where("hadm_id IS NULL")} AS null_keys, {sql.duplicate_count("hadm_id")} AS surplus_rows,
               {sql.count_where("copies > 1")} AS repeated_rows
        FROM (SELECT hadm_id, count(*) OVER (PARTITION BY hadm_id) AS copies FROM {table})"""
    for table in (
        "admissions",
        "noteevents",
        "labevents",
        "diagnoses_icd",
        "cohort_extract",
        "feature_extract",
    )
)

FREQUENT_DIAGNOSES = """
SELECT icd9_code, count(*) AS estimated_count, (SELECT count(icd9_code) FROM diagnoses_icd) AS total_rows
FROM diagnoses_icd
WHERE icd9_code IS NOT NULL
GROUP BY icd9_code
HAVING 200 * count(*) >= (SELECT count(icd9_code) FROM diagnoses_icd)
"""
