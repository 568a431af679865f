"""DuckDB SQL equivalents of the ``features`` queries and of feature preparation for new stays."""

from chartprep.presets import KEYWORD_LEXICONS, ONE_HOT_COLUMNS, SECTION_CUES, OneHot
from chartprep.queries import shared_sql as sql
from chartprep.queries.cleaning_sql import CLEANED_NOTES


def _category_sql(spec: OneHot, fit_table: str) -> str:
    value = f"coalesce({spec.column}, 'UNKNOWN')"
    top_categories = f"SELECT {value} AS kept FROM {fit_table} GROUP BY kept ORDER BY count(*) DESC, kept LIMIT {spec.top}"
    return f"CASE WHEN {value} IN ({top_categories}) THEN {value} ELSE 'OTHER' END"


def _indicators_sql(fit_table: str) -> str:
    return (
        "["
        + ", ".join(
            f"'{spec.prefix}_' || {_category_sql(spec, fit_table)}"
            for spec in ONE_HOT_COLUMNS
        )
        + "]"
    )


def _with_severity(table: str) -> str:
    codes = f"list_transform(string_split(coalesce(top_diagnoses, ''), ','), lambda code: {sql.trim_whitespace('code')})"
    return f"""(
    SELECT * REPLACE (coalesce(total_labs, 0) AS total_labs, coalesce(abnormal_lab_count, 0) AS abnormal_lab_count),
           least(greatest({sql.ratio_or_zero("abnormal_lab_count", "total_labs")}, 0), 1) AS abnormal_lab_ratio,
           len(list_distinct(list_filter({codes}, lambda code: code <> ''))) AS diagnosis_unique_count,
           diagnosis_count AS comorbidity_score
    FROM {table})"""


SECTION_FEATURE_TABLE = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_NOTES}),
counted AS (SELECT *, {sql.keyword_columns("cleaned_text")} FROM {_with_severity("cleaned")})
SELECT subject_id, hadm_id, text_chars, text_tokens, {sql.sentence_count("cleaned_text")} AS sentences,
       {sql.ratio_or_zero("text_chars", "text_tokens")} AS chars_per_token,
       (text_tokens >= 512)::SMALLINT AS long_note_flag, {", ".join(KEYWORD_LEXICONS)},
       {sql.drug_suffix_count("cleaned_text")} AS kw_med_suffix_hits, total_labs, abnormal_lab_count, abnormal_lab_ratio,
       diagnosis_count, diagnosis_unique_count, comorbidity_score, {sql.section_flag_columns("cleaned_text")},
       {sql.ratio_or_zero(sql.negation_count("cleaned_text"), "text_tokens")} AS negation_density,
       marital_status, age_at_admission, lab_summary, top_diagnoses, {_indicators_sql("cleaned")} AS indicators
FROM counted
"""

FEATURE_TABLE = f"SELECT * EXCLUDE ({', '.join(SECTION_CUES)}, negation_density) FROM ({SECTION_FEATURE_TABLE})"

SEVERITY_FEATURES = f"""
SELECT row_id, total_labs, abnormal_lab_count, abnormal_lab_ratio, diagnosis_unique_count, comorbidity_score
FROM {_with_severity(sql.TYPED_EXTRACT)}
"""

_CATEGORIES = sql.union_all(
    f"""SELECT {position} AS position, '{spec.column}' AS column_name, '{spec.prefix}' AS prefix,
               {_category_sql(spec, sql.ADMISSIONS_WITH_GENDER)} AS category FROM {sql.ADMISSIONS_WITH_GENDER}"""
    for position, spec in enumerate(ONE_HOT_COLUMNS)
)

ONE_HOT_VOCABULARY = f"""
SELECT column_name, category, prefix || '_' || category AS indicator,
       row_number() OVER (ORDER BY position, category) AS ordinal, count(*) AS row_count
FROM ({_CATEGORIES})
GROUP BY position, column_name, prefix, category
"""

ONE_HOT_ADMISSIONS = f"""
WITH labelled AS (
    SELECT hadm_id, {_indicators_sql(sql.ADMISSIONS_WITH_GENDER)} AS indicators,
           (SELECT list(indicator ORDER BY ordinal) FROM ({ONE_HOT_VOCABULARY})) AS vocabulary
    FROM {sql.ADMISSIONS_WITH_GENDER}
)
SELECT hadm_id, indicators, list_transform(vocabulary, lambda name: list_contains(indicators, name)::TINYINT) AS encoded
FROM labelled
"""

ONE_HOT_FROM_TRAIN = f"""
WITH stays AS (SELECT * FROM cohort_extract LEFT JOIN frozen_splits USING (subject_id)),
train AS (SELECT * FROM stays WHERE split = 'train')
SELECT row_id, split, {_indicators_sql("train")} AS indicators FROM stays
"""


def _decode_one_hot_sql(spec: OneHot) -> str:
    names = [name for name in sql.INDICATORS if name.startswith(f"{spec.prefix}_")]
    cases = " ".join(
        f"WHEN {name} = greatest({', '.join(names)}) THEN '{name}'" for name in names
    )
    return f"CASE {cases} ELSE '{spec.prefix}_OTHER' END AS {spec.column}"


DECODED_CATEGORIES = f"SELECT row_id, {', '.join(map(_decode_one_hot_sql, ONE_HOT_COLUMNS))} FROM feature_extract"


def _melt_features_sql(stays_table: str) -> str:
    """Build SQL to unpivot each cleaned stay's numeric features and active indicators, using the train vocabulary."""
    specs = [
        spec._replace(top=5) if spec.column == "ethnicity" else spec
        for spec in ONE_HOT_COLUMNS
    ]
    labels = ", ".join(
        f"'{spec.prefix}_' || {_category_sql(spec, 'cleaned_train')}" for spec in specs
    )
    return f"""
    SELECT subject_id, hadm_id, unnest({list(sql.MEASURES)}) AS feature,
           unnest([{", ".join(map(sql.zero_filled, sql.MEASURES))}]) AS value
    FROM ({SECTION_FEATURE_TABLE.replace("cohort_extract", stays_table)})
    UNION ALL
    SELECT subject_id, hadm_id, unnest([{labels}]), 1 FROM ({CLEANED_NOTES.replace("cohort_extract", stays_table)})"""


PREPARED_NEW_STAYS = f"""
WITH train_stays AS (FROM cohort_extract SEMI JOIN (FROM frozen_splits WHERE split = 'train') USING (subject_id)),
new_stays AS (FROM cohort_extract ANTI JOIN frozen_splits USING (subject_id) WHERE subject_id IS NOT NULL),
cleaned_train AS ({CLEANED_NOTES.replace("cohort_extract", "train_stays")}),
cells AS (
    SELECT *, true AS is_train FROM ({_melt_features_sql("train_stays")})
    UNION ALL SELECT *, false FROM ({_melt_features_sql("new_stays")})
),
features AS (
    SELECT feature, row_number() OVER (ORDER BY list_position({list(sql.MEASURES)}, feature),
        list_position({[spec.prefix for spec in ONE_HOT_COLUMNS]}, split_part(feature, '_', 1)), feature) AS ordinal
    FROM (SELECT DISTINCT feature FROM cells WHERE is_train)
),
stays AS (SELECT subject_id, hadm_id, is_train, map(list(feature), list(value)) AS found FROM cells GROUP BY ALL),
filled AS (SELECT *, coalesce(found[feature], 0) AS raw_value FROM stays, features),
scaler AS (SELECT feature, avg(raw_value) AS mean, stddev_pop(raw_value) AS std FROM filled WHERE is_train GROUP BY ALL)
SELECT subject_id, hadm_id, feature, ordinal, raw_value, {sql.ratio_or_zero("raw_value - mean", "std")} AS scaled_value
FROM filled JOIN scaler USING (feature)
WHERE NOT is_train
"""
