"""DuckDB equivalents of the queries in ``bias`` that can be expressed in SQL."""

from chartprep.queries import shared_sql as sql
from chartprep.queries.cleaning_sql import CLEANED_NOTES
from chartprep.queries.cohort_sql import (
    ADMISSION_DEMOGRAPHICS,
    LAB_SUMMARIES,
    LONGEST_DISCHARGE_NOTE,
)

_DIMENSIONS = ("gender", "ethnicity", "insurance")
_ADULT_BRACKET = """CASE WHEN age_at_admission > 80 THEN 'over 80' WHEN age_at_admission > 65 THEN '66-80'
    WHEN age_at_admission > 50 THEN '51-65' WHEN age_at_admission > 35 THEN '36-50'
    WHEN age_at_admission > 17 THEN '18-35' END"""

_LENGTHS_WITH_FENCES = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_NOTES}),
plotted AS (
    SELECT 'length_by_gender' AS analysis, gender AS group_value, hadm_id, text_chars AS length FROM cleaned
    WHERE gender IS NOT NULL
    UNION ALL
    SELECT 'length_by_ethnicity', ethnicity, hadm_id, text_chars FROM cleaned
    WHERE ethnicity IN (
        SELECT ethnicity FROM cleaned WHERE ethnicity IS NOT NULL GROUP BY ethnicity
        ORDER BY count(*) DESC, ethnicity LIMIT 8
    )
),
boxes AS (
    SELECT analysis, group_value, quantile_cont(length, 0.25) AS q1, quantile_cont(length, 0.5) AS median,
           quantile_cont(length, 0.75) AS q3
    FROM plotted GROUP BY ALL
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           length BETWEEN lower_fence AND upper_fence AS inside
    FROM plotted JOIN boxes USING (analysis, group_value)
)"""

PLOT_STATISTICS = f"""{_LENGTHS_WITH_FENCES},
measured AS (
    SELECT analysis, group_value, ['n', 'q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outliers'] AS names,
           [count(*), q1, median, q3, min(length) FILTER (WHERE inside), max(length) FILTER (WHERE inside),
            {sql.count_where("NOT inside")}] AS numbers
    FROM fenced GROUP BY analysis, group_value, q1, median, q3
    UNION ALL
    SELECT 'labs_by_age', 'all', ['n', 'slope', 'intercept'],
           [count(*), CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END,
            CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END]
    FROM (SELECT age_at_admission AS x, abnormal_lab_count AS y FROM cleaned) WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT analysis, group_value, unnest(names) AS statistic, unnest(numbers) AS observed FROM measured
"""

LENGTH_OUTLIERS_BY_GROUP = f"""{_LENGTHS_WITH_FENCES}
SELECT analysis, group_value, hadm_id, length, lower_fence, upper_fence,
       CASE WHEN length < lower_fence THEN 'low' ELSE 'high' END AS side
FROM fenced WHERE NOT inside
"""

_AGE_LAB_POINTS = f"""(
SELECT age_at_admission AS x, abnormal_lab_count AS y
FROM ({ADMISSION_DEMOGRAPHICS}) JOIN ({LAB_SUMMARIES}) USING (hadm_id)
WHERE age_at_admission IS NOT NULL
)"""

AGE_LAB_TREND = f"""
WITH lined AS (
    SELECT x, y, count(*) OVER () AS n, avg(x) OVER () AS mean_x, n > 2 AND min(x) OVER () < max(x) OVER () AS enough,
           CASE WHEN enough THEN regr_slope(y, x) OVER () END AS slope,
           CASE WHEN enough THEN regr_intercept(y, x) OVER () END AS intercept
    FROM {_AGE_LAB_POINTS}
),
banded AS (
    SELECT x, slope, intercept, intercept + slope * x AS fitted,
           1.96 * sqrt(sum(pow(y - intercept - slope * x, 2)) OVER () / (n - 2)
                       * (1 / n + pow(x - mean_x, 2) / sum(pow(x - mean_x, 2)) OVER ())) AS margin
    FROM lined
)
SELECT x AS age_at_admission, count(*) AS points, min(slope) AS slope, min(intercept) AS intercept,
       min(fitted) AS fitted, min(fitted - margin) AS band_low, min(fitted + margin) AS band_high
FROM banded GROUP BY x
"""

AGE_LAB_DENSITY = f"""
SELECT x // 5 * 5 AS age_from, y // 10 * 10 AS abnormal_from, count(*) AS points FROM {_AGE_LAB_POINTS} GROUP BY ALL
"""

_PROFILE_GROUPS = {
    **{name: f"nullif({name}, '')" for name in _DIMENSIONS},
    "age": f"CASE WHEN age_at_admission BETWEEN 0 AND 17 THEN '0-17' ELSE {_ADULT_BRACKET} END",
}

GROUP_PROFILE = sql.union_all(
    f"""SELECT '{dimension}' AS dimension, coalesce({group_expr}, 'UNKNOWN') AS group_value, count(*) AS row_count,
               count(*) / (SELECT count(*) FROM cohort_extract) AS share, avg(cleaned_length) AS mean_length,
               avg(abnormal_lab_count) AS mean_abnormal_labs
        FROM {sql.TYPED_EXTRACT} GROUP BY group_value"""
    for dimension, group_expr in _PROFILE_GROUPS.items()
)

INTERSECTION_PROFILE = f"""
WITH stays AS (
    SELECT {", ".join(f"coalesce({name}, 'UNKNOWN') AS {name}" for name in _DIMENSIONS)},
           coalesce({_PROFILE_GROUPS["age"]}, 'UNKNOWN') AS age_group, subject_id, text_chars, abnormal_lab_count
    FROM ({CLEANED_NOTES})
)
SELECT gender, ethnicity, insurance, age_group, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count,
       avg(text_chars) AS mean_length, quantile_cont(text_chars, 0.25) AS q1_length,
       quantile_cont(text_chars, 0.5) AS median_length, quantile_cont(text_chars, 0.75) AS q3_length,
       avg(text_chars) / (SELECT avg(text_chars) FROM stays) AS length_ratio,
       avg(abnormal_lab_count) AS mean_abnormal_labs
FROM stays GROUP BY CUBE (gender, ethnicity, insurance, age_group) HAVING count(*) > 0
"""

_MAIN_GROUPS = {
    "gender": ("gender", 2),
    "ethnicity": ("ethnicity", 5),
    "insurance": ("insurance", 4),
    "age": (_ADULT_BRACKET, 5),
}

GROUP_VARIATION = sql.union_all(
    f"""SELECT '{dimension}' AS dimension, count(*) AS group_count, avg(mean) AS mean_of_means,
               100 * stddev_samp(mean) / nullif(avg(mean), 0) AS cv_percent
        FROM (SELECT {group_expr} AS group_value, avg(cleaned_length) AS mean FROM {sql.TYPED_EXTRACT}
              WHERE cleaned_length IS NOT NULL AND group_value <> ''
              GROUP BY group_value ORDER BY count(*) DESC, group_value LIMIT {max_groups})"""
    for dimension, (group_expr, max_groups) in _MAIN_GROUPS.items()
)

BIAS_SCORE = f"""
SELECT coalesce(avg(score), 0) AS bias_score,
       {", ".join(f"max(score) FILTER (WHERE dimension = '{name}') AS {name}_score" for name in _MAIN_GROUPS)},
       last(dimension ORDER BY score, dimension) AS widest_dimension, count(*) AS dimensions_compared
FROM (SELECT dimension, least(abs(cv_percent), 100) AS score FROM ({GROUP_VARIATION}) WHERE cv_percent IS NOT NULL)
"""

LAB_TESTING_BY_GROUP = f"""
WITH tested AS (
    SELECT *, coalesce(total_labs, 0) AS labs
    FROM ({ADMISSION_DEMOGRAPHICS}) LEFT JOIN ({LAB_SUMMARIES}) USING (hadm_id)
)
""" + sql.union_all(
    f"""SELECT '{name}' AS dimension, coalesce({name}, 'UNKNOWN') AS group_value, count(*) AS admission_count,
               avg((labs > 0)::INT) AS coverage, avg(labs) AS mean_labs, median(labs) AS median_labs,
               sum(abnormal_lab_count) / sum(total_labs) AS abnormal_share
        FROM tested GROUP BY group_value"""
    for name in _DIMENSIONS
)

KEYWORD_RATES_BY_GROUP = f"""
WITH cleaned AS MATERIALIZED (
    SELECT gender, ethnicity, insurance, {sql.normalize_whitespace(sql.remove_deid_markers("text"))} AS cleaned_text
    FROM ({LONGEST_DISCHARGE_NOTE}) JOIN ({ADMISSION_DEMOGRAPHICS}) USING (hadm_id, subject_id)
),
counted AS MATERIALIZED (
    SELECT *, {sql.token_count("cleaned_text")} AS tokens, {sql.keyword_columns("cleaned_text")} FROM cleaned
)
""" + sql.union_all(
    f"""SELECT '{name}' AS dimension, coalesce({name}, 'UNKNOWN') AS group_value, count(*) AS note_count,
               sum(tokens)::BIGINT AS token_count,
               1000 * sum(kw_chronic_disease) / nullif(sum(tokens), 0) AS disease_rate,
               1000 * sum(kw_symptoms) / nullif(sum(tokens), 0) AS symptom_rate,
               1000 * sum(kw_medications) / nullif(sum(tokens), 0) AS medication_rate
        FROM counted GROUP BY group_value"""
    for name in _DIMENSIONS
)
