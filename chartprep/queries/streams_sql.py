"""DuckDB SQL batch equivalents of the queries in ``streams``."""

from chartprep.presets import FEATURE_BOUNDS
from chartprep.queries import shared_sql as sql
from chartprep.queries.cleaning_sql import VALID_EXTRACT_ROWS
from chartprep.queries.cohort_sql import ADMISSION_DEMOGRAPHICS, LONGEST_DISCHARGE_NOTE
from chartprep.queries.packing_sql import TRAIN_SCALER

CLEANED_SUMMARIES = f"""
SELECT row_id, subject_id, hadm_id, charttime, {sql.normalize_whitespace(sql.remove_deid_markers("text"))} AS cleaned_text,
       length(cleaned_text) AS text_chars, {sql.token_count("cleaned_text")} AS text_tokens
FROM {sql.DISCHARGE_SUMMARIES}
WHERE text_chars >= 50
"""

LONGEST_SUMMARIES = f"""
SELECT hadm_id, row_id, subject_id, {sql.remove_deid_markers("text")} AS cleaned_text, original_length,
       length(cleaned_text) AS cleaned_length
FROM ({LONGEST_DISCHARGE_NOTE})
"""

MERGED_DELIVERIES = f"""
SELECT hadm_id, row_id, subject_id, cleaned_text, length(cleaned_text) AS text_chars,
       count(*) OVER (PARTITION BY hadm_id) AS deliveries
FROM ({VALID_EXTRACT_ROWS})
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id) = 1
"""

PAIRED_SUMMARIES = f"""
SELECT row_id, subject_id, hadm_id, gender, admission_type, admittime, age_at_admission, length(text) AS original_length
FROM {sql.DISCHARGE_SUMMARIES} JOIN ({ADMISSION_DEMOGRAPHICS}) USING (hadm_id, subject_id)
"""

LAB_COUNTS = f"""
SELECT hadm_id, count(*) AS total_labs, {sql.count_where("flag = 'abnormal'")} AS abnormal_lab_count,
       abnormal_lab_count / total_labs AS abnormal_lab_ratio, max(charttime) AS last_charttime
FROM labevents JOIN d_labitems USING (itemid)
WHERE hadm_id IS NOT NULL
GROUP BY hadm_id
"""

MONTHLY_LENGTHS = f"""
SELECT date_trunc('month', charttime)::DATE AS month_start, coalesce(gender, 'UNKNOWN') AS gender,
       count(*) AS note_count, avg(length(text)) AS mean_length, stddev_samp(length(text)) AS std_length
FROM {sql.DISCHARGE_SUMMARIES} LEFT JOIN patients USING (subject_id)
WHERE text IS NOT NULL AND charttime IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_RANGE_CHECKS = f"""
SELECT row_id, hadm_id, {" + ".join(f"{sql.out_of_range(name)}::BIGINT" for name in FEATURE_BOUNDS)} AS range_faults,
       {" + ".join(f"{sql.non_binary(name)}::BIGINT" for name in sql.INDICATORS)} AS indicator_faults,
       CASE WHEN range_faults + indicator_faults = 0 THEN 'accepted' ELSE 'quarantine' END AS destination
FROM feature_extract
"""

SCALED_NEW_PATIENTS = f"""
SELECT row_id, subject_id, feature, {sql.ratio_or_zero(sql.zero_filled("value") + " - mean", "std")} AS scaled_value
FROM {sql.cells("feature_extract", sql.FEATURES, "row_id, subject_id")} JOIN ({TRAIN_SCALER}) USING (feature)
WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM frozen_splits)
"""
