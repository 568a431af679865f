"""DuckDB equivalents of the queries in ``cohort``."""

from chartprep.queries.shared_sql import (
    DISCHARGE_SUMMARIES,
    count_where,
    normalize_whitespace,
    remove_deid_markers,
)

LONGEST_DISCHARGE_NOTE = f"""
SELECT hadm_id, row_id, subject_id, charttime, text, length(text) AS original_length,
       count(*) OVER (PARTITION BY hadm_id) AS candidates
FROM {DISCHARGE_SUMMARIES}
WHERE hadm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY length(text) DESC NULLS LAST, row_id) = 1
"""

ADMISSION_DEMOGRAPHICS = """
SELECT subject_id, hadm_id, gender, ethnicity, insurance, language, marital_status, admission_type, admittime,
       CASE WHEN year(admittime) - year(dob) >= 89 THEN 89
            WHEN year(admittime) - year(dob) >= 0 THEN year(admittime) - year(dob) END AS age_at_admission
FROM admissions JOIN patients USING (subject_id)
"""

COHORT_LAB_RESULTS = f"""
SELECT hadm_id, itemid, label, value, valueuom, flag, charttime
FROM labevents JOIN d_labitems USING (itemid)
WHERE hadm_id IN (SELECT hadm_id FROM {DISCHARGE_SUMMARIES})
"""

COHORT_DIAGNOSES = f"""
SELECT hadm_id, icd9_code, seq_num FROM diagnoses_icd WHERE hadm_id IN (SELECT hadm_id FROM {DISCHARGE_SUMMARIES})
"""

LAB_SUMMARIES = f"""
WITH labs AS (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY charttime NULLS LAST, itemid) AS place
    FROM labevents JOIN d_labitems USING (itemid)
    WHERE hadm_id IS NOT NULL
),
firsts AS (SELECT hadm_id, label, min(place) AS place FROM labs WHERE label IS NOT NULL GROUP BY ALL),
lists AS (SELECT hadm_id, array_to_string(list(label ORDER BY place)[1:10], '; ') AS labels FROM firsts GROUP BY ALL)
SELECT hadm_id, coalesce(any_value(labels), '') AS lab_summary,
       {count_where("flag = 'abnormal'")} AS abnormal_lab_count, count(*) AS total_labs
FROM labs LEFT JOIN lists USING (hadm_id)
GROUP BY hadm_id
"""

DIAGNOSIS_SUMMARIES = """
WITH coded AS (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY seq_num NULLS LAST, icd9_code) AS place
    FROM diagnoses_icd
),
firsts AS (SELECT hadm_id, icd9_code, min(place) AS place FROM coded WHERE icd9_code IS NOT NULL GROUP BY ALL),
lists AS (SELECT hadm_id, array_to_string(list(icd9_code ORDER BY place)[1:5], ', ') AS codes FROM firsts GROUP BY ALL)
SELECT hadm_id, coalesce(any_value(codes), '') AS top_diagnoses, count(seq_num) AS diagnosis_count
FROM coded LEFT JOIN lists USING (hadm_id)
GROUP BY hadm_id
"""

RAW_COHORT = f"""
SELECT subject_id, hadm_id, {remove_deid_markers("text")} AS cleaned_text, original_length,
       length({remove_deid_markers("text")}) AS cleaned_length, gender, ethnicity, insurance, language, marital_status,
       admission_type, admittime, age_at_admission, lab_summary, abnormal_lab_count, total_labs, top_diagnoses,
       diagnosis_count
FROM ({LONGEST_DISCHARGE_NOTE})
JOIN ({ADMISSION_DEMOGRAPHICS}) USING (hadm_id, subject_id)
LEFT JOIN ({LAB_SUMMARIES}) USING (hadm_id)
LEFT JOIN ({DIAGNOSIS_SUMMARIES}) USING (hadm_id)
"""

LIMITED_COHORT = f"""
SELECT * FROM ({RAW_COHORT})
WHERE hadm_id IN (SELECT DISTINCT hadm_id FROM {DISCHARGE_SUMMARIES} WHERE hadm_id IS NOT NULL ORDER BY hadm_id LIMIT 5000)
"""

_MERGE_ACTIONS = """
SELECT *,
       CASE WHEN hadm_id NOT IN (SELECT hadm_id FROM earlier) THEN 'inserted'
            WHEN hadm_id IN (SELECT hadm_id FROM (FROM later EXCEPT FROM earlier)) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM later
"""

REFRESHED_COHORT = f"""
WITH earlier_notes AS (SELECT * FROM noteevents WHERE charttime < TIMESTAMP '2124-01-01'),
earlier_labs AS (SELECT * FROM labevents WHERE charttime < TIMESTAMP '2124-01-01'),
earlier AS ({RAW_COHORT.replace("noteevents", "earlier_notes").replace("labevents", "earlier_labs")}),
later AS ({RAW_COHORT})
{_MERGE_ACTIONS}
"""


def _with_corrections(query: str) -> str:
    for table, corrections_table, key in (
        ("patients", "patient_corrections", "subject_id"),
        ("admissions", "admission_corrections", "hadm_id"),
        ("diagnoses_icd", "diagnosis_corrections", "hadm_id"),
    ):
        corrected_subquery = f"""(
        FROM {table} ANTI JOIN {corrections_table} USING ({key})
        UNION ALL BY NAME
        SELECT * EXCLUDE (revision, withdrawn) FROM {corrections_table}
        WHERE {key} IS NOT NULL
        QUALIFY revision = max(revision) OVER (PARTITION BY {key}) AND withdrawn IS NOT TRUE)"""
        query = query.replace(table, corrected_subquery)
    return query


COHORT_OF_CORRECTED_TABLES = _with_corrections(RAW_COHORT)
CORRECTED_COHORT = f"WITH earlier AS ({RAW_COHORT}), later AS ({COHORT_OF_CORRECTED_TABLES}) {_MERGE_ACTIONS}"

COHORT_ATTRITION = f"""
WITH longest AS ({LONGEST_DISCHARGE_NOTE}),
admitted AS (SELECT * FROM longest SEMI JOIN admissions USING (hadm_id, subject_id)),
known AS (SELECT * FROM admitted SEMI JOIN patients USING (subject_id)),
steps(step_no, step_name, note_count, patient_count) AS (
    SELECT 1::BIGINT, 'all_notes', count(*), count(DISTINCT subject_id) FROM noteevents
    UNION ALL SELECT 2, 'discharge', count(*), count(DISTINCT subject_id) FROM {DISCHARGE_SUMMARIES}
    UNION ALL SELECT 3, 'has_admission_id', count(*), count(DISTINCT subject_id) FROM {DISCHARGE_SUMMARIES}
              WHERE hadm_id IS NOT NULL
    UNION ALL SELECT 4, 'longest', count(*), count(DISTINCT subject_id) FROM longest
    UNION ALL SELECT 5, 'admission_found', count(*), count(DISTINCT subject_id) FROM admitted
    UNION ALL SELECT 6, 'patient_found', count(*), count(DISTINCT subject_id) FROM known
    UNION ALL SELECT 7, 'long_enough', count(*), count(DISTINCT subject_id) FROM known
              WHERE length({normalize_whitespace(remove_deid_markers("text"))}) >= 50
)
SELECT *, coalesce(lag(note_count) OVER (ORDER BY step_no) - note_count, 0) AS dropped FROM steps
"""

NOTES_AFTER_CSV = """
SELECT row_id, subject_id, hadm_id, charttime, nullif(replace(category, chr(0), ''), '') AS category,
       nullif(replace(text, chr(0), ''), '') AS text
FROM noteevents
"""

LINKED_PATIENT_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT * FROM (SELECT subject_id, hadm_id FROM admissions UNION SELECT subject_id, hadm_id FROM noteevents)
    WHERE subject_id IS NOT NULL
),
shared AS (
    SELECT subject_id, min(subject_id) OVER (PARTITION BY hadm_id) AS other FROM pairs WHERE hadm_id IS NOT NULL
),
links AS (SELECT subject_id, other FROM shared UNION SELECT other, subject_id FROM shared),
grouped(subject_id, group_id) USING KEY (subject_id) AS (
    SELECT DISTINCT subject_id, subject_id FROM pairs
    UNION ALL
    SELECT links.other, min(changed.group_id)
    FROM grouped AS changed
    JOIN links USING (subject_id)
    JOIN recurring.grouped AS so_far ON so_far.subject_id = links.other AND changed.group_id < so_far.group_id
    GROUP BY links.other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""
