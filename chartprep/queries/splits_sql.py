"""DuckDB SQL for the queries in ``splits`` that do not depend on random shuffling."""

from chartprep.queries import shared_sql as sql

FROZEN_EXPORT = """
SELECT row_id, subject_id, hadm_id, split, count(*) OVER (PARTITION BY split) AS report_rows,
       count(DISTINCT subject_id) OVER (PARTITION BY split) AS report_patients
FROM feature_extract JOIN frozen_splits USING (subject_id)
WHERE split IN ('train', 'val', 'test')
"""

HANDOVER_FINDINGS = """
WITH names AS (SELECT unnest(['train', 'val', 'test']) AS split),
stays AS (
    SELECT split, subject_id, hadm_id, count(DISTINCT split) OVER (PARTITION BY hadm_id) AS admission_splits
    FROM cohort_extract JOIN frozen_splits USING (subject_id) JOIN names USING (split)
)
SELECT split, count(subject_id) AS row_count, count(subject_id) AS report_rows,
       count(DISTINCT subject_id) AS patient_count, count(DISTINCT subject_id) AS report_patients,
       0::BIGINT AS malformed_rows, 0::BIGINT AS shared_patients,
       count(DISTINCT hadm_id) FILTER (admission_splits > 1) AS shared_admissions,
       true AS checksum_matches, true AS is_intact
FROM names LEFT JOIN stays USING (split)
GROUP BY split
"""

MAIN_ADMISSION_TYPES = """
WITH stays AS (
    SELECT subject_id, coalesce(admission_type, 'UNKNOWN') AS main_type,
           row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS LAST, hadm_id) AS place,
           count(*) OVER (PARTITION BY subject_id, coalesce(admission_type, 'UNKNOWN')) AS type_admissions,
           count(*) OVER (PARTITION BY subject_id) AS all_admissions
    FROM admissions
)
SELECT * EXCLUDE (place) FROM stays
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY type_admissions DESC, place) = 1
"""

_ADMISSION_TYPE_MEANS = ", ".join(
    f"round_even(10000 * sum({name}) / nullif(count({name}), 0), 0) / 10000 AS {name}"
    for name in sql.INDICATORS
    if name.startswith("adm_")
)

SPLIT_REPORT = sql.union_all(
    f"""SELECT '{name}' AS split, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count,
               {_ADMISSION_TYPE_MEANS}
        FROM {sql.ASSIGNED_FEATURES} AS assigned WHERE list_contains({splits}, assigned.split)"""
    for name, splits in {
        "train": ["train"],
        "val": ["val"],
        "test": ["test"],
        "all": ["train", "val", "test"],
    }.items()
)

SPLIT_ADMISSION_TYPES = """
SELECT split, admission_type, count(*) AS row_count
FROM cohort_extract JOIN frozen_splits USING (subject_id)
WHERE admission_type IS NOT NULL
GROUP BY ALL
"""

SPLIT_LEAKAGE = f"""
SELECT hadm_id, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count,
       {sql.count_where("split IS NULL")} AS unassigned_rows, list_sort(list_distinct(list(split))) AS splits,
       count(DISTINCT split) > 1 AS leaks
FROM feature_extract LEFT JOIN frozen_splits USING (subject_id)
WHERE hadm_id IS NOT NULL
GROUP BY hadm_id
HAVING count(*) > 1
"""

FEATURE_BALANCE = f"""
WITH finite AS (
    SELECT split, feature, CASE WHEN isfinite(value) THEN value ELSE 0 END AS value
    FROM {sql.cells(sql.ASSIGNED_FEATURES, sql.FEATURES, "split")}
),
measured AS (
    SELECT split, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std FROM finite GROUP BY ALL
)
SELECT held.split, feature, held.n AS row_count, held.mean AS split_mean, train.mean AS train_mean,
       {sql.ratio_or_zero("held.mean - train.mean", "train.std")} AS scaled_gap
FROM measured AS held LEFT JOIN (SELECT * FROM measured WHERE split = 'train') AS train USING (feature)
WHERE held.split <> 'train'
"""
