"""DuckDB SQL equivalents of the ``packing`` queries that do not depend on random shuffling or model optimization."""

from chartprep.queries import shared_sql as sql

_TRAIN = f"(SELECT * FROM {sql.ASSIGNED_FEATURES} WHERE split = 'train')"

TRAIN_SCALER = sql.union_all(
    f"""SELECT '{name}' AS feature, {ordinal}::BIGINT AS ordinal, count(*) AS train_rows,
               avg({sql.zero_filled(name)}) AS mean, stddev_pop({sql.zero_filled(name)}) AS std FROM {_TRAIN}"""
    for ordinal, name in enumerate(sql.FEATURES, start=1)
)


def _z_score(name: str) -> str:
    value = sql.zero_filled(name)
    mean, std = (
        f"{statistic}({value}) FILTER (WHERE split = 'train') OVER ()"
        for statistic in ("avg", "stddev_pop")
    )
    return f"{sql.ratio_or_zero(f'{value} - {mean}', std)} AS {name}"


MODEL_PACK = f"""
WITH texts AS (
    SELECT hadm_id, arg_min(text, row_id) AS cleaned_text
    FROM (SELECT row_id, hadm_id, {sql.normalize_whitespace("cleaned_text")} AS text FROM cohort_extract)
    WHERE length(text) >= 50
    GROUP BY hadm_id
)
SELECT row_id, subject_id, hadm_id, split, cleaned_text, {", ".join(map(_z_score, sql.FEATURES))}
FROM {sql.ASSIGNED_FEATURES} LEFT JOIN texts USING (hadm_id)
"""
