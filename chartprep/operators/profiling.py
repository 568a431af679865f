"""Profile a table's value frequencies, distributions, null counts and key uniqueness."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.names import quoted
from chartprep.functions.stats import QUARTILES, stable_stddev, iqr_bounds
from chartprep.operators.joins import join_lookup
from chartprep.operators.ordering import top_n_per_key, with_positions
from chartprep.operators.reshaping import (
    melt_categorical,
    melt_numeric,
    column_name_for_slot,
)
from chartprep.presets import ABNORMAL_FLAG


def _frequency_order() -> list[Column]:
    return [F.desc("row_count"), F.asc("category")]


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and non-null ``category``, optionally weighted by ``weight``."""
    long_df = melt_categorical(df, columns, [weight] if weight else []).filter(
        "category IS NOT NULL"
    )
    return long_df.groupBy("column_name", "category").agg(
        (F.sum(weight) if weight else F.count("*")).alias("row_count")
    )


def get_top_categories(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``value_counts`` rows per column, ranked in ``place``. Ties are broken by code point."""
    return top_n_per_key(counts_df, "column_name", _frequency_order(), k).withColumn(
        "place", F.expr("bigint(place)")
    )


def with_frequency_rank(counts_df: DataFrame) -> DataFrame:
    """Add the per-column rank ``place`` to ``value_counts`` output of any cardinality. Triggers a Spark job."""
    ranked_df = with_positions(counts_df, _frequency_order(), within="column_name")
    return ranked_df.selectExpr(*counts_df.columns, "position + 1 AS place")


def keep_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Filter to rows that contain one of the column's ``k`` most frequent values."""
    top_df = (
        value_counts(df, [column])
        .orderBy(*_frequency_order())
        .limit(k)
        .select(F.col("category").alias("_top"))
    )
    return df.join(top_df, F.col(column).cast("string") == F.col("_top"), "left_semi")


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values found in at least ``min_fraction`` of the non-null rows, with ``row_count`` and ``total_rows``.

    The counts are exact: they are partially aggregated before the shuffle, so a sketch would save nothing.
    """
    counts_df = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("row_count")).scalar()
    )
    return with_total_df.filter(
        F.col("row_count") / F.col("total_rows") >= min_fraction
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    Spark's exact ``percentile`` would hold all distinct values of a column in one task. Instead, the values are ranked
    in parallel and each quartile is looked up by position. Triggers a Spark job.
    """
    long_df = melt_numeric(df, columns).withColumn(
        "value", F.when(F.abs("value") < math.inf, F.col("value"))
    )
    stats_df = long_df.groupBy("slot").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        stable_stddev("value", sample=True).alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )

    def build_quantile_expr(name: str) -> Column:
        target = f"{QUARTILES[name]}D * (total - 1)"
        lower, upper = (
            f"max(value) FILTER (WHERE position <= {round_fn}({target}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({target} - floor({target})) AS {name}"
        )

    counts_df = long_df.dropna().groupBy("slot", "value").count()
    ranked_df = with_positions(counts_df, ["value"], within="slot", weight="count")
    quartiles_df = ranked_df.groupBy("slot", "total").agg(
        *map(build_quantile_expr, QUARTILES)
    )
    return stats_df.join(quartiles_df, "slot", "left").select(
        column_name_for_slot(columns).alias("column_name"),
        "n",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def histogram(df: DataFrame, group_cols: Sequence[str], size_col: str) -> DataFrame:
    """Return the per-group ``count`` of each non-null value of ``size_col``, a length or an event count.

    A group's histogram is always small: k distinct sizes require at least k * (k - 1) / 2 characters or events.
    """
    return df.dropna(subset=[size_col]).groupBy(*group_cols, size_col).count()


def histogram_quartiles(size_col: str) -> list[Column]:
    """Return aggregates for the exact, linearly interpolated ``q1``, ``median`` and ``q3`` of a ``histogram``."""
    return _quartile_columns(
        F.percentile(size_col, list(QUARTILES.values()), F.col("count"))
    )


def _quartile_columns(quartiles: Column) -> list[Column]:
    return [
        F.get(quartiles, index).cast("double").alias(name)
        for index, name in enumerate(QUARTILES)
    ]


def compute_box_stats(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Compute box plot statistics per non-null group: ``n``, quartiles, whisker ends and the ``outliers`` count."""
    histogram_df = histogram(df.dropna(subset=list(group_cols)), group_cols, size_col)
    is_inlier = F.col(size_col).between(*iqr_bounds(F.col("q1"), F.col("q3")))
    return (
        histogram_df.join(
            histogram_df.groupBy(*group_cols).agg(*histogram_quartiles(size_col)),
            list(group_cols),
        )
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("count").alias("n"),
            F.min(F.when(is_inlier, F.col(size_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(size_col))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
        .select(*group_cols, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def find_outliers(
    df: DataFrame, size_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose ``size_col`` is beyond their group's ``lower_fence`` or ``upper_fence``, with the ``side``.

    Scans ``df`` twice, so materialize it if it is expensive to compute.
    """
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    quartiles_df = (
        histogram(df, group_cols, size_col)
        .groupBy(*group_cols)
        .agg(*histogram_quartiles(size_col))
    )
    fences_df = quartiles_df.select(
        *group_cols,
        F.struct(lower.alias("lower_fence"), upper.alias("upper_fence")).alias(
            "_fences"
        ),
    )
    with_fences_df = (
        join_lookup(df, fences_df, list(group_cols))
        if group_cols
        else df.withColumn("_fences", fences_df.scalar())
    )
    side = F.when(F.col(size_col) < F.col("lower_fence"), "low").when(
        F.col(size_col) > F.col("upper_fence"), "high"
    )
    return (
        with_fences_df.select(*df.columns, "_fences.*")
        .withColumn("side", side)
        .dropna(subset=["side"])
    )


def approx_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute per-group ``n``, exact min and max, and quartiles within ``rank_error``, in one pass and fixed memory."""
    quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count(value_col).alias("n"),
            F.min(value_col).alias("minimum"),
            *_quartile_columns(quartiles),
            F.max(value_col).alias("maximum"),
        )
        .filter("n > 0")
    )


def approx_lab_coverage(
    labs: DataFrame, lab_items: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Return each known lab test's ``result_count`` and approximate counts of tested and abnormal admissions.

    The estimates are exact up to ``2 ** sketch_bits`` admissions; beyond that the default has a standard error of
    0.8%. Theta sketches depend only on the set of ids, so duplicate rows and row order do not affect the estimates.
    """

    def estimate_distinct_count(ids: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(ids, sketch_bits))

    coverage_df = (
        labs.filter("hadm_id IS NOT NULL")
        .groupBy("itemid")
        .agg(
            F.count("*").alias("result_count"),
            estimate_distinct_count(F.col("hadm_id")).alias("admissions_tested"),
            estimate_distinct_count(
                F.when(F.col("flag") == ABNORMAL_FLAG, F.col("hadm_id"))
            ).alias("admissions_abnormal"),
        )
    )
    return lab_items.join(coverage_df, "itemid")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute ``null_count`` and ``non_null_count`` for each ``column_name`` in a single scan."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return (
        df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        .selectExpr("row_count", "posexplode(filled) AS (slot, non_null_count)")
        .withColumn("column_name", column_name_for_slot(df.columns))
        .selectExpr(
            "column_name", "row_count - non_null_count AS null_count", "non_null_count"
        )
    )


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of uniqueness metrics for the key.

    ``surplus_rows`` counts duplicates after the first row per key, and ``repeated_rows`` counts all rows with a
    duplicated key. Both treat nulls as a single key.
    """
    key_counts_df = df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    return key_counts_df.selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "count(key) AS distinct_keys",
        "coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys",
        "coalesce(sum(n - 1), 0) AS surplus_rows",
        "coalesce(sum(n) FILTER (WHERE n > 1), 0) AS repeated_rows",
    )


def duplicate_count_sql(key: str) -> str:
    """Return a SQL aggregate that counts duplicates after the first row per key, treating nulls as a single key."""
    quoted_key = quoted(key)
    return f"count(*) - count(DISTINCT {quoted_key}) - least(count(*) - count({quoted_key}), 1)"
