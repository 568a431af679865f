"""Skew-tolerant joins and joins that validate key uniqueness.

No join in the library forces a broadcast. Spark broadcasts a side when its size is under the session's threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.errors import DuplicateKeyError


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that was just aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregated
    table would reuse its existing partitioning, which prevents that, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``count``. Nulls compare equal."""
    # Grouping by a struct forces a new shuffle instead of reusing skewed partitioning from an upstream join.
    counts = df.groupBy(F.struct(*keys).alias("_key")).count()
    return counts.filter("count > 1").select("_key.*", "count")


def flag_duplicate_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Add a boolean column that is true on every row with a duplicate key. Nulls compare equal."""
    duplicate_keys = find_duplicate_keys(df, [key]).toDF("_repeated_key", "_copies")
    joined = join_lookup(
        df, duplicate_keys, F.col(key).eqNullSafe(F.col("_repeated_key")), "left"
    )
    return joined.withColumn(flag_column, F.isnotnull("_copies")).drop(
        "_repeated_key", "_copies"
    )


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise ``DuplicateKeyError`` if ``df`` has duplicate keys, ignoring keys that contain a null. Triggers a job."""
    duplicate = find_duplicate_keys(df.dropna(subset=list(keys)), keys).first()
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]}" for name in keys)
        raise DuplicateKeyError(
            f"the merge is not one-to-one: {table} has {duplicate['count']} rows for {key}"
        )


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after triggering jobs that validate both sides, so a duplicate key raises instead of causing fan-out."""
    require_unique(left, keys, "the left side")
    require_unique(right, keys, "the right side")
    return left.join(right, list(keys), how)


def find_one_to_one_violations(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that make ``join_one_to_one`` fail, with ``left_rows``, ``right_rows`` and ``merged_rows``."""
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    return (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            F.expr("count_if(is_left) AS left_rows"),
            F.expr("count_if(NOT is_left) AS right_rows"),
        )
        .filter("left_rows > 1 OR right_rows > 1")
        .withColumn("merged_rows", F.expr("left_rows * right_rows"))
    )
