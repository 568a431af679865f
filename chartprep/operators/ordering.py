"""Rank and select ordered rows without shuffling a skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``. Null keys form one group.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes at most ``n`` rows
    per partition.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``min_by``, this avoids copying the current best note for every row."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the 0-based row index when sorted by ``order_by``, and ``total``, the row count.

    Both are computed per non-null value of ``within``. If ``weight`` is given, each row counts as that many rows. The
    data is range-partitioned and indexed in parallel, with each partition offset by the size of the preceding ones.
    Triggers a Spark job to pin the sampled range boundaries.
    """
    group_cols = [within] if within else []
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": F.col(within) if within else F.lit(0),
                "_block": F.spark_partition_id(),
                "_weight": F.col(weight) if weight else F.lit(1),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    partition_offsets_df = (
        partitioned_df.groupBy("_group", "_block")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn(
            "_start",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("total", F.sum("_size").over(group_window))
    )
    running_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "_offset", F.sum("_weight").over(running_window) - F.col("_weight")
        )
        .join(partition_offsets_df, ["_group", "_block"])
        .withColumn("position", F.col("_start") + F.col("_offset"))
        .drop("_group", "_block", "_weight", "_offset", "_size", "_start")
    )
