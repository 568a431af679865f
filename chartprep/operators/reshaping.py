"""Unpivot columns into rows, so any number of columns can be processed with one scan and one small aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chartprep.functions.names import quoted
from chartprep.presets import ID_COLUMNS


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding id columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in ID_COLUMNS]


def melt_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into a double ``value`` and its column index ``slot``, which is cheap to group by."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return df.selectExpr(*keep, f"posexplode(array({casts_sql})) AS (slot, value)")


def column_name_for_slot(columns: Sequence[str]) -> Column:
    """Return an expression that maps the ``slot`` index to its column name."""
    return F.get(F.lit(list(columns)), "slot")


def melt_categorical(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    output_cols: Sequence[str] = ("column_name", "category"),
) -> DataFrame:
    """Unpivot ``columns`` into the two ``output_cols``: the source column name and its value as a string."""
    string_df = df.selectExpr(
        *keep, *[f"CAST({name} AS STRING) AS {name}" for name in map(quoted, columns)]
    )
    return string_df.unpivot(list(keep), list(map(quoted, columns)), *output_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.selectExpr(*[quoted(name) for name in columns if name in existing_cols])
