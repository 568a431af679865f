"""Read and write quoted multi-line CSV without altering note text.

Quotes, backslashes, line breaks, leading and trailing whitespace, and literals such as ``NA`` all survive a round trip.
The only exception is that an empty string is read back as null.
"""

import csv
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartprep.errors import MissingColumnsError
from chartprep.functions.names import named, quoted, unique_column_name
from chartprep.functions.numbers import parse_whole_number
from chartprep.sources.schemas import get_stage_column_type

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default (NUL), the reader drops NULs from any value that contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame, path: str, quote_all: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 CSV to a new folder with a header and LF line endings, quoting all values or only as needed."""
    df.write.options(**_CSV_OPTIONS, quoteAll=quote_all, emptyValue="").partitionBy(
        list(partition_by)
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``write_csv`` output, optionally selecting ``columns``. Fails on records that do not match the schema."""
    df = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return df.select(*map(quoted, columns)) if columns else df


def _cast_column(name: str, dtype: str) -> Column:
    if dtype == "bigint":
        return parse_whole_number(name)
    # Parse a flag written as 1.0 as 1. A value such as 0.5 becomes null rather than being truncated to 0.
    is_flag = dtype in ("tinyint", "smallint")
    return (
        F.regexp_replace(quoted(name), r"\.0*$", "") if is_flag else named(name)
    ).try_cast(dtype)


def _iter_first_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the leading lines. Spark's multi-line CSV header inference fails on paths such as ``copy [1]``."""
    lines_df, line_number = spark.read.text(path), 1
    while len(head := lines_df.head(line_number)) == line_number:
        yield f"{head[-1].value}\n"
        line_number += 1


def read_csv_as_text(
    spark: SparkSession, path: str, keep_malformed: bool = False
) -> DataFrame:
    """Read any CSV that has a header, with all columns as strings.

    A record with the wrong number of fields fails the read unless ``keep_malformed`` is set, in which case it also
    populates a trailing corrupt record column.
    """
    dialect = {
        option: value
        for option, value in _CSV_OPTIONS.items()
        if option not in ("lineSep", "header")
    }
    header = next(filter(None, csv.reader(_iter_first_lines(spark, path))), None)
    if header is None:
        raise MissingColumnsError(f"{path} has no header")
    column_names: list[str] = []
    for raw_name in header:
        column_names.append(unique_column_name(raw_name or "unnamed", column_names))

    # Let Spark validate each file's header against the schema, unless a column had to be renamed.
    reader = spark.read.options(
        **dialect, mode="FAILFAST", enforceSchema=column_names != header
    )
    if keep_malformed:
        column_names.append(unique_column_name("malformed", column_names))
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=column_names[-1]
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    return reader.csv(path, string_schema, header=True, multiLine=True)


def read_external_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a stage table from CSV written by another tool, with any line ending.

    Columns are taken from the header and cast to their declared types; ``types`` adds or overrides declarations.
    Types are never inferred, so codes keep their leading zeros. A count written as ``12.0`` is parsed as 12, and
    unparseable values become null.
    """
    df = read_csv_as_text(spark, path)
    column_types = {
        name: (types or {}).get(name) or get_stage_column_type(name)
        for name in df.columns
    }
    return df.withColumns(
        {name: _cast_column(name, dtype) for name, dtype in column_types.items()}
    )
