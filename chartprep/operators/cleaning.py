"""Clean a raw cohort: normalize text, drop short notes, deduplicate admissions and cast numeric columns."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from chartprep.errors import require_columns
from chartprep.functions.names import quoted
from chartprep.functions.numbers import parse_whole_number
from chartprep.functions.text import (
    char_count,
    normalize,
    normalized_token_count,
    has_min_normalized_length,
    fill_empty,
)
from chartprep.operators.cohort import DEMOGRAPHICS
from chartprep.operators.joins import join_lookup
from chartprep.operators.ordering import first_per_key
from chartprep.operators.reshaping import select_existing
from chartprep.presets import MIN_NOTE_CHARS, UNKNOWN

NUMBER_COLUMNS = (
    "age_at_admission",
    "total_labs",
    "abnormal_lab_count",
    "diagnosis_count",
)
CLEANED_COLUMNS = (
    "subject_id",
    "hadm_id",
    *DEMOGRAPHICS,
    "age_at_admission",
    "cleaned_text",
    "text_chars",
    "text_tokens",
    "lab_summary",
    "total_labs",
    "abnormal_lab_count",
    "diagnosis_count",
    "top_diagnoses",
)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, as a CSV round trip would."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_cols}
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS) -> DataFrame:
    """Parse the given columns as integers, skipping missing columns. Unparseable values become null."""
    cols_to_cast = [
        field.name
        for field in df.schema
        if field.name in columns and field.dataType != LongType()
    ]
    return df.withColumns({name: parse_whole_number(name) for name in cols_to_cast})


def coerce_and_count_failures(
    df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Apply ``coerce_numbers`` and add ``unreadable``, the per-row count of non-empty values that failed to parse."""
    quoted_cols = [quoted(name) for name in columns]
    non_empty_count_sql = " + ".join(
        f"if(CAST({name} AS STRING) <> '', 1L, 0L)" for name in quoted_cols
    )
    parsed_count_sql = " + ".join(f"if({name} IS NULL, 0L, 1L)" for name in quoted_cols)
    coerced_df = coerce_numbers(
        df.withColumn("_filled", F.expr(non_empty_count_sql)), columns
    )
    return coerced_df.withColumn(
        "unreadable", F.expr(f"_filled - ({parsed_count_sql})")
    ).drop("_filled")


def drop_short_notes(df: DataFrame, min_chars: int = MIN_NOTE_CHARS) -> DataFrame:
    """Keep rows whose ``cleaned_text`` has at least ``min_chars`` code points after normalization."""
    return df.filter(has_min_normalized_length("cleaned_text", min_chars))


def with_normalized_text(df: DataFrame) -> DataFrame:
    """Normalize ``cleaned_text`` and add its ``text_chars`` and ``text_tokens``."""
    return df.withColumn(
        "cleaned_text", normalize(fill_empty("cleaned_text"))
    ).withColumns(
        {
            "text_chars": char_count("cleaned_text"),
            "text_tokens": normalized_token_count("cleaned_text"),
        }
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    row_order = F.monotonically_increasing_id()
    try:
        return df.withColumn(
            "_row", F.struct(F.input_file_name(), F.input_file_block_start(), row_order)
        )
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        # Joined rows have no single source file, so fall back to row order.
        return df.withColumn("_row", row_order)


def deduplicate_admissions(df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` for each ``hadm_id``, treating nulls as a single key.

    If there is no ``row_id`` column, keep the first row ordered by file name and position in the file.
    """
    if "hadm_id" not in df.columns:
        return df
    if "row_id" in df.columns:
        return first_per_key(df, "hadm_id", ["row_id"])
    return first_per_key(_with_file_position(df), "hadm_id", ["_row"]).drop("_row")


def _with_typed_ids(raw: DataFrame) -> DataFrame:
    require_columns(raw, ["cleaned_text"], "the raw cohort")
    return coerce_numbers(raw, ["row_id", "subject_id", "hadm_id"])


def select_valid_stays(
    raw: DataFrame, min_chars: int = MIN_NOTE_CHARS, deduplicate: bool = True
) -> DataFrame:
    """Return each admission's first row whose note meets ``min_chars``, with normalized text and all other columns.

    Set ``deduplicate=False`` if admissions are already unique, to avoid shuffling the text.
    """
    stays = drop_short_notes(_with_typed_ids(raw), min_chars)
    return with_normalized_text(
        blanks_to_null(deduplicate_admissions(stays) if deduplicate else stays)
    )


def standardize_columns(
    stays: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS
) -> DataFrame:
    """Select the cleaned table's columns that exist, cast numeric columns and fill null languages with ``UNKNOWN``."""
    cleaned = coerce_numbers(select_existing(stays, columns))
    return (
        cleaned.fillna({"language": UNKNOWN})
        if "language" in cleaned.columns
        else cleaned
    )


def clean_notes(raw: DataFrame, min_chars: int = MIN_NOTE_CHARS) -> DataFrame:
    """Build the cleaned table. Short notes are dropped before deduplication, so they never displace a later full note.

    Lengths are computed before deduplication, so a caller that selects only lengths avoids shuffling the text.
    """
    return standardize_columns(
        deduplicate_admissions(select_valid_stays(raw, min_chars, deduplicate=False))
    )


def with_first_note(
    rows: DataFrame, raw: DataFrame, min_chars: int = MIN_NOTE_CHARS
) -> DataFrame:
    """Add the ``cleaned_text`` of each admission's first valid note in ``raw`` by ``row_id``, or null if it has none.

    The note's id is selected first and its text joined by id, so text is shuffled once and Spark can split a skewed
    admission key.
    """
    require_columns(raw, ["row_id", "hadm_id"], "the raw cohort")
    stays = _with_typed_ids(raw)
    first_note_ids_df = (
        drop_short_notes(stays, min_chars)
        .groupBy("hadm_id")
        .agg(F.min("row_id").alias("_note"))
    )
    notes = stays.select(F.col("row_id").alias("_note"), "cleaned_text")
    joined_df = join_lookup(rows, first_note_ids_df, "hadm_id", "left").join(
        notes, "_note", "left"
    )
    return joined_df.withColumn("cleaned_text", normalize("cleaned_text")).drop("_note")


def cleaning_summary(raw: DataFrame, min_chars: int = MIN_NOTE_CHARS) -> DataFrame:
    """Return one row with counts of input rows, dropped short notes, dropped duplicates and output rows."""
    dedup_key = (
        F.struct("hadm_id")
        if "hadm_id" in raw.columns
        else F.monotonically_increasing_id()
    )
    keys_df = _with_typed_ids(raw).select(
        F.when(has_min_normalized_length("cleaned_text", min_chars), dedup_key).alias(
            "key"
        )
    )
    return keys_df.selectExpr(
        "count(*) AS rows_in",
        "count(*) - count(key) AS dropped_short",
        "count(key) - count(DISTINCT key) AS dropped_duplicates",
        "count(DISTINCT key) AS rows_out",
    )
