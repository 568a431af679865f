"""Term counting stage: count abbreviations, or terms from a lexicon of any size, in the notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.operators.lexicon import (
    compute_family_coverage,
    aggregate_term_hits,
    count_term_hits,
)
from chartprep.operators.structuring import compute_abbreviation_usage
from chartprep.sources.reports import JsonObjectRows, write_report
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    commit,
    read_table,
    stage_table,
    write_table,
)

HITS_TABLE = "term_hits"
USAGE_TABLE = "abbreviation_usage"
REPORT_FILE = "term_report.json"
_NOTE_IDS = ("row_id", "subject_id")


def count_terms(
    spark: SparkSession,
    source: str | DataFrame,
    lexicon: str | DataFrame,
    output_dir: str,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Count occurrences of each lexicon term per note, and report usage by family and term.

    Writes ``term_hits``, with one row per note and matched term, in the given ``formats`` (``term_hits.parquet`` by
    default). ``term_report.json`` records the coverage of each non-null family and the frequency of each term, including
    unused ones. The notes are read once, executors write the report entries, and a rerun replaces both outputs together.
    """
    notes_df = read_table(spark, source)
    lexicon_df = read_table(spark, lexicon)
    require_columns(notes_df, [*_NOTE_IDS, "text"], "the notes")
    require_columns(lexicon_df, ["term", "family"], "the lexicon")
    exports = Exports.into(output_dir, REPORT_FILE, formats=formats)
    version = stage_table(
        count_term_hits(notes_df, lexicon_df, _NOTE_IDS),
        f"{output_dir}/{HITS_TABLE}",
        formats,
        exports=exports,
    )
    hits_df = version.read(spark)

    def build_report_section(df: DataFrame, key_column: str) -> JsonObjectRows:
        return JsonObjectRows(
            df.dropna(subset=[key_column]),
            key_column,
            F.struct(df.drop(key_column).columns),
        )

    report_sections = {
        "families": build_report_section(
            compute_family_coverage(hits_df, lexicon_df), "family"
        ),
        "terms": build_report_section(
            aggregate_term_hits(hits_df, lexicon_df.select("term")), "term"
        ),
    }
    write_report(spark, version.locate(REPORT_FILE), report_sections)
    return commit(spark, version).read(spark)


def count_abbreviations(
    spark: SparkSession,
    source: str | DataFrame,
    abbreviations: str | DataFrame,
    output_dir: str,
) -> DataFrame:
    """Report what abbreviation expansion would replace, without modifying any notes.

    Writes ``abbreviation_usage`` and exports the current version as ``abbreviation_usage.parquet`` and ``.csv``.
    """
    notes_df = read_table(spark, source)
    abbreviations_df = read_table(spark, abbreviations)
    require_columns(notes_df, ["row_id", "text"], "the notes")
    require_columns(
        abbreviations_df, ["abbreviation", "expansion"], "the abbreviations"
    )
    usage_df = compute_abbreviation_usage(notes_df, abbreviations_df)
    return write_table(
        usage_df,
        f"{output_dir}/{USAGE_TABLE}",
        STAGE_FORMATS,
        exports=Exports(STAGE_FORMATS),
    )
