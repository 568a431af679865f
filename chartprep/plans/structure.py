"""Structuring stage: parse raw discharge summaries into a table of sections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators.cohort import filter_discharge_summaries
from chartprep.operators.structuring import section_column, structure_notes
from chartprep.presets import SECTION_HEADINGS
from chartprep.sources.files import write_json
from chartprep.sources.store import Exports, commit, read_table, stage_table

REPORT_FILE = "structure_report.json"


def structure(
    spark: SparkSession,
    source: str | DataFrame,
    abbreviations: str | DataFrame,
    output_dir: str,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Cut every discharge summary into its key sections, cleaned and with abbreviations spelled out.

    Stores ``structured``, which stands in the output folder as ``structured.parquet`` or in any other ``formats``,
    beside ``structure_report.json``, which counts the notes and how many have each section. A rerun replaces them all.
    """
    summaries_df = filter_discharge_summaries(read_table(spark, source))
    sections_df = structure_notes(summaries_df, read_table(spark, abbreviations))
    exports = Exports.into(output_dir, REPORT_FILE, formats=formats)
    version = stage_table(
        sections_df, f"{output_dir}/structured", formats, exports=exports
    )
    section_count_exprs = [
        F.count(name).alias(name) for name in map(section_column, SECTION_HEADINGS)
    ]
    report_df = version.read(spark).agg(
        F.count("*").alias("notes_processed"),
        F.avg("completeness").alias("mean_completeness"),
        F.struct(*section_count_exprs).alias("sections_found"),
    )
    write_json(
        spark, version.locate(REPORT_FILE), report_df.first().asDict(recursive=True)
    )
    return commit(spark, version).read(spark)
