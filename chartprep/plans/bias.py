"""Bias analysis: measure how documentation differs between demographic groups."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.operators import bias
from chartprep.sources.files import write_bytes
from chartprep.sources.reports import JsonObjectRows, write_report
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    PartitionSpec,
    commit,
    read_table,
    require_version,
    stage_table,
    write_table,
)
from chartprep.sources.tables import create_small_dataframe

BIAS_TABLE = "bias"
GROUP_TABLE = "bias_groups"
DASHBOARD_TABLE = "bias_dashboard"
REPORT_FILE = "bias_report.json"
SUMMARY_FILE = "bias_summary.csv"
PLOTTED_COLUMNS = ("gender", "ethnicity", "age_at_admission", "abnormal_lab_count")
DASHBOARD_COLUMNS = (
    "subject_id",
    *bias.DIMENSIONS,
    "age_at_admission",
    "text_chars",
    "abnormal_lab_count",
)


def analyze_bias(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Compute statistics for three plots: note length by gender and by ethnicity, and abnormal labs by age.

    Writes ``bias`` and exports it to the output directory as ``length_by_gender.csv``, ``length_by_ethnicity.csv`` and
    ``labs_by_age.csv``; a rerun replaces them together. Length is ``cleaned_length`` if present, else ``text_chars``.
    """
    cohort = read_table(spark, source)
    require_columns(
        cohort, [*PLOTTED_COLUMNS, bias.length_column(cohort)], "the cleaned table"
    )
    stats_df = bias.plot_statistics(cohort)
    partition_spec = PartitionSpec("analysis", bias.ANALYSES)
    return write_table(
        stats_df,
        f"{output_dir}/{BIAS_TABLE}",
        ["csv"],
        partition_spec,
        exports=Exports(["csv"]),
    )


def _render_summary_csv(groups: DataFrame, variation: dict) -> bytes:
    largest_group = F.min_by(
        "group_value", F.struct(-F.col("row_count"), "group_value")
    )
    summary_df = groups.groupBy("dimension").agg(
        F.struct(F.count("*"), largest_group, F.max("share"))
    )
    summary_by_dimension = dict(summary_df.collect())
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(
        [
            "dimension",
            "groups",
            "largest_group",
            "largest_share",
            "length_variation_percent",
        ]
    )
    for dimension, metrics in variation.items():
        writer.writerow(
            [
                dimension,
                *summary_by_dimension.get(dimension, (0, None, None)),
                metrics["all"]["cv_percent"],
            ]
        )
    return buffer.getvalue().encode()


def report_bias(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Profile the demographic groups and measure how much their documentation differs.

    Writes ``bias_report.json`` with the overall score, the variation between groups, a test of the gender gap in note
    length, and each group's share, note length and abnormal labs, with no limit on the number of groups. Also writes
    ``bias_summary.csv``, with one row per dimension, and the ``bias_groups`` table, which is returned. A rerun
    replaces all three together.
    """
    cohort = read_table(spark, source)
    variation = bias.group_variation(cohort).toArrow().sort_by("dimension")
    summary = {
        "score": bias.bias_score(spark.createDataFrame(variation)).first().asDict(),
        "variation": {
            row.pop("dimension"): {"all": row} for row in variation.to_pylist()
        },
        "test": {"gender": {"all": bias.gender_length_test(cohort).first().asDict()}},
    }
    exports = Exports.into(output_dir, SUMMARY_FILE, REPORT_FILE)
    version = stage_table(
        bias.group_profile(cohort),
        f"{output_dir}/{GROUP_TABLE}",
        details=summary,
        exports=exports,
    )
    groups = version.read(spark)
    metrics = F.struct(groups.drop(*bias.GROUP).columns)
    groups_by_dimension = {
        dimension: JsonObjectRows(
            groups.filter(F.col("dimension") == dimension), "group_value", metrics
        )
        for dimension in summary["variation"]
    }
    write_report(
        spark, version.locate(REPORT_FILE), {**summary, "groups": groups_by_dimension}
    )
    write_bytes(
        spark,
        version.locate(SUMMARY_FILE),
        _render_summary_csv(groups, summary["variation"]),
    )
    commit(spark, version)
    return groups


def read_report_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all current bias report metrics except the score, by ``section``, dimension, group and ``statistic``."""
    version = require_version(spark, f"{output_dir}/{GROUP_TABLE}")
    summary_rows = [
        (
            section,
            dimension,
            "all",
            statistic,
            None if observed is None else float(observed),
        )
        for section in ("variation", "test")
        for dimension, metrics in version.details[section].items()
        for statistic, observed in metrics["all"].items()
    ]
    schema = "section STRING, dimension STRING, group_value STRING, statistic STRING, observed DOUBLE"
    group_metrics = version.read(spark).unpivot(
        list(bias.GROUP), None, "statistic", "observed"
    )
    return create_small_dataframe(spark, summary_rows, schema).unionByName(
        group_metrics.withColumn("section", F.lit("groups"))
    )


def build_dashboard(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Aggregate note lengths and abnormal labs for every combination of gender, ethnicity, insurance and age group.

    A gap that affects only one subgroup, such as uninsured elderly women, is hidden in any single dimension. Reads the
    cleaned table and writes ``bias_dashboard``, exporting its current rows to ``bias_dashboard.parquet`` and ``.csv``.
    """
    cleaned_df = read_table(spark, source)
    require_columns(cleaned_df, DASHBOARD_COLUMNS, "the cleaned table")
    profile = bias.intersection_profile(cleaned_df)
    return write_table(
        profile,
        f"{output_dir}/{DASHBOARD_TABLE}",
        STAGE_FORMATS,
        exports=Exports(STAGE_FORMATS),
    )
