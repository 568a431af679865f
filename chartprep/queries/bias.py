"""Queries that compare documentation and lab testing across demographic groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators import bias, cohort, regression
from chartprep.operators.integrity import PLAUSIBLE_NOTE_CHARS
from chartprep.operators.profiling import find_outliers
from chartprep.plans import bias as bias_jobs
from chartprep.queries.cleaning import load_cleaned_extract
from chartprep.sources.scratch import materialize, create_scratch_folder
from chartprep.sources.tables import read_source, read_sources

_AGE_LAB_COLUMNS = ("age_at_admission", "abnormal_lab_count")

# Note length covariates, then the group indicators whose gaps are estimated. White men are the reference group.
LENGTH_PREDICTORS = (
    "age_at_admission",
    "diagnosis_count",
    "abnormal_lab_ratio",
    "gender_f",
    "eth_asian",
    "eth_black",
    "eth_hispanic",
    "eth_other",
    "eth_unknown",
)


def _load_cleaned_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_cleaned_extract(spark, data_dir).select(
            "hadm_id", "text_chars", *bias_jobs.PLOTTED_COLUMNS
        )
    )


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.demographics(*read_sources(spark, data_dir, "admissions", "patients"))


def _load_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.lab_counts(*read_sources(spark, data_dir, "labevents", "d_labitems"))


def _load_age_lab_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _stays(spark, data_dir)
        .join(_load_lab_counts(spark, data_dir), "hadm_id")
        .select(*_AGE_LAB_COLUMNS)
    )


def bias_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for note length by gender and ethnicity, and the trend of abnormal labs with age."""
    return bias_jobs.analyze_bias(
        spark,
        _load_cleaned_measures(spark, data_dir),
        create_scratch_folder(spark, "bias"),
    )


def length_outliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions whose note length falls outside the whiskers of the ``bias_analysis`` box plots."""
    lengths = bias.note_lengths_for_plots(
        _load_cleaned_measures(spark, data_dir), keep=["hadm_id"]
    )
    return find_outliers(lengths, "length", ["analysis", "group_value"])


def age_lab_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress abnormal lab count on age over all admissions, with a 95% confidence band for the mean."""
    return regression.fit_trend_with_confidence_band(
        materialize(_load_age_lab_points(spark, data_dir)), *_AGE_LAB_COLUMNS
    )


def age_lab_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions in bins of five years of age by ten abnormal labs, as an alternative to a scatter plot."""
    histogram = regression.compute_2d_histogram(
        _load_age_lab_points(spark, data_dir), *_AGE_LAB_COLUMNS, x_width=5, y_width=10
    )
    return histogram.toDF("age_from", "abnormal_from", "points")


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress abnormal lab count on age in the feature extract, with a 95% bootstrap confidence band."""
    return regression.fit_trend_with_bootstrap_band(
        read_source(spark, data_dir, "feature_extract"), *_AGE_LAB_COLUMNS
    )


def group_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each demographic group's share of the cohort extract, mean note length and mean abnormal lab count."""
    stays = read_source(spark, data_dir, "cohort_extract")
    return bias_jobs.report_bias(
        spark, stays, output_dir or create_scratch_folder(spark, "bias")
    )


def report_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bias report for the cohort extract and return all of its metrics except the score."""
    report_dir = output_dir or create_scratch_folder(spark, "bias")
    group_profile(spark, data_dir, report_dir)
    return bias_jobs.read_report_metrics(spark, report_dir)


def bias_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate note lengths and abnormal labs of the cleaned stays for every combination of demographic groups."""
    cleaned = materialize(
        load_cleaned_extract(spark, data_dir).select(*bias_jobs.DASHBOARD_COLUMNS)
    )
    return bias_jobs.build_dashboard(
        spark, cleaned, output_dir or create_scratch_folder(spark, "dashboard")
    )


def group_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in mean note length across the largest groups of each demographic dimension."""
    return bias.group_variation(read_source(spark, data_dir, "cohort_extract"))


def overall_bias_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort extract's documentation bias score (0 to 100, lower is better) and its components."""
    return bias.bias_score(group_variation(spark, data_dir))


def gender_length_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on note length between female and male patients in the cohort extract."""
    return bias.gender_length_test(read_source(spark, data_dir, "cohort_extract"))


def lab_testing_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab coverage, labs per admission and share of abnormal results for each demographic group."""
    return bias.lab_testing_by_group(
        _stays(spark, data_dir), _load_lab_counts(spark, data_dir)
    )


def keyword_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disease, symptom and medication keyword rates in each demographic group's discharge summaries."""
    summaries = cohort.longest_summaries(read_source(spark, data_dir, "noteevents"))
    return bias.keyword_rates_by_group(
        cohort.join_notes_to_admissions(summaries, _stays(spark, data_dir))
    )


def adjusted_length_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gender and ethnicity gaps in the length of plausible notes, adjusted for age and severity."""
    features = read_source(spark, data_dir, "feature_extract")
    plausible_notes = features.filter(
        F.col("text_chars").between(*PLAUSIBLE_NOTE_CHARS)
    )
    return regression.fit_linear_model(plausible_notes, "text_chars", LENGTH_PREDICTORS)
