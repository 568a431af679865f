"""Compare clinical documentation and lab testing across demographic groups.

Most results are in long format, with one row per ``dimension`` (such as gender) and ``group_value``. Each of those
takes one scan, regardless of the number of dimensions.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.demographics import age_bracket, fill_unknown
from chartprep.functions.stats import QUARTILES, t_test_p_value
from chartprep.functions.text import clean_note, normalized_token_count
from chartprep.operators.cleaning import blanks_to_null, coerce_numbers
from chartprep.operators.ordering import top_n_per_key
from chartprep.operators.profiling import (
    compute_box_stats,
    histogram_quartiles,
    keep_top_categories,
)
from chartprep.operators.regression import fit_line
from chartprep.operators.reshaping import melt_categorical, union_with_label
from chartprep.operators.text_features import with_keyword_counts
from chartprep.sources.tables import create_small_dataframe

DIMENSIONS = ("gender", "ethnicity", "insurance")
GROUP = ("dimension", "group_value")
ANALYSES = ("length_by_gender", "length_by_ethnicity", "labs_by_age")

PLOTTED_ETHNICITIES = 8
ADULT_AGE = 18

# Number of largest groups to compare per dimension. Age has five adult brackets.
MAIN_GROUPS = {"gender": 2, "ethnicity": 5, "insurance": 4, "age": 5}

_KEYWORD_RATES = {
    "disease_rate": "kw_chronic_disease",
    "symptom_rate": "kw_symptoms",
    "medication_rate": "kw_medications",
}


def length_column(cohort: DataFrame) -> str:
    """Return the name of the note length column: ``cleaned_length`` in a raw cohort, otherwise ``text_chars``."""
    return "cleaned_length" if "cleaned_length" in cohort.columns else "text_chars"


def note_lengths_for_plots(
    cohort: DataFrame, keep: Sequence[str] = (), ethnicities: int = PLOTTED_ETHNICITIES
) -> DataFrame:
    """Return each note's ``length`` by gender and, for the most frequent ethnicities, by ethnicity."""
    length_expr = f"{length_column(cohort)} AS length"
    top_ethnicities_df = keep_top_categories(cohort, "ethnicity", ethnicities)
    plot_dfs = {
        "length_by_gender": cohort.selectExpr(
            "gender AS group_value", *keep, length_expr
        ),
        "length_by_ethnicity": top_ethnicities_df.selectExpr(
            "ethnicity AS group_value", *keep, length_expr
        ),
    }
    return union_with_label(plot_dfs, "analysis")


def plot_statistics(
    cohort: DataFrame, ethnicities: int = PLOTTED_ETHNICITIES
) -> DataFrame:
    """Compute statistics for three plots: note length by gender and by ethnicity, and abnormal labs against age."""
    group_cols = ["analysis", "group_value"]
    box_stats_df = compute_box_stats(
        note_lengths_for_plots(cohort, ethnicities=ethnicities), group_cols, "length"
    )
    regression_df = fit_line(
        coerce_numbers(cohort), "age_at_admission", "abnormal_lab_count"
    ).selectExpr(
        "'labs_by_age' AS analysis", "'all' AS group_value", "n", "slope", "intercept"
    )
    return box_stats_df.unpivot(group_cols, None, "statistic", "observed").union(
        regression_df.unpivot(group_cols, None, "statistic", "observed")
    )


def _melt_by_group(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return melt_categorical(df, dimensions, keep, GROUP).withColumn(
        "group_value", fill_unknown("group_value")
    )


def group_profile(cohort: DataFrame) -> DataFrame:
    """Compute row count, ``share`` of all rows, mean note length and mean abnormal labs per demographic group."""
    length_col = length_column(cohort)
    stays = coerce_numbers(blanks_to_null(cohort)).withColumn(
        "age", age_bracket(F.col("age_at_admission"))
    )
    return (
        _melt_by_group(stays, [*DIMENSIONS, "age"], [length_col, "abnormal_lab_count"])
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(length_col).alias("mean_length"),
            F.avg("abnormal_lab_count").alias("mean_abnormal_labs"),
        )
        .withColumn("share", F.col("row_count") / cohort.agg(F.count("*")).scalar())
        .select(*GROUP, "row_count", "share", "mean_length", "mean_abnormal_labs")
    )


def _explode_grouping_sets(dimensions: Sequence[str]) -> Column:
    """Explode into one row per grouping set, with a ``cell`` struct in which rolled-up dimensions are null."""
    choices = [
        (F.col(name), F.lit(None).cast("string").alias(name)) for name in dimensions
    ]
    return F.explode(
        F.array(*[F.struct(*values) for values in product(*choices)])
    ).alias("cell")


def intersection_profile(
    cleaned: DataFrame, dimensions: Sequence[str] = (*DIMENSIONS, "age_group")
) -> DataFrame:
    """Compute a cube of row counts, patient counts, note lengths and abnormal labs over the dimensions.

    A null dimension is rolled up over all its values; missing values are grouped as ``UNKNOWN``. Quartiles and patient
    counts are exact, and ``length_ratio`` is the cell's mean length divided by the overall mean.

    Rows are pre-aggregated into a length histogram and distinct patients before being exploded into grouping sets.
    Both are reduced before the final shuffle by cell, so the grand total does not cause task skew.
    """
    stays = coerce_numbers(cleaned).withColumn(
        "age_group", age_bracket(F.col("age_at_admission"))
    )
    stays = stays.withColumns(
        {
            name: fill_unknown(F.expr(f"nullif(string({name}), '')"))
            for name in dimensions
        }
    )
    preaggregated_df = stays.groupBy(*dimensions, "text_chars").agg(
        F.expr("count(*) AS count"),
        F.expr("sum(double(abnormal_lab_count)) AS labs"),
        F.expr("count(abnormal_lab_count) AS tested"),
    )
    histograms = preaggregated_df.select(
        "*", _explode_grouping_sets(dimensions)
    ).groupBy("cell", "text_chars")
    metrics_df = (
        histograms.agg(
            *[F.sum(name).alias(name) for name in ("count", "labs", "tested")]
        )
        .groupBy("cell")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(
                "sum(text_chars * count) / sum(count) FILTER (WHERE text_chars IS NOT NULL) AS mean_length"
            ),
            *histogram_quartiles("text_chars"),
            F.expr("try_divide(sum(labs), sum(tested)) AS mean_abnormal_labs"),
        )
    )
    patient_cells_df = (
        stays.select(*dimensions, "subject_id")
        .distinct()
        .select("subject_id", _explode_grouping_sets(dimensions))
    )
    patient_counts_df = patient_cells_df.groupBy("cell").agg(
        F.count_distinct("subject_id").alias("patient_count")
    )
    length_ratio = F.try_divide(
        "mean_length", stays.agg(F.avg("text_chars")).scalar()
    ).alias("length_ratio")
    quartiles = [F.col(name).alias(f"{name}_length") for name in QUARTILES]
    return metrics_df.join(patient_counts_df, "cell").select(
        "cell.*",
        "row_count",
        "patient_count",
        "mean_length",
        *quartiles,
        length_ratio,
        "mean_abnormal_labs",
    )


def group_variation(
    cohort: DataFrame, group_limits: Mapping[str, int] = MAIN_GROUPS
) -> DataFrame:
    """Compute the coefficient of variation (%) of mean note length across each dimension's largest groups."""
    length_col = length_column(cohort)
    age = F.col("age_at_admission")
    stays = coerce_numbers(cohort.dropna(subset=[length_col])).withColumn(
        "age", F.when(age >= ADULT_AGE, age_bracket(age))
    )
    group_stats_df = (
        melt_categorical(stays, list(group_limits), [length_col], GROUP)
        .filter("group_value <> ''")
        .groupBy(*GROUP)
        .agg(F.count("*").alias("row_count"), F.avg(length_col).alias("mean"))
    )
    top_groups_df = top_n_per_key(
        group_stats_df,
        "dimension",
        [F.desc("row_count"), "group_value"],
        max(group_limits.values()),
    )
    limits_df = create_small_dataframe(
        cohort.sparkSession,
        list(group_limits.items()),
        "dimension STRING, compared BIGINT",
    )
    return (
        limits_df.join(top_groups_df, "dimension", "left")
        .filter("(place > compared) IS NOT TRUE")
        .groupBy("dimension")
        .agg(
            F.expr("count(mean) AS group_count"),
            F.expr("avg(mean) AS mean_of_means"),
            F.expr("100 * try_divide(stddev_samp(mean), avg(mean)) AS cv_percent"),
        )
    )


def bias_score(
    variation_df: DataFrame, dimensions: Sequence[str] = tuple(MAIN_GROUPS)
) -> DataFrame:
    """Aggregate ``group_variation`` into one ``bias_score`` from 0 (no disparity between groups) to 100.

    The score is the mean coefficient of variation over dimensions with at least two groups, each capped at 100. If no
    dimension qualifies, there is no disparity to report and the score is 0.
    """
    scores_df = variation_df.dropna(subset=["cv_percent"]).withColumn(
        "score", F.expr("least(abs(cv_percent), 100D)")
    )
    return scores_df.agg(
        F.expr("coalesce(avg(score), 0D) AS bias_score"),
        *[
            F.max(F.when(F.col("dimension") == name, F.col("score"))).alias(
                f"{name}_score"
            )
            for name in dimensions
        ],
        F.expr("max_by(dimension, struct(score, dimension)) AS widest_dimension"),
        F.expr("count(*) AS dimensions_compared"),
    )


def welch_test(
    df: DataFrame, value_col: str, group_col: str, first_group: str, second_group: str
) -> DataFrame:
    """Return one row with a two-sided Welch's t-test of ``value_col`` between two groups of ``group_col``.

    The test columns are null if either group has fewer than two values or both have zero variance.
    """
    sample_a, sample_b = (
        F.when(F.col(group_col) == group, F.col(value_col))
        for group in (first_group, second_group)
    )

    def squared_standard_error(sample):
        variance = F.when(F.min(sample) < F.max(sample), F.var_samp(sample)).otherwise(
            0.0
        )
        return F.when(F.count(sample) > 1, variance / F.count(sample))

    group_stats_df = df.agg(
        F.count(sample_a).alias("n_first"),
        F.count(sample_b).alias("n_second"),
        F.avg(sample_a).alias("mean_first"),
        F.avg(sample_b).alias("mean_second"),
        squared_standard_error(sample_a).alias("a"),
        squared_standard_error(sample_b).alias("b"),
    )
    t_test_df = group_stats_df.selectExpr(
        "* EXCEPT (a, b)",
        "if(a + b > 0, (mean_first - mean_second) / sqrt(a + b), NULL) AS t_statistic",
        "if(a + b > 0, pow(a + b, 2) / (a * a / (n_first - 1) + b * b / (n_second - 1)), NULL) AS degrees_of_freedom",
    )
    return t_test_df.withColumn(
        "p_value", t_test_p_value(F.col("t_statistic"), F.col("degrees_of_freedom"))
    )


def gender_length_test(cohort: DataFrame) -> DataFrame:
    """Compare note length between female and male patients using ``welch_test``."""
    t_test_df = welch_test(cohort, length_column(cohort), "gender", "F", "M")
    return t_test_df.withColumnsRenamed(
        {
            "n_first": "n_f",
            "n_second": "n_m",
            "mean_first": "mean_f",
            "mean_second": "mean_m",
        }
    )


def lab_testing_by_group(
    stays: DataFrame, lab_counts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute per group: admissions, share with labs, mean and median labs per admission, and abnormal lab share."""
    measures = ["total_labs", "abnormal_lab_count"]
    stay_labs_df = stays.join(lab_counts, "hadm_id", "left").fillna(0, measures)
    histograms = (
        _melt_by_group(stay_labs_df, dimensions, measures)
        .groupBy(*GROUP, "total_labs")
        .agg(F.count("*").alias("n"), F.sum("abnormal_lab_count").alias("abnormal"))
    )
    return histograms.groupBy(*GROUP).agg(
        F.expr("sum(n) AS admission_count"),
        F.expr("sum(if(total_labs > 0, n, 0)) / sum(n) AS coverage"),
        F.expr("sum(total_labs * n) / sum(n) AS mean_labs"),
        F.expr("percentile(total_labs, 0.5, n) AS median_labs"),
        F.expr("try_divide(sum(abnormal), sum(total_labs * n)) AS abnormal_share"),
    )


def keyword_rates_by_group(
    notes: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute disease, symptom and medication mentions per 1,000 tokens by group. Notes must include demographics."""
    counts_df = with_keyword_counts(
        notes.withColumn("text", clean_note("text")), "text"
    )
    counts_df = counts_df.withColumn("tokens", normalized_token_count("text"))
    return (
        _melt_by_group(counts_df, dimensions, ["tokens", *_KEYWORD_RATES.values()])
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("note_count"),
            F.sum("tokens").alias("token_count"),
            *[
                F.expr(
                    f"try_divide(1000 * sum({count_col}), sum(tokens)) AS {rate_col}"
                )
                for rate_col, count_col in _KEYWORD_RATES.items()
            ],
        )
    )
