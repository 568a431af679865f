import math
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep.functions.stats import t_test_p_value
from chartprep.operators import bias, regression
from chartprep.plans.bias import (
    analyze_bias,
    build_dashboard,
    report_bias,
    read_report_metrics,
)
from chartprep.queries import bias as queries
from chartprep.queries import bias_sql
from chartprep.sources.store import get_current_version
from chartprep.sources.tables import get_source_path
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    collect_sorted_rows,
    run_sql,
    load_json,
)

POINTS_SCHEMA = "x BIGINT, y BIGINT"


def test_p_values_match_closed_forms_and_t_tables(table):
    cases = [(t, 1.0, 1 - 2 * math.atan(abs(t)) / math.pi) for t in (0.0, -0.5, 12.7)]
    cases += [(t, 2.0, 1 - t / math.sqrt(2 + t * t)) for t in (0.1, 4.3, 1e3)]
    cases += [(t, 1e9, 2 * NormalDist().cdf(-t)) for t in (0.3, 1.96, 6.0)]
    cases += [(2.228139, 10.0, 0.05), (2.749996, 30.0, 0.01), (1e9, 1.5, 0.0)]
    cases_df = table("t DOUBLE, df DOUBLE, expected DOUBLE", *cases)
    for row in cases_df.withColumn(
        "p", t_test_p_value(F.col("t"), F.col("df"))
    ).collect():
        assert row.p == pytest.approx(row.expected, abs=1e-5)


def test_gender_length_test_matches_numpy(spark, either_dir):
    stays = (
        run_sql("SELECT gender, cleaned_length FROM cohort_extract", either_dir)
        .to_pandas()
        .dropna()
    )
    women, men = (stays.cleaned_length[stays.gender == gender] for gender in "FM")
    a = women.var() / len(women)
    b = men.var() / len(men)
    t = (women.mean() - men.mean()) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(women) - 1) + b * b / (len(men) - 1))
    grid = np.linspace(0, abs(t), 100_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    p = 1 - 2 * np.trapezoid(
        norm_constant * (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid
    )
    [actual] = collect_sorted_rows(queries.gender_length_test(spark, either_dir))
    assert actual == pytest.approx(
        (len(women), len(men), women.mean(), men.mean(), t, dof, p), abs=1e-6
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("F", 1), ("F", 2), ("M", 3)], [("F", 1), ("F", 1), ("M", 3), ("M", 3)]],
)
def test_welch_test_returns_nulls_for_too_few_values_or_zero_variance(table, rows):
    result = bias.welch_test(
        table("gender STRING, size BIGINT", *rows), "size", "gender", "F", "M"
    )
    assert collect_sorted_rows(
        result, "t_statistic", "degrees_of_freedom", "p_value"
    ) == [(None, None, None)]


def test_line_fit_requires_two_distinct_x_and_band_requires_three_points(table):
    line = regression.fit_line(
        table(POINTS_SCHEMA, (1, 3), (2, 5), (3, 7), (4, None)), "x", "y"
    )
    assert collect_sorted_rows(line, "n", "slope", "intercept") == [(3, 2.0, 1.0)]
    constant_x_df = table(POINTS_SCHEMA, *[(1, y) for y in range(49)])
    assert collect_sorted_rows(
        regression.fit_trend_with_confidence_band(constant_x_df, "x", "y")
    ) == [(1, 49, None, None, None, None, None)]
    assert collect_sorted_rows(
        regression.fit_trend_with_bootstrap_band(constant_x_df, "x", "y")
    ) == [(1, None, None, None)]
    assert collect_sorted_rows(
        regression.fit_trend_with_confidence_band(
            table(POINTS_SCHEMA, (1, 1), (2, 2)), "x", "y"
        ),
        "slope",
    ) == [(None,), (None,)]


def assert_close_to_reference_bootstrap(band, x, y):
    weights = np.random.default_rng(0).multinomial(
        len(x), np.full(len(x), 1 / len(x)), size=20_000
    ) / len(x)
    mean_x, mean_y = weights @ x, weights @ y
    slopes = (weights @ (x * y) - mean_x * mean_y) / (weights @ (x * x) - mean_x**2)
    assert [row[0] for row in band] == sorted(set(x))
    for x_value, fitted, *bounds in band:
        expected_bounds = np.quantile(
            mean_y + slopes * (x_value - mean_x), [0.025, 0.975]
        )
        assert fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), x_value))
        assert bounds == pytest.approx(
            expected_bounds, abs=0.1 * (expected_bounds[1] - expected_bounds[0])
        )


def test_bootstrap_band_matches_reference_on_feature_extract(spark, either_dir):
    points = (
        run_sql(
            "SELECT age_at_admission, abnormal_lab_count FROM feature_extract",
            either_dir,
        )
        .to_pandas()
        .dropna()
    )
    assert_close_to_reference_bootstrap(
        collect_sorted_rows(queries.bootstrap_trend_band(spark, either_dir)),
        *points.to_numpy(float).T,
    )


def test_bootstrap_band_handles_skew_and_outlier_regardless_of_partitioning(
    table, configure
):
    pairs = (
        [(50, 10)] * 100
        + [(80, 5000)]
        + [(x % 60 + 20, x * 7 % 31) for x in range(200)]
    )
    points = table(POINTS_SCHEMA, *pairs, (None, 1), (1, None))
    band = collect_sorted_rows(
        regression.fit_trend_with_bootstrap_band(points, "x", "y")
    )
    assert_close_to_reference_bootstrap(band, *np.array(pairs, float).T)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert np.allclose(
        collect_sorted_rows(
            regression.fit_trend_with_bootstrap_band(points.repartition(3), "x", "y")
        ),
        band,
    )


def test_adjusted_length_gaps_match_least_squares(spark, either_dir):
    predictors = ", ".join(queries.LENGTH_PREDICTORS)
    sql = f"SELECT text_chars, {predictors} FROM feature_extract WHERE text_chars BETWEEN 100 AND 100000"
    rows = run_sql(sql, either_dir).to_pandas().to_numpy(float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    expected = np.linalg.lstsq(
        np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]
    )[0]
    actual = queries.adjusted_length_gaps(spark, either_dir).collect()
    assert [(row.term, row.rows_used) for row in actual] == [
        (term, len(rows)) for term in ("intercept", *queries.LENGTH_PREDICTORS)
    ]
    assert [row.coefficient for row in actual] == pytest.approx(expected, rel=1e-8)


def test_linear_model_handles_constant_collinear_and_non_finite_predictors(table):
    rows = [
        (1.0 + 2 * a - 3 * b, float(a), float(b), 5.0, a + 2.0 * b)
        for a in range(4)
        for b in range(3)
    ]
    invalid_rows = [
        (9.0, math.nan, 1.0, 5.0, 1.0),
        (9.0, math.inf, 1.0, 5.0, 1.0),
        (9.0, None, 1.0, 5.0, 1.0),
    ]
    input_df = table(
        "y DOUBLE, a DOUBLE, b DOUBLE, constant DOUBLE, mix DOUBLE",
        *rows,
        *invalid_rows,
    )

    def fit_coefficients(df, *predictors):
        return [
            row.coefficient
            for row in regression.fit_linear_model(df, "y", predictors).collect()
        ]

    assert fit_coefficients(input_df, "a", "constant", "b") == pytest.approx(
        [1, 2, None, -3]
    )
    assert fit_coefficients(input_df, "a", "b", "mix") == [None] * 4
    assert fit_coefficients(input_df, "constant") == pytest.approx([2.6, None])
    assert fit_coefficients(input_df.limit(0), "a") == [None, None]


def test_analyze_bias_prefers_cleaned_length_and_writes_one_table_per_analysis(
    spark, table, folder
):
    schema = "gender STRING, ethnicity STRING, age_at_admission BIGINT, abnormal_lab_count BIGINT, text_chars BIGINT"
    stays = table(schema, ("F", None, 50, 1, 100)).withColumn(
        "cleaned_length", F.lit(700)
    )
    analyze_bias(spark, stays, folder)
    version = get_current_version(spark, f"{folder}/bias")
    assert all(
        Path(version.folder(part=analysis)).is_dir() for analysis in bias.ANALYSES
    )
    assert {
        "group_value": "F",
        "statistic": "median",
        "observed": "700.0",
    } in read_csv_records(version.folder(part="length_by_gender"))


def test_bias_jobs_accept_uncleaned_cohort_extract(spark, awkward_dir, folder):
    source_path = get_source_path(awkward_dir, "cohort_extract")
    plot_df = analyze_bias(spark, source_path, f"{folder}/plots")
    assert plot_df.where("statistic = 'slope' AND observed IS NOT NULL").count() == 1
    profile = report_bias(spark, source_path, folder)
    report = load_json(f"{folder}/bias_report.json")
    report_rows = [
        (section, dimension, group, statistic, None if value is None else float(value))
        for section in ("groups", "variation", "test")
        for dimension, groups in report[section].items()
        for group, metrics in groups.items()
        for statistic, value in metrics.items()
    ]
    assert (
        sorted(report_rows) == collect_sorted_rows(read_report_metrics(spark, folder))
        and len(report_rows) == 4 * profile.count() + 19
    )
    assert report["score"]["bias_score"] == pytest.approx(
        np.mean(
            [min(row["all"]["cv_percent"], 100) for row in report["variation"].values()]
        )
    )
    shares = {
        name: [group["share"] for group in groups.values()]
        for name, groups in report["groups"].items()
    }
    assert list(map(sum, shares.values())) == pytest.approx([1] * 4)
    summary = {
        record["dimension"]: float(record["largest_share"])
        for record in read_csv_records(folder)
    }
    assert summary == {name: max(group_shares) for name, group_shares in shares.items()}


def test_report_metrics_match_individual_analyses(spark, either_dir):
    tables = {
        "groups": run_sql(bias_sql.GROUP_PROFILE, either_dir),
        "variation": run_sql(bias_sql.GROUP_VARIATION, either_dir),
        "test": queries.gender_length_test(spark, either_dir).toArrow(),
    }
    expected = [
        (
            section,
            row.get("dimension", "gender"),
            row.get("group_value", "all"),
            name,
            value,
        )
        for section, metrics in tables.items()
        for row in metrics.to_pylist()
        for name, value in row.items()
        if name not in bias.GROUP
    ]
    assert_same_rows(
        collect_sorted_rows(queries.report_bias(spark, either_dir)), sorted(expected)
    )


def test_bias_score_increases_with_length_gap(table):
    def compute_score(*lengths):
        rows = [
            (gender, "A", "B", 40, length)
            for gender, length in zip("FM", lengths, strict=False)
        ]
        stays = table(
            "gender STRING, ethnicity STRING, insurance STRING, age_at_admission BIGINT, text_chars BIGINT",
            *rows,
        )
        return bias.bias_score(bias.group_variation(stays)).first().bias_score

    assert (
        compute_score(100)
        == compute_score(100, 100)
        == 0
        < compute_score(100, 110)
        < compute_score(100, 200)
        < compute_score(1, 9999)
        == 100
    )


def test_reports_high_cardinality_groups_without_collecting_to_driver(
    spark, folder, monkeypatch
):
    stays = spark.range(100_001).selectExpr(
        "'F' AS gender",
        "'group ' || id AS ethnicity",
        "'' AS insurance",
        "40L AS age_at_admission",
        "id AS text_chars",
        "bigint(NULL) AS abnormal_lab_count",
    )
    collected = []
    for name in ("collect", "toArrow"):

        def spy_collect(df, original=getattr(type(stays), name)):
            collected.append(original(df))
            return collected[-1]

        monkeypatch.setattr(type(stays), name, spy_collect)
    assert (
        report_bias(spark, stays, folder).count() == 100_004
        and sum(map(len, collected)) < 20
    )
    groups = load_json(f"{folder}/bias_report.json")["groups"]["ethnicity"]
    assert len(groups) == 100_001 and list(groups) == sorted(groups)
    assert groups["group 7"] == {
        "row_count": 1,
        "share": 1 / 100_001,
        "mean_length": 7,
        "mean_abnormal_labs": None,
    }
    assert ["ethnicity", "100001", "group 0"] in [
        list(record.values())[:3] for record in read_csv_records(folder)
    ]


def test_dashboard_reports_intersectional_gaps(spark, table, folder):
    schema = """subject_id BIGINT, gender STRING, ethnicity STRING, insurance STRING, age_at_admission BIGINT,
                text_chars BIGINT, abnormal_lab_count BIGINT"""
    stays = [
        (1, "F", "A", "", 81, 100, 4),
        (1, "F", "B", None, 81, 300, None),
        (2, "M", "A", None, -1, 300, None),
    ]
    stays.append((None, "M", "B", "UNKNOWN", 17, 100, 1))
    cells = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(
            build_dashboard(spark, table(schema, *stays), folder)
        )
    }
    assert (
        cells[None, None, None, None]
        == cells[None, None, "UNKNOWN", None]
        == (4, 2, 200, 100, 200, 300, 1, 2.5)
    )
    assert cells["F", None, None, "over 80"] == (2, 1, 200, 150, 200, 250, 1, 4)
    assert cells["F", "A", None, None] == (1, 1, 100, 100, 100, 100, 0.5, 4)
    assert cells["M", "A", "UNKNOWN", "UNKNOWN"] == (
        1,
        1,
        300,
        300,
        300,
        300,
        1.5,
        None,
    )
    assert cells[None, None, None, "0-17"][:2] == (1, 0)
    assert len(read_csv_records(f"{folder}/bias_dashboard.csv")) == len(cells)

    assert build_dashboard(spark, table(schema), folder).isEmpty()
    assert read_csv_records(f"{folder}/bias_dashboard.csv") == []
    assert spark.read.parquet(f"{folder}/bias_dashboard.parquet").isEmpty()
