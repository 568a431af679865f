import math
import random

import numpy as np
import pytest

from chartprep.operators import profiling
from chartprep.operators.ordering import with_positions
from chartprep.queries import profiling as queries
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_positions_are_contiguous_across_partitions(spark, many_blocks):
    df = spark.range(1000).selectExpr("id", "id % 2 AS parity", "3 AS copies")
    assert collect_sorted_rows(
        with_positions(df, ["id"]), "id", "position", "total"
    ) == [(i, i, 1000) for i in range(1000)]
    weighted = with_positions(df, ["id"], within="parity", weight="copies")
    assert collect_sorted_rows(weighted, "id", "position", "total") == [
        (i, i // 2 * 3, 1500) for i in range(1000)
    ]


def test_describe_matches_numpy(table, many_blocks):
    rng = random.Random(0)
    rows = [
        (rng.gauss(1e9, 1e3), rng.choice([0.0, 0.0, 0.0, -0.0, 1.0, rng.random()]))
        for _ in range(1002)
    ]
    df = table("a DOUBLE, b DOUBLE", *rows, (None, math.nan), (math.inf, -math.inf))
    expected = [
        (
            name,
            1002,
            column.mean(),
            column.std(ddof=1),
            *np.quantile(column, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, column in zip("ab", np.array(rows).T, strict=True)
    ]
    assert_same_rows(collect_sorted_rows(profiling.describe(df, ["a", "b"])), expected)


def test_describe_handles_constant_all_null_and_single_value_columns(table):
    df = table(
        "constant DOUBLE, empty BIGINT, single BIGINT",
        (0.5, None, 3),
        (0.5, None, None),
    )
    assert collect_sorted_rows(
        profiling.describe(df, df.columns), "column_name", "n", "std", "median"
    ) == [
        ("constant", 2, 0.0, 0.5),
        ("empty", 0, None, None),
        ("single", 1, None, 3.0),
    ]


def test_computes_box_plot_stats_and_outliers(table):
    lengths = table(
        "kind STRING, size BIGINT",
        (None, 1),
        ("a", None),
        *[("a", size) for size in (1, 2, 3, 4, 5, 100)],
    )
    assert collect_sorted_rows(
        profiling.compute_box_stats(lengths, ["kind"], "size")
    ) == [("a", 6, 2.25, 3.5, 4.75, 1, 5, 1)]
    assert collect_sorted_rows(profiling.find_outliers(lengths, "size", ["kind"])) == [
        ("a", 100, -1.5, 8.5, "high")
    ]


def test_keep_top_categories_breaks_ties_by_code_point(table):
    df = table(
        "kind STRING", *[(kind,) for kind in ("c", "c", "b", "B", None, None, None)]
    )
    assert collect_sorted_rows(profiling.keep_top_categories(df, "kind", 2)) == [
        ("B",),
        ("c",),
        ("c",),
    ]


def test_profile_key_counts_duplicate_rows(table):
    keys = table("k BIGINT", (1,), (1,), (1,), (2,), (None,))
    assert collect_sorted_rows(profiling.profile_key(keys, "k")) == [(5, 2, 1, 2, 3)]
    assert collect_sorted_rows(profiling.profile_key(keys.limit(0), "k")) == [
        (0, 0, 0, 0, 0)
    ]


def assert_quartiles_within_one_percent(estimates, groups):
    """Assert at most 1% rank error. ``groups`` has the key columns of ``estimates``, then each group's value list."""
    values_by_key = {
        tuple(row.values())[:-1]: np.array(list(row.values())[-1]) for row in groups
    }
    estimates_by_key = {row[:-6]: row[-6:] for row in collect_sorted_rows(estimates)}
    assert estimates_by_key.keys() == values_by_key.keys()
    for key, (n, minimum, *quartiles, maximum) in estimates_by_key.items():
        values = values_by_key[key]
        assert (n, minimum, maximum, quartiles) == (
            len(values),
            values.min(),
            values.max(),
            sorted(quartiles),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01


def test_approximate_profiles_agree_with_exact_results(spark, either_dir):
    lengths_sql = """SELECT coalesce(category, 'UNKNOWN'), coalesce(ethnicity, 'UNKNOWN'), list(length(text))
                 FROM noteevents JOIN admissions USING (hadm_id) WHERE text IS NOT NULL GROUP BY ALL"""
    assert_quartiles_within_one_percent(
        queries.approx_length_quartiles(spark, either_dir),
        run_sql(lengths_sql, either_dir).to_pylist(),
    )
    lab_values_sql = r"""SELECT itemid, list(value::DOUBLE) FROM labevents
                  WHERE itemid IS NOT NULL AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') GROUP BY ALL"""
    assert_quartiles_within_one_percent(
        queries.approx_lab_value_profile(spark, either_dir),
        run_sql(lab_values_sql, either_dir).to_pylist(),
    )
    coverage_sql = """SELECT itemid, label, count(*) AS result_count, count(DISTINCT hadm_id) AS admissions_tested,
                         count(DISTINCT hadm_id) FILTER (WHERE flag = 'abnormal') AS admissions_abnormal
                  FROM labevents JOIN d_labitems USING (itemid) WHERE hadm_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        queries.approx_lab_coverage(spark, either_dir), coverage_sql, either_dir
    )


def test_approx_lab_coverage_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, table
):
    labs = spark.range(300_000).selectExpr(
        "id AS hadm_id", "1L AS itemid", "if(id < 100000, 'abnormal', NULL) AS flag"
    )
    items = table("itemid BIGINT, label STRING", (1, "Sodium"))
    [baseline_counts] = collect_sorted_rows(
        profiling.approx_lab_coverage(labs.coalesce(1), items),
        "admissions_tested",
        "admissions_abnormal",
    )
    assert baseline_counts == pytest.approx((300_000, 100_000), rel=0.05)
    coverage_with_duplicates = profiling.approx_lab_coverage(
        labs.union(labs).repartition(5), items
    )
    assert collect_sorted_rows(
        coverage_with_duplicates, "admissions_tested", "admissions_abnormal"
    ) == [baseline_counts]
