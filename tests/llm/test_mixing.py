import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartprep.llm import pivotal, queries
from chartprep.llm.mixing import MixRules, cyclic_weights, mix_documents, plan_mix
from chartprep.llm.pivotal import round_node, pivotal_step
from chartprep.sources.tables import read_source
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import count_row_occurrences, stored, split_words

DOCS = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = "source STRING, weight DOUBLE"
chances = st.floats(0.001, 0.999)
sizes = st.integers(1, 1000)


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * source_sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * source_sizes[source])
    return targets


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def assert_valid_copy_counts(rows):
    """Assert that each copy count is the floor or ceiling of the sampling rate and the total is near the target."""
    target, size = rows[0].target, rows[0].source_size
    assert all(row.taken == row.copies * row.size + row.cut_words for row in rows)
    assert all(abs(row.copies - target / size) < 1 for row in rows if row.size)
    assert abs(sum(row.taken for row in rows) - target) <= min(
        max(row.size for row in rows), max(target / 100, 0.501)
    )
    truncated = [row for row in rows if row.cut_words]
    assert len(truncated) <= 1 and all(
        row.size > target / 100 and row.copies == target // size for row in truncated
    )


def make_node_rows(lengths, probability):
    return [
        dict(
            chance=probability,
            size=size,
            slack=math.inf,
            remaining=sum(lengths[i:]),
            nodes=1,
        )
        for i, size in enumerate(lengths)
    ]


def test_source_mix_matches_reference_sizes_and_targets(spark, corpus_dir):
    documents = stored(corpus_dir, "documents", "doc_id", "text", "source")
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in documents
    ]
    groups = group_by_source(queries.source_mix(spark, corpus_dir))
    assert Counter(
        (row.doc_id, row.size, row.source) for rows in groups.values() for row in rows
    ) == Counter(expected)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in groups.items()
    }
    for source, target in reference_targets(source_sizes).items():
        [(size, actual_target)] = {
            (row.source_size, row.target) for row in groups[source]
        }
        assert (size, actual_target) == (
            source_sizes[source],
            pytest.approx(float(target), rel=1e-12),
        )
        assert all(0 <= row.taken <= 3 * row.size for row in groups[source])
        assert_valid_copy_counts(groups[source])


def test_weights_are_assigned_in_code_point_order_with_nulls_last(table):
    docs = table(
        DOCS, *[(0, "x", source) for source in (None, "😀", "～", "a", "B", "", "a")]
    )
    expected = [("", 5), ("B", 2), ("a", 1), ("～", 5), ("😀", 2), (None, 1)]
    assert collect_sorted_rows(cyclic_weights(docs, (5, 2, 1))) == expected


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(table):
    word_counts = {"tiny": 10, "small": 100, "large": 890, "blank": 0, "unlisted": 200}
    docs = table(
        DOCS, *[(0, "w " * size, source) for source, size in word_counts.items()]
    )
    weights = table(
        WEIGHTS,
        ("tiny", 1.0),
        ("small", 0.5),
        ("small", 0.5),
        ("large", 1.0),
        ("blank", 2.0),
        ("x", 9.0),
    )
    targets = dict(collect_sorted_rows(plan_mix(docs, weights), "source", "target"))
    assert targets == {
        "tiny": 30,
        "small": 300,
        "large": 870,
        "blank": 0,
        "unlisted": 0,
    }
    capped = dict(
        collect_sorted_rows(
            plan_mix(docs, weights, MixRules(share=9.0, max_copies=2)),
            "source",
            "taken",
        )
    )
    assert capped == {
        "tiny": 20,
        "small": 200,
        "large": 1780,
        "blank": 0,
        "unlisted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, table(WEIGHTS, ("tiny", -1.0)))


@given(chances, chances, sizes, sizes)
def test_pivotal_step_rounds_one_row_and_preserves_mass_and_expectations(
    prob_a, prob_b, size_a, size_b
):
    outcomes = [
        pivotal_step((prob_a, prob_b), (size_a, size_b), (draw + 0.5) / 500)
        for draw in range(500)
    ]
    for updated_a, updated_b in set(outcomes):
        assert {updated_a, updated_b} & {0, 1} and 0 <= min(
            updated_a, updated_b
        ) <= max(updated_a, updated_b) <= 1
        assert updated_a * size_a + updated_b * size_b == pytest.approx(
            prob_a * size_a + prob_b * size_b
        )
    assert [sum(probs) / 500 for probs in zip(*outcomes, strict=True)] == pytest.approx(
        [prob_a, prob_b], abs=0.002
    )


@pytest.mark.parametrize("is_leaf", [True, False])
def test_inclusion_probability_is_independent_of_row_size(is_leaf):
    lengths = [400, 90, 80, 30, 9, 8, 7, 2, 1]
    inclusion_totals = Counter()
    for seed in range(10_000):
        rows = make_node_rows(lengths, 0.3)
        inclusion_totals.update(
            {
                row["size"]: row["chance"]
                for row in round_node(rows, random.Random(seed), is_leaf)
            }
        )
    assert [inclusion_totals[size] / 10_000 for size in lengths] == pytest.approx(
        [0.3] * len(lengths), abs=0.015
    )


def test_small_documents_offset_rounding_error_of_large_document():
    lengths = [2_000, *[20] * 300]
    for seed in range(50):
        rows = make_node_rows(lengths, 0.4)
        assert (
            abs(
                sum(
                    row["size"] * row["chance"]
                    for row in round_node(rows, random.Random(seed), True)
                )
                - 3_200
            )
            < 20
        )


def test_skewed_source_uses_multilevel_tree_with_bounded_nodes(
    spark, table, configure, monkeypatch
):
    columns = (
        "id AS doc_id",
        "repeat('w ', int(1 + id % 17)) AS text",
        "if(id % 3 = 0, 'cold', 'hot') AS source",
    )
    docs = spark.range(3_000).selectExpr(*columns)
    weights = table(WEIGHTS, ("hot", 1.0), ("cold", 1.0))
    levels, map_batches = [], pivotal.map_batches
    monkeypatch.setattr(
        pivotal,
        "map_batches",
        lambda df, *args: levels.append(df) or map_batches(df, *args),
    )
    plan = plan_mix(docs, weights, MixRules(fan_in=16))
    assert len(levels) == 3 and all(
        max(count_row_occurrences(df, "group", "node").values()) < 40 for df in levels
    )
    for rows in group_by_source(plan).values():
        assert_valid_copy_counts(rows)
        first_half = [row for row in rows if row.doc_id < 1_500]
        assert sum(row.taken for row in first_half) == pytest.approx(
            rows[0].target / 2, rel=0.1
        )

    baseline = count_row_occurrences(plan)
    assert (
        count_row_occurrences(plan_mix(docs, weights, MixRules(fan_in=16, seed=1)))
        != baseline
    )
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        count_row_occurrences(
            plan_mix(docs.repartition(5), weights, MixRules(fan_in=16))
        )
        == baseline
    )


def test_duplicate_rows_are_rounded_individually(table):
    docs = table(DOCS, *[(None, "a b", None)] * 100)
    weights = table(WEIGHTS, (None, 1.0))
    assert count_row_occurrences(
        plan_mix(docs, weights, MixRules(share=1.25)), "copies"
    ) == {(1,): 75, (2,): 25}
    assert mix_documents(docs, weights, MixRules(share=1.25)).count() == 125


def test_heavily_duplicated_row_is_distributed_across_leaves(
    spark, table, configure, monkeypatch
):
    columns = (
        "if(id % 3 > 0, id, NULL) AS doc_id",
        "repeat('w ', int(1 + id % 3)) AS text",
        "'web' AS source",
    )
    docs = spark.range(1_500).selectExpr(*columns, "id % 30 AS position")
    weights = table(WEIGHTS, ("web", 1.0))
    rules = MixRules(share=1.5, fan_in=50)
    levels = []
    map_batches = pivotal.map_batches
    monkeypatch.setattr(
        pivotal,
        "map_batches",
        lambda df, *args: levels.append(df) or map_batches(df, *args),
    )
    rows = plan_mix(docs, weights, rules).collect()
    assert (
        len(rows) == 1_500
        and max(count_row_occurrences(levels[0], "node").values()) < 100
    )
    assert_valid_copy_counts(rows)

    mixed = count_row_occurrences(mix_documents(docs, weights, rules))
    planned = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(doc_id for doc_id, *_ in mixed.elements()) == planned
    assert all(
        n_rows <= mixed[row] <= 2 * n_rows
        for row, n_rows in count_row_occurrences(docs).items()
    )
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        count_row_occurrences(mix_documents(docs.repartition(5), weights, rules))
        == mixed
    )


def test_mix_replicates_whole_rows_as_planned(spark, odd_dir):
    docs = read_source(spark, odd_dir, "documents")
    weights = cyclic_weights(docs, (5, 2, 1))
    rules = MixRules(tolerance=math.inf)
    mixed = mix_documents(docs, weights, rules)
    planned = Counter()
    for row in plan_mix(docs, weights, rules).collect():
        assert row.taken == row.copies * row.size
        planned[row.doc_id, row.size, row.source] += row.copies
    assert mixed.dtypes == docs.dtypes and set(count_row_occurrences(mixed)) <= set(
        count_row_occurrences(docs)
    )
    assert (
        Counter(
            (row.doc_id, len(split_words(row.text)), row.source)
            for row in mixed.collect()
        )
        == planned
    )
    assert mix_documents(docs.limit(0), weights).collect() == []


def test_small_sources_meet_targets_in_plan_and_output(spark, tiny_dir):
    docs = read_source(spark, tiny_dir, "documents")
    planned = Counter()
    for rows in group_by_source(queries.source_mix(spark, tiny_dir)).values():
        assert_valid_copy_counts(rows)
        planned.update({row.doc_id: row.taken for row in rows})
    originals = dict(stored(tiny_dir, "documents", "doc_id", "text"))
    mixed = Counter()
    for row in mix_documents(docs, cyclic_weights(docs, (5, 2, 1))).collect():
        assert originals[row.doc_id].startswith(row.text)
        mixed[row.doc_id] += len(split_words(row.text))
    assert mixed == planned


def test_truncated_copy_preserves_whitespace_in_multilevel_tree(table):
    text = " one\t two\u00a0too\nthree four "
    docs = table(
        DOCS,
        (1, text, "few"),
        (1, text, "few"),
        *[(doc_id, "w", "many") for doc_id in range(2, 16)],
    )
    weights = table(WEIGHTS, ("few", 1.0), ("many", 1.0))
    mixed = mix_documents(docs, weights, MixRules(fan_in=3))
    assert count_row_occurrences(mixed, "text") == {
        (text,): 2,
        (" one\t two\u00a0too\nthree",): 1,
        ("w",): 11,
    }
