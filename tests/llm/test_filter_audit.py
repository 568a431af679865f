import random
from collections import Counter
from itertools import permutations

import pytest

from chartprep.llm import queries
from chartprep.llm.filter_audit import (
    audit_orders,
    filter_failures,
    compute_filter_attribution,
    with_label_flags,
)
from chartprep.llm.queries_sql import FILTER_STEPS
from tests.helpers import assert_matches_sql, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import count_row_occurrences


def test_audit_matches_sql_for_every_filter_order(spark, corpus_dir):
    assert (
        assert_matches_sql(
            queries.filter_audit(spark, corpus_dir), FILTER_STEPS, corpus_dir
        )
        >= 3 * 600
    )


def test_each_filter_rejects_only_beyond_its_threshold(table):
    distinct_words = [f"w{i}" for i in range(200)]
    cases = {
        " ".join(distinct_words): "",
        " ".join(distinct_words[1:]): "A",
        "\x0b".join(distinct_words[:100] * 2): "",
        " ".join([*distinct_words[:100] * 2, "w0"]): "B",
        "word Word wOrd woRd " + "z" * 200: "A",
        "AB" + "😀" * 98: "A",
        "AB" + "É" * 97: "AC",
        "a|b": "AD",
        "<a>": "A",
    }
    docs = table(
        "doc_id BIGINT, text STRING, source STRING",
        *[(*row, None) for row in enumerate(cases)],
    )
    actual = [
        "".join(name for name in "ABCDE" if row[name])
        for row in sorted(filter_failures(docs).collect())
    ]
    assert actual == list(cases.values())


def test_duplicate_flag_requires_same_text_with_smaller_id_in_any_source(table):
    rows = [
        (5, "x", "a"),
        (5, "x", "a"),
        (6, "x", "b"),
        (None, "x", "b"),
        (7, "X", None),
        (2, None, ""),
        (1, "", ""),
    ]
    failures = filter_failures(
        table("doc_id BIGINT, text STRING, source STRING", *rows)
    )
    assert collect_sorted_rows(failures.filter("E"), "doc_id", "part") == [
        (2, ""),
        (6, "b"),
    ] and failures.count() == len(rows)


def test_duplicate_and_null_labels_yield_one_flag_per_row(table):
    labels = table(
        "doc_id BIGINT, quality INT", (1, 1), (1, 1), (1, 0), (2, None), (None, 1)
    )
    docs = table(
        "doc_id BIGINT, good STRING", (1, "x"), (2, "x"), (3, "x"), (None, "x")
    )
    flagged = with_label_flags(docs, labels, {"good": "quality = 1"})
    assert collect_sorted_rows(flagged) == [
        (1, True),
        (2, False),
        (3, False),
        (None, False),
    ]


@pytest.mark.parametrize("names", [["kept"], ["a.b", "games", "own"], list("uvwxyz")])
def test_audit_of_arbitrary_filters_matches_python_reference(table, names):
    rng = random.Random(len(names))
    rows = [
        ("p", *[rng.choice([True, False, False, None]) for _ in [*names, "mark"]])
        for _ in range(60)
    ]
    failures = table(
        ", ".join(
            [
                "part STRING",
                *[f"c{col_idx} BOOLEAN" for col_idx in range(len(names) + 1)],
            ]
        ),
        *rows,
    )
    failing = {
        name: {row_idx for row_idx, row in enumerate(rows) if row[col_idx]}
        for col_idx, name in enumerate(names, 1)
    }
    steps, shapley = [], Counter()
    for order in permutations(names):
        remaining = set(range(len(rows)))
        for step, name in enumerate(order, 1):
            removed, remaining = remaining & failing[name], remaining - failing[name]
            exclusive_failures = failing[name].difference(
                *[failing[other] for other in names if other != name]
            )
            n_flagged_removed = sum(bool(rows[row_idx][-1]) for row_idx in removed)
            counts = (
                len(remaining),
                len(removed),
                len(failing[name] - removed),
                len(exclusive_failures),
                n_flagged_removed,
            )
            steps.append((name, ("p", ">".join(order), step, *counts)))
            shapley[name] += len(removed)
    audit = audit_orders(
        failures.toDF("part", *names, "mark"), names, ["mark"], separator=">"
    )
    assert count_row_occurrences(audit) == Counter(
        (*row, shapley[name], name) for name, row in steps
    )


def test_attribution_is_split_equally_among_failed_filters(table):
    rows = [("p", True, True, False)] * 3 + [
        ("p", True, False, False),
        ("p", False, False, False),
    ]
    attribution = compute_filter_attribution(
        table("part STRING, x BOOLEAN, y BOOLEAN, z BOOLEAN", *rows), ["x", "y", "z"]
    )
    assert collect_sorted_rows(attribution) == [
        ("p", "x", 4, 1, 2.5),
        ("p", "y", 3, 0, 1.5),
        ("p", "z", 0, 0, 0.0),
    ]


@pytest.mark.parametrize("names", [[], ["x", "x"], list("abcdefgh")])
def test_rejects_empty_duplicate_or_too_many_filters(table, names):
    with pytest.raises(ValueError, match="different filters"):
        audit_orders(table("part STRING, x BOOLEAN"), names)


def test_skew_join_splits_large_duplicate_group(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    columns = (
        "xxhash64(id) AS doc_id",
        "string(if(id % 3 = 0, 0, id)) AS text",
        "'hot' AS source",
    )
    audit = audit_orders(
        filter_failures(spark.range(0, 15_000, 1, 8).selectExpr(*columns)), ["E"]
    )
    assert audit.toArrow()["removed"].to_pylist() == [
        4_999
    ] and "skew=true" in get_executed_plan(audit)
