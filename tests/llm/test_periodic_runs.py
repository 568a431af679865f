import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartprep.llm import periodic_runs
from chartprep.llm.periodic_runs import (
    RunRules,
    WordRanges,
    collapse_runs,
    find_runs,
    stable_segments,
)
from chartprep.llm.queries import run_digests
from chartprep.sources.tables import read_source
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    count_row_occurrences,
    generate_prose,
    read_sorted_texts,
    split_words,
)

# Generate word lists with nested repeats over a small vocabulary.
repetitive_words_strategy = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda inner: st.builds(
        lambda unit, repeats, suffix: unit * repeats + suffix,
        inner,
        st.integers(1, 6),
        inner,
    ),
    max_leaves=5,
)


def reference_runs(words, min_repeats=4, min_words=6):
    """Find periodic runs by comparing the text with itself at every lag, in ascending order."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[lag:] == ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in edges[
            edges[:, 1] + lag - edges[:, 0] >= max(min_words, min_repeats * lag)
        ].tolist():
            periods.setdefault((start, stop + lag - start), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapsed_text(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_segments(words, start, stop):
    counts = Counter(words[start:stop])
    rare = [pos for pos in range(start, stop) if counts[words[pos]] < 4]
    if not rare:
        return [(start, stop)] if stop - start >= 6 else []
    return [
        part
        for cut, end in pairwise([start - 1, *rare, stop])
        for part in reference_segments(words, cut + 1, end)
    ]


def compute_segments(words):
    full_range = WordRanges(np.array([0]), np.array([len(words)]))
    return sorted(
        zip(
            *stable_segments(np.array(words, np.int32), full_range, RunRules()),
            strict=True,
        )
    )


def reference_digests(words):
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapsed_text(words, runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )


def collect_scan_results(*texts, rules=None):
    rows = periodic_runs._scan(
        rules or RunRules(), pa.array(texts, pa.string())
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def assert_matches_reference(*texts, min_repeats=4, min_words=6):
    all_runs = [reference_runs(words, min_repeats, min_words) for words in texts]
    actual = collect_scan_results(
        *map(" ".join, texts), rules=RunRules(min_repeats, min_words)
    )
    assert actual == [
        (runs, reference_collapsed_text(words, runs))
        for words, runs in zip(texts, all_runs, strict=True)
    ]


def test_run_digests_match_reference(spark, corpus_dir):
    expected = Counter(
        (doc_id, *reference_digests(split_words(text)))
        for doc_id, text in read_sorted_texts(corpus_dir)
    )
    digests = run_digests(read_source(spark, corpus_dir, "documents"))
    assert count_row_occurrences(digests) == expected and any(
        row[1] for row in expected
    )
    assert get_executed_plan(digests).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(digests)


def test_scan_matches_known_examples():
    cases = {
        "x x x x x": ([], "x x x x x"),
        "so x\tx\nx  x x x X": ([(1, 6, 1)], "so x X"),
        "a b a b a b a": ([], "a b a b a b a"),
        "a b a b a b a b a end": ([(0, 9, 2)], "a b end"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
        "a a a a a a b "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b"),
        "x x x": ([], "x x x"),
        " x x x ": ([], "x x x"),
        "": ([], ""),
    }
    assert dict(zip(cases, collect_scan_results(*cases), strict=True)) == cases


def test_digest_reports_most_repeated_run_and_breaks_ties_by_position(corpus):
    docs = corpus(
        "a b " * 6 + "c " * 6, "a b " * 6 + "c " * 7, "a b c " * 4 + "a", "none"
    )
    actual = [row[2:6] for row in sorted(run_digests(docs).collect())]
    assert actual == [(0, 12, 2, 6000), (12, 7, 1, 7000), (0, 13, 3, 4333), (None,) * 4]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(repetitive_words_strategy, min_size=1, max_size=4),
    st.integers(3, 5),
    st.integers(1, 14),
)
def test_nested_and_overlapping_runs_match_brute_force(texts, min_repeats, min_words):
    assert_matches_reference(*texts, min_repeats=min_repeats, min_words=min_words)


@pytest.mark.parametrize("base", [periodic_runs._HASH_BASE, 1])
def test_hash_collisions_do_not_affect_detected_runs(monkeypatch, base):
    monkeypatch.setattr(periodic_runs, "_HASH_BASE", base)
    rng = random.Random(0)
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(8_192)]
    assert_matches_reference(
        thue_morse,
        thue_morse[:700] * 5,
        *[rng.choices("aab", k=300) for _ in range(60)],
    )


def test_recursive_splitting_isolates_repeats():
    words = split_words(
        f"{generate_prose(1, 5_000)} {'round and round ' * 4} {generate_prose(2, 5_000)}"
    )
    ids = np.unique(words, return_inverse=True)[1]
    full_range = WordRanges(np.array([0]), np.array([len(words)]))
    assert np.array(stable_segments(ids, full_range, RunRules())).tolist() == [
        [5_000],
        [5_012],
    ]
    assert (
        len(periodic_runs._split_at_rare_words(ids, full_range, RunRules())[0].starts)
        > 100
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 25), st.integers(1, 5)), max_size=80),
    st.sampled_from([1, 2, 48]),
)
def test_splitting_and_peeling_match_recursive_reference(word_runs, rounds_per_peel):
    words = [word for word, repeats in word_runs for _ in range(repeats)]
    with patch.object(periodic_runs, "_ROUNDS_PER_PEEL", rounds_per_peel):
        assert compute_segments(words) == reference_segments(words, 0, len(words))


def test_splitting_converges_on_inputs_needing_thousands_of_rounds():
    before, after = (
        [first + start + step for start in range(20_000) for step in range(4)]
        for first in (9, 30_000)
    )
    assert compute_segments([*before, *[1, 2] * 4, *after]) == [(80_000, 80_008)]
    assert compute_segments([*before[:40_002], *[1, 2] * 4, *before[40_002:]]) == [
        (40_002, 40_010)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(repetitive_words_strategy, min_size=1, max_size=4), st.integers())
def test_remove_repeats_preserves_whitespace_before_retained_words(word_lists, seed):
    rng = random.Random(seed)
    separators = [" ", "\n\n", "\t ", "\x0b\r"]
    texts = []
    expected = []
    for words in word_lists:
        text = "".join(
            rng.choice(separators) + word.replace("c", "é\u00a0😀") for word in words
        )
        texts.append(rng.choice([text, text.lstrip(), f"{text}\n"]))
        tokens = re.findall(r"\s*\S+|\s+", texts[-1], re.ASCII)
        dropped = {
            pos
            for start, length, period in reference_runs(words)
            for pos in range(start + period, start + length)
        }
        expected.append(
            "".join(token for pos, token in enumerate(tokens) if pos not in dropped)
        )
    assert (
        periodic_runs._remove_repeats(
            RunRules(), pa.array(["skipped", *texts])[1:]
        ).to_pylist()
        == expected
    )


def test_long_unsplittable_texts_are_scanned_in_full():
    block = " ".join(map(str, range(50_000)))
    n_grams = " ".join(
        str(start + step) for start in range(50_000) for step in range(4)
    )
    assert collect_scan_results(
        "x " * 500_000, f"{block} " * 4, f"{block} " * 3 + "x", n_grams
    ) == [
        ([(0, 500_000, 1)], "x"),
        ([(0, 200_000, 50_000)], block),
        ([], f"{block} " * 3 + "x"),
        ([], n_grams),
    ]


def test_keep_layout_preserves_newlines_and_indentation(spark, odd_dir, corpus):
    docs = corpus(
        "# Title\n\n  indented\n" + "buy now\n" * 9 + "\nThe end.\n",
        None,
        "",
        " no  run ",
    )
    texts = [
        row.text for row in sorted(collapse_runs(docs, keep_layout=True).collect())
    ]
    assert texts == [
        "# Title\n\n  indented\nbuy now\n\nThe end.\n",
        None,
        "",
        " no  run ",
    ]
    edge_cases = read_source(spark, odd_dir, "documents")
    changed = count_row_occurrences(
        collapse_runs(edge_cases, keep_layout=True)
    ) - count_row_occurrences(edge_cases)
    assert sorted((row[0], row[1].rstrip()) for row in changed) == [
        (130, "same line"),
        (140, "a b c d e"),
    ]
    assert collapse_runs(edge_cases.limit(0), keep_layout=True).collect() == []


def test_collapse_runs_only_modifies_texts_with_runs(spark, odd_dir):
    docs = read_source(spark, odd_dir, "documents")
    collapsed = collapse_runs(docs)
    assert collapsed.dtypes == docs.dtypes
    assert [
        row[:2]
        for row in count_row_occurrences(collapsed) - count_row_occurrences(docs)
    ] == [(130, "same line"), (140, "a b c d e")]
    assert (
        find_runs(docs.limit(0)).collect()
        == collapse_runs(docs.limit(0)).collect()
        == []
    )
