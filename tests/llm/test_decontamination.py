"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re
from collections import Counter

import pytest

from chartprep.llm import decontamination, queries
from chartprep.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    unsearchable_items,
)
from tests.llm.corpora import (
    count_row_occurrences,
    generate_prose,
    stored,
    read_sorted_texts,
)

DISTANCE_TEMPLATE = (
    "{0} walks {2} {4} to the old mill every morning, and {1} walks to the same mill from a farm that is {3} {4} "
    "further away. If {5} always waits at the gate until {6} has arrived, how far do they walk in all?"
)
PENS_TEMPLATE = "{} has {} pens and gives {} a few of them, so {} now has fewer pens than {} had before"
BENCHMARK_ITEM = DISTANCE_TEMPLATE.format("Mia", "Tom", 3, 2, "miles", "Mia", "Tom")


@pytest.fixture
def matches(corpus, table):
    def find_matches(items, texts):
        benchmark = table("item_id BIGINT, text STRING", *enumerate(items))
        docs = corpus(
            *[
                f"{generate_prose(1, 30)} {text} {generate_prose(2, 30)}"
                for text in texts
            ]
        )
        return [
            (row.match, row.item_ids)
            for row in sorted(find_contamination(docs, benchmark).collect())
        ]

    return find_matches


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").casefold())) + " "

    items = [
        item
        for (text,) in stored(corpus_dir, "benchmark", "text")
        if len((item := normalize(text)).split()) >= 5
    ]
    texts = [
        (doc_id, normalize(text)) for doc_id, text in read_sorted_texts(corpus_dir)
    ]
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        count_row_occurrences(
            queries.benchmark_leaks(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_substituted_values_match_only_when_slots_are_consistent(matches):
    cases = {
        BENCHMARK_ITEM: "copy",
        BENCHMARK_ITEM.upper().replace(" ", "!! "): "copy",
        BENCHMARK_ITEM.title(): "copy",
        BENCHMARK_ITEM.replace("old", "new").replace("farm", "small house"): "copy",
        " ".join(BENCHMARK_ITEM.split()[4:17]): "copy",
        " ".join(BENCHMARK_ITEM.split()[4:16]): None,
        DISTANCE_TEMPLATE.format(
            "Ann Lee", "Raj", "twenty five", "1,200.5", "km", "Ann Lee", "Raj"
        ): "copy",
    }
    assert [match for match, _ in matches([BENCHMARK_ITEM], cases)] == list(
        cases.values()
    )

    template = "{0} has {2} pens and gives {1} a few of them, so {3} now has fewer pens than {4} had before"
    texts = [
        template.format("Ann Lee", "Raj", "twelve", "Ann Lee", "Raj"),
        template.format("Ann", "Raj", 9, "Eve", "Bob"),
    ]
    assert matches([template.format("Mia", "Tom", 5, "Mia", "Tom")], texts) == [
        ("template", [0]),
        (None, []),
    ]


def test_placeholder_matches_only_values_of_same_type(matches):
    template = (
        "the old bridge is {} long and the new one is {} longer than the old one was"
    )
    texts = [template.format("8.5 miles", "two feet"), template.format("Mia", "Tom")]
    assert matches([template.format("3 km", "40 meters")], texts) == [
        ("template", [0]),
        (None, []),
    ]


def test_short_items_require_full_match_and_minimum_length(matches):
    items = ["Who painted the blue horses?", "Name a colour."]
    assert matches(items, [*items, "Who painted the blue"]) == [
        ("copy", [0]),
        (None, []),
        (None, []),
    ]


def test_slot_heavy_item_matches_with_substituted_values(matches):
    template = (
        "{} runs {} {} in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
    )
    items = [
        template.format("Mia", 5, "km", 30, "Tom", 8, "km", 45),
        "Mia 1 kg, Tom 2 kg, Lea 3 kg, Max 4 kg: who won?",
    ]
    cases = {
        template.format("Ann", 7, "miles", 50, "Raj", 9, "miles", 65): (
            "template",
            [0],
        ),
        template.format("Ann", 7, "miles", 7, "Ann", 7, "feet", 7): (None, []),
        "Ann 5 lb, Raj 6 lb, Eve 7 lb, Bob 8 lb: who won?": ("template", [1]),
    }
    assert matches(items, cases) == list(cases.values())


def test_short_item_with_substituted_values_requires_full_match(matches):
    items = [
        "What is 15 percent of 80?",
        "What is 3 plus 3?",
        "What is 3 plus 4?",
        "How far can Ann Lee swim by noon?",
    ]
    cases = {
        "What is 15 percent of 80?": ("copy", [0]),
        "What is 20 percent of 90?": ("template", [0]),
        "What is 20 percent of 90? What is thirty five percent of 70?": (
            "template",
            [0],
        ),
        "What is 20 percent of 20?": (None, []),
        "What is one hundred twenty five percent of": (None, []),
        "What is 7 plus 7?": ("template", [1]),
        "What is 7 plus 9?": ("template", [2]),
        "How far can Raj swim by noon?": ("template", [3]),
        "How far can Raj swim by": (None, []),
    }
    assert matches(items, cases) == list(cases.values())


def test_overlapping_item_matches_cause_no_false_positives_or_negatives(matches):
    items = [
        "What is 15 percent of 80?",
        "say in a few plain words what is meant by the tide and why it turns",
        "the ferry that leaves the north pier at dawn is always steered by Mia and never by Tom",
        "Lea 1 kg, Max 2 kg, Ida 3 kg are the weights that the keeper wrote down",
    ]
    cases = {
        "say in a few plain words what is 20 percent of 20": (None, []),
        "pier at dawn is always steered by Ann and never by Raj 5 lb, Raj 5 oz, Raj 5 g": (
            None,
            [],
        ),
        "the north pier at dawn is always steered by Ann and never by Raj 5 lb, Raj 5 oz, Raj 5 g": (
            "template",
            [2],
        ),
    }
    assert matches(items, cases) == list(cases.values())


def test_shared_phrase_is_joined_once_and_saturated_filter_drops_no_matches(
    matches, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    items = [
        f"{generate_prose(3, 20)} {generate_prose(100 + i, 20)}" for i in range(200)
    ]
    assert matches(items, [items[77], generate_prose(4, 40)]) == [
        ("copy", [0, 77]),
        (None, []),
    ]


def test_items_with_same_template_are_matched_independently(matches):
    template = "{} has {} pens and gives {} a few of them, so {} now has fewer pens than {} had before"
    items = [
        template.format("Mia", 5, "Tom", "Mia", "Tom"),
        template.format("Mia", 5, "Tom", "Tom", "Mia"),
    ]
    substitutions = [
        ("Ann", 9, "Raj", "Ann", "Raj"),
        ("Ann", 9, "Raj", "Raj", "Ann"),
        ("Ann", 9, "Raj", "Eve", "Bob"),
    ]
    actual = matches(items, [template.format(*values) for values in substitutions])
    assert actual == [("template", [0]), ("template", [1]), (None, [])]


def test_confirmed_match_does_not_mask_other_matches_in_same_document(corpus, table):
    template = "{} has {} pens and gives {} a few of them, so {} now has fewer pens than {} had before"
    copied = "Who painted the blue horses?"
    substituted = template.format("Ann", 9, "Raj", "Raj", "Ann")
    items = [
        template.format("Mia", 5, "Tom", "Mia", "Tom"),
        template.format("Mia", 5, "Tom", "Tom", "Mia"),
        copied,
    ]
    inconsistent = template.format("Ann", 9, "Raj", "Eve", "Bob")
    docs = corpus(
        f"{copied} {generate_prose(1, 30)} {substituted}",
        f"{substituted} {copied}",
        f"{copied} {inconsistent}",
    )
    rows = sorted(
        find_contamination(
            docs, table("item_id BIGINT, text STRING", *enumerate(items))
        ).collect()
    )
    assert [(row.item_ids, row.matched_tokens) for row in rows] == [
        ([1, 2], 21),
        ([1, 2], 21),
        ([2], 5),
    ]


def test_detects_edited_copy_when_shorter_item_shares_prefix(matches):
    prefix = "read the short passage below and then say in your own"
    suffix = "why the river floods its banks in spring"
    items = [f"{prefix} way what happened", f"{prefix} words {suffix}"]
    assert matches(items, [f"{prefix} terms {suffix}", f"{prefix} terms"]) == [
        ("copy", [1]),
        (None, []),
    ]


def test_matches_item_that_repeats_phrase_with_different_values(matches):
    template = (
        "{} buys {} ripe apples from {} at the market on the hill. " * 3
        + "Who has most?"
    )
    item = template.format("Mia", 1, "Tom", "Lea", 2, "Max", "Ida", 3, "Ben")
    assert matches(
        [item], [template.format("Ann", 7, "Raj", "Eve", 8, "Bob", "Zoe", 9, "Kim")]
    ) == [("template", [0])]


def test_verbatim_match_counts_each_word_of_long_name(matches):
    name = "Royal Northern Deep Sea Fishing Boat Owners Mutual Storm Damage Insurance Company Staff Choir"
    assert matches(
        [f"we heard that 3 of the {name} sang"], [f"we heard that 4 of the {name} sang"]
    ) == [("copy", [0])]


@pytest.fixture
def compared(monkeypatch):
    """Record the counts of template windows that pass the filter and of window-to-context comparison rows."""
    counts = []
    original_compare = decontamination._compared_windows

    def compare_and_count(scanned, contexts):
        comparisons = original_compare(scanned, contexts)
        counts.extend(
            [scanned.selectExpr("inline(template)").count(), comparisons.count()]
        )
        return comparisons

    monkeypatch.setattr(decontamination, "_compared_windows", compare_and_count)
    return counts


def test_items_differing_only_in_values_are_deduplicated_before_join(matches, compared):
    items = [
        DISTANCE_TEMPLATE.format("Mia", "Tom", i, i + 1, "miles", "Mia", "Tom")
        for i in range(300)
    ]
    assert matches(items, [items[0]]) == [("copy", [0])] and compared[0] == compared[1]


def test_shared_prefix_does_not_cause_join_explosion(matches, compared):
    items = [
        f"{PENS_TEMPLATE.format('Mia', i, 'Tom', 'Mia', 'Tom')} {generate_prose(9 + i, 20)}"
        for i in range(300)
    ]
    texts = [
        f"{PENS_TEMPLATE.format('Ann', i, 'Raj', 'Eve', 'Bob')} {generate_prose(900 + i, 9)}"
        for i in range(200)
    ]
    actual = matches(
        items, [*texts, f"{PENS_TEMPLATE.format('Ann', 7, 'Raj', 'Ann', 'Raj')} indeed"]
    )
    assert actual == [(None, [])] * 200 + [("template", [0])]
    assert 2_800 < compared[0] <= compared[1] < 2 * compared[0]


def test_adjacent_template_matches_are_evaluated_independently(matches):
    names = [
        ("Ann", "Raj"),
        ("Eve", "Bob"),
        ("Zoe", "Kim"),
        ("Lea", "Max"),
        ("Ida", "Ben"),
    ]
    loan_template = (
        "{0} lends {1} 3 pens and asks to get them back, so {0} gets them from {1}."
    )
    concatenated_texts = [
        " ".join(
            PENS_TEMPLATE.format(first, 9 + i, second, first, second)
            for i, (first, second) in enumerate(names[:count])
        )
        for count in (2, 5)
    ]
    texts = [
        *concatenated_texts,
        " ".join(loan_template.format(*pair) for pair in names),
        f"Homework\n{loan_template.format(*names[0])} Solution",
    ]
    items = [
        PENS_TEMPLATE.format("Mia", 5, "Tom", "Mia", "Tom"),
        loan_template.format("Mia", "Tom"),
    ]
    assert matches(items, texts) == [("template", [0])] * 2 + [("template", [1])] * 2


def test_value_tables_and_repeated_phrases_are_not_flagged(matches):
    items = [
        "Mia 1 kg, Tom 2 kg, Lea 3 kg, Max 4 kg, Ida 5 kg: who won?",
        BENCHMARK_ITEM,
    ]
    cases = {
        "Ann 1 kg, " * 5 + "who won?": None,
        "Flour 200 g, Sugar 100 g, Butter 50 g, Cocoa 30 g, Salt 2 g": None,
        "walks to the same mill from a farm " * 3: None,
        "Ann 9 g, Raj 8 g, Eve 7 g, Bob 6 g, Kim 5 g: who won?": "template",
    }
    assert [match for match, _ in matches(items, cases)] == list(cases.values())


def test_long_tables_and_repeats_avoid_exhaustive_alignment(matches, compared):
    def format_lines(numbers):
        return "".join(f"{number}\n" for number in numbers)

    question = "add up all the numbers below:\n"
    items = [question + format_lines(range(60)), "ha " * 60]
    number_lines = format_lines(range(100, 50_000))
    assert matches(items, [number_lines]) == [(None, [])] and compared[1] == 0
    assert matches(items, [question + number_lines, "ha " * 50_000]) == [
        ("template", [0]),
        ("copy", [1]),
    ]


def test_minimum_length_counts_tokens_and_shorter_items_are_reported(
    matches, table, caplog
):
    items = [
        "What is twenty five squared?",
        "Who is Ada Augusta King?",
        "Name a colour.",
        None,
    ]
    cases = {
        "What is thirty six squared?": ("template", [0]),
        "What is 36 squared?": ("template", [0]),
        "Who is Mary Fairfax Greig?": ("template", [1]),
        "a friend who is Irish": (None, []),
    }
    assert (
        matches(items, cases) == list(cases.values())
        and "2 benchmark items are too short" in caplog.text
    )
    benchmark = table("item_id BIGINT, text STRING", *enumerate(items))
    assert count_row_occurrences(unsearchable_items(benchmark)) == {
        (2, 3): 1,
        (3, 0): 1,
    }


def test_random_substitutions_match_reference_implementation(matches):
    rng = random.Random(5)
    # Items and documents draw from disjoint value pools to prevent verbatim matches.
    item_pools = {
        "name": ["Mia", "Tom", "Ida Roth"],
        "number": ["1", "two", "3.5"],
        "unit": ["m", "feet", "days"],
    }
    doc_pools = {
        "name": ["Ann", "Raj Patel", "Eve", "Bob", "Zoe", "Kim Lee"],
        "number": [*map(str, range(4, 20)), "twenty five", "1,200.5"],
        "unit": ["km", "miles", "kg", "hours", "euros"],
    }

    def render(parts, slot_values):
        return " ".join(slot_values.get(pos, part) for pos, part in enumerate(parts))

    def sample_slot_values(parts, pools, is_consistent):
        sampled = {kind: rng.sample(choices, 3) for kind, choices in pools.items()}
        slots = {pos: part for pos, part in enumerate(parts) if isinstance(part, tuple)}
        return {
            slot_pos: sampled[kind][index if is_consistent else rng.randrange(3)]
            for slot_pos, (kind, index) in slots.items()
        }

    items, texts, expected = [], [], []
    for item_id in range(60):
        parts = []
        for _ in range(rng.randint(2, 9)):
            parts += re.findall(r"\w+", generate_prose(rng.random(), rng.randint(2, 6)))
            parts.append((rng.choice(list(item_pools)), rng.randrange(3)))
        original = sample_slot_values(parts, item_pools, is_consistent=True)
        items.append(render(parts, original))
        for _ in range(8):
            substitutions = [
                sample_slot_values(parts, doc_pools, rng.random() < 0.3)
                for _ in range(rng.randint(1, 3))
            ]
            pair_sets = [
                set(zip(original.values(), slot_values.values(), strict=True))
                for slot_values in substitutions
            ]
            is_contaminated = any(
                min(map(len, map(set, zip(*pair_set, strict=True))))
                >= 0.8 * len(pair_set)
                for pair_set in pair_sets
            )
            texts.append(
                " ".join(render(parts, slot_values) for slot_values in substitutions)
            )
            expected.append([item_id] * is_contaminated)
    assert [
        item_ids for _, item_ids in matches(items, texts)
    ] == expected and 30 < expected.count([]) < 400


def test_rows_with_duplicate_ids_are_evaluated_independently(table):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, "fine"),
        (None, BENCHMARK_ITEM),
        (None, None),
        (None, None),
    ]
    docs = table("doc_id BIGINT, text STRING", *rows)
    clean_docs = drop_contaminated(
        docs, table("item_id BIGINT, text STRING", (None, BENCHMARK_ITEM))
    )
    assert count_row_occurrences(clean_docs) == {(1, "fine"): 1, (None, None): 2}
    assert drop_contaminated(docs, table("item_id BIGINT, text STRING")).count() == 6
