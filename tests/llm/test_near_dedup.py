import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chartprep.llm import queries
from chartprep.llm.hamming_trie import find_hamming_links
from chartprep.llm.near_dedup import drop_near_duplicates
from tests.llm.corpora import count_row_occurrences, generate_prose, read_sorted_texts


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(min(len(words), max(len(words) - 3, 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_pairs_within_distance(values, max_dist):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= max_dist
    ]


def test_simhash_groups_match_all_pairs_comparison(spark, corpus_dir):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_sorted_texts(corpus_dir)
    ]
    values = {value for _, value in fingerprints}
    components = find_connected_components(
        values, find_pairs_within_distance(values, 4)
    )
    expected = Counter(
        (
            doc_id,
            f"{value:016x}",
            next(
                other_id
                for other_id, other in fingerprints
                if other in components[value]
            ),
        )
        for doc_id, value in fingerprints
    )
    assert count_row_occurrences(queries.simhash_groups(spark, corpus_dir)) == expected
    assert len({component for _, _, component in expected}) < len(expected)


@pytest.mark.parametrize(
    ("budget", "task_rows"), [(4, 2**20), (4, 40), (0, 2**20), (9, 2**20)]
)
def test_trie_components_match_brute_force(table, budget, task_rows):
    rng = random.Random(budget)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, budget, budget, budget + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [values[2] ^ rng.getrandbits(8) << 44 for _ in range(150)]
    values = list(set(np.array(values, np.uint64).view(np.int64).tolist()))
    links = find_hamming_links(
        table("fingerprint BIGINT", *zip(values)), budget, task_rows
    ).collect()
    assert find_connected_components(values, links) == find_connected_components(
        values, find_pairs_within_distance(values, budget)
    )


def test_dense_cluster_has_bounded_link_count_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    links = find_hamming_links(spark.range(2048).toDF("fingerprint"), 4).collect()
    assert len(links) <= 5 * 2048
    assert len(find_connected_components(range(2048), links)[0]) == 2048


def test_deduplication_keeps_one_row_per_group(table):
    text = generate_prose(1, 500)
    other_text = generate_prose(2, 500)
    rows = [
        (None, text, "a"),
        (7, text + " more", "b"),
        (9, text, "c"),
        (7, other_text, "e"),
        (7, other_text, "d"),
    ]
    docs = table(
        "doc_id INT, text STRING, key STRING",
        *rows,
        *rows,
        (3, None, "f"),
        (4, "", "g"),
    )
    assert count_row_occurrences(
        drop_near_duplicates(docs), "doc_id", "key"
    ) == Counter([(7, "b"), (7, "d"), (3, "f")])
