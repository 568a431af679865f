import math
import random
import re
import statistics
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep.llm import additive_model, queries
from chartprep.llm.additive_model import fit_additive_model
from chartprep.llm.quality_model import (
    fit_quality_model,
    load_model,
    quality_features,
    save_model,
    score_quality,
)
from chartprep.llm.quality_rules import (
    fit_beta_prior,
    drop_low_quality,
    extract_registered_domain,
    evaluate_documents,
)
from chartprep.sources.tables import read_source
from tests.llm.corpora import (
    count_row_occurrences,
    generate_prose,
    stored,
    read_sorted_texts,
)


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark, corpus_dir):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_sorted_texts(corpus_dir)
    )
    assert Counter(row[:7] for row in rows) == expected
    assert not any(row.kept and row.base_failed for row in rows) and any(
        row.kept for row in rows
    )


def test_quality_rules_agree_with_labels(spark, data_dir):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    labels = stored(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows[doc_id].kept == quality
                for doc_id, quality in labels
                if not rows[doc_id].base_failed
            ]
        )
        > 0.99
    )


def test_host_blocking_drops_good_pages_of_spam_host_but_not_small_host(table):
    spam_counts = {
        "https://WWW.Spam.example/a": 20,
        "spam.example": 20,
        "small.example": 3,
        None: 40,
    }
    spam_counts |= {f"good{i}.example": 0 for i in range(8)}
    rows = [
        (0, "buy now", source)
        for source, count in spam_counts.items()
        for _ in range(count)
    ]
    rows += [
        (1, generate_prose(seed, 40), source)
        for source, count in spam_counts.items()
        for seed in range(1 if count else 9)
    ]
    docs = table("doc_id BIGINT, text STRING, host STRING", *rows)
    good_pages = evaluate_documents(docs, source="host").filter("doc_id = 1")
    assert count_row_occurrences(
        good_pages.filter("NOT kept"), "host", "host_blocked"
    ) == {("spam.example", True): 2}
    assert drop_low_quality(docs, source="host").count() == 74


def test_hosts_are_normalized_to_registered_domain(table):
    domains = {
        "a.spam.com": "spam.com",
        "spam.com/page1": "spam.com",
        "https://spam.com/a b": "spam.com",
        " HTTP://ada:x@WWW.b.Spam.com.:8080?q=a.b ": "spam.com",
        "//news.example.co.uk/a": "example.co.uk",
        "https://www.ada.github.io": "ada.github.io",
        "http://192.0.2.1:80/": "192.0.2.1",
        "http://[2001:db8::1]/": "[2001:db8::1]",
        "src7": "src7",
        "Books vol. 2": "books vol. 2",
        " ": None,
        None: None,
    }
    assert (
        dict(
            table("source STRING", *zip(domains))
            .select("source", extract_registered_domain(F.col("source")))
            .collect()
        )
        == domains
    )


def test_verdicts_match_reference_with_varying_host_failure_rates(table):
    rng, rows = random.Random(0), []
    spam_texts = [
        "buy now",
        "a b c d e " * 8,
        "BUY THIS NOW SAYS THE BIG LOUD SIGN OVER THERE",
        generate_prose(0, 30) + " #" * 9,
    ]
    for host in range(40):
        rate = rng.betavariate(0.6, 0.8)
        for page in range(rng.choice([1, 3, 10, 60])):
            fails = rng.random() < rate
            text = rng.choice(spam_texts) if fails else generate_prose(page, 30)
            rows.append(
                (
                    len(rows),
                    text,
                    f"https://p{page}.site{host}.example/{page}",
                    host,
                    fails,
                )
            )
    sizes = Counter(row[3] for row in rows)
    failures = Counter(row[3] for row in rows if row[4])
    rates = [failures[host] / size for host, size in sizes.items()]
    mean = statistics.mean(rates)
    sampling_noise = statistics.mean(1 / size for size in sizes.values())
    weight = max(
        (1 - sampling_noise)
        / (statistics.variance(rates) / (mean * (1 - mean)) - sampling_noise)
        - 1,
        2,
    )

    def is_blocked(host):
        alpha = mean * weight + failures[host]
        beta = (1 - mean) * weight + sizes[host] - failures[host]
        stddev = math.sqrt(alpha * beta / (alpha + beta + 1)) / (alpha + beta)
        return (
            min(alpha / (alpha + beta) - 2 * stddev, failures[host] / sizes[host]) > 0.6
        )

    expected = [
        (doc_id, is_blocked(host), not fails and not is_blocked(host))
        for doc_id, *_, host, fails in rows
    ]
    docs = table("doc_id BIGINT, text STRING, source STRING", *rows)
    assert count_row_occurrences(
        evaluate_documents(docs), "doc_id", "host_blocked", "kept"
    ) == Counter(expected)
    assert count_row_occurrences(drop_low_quality(docs)) == Counter(
        rows[doc_id][:3] for doc_id, _, kept in expected if kept
    )
    assert any(is_blocked(host) and not fails for *_, host, fails in rows)


def test_beta_prior_recovers_parameters_despite_outlier_host(table):
    rng = np.random.default_rng(0)
    sizes = rng.integers(2, 60, 4_000)
    hosts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist(),
        strict=True,
    )
    prior = fit_beta_prior(
        table("n_docs BIGINT, n_failed BIGINT", *hosts, (10**9, 10**9))
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).random((4_000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    baseline, pairwise_model = (
        fit_additive_model(features[:3_000], labels[:3_000], n_pairs)
        for n_pairs in (0, 1)
    )
    assert (
        accuracy(baseline) < 0.6
        and accuracy(pairwise_model) > 0.93
        and pairwise_model.terms[-1].features == (1, 3)
    )


def test_trees_match_exhaustive_split_search():
    def find_best_partition(sums, partitions):
        """Return the leaves of the highest-gain partition as (mask, value) pairs."""
        trees = [
            [(leaf, sums[0][leaf].sum() / (sums[1][leaf].sum() + 1)) for leaf in leaves]
            for leaves in partitions
        ]
        return max(
            trees,
            key=lambda tree: sum(sums[0][leaf].sum() * value for leaf, value in tree),
        )

    def split_node(sums, mask):
        splits = [
            np.arange(len(mask)) < threshold for threshold in np.flatnonzero(mask)[1:]
        ]
        return find_best_partition(
            sums, [(mask & below, mask & ~below) for below in splits] or [(mask,)]
        )

    rng = np.random.default_rng(0)
    for _ in range(50):
        hist_1d, hist_2d = (
            np.array([rng.normal(size=shape), rng.random(shape)])
            for shape in (9, (4, 5))
        )
        leaves = [
            leaf
            for mask, _ in split_node(hist_1d, np.ones(9, bool))
            for leaf in split_node(hist_1d, mask)
        ]
        assert additive_model._fit_univariate_tree(hist_1d) == pytest.approx(
            sum(leaf * value for leaf, value in leaves)
        )
        rows, columns = np.indices((4, 5))
        quadrants = list(product([False, True], repeat=2))
        candidates = [
            [((rows > i) == a) & ((columns > j) == b) for a, b in quadrants]
            for i, j in np.ndindex(4, 5)
        ]
        expected = sum(
            leaf * value for leaf, value in find_best_partition(hist_2d, candidates)
        )
        assert additive_model._fit_pairwise_tree(hist_2d) == pytest.approx(expected)


def test_scores_match_reference_despite_column_name_collisions(spark, tiny_dir):
    features = quality_features(read_source(spark, tiny_dir, "documents")).selectExpr(
        "*", "9 AS target", "9 AS score"
    )
    model = fit_quality_model(features, read_source(spark, tiny_dir, "labels"))

    def score_term(term, values):
        bins = [
            sum(edge < values[i] for edge in edges)
            for i, edges in zip(term.features, term.edges, strict=True)
        ]
        return term.table[tuple(bins)]

    sums = {
        row.doc_id: sum(score_term(term, row.features) for term in model.terms)
        for row in features.collect()
    }
    expected = {
        doc_id: 1 / (1 + math.exp(-model.intercept - total))
        for doc_id, total in sums.items()
    }
    assert dict(score_quality(features, model).collect()) == pytest.approx(expected)


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in rows.values()
    )
    labels = [
        (rows[doc_id], quality)
        for doc_id, quality in stored(data_dir, "labels", "doc_id", "quality")
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, quality in labels
                    if row.held_out and quality == label
                ]
            )
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, folder):
    read_source(spark, tiny_dir, "documents").selectExpr(
        "doc_id", "text"
    ).write.parquet(f"{folder}/documents.parquet")
    flipped = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    read_source(spark, tiny_dir, "labels").selectExpr("doc_id", flipped).write.parquet(
        f"{folder}/labels.parquet"
    )
    assert count_row_occurrences(
        queries.quality_scores(spark, folder)
    ) == count_row_occurrences(queries.quality_scores(spark, tiny_dir))


def test_all_edge_case_rows_are_scored(spark, odd_dir):
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_sorted_texts(odd_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_model_save_and_load_preserves_scores(spark, tiny_dir, folder):
    features = quality_features(read_source(spark, tiny_dir, "documents"))
    model = fit_quality_model(
        features, read_source(spark, tiny_dir, "labels"), max_train_rows=50
    )
    assert max(term.table.size for term in model.terms if len(term.features) == 1) <= 50
    save_model(spark, f"{folder}/model.json", model)
    loaded = load_model(spark, f"{folder}/model.json")
    assert count_row_occurrences(
        score_quality(features, loaded)
    ) == count_row_occurrences(score_quality(features, model))
