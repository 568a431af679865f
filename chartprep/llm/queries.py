"""Queries that run each operator on a directory of ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Large outputs such as token ids are returned as checksums, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.llm.decontamination import find_contamination
from chartprep.llm.filter_audit import (
    COPY_FILTER,
    TEXT_FILTERS,
    audit_orders,
    filter_failures,
    with_label_flags,
)
from chartprep.llm.html_text import extract_main_text
from chartprep.llm.license_scan import LICENSE_NAMES, find_licenses
from chartprep.llm.mixing import MixRules, cyclic_weights, plan_mix
from chartprep.llm.near_dedup import near_duplicate_groups
from chartprep.llm.packing import pack_documents
from chartprep.llm.periodic_runs import RunRules, find_runs, most_repeated_run
from chartprep.llm.quality_model import (
    fit_quality_model,
    quality_features,
    score_quality,
)
from chartprep.llm.quality_rules import evaluate_documents
from chartprep.llm.secret_scan import find_secrets
from chartprep.llm.token_counts import count_tokens
from chartprep.llm.token_shards import read_shards, write_shards
from chartprep.llm.tokenizing import tokenizer_file
from chartprep.sources.scratch import materialize, create_scratch_folder
from chartprep.sources.tables import read_source, spread

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_source(spark, data_dir, "documents"), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of four-word shingles and the minimum id among its near-duplicates."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest of the three base kinds."""
    base_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and the longest prefix that fits."""
    return count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_file(COUNTING_VOCABULARY),
        limit=1024,
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary shards and summarize them per document. Pass ``output_dir`` to keep the shards."""
    shard_dir = output_dir or create_scratch_folder(spark, "shards")
    write_shards(
        read_source(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file(TRAINING_VOCABULARY),
        end_id=2,
    )
    return read_shards(spark, shard_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and filter result. ``base_failed`` flags texts that are too short or repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    )
    return evaluate_documents(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules", F.when(F.col("host_blocked"), "host")).alias(
            "reasons"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching item ids."""
    leaks = find_contamination(
        _read_documents(spark, data_dir), read_source(spark, data_dir, "benchmark")
    )
    return leaks.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. A quarter of the labels are ``held_out`` to measure accuracy."""
    held_out = F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    features = materialize(quality_features(_read_documents(spark, data_dir)))
    model = fit_quality_model(
        features, read_source(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = F.expr("int(score >= 0.7) AS predicted")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The ``base`` columns cover exact matches of the three most common names."""
    phrases = [notice.phrase for notice in LICENSE_NAMES]
    base_spans = F.filter(
        "spans", lambda span: (span.edits == 0) & span.phrase.isin(phrases)
    )
    licenses_df = find_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return licenses_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(labels, base.label)), ',') AS labels",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = spread(read_source(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents, each terminated by token id 1, into 2,048-token sequences and return the pieces with checksums."""
    pieces = pack_documents(docs, tokenizer_file(TRAINING_VOCABULARY), end_id=1)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_source(spark, data_dir, "documents")).drop("ids")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents (total, good and toxic) by source and step for all 120 orderings of the five filters."""
    label_conditions = {"good": "quality = 1", "toxic": "toxic = 1"}
    failures = with_label_flags(
        filter_failures(_read_documents(spark, data_dir)),
        read_source(spark, data_dir, "labels"),
        label_conditions,
    )
    return audit_orders(failures, [*TEXT_FILTERS, COPY_FILTER], list(label_conditions))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    weights = cyclic_weights(read_source(spark, data_dir, "documents"), (5, 2, 1))
    return plan_mix(
        _read_documents(spark, data_dir), weights, MixRules(share=1.0, max_copies=3)
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    runs_df = find_runs(docs, RunRules(min_repeats=4, min_words=6))
    lines = F.expr(
        r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    )
    return runs_df.withColumn("strongest", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period AS exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
