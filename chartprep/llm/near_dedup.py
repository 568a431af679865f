"""Detect near-duplicate documents with SimHash (Charikar, 2002) and keep one per cluster."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartprep.llm.batches import map_texts
from chartprep.llm.corpus import alias_passthrough_columns, row_key, sanitize_text
from chartprep.llm.hamming_trie import find_hamming_links
from chartprep.operators.joins import join_lookup
from chartprep.operators.linking import find_connected_components
from chartprep.operators.ordering import first_per_key
from chartprep.sources.scratch import materialize

_SEED = 42


def _fingerprint(shingle_words: int, text: bytes) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[start:] for start in range(min(shingle_words, len(words)))],
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_sums = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return np.packbits(bit_sums > len(hashes) // 2).tobytes()


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _fingerprint(shingle_words, text)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null text, as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles. Words are split on ASCII
    whitespace, and only A to Z are lowercased. Repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_fingerprints, shingle_words), pa.int64(), text)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``group``, and each group's canonical key (``leader``)."""
    fingerprints = materialize(
        docs.select(
            row_key().alias("key"),
            simhash(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )
    # Fingerprints are deduplicated before the shuffle, so even a heavily duplicated text enters the trie only once.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = find_connected_components(
        find_hamming_links(distinct_fingerprints, max_distance)
    )
    members = distinct_fingerprints.join(
        components, F.expr("fingerprint = high"), "left"
    )
    members = members.selectExpr(
        "fingerprint", "first", "coalesce(low, fingerprint) AS group"
    )
    return (
        fingerprints,
        members,
        members.groupBy("group").agg(F.min("first").alias("leader")),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Text is never shuffled.

    Null and empty texts have fingerprint 0, which is matched like any other; long texts are read in full. Duplicate
    rows and rows sharing an id are each clustered by their own text. Null ids sort last, so ``component_id`` is null
    only if every id in the cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, members, canonical_keys = _cluster_documents(
        alias_passthrough_columns(docs, "doc_id", "text"), shingle_words, max_distance
    )
    components = join_lookup(members, canonical_keys, "group").selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return fingerprints.join(components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then by the other columns.
    Text is shuffled once.
    """
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    _, _, canonical_keys = _cluster_documents(aliased, shingle_words, max_distance)
    tiebreaker = F.struct(*aliased.drop("text").columns).cast("string")
    deduplicated = first_per_key(
        aliased.withColumn("key", row_key()), "key", [tiebreaker]
    )
    # Use an inner join: Spark would push a semi join below the window and shuffle the text for both operations.
    return (
        deduplicated.join(canonical_keys, F.expr("key = leader"))
        .select(aliased.columns)
        .toDF(*docs.columns)
    )
