"""Detect documents that contain a benchmark item, either verbatim or with different names, numbers and units.

Literal and templated token windows are joined to the benchmark's windows on their hash. Matches that are consecutive
in both texts form a passage. A passage that matches only as a template must also fill the slots consistently: the
names and numbers in the item must map one-to-one to those in the document.
An item shorter than a window is matched in full, using a window of the item's length.

A bounded-size Bloom filter prunes windows that cannot match, so very little data is shuffled. Common phrases cannot
cause join fan-out: a literal window is joined once, to the shortest item containing it, and a template window is
joined to the few contexts that ``passages`` extracts from all items containing it.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartprep.llm import passages
from chartprep.llm.batches import arrow_function, map_texts
from chartprep.llm.corpus import alias_passthrough_columns, row_key, sanitize_text
from chartprep.llm.passages import LeakRules
from chartprep.llm.templates import View, build_views
from chartprep.sources.scratch import materialize

_MAX_FILTER_BITS, _BITS_PER_WINDOW = 2**27, 64
_PROBE_SHIFTS = (0, 18, 36)
_NUMBER = pa.int64()
_NUMBERS = pa.list_(pa.int64())
_WINDOW = pa.struct(
    {"start": _NUMBER, "hash": _NUMBER, "slot_mask": _NUMBER, "slots": _NUMBERS}
)
_SIZED_WINDOW = pa.struct([*_WINDOW, ("width", _NUMBER)])
_VIEW = pa.struct({"length": _NUMBER, "windows": pa.list_(_SIZED_WINDOW)})
_VIEWS = pa.struct({"literal": _VIEW, "template": _VIEW})
_CONTEXT = pa.struct(
    {
        "context": _NUMBER,
        "width": _NUMBER,
        "needed": _NUMBER,
        "anchors": _NUMBERS,
        "windows": pa.list_(_WINDOW),
    }
)
_MATCH_RESULT = pa.struct({"matched": _NUMBER, "is_copy": pa.bool_()})

logger = logging.getLogger(__name__)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indexes of the hashes whose probe bits are all set in the Bloom filter."""
    indexes = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bits = (hashes >> shift).view(np.int64) & (64 * len(bloom) - 1)
        hits = np.flatnonzero(bloom[bits >> 6] >> (bits & 63) & 1)
        indexes, hashes = indexes[hits], hashes[hits]
    return indexes


def _candidate_windows(
    view: View, width: int, bloom: np.ndarray | None, rules: LeakRules
) -> tuple[np.ndarray, pa.Array]:
    """Return ``(text indexes, windows)`` for the windows that fit within one text and pass the Bloom filter."""
    hashes = view.hashes(width)
    starts = (
        np.arange(len(hashes)) if bloom is None else _probe_bloom_filter(hashes, bloom)
    )
    text_idx = np.searchsorted(view.offsets, starts, "right") - 1
    positions = starts[:, None] + np.arange(width)
    is_slot = view.is_slot(positions)
    # A short template such as "who is NAME" is only informative if it spans the minimum number of tokens for an item.
    is_long = view.places[starts + width] - view.places[starts] >= min(
        rules.min_item, rules.window
    )
    is_valid = (starts + width <= view.offsets[text_idx + 1]) & (
        is_long | ((~is_slot).sum(axis=1) > rules.min_words)
    )
    starts, text_idx, positions, is_slot = (
        arr[is_valid] for arr in (starts, text_idx, positions, is_slot)
    )
    slot_offsets = np.cumulative_sum(is_slot.sum(axis=1), include_initial=True)
    columns = [
        starts - view.offsets[text_idx],
        hashes[starts].view(np.int64),
        is_slot @ (1 << np.arange(width)),
        pa.ListArray.from_arrays(
            slot_offsets, view.values[positions[is_slot]].view(np.int64)
        ),
        np.full(len(starts), width, np.int64),
    ]
    return text_idx, pa.StructArray.from_arrays(columns, fields=list(_SIZED_WINDOW))


def _extract_windows(
    widths: Sequence[Sequence[int]],
    bloom: np.ndarray | None,
    rules: LeakRules,
    texts: pa.Array,
) -> pa.Array:
    """Return each text's length and windows in the literal and template views. ``widths`` has one entry per view."""

    def extract_view_windows(view: View, view_widths: Sequence[int]) -> pa.Array:
        indexes, windows = zip(
            *[_candidate_windows(view, width, bloom, rules) for width in view_widths],
            strict=True,
        )
        text_idx = np.concatenate(indexes)
        ordered = pa.concat_arrays(windows).take(np.argsort(text_idx, kind="stable"))
        by_text = pa.ListArray.from_arrays(
            np.searchsorted(np.sort(text_idx), np.arange(len(texts) + 1)), ordered
        )
        return pa.StructArray.from_arrays(
            [np.diff(view.offsets), by_text], fields=list(_VIEW)
        )

    return pa.StructArray.from_arrays(
        list(map(extract_view_windows, build_views(texts), widths)), fields=list(_VIEWS)
    )


def _build_item_windows(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Build each item's full-width ``literal`` and ``template`` windows, or one window spanning a shorter item."""
    views = map_texts(
        partial(_extract_windows, [range(1, rules.window + 1)] * 2, None, rules),
        _VIEWS,
        sanitize_text(),
    )
    items = alias_passthrough_columns(benchmark, "item_id", "text").select(
        "item_id", F.xxhash64("text").alias("item"), views.alias("of")
    )
    return items.selectExpr(
        "item_id",
        "item",
        "of.literal.length AS n_tokens",
        "of.template.length AS n_symbols",
        *[
            f"filter(of.{view}.windows, each -> each.width = least({rules.window}, of.{view}.length)) AS {view}"
            for view in _VIEWS.names
        ],
    )


def unsearchable_items(
    benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Return ``item_id`` and ``n_tokens`` for items too short to search for, including null and empty texts."""
    rules = rules or LeakRules()
    return (
        _build_item_windows(benchmark, rules)
        .filter(F.col("n_tokens") < rules.min_item)
        .select("item_id", "n_tokens")
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, up to 16 MB. Saturation adds false positives, never false negatives."""
    n_bits = min(
        1 << (_BITS_PER_WINDOW * (n_windows + 1)).bit_length(), _MAX_FILTER_BITS
    )
    bits = F.array(
        *[
            F.shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    by_word = windows.select(F.explode(bits).alias("bit")).groupBy(F.expr("bit div 64"))
    word_indexes, values = (
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))")).toArrow().columns
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[word_indexes.to_numpy()] = values.to_numpy()
    return bloom


def _scan(docs: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Materialize each row's ``key`` with the ``literal`` and ``template`` windows that may match an item."""
    n_windows, *widths = items.agg(
        F.expr("sum(size(literal) + size(template))"),
        *[
            F.collect_set(F.least(length_col, F.lit(rules.window)))
            for length_col in ("n_tokens", "n_symbols")
        ],
    ).first()
    bloom = _build_bloom_filter(
        items.select(F.inline(F.concat("literal", "template"))), n_windows or 0
    )
    extract_fn = partial(
        _extract_windows,
        [view_widths or [rules.window] for view_widths in widths],
        bloom,
        rules,
    )
    candidates = docs.select(
        row_key().alias("key"),
        map_texts(extract_fn, _VIEWS, sanitize_text()).alias("of"),
    )
    return materialize(
        candidates.selectExpr(
            "key", *[f"of.{view}.windows AS {view}" for view in _VIEWS.names]
        )
    )


def _copies(scanned: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Find verbatim passages. Windows are merged if they overlap or if the same item resumes after an edit."""
    item_windows = items.select("*", F.inline("literal")).withColumnRenamed(
        "start", "item_start"
    )
    shortest = item_windows.groupBy("hash").agg(
        F.min(F.struct("n_tokens", "item_id", "item", "item_start")).alias("least")
    )
    doc_windows = scanned.select("key", F.inline("literal")).selectExpr(
        "key", "hash", "start", "start + width AS stop"
    )
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_item, prev_item_start = (
        F.lag(name).over(window_spec) for name in ("item", "item_start")
    )
    item_start_delta = F.when(
        F.col("item") == prev_item, F.col("item_start") - prev_item_start
    )
    is_continuation = f"advance BETWEEN 1 AND {rules.window + rules.max_gap} AND start - reached <= {rules.max_gap}"
    return (
        doc_windows.distinct()
        .join(materialize(shortest.select("hash", "least.*")), "hash")
        .withColumns({"reached": prev_max_stop, "advance": item_start_delta})
        .withColumn(
            "passage",
            F.expr(
                f"count_if(start >= reached AND ({is_continuation}) IS NOT TRUE)"
            ).over(window_spec),
        )
        .groupBy("key", "passage")
        .agg(
            F.expr("sum(greatest(stop - greatest(start, reached), 0)) AS matched"),
            F.expr(f"least({rules.min_tokens}, min(n_tokens)) AS needed"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .filter("matched >= needed")
        .selectExpr("key", "item_ids", "matched", "true AS is_copy")
    )


def _as_windows(windows: pa.StructArray) -> list[passages.Window]:
    return list(
        map(
            passages.Window,
            *[windows.field(name).to_pylist() for name in _WINDOW.names],
        )
    )


def _build_contexts(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Materialize the distinct contexts of all items, each with the ``item_id`` of the shortest item containing it."""

    def extract_batch_contexts(item_windows: pa.Array, lengths: pa.Array) -> pa.Array:
        item_contexts = [
            list(
                passages.extract_contexts(
                    _as_windows(item.values),
                    item.values.field("n_items").to_pylist(),
                    length,
                    rules,
                )
            )
            for item, length in zip(item_windows, lengths.to_pylist(), strict=True)
        ]
        return pa.array(item_contexts, pa.list_(_CONTEXT))

    distinct_items = items.groupBy("item", "n_symbols", "template").agg(
        F.min("item_id").alias("item_id")
    )
    windows = distinct_items.select(
        "item", "item_id", "n_symbols", F.inline("template")
    )
    with_counts = windows.join(
        windows.groupBy("hash").agg(F.count_distinct("item").alias("n_items")), "hash"
    )
    per_item = with_counts.groupBy("item", "item_id", "n_symbols").agg(
        F.sort_array(F.collect_list(F.struct(*_WINDOW.names, "n_items"))).alias(
            "counted"
        )
    )
    contexts = per_item.select(
        "*",
        F.inline(
            arrow_function(extract_batch_contexts, pa.list_(_CONTEXT))(
                "counted", "n_symbols"
            )
        ),
    )
    shortest = F.min(F.struct("n_symbols", "item_id", *_CONTEXT.names[1:])).alias(
        "least"
    )
    return materialize(
        contexts.groupBy("context").agg(shortest).select("context", "least.*")
    )


def _compared_windows(scanned: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return all shared windows for each (document, context) pair that matches on an anchor."""
    doc_windows = scanned.select("key", F.inline("template")).distinct()
    anchors = contexts.select("context", F.explode("anchors").alias("hash"))
    candidates = (
        doc_windows.join(anchors, "hash")
        .select("key", "context")
        .distinct()
        .join(contexts, "context")
    )
    context_hashes = candidates.select(
        "key", "context", F.explode(F.array_distinct("windows.hash")).alias("hash")
    )
    return context_hashes.join(doc_windows, ["key", "hash"])


def _find_template_matches(
    scanned: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Find the largest passage that matches as a template for each (document, context) pair."""

    def score_pairs(
        doc_windows: pa.Array,
        context_windows: pa.Array,
        widths: pa.Array,
        thresholds: pa.Array,
    ) -> pa.Array:
        sides = [
            (_as_windows(row.values) for row in side)
            for side in (doc_windows, context_windows)
        ]
        results = map(
            partial(passages.largest_leak, rules=rules),
            *sides,
            widths.to_pylist(),
            thresholds.to_pylist(),
        )
        return pa.array(list(results), _MATCH_RESULT)

    contexts = _build_contexts(items, rules)
    shared_windows = _compared_windows(scanned, contexts).groupBy("key", "context")
    pairs = shared_windows.agg(
        F.collect_set(F.struct(*_WINDOW.names)).alias("found")
    ).join(contexts, "context")
    match_result = arrow_function(score_pairs, _MATCH_RESULT)(
        "found", "windows", "width", "needed"
    )
    scored = pairs.select(
        "key",
        F.array_compact(F.array("item_id")).alias("item_ids"),
        F.inline(F.array(match_result)),
    )
    return scored.filter("matched > 0")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key`` and a match summary for each contaminated key. Scans the text once."""
    items = materialize(_build_item_windows(benchmark, rules))
    is_searchable = F.col("n_tokens") >= rules.min_item
    if n_too_short := items.filter(~is_searchable).count():
        logger.warning(
            "%d benchmark items are too short to search for; unsearchable_items lists them",
            n_too_short,
        )
    items = items.filter(is_searchable)
    scanned = _scan(docs, items, rules)
    leaks = (
        _copies(scanned, items, rules)
        .unionByName(_find_template_matches(scanned, items, rules))
        .groupBy("key")
    )
    return scanned.select("key"), leaks.agg(
        F.expr("if(bool_or(is_copy), 'copy', 'template') AS match"),
        F.expr("max(matched) AS matched_tokens"),
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``match``, ``matched_tokens`` and ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``match`` is "copy", "template" or null, and
    ``matched_tokens`` is the size of the document's largest leak. Items too short to search for are counted in a
    warning and can be listed with ``unsearchable_items``.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate rows and rows with
    duplicate or null ids are each evaluated on their own text. When items tie for a window, the smallest id is
    reported; null ids are omitted. Other columns are ignored. An empty corpus returns an empty DataFrame, and an
    empty benchmark marks every row as uncontaminated.
    """
    keys, leaks = _find_leaks(
        alias_passthrough_columns(docs, "doc_id", "text"),
        benchmark,
        rules or LeakRules(),
    )
    return keys.join(materialize(leaks), "key", "left").selectExpr(
        "key.doc_id",
        "match IS NOT NULL AS contaminated",
        "match",
        "coalesce(matched_tokens, 0) AS matched_tokens",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    leaked_keys = materialize(
        _find_leaks(aliased, benchmark, rules or LeakRules())[1].select("key")
    )
    return (
        aliased.withColumn("key", row_key())
        .join(leaked_keys, "key", "left_anti")
        .select(aliased.columns)
        .toDF(*docs.columns)
    )
