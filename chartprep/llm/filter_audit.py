"""Audit how filters overlap and how their order affects the removals attributed to each one.

Filtering is modeled as a cooperative game, where the worth of a coalition of filters is the number of documents that
fail at least one of them. The Hart and Mas-Colell potential ("Potential, Value, and Consistency", 1989) is 0 for the
empty coalition, and otherwise

    potential(S) = (worth(S) + the sum of potential(S without i) over the members i) / size(S)

A filter's Shapley value, its fair share of the removals, is the potential of all filters minus the potential without
it. The number of documents removed at a step is the worth of the filters up to and including that step minus the
worth of those before it.

Each text is therefore scanned once, documents are counted by the set of filters they fail, and no ordering is actually
executed. A coalition is represented as a bitmask, and a game as an array of worths indexed by coalition. Potentials
are scaled by ``size(S)!`` so that they are integers, which avoids rounding.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.names import named
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text, split_words
from chartprep.operators.joins import join_lookup
from chartprep.sources.scratch import materialize

# SQL predicates on ``text`` and ``words`` that are true when a document fails the filter: too short, too repetitive,
# too many uppercase letters, or contains a symbol.
TEXT_FILTERS = MappingProxyType(
    {
        "A": "size(words) < 200",
        "B": "100L * size(array_distinct(words)) < 50L * size(words)",
        "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
        "D": "text RLIKE '[#$%&*|]'",
    }
)
COPY_FILTER = "E"
# Seven filters already produce 35,280 steps across all permutations.
MAX_FILTERS = 7


def filter_failures(
    docs: DataFrame,
    part_col: str = "source",
    filters: Mapping[str, str] = TEXT_FILTERS,
    dedup_filter: str = COPY_FILTER,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``part``, plus one boolean column per filter that is true if the row fails it.

    A row fails ``dedup_filter`` if any row with a smaller id, in any part, has the same text. Texts are compared by
    SHA-256 digest to avoid shuffling them, and each group of duplicates is reduced to one row before the shuffle.

    Null texts and parts are treated as empty strings, and long texts are not truncated. A predicate that evaluates to
    null counts as a pass. The id comparison is strict and never true for null ids, so identical rows get the same
    result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = alias_passthrough_columns(docs, "doc_id", "text", part_col).select(
        "doc_id",
        F.coalesce(named(part_col).cast("string"), F.lit("")).alias("part"),
        sanitize_text().alias("text"),
    )
    conditions = F.array(
        *[F.expr(condition).eqNullSafe(True) for condition in filters.values()]
    ).cast("array<boolean>")
    evaluated = materialize(
        texts.withColumn("words", split_words(F.col("text"))).select(
            "doc_id",
            "part",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            conditions.alias("fails"),
        )
    )
    id_ranges = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")
    )
    return join_lookup(
        evaluated, id_ranges.filter("original < latest"), "digest", "left"
    ).select(
        "doc_id",
        "part",
        *[F.get("fails", index).alias(name) for index, name in enumerate(filters)],
        F.expr("(original < doc_id) IS TRUE").alias(dedup_filter),
    )


def with_label_flags(
    df: DataFrame, labels: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Add a boolean column per flag that is true if any label row for the ``doc_id`` satisfies its SQL condition.

    Duplicate labels do not duplicate rows. Rows with no label or a null id get false. Existing columns with the same
    name as a flag are replaced, and empty input returns an empty DataFrame.
    """
    doc_flags = labels.groupBy("doc_id").agg(
        *[F.bool_or(F.expr(condition)).alias(name) for name, condition in flags.items()]
    )
    joined = join_lookup(df.drop(*flags), doc_flags, "doc_id", "left")
    return joined.withColumns({name: named(name).eqNullSafe(True) for name in flags})


def _build_coalition_games(
    failures: DataFrame, filters: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Compute ``n_docs``, ``potentials`` and ``games`` (one for all documents, then one per flag) for each ``part``."""
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} different filters, got {list(filters)}"
        )
    failure_mask = sum(
        F.when(named(name), 1 << index).otherwise(0)
        for index, name in enumerate(filters)
    )
    counts = F.array(F.count("*"), *[F.count_if(named(name)) for name in flags])
    patterns = alias_passthrough_columns(failures, "part", *filters, *flags).groupBy(
        "part", failure_mask.alias("failed")
    )
    parts = patterns.agg(counts.alias("counts")).groupBy("part")
    parts = parts.agg(
        F.expr("sum(counts[0]) AS n_docs"),
        F.expr("collect_list(struct(failed, counts)) AS patterns"),
    )

    full_mask = (1 << len(filters)) - 1
    games_sql = f"""transform(sequence(0, {len(flags)}), game -> transform(sequence(0, {full_mask}), coalition ->
        aggregate(patterns, 0L, (worth, docs) -> worth + if((docs.failed & coalition) > 0, docs.counts[game], 0))))"""
    # Every proper subset of a coalition has a smaller mask, so ascending order computes its potential first.
    potentials_sql = f"""aggregate(sequence(1, {full_mask}), array(0L), (known, coalition) -> array_append(known, aggregate(
        filter(sequence(0, {len(filters) - 1}), member -> getbit(coalition, member) = 1),
        factorial(bit_count(coalition) - 1) * games[0][coalition],
        (total, member) -> total + known[coalition - shiftleft(1, member)])))"""
    return parts.selectExpr("part", "n_docs", f"{games_sql} AS games").withColumn(
        "potentials", F.expr(potentials_sql)
    )


def _contributions(n_filters: int) -> list[Column]:
    """Return the ``unique_fails`` and ``shapley`` expressions for the filter whose mask is in the ``own`` column."""
    full_mask = (1 << n_filters) - 1
    return [
        F.expr(f"games[0][{full_mask}] - games[0][{full_mask} - own] AS unique_fails"),
        F.expr(
            f"potentials[{full_mask}] - {n_filters} * potentials[{full_mask} - own] AS shapley"
        ),
    ]


def _permutation_steps(filters: Sequence[str], separator: str) -> Column:
    """Build an array of all permutation steps, with masks of the current (``own``) and prior (``before``) filters."""
    masks = {name: 1 << index for index, name in enumerate(filters)}
    steps = [
        dict(
            filter_order=separator.join(order),
            step=step,
            filter=name,
            own=masks[name],
            before=prefix_mask - masks[name],
        )
        for order in permutations(filters)
        for step, (name, prefix_mask) in enumerate(
            zip(order, accumulate(map(masks.get, order)), strict=True), 1
        )
    ]
    fields = "filter_order STRING, step INT, filter STRING, own INT, before INT"
    return F.from_json(F.lit(json.dumps(steps)), f"ARRAY<STRUCT<{fields}>>")


def audit_orders(
    failures: DataFrame,
    filters: Sequence[str],
    flags: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter`` and document counts.

    - ``kept`` and ``removed``: documents remaining after the step and removed by it
    - ``redundant``: documents that fail the filter but were removed by an earlier step
    - ``unique_fails``: documents that fail only this filter
    - ``<flag>_lost``: documents with that flag that are removed by the step
    - ``shapley``: documents removed by the filter, summed over all orderings

    ``failures`` has one row per document, with its ``part`` and a boolean column for each filter and flag. Null
    booleans are treated as false, and a null part forms its own group. Duplicate rows are counted separately, and rows
    with zero counts are retained. Other columns are ignored, and empty input returns an empty DataFrame. Each part is
    shuffled as one row per set of failed filters.
    """

    def count_removed(game_index: int) -> Column:
        return F.expr(
            f"games[{game_index}][before + own] - games[{game_index}][before]"
        )

    unique_fails, shapley = _contributions(len(filters))
    return (
        _build_coalition_games(failures, filters, flags)
        .select("*", F.inline(_permutation_steps(filters, separator)))
        .select(
            "part",
            "filter_order",
            "step",
            F.expr("n_docs - games[0][before + own] AS kept"),
            count_removed(0).alias("removed"),
            (F.expr("games[0][own]") - count_removed(0)).alias("redundant"),
            unique_fails,
            *[
                count_removed(game_index).alias(f"{flag}_lost")
                for game_index, flag in enumerate(flags, 1)
            ],
            shapley,
            "filter",
        )
    )


def compute_filter_attribution(
    failures: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Compute the order-independent metrics ``fails``, ``unique_fails`` and ``fair_share`` per ``part`` and ``filter``.

    ``fair_share`` is the Shapley value, which sums to the number of documents removed from each part. See
    ``audit_orders`` for the input schema and edge cases.
    """
    per_filter = _build_coalition_games(failures, filters, ()).select(
        "*", F.posexplode(F.lit(list(filters))).alias("place", "filter")
    )
    unique_fails, shapley = _contributions(len(filters))
    return per_filter.withColumn("own", F.expr("shiftleft(1, place)")).select(
        "part",
        "filter",
        F.expr("games[0][own] AS fails"),
        unique_fails,
        (shapley / math.factorial(len(filters))).alias("fair_share"),
    )
