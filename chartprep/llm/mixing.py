"""Mix sources to target weights by upsampling and downsampling documents.

A word budget is allocated to the sources in proportion to their weights. Each source is capped at ``max_copies`` times
its size, and the excess is redistributed to the others. A source's target divided by its size is its sampling rate,
the expected number of copies per document. At a rate of 1.4, every document gets one copy and ``pivotal`` rounding
selects those that get a second. Unlike independent sampling, this keeps every source within one document of its target.
If a source is so small that one document could exceed the ``tolerance``, its last copy is truncated to the remaining
word count instead of being sampled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text, split_words
from chartprep.llm.pivotal import round_probabilities
from chartprep.operators.joins import join_lookup, find_duplicate_keys
from chartprep.operators.ordering import with_positions
from chartprep.presets import SEED
from chartprep.sources.scratch import materialize


@dataclass(frozen=True)
class MixRules:
    """Configuration for source mixing.

    ``share`` is the budget as a fraction of the total word count, and ``max_copies`` caps the copies per document. The
    other fields control rounding. A source may deviate from its target by the fraction ``tolerance``, or by half a
    word. An infinite tolerance disables truncation.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = SEED
    fan_in: int = 1024
    tolerance: float = 0.01

    def __post_init__(self):
        if not (
            0 <= self.share < math.inf
            and isinstance(self.max_copies, int)
            and self.max_copies > 0
        ):
            raise ValueError(
                "the share must not be negative, and the most copies must be a positive whole number"
            )
        if not self.tolerance >= 0:
            raise ValueError("the tolerance must not be negative")


def _source_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return (
        F.struct(F.col("source").cast("string"))
        .cast("struct<source: string>")
        .alias("group")
    )


def _row_key() -> Column:
    """Build a key that distinguishes documents even when their ids are duplicated or null."""
    key = F.struct("doc_id", F.xxhash64(F.isnull("source"), "source", "text"))
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("key")


def _disambiguate_keys(
    df: DataFrame, duplicate_keys: DataFrame, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Make each ``key`` unique by adding a row number within each of the ``duplicate_keys``.

    Duplicates are numbered by ``order_by`` using range partitioning, so a hot key does not end up in a single task.
    Tied rows are interchangeable.
    """
    numbered = df.withColumn("position", F.lit(0).cast("long"))
    if not duplicate_keys.isEmpty():
        duplicates = df.join(duplicate_keys, "key", "left_semi").withColumn(
            "arrival", F.monotonically_increasing_id()
        )
        ranked = with_positions(
            materialize(duplicates), [*order_by, "arrival"], within="key"
        )
        numbered = numbered.join(duplicate_keys, "key", "left_anti").unionByName(
            ranked.drop("arrival", "total")
        )
    return numbered.withColumn(
        "key", F.col("key").withField("twin", F.col("position"))
    ).drop("position")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling the pattern over the sources in code point order, nulls last."""
    if not pattern:
        raise ValueError("give at least one weight")
    sources = (
        alias_passthrough_columns(docs, "source")
        .select(F.col("source").cast("string"))
        .distinct()
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (F.col("position") % len(pattern)).cast("int"),
    )
    return with_positions(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the scale at which the targets, ``min(weight * scale, most)``, sum to the budget.

    Each iteration redistributes the excess from capped sources until no more reach their cap. This is Newton's method
    on a concave function, so it takes few iterations, and each one collects only three values to the driver.
    """
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("most") <= F.col("weight") * scale
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return scale
        scale = (budget - (capped_words or 0)) / float(uncapped_weight)
        prev_n_capped = n_capped


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, rules: MixRules
) -> tuple[DataFrame, int]:
    """Return ``group_rows``, ``source_size`` and ``target`` per ``group``, and the largest group's row count."""
    # Decimal sums are order-independent, so reruns compute identical targets.
    weight = F.sum(F.col("weight").cast("decimal(28, 12)")).alias("weight")
    totals = doc_sizes.groupBy("group").agg(
        F.count("*").alias("group_rows"), F.sum("size").alias("source_size")
    )
    weighted = totals.join(
        alias_passthrough_columns(weights, "source", "weight")
        .groupBy(_source_key())
        .agg(weight),
        "group",
        "left",
    )
    sources = materialize(
        weighted.withColumns(
            {
                "weight": F.zeroifnull("weight"),
                "most": F.col("source_size") * rules.max_copies,
            }
        )
    )
    n_words, max_rows, min_weight = sources.agg(
        F.sum("source_size"), F.max("group_rows"), F.min("weight")
    ).first()
    if max_rows and min_weight < 0:
        raise ValueError("a source's weight cannot be negative")
    scale = _solve_words_per_weight(sources, rules.share * (n_words or 0))
    target = F.least(F.col("weight") * scale, F.col("most").cast("double")).alias(
        "target"
    )
    return sources.select("group", "group_rows", "source_size", target), max_rows or 0


def _compute_document_sizes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's ``key``, ``group`` and ``size``, along with the duplicate keys."""
    doc_sizes = materialize(
        docs.select(
            _row_key(),
            _source_key(),
            F.size(split_words(sanitize_text())).cast("long").alias("size"),
        )
    )
    return doc_sizes, materialize(find_duplicate_keys(doc_sizes, ["key"]).select("key"))


def _build_plan(
    doc_sizes: DataFrame, duplicate_keys: DataFrame, weights: DataFrame, rules: MixRules
) -> DataFrame:
    sources, max_rows = _compute_source_targets(doc_sizes, weights, rules)
    with_targets = join_lookup(
        _disambiguate_keys(doc_sizes, duplicate_keys), sources, "group"
    )
    rate = F.expr("if(size > 0, target / source_size, 0D)")
    rounding_columns = {
        "chance": rate - F.floor(rate),
        "slack": F.col("target") * rules.tolerance,
    }
    rounded = round_probabilities(
        with_targets.withColumns(rounding_columns), max_rows, rules.seed, rules.fan_in
    )
    cut_words = F.round(F.col("chance") % 1 * F.col("size")).cast("long")
    return rounded.withColumns(
        {"copies": F.floor(rate) + F.floor("chance"), "cut_words": cut_words}
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate the text after ``n_words`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, n_words),
        "",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, rules: MixRules | None = None
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Each row has ``doc_id``, ``source``, ``copies``, and the word counts ``size``, ``source_size``, ``target``,
    ``taken`` and ``cut_words``. ``taken`` covers the full ``copies`` plus the ``cut_words`` of an extra truncated copy,
    which at most one row per source has.

    ``weights`` has ``source`` and ``weight`` columns. Sources with a missing or null weight get no copies, and
    duplicate entries are summed. If every weighted source reaches its cap, the mix stays under budget. Text is read
    once and never shuffled, large sources and heavily duplicated rows are spread across tasks, and the result is
    deterministic.

    Null and empty texts have size 0 and get no copies; long texts are counted in full. A null source is treated as a
    regular source. Each input row is rounded individually and produces one output row, regardless of its id or
    duplicates. Rows of equal size are paired in a seeded order. Other columns are ignored, and empty input produces
    empty output.
    """
    plan = _build_plan(
        *_compute_document_sizes(
            alias_passthrough_columns(docs, "doc_id", "text", "source")
        ),
        weights,
        rules or MixRules()
    )
    taken_expr = "size * copies + cut_words AS taken"
    return plan.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        taken_expr,
        "copies",
        "group.source",
        "cut_words",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, rules: MixRules | None = None
) -> DataFrame:
    """Replicate each row, with all its columns, according to ``plan_mix``.

    A truncated copy keeps the first ``cut_words`` words of the text, with the other columns unchanged. Text is shuffled
    once, unless rows share the same id, source and text: those are first numbered in order of their other columns. See
    ``plan_mix`` for the remaining edge cases.
    """
    aliased = alias_passthrough_columns(docs, "doc_id", "text", "source")
    doc_sizes, duplicate_keys = _compute_document_sizes(aliased)
    plan = _build_plan(doc_sizes, duplicate_keys, weights, rules or MixRules()).select(
        "key", "copies", "cut_words"
    )
    keyed = _disambiguate_keys(
        aliased.select("*", _row_key()),
        duplicate_keys,
        [F.to_json(F.struct(aliased.drop("text").columns))],
    )
    is_truncated = F.expr(
        "explode(array_repeat(false, int(copies)) || array_repeat(true, int(cut_words > 0)))"
    )
    text = F.when(
        F.col("is_cut"),
        _truncate_to_words(sanitize_text(), F.col("cut_words").cast("int")),
    ).otherwise(F.col("text"))
    copies = keyed.join(plan.filter("copies + cut_words > 0"), "key").withColumn(
        "is_cut", is_truncated
    )
    return copies.withColumn("text", text).select(aliased.columns).toDF(*docs.columns)
