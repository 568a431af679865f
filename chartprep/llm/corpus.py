"""Column helpers and ordered partitioning for a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.operators.ordering import with_positions

# Maximum number of runs per corpus, which limits a table with one row per run to a few megabytes.
MAX_RUNS = 2**18


def alias_passthrough_columns(table: DataFrame, *needed: str) -> DataFrame:
    """Give all columns except ``needed`` positional aliases to avoid name collisions."""
    require_columns(table, needed, "the corpus")
    names_by_position = {table.columns.index(name): name for name in needed}
    return table.toDF(
        *[
            names_by_position.get(position, f"_other{position}")
            for position in range(len(table.columns))
        ]
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with ``''`` and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def row_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. It sorts by ``doc_id``, nulls last."""
    # Cast to the key's persisted type so that a join with persisted keys can preserve its partitioning.
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>")


def _run_bounds(docs: DataFrame, sort_key: Column, run_docs: int) -> list[int]:
    """Return the starting sort key of each run except the first. Only the ids are read and shuffled."""
    ranked_df = with_positions(
        docs.groupBy(sort_key.alias("place")).count(), ["place"], weight="count"
    )
    run_size = f"greatest({int(run_docs)}, ceil(total / {MAX_RUNS}))"
    runs_started = F.expr(
        f"(position + count - 1) div {run_size} - greatest(position - 1, 0) div {run_size}"
    ).cast("int")
    return sorted(
        ranked_df.select(F.explode(F.array_repeat("place", runs_started)))
        .toArrow()[0]
        .to_pylist()
    )


def _bisect(bounds: list[int], value: Column, inclusive: bool) -> Column:
    """Use binary search to count the sorted bounds less than ``value``, including equal ones if ``inclusive``."""
    bounds_array = F.from_json(F.lit(str(bounds)), "array<bigint>")
    strides = F.array(
        *[F.lit(2**power) for power in range(len(bounds).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        bound = F.try_element_at(bounds_array, index + stride)
        return F.when(
            bound <= value if inclusive else bound < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def partition_into_ordered_runs(docs: DataFrame, run_docs: int) -> DataFrame:
    """Range-partition the corpus into equal-sized, numbered runs in ascending id order, nulls last.

    Returns the columns ``run``, ``doc_id`` and ``text``. Each run is sorted within a single partition and has
    ``run_docs`` documents, or more if the number of runs would exceed ``MAX_RUNS``. Boundaries come from exact ranks,
    so unlike sampled ranges they are deterministic. An id with enough duplicates to fill several runs is distributed
    across them.
    """
    if run_docs < 1:
        raise ValueError("a run needs at least one document")
    docs = alias_passthrough_columns(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sort_key = F.coalesce("doc_id", F.lit(2**63 - 1))
    bounds = _run_bounds(docs, sort_key, run_docs)
    run_ranges_df = docs.withColumns(
        {
            "before": _bisect(bounds, sort_key, False),
            "last": _bisect(bounds, sort_key, True),
        }
    )
    run_expr = "if(last - before > 1, last - int(pmod(xxhash64(text, spark_partition_id()), last - before)), last) AS run"
    num_partitions = min(
        len(bounds) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        run_ranges_df.selectExpr(run_expr, "doc_id", "text")
        .repartitionById(num_partitions, "run")
        .sortWithinPartitions("run", F.asc_nulls_last("doc_id"), "text")
    )
