"""Upserts for tables stored as plain Parquet."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.sources.files import literal, size
from chartprep.sources.store import (
    TableVersion,
    get_current_version,
    allocate_next_version,
    require_version,
    write_rows,
    write_table,
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, into which batches are merged exactly once.

    ``combine`` reduces rows to one per key and preserves their columns. It must be associative and commutative, like
    a sum or a top-1 selection, so that the result does not depend on how rows are split across calls.

    Rewriting a large table for every small batch would dominate the cost. Instead, each batch is stored as its own
    layer, two layers are compacted when they contain the same number of batches, and ``read`` merges the remaining
    layers. After n batches, the number of layers and the number of writes per row are both at most log2(n) + 1.
    """

    path: str
    combine: Callable[[DataFrame], DataFrame]

    def deliveries(self, spark: SparkSession) -> list[str]:
        """Return the retained IDs of merged batches, oldest first."""
        version = get_current_version(spark, self.path)
        return version.details["deliveries"] if version else []

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``."""
        version = require_version(spark, self.path)
        layers = _get_layer_batch_counts(version)
        rows = _scan(spark, version, layers)
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return (self.combine(rows) if len(layers) > 1 else rows).select(
            *version.schema.names
        )

    def upsert(
        self, rows: DataFrame, delivery: str, remember: int | None = None
    ) -> None:
        """Merge ``rows`` by key, unless the batch ID ``delivery`` has already been merged.

        ``remember`` limits how many recent batch IDs are retained, for producers that only replay recent batches.
        """
        spark = rows.sparkSession
        version = get_current_version(spark, self.path)
        merged_batch_ids = version.details["deliveries"] if version else []
        if delivery in merged_batch_ids:
            return
        layers = _get_layer_batch_counts(version) if version else {}
        batch_count, layers_to_compact = 1, []
        while layers and list(layers.values())[-1] <= batch_count:
            layer_name, layer_batch_count = layers.popitem()
            layers_to_compact.append(layer_name)
            batch_count += layer_batch_count
        if layers_to_compact:
            rows = _scan(spark, version, layers_to_compact).unionByName(rows)
        batch_ids = [*merged_batch_ids, delivery]
        details = {
            "deliveries": batch_ids[-remember:] if remember else batch_ids,
            "size": batch_count,
            "builds_on": layers,
        }
        write_table(self.combine(rows), self.path, details=details)

    def compact(self, spark: SparkSession) -> None:
        """Compact all layers into one that any Parquet reader can use directly."""
        version = require_version(spark, self.path)
        layers = _get_layer_batch_counts(version)
        if len(layers) > 1:
            details = {**version.details, "size": sum(layers.values()), "builds_on": {}}
            write_table(self.read(spark), self.path, details=details)


def _get_layer_batch_counts(version: TableVersion) -> dict[str, int]:
    """Map each layer's version name to its batch count, oldest first."""
    return {**version.details["builds_on"], version.name: version.details["size"]}


def _scan(
    spark: SparkSession, version: TableVersion, layer_names: Iterable[str]
) -> DataFrame:
    folders = [replace(version, name=name).folder() for name in layer_names]
    return spark.read.schema(version.schema).parquet(*map(literal, folders))


def compute_content_digest(tables: Iterable[DataFrame]) -> str:
    """Compute an order-independent hash of all rows, including duplicates, as a batch ID. Triggers a Spark job."""
    hashes = [
        rows.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash"))
        for rows in tables
    ]
    return str(
        reduce(DataFrame.union, hashes)
        .selectExpr("sum(CAST(hash AS DECIMAL(20)))")
        .first()[0]
    )


def stage_replacement(
    current: TableVersion, keys: DataFrame, rows: DataFrame, details: Mapping
) -> TableVersion:
    """Stage the version after ``current``, replacing all records for the distinct ``keys`` with ``rows``.

    This covers inserts, updates and deletes. A Parquet-only table is written as a patch containing the keys changed
    since the last full snapshot and their rows. Once the cumulative patch size reaches the snapshot size, the table is
    rewritten in full. Tables read by external tools are always rewritten, since those tools cannot apply patches.
    ``details`` are merged into those of the current version.
    """
    spark = rows.sparkSession
    rows = rows.to(current.schema)
    details = {**current.details, **details, "origin": current.origin}
    base = replace(current, name=current.base or current.name)
    patch_bytes = (
        current.details["patch_bytes"] + size(spark, current.root)
        if current.base
        else 0
    )
    is_internal = list(current.formats) == ["parquet"] and not any(
        name.startswith("parquet") for name in current.exports
    )
    if not is_internal or patch_bytes >= size(spark, base.root):
        snapshot = allocate_next_version(
            spark, replace(current, base=None, details=details)
        )
        return write_rows(
            rows.unionByName(current.read(spark).join(keys, keys.columns, "left_anti")),
            snapshot,
        )

    patch = allocate_next_version(
        spark,
        replace(
            current, base=base.name, details={**details, "patch_bytes": patch_bytes}
        ),
    )
    if current.base:
        rows = rows.unionByName(
            current.own_rows(spark).join(keys, keys.columns, "left_anti")
        )
        keys = keys.union(spark.read.parquet(literal(current.patched_keys))).distinct()
    keys.write.parquet(patch.patched_keys)
    return write_rows(rows, patch)
