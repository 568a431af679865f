"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The traversal expands each node pair into its child pairs, adds one error when the two nodes take different branches,
and prunes pairs that exceed the error budget. Pairs that reach the leaves become links.

Allowing the full budget near the root would pair almost every node with every other, so the limit grows with depth.
The bits are split into ``budget + 1`` blocks: no errors are allowed in the first, one by the end of the second, and so
on. Every pair within the budget meets these limits for some cyclic rotation of the blocks (Qin and Xiao, "Pigeonring",
2018), so one trie per rotation finds every link.

Spark traverses the top levels of the tries. Each row is a fingerprint under one node of a pair, and ``flips`` is the
XOR of the paths to the two nodes. Once a pair has few enough rows, a single task traverses it down to the leaves.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.batches import map_batches
from chartprep.sources.scratch import materialize

_BITS = 64
_LEVELS_PER_PASS = 4
_FRONTIER = 2**15
_PAIR = ["rotation", "flips", "lower_node"]
_LINKS = pa.schema([("high", pa.int64()), ("low", pa.int64())])


def _rotations(budget: int) -> list[int]:
    """Return the starting bit offset of each block."""
    return [-(-block * _BITS // (budget + 1)) for block in range(budget + 1)]


def _error_budgets(budget: int) -> list[int]:
    """Return the maximum number of errors a pair may have after each level, across all rotations."""
    return [
        max(
            (offset + level) * (budget + 1) // _BITS - block
            for block, offset in enumerate(_rotations(budget))
        )
        for level in range(_BITS)
    ]


class _UnionFind:
    """A union-find forest over the sorted keys."""

    def __init__(self, size: int):
        self.roots = np.arange(size)
        self._streaks = np.arange(size)

    def link(self, links: np.ndarray) -> None:
        while (
            root_pairs := self.roots[
                links[:, self.roots[links[0]] != self.roots[links[1]]]
            ]
        ).size:
            np.minimum.at(self.roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
            self._streaks = np.cumsum(np.diff(self.roots, prepend=0) != 0)

    def connects_all(self, pairs: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether all keys under both nodes are already in the same component."""
        is_single_run = (
            self._streaks[pairs[[0, 2]]] == self._streaks[pairs[[1, 3]] - 1]
        ).all(axis=0)
        return is_single_run & (self.roots[pairs[0]] == self.roots[pairs[2]])


def _walk_to_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, allowances: list[int]
) -> _UnionFind:
    """Traverse node pairs depth-first in bounded chunks and link those that reach the leaves.

    A node is a range of the sorted keys, and each column of ``pairs`` holds two ranges and their accumulated error
    count. The closest pairs are visited first, so dense clusters are connected early and their other pairs pruned.
    """
    adjacent_xor = keys[1:] ^ keys[:-1]
    split_points = {
        level: np.append(
            np.flatnonzero(adjacent_xor >> (_BITS - 1 - level) == 1) + 1, len(keys)
        )
        for level in range(depth, _BITS)
    }

    def get_child_ranges(level: int, start: np.ndarray, stop: np.ndarray) -> tuple:
        split_point = split_points[level][
            np.searchsorted(split_points[level], start, "right")
        ]
        middle = np.where(
            keys[start] >> (_BITS - 1 - level) & 1, start, np.minimum(split_point, stop)
        )
        return (start, middle), (middle, stop)

    forest = _UnionFind(len(keys))
    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        if level == _BITS:
            forest.link(pairs[[0, 2]])
            continue
        pairs = pairs[:, ~forest.connects_all(pairs)]
        left, right = get_child_ranges(level, *pairs[:2]), get_child_ranges(
            level, *pairs[2:4]
        )
        pairs = np.hstack(
            [
                np.array([*left[a], *right[b], pairs[4] + (a != b)])
                for a in (0, 1)
                for b in (0, 1)
            ]
        )
        left_start, left_stop, right_start, right_stop, errors = pairs
        is_nonempty = (left_start < left_stop) & (right_start < right_stop)
        is_mirrored = right_start < left_start
        pairs = pairs[:, is_nonempty & ~is_mirrored & (errors <= allowances[level])]
        if pairs.shape[1] > _FRONTIER:
            pairs = pairs[:, np.argsort(-pairs[4].astype(np.int8), kind="stable")]
        chunks = np.array_split(pairs, pairs.shape[1] // _FRONTIER + 1, axis=1)
        stack += [(level + 1, chunk) for chunk in chunks if chunk.size]
    return forest


def _pair_starts(rows: np.ndarray) -> np.ndarray:
    pair_keys = rows[: len(_PAIR)]
    return np.append(
        0, np.flatnonzero((pair_keys[:, 1:] != pair_keys[:, :-1]).any(axis=0)) + 1
    )


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the batches as arrays of columns, regrouped so that no node pair spans two batches."""
    buffer = []
    for batch in batches:
        rows = np.array([column.to_numpy() for column in batch.columns], np.int64)
        if last_pair_start := _pair_starts(rows)[-1]:
            yield np.hstack([*buffer, rows[:, :last_pair_start]])
            buffer = []
        buffer.append(rows[:, last_pair_start:])
    if buffer:
        yield np.hstack(buffer)


def _walk_partition(
    depth: int, allowances: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the links found, so that a dense cluster produces only one row per member."""
    for rows in _rebatch_by_node_pair(batches):
        _, flips, lower_node, node, keys, fingerprints = rows
        start = _pair_starts(rows)
        stop = np.append(start[1:], len(keys))
        middle = start + np.add.reduceat(node == lower_node, start, dtype=np.int64)
        errors = np.bitwise_count(flips[start].view(np.uint64))
        pairs = np.array([start, middle, np.where(errors, middle, start), stop, errors])
        pairs = pairs[:, (start < middle) & (pairs[2] < stop)]
        roots = _walk_to_leaves(keys.view(np.uint64), pairs, depth, allowances).roots
        endpoints = np.array([fingerprints, fingerprints[roots]])[
            :, roots != np.arange(len(keys))
        ]
        yield pa.record_batch([endpoints.max(axis=0), endpoints.min(axis=0)], _LINKS)


def _link_within_partitions(
    df: DataFrame, depth: int, allowances: list[int]
) -> DataFrame:
    columns = [*_PAIR, "node", "key"]
    ordered = df.repartition(*_PAIR).sortWithinPartitions(*columns)
    ordered = ordered.selectExpr(
        *columns,
        f"shiftrightunsigned(key, rotation) | shiftleft(key, {_BITS} - rotation)",
    )
    return map_batches(
        ordered.toDF(*columns, "fingerprint"),
        partial(_walk_partition, depth, allowances),
        _LINKS,
    )


def _descend(df: DataFrame, levels: int, max_errors: int) -> DataFrame:
    """Explode each row into the node pairs ``levels`` deeper that contain it and have at most ``max_errors`` errors."""
    exploded = df.selectExpr("*", f"explode(sequence(0, {2**levels - 1})) AS turns")
    descendants = exploded.selectExpr(
        "rotation", "key", f"shiftleft(flips, {levels}) | turns AS flips"
    )
    return descendants.filter(F.bit_count("flips") <= max_errors)


def find_hamming_links(
    fingerprints: DataFrame, budget: int, max_pair_rows: int = 2**20
) -> DataFrame:
    """Return links (``high``, ``low``) that span the connected components at Hamming distance ``budget`` or less.

    The ``fingerprint`` values must be distinct. No task processes a node pair with more than ``max_pair_rows`` rows.
    """
    if not 0 <= budget < _BITS or max_pair_rows < 2:
        raise ValueError(
            "the budget must be from 0 to 63 bits, and a task must take two rows at least"
        )
    allowances = _error_budgets(budget)
    depth = allowances.count(0)
    df = fingerprints.select(
        "fingerprint", F.explode(F.lit(_rotations(budget))).alias("rotation")
    ).selectExpr(
        "rotation",
        f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {_BITS} - rotation) AS key",
        "0L AS flips",
    )
    links = []
    while True:
        df = df.withColumn("node", F.shiftrightunsigned("key", _BITS - depth))
        df = df.withColumn("lower_node", F.expr("least(node, node ^ flips)"))
        pair_sizes = df.groupBy(*_PAIR).agg(
            F.expr("count(*) AS size"), F.expr("min(node) < max(node) AS has_both")
        )
        oversized_pairs = materialize(pair_sizes.filter(F.col("size") > max_pair_rows))
        if oversized_pairs.isEmpty():
            return reduce(
                DataFrame.union, links, _link_within_partitions(df, depth, allowances)
            )
        links.append(
            _link_within_partitions(
                df.join(oversized_pairs, _PAIR, "left_anti"), depth, allowances
            )
        )
        levels = min(_LEVELS_PER_PASS, _BITS - depth)
        depth += levels
        df = df.join(
            oversized_pairs.filter("flips = 0 OR has_both"), _PAIR, "left_semi"
        )
        df = materialize(_descend(df, levels, allowances[depth - 1]))
