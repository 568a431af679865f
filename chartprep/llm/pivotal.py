"""Round chances to 0 or 1 at random, so that each keeps its expectation and their weighted sum hardly moves.

This is the pivotal method (Deville and Tillé, "Unequal Probability Sampling Without Replacement Through a Splitting
Method", 1998), with weights. The mass of a row is its chance times its size. Two undecided rows pair up, and mass moves
from one to the other until one of them is empty or full. The direction is drawn so that neither gains on average. The
row that is still undecided, the residual, goes on to pair with the next.

Pairs may be formed in any order, so a group is dealt out over the leaves of a tree, each node hands one residual to its
parent, and only the residual of the root is rounded by itself. A group thus misses its mass by less than the size of
one row. So that this is a small row, a leaf goes from its largest row to its smallest, and a residual that dwarfs the
next row first pairs with all the remaining rows taken as one. Where the last residual is still larger than its group
can afford to miss by, it keeps its chance, and the caller can take that share of it.
"""

import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chartprep.llm.batches import map_batches
from chartprep.operators.reshaping import union_all
from chartprep.sources.scratch import materialize

_UNDECIDED = "chance > 0 AND chance < 1"
_ROWS_PER_BATCH = 10_000


def pivotal_step(
    chances: tuple[float, float], sizes: tuple[int, int], draw: float
) -> tuple[float, float]:
    """The chances of a pair after one pivotal step, given a uniform draw. At least one is exactly 0 or 1."""
    first, second = sizes
    mass = chances[0] * first + chances[1] * second
    to_first = (
        (1.0, min((mass - first) / second, 1.0))
        if mass >= first
        else (mass / first, 0.0)
    )
    to_second = (
        (min((mass - second) / first, 1.0), 1.0)
        if mass >= second
        else (0.0, mass / second)
    )
    return (
        to_first
        if draw * (to_first[0] - to_second[0]) < chances[0] - to_second[0]
        else to_second
    )


def round_node(
    rows: Iterable[dict], draws: random.Random, is_leaf: bool
) -> Iterator[dict]:
    """The rows of one node, largest first, with all decided but a residual; at a root, that too if it fits the slack.

    A row has ``chance``, ``size``, ``slack``, ``remaining`` (its size and all after it) and ``nodes`` (how many its
    level has). The rows of a leaf start with one chance, so they can take on mass together.
    """
    residual, common_chance = None, None
    for row in rows:
        if common_chance is not None:
            row["chance"] = common_chance
        if is_leaf and residual and residual["size"] > 2 * row["size"]:
            chances = (residual["chance"], row["chance"])
            sizes = (residual["size"], row["remaining"])
            residual["chance"], common_chance = pivotal_step(
                chances, sizes, draws.random()
            )
            row["chance"] = common_chance
        if residual and 0 < residual["chance"] < 1 and 0 < row["chance"] < 1:
            chances = (residual["chance"], row["chance"])
            sizes = (residual["size"], row["size"])
            residual["chance"], row["chance"] = pivotal_step(
                chances, sizes, draws.random()
            )
        pair = filter(None, [residual, row])
        residual = None
        for member in pair:
            if 0 < member["chance"] < 1:
                residual = member
            else:
                yield member
    if residual:
        if residual["nodes"] == 1 and residual["size"] <= residual["slack"]:
            residual["chance"] = float(draws.random() < residual["chance"])
        yield residual


def _round_level(
    seed: int, level: int, schema: pa.Schema, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    rounded = (
        row
        for node, members in groupby(rows, itemgetter("group", "node"))
        for row in round_node(
            members, random.Random(repr((seed, level, node))), is_leaf=level == 0
        )
    )
    return (
        pa.RecordBatch.from_pylist(list(some), schema)
        for some in batched(rounded, _ROWS_PER_BATCH)
    )


def round_probabilities(
    rows: DataFrame, largest_group: int, seed: int, fan_in: int
) -> DataFrame:
    """The rows, with each ``chance`` rounded to 0 or 1. Runs a job for each level of the tree but the last.

    A row also has its ``size``, its ``group``, the number of ``group_rows``, and a ``key`` that tells it from others.
    The undecided rows of a group have positive sizes and one chance. No group has over ``largest_group`` rows. A
    group's ``slack`` is the mass by which it may be off; its last residual stays undecided if it is larger than that.

    A node takes about ``fan_in`` rows, which stream through it. Leaves follow a hash of the key, and a node's draws
    follow its place in the tree, so the result depends on the seed and not on partitions or lost executors.
    """
    if fan_in < 2:
        raise ValueError("a node must take at least two rows")
    decided = [rows.where(f"NOT ({_UNDECIDED})")]
    placed = rows.where(_UNDECIDED).withColumn(
        "nodes", F.ceil(F.col("group_rows") / fan_in)
    )
    placed = placed.withColumn("node", F.pmod(F.xxhash64(F.lit(seed), "key"), "nodes"))
    node = Window.partitionBy("group", "node").orderBy(
        F.desc("size"), F.xxhash64("key", F.lit(seed)), "key"
    )
    total, so_far = (
        F.sum("size").over(node.rowsBetween(Window.unboundedPreceding, last))
        for last in (Window.unboundedFollowing, Window.currentRow)
    )
    level = 0
    while True:
        lined_up = placed.withColumn("remaining", total - so_far + F.col("size"))
        lined_up = lined_up.sortWithinPartitions("group", "node", F.desc("remaining"))
        schema = to_arrow_schema(lined_up.schema)
        rounded = map_batches(
            lined_up, partial(_round_level, seed, level, schema), schema
        )
        level += 1
        if fan_in**level >= largest_group:
            return union_all(part.select(rows.columns) for part in [*decided, rounded])
        rounded = materialize(rounded)
        decided.append(rounded.where(f"NOT ({_UNDECIDED})"))
        parent = {
            "node": F.expr(f"node div {fan_in}"),
            "nodes": F.ceil(F.col("nodes") / fan_in),
        }
        placed = rounded.where(_UNDECIDED).withColumns(parent)
