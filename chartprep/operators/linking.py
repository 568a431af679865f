"""Find groups of patient ids that are linked through shared admissions.

The groups are the connected components of a graph, computed with the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and even a
long chain converges in a few iterations. Each row of ``links`` is an edge between a ``high`` and a ``low`` id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.operators.joins import join_lookup
from chartprep.sources.scratch import RollingCheckpoint, materialize


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if it has one."""
    joined = join_lookup(
        links, _find_min_neighbours(links), F.expr("low = node"), "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = join_lookup(links, _find_min_neighbours(links), F.expr("high = node"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_flat(links: DataFrame) -> bool:
    """Return whether every node is either the root of its component or has a single edge, to that root."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return one edge from each non-root node (``high``) to the smallest id in its component (``low``)."""
    checkpoint = RollingCheckpoint()
    links = checkpoint.advance(links.distinct())
    while not _is_flat(links):
        links = checkpoint.advance(_small_star(_large_star(links)))
    return links


def find_linked_patient_groups(pairs: DataFrame) -> DataFrame:
    """Return each patient's group id (smallest member id) and group size from ``subject_id`` and ``hadm_id`` pairs.

    Patients are in the same group if a chain of shared admissions connects them. Triggers two jobs per iteration.
    """
    pairs = materialize(
        pairs.select("subject_id", "hadm_id")
        .filter("subject_id IS NOT NULL")
        .distinct()
    )
    shared = (
        pairs.groupBy("hadm_id")
        .agg(F.min("subject_id").alias("low"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    links = (
        join_lookup(pairs, shared, "hadm_id")
        .selectExpr("subject_id AS high", "low")
        .filter("high > low")
    )
    links = find_connected_components(links)

    members = (
        pairs.select("subject_id")
        .distinct()
        .join(links, F.expr("subject_id = high"), "left")
    )
    group_sizes = links.groupBy(F.col("low").alias("group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    patient_groups = members.selectExpr(
        "subject_id", "coalesce(low, subject_id) AS group_id"
    )
    return join_lookup(patient_groups, group_sizes, "group_id", "left").selectExpr(
        "subject_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
