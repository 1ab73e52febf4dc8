"""Connected components of an undirected graph held as an edge DataFrame.

Alternates large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): each step hangs nodes on smaller
neighbours until every component is a star around its smallest node. The
number of rounds grows with the logarithm of the graph, long chains included,
and no round holds more edges than the graph plus its nodes. Each round is
written to the checkpoint folder and the one before it removed, so lineage
never grows and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage, drop_lineage


def star_edges(memberships: DataFrame, group_cols: list[str], node_col: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest node.

    A group of n members gives n - 1 edges instead of n(n - 1)/2 pairs.
    """
    m = memberships.select(*group_cols, F.col(node_col).alias("dst")).distinct()
    hubs = m.groupBy(*group_cols).agg(F.min("dst").alias("src"))
    return m.join(hubs, group_cols).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (smallest node id of its component) for nodes with an edge."""
    current = cut_lineage(_downward(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), "edges")
    state = _fingerprint(current)
    while True:
        following = cut_lineage(_small_star(_large_star(current)), "edges")
        before, state = state, _fingerprint(following)
        drop_lineage(current)
        current = following
        if state == before:
            break
    # Every edge now leads from a node to the root of its component.
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct edges with the larger node first, without loops and nulls."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour, or on itself if it is smaller."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    return (
        edges.join(least, F.col("b") == F.col("hub"))
        .select("a", F.least("b", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("hub")).where(F.col("b") != F.col("least"))
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select(F.col("hub").alias("a"), F.col("least").alias("b")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_sizes(components: DataFrame) -> DataFrame:
    """node, component, component_size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("node", "component", "component_size")
