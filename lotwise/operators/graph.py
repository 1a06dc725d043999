"""Graph traversal by pointer jumping, using a number of joins logarithmic in the longest path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.grouping import lookup
from lotwise.sources.storage import materialize, materialize_with_count

# Joins per materialized pass. Each pass multiplies the distance traversed by this number plus one.
JUMPS_PER_PASS = 3


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``(node, root, depth)`` by pointer jumping.

    A root is a parent with no link of its own. ``root`` and ``depth`` are null for nodes that are in a cycle
    or lead into one. Each jump replaces a node's pointer with its ancestor's. A pass always resolves the
    shallowest unresolved node of a tree, so once a pass makes no progress, only cycles remain.
    """
    is_resolved = F.col("done")
    pointers = parent_links.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("done"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        previous_count = unresolved_count
        advanced = pointers.filter(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            advanced = _jump_pointers(advanced, pointers)
        pointers, unresolved_count = materialize_with_count(
            pointers.filter(is_resolved).unionByName(advanced), F.count_if(~is_resolved)
        )
        if unresolved_count == previous_count:
            break
    return pointers.select(
        "node",
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("root", "depth")),
    )


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    ancestors = all_pointers.select(
        F.col("node").alias("root"), F.struct("root", "depth", "done").alias("onward")
    )
    return lookup(pointers, ancestors, ["root"]).select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.done", F.lit(True)).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(node, other)``.

    Each component is labelled with its smallest node, which has no output row. Each pass links nodes to their
    smallest neighbour and contracts the resulting trees to their roots, then repeats on the edges between
    trees. The number of nodes that still have an edge at least halves every two passes.
    """
    edges, edge_count = _canonicalize_edges(edges)
    components = edges.select("node", F.col("other").alias("component")).limit(0)
    while edge_count:
        parent_links = materialize(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        roots = find_roots(parent_links).select("node", "root")
        new_labels = roots.withColumnRenamed("root", "component")
        components = _replace_with_roots(components, "component", roots).unionByName(
            new_labels
        )
        edges, edge_count = _canonicalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "node", roots), "other", roots
            )
        )
        if edge_count:
            components = materialize(components)
    return components


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, oriented from larger to smaller node and without self-loops, and their count."""
    without_self_loops = edges.filter(F.col("node") != F.col("other"))
    directed = without_self_loops.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialize_with_count(directed.distinct(), F.count("*"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
