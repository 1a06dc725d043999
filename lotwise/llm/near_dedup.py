"""Near-duplicate detection using similarity sketches, LSH banding, and exact verification on full shingle sets.

Documents with identical shingle sets collapse into one graph *node*. Nodes whose sketches match on a band share
an LSH *bucket*. Every candidate pair in a bucket is either compared or already known to be connected, but pairs
are never materialized. Instead, texts are shuffled into bounded-size comparison blocks (*cells*), which emit
only the edges that merge components.

1. Each node is assigned to a *leader*, the node with the most bucket collisions in any of its buckets. Nodes
   with the same leader form a *cluster*, which either fits in one cell or is split into *slices* with the leader
   replicated to each. This connects a group of duplicates of any size in linear time.
2. The nodes of a cluster that need no further comparison with each other form one *subcluster* (the ``party``
   column), and the rest form another. Subclusters that still share a bucket are compared slice by slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    attach_results,
    build_keyed_batch,
    select_keyed_texts,
    map_text_batches,
    row_key_columns,
    to_single_batch,
)
from lotwise.llm.ragged import Ragged, matrix_to_list_array
from lotwise.llm.similarity_sketch import JaccardSimilarity
from lotwise.operators.graph import connected_components
from lotwise.operators.grouping import HotKeys, lookup, salted_lookup, top_k
from lotwise.sources.storage import (
    broadcast_if_small,
    hash_repartition,
    materialize,
    materialize_with_count,
    broadcast_if_small_with_count,
)

# Target number of shingles per slice. Each cell holds one or two slices.
SLICE_SHINGLES = 2**18
# Approximate maximum nodes per slice, regardless of set size. The minimum capacity is about two nodes.
_SLICE_NODES = 1024
# If each text would be replicated to more cells than this, it is cheaper to prune unmatchable texts first.
_MAX_CELLS_UNFILTERED = 4
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SLICE_PAIR_COLUMNS = ("low", "high")


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. A text that is null or has no words has an empty
    shingle set and matches nothing. ``component_id`` is null only if every id in the component is null. Rows
    that share an id are matched on text only, and duplicate rows get identical results. ``slice_shingles``
    does not affect the result.
    """
    groups = _find_duplicate_groups(docs, similarity, slice_shingles)
    annotated = attach_results(
        docs, groups.select(*ROW_KEY, "n_shingles", "component_id").distinct()
    )
    return annotated.withColumn(
        "kept", F.equal_null(F.col("doc_id").cast("bigint"), F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each group's row with the smallest ``doc_id``, unchanged and only once even if it is duplicated."""
    groups = _find_duplicate_groups(docs, similarity, slice_shingles)
    is_canonical = F.equal_null("doc_id", "component_id") & (
        F.col("text_hash") == F.col("first_hash")
    )
    decisions = groups.groupBy(*ROW_KEY).agg(
        F.bool_and(is_canonical).alias("stays"), F.count("*").alias("copies")
    )
    duplicate_keys = broadcast_if_small(
        decisions.filter(~F.col("stays") | (F.col("copies") > 1)).drop("copies")
    )

    rows = docs.select(*row_key_columns(), F.struct("*").alias("row"))
    unique_rows = lookup(
        rows, duplicate_keys, ROW_KEY, "left_anti", null_safe=True
    ).select("row.*")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_rows
    repeated_rows = lookup(
        rows, duplicate_keys.filter("stays"), ROW_KEY, "left_semi", null_safe=True
    )
    return unique_rows.union(
        top_k(repeated_rows, ROW_KEY, [F.to_json("row")], 1).select("row.*")
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity, slice_shingles: int
) -> DataFrame:
    """Return each row's key, ``n_shingles``, and its group's canonical row key (``component_id``, ``first_hash``)."""
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy(
        *_DIGEST_COLUMNS, "n_shingles"
    )
    buckets = F.first("buckets").alias("buckets")
    nodes = by_digest.agg(
        F.min(sort_key).alias("first"), buckets, F.count("*").alias("count")
    )
    # Node ids depend on row order, so materialize them before any downstream use.
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    components = _find_components(
        _EdgeFinder(texts, similarity, slice_shingles).links(nodes)
    )
    nodes = lookup(
        nodes.select("node", *_DIGEST_COLUMNS, "first", "count"),
        broadcast_if_small(components),
        ["node"],
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    canonical_rows = nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("count").alias("count")
    )
    canonical_rows = broadcast_if_small(canonical_rows.filter(F.col("count") > 1))
    grouped = HotKeys(canonical_rows.drop("first")).lookup(
        nodes.drop("first"), canonical_rows.drop("count"), "inner"
    )
    grouped = broadcast_if_small(grouped.select(*_DIGEST_COLUMNS, "count", "first"))

    rows = HotKeys(grouped.drop("first")).lookup(sketches.drop("buckets"), grouped)
    canonical = F.coalesce("first", sort_key)
    return rows.select(
        *ROW_KEY,
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        canonical.text_hash.alias("first_hash"),
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge.

    Cells emit their edges as star graphs, so a large group has a hub that would be a hot key in every iteration
    of connected components. Each node is therefore contracted into one hub, and the algorithm runs only on the
    few edges between hubs.
    """
    star_edges = materialize(
        edges.select(
            F.explode(F.array("node", "other")).alias("node"), "other"
        ).distinct()
    )
    hubs = star_edges.groupBy("node").agg(F.min("other").alias("hub"))
    hub_edges = lookup(star_edges, hubs, ["node"]).select(
        F.col("hub").alias("node"), "other"
    )
    assignments = salted_lookup(
        hubs, connected_components(hub_edges).withColumnRenamed("node", "hub"), ["hub"]
    )
    return assignments.select("node", F.coalesce("component", "hub").alias("component"))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    similarity.band_count()

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = similarity.sets(batch["text"])
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets.lists())), np.int64
            )
            digest_columns = dict(zip(_DIGEST_COLUMNS, (digests[::2], digests[1::2])))
            yield build_keyed_batch(
                batch,
                n_shingles=sets.lengths(),
                **digest_columns,
                buckets=matrix_to_list_array(similarity.buckets(sets)),
            )

    schema = f"{ROW_KEY_SCHEMA}, n_shingles bigint, digest_high bigint, digest_low bigint, buckets array<bigint>"
    return map_text_batches(texts, sketch_batches, schema)


class _EdgeFinder:
    """Finds a subset of edges with the same connected components as the full similarity graph."""

    def __init__(
        self, texts: DataFrame, similarity: JaccardSimilarity, slice_shingles: int
    ) -> None:
        self.texts = texts
        self.similarity = similarity
        # Fraction of a slice's capacity that one node uses.
        self.load = F.least(
            F.greatest(F.col("n_shingles") / slice_shingles, F.lit(1 / _SLICE_NODES)),
            F.lit(0.5),
        )

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return the edges as ``(node, other)``."""
        entries = nodes.select(
            "node", "first.doc_id", "first.text_hash", "n_shingles", _explode_buckets()
        )
        bucket_sizes = broadcast_if_small(
            entries.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        hot_buckets = HotKeys(bucket_sizes)
        candidates = self._with_leaders(
            hot_buckets.lookup(entries, bucket_sizes, "inner"), hot_buckets
        )
        candidates = materialize(self._with_texts(candidates))

        clusters = candidates.groupBy("leader").agg(
            F.ceil(F.sum(self.load)).alias("slices")
        )
        candidates = lookup(
            candidates,
            broadcast_if_small(clusters.filter(F.col("slices") > 1)),
            ["leader"],
        )
        cluster_edges = broadcast_if_small(
            self._compare(self._seats_by_leader(candidates), candidates)
        )

        label = F.coalesce("other", "node")
        is_resolved = F.col("slices").isNull() | (label == F.col("leader"))
        state_columns = {
            "label": label,
            "settled": is_resolved,
            "party": F.col("leader") * 2 + is_resolved.cast("int"),
        }
        members = lookup(candidates, cluster_edges, ["node"]).withColumns(state_columns)
        comparisons, comparison_count = materialize_with_count(
            self._meetings(members, hot_buckets), F.count("*")
        )
        if not comparison_count:
            return cluster_edges
        return cluster_edges.unionByName(
            self._compare(self._seats_by_meeting(comparisons, candidates), candidates)
        )

    def _with_leaders(self, entries: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        """Return the nodes that share a bucket, with their shared ``buckets`` and assigned ``leader``."""
        by_node = entries.groupBy("node", *ROW_KEY, "n_shingles")
        nodes = materialize(
            by_node.agg(
                F.collect_list("bucket").alias("buckets"),
                F.sum("count").alias("contacts"),
            )
        )
        entries = nodes.select("node", "contacts", _explode_buckets())
        bucket_leaders = entries.groupBy("bucket").agg(
            F.max(F.struct("contacts", "node")).alias("best")
        )
        leader_options = hot_buckets.lookup(
            entries.drop("contacts"), broadcast_if_small(bucket_leaders)
        )
        return nodes.join(
            leader_options.groupBy("node")
            .agg(F.max("best")["node"].alias("leader"))
            .hint("merge"),
            "node",
        )

    def _with_texts(self, candidates: DataFrame) -> DataFrame:
        joined = lookup(
            self.texts, broadcast_if_small(candidates), ROW_KEY, "inner", null_safe=True
        )
        return top_k(joined.drop(*ROW_KEY), ["node"], ["leader"], 1).drop("seq")

    def _seats_by_leader(self, candidates: DataFrame) -> DataFrame:
        """Return ``(cell, node, label, leads)``, assigning each node to one cluster slice and the leader to all."""
        cell = F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.col("slices"))).alias(
            "cell"
        )
        assignments = candidates.select(
            cell, "leader", F.explode(F.array("node", "leader")).alias("node")
        ).distinct()
        return assignments.select(
            "cell",
            "node",
            F.col("node").alias("label"),
            (assignments.node == assignments.leader).alias("leads"),
        )

    def _meetings(self, members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        """Return a row for each node and subcluster pair ``(low, high)`` in which it still needs comparing."""
        entries = members.select(
            "node", "n_shingles", "label", "party", "settled", _explode_buckets()
        )
        bucket_subclusters = entries.select(
            "bucket", F.col("party").alias("rival")
        ).distinct()
        comparisons = hot_buckets.lookup(
            entries, broadcast_if_small(bucket_subclusters), "inner"
        )
        comparisons = comparisons.filter(
            (F.col("party") != F.col("rival")) | ~F.col("settled")
        )
        pair_key = F.least("party", "rival").alias("low"), F.greatest(
            "party", "rival"
        ).alias("high")
        return comparisons.select(
            "node", "n_shingles", "label", "party", *pair_key
        ).distinct()

    def _seats_by_meeting(
        self, comparisons: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return ``(cell, node, label, leads)`` covering the cross product of slices for each subcluster pair."""
        slice_counts, oversized_count = self._grids(comparisons)
        large_pairs = slice_counts.filter(
            F.least("low_slices", "high_slices") > _MAX_CELLS_UNFILTERED
        )
        if oversized_count and not large_pairs.isEmpty():
            filtered = self._hopeful(
                lookup(comparisons, large_pairs, _SLICE_PAIR_COLUMNS, "left_semi"),
                candidates,
            )
            comparisons = materialize(
                lookup(
                    comparisons, large_pairs, _SLICE_PAIR_COLUMNS, "left_anti"
                ).unionByName(filtered)
            )
            slice_counts, _ = self._grids(comparisons)

        is_low = F.col("party") == F.col("low")
        sides = [
            F.struct(
                F.col(side).alias("party"), F.col(f"{side}_slices").alias("slices")
            )
            for side in _SLICE_PAIR_COLUMNS
        ]
        own = F.when(is_low, sides[0]).otherwise(sides[1])
        other = F.when(is_low, sides[1]).otherwise(sides[0])
        assignments = lookup(comparisons, slice_counts, _SLICE_PAIR_COLUMNS).fillna(
            1, ["low_slices", "high_slices"]
        )
        assignments = assignments.withColumn(
            "rival_slice", F.explode(F.sequence(F.lit(0), other.slices - 1))
        )
        slice_keys = F.xxhash64(
            own.party, F.pmod(F.xxhash64("node"), own.slices)
        ), F.xxhash64(other.party, "rival_slice")
        cell = F.xxhash64(F.least(*slice_keys), F.greatest(*slice_keys))
        return assignments.select(
            cell.alias("cell"), "node", "label", F.lit(False).alias("leads")
        )

    def _grids(self, comparisons: DataFrame) -> tuple[DataFrame, int]:
        """Return per-side slice counts for subcluster pairs that exceed one cell, and the number of such pairs."""
        loads = {
            side: F.sum(F.when(F.col("party") == F.col(side), self.load))
            for side in _SLICE_PAIR_COLUMNS
        }
        slice_counts = (
            F.coalesce(F.ceil(load), F.lit(1)).alias(f"{side}_slices")
            for side, load in loads.items()
        )
        return broadcast_if_small_with_count(
            comparisons.groupBy(*_SLICE_PAIR_COLUMNS)
            .agg(*slice_counts)
            .filter("low_slices > 1 OR high_slices > 1")
        )

    def _hopeful(self, comparisons: DataFrame, candidates: DataFrame) -> DataFrame:
        """Keep rows whose node shares enough shingles with other components to possibly reach the threshold.

        Texts that share only a long passage collide in the same buckets. This prunes them in linear time.
        """
        similarity = self.similarity

        def explode_shingles(batches: Batches) -> Batches:
            for batch in batches:
                sets = similarity.sets(batch["text"])
                parent_rows = batch.select(["node", "label"]).take(sets.owners())
                yield parent_rows.append_column(
                    "shingle", pa.array(sets.values.view(np.int64))
                )

        node_labels = broadcast_if_small(comparisons.select("node", "label").distinct())
        texts = lookup(
            candidates.select("node", "text"), node_labels, ["node"], "inner"
        )
        node_shingles = map_text_batches(
            texts, explode_shingles, "node bigint, label bigint, shingle bigint"
        )
        is_shared = (F.min("label") != F.max("label")).alias("is_shared")
        shared = (
            node_shingles.groupBy("shingle")
            .agg(is_shared, F.count("*").alias("count"))
            .filter("is_shared")
        )
        shared = broadcast_if_small(shared.drop("is_shared"))
        shared_counts = (
            HotKeys(shared)
            .lookup(node_shingles, shared, "left_semi")
            .groupBy("node")
            .count()
        )
        with_counts = lookup(
            comparisons, shared_counts.hint("merge"), ["node"], "inner"
        )
        return with_counts.filter(
            100 * F.col("count") >= similarity.percent * F.col("n_shingles")
        ).drop("count")

    def _compare(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``(node, other)`` for each label merged into another within a cell. A leader keeps its label."""
        similarity = self.similarity

        def compare_cell(cell: pa.Table) -> pa.Table:
            rows = to_single_batch(cell.sort_by([("leads", "descending")]))
            labels = rows["label"].dictionary_encode()
            old_codes = labels.indices.to_numpy()
            new_codes = similarity.merge_linked(
                similarity.sets(rows["text"]),
                Ragged.of_lists(rows["buckets"]),
                old_codes,
            )
            is_changed = old_codes != new_codes
            label_values = labels.dictionary.to_numpy()
            return pa.table(
                {
                    "node": label_values[old_codes[is_changed]],
                    "other": label_values[new_codes[is_changed]],
                }
            )

        cell_rows = lookup(
            candidates.select("node", "buckets", "text"),
            broadcast_if_small(assignments),
            ["node"],
            "inner",
        )
        return (
            hash_repartition(cell_rows, "cell")
            .groupBy("cell")
            .applyInArrow(compare_cell, "node bigint, other bigint")
        )


def _explode_buckets() -> Column:
    return F.explode("buckets").alias("bucket")
