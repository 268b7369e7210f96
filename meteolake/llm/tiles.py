"""Partition sets that share a signature into tiles of bounded size for comparison.

Sets connected through shared signatures form a cluster. Most clusters fit in one tile. Larger ones
are split into blocks, and each set is sent to the tiles (pairs of blocks) in which it shares a
signature. Each pair of sets belongs to at most one tile, and pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, explode, expr, lit

from meteolake import session
from meteolake.operators.components import connected_components
from meteolake.workspace import materialize, materialize_measured

# Maps rows of (``doc_id``, ``cluster``, ``block``, ``other`` block) to (``doc_id``, ``root``).
Compare = Callable[[DataFrame], DataFrame]

# Block capacity, then limits on splitting a cluster further to keep all tasks busy.
_BLOCK_SHINGLES, _BLOCK_SETS = 1 << 18, 1024
_LEAST_BLOCK_SETS, _MOST_THIN_BLOCKS = 32, 32
# A cluster that fills more blocks than this is worth a probe pass before comparing all its tiles.
_LARGE_CLUSTER_MIN_BLOCKS = 4


def _join_totals(df: DataFrame, totals_df: DataFrame, *join_keys: str) -> DataFrame:
    """Join ``df`` to an aggregate, materializing it first so Spark can split skewed join keys."""
    return df.join(materialize(totals_df, "totals"), list(join_keys))


def components(links_df: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every ``doc_id`` linked in any tile."""
    edges_df = links_df.filter("doc_id != root").select("doc_id", "root").distinct()
    return connected_components(edges_df).toDF("doc_id", "component")


def _candidate_clusters(signatures_df: DataFrame) -> DataFrame:
    """Cluster the sets that share a signature, labelling each cluster by its minimum ``doc_id``."""
    buckets_df = signatures_df.groupBy("signature").agg(
        expr("min(doc_id) AS root"), expr("count(*) AS n")
    )
    edges_df = _join_totals(signatures_df, buckets_df.filter("n > 1"), "signature")
    return components(edges_df).withColumnRenamed("component", "cluster")


def _assign_blocks(candidates_df: DataFrame) -> tuple[DataFrame, bool]:
    """Assign each set a ``block`` (negative if ``settled``) and report if any cluster is large."""
    target_blocks = math.isqrt(
        4 * session.get_shuffle_partitions(candidates_df.sparkSession)
    )
    capacity_blocks = (
        f"greatest(sum(n_shingles) / {_BLOCK_SHINGLES}, count(*) / {_BLOCK_SETS})"
    )
    parallel_blocks = f"least(count(*) / {_LEAST_BLOCK_SETS}, {min(target_blocks, _MOST_THIN_BLOCKS)})"
    sizes_df = candidates_df.groupBy("cluster", "settled").agg(
        expr(f"ceil(greatest({capacity_blocks}, {parallel_blocks})) AS blocks"),
        expr(f"{capacity_blocks} > {_LARGE_CLUSTER_MIN_BLOCKS} AS large"),
    )
    block_id = "pmod(xxhash64(doc_id), blocks)"
    blocks_df = _join_totals(candidates_df, sizes_df, "cluster", "settled").withColumn(
        "block", expr(f"IF(settled, -1 - {block_id}, {block_id})")
    )
    return materialize_measured(blocks_df, "blocks", bool_or("large"))


def _candidate_blocks(signatures_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Pair each set with every ``other`` block sharing a signature, unless both are ``settled``."""
    joined_df = signatures_df.join(blocks_df, "doc_id")
    signature_blocks_df = joined_df.groupBy("signature").agg(
        expr("sort_array(collect_set(block)) AS any_block"),
        expr("sort_array(collect_set(IF(settled, NULL, block))) AS unsettled"),
    )
    other_blocks = (
        "array_distinct(flatten(collect_set(IF(settled, unsettled, any_block))))"
    )
    return (
        _join_totals(joined_df, signature_blocks_df, "signature")
        .groupBy("doc_id", "cluster", "block")
        .agg(expr(f"explode({other_blocks}) AS other"))
    )


def _largest_components(large_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Return the ids in the largest component that the probe pass found in each large cluster."""
    components_df = components(probe_df).join(
        large_df.select("doc_id", "cluster"), "doc_id"
    )
    sizes_by_cluster = (
        components_df.groupBy("cluster", "component").count().groupBy("cluster")
    )
    largest_df = sizes_by_cluster.agg(
        expr("max_by(component, struct(count, component)) AS component")
    )
    return _join_totals(components_df, largest_df, "cluster", "component").select(
        "doc_id"
    )


def compare_candidates(
    sets_df: DataFrame, compare: Compare, find_all_links: bool
) -> DataFrame:
    """Run ``compare`` on the tiles of sets with ``doc_id``, ``n_shingles`` and ``signatures``.

    Unless ``find_all_links`` is set, a probe pass first compares each large cluster with one of its
    blocks and marks the largest resulting component as ``settled``. Links among settled sets cannot
    change a component, so these sets are only compared with unsettled ones. This makes the cost of
    a large group of near-duplicates linear rather than quadratic in its size.
    """
    signatures_df = sets_df.select("doc_id", explode("signatures").alias("signature"))
    candidates_df = sets_df.select("doc_id", "n_shingles").join(
        _candidate_clusters(signatures_df), "doc_id"
    )
    blocks_df, has_large_cluster = _assign_blocks(
        candidates_df.withColumn("settled", lit(False))
    )
    if find_all_links or not has_large_cluster:
        return compare(_candidate_blocks(signatures_df, blocks_df))

    large_df = blocks_df.filter("large")
    probe_blocks = expr("explode(sequence(0L, IF(block = 0, blocks - 1, 0)))")
    probe_df = compare(
        large_df.select("doc_id", "cluster", "block", probe_blocks.alias("other"))
    )
    settled_df = _largest_components(large_df, probe_df).withColumn(
        "settled", lit(True)
    )
    blocks_df, _ = _assign_blocks(
        candidates_df.join(settled_df, "doc_id", "left").fillna({"settled": False})
    )
    return probe_df.union(compare(_candidate_blocks(signatures_df, blocks_df)))
