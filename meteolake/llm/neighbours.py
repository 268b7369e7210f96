"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

A top-level tree partitions the space into cells, and each query probes only the cells needed for
the target recall (see ``cells``). Within a cell, rows are hash-partitioned by id into size-bounded
shards, so duplicate vectors do not cause skew, and queries are partitioned into blocks. Each task
builds one shard's forest, calibrates the search against brute force, and runs one block of queries.
The partial results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    mode,
    row_number,
    size,
)

from meteolake import session
from meteolake.llm.cells import CellPartitioner, as_matrix
from meteolake.llm.forest import Forest, nearest_rows
from meteolake.operators.joins import Lookup
from meteolake.workspace import materialize_with_cleanup, ship_package

Search = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_MIN_SHARD_ROWS = 4096
_TOTAL_BYTES_SQL = "coalesce(sum(8L * dimensions + 128), 0)"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestIndex:
    """Per-shard forest parameters and the target recall of a search.

    ``shard_bytes`` limits the size of each shard, each query block and the sample used to fit cells.
    """

    trees: int = 12
    leaf_size: int = 64
    recall: float = 0.97
    shard_bytes: int = 32 << 20

    @property
    def _recall_per_step(self) -> float:
        """Target recall for each of the two lossy steps: cell selection and search within a shard."""
        return math.sqrt(self.recall)

    def route(
        self,
        corpus: DataFrame,
        queries: DataFrame,
        k: int,
        wanted: int,
        dimensions: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Fit about ``wanted`` cells, then add each row's ``cell`` and each query's ``cells`` to probe."""
        spark = corpus.sparkSession
        partitioner = CellPartitioner.fit(corpus, dimensions, wanted, self.shard_bytes)
        assigned = materialize_with_cleanup(
            spark, "placed", partial(partitioner.place, _deduplicate_by_id(corpus))
        )
        probes = partitioner.visits_for_recall(
            assigned, queries, k, self._recall_per_step
        )
        plan_probes = partial(
            partitioner.plan_visits, assigned, _deduplicate_by_id(queries), k, probes
        )
        return assigned, materialize_with_cleanup(spark, "visits", plan_probes)

    def prepare(self, vectors: np.ndarray, count: int) -> Search:
        """Index one shard and return a function that finds a query's ``count`` nearest rows."""
        forest = Forest(
            vectors, self.trees, max(self.leaf_size, 2 * count), seed=len(vectors)
        )
        num_leaves = forest.leaves_for_recall(count, self._recall_per_step)
        return partial(forest.search, count=count, leaves=num_leaves)


@dataclass(frozen=True)
class BruteForce:
    """Exact search that compares each query with every row, used to measure an index's recall."""

    shard_bytes: int = 32 << 20

    def prepare(self, vectors: np.ndarray, count: int) -> Search:
        """Return an exact search function with the same interface as :meth:`ForestIndex.prepare`."""
        return partial(nearest_rows, vectors, np.arange(len(vectors)), count=count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("dimensions")
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), as_matrix(
        table["embedding"], len(table["embedding"][0])
    )


def _assign_cells(
    corpus: DataFrame, queries: DataFrame, k: int, index: ForestIndex | BruteForce
) -> tuple[DataFrame, DataFrame, int]:
    """Return the corpus with ``cell``, one query row per probed cell, and the shard size in bytes."""
    agg_exprs = (
        F.count("*"),
        expr(_TOTAL_BYTES_SQL),
        mode("dimensions", deterministic=True),
    )
    row_count, total_bytes, modal_dimensions = corpus.agg(*agg_exprs).first()
    parallelism = min(
        session.get_shuffle_partitions(corpus.sparkSession),
        row_count // _MIN_SHARD_ROWS,
    )
    num_shards = max(1, parallelism, math.ceil(total_bytes / index.shard_bytes))
    if num_shards > 1 and isinstance(index, ForestIndex):
        corpus, queries = index.route(corpus, queries, k, num_shards, modal_dimensions)
        queries = queries.withColumn("cell", explode("cells")).drop("cells")
    else:
        corpus, queries = (
            _deduplicate_by_id(df).withColumn("cell", lit(0))
            for df in (corpus, queries)
        )
    # Cells are only roughly balanced, so leave headroom to avoid splitting slightly oversized ones.
    return (
        corpus,
        queries,
        min(index.shard_bytes, 3 * total_bytes // (2 * num_shards) + 1),
    )


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: ForestIndex | BruteForce = ForestIndex(),
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the exact distance in
    double precision. Ties are broken by ascending id. Rows with the query's own id or a different
    dimensionality are excluded. A query with fewer than ``k`` candidates returns all of them.

    Vectors that are null, empty or all zeros, contain a null or non-finite component, or have a null
    id are dropped. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored.
    """
    ship_package(corpus.sparkSession)
    corpus, queries, shard_bytes = _assign_cells(
        _filter_valid_vectors(corpus), _filter_valid_vectors(queries), k, index
    )
    shard_counts = corpus.groupBy("cell").agg(
        expr(f"ceil({_TOTAL_BYTES_SQL} / {shard_bytes}) AS shards")
    )
    block_counts = queries.groupBy("cell").agg(
        expr(f"ceil({_TOTAL_BYTES_SQL} / {index.shard_bytes}) AS blocks")
    )
    partition_counts = Lookup.stored(shard_counts.join(block_counts, "cell"), ["cell"])

    def partition_and_replicate(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        replicated = partition_counts.join(df).selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )
        return replicated.groupBy("dimensions", "cell", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _MATCH_SCHEMA.empty_table()
        ids, vectors = _ids_and_vectors(shard)
        query_ids, query_vectors = _ids_and_vectors(block)
        # Fetch one extra neighbour because a query may match itself.
        indices, distances = zip(
            *map(index.prepare(vectors, k + 1), query_vectors), strict=True
        )
        source_ids = np.repeat(query_ids, list(map(len, indices)))
        match_ids = ids[np.concatenate(indices)]
        return pa.table(
            [source_ids, match_ids, np.concatenate(distances)], _MATCH_SCHEMA
        ).filter(source_ids != match_ids)

    candidates = (
        partition_and_replicate(corpus, "shard", "block")
        .cogroup(partition_and_replicate(queries, "block", "shard"))
        .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Compute the recall of ``approximate`` against ``exact``, counting distance ties as hits."""
    bounds = exact.groupBy("query_id").agg(
        F.max("score").alias("bound"), F.count("*").alias("n")
    )
    hits_per_query = (
        bounds.join(approximate, "query_id", "left")
        .groupBy("query_id", "n")
        .agg(count_if(col("score") <= col("bound")).alias("hits"))
    )
    return hits_per_query.agg(expr("coalesce(sum(hits) / sum(n), 1)")).first()[0]
