"""Tests for nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from meteolake.llm import neighbours
from meteolake.llm.forest import Forest
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN


def make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<FLOAT>")


def test_recall_across_shards_with_skewed_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 32), np.float32)
    vectors[::3] = vectors[0] + vectors[::3] / 1000
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    queries = embeddings.filter("vec_id % 50 = 0")
    approx_df = neighbours.find_nearest_neighbours(
        embeddings, queries, index=neighbours.ForestIndex(shard_bytes=1 << 20)
    )
    exact_df = neighbours.find_nearest_neighbours(
        embeddings, queries, index=neighbours.BruteForce(shard_bytes=1 << 15)
    )

    distances = np.linalg.norm(vectors[::50, None].astype(float) - vectors, axis=2)
    ground_truth = np.argsort(distances, axis=1)[:, 1:11]
    assert [row.vec_id for row in exact_df.orderBy("query_id", "rank").collect()] == [
        *ground_truth.ravel()
    ]
    approx_rows = approx_df.collect()
    expected = [distances[row.query_id // 50, row.vec_id] for row in approx_rows]
    assert [row.score for row in approx_rows] == pytest.approx(expected, rel=1e-12)
    recall = np.mean(
        [row.vec_id in ground_truth[row.query_id // 50] for row in approx_rows]
    )
    assert len(approx_rows) == ground_truth.size and recall >= 0.9
    assert neighbours.recall(approx_df, exact_df) == pytest.approx(recall)


def test_search_scans_small_fraction_of_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.standard_normal((400, 32)), 50, axis=0)
        + rng.random((20_000, 32)) / 4
    )
    forest = Forest(vectors, trees=12, leaf_size=64, seed=0)
    assert forest.leaves_for_recall(10, 0.97) * 64 < len(vectors) / 10


def test_query_probes_few_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.standard_normal((400, 16)), 25, axis=0)
        + rng.random((10_000, 16)) / 8
    )
    embeddings = make_embeddings(spark, enumerate(vectors.tolist())).selectExpr(
        "*", "16 AS dimensions"
    )
    queries = embeddings.filter("vec_id % 50 = 0")
    assignments_df, probes_df = neighbours.ForestIndex().route(
        embeddings, queries, 10, wanted=64, dimensions=16
    )
    cell_by_id = dict(assignments_df.select("vec_id", "cell").collect())
    probe_plans = probes_df.collect()
    assert len(cell_by_id) == len(vectors) and len(set(cell_by_id.values())) == 64
    assert max(len(plan.cells) for plan in probe_plans) <= 8
    # The other vectors in a query's cluster have the IDs immediately after the query's ID.
    is_probed = [
        cell_by_id[plan.vec_id + offset] in plan.cells
        for plan in probe_plans
        for offset in range(1, 25)
    ]
    assert np.mean(is_probed) >= 0.95


def test_returns_complete_results_with_small_cells_and_rare_dimensionality(spark):
    collinear = [(n, [1.0 + n, 1.0]) for n in range(200)]
    duplicates = [(n, [-500.0, 3.0]) for n in range(200, 300)]
    rare_3d = [(n, [1.0, 2.0, float(n)]) for n in range(300, 303)]
    embeddings = make_embeddings(spark, collinear + duplicates + rare_3d)
    index = neighbours.ForestIndex(shard_bytes=9000)
    results = neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id IN (0, 250, 300)"), 90, index
    ).collect()
    neighbours_by_query = {
        n: [row.vec_id for row in sorted(results) if row.query_id == n]
        for n in (0, 250, 300)
    }
    assert neighbours_by_query[0] == list(range(1, 91))
    assert neighbours_by_query[250] == [n for n in range(200, 291) if n != 250]
    assert neighbours_by_query[300] == [301, 302]
    assert (
        neighbours.find_nearest_neighbours(
            embeddings, embeddings.filter("vec_id < 0"), index=index
        ).collect()
        == []
    )


def test_handles_ties_invalid_vectors_and_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [NAN, 1.0], [-INF, 1.0], [None, 1.0]]
    edge_case_rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (200, [1.0, 0.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, valid_rows + edge_case_rows),
        "score rank shard dimensions",
    )
    result_df = neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_handles_identical_vectors_and_empty_input(spark):
    identical_df = make_embeddings(spark, enumerate([[1.0, 2.0]] * 500))
    results = (
        neighbours.find_nearest_neighbours(
            identical_df, identical_df.filter("vec_id = 3"), k=4
        )
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 1, 2, 4]
    assert (
        neighbours.find_nearest_neighbours(
            make_embeddings(spark, []), identical_df
        ).collect()
        == []
    )
