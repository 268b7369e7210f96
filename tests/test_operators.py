"""Test reusable operators against brute-force results, covering each execution strategy."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql.functions import collect_list, expr, lit, spark_partition_id

from meteolake import session
from meteolake.operators.components import connected_components
from meteolake.operators.joins import (
    Lookup,
    dispatch_by_duplication,
    find_skewed_keys,
    null_safe_join,
)
from meteolake.operators.proximity import single_linkage_clusters, find_nearest_site
from meteolake.operators.ranks import with_group_median
from meteolake.operators.sequences import find_gaps, find_runs
from meteolake.schemas import (
    CITY_BOX_SCHEMA,
    DOUBLE,
    LONG,
    SITE_COLUMNS,
    TIMESTAMP,
    make_schema,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_results_equal,
    timestamp_at,
    make_df,
    get_physical_plan,
    to_records,
    count_io_rows,
    settings,
)

POINT_SCHEMA = make_schema(site_id=LONG, **SITE_COLUMNS)
PARAMETRIZE_TUNING = pytest.mark.parametrize(
    "tuning", [{}, LARGE_SCALE_CONF], ids=["small", "large"]
)


def create_df(spark, rows, schema):
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_metres(point_a, point_b):
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(math.radians, point[1:]) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_random_points(rng, regions):
    """Sample (id, lon, lat) points from square regions given as (lon, lat, half_width, count)."""
    coordinates = [
        (
            lon + rng.uniform(-half_width, half_width),
            lat + rng.uniform(-half_width, half_width),
        )
        for lon, lat, half_width, count in regions
        for _ in range(count)
    ]
    return [
        (n, (lon + 180) % 360 - 180, min(lat, 90.0))
        for n, (lon, lat) in enumerate(coordinates)
    ]


@PARAMETRIZE_TUNING
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, tuning, how):
    keys = [1] * 40 + [2, 2, 3, None, None]
    facts_df = create_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], make_schema(k=LONG, x=LONG)
    )
    lookup_df = create_df(
        spark,
        [(1, 10), (1, 11), (2, 20), (4, 40), (None, 0)],
        make_schema(k=LONG, y=LONG),
    )
    with settings(spark, tuning):
        assert_results_equal(
            Lookup.of(lookup_df, ["k"]).join(facts_df, how),
            facts_df.join(lookup_df, "k", how),
        )


def test_large_lookup_distributes_skewed_key_across_partitions(spark):
    facts_df = spark.range(3000).selectExpr("1L AS k", "id")
    lookup_df = spark.range(5).toDF("k")
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined_df = Lookup.of(lookup_df, ["k"]).join(facts_df)
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
        assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max(count for _, count in partition_counts) < 3000 / 4


@pytest.mark.parametrize("kind", ["INT", "DOUBLE"])
def test_lookup_distributes_all_skewed_keys_when_slot_count_is_exceeded(
    spark, monkeypatch, kind
):
    monkeypatch.setattr("meteolake.operators.joins._HOT_SLOTS", 4)
    facts_df = spark.range(6000).selectExpr(f"-CAST(id % 12 AS {kind}) AS k", "id")
    lookup_df = spark.range(-20, 1).toDF("k")
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined_df = Lookup.of(lookup_df, ["k"]).join(facts_df)
        partition_counts = (
            joined_df.groupBy("k", spark_partition_id()).count().collect()
        )
        assert_results_equal(joined_df, facts_df)
    assert max(row["count"] for row in partition_counts) < 500 / 2


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, [(None, 1), (1, 2)], make_schema(k=LONG, x=LONG))
    right_df = create_df(spark, [(None, 3), (2, 4)], make_schema(k=LONG, y=LONG))
    joined_df = null_safe_join(left_df, right_df, ["k"], "full")
    assert set(joined_df.collect()) == {(None, 1, 3), (1, 2, None), (2, None, 4)}


def test_only_keys_above_row_limit_are_skewed(spark):
    df = create_df(spark, [(1,)] * 3 + [(2,)] * 4, make_schema(k=LONG))
    assert find_skewed_keys(df, ["k"]) is None
    with settings(spark, {session.ROWS_PER_TASK_CONF: 3}):
        assert find_skewed_keys(df, ["k"]).rows.collect() == [(2,)]


def test_only_task_with_skewed_key_is_preaggregated(spark):
    def make_count_fn(strategy):
        return (
            lambda subset_df, *_: subset_df.groupBy("task", "k")
            .count()
            .withColumn("how", lit(strategy))
        )

    df = create_df(
        spark, [(key,) for key in range(400)] + [(None,)] * 100, make_schema(k=LONG)
    )
    actual = dispatch_by_duplication(
        df, ["k"], ["k"], make_count_fn("in place"), make_count_fn("combining")
    ).collect()
    assert sorted(row["count"] for row in actual) == [1] * 400 + [100]
    (skewed_task,) = (row.task for row in actual if row.k is None)
    assert {row.task for row in actual if row.how == "combining"} == {skewed_task}


@PARAMETRIZE_TUNING
def test_medians_are_exact(spark, tuning):
    rng = random.Random(1)
    population = [-1e300, 0.0, 20.0, 20.0001, 20.0002, 21.5, 1e300]
    groups = {size: rng.choices(population, k=size) for size in range(1, 25)}
    pairs = [(size, value) for size, values in groups.items() for value in values]
    df = create_df(spark, pairs, make_schema(k=LONG, x=DOUBLE))
    with settings(spark, tuning):
        result_df = with_group_median(
            df, ["k"], "x", min_rows=2, crowded=find_skewed_keys(df, ["k"])
        )
        expected = [(k, x, statistics.median(groups[k])) for k, x in pairs if k >= 2]
        assert sorted(result_df.collect()) == sorted(expected)


def test_gaps_are_found_within_and_between_chunks(spark):
    rng = random.Random(3)
    series = {
        key: sorted(rng.sample(range(-30, 60), size)) for key, size in [(1, 60), (2, 9)]
    }
    df = create_df(
        spark, [(k, x) for k in series for x in series[k]], make_schema(k=LONG, x=LONG)
    )
    result_df = find_gaps(df, ["k"], "x", expr("x div 5"), expr("next.x > x + 1"))
    pairs = [(key, *pair) for key in series for pair in itertools.pairwise(series[key])]
    assert sorted(result_df.select("k", "x", "next.x").collect()) == [
        (key, low, high) for key, low, high in pairs if high > low + 1
    ]


def test_runs_are_merged_across_midnight_and_empty_days(spark):
    rng = random.Random(4)
    hours = itertools.accumulate(rng.choices([1, 2, 5, 24, 70], [9, 9, 5, 2, 1], k=400))
    points = [
        (1, timestamp_at(hours=hour), int(rng.random() < 0.3), hour % 13)
        for hour in hours
    ]
    runs = [
        list(run) for _, run in itertools.groupby(points, key=lambda point: point[2])
    ]
    expected = [
        (
            1,
            run[0][2],
            run[0][1],
            run[-1][1],
            len(run),
            next_run and next_run[0][1],
            max(y_values),
        )
        for run, next_run in itertools.pairwise([*runs, None])
        if len(y_values := [point[3] for point in run]) >= 2
    ]
    df = create_df(
        spark, points, make_schema(k=LONG, timestamp=TIMESTAMP, x=LONG, y=LONG)
    )
    actual = to_records(
        find_runs(df, ["k"], "x", expr("point_count >= 2"), peaks=["y"])
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


@pytest.mark.parametrize("rows_per_task", [100_000, 40])
def test_connected_components_on_long_chain_and_star_graphs(spark, rows_per_task):
    rng = random.Random(5)
    chain = rng.sample(range(-200, 200), 300)
    edges = [*itertools.pairwise(chain), *((1100, leaf) for leaf in range(1000, 1100))]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(90)]
    expected = find_connected_components(itertools.chain(*edges), edges)
    with settings(spark, {session.ROWS_PER_TASK_CONF: rows_per_task}):
        actual = connected_components(
            create_df(spark, edges * 2, make_schema(a=LONG, b=LONG))
        ).collect()
    assert sorted(actual) == sorted(
        (node, min(nodes)) for nodes in expected for node in nodes
    )


def test_nearest_site_handles_dense_areas_date_line_and_pole(spark):
    rng = random.Random(6)
    regions = [
        (105.8, 21, 1e-4, 40),
        (105.8, 21, 0.2, 40),
        (180, 0, 0.1, 20),
        (0, 90, 0.1, 9),
    ]
    positions = generate_random_points(rng, regions * 3)
    sites = generate_random_points(rng, regions)
    positions_df = create_df(spark, positions, POINT_SCHEMA).withColumnRenamed(
        "site_id", "n"
    )
    result_df = find_nearest_site(
        positions_df, create_df(spark, sites, POINT_SCHEMA), 5000
    )

    def find_nearest_brute_force(position):
        nearest = min(
            (math.floor(haversine_metres(position, site) + 0.5), site[0])
            for site in sites
        )
        return nearest if nearest[0] <= 5000 else (None, None)

    expected = [
        (position[0], *find_nearest_brute_force(position)) for position in positions
    ]
    assert sorted(result_df.select("n", "distance_m", "site_id").collect()) == expected


def test_nearest_site_io_scales_subquadratically_on_dense_clusters(spark):
    def measure_io_rows(size):
        rng, actual = random.Random(8), []
        positions, sites = (
            generate_random_points(rng, [(lon, 21, 2e-4, size)])
            for lon in (105.8, 105.82)
        )
        positions_df = create_df(spark, positions, POINT_SCHEMA).withColumnRenamed(
            "site_id", "n"
        )

        def run_query():
            nearest_df = find_nearest_site(
                positions_df, create_df(spark, sites, POINT_SCHEMA), 5000
            )
            actual.extend(
                sorted(nearest_df.select("n", "distance_m", "site_id").collect())
            )

        io_row_count = count_io_rows(spark, run_query)
        for position, row in zip(positions[:100], actual, strict=False):
            assert row[1:] == min(
                (math.floor(haversine_metres(position, s) + 0.5), s[0]) for s in sites
            )
        return io_row_count

    assert measure_io_rows(4000) < min(2.6 * measure_io_rows(2000), 4000**2 / 20)


@pytest.mark.parametrize("link_m", [0.5, 10])
def test_single_linkage_with_small_distance_threshold(spark, link_m):
    points = generate_random_points(
        random.Random(10), [(105.8, 21, 6e-5 * link_m, 150)]
    )
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if haversine_metres(a, b) <= link_m
    ]
    clusters = single_linkage_clusters(
        create_df(spark, points, POINT_SCHEMA), link_m
    ).groupBy("cluster")
    actual = {
        frozenset(ids) for _, ids in clusters.agg(collect_list("site_id")).collect()
    }
    assert actual == find_connected_components(range(len(points)), edges)


def test_single_linkage_with_dense_clusters_near_distance_threshold(spark):
    rng = random.Random(7)
    regions = [
        (105.8, 21, 1.5e-3, 250),
        (180, 0, 3e-4, 20),
        (0, 90, 2e-4, 5),
        (120, 90, 2e-4, 5),
    ]
    for i, separation in enumerate([2.0e-4, 2.1e-4, 2.18e-4, 2.22e-4]):
        regions += [(i + 40, 0, 2e-5, 50), (i + 40 + separation, 0, 2e-5, 50)]
    points = generate_random_points(rng, regions)
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if haversine_metres(a, b) <= 20
    ]
    clusters = single_linkage_clusters(
        create_df(spark, points, POINT_SCHEMA), 20
    ).groupBy("cluster")
    actual = {
        frozenset(ids) for _, ids in clusters.agg(collect_list("site_id")).collect()
    }
    assert actual == find_connected_components(range(len(points)), edges)
