"""Geospatial proximity searches that avoid an all-pairs comparison."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
)

from meteolake.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    cartesian_columns,
    grid_cells_within,
    great_circle_m,
    grid_cell,
)
from meteolake.operators.components import connected_components
from meteolake.operators.joins import Lookup
from meteolake.schemas import SITE_KEY
from meteolake.workspace import materialize, materialize_measured

# Each refinement step divides the cell size by this factor.
_REFINEMENT_FACTOR = 4
# Groups at or below this point count or width are split directly into individual points.
_SMALL_GROUP_POINTS = 32
_SMALLEST_PART_M = 2**-10
_CELLS_PER_BLOCK = 16


def _site_groups(members: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each ``part`` into a ``group`` struct: size, bounding box and lowest-id site."""
    bounds = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in AXES
    )
    representative_site = "min(struct(site_id, longitude, latitude)) AS site"
    return members.groupBy(*keys, "part").agg(
        expr(
            f"struct(part, count(*) AS size, {representative_site}, {bounds}) AS group"
        )
    )


def _prune_site_candidates(pairs: DataFrame, radius_m: int) -> tuple[DataFrame, int]:
    """Keep each position's best match so far and the groups that may contain a better one.

    Return the remaining candidates and the number that are still unresolved.
    """
    min_distance_sq = " + ".join(
        f"pow(greatest(group.low_{axis} - {axis}, {axis} - group.high_{axis}, 0), 2)"
        for axis in AXES
    )
    min_arc = f"{2 * EARTH_RADIUS_M} * asin(least(sqrt({min_distance_sq}) / {2 * EARTH_RADIUS_M}, 1))"
    distance = great_circle_m(*SITE_KEY, "group.site.longitude", "group.site.latitude")
    candidates = (
        pairs.withColumn("distance_m", floor(distance + 0.5))
        .selectExpr(
            "*",
            "struct(distance_m, group.site.site_id) AS found",
            f"struct(floor({min_arc} + 0.5 - 1e-6) AS distance_m, group.site.site_id) AS possible",
        )
        .filter(f"possible.distance_m <= {radius_m}")
        .selectExpr("*", "min(found) OVER (PARTITION BY longitude, latitude) AS best")
        .selectExpr("*", "group.size > 1 AND possible < best AS in_doubt")
        .filter("in_doubt OR found = best")
        .select(*SITE_KEY, *AXES, "group", "best", "in_doubt")
    )
    return materialize_measured(candidates, "contenders", count_if("in_doubt"))


def find_nearest_site(
    positions: DataFrame, sites: DataFrame, radius_m: int
) -> DataFrame:
    """Add the nearest ``site_id`` within ``radius_m`` and its ``distance_m`` to distinct positions.

    Both DataFrames must have valid ``longitude`` and ``latitude``. Distances are rounded to whole
    metres, and ties are broken by the lowest id.

    Uses a branch-and-bound search over groups of sites. Each position is compared with the
    lowest-id site of each group, and a group is subdivided only if its bounding box could contain
    a better match. This keeps the candidates per position few, even with dense clusters of sites
    at any distance.
    """
    cell_size = 2.0 ** math.ceil(math.log2(radius_m + 1))
    unique_sites = (
        sites.groupBy(*SITE_KEY)
        .agg(F.min("site_id").alias("site_id"))
        .withColumns(cartesian_columns())
    )
    part_expr = f"struct({_cell_origin_sql(cell_size)} AS corner, 0L AS site_id)"
    members = unique_sites.withColumns(
        {"cube": grid_cell(f"{cell_size}D"), "part": expr(part_expr)}
    )
    nearby_cells = explode(grid_cells_within(str(radius_m + 1), f"{cell_size}D"))
    positions = materialize(positions, "positions")
    probes = (
        positions.select(*SITE_KEY)
        .withColumns(cartesian_columns())
        .withColumn("cube", nearby_cells)
    )
    pairs = Lookup.stored(_site_groups(members, "cube"), ["cube"]).join(probes)
    iteration_results = []
    while True:
        candidates, unresolved_count = _prune_site_candidates(
            pairs.select(*SITE_KEY, *AXES, "group"), radius_m
        )
        iteration_results.append(candidates.select(*SITE_KEY, "best"))
        if not unresolved_count:
            break
        unresolved = candidates.filter("in_doubt").selectExpr(
            *SITE_KEY, *AXES, "group.part", "group.size"
        )
        cell_size /= _REFINEMENT_FACTOR
        is_small_group = (
            f"size <= {_SMALL_GROUP_POINTS} OR {cell_size < _SMALLEST_PART_M}"
        )
        child_part_expr = f"struct({_cell_origin_sql(cell_size)} AS corner, IF({is_small_group}, site_id, 0L) AS site_id) AS part"
        members_to_split = Lookup.stored(
            unresolved.select("part", "size").distinct(), ["part"]
        ).join(members)
        members = members_to_split.selectExpr(
            "site_id", *SITE_KEY, *AXES, "part AS parent", child_part_expr
        )
        members = materialize(members, "site-groups")
        children = Lookup.stored(
            _site_groups(members, "parent").drop("part"), ["parent"]
        )
        pairs = children.join(unresolved.withColumnRenamed("part", "parent"))

    matches = reduce(DataFrame.union, iteration_results).filter(
        f"best.distance_m <= {radius_m}"
    )
    nearest = matches.groupBy(*SITE_KEY).agg(F.min("best").alias("best"))
    return positions.join(nearest, list(SITE_KEY), "left").selectExpr(
        *positions.columns, "best.site_id", "int(best.distance_m) AS distance_m"
    )


def _cell_origin_sql(cell_size: float) -> str:
    """Return SQL for the minimum corner of a row's cell. Power-of-two sizes nest exactly."""
    return f"struct({', '.join(f'floor({axis} / {cell_size}D) * {cell_size}D AS {axis}' for axis in AXES)})"


def _bounding_boxes(members: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``cell`` and ``part`` into a ``shape``: size, bounds and representative point."""
    bounds = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in AXES
    )
    shape_expr = (
        f"struct(cell, part, count(*) AS size, min(struct(x, y, z)) AS point, {bounds})"
    )
    return members.groupBy(*keys, "cell", "part").agg(expr(f"{shape_expr} AS shape"))


def _prune_link_candidates(
    pairs: DataFrame, max_chord_m: float
) -> tuple[DataFrame, int]:
    """Return the shape pairs (``a``, ``b``) that may be linked, and the number still unresolved."""
    min_distance_sq = " + ".join(
        f"pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0), 2)"
        for axis in AXES
    )
    point_distance_sq = " + ".join(
        f"pow(a.point.{axis} - b.point.{axis}, 2)" for axis in AXES
    )
    candidates = pairs.filter(f"{min_distance_sq} <= {max_chord_m**2}D").selectExpr(
        "a.cell AS cell_a",
        "b.cell AS cell_b",
        "a",
        "b",
        f"{point_distance_sq} <= {max_chord_m**2}D AS linked",
    )
    return materialize_measured(candidates, "cell-pairs", expr("count_if(NOT linked)"))


def _cell_links(points: DataFrame, cell_size: float, max_chord_m: float) -> DataFrame:
    """Return the cell pairs whose closest points are within Euclidean distance ``max_chord_m``.

    Most pairs are confirmed by their representative points or ruled out by their bounding boxes.
    Unresolved cells are subdivided and checked again, which avoids a pairwise comparison of all
    points in two dense cells.
    """
    members = points.selectExpr("cell", *AXES, f"{_cell_origin_sql(cell_size)} AS part")
    cells = _bounding_boxes(members).select("shape", "shape.point.*")
    # The number of cells per block is bounded, regardless of point density.
    block_size = f"{cell_size * _CELLS_PER_BLOCK}D"
    nearby_blocks = grid_cells_within(f"{max_chord_m + 2 * cell_size}D", block_size)
    cells_by_block = cells.select(
        grid_cell(block_size).alias("block"), expr("shape AS b")
    )
    probes = cells.select(explode(nearby_blocks).alias("block"), expr("shape AS a"))
    pairs = probes.join(cells_by_block, "block").filter("a.cell < b.cell")
    links = []
    while True:
        candidates, unresolved_count = _prune_link_candidates(pairs, max_chord_m)
        links.append(candidates.filter("linked").select("cell_a", "cell_b").distinct())
        if not unresolved_count:
            return reduce(DataFrame.union, links)
        unresolved = candidates.join(links[-1], ["cell_a", "cell_b"], "left_anti")
        parents = (
            unresolved.selectExpr("inline(array(a, b))")
            .select("part", "size")
            .distinct()
        )
        cell_size /= _REFINEMENT_FACTOR
        child_part_expr = f"IF(size <= {_SMALL_GROUP_POINTS}, struct(x, y, z), {_cell_origin_sql(cell_size)})"
        members_to_split = Lookup.stored(parents, ["part"]).join(members)
        members = members_to_split.selectExpr(
            "cell", *AXES, "part AS parent", f"{child_part_expr} AS part"
        )
        members = materialize(members, "cell-members")
        children = _bounding_boxes(members, "parent")
        pairs = (
            unresolved.selectExpr("a.part AS parent_a", "b.part AS parent_b")
            .join(children.selectExpr("parent AS parent_a", "shape AS a"), "parent_a")
            .join(children.selectExpr("parent AS parent_b", "shape AS b"), "parent_b")
        )


def single_linkage_clusters(positions: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``cluster`` id to valid positions using single-linkage clustering.

    Positions share a cluster if a chain of links of at most ``max_distance_m`` each connects them.
    Grid cells are small enough that all points in a cell are linked, so connected components run
    on a graph of cells, whose degree is bounded regardless of point density.
    """
    if max_distance_m <= 0:
        raise ValueError("a link must be longer than 0 m")
    max_chord_m = 2 * EARTH_RADIUS_M * math.sin(max_distance_m / (2 * EARTH_RADIUS_M))
    cell_size = 2.0 ** math.floor(math.log2(max_chord_m / math.sqrt(3)))
    gridded = positions.withColumns(cartesian_columns()).withColumn(
        "cube", grid_cell(f"{cell_size}D")
    )
    # Assign cell ids in spatial order so that most cells merge in the first iteration.
    cells = gridded.select("cube").distinct().orderBy("cube")
    cell_ids = Lookup.stored(
        cells.withColumn("cell", monotonically_increasing_id()), ["cube"]
    )
    points = materialize(cell_ids.join(gridded).drop("cube"), "points")
    clusters = connected_components(_cell_links(points, cell_size, max_chord_m))
    labelled = Lookup.of(clusters.withColumnRenamed("node", "cell"), ["cell"]).join(
        points, "left"
    )
    return labelled.selectExpr(
        *positions.columns, "coalesce(component, cell) AS cluster"
    )
