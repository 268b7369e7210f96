"""Daily temperature maps and multi-cell, multi-day heat events on a quarter-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from meteolake.functions.clock import utc_date
from meteolake.functions.measures import is_plausible
from meteolake.operators.components import connected_components
from meteolake.plans.climate import HOT_THRESHOLD_CELSIUS
from meteolake.sources import tables
from meteolake.workspace import materialize

_CELLS_PER_DEGREE = 4
_GRID_ROWS = 180 * _CELLS_PER_DEGREE
_GRID_COLUMNS = 360 * _CELLS_PER_DEGREE
_CELL_DAY_KEY = ("date", "cell_row", "cell_col")


def _assign_grid_cells(readings: DataFrame) -> DataFrame:
    """Assign a UTC date and grid cell to each timestamped reading with a plausible temperature."""
    return (
        readings.filter("latitude >= -90 AND latitude < 90")
        .filter("longitude >= -180 AND longitude < 180")
        .filter(is_plausible("temperature") & isnotnull("timestamp"))
        .select(
            utc_date("timestamp").alias("date"),
            expr(f"int(floor({_CELLS_PER_DEGREE} * latitude)) AS cell_row"),
            expr(f"int(floor({_CELLS_PER_DEGREE} * longitude)) AS cell_col"),
            "temperature",
        )
    )


def _wrap_grid_column(column_expr: str) -> str:
    """Return a SQL expression that wraps a grid column index around the antimeridian."""
    return f"(pmod({column_expr} + {_GRID_COLUMNS // 2}, {_GRID_COLUMNS}) - {_GRID_COLUMNS // 2})"


def _node_id_expr(days: int = 0, rows: int = 0, columns: int = 0) -> str:
    """Return SQL for the node ID of the cell-day at an offset. IDs sort by date, row and column."""
    # Pad each day with one row so an offset past the pole cannot collide with the next day's IDs.
    row_index_expr = (
        f"(unix_date(date) + {days}L) * {_GRID_ROWS + 1} + cell_row + {rows}"
    )
    return f"({row_index_expr}) * {_GRID_COLUMNS} + {_wrap_grid_column(f'cell_col + {columns}')}"


def build_heat_map(readings: DataFrame) -> DataFrame:
    """Average temperature by day and cell, filling empty cells with their measured neighbours' mean."""
    by_cell_day = _assign_grid_cells(readings).groupBy(*_CELL_DAY_KEY)
    offsets = ", ".join(
        f"struct({row_offset}, {col_offset})"
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    )
    contributions = (
        by_cell_day.agg(expr("avg(temperature) AS mean"), expr("count(*) AS readings"))
        .selectExpr("*", f"inline(array({offsets})) AS (up, east)")
        .selectExpr(
            "date",
            "cell_row + up AS cell_row",
            f"{_wrap_grid_column('cell_col + east')} AS cell_col",
            "mean",
            "IF(up = 0 AND east = 0, readings, 0) AS readings",
        )
        .filter(f"cell_row >= {-_GRID_ROWS // 2} AND cell_row < {_GRID_ROWS // 2}")
    )
    return contributions.groupBy(*_CELL_DAY_KEY).agg(
        expr("coalesce(max(IF(readings > 0, mean, NULL)), avg(mean)) AS temperature"),
        expr("sum(readings) AS reading_count"),
    )


def find_heat_events(readings: DataFrame) -> DataFrame:
    """Return one row per connected component of hot cell-days.

    A cell is hot on a day if any plausible reading reaches 35 degrees. Cell-days are connected if
    they share a side on the same day or are the same cell on consecutive days. An event is
    identified by its first cell-day, ordered by date, row and column.
    """
    hot_by_cell_day = (
        _assign_grid_cells(readings)
        .filter(f"temperature >= {HOT_THRESHOLD_CELSIUS}")
        .groupBy(*_CELL_DAY_KEY)
    )
    peaks = hot_by_cell_day.agg(expr("max(temperature) AS peak"))
    hot_cells = materialize(
        peaks.selectExpr("*", f"{_node_id_expr()} AS node"), "hot-cells"
    )
    neighbours = f"array({_node_id_expr(days=1)}, {_node_id_expr(rows=1)}, {_node_id_expr(columns=1)})"
    candidate_edges = hot_cells.selectExpr(
        "node AS origin", f"explode({neighbours}) AS neighbour"
    )
    edges = candidate_edges.join(
        hot_cells.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    return (
        hot_cells.join(connected_components(edges), "node", "left")
        .groupBy(expr("coalesce(component, node) AS event"))
        .agg(
            expr("min(date) AS first_date"),
            expr("min_by(cell_row, node) AS first_row"),
            expr("min_by(cell_col, node) AS first_col"),
            expr("max(date) AS last_date"),
            expr("count(*) AS cell_days"),
            expr("count(DISTINCT cell_row, cell_col) AS cell_count"),
            expr("max(peak) AS peak_temperature"),
        )
        .drop("event")
    )


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature map from the lake, interpolating cells adjacent to measured ones."""
    return build_heat_map(tables.read(spark, data_dir, "lake_readings"))


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat events in the lake as regions of hot cells connected in space and time."""
    return find_heat_events(tables.read(spark, data_dir, "lake_readings"))


_CELLS_SQL = f"""{tables.LAKE_SQL},
cells AS (
    SELECT "timestamp"::DATE AS date, floor(4 * latitude)::INT AS cell_row,
           floor(4 * longitude)::INT AS cell_col, avg(lake.temperature) AS temperature,
           count(*) AS reading_count, max(lake.temperature) AS peak
    FROM lake
    WHERE "timestamp" IS NOT NULL AND lake.temperature BETWEEN -60 AND 60
      AND latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL
)"""

GRID_HEAT_MAP_SQL = f"""
WITH {_CELLS_SQL},
around AS (
    SELECT date, (cell_row + k // 3 - 1)::INT AS cell_row,
           ((cell_col + k % 3 - 1 + 2160) % 1440 - 720)::INT AS cell_col, temperature
    FROM (SELECT *, unnest(range(9)) AS k FROM cells)
)
SELECT * EXCLUDE (peak) FROM cells
UNION ALL
SELECT date, cell_row, cell_col, avg(temperature), 0
FROM around ANTI JOIN cells USING (date, cell_row, cell_col)
WHERE cell_row BETWEEN -360 AND 359 GROUP BY 1, 2, 3"""

HEAT_REGIONS_SQL = f"""
WITH RECURSIVE {_CELLS_SQL},
hot AS (
    SELECT *, row_number() OVER (ORDER BY date, cell_row, cell_col) AS id
    FROM cells WHERE peak >= 35
),
links AS (
    SELECT a.id AS origin, b.id AS neighbour FROM hot a JOIN hot b
    ON abs(a.date - b.date) + abs(a.cell_row - b.cell_row)
     + least(abs(a.cell_col - b.cell_col), 1440 - abs(a.cell_col - b.cell_col)) = 1
),
reached(id, root) AS (
    SELECT id, id FROM hot WHERE id NOT IN (SELECT origin FROM links WHERE neighbour < origin)
    UNION
    SELECT neighbour, root FROM reached JOIN links ON origin = id WHERE neighbour > root
)
SELECT min(date) AS first_date, arg_min(cell_row, id) AS first_row,
       arg_min(cell_col, id) AS first_col, max(date) AS last_date, count(*) AS cell_days,
       count(DISTINCT (cell_row, cell_col)) AS cell_count, max(peak) AS peak_temperature
FROM hot JOIN (SELECT id, min(root) AS root FROM reached GROUP BY id) USING (id)
GROUP BY root"""
