"""Near-duplicate detection for trip records that were re-sent with clock drift.

Two records match if they have the same vendor, zones, distance and amount, and both their pickup and
their drop-off times are within a tolerance. A cluster is a set of transitively matching records.

To avoid enumerating record pairs, the (pickup, drop-off) plane is divided into square grid cells as wide as the
tolerance. All records in a cell match, and any other match is between adjacent cells. A single sweep-line pass
determines whether two cells contain a match, and clusters are the connected components of the cell graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
)

from farelens.functions.clock import timestamp_to_micros, slot_number
from farelens.operators.graphs import connected_components
from farelens.operators.joins import with_group_totals
from farelens.schema import DROPOFF, PICKUP, ROUTE_KEYS
from farelens.sources.workspace import materialize

_EXACT_MATCH_COLUMNS = ("vendorid", *ROUTE_KEYS, "trip_distance", "total_amount")
_RECORD_COLUMNS = (*_EXACT_MATCH_COLUMNS, PICKUP, DROPOFF)
_AXES = {"x": PICKUP, "y": DROPOFF}

# Side length of a square tile, in cells. Records sharing an exact-match key are sorted per tile to limit skew.
_TILE_CELLS = 360

# (pickup, drop-off) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def find_near_duplicate_clusters(
    rows: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Return records in clusters of two or more, with the cluster's size and its earliest record's timestamps."""
    candidates = materialize(
        _find_candidates(
            rows.select(*_RECORD_COLUMNS).dropna().distinct(), tolerance_seconds
        )
    )
    components = connected_components(
        _build_cell_edges(candidates, tolerance_seconds)
    ).withColumnRenamed("node", "cell")
    clustered = candidates.join(components, "cell", "left").withColumn(
        "cluster", coalesce("component", "cell")
    )
    return (
        with_group_totals(
            materialize(clustered),
            ["cluster"],
            salt=col("tile_x"),
            cluster_size=(F.sum, lit(1)),
            kept=(
                F.min,
                expr(f"struct({PICKUP} AS kept_pickup, {DROPOFF} AS kept_dropoff)"),
            ),
        )
        .filter("cluster_size > 1")
        .select(*_RECORD_COLUMNS, "cluster_size", "kept.*")
    )


def _find_candidates(records: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the few records that may have a match, as (``x``, ``y``) points with a ``cell`` ID.

    A record is a candidate if another pickup in its tile is within the tolerance, or if it is on the tile's border.
    """
    tile_keys = (*_EXACT_MATCH_COLUMNS, "tile_x", "tile_y")
    pickup_window = Window.partitionBy(*tile_keys).orderBy(PICKUP)
    has_close_pickup = f"least({PICKUP} - earlier, later - {PICKUP}) <= INTERVAL '{tolerance_seconds:d}' SECOND"
    on_tile_border = " OR ".join(
        f"cell_{axis} % {_TILE_CELLS} IN (0, {_TILE_CELLS - 1})" for axis in _AXES
    )
    return (
        records.withColumns(_grid_columns("tile", tolerance_seconds * _TILE_CELLS))
        .withColumns(
            {
                "earlier": lag(PICKUP).over(pickup_window),
                "later": lead(PICKUP).over(pickup_window),
            }
        )
        .withColumns(_grid_columns("cell", tolerance_seconds))
        .filter(f"{has_close_pickup} OR {on_tile_border}")
        .withColumns(
            {
                axis: timestamp_to_micros(time_column)
                for axis, time_column in _AXES.items()
            }
        )
        .withColumn("id", monotonically_increasing_id())
        .withColumn(
            "cell", F.min("id").over(Window.partitionBy(*tile_keys, "cell_x", "cell_y"))
        )
        .drop("earlier", "later", "id")
    )


def _grid_columns(prefix: str, width_seconds: int) -> dict[str, Column]:
    return {
        f"{prefix}_{axis}": slot_number(time_column, width_seconds)
        for axis, time_column in _AXES.items()
    }


def _build_cell_edges(candidates: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return one edge for each pair of adjacent cells that contain matching records.

    Each record is assigned to the near or far side of each of its cell pairs. Coordinates are reflected so that
    the far cell lies in the positive direction, and far points are shifted back by the tolerance. The cells are
    connected if a far point's x and y are both at most those of a near point, which a running minimum detects.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    offset_structs = ", ".join(
        f"struct({dx}, {dy}, {is_far})"
        for dx, dy in _NEIGHBOUR_OFFSETS
        for is_far in (0, 1)
    )
    points = candidates.selectExpr(
        "*", f"inline(array({offset_structs})) AS (step_x, step_y, far)"
    ).selectExpr(
        *_EXACT_MATCH_COLUMNS,
        "cell",
        "far",
        "step_x",
        "step_y",
        *(f"cell_{axis} - far * step_{axis} AS near_{axis}" for axis in _AXES),
        *(
            f"step_{axis} * {axis} - far * abs(step_{axis}) * {tolerance_micros}L AS {axis}"
            for axis in _AXES
        ),
    )
    sweep_window = (
        Window.partitionBy(
            *_EXACT_MATCH_COLUMNS, "near_x", "near_y", "step_x", "step_y"
        )
        .orderBy("x", desc("far"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_mins = points.withColumns(
        {
            "lowest_far": expr("min(if(far = 1, y, NULL))").over(sweep_window),
            "far_cell": expr("min(if(far = 1, cell, NULL))").over(sweep_window),
        }
    )
    return (
        running_mins.filter("far = 0 AND lowest_far <= y")
        .selectExpr("cell AS source", "far_cell AS target")
        .distinct()
    )
