"""Spatial joins implemented as equi-joins on grid cells.

Shapes are assigned to the cells that their bounding boxes intersect, joined by cell, filtered by bounding box
and only then tested exactly. The cell size adapts to the data. Unusually large shapes use a coarser grid,
so no shape is replicated more than a few dozen times. A small layer is broadcast, with its cell index
separate from its shapes. Otherwise skewed cells are salted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.functions import geometry
from riverloom.operators.skew import salted_join, tiled_join
from riverloom.runtime import (
    CheckpointedTable,
    aliased_columns,
    save,
    ensure_parallelism,
    repartition_by,
)

# Cell widths are powers of two, identified by their exponent. Each grid is 2**_GRID_STEP times coarser
# than the previous one, and holds the shapes that are up to that many of its cells wide.
_GRID_STEP = 3

# Exact geometry tests cost far more than a plain lookup, so skewed cells are salted at lower thresholds.
_ROWS_PER_SALT = 5_000
_PAIRS_PER_TASK = 20_000

# Overlaps below this fraction of a polygon's area are rounding noise along a shared boundary.
MIN_SHARE = 1e-9

# Polygons with more vertices than this are tiled for overlay. Below it, a cell cover saves more than tiling would.
_MAX_UNTILED_POINTS = 2048

# Number of cells along each side of the polygon cover produced by ``geo_cover``.
_COVER_SIDE = 32


class Layer:
    """Checkpointed shapes, with the size statistics that determine their grid.

    ``shapes`` has ``geom`` and the bounding-box columns. ``margin`` pads every box, and ``metrics`` are
    additional SQL aggregates to collect. ``shapes`` may also be the ``table`` of a layer, or a subset of it.
    """

    def __init__(
        self, shapes: DataFrame | CheckpointedTable, margin: float = 0.0, **metrics: str
    ):
        if isinstance(shapes, DataFrame):
            geometry.register(shapes.sparkSession)
            other_columns = [
                name for name in shapes.columns if name not in geometry.BBOX_COLUMNS
            ]
            padded_bbox = [
                f"{edge} {sign} {margin}D AS {edge}"
                for edge, sign in zip(geometry.BBOX_COLUMNS, "--++")
            ]
            scale_expr = "int(ceil(log2(least(greatest(xmax - xmin, ymax - ymin, 1e-9), 1e308)))) AS scale"
            shapes = save(
                shapes.selectExpr(*other_columns, *padded_bbox).selectExpr(
                    "*", scale_expr, "monotonically_increasing_id() AS _shape"
                ),
                small_scale="coalesce(percentile_approx(scale, 0.25, 100), 0)",
                scales="collect_set(scale)",
                squares="coalesce(sum(power(4, least(scale, 99))), 0)",
                **metrics,
            )
        self.table = shapes
        self.df = shapes.df.drop("_shape")
        self.finest_grid: int = self.table.metrics["small_scale"] + 1

    @classmethod
    def of_polygons(cls, df: DataFrame) -> Layer:
        """Build a layer from the rows of ``df`` whose ``wkt`` is a valid polygon."""
        return cls(
            geometry.filter_valid_polygons(ensure_parallelism(df)).drop(
                "geom_type", "n_points"
            )
        )

    @classmethod
    def of_tiles(cls, polygons: DataFrame) -> Layer:
        """Build a tiled layer from valid ``polygons(..., geom)``, for overlay with :meth:`near_tiles`.

        Complex polygons are clipped to grid cells, which are halved until each tile has few vertices. The ``cut``
        metric counts those tiles. Every tile has a ``cover`` that marks cells as inside, outside or on its boundary.
        """
        keys = [
            name
            for name in polygons.columns
            if name not in (*geometry.GEOMETRY_COLUMNS, "scale")
        ]
        flagged = polygons.selectExpr(
            *keys, "geom", f"length(geom) > {16 * _MAX_UNTILED_POINTS} AS is_cut"
        )
        tiles = flagged.selectExpr(
            *keys, "is_cut", "explode(if(is_cut, geo_tiles(geom), array(geom))) AS geom"
        )
        tiles_with_cover = geometry.with_geometry_columns(tiles).selectExpr(
            "* EXCEPT (geom_type, n_points)", "geo_cover(geom) AS cover"
        )
        return cls(tiles_with_cover, cut="count_if(is_cut)")

    def near_points(
        self,
        points: DataFrame | CheckpointedTable,
        how: str = "inner",
        condition: str = "true",
    ) -> DataFrame:
        """Join ``points(<id>, lon, lat, ...)`` to the shapes whose bounding box contains them and that satisfy ``condition``.

        If ``points`` is a small checkpointed table, a large layer shuffles only the shapes in the points' cells.
        """
        points_table, points = (
            (points, points.df)
            if isinstance(points, CheckpointedTable)
            else (None, points)
        )
        grids = self._grids(self.finest_grid)
        point_cells = points.selectExpr(
            "*", f"explode(array({_to_sql_list(grids)})) AS _grid"
        ).selectExpr(
            *points.columns, f"{_cell_key_expr('_grid', 'lon', 'lat')} AS _cell"
        )
        join_condition = f"if(lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax, {condition}, false)"
        if (cell_index := self._small_cells(self.finest_grid)) is None:
            shape_cells = self._cells(self.finest_grid).drop(
                "_grid", "_is_native", "_shape"
            )
            if points_table and (
                requested_cells := points_table.narrowed(
                    point_cells, points_table.rows * len(grids)
                )
            ).is_small("_cell"):
                shape_cells = shape_cells.join(
                    requested_cells.side("_cell"), "_cell", "left_semi"
                )
            return salted_join(
                point_cells, shape_cells, "_cell", how, join_condition, _ROWS_PER_SALT
            ).drop("_cell")
        candidates = repartition_by(point_cells, points.columns[0]).join(
            cell_index, "_cell", how
        )
        joined = candidates.join(
            self.table.side(), F.expr(f"_near = _shape AND {join_condition}"), how
        )
        return joined.selectExpr(*points.columns, *self.df.columns)

    def near_shapes(self, other: Layer) -> DataFrame:
        """Return each pair of shapes whose bounding boxes intersect, once. Columns of ``other`` are prefixed ``other_``.

        A pair is joined on the grid of its larger shape, and deduplicated by keeping only the cell that
        contains the lower left corner of the boxes' intersection (Dittrich and Seeger, 2000).
        """
        finest_grid = min(self.finest_grid, other.finest_grid)
        left = self._cells(finest_grid, other._grids(finest_grid)).drop("_shape")
        prefixed_columns = [f"{name} AS other_{name}" for name in other.df.columns]
        reference_cell = _cell_key_expr(
            "_grid", "greatest(xmin, other_xmin)", "greatest(ymin, other_ymin)"
        )
        boxes_intersect = "xmin <= other_xmax AND other_xmin <= xmax AND ymin <= other_ymax AND other_ymin <= ymax"
        condition = f"{boxes_intersect} AND (_is_native OR _other_is_native) AND {reference_cell} = _cell"
        if (
            cell_index := other._small_cells(finest_grid, self._grids(finest_grid))
        ) is None:
            right = other._cells(finest_grid, self._grids(finest_grid))
            right = right.selectExpr(
                "_shape", "_cell", "_is_native AS _other_is_native", *prefixed_columns
            )
            pairs = tiled_join(left, right, "_cell", condition, _PAIRS_PER_TASK)
        else:
            right = other.table.side("_shape AS _near", *prefixed_columns)
            pairs = (
                left.join(cell_index, "_cell").join(right, "_near").filter(condition)
            )
        return pairs.drop(
            "_cell", "_grid", "_is_native", "_other_is_native", "_near", "_shape"
        )

    def near_tiles(self, tiles: Layer) -> DataFrame:
        """Return the :meth:`near_shapes` pairs with an :meth:`of_tiles` layer, pruned by the tiles' covers.

        A pair whose box touches only outside cells is dropped, and one that touches only inside cells is
        flagged ``is_inside``. Only the remaining pairs, along a boundary, need an exact geometry test.
        """

        def cover_index_expr(axis: str, edge: str) -> str:
            fraction = f"try_divide({axis}{edge} - other_{axis}min, other_{axis}max - other_{axis}min)"
            return f"int(least(greatest({_COVER_SIDE} * {fraction}, 0), {_COVER_SIDE - 1}))"

        cover_rows = f"slice(other_cover, {cover_index_expr('y', 'min')} + 1, {cover_index_expr('y', 'max')} - {cover_index_expr('y', 'min')} + 1)"
        column_mask = f"(shiftleft(2L, {cover_index_expr('x', 'max')}) - shiftleft(1L, {cover_index_expr('x', 'min')}))"
        within_tile_bbox = "xmin >= other_xmin AND xmax <= other_xmax AND ymin >= other_ymin AND ymax <= other_ymax"
        return (
            self.near_shapes(tiles)
            .selectExpr(
                "*",
                geometry.evaluate_once_sql(
                    f"aggregate({cover_rows}, 0L, (seen, row) -> seen | row)", "_seen"
                ),
            )
            .filter(f"_seen & {column_mask} <> 0")
            .selectExpr(
                "* EXCEPT (_seen, other_cover)",
                f"{within_tile_bbox} AND shiftrightunsigned(_seen, {_COVER_SIDE}) & {column_mask} = 0 AS is_inside",
            )
        )

    def overlaps(self, other: Layer, where: str = "true") -> DataFrame:
        """Return the :meth:`near_shapes` pairs that satisfy ``where``, with the ``shared_area`` of their polygons."""
        shared_area = geometry.evaluate_once_sql(
            "geo_shared_area(geom, other_geom)", "shared_area"
        )
        return self.near_shapes(other).filter(where).selectExpr("*", shared_area)

    def _grids(self, finest_grid: int) -> list[int]:
        steps = {
            max(scale - finest_grid - 1, 0) // _GRID_STEP
            for scale in self.table.metrics["scales"]
        }
        return [finest_grid + _GRID_STEP * step for step in sorted(steps or {0})]

    def _small_cells(
        self, finest_grid: int, other_grids: Sequence[int] = ()
    ) -> DataFrame | None:
        """Return a broadcast cell-to-shape index, or None if the shapes or the worst-case index are too large."""
        # A shape that is w cells wide intersects at most (w + 2)**2 cells, which is no more than 5 * (w**2 + 1).
        n_rows = self.table.rows
        sum_squared_widths = (
            int(self.table.metrics["squares"] / 4.0 ** min(finest_grid, 90)) + 1
        )
        max_cells = min(
            n_rows * (2**_GRID_STEP + 1) ** 2, 5 * (sum_squared_widths + n_rows)
        ) + 4 * n_rows * len(other_grids)
        columns = ("_cell", "_shape AS _near", "_is_native AS _other_is_native")
        if not (
            self.table.is_small()
            and replace(self.table, rows=max_cells).is_small(*columns)
        ):
            return None
        return F.broadcast(self._cells(finest_grid, other_grids).selectExpr(*columns))

    def _cells(self, finest_grid: int, other_grids: Iterable[int] = ()) -> DataFrame:
        """Return one row per shape and cell, on the shape's native grid and on each coarser grid in ``other_grids``."""
        native_grid = f"int({finest_grid} + {_GRID_STEP} * (greatest(scale - {finest_grid} - 1, 0) div {_GRID_STEP}))"
        grids = f"array_distinct(array({_to_sql_list(['_native', *other_grids])}))"
        return (
            self.table.df.selectExpr("*", f"{native_grid} AS _native")
            .selectExpr("*", f"explode({grids}) AS _grid")
            .filter("_grid >= _native")
            .selectExpr(
                "*",
                f"explode(sequence({_cell_index_expr('_grid', 'xmin')}, {_cell_index_expr('_grid', 'xmax')})) AS _x",
            )
            .selectExpr(
                "*",
                f"explode(sequence({_cell_index_expr('_grid', 'ymin')}, {_cell_index_expr('_grid', 'ymax')})) AS _y",
            )
            .selectExpr(
                "*", "_grid = _native AS _is_native", "xxhash64(_grid, _x, _y) AS _cell"
            )
            .drop("_native", "_x", "_y")
        )


def _to_sql_list(values: Iterable[object]) -> str:
    return ", ".join(map(str, values))


def _cell_index_expr(grid: str, coordinate: str) -> str:
    return f"floor({coordinate} / power(2, {grid}))"


def _cell_key_expr(grid: str, x: str, y: str) -> str:
    return f"xxhash64({grid}, {_cell_index_expr(grid, x)}, {_cell_index_expr(grid, y)})"


def sort_by_grid_cell(shapes: DataFrame) -> DataFrame:
    """Sort shapes by progressively finer grid cells, so that each file covers a compact region for data skipping."""
    sort_keys = (
        _cell_index_expr(str(grid), edge)
        for grid in (3, 0, -3)
        for edge in ("xmin", "ymin")
    )
    return shapes.orderBy(*map(F.expr, sort_keys), F.xxhash64(*shapes.columns))


def locate_points(
    points: DataFrame | CheckpointedTable, catchments: Layer
) -> DataFrame:
    """Add to distinct ``points`` the lowest ``comid`` whose catchment strictly contains ``lon, lat``, or null."""
    matches = catchments.near_points(points, "left", "geo_contains(geom, lon, lat)")
    columns = (points.df if isinstance(points, CheckpointedTable) else points).columns
    return matches.groupBy(*columns).agg(*aliased_columns(comid="min(comid)"))


def snap_points(
    points: DataFrame,
    flowlines: DataFrame,
    max_distance: float = 0.01,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Add ``comid`` and ``distance`` of the nearest of ``flowlines(comid, wkt)`` within ``max_distance``.

    Lines within ``tolerance`` of the minimum distance are tied, and the lowest comid breaks the tie.
    Each distinct location is searched once.
    """
    lines = (
        geometry.parse(ensure_parallelism(flowlines))
        .filter(geometry.IS_LINE)
        .selectExpr("comid", "geom", *geometry.BBOX_COLUMNS)
    )
    layer = Layer(lines, margin=max_distance + 2 * tolerance)
    nearest = (
        layer.near_points(
            points.selectExpr("xxhash64(lon, lat) AS spot", "lon", "lat").distinct()
        )
        .selectExpr(
            "lon",
            "lat",
            "comid",
            geometry.evaluate_once_sql("geo_distance(geom, lon, lat)", "gap"),
        )
        .filter(f"gap <= {max_distance + tolerance}D")
        .selectExpr("*", "min(gap) OVER (PARTITION BY lon, lat) AS distance")
        .filter(f"distance <= {max_distance}D AND gap - distance <= {tolerance}D")
        .groupBy("lon", "lat")
        .agg(*aliased_columns(comid="min(comid)", distance="min(distance)"))
    )
    return salted_join(points, nearest, ["lon", "lat"], "left")


def find_overlapping_catchments(catchments: Layer) -> DataFrame:
    """Return ``comid_a, comid_b, ratio_a, ratio_b``: overlapping catchments and the overlap's fraction of each area."""
    return (
        catchments.overlaps(catchments, "comid < other_comid")
        .selectExpr(
            "comid AS comid_a",
            "other_comid AS comid_b",
            "try_divide(shared_area, area) AS ratio_a",
            "try_divide(shared_area, other_area) AS ratio_b",
        )
        .filter(f"greatest(ratio_a, ratio_b) > {MIN_SHARE}")
    )
