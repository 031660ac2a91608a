"""Compute basin boundaries tile by tile, so that no task ever overlays or buffers a whole basin.

Each tile produces *arcs*, the boundary segments within it, and directed edges along its *seams*, the sides
it shares with its neighbours. Where a polygon continues into the next tile, the two tiles emit seam edges in
opposite directions, which cancel out in a grouped sum. The remaining arcs form the basin's closed rings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators.basins import Basins
from riverloom.operators.paths import FlowPaths
from riverloom.operators.spatial import Layer
from riverloom.runtime import CheckpointedTable, aliased_columns, save, repartition_by

# Tiles are 2**TILE_GRID grid cells wide, so each holds a few hundred shapes.
TILE_GRID = 3

# A shape is assigned to at most 2**_MAX_HALVINGS tiles along each axis.
_MAX_HALVINGS = 8

# Minimum tile width in degrees. Keeps tiles far wider than the rounding error at their seams, even for tiny shapes.
_MIN_WIDTH = 1e-6

# A polygon overlaid on a basin is first clipped into square blocks, 2**BLOCK_GRID tiles wide.
BLOCK_GRID = 3

# Number of overlapping basins per batch. Basins in a batch share one copy of their common arcs.
_BATCH_SIZE = 16

_TILE_KEYS = ("tile_x", "tile_y")


class BasinTiles:
    """The ``shapes(segment_id, ...)`` of many basins, unioned per tile and patch.

    Each tile also includes the shapes within distance ``reach`` of it. The ``by`` columns group the final
    results. The ``apart`` columns are extra grouping keys for the initial union only. Shapes that already have
    a ``patch_id`` from :meth:`Basins.placed` skip the patch lookup.
    """

    def __init__(
        self,
        basins: Basins,
        shapes: Layer,
        merge: str = geometry.try_union_sql("geom"),
        reach: float = 0.0,
        by: Sequence[str] = (),
        apart: Sequence[str] = (),
    ):
        min_grids = (scale - _MAX_HALVINGS for scale in shapes.table.metrics["scales"])
        self.width = max(
            2.0 ** max([shapes.finest_grid + TILE_GRID, *min_grids]),
            _MIN_WIDTH,
            8 * reach,
        )
        self._by = tuple(by)
        self._tile = [*by, *_TILE_KEYS]
        patch_shapes = (
            shapes.df
            if "patch_id" in shapes.df.columns
            else basins.placed(shapes.df, "segment_id")
        )
        explode_tiles_expr = (
            f"posexplode(geo_deal(geom, {self.width}D, {reach}D)) AS (nth, dealt)"
        )
        self._pieces = save(
            patch_shapes.selectExpr("patch_id", *by, *apart, explode_tiles_expr)
            .selectExpr("* EXCEPT (dealt)", "dealt.*")
            .groupBy(*self._tile, "patch_id", *apart)
            .agg(*aliased_columns(geom=merge, n_polygons="count_if(nth = 0)"))
        )
        self._uses = save(
            self._pieces.df.join(basins.reach.side("outlet_id", "patch_id"), "patch_id")
            .groupBy("outlet_id", *self._tile)
            .agg(
                *aliased_columns(
                    patches="sort_array(collect_set(patch_id))",
                    n_polygons="sum(n_polygons)",
                )
            )
            .selectExpr("*", "xxhash64(patches) AS combination")
        ).df

    def borders(self, function: str, *arguments: str) -> TileGeometries:
        """Compute ``arcs, seams, faces`` for each basin in each tile.

        The SQL ``function`` computes them from ``arguments``, which are SQL aggregates over the basin's pieces
        in the tile.
        """
        return self._drawn(
            f"{function}({', '.join(arguments)}, {self.width}D, tile_x, tile_y)",
            "drawn.*",
        )

    def overlay(self, polygons: DataFrame) -> DataFrame:
        """Return ``outlet_id, basin_area, shared_area`` for each basin in the valid ``polygons(outlet_id, geom)``.

        Both areas are summed over tiles. A polygon is clipped only to the blocks that its basin occupies, so an
        oversized polygon adds no cost, and each tile is joined only to the part within its own block.
        """
        block_origin = {
            f"block_{axis}": f"shiftleft(shiftright(tile_{axis}, {BLOCK_GRID}), {BLOCK_GRID})"
            for axis in "xy"
        }
        block_keys = ["outlet_id", *block_origin]
        block_polygons = (
            self._uses.select("outlet_id", *aliased_columns(**block_origin))
            .distinct()
            .join(polygons, "outlet_id")
        )
        clip_expr = f"geo_tile_part(geom, {self.width}D, block_x, block_y, {2**BLOCK_GRID}) AS part"
        clipped_polygons = repartition_by(block_polygons, *block_keys).selectExpr(
            *block_keys, clip_expr
        )
        basin_geoms = self._drawn(
            f"geo_tile_part({geometry.strict_union_sql('geom')}, {self.width}D, tile_x, tile_y, 1)"
        )
        return (
            repartition_by(
                basin_geoms.by_basin().select(
                    "outlet_id", "drawn", *aliased_columns(**block_origin)
                ),
                *block_keys,
            )
            .join(clipped_polygons.hint("merge"), block_keys)
            .groupBy("outlet_id")
            .agg(
                *aliased_columns(
                    basin_area="sum(geo_area(drawn))",
                    shared_area="sum(geo_shared_area(drawn, part))",
                )
            )
        )

    def _drawn(self, agg_expr: str, select_expr: str = "drawn") -> TileGeometries:
        """Evaluate ``agg_expr`` as ``drawn`` over each basin's pieces per tile, then project ``select_expr``."""
        group_keys = [*self._tile, "combination"]
        # Co-partition combinations and pieces by tile to avoid shuffling each piece once per combination.
        tile_geoms = save(
            repartition_by(
                self._uses.selectExpr(*group_keys, "patches").distinct(), *self._tile
            )
            .join(
                repartition_by(self._pieces.df, *self._tile).hint("merge"), self._tile
            )
            .filter("array_contains(patches, patch_id)")
            .groupBy(*group_keys)
            .agg(*aliased_columns(drawn=agg_expr))
            .selectExpr(*group_keys, select_expr)
        )
        return TileGeometries(self._uses.drop("patches"), tile_geoms, self._by)


@dataclass(frozen=True)
class TileGeometries:
    """The deduplicated geometry of each basin in each tile.

    Nested basins usually have the same pieces in a tile. ``drawn`` stores one row per distinct combination, and
    ``uses(outlet_id, <by>, tile_x, tile_y, combination, n_polygons)`` maps basins to those combinations.
    """

    uses: DataFrame
    drawn: CheckpointedTable
    by: tuple[str, ...]

    @property
    def _key(self) -> list[str]:
        return [*self.by, *_TILE_KEYS, "combination"]

    def by_basin(self) -> DataFrame:
        """Return each tile geometry once per basin that uses it, with the columns of ``uses``."""
        return self.uses.join(self.drawn.side(), self._key)

    def with_outlets(self) -> DataFrame:
        """Return each tile geometry once, with an ``outlets`` array of the basins that use it."""
        outlet_lists = self.uses.groupBy(*self._key).agg(
            *aliased_columns(outlets="collect_list(outlet_id)")
        )
        return outlet_lists.join(self.drawn.side(), self._key)

    def gathered(self, beside: DataFrame | None = None) -> DataFrame:
        """Return ``outlet_id, <by>, n_polygons, arcs`` per basin, collecting its :func:`build_closed_arcs` in an array.

        Basins are batched by the MinHash of their tiles, which heavily overlapping basins are likely to share.
        The columns of ``beside(outlet_id, ...)`` are joined early, while the rows are still narrow.
        """
        basin_keys = ["outlet_id", *self.by]
        batch_keys = ["_family", "_batch"]
        tile_keys_sql = ", ".join(_TILE_KEYS)
        basin_aggs = aliased_columns(
            n_polygons="sum(n_polygons)",
            _family=f"min(xxhash64({', '.join([*self.by, tile_keys_sql])}))",
            _drawings=f"collect_list(struct({tile_keys_sql}, combination))",
        )
        row_index_expr = f"row_number() OVER (PARTITION BY _family ORDER BY n_polygons, {', '.join(basin_keys)}) - 1"
        slot_expr = f"dense_rank() OVER (PARTITION BY _family, _batch ORDER BY {', '.join(self._key)}) - 1 AS _slot"
        slots = save(
            self.uses.groupBy(*basin_keys)
            .agg(*basin_aggs)
            .selectExpr("*", f"({row_index_expr}) div {_BATCH_SIZE} AS _batch")
            .selectExpr("* EXCEPT (_drawings)", "inline(_drawings)")
            .selectExpr("*", slot_expr)
        ).df
        slot_arcs = (
            slots.select(*batch_keys, "_slot", *self._key)
            .distinct()
            .join(self.drawn.side(*self._key, "arcs"), self._key)
        )
        sorted_arcs_agg = aliased_columns(
            _shared="sort_array(collect_list(struct(_slot, arcs))).arcs"
        )
        batch_arcs = (
            repartition_by(slot_arcs, *batch_keys)
            .groupBy(*batch_keys)
            .agg(*sorted_arcs_agg)
        )
        open_seams = (
            _find_open_seams(self.by_basin(), self.by)
            .groupBy(*basin_keys)
            .agg(*aliased_columns(_hairs="collect_list(arcs)"))
        )
        basin_slots = slots.groupBy(*batch_keys, *basin_keys, "n_polygons").agg(
            *aliased_columns(_slots="collect_list(_slot)")
        )
        basin_slots = basin_slots.join(open_seams, basin_keys, "left")
        if beside is not None:
            basin_slots = basin_slots.join(beside, "outlet_id", "left")
        arcs_expr = "concat(transform(_slots, slot -> _shared[slot]), coalesce(_hairs, array())) AS arcs"
        joined = repartition_by(basin_slots, *batch_keys).join(
            batch_arcs.hint("merge"), batch_keys
        )
        return joined.selectExpr(
            "* EXCEPT (_family, _batch, _slots, _shared, _hairs)", arcs_expr
        )


def build_closed_arcs(borders: DataFrame, *by: str) -> DataFrame:
    """Return ``outlet_id, <by>, n_polygons, arcs`` for the tile arcs and the seam segments that do not cancel out.

    Those segments are mostly tiny artifacts, left where two tiles rounded the same intersection differently.
    """
    arcs = borders.selectExpr("outlet_id", *by, "n_polygons", "arcs")
    return arcs.union(
        _find_open_seams(borders, by).selectExpr("outlet_id", *by, "0L", "arcs")
    )


def _find_open_seams(borders: DataFrame, by: Sequence[str]) -> DataFrame:
    seam_keys = ["outlet_id", *by, "is_upright", "seam"]
    seam_window = f"OVER (PARTITION BY {', '.join(seam_keys)} ORDER BY along)"
    unmatched_segments = (
        borders.selectExpr("outlet_id", *by, "inline(seams)")
        .repartition(*seam_keys)
        .groupBy(*seam_keys, "along")
        .agg(*aliased_columns(step="sum(step)"))
        .filter("step <> 0")
        .selectExpr(
            *seam_keys,
            "along",
            f"sum(step) {seam_window} AS direction",
            f"lead(along) {seam_window} AS onward",
        )
        .filter("direction <> 0")
        .selectExpr(
            "*",
            "if(direction > 0, along, onward) AS first",
            "if(direction > 0, onward, along) AS last",
        )
    )
    segment_expr = "if(is_upright, geo_segment(seam, first, seam, last), geo_segment(first, seam, last, seam))"
    return unmatched_segments.selectExpr("outlet_id", *by, f"{segment_expr} AS arcs")


def walk_rings(arcs: DataFrame) -> CheckpointedTable:
    """Label each arc from :func:`build_closed_arcs` with its ring, as ``outlet_id, ring, geom, area, lon, lat``.

    The arcs form a half-edge table. Each arc's successor is the one that turns furthest left at its end, and
    pointer jumping labels the cycles in a number of passes logarithmic in their length. Summing ``area`` over a
    ring's arcs gives its signed area, negative if clockwise. ``lon, lat`` is a point on the arc.
    """
    edges = arcs.selectExpr("outlet_id", "inline(geo_arcs(arcs))")
    edges = save(edges.selectExpr("*", "monotonically_increasing_id() AS id"))
    is_open = "from_x <> to_x OR from_y <> to_y"
    next_edges = edges.side(
        "outlet_id",
        "from_x AS to_x",
        "from_y AS to_y",
        "id AS next",
        "heading AS turn",
        where=is_open,
    )
    candidates = (
        edges.df.filter(is_open)
        .join(next_edges, ["outlet_id", "to_x", "to_y"])
        .groupBy("id")
    )
    paths = FlowPaths(
        candidates.agg(
            *aliased_columns(next_id="max_by(next, pmod(turn - backward, 2 * pi()))")
        ),
        jump_tables=False,
    )
    labelled_arcs = edges.df.join(paths.ends.side("id", "cycle_id"), "id", "left")
    return save(
        labelled_arcs.selectExpr(
            "outlet_id", "coalesce(cycle_id, id) AS ring", "geom", "area", "lon", "lat"
        )
    )
