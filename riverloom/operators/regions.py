"""Store a layer partitioned by coarse grid cell, so that a job reads only the regions it needs.

Each shape is stored once, in the *region* that contains its lower left corner. A small directory holds the
bounding box of each region's shapes. The regions that a job needs are derived from its requests at run time
and pushed down to the scan as a partition filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.functions import geometry
from riverloom.operators.spatial import Layer
from riverloom.runtime import (
    CheckpointedTable,
    broadcast_limit,
    run_concurrently,
    aliased_columns,
    read_json,
    write_json,
)

_BBOX_AGGREGATES = {edge: f"{edge[1:]}({edge})" for edge in geometry.BBOX_COLUMNS}

# Candidate region grids, as powers of two above the layer's finest grid. The last has a single cell.
_COARSENING_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 18, 24, 900)

# Requests are aggregated into at most this many bounding boxes per axis.
_SUMMARY_SIDE = 64


def write_regions(layer: Layer, folder: str) -> None:
    """Write a layer to a new folder. Region size and count both grow with the square root of the shape count."""
    spark = layer.df.sparkSession
    grids = [layer.finest_grid + step for step in _COARSENING_LEVELS]
    by_grid = layer.df.selectExpr(
        "xmin", "ymin", f"explode(array({', '.join(map(str, grids))})) AS grid"
    ).groupBy("grid")
    region_counts = dict(
        by_grid.agg(F.approx_count_distinct(F.expr(_region_key_expr("grid")))).collect()
    )
    grid = next(
        grid
        for grid in grids
        if region_counts.get(grid, 0) <= max(math.isqrt(layer.table.rows) // 5, 8)
    )

    keyed_df = layer.table.df.selectExpr("*", f"{_region_key_expr(grid)} AS region")
    # Split a skewed region across write tasks, and into several files so that it can be read in parallel.
    writer = keyed_df.orderBy("region", "xmin", "_shape").write.partitionBy("region")
    writer = writer.option(
        "maxRecordsPerFile", max(8 * math.isqrt(layer.table.rows), 1280)
    )
    _, regions = run_concurrently(
        spark,
        lambda: writer.parquet(f"{folder}/shapes"),
        _build_region_directory(keyed_df).collect,
    )
    layout = {
        "grid": grid,
        "schema": keyed_df.schema.toDDL(),
        "regions": sorted(regions),
    }
    write_json(
        spark, f"{folder}/layout.json", layout | {"metrics": layer.table.metrics}
    )


def _region_key_expr(grid: int | str) -> str:
    return f"floor(xmin / power(2, {grid})) || '_' || floor(ymin / power(2, {grid}))"


def _build_region_directory(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy("region").agg(
        *aliased_columns(
            n_shapes="count(1)", n_bytes="sum(length(geom))", **_BBOX_AGGREGATES
        )
    )


class RegionStore:
    """Reader for a layer written to ``folder`` by :func:`write_regions`. ``geom`` is its only variable-width column."""

    def __init__(self, spark: SparkSession, folder: str):
        geometry.register(spark)
        self._layout = read_json(spark, f"{folder}/layout.json")
        self._shapes = spark.read.schema(self._layout["schema"]).parquet(
            f"{folder}/shapes"
        )

    def directory(self) -> DataFrame:
        """Return ``region, n_shapes, n_bytes`` and each region's bounding box, computed from the data files."""
        return _build_region_directory(self._shapes)

    def whole(self) -> Layer:
        return self._layer(self._layout["regions"])

    def around(self, boxes: DataFrame) -> Layer:
        """Return the layer pruned to the regions whose shapes may intersect any of the bounding boxes."""
        regions = self._layout["regions"]
        if not regions:
            return self.whole()
        west, south, east, north = np.array([region[3:] for region in regions]).T
        intersects_layer = f"""xmax >= {west.min()}D AND xmin <= {east.max()}D
                            AND ymax >= {south.min()}D AND ymin <= {north.max()}D"""
        bucket_exprs = (
            f"pmod(floor({edge} / power(2, {self._layout['grid']})), {_SUMMARY_SIDE})"
            for edge in ("xmin", "ymin")
        )
        merged_boxes = (
            boxes.filter(intersects_layer)
            .groupBy(*map(F.expr, bucket_exprs))
            .agg(*aliased_columns(**_BBOX_AGGREGATES))
        )
        region_mask = np.zeros(len(regions), bool)
        for box in merged_boxes.collect():
            region_mask |= (
                (box.xmax >= west)
                & (box.xmin <= east)
                & (box.ymax >= south)
                & (box.ymin <= north)
            )
        return self._layer(list(compress(regions, region_mask)))

    def around_points(self, points: DataFrame) -> Layer:
        """Return the layer pruned to the regions whose shapes may contain any ``lon, lat`` point."""
        return self.around(
            points.selectExpr("lon", "lat", "lon", "lat").toDF(*geometry.BBOX_COLUMNS)
        )

    def among(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the rows selected by ``key_filter``, reading geometry only from regions with a match."""
        matched_regions = {
            row.region
            for row in key_filter(self._shapes).select("region").distinct().collect()
        }
        pruned_layer = self._layer(
            [
                region
                for region in self._layout["regions"]
                if region[0] in matched_regions
            ]
        )
        return key_filter(pruned_layer.df.drop("scale"))

    def _layer(self, regions: Sequence[list]) -> Layer:
        quoted_names = ", ".join(
            f"'{name}'" for name in ["", *(region[0] for region in regions)]
        )
        n_rows, n_bytes = (
            sum(region[column] for region in regions) for column in (1, 2)
        )
        shapes = self._shapes.filter(f"region IN ({quoted_names})").drop("region")
        limit = broadcast_limit(shapes.sparkSession)
        return Layer(
            CheckpointedTable(
                shapes, n_rows, {"geom": n_bytes}, self._layout["metrics"], limit
            )
        )
