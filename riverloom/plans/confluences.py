"""Jobs that find the confluences of river locations and their nearest gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.operators import downstream, gauges
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.operators.skew import lookup_join
from riverloom.operators.spatial import Layer
from riverloom.plans import inputs
from riverloom.runtime import CheckpointedTable, run_concurrently, save
from riverloom.sources.tables import Tables


def site_pair_confluences(
    spark: SparkSession, data_dir: str, max_degrees: float = 0.05
) -> DataFrame:
    """Find the confluence, if any, of every pair of sites within `max_degrees` of each other."""
    tables = Tables(spark, data_dir)
    net = inputs.network(tables)
    pairs, _ = run_concurrently(
        spark,
        lambda: _find_neighbouring_sites(tables, max_degrees),
        lambda: net.successors,
    )
    return downstream.find_confluences(
        net, pairs, deduplicate_flowlines(tables["flowlines"], "lengthkm")
    )


def pair_table_confluences(
    spark: SparkSession, data_dir: str, pairs: DataFrame | str
) -> DataFrame:
    """Find the confluence of segments `comid_a` and `comid_b` for each row of a DataFrame or Parquet table."""
    tables = Tables(spark, data_dir)
    pairs = spark.read.parquet(pairs) if isinstance(pairs, str) else pairs
    return downstream.find_confluences(
        inputs.network(tables),
        pairs,
        deduplicate_flowlines(tables["flowlines"], "lengthkm"),
    )


def segment_confluence(
    spark: SparkSession, data_dir: str, comid_a: int, comid_b: int
) -> DataFrame:
    """Find the confluence of a single pair of segments."""
    pair = spark.sql(
        "SELECT bigint(?) AS comid_a, bigint(?) AS comid_b", [comid_a, comid_b]
    )
    return pair_table_confluences(spark, data_dir, pair)


def point_confluence(
    spark: SparkSession,
    data_dir: str,
    lat_a: float,
    lon_a: float,
    lat_b: float,
    lon_b: float,
) -> DataFrame:
    """Find the confluence of the segments at two points. A point outside all catchments yields nulls."""
    points = spark.sql(
        "SELECT stack(2, 'comid_a', double(?), double(?), 'comid_b', double(?), double(?)) AS (side, lat, lon)",
        [lat_a, lon_a, lat_b, lon_b],
    )
    located_points = inputs.with_catchment_ids(Tables(spark, data_dir), points)
    pair = located_points.groupBy().pivot("side", ["comid_a", "comid_b"]).min("comid")
    return pair_table_confluences(spark, data_dir, save(pair).df)


def nearest_gauges(
    spark: SparkSession, data_dir: str, requests: DataFrame | str | None = None
) -> DataFrame:
    """Find the nearest downstream and upstream gauge for each 'locate' point, for estimating its flow.

    Each gauge includes the river distance in metres and the drainage area ratio that scales its flows to the
    point. Columns are null for a direction with no gauge, and all results are null outside the catchments.
    """
    tables = Tables(spark, data_dir).asking("locate", requests)

    def find_segment_gauges() -> CheckpointedTable:
        sites = save(
            inputs.load_located_sites(tables, ["gauge"]).select("hydroid", "comid")
        )
        lengths = deduplicate_flowlines(tables["flowlines"], "lengthkm")
        nearest = gauges.find_nearest_gauges(inputs.network(tables), sites.df, lengths)
        return save(
            gauges.with_drainage_ratios(save(nearest).df, sites, tables["flow_attrs"])
        )

    points = tables.requests("locate", "lon", "lat")
    located_points, segment_gauges = run_concurrently(
        spark,
        lambda: save(inputs.with_catchment_ids(tables, points).drop("lon", "lat")),
        find_segment_gauges,
    )
    return lookup_join(located_points.df, segment_gauges, "comid", "left")


def _find_neighbouring_sites(tables: Tables, max_degrees: float) -> DataFrame:
    bbox_exprs = (
        f"{axis} AS {bbox_column}"
        for axis, bbox_column in zip(("lon", "lat") * 2, geometry.BBOX_COLUMNS)
    )
    # Pad the bounding boxes by just over half the distance so that all nearby pairs intersect despite rounding.
    sites = Layer(
        inputs.load_located_sites(tables).selectExpr("*", *bbox_exprs),
        margin=0.501 * max_degrees,
    )
    is_near = f"hydroid < other_hydroid AND hypot(lon - other_lon, lat - other_lat) <= {max_degrees}D"
    pairs = (
        sites.near_shapes(sites)
        .filter(is_near)
        .select("hydroid", "other_hydroid", "comid", "other_comid")
    )
    return save(pairs.toDF("site_a", "site_b", "comid_a", "comid_b")).df
