"""Jobs that compute basin reports for arbitrary segment lists, without traversing the network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.functions import units
from riverloom.operators import channels, land_use
from riverloom.operators.basins import Basins
from riverloom.operators.dissolve import DissolveRetryPolicy, dissolve
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently, aliased_columns, save
from riverloom.sources.schemas import has_digits
from riverloom.sources.tables import Tables


def segment_list_report(
    spark: SparkSession,
    data_dir: str,
    area_units: str = "sqmi",
    length_units: str = "km",
) -> DataFrame:
    """Return the land use, main channel statistics and outline of each subbasin in the source data.

    A subbasin groups the flowlines that share an eight-digit reach code prefix. Its outlet is
    the member with the largest cumulative drainage area.
    """
    tables = Tables(spark, data_dir)
    valid_flowlines = tables["flowlines"].filter(has_digits("reachcode", 14))
    members = save(
        deduplicate_flowlines(valid_flowlines, "left(reachcode, 8) AS list_id")
    ).df
    members_by_list = members.join(tables["flow_attrs"], "comid", "left").groupBy(
        "list_id"
    )
    outlets = members_by_list.agg(
        *aliased_columns(outlet_id="max_by(comid, struct(cumdrainag, ~comid))")
    )
    return list_table_report(
        spark, data_dir, members, outlets, area_units, length_units
    )


def list_table_report(
    spark: SparkSession,
    data_dir: str,
    members: DataFrame | str,
    outlets: DataFrame | str,
    area_units: str = "sqmi",
    length_units: str = "km",
    own_polygons: bool = False,
    max_margin: float = DissolveRetryPolicy.max_margin,
    hull_share: float = DissolveRetryPolicy.hull_share,
) -> DataFrame:
    """Return the land use, main channel statistics and outline of each given segment list. Lists may overlap.

    `members` (list_id, comid) and `outlets` (list_id, outlet_id) are DataFrames or Parquet paths. The
    outline is dissolved from the members' catchments or, with `own_polygons`, from their feature geometries.
    A failed union is retried with margins up to `max_margin`. After that, catchments fall back to the faces
    they enclose, and features fall back to a concave hull with `hull_share` of the convex hull's area.
    """
    area_factor = units.get_unit_factor(area_units, units.AREA_FACTORS)
    length_factor = units.get_unit_factor(length_units, units.LENGTH_FACTORS)
    tables = Tables(spark, data_dir)
    members, outlets = (
        spark.read.parquet(source) if isinstance(source, str) else source
        for source in (members, outlets)
    )
    basins = Basins.of_members(
        members.selectExpr("list_id AS outlet_id", "comid AS segment_id").dropna()
    )
    list_outlets = save(
        outlets.groupBy("list_id")
        .agg(*aliased_columns(comid="min(outlet_id)"))
        .toDF("outlet_id", "comid")
    ).df

    load_polygons = inputs.member_features if own_polygons else inputs.member_catchments
    retry_policy = DissolveRetryPolicy(
        max_margin=max_margin,
        last_resort="hull" if own_polygons else "faces",
        hull_share=hull_share,
    )
    outlines, land_use_totals, channel_totals = run_concurrently(
        spark,
        lambda: dissolve(basins, load_polygons(tables, basins), retry_policy),
        lambda: save(
            land_use.aggregate_by_basin(
                basins, tables["catchments"], tables["land_cover"]
            )
        ).df,
        lambda: save(
            channels.channel_totals(
                basins, tables["flowlines"], tables["flow_attrs"], list_outlets
            )
        ).df,
    )
    basin_totals = (
        basins.sizes()
        .join(list_outlets, "outlet_id", "left")
        .join(land_use_totals, "outlet_id", "left")
    )
    land_use_report = land_use.build_report(
        basin_totals, f"{area_factor}D", "outlet_id", "n_members", "comid"
    )
    report = land_use_report.join(channel_totals, "outlet_id", "left").join(
        outlines, "outlet_id"
    )
    return report.selectExpr(
        "outlet_id AS list_id",
        "n_members",
        "comid AS outlet_id",
        *land_use_report.columns[3:],
        "coalesce(n_segments, 0) AS n_segments",
        *channels.channel_measures_sql(f"{length_factor}D"),
        "length_slope_sum",
        "n_polygons",
        "wkt",
        "area",
    )


def single_list_report(
    spark: SparkSession,
    data_dir: str,
    comids: Sequence[int],
    outlet_id: int,
    area_units: str = "sqmi",
    length_units: str = "km",
    own_polygons: bool = False,
    max_margin: float = DissolveRetryPolicy.max_margin,
    hull_share: float = DissolveRetryPolicy.hull_share,
) -> DataFrame:
    """Return the land use, main channel statistics and outline of one list of IDs. See `list_table_report`."""
    outlet = spark.sql("SELECT 'list' AS list_id, bigint(?) AS outlet_id", [outlet_id])
    members = outlet.withColumn(
        "comid", F.explode(F.lit(list(comids)).cast("array<bigint>"))
    )
    options = (area_units, length_units, own_polygons, max_margin, hull_share)
    return list_table_report(spark, data_dir, members, outlet, *options)
