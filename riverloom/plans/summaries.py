"""Jobs that summarize basins and rivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import units
from riverloom.operators import channels, land_use, properties
from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.skew import salted_join
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently
from riverloom.sources.tables import Tables


def basin_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area of each land-cover class upstream of the outlet of each 'basin' request."""
    tables = Tables(spark, data_dir)
    totals = land_use.aggregate_by_basin(
        inputs.load_requested_basin_sums(tables),
        tables["catchments"],
        tables["land_cover"],
    )
    request_totals = salted_join(
        tables.requests("basin", "outlet_id", "area_units"), totals, "outlet_id", "left"
    )
    return land_use.build_report(
        request_totals,
        units.unit_factor_sql("area_units", units.AREA_FACTORS, "sqmi"),
        "request_id",
    )


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main channel's length, slope and drainage area for each 'basin' request."""
    tables = Tables(spark, data_dir)
    totals = channels.channel_totals(
        inputs.load_requested_basin_sums(tables),
        tables["flowlines"],
        tables["flow_attrs"],
    )
    return salted_join(
        tables.requests("basin", "outlet_id", "length_units"),
        totals,
        "outlet_id",
        "left",
    ).selectExpr(
        "request_id",
        "coalesce(n_segments, 0) AS n_segments",
        *channels.channel_measures_sql(
            units.unit_factor_sql("length_units", units.LENGTH_FACTORS, "km")
        ),
        "length_slope_sum",
    )


def point_basin_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Return the size, land use and main channel statistics of the basin upstream of each 'delineate' point.

    Land use is in square miles and channel length in kilometres. Writes ``point_basin_reports``.
    """
    tables = Tables(spark, data_dir, out_dir).asking("delineate", requests)
    net = inputs.network(tables)
    outlets = inputs.resolve_point_outlets(tables, net)
    report = salted_join(
        outlets,
        _compute_basin_characteristics(tables, BasinSums(net, outlets)),
        "outlet_id",
        "left",
    )
    return tables.publish(
        "point_basin_reports", report.withColumnRenamed("outlet_id", "outlet_comid")
    )


def basin_characteristics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute size, land use and main channel statistics for every flowline's basin, for use in regional regressions.

    Uses the same units as `point_basin_report`. Writes ``basin_characteristics``. The cost scales with the
    size of the network, not with the combined size of its basins.
    """
    tables = Tables(spark, data_dir, out_dir)
    basins = BasinSums(
        inputs.network(tables), tables["flowlines"].selectExpr("comid AS outlet_id")
    )
    return tables.publish(
        "basin_characteristics", _compute_basin_characteristics(tables, basins)
    )


def _compute_basin_characteristics(tables: Tables, basins: BasinSums) -> DataFrame:
    land_use_totals = land_use.aggregate_by_basin(
        basins, tables["catchments"], tables["land_cover"]
    )
    channel_totals = channels.channel_totals(
        basins, tables["flowlines"], tables["flow_attrs"]
    )
    return (
        basins.sizes()
        .join(
            land_use.build_report(
                land_use_totals, f"{units.AREA_FACTORS['sqmi']}D", "outlet_id"
            ),
            "outlet_id",
            "left",
        )
        .join(
            channel_totals.selectExpr(
                "outlet_id", *channels.channel_measures_sql("1D")
            ),
            "outlet_id",
            "left",
        )
        .drop("n_catchments")
    )


def basin_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites in each requested basin and sum their permitted water withdrawals."""
    tables = Tables(spark, data_dir)
    basins, sites = run_concurrently(
        spark,
        lambda: inputs.load_requested_basin_sums(tables),
        lambda: inputs.load_located_sites(tables),
    )
    permits = properties.get_latest_values(
        tables["feature_props"], tables["variable_defs"], properties.WITHDRAWAL_VARKEY
    )
    withdrawals = sites.join(permits, "hydroid", "left").selectExpr(
        "comid AS segment_id", "propvalue"
    )
    totals = basins.totals(
        withdrawals, n_sites=("sum", "1L"), withdrawal_mgd=("sum", "propvalue")
    )
    return basins.outlets.join(totals, "outlet_id", "left").selectExpr(
        "outlet_id",
        "coalesce(n_sites, 0) AS n_sites",
        "coalesce(withdrawal_mgd, 0) AS withdrawal_mgd",
    )


def main_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative distance and elevation gain upstream along each requested outlet's named river."""
    tables = Tables(spark, data_dir)
    return channels.channel_profiles(
        inputs.load_requested_basins(tables), tables["flowlines"], tables["flow_attrs"]
    )


def named_river_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each named river by its length, length-weighted slope and largest drainage area."""
    tables = Tables(spark, data_dir)
    return channels.named_rivers(tables["flowlines"], tables["flow_attrs"])


def approx_slope_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of channel slope for each subregion."""
    tables = Tables(spark, data_dir)
    return channels.slope_quantiles(tables["flowlines"], tables["flow_attrs"])
