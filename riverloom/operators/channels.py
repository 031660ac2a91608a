"""Length, slope and drainage area of river channels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.functions.geometry import is_finite
from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.basins import Basins
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.operators.skew import with_preceding_aggregates
from riverloom.runtime import (
    aggregate_columns,
    aliased_columns,
    reaggregate_columns,
    save,
)
from riverloom.sources.schemas import has_digits

_CHANNEL_AGGREGATES = {
    "n_segments": ("sum", "1L"),
    "lengthkm": ("sum", "lengthkm"),
    "length_slope_sum": ("sum", "lengthkm * slope"),
    "cumdrainag": ("max", "cumdrainag"),
}

# Segments with a null slope still count towards the length, which lowers the mean.
_MEAN_SLOPE = "try_divide(length_slope_sum, lengthkm)"


def channel_totals(
    basins: Basins | BasinSums,
    flowlines: DataFrame,
    flow_attrs: DataFrame,
    outlet_comids: DataFrame | None = None,
) -> DataFrame:
    """Aggregate channel metrics by ``outlet_id`` over the members that share the outlet's ``gnis_id``.

    Results are in metric units. An unnamed outlet matches every unnamed member. If ``outlet_id`` is only a
    grouping key, ``outlet_comids(outlet_id, comid)`` maps it to its outlet segment. Use
    :func:`channel_measures_sql` to derive the final measures.
    """
    river_lines = flowlines.selectExpr("comid", "struct(gnis_id) AS river", "lengthkm")
    members = save(basins.among(river_lines, "comid").distinct())
    if outlet_comids is None:
        outlet_rivers = members.side("segment_id AS outlet_id", "river")
    else:
        outlet_rivers = (
            outlet_comids.join(river_lines, "comid")
            .select("outlet_id", "river")
            .distinct()
        )
    segments = flow_attrs.withColumnRenamed("comid", "segment_id").join(
        members.side(), "segment_id"
    )
    return basins.totals(segments, outlet_rivers, **_CHANNEL_AGGREGATES)


def channel_measures_sql(unit_factor: str) -> list[str]:
    """Return SQL for ``c_slope, drainage_area, reachlen``, scaling lengths by ``unit_factor`` and areas by its square."""
    return [
        f"{_MEAN_SLOPE} AS c_slope",
        f"cumdrainag * {unit_factor} * {unit_factor} AS drainage_area",
        f"lengthkm * {unit_factor} AS reachlen",
    ]


def named_rivers(flowlines: DataFrame, flow_attrs: DataFrame) -> DataFrame:
    """Return one row of channel metrics per ``gnis_id``, using the most common spelling of its name."""
    named_lines = deduplicate_flowlines(
        flowlines.filter("gnis_id IS NOT NULL"), "gnis_id", "gnis_name", "lengthkm"
    )
    per_spelling = (
        named_lines.join(flow_attrs, "comid")
        .groupBy("gnis_id", "gnis_name")
        .agg(*aggregate_columns(**_CHANNEL_AGGREGATES))
    )
    most_common_name_sql = (
        "min(if(gnis_name IS NULL, NULL, struct(-n_segments, gnis_name))).gnis_name"
    )
    per_river = per_spelling.groupBy("gnis_id").agg(
        *aliased_columns(gnis_name=most_common_name_sql),
        *reaggregate_columns(**_CHANNEL_AGGREGATES),
    )
    return per_river.selectExpr(
        "gnis_id",
        "gnis_name",
        "n_segments",
        "lengthkm AS reachlen",
        f"{_MEAN_SLOPE} AS c_slope",
        "cumdrainag AS drainage_area",
    )


def channel_profiles(
    basins: Basins, flowlines: DataFrame, flow_attrs: DataFrame
) -> DataFrame:
    """Return the upstream profile of each outlet's named river: ``outlet_id, comid, seq, distance_km, rise_m``."""
    named_lines = deduplicate_flowlines(
        flowlines.filter("gnis_id IS NOT NULL"), "gnis_id", "lengthkm"
    )
    lines_with_slope = named_lines.join(
        flow_attrs.selectExpr("comid", "slope"), "comid", "left"
    )
    segments = save(
        basins.in_patches(lines_with_slope.withColumnRenamed("comid", "segment_id"))
    )
    named_reach = basins.reach.df.join(
        segments.side("segment_id AS outlet_id", "gnis_id"), "outlet_id"
    )
    channel = save(
        named_reach.join(segments.side(), ["patch_id", "gnis_id"]).selectExpr(
            "outlet_id",
            "segment_id AS comid",
            "depth + hops AS depth",
            "coalesce(lengthkm, 0) AS length",
            "coalesce(1000 * lengthkm * slope, 0) AS rise",
        )
    )
    downstream_aggs = {
        "n_below": ("sum", "1"),
        "length_below": ("sum", "length"),
        "rise_below": ("sum", "rise"),
    }
    return with_preceding_aggregates(
        channel.df,
        ["outlet_id"],
        ["depth", "comid"],
        not channel.is_small(),
        **downstream_aggs,
    ).selectExpr(
        "outlet_id",
        "comid",
        "int(coalesce(n_below, 0) + 1) AS seq",
        "coalesce(length_below, 0) + length AS distance_km",
        "coalesce(rise_below, 0) + rise AS rise_m",
    )


def slope_quantiles(
    flowlines: DataFrame, flow_attrs: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 of slope per subregion, using mergeable sketches with rank error 1 / ``accuracy``."""
    subregion_lines = deduplicate_flowlines(
        flowlines.filter(has_digits("reachcode", 14)), "left(reachcode, 4) AS subregion"
    )
    return (
        subregion_lines.join(flow_attrs.filter(is_finite("slope")), "comid")
        .groupBy("subregion")
        .agg(
            *aliased_columns(
                n_segments="count(1)",
                slopes=f"percentile_approx(slope, array(0.1, 0.5, 0.9), {accuracy})",
            )
        )
        .selectExpr(
            "subregion",
            "n_segments",
            "slopes[0] AS p10",
            "slopes[1] AS p50",
            "slopes[2] AS p90",
        )
    )
