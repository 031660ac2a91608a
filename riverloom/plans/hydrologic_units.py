"""Jobs for nested hydrologic units (HUCs): hierarchy, links, headwaters and land cover."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions.units import AREA_FACTORS
from riverloom.operators import features, hierarchy, land_use, network, properties
from riverloom.operators.spatial import Layer
from riverloom.operators.zones import compute_catchment_shares
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently, aliased_columns, save
from riverloom.sources.crossing_files import export_crossings, import_crossings
from riverloom.sources.schemas import HUC8, HUC10, HUC12
from riverloom.sources.tables import Tables

_COARSE_LEVELS = (HUC10, HUC8)


def _export_name(level: str) -> str:
    return f"{level}_crossings"


def _crossings(tables: Tables, levels: Sequence[str]) -> DataFrame:
    parent_units = hierarchy.assign_parent_units(
        tables["features"], tables["feature_geoms"], [HUC12], levels
    )
    return hierarchy.find_unit_crossings(save(parent_units), tables["flow_links"])


def _export_crossings(tables: Tables, levels: Sequence[str]) -> DataFrame:
    crossings = save(_crossings(tables, levels)).df
    folders = {level: tables.new_folder(_export_name(level)) for level in levels}
    write_tasks = [
        partial(
            export_crossings,
            crossings.filter(f"unit_ftype = '{level}'"),
            folders[level],
        )
        for level in levels
    ]
    run_concurrently(tables.spark, *write_tasks)
    tables.commit(
        exports={_export_name(level): folder for level, folder in folders.items()}
    )
    return crossings


def _import_unit_links(tables: Tables, levels: Sequence[str]) -> DataFrame:
    """Read the exported crossings and aggregate them by unit pair; ``appended`` flags pairs not yet linked."""
    crossing_dfs = [
        import_crossings(tables.spark, *tables.paths(_export_name(level))).selectExpr(
            "*", f"'{level}' AS unit_ftype"
        )
        for level in levels
    ]
    unit_pairs = hierarchy.rollup_links(reduce(DataFrame.union, crossing_dfs))
    pairs_with_status = features.with_link_status(
        unit_pairs, tables["flow_links"], "from_hydroid", "to_hydroid"
    )
    return save(
        pairs_with_status.selectExpr(*unit_pairs.columns, "NOT is_linked AS appended")
    ).df


def _build_new_links(unit_pairs: DataFrame) -> DataFrame:
    missing_links = unit_pairs.filter("appended").selectExpr(
        "from_hydroid AS from_id", "to_hydroid AS to_id"
    )
    return features.build_link_rows(missing_links, "watershed")


def _headwaters(tables: Tables, level: str, flow_links: DataFrame) -> DataFrame:
    units = features.select_features(
        tables["features"], ftypes=[level], bundle="watershed"
    )
    return network.headwaters(units, flow_links)


def _build_headwater_flags(tables: Tables, headwaters: DataFrame) -> DataFrame:
    return properties.flag_features(
        headwaters,
        tables["feature_props"],
        tables["prop_revisions"],
        tables["variable_defs"],
    )


def _load_catchments_and_units(tables: Tables, levels: Sequence[str]) -> list:
    units = features.select_features(tables["features"], ftypes=levels).select(
        "hydroid", "ftype"
    )

    def filter_to_units(df: DataFrame) -> DataFrame:
        return units.join(
            df.filter("entity_type = 'feature'").withColumnRenamed(
                "entity_id", "hydroid"
            ),
            "hydroid",
        )

    return run_concurrently(
        tables.spark,
        lambda: inputs.load_catchment_layer(tables),
        lambda: Layer.of_tiles(
            inputs.load_usable_polygons(tables, "feature_geoms", filter_to_units).drop(
                "entity_type"
            )
        ),
    )


def assign_parent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unit to its parent units using geometry rather than unit codes."""
    tables = Tables(spark, data_dir)
    return hierarchy.assign_parent_units(
        tables["features"], tables["feature_geoms"]
    ).drop("child_code", "parent_code")


def rollup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the flow links between HUC10 units and between HUC8 units, without writing files or links."""
    return hierarchy.rollup_links(_crossings(Tables(spark, data_dir), _COARSE_LEVELS))


def export_unit_crossings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the HUC12 links that cross a HUC10 or HUC8 boundary.

    Writes tab-separated files to the ``nhd_huc10_crossings`` and ``nhd_huc8_crossings`` folders.
    """
    return _export_crossings(Tables(spark, data_dir, out_dir), _COARSE_LEVELS)


def import_crossings_as_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive HUC10 and HUC8 links from the exported crossings and append the new ones to ``flow_links``.

    Reads the output of :func:`export_unit_crossings`, first running the export for any missing level.
    """
    tables = Tables(spark, data_dir, out_dir)
    if missing_levels := [
        level for level in _COARSE_LEVELS if _export_name(level) not in tables
    ]:
        _export_crossings(tables, missing_levels)
    unit_pairs = _import_unit_links(tables, _COARSE_LEVELS)
    tables.commit(append={"flow_links": _build_new_links(unit_pairs)})
    return unit_pairs


def flag_headwaters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, level: str = HUC12
) -> DataFrame:
    """Flag headwater units in ``feature_props``, preserving manually set flags."""
    tables = Tables(spark, data_dir, out_dir)
    flags = _build_headwater_flags(
        tables, _headwaters(tables, level, tables["flow_links"])
    )
    tables.commit(append={"feature_props": flags})
    return flags.selectExpr(
        "featureid", "pid", "varid", "propname", "propvalue", "entity_type", "bundle"
    )


def backfill_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an initial revision to ``prop_revisions`` for each headwater flag that has none."""
    tables = Tables(spark, data_dir, out_dir)
    revisions = properties.backfill_revisions(
        tables["feature_props"], tables["prop_revisions"], tables["variable_defs"]
    )
    tables.commit(append={"prop_revisions": revisions})
    return revisions


def build_unit_topology(
    spark: SparkSession, data_dir: str, level: str, out_dir: str | None = None
) -> DataFrame:
    """Build links, headwater flags and flag revisions for the units of one coarse level.

    The crossings are exported and read back. The rows for ``flow_links``, ``feature_props`` and
    ``prop_revisions`` are written in one commit. Returns a per-unit summary of what was found and added.
    """
    tables = Tables(spark, data_dir, out_dir)
    _export_crossings(tables, [level])
    unit_pairs = _import_unit_links(tables, [level])
    new_links = _build_new_links(unit_pairs)
    headwaters = save(
        _headwaters(tables, level, tables["flow_links"].union(new_links)).selectExpr(
            "hydroid"
        )
    ).df
    flags = _build_headwater_flags(tables, headwaters)
    revisions = properties.backfill_revisions(
        tables["feature_props"].union(flags),
        tables["prop_revisions"],
        tables["variable_defs"],
    )
    tables.commit(
        append={
            "flow_links": new_links,
            "feature_props": flags,
            "prop_revisions": revisions,
        }
    )

    outflows = unit_pairs.groupBy("from_hydroid").agg(
        *aliased_columns(
            n_crossings="sum(n_crossings)",
            new_targets="sort_array(collect_list(if(appended, to_hydroid, NULL)))",
        )
    )
    return (
        features.select_features(tables["features"], ftypes=[level])
        .join(outflows.withColumnRenamed("from_hydroid", "hydroid"), "hydroid", "left")
        .join(
            headwaters.selectExpr("hydroid", "true AS is_headwater"), "hydroid", "left"
        )
        .join(flags.selectExpr("featureid AS hydroid", "pid"), "hydroid", "left")
        .selectExpr(
            "hydroid",
            "coalesce(n_crossings, 0) AS n_crossings",
            "coalesce(new_targets, array()) AS new_targets",
            "is_headwater IS NOT NULL AS is_headwater",
            "pid IS NOT NULL AS flag_added",
        )
    )


def build_huc10_topology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build links, headwater flags and flag revisions for HUC10 units."""
    return build_unit_topology(spark, data_dir, HUC10, out_dir)


def build_huc8_topology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build links, headwater flags and flag revisions for HUC8 units."""
    return build_unit_topology(spark, data_dir, HUC8, out_dir)


def catchment_unit_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catchment to the unit at each level that contains more than half of its area."""
    tables = Tables(spark, data_dir)
    majority_units = hierarchy.assign_majority_units(
        *_load_catchments_and_units(tables, list(hierarchy.HUC_DIGITS))
    )
    return (
        tables["catchments"].selectExpr("comid").join(majority_units, "comid", "left")
    )


def derive_huc12_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer links between HUC12 units from flowline crossings, and flag the links that already exist."""
    tables = Tables(spark, data_dir)
    majority_units = hierarchy.assign_majority_units(
        *_load_catchments_and_units(tables, [HUC12])
    )
    crossing_counts = hierarchy.count_unit_crossings(
        tables["flowlines"], majority_units.selectExpr("comid", "huc12_id AS unit")
    )
    return features.with_link_status(
        crossing_counts, tables["flow_links"], "from_unit", "to_unit"
    )


def unit_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each land-cover class, in square miles, for the units at all three levels."""
    tables = Tables(spark, data_dir)
    levels = list(hierarchy.HUC_DIGITS)
    shares = compute_catchment_shares(
        *_load_catchments_and_units(tables, levels), "hydroid"
    )
    totals = land_use.aggregate_overlaps(shares, "hydroid", tables["land_cover"])
    units = features.select_features(tables["features"], ftypes=levels)
    return land_use.build_report(
        units.join(totals, "hydroid", "left"),
        f"{AREA_FACTORS['sqmi']}D",
        "hydroid",
        "ftype",
    )
