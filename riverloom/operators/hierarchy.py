"""Builds the hydrologic unit hierarchy by spatial containment and rolls flow links up to coarser units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators.features import select_features, with_geometry
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.operators.network import deduplicate_links
from riverloom.operators.spatial import Layer
from riverloom.operators.zones import compute_catchment_shares
from riverloom.runtime import (
    CheckpointedTable,
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
)
from riverloom.sources.schemas import HUC8, HUC10, HUC12, has_digits

# Number of digits in the code of each HUC level, from finest to coarsest.
HUC_DIGITS = {HUC12: 12, HUC10: 10, HUC8: 8}


def build_unit_layer(
    features: DataFrame, feature_geoms: DataFrame, ftypes: Sequence[str]
) -> Layer:
    """Build a layer of ``hydroid, ftype, hydrocode`` and the valid polygon of each feature in ``ftypes``."""
    return Layer.of_polygons(_select_unit_shapes(features, feature_geoms, ftypes))


def _select_unit_shapes(
    features: DataFrame, feature_geoms: DataFrame, ftypes: Sequence[str]
) -> DataFrame:
    units = select_features(features, ftypes=ftypes).selectExpr(
        "hydroid", "ftype", "hydrocode"
    )
    return with_geometry(units, feature_geoms, "inner")


def _huc_digits_expr(ftype_col: str) -> str:
    return f"CASE {ftype_col} {' '.join(f'WHEN {name!r} THEN {digits}' for name, digits in HUC_DIGITS.items())} END"


def assign_parent_units(
    features: DataFrame,
    feature_geoms: DataFrame,
    child_ftypes: Sequence[str] = (HUC12, HUC10),
    parent_ftypes: Sequence[str] = (HUC10, HUC8),
    how: str = "inner",
) -> DataFrame:
    """Join each child unit to every coarser unit that strictly contains the child's interior point.

    Returns ``_id``, ``_ftype`` and ``_code`` columns for both child and parent. With ``how="left"``, every
    child with a valid polygon is returned, and may also appear in rows with a null parent.
    """
    polygons = geometry.filter_valid_polygons(
        ensure_parallelism(_select_unit_shapes(features, feature_geoms, child_ftypes))
    )
    child_cols = (
        "hydroid AS child_id",
        "ftype AS child_ftype",
        "hydrocode AS child_code",
    )
    points, parents = run_concurrently(
        features.sparkSession,
        lambda: save(
            polygons.selectExpr(*child_cols, "inline(array(geo_inner_point(geom)))")
        ).df,
        lambda: build_unit_layer(features, feature_geoms, parent_ftypes),
    )
    is_coarser = f"coalesce({_huc_digits_expr('ftype')} < {_huc_digits_expr('child_ftype')}, ftype <> child_ftype)"
    return parents.near_points(
        points, how, f"{is_coarser} AND geo_contains(geom, lon, lat)"
    ).selectExpr(
        "child_id",
        "hydroid AS parent_id",
        "child_ftype",
        "ftype AS parent_ftype",
        "child_code",
        "hydrocode AS parent_code",
    )


def find_unit_crossings(
    hierarchy: CheckpointedTable, flow_links: DataFrame
) -> DataFrame:
    """Return the links between child units that have different parents in :func:`assign_parent_units`.

    The ``next_huc12_`` columns describe a link's upstream end and the ``huc12_`` columns its downstream end.
    """

    def endpoint_lookup(
        join_key: str, child_prefix: str, parent_prefix: str
    ) -> DataFrame:
        return hierarchy.side(
            f"child_id AS {join_key}",
            "parent_ftype AS unit_ftype",
            f"child_code AS {child_prefix}_hydrocode",
            f"parent_id AS {parent_prefix}_hydroid",
            f"parent_code AS {parent_prefix}_hydrocode",
        )

    return (
        deduplicate_links(flow_links)
        .join(endpoint_lookup("from_id", "next_huc12", "from"), "from_id")
        .join(endpoint_lookup("to_id", "huc12", "to"), ["to_id", "unit_ftype"])
        .filter("from_hydroid <> to_hydroid")
        .selectExpr(
            "unit_ftype",
            "to_hydroid",
            "to_hydrocode",
            "to_id AS huc12_hydroid",
            "huc12_hydrocode",
            "from_id AS next_huc12_hydroid",
            "next_huc12_hydrocode",
            "from_hydroid",
            "from_hydrocode",
        )
    )


def rollup_links(crossings: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_unit_crossings` to one row per parent unit pair, with ``n_crossings``."""
    grouped = crossings.groupBy(
        "from_hydroid", "to_hydroid", "unit_ftype", "from_hydrocode", "to_hydrocode"
    )
    return grouped.agg(*aliased_columns(n_crossings="count(1)"))


def assign_majority_units(catchments: Layer, units: Layer) -> DataFrame:
    """Return ``comid, huc12_id, huc10_id, huc8_id``: the lowest-ID unit per level covering over half a catchment."""
    min_id_exprs = {
        f"huc{digits}_id": f"min(if(ftype = '{ftype}', hydroid, NULL))"
        for ftype, digits in HUC_DIGITS.items()
    }
    shares = compute_catchment_shares(catchments, units, "hydroid", "ftype")
    return (
        shares.filter("ratio > 0.5")
        .groupBy("comid")
        .agg(*aliased_columns(**min_id_exprs))
    )


def count_unit_crossings(flowlines: DataFrame, units: DataFrame) -> DataFrame:
    """Count flowline links between different ``units(comid, unit)``, as ``from_unit, to_unit, n_crossings``.

    Flowlines are pre-aggregated by junction and unit, so the individual links are never materialised.
    """
    unit_flowlines = deduplicate_flowlines(
        flowlines, "vaa_fromnode", "vaa_tonode"
    ).join(units.filter("unit IS NOT NULL"), "comid")
    endpoints = unit_flowlines.selectExpr(
        "unit", "stack(2, vaa_tonode, true, vaa_fromnode, false) AS (junction, arrives)"
    )
    counts = save(
        endpoints.filter("junction IS NOT NULL")
        .groupBy("junction", "unit", "arrives")
        .count()
    )
    return (
        counts.df.filter("arrives")
        .selectExpr("junction", "unit AS from_unit", "count")
        .join(
            counts.side(
                "junction", "unit AS to_unit", "count AS leaving", where="NOT arrives"
            ),
            "junction",
        )
        .filter("from_unit <> to_unit")
        .groupBy("from_unit", "to_unit")
        .agg(*aliased_columns(n_crossings="sum(count * leaving)"))
    )


def audit_unit_codes(features: DataFrame, feature_geoms: DataFrame) -> DataFrame:
    """Check that each unit's code starts with its parent's code. Returns ``hydroid, n_parents, parent_id, status``."""
    hierarchy = assign_parent_units(features, feature_geoms, how="left")
    is_direct_parent = (
        f"{_huc_digits_expr('child_ftype')} - {_huc_digits_expr('parent_ftype')} = 2"
    )
    parents = hierarchy.groupBy("child_id").agg(
        *aliased_columns(
            n_parents=f"count_if({is_direct_parent})",
            parent_id=f"max(if({is_direct_parent}, parent_id, NULL))",
            parent_code=f"max(if({is_direct_parent}, parent_code, NULL))",
        )
    )
    has_valid_codes = f"{has_digits('hydrocode', 'digits')} AND {has_digits('parent_code', 'digits - 2')}"
    return (
        select_features(features, ftypes=[HUC12, HUC10])
        .selectExpr(
            "hydroid AS child_id", "hydrocode", f"{_huc_digits_expr('ftype')} AS digits"
        )
        .join(parents, "child_id", "left")
        .selectExpr(
            "child_id AS hydroid",
            "int(coalesce(n_parents, 0)) AS n_parents",
            "if(n_parents = 1, parent_id, NULL) AS parent_id",
            f"""CASE WHEN n_parents IS NULL THEN 'no_polygon'
                     WHEN n_parents = 0 THEN 'no_parent'
                     WHEN n_parents > 1 THEN 'several_parents'
                     WHEN NOT ({has_valid_codes}) THEN 'bad_code'
                     WHEN NOT startswith(hydrocode, parent_code) THEN 'mismatch'
                     ELSE 'ok' END AS status""",
        )
    )
