"""Queries and updates for the feature store: features, their geometries and their links.

Operators that modify a table return its next version or the rows to append; this module performs no writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.functions import geometry
from riverloom.operators.flowlines import deduplicate_flowlines, flowline_links
from riverloom.operators.network import deduplicate_links, live_links
from riverloom.operators.skew import salted_join, with_new_ids
from riverloom.runtime import aliased_columns, save
from riverloom.sources.schemas import project_to_schema

_NAME_AND_TYPE_COLUMNS = ("feature_name", "ftype")


def select_features(
    features: DataFrame,
    ids: DataFrame | None = None,
    ftypes: Sequence[str] = (),
    bundle: str | None = None,
) -> DataFrame:
    """Filter features by the single-column table ``ids``, by ``ftypes`` and by ``bundle``. Each filter is optional."""
    if ftypes:
        features = features.filter(F.col("ftype").isin(*ftypes))
    if bundle is not None:
        features = features.filter(F.col("bundle") == bundle)
    return (
        features
        if ids is None
        else features.join(ids.toDF("hydroid").distinct(), "hydroid", "left_semi")
    )


def with_geometry(
    features: DataFrame, feature_geoms: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each feature's ``wkt``. Geometry rows of other entity types reuse the same ids and are ignored."""
    geometries = feature_geoms.filter("entity_type = 'feature'").selectExpr(
        "entity_id AS hydroid", "wkt"
    )
    return features.join(geometries, "hydroid", how)


def with_link_status(
    pairs: DataFrame, flow_links: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Add ``is_linked``, which is true if an active link exists from ``source_col`` to ``target_col``."""
    existing_links = deduplicate_links(flow_links).selectExpr(
        f"from_id AS {source_col}", f"to_id AS {target_col}", "true AS is_linked"
    )
    return pairs.join(existing_links, [source_col, target_col], "left").fillna(
        False, "is_linked"
    )


def build_link_rows(links: DataFrame, bundle: str, delta_sql: str = "0") -> DataFrame:
    """Build ``flow_links`` rows from ``links(from_id, to_id)``, sorted by target to enable data skipping."""
    rows = project_to_schema(
        "flow_links",
        links,
        entity_id="from_id",
        entity_type="'feature'",
        bundle=f"'{bundle}'",
        deleted="0",
        revision_id="from_id",
        langcode="'und'",
        delta=delta_sql,
        target_id="to_id",
    )
    return rows.orderBy("target_id", "entity_id")


def build_geometry_rows(geometries: DataFrame, id_column: str) -> DataFrame:
    """Build ``feature_geoms`` rows from ``geometries(<id_column>, wkt)``."""
    return project_to_schema(
        "feature_geoms",
        geometries,
        entity_id=id_column,
        entity_type="'feature'",
        wkt="wkt",
    )


def build_new_segment_features(flowlines: DataFrame, features: DataFrame) -> DataFrame:
    """Build ``features`` rows for the flowlines that are not yet in ``features``."""
    distinct_flowlines = deduplicate_flowlines(flowlines, "gnis_name", "ftype")
    new_flowlines = distinct_flowlines.join(
        features.selectExpr("hydroid AS comid"), "comid", "left_anti"
    )
    return project_to_schema(
        "features",
        new_flowlines,
        hydroid="comid",
        feature_name="gnis_name",
        ftype="ftype",
        bundle="'waterline'",
    )


def build_new_segment_geometries(
    flowlines: DataFrame, feature_geoms: DataFrame
) -> DataFrame:
    """Build 2D ``feature_geoms`` rows for flowlines that have a parseable line and no stored geometry."""
    existing_ids = feature_geoms.filter("entity_type = 'feature'").selectExpr(
        "entity_id AS comid"
    )
    new_flowlines = deduplicate_flowlines(
        flowlines.join(existing_ids, "comid", "left_anti"), "wkt"
    )
    parsed_lines = geometry.parse(new_flowlines).filter(geometry.IS_LINE)
    return build_geometry_rows(
        parsed_lines.selectExpr("comid", "geo_text(geom) AS wkt"), "comid"
    )


def build_new_segment_links(flowlines: DataFrame, flow_links: DataFrame) -> DataFrame:
    """Build ``flow_links`` rows for new flowline links, numbering ``delta`` after each source's existing links."""
    max_deltas = (
        live_links(flow_links)
        .groupBy("from_id")
        .agg(*aliased_columns(last_delta="max(delta)"))
    )
    candidate_links = with_link_status(
        flowline_links(flowlines), flow_links, "from_id", "to_id"
    )
    new_links = save(
        candidate_links.filter("NOT is_linked").join(max_deltas, "from_id", "left")
    ).df
    return build_link_rows(
        new_links,
        "waterline",
        "least(coalesce(last_delta + 1L, 0) + delta, 2147483647)",
    )


@dataclass(frozen=True)
class UpsertResult:
    """The per-request outcomes of :func:`upsert_features` and the rows to write."""

    outcomes: DataFrame
    new_features: DataFrame
    new_creations: DataFrame
    changed_geoms: DataFrame


def upsert_features(
    features: DataFrame, changes: DataFrame, creations: DataFrame, max_id: int
) -> UpsertResult:
    """Upsert ``changes(request_id, requested_at, hydroid, feature_name, ftype, wkt, ...)``.

    A change without ``hydroid`` creates a watershed with an id above ``max_id``, unless the request is
    already recorded in ``creations(request_id, saved_id)``. A change to an existing feature only
    replaces its geometry, using the latest non-null ``wkt``. A change with an unknown id is a no-op.

    The outcomes are the changes plus ``outcome`` ('created', 'updated' or 'unknown'), the saved
    feature's ``saved_id, feature_name, ftype, bundle``, and ``shape_saved``. These are computed from
    ids alone, and the geometries are joined back last.
    """
    requests = changes.selectExpr(
        "request_id",
        "requested_at",
        "hydroid",
        *_NAME_AND_TYPE_COLUMNS,
        "wkt IS NOT NULL AS has_shape",
    )
    create_requests = requests.filter("hydroid IS NULL")
    new_request_ids = create_requests.selectExpr("request_id").join(
        creations, "request_id", "left_anti"
    )
    new_creations = with_new_ids(new_request_ids, "request_id", "saved_id", max_id)
    create_results = create_requests.join(
        creations.unionByName(new_creations), "request_id"
    ).selectExpr("*", "'watershed' AS bundle", "'created' AS outcome")
    existing_features = features.selectExpr(
        "hydroid", "hydroid AS saved_id", *_NAME_AND_TYPE_COLUMNS, "bundle"
    )
    update_results = salted_join(
        requests.filter("hydroid IS NOT NULL").drop(*_NAME_AND_TYPE_COLUMNS),
        existing_features,
        "hydroid",
        "left",
    ).selectExpr("*", "if(saved_id IS NULL, 'unknown', 'updated') AS outcome")
    results = save(create_results.unionByName(update_results))
    latest_geom_requests = (
        results.df.filter("saved_id IS NOT NULL AND has_shape")
        .groupBy("saved_id")
        .agg(
            *aliased_columns(
                request_id="max(struct(requested_at, request_id)).request_id",
                shape_saved="true",
            )
        )
    )
    outcomes = (
        changes.drop(*_NAME_AND_TYPE_COLUMNS)
        .join(
            results.side(
                "request_id", "outcome", "saved_id", *_NAME_AND_TYPE_COLUMNS, "bundle"
            ),
            "request_id",
        )
        .join(
            results.narrowed(latest_geom_requests).side("request_id", "shape_saved"),
            "request_id",
            "left",
        )
        .fillna(False, "shape_saved")
    )
    inserts = results.df.filter("outcome = 'created'").join(
        creations, "request_id", "left_anti"
    )
    return UpsertResult(
        outcomes=outcomes,
        new_features=project_to_schema(
            "features",
            inserts,
            hydroid="saved_id",
            feature_name="feature_name",
            ftype="ftype",
            bundle="bundle",
        ),
        new_creations=inserts.selectExpr("request_id", "saved_id"),
        changed_geoms=build_geometry_rows(outcomes.filter("shape_saved"), "saved_id"),
    )
