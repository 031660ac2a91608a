"""Data quality jobs that audit the tables and repair the flow network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.operators import audits, hierarchy, repair, spatial
from riverloom.operators.basins import trace_basins
from riverloom.plans import inputs
from riverloom.runtime import save
from riverloom.sources.tables import Tables


def audit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active links that are dangling, self-referencing, of mixed feature types or duplicated."""
    tables = Tables(spark, data_dir)
    return audits.audit_links(tables["flow_links"], tables["features"])


def audit_segment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the segments whose missing or implausible attribute rows would distort basin statistics."""
    tables = Tables(spark, data_dir)
    return audits.audit_segment_tables(
        tables["catchments"],
        tables["land_cover"],
        tables["flow_attrs"],
        tables["flowlines"],
    )


def audit_unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hierarchy implied by unit codes with the hierarchy derived from geometry."""
    tables = Tables(spark, data_dir)
    return hierarchy.audit_unit_codes(tables["features"], tables["feature_geoms"])


def audit_catchment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of overlapping catchments and the fraction of each that overlaps."""
    return spatial.find_overlapping_catchments(
        inputs.load_catchment_layer(Tables(spark, data_dir))
    )


def audit_stored_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale stored outlines by overlaying each with its basin in the current network."""
    tables = Tables(spark, data_dir)
    stored_shapes = tables["basin_shapes"]
    basins = trace_basins(
        inputs.network(tables), stored_shapes.selectExpr("comid AS outlet_id")
    )
    return audits.audit_stored_shapes(
        basins, inputs.member_catchments(tables, basins), stored_shapes
    )


def repair_flow_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconnect disconnected segments, break cycles, drop spurious divergences and report each link's outcome.

    Writes ``link_repairs`` and a new version of ``flow_links`` in which dropped links are soft-deleted.
    Tidal divergences are identified from ``flowline_tides`` if that table exists.
    """
    tables = Tables(spark, data_dir, out_dir)
    tides = tables["flowline_tides"] if "flowline_tides" in tables else None
    repairs = save(
        repair.repair_links(
            inputs.network(tables), tables["flowlines"], tables["flow_attrs"], tides
        )
    ).df
    return tables.publish(
        "link_repairs",
        repairs,
        flow_links=repair.apply_repairs(tables["flow_links"], repairs),
    )
