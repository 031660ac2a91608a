"""Jobs that derive network attributes for every flowline in a source dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.operators import flowlines, land_use, stems
from riverloom.sources.tables import Tables


def flowline_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build links between flowlines by joining on junction IDs, ranking the main branch first."""
    return flowlines.flowline_links(Tables(spark, data_dir)["flowlines"])


def path_to_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terminal flowline that each flowline drains to, and the distance to it."""
    return flowlines.path_to_terminal(Tables(spark, data_dir)["flowlines"])


def accumulate_drainage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate upstream length and area for each flowline over all paths, and area over main branches only."""
    return flowlines.accumulate_drainage(Tables(spark, data_dir)["flowlines"])


def accumulate_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate each land-cover class's square kilometres along main branches, so lookups need no upstream trace."""
    tables = Tables(spark, data_dir)
    local_areas = land_use.compute_class_areas(
        tables["catchments"], tables["land_cover"]
    )
    return flowlines.accumulate_routed(tables["flowlines"], local_areas)


def stream_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flowline's Strahler order and number of upstream sources."""
    return stems.compute_stream_order(Tables(spark, data_dir)["flowlines"])


def level_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flowlines into main stems (level paths) and assign stream levels from the terminal upstream."""
    return stems.level_paths(Tables(spark, data_dir)["flowlines"])


def routing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort flowlines into levels, each of which depends only on earlier levels."""
    return flowlines.compute_routing_order(Tables(spark, data_dir)["flowlines"])
