"""Machine learning jobs on the attribute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions.geometry import is_finite
from riverloom.operators import land_use, models
from riverloom.operators.neighbours import find_nearest_neighbours
from riverloom.plans import inputs
from riverloom.sources.schemas import NLCD_COLUMNS
from riverloom.sources.tables import Tables

_MIN_PROBES = 8


def _publish_model(
    tables: Tables, name: str, fit_result: models.FitResult
) -> DataFrame:
    exports = {}
    if fit_result.model is not None:
        exports[name] = tables.new_folder(name)
        fit_result.model.save(exports[name])
    tables.commit(replace={f"{name}_quality": fit_result.quality}, exports=exports)
    return fit_result.scored


def impute_slopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a slope for every segment, so that missing values do not bias channel statistics toward zero.

    Saves ``slope_model`` and writes its holdout error to ``slope_model_quality``.
    """
    tables = Tables(spark, data_dir, out_dir)
    return _publish_model(
        tables,
        "slope_model",
        models.impute_slopes(tables["flow_attrs"], tables["land_cover"]),
    )


def classify_flow_permanence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each stream, labelled or not, is perennial.

    Saves ``permanence_model`` and writes its holdout metrics to ``permanence_model_quality``.
    """
    tables = Tables(spark, data_dir, out_dir)
    fit_result = models.classify_flow_permanence(
        tables["flowlines"], tables["flow_attrs"], tables["land_cover"]
    )
    return _publish_model(tables, "permanence_model", fit_result)


def cluster_land_cover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group catchments into eight land-cover clusters. Writes the cluster means to ``land_cover_clusters``."""
    tables = Tables(spark, data_dir, out_dir)
    assignments, clusters = models.cluster_land_cover(tables["land_cover"])
    tables.commit(replace={"land_cover_clusters": clusters})
    return assignments


def similar_basins(
    spark: SparkSession, data_dir: str, count: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each requested basin's nearest neighbours by land cover, as candidate donors of gauge records.

    The search is approximate: the number of nearby cells to probe is tuned on a sample to reach the
    target `recall`. With a `recall` of 1 the search is exact.
    """
    tables = Tables(spark, data_dir)
    totals = land_use.aggregate_by_basin(
        inputs.load_requested_basin_sums(tables),
        tables["catchments"],
        tables["land_cover"],
    )
    area_exprs = [f"coalesce({name}, 0)" for name in NLCD_COLUMNS]
    feature_vectors = (
        totals.selectExpr(
            "outlet_id",
            f"array({', '.join(area_exprs)}) AS areas",
            f"{' + '.join(area_exprs)} AS total",
        )
        .filter(f"total > 0 AND {is_finite('total')}")
        .selectExpr(
            "outlet_id AS id", "transform(areas, area -> area / total) AS vector"
        )
    )
    probes = max(_MIN_PROBES, count + 1) if recall < 1 else None
    neighbours = find_nearest_neighbours(
        feature_vectors, count, probes=probes, recall=recall
    )
    return neighbours.toDF("outlet_id", "place", "similar_id", "distance")
