"""MLlib models for slope imputation, flow permanence classification and land-cover clustering.

Each saved pipeline includes its feature engineering SQL, so it can score raw rows from a later data delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.functions.geometry import is_finite
from riverloom.runtime import aliased_columns, save
from riverloom.sources.schemas import NLCD_COLUMNS

# Hold out one in five segments as the test set.
IS_TEST_ROW = "comid % 5 = 0"

# Stream feature codes (``fcode``) defined by the data publisher.
PERENNIAL = 46006
INTERMITTENT = 46003
UNCLASSIFIED = 46000

_DISTANCE_TO_MEAN = (
    "sqrt("
    + " + ".join(f"power(mix[{i}] - mean[{i}], 2)" for i in range(len(NLCD_COLUMNS)))
    + ")"
)


@dataclass(frozen=True)
class FitResult:
    """A fitted model (None if there was no training data), predictions for all rows, and test-set metrics."""

    model: PipelineModel | None
    scored: DataFrame
    quality: DataFrame


def _is_positive(column: str) -> str:
    return f"({is_finite(column)} AND {column} > 0)"


def _build_feature_stages(*log_cols: str) -> list:
    """Build stages for log-transformed ``log_cols`` and land-cover shares, zero-filled with missing-value indicators."""
    feature_exprs = {"no_cover": f"double(coalesce({', '.join(NLCD_COLUMNS)}) IS NULL)"}
    for name in log_cols:
        feature_exprs[f"log_{name}"] = f"if({_is_positive(name)}, ln({name}), 0D)"
        feature_exprs[f"no_{name}"] = f"double(NOT {_is_positive(name)})"
    for name in NLCD_COLUMNS:
        feature_exprs[f"share_{name}"] = (
            f"if({name} BETWEEN 0 AND 100, {name} / 100, 0D)"
        )
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]


def _fit(stages: list, estimator, train_df: DataFrame) -> PipelineModel | None:
    examples = save(
        PipelineModel(stages).transform(train_df).selectExpr("label", "features")
    )
    return (
        PipelineModel([*stages, estimator.fit(examples.df)]) if examples.rows else None
    )


def predict_slopes(model: PipelineModel | None, segments: DataFrame) -> DataFrame:
    """Add ``predicted_slope`` to rows with ``cumdrainag`` and the land-cover percentages."""
    if model is None:
        return segments.selectExpr("*", "double(NULL) AS predicted_slope")
    slope_expr = "exp(least(greatest(prediction, -700), 700)) AS predicted_slope"
    return model.transform(segments).selectExpr(*segments.columns, slope_expr)


def impute_slopes(flow_attrs: DataFrame, land_cover: DataFrame) -> FitResult:
    """Regress log slope on land cover and log drainage area, since slope decreases with area by a power law."""
    subset_expr = f"CASE WHEN NOT {_is_positive('slope')} THEN 'fill' WHEN {IS_TEST_ROW} THEN 'test' ELSE 'train' END"
    segments = flow_attrs.join(land_cover, "comid", "left").selectExpr(
        "*", f"{subset_expr} AS subset"
    )
    train_df = segments.filter("subset = 'train'").selectExpr("*", "ln(slope) AS label")
    model = _fit(
        _build_feature_stages("cumdrainag"),
        LinearRegression(solver="normal", regParam=1e-3),
        train_df,
    )
    scored = save(
        predict_slopes(model, segments).selectExpr(
            "comid", "subset", "slope", "predicted_slope"
        )
    ).df
    test_filter = "FILTER (WHERE subset = 'test')"
    metrics = scored.selectExpr(
        f"count(1) {test_filter} AS n_test",
        f"sqrt(avg(power(ln(slope) - ln(predicted_slope), 2)) {test_filter}) AS log_rmse",
        f"""sqrt(var_pop(ln(slope)) {test_filter}
                 + power(avg(ln(slope)) {test_filter} - avg(ln(slope)) FILTER (WHERE subset = 'train'), 2))
            AS baseline_log_rmse""",
    )
    return FitResult(model, scored, metrics)


def predict_permanence(model: PipelineModel | None, segments: DataFrame) -> DataFrame:
    """Add the ``probability`` of perennial flow to rows with flow attributes and land cover."""
    if model is None:
        return segments.selectExpr("*", "0.5D AS probability")
    perennial_prob = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return (
        model.transform(segments)
        .withColumn("probability", perennial_prob)
        .selectExpr(*segments.columns, "probability")
    )


def classify_flow_permanence(
    flowlines: DataFrame, flow_attrs: DataFrame, land_cover: DataFrame
) -> FitResult:
    """Fit a logistic regression for perennial flow and score all streams, including unclassified ones."""
    streams = flowlines.filter(
        f"fcode IN {PERENNIAL, INTERMITTENT, UNCLASSIFIED}"
    ).selectExpr(
        "comid",
        f"CASE WHEN fcode = {UNCLASSIFIED} THEN 'score' WHEN {IS_TEST_ROW} THEN 'test' ELSE 'train' END AS subset",
        f"nullif(fcode, {UNCLASSIFIED}) = {PERENNIAL} AS is_perennial",
    )
    segments = (
        streams.distinct()
        .join(flow_attrs, "comid", "left")
        .join(land_cover, "comid", "left")
    )
    train_df = segments.filter("subset = 'train'").selectExpr(
        "*", "double(is_perennial) AS label"
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = _fit(_build_feature_stages("cumdrainag", "slope"), estimator, train_df)
    scored = save(
        predict_permanence(model, segments).selectExpr(*streams.columns, "probability"),
        n_test="count_if(subset = 'test')",
    )
    test_df = scored.df.filter("subset = 'test'").selectExpr(
        "double(is_perennial) AS label", "probability"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics = test_df.selectExpr(
        "count(1) AS n_test",
        "avg(double((probability > 0.5) = (label = 1))) AS accuracy",
    )
    roc_auc = evaluator.evaluate(test_df) if scored.metrics["n_test"] else None
    return FitResult(
        model, scored.df, metrics.withColumn("roc_area", F.lit(roc_auc).cast("double"))
    )


def cluster_land_cover(
    land_cover: DataFrame, k: int = 8, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Cluster complete land-cover rows with k-means.

    Returns the assignments as ``comid, cluster_id, distance`` to the centroid, and each cluster's size and centroid.
    """
    complete_df = land_cover.filter(" AND ".join(map(is_finite, NLCD_COLUMNS)))
    vectors = complete_df.selectExpr(
        "comid", f"array({', '.join(f'{name} + 0D' for name in NLCD_COLUMNS)}) AS mix"
    )
    distinct_vectors = save(
        vectors.groupBy("mix")
        .count()
        .withColumn("features", array_to_vector(F.col("mix")))
    )
    if distinct_vectors.rows:
        # Unlike the default solver, "row" handles fewer than k initial centroids.
        estimator = KMeans(
            k=k,
            seed=seed,
            solver="row",
            weightCol="count",
            predictionCol="cluster_id",
            maxIter=40,
            tol=0.05,
        )
        assignments = estimator.fit(distinct_vectors.df).transform(
            vectors.withColumn("features", array_to_vector(F.col("mix")))
        )
    else:
        assignments = vectors.selectExpr("*", "0 AS cluster_id")
    checkpointed = save(
        assignments.selectExpr("comid", "mix", "cluster_id"),
        used="collect_set(cluster_id)",
    )
    assignments = checkpointed.df
    empty_cluster_ids = sorted(set(range(k)) - set(checkpointed.metrics["used"]))
    if empty_cluster_ids:
        assignments = _fill_empty_clusters(assignments, empty_cluster_ids)

    clusters = save(_compute_cluster_means(assignments))
    members = assignments.join(clusters.side("cluster_id", "mean"), "cluster_id")
    mean_exprs = (f"mean[{i}] AS {name}" for i, name in enumerate(NLCD_COLUMNS))
    return (
        members.selectExpr("comid", "cluster_id", f"{_DISTANCE_TO_MEAN} AS distance"),
        clusters.df.selectExpr("cluster_id", "n_catchments", *mean_exprs),
    )


def _compute_cluster_means(assignments: DataFrame) -> DataFrame:
    mean_expr = (
        f"array({', '.join(f'avg(mix[{i}])' for i in range(len(NLCD_COLUMNS)))})"
    )
    return assignments.groupBy("cluster_id").agg(
        *aliased_columns(n_catchments="count(1)", mean=mean_expr)
    )


def _fill_empty_clusters(
    assignments: DataFrame, empty_cluster_ids: list[int]
) -> DataFrame:
    """Move the vectors farthest from their centroids to empty clusters, one each. Every cluster keeps its closest."""
    distances = (
        assignments.selectExpr("cluster_id", "mix")
        .distinct()
        .join(
            save(_compute_cluster_means(assignments)).side("cluster_id", "mean"),
            "cluster_id",
        )
        .selectExpr("cluster_id", "mix", f"{_DISTANCE_TO_MEAN} AS distance")
    )
    closest = save(
        distances.groupBy("cluster_id").agg(
            *aliased_columns(mix="min(struct(distance, mix)).mix")
        )
    )
    farthest = (
        distances.join(closest.side("mix"), "mix", "left_anti")
        .orderBy(F.desc("distance"), "mix")
        .take(len(empty_cluster_ids))
    )
    cluster_col = F.col("cluster_id")
    for cluster_id, row in zip(empty_cluster_ids, farthest):
        cluster_col = F.when(F.col("mix") == F.lit(row.mix), cluster_id).otherwise(
            cluster_col
        )
    return assignments.withColumn("cluster_id", cluster_col)
