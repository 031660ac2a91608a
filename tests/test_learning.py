import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riverloom.operators import models
from riverloom.operators.neighbours import find_nearest_neighbours
from riverloom.plans import learning, outlines
from riverloom.sources.schemas import NLCD_COLUMNS
from riverloom.sources.tables import Tables
from tests.support.rows import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.worlds import create_df


@pytest.fixture
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


def test_slope_model_beats_baseline_and_reloaded_model_matches(
    spark, sample_dir, tmp_path
):
    scored_df = learning.impute_slopes(spark, sample_dir, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    train = scored_pdf[scored_pdf.subset == "train"]
    test = scored_pdf[scored_pdf.subset == "test"]
    rmse = math.sqrt(((np.log(test.slope) - np.log(test.predicted_slope)) ** 2).mean())
    baseline_rmse = math.sqrt(
        ((np.log(test.slope) - np.log(train.slope).mean()) ** 2).mean()
    )
    assert rmse <= 0.8 * baseline_rmse

    tables = Tables(spark, str(tmp_path))
    assert collect_sorted_tuples(tables["slope_model_quality"]) == [
        pytest.approx((len(test), rmse, baseline_rmse))
    ]
    features_df = (
        tables["flow_attrs"].drop("slope").join(tables["land_cover"], "comid", "left")
    )
    rescored_df = models.predict_slopes(
        PipelineModel.load(*tables.paths("slope_model")), features_df
    )
    assert_same_rows(
        collect_dicts(rescored_df),
        collect_dicts(scored_df.select("comid", "predicted_slope")),
    )


def test_held_out_slopes_do_not_affect_predictions(spark, odd_world):
    tables = Tables(spark, odd_world)
    perturbed_df = tables["flow_attrs"].selectExpr(
        "comid", "if(comid % 5 = 0, slope * 50, slope) AS slope", "cumdrainag"
    )
    original_scores = models.impute_slopes(
        tables["flow_attrs"], tables["land_cover"]
    ).scored
    perturbed_scores = models.impute_slopes(perturbed_df, tables["land_cover"]).scored
    assert_same_rows(
        collect_dicts(original_scores), collect_dicts(perturbed_scores.drop("slope"))
    )


def test_permanence_model_meets_roc_auc_threshold_on_test_set(
    spark, sample_dir, tmp_path
):
    test = (
        learning.classify_flow_permanence(spark, sample_dir, str(tmp_path))
        .where("subset = 'test'")
        .toPandas()
    )
    positive_scores, negative_scores = (
        test.probability[test.is_perennial == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.8
    tables = Tables(spark, str(tmp_path))
    assert tables["permanence_model_quality"].first().roc_area == pytest.approx(
        roc_auc, abs=0.002
    )
    assert PipelineModel.load(*tables.paths("permanence_model")).stages


def test_held_out_permanence_labels_do_not_affect_the_scores(spark, odd_world):
    tables = Tables(spark, odd_world)
    flip_label_expr = "if(comid % 5 = 0 AND fcode IN (46003, 46006), 46003 + 46006 - fcode, fcode) AS fcode"
    original_scores, perturbed_scores = (
        models.classify_flow_permanence(
            flowlines_df, tables["flow_attrs"], tables["land_cover"]
        ).scored
        for flowlines_df in (
            tables["flowlines"],
            tables["flowlines"].selectExpr("* EXCEPT (fcode)", flip_label_expr),
        )
    )
    assert collect_sorted_tuples(
        original_scores, "comid", "is_perennial"
    ) != collect_sorted_tuples(perturbed_scores, "comid", "is_perennial")
    assert_same_rows(
        collect_dicts(original_scores),
        collect_dicts(perturbed_scores.drop("is_perennial")),
    )


def test_permanence_model_handles_single_class_training_set(spark):
    flowlines_df = create_df(
        spark, "flowlines", [{"comid": 1, "fcode": 46003}, {"comid": 2, "fcode": 46000}]
    )
    fitted = models.classify_flow_permanence(
        flowlines_df,
        create_df(spark, "flow_attrs", []),
        create_df(spark, "land_cover", []),
    )
    assert collect_sorted_tuples(fitted.scored, "comid", "probability") == [
        (1, 0.0),
        (2, 0.0),
    ]


def test_clusters_explain_half_of_the_variance(spark, sample_dir, tmp_path):
    assignments_df = learning.cluster_land_cover(spark, sample_dir, str(tmp_path))
    tables = Tables(spark, str(tmp_path))
    joined_pdf = assignments_df.join(tables["land_cover"], "comid").toPandas()
    assert (joined_pdf.distance**2).mean() <= 0.5 * joined_pdf[
        list(NLCD_COLUMNS)
    ].var(ddof=0).sum()
    cluster_sizes = collect_sorted_tuples(assignments_df.groupBy("cluster_id").count())
    assert (
        collect_sorted_tuples(
            tables["land_cover_clusters"], "cluster_id", "n_catchments"
        )
        == cluster_sizes
    )


@pytest.mark.parametrize("n_mixes", [3, 8, 9])
def test_all_clusters_are_used_with_skewed_input(spark, n_mixes):
    percentages = [0.0] * 500 + [10.0**-i for i in range(-2, n_mixes - 3)]
    rows = [
        dict.fromkeys(NLCD_COLUMNS, 0.0) | {"comid": i, "nlcd_11": pct}
        for i, pct in enumerate(percentages)
    ]
    assignments_df, _ = models.cluster_land_cover(create_df(spark, "land_cover", rows))
    labels = [
        label
        for _, label in collect_sorted_tuples(assignments_df, "comid", "cluster_id")
    ]
    assert len(set(labels)) == min(n_mixes, 8) and len(set(labels[:500])) == 1


@pytest.mark.parametrize("n_rows", [1, 4, 900])
def test_neighbours_are_exact_with_small_blocks_and_duplicate_vectors(spark, n_rows):
    vectors = np.random.default_rng(3).random((n_rows, 4))
    vectors[: n_rows // 3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2), axis=1)[
        :, 1:6
    ]
    expected = [
        dict(id=i, place=j + 1, distance=float(distance))
        for (i, j), distance in np.ndenumerate(distances)
    ]
    assert_same_rows(
        collect_dicts(find_nearest_neighbours(vectors_df, 5, block_rows=40)), expected
    )


def test_limited_probes_achieve_high_recall_in_linear_space(spark, checkpoints):
    vectors = np.random.default_rng(3).dirichlet(np.full(21, 0.15), 3000)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors
    ]
    neighbours = collect_dicts(find_nearest_neighbours(vectors_df, 5, probes=8))
    assert (
        len(neighbours) == 5 * 3000
        and np.mean(
            [row["distance"] <= kth_distances[row["id"]] + 1e-9 for row in neighbours]
        )
        > 0.95
    )
    assert max(table.rows for table in checkpoints) <= 8 * 3000


def test_probe_count_increases_to_reach_target_recall_on_near_uniform_vectors(spark):
    vectors = np.random.default_rng(4).dirichlet(np.full(21, 5.0), 20_000)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    kth_distances = {
        i: np.sort(np.linalg.norm(vectors - vectors[i], axis=1))[5]
        for i in range(0, 20_000, 40)
    }
    neighbours = collect_dicts(
        find_nearest_neighbours(vectors_df, 5, probes=8, recall=0.95).where(
            "id % 40 = 0"
        )
    )
    recall = np.mean(
        [row["distance"] <= kth_distances[row["id"]] + 1e-9 for row in neighbours]
    )
    assert len(neighbours) == 5 * 500 and recall >= 0.93


def test_simplification_removes_at_least_a_quarter_of_vertices(spark, sample_dir):
    vertex_ratio_df = outlines.simplify_outlines(spark, sample_dir).selectExpr(
        "sum(n_points_after) / sum(n_points_before)"
    )
    assert vertex_ratio_df.first()[0] <= 0.75
