"""Tests for model accuracy on holdout data and agreement with NumPy reference results."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from loamline.models import columns, sites, suspects, visits
from tests.building import Inputs, make_simple_blocks
from tests.checking import (
    assert_same_rows,
    connect_duckdb,
    query,
    collect_rows,
    read_output_rows,
)


def read_evaluation(folder):
    return json.loads(
        "".join(file.read_text() for file in Path(folder).glob("evaluation/*.json"))
    )


def get_holdout_arrays(predictions):
    pairs = [row[-2:] for row in predictions if row[-2] is not None]
    assert len(pairs) >= 100
    return map(np.array, zip(*pairs))


def load_site_profiles(folder):
    """Return the site names and their standardized feature vectors."""
    mean_log_exprs = ", ".join(
        f"avg(ln(min_value)) FILTER (parameter_dataset = '{name}')"
        for name in sites.FEATURES
    )
    from_clause = "FROM soil_chemistry WHERE isfinite(min_value) AND min_value > 0"
    rows = query(folder, f"SELECT site_name, {mean_log_exprs} {from_clause} GROUP BY 1")
    complete_rows = sorted(row for row in rows if None not in row)
    vectors = np.array([row[1:] for row in complete_rows])
    return [row[0] for row in complete_rows], (
        vectors - vectors.mean(axis=0)
    ) / vectors.std(axis=0)


def distances_to_centroids(centroids, vectors):
    return np.linalg.norm(vectors[:, None] - centroids, axis=2)


def make_site_inputs(levels):
    inputs = Inputs()
    for i, level in enumerate(levels):
        for name in sites.FEATURES:
            value = 7.1 if name == "ph" else level
            inputs.measure(value, site_name=f"S{i}", parameter_dataset=name)
    return inputs


@pytest.fixture(scope="module")
def relabelled_dir(small_dir, tmp_path_factory):
    """Copy the sample master table with all holdout visit labels corrupted to detect label leakage."""
    folder = tmp_path_factory.mktemp("relabelled")
    with connect_duckdb(small_dir) as connection:
        connection.sql("""
            SELECT * EXCLUDE (is_late) REPLACE (
                if(is_late AND parameter_dataset = 'bulk_density', min_value * 9, min_value)
                    AS min_value,
                if(is_late AND parameter_dataset = 'texture', 'Gravel', value_text) AS value_text)
            FROM (SELECT *, min(year_sampled) OVER (PARTITION BY event_name) >= 2023 AS is_late
                  FROM soil_chemistry)
            """).write_parquet(str(folder / "soil_chemistry.parquet"))
    return str(folder)


def test_bulk_density_beats_median_baseline_without_label_leakage(
    spark, small_dir, relabelled_dir, tmp_path
):
    predictions = collect_rows(
        visits.predict_bulk_density(spark, small_dir, str(tmp_path))
    )
    observed, predicted = get_holdout_arrays(predictions)
    error = np.median(abs(predicted - observed))
    metrics = read_evaluation(tmp_path)
    assert error <= 0.5 * np.median(abs(np.median(observed) - observed))
    assert metrics["median_error"] == pytest.approx(error, rel=0.05)
    assert error <= 0.5 * metrics["baseline_median_error"]
    assert PipelineModel.load(str(tmp_path / "model")).stages

    relabelled_df = visits.predict_bulk_density(spark, relabelled_dir).drop("observed")
    assert_same_rows(relabelled_df, [(event, value) for event, _, value in predictions])


def test_texture_beats_majority_class_baseline_without_label_leakage(
    spark, small_dir, relabelled_dir, tmp_path
):
    predictions = collect_rows(
        visits.predict_texture_class(spark, small_dir, str(tmp_path))
    )
    observed, predicted = get_holdout_arrays(predictions)
    accuracy = np.mean(observed == predicted)
    assert accuracy >= max(Counter(observed).values()) / len(observed) + 0.3
    assert read_evaluation(tmp_path)["accuracy"] == pytest.approx(accuracy)

    relabelled_df = visits.predict_texture_class(spark, relabelled_dir).drop("observed")
    assert_same_rows(relabelled_df, [(event, value) for event, _, value in predictions])


def test_suspect_results_score_higher_than_valid_results(spark, small_dir, tmp_path):
    scored_rows = collect_rows(
        suspects.predict_suspect_results(spark, small_dir, str(tmp_path))
    )
    valid_scores, suspect_scores = (
        [row[-1] for row in scored_rows if row[-2] == status] for status in (1, 2)
    )
    auc = np.mean(np.sign(np.subtract.outer(suspect_scores, valid_scores))) / 2 + 0.5
    assert len(suspect_scores) >= 25 and auc >= 0.9
    assert read_evaluation(tmp_path)["area_under_roc"] == pytest.approx(auc)
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_edge_case_readings_are_all_scored_and_duplicates_score_equally(spark, odd_dir):
    scored_rows = collect_rows(suspects.predict_suspect_results(spark, odd_dir))
    non_training_sql = """
        SELECT site_name, event_name, year_sampled, parameter_raw, min_value, qc_status
        FROM soil_chemistry WHERE isfinite(min_value) AND min_value <> -999
            AND (year_sampled < 2023 AND qc_status IN (1, 2)) IS NOT TRUE
    """
    assert_same_rows(
        [row[:-1] for row in scored_rows], query(odd_dir, non_training_sql)
    )
    assert all(0 <= row[-1] <= 1 for row in scored_rows)
    assert len(set(scored_rows)) == len({row[:-1] for row in scored_rows})


def test_columns_are_classified_by_their_values(spark, small_dir, tmp_path):
    predictions = collect_rows(
        columns.recognize_columns(spark, small_dir, str(tmp_path))
    )
    declared, predicted = get_holdout_arrays(predictions)
    assert read_evaluation(tmp_path)["accuracy"] == pytest.approx(
        np.mean(declared == predicted)
    )
    assert np.mean(declared == predicted) >= 0.7
    assert len({row[:3] for row in predictions}) == len(predictions)
    assert {row[-1:] for row in predictions} <= set(
        read_output_rows(tmp_path, "model", "label")
    )


@pytest.mark.parametrize(
    "job",
    [
        visits.predict_bulk_density,
        visits.predict_texture_class,
        columns.recognize_columns,
    ],
)
def test_prediction_is_null_only_without_training_rows(spark, job, odd_dir, tmp_path):
    assert all(row[-1] is not None for row in collect_rows(job(spark, odd_dir)))
    inputs = Inputs()
    inputs.measure(6.5)
    inputs.deliver(1, *make_simple_blocks())
    assert {row[-2:] for row in collect_rows(job(spark, inputs.write(tmp_path)))} == {
        (None, None)
    }


@pytest.mark.parametrize("densities", [[1.0], [1.3, 1.3], [1.1, 1.5]])
def test_visit_models_handle_minimal_training_data(spark, tmp_path, densities):
    inputs = Inputs()
    inputs.measure(6.5)
    for i, density in enumerate(densities):
        training_visit = {"event_name": f"E{i}", "year_sampled": 2020}
        inputs.measure(density, parameter_dataset="bulk_density", **training_visit)
        inputs.measure(
            -999, parameter_dataset="texture", value_text="Clay", **training_visit
        )
    folder = inputs.write(tmp_path)
    ((_, _, density),) = collect_rows(visits.predict_bulk_density(spark, folder))
    assert min(densities) <= density <= max(densities)
    assert collect_rows(
        visits.predict_texture_class(spark, folder).select("predicted")
    ) == [("clay",)]


def test_similar_sites_match_exact_nearest_neighbors(spark, odd_dir):
    names, vectors = load_site_profiles(odd_dir)
    expected = [
        (name, neighbor, rank, distance)
        for name, distances in zip(
            names, distances_to_centroids(vectors, vectors).tolist()
        )
        for rank, (distance, neighbor) in enumerate(
            sorted(zip(distances, names))[1:6], 1
        )
    ]
    assert_same_rows(sites.similar_sites(spark, odd_dir), expected)


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, small_dir, tmp_path):
    names, vectors = load_site_profiles(small_dir)
    result_rows = sorted(
        collect_rows(sites.cluster_sites(spark, small_dir, str(tmp_path)))
    )
    assert [row[0] for row in result_rows] == names
    labels = np.array([row[1] - 1 for row in result_rows])
    distances = distances_to_centroids(
        np.array([vectors[labels == i].mean(axis=0) for i in range(5)]), vectors
    )
    assert [row[2] for row in result_rows] == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98

    costs = []
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(vectors, 5, replace=False)
        for _ in range(40):
            assignments = distances_to_centroids(centroids, vectors).argmin(axis=1)
            centroids = np.array(
                [vectors[assignments == i].mean(axis=0) for i in set(assignments)]
            )
        costs.append(
            (distances_to_centroids(centroids, vectors).min(axis=1) ** 2).sum()
        )
    assert sum(row[2] ** 2 for row in result_rows) <= 1.1 * min(costs)
    assert (
        len(read_output_rows(tmp_path, "cluster_means")),
        len(read_output_rows(tmp_path, "scaling")),
    ) == (5, 7)


@pytest.mark.parametrize(
    "levels", [[], [1], [1, 1, 2], [1] * 200 + [2, 3, 4, 4.0001]], ids=len
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, levels):
    result_rows = collect_rows(
        sites.cluster_sites(spark, make_site_inputs(levels).write(tmp_path))
    )
    assignments = {
        (levels[int(name[1:])], cluster_id) for name, cluster_id, _ in result_rows
    }
    assert len(result_rows) == len(levels)
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(levels))
    )


def test_principal_components_match_numpy_svd(spark, odd_dir, tmp_path):
    names, vectors = load_site_profiles(odd_dir)
    _, singular_values, axes = np.linalg.svd(vectors)
    pc1, pc2 = (vectors @ (axis * np.sign(max(axis, key=abs))) for axis in axes[:2])
    result_df = sites.chemistry_components(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df, zip(names, pc1.tolist(), pc2.tolist()))
    variance_shares = dict(
        read_output_rows(tmp_path, "loadings", "component", "variance_share")
    )
    assert [variance_shares[1], variance_shares[2]] == pytest.approx(
        singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_identical_sites_have_zero_component_scores(spark, tmp_path):
    result_df = sites.chemistry_components(
        spark, make_site_inputs([3, 3]).write(tmp_path)
    )
    assert_same_rows(result_df, [("S0", 0.0, 0.0), ("S1", 0.0, 0.0)])
