"""Check curve fits, nearest neighbours, clustering, PCA and anomaly scores against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fadeline.models import anomalies, fade_law, patterns
from fadeline.operators.clustering import cluster
from fadeline.operators.neighbours import nearest_neighbours
from fadeline.plans import modelling, sql
from fadeline.sources.tables import Tables
from tests.support import frame, create_single_cell_df, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def run_sql_definition(name: str, data_dir: str):
    pdf = run_sql(sql.statement(name), data_dir).to_pandas()
    return pdf.sort_values(list(pdf.columns[:3]))


def test_fade_law_fit_recovers_exact_power_laws():
    exponents = [0.25, 0.5, 1.0, 2.345, 6.0]
    cycle_numbers = range(1, 3000, 37)
    rows = [
        (cell_id, n, 3.0 - 0.7 * (n / cycle_numbers[-1]) ** exponent, False)
        for cell_id, exponent in enumerate(exponents)
        for n in cycle_numbers
    ]
    constant = [(5, n, 2.0, False) for n in range(9)]
    too_short = [(6, n, 2.0, False) for n in range(8)]
    schema = "cell_id bigint, cycle_number int, capacity double, outlier boolean"
    fits = collect_sorted_tuples(
        fade_law.fit_fade_law(
            frame(schema, [*rows, *constant, *too_short, (0, 2, 9.0, True)])
        )
    )
    assert [fit[0] for fit in fits] == [0, 1, 2, 3, 4, 5]
    assert all(fit[-1] < 1e-10 for fit in fits)
    np.testing.assert_allclose(
        [fit[3:6] for fit in fits[:5]], [(3.0, 0.7, p) for p in exponents]
    )


def test_fade_law_fit_is_no_worse_than_grid_search(spark, awkward_dir):
    points = run_sql_definition("capacity_outliers", awkward_dir).query(
        "not outlier and cycle_number >= 1"
    )
    fits = collect_sorted_tuples(modelling.fit_fade_law(spark, awkward_dir))
    assert len(fits) == (points.groupby("cell_id").size() >= 8).sum()
    for cell_id, _, last_cycle, initial_capacity, loss, exponent, rmse in fits:
        cell_points = points[points.cell_id == cell_id]
        age, capacity = (
            cell_points.cycle_number.to_numpy() / last_cycle,
            cell_points.capacity.to_numpy(),
        )
        grid_sse = [
            np.polyfit(age**p, capacity, 1, full=True)[1]
            for p in np.linspace(0.25, 6, 500)
        ]
        residuals = initial_capacity - loss * age**exponent - capacity
        assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)))
        assert rmse <= np.sqrt(np.min(grid_sse) / len(cell_points)) + 1e-9


@pytest.mark.parametrize(
    "n_points, region_size", [(1, 256), (4, 256), (600, 4), (600, 64)]
)
def test_nearest_neighbours_are_exact(n_points, region_size):
    # Rounding creates many distance ties, and a third of the points are duplicates of the first.
    points = np.random.default_rng(0).normal(size=(n_points, 3)).round(1)
    points[::3] = points[0]
    points_df = frame("id bigint, vector array<double>", enumerate(points.tolist()))
    expected = []
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbours = [
            other for other in distances.argsort(kind="stable") if other != index
        ][:5]
        expected += [
            (index, rank, other, distances[other])
            for rank, other in enumerate(neighbours, 1)
        ]
    assert (
        collect_sorted_tuples(nearest_neighbours(points_df, 5, region_size)) == expected
    )


def test_similar_cells_requires_all_early_cycles(spark, data_dir):
    health = run_sql_definition("state_of_health", data_dir)
    early_soh = (
        health.pivot(index="cell_id", columns="cycle_number")
        .soh[[2, 4, 6, 8, 10]]
        .dropna()
    )
    actual = (
        modelling.similar_cells(spark, data_dir).toPandas().sort_values("neighbour_no")
    )
    assert set(actual.cell_id) == set(early_soh.index)
    for cell_id, neighbours in actual.groupby("cell_id"):
        distances = np.linalg.norm(
            early_soh.drop(cell_id) - early_soh.loc[cell_id], axis=1
        )
        np.testing.assert_allclose(neighbours.distance, np.sort(distances)[:5])


def assert_converged(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, k: int
) -> None:
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[range(len(points)), labels], atol=1e-12
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99


@pytest.mark.parametrize("n_distinct", [1, 3, 20_000])
def test_clustering_converges_without_empty_clusters(n_distinct):
    points = np.random.default_rng(0).normal(size=(n_distinct, 2)).repeat(2, axis=0)
    clustered = cluster(
        frame("x double, y double", points.tolist()).cache(), ["x", "y"], 4
    ).toPandas()
    actual = (
        clustered[["x", "y"]].to_numpy(),
        clustered.cluster_no.to_numpy(),
        clustered.distance,
    )
    assert_converged(*actual, k=min(4, n_distinct))


def test_fade_shape_clustering_is_correct_and_deterministic(spark, data_dir):
    curves = (
        run_sql_definition("capacity_outliers", data_dir)
        .groupby("cell_id")
        .smoothed.agg(list)
    )
    expected_shapes = [
        [curve[step * (len(curve) - 1) // 4] / curve[0] for step in (1, 2, 3, 4)]
        for curve in curves
        if len(curve) >= 10 and curve[0] > 0
    ]
    actual = np.array(
        collect_sorted_tuples(modelling.cluster_fade_shapes(spark, data_dir))
    )
    np.testing.assert_allclose(actual[:, 1:5], expected_shapes)
    assert_converged(actual[:, 1:5], actual[:, 5].astype(int), actual[:, 6], k=4)
    np.testing.assert_allclose(
        collect_sorted_tuples(modelling.cluster_fade_shapes(spark, data_dir)), actual
    )


def test_principal_components_match_svd(spark, data_dir):
    curves = (
        run_sql_definition("resample_cycles", data_dir)
        .voltage.to_numpy()
        .reshape(-1, 32)
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        curves - curves.mean(axis=0), full_matrices=False
    )
    actual = np.array(
        collect_sorted_tuples(modelling.voltage_curve_components(spark, data_dir))
    ).reshape(3, 32, 5)
    for component, vector, singular_value in zip(
        actual, singular_vectors, singular_values
    ):
        expected_loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        np.testing.assert_allclose(component[:, 2], curves.mean(axis=0))
        np.testing.assert_allclose(
            component[:, 3], singular_value**2 / (singular_values**2).sum()
        )
        np.testing.assert_allclose(component[:, 4], expected_loadings, atol=1e-7)


@pytest.mark.parametrize("n_distinct, n_rows", [(1, 0), (3, 0), (4, 96)])
def test_pca_requires_four_distinct_curves(n_distinct, n_rows):
    cycles = [[(0, 3.0, 1), (9, 3.0 + n % n_distinct, 1)] for n in range(8)]
    assert (
        patterns.voltage_components(
            create_single_cell_df("time voltage current", *cycles)
        ).count()
        == n_rows
    )


def test_injected_faults_are_flagged_with_correct_cause(spark, data_dir):
    tables = Tables(spark, data_dir)
    baseline = modelling.score_abnormal_cycles(spark, data_dir).toPandas()
    valid_cycles = run_sql_definition("cycle_quality_profile", data_dir).query(
        "complete and continuous"
    )
    assert len(baseline) == len(valid_cycles)
    assert baseline.abnormal.mean() < 0.15
    assert (
        baseline["rank"] == baseline.score.rank(method="min", ascending=False)
    ).all()

    # Inject synthetic faults into the discharge stage of the cycles with the lowest anomaly scores.
    faults = {
        "min_voltage": ("voltage", 0.5),
        "counter_agreement": ("current", 1.2),
        "wrong_sign_share": ("current", -1.0),
    }
    samples = tables.samples()
    expected_anomalies = set()
    for cause, row in zip(
        faults, baseline.nsmallest(len(faults), "score").itertuples()
    ):
        signal, factor = faults[cause]
        predicate = f"cell_id = {row.cell_id} AND cycle_number = {row.cycle_number} AND charge_stage = 3"
        samples = samples.withColumn(
            signal, expr(f"{signal} * if({predicate}, {factor}, 1)")
        )
        expected_anomalies.add((row.cell_id, row.cycle_number, cause))
    abnormal_df = anomalies.score_cycles(samples, tables.catalogue()).where("abnormal")
    assert expected_anomalies <= set(
        collect_sorted_tuples(abnormal_df, "cell_id", "cycle_number", "cause")
    )
