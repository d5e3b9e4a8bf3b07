"""Tests that compare pruned and tiled searches with brute-force results."""

import numpy as np
import pytest

from starcast.layout import LOCATION_COLUMNS
from starcast.models.network import Layer, Network
from starcast.models.pair_grid import PairGrid
from starcast.operators import neighbours, ranking
from starcast.operators.clusters import segment
from starcast.operators.neighbours import find_nearest_neighbours
from starcast.operators.ranking import recommend
from starcast.operators.scoring import build_rating_inputs
from starcast.plans import discovery, sql
from starcast.plans.assets import Workspace, build_pretrained_embedding, saved_scorer
from starcast.runtime import create_small_dataframe
from starcast.sources.tables import Tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_recommendations_are_independent_of_tile_size(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    input_dfs = tables["ratings"], tables["businesses"]
    actual_df = recommend(
        *input_dfs, saved_scorer(tables), tile_users=4, tile_businesses=3
    )
    assert_same_rows(
        actual_df, run_sql(sql.load_statements()["recommend_businesses"], tables.folder)
    )


def test_recommendations_are_independent_of_upper_bound_buffer_size(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(ranking, "_HELD_CEILINGS", 40)
    actual_df = discovery.recommend_businesses(spark, small_dir)
    assert_same_rows(
        actual_df, run_sql(sql.load_statements()["recommend_businesses"], small_dir)
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_grid_scores_match_brute_force_and_respect_upper_bounds(
    spark, small_dir, compressed
):
    scorer = saved_scorer(Tables(spark, small_dir))
    network = scorer.interaction_model
    trees = scorer.rating_model
    if compressed:
        network = Network((Layer("asinh", np.eye(81), np.zeros(81)), *network.layers))
    users, businesses = (
        np.array([vector for _, vector in profiles.rows.collect()], float)
        for profiles in (scorer.profiles.users, scorer.profiles.businesses)
    )
    user_idx, business_idx = np.indices((len(users), len(businesses))).reshape(2, -1)
    expected = trees.predict(
        build_rating_inputs(
            np.hstack([businesses[business_idx], users[user_idx]]), network
        )
    )
    grid = PairGrid(network, trees, users, businesses)
    assert grid.scores(user_idx, business_idx) == pytest.approx(expected, abs=1e-12)
    assert (expected <= grid.ceilings().ravel() + 1e-12).all()


def test_most_candidates_are_pruned_before_scoring(spark, medium_dir, monkeypatch):
    tables = Tables(spark, medium_dir)
    scored_count = spark.sparkContext.accumulator(0)
    original_scores = PairGrid.scores

    def scores_spy(grid, users, businesses):
        scored_count.add(len(users))
        return original_scores(grid, users, businesses)

    monkeypatch.setattr(PairGrid, "scores", scores_spy)
    single_city_df = tables["businesses"].selectExpr(
        "business_id", "is_open", "'S' state", "'C' city"
    )
    recommendations_pdf = recommend(
        tables["ratings"], single_city_df, saved_scorer(tables)
    ).toPandas()
    candidate_count = (
        recommendations_pdf.user_id.nunique()
        * single_city_df.where("is_open = 1").count()
    )
    assert len(recommendations_pdf) <= scored_count.value < candidate_count / 4


def test_approximate_search_has_high_recall_with_fewer_comparisons(
    spark, medium_dir, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_search = neighbours._closest_in_tile

    def search_spy(count, size, queries, candidates):
        comparison_count.add(len(queries) * len(candidates))
        return original_search(count, size, queries, candidates)

    monkeypatch.setattr(neighbours, "_closest_in_tile", search_spy)
    neighbours_pdf = discovery.similar_businesses_approx(spark, medium_dir).toPandas()

    embeddings_pdf = (
        build_pretrained_embedding(Tables(spark, medium_dir))
        .toPandas()
        .set_index("business_id")
    )
    vectors = embeddings_pdf.category_vector[embeddings_pdf.category_vector.map(any)]
    unit_vectors = np.stack(vectors) / np.linalg.norm(
        np.stack(vectors), axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    query_idx, neighbour_idx = map(
        vectors.index.get_indexer,
        (neighbours_pdf.business_id, neighbours_pdf.neighbour_id),
    )
    assert (
        len(neighbours_pdf)
        == len(set(zip(query_idx, neighbour_idx)))
        == 10 * len(unit_vectors)
    )
    assert neighbours_pdf.similarity.to_numpy() == pytest.approx(
        similarities[query_idx, neighbour_idx]
    )
    assert (
        neighbours_pdf.similarity >= np.sort(similarities)[query_idx, -10] - 1e-6
    ).mean() >= 0.9
    assert (
        0 < comparison_count.value < len(np.unique(unit_vectors, axis=0)) ** 2 * 2 / 3
    )


def test_neighbours_match_sql_when_cities_are_partitioned_into_cells(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    locations_df = tables["businesses"].select("business_id", *LOCATION_COLUMNS)
    embeddings_df = build_pretrained_embedding(tables).join(locations_df, "business_id")
    expected = run_sql(sql.load_statements()["similar_businesses"], medium_dir)
    assert_same_rows(
        find_nearest_neighbours(embeddings_df, 5, LOCATION_COLUMNS, cell_rows=5),
        expected,
    )


@pytest.mark.parametrize("reach, recall", [(1.0, 1.0), (0.5, 0.95)])
@pytest.mark.parametrize("size", [3, 12])
def test_recall_on_unclustered_vectors_with_many_duplicates(spark, reach, recall, size):
    vectors = np.random.default_rng(3).normal(size=(1500, size))
    vectors[::3] = vectors[0]
    rows = [(f"{i:04d}", vector) for i, vector in enumerate(vectors)]
    schema = "business_id string, category_vector array<double>"
    embeddings_df = create_small_dataframe(spark, [*rows, ("zero", [0] * size)], schema)
    neighbours_pdf = find_nearest_neighbours(
        embeddings_df, 10, reach=reach, cell_rows=60, size=size
    ).toPandas()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    query_idx = neighbours_pdf.business_id.astype(int)
    neighbour_idx = neighbours_pdf.neighbour_id.astype(int)
    assert (
        len(set(zip(query_idx, neighbour_idx)))
        == len(set(zip(query_idx, neighbours_pdf["rank"])))
        == 10 * len(unit_vectors)
    )
    assert neighbours_pdf.similarity.to_numpy() == pytest.approx(
        similarities[query_idx, neighbour_idx]
    )
    assert (
        neighbours_pdf.similarity >= np.sort(similarities)[query_idx, -10] - 1e-6
    ).mean() >= recall


def test_clusters_are_compact_deterministic_and_saved(spark, medium_dir):
    workspace = Workspace(spark)
    assignments_df = discovery.cluster_businesses(spark, medium_dir, workspace.folder)
    rerun_df = discovery.cluster_businesses(spark, medium_dir)
    assert collect_sorted_rows(assignments_df.drop("distance")) == collect_sorted_rows(
        rerun_df.drop("distance")
    )

    clustered_pdf = (
        build_pretrained_embedding(Tables(spark, medium_dir))
        .join(assignments_df, "business_id")
        .toPandas()
    )
    vectors = np.stack(clustered_pdf.category_vector)
    assert list(clustered_pdf.cluster.notna()) == list(vectors.any(axis=1))
    vectors = vectors[clustered_pdf.cluster.notna()]
    clustered_pdf = clustered_pdf[clustered_pdf.cluster.notna()]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = workspace["cluster_centres"].read().collect()
    assert len(centroids) <= 20
    for cluster, centroid, _ in centroids:
        assert centroid == pytest.approx(
            unit_vectors[clustered_pdf.cluster == cluster].mean(axis=0)
        )
    min_distances = np.min(
        [np.linalg.norm(unit_vectors - row.centre, axis=1) for row in centroids], axis=0
    )
    assert np.isclose(min_distances, clustered_pdf.distance).mean() >= 0.95
    assert (
        np.square(clustered_pdf.distance).sum()
        <= 0.45 * np.square(unit_vectors - unit_vectors.mean(axis=0)).sum()
    )


def test_vectors_with_same_direction_form_one_cluster(spark):
    rows = [(str(scale), [0.1 * scale, 0.7 * scale]) for scale in (1, 3, 7, 11)]
    embeddings_df = create_small_dataframe(
        spark, rows, "business_id string, category_vector array<double>"
    )
    assignments_df, _ = segment(embeddings_df, size=2)
    assert [row[1:] for row in assignments_df.collect()] == [(0, pytest.approx(0))] * 4


@pytest.mark.parametrize(
    "job", [discovery.cluster_businesses, discovery.similar_businesses_approx]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
