"""Tests for the category embedder against hand-computed values, and for learned tag vectors."""

import numpy as np
import pytest

from starcast.models.embedder import (
    CategoryEmbedder,
    EmbeddingSettings,
    pool_tags,
    principal_axis,
)
from starcast.plans import embedding, sql, tags
from starcast.plans.assets import Workspace
from starcast.runtime import create_small_dataframe
from starcast.sources.tables import get_table_schema
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

EMBEDDING_SETTINGS_2D = EmbeddingSettings(size=2)


@pytest.fixture
def vectors(spark):
    return create_small_dataframe(
        spark, [("A", 6, [1, 0]), ("B", 3, [0, 1])], get_table_schema("tag_vectors")
    )


def businesses(spark, *categories):
    return create_small_dataframe(
        spark, enumerate(categories), "business_id int, categories string"
    )


def create_vectors_df(spark, *values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "category_vector array<double>"
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [2 / 3001, 1 / 1501]),
        ({"pooling": "mean"}, [2 / 3001 / 4, 1 / 1501 / 4]),
        ({"frequency": "tokens", "smoothing": 1.0}, [2 * 9 / 15, 9 / 12]),
    ],
)
def test_pooling(spark, vectors, options, expected):
    businesses_df = businesses(spark, "A, A,B,C", "C", None)
    pooled = collect_sorted_rows(
        pool_tags(businesses_df, vectors, EmbeddingSettings(size=2, **options))
    )
    assert pooled == [
        (0, 4, 3, pytest.approx(expected)),
        (1, 1, 0, [0, 0]),
        (2, 0, 0, [0, 0]),
    ]


def test_principal_axis_is_mean_centred_with_deterministic_sign(spark):
    axis = principal_axis(create_vectors_df(spark, [7, 14], [10, 10], [13, 6]), size=2)
    assert axis.mean == pytest.approx([10, 10])
    assert axis.direction == pytest.approx([-0.6, 0.8])
    assert axis.variance_share == pytest.approx(1)


def test_identical_vectors_have_no_principal_axis(spark):
    axis = principal_axis(create_vectors_df(spark, *[[0.1, 1 / 3]] * 21), size=2)
    assert not axis.direction.any() and axis.variance_share is None


@pytest.mark.parametrize(
    "removal, left", [("diagonal", [6.4, 3.6]), ("projection", [1.6, -1.2])]
)
def test_removes_common_axis(spark, vectors, removal, left):
    settings = EmbeddingSettings(size=2, removal=removal)
    embedder = CategoryEmbedder(vectors, np.array([0.6, 0.8]), settings)
    assert embedder.remove_common_axis(create_vectors_df(spark, [10, 10])).first()[
        0
    ] == pytest.approx(left)


def test_embedder_save_load_round_trip(spark, vectors, tmp_path):
    businesses_df = businesses(spark, "A,B", "B,B", "A", "")
    embedder, embeddings_df = CategoryEmbedder.fit_transform(
        businesses_df, vectors, EMBEDDING_SETTINGS_2D
    )
    embedder.save(str(tmp_path))
    reloaded = CategoryEmbedder.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        reloaded.transform(businesses_df)
    ) == collect_sorted_rows(embeddings_df)


def test_rejects_invalid_settings(spark, vectors):
    with pytest.raises(ValueError, match="pooling"):
        EmbeddingSettings(pooling="max")
    with pytest.raises(ValueError, match="not 50 long"):
        pool_tags(businesses(spark, "A"), vectors)


def test_cooccurring_tags_have_similar_vectors(spark, medium_dir):
    tag_vectors_df = tags.train_tag_vectors(spark, medium_dir)
    vocabulary_df = tags.tag_vocabulary(spark, medium_dir)
    assert_same_rows(
        tag_vectors_df.drop("vector"), vocabulary_df.drop("business_count")
    )

    words, _, matrix = zip(*tag_vectors_df.collect())
    centred = np.array(matrix) - np.mean(matrix, axis=0)
    centred /= np.linalg.norm(centred, axis=1, keepdims=True)
    cooccurring = np.zeros((len(words), len(words)), bool)
    for tag_a, tag_b, *_ in tags.tag_cooccurrence(spark, medium_dir).collect():
        cooccurring[words.index(tag_a), words.index(tag_b)] = True
    non_cooccurring = ~(cooccurring | cooccurring.T | np.eye(len(words), dtype=bool))
    similarities = centred @ centred.T
    assert similarities[cooccurring].mean() > similarities[non_cooccurring].mean() + 0.2


def test_learned_embedding_matches_pretrained_with_saved_vectors(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark)
    embeddings_df = embedding.embed_businesses(spark, awkward_dir, workspace.folder)
    saved_vectors = (
        CategoryEmbedder.load(spark, workspace.path("embedder"))
        .vectors.toArrow()
        .to_pylist()
    )
    data_dir = samples.write_tables(
        tmp_path, **samples.make_edge_case_tables(), tag_vectors=saved_vectors
    )
    assert_same_rows(
        embeddings_df,
        run_sql(sql.load_statements()["embed_businesses_pretrained"], data_dir),
    )


def test_empty_vocabulary_embeds_as_zeros(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, businesses=[dict(business_id="b", categories="x,y")]
    )
    assert (
        embedding.embed_businesses(spark, data_dir).first().category_vector
        == [0.0] * 50
    )


def test_pooling_is_identical_with_and_without_broadcast(spark, small_dir, request):
    broadcast_rows = collect_sorted_rows(
        embedding.category_weighted_sums(spark, small_dir)
    )
    request.getfixturevalue("no_broadcast")
    assert (
        collect_sorted_rows(embedding.category_weighted_sums(spark, small_dir))
        == broadcast_rows
    )


def test_embedding_job_accepts_custom_size_and_smoothing(spark, small_dir):
    workspace = Workspace(spark)
    settings = EmbeddingSettings(size=8, smoothing=0.1)
    embeddings_df = embedding.embed_businesses(
        spark, small_dir, workspace.folder, embedding=settings
    )
    assert {len(row.category_vector) for row in embeddings_df.collect()} == {8}
    assert CategoryEmbedder.load(spark, workspace.path("embedder")).settings == settings
