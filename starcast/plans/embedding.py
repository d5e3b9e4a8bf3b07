"""Jobs that embed business categories."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import SEED
from starcast.functions.vectors import unpack_vector
from starcast.layout import EMBEDDING_SIZE
from starcast.models.embedder import (
    DEFAULT_EMBEDDING_SETTINGS,
    TEXTBOOK_SIF_SETTINGS,
    CategoryEmbedder,
    EmbeddingSettings,
    flatten_categories,
    nest_categories,
    pool_tags,
    principal_axis,
)
from starcast.plans.assets import Workspace, load_business_features
from starcast.plans.tags import train_tag_vectors
from starcast.runtime import create_small_dataframe
from starcast.sources.store import Table
from starcast.sources.tables import Tables


def _load_category_lists(tables: Tables) -> DataFrame:
    return load_business_features(tables).select("business_id", "categories")


def embed_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    embedding: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
    tasks: int = 0,
) -> DataFrame:
    """Train tag vectors, then save the embedder and the numeric features of every business."""
    workspace = Workspace(spark, output_dir)
    train_tag_vectors(
        spark, data_dir, workspace.folder, embedding.size, seed=seed, tasks=tasks
    )
    vectors_path = workspace.path("tag_vectors")
    return embed_businesses_pretrained(
        spark, data_dir, workspace.folder, vectors_path, embedding
    )


def embed_businesses_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tag_vectors: str | None = None,
    embedding: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
) -> DataFrame:
    """Save the embedder and the numeric features of every business, using existing tag vectors.

    `tag_vectors` is a path written by `train_tag_vectors`; if omitted, the pretrained vectors are
    used. The pretrained models require the default `embedding` settings.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    vectors = Table(spark, tag_vectors).read() if tag_vectors else tables["tag_vectors"]
    embedded = workspace.store_embedding(
        load_business_features(tables), vectors, embedding
    )
    return nest_categories(embedded, embedding.size)


def embed_businesses_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed categories with SIF as published: token frequencies, mean pooling and projection."""
    tables = Tables(spark, data_dir)
    businesses = _load_category_lists(tables)
    vectors = tables["tag_vectors"]
    _, embedded = CategoryEmbedder.fit_transform(
        businesses, vectors, TEXTBOOK_SIF_SETTINGS
    )
    return flatten_categories(embedded)


def category_weighted_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each business's pretrained tag vectors without damping the common component."""
    tables = Tables(spark, data_dir)
    sum_columns = unpack_vector(
        "category_vector", (f"sum_{index}" for index in range(EMBEDDING_SIZE))
    )
    pooled = pool_tags(_load_category_lists(tables), tables["tag_vectors"])
    return pooled.select("business_id", "tag_count", "known_count", *sum_columns)


def category_principal_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pooled category vectors' first principal component and its explained variance."""
    tables = Tables(spark, data_dir)
    axis = principal_axis(
        pool_tags(_load_category_lists(tables), tables["tag_vectors"])
    )
    means = [mean if axis.rows else None for mean in axis.mean.tolist()]
    coordinates = enumerate(zip(means, axis.direction.tolist()))
    rows = [
        (dim, mean, loading, axis.variance_share)
        for dim, (mean, loading) in coordinates
    ]
    schema = "dim int, mean_value double, loading double, variance_share double"
    return create_small_dataframe(spark, rows, schema)
