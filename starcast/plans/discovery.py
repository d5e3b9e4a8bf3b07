"""Jobs for business recommendation, similarity search and clustering."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import SEED
from starcast.layout import LOCATION_COLUMNS
from starcast.models.embedder import CategoryEmbedder
from starcast.operators.clusters import NUM_SEGMENTS, segment
from starcast.operators.neighbours import (
    APPROXIMATE_PROBE_RATIO,
    find_nearest_neighbours,
)
from starcast.operators.ranking import DEFAULT_TOP_K, recommend
from starcast.plans.assets import Workspace, load_business_features, saved_scorer
from starcast.sources.tables import Tables


def _build_category_vectors(
    spark: SparkSession, data_dir: str, *carried: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    businesses = load_business_features(tables).select(
        "business_id", *carried, "categories"
    )
    return CategoryEmbedder.fit_transform(businesses, tables["tag_vectors"])[1]


def recommend_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write each user's top recommendations: open businesses in their city they have not rated."""
    tables = Tables(spark, data_dir)
    recommendations = recommend(
        tables["ratings"], tables["businesses"], saved_scorer(tables), count
    )
    return Workspace(spark, output_dir)["recommendations"].write(recommendations)


def similar_businesses(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each business's exact nearest neighbours in its city by category similarity."""
    return find_nearest_neighbours(
        _build_category_vectors(spark, data_dir, *LOCATION_COLUMNS),
        count,
        LOCATION_COLUMNS,
    )


def similar_businesses_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    reach: float = APPROXIMATE_PROBE_RATIO,
) -> DataFrame:
    """Find each business's approximate nearest neighbours across the whole catalogue.

    A larger `reach` searches more candidates and improves recall; 1 gives exact results.
    """
    return find_nearest_neighbours(
        _build_category_vectors(spark, data_dir), count, reach=reach
    )


def cluster_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = NUM_SEGMENTS,
    seed: int = SEED,
    tasks: int = 0,
) -> DataFrame:
    """Cluster businesses by category vector, write the centroids and return the assignments."""
    assignments, centroids = segment(
        _build_category_vectors(spark, data_dir), count, seed, tasks=tasks
    )
    Workspace(spark, output_dir)["cluster_centres"].write(centroids, seed=seed)
    return assignments
