"""Category embeddings using smooth inverse frequency (SIF) weighting.

The method follows Arora, Liang and Ma, "A Simple but Tough-to-Beat Baseline for Sentence
Embeddings" (ICLR 2017): pool the tag vectors of a business with weights that favour rare tags,
then suppress the first principal component, which is common to all businesses.
"""

from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    zip_with,
)

from starcast.functions.planning import evaluate_once
from starcast.functions.tags import SMOOTHING, inverse_frequency, split_tags
from starcast.functions.vectors import literal_vector, dot, pack_vector, unpack_vector
from starcast.layout import BUSINESS_NUMERIC_COLUMNS, EMBEDDING_SIZE, category_columns
from starcast.operators.batches import compute_moments, to_arrow, to_matrix
from starcast.operators.joins import Dimension, attach, total_bytes
from starcast.runtime import materialize
from starcast.sources.store import Table

_CHOICES = {
    "frequency": ("vocabulary", "tokens"),
    "pooling": ("sum", "mean"),
    "removal": ("diagonal", "projection"),
}

# Variance up to this fraction of the squared mean is treated as floating-point error.
_VARIANCE_EPSILON = 1e-26


@dataclass(frozen=True)
class EmbeddingSettings:
    """SIF embedding options. The defaults match those used to train the saved models.

    `frequency` normalises a tag's count by the `vocabulary` size or the total number of `tokens`.
    `pooling` takes the `sum` of the weighted vectors or their `mean` over all tags.
    `removal` scales each coordinate by one minus its squared loading (`diagonal`), or subtracts
    the projection onto the principal axis (`projection`).
    """

    size: int = EMBEDDING_SIZE
    smoothing: float = SMOOTHING
    frequency: str = "vocabulary"
    pooling: str = "sum"
    removal: str = "diagonal"

    def __post_init__(self):
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )


DEFAULT_EMBEDDING_SETTINGS = EmbeddingSettings()
TEXTBOOK_SIF_SETTINGS = EmbeddingSettings(
    frequency="tokens", pooling="mean", removal="projection"
)


def build_weighted_vectors(
    vectors: DataFrame, settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS
) -> Dimension:
    """Build a dimension table of `tag`, `weight` and `vector`, with `tag` as the join key."""
    invalid_count_expr = count_if(F.size("vector") != settings.size)
    stats_df = vectors.agg(
        count("*"), F.sum("word_count"), invalid_count_expr, total_bytes(vectors)
    )
    vocabulary_size, token_count, invalid_count, size_bytes = stats_df.first()
    if invalid_count:
        raise ValueError(f"{invalid_count} tag vectors are not {settings.size} long")
    total = vocabulary_size if settings.frequency == "vocabulary" else token_count
    weight = inverse_frequency(col("word_count"), lit(total or 1), settings.smoothing)
    weighted_df = vectors.select(
        col("word").alias("tag"), weight.alias("weight"), "vector"
    )
    return Dimension(weighted_df, ("tag",), size_bytes)


def look_up_tags(
    tags: DataFrame,
    vectors: DataFrame,
    settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
) -> DataFrame:
    """Add `known`, `weight` and `vector` by `tag`. Unknown tags get weight 1 and a zero vector."""
    return attach(tags, build_weighted_vectors(vectors, settings)).selectExpr(
        *tags.columns,
        "vector IS NOT NULL AS known",
        "coalesce(weight, 1D) AS weight",
        f"coalesce(vector, array_repeat(0D, {settings.size})) AS vector",
    )


def pool_tags(
    businesses: DataFrame,
    vectors: DataFrame,
    settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
) -> DataFrame:
    """Replace `categories` with `tag_count`, `known_count` and the pooled `category_vector`.

    `business_id` must be unique. A small vector table is sent to the tasks to avoid a shuffle;
    a larger one is joined to the tags.
    """
    # Sort so that floating-point sums are identical regardless of the original tag order.
    tags = sort_array(split_tags("categories"))
    tagged_df = businesses.withColumn("_tags", tags).drop("categories")
    weighted = build_weighted_vectors(vectors, settings)
    sum_vectors = _sum_in_tasks if weighted.is_small else _sum_by_join
    pooling_expr = f"slice(_sums, 2, {settings.size})"
    if settings.pooling == "mean":
        pooling_expr = (
            f"transform({pooling_expr}, total -> total / greatest(tag_count, 1))"
        )
    counted_df = tagged_df.withColumn("tag_count", F.size("_tags").cast("long"))
    return (
        sum_vectors(counted_df, weighted, settings.size)
        .selectExpr(
            "*", "bigint(_sums[0]) AS known_count", f"{pooling_expr} AS category_vector"
        )
        .drop("_sums")
    )


def _sum_in_tasks(businesses: DataFrame, weighted: Dimension, size: int) -> DataFrame:
    """Replace `_tags` with `_sums`: the number of known tags, then their weighted vector sum."""
    table = weighted.rows.toArrow()
    vocabulary = table["tag"].combine_chunks()
    scaled_vectors = to_matrix(table["vector"], size).T * table["weight"].to_numpy()
    terms = np.vstack([np.ones(len(vocabulary)), scaled_vectors])

    def sum_tag_vectors(tags: pa.Array) -> pa.Array:
        tag_ids = pc.index_in(tags.flatten(), vocabulary)
        row_indices = pc.list_parent_indices(tags).filter(tag_ids.is_valid()).to_numpy()
        known_ids = tag_ids.drop_null().to_numpy()
        sums = [
            np.bincount(row_indices, values[known_ids], len(tags)) for values in terms
        ]
        return to_arrow(np.array(sums, float).T)

    sums = arrow_udf(sum_tag_vectors, "array<double>")("_tags")
    return businesses.withColumn("_sums", evaluate_once(sums)).drop("_tags")


def _sum_by_join(businesses: DataFrame, weighted: Dimension, size: int) -> DataFrame:
    """Compute `_sums` with a join, for any vocabulary size. Matches `_sum_in_tasks` bit for bit."""
    passthrough_columns = [
        name for name in businesses.columns if name not in ("business_id", "_tags")
    ]
    exploded_df = businesses.selectExpr(
        "*", "posexplode_outer(_tags) AS (_place, tag)"
    ).drop("_tags")
    sums_expr = f"""aggregate(
        sort_array(collect_list(struct(_place, weight, vector)) FILTER (WHERE weight IS NOT NULL)),
        array_repeat(0D, {size + 1}),
        (sums, term) -> zip_with(
            sums, array(1D) || transform(term.vector, x -> x * term.weight), (a, b) -> a + b))"""
    return (
        attach(exploded_df, weighted)
        .groupBy("business_id")
        .agg(
            *(expr(f"any_value(`{name}`) AS `{name}`") for name in passthrough_columns),
            expr(sums_expr).alias("_sums"),
        )
    )


class PrincipalAxis(NamedTuple):
    """PCA result: row count, mean, first principal axis and its explained variance ratio."""

    rows: int
    mean: np.ndarray
    direction: np.ndarray
    variance_share: float | None


def principal_axis(
    pooled_df: DataFrame, size: int = EMBEDDING_SIZE, partitions: int | None = None
) -> PrincipalAxis:
    """Compute the first principal axis of `category_vector` from its covariance, in one pass.

    The entry with the largest magnitude is made positive. If all vectors are equal, the direction
    is zero.
    """
    row_count, mean, covariance = compute_moments(
        pooled_df, {"category_vector": size}, partitions=partitions
    )
    variance = np.trace(covariance)
    if variance <= _VARIANCE_EPSILON * (mean @ mean):
        return PrincipalAxis(int(row_count), mean, np.zeros(size), None)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    direction = eigenvectors[:, -1]
    sign = np.sign(direction[np.abs(direction).round(12).argmax()])
    return PrincipalAxis(
        int(row_count), mean, sign * direction, float(eigenvalues[-1] / variance)
    )


@dataclass(frozen=True, eq=False)
class CategoryEmbedder:
    """A fitted SIF model: tag vectors, tag counts and the principal axis of the training data."""

    vectors: DataFrame
    axis: np.ndarray
    settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS

    @classmethod
    def fit_transform(
        cls,
        businesses: DataFrame,
        vectors: DataFrame,
        settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
    ) -> tuple["CategoryEmbedder", DataFrame]:
        """Fit the principal axis and embed the businesses, pooling their tags only once."""
        pooled_df = materialize(pool_tags(businesses, vectors, settings))
        axis = principal_axis(
            pooled_df, settings.size, pooled_df.rdd.getNumPartitions()
        )
        embedder = cls(vectors, axis.direction, settings)
        return embedder, embedder.remove_common_axis(pooled_df)

    def transform(self, businesses: DataFrame) -> DataFrame:
        """Replace `categories` with a `category_vector` in the fitted embedding space."""
        return self.remove_common_axis(
            pool_tags(businesses, self.vectors, self.settings)
        )

    def remove_common_axis(self, pooled_df: DataFrame) -> DataFrame:
        """Apply common component removal to the output of `pool_tags` to get the embeddings."""
        if self.settings.removal == "diagonal":
            scales = literal_vector(1 - self.axis**2)
            embedding = zip_with("category_vector", scales, lambda x, scale: x * scale)
        else:
            axis = literal_vector(self.axis)
            pooled_df = pooled_df.withColumn("_along", dot("category_vector", axis))
            embedding = zip_with(
                "category_vector", axis, lambda x, loading: x - col("_along") * loading
            )
        embedded_df = pooled_df.withColumn("category_vector", embedding)
        return embedded_df.drop("tag_count", "known_count", "_along")

    def save(self, path: str) -> None:
        """Save the vectors, counts, axis and settings, replacing any embedder at `path`."""
        Table(self.vectors.sparkSession, path).write(
            self.vectors, axis=self.axis.tolist(), settings=asdict(self.settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEmbedder":
        """Load a saved embedder without refitting it."""
        table = Table(spark, path)
        version = table.current()
        settings = EmbeddingSettings(**version.notes["settings"])
        return cls(table.read(version), np.array(version.notes["axis"]), settings)


def drop_descriptive_columns(business_features: DataFrame) -> DataFrame:
    """Drop the descriptive columns that no model uses from the business feature table."""
    return business_features.select(
        "business_id", *BUSINESS_NUMERIC_COLUMNS, "categories"
    )


def flatten_categories(rows: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Expand `category_vector` into `category_0`, `category_1`, etc., preserving column order."""
    columns = rows.columns
    index = columns.index("category_vector")
    embedding_columns = unpack_vector("category_vector", category_columns(size))
    return rows.select(*columns[:index], *embedding_columns, *columns[index + 1 :])


def nest_categories(rows: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Pack the category columns into `category_vector`; the inverse of `flatten_categories`."""
    columns = rows.columns
    embedding_columns = category_columns(size)
    index = columns.index(embedding_columns[0])
    return rows.select(
        *columns[:index],
        pack_vector(embedding_columns).alias("category_vector"),
        *columns[index + size :],
    )
