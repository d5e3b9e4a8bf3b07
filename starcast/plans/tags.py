"""Jobs that analyse and embed business category tags."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import SEED
from starcast.layout import EMBEDDING_SIZE
from starcast.models.embedder import look_up_tags
from starcast.models.word_vectors import learn_tag_vectors
from starcast.operators import tags
from starcast.operators.tags import MIN_TAG_COUNT
from starcast.plans.assets import Workspace
from starcast.runtime import materialize
from starcast.sources.tables import Tables


def category_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each business's categories into the ordered tags used to train the embedding."""
    return tags.explode_tags(Tables(spark, data_dir)["businesses"])


def tag_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = MIN_TAG_COUNT
) -> DataFrame:
    """Return the embedding vocabulary: counts of tags that occur at least `min_count` times."""
    return tags.vocabulary(Tables(spark, data_dir)["businesses"], min_count)


def tag_corpus_stats(
    spark: SparkSession, data_dir: str, min_count: int = MIN_TAG_COUNT
) -> DataFrame:
    """Report the tag corpus size and the number of businesses with no tags after pruning."""
    tables = Tables(spark, data_dir)
    ids_from_profiles, ids_from_checkins, ids_from_photos = (
        tables[name].select("business_id")
        for name in ("businesses", "checkins", "photos")
    )
    business_ids = ids_from_profiles.union(ids_from_checkins).union(ids_from_photos)
    return tags.compute_corpus_stats(tables["businesses"], business_ids, min_count)


def tag_weights(
    spark: SparkSession, data_dir: str, min_count: int = MIN_TAG_COUNT
) -> DataFrame:
    """Compute each tag's smooth inverse frequency (SIF) weight across businesses."""
    counts = materialize(tags.tag_counts(Tables(spark, data_dir)["businesses"]))
    return tags.with_sif_weights(counts, min_count)


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, min_count: int = MIN_TAG_COUNT
) -> DataFrame:
    """Count the context-window co-occurrences used to train tag vectors."""
    return tags.count_cooccurrences(Tables(spark, data_dir)["businesses"], min_count)


def train_tag_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = EMBEDDING_SIZE,
    min_count: int = MIN_TAG_COUNT,
    seed: int = SEED,
    tasks: int = 0,
) -> DataFrame:
    """Train and write a vector for each vocabulary tag, using the pretrained vectors' schema."""
    vectors = learn_tag_vectors(
        Tables(spark, data_dir)["businesses"], size, min_count, seed, tasks
    )
    return Workspace(spark, output_dir)["tag_vectors"].write(vectors)


def lookup_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every observed tag in the pretrained vectors to find out-of-vocabulary tags."""
    tables = Tables(spark, data_dir)
    return look_up_tags(tags.tag_counts(tables["businesses"]), tables["tag_vectors"])
