"""Word2Vec embeddings for frequent category tags."""

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starcast.functions.ratings import SEED
from starcast.functions.tags import split_tags
from starcast.layout import EMBEDDING_SIZE
from starcast.operators.tags import CONTEXT_WINDOW, MIN_TAG_COUNT, tag_counts
from starcast.runtime import sublinear_task_count, materialize, create_small_dataframe
from starcast.sources.tables import get_table_schema

# The learning rate decays from its initial value to zero over this many epochs.
NUM_EPOCHS = 30
INITIAL_LEARNING_RATE = 0.03

# Word2Vec broadcasts its two weight matrices; this limit keeps each under 1 GiB.
MAX_WEIGHTS = 250_000_000

_MAX_SENTENCE_LENGTH = 2**31 - 1


def learn_tag_vectors(
    businesses: DataFrame,
    size: int = EMBEDDING_SIZE,
    min_count: int = MIN_TAG_COUNT,
    seed: int = SEED,
    num_partitions: int = 0,
) -> DataFrame:
    """Train skip-gram tag embeddings and return `word`, `word_count` and `vector` columns.

    Each tag list is one sentence, regardless of length. Partitions train independently and are
    averaged after every epoch. By default the partition count grows with the corpus size.
    """
    spark = businesses.sparkSession
    counts = tag_counts(businesses).toDF("word", "word_count")
    vocab = materialize(counts.filter(col("word_count") >= min_count))
    vocab_size, num_tokens = vocab.agg(count("*"), F.sum("word_count")).first()
    if not vocab_size:
        return create_small_dataframe(spark, [], get_table_schema("tag_vectors"))
    if vocab_size * size > MAX_WEIGHTS:
        raise ValueError(
            f"{vocab_size} vectors of size {size} are too many; raise min_count"
        )

    word2vec = Word2Vec(
        inputCol="tags",
        vectorSize=size,
        windowSize=CONTEXT_WINDOW,
        minCount=min_count,
        maxIter=NUM_EPOCHS,
        stepSize=INITIAL_LEARNING_RATE,
        maxSentenceLength=_MAX_SENTENCE_LENGTH,
        numPartitions=num_partitions or sublinear_task_count(num_tokens),
        seed=seed,
    )
    vectors = word2vec.fit(
        businesses.select(split_tags("categories").alias("tags"))
    ).getVectors()
    return vocab.join(vectors.withColumn("vector", vector_to_array("vector")), "word")
