"""The corpus of category tags: one list per business."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    posexplode,
    when,
    xxhash64,
)

from starcast.functions.tags import inverse_frequency, split_tags
from starcast.operators.joins import Dimension, attach
from starcast.runtime import materialize

# A tag gets a vector if it occurs this often, and learns from this many tags on each side.
MIN_TAG_COUNT = 3
CONTEXT_WINDOW = 2


def explode_tags(businesses: DataFrame) -> DataFrame:
    """One row per business and tag, with the tag's `position` in the list from 1."""
    tags = businesses.select("business_id", posexplode(split_tags("categories")))
    return tags.selectExpr("business_id", "pos + 1 AS position", "col AS tag")


def explode_distinct_tags(figures: DataFrame, businesses: DataFrame) -> DataFrame:
    """Repeat each business's one row of figures for every distinct `tag` that it has."""
    tagged = figures.join(businesses.select("business_id", "categories"), "business_id")
    return tagged.withColumn("tag", explode(array_distinct(split_tags("categories"))))


def tag_counts(businesses: DataFrame) -> DataFrame:
    """Per `tag`, its number of occurrences as `tag_count`."""
    tags = businesses.select(explode(split_tags("categories")).alias("tag"))
    return tags.groupBy("tag").agg(F.count("*").alias("tag_count"))


def vocabulary(businesses: DataFrame, min_count: int = MIN_TAG_COUNT) -> DataFrame:
    """The tags frequent enough to get a vector: `word`, `word_count` and `business_count`.

    Repeats are removed within each row, so both counts are summed before the shuffle.
    """
    tags = split_tags("categories")
    lists = businesses.select(posexplode(array(tags, array_distinct(tags))))
    return (
        lists.selectExpr("pos = 1 AS is_distinct", "explode(col) AS word")
        .groupBy("word")
        .agg(
            count_if(~col("is_distinct")).alias("word_count"),
            count_if("is_distinct").alias("business_count"),
        )
        .filter(col("word_count") >= min_count)
    )


def _filter_frequent_tags(counts: DataFrame, min_count: int) -> Dimension:
    return Dimension.stored(counts.filter(col("tag_count") >= min_count), "tag")


def with_sif_weights(counts: DataFrame, min_count: int = MIN_TAG_COUNT) -> DataFrame:
    """Add `in_vocabulary` and two smooth inverse frequency weights to stored `tag_counts`.

    `weight` takes frequency relative to the number of vocabulary words and `token_weight`
    relative to their occurrences. Tags outside the vocabulary weigh 1.
    """
    count = col("tag_count")
    kept = count >= min_count
    words, tokens = counts.filter(kept).agg(F.count("*"), F.sum(count)).first()
    weights = {
        name: when(kept, inverse_frequency(count, lit(total or 1))).otherwise(1.0)
        for name, total in (("weight", words), ("token_weight", tokens))
    }
    return counts.withColumns({"in_vocabulary": kept, **weights})


def compute_corpus_stats(
    businesses: DataFrame, document_ids: DataFrame, min_count: int = MIN_TAG_COUNT
) -> DataFrame:
    """One row on the size of the corpus and on what vocabulary pruning leaves of it.

    `document_ids` lists every business to be embedded, whether or not it has a profile.
    """
    counts = materialize(tag_counts(businesses))
    covered = attach(
        explode_tags(businesses), _filter_frequent_tags(counts, min_count)
    ).filter(col("tag_count").isNotNull())
    documents = document_ids.agg(count_distinct("business_id")).scalar()
    covered_documents = covered.agg(count_distinct("business_id")).scalar()
    totals = counts.selectExpr(
        "coalesce(sum(tag_count), 0) AS tag_count",
        "count(*) AS distinct_tags",
        f"count_if(tag_count >= {min_count}) AS vocabulary_size",
        f"coalesce(sum(tag_count) FILTER (WHERE tag_count >= {min_count}), 0) AS kept_tag_count",
    )
    return totals.select(documents.alias("document_count"), "*").withColumn(
        "uncovered_documents", col("document_count") - covered_documents
    )


def count_cooccurrences(
    businesses: DataFrame, min_count: int = MIN_TAG_COUNT, context: int = CONTEXT_WINDOW
) -> DataFrame:
    """How often two different vocabulary tags stand within `context` places of each other.

    Rare tags are removed first. Each tag then looks only at the next few, so the work is linear
    in the length of a list.
    """
    frequent = _filter_frequent_tags(materialize(tag_counts(businesses)), min_count)
    kept = attach(explode_tags(businesses), frequent).filter(
        col("tag_count").isNotNull()
    )
    in_list = Window.partitionBy("business_id").orderBy("position")
    following = array(*(lead("tag", step + 1).over(in_list) for step in range(context)))
    return (
        kept.select("business_id", "tag", following.alias("following"))
        .withColumn("other", explode("following"))
        .filter("tag != other")
        .selectExpr(
            "business_id", "least(tag, other) AS tag_a", "greatest(tag, other) AS tag_b"
        )
        .groupBy("business_id", "tag_a", "tag_b")
        .count()
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("pair_count"), F.count("*").alias("business_count"))
    )


def estimate_audience(
    contacts: DataFrame, businesses: DataFrame, precision: int = 14
) -> DataFrame:
    """Per tag: its exact number of contacts and an estimate of the distinct users behind them.

    Contacts shrink to one HyperLogLog sketch per business before tags multiply them. The
    default precision gives a standard error of about 0.8%.
    """
    # Sketches skip empty strings, so they are fed the hash of the id.
    users = hll_sketch_agg(xxhash64("user_id"), precision)
    per_business = contacts.groupBy("business_id").agg(
        F.count("*").alias("contacts"), users.alias("users")
    )
    return (
        explode_distinct_tags(per_business, businesses)
        .groupBy("tag")
        .agg(
            F.sum("contacts").alias("contact_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )
