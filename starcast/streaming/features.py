"""Streaming jobs that incrementally update feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from starcast.functions.ratings import half_stars
from starcast.layout import PAIR_KEYS
from starcast.operators.features import photo_flags
from starcast.operators.interactions import summarize_pairs
from starcast.operators.tags import MIN_TAG_COUNT, tag_counts, with_sif_weights
from starcast.operators.updates import select_newer_profiles
from starcast.plans.assets import Workspace
from starcast.runtime import materialize, run_concurrently, union_all
from starcast.sources.feed import ingest_sources
from starcast.sources.tables import Tables
from starcast.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    is_applied,
    upsert_aggregates,
    read_stream,
    start,
)


def stream_photo_flags(
    spark: SparkSession,
    photo_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Update the five photo flags for each business as photos arrive."""
    flags = photo_flags(read_stream(spark, photo_dir, "photos", files_per_batch))
    table = Workspace(spark, output_dir)["photo_flags"]
    return upsert_aggregates(flags, table, ["business_id"], interval)


def stream_pair_interactions(
    spark: SparkSession,
    review_dir: str,
    tip_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Update mean votes and likes per user-business pair as reviews and tips arrive in any order.

    The streams are aggregated together instead of joined, so the state is one row per pair.
    """
    summaries = summarize_pairs(
        read_stream(spark, review_dir, "reviews", files_per_batch),
        read_stream(spark, tip_dir, "tips", files_per_batch),
    )
    table = Workspace(spark, output_dir)["pair_interactions"]
    return upsert_aggregates(summaries, table, PAIR_KEYS, interval)


def stream_business_stars(
    spark: SparkSession,
    review_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Update each business's star rating and review count, deduplicating on `review_id`."""
    rating_stats = (
        read_stream(spark, review_dir, "reviews", files_per_batch)
        .select("review_id", "business_id", "stars", "posted_at")
        .dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            count("*").alias("review_count"),
            avg("stars").alias("mean_stars"),
            half_stars(avg("stars")).alias("stars"),
            F.max("posted_at").alias("last_review_at"),
        )
    )
    table = Workspace(spark, output_dir)["business_stars"]
    return upsert_aggregates(rating_stats, table, ["business_id"], interval)


class TagLedger:
    """Maintains the business category, tag count and tag vocabulary tables."""

    def __init__(self, workspace: Workspace, min_count: int = MIN_TAG_COUNT):
        self.categories = workspace["current_categories"]
        self.counts = workspace["tag_counts"]
        self.vocabulary = workspace["tag_vocabulary"]
        self.quarantine = workspace["quarantine/tag_vocabulary"]
        self.min_count = min_count

    def begin(self, businesses: DataFrame) -> None:
        """Initialize the tables from the exported businesses, unless already initialized."""
        if not self.vocabulary.exists():
            run_concurrently(
                businesses.sparkSession,
                lambda: self.categories.write(
                    businesses.select("business_id", "categories")
                ),
                lambda: self.counts.write(tag_counts(businesses)),
            )
            self._publish_vocabulary()

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Increment tag counts for newer profiles and decrement them for the profiles replaced.

        Categories are written last, so replaying an interrupted batch selects the same profile
        updates. The batch ID prevents them from being applied to the counts twice.
        """
        (profiles,) = ingest_sources(lines, ["business"], self.quarantine)
        batch = profiles.select("business_id", "categories", "exported_at", "line_id")
        updates = materialize(
            select_newer_profiles(batch, self.categories.read(), "business_id")
        )
        if not is_applied(self.counts, batch_id):
            self.counts.upsert(self._recounted(updates), ["tag"], batch_id=batch_id)
        latest_categories = updates.select(
            "business_id", "categories", "profile_version"
        )
        run_concurrently(
            lines.sparkSession,
            self._publish_vocabulary,
            lambda: self.categories.upsert(latest_categories, ["business_id"]),
        )

    def _recounted(self, updates: DataFrame) -> DataFrame:
        increments = tag_counts(updates).selectExpr("tag", "tag_count AS change")
        previous_categories = updates.select("previous.categories")
        decrements = tag_counts(previous_categories).selectExpr(
            "tag", "-tag_count AS change"
        )
        return (
            union_all([self.counts.read(), increments, decrements])
            .groupBy("tag")
            .agg(F.sum("tag_count").alias("before"), F.sum("change").alias("change"))
            .filter("change != 0")
            .selectExpr("tag", "coalesce(before, 0) + change AS tag_count")
        )

    def _publish_vocabulary(self) -> None:
        """Overwrite the full vocabulary, since every weight depends on the vocabulary size."""
        words = with_sif_weights(self.counts.read(), self.min_count).filter(
            "in_vocabulary"
        )
        self.vocabulary.write(
            words.selectExpr("tag AS word", "tag_count AS word_count", "weight")
        )


def stream_tag_weights(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Update the tag vocabulary and its weights as businesses are added or change categories."""
    ledger = TagLedger(Workspace(spark, output_dir))
    ledger.begin(Tables(spark, data_dir)["businesses"])
    lines = read_stream(spark, feed_dir, "feed_lines", files_per_batch).filter(
        "source = 'business'"
    )
    query = start(lines, ledger.vocabulary, ledger.apply, interval)
    return Stream((query,), ledger.vocabulary.read)
