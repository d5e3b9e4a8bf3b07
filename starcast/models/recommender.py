"""The embedder, interaction model and rating model, trained, saved and loaded as one bundle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import SEED, fold, is_holdout
from starcast.layout import RATING_INPUTS
from starcast.models.boosting import BoostedTrees, merge_repeated_ratings
from starcast.models.embedder import CategoryEmbedder, drop_descriptive_columns
from starcast.models.network import Network, load_network, save_network
from starcast.operators.pairs import Profiles
from starcast.operators.scoring import Model, Scorer, with_interactions
from starcast.runtime import materialize, run_concurrently
from starcast.sources.store import Output

MODEL_COMPONENTS = ("embedder", "interaction_model", "rating_model")


def build_interaction_examples(
    targets: DataFrame, profiles: Profiles, seed: int = SEED
) -> DataFrame:
    """Join profile vectors to the targets and flag a fifth of the pairs as `is_holdout`."""
    return profiles.attach(targets.withColumn("is_holdout", is_holdout(seed)))


def build_training_pairs(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Materialize the training fold as one weighted row per pair, before joins widen it."""
    return materialize(merge_repeated_ratings(ratings.filter(fold(seed) == "train")))


def build_rating_examples(
    ratings: DataFrame, profiles: Profiles, interaction_model: Model, seed: int = SEED
) -> DataFrame:
    """Add `fold` and all three input vectors to labelled pairs."""
    enriched_pairs = profiles.attach(ratings.withColumn("fold", fold(seed)))
    return with_interactions(enriched_pairs, interaction_model)


def as_rating_examples(
    enriched_pairs: DataFrame, interaction_model: Model, seed: int = SEED
) -> DataFrame:
    """Like `build_rating_examples`, for labelled pairs that already have their profile vectors."""
    return with_interactions(
        enriched_pairs.withColumn("fold", fold(seed)), interaction_model
    )


@dataclass(frozen=True)
class Recommender:
    """Three models that must be used together, as each is trained on the previous one's output."""

    embedder: CategoryEmbedder
    interaction_model: Network
    rating_model: BoostedTrees

    def scorer(self, business_features: DataFrame, user_features: DataFrame) -> Scorer:
        """Embed the businesses with the fitted embedder and return a pair scorer."""
        embedded = materialize(
            self.embedder.transform(drop_descriptive_columns(business_features))
        )
        profiles = Profiles.of(embedded, user_features)
        return Scorer(profiles, self.interaction_model, self.rating_model)

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Save the bundle, replacing any previous version only once it is fully written."""
        with Output(spark, path).publish(inputs=RATING_INPUTS, **metadata) as version:
            embedder_path, interaction_path, rating_path = (
                f"{version.folder}/{p}" for p in MODEL_COMPONENTS
            )
            run_concurrently(
                spark,
                lambda: self.embedder.save(embedder_path),
                lambda: save_network(spark, self.interaction_model, interaction_path),
                lambda: self.rating_model.save(spark, rating_path),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load the latest bundle, raising if a component is missing or its inputs do not match."""
        version = Output(spark, path).current()
        missing = [
            name
            for name in MODEL_COMPONENTS
            if not Output(spark, f"{version.folder}/{name}").exists()
        ]
        if missing:
            raise ValueError(
                f"the bundle at {path} is incomplete: it lacks {', '.join(missing)}"
            )
        if version.notes.get("inputs") != list(RATING_INPUTS):
            raise ValueError(f"the bundle at {path} was trained on other inputs")
        embedder_path, interaction_path, rating_path = (
            f"{version.folder}/{p}" for p in MODEL_COMPONENTS
        )
        components = run_concurrently(
            spark,
            lambda: CategoryEmbedder.load(spark, embedder_path),
            lambda: load_network(spark, interaction_path),
            lambda: BoostedTrees.load(spark, rating_path),
        )
        return cls(*components)
