"""Assets shared by jobs: the output workspace and the pretrained models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.models.boosting import BoostedTrees
from starcast.models.embedder import (
    DEFAULT_EMBEDDING_SETTINGS,
    CategoryEmbedder,
    EmbeddingSettings,
    drop_descriptive_columns,
    flatten_categories,
)
from starcast.models.network import Network, network_from_table
from starcast.models.recommender import Recommender
from starcast.models.symmetric_trees import trees_from_table
from starcast.operators.features import business_features, user_features
from starcast.operators.interactions import interaction_targets
from starcast.operators.joins import require_unique_key
from starcast.operators.pairs import (
    Profiles,
    build_business_vectors,
    build_user_vectors,
)
from starcast.operators.scoring import Model, Scorer, with_interactions
from starcast.runtime import resolve_output_folder, run_concurrently
from starcast.sources.json_lines import JsonExport
from starcast.sources.store import Table
from starcast.sources.tables import Tables


def load_business_features(tables: Tables | JsonExport) -> DataFrame:
    """Compute the business features from the input tables."""
    return business_features(tables["businesses"], tables["checkins"], tables["photos"])


def build_pretrained_embedding(tables: Tables) -> DataFrame:
    """Return each business's numeric features and `category_vector`, using pretrained tag vectors."""
    businesses = drop_descriptive_columns(load_business_features(tables))
    return CategoryEmbedder.fit_transform(businesses, tables["tag_vectors"])[1]


def load_pretrained_profiles(tables: Tables) -> Profiles:
    """Build the profile inputs that the pretrained models expect."""
    profile_vectors = run_concurrently(
        tables.spark,
        lambda: build_business_vectors(build_pretrained_embedding(tables)),
        lambda: build_user_vectors(user_features(tables["user_profiles"])),
    )
    return Profiles(*profile_vectors)


def load_profiles_and_network(tables: Tables) -> tuple[Profiles, Network]:
    """Load the profile inputs and the pretrained interaction model."""
    profiles, network = run_concurrently(
        tables.spark,
        lambda: load_pretrained_profiles(tables),
        lambda: network_from_table(tables["interaction_net"]),
    )
    return profiles, network


def with_pretrained_inputs(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Add the pretrained rating model's three input vectors to each pair."""
    profiles, network = load_profiles_and_network(tables)
    return with_interactions(profiles.attach(pairs), network)


def load_rating_model(tables: Tables, path: str | None = None) -> Model:
    """Load the rating model saved at `path` by a training job, defaulting to the pretrained one."""
    if path:
        return BoostedTrees.load(tables.spark, path)
    return trees_from_table(tables["rating_trees"])


def saved_scorer(tables: Tables, recommender_path: str | None = None) -> Scorer:
    """Build a scorer from the bundle at `recommender_path`, defaulting to the pretrained models."""
    if recommender_path:
        features = load_business_features(tables), user_features(
            tables["user_profiles"]
        )
        return Recommender.load(tables.spark, recommender_path).scorer(*features)
    (profiles, network), trees = run_concurrently(
        tables.spark,
        lambda: load_profiles_and_network(tables),
        lambda: trees_from_table(tables["rating_trees"]),
    )
    return Scorer(profiles, network, trees)


class Workspace:
    """An output directory in which every table and model has a fixed name."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def stamp(self, *names: str, **settings) -> str:
        """Return a fingerprint of the named outputs' current versions and the given settings."""
        return repr(
            {**{name: self[name].current().number for name in names}, **settings}
        )

    def store_embedding(
        self,
        businesses: DataFrame,
        tag_vectors: DataFrame,
        settings: EmbeddingSettings = DEFAULT_EMBEDDING_SETTINGS,
        **metadata,
    ) -> DataFrame:
        """Fit and save the embedder, then write and return the embedded business table."""
        embedder, embedded = CategoryEmbedder.fit_transform(
            drop_descriptive_columns(businesses), tag_vectors, settings
        )
        embedder.save(self.path("embedder"))
        return self["embedded_businesses"].write(
            flatten_categories(embedded, settings.size), **metadata
        )

    def provide(self, tables: Tables, *names: str) -> None:
        """Build any of the named feature tables that do not yet exist in this workspace."""
        missing = [name for name in names if not self[name].exists()]
        run_concurrently(
            self.spark, *(partial(self._build, tables, name) for name in missing)
        )

    def _build(self, tables: Tables, name: str) -> None:
        match name:
            case "business_features":
                self[name].write(load_business_features(tables))
            case "embedded_businesses":
                self.store_embedding(
                    load_business_features(tables), tables["tag_vectors"]
                )
            case "user_features":
                self[name].write(user_features(tables["user_profiles"]))
            case "interaction_targets":
                self[name].write(interaction_targets(tables["reviews"], tables["tips"]))
            case _:
                raise KeyError(f"{name} is not a feature table")

    def profiles(self) -> Profiles:
        """Load the stored business and user features and validate that their keys are unique."""
        businesses = self["embedded_businesses"].read()
        users = self["user_features"].read()
        profiles, *_ = run_concurrently(
            self.spark,
            lambda: Profiles.of(businesses, users),
            lambda: require_unique_key(
                businesses, "business_id", "the embedded business table"
            ),
            lambda: require_unique_key(users, "user_id", "the user feature table"),
        )
        return profiles

    def saved_scorer(
        self, tables: Tables, rating_model_path: str | None = None
    ) -> Scorer:
        """Build a scorer from stored features, the pretrained network and `load_rating_model`."""

        def load_stored_profiles() -> Profiles:
            self.provide(tables, "embedded_businesses", "user_features")
            return self.profiles()

        components = run_concurrently(
            self.spark,
            load_stored_profiles,
            lambda: network_from_table(tables["interaction_net"]),
            lambda: load_rating_model(tables, rating_model_path),
        )
        return Scorer(*components)
