"""Streaming jobs that score requests as they arrive."""

from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starcast.layout import PAIR_KEYS
from starcast.models.network import Network, load_network, save_network
from starcast.models.network_updates import compute_sufficient_stats, refit_output_layer
from starcast.operators.interactions import (
    merge_summaries,
    summarize_pairs,
    rows_per_pair,
)
from starcast.operators.joins import filter_by_dimension
from starcast.operators.scoring import Scorer
from starcast.operators.updates import log_interactions, get_affected_pairs
from starcast.plans.assets import Workspace
from starcast.sources.clustered import ClusteredLog, ClusteredTable
from starcast.sources.feed import ingest_sources
from starcast.sources.store import Table
from starcast.sources.tables import Tables, get_table_schema
from starcast.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    create_if_absent,
    is_applied,
    read_stream,
    start,
)


def _append_scores(
    requests: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    score_ddl: str,
    table: Table,
    interval: str | None,
) -> StreamingQuery:
    """Score and append each batch exactly once. `score_ddl` declares the columns `score` adds."""
    schema = StructType.fromDDL(f"{get_table_schema('score_requests')}, {score_ddl}")
    create_if_absent(table, schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_applied(table, batch_id):
            table.append(score(batch).select(*schema.names), batch_id=batch_id)

    return start(requests, table, append_batch, interval)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    request_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rating_model: str | None = None,
) -> Stream:
    """Score each incoming request exactly once, using stored features and the pretrained models.

    `rating_model` is the path of a trained model to use instead of the pretrained one.
    """
    workspace = Workspace(spark, output_dir)
    scorer = workspace.saved_scorer(Tables(spark, data_dir), rating_model)
    requests = read_stream(spark, request_dir, "score_requests", files_per_batch)
    table = workspace["streamed_predictions"]
    query = _append_scores(requests, scorer.score, "prediction double", table, interval)
    return Stream((query,), table.read)


class LiveNetwork:
    """A versioned interaction model that is incrementally retrained from the feed."""

    def __init__(self, tables: Tables, workspace: Workspace, scorer: Scorer):
        self.versions = workspace["live_interaction_model"]
        self.quarantine = workspace["quarantine/live_interaction_model"]
        self.logs = [
            ClusteredLog(tables.spark, workspace.path(name), PAIR_KEYS)
            for name in ("live_reviews", "live_tips")
        ]
        self.tables = tables
        self.exported = ClusteredTable(
            tables.spark, workspace.path("summaries_by_pair")
        )
        self.profiles = scorer.profiles
        self.original = scorer.interaction_model

    def begin(self) -> None:
        """Save the original network as version 1, with sufficient statistics for the full export.

        Per-pair summaries are also stored, so batches need not rescan exported reviews and tips.
        """
        summaries = summarize_pairs(self.tables["reviews"], self.tables["tips"])
        self.exported.write_once(
            "the export that the stream began with", summaries, PAIR_KEYS
        )
        if not self.versions.exists():
            self._save(self.original, self._evidence(self._weighted(summaries, +1)))

    def retrain(self, lines: DataFrame, batch_id: int) -> None:
        """Replace the training examples of a batch's affected pairs, refit and save a new version.

        Lines already ingested by an earlier batch have no effect.
        """
        if is_applied(self.versions, batch_id):
            return
        interactions = ingest_sources(lines, ["review", "tip"], self.quarantine)
        affected_pairs = get_affected_pairs(interactions)
        logged = log_interactions(interactions, self.logs, affected_pairs, batch_id)
        is_new = col("first_batch") == batch_id
        batch_summaries = summarize_pairs(*(df.filter(is_new) for df in logged))
        if batch_summaries.isEmpty():
            return
        previous = merge_summaries(
            filter_by_dimension(
                self.exported.around(affected_pairs.rows), affected_pairs
            ),
            summarize_pairs(*(df.filter(~is_new) for df in logged)),
        )
        updated = merge_summaries(previous, batch_summaries)
        delta = self._evidence(
            self._weighted(updated, +1).union(self._weighted(previous, -1))
        )
        evidence = delta + self.versions.note("evidence")
        self._save(
            refit_output_layer(self.original, evidence), evidence, batch_id=batch_id
        )

    @staticmethod
    def _weighted(summaries: DataFrame, sign: int) -> DataFrame:
        return summaries.withColumn("weight", sign * rows_per_pair())

    def _evidence(self, examples: DataFrame) -> np.ndarray:
        return compute_sufficient_stats(self.profiles.attach(examples), self.original)

    def _save(self, network: Network, evidence: np.ndarray, **metadata) -> None:
        spark = self.versions.spark
        path = self.versions.path
        save_network(spark, network, path, evidence=evidence.tolist(), **metadata)


def stream_retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    request_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Retrain the interaction model on new reviews and tips, and score with its latest version.

    The first query refits the network's output layer after each feed batch and saves it as a new
    version; version 1 is the pretrained network. The second scores each batch of requests with
    the latest version available at that time, and records it as `model_version`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    scorer = workspace.saved_scorer(tables)
    model = LiveNetwork(tables, workspace, scorer)
    predictions = workspace["live_predictions"]
    model.begin()

    @lru_cache(maxsize=1)
    def load_scorer(version: int) -> Scorer:
        return replace(
            scorer, interaction_model=load_network(spark, model.versions.path, version)
        )

    def score(requests: DataFrame) -> DataFrame:
        version = model.versions.current().number
        return (
            load_scorer(version)
            .score(requests)
            .withColumn("model_version", lit(version))
        )

    feed = read_stream(spark, feed_dir, "feed_lines", files_per_batch)
    requests = read_stream(spark, request_dir, "score_requests", files_per_batch)
    score_ddl = "prediction double, model_version int"
    queries = (
        start(
            feed.filter("source IN ('review', 'tip')"),
            model.versions,
            model.retrain,
            interval,
        ),
        _append_scores(requests, score, score_ddl, predictions, interval),
    )
    return Stream(queries, predictions.read)
