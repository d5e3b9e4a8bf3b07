"""Batch scoring jobs that predict star ratings for user-business pairs.

`rating_model` is the path to a model saved by a training job, and overrides the pretrained model.
`multiline` allows line breaks inside quoted IDs in a CSV file, but limits parallelism to one task
per file.
"""

from dataclasses import replace
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from starcast.functions.ratings import SEED
from starcast.functions.vectors import unpack_vector
from starcast.layout import PAIR_KEYS, TARGETS
from starcast.models.network_training import NetworkSettings
from starcast.models.recommender import Recommender
from starcast.operators.batches import SMALL_BATCH_BYTES, limit_batch_bytes
from starcast.operators.explanations import compute_group_contributions
from starcast.operators.features import user_features
from starcast.operators.history import join_version_as_of
from starcast.operators.joins import Dimension, filter_by_dimension
from starcast.operators.pairs import build_user_vectors
from starcast.operators.scoring import Scorer, with_interactions, with_ratings
from starcast.plans.assets import Workspace, load_rating_model, saved_scorer
from starcast.plans.ingestion import store_pair_lines
from starcast.plans.training import store_interaction_model
from starcast.runtime import (
    materialize,
    create_small_dataframe,
    run_concurrently,
    union_all,
)
from starcast.sources.csv_files import read_pairs, write_csv, write_predictions
from starcast.sources.feed import parse_accepted_records
from starcast.sources.store import Output
from starcast.sources.tables import Tables

_FINISHED_FILES_SCHEMA = "file_name string, row_count bigint, csv_folder string"
_SCORED_LINES_SCHEMA = "line_id bigint, file_name string, user_id string, business_id string, prediction double"


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    pair_file: str,
    prediction_path: str,
    output_dir: str | None = None,
    seed: int = SEED,
    network: NetworkSettings = NetworkSettings(),
    rating_model: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Retrain the interaction model, score a CSV of pairs and write the predictions as CSV.

    Uses the features stored in `output_dir`. Returns each pair with its four interaction
    estimates and its predicted rating.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    pairs, tree_model = run_concurrently(
        spark,
        lambda: read_pairs(spark, pair_file, multiline).select(*PAIR_KEYS),
        lambda: load_rating_model(tables, rating_model),
    )
    training_run, _, profiles = store_interaction_model(
        tables, workspace, network, seed
    )
    with limit_batch_bytes(spark, SMALL_BATCH_BYTES):
        # Materialize between the models; a single stage would need two Python workers per task.
        features = materialize(
            with_interactions(profiles.attach(pairs), training_run.network)
        )
        scored = with_ratings(features, tree_model)
        estimates = unpack_vector("interaction_inputs", TARGETS)
        stored = workspace["scored_pairs"].write(
            scored.select(*PAIR_KEYS, *estimates, "prediction")
        )
    write_predictions(stored, prediction_path)
    return stored


def _score_file(scorer: Scorer, pairs: DataFrame, prediction_path: str) -> DataFrame:
    predictions = materialize(scorer.score(pairs).select(*pairs.columns, "prediction"))
    write_predictions(predictions, prediction_path)
    return predictions


def score_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    rating_model: str,
    pair_file: str,
    prediction_path: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Score a CSV of pairs with a standalone saved rating model, without retraining.

    Uses the features stored in `output_dir` and the pretrained interaction model.
    Returns each pair with its label (if present) and its prediction.
    """
    scorer = Workspace(spark, output_dir).saved_scorer(
        Tables(spark, data_dir), rating_model
    )
    return _score_file(scorer, read_pairs(spark, pair_file, multiline), prediction_path)


def score_with_recommender(
    spark: SparkSession,
    output_dir: str,
    pair_file: str,
    prediction_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Score a CSV of pairs with the recommender and features saved by `train_and_evaluate`."""
    workspace = Workspace(spark, output_dir)
    features = (
        workspace[name].read() for name in ("business_features", "user_features")
    )
    scorer = Recommender.load(spark, workspace.path("recommender")).scorer(*features)
    pairs = read_pairs(spark, pair_file, multiline).select(*PAIR_KEYS)
    return _score_file(scorer, pairs, prediction_path)


def score_pairs_frozen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rating_model: str | None = None,
) -> DataFrame:
    """Score every request with stored features and pretrained models, without retraining.

    Overwrites the previous predictions in both the table and the CSV output.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    requests = tables["score_requests"].select("request_id", *PAIR_KEYS)
    scored = workspace.saved_scorer(tables, rating_model).score(requests)
    predictions = workspace["predictions"].write(
        scored.select(*requests.columns, "prediction")
    )
    write_predictions(predictions, workspace.path("predictions_csv"))
    return predictions


def score_pair_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    max_batches: int | None = None,
    rating_model: str | None = None,
) -> DataFrame:
    """Score the feed's pair files into one CSV output each, resuming where the last run stopped.

    Files are scored in batches, one Spark job per batch regardless of file size skew. Each batch
    is committed as a version of `scored_files` containing the CSV outputs and a manifest of
    completed files (see `finished_pair_files`). Interrupted batches are ignored and their files
    are reprocessed on the next run, as are files that have gained lines since they were scored.
    Returns the scored lines of all completed files.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    batches = Output(spark, workspace.path("scored_files"))
    scorer, (lines, _) = run_concurrently(
        spark,
        lambda: workspace.saved_scorer(tables, rating_model),
        lambda: store_pair_lines(tables["feed_lines"], workspace),
    )
    completed = finished_pair_files(spark, output_dir)
    row_counts = lines.groupBy("file_name").agg(F.count("*").alias("row_count"))
    pending = materialize(row_counts.join(completed, row_counts.columns, "anti"))

    remaining = pending
    for _ in islice(count(), max_batches):
        batch = remaining.orderBy("file_name").take(files_per_batch)
        if not batch:
            break
        batch_files = create_small_dataframe(
            spark, batch, "file_name string, row_count bigint"
        )
        # Safe to broadcast: a batch lists at most `files_per_batch` files.
        scored = scorer.score(lines.join(broadcast(batch_files), "file_name", "semi"))
        _publish_batch(batches, batch_files, scored)
        remaining = pending.filter(col("file_name") > batch[-1].file_name)
    latest_batches = Dimension.computed(
        _get_latest_file_records(batches), "file_name", "batch"
    )
    return filter_by_dimension(
        _read_batches(batches, "lines", _SCORED_LINES_SCHEMA), latest_batches
    ).drop("batch")


def finished_pair_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the files completed by `score_pair_files`.

    The predictions for a file are in `<csv_folder>/file_name=<file_name>`.
    """
    batches = Output(spark, Workspace(spark, output_dir).path("scored_files"))
    return _get_latest_file_records(batches).drop("batch")


def _get_latest_file_records(batches: Output) -> DataFrame:
    """Return the latest manifest record for each completed file."""
    records = _read_batches(batches, "files", _FINISHED_FILES_SCHEMA)
    latest_record = F.max(struct("batch", "row_count", "csv_folder")).alias("newest")
    return (
        records.groupBy("file_name").agg(latest_record).select("file_name", "newest.*")
    )


def _read_batches(batches: Output, subdir: str, schema: str) -> DataFrame:
    paths = (
        f"{batches.folder(batch_id)}/{subdir}" for batch_id in batches.note("parts", [])
    )
    return (
        batches.spark.read.schema(f"{schema}, batch int")
        .parquet(*paths)
        .fillna(0, "batch")
    )


def _publish_batch(batches: Output, batch_files: DataFrame, scored: DataFrame) -> None:
    committed_batch_ids = batches.note("parts", [])
    with batches.publish() as version:
        lines_path, csv_path, manifest_path = (
            f"{version.folder}/{subdir}" for subdir in ("lines", "csv", "files")
        )
        batch_id = lit(version.number).alias("batch")
        scored.select(
            "line_id", "file_name", *PAIR_KEYS, "prediction", batch_id
        ).write.parquet(lines_path)
        stored = (
            batches.spark.read.schema(_SCORED_LINES_SCHEMA)
            .parquet(lines_path)
            .drop("line_id")
        )
        # Rebalancing keeps a small file in one partition and splits a large one across tasks.
        write_csv(stored.hint("rebalance", "file_name"), csv_path, split_by="file_name")
        batch_files.select(
            "*", lit(csv_path).alias("csv_folder"), batch_id
        ).write.parquet(manifest_path)
        version.notes["parts"] = [*committed_batch_ids, version.number]


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical requests using each user's profile as of the request time.

    `line_id` identifies the feed line of that profile version, and is null for the export snapshot.
    """
    tables = Tables(spark, data_dir)
    version = coalesce(col("line_id").cast("string"), lit("exported"))

    def build_versioned_inputs() -> tuple[DataFrame, Dimension]:
        records = parse_accepted_records(tables["feed_lines"], "user")
        changes = materialize(user_features(records, "exported_at", "line_id"))
        requests = join_version_as_of(
            tables["score_requests"], changes, "user_id", "requested_at"
        )
        profiles = union_all([user_features(tables["user_profiles"]), changes])
        users = build_user_vectors(
            profiles.withColumn("version", version), ("user_id", "version")
        )
        return materialize(requests.withColumn("version", version)), users

    scorer, (requests, users) = run_concurrently(
        spark, lambda: saved_scorer(tables), build_versioned_inputs
    )
    scorer = replace(scorer, profiles=replace(scorer.profiles, users=users))
    return scorer.score(requests).select("request_id", "line_id", "prediction")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's raw score into contributions from the six feature groups."""
    tables = Tables(spark, data_dir)
    requests = tables["score_requests"].select("request_id", *PAIR_KEYS)
    return compute_group_contributions(requests, saved_scorer(tables)).drop(*PAIR_KEYS)
