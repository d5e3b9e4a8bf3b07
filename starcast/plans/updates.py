"""Jobs that incrementally update stored tables from the change feed.

Each job starts from the tables in `output_dir` and builds any that are missing. Jobs are
idempotent: rerunning one on the same feed leaves the tables unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.layout import CATEGORY_INPUTS, PAIR_KEYS, USER_NUMERIC_COLUMNS
from starcast.models.embedder import CategoryEmbedder
from starcast.operators import updates
from starcast.operators.interactions import interaction_targets
from starcast.operators.joins import filter_by_dimension
from starcast.plans.assets import Workspace
from starcast.plans.scoring import score_pairs_frozen
from starcast.runtime import materialize, run_concurrently, union_all
from starcast.sources.clustered import ClusteredLog, ClusteredTable
from starcast.sources.feed import ingest_sources
from starcast.sources.store import Table
from starcast.sources.tables import Tables


def _ingest_updates(
    tables: Tables, workspace: Workspace, table_name: str, *sources: str
) -> list[DataFrame]:
    """Return the valid feed records for each source, ensuring that the target table exists."""
    records, _ = run_concurrently(
        tables.spark,
        lambda: ingest_sources(
            tables["feed_lines"], sources, workspace[f"quarantine/{table_name}"]
        ),
        lambda: workspace.provide(tables, table_name),
    )
    return records


def _load_embedder(workspace: Workspace) -> CategoryEmbedder:
    return CategoryEmbedder.load(workspace.spark, workspace.path("embedder"))


def _sync_activity(workspace: Workspace) -> None:
    """Propagate check-in and photo features to the table used for scoring, if both tables exist."""
    features = workspace["business_features"]
    embeddings = workspace["embedded_businesses"]
    if features.exists() and embeddings.exists():
        updates.sync_activity(embeddings, features.read())


def _ensure_predictions_table(tables: Tables, workspace: Workspace) -> Table:
    """Return the predictions table, initializing it with the frozen models if it is missing."""
    if not workspace["predictions"].exists():
        score_pairs_frozen(tables.spark, tables.folder, workspace.folder)
    return workspace["predictions"]


def upsert_business_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new business, check-in and photo records into the stored business features.

    Returns the table with a `change` column giving each row's change type in this run.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    records = _ingest_updates(
        tables, workspace, "business_features", "business", "checkin", "photo"
    )
    changes = updates.merge_businesses(workspace["business_features"], *records)
    _sync_activity(workspace)
    return (
        workspace["business_features"]
        .read()
        .drop("attributes", "profile_version", "checkin_version")
        .join(changes, "business_id", "left")
        .fillna("unchanged", ["change"])
    )


def upsert_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert user profiles into the stored user features, keeping the latest version per user.

    Returns the table with each row's source `line_id`, if any.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = workspace["user_features"]
    updates.merge_users(
        table, *_ingest_updates(tables, workspace, "user_features", "user")
    )
    return table.read().select(
        "user_id", *USER_NUMERIC_COLUMNS, "profile_version.line_id"
    )


def merge_interaction_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and upsert the targets of each pair that has a new review or tip.

    The first run stores the exported votes clustered by pair, so later runs scan only the
    relevant buckets. Returns the table, with `touched` flagging the rows of affected pairs.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    new_records = _ingest_updates(
        tables, workspace, "interaction_targets", "review", "tip"
    )
    affected_pairs = updates.get_affected_pairs(new_records)
    logs = [
        ClusteredLog(spark, workspace.path(f"added_{name}"), PAIR_KEYS)
        for name in updates.VOTE_COLUMNS
    ]

    def union_with_history(name: str, added_df: DataFrame) -> DataFrame:
        history = ClusteredTable(spark, workspace.path(f"{name}_by_pair"))
        votes = tables[name].select(*PAIR_KEYS, *updates.VOTE_COLUMNS[name])
        history.write_once(tables.fingerprint(name), votes, PAIR_KEYS)
        return materialize(
            union_all(
                [
                    added_df,
                    filter_by_dimension(
                        history.around(affected_pairs.rows), affected_pairs
                    ),
                ]
            )
        )

    added_votes = zip(
        updates.VOTE_COLUMNS,
        updates.log_interactions(new_records, logs, affected_pairs),
    )
    merged_dfs = run_concurrently(
        spark, *(partial(union_with_history, *args) for args in added_votes)
    )
    table = workspace["interaction_targets"]
    table.upsert(
        interaction_targets(*merged_dfs).withColumn("touched", lit(True)), PAIR_KEYS
    )
    return table.read().fillna(False, ["touched"])


def embed_changed_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed new and changed businesses with the saved embedder, and upsert their rows.

    The embedder is not refitted, so the vectors stay comparable with those used in training.
    Returns the vector of every business changed by the feed.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    (profiles,) = _ingest_updates(tables, workspace, "embedded_businesses", "business")
    table = workspace["embedded_businesses"]
    updates.merge_embeddings(table, profiles, _load_embedder(workspace))
    _sync_activity(workspace)
    return (
        table.read()
        .filter("profile_version IS NOT NULL")
        .join(
            tables["businesses"].selectExpr("business_id", "true listed"),
            "business_id",
            "left",
        )
        .withColumn("is_new", col("listed").isNull())
        .select("business_id", "profile_version.line_id", "is_new", *CATEGORY_INPUTS)
    )


def rescore_changed_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changed user profiles and rescore only those users' stored requests.

    Returns every request with its previous and current predictions.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    users = workspace["user_features"]
    predictions = _ensure_predictions_table(tables, workspace)
    scorer, (profiles,) = run_concurrently(
        spark,
        lambda: workspace.saved_scorer(tables),
        lambda: ingest_sources(
            tables["feed_lines"], ["user"], workspace["quarantine/user_features"]
        ),
    )
    updates.merge_users(users, profiles)
    updates.rescore_users(predictions, users.read(), scorer)
    return predictions.read().selectExpr(
        "request_id",
        *PAIR_KEYS,
        "coalesce(old_prediction, prediction) AS old_prediction",
        "prediction",
        "profile_version IS NOT NULL AS rescored",
    )


def refresh_and_rescore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new business, check-in, photo and user records, and rescore the affected requests.

    The embedder and both models are not retrained. Returns every request with its original
    prediction (before any refresh), its current prediction, and flags for whether a feed record
    referenced its business or its user.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    sources = ["business", "checkin", "photo", "user"]
    predictions, (*business_updates, user_updates), _ = run_concurrently(
        spark,
        lambda: _ensure_predictions_table(tables, workspace),
        lambda: ingest_sources(
            tables["feed_lines"], sources, workspace["quarantine/predictions"]
        ),
        lambda: workspace.provide(tables, "business_features"),
    )
    embeddings = workspace["embedded_businesses"]
    profiles = business_updates[0]
    run_concurrently(
        spark,
        lambda: updates.merge_businesses(
            workspace["business_features"], *business_updates
        ),
        lambda: updates.merge_embeddings(
            embeddings, profiles, _load_embedder(workspace)
        ),
        lambda: updates.merge_users(workspace["user_features"], user_updates),
    )
    _sync_activity(workspace)
    business_ids = union_all(
        records.select("business_id") for records in business_updates
    )
    updates.rescore_affected_requests(
        predictions, business_ids, user_updates, workspace.saved_scorer(tables)
    )
    return predictions.read().selectExpr(
        "request_id",
        *PAIR_KEYS,
        "coalesce(first_prediction, prediction) AS old_prediction",
        "prediction",
        "business_touched <=> true AS business_touched",
        "user_touched <=> true AS user_touched",
    )
