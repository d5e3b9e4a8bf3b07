"""Jobs that validate the change feed and ingest the valid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.layout import PAIR_KEYS
from starcast.plans.assets import Workspace
from starcast.runtime import materialize, run_concurrently, union_all
from starcast.sources.feed import (
    ingest_sources,
    validate_pair_lines,
    is_accepted,
    quarantine_rejected_lines,
)
from starcast.sources.json_lines import SOURCES
from starcast.sources.tables import Tables


def ingest_json_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid JSON lines into one typed table per source and quarantine the rest.

    Lines are keyed by `line_id`, so reruns are idempotent. Returns the validation status of every
    stored line, with entity IDs for the accepted ones.
    """
    workspace = Workspace(spark, output_dir)
    quarantine = workspace["quarantine/json"]

    def upsert_records(source: str, records: DataFrame) -> DataFrame:
        table = workspace[f"accepted/{source}"]
        table.upsert(records, ["line_id"])
        id_columns = SOURCES[source].ids
        return table.read().selectExpr(
            "line_id", f"'{source}' source", "'accepted' verdict", *id_columns
        )

    valid_records = ingest_sources(
        Tables(spark, data_dir)["feed_lines"], list(SOURCES), quarantine
    )
    accepted = run_concurrently(
        spark,
        *(partial(upsert_records, *entry) for entry in zip(SOURCES, valid_records)),
    )
    rejected = quarantine.read().select("line_id", "source", "verdict")
    return union_all([rejected, *accepted]).select(*rejected.columns, *PAIR_KEYS)


def store_pair_lines(
    feed: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Validate and store the feed's CSV lines, returning the accepted and quarantined tables."""
    accepted = workspace["accepted/pairs"]
    quarantine = workspace["quarantine/pairs"]
    validated = materialize(validate_pair_lines(feed))
    pairs = validated.filter(is_accepted()).select(
        "line_id", "file_name", *PAIR_KEYS, "true_star"
    )
    run_concurrently(
        feed.sparkSession,
        lambda: accepted.upsert(pairs, ["line_id"]),
        lambda: quarantine_rejected_lines(quarantine, validated),
    )
    return accepted.read(), quarantine.read()


def ingest_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid lines from labelled and unlabelled pair files and quarantine the rest.

    Returns the validation status of every data line, with parsed values for the accepted ones.
    """
    feed = Tables(spark, data_dir)["feed_lines"]
    accepted, rejected = store_pair_lines(feed, Workspace(spark, output_dir))
    rejections = rejected.select("line_id", "file_name", "verdict")
    return union_all([rejections, accepted.withColumn("verdict", lit("accepted"))])
