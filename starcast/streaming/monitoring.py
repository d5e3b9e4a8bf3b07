"""Streaming jobs that monitor model error and scoring requests over time.

Each micro-batch is joined and aggregated as a batch job, which allows hot keys to be salted where
a stream-static join would not. Its partial sums are then added to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)

from starcast.functions.ratings import prediction_error
from starcast.operators.joins import Dimension, attach
from starcast.operators.metrics import error_sums, error_metrics
from starcast.operators.pairs import select_labelled
from starcast.plans.assets import Workspace
from starcast.sources.tables import Tables
from starcast.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    accumulate_totals,
    read_stream,
)

LARGE_ERROR_THRESHOLD = 2.0


def stream_rating_error(
    spark: SparkSession,
    data_dir: str,
    rating_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Track the pretrained models' monthly prediction error as actual ratings arrive."""
    workspace = Workspace(spark, output_dir)
    scorer = workspace.saved_scorer(Tables(spark, data_dir))

    def aggregate_by_month(ratings: DataFrame) -> DataFrame:
        is_large_error = F.abs(prediction_error()) >= LARGE_ERROR_THRESHOLD
        return (
            scorer.score(select_labelled(ratings, "rated_at"))
            .groupBy(trunc(col("rated_at").cast("date"), "month").alias("month"))
            .agg(*error_sums(), count_if(is_large_error).alias("large_errors"))
        )

    table = workspace["monthly_error"]
    ratings = read_stream(spark, rating_dir, "ratings", files_per_batch)
    query = accumulate_totals(
        ratings, aggregate_by_month, error_metrics("rmse", "mae"), table, interval
    )
    report_columns = ("month", "rating_count", "rmse", "mae", "large_errors")
    return Stream((query,), lambda: table.read().select(*report_columns))


def stream_cold_start_rate(
    spark: SparkSession,
    data_dir: str,
    request_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Track the hourly rate of requests for a user or business that has no profile."""
    tables = Tables(spark, data_dir)
    dimensions = [
        Dimension.stored(tables[table].selectExpr(key, f"true AS has_{key}"), key)
        for table, key in (("user_profiles", "user_id"), ("businesses", "business_id"))
    ]
    # Unlike date_trunc, rebuilding the timestamp does not depend on the session time zone.
    date_parts = (extract("requested_at") for extract in (year, month, day, hour))
    hour_start = make_timestamp_ntz(*date_parts, lit(0), lit(0))

    def aggregate_by_hour(requests: DataFrame) -> DataFrame:
        return (
            attach(requests, *dimensions)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                expr("count(*) AS request_count"),
                expr("count_if(has_user_id IS NULL) AS unknown_users"),
                expr("count_if(has_business_id IS NULL) AS unknown_businesses"),
                expr(
                    "count_if(has_user_id IS NULL OR has_business_id IS NULL) AS cold_count"
                ),
            )
        )

    table = Workspace(spark, output_dir)["cold_start_rate"]
    requests = read_stream(spark, request_dir, "score_requests", files_per_batch)
    cold_start_rate = expr("cold_count / request_count AS cold_share")
    query = accumulate_totals(
        requests, aggregate_by_hour, [cold_start_rate], table, interval
    )
    return Stream((query,), lambda: table.read().drop("cold_count"))
