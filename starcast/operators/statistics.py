"""Distribution statistics for model inputs: summary statistics, quantiles and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from starcast.functions.vectors import literal_vector, pack_vector
from starcast.layout import (
    BUSINESS_NUMERIC_COLUMNS,
    NON_CATEGORY_INPUTS,
    RATING_INPUTS,
    USER_NUMERIC_COLUMNS,
)
from starcast.operators.joins import count_rows_per_side
from starcast.operators.metrics import with_empty_groups
from starcast.operators.ordered import SLICE_ROWS, accumulate_preceding, sum_measure
from starcast.operators.pairs import assemble_inputs
from starcast.runtime import materialize


def _unpivot_inputs(pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per pair and rating input, with its layout `position` and `value`."""
    values = posexplode_outer(assemble_inputs(RATING_INPUTS)).alias("position", "value")
    return pairs.select(*passthrough_columns, values)


def _with_feature_names(report: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    named = report.withColumn(
        "feature", get(lit(list(feature_names)), "position")
    ).drop("position")
    return with_empty_groups(
        named, [(name,) for name in feature_names], "feature string"
    )


def compute_input_stats(examples: DataFrame) -> DataFrame:
    """Compute each rating input's counts, range, mean, stddev and correlation with `true_star`.

    Partial aggregation produces one row per input in each task, which keeps the shuffle small.
    """
    has_variance = "min(value) < max(value)"
    aggregations = (
        "count(value) AS value_count",
        "count_if(value IS NULL) AS null_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        f"if({has_variance} OR count(value) = 0, stddev_pop(value), 0D) AS stddev",
        f"""CASE WHEN {has_variance} AND min(label) < max(label)
                 THEN try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))
            END AS correlation""",
    )
    report = (
        _unpivot_inputs(examples, "true_star")
        .withColumn("label", expr("if(value IS NULL, NULL, true_star)"))
        .groupBy("position")
        .agg(*map(expr, aggregations))
    )
    return _with_feature_names(report, RATING_INPUTS)


def estimate_input_percentiles(
    examples: DataFrame, sketch_size: int = 4096
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each rating input with mergeable KLL sketches.

    Nulls are ignored. At the default size, the rank error is below 0.07% with 99% confidence.
    """
    probabilities = literal_vector(percent / 100 for percent in range(1, 100))
    sketch = kll_sketch_agg_double("value", sketch_size)
    quantiles = when(
        count("value") > 0, kll_sketch_get_quantile_double(sketch, probabilities)
    )
    per_input = (
        _unpivot_inputs(examples)
        .groupBy("position")
        .agg(count("value").alias("value_count"), quantiles.alias("percentiles"))
    )
    return (
        _with_feature_names(per_input, RATING_INPUTS)
        .selectExpr("*", "explode(sequence(1, 99)) AS percent")
        .selectExpr(
            "feature", "percent", "value_count", "percentiles[percent - 1] AS value"
        )
    )


def compute_drift(
    training_pairs: DataFrame,
    scoring_pairs: DataFrame,
    business_features: DataFrame,
    user_features: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compare training and scoring data by null rate and exact KS distance per non-category input.

    Pairs are counted by ID before the feature join and then by distinct value, so the cumulative
    sums run over distinct values rather than pairs.
    """

    def build_weighted_values(
        features: DataFrame, join_key: str, columns: Sequence[str], offset: int
    ):
        return (
            count_rows_per_side(training_pairs, scoring_pairs, [join_key])
            .join(features, join_key, "left")
            .select(
                "left_rows",
                "right_rows",
                posexplode(pack_vector(columns)).alias("index", "value"),
            )
            .withColumn("position", col("index") + offset)
        )

    histogram = materialize(
        build_weighted_values(
            business_features, "business_id", BUSINESS_NUMERIC_COLUMNS, 0
        )
        .union(
            build_weighted_values(
                user_features,
                "user_id",
                USER_NUMERIC_COLUMNS,
                len(BUSINESS_NUMERIC_COLUMNS),
            )
        )
        .groupBy("position", "value")
        .agg(F.sum("left_rows").alias("train"), F.sum("right_rows").alias("score"))
    )

    def build_total_exprs(side: str) -> list[Column]:
        return [
            expr(
                f"try_divide(sum(if(value IS NULL, {side}, 0)), sum({side})) {side}_null_share"
            ),
            expr(f"sum(if(value IS NULL, 0, {side})) AS {side}_values"),
        ]

    # The empirical CDF just below a value equals the CDF at the previous value, so excluding the
    # current row from the cumulative sums gives the same maximum difference.
    measures = {f"{side}_below": sum_measure(col(side)) for side in ("train", "score")}
    non_null_histogram = histogram.filter("value IS NOT NULL")
    cumulative_counts = accumulate_preceding(
        non_null_histogram, "position", "value", measures, False, slice_rows
    )
    totals = histogram.groupBy("position").agg(
        *build_total_exprs("train"), *build_total_exprs("score")
    )
    cdf_difference = """abs(try_divide(coalesce(train_below, 0), train_values)
                 - try_divide(coalesce(score_below, 0), score_values))"""
    # The totals have one row per input, so they are safe to broadcast.
    distances = (
        cumulative_counts.join(broadcast(totals), "position")
        .groupBy("position")
        .agg(expr(f"max({cdf_difference}) AS ks_distance"))
    )
    report = totals.join(distances, "position", "left").drop(
        "train_values", "score_values"
    )
    return _with_feature_names(report, NON_CATEGORY_INPUTS)
