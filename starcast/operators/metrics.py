"""Evaluation metrics for scored ratings: rows with a `true_star` and a `prediction`."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    try_divide,
    xxhash64,
)

from starcast.functions.ratings import (
    ERROR_BUCKETS,
    FOLDS,
    SEED,
    clamp_stars,
    error_bucket,
    prediction_error,
    root_mean_square,
)
from starcast.layout import MAX_STARS, MIN_STARS, LOCATION_COLUMNS, TARGETS
from starcast.operators.batches import BLOCK_ROWS, split_batches, reduce_partitions
from starcast.operators.interactions import rows_per_pair
from starcast.operators.tags import explode_distinct_tags
from starcast.runtime import create_small_dataframe

CALIBRATION_BINS = 8

_RANDOM_BITS = 16
_ERROR_SUMS = ("rating_count", "error_sum", "absolute_sum", "squared_sum")
_METRIC_EXPRS = {
    "rmse": "sqrt(squared_sum / rating_count)",
    "mae": "absolute_sum / rating_count",
    "mean_error": "error_sum / rating_count",
}


def error_sums() -> list[Column]:
    """Return partial error aggregates, which, unlike the final metrics, can be summed again."""
    error = prediction_error()
    sums = (F.count(error), F.sum(error), F.sum(F.abs(error)), F.sum(error * error))
    return [value.alias(name) for value, name in zip(sums, _ERROR_SUMS)]


def merge_error_sums() -> list[Column]:
    """Return aggregates that roll `error_sums` up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in _ERROR_SUMS]


def error_metrics(*names: str) -> list[Column]:
    """Derive the named metrics (`rmse`, `mae` or `mean_error`) from `error_sums` columns."""
    return [F.expr(f"{_METRIC_EXPRS[name]} AS {name}") for name in names]


def with_empty_groups(report: DataFrame, groups: list[tuple], schema: str) -> DataFrame:
    """Return a report row for each listed group. Empty groups get zero counts and null metrics."""
    groups_df = create_small_dataframe(report.sparkSession, groups, schema)
    count_columns = [name for name, dtype in report.dtypes if dtype == "bigint"]
    return groups_df.join(report, groups_df.columns, "left").fillna(0, count_columns)


def mean_stars(ratings: DataFrame) -> Column:
    """Return the mean `true_star` as a literal column, for use as the baseline prediction."""
    return lit(ratings.agg(avg("true_star")).first()[0]).cast("double")


def compute_overall_error(scored: DataFrame) -> DataFrame:
    """Return one row with the clamped and raw RMSE and the number of scores clamped at each bound.

    Unlabelled rows contribute only to `unlabelled_count`.
    """
    has_label = col("true_star").isNotNull()
    raw_score = col("raw_score")
    return scored.agg(
        count_if(has_label).alias("rating_count"),
        count_if(~has_label).alias("unlabelled_count"),
        root_mean_square(prediction_error()).alias("rmse"),
        root_mean_square(raw_score - col("true_star")).alias("raw_rmse"),
        count_if(has_label & (raw_score < MIN_STARS)).alias("clamped_low"),
        count_if(has_label & (raw_score > MAX_STARS)).alias("clamped_high"),
    )


def _bucket_counts() -> list[Column]:
    bucket = error_bucket(prediction_error())
    return [count_if(bucket == index) for index in range(len(ERROR_BUCKETS))]


def compute_error_distribution(scored: DataFrame) -> DataFrame:
    """Return the count and share of absolute errors in each of five one-star buckets."""
    counts = scored.agg(
        array(*_bucket_counts()).alias("counts"),
        F.count(prediction_error()).alias("total"),
    )
    return counts.select(
        "total", posexplode("counts").alias("bucket", "rating_count")
    ).select(
        "bucket",
        get(lit(list(ERROR_BUCKETS)), "bucket").alias("label"),
        "rating_count",
        try_divide("rating_count", "total").alias("share"),
    )


def build_fold_report(scored: DataFrame) -> DataFrame:
    """Return the RMSE, training-mean baseline RMSE and error bucket counts for each `fold`."""
    baseline_error = mean_stars(scored.filter("fold = 'train'")) - col("true_star")
    report = scored.groupBy("fold").agg(
        F.count("*").alias("rating_count"),
        root_mean_square(prediction_error()).alias("rmse"),
        root_mean_square(baseline_error).alias("baseline_rmse"),
        *(
            count.alias(f"errors_{index}")
            for index, count in enumerate(_bucket_counts())
        ),
    )
    return with_empty_groups(report, [(name,) for name in FOLDS], "fold string")


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare mean predicted and mean actual stars in eight half-star prediction bins."""
    raw_bin = floor(
        (col("prediction") - MIN_STARS) * CALIBRATION_BINS / (MAX_STARS - MIN_STARS)
    )
    bin_index = least(raw_bin, lit(CALIBRATION_BINS - 1)).cast("int")
    report = scored.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("rating_count"),
        avg("prediction").alias("mean_prediction"),
        avg("true_star").alias("mean_stars"),
        root_mean_square(prediction_error()).alias("rmse"),
    )
    return with_empty_groups(report, [(n,) for n in range(CALIBRATION_BINS)], "bin int")


def compute_cold_start_errors(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return four rows of error metrics, by whether the user and the business have a profile."""
    user_known = col("user_inputs").isNotNull().alias("user_known")
    report = (
        scored.groupBy("business_id", user_known)
        .agg(*error_sums())
        .join(
            businesses.select("business_id", lit(True).alias("listed")),
            "business_id",
            "left",
        )
        .groupBy("user_known", col("listed").isNotNull().alias("business_known"))
        .agg(*merge_error_sums())
        .select(
            "user_known",
            "business_known",
            "rating_count",
            *error_metrics(*_METRIC_EXPRS),
        )
    )
    groups = list(product((True, False), repeat=2))
    return with_empty_groups(
        report, groups, "user_known boolean, business_known boolean"
    )


def compute_category_errors(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return error metrics per category tag, pre-aggregating by business to limit fan-out."""
    return (
        explode_distinct_tags(
            scored.groupBy("business_id").agg(*error_sums()), businesses
        )
        .groupBy("tag")
        .agg(F.count("*").alias("business_count"), *merge_error_sums())
        .select(
            "tag",
            "business_count",
            "rating_count",
            *error_metrics("rmse", "mean_error"),
        )
    )


def compute_location_errors(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the RMSE per business, with subtotals per city and state and a grand total."""
    level_expr = """CASE grouping_id() WHEN 0 THEN 'business' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
               ELSE 'total' END"""
    return (
        scored.groupBy("business_id")
        .agg(*error_sums())
        .join(
            businesses.select("business_id", *LOCATION_COLUMNS), "business_id", "left"
        )
        .rollup(*map(col, (*LOCATION_COLUMNS, "business_id")))
        .agg(F.expr(level_expr).alias("level"), *merge_error_sums())
        .filter("rating_count > 0")
        .select(
            "level",
            *LOCATION_COLUMNS,
            "business_id",
            "rating_count",
            *error_metrics("rmse"),
        )
    )


def compute_baseline_errors(scored: DataFrame, global_mean: Column) -> DataFrame:
    """Return a row of error metrics for the model and for each of four mean-based baselines.

    Requires the `stars` and `average_stars` columns; nulls fall back to `global_mean`.
    """
    business_mean = coalesce("stars", global_mean)
    user_mean = coalesce("average_stars", global_mean)
    predictors = {
        "global_mean": global_mean,
        "business_stars": business_mean,
        "user_average": user_mean,
        "additive": user_mean + business_mean - global_mean,
        "model": col("prediction"),
    }
    errors = scored.select(
        *(
            (clamp_stars(pred) - col("true_star")).alias(name)
            for name, pred in predictors.items()
        )
    )
    row_structs = ", ".join(
        f"""named_struct('predictor', '{name}', 'rating_count', count(*),
                         'rmse', sqrt(avg({name} * {name})), 'mae', avg(abs({name})))"""
        for name in predictors
    )
    return errors.selectExpr(f"array({row_structs}) AS report").select(inline("report"))


def compute_interaction_errors(summaries: DataFrame) -> DataFrame:
    """Return the MSE and variance of each of the four targets, plus a row averaging them.

    Expects `summarize_pairs` output with variances and `interaction_inputs`. A pair's MSE equals
    its variance plus the squared error against its mean, so one row per pair suffices.
    """

    def weighted_mean(expr: str) -> str:
        return f"sum(_rows * ({expr})) / sum(_rows)"

    mse_exprs, variance_exprs = {}, {}
    for index, name in enumerate(TARGETS):
        mse_exprs[name] = weighted_mean(
            f"pow(interaction_inputs[{index}] - {name}, 2) + {name}_variance"
        )
        mean_square = weighted_mean(f"{name} * {name} + {name}_variance")
        variance_exprs[name] = f"abs({mean_square} - pow({weighted_mean(name)}, 2))"
    for by_target in (mse_exprs, variance_exprs):
        by_target["all"] = f"({' + '.join(by_target.values())}) / {len(TARGETS)}"
    row_structs = ", ".join(
        f"""named_struct('target', '{name}', 'row_count', coalesce(sum(_rows), 0),
                         'mse', {mse_exprs[name]}, 'baseline_mse', {variance_exprs[name]})"""
        for name in mse_exprs
    )
    weighted = summaries.withColumn("_rows", rows_per_pair())
    return weighted.selectExpr(f"array({row_structs}) AS report").select(
        inline("report")
    )


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table for Poisson(1), indexed by random bits."""
    pmf = np.exp(-1) / np.cumprod([1, *range(1, 12)])
    probabilities = (np.arange(1 << _RANDOM_BITS) + 0.5) / (1 << _RANDOM_BITS)
    return np.searchsorted(pmf.cumsum(), probabilities).astype(np.uint8)


def _poisson_counts(
    keys: np.ndarray, quantiles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return each key's draw count per resample, using multiply-shift hashing of the key alone."""
    return quantiles[
        (keys.view(np.uint64)[:, None] * multipliers) >> (64 - _RANDOM_BITS)
    ]


def bootstrap_rmse_interval(
    scored: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the RMSE and its confidence interval, resampling at the user level.

    Uses the Poisson bootstrap: each user gets an independent Poisson(1) weight in each resample,
    so a single pass over the per-user sums computes all resamples.
    """
    per_user = scored.groupBy("user_id").agg(*error_sums())
    keyed_sums = per_user.select(
        xxhash64(lit(seed), "user_id").alias("key"), "squared_sum", "rating_count"
    )
    quantiles = _poisson_quantiles()
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=num_resamples, dtype=np.uint64
        )
        | 1
    )

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, BLOCK_ROWS):
            keys, *columns = (column.to_numpy() for column in batch.columns)
            sums = np.array(columns, float)
            yield len(keys), sums.sum(axis=1), sums @ _poisson_counts(
                keys, quantiles, multipliers
            )

    row = (0, None, None, None)
    if summary := reduce_partitions(keyed_sums, summarize_partition):
        user_count, (sse, rating_count), (sample_sse, sample_counts) = summary
        sample_rmse = np.sqrt(
            sample_sse[sample_counts > 0] / sample_counts[sample_counts > 0]
        )
        bounds = np.quantile(sample_rmse, [(1 - confidence) / 2, (1 + confidence) / 2])
        row = (user_count, float(np.sqrt(sse / rating_count)), *bounds.tolist())
    schema = "user_count bigint, rmse double, rmse_low double, rmse_high double"
    return create_small_dataframe(scored.sparkSession, [row], schema)
