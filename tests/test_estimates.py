"""Tests that compare approximate reports with exact results."""

import numpy as np
import pytest

from starcast.models.embedder import flatten_categories
from starcast.operators import metrics
from starcast.plans import datasets, evaluation, monitoring, sql
from starcast.runtime import create_small_dataframe
from tests.comparison import collect_sorted_rows, run_sql

PREDICTIONS_SCHEMA = "user_id string, true_star double, prediction double"


def test_error_distribution_at_bucket_boundaries(spark):
    predictions_df = create_small_dataframe(
        spark, [("u", 0, error) for error in (0, -0.5, 1, 2.5, -4)], PREDICTIONS_SCHEMA
    )
    buckets = metrics.compute_error_distribution(predictions_df).collect()
    assert [bucket.rating_count for bucket in buckets] == [2, 1, 1, 0, 1]


@pytest.mark.parametrize("heavy_user_rows", [0, 200])
def test_rmse_interval_matches_reference_bootstrap(spark, heavy_user_rows):
    rng = np.random.default_rng(5)
    users = np.concatenate(
        [np.arange(100), rng.integers(100, size=300), [0] * heavy_user_rows]
    )
    users = users.astype(int)
    errors = rng.normal(size=len(users)) * (0.5 + users % 3)
    predictions_df = create_small_dataframe(
        spark, [(f"u{u}", 0, e) for u, e in zip(users, errors)], PREDICTIONS_SCHEMA
    )
    actual = metrics.bootstrap_rmse_interval(predictions_df).first()

    resampled_users = rng.integers(100, size=(20_000, 100))
    squared_errors = np.bincount(users, errors**2)[resampled_users]
    counts = np.bincount(users)[resampled_users]
    low, high = np.quantile(
        np.sqrt(squared_errors.sum(axis=1) / counts.sum(axis=1)), [0.025, 0.975]
    )
    assert actual[:2] == (100, pytest.approx(np.sqrt(np.mean(errors**2))))
    assert actual[2:] == pytest.approx((low, high), abs=0.1 * (high - low))
    assert tuple(
        metrics.bootstrap_rmse_interval(predictions_df.repartition(3)).first()
    ) == pytest.approx(actual[:])


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_percentiles_are_input_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_pdf = flatten_categories(
        datasets.rating_training_set(spark, data_dir)
    ).toPandas()
    report_pdf = (
        monitoring.feature_quantiles_approx(spark, data_dir)
        .orderBy("percent")
        .toPandas()
    )
    assert len(report_pdf) == 85 * 99
    for feature, group_pdf in report_pdf.groupby("feature"):
        values, probabilities = (
            np.sort(features_pdf[feature].dropna()),
            group_pdf.percent / 100,
        )
        assert (group_pdf.value_count == len(values)).all()
        assert (
            group_pdf.value.isin(values).all()
            and group_pdf.value.is_monotonic_increasing
        )
        left_ranks, right_ranks = (
            values.searchsorted(group_pdf.value, side) for side in ("left", "right")
        )
        assert (left_ranks <= (probabilities + 0.002) * len(values) + 1).all()
        assert (right_ranks >= (probabilities - 0.002) * len(values) - 1).all()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_audience_estimate_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_pdf = run_sql(sql.load_statements()["exact_audience"], data_dir).to_pandas()
    merged_pdf = exact_pdf.merge(
        monitoring.category_audience_approx(spark, data_dir).toPandas(), "outer"
    )
    assert len(merged_pdf) == len(exact_pdf)
    assert list(merged_pdf.user_estimate) == pytest.approx(
        list(merged_pdf.user_count), rel=0.03
    )


def test_estimates_without_ratings(spark, empty_dir):
    assert collect_sorted_rows(
        evaluation.rmse_confidence_interval(spark, empty_dir)
    ) == [(0, None, None, None)]
    percentiles_df = monitoring.feature_quantiles_approx(spark, empty_dir)
    assert collect_sorted_rows(
        percentiles_df.groupBy("value_count", "value").count()
    ) == [(0, None, 85 * 99)]
