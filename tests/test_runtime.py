"""Tests for shared directories, aggregation under task failure, and the CLI."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starcast import cli, runtime
from starcast.models.boosting import BoostingSettings
from starcast.models.network_training import NetworkSettings
from starcast.operators.batches import compute_moments
from starcast.plans import tags
from tests.comparison import assert_same_rows


def test_output_folder_defaults_to_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert runtime.resolve_output_folder(session).startswith(f"{tmp_path}/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3"):
        runtime.collect_at_most(spark.range(4), 3, "rows")


def test_weighted_moments_are_numerically_stable_and_tolerate_task_retries(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(1e9, 1, (500, 3))
    weights = rng.integers(1, 9, 500)
    df = runtime.create_small_dataframe(
        spark, zip(vectors, weights), "vector array<double>, weight int"
    )

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("this task is lost")

    flaky_df = df.repartition(5).mapInArrow(fail_first_attempt, df.schema)
    moments = compute_moments(flaky_df, {"vector": 3}, col("weight"))
    assert moments.weight == weights.sum()
    assert moments.covariance == pytest.approx(
        np.cov(vectors.T, fweights=weights, ddof=0), abs=1e-6
    )


def test_cli_runs_job_with_options(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    cli.main(
        [
            "tag_vocabulary",
            small_dir,
            "--min-count",
            "5",
            "--result",
            str(tmp_path / "out"),
        ]
    )
    expected_df = tags.tag_vocabulary(spark, small_dir, min_count=5)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_cli_parses_lists_and_settings():
    assert cli.parse("tune_rating_model in --output-dir out --depths 2".split())[1][
        "depths"
    ] == [2]
    assert (
        cli.parse("train_and_evaluate in out --multiline".split())[1]["multiline"]
        is True
    )
    command = (
        "train_and_evaluate in out --network.hidden 256 128 64 --trees.step-size 0.05"
    )
    _, arguments, _ = cli.parse(command.split())
    assert arguments["network"] == NetworkSettings(hidden=(256, 128, 64))
    assert arguments["trees"] == BoostingSettings(step_size=0.05)


def test_cli_requires_explicit_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.parse(["score_pairs_frozen", "data"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_task_count_scales_with_row_count():
    assert (
        runtime.task_count(240_000_000) == 100 * runtime.task_count(2_400_000) > 10_000
    )
    assert runtime.task_count(0) == 1
