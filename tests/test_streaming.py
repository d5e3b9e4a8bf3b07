"""Streaming tests with handcrafted inputs: late data, redelivery, restarts and batch replay."""

import os
from datetime import date, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starcast.models.network import load_network
from starcast.operators.interactions import summarize_pairs
from starcast.operators.metrics import compute_interaction_errors
from starcast.operators.pairs import select_labelled
from starcast.operators.scoring import with_interactions
from starcast.plans import evaluation
from starcast.plans.assets import Workspace, saved_scorer
from starcast.plans.scoring import score_pairs_frozen
from starcast.sources.store import Table
from starcast.sources.tables import Tables
from starcast.streaming import features, monitoring, scoring
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import make_timestamp, make_json_line


class StreamInputDirectory:
    """Input directory for a single table's streaming file source."""

    def __init__(self, parent_dir, table_name: str):
        self.folder = parent_dir / table_name
        self.table = table_name
        self.numbers = count()
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, *rows: dict) -> None:
        """Write rows to a dotfile, which Spark ignores, then rename it to avoid partial reads."""
        staging_path = self.folder / ".draft"
        samples.write_table(staging_path, self.table, list(rows))
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_across_crash(monkeypatch):
    """Crash a job right after its first write to a table, then restart it to replay that batch."""

    def run(job, table_name: str):
        def crash_after(write_fn):
            def write_and_crash(table, *args, **kwargs):
                write_fn(table, *args, **kwargs)
                if table.path.endswith(f"output/{table_name}"):
                    raise OSError("stopped here")

            return write_and_crash

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "upsert", crash_after(Table.upsert))
            patch.setattr(Table, "append", crash_after(Table.append))
            job().wait()
        return job().wait()

    return run


def test_photo_flags_are_never_cleared(spark, tmp_path, output_dir, run_across_crash):
    photos = StreamInputDirectory(tmp_path, "photos")
    job = partial(features.stream_photo_flags, spark, photos.path, output_dir)
    assert collect_sorted_rows(job().wait()) == []
    photos.deliver(
        dict(business_id="a", label="food"), dict(business_id="b", label="Food")
    )
    job().wait()
    photos.deliver(dict(business_id="a", label="menu"), dict(business_id="c"))
    assert collect_sorted_rows(run_across_crash(job, "photo_flags")) == [
        ("a", 1, 0, 0, 0, 1),
        ("b", 0, 0, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0),
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output_dir):
    photos = StreamInputDirectory(tmp_path, "photos")
    job = partial(features.stream_photo_flags, spark, photos.path, output_dir)
    photos.deliver(dict(business_id="a", label="food"))
    job().wait()
    photos.deliver(dict(business_id="a", label="drink"))
    os.utime(photos.folder / "1.parquet", (86_400, 86_400))
    assert collect_sorted_rows(job().wait()) == [("a", 1, 1, 0, 0, 0)]


def test_tips_are_merged_with_late_arriving_reviews(
    spark, tmp_path, output_dir, run_across_crash
):
    reviews = StreamInputDirectory(tmp_path, "reviews")
    tips = StreamInputDirectory(tmp_path, "tips")
    job = partial(
        features.stream_pair_interactions, spark, reviews.path, tips.path, output_dir
    )
    pair = dict(user_id="u", business_id="b")
    tips.deliver(dict(pair, likes=3), pair)
    assert collect_sorted_rows(job().wait()) == [("u", "b", 0, 2, 0, 0, 0, 1.5)]
    reviews.deliver(dict(pair, useful=4, cool=-1), dict(pair, funny=1, cool=-1))
    merged_df = run_across_crash(job, "pair_interactions")
    assert collect_sorted_rows(merged_df) == [("u", "b", 2, 2, 2, 0.5, -1, 1.5)]


def test_redelivered_reviews_are_deduplicated(
    spark, tmp_path, output_dir, run_across_crash
):
    reviews = StreamInputDirectory(tmp_path, "reviews")
    job = partial(features.stream_business_stars, spark, reviews.path, output_dir)
    review = dict(
        review_id="1", business_id="a", stars=3.0, posted_at=make_timestamp(90)
    )
    reviews.deliver(
        review,
        review,
        dict(review_id="2", business_id="b", posted_at=make_timestamp(0)),
    )
    job().wait()
    reviews.deliver(
        review,
        dict(
            review_id="3",
            business_id="a",
            stars=3.5,
            posted_at=make_timestamp(-(10**6)),
        ),
    )
    assert collect_sorted_rows(run_across_crash(job, "business_stars")) == [
        ("a", 2, 3.25, 3.5, make_timestamp(90)),
        ("b", 1, None, None, make_timestamp(0)),
    ]


@pytest.mark.parametrize("last_written", ["tag_counts", "current_categories"])
def test_category_updates_add_and_remove_vocabulary_tags(
    spark, tmp_path, output_dir, run_across_crash, last_written
):
    businesses = [
        dict(business_id="a", categories="x,x,y"),
        dict(business_id="b", categories="x,y"),
    ]
    data_dir = samples.write_tables(tmp_path / "data", businesses=businesses)
    feed = StreamInputDirectory(tmp_path, "feed_lines")
    job = partial(features.stream_tag_weights, spark, data_dir, feed.path, output_dir)
    assert collect_sorted_rows(job().wait()) == [("x", 3, pytest.approx(1 / 3001))]

    def make_update(minute: int, business_id: str, categories: str | None) -> tuple:
        line = make_json_line(
            "business", business_id=business_id, categories=categories
        )
        return "business", minute, line

    feed.deliver(
        *samples.make_feed_rows(
            make_update(5, "a", "y,y"), make_update(5, "c", "z,z,z,z,z,z")
        )
    )
    expected = [("y", 3, pytest.approx(1 / 1501)), ("z", 6, pytest.approx(1 / 3001))]
    assert collect_sorted_rows(run_across_crash(job, last_written)) == expected
    feed.deliver(
        *samples.make_feed_rows(
            make_update(4, "a", "x,x,x"), make_update(5, "c", None), first_id=3
        )
    )
    assert collect_sorted_rows(job().wait()) == [("y", 3, pytest.approx(1 / 3001))]


def test_late_request_is_counted_in_its_event_time_window(
    spark, tmp_path, output_dir, run_across_crash
):
    known_pair = dict(user_id="u", business_id="b")
    data_dir = samples.write_tables(
        tmp_path / "data", businesses=[known_pair], user_profiles=[known_pair]
    )
    requests = StreamInputDirectory(tmp_path, "score_requests")
    job = partial(
        monitoring.stream_cold_start_rate, spark, data_dir, requests.path, output_dir
    )
    requests.deliver(
        dict(known_pair, requested_at=make_timestamp(60)),
        dict(requested_at=make_timestamp(6000)),
    )
    job().wait()
    requests.deliver(dict(known_pair, user_id="U", requested_at=make_timestamp(119)))
    rates = run_across_crash(job, "cold_start_rate").orderBy("hour_start").collect()
    assert rates == [
        (make_timestamp(60), 2, 1, 0, 0.5),
        (make_timestamp(6000), 1, 1, 1, 1.0),
    ]


def test_monthly_error_metrics_match_batch_evaluation(
    spark, awkward_dir, tmp_path, output_dir, run_across_crash
):
    ratings = StreamInputDirectory(tmp_path, "ratings")
    rows = samples.read_rows(awkward_dir, "ratings")
    job = partial(
        monitoring.stream_rating_error, spark, awkward_dir, ratings.path, output_dir
    )
    ratings.deliver(*rows[::2])
    ratings.deliver(*rows[1::2])
    monthly_pdf = run_across_crash(
        partial(job, files_per_batch=1), "monthly_error"
    ).toPandas()
    batch_metrics = evaluation.rating_rmse(spark, awkward_dir).first()
    assert set(monthly_pdf.month) == {
        date(2024, 2, 1),
        date(2025, 2, 1),
        date(2025, 3, 1),
    }
    assert monthly_pdf.rating_count.sum() == batch_metrics.rating_count
    sum_squared_errors = (monthly_pdf.rmse**2 * monthly_pdf.rating_count).sum()
    assert sum_squared_errors == pytest.approx(
        batch_metrics.rmse**2 * batch_metrics.rating_count
    )

    tables = Tables(spark, awkward_dir)
    scored_pdf = (
        saved_scorer(tables)
        .score(select_labelled(tables["ratings"], "rated_at"))
        .toPandas()
    )
    abs_errors = (scored_pdf.prediction - scored_pdf.true_star).abs()
    for row in monthly_pdf.itertuples():
        month_errors = abs_errors[
            scored_pdf.rated_at.dt.strftime("%Y-%m-01") == str(row.month)
        ]
        assert (row.mae, row.large_errors) == (
            pytest.approx(month_errors.mean()),
            (month_errors >= 2).sum(),
        )


def test_each_request_is_scored_exactly_once(
    spark, awkward_dir, tmp_path, output_dir, run_across_crash
):
    requests = StreamInputDirectory(tmp_path, "score_requests")
    job = partial(
        scoring.stream_score_requests, spark, awkward_dir, requests.path, output_dir
    )
    rows = samples.read_rows(awkward_dir, "score_requests")
    requests.deliver(*rows[:40])
    requests.deliver(*rows[40:])
    streamed_df = run_across_crash(
        partial(job, files_per_batch=1), "streamed_predictions"
    )
    assert_same_rows(
        streamed_df.drop("requested_at"), score_pairs_frozen(spark, awkward_dir)
    )


def test_running_scorer_switches_to_the_retrained_model(
    spark, awkward_dir, tmp_path, output_dir
):
    feed = StreamInputDirectory(tmp_path, "feed_lines")
    requests = StreamInputDirectory(tmp_path, "score_requests")
    rows = samples.read_rows(awkward_dir, "score_requests")
    stream = scoring.stream_retrain_and_score(
        spark,
        awkward_dir,
        feed.path,
        requests.path,
        output_dir,
        interval="50 milliseconds",
    )
    training_query, scoring_query = stream.queries
    try:
        requests.deliver(*rows)
        scoring_query.processAllAvailable()
        feed.deliver(*samples.read_rows(awkward_dir, "feed_lines"))
        training_query.processAllAvailable()
        requests.deliver(
            *(
                dict(row, requested_at=make_timestamp(0) + timedelta(days=1))
                for row in rows
            )
        )
        scoring_query.processAllAvailable()
    finally:
        stream.stop()

    frozen_df = score_pairs_frozen(spark, awkward_dir)
    before_df, after_df = (
        stream.read().where(f"model_version = {version}").select(frozen_df.columns)
        for version in (1, 2)
    )
    assert Workspace(spark, output_dir)["live_interaction_model"].current().number == 2
    assert_same_rows(before_df, frozen_df)
    assert after_df.count() == len(rows) and collect_sorted_rows(
        after_df
    ) != collect_sorted_rows(before_df)


def test_live_network_improves_and_does_not_depend_on_batching(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    scorer = saved_scorer(tables)
    feed_df = tables["feed_lines"]
    observed_df = scorer.profiles.attach(
        summarize_pairs(tables["reviews"], tables["tips"], True)
    )

    def retrain_and_evaluate(*batches) -> dict[str, float]:
        live_network = scoring.LiveNetwork(tables, Workspace(spark), scorer)
        live_network.begin()
        live_network.tables = None
        for batch_id, batch_df in batches:
            live_network.retrain(batch_df, batch_id)
        scored_df = with_interactions(
            observed_df, load_network(spark, live_network.versions.path)
        )
        return dict(
            compute_interaction_errors(scored_df).select("target", "mse").collect()
        )

    early_df = feed_df.where("line_id < 600")
    late_df = feed_df.where("line_id >= 600")
    single_batch_mse = retrain_and_evaluate((0, feed_df))
    redelivered_mse = retrain_and_evaluate(
        (0, late_df), (1, feed_df), (1, feed_df), (2, early_df)
    )
    assert redelivered_mse == pytest.approx(single_batch_mse, rel=1e-9)
    assert single_batch_mse["all"] < retrain_and_evaluate()["all"]
