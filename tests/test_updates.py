"""Test that feed merges are idempotent and independent of batching."""

import pytest

from starcast.operators.features import ACTIVITY_COLUMNS
from starcast.plans import sql, updates
from starcast.plans.assets import Workspace
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

# Columns that describe the most recent run rather than the table's state.
RUN_METADATA_COLUMNS = ("change", "old_prediction")


@pytest.fixture(scope="module")
def newest_first(tmp_path_factory) -> list[str]:
    """Return two edge-case data directories, each with half of the feed, newer half first."""
    tables = samples.make_edge_case_tables()
    lines = sorted(
        tables.pop("feed_lines"), key=lambda row: (row["exported_at"], row["line_id"])
    )
    batches = lines[len(lines) // 2 :], lines[: len(lines) // 2]
    return [
        samples.write_tables(
            tmp_path_factory.mktemp("half"), **tables, feed_lines=batch
        )
        for batch in batches
    ]


@pytest.mark.parametrize(
    "job",
    [
        updates.upsert_business_features,
        updates.upsert_user_features,
        updates.merge_interaction_targets,
        updates.embed_changed_businesses,
        updates.rescore_changed_users,
        updates.refresh_and_rescore,
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, newest_first, tmp_path, job
):
    expected = run_sql(sql.load_statements()[job.__name__], awkward_dir)
    expected = expected.select(
        [n for n in expected.column_names if n not in RUN_METADATA_COLUMNS]
    )
    *_, batched_df = [
        job(spark, batch_dir, str(tmp_path)) for batch_dir in newest_first
    ]
    assert_same_rows(batched_df.drop(*RUN_METADATA_COLUMNS), expected)
    replayed_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(replayed_df.drop("change"), batched_df.drop("change"))
    if "change" in replayed_df.columns:
        assert collect_sorted_rows(replayed_df.select("change").distinct()) == [
            ("unchanged",)
        ]


def test_new_attributes_are_stored_without_counting_as_a_change(spark, tmp_path):
    line = samples.make_json_line(
        "business", business_id="b", attributes={"Terrace": "True"}
    )
    data_dir = samples.write_tables(
        tmp_path,
        businesses=[{"business_id": "b"}],
        feed_lines=samples.make_feed_rows(("business", 0, line)),
    )
    workspace = Workspace(spark)
    assert updates.upsert_business_features(
        spark, data_dir, workspace.folder
    ).first().change == ("unchanged")
    assert workspace["business_features"].read().first().attributes == {
        "Terrace": "True"
    }


@pytest.mark.parametrize("step", [1, -1])
def test_activity_columns_sync_to_embedded_businesses(spark, awkward_dir, step):
    workspace = Workspace(spark)
    for job in [updates.upsert_business_features, updates.embed_changed_businesses][
        ::step
    ]:
        job(spark, awkward_dir, workspace.folder)
    features_df, embedded_df = (
        workspace[table_name].read().select("business_id", *ACTIVITY_COLUMNS)
        for table_name in ("business_features", "embedded_businesses")
    )
    assert_same_rows(embedded_df, features_df)


def test_interrupted_refresh_can_be_retried(spark, awkward_dir, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updates.updates, "sync_activity", raise_interrupted)
        updates.refresh_and_rescore(spark, awkward_dir, str(tmp_path))
    expected = run_sql(sql.load_statements()["refresh_and_rescore"], awkward_dir)
    assert_same_rows(
        updates.refresh_and_rescore(spark, awkward_dir, str(tmp_path)), expected
    )
