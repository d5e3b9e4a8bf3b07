"""Tests for quality score accuracy on held-out labels and shrinkage of site-level priors."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.llm.quality import (
    QualityModel,
    score_quality,
    url_folder,
    url_host,
    with_site_posteriors,
)
from starcast.llm.queries import document_quality
from starcast.llm.tables import SCHEMAS, read_table
from starcast.runtime import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    with_conflicting_columns,
    write_data_folder,
)


def compute_site_posteriors(spark, scores_by_site: dict[tuple, list[float]]) -> dict:
    """Add a neutral document (text score 0.5) to each site and return its scored row by site."""
    rows = [
        (*site, score)
        for site, scores in scores_by_site.items()
        for score in [*scores, 0.5]
    ]
    scored_df = create_small_dataframe(
        spark, rows, "host string, path string, text_score double"
    )
    neutral_rows = with_site_posteriors(scored_df).filter("text_score = 0.5").collect()
    return {(row.host, row.path): row for row in neutral_rows}


def test_held_out_accuracy(spark, medium_dir, tmp_path):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    data_dir = write_data_folder(
        tmp_path, documents=docs_df, labels=labels_df.filter("doc_id % 3 != 0")
    )
    results = collect_by_id(document_quality(spark, data_dir))
    held_out = labels_df.filter("doc_id % 3 = 0").collect()
    assert len(results) == docs_df.count()
    for quality in (0, 1):
        scores = [
            results[row.doc_id].score for row in held_out if row.quality == quality
        ]
        assert np.mean(np.round(scores) == quality) > 0.9
    assert (
        np.mean([results[r.doc_id].keep for r in held_out if r.quality and not r.toxic])
        > 0.95
    )
    toxic_scores, non_toxic_scores = (
        [results[r.doc_id].toxicity for r in held_out if r.toxic == t] for t in (1, 0)
    )
    assert np.mean(toxic_scores) > 2 * np.mean(non_toxic_scores)


def test_site_priors_adjust_scores_with_shrinkage_for_sparse_sites(spark, no_broadcast):
    good = [0.95] * 9 + [0.05]
    bad = [0.05] * 9 + [0.95]
    hosts = {
        "good": good,
        "fine": good,
        "neat": good,
        "bad": bad,
        "poor": bad,
        "vile": bad,
    }
    sites = {
        (host, path): scores * 10 for host, scores in hosts.items() for path in "abc"
    }
    sites |= {
        ("good", "forum"): bad * 5,
        ("bad", "essays"): good * 5,
        ("good", "new"): [],
    }
    sites |= {("tiny", "a"): [0.05], ("single", "a"): [], (None, "a"): [0.05, 0.95]}
    posteriors = compute_site_posteriors(spark, sites)
    score = {site: row.score for site, row in posteriors.items()}
    assert score["bad", "a"] < 0.2 < score["tiny", "a"] < 0.5 < 0.8 < score["good", "a"]
    assert (
        score["good", "forum"] < 0.3 and 0.6 < score["good", "new"] < score["good", "a"]
    )
    assert score["single", "a"] == pytest.approx(0.5) == score[None, "a"]
    assert posteriors["bad", "a"].host_rate < posteriors["tiny", "a"].host_rate < 0.5


def test_site_differences_within_sampling_noise_do_not_affect_scores(spark):
    sites = {(f"host {i}", "a"): [0.9] * (10 + i % 2) + [0.1] * 10 for i in range(20)}
    assert all(
        row.score == pytest.approx(0.5)
        for row in compute_site_posteriors(spark, sites).values()
    )


def test_shrinkage_matches_method_of_moments(spark):
    scores = np.random.default_rng(6).beta(np.arange(1, 7)[:, None], 3, (6, 9))
    posteriors = compute_site_posteriors(
        spark,
        {(str(i), ""): host_scores.tolist() for i, host_scores in enumerate(scores)},
    )
    scores = np.column_stack([scores, np.full(6, 0.5)])
    within_variance = scores.var(axis=1, ddof=1).mean()
    prior_strength = within_variance / (
        scores.mean(axis=1).var(ddof=1) - within_variance / 10
    )
    expected = (prior_strength * scores.mean() + scores.sum(axis=1)) / (
        prior_strength + 10
    )
    assert [posteriors[str(i), ""].host_rate for i in range(6)] == pytest.approx(
        expected
    )


def test_extracts_host_and_folder_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/a/1?x=/y/",
        "http://m.example.org/page",
        "no url",
        None,
    ]
    url_parts_df = make_documents(spark, urls).select(
        "doc_id", url_host("text"), url_folder("text")
    )
    expected_valid = [(0, "example.org", "en"), (1, "m.example.org", "")]
    assert collect_sorted_rows(url_parts_df) == [
        *expected_valid,
        (2, None, None),
        (3, None, None),
    ]


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = make_edge_case_documents(spark)
    labels = [
        (0, 0, None),
        (8, 1, 0),
        (100, 1, 0),
        (100, 0, 1),
        (None, 1, 1),
        (9, None, None),
    ]
    model = QualityModel.fit(
        docs_df,
        with_conflicting_columns(
            create_small_dataframe(spark, labels, SCHEMAS["labels"])
        ),
    )
    scored_df = score_quality(docs_df, model, col("source"), col("lang"), threshold=0)
    assert collect_sorted_ids(
        scored_df.filter("score BETWEEN 0 AND 1 AND keep IS NOT NULL")
    ) == collect_sorted_ids(docs_df)
    assert scored_df.filter("keep AND doc_id < 3").count() == 0


def test_handles_empty_labels_and_empty_input(spark):
    docs_df = make_documents(spark, ["Some text."])
    site_col = col("source")
    model = QualityModel.fit(
        docs_df, create_small_dataframe(spark, [], SCHEMAS["labels"])
    )
    assert score_quality(docs_df, model, site_col, site_col).first().keep
    assert (
        score_quality(make_documents(spark, []), model, site_col, site_col).collect()
        == []
    )
