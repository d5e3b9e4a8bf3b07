"""Test language identification for held-out accuracy, calibration, and data leakage."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, expr

from starcast.llm.language import LanguageModel, identify_languages, filter_by_language
from starcast.llm.logistic import (
    FitSettings,
    fit_temperature,
    draw_stratified_sample,
    softmax,
    sampling_key_columns,
)
from starcast.llm.queries import document_languages
from starcast.llm.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
    write_data_folder,
)


@pytest.fixture(scope="module")
def model(spark, small_dir) -> LanguageModel:
    return LanguageModel.fit(read_table(spark, small_dir, "documents"))


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    ground_truth = collect_by_id(read_table(spark, medium_dir, "documents"))
    predictions = document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == ground_truth[row.doc_id].lang for row in held_out]
    )
    assert (
        accuracy > 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03
    )


def test_predictions_are_independent_of_held_out_labels_sources_and_row_order(
    spark, small_dir, tmp_path
):
    corrupted_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'spoilt', lang)")
    docs = read_table(spark, small_dir, "documents").withColumns(
        {"lang": corrupted_lang, "source": corrupted_lang}
    )
    predictions_df = document_languages(
        spark, write_data_folder(tmp_path, documents=docs.repartition(3))
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        document_languages(spark, small_dir)
    )


def test_prediction_uses_full_text(spark, small_dir, model):
    grouped_df = (
        read_table(spark, small_dir, "documents")
        .groupBy("lang")
        .agg(collect_list("text"))
    )
    text_by_lang = {lang: " ".join(texts) for lang, texts in grouped_df.collect()}
    mixed_df = make_documents(spark, [text_by_lang["en"][:2000] + text_by_lang["de"]])
    assert identify_languages(mixed_df, model).first().lang_pred == "de"


def test_stronger_l1_penalty_increases_sparsity(spark, small_dir, model):
    sparse_model = LanguageModel.fit(
        read_table(spark, small_dir, "documents"), FitSettings(l1=0.3)
    )
    assert 1 < len(sparse_model.classifier.weights) < len(model.classifier.weights) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    targets = (softmax(logits).cumsum(axis=1) < rng.random((4000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.15)


def test_stratified_sample_is_bounded_deduplicated_and_keeps_rare_classes(spark):
    rows = [(i, random_text(i % 1000, 5), "common") for i in range(3000)] + [
        (0, "seldom", "rare")
    ]
    labelled_df = make_documents(spark, rows).withColumnRenamed("lang", "label")
    sampling_keys_df = labelled_df.select("label", *sampling_key_columns())
    sample = draw_stratified_sample(
        labelled_df, sampling_keys_df, FitSettings(max_examples=100)
    )
    assert 25 < len(sample.texts) == len(sample.texts.unique()) <= 100
    assert sample.targets.sum() == 1 and sample.class_rows.tolist() == [3000, 1]


def test_sample_respects_max_bytes_with_oversized_text(spark):
    short_rows = [(i, random_text(i, 5), "en") for i in range(300)]
    oversized_df = make_documents(
        spark, [random_text(i, 2000) for i in range(40)]
    ).select("text", *sampling_key_columns())
    lowest_key_text = oversized_df.orderBy("draw").first().text
    labelled_df = make_documents(
        spark, [*short_rows, (300, lowest_key_text, "en")]
    ).withColumnRenamed("lang", "label")
    sampling_keys_df = labelled_df.select("label", *sampling_key_columns())
    texts = draw_stratified_sample(
        labelled_df, sampling_keys_df, FitSettings(max_bytes=5000)
    ).texts.to_pylist()
    assert len(texts) > 20 and sum(len(text.encode()) for text in texts) <= 5000


def test_prediction_filtering_and_training_handle_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    for fitted_model in (model, LanguageModel.fit(docs)):
        predictions_df = identify_languages(docs, fitted_model)
        assert collect_sorted_ids(
            predictions_df.filter("score BETWEEN 0 AND 1")
        ) == collect_sorted_ids(docs)
        assert collect_sorted_ids(
            predictions_df.filter("lang_pred = 'und' AND score = 0")
        ) == [0, 1, 2, 3, None]
    docs_with_letters = docs.filter(
        "text IS NOT NULL AND (doc_id IS NULL OR doc_id > 3)"
    )
    assert collect_sorted_rows(
        filter_by_language(docs, model, min_score=0)
    ) == collect_sorted_rows(docs_with_letters)
    assert filter_by_language(docs, model, wanted=["never seen"]).count() == 0


def test_handles_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    model = LanguageModel.fit(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, ["text"]), model)
    ) == [(0, "und", 0.0)]
