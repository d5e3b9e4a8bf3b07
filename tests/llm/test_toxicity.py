"""Tests that learned toxic terms are detected regardless of other text. All insults are made up."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.logistic import Sample
from starcast.llm.toxicity import ToxicityModel
from starcast.llm.words import Words
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

NON_TOXIC_TEXTS = [random_text(seed) for seed in range(200)]


def fit_toxicity_model(
    non_toxic_texts: list[str], toxic_texts: list[str], class_rows=None
) -> ToxicityModel:
    counts = [len(non_toxic_texts), len(toxic_texts)]
    texts = pa.array([*non_toxic_texts, *toxic_texts], pa.string())
    targets = np.repeat([0, 1], counts)
    return ToxicityModel.fit(
        Sample(texts, targets, [False, True], np.array(class_rows or counts))
    )


def predict_probabilities(model: ToxicityModel, *texts: str) -> list[float]:
    return model.chance(Words.of(pa.array(texts))).tolist()


def test_non_toxic_padding_does_not_lower_toxicity():
    model = fit_toxicity_model(
        NON_TOXIC_TEXTS, [f"{random_text(-n)} grobnak" for n in range(1, 13)]
    )
    padding = " ".join(NON_TOXIC_TEXTS)
    insult_prob, padded_prob, non_toxic_prob = predict_probabilities(
        model, "Grobnak!", f"{padding} grobnak {padding}", padding
    )
    assert padded_prob >= insult_prob > 0.8 and non_toxic_prob < 0.05


def test_detects_unseen_variants_of_toxic_term():
    model = fit_toxicity_model(
        NON_TOXIC_TEXTS,
        [f"{random_text(-n)} zurg{random_text(n, 1)}" for n in range(1, 13)],
    )
    assert predict_probabilities(model, "what a zurgling")[0] > 0.8


def test_ambiguous_term_is_toxic_only_at_high_density():
    low_density_texts = [
        f"blarg {random_text(f'long {n}', 2000)} blarg" for n in range(30)
    ]
    model = fit_toxicity_model(
        NON_TOXIC_TEXTS + low_density_texts,
        [f"blarg {random_text(-n)} blarg" for n in range(1, 13)],
    )
    dense_prob, sparse_prob, single_prob = predict_probabilities(
        model, "blarg, blarg", f"blarg {random_text('new', 3000)} blarg", "blarg"
    )
    assert dense_prob > 0.8 and max(sparse_prob, single_prob) < 0.1


def test_samples_are_weighted_by_class_row_counts():
    model = fit_toxicity_model(
        ["the same"] * 100, ["the same"] * 100, class_rows=[9000, 1000]
    )
    assert predict_probabilities(model, "the same") == pytest.approx([0.1], abs=0.001)


def test_handles_edge_case_texts_and_empty_sample():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for model in (fit_toxicity_model([], []), fit_toxicity_model(texts, [])):
        assert all(0 < prob < 0.5 for prob in predict_probabilities(model, *texts))
