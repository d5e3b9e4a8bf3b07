"""Toxicity classification with a noisy-OR model.

Features indicate whether a word or word prefix is present, repeated, or densely repeated. Each
feature has an independent probability of making a text toxic, so benign text around an insult never
outweighs it. The probabilities are fitted by expectation maximisation (EM), so a feature that only
co-occurs with stronger predictors is explained away.
"""

from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import offsets_to_segment_ids, segment_sums, unique_counts
from starcast.llm.batches import iter_text_chunks
from starcast.llm.logistic import Sample, SparseRows
from starcast.llm.word_features import (
    NUM_WORD_FEATURES,
    select_informative_features,
    text_offsets,
    word_keys,
)
from starcast.llm.words import Words

_STEM_BYTES = (4, 6)

# A repeated term is dense if it makes up at least this fraction of a text's words.
_DENSE_SHARE = 1 / 256

# XOR masks that derive a term's repeated and dense feature ids from its base feature id.
_REPEATED, _DENSE = 0x5555, 0xAAAA

# About one feature in 10,000 reaches this G statistic by chance.
_MIN_G_STATISTIC = 15.0

_FIT_STEPS = 50


def _extract_features(words: Words) -> SparseRows:
    """Build binary features for each text's present, repeated and dense words and prefixes."""
    lengths = np.diff(words.edges)[::2]
    stem_keys = (
        word_keys(words.stems(size), size)[lengths >= size] for size in _STEM_BYTES
    )
    present, counts = unique_counts(np.concatenate([word_keys(words), *stem_keys]))
    repeated = present[counts > 1]
    counts = counts[counts > 1]
    dense = repeated[
        counts >= _DENSE_SHARE * words.counts[repeated // NUM_WORD_FEATURES]
    ]
    keys, _ = unique_counts(
        np.concatenate([present, repeated ^ _REPEATED, dense ^ _DENSE])
    )
    features = (keys % NUM_WORD_FEATURES).astype(np.int32)
    return SparseRows(
        text_offsets(keys, len(words.counts)), features, np.ones(len(keys), "f4")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier.

    `log_harmless` holds each feature's log probability of not making a text toxic. `base_rate` is
    the probability that a text with no active features is toxic.
    """

    log_harmless: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, sample: Sample) -> "ToxicityModel":
        """Train on a sample with 0/1 labels, weighting each text by its inverse sampling rate.

        Each feature is smoothed with one extra non-toxic text, so no probability reaches 1. With
        an empty sample, the model never predicts a probability above 0.5.
        """
        targets = np.array(sample.classes, int)[sample.targets]
        sample_counts = np.bincount(sample.targets, minlength=len(sample.classes))
        weights = sample.class_rows[sample.targets] / sample_counts[sample.targets]
        rows = SparseRows.stack(
            [
                _extract_features(Words.of(chunk))
                for chunk in iter_text_chunks(sample.texts)
            ]
        )
        rows = select_informative_features(rows, targets, _MIN_G_STATISTIC)
        feature_ids, inverse = np.unique(rows.features, return_inverse=True)
        row_ids = offsets_to_segment_ids(rows.offsets)
        doc_freqs = np.bincount(inverse, weights[row_ids]) + weights[targets == 0].max(
            initial=1
        )

        probs = np.bincount(inverse, (weights * targets)[row_ids]) / doc_freqs / 2
        base_rate = 0.05
        for _ in range(_FIT_STEPS):
            nontoxic_probs = (1 - base_rate) * np.exp(
                segment_sums(np.log1p(-probs)[inverse], rows.offsets)
            )
            posterior_scale = weights * targets / (1 - nontoxic_probs)
            probs = probs * np.bincount(inverse, posterior_scale[row_ids]) / doc_freqs
            base_rate = (base_rate * posterior_scale.sum() + 1) / (weights.sum() + 3)
        log_harmless = np.zeros(NUM_WORD_FEATURES, np.float32)
        log_harmless[feature_ids] = np.log1p(-probs)
        return cls(log_harmless, float(base_rate))

    def chance(self, words: Words) -> np.ndarray:
        """Predict each text's probability of being toxic. Texts with no words get the base rate."""
        rows = _extract_features(words)
        log_probs = segment_sums(
            self.log_harmless[rows.features].astype(float), rows.offsets
        )
        return 1 - (1 - self.base_rate) * np.exp(log_probs)
