"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The classifier is trained on a bounded
sample of them, and inference runs within tasks without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from starcast.llm.arrays import segment_sums, unique_counts
from starcast.llm.batches import (
    document_frequencies,
    iter_text_chunks,
    report,
    make_text_udf,
)
from starcast.llm.logistic import (
    FitSettings,
    Logistic,
    SparseRows,
    draw_stratified_sample,
    softmax,
    sampling_key_columns,
)
from starcast.runtime import stored

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_NGRAM_SIZE = 3

# A feature index and its text's index within a chunk are packed into 32 bits.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS

# Translation table that maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of lowercased code points in each text."""
    padding = " " * (_MAX_NGRAM_SIZE - 1)
    lowercased = pc.utf8_lower(texts).to_pylist()
    joined = (
        padding.join(["", *lowercased, ""]).encode().translate(_LETTERS_ONLY).decode()
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(
        text_keys[:-1], [len(padding) + len(text) for text in lowercased]
    )

    keys = np.empty((_MAX_NGRAM_SIZE, len(key_prefixes)), np.uint32)
    hashes = np.uint32(1)
    for order in range(_MAX_NGRAM_SIZE):
        hashes = (hashes + code_points[order : order + len(key_prefixes)]) * np.uint32(
            0x9E3779B1
        )
        np.bitwise_or(key_prefixes, hashes >> (32 - _FEATURE_BITS), out=keys[order])
    ngram_keys, counts = unique_counts(keys.ravel())
    features = (ngram_keys & (_NUM_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(ngram_keys, text_keys), features, counts.astype(np.float32)
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(segment_sums(values**2, offsets))
    return SparseRows(offsets, features, values / np.repeat(norms, np.diff(offsets)))


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated language classifier with its language labels and per-feature IDF weights."""

    languages: list[str]
    idf: np.ndarray
    classifier: Logistic

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: FitSettings = FitSettings()
    ) -> "LanguageModel":
        """Train on the `text` and `lang` columns, skipping null labels and texts with no letters.

        Each language gets an equal sampling quota, and duplicate rows are sampled at most once.
        If there are no valid training rows, the model always predicts `und`.
        """
        valid_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(_LETTER))
        valid_df = valid_df.select(col("lang").alias("label"), "text")
        doc_freqs, num_docs = document_frequencies(
            valid_df, lambda texts: _count_ngrams(texts).features, _NUM_FEATURES
        )
        idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)
        sample = draw_stratified_sample(
            valid_df,
            stored(valid_df.select("label", *sampling_key_columns())),
            settings,
        )
        languages = sample.classes or [UNDETERMINED]
        features = SparseRows.stack(
            [_tf_idf(chunk, idf) for chunk in iter_text_chunks(sample.texts)]
        )
        classifier = Logistic.fit(
            features, sample.targets, _NUM_FEATURES, len(languages), settings
        )
        return cls(languages, idf, classifier)

    def _predict(self, texts: pa.Array) -> dict:
        probs = softmax(self.classifier.logits(_tf_idf(texts, self.idf)))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(False)
        labels = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return {
            "lang_pred": labels,
            "score": probs.max(axis=1) * (labels != UNDETERMINED),
        }

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and its probability `score`, using only the full text."""
        return make_text_udf(self._predict, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, including duplicates and null IDs.

    Null texts and texts with no letters are labelled `und` with score 0. Ties go to the language
    label that sorts first by code point.
    """
    return report(docs, model.predict("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted`, preserving all columns.

    `wanted` defaults to all languages the model was trained on. Rows with an undetermined language
    or a score below `min_score` are dropped.
    """
    prediction = model.predict("text")
    allowed_languages = set(model.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
