"""Document quality scoring with hierarchical empirical Bayes over hosts and paths.

A classifier predicts the probability that each document is high quality from its text alone. These
scores are aggregated into a posterior rate per host, shrunk towards the corpus mean, and per path,
shrunk towards its host. The shrinkage strength is estimated from the variance between sites. The
path rate then replaces the corpus mean as the prior for each document under that path.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from starcast.functions.planning import evaluate_once
from starcast.llm.arrays import counts_to_offsets, segment_sums, unique_counts
from starcast.llm.batches import concat_utf8, iter_text_chunks, make_text_udf
from starcast.llm.logistic import (
    FitSettings,
    Logistic,
    Sample,
    SparseRows,
    draw_stratified_sample,
    softmax,
    sampling_key_columns,
)
from starcast.llm.toxicity import ToxicityModel
from starcast.llm.word_features import (
    NUM_WORD_FEATURES,
    select_informative_features,
    text_offsets,
    word_keys,
)
from starcast.llm.words import Words
from starcast.operators.joins import Dimension, attach
from starcast.runtime import materialize, stored

CLASSIFIER_SETTINGS = FitSettings(epochs=6, rate=0.5, smoothing=1.0, l1=0.5, l2=0.1)

_STEM_BYTES = 6

# Each text statistic lies in [0, 1] and is encoded as one binary feature per threshold it reaches.
_NUM_TEXT_STATS = 8
_STAT_THRESHOLDS = np.linspace(0, 1, 16, endpoint=False)
_NUM_FEATURES = NUM_WORD_FEATURES + _NUM_TEXT_STATS * len(_STAT_THRESHOLDS)

# Byte lookup tables for symbols that are rare in prose, uppercase letters, and digits.
_BYTE_CLASS_TABLES = [
    bytes(byte in chars.encode() for byte in range(256))
    for chars in ("!#$%&*+<=>@[\\]^_`{|}~", string.ascii_uppercase, string.digits)
]

# Minimum G statistic against the label for a word to be selected; rarely reached by chance.
_MIN_G_STATISTIC = 20.0

# Prior pseudo-counts for the bad and good labels.
_PRIOR_LABELS = (1, 2)

_MIN_PROBABILITY = 1e-6
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9

# Maximum variance of a probability, used as the fallback when no path has two documents.
_MAX_NOISE = 0.25


def _compute_text_stats(texts: pa.Array, words: Words, keys: np.ndarray) -> np.ndarray:
    """Compute byte class ratios, length, mean word length and repetition statistics per text."""
    text_bytes, byte_offsets = concat_utf8(texts)
    unique_keys, key_counts = unique_counts(keys)
    offsets = text_offsets(unique_keys, len(texts))
    n_words = np.maximum(words.counts, 1)

    def sqrt_byte_ratio(class_table: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(text_bytes.translate(class_table), bool)
        )
        return np.sqrt(
            np.diff(np.searchsorted(positions, byte_offsets)) / np.diff(byte_offsets)
        )

    stats = [
        *map(sqrt_byte_ratio, _BYTE_CLASS_TABLES),
        np.log(n_words) / math.log(100_000),
        segment_sums(np.diff(words.edges)[::2], words.offsets) / n_words / 16,
        np.diff(offsets) / n_words,
        np.sqrt(segment_sums(key_counts * (key_counts - 1), offsets)) / n_words,
        np.sqrt(segment_sums(np.diff(keys, prepend=-1) == 0, words.offsets) / n_words),
    ]
    return np.column_stack(stats)


def _extract_features(texts: pa.Array, words: Words) -> SparseRows:
    """Build binary features from each text's words, word stems and thresholded statistics."""
    keys = word_keys(words)
    unique_keys, _ = unique_counts(
        np.concatenate([keys, word_keys(words.stems(_STEM_BYTES))])
    )
    offsets = text_offsets(unique_keys, len(texts))
    meets_threshold = (
        _compute_text_stats(texts, words, keys)[:, :, None] >= _STAT_THRESHOLDS
    )
    row_ids, bins = np.nonzero(meets_threshold.reshape(len(texts), -1))
    features = np.insert(
        unique_keys % NUM_WORD_FEATURES, offsets[row_ids + 1], NUM_WORD_FEATURES + bins
    )
    offsets = offsets + counts_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return SparseRows(
        offsets, features.astype(np.int32), np.ones(len(features), np.float32)
    )


@dataclass(frozen=True)
class _TextClassifier:
    """A text quality classifier with a logit shift that corrects for class-balanced sampling."""

    classifier: Logistic
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, settings: FitSettings) -> "_TextClassifier":
        classes = np.array(sample.classes, int)
        targets = classes[sample.targets]
        rows = SparseRows.stack(
            [
                _extract_features(chunk, Words.of(chunk))
                for chunk in iter_text_chunks(sample.texts)
            ]
        )
        rows = select_informative_features(rows, targets, _MIN_G_STATISTIC)
        classifier = Logistic.fit(rows, targets, _NUM_FEATURES, 2, settings)
        label_counts = np.bincount(classes, sample.class_rows, 2) + _PRIOR_LABELS
        return cls(
            classifier, np.log(label_counts / (np.bincount(targets, minlength=2) + 1))
        )

    def chance(self, rows: SparseRows) -> np.ndarray:
        probs = softmax(self.classifier.logits(rows) + self.shift)[:, 1]
        return np.clip(probs, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


@dataclass(frozen=True)
class QualityModel:
    """Quality and toxicity classifiers that score a document from its text alone."""

    good: _TextClassifier
    toxic: ToxicityModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: FitSettings = CLASSIFIER_SETTINGS,
    ) -> "QualityModel":
        """Train on a bounded sample of the documents that have a `quality` or `toxic` label.

        Null labels and ids are skipped, and conflicting labels resolve to the worse one. With no
        labels, the model predicts that every document is more likely good than bad, and non-toxic.
        """
        resolved_labels = labels.groupBy("doc_id").agg(
            (F.min("quality") > 0).alias("good"), (F.max("toxic") > 0).alias("toxic")
        )
        sampling_keys = stored(docs.select("doc_id", *sampling_key_columns()))
        labelled = attach(sampling_keys, Dimension.computed(resolved_labels, "doc_id"))
        labelled = stored(labelled.dropna(how="all", subset=["good", "toxic"]))
        quality_sample, toxicity_sample = (
            draw_stratified_sample(
                docs, labelled.withColumnRenamed(label_col, "label"), settings
            )
            for label_col in ("good", "toxic")
        )
        return cls(
            _TextClassifier.fit(quality_sample, settings),
            ToxicityModel.fit(toxicity_sample),
        )

    def _judge(self, texts: pa.Array) -> dict:
        words = Words.of(texts)
        text_score = self.good.chance(_extract_features(texts, words))
        return {"text_score": text_score, "toxicity": self.toxic.chance(words)}

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the quality (`text_score`) and `toxicity` probabilities of a text."""
        return make_text_udf(self._judge, "text_score double, toxicity double")(text)


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if parsing fails."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_folder(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _aggregate_groups(group_stats: DataFrame, *keys: str) -> DataFrame:
    """Roll up per-group document counts (`docs`) and score sums (`total`) by `keys`."""
    return group_stats.groupBy(*keys).agg(
        F.sum("docs").alias("docs"),
        F.sum("total").alias("total"),
        count("*").alias("groups"),
        expr("sum(total * total / docs) AS explained"),
        expr("sum(docs * docs) AS crowding"),
    )


def _prior_strength(parent_stats: DataFrame, within_var: float) -> float:
    """Estimate the weight, in documents, of a parent's rate as the prior for its child groups.

    This is the ratio of the within-group variance to the variance between the groups' true rates,
    estimated by the method of moments (Bühlmann and Straub, 1970).
    """
    between_ss, dof, weight = parent_stats.selectExpr(
        "sum(explained - total * total / docs)",
        "sum(groups - 1)",
        "sum(docs - crowding / docs)",
    ).first()
    between_var = (between_ss - dof * within_var) / weight if dof and weight else 0
    return (
        min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
        if between_var > 0
        else _MAX_STRENGTH
    )


def _shrink_to_prior(
    prior: Column, strength: Column | float, sum_expr: str, count_expr: str
) -> Column:
    return (prior * strength + expr(sum_expr)) / (strength + expr(count_expr))


def _effective_sample_size(n_docs: Column, strength: float) -> Column:
    """Return the effective sample size of `n_docs` documents one level up or down the hierarchy."""
    return n_docs * strength / (n_docs + strength)


def _odds(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY))
    return clipped / (1 - clipped)


def with_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Add `host_rate`, `path_rate` and `score` to stored rows of `host`, `path` and `text_score`.

    To avoid double counting, a path's prior excludes its own documents, and a document's prior
    excludes the document itself. Rows with a null host or path use the corpus mean as their prior.
    """
    path_stats = materialize(
        predictions.groupBy("host", "path").agg(
            count("*").cast("double").alias("docs"),
            F.sum("text_score").alias("total"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    mean, within_var = path_stats.selectExpr(
        "coalesce(sum(total) / sum(docs), 0.5D)",
        f"coalesce(try_divide(sum(squares - total * total / docs), sum(docs - 1)), {_MAX_NOISE}D)",
    ).first()
    mean = lit(mean)
    path_stats = path_stats.dropna().drop("squares")
    path_strength = _prior_strength(_aggregate_groups(path_stats, "host"), within_var)
    path_stats = path_stats.withColumn(
        "say", _effective_sample_size(col("docs"), path_strength)
    )
    path_stats = path_stats.withColumn("vote", expr("say * total / docs"))
    host_stats = materialize(
        _aggregate_groups(
            path_stats.selectExpr("host", "say AS docs", "vote AS total"), "host"
        )
    )
    host_strength = _prior_strength(_aggregate_groups(host_stats), within_var)

    host_sums = host_stats.selectExpr("host", "docs AS host_say", "total AS host_vote")
    site_stats = attach(path_stats, Dimension.stored(host_sums, "host"))
    host_rate = _shrink_to_prior(mean, host_strength, "host_vote", "host_say")
    path_prior = _shrink_to_prior(
        mean, host_strength, "host_vote - vote", "host_say - say"
    )
    strength = _effective_sample_size(
        host_strength + expr("host_say - say"), path_strength
    )
    path_rate = _shrink_to_prior(path_prior, strength, "total", "docs")
    doc_prior = _shrink_to_prior(path_prior, strength, "total - text_score", "docs - 1")
    odds = _odds(col("text_score")) * _odds(coalesce(doc_prior, mean)) / _odds(mean)
    return attach(predictions, Dimension.computed(site_stats, "host", "path")).select(
        *predictions.columns,
        coalesce(host_rate, mean).alias("host_rate"),
        coalesce(path_rate, mean).alias("path_rate"),
        (odds / (1 + odds)).alias("score"),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `keep`, `score`, `text_score`, `host_rate`, `path_rate` and `toxicity`.

    `score` is the posterior probability that the document is high quality. `keep` is true if
    `score` is at least `threshold`, `toxicity` is at most 0.5, and the text is not null or blank.
    A row with a null host belongs to no site, and a null path is treated as empty. Duplicate rows
    and rows with null ids are scored and counted like any other row.
    """
    predictions = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        col("text").rlike(r"\S").eqNullSafe(True).alias("has_text"),
        evaluate_once(model.judge("text")).alias("found"),
    )
    scored = with_site_posteriors(
        stored(predictions.select("*", "found.*").drop("found"))
    )
    keep = col("has_text") & (col("score") >= threshold) & (col("toxicity") <= 0.5)
    return scored.select(
        "doc_id",
        keep.alias("keep"),
        "score",
        "text_score",
        "host_rate",
        "path_rate",
        "toxicity",
    )
