"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

Each source gets a word budget proportional to its weight. A source that would exceed the epoch
limit is capped, and its excess is redistributed by weight until no source is above its cap. All
documents of a source are then repeated once per full epoch, and a seeded sample of them covers the
fractional epoch.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starcast.operators.joins import Dimension, attach
from starcast.runtime import materialize, stored

_WORD = r"[^\x20\x09-\x0D]+"

# Documents are ordered by a seeded hash. Its leading bits split a source into buckets, so only the
# bucket in which the fractional epoch ends has to be sorted.
_HASH_BITS = 62
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, up to `max_epochs` per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("bigint")


def _rank_sources(docs: DataFrame) -> DataFrame:
    """Return each distinct `source` with its zero-based `rank`, in code point order, nulls last.

    Each range partition is numbered independently, then offset by the preceding partitions' sizes.
    """
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    # Range partition boundaries are sampled, so store the numbering to keep it stable on retries.
    numbered = stored(
        ordered.selectExpr(
            "source", "spark_partition_id() part", "monotonically_increasing_id() n"
        )
    )
    partitions = numbered.groupBy("part").agg(
        count("*").alias("sources"), F.min("n").alias("first")
    )
    partitions = sorted(partitions.collect())
    starts = accumulate((row.sources for row in partitions), initial=0)
    offsets = {row.part: start - row.first for row, start in zip(partitions, starts)}
    offset = from_json(lit(json.dumps(offsets)), "map<string, bigint>")[
        expr("string(part)")
    ]
    return numbered.select("source", (col("n") + offset).alias("rank"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    weight = lit([float(value) for value in cycle])[col("rank") % len(cycle)]
    return _rank_sources(docs).select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _sampling_hash(seed: int) -> Column:
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(row_hash, 64 - _HASH_BITS).alias("draw")


def _water_fill(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's `target` word count, iteratively raising the words per unit of weight."""
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        totals = sources.agg(
            count_if(is_capped).alias("clamped"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0.0)).alias("placed"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped <= num_capped or not totals.open_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (
            settings.share * totals.words - totals.placed
        ) / totals.open_weight
        num_capped = totals.clamped


def _preceding_word_count(order_by: str) -> Column:
    return F.sum("size").over(Window.partitionBy("key").orderBy(order_by)) - col("size")


def _compute_cutoffs(
    sizes: DataFrame, buckets: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Compute each source's hash `cutoff` for its fractional epoch.

    The total word count of the documents below the cutoff is as close as possible to `rest`.
    """
    boundary_buckets = (
        buckets.join(quotas.select("key", "rest"), "key")
        .withColumn("missing", col("rest") - _preceding_word_count("slice"))
        .filter("missing >= 0 AND missing < size")
        .select("key", "slice", "missing")
    )
    joined = attach(
        sizes.drop("doc_id"), Dimension.computed(boundary_buckets, "key", "slice")
    )
    fits_quota = _preceding_word_count("draw") + col("size") / 2 <= col("missing")
    return (
        joined.filter("missing IS NOT NULL")
        .groupBy("key", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("beyond", when(fits_quota, col("draw") + 1))
        .groupBy("key")
        .agg(coalesce(F.max("beyond"), F.min("draw")).alias("cutoff"))
    )


def _repeat_count(has_words: Column) -> Column:
    extra = when(col("draw") < col("cutoff"), 1).otherwise(0)
    return when(has_words, col("epochs") + extra).otherwise(0)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`."""

    docs: DataFrame
    sizes: DataFrame
    quotas: Dimension
    seed: int

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` words and `repeats` per row."""
        repeats = _repeat_count(col("size") > 0)
        sampled_words = (repeats * col("size")).alias("taken")
        return attach(self.sizes, self.quotas).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            repeats.alias("repeats"),
        )

    def sample(self) -> DataFrame:
        """Repeat each row as planned, numbering copies from 0 in `epoch` (replaced if present)."""
        rows = self.docs.select(
            struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        repeats = _repeat_count(col("row.text").rlike(_WORD)).cast("int")
        epochs = posexplode(array_repeat(lit(0), repeats))
        numbered = col("row").withField("epoch", col("pos")).alias("row")
        return (
            attach(rows, self.quotas)
            .select("row", epochs)
            .select(numbered)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents by `source`, given a table of `source` and `weight`.

    Each source ends up within half a document of its target, and the sample does not depend on
    row order or partitioning. Null is treated as a separate source. Sources without a positive
    weight are excluded, and multiple weights for one source are summed. If the caps make the word
    budget unreachable, every weighted source is sampled up to its cap. Null texts and texts without
    words are never sampled. Duplicate rows are counted separately and selected together. Empty
    input produces an empty mix.
    """
    size = word_count("text").alias("size")
    sizes = stored(
        docs.select("doc_id", _source_key(), size, _sampling_hash(settings.seed))
    )
    sizes = sizes.withColumn("slice", shiftright("draw", _HASH_BITS - _BUCKET_BITS))
    buckets = materialize(
        sizes.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").select(
        _source_key(), "weight"
    )
    sources = (
        buckets.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy("key").agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        .fillna(0, "weight")
    )
    quotas = (
        _water_fill(materialize(sources), settings)
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    planned = quotas.join(_compute_cutoffs(sizes, buckets, quotas), "key", "left").drop(
        "rest", "weight"
    )
    return MixPlan(docs, sizes, Dimension.computed(planned, "key"), settings.seed)
