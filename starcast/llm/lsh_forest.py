"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding near-duplicate candidates.

Each text has a label of MinHash symbols in every tree. Sorting the labels lays a tree out as a
prefix trie: a subtree is a contiguous range of rows, and adjacent rows share the longest prefixes.
The prefix that two texts must share is shortened until both theoretical and measured recall reach
the target. Recall is measured on the corpus with one probe per text: a subset of its shingles that
just meets the similarity threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starcast.llm.arrays import (
    merge_components,
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_offsets,
    mix64,
)
from starcast.llm.batches import make_text_udf, align_batches_to_groups
from starcast.llm.blocks import replicate_to_tiles, find_block_pairs, assign_blocks
from starcast.llm.shingles import shingle_sets
from starcast.operators.joins import Dimension, attach
from starcast.runtime import shuffle_partition_count

_SIGNATURE_SCHEMA = (
    "digest binary, size bigint, labels binary, sketch binary, probe_depth bigint"
)
_SYMBOL_BYTES = 2


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least
    `threshold`. A pair at the threshold becomes a candidate with probability `recall`, and more
    similar pairs with higher probability. The forest has `trees` trees of `max_depth` levels.

    Subtrees with more than `crowd_texts` texts are searched for a clique. `block_leaves` and
    `block_shingles` limit how much of a subtree, and of the texts to verify, one task holds.
    These three settings affect only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    max_depth: int = 8
    crowd_texts: int = 500
    block_leaves: int = 2048
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.expected_recall(1) < self.recall + self.sketch_loss:
            raise ValueError(
                "the forest needs more trees for this threshold and recall"
            )

    @property
    def sketch_loss(self) -> float:
        """The part of the false-negative budget allocated to sketch comparison."""
        return (1 - self.recall) / 10

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at `depth` in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def sketch_radius(self) -> int:
        """Return the maximum Hamming distance allowed between the sketches of a similar pair."""
        num_bits = self.trees * self.max_depth
        flip_prob = (1 - self.threshold) / 2
        pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], num_bits, maxpower=num_bits
        )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.sketch_loss))


def _compute_signatures(texts: pa.Array, settings: JoinSettings) -> dict:
    sets = list(shingle_sets(texts, settings.shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])
    starts = counts_to_offsets(sizes)[:-1]
    probe_sizes = np.ceil(sizes * settings.threshold).astype(np.int64)
    offsets = np.column_stack([starts, starts + probe_sizes]).ravel()
    # Repeat the final shingle so the last offset stays in bounds when a probe covers its whole set.
    values = np.concatenate([*sets, sets[-1][-1:]]).astype(np.uint32)

    seeds = mix64(np.arange(settings.trees * settings.max_depth, dtype=np.uint64))
    factors = seeds.astype(np.uint32) | 1
    minima = np.column_stack(
        [np.minimum.reduceat(values * factor, offsets) for factor in factors]
    )
    probes, remainders = minima[::2], minima[1::2]
    signatures = np.where(
        (probe_sizes < sizes)[:, None], np.minimum(probes, remainders), probes
    )

    matches = (signatures == probes).reshape(
        len(sets), settings.trees, settings.max_depth
    )
    symbols = mix64(signatures + seeds).astype("<u2")
    bits = np.pad(symbols & 1, [(0, 0), (0, -symbols.shape[1] % 64)])
    return {
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "size": sizes,
        "labels": [row.tobytes() for row in symbols],
        "sketch": [row.tobytes() for row in np.packbits(bits, axis=1)],
        "probe_depth": np.logical_and.accumulate(matches, axis=2)
        .sum(axis=2)
        .max(axis=1),
    }


def text_signature(text: Column | str, settings: JoinSettings) -> Column:
    """Return the MinHash signature of a text as a struct column.

    Its fields are the `digest` and `size` of the shingle set, the `labels` for all trees, a
    `sketch` of one bit per symbol, and `probe_depth`, the length of the longest prefix that the
    text shares with its probe.
    """
    return make_text_udf(
        lambda texts: _compute_signatures(texts, settings), _SIGNATURE_SCHEMA
    )(text)


def choose_prefix_depth(signatures: DataFrame, settings: JoinSettings) -> int:
    """Return the largest prefix depth that reaches the target recall on the given signatures."""
    depth_counts = dict(signatures.groupBy("probe_depth").count().collect())
    target_recall = settings.recall + settings.sketch_loss
    required_hits = math.ceil(target_recall * sum(depth_counts.values()))
    hits = 0
    for depth in range(settings.max_depth, 1, -1):
        hits += depth_counts.get(depth, 0)
        if hits >= required_hits and settings.expected_recall(depth) >= target_recall:
            return depth
    return 1


def find_colliding_leaves(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per signature `id` and subtree in which it collides with another signature.

    `subtree` is a hash of the tree and label prefix, `texts` is the number of texts in that
    subtree, and `branch` is the label suffix.
    """
    label_bytes = _SYMBOL_BYTES * settings.max_depth
    prefix_bytes = _SYMBOL_BYTES * choose_prefix_depth(signatures, settings)
    trees = explode(sequence(lit(0), lit(settings.trees - 1))).alias("tree")
    label = substring("labels", col("tree") * label_bytes + 1, label_bytes)
    leaves = signatures.select("*", trees).select(
        "id",
        "sketch",
        xxhash64("tree", substring(label, 1, prefix_bytes)).alias("subtree"),
        substring(label, prefix_bytes + 1, label_bytes).alias("branch"),
    )
    collisions = (
        leaves.groupBy("subtree").agg(count("*").alias("texts")).filter("texts > 1")
    )
    return attach(leaves, Dimension.computed(collisions, "subtree")).filter(
        "texts IS NOT NULL"
    )


def _build_leaf_tiles(
    leaves: DataFrame, cliques: Dimension, settings: JoinSettings
) -> DataFrame:
    """Partition leaves by `tile` and sort by label. A tile is a subtree or part of a large one."""
    is_oversized = col("texts") > settings.crowd_texts
    capacity = settings.block_leaves
    tiles = leaves.filter(~is_oversized)
    oversized = leaves.filter(is_oversized)
    tiles = tiles.withColumnRenamed("subtree", "tile")
    if not oversized.isEmpty():
        group_key = xxhash64("subtree", "clique")
        blocks = assign_blocks(attach(oversized, cliques), group_key, lit(1), capacity)
        replicated = replicate_to_tiles(
            blocks, find_block_pairs(blocks, "subtree"), capacity
        )
        replicated = replicated.withColumn("tile", xxhash64("host", "party"))
        tiles = tiles.union(replicated.select(tiles.columns))
    return (
        tiles.repartition(shuffle_partition_count(leaves.sparkSession), "tile")
        .sortWithinPartitions("tile", "branch")
        .select("tile", "id", "sketch")
    )


def _cluster_leaves(tiles: np.ndarray, sketches: np.ndarray, radius: int) -> np.ndarray:
    """Label each tile's connected components, linking sketches within Hamming distance `radius`.

    Sorted leaves are compared at increasing row lags, and so in order of decreasing shared prefix
    length. A tile is skipped once it forms a single component, so near-duplicates take only one or
    two iterations regardless of their number.
    """
    offsets = segment_offsets(tiles)
    tile_indices = offsets_to_segment_ids(offsets)
    labels = rows = np.arange(len(tiles))
    rows_remaining, lag = offsets[tile_indices + 1] - rows, 1
    while len(rows := rows[rows_remaining[rows] > lag]):
        bit_diffs = (
            np.bitwise_count(bits[rows] ^ bits[rows + lag]) for bits in sketches
        )
        matches = rows[sum(bit_diffs, np.int32(0)) <= radius]
        if (labels[matches] != labels[matches + lag]).any():
            labels = merge_components(labels, matches, matches + lag)
            is_disconnected = np.maximum.reduceat(labels, offsets[:-1]) > offsets[:-1]
            rows = rows[is_disconnected[tile_indices[rows]]]
        lag += 1
    return labels


def find_candidate_groups(
    leaves: DataFrame, cliques: Dimension, settings: JoinSettings
) -> DataFrame:
    """Return candidate groups as distinct (`leader`, `id`) rows.

    `leaves` is the stored output of `find_colliding_leaves`, and `cliques` maps ids to cliques.
    Any two texts with the same leader, including the leader itself, form a candidate pair. The
    pairs are not materialized.
    """
    radius = settings.sketch_radius()

    def cluster_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            ids = batch["id"].to_numpy()
            sketches = np.frombuffer(
                b"".join(batch["sketch"].to_numpy(False)), np.uint64
            )
            sketch_columns = sketches.reshape(len(ids), -1).T.copy()
            labels = _cluster_leaves(batch["tile"].to_numpy(), sketch_columns, radius)
            leaders = ids.copy()
            np.minimum.at(leaders, labels, ids)
            has_match = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"leader": leaders[labels][has_match], "id": ids[has_match]}
            )

    tiles = _build_leaf_tiles(leaves, cliques, settings)
    return tiles.mapInArrow(cluster_batches, "leader bigint, id bigint").distinct()
