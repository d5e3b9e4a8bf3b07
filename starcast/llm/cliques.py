"""Linear-time detection of cliques of mutually similar texts in large near-duplicate clusters.

Take any centroid of `c` shingles. If each of two texts lacks `m` of them and has `e` others, with
(c - 2m) / (c + 2e) at or above the threshold, then their Jaccard similarity meets it too. All texts
that pass this test against one centroid therefore form a clique and need no pairwise comparison.
A poor centroid only affects performance: texts outside a clique are compared as usual.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starcast.llm.arrays import unique_counts
from starcast.llm.shingles import shingle_sets
from starcast.operators.joins import Dimension, attach
from starcast.operators.ordered import top_n_per_group

_CENTROID_SAMPLE_SIZE = 15


def find_cliques(clusters: DataFrame, shingle_size: int, threshold: float) -> DataFrame:
    """Return `id` and `clique` for the texts close to their cluster's centroid.

    `clusters` has columns `id`, `crowd` (the cluster id) and `text`. A centroid is the shingles in
    a majority of a cluster's sampled texts. Clusters with identical centroids share one clique.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        sets = list(shingle_sets(sample["text"].combine_chunks(), shingle_size))
        shingles, counts = unique_counts(np.concatenate(sets))
        centroid = shingles[2 * counts > len(sets)].tobytes()
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centroid]})

    def is_close(doc_shingles: np.ndarray, centroid: pa.Scalar) -> bool:
        shingles = np.frombuffer(centroid.as_py(), np.uint64)
        overlap = len(np.intersect1d(doc_shingles, shingles, assume_unique=True))
        missing = len(shingles) - overlap
        extra = len(doc_shingles) - overlap
        return (len(shingles) - 2 * missing) / (len(shingles) + 2 * extra) >= threshold

    def filter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            mask = list(
                map(
                    is_close, shingle_sets(batch["text"], shingle_size), batch["centre"]
                )
            )
            yield batch.select(["id", "clique"]).filter(mask)

    samples = top_n_per_group(
        clusters, ["crowd"], [xxhash64("id")], _CENTROID_SAMPLE_SIZE
    )
    centroids = samples.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd bigint, centre binary"
    )
    centroid_dim = Dimension.computed(
        centroids.withColumn("clique", xxhash64("centre")), "crowd"
    )
    return attach(clusters, centroid_dim).mapInArrow(
        filter_members, "id bigint, clique bigint"
    )
