"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, using the smallest ID as the representative.
2. Index the texts in an LSH forest. Large groups of near-duplicates in oversized subtrees are
   verified as cliques, so links within them need no pairwise comparison.
3. Generate candidate groups from the forest. Assign each text to a bounded-size block with other
   members of its first group. Blocks that share a group are paired into a tile, where their
   shingle sets are compared exactly.
4. Emit only per-text link counts and a spanning forest from each tile, never all the pairs. The
   connected components of these spanning forests are the near-duplicate clusters.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from starcast.llm.arrays import merge_components, segment_offsets
from starcast.llm.batches import sanitize_text, report, align_batches_to_groups
from starcast.llm.blocks import replicate_to_tiles, find_block_pairs, assign_blocks
from starcast.llm.cliques import find_cliques
from starcast.llm.components import connected_components
from starcast.llm.lsh_forest import (
    JoinSettings,
    find_candidate_groups,
    text_signature,
    find_colliding_leaves,
)
from starcast.llm.shingles import intersection_sizes, shingle_sets
from starcast.operators.joins import Dimension, attach, filter_by_dimension
from starcast.runtime import shuffle_partition_count, stored

# Approximate maximum number of texts per block, regardless of how short they are.
_BLOCK_TEXTS = 1000


def _lookup_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the `text` for each `id` in `rows`, which must already be materialized.

    If `rows` is small, only the matching texts are shuffled.
    """
    texts_df = docs.select(
        col("doc_id").alias("id"), sanitize_text("text").alias("text")
    )
    matched_df = filter_by_dimension(
        texts_df, Dimension.stored(rows.select("id"), "id")
    )
    return matched_df.groupBy("id").agg(F.min("text").alias("text"))


def _with_size_and_copies(rows: DataFrame, forest_df: DataFrame) -> DataFrame:
    """Add the `size` and total `copies` for each `id`."""
    grouped = rows.join(forest_df.select("id", "size", "copies"), "id").groupBy(
        *rows.columns
    )
    return grouped.agg(F.max("size").alias("size"), F.sum("copies").alias("copies"))


def _assign_cliques(
    docs: DataFrame, leaves_df: DataFrame, settings: JoinSettings
) -> Dimension:
    """Map each `id` to its `clique`, if any, searching only its largest oversized subtree."""
    oversized_df = leaves_df.filter(col("texts") > settings.crowd_texts)
    if oversized_df.isEmpty():
        return Dimension(
            leaves_df.selectExpr("id", "id AS clique").limit(0), ("id",), 0
        )
    largest_subtree = max_by("subtree", struct("texts", "subtree")).alias("crowd")
    candidates_df = stored(oversized_df.groupBy("id").agg(largest_subtree))
    candidates_df = stored(candidates_df.join(_lookup_texts(candidates_df, docs), "id"))
    members_df = find_cliques(candidates_df, settings.shingle_words, settings.threshold)
    return Dimension.stored(stored(members_df), "id")


def _clique_links(cliques: Dimension, forest_df: DataFrame) -> DataFrame:
    """Return each clique member's `id`, `root` (smallest member ID) and intra-clique `links`."""
    members_df = stored(_with_size_and_copies(cliques.rows, forest_df))
    totals_df = members_df.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("docs")
    )
    joined_df = attach(members_df, Dimension.stored(stored(totals_df), "clique"))
    return joined_df.selectExpr("id", "root", "docs - copies AS links")


def _build_candidate_tiles(
    docs: DataFrame,
    forest_df: DataFrame,
    groups_df: DataFrame,
    cliques: Dimension,
    capacity: int,
) -> DataFrame:
    """Return the candidate texts, partitioned and sorted by tile key (`host`, `party`)."""
    assignments_df = groups_df.groupBy("id").agg(F.min("leader").alias("home"))
    assignments_df = attach(
        stored(_with_size_and_copies(assignments_df, forest_df)), cliques
    )
    weight = least(col("size") + capacity // _BLOCK_TEXTS, lit(capacity))
    blocks_df = assign_blocks(
        assignments_df, coalesce("clique", "home"), weight, capacity
    )
    return (
        replicate_to_tiles(
            blocks_df,
            find_block_pairs(groups_df.join(blocks_df, "id"), "leader"),
            capacity,
        )
        .join(_lookup_texts(blocks_df, docs), "id")
        .select("host", "party", "is_guest", "id", "copies", "text")
        .repartition(shuffle_partition_count(docs.sparkSession), "host", "party")
        .sortWithinPartitions("host", "party", "is_guest", "id")
    )


def _tile_links(
    sets: list[np.ndarray], copies: np.ndarray, num_left: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's linked document count and component label within a tile.

    The first `num_left` texts are compared with the rest, or with each other if the tile has no
    other texts.
    """
    rows = slice(0, num_left)
    columns = slice(num_left, len(sets)) if num_left < len(sets) else rows
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets, rows, columns)
    is_linked = (
        intersections / (sizes[rows, None] + sizes[columns] - intersections)
        >= threshold
    )
    if rows == columns:
        is_linked = np.triu(is_linked, 1)
    link_counts = np.zeros(len(sets), np.int64)
    link_counts[rows] += is_linked @ copies[columns]
    link_counts[columns] += copies[rows] @ is_linked
    left, right = np.nonzero(is_linked)
    return link_counts, merge_components(
        np.arange(len(sets)), left, right + columns.start
    )


def _verify_candidates(tiles_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify each tile's candidates using exact Jaccard similarity.

    Return one row per tile and linked text, with its `id`, component `root` and `links` count.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "host", "party"):
            host, party, is_guest, ids, copies = (
                column.to_numpy() for column in batch.columns[:5]
            )
            sets = shingle_sets(batch["text"], settings.shingle_words)
            link_counts = np.zeros_like(ids)
            roots = ids.copy()
            for start, end in pairwise(segment_offsets(host, party)):
                tile = slice(start, end)
                tile_sets = [next(sets) for _ in range(start, end)]
                num_left = len(tile_sets) - is_guest[tile].sum()
                link_counts[tile], labels = _tile_links(
                    tile_sets, copies[tile], num_left, settings.threshold
                )
                np.minimum.at(roots[tile], labels, ids[tile])
                roots[tile] = roots[tile][labels]
            yield pa.record_batch(
                {"id": ids, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    return tiles_df.mapInArrow(verify_partition, "id bigint, root bigint, links bigint")


def _find_links(
    docs: DataFrame, forest_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return partial link counts as (`id`, `root`, `links`) rows.

    Summing `links` by `id` gives a text's total. Each `root` is in the same cluster as its `id`.
    """
    leaves_df = stored(find_colliding_leaves(forest_df, settings))
    cliques = _assign_cliques(docs, leaves_df, settings)
    groups_df = stored(find_candidate_groups(leaves_df, cliques, settings))
    links_df = _verify_candidates(
        _build_candidate_tiles(
            docs, forest_df, groups_df, cliques, settings.block_shingles
        ),
        settings,
    )
    return (
        links_df
        if cliques.is_empty
        else links_df.union(_clique_links(cliques, forest_df))
    )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for each row.

    Each cluster is a connected component of the similarity graph, and `class_id` is its smallest
    ID. Every link is verified on the full shingle sets, and the threshold is inclusive. ASCII case
    and punctuation are ignored. A text shorter than one shingle matches only texts with the same
    words, and a text with no words matches only identical texts. Null text is treated as empty.

    Duplicate rows count as copies of each other. Different texts sharing an ID are treated as one
    document, verified using the lexicographically smallest text. Rows with a null ID have a null
    `class_id` and no links.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    signatures_df = stored(report(docs, text_signature("text", settings)))
    signature_aggs = [
        first(name).alias(name) for name in ("size", "labels", "sketch", "probe_depth")
    ]
    forest_df = stored(
        signatures_df.dropna(subset="doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"), *signature_aggs)
    )
    verified_df = stored(_find_links(docs, forest_df, settings))
    linked_df = (
        forest_df.select("digest", "id", "copies")
        .join(
            verified_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            connected_components(verified_df.select("id", "root")).toDF("id", "root"),
            "id",
            "left",
        )
        .selectExpr(
            "digest", "coalesce(root, id) root", "copies - 1 + coalesce(links, 0) links"
        )
        .filter("links > 0")
    )
    digests_df = signatures_df.selectExpr(
        "doc_id", "if(doc_id IS NULL, NULL, digest) AS digest"
    )
    return attach(digests_df, Dimension.stored(stored(linked_df), "digest")).selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "coalesce(links, 0) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each `jaccard_join` cluster, preserving all columns.

    Ties are broken by the lexicographically smallest text. All rows with a null ID are kept.
    """
    duplicates_df = (
        jaccard_join(docs, settings)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(expr("bool_or(doc_id = class_id) AS leads"), count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    duplicates_dim = Dimension.stored(
        stored(duplicates_df.select("doc_id", "leads")), "doc_id"
    )
    keyed_df = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduped_df = attach(keyed_df, duplicates_dim).filter("leads IS NULL").select("row")
    ties_dim = Dimension.stored(duplicates_dim.rows.filter("leads"), "doc_id")
    if not ties_dim.is_empty:
        min_text_row = min_by("row", struct("row.text")).alias("row")
        deduped_df = deduped_df.union(
            filter_by_dimension(keyed_df, ties_dim)
            .groupBy("doc_id")
            .agg(min_text_row)
            .select("row")
        )
    return deduped_df.select("row.*")
