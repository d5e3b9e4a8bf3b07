"""Detect verbatim benchmark passages in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from starcast.functions.planning import evaluate_once
from starcast.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_offsets,
)
from starcast.llm.batches import (
    ROW_BYTES,
    sanitize_text,
    build_struct_lists,
    make_text_udf,
)
from starcast.llm.suffix_array import ABSENT, SuffixArray
from starcast.llm.words import Words
from starcast.operators.joins import Dimension, attach
from starcast.runtime import stored, union_all

_MATCH_RESULT_SCHEMA = (
    "n_words bigint, "
    "matches array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Settings for benchmark matching.

    A match requires at least `window` consecutive words of an item, or all of a shorter item.
    Each suffix array covers about `shard_bytes` of documents. The benchmark is sent to tasks in
    blocks of about `block_bytes`, and each block requires one scan of the documents.
    """

    window: int = 10
    shard_bytes: int = 4 * 1024 * 1024
    block_bytes: int = 8 * 1024 * 1024


class _BenchmarkBlock:
    """Benchmark items encoded as a single word ID sequence for matching against shards."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.spellings().unique()
        self.tests = np.insert(words.ids(self.vocabulary), words.offsets[1:], ABSENT)
        self.offsets = counts_to_offsets(words.counts + 1)
        self.windows = np.where(
            words.counts > 0, np.minimum(words.counts, window), window
        )

    def _corpus(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs and positions of the shard's spans that could contain a match.

        Matches contain only benchmark words, so a span ends at an out-of-vocabulary word or a
        document boundary.
        """
        word_ids = words.ids(self.vocabulary)
        run_offsets = segment_offsets(word_ids > 0, words.owners)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        is_candidate = (word_ids[starts] > 0) & (
            lengths >= self.windows.min(initial=len(word_ids) + 1)
        )
        positions = concat_ranges(starts[is_candidate], lengths[is_candidate])
        boundaries = counts_to_offsets(lengths[is_candidate])
        return np.insert(word_ids[positions], boundaries, 0), np.insert(
            positions, boundaries, 0
        )

    def search(self, texts: pa.Array) -> dict:
        """Return each text's word count and maximal matches.

        Matches contained in a longer match of the same benchmark item are dropped.
        """
        words = Words.of(texts)
        item_idx = offsets_to_segment_ids(self.offsets)
        corpus, positions = self._corpus(words)
        suffix_array = SuffixArray(corpus, self.tests)
        query_starts, corpus_starts, lengths = suffix_array.longest_matches(
            item_idx, self.windows[item_idx]
        )
        starts = positions[corpus_starts]
        item_idx = item_idx[query_starts]

        order = np.lexsort((query_starts, -lengths, starts, item_idx))
        running_max_end = np.maximum.accumulate(
            (item_idx << 32 | starts + lengths)[order]
        )
        maximal_idx = order[segment_offsets(running_max_end)[:-1]]
        maximal_idx = maximal_idx[np.argsort(starts[maximal_idx], kind="stable")]
        offsets = np.searchsorted(starts[maximal_idx], words.offsets)
        matches = build_struct_lists(
            offsets,
            start=starts[maximal_idx] - words.offsets[offsets_to_segment_ids(offsets)],
            length=lengths[maximal_idx],
            item_id=self.item_ids.take(item_idx[maximal_idx]),
            item_start=query_starts[maximal_idx] - self.offsets[item_idx[maximal_idx]],
        )
        return {"n_words": words.counts, "matches": matches}


def _build_search_columns(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Column]:
    """Yield one search expression over `text` per benchmark block, and always at least one."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).distinct()
        table = block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        search = _BenchmarkBlock(table, settings.window).search
        yield evaluate_once(
            make_text_udf(search, _MATCH_RESULT_SCHEMA, settings.shard_bytes)("text")
        )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each input row as a `row` struct with `n_words` and all blocks' sorted `matches`."""
    search_cols = _build_search_columns(benchmark, settings)
    join_key = sha2("text", 256).alias("key")
    result_df = docs.select(
        struct("*").alias("row"), join_key, next(search_cols).alias("found")
    )
    result_df = result_df.select("row", "key", "found.*")
    extra_match_dfs = [
        stored(
            docs.select(join_key, search_col.alias("found")).filter(
                "size(found.matches) > 0"
            )
        )
        for search_col in search_cols
    ]
    if extra_match_dfs:
        merged_matches = flatten(collect_set("found.matches")).alias("more")
        matches_dim = Dimension.computed(
            union_all(extra_match_dfs).groupBy("key").agg(merged_matches), "key"
        )
        result_df = attach(result_df, matches_dim).withColumn(
            "matches", coalesce(array_union("matches", "more"), "matches")
        )
    return result_df.select("row", "n_words", sort_array("matches").alias("matches"))


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start position."""

    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.start + match.length)
        newly_covered = max_end - greatest(acc.reach, match.start)
        return struct(
            (acc.words + newly_covered).alias("words"), max_end.alias("reach")
        )

    return aggregate(
        matches_col, expr("struct(0L AS words, 0L AS reach)"), merge_interval
    ).words


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by a match) and `matches` for each row.

    `benchmark` must have `item_id` and `text` columns. A match is a maximal verbatim run of an
    item's words, described by its `start` in the document, its `length`, its `item_id` as a
    string, and the `item_start` of one occurrence in the item. Positions are zero-based word
    offsets. ASCII case and punctuation are ignored.

    Null and empty texts have no words or matches. Null IDs and duplicate documents are preserved.
    An empty benchmark produces no matches.
    """
    hit_count = _count_covered_words("matches").alias("n_hit")
    matches_df = _with_matches(docs.select("doc_id", "text"), benchmark, settings)
    return matches_df.select("row.doc_id", "n_words", hit_count, "matches")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, settings)
        .filter("size(matches) = 0")
        .select("row.*")
    )
