"""A suffix array over the word ids of one shard, with longest-match search."""

from collections.abc import Callable

import numpy as np

from starcast.llm.arrays import concat_ranges

# Sentinel id that terminates a test text and marks test n-grams that are missing from the shard.
ABSENT = -1


def _pair_keys(ids: np.ndarray, span: int, padding: int) -> np.ndarray:
    """Pack each id and the id `span` positions ahead into a key, negative if either is `ABSENT`."""
    next_ids = np.full(len(ids), padding, np.int64)
    next_ids[: max(len(ids) - span, 0)] = ids[span:]
    return ids.astype(np.int64) << 32 | next_ids


class SuffixArray:
    """A suffix array over `corpus`, built for looking up the suffixes of `tests`.

    Both hold positive word ids. Each corpus text ends with 0, and each test text with `ABSENT`.

    Prefix doubling ranks the corpus n-grams of length 1, 2, 4, ... and stops once no test n-gram
    of that length occurs in the corpus, since no search needs a longer prefix. The ranks of every
    level are kept to compute the longest common prefix (LCP) of two suffixes in logarithmic time.
    """

    def __init__(self, corpus: np.ndarray, tests: np.ndarray):
        self.corpus, self.tests = corpus, tests
        self.levels = []
        while (tests != ABSENT).any():
            span = 1 << len(self.levels)
            self.levels.append((span, corpus, tests))
            corpus_keys, ranks = np.unique(
                _pair_keys(corpus, span, 0), return_inverse=True
            )
            test_keys = _pair_keys(tests, span, ABSENT)
            indices = np.minimum(
                np.searchsorted(corpus_keys, test_keys), len(corpus_keys) - 1
            )
            corpus = ranks.astype(np.int32)
            tests = np.where(corpus_keys[indices] == test_keys, indices, ABSENT).astype(
                np.int32
            )
        self.order = np.argsort(corpus, kind="stable")

    def common_words(self, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the LCP lengths of test suffixes at `starts` and corpus suffixes at `ranks`."""
        positions = self.order[ranks]
        lengths = np.zeros(len(starts), np.int64)
        for span, corpus, tests in reversed(self.levels):
            lengths += span * (corpus[positions + lengths] == tests[starts + lengths])
        return lengths

    def _first_rank(
        self,
        low: np.ndarray,
        high: np.ndarray,
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Run a vectorized binary search for the first rank in [low, high) matching `predicate`."""
        while (is_active := low < high).any():
            mid = (low + high) // 2
            is_match = predicate(np.where(is_active, mid, 0))
            low = np.where(is_active & ~is_match, mid + 1, low)
            high = np.where(is_active & is_match, mid, high)
        return low

    def longest_matches(
        self, item_ids: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the test start, corpus start and length of each match.

        Matches have at least `min_lengths[test start]` words, and include the longest one for each
        test text in `item_ids` and each corpus position. That match comes from the text's nearest
        suffix in sorted order, so each suffix is only assigned the ranks up to its neighbours. This
        avoids a quadratic number of matches on repetitive texts.
        """
        length_bounds = 1 << sum(tests != ABSENT for _, _, tests in self.levels)
        starts = np.flatnonzero((length_bounds > min_lengths) & (self.tests != ABSENT))
        item_ids, min_lengths, size = (
            item_ids[starts],
            min_lengths[starts],
            len(self.order),
        )

        def lcp(ranks: np.ndarray) -> np.ndarray:
            return self.common_words(starts, ranks)

        def sorts_after(ranks: np.ndarray) -> np.ndarray:
            lengths = lcp(ranks)
            return (
                self.corpus[self.order[ranks] + lengths] > self.tests[starts + lengths]
            )

        search_start = np.zeros_like(starts)
        search_end = np.full_like(starts, size)
        insert_ranks = self._first_rank(search_start, search_end, sorts_after)
        low = self._first_rank(
            search_start, insert_ranks, lambda ranks: lcp(ranks) >= min_lengths
        )
        high = self._first_rank(
            insert_ranks, search_end, lambda ranks: lcp(ranks) < min_lengths
        )

        # If suffixes share an insertion point, assign each side to the one with the longest LCP.
        left, right = _adjacent_pairs(
            item_ids, insert_ranks, -lcp(np.maximum(insert_ranks - 1, 0))
        )
        low[right] = np.maximum(low[right], insert_ranks[left])
        left, right = _adjacent_pairs(
            item_ids, insert_ranks, lcp(np.minimum(insert_ranks, size - 1))
        )
        high[left] = np.minimum(high[left], insert_ranks[right])

        match_starts = np.repeat(starts, high - low)
        ranks = concat_ranges(low, high - low)
        return match_starts, self.order[ranks], self.common_words(match_starts, ranks)


def _adjacent_pairs(
    item_ids: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that are adjacent within each item when sorted by `keys`."""
    order = np.lexsort((*reversed(keys), item_ids))
    is_same_item = item_ids[order[:-1]] == item_ids[order[1:]]
    return order[:-1][is_same_item], order[1:][is_same_item]
