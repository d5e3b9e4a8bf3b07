"""Test the array and batch helpers against reference implementations."""

from bisect import bisect_left
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starcast.llm.batches import iter_text_chunks, align_batches_to_groups
from starcast.llm.key_ranges import compute_range_bounds, range_index
from starcast.llm.words import Words
from tests.llm.samples import reference_tokenize

TEXTS = st.lists(st.text("aAbZ09 .\n\0é日🙂_", max_size=40), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert words.counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 40


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_chunking_does_not_drop_duplicate_or_split_texts(texts):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(pa.array(texts, pa.string()), 150)
    ]
    assert all(chunks) and [text for chunk in chunks for text in chunk] == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_group_spans_two_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    aligned = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(table.to_batches(batch_size), "key")
    ]
    groups = [list(group) for batch in aligned for _, group in groupby(batch)]
    assert all(aligned) and groups == [
        list(group) for _, group in groupby(sorted(keys))
    ]


def test_key_ranges_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select((col("id") * col("id") + 2**60).alias("key"))
    bounds = compute_range_bounds(df, "key", lit(1), 2000)
    assert bounds == compute_range_bounds(df.repartition(3), "key", lit(1), 2000)
    keys, range_indices = zip(
        *df.select("key", range_index(col("key"), bounds)).collect()
    )
    assert list(range_indices) == [bisect_left(bounds, key) for key in keys]
    assert len(bounds) == 9 and np.bincount(range_indices).max() < 4000
