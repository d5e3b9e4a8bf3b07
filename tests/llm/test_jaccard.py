"""Test that the Jaccard shingle join matches brute force regardless of how groups are partitioned."""

import random
from dataclasses import replace
from itertools import combinations

import pytest

from starcast.llm.batches import report
from starcast.llm.blocks import replicate_to_tiles, find_block_pairs
from starcast.llm.cliques import find_cliques
from starcast.llm.components import connected_components
from starcast.llm.jaccard import drop_near_duplicates, jaccard_join
from starcast.llm.lsh_forest import JoinSettings, choose_prefix_depth, text_signature
from starcast.llm.queries import near_duplicate_classes
from starcast.llm.tables import read_table
from starcast.runtime import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    reference_tokenize,
)

TINY_BLOCKS = JoinSettings(crowd_texts=20, block_leaves=16, block_shingles=2000)


def shingles(text: str | None) -> set:
    words = reference_tokenize(text)
    return {
        tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
    }


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(shingle_sets, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        ((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets),
        key=repr,
    )


def mutate_text(text: str, num_changes: int, seed) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_changes):
        words[pos] = random_text((seed, pos), 1)
    return " ".join(words)


def make_adversarial_texts() -> list[str]:
    """Build close and distant template variants, exact duplicates, a similarity chain, and texts sharing a passage."""
    template = random_text("template", 150)
    passage = random_text("passage")
    chain_words = random_text("chain", 600).split()
    variants = [
        mutate_text(template, 1 + (seed % 4 == 0) * (seed % 7), seed)
        for seed in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 10)]
    shared_passage_texts = [
        f"{passage} {random_text(seed, 5 + seed)}" for seed in range(40)
    ]
    short_texts = ["One two", "one, TWO!", "one two three", "...", "...", "!", "", None]
    texts = [
        *variants,
        *variants[:9],
        *[random_text("copied")] * 100,
        *chain,
        *shared_passage_texts,
        *short_texts,
    ]
    return random.Random(0).sample(texts, len(texts))


def test_adversarial_texts_match_brute_force(spark):
    texts = make_adversarial_texts()
    assert collect_sorted_rows(
        jaccard_join(make_documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_matches_brute_force_with_cliques_blocks_and_shuffle_joins(spark, no_broadcast):
    texts = make_adversarial_texts()
    clusters_df = jaccard_join(make_documents(spark, texts).repartition(7), TINY_BLOCKS)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    originals = [random_text(seed, 54).split() for seed in range(400)]
    truncated = [words[: 44 - seed % 2] for seed, words in enumerate(originals)]
    clusters_df = jaccard_join(
        make_documents(spark, [" ".join(words) for words in originals + truncated])
    )
    matched_ids = {row.doc_id for row in clusters_df.filter("n_links = 1").collect()}
    assert matched_ids == set(range(0, 800, 2))


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        near_duplicate_classes(spark, small_dir)
    ) == brute_force_clusters(texts)


def test_prefix_depth_decreases_when_expected_or_measured_recall_is_too_low(spark):
    settings = JoinSettings(recall=0.99)
    signatures_df = report(
        make_documents(spark, [random_text(i) for i in range(3000)]),
        text_signature("text", settings),
    )
    measured_recall = signatures_df.filter("probe_depth = 8").count() / 3000
    assert measured_recall == pytest.approx(settings.expected_recall(8), abs=0.003)
    assert choose_prefix_depth(signatures_df, settings) == 8
    high_recall_df = signatures_df.selectExpr("8 AS probe_depth")
    assert choose_prefix_depth(high_recall_df, replace(settings, recall=0.9999)) == 6
    low_recall_df = signatures_df.selectExpr(
        "if(doc_id < 50, 3, probe_depth) AS probe_depth"
    )
    assert choose_prefix_depth(low_recall_df, settings) == 3
    with pytest.raises(ValueError, match="more trees"):
        JoinSettings(trees=2)


def test_near_duplicates_form_one_clique_and_skip_intra_clique_block_pairs(spark):
    template = random_text("template", 150)
    rows = [
        (i, i % 2, mutate_text(template, 1 if i < 60 else 12, i)) for i in range(64)
    ]
    candidates_df = create_small_dataframe(
        spark, rows, "id bigint, crowd bigint, text string"
    )
    cliques = dict(find_cliques(candidates_df, 5, 0.8).collect())
    assert set(cliques) == set(range(60)) and len(set(cliques.values())) == 1
    block_rows = [(0, 1, 9), (0, 2, 9), (0, 3, None)]
    blocks_df = create_small_dataframe(
        spark, block_rows, "g int, block int, clique int"
    )
    assert collect_sorted_rows(find_block_pairs(blocks_df, "g")) == [
        (3, 1),
        (3, 2),
        (3, 3),
    ]


def test_small_blocks_share_a_replica_of_their_paired_block(spark):
    block_expr = "struct(if(id = 0, 100, 10) AS load, id AS name)"
    pairs_df = spark.range(26).selectExpr(
        "struct(100 AS load, 0L AS name) host", f"{block_expr} guest"
    )
    tiles_df = replicate_to_tiles(
        spark.range(26).selectExpr("id", f"{block_expr} block"), pairs_df, 100
    )
    assert collect_sorted_rows(tiles_df.filter("id = 0").select("party")) == [
        (-1,),
        (0,),
        (1,),
        (2,),
    ]
    assert sorted(row.id for row in tiles_df.filter("is_guest = 1").collect()) == list(
        range(1, 26)
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(501, 901), 500
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    clusters_df = jaccard_join(docs)
    assert collect_sorted_ids(clusters_df) == collect_sorted_ids(docs)
    expected = [(0, 0, 1), (1, 0, 1), *[(100, 100, 1)] * 2, *[(None, None, 0)] * 2]
    assert (
        collect_sorted_rows(clusters_df.filter("n_links > 0 OR doc_id IS NULL"))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text("kept", 150)
    other_text = random_text("other")
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 0)),
        (7, other_text),
        (7, other_text),
        (8, "b"),
        (8, "a"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (None, text), (9, None)])
    )
    expected = [rows[1], rows[2], rows[5], (None, text), (9, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        with_conflicting_columns(make_documents(spark, expected))
    )


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []
