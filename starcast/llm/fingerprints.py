"""Merkle tree fingerprints for detecting identical texts and locating edits.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph hashes its
sentences. Paragraphs include their trailing newlines. A section ends at a blank line or at a
boundary chosen by paragraph digest (content-defined chunking), which keeps sections stable under
insertions even in texts without blank lines. Long sentences are split into multiple leaves.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, min_by
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.batches import report, make_text_udf

# The levels are sections, paragraphs and sentences. End offsets are in code points.
TREE_SCHEMA = (
    "root string, n_chars bigint, levels array<struct<digests binary, ends array<int>>>"
)
COMPARISON_SCHEMA = "likeness double, edits array<struct<old_start int, old_end int, new_start int, new_end int>>"

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?]{1,120}[.!?]*\s*|[.!?]+\s*")
_SECTION_PARAGRAPHS = 8
_DIGEST_BYTES = 16

Edit = tuple[int, int, int, int]


def _digest(node_type: bytes, content: bytes) -> bytes:
    """Hash content with a node type prefix so text cannot be mistaken for a list of digests."""
    return sha256(node_type + content).digest()[:_DIGEST_BYTES]


def _build_tree(text: str) -> tuple[str, int, list[dict]]:
    sections, paragraphs, sentences = levels = [
        {"digests": [], "ends": []} for _ in range(3)
    ]
    end = section_start = 0
    for paragraph in _PARAGRAPH.findall(text):
        leaves = []
        for sentence in _SENTENCE.findall(paragraph):
            end += len(sentence)
            leaves.append(_digest(b"L", sentence.encode()))
            sentences["ends"].append(end)
        sentences["digests"] += leaves
        paragraphs["digests"].append(digest := _digest(b"P", b"".join(leaves)))
        paragraphs["ends"].append(end)
        if (
            end == len(text)
            or paragraph.endswith("\n\n")
            or digest[0] % _SECTION_PARAGRAPHS == 0
        ):
            children = paragraphs["digests"][section_start:]
            sections["digests"].append(_digest(b"S", b"".join(children)))
            sections["ends"].append(end)
            section_start += len(children)
    for level in levels:
        level["digests"] = b"".join(level["digests"])
    return sha256(b"R" + sections["digests"]).hexdigest(), end, levels


def _iter_nodes(level: dict, start: int, end: int) -> Iterator[tuple[bytes, int, int]]:
    """Yield `(digest, start, end)` for each node of `level` within the given span."""
    digests, ends = level["digests"], level["ends"]
    for node in range(bisect_right(ends, start), bisect_right(ends, end)):
        yield digests[node * _DIGEST_BYTES : (node + 1) * _DIGEST_BYTES], start, ends[
            node
        ]
        start = ends[node]


def _longest_increasing_matches(matches: list[Edit]) -> list[Edit]:
    """Return the longest increasing subsequence by new-text offset, using patience sorting."""
    tails, chains = [], []
    for match in matches:
        length = bisect_left(tails, match[2])
        chain = (match, chains[length - 1] if length else None)
        tails[length : length + 1], chains[length : length + 1] = [match[2]], [chain]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def _refine_edit(edit: Edit, old_level: dict, new_level: dict) -> Iterator[Edit]:
    """Split an edit into smaller edits by excluding nodes that match at the next tree level."""
    old_pos, old_end, new_pos, new_end = edit
    unmatched = defaultdict(deque)
    for digest, *span in _iter_nodes(new_level, new_pos, new_end):
        unmatched[digest].append(span)
    old_nodes = _iter_nodes(old_level, old_pos, old_end)
    matches = [
        (*span, *unmatched[digest].popleft())
        for digest, *span in old_nodes
        if unmatched.get(digest)
    ]
    for match in [
        *_longest_increasing_matches(matches),
        (old_end, old_end, new_end, new_end),
    ]:
        if match[0] > old_pos or match[2] > new_pos:
            yield old_pos, match[0], new_pos, match[2]
        old_pos, new_pos = match[1], match[3]


def _diff_trees(old: dict | None, new: dict | None) -> tuple[float, list[Edit]] | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return 1.0, []
    edits = [(0, old["n_chars"], 0, new["n_chars"])]
    for levels in zip(old["levels"], new["levels"]):
        edits = [refined for edit in edits for refined in _refine_edit(edit, *levels)]
    edited_chars = sum(edit[1] - edit[0] + edit[3] - edit[2] for edit in edits)
    return 1 - edited_chars / (old["n_chars"] + new["n_chars"]), edits


def merkle_tree(text: Column | str) -> Column:
    """Build the full text's Merkle tree as a `TREE_SCHEMA` struct, treating null as empty."""

    def build_trees(texts: pa.Array) -> dict:
        return dict(
            zip(
                ("root", "n_chars", "levels"), zip(*map(_build_tree, texts.to_pylist()))
            )
        )

    return make_text_udf(build_trees, TREE_SCHEMA)(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their Merkle trees. Return null if either tree is null.

    Replacing each edit's old span with its new span transforms the old text into the new one.
    `likeness` is the fraction of characters across both texts that fall outside the edits, and is
    1 if and only if the texts are equal.
    """
    schema = StructType.fromDDL(COMPARISON_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [_diff_trees(a.as_py(), b.as_py()) for a, b in zip(old_trees, new_trees)],
            arrow_type,
        )

    return compare(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the root hash) and `tree` for each row, without a shuffle.

    Null text is treated as empty. Duplicate rows and null IDs are preserved.
    """
    trees_df = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees_df.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return `likeness` and `edits` for each `doc_id` that changed between two fingerprint tables.

    IDs that are null or present in only one table are excluded. Each table is deduplicated by
    `doc_id`, keeping the row with the smallest fingerprint.
    """

    def deduplicate_trees(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(min_by("tree", "fingerprint").alias(alias))

    joined_df = deduplicate_trees(old_df, "old").join(
        deduplicate_trees(new_df, "new"), "doc_id"
    )
    return report(joined_df.where("old.root != new.root"), compare_trees("old", "new"))
