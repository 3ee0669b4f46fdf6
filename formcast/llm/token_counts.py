"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its pre-tokens (the pieces a byte-level
tokenizer never merges across): leaves hold some pre-tokens' characters and
tokens, inner nodes the sums below them. An edit encodes the leaves it touches,
with the context that decides where pre-tokens begin, and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.documents import keyed_texts, public_id, small_batches
from formcast.llm.staging import stage
from formcast.llm.vocabulary import TextEncoder, text_encoder

#: Where the byte-level vocabulary parts a text before it merges bytes.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 2
LEAF = 64
TREE_SCHEMA = "doc_id long, doc_key long, tree binary"


@cache
def _parts_around(*names: str) -> regex.Pattern:
    """``PRE_TOKENS`` for a text with ``names`` that are tokens of their own: what
    stands before one is parted as if the text ended there."""
    name = "|".join(map(regex.escape, sorted(names, key=len, reverse=True)))
    runs = "|".join(rf" ?(?:(?!{name}){kind})+" for kind in (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"))
    return regex.compile(rf"{name}|'s|'t|'re|'ve|'m|'ll|'d|{runs}|\s+(?:(?!\S)|(?={name}))|\s+")


def pre_tokens(text: str, encoder: TextEncoder) -> regex.Pattern:
    """The pattern that parts ``text`` as the tokenizer does."""
    return _parts_around(*encoder.names) if any(name in text for name in encoder.names) else PRE_TOKENS


def token_count(encoder: TextEncoder, pieces: list[str]) -> int:
    return sum(map(len, encoder.encode_pieces(pieces))) // 4


class CountTree:
    """Sums of (characters, tokens) in heap order: node i has 2i and 2i + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def of_text(cls, text: str, encoder: TextEncoder) -> CountTree:
        pieces = pre_tokens(text, encoder).findall(text)
        lengths = np.fromiter(map(len, encoder.encode_pieces(pieces)), np.int64, len(pieces)) // 4
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
        leaves = -(-len(pieces) // LEAF)
        width = 1 << max(leaves - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), np.int64)
        if leaves:
            starts = np.arange(0, len(pieces), LEAF)
            nodes[width:width + leaves] = np.column_stack([np.add.reduceat(chars, starts),
                                                           np.add.reduceat(lengths, starts)])
        while width > 1:
            nodes[width // 2:width] = nodes[width:2 * width].reshape(-1, 2, 2).sum(axis=1)
            width //= 2
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            size = int(self.nodes[node, 0])
            if char >= start + size and self.nodes[node + 1, 0]:
                start += size
                node += 1
        return node - self.width, start

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2

    def edit(self, text: str, start: int, stop: int, new: str, encoder: TextEncoder) -> str:
        """Replace ``text[start:stop]`` by ``new``; returns the new text."""
        edited, shift = text[:start] + new + text[stop:], len(new) - (stop - start)
        # Pre-tokens are found from left to right. Those before a leaf stay the
        # same if nothing changed up to the characters that decided their end.
        first, begin = self.leaf_at(max(start - max(LOOKAHEAD, *map(len, encoder.names), 0), 0))
        last, end = first, begin + int(self.nodes[first + self.width, 0])
        pieces, at = [], begin
        # From a place on where a new pre-token and an old leaf both begin, after
        # the edit, all is as it was.
        for found in pre_tokens(edited, encoder).finditer(edited, begin):
            while end + shift < at or end < stop:
                if last + 1 >= self.width:
                    break
                last += 1
                end += int(self.nodes[last + self.width, 0])
            if end + shift == at and end >= stop and at > begin:
                break
            pieces.append(found.group())
            at = found.end()
        else:
            last = self.width - 1
        self.set_leaf(first, at - begin, token_count(encoder, pieces))
        for leaf in range(first + 1, last + 1):
            if self.nodes[leaf + self.width].any():
                self.set_leaf(leaf, 0, 0)
        return edited


def build_count_trees(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, doc_key, tree) of every row; keep it as a table beside the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space=True)
        for batch in small_batches(batches):
            trees = [CountTree.of_text(t.as_py().decode(), encoder).nodes.astype("<i4").tobytes()
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc_key"),
                                              pa.array(trees, pa.binary())], names=["doc_id", "doc_key", "tree"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(run, TREE_SCHEMA)


def apply_edits(text: str, tree: CountTree, edits: Iterable[tuple[int, int, str]],
                encoder: TextEncoder) -> str:
    """Apply edits given in characters of ``text``, which must not overlap; the
    last one goes first, so that the places of the others stay right."""
    for start, stop, new in sorted(edits, reverse=True):
        text = tree.edit(text, start, stop, new, encoder)
    return text


def redacted_token_counts(docs: DataFrame, tokenizer: str, pattern: str, replacement: str,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_edits, n_tokens_after), one row per input row: the
    tokens of every text, and how many are left once each match of ``pattern``
    is replaced. Only documents with a match are read a second time.
    """
    trees = stage(build_count_trees(docs, tokenizer, id_col, text_col), "count-trees")
    texts = keyed_texts(docs, id_col, text_col)
    # (?U): \w and the like know all letters, as they do where the edits are found.
    matching = texts.where(F.col("text").cast("string").rlike(f"(?U){pattern}")).dropDuplicates(["doc_id", "doc_key"])
    found = regex.compile(pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space=True)
        for batch in small_batches(batches):
            before, edits, after = [], [], []
            for text, nodes in zip(batch.column("text").to_pylist(), batch.column("tree").to_pylist()):
                if text is None:
                    text = b""
                tree, text = CountTree(np.frombuffer(nodes, "<i4").reshape(-1, 2).astype(np.int64)), text.decode()
                before.append(tree.tokens)
                changes = [(*m.span(), replacement) for m in found.finditer(text)]
                apply_edits(text, tree, changes, encoder)
                edits.append(len(changes))
                after.append(tree.tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (before, edits, after))],
                names=["doc_id", "n_tokens", "n_edits", "n_tokens_after"])

    return trees.join(matching, ["doc_id", "doc_key"], "left").select("doc_id", "tree", "text") \
        .mapInArrow(run, "doc_id long, n_tokens long, n_edits long, n_tokens_after long") \
        .withColumn("doc_id", public_id())
