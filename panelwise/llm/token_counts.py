"""Token counts that follow edits without encoding the whole text again.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
by itself, so a text's count is the sum over its pre-tokens.  Every document
keeps a segment tree: its leaves are runs of pre-tokens with their characters
and tokens, each node above holds the sums of the two below it.  An edit is
located by descending along the character sums.  Only the leaves that it touches
are split and encoded again, with a little context before them and as far after
them as the new pre-tokens need to meet an old leaf's end.
"""

from __future__ import annotations

from base64 import b64decode

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-tokens of the byte-level BPE vocabularies this is used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
# The longest part of a text that decides where an earlier pre-token ends, runs of blanks apart.
CONTEXT = 4
CACHED_PIECES = 300_000
TREE = "struct<chars:array<int>,tokens:array<int>>"


def read_tokenizer(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class Counter:
    """Counts tokens of pre-tokens, remembering frequent ones."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.split, self.known = encoding, regex.compile(encoding._pat_str), {}

    def __call__(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of consecutive runs of pre-tokens of about ``LEAF_CHARS`` characters."""
        chars, tokens, length, count = [], [], 0, 0
        for piece in self.split.findall(text):
            length += len(piece)
            count += self(piece)
            if length >= LEAF_CHARS:
                chars.append(length)
                tokens.append(count)
                length = count = 0
        return chars + [length], tokens + [count]


class SegmentTree:
    """Sums of characters and tokens over the leaves of a text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(chars)] = np.transpose([chars, tokens])
        for i in range(self.width - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
        self.used = len(chars)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, the last one for a place beyond the end, and its first character."""
        node, start = 1, 0
        if place >= self.sums[1, 0]:
            last = self.used - 1
            return last, int(self.sums[1, 0] - self.sums[self.width + last, 0])
        while node < self.width:
            node *= 2
            if place - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def edit(text: str, tree: SegmentTree, count: Counter, at: int, deleted: int, inserted: str) -> tuple[str, int]:
    """Apply an edit to a text and its tree; returns the new text and how many characters were encoded."""
    at = min(max(at, 0), len(text))
    deleted = min(max(deleted, 0), len(text) - at)
    first, begin = tree.leaf_at(max(0, at - CONTEXT))
    while begin and not text[begin : max(begin, at - CONTEXT)].strip():
        first, begin = tree.leaf_at(begin - 1)
    last, start = tree.leaf_at(at + deleted)
    end = start + int(tree.sums[tree.width + last, 0])
    new = text[:at] + inserted + text[at + deleted :]
    shift = len(inserted) - deleted
    place, tokens = begin, 0
    for piece in count.split.finditer(new, begin):
        place = piece.end()
        tokens += count(piece[0])
        while place > end + shift and last + 1 < tree.used:
            last += 1
            end += int(tree.sums[tree.width + last, 0])
        if place == end + shift:
            break
    tree.put(first, place - begin, tokens)
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return new, place - begin


def token_count(text: Column | str, encoding: tiktoken.Encoding) -> Column:
    """Number of tokens of each whole text; null counts as empty."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([len(encoding.encode_ordinary(text.as_py() or "")) for text in texts], pa.int64())

    return counted(text)


def token_tree(text: Column | str, encoding: tiktoken.Encoding) -> Column:
    """Leaves of the segment tree of each text, to be kept beside it; null counts as empty."""

    @F.arrow_udf(TREE)
    def built(texts: pa.Array) -> pa.Array:
        count = Counter(encoding)
        chars, tokens = [], []
        for text in texts:
            c, t = count.leaves(text.as_py() or "")
            chars.append(c)
            tokens.append(t)
        return pa.StructArray.from_arrays([pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))], ["chars", "tokens"])

    return built(text)


def recounted(text: Column | str, tree: Column | str, edits: Column | str, encoding: tiktoken.Encoding) -> Column:
    """Apply ``edits`` in their order and count again.

    ``edits`` is an array of structs (``at``, ``deleted``, ``inserted``) whose
    places refer to the text as the edits before have left it; places beyond the
    text are moved to its end.  The result has the new ``tree``, its
    ``n_tokens`` and ``n_chars``, and the characters that were ``encoded``.
    """

    @F.arrow_udf(f"tree {TREE}, n_tokens long, n_chars long, encoded long")
    def counted(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        count, rows = Counter(encoding), []
        for text, kept, todo in zip(texts, trees, changes, strict=True):
            text, kept, encoded = text.as_py() or "", kept.as_py(), 0
            tree = SegmentTree(kept["chars"], kept["tokens"])
            for e in todo.as_py() or []:
                text, n = edit(text, tree, count, e["at"] or 0, e["deleted"] or 0, e["inserted"] or "")
                encoded += n
            chars, tokens = tree.sums[tree.width : tree.width + tree.used].T.tolist()
            rows.append({"tree": {"chars": chars, "tokens": tokens}, "n_tokens": int(tree.sums[1, 1]), "n_chars": len(text), "encoded": encoded})
        leaves = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
        return pa.array(rows, pa.struct([("tree", leaves), ("n_tokens", pa.int64()), ("n_chars", pa.int64()), ("encoded", pa.int64())]))

    return counted(text, tree, edits)
