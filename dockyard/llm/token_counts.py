"""Token counts of documents that keep up with edits.

A text is cut into pre-tokens, which byte-pair encoding never joins. Each document keeps a
segment tree: its leaves hold the characters and tokens of a few dozen pre-tokens, every
inner node the sums of its two children. After an edit only the leaves that it touches are
encoded again, with the leaf before them, since a pre-token may grow into the edit, and
on until a pre-token boundary of the old text is met again. From there on nothing differs.
"""

from __future__ import annotations

import base64
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts were cut into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf.
LEAF = 64
#: Distinct pre-tokens whose counts a task remembers, and their longest length in characters.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
#: A tree in heap order: node 1 is the root, node i has children 2i and 2i + 1, node 0 is unused.
TREE = "struct<chars:array<bigint>,tokens:array<bigint>>"


class Counter:
    """Tokens of pre-tokens, remembered once counted."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def tokens(self, pieces: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, long = self.known, {}
        for piece in set(pieces).difference(known):
            (known if len(piece) <= LONGEST_REMEMBERED else long)[piece] = len(self.encoding.encode_ordinary(piece))
        return [known[p] if p in known else long[p] for p in pieces] if long else [known[p] for p in pieces]

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of every leaf of a text."""
        pieces = self.pattern.findall(text)
        starts = range(0, len(pieces), LEAF)
        if not starts:
            return [0], [0]
        chars = np.add.reduceat(np.fromiter(map(len, pieces), np.int64, len(pieces)), starts)
        return chars.tolist(), np.add.reduceat(np.array(self.tokens(pieces), np.int64), starts).tolist()


def grow(leaves: list[int]) -> list[int]:
    """Segment tree over ``leaves``, filled up with zeros to a power of two."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def _leaf_at(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and where it starts; the last one for the end of the text."""
    node, start, width = 1, 0, len(chars) // 2
    while node < width:
        node *= 2
        if at >= start + chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node - width, start


def edit(counter: Counter, text: str, tree: SimpleNamespace, start: int, end: int, put: str) -> tuple[str, int]:
    """The text with ``put`` in place of ``start:end``, and the characters encoded again; updates ``tree``."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    changed, shift = text[:start] + put + text[end:], len(put) - (end - start)
    width = len(tree.chars) // 2
    leaf, at = _leaf_at(tree.chars, max(start - 1, 0))
    while leaf and at >= start - 1:  # the pre-token before this leaf may look ahead into the edit
        leaf -= 1
        at -= tree.chars[width + leaf]
    # Old boundaries behind the edit, where encoding may stop, are taken up one leaf at a time.
    last, stop = leaf, at
    while stop < end or last == leaf:
        stop += tree.chars[width + last]
        last += 1
        if last == width:
            break
    pieces, pos = [], at
    for match in counter.pattern.finditer(changed, at):
        while last < width and stop + shift < pos:
            stop += tree.chars[width + last]
            last += 1
        if pos == stop + shift and pos >= start + len(put):
            break
        pieces.append(match.group())
        pos = match.end()
    else:
        last = width
    chars, tokens = list(map(len, pieces)), counter.tokens(pieces)
    slots = last - leaf
    if len(pieces) <= 2 * LEAF * slots:
        # The leaves can take the new pre-tokens: only their own sums and those above them change.
        share = -(-len(pieces) // slots) or 1
        for i in range(slots):
            part = slice(i * share, (i + 1) * share)
            tree.chars[width + leaf + i], tree.tokens[width + leaf + i] = sum(chars[part]), sum(tokens[part])
        low, high = (width + leaf) // 2, (width + last - 1) // 2
        while low:
            for node in range(low, high + 1):
                tree.chars[node] = tree.chars[2 * node] + tree.chars[2 * node + 1]
                tree.tokens[node] = tree.tokens[2 * node] + tree.tokens[2 * node + 1]
            low, high = low // 2, high // 2
    else:
        cuts = range(0, len(pieces), LEAF)
        for values, new in ((tree.chars, chars), (tree.tokens, tokens)):
            old = values[width:]
            values[:] = grow(old[:leaf] + [sum(new[i : i + LEAF]) for i in cuts] + old[last:] or [0])
    return changed, pos - at


def _counter(ranks_file: str | None):
    """A counter made once in each task, from a file that every executor has."""
    path, made = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), []

    def get() -> Counter:
        if not made:
            made.append(Counter(path))
        return made[0]

    return get


def _trees(trees: list[tuple[list[int], list[int]]]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array([t[i] for t in trees], pa.list_(pa.int64())) for i in (0, 1)], ["chars", "tokens"])


def with_count_tree(docs: DataFrame, text_col: str = "text", ranks_file: str | None = None, out: str = "tree") -> DataFrame:
    """``docs`` with the segment tree of each text; NULL and empty texts have one empty leaf.

    ``ranks_file`` is a vocabulary of byte-pair ranks that every executor can open; by default
    that for English in the folder named by TOKENIZER_DIR.
    """
    counter = _counter(ranks_file)

    def count(texts: pa.Array) -> pa.Array:
        return _trees([tuple(map(grow, counter().leaves(t.as_py()))) for t in texts])

    return docs.withColumn(out, F.arrow_udf(count, TREE)(F.coalesce(text_col, F.lit(""))))


def with_edits(docs: DataFrame, edits_col: str = "edits", text_col: str = "text", tree_col: str = "tree", ranks_file: str | None = None, out: str = "edited") -> DataFrame:
    """``docs`` with ``out``: the edited ``text``, its ``tree``, and ``encoded``, the characters encoded again.

    ``edits_col`` is an array of (start, end, put), applied in turn, each to the text that the
    one before it left. Places beyond the end mean the end; NULL edits or texts change nothing
    or count as empty.
    """
    counter = _counter(ranks_file)

    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        changed, grown, encoded = [], [], []
        for text, tree, todo in zip(texts, trees, edits):
            text, tree, total = text.as_py(), SimpleNamespace(**tree.as_py()), 0
            for e in todo.as_py() or ():
                if e:
                    text, again = edit(counter(), text, tree, e["start"] or 0, e["end"] or 0, e["put"] or "")
                    total += again
            changed.append(text)
            grown.append((tree.chars, tree.tokens))
            encoded.append(total)
        return pa.StructArray.from_arrays([pa.array(changed, pa.string()), _trees(grown), pa.array(encoded, pa.int64())], ["text", "tree", "encoded"])

    kind = f"struct<text:string,tree:{TREE},encoded:bigint>"
    return docs.withColumn(out, F.arrow_udf(apply, kind)(F.coalesce(text_col, F.lit("")), tree_col, edits_col))


def tokens(tree: str) -> Column:
    """Tokens of a whole text: the sum at the root of its tree."""
    return F.col(f"{tree}.tokens")[1]
