"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where the vocabulary always cuts, so
their counts add up. A binary tree over the segments holds the characters and
tokens of every subtree. An edit finds its segments by walking down the tree,
encodes only those it touches, the neighbour whose edge it touches included,
and updates the sums above them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fibrelake.llm.tokens import byte_pairs, vocabulary_folder

SEGMENT_CHARS = 512
TREE = "struct<chars: array<int>, tokens: array<int>>"
_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
# White space after another character always begins a new token.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Cut a text at safe places at least ``size`` characters apart."""
    out, at = [], 0
    while len(text) - at > size and (found := _SAFE_CUT.search(text, at + size)):
        out.append(text[at : found.start()])
        at = found.start()
    return [*out, text[at:]]


class TokenTree:
    """Characters and tokens of a text's segments, summed up a binary tree.

    Node 1 is the root and node ``i`` has children ``2i`` and ``2i + 1``; the
    second half of the arrays holds the segments in text order.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count) -> TokenTree:
        parts = segments(text)
        slots = 1 << max(0, len(parts) - 1).bit_length()
        pad = [0] * (slots - len(parts))
        tree = cls([0] * slots + [len(p) for p in parts] + pad, [0] * slots + [count(p) for p in parts] + pad)
        for i in range(slots - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The segment node holding a character position, and where it begins."""
        node, begin = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= begin + self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def edit(self, text: str, start: int, length: int, replacement: str, count) -> tuple[str, int]:
        """The text after one edit, and how many characters were encoded for it."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(length, 0), len(text))
        first, begin = self.find(max(0, start - 1))
        last, last_begin = self.find(max(0, min(stop, len(text) - 1)))
        end = last_begin + self.chars[last]
        changed = text[begin:start] + replacement + text[stop:end]
        parts = segments(changed)
        free = last - first + 1
        if len(parts) > free:
            parts = [*parts[: free - 1], "".join(parts[free - 1 :])]
        for i in range(free):
            part = parts[i] if i < len(parts) else ""
            self.chars[first + i], self.tokens[first + i] = len(part), count(part)
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._add_up(i)
            low, high = low // 2, high // 2
        return text[:start] + replacement + text[stop:], len(changed)


def token_tree(text: Column | str, vocabulary: str | None = None) -> Column:
    """Column of token trees; ``tokens[1]`` is the text's token count.

    A null text has the tree of an empty one.
    """
    folder = vocabulary_folder(vocabulary)

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        count = byte_pairs(folder).count
        trees = (TokenTree.build(t or "", count) for t in texts.to_pylist())
        return pa.array([(t.chars, t.tokens) for t in trees], _TREE)

    return build(text)


def apply_edits(text: Column | str, tree: Column | str, edits: Column | str, vocabulary: str | None = None) -> Column:
    """The text, its tree and the characters encoded after a list of edits.

    ``edits`` is an array of ``(start, length, replacement)``, applied in order,
    each in the positions the edits before it left. Positions beyond the text
    are moved to its end; a null list, edit or replacement changes, or inserts,
    nothing.
    """
    folder = vocabulary_folder(vocabulary)

    @F.arrow_udf(f"struct<text: string, tree: {TREE}, encoded_chars: bigint>")
    def edited(texts: pa.Array, trees: pa.Array, lists: pa.Array) -> pa.Array:
        count, out = byte_pairs(folder).count, []
        for now, state, steps in zip(texts.to_pylist(), trees.to_pylist(), lists.to_pylist(), strict=True):
            now, encoded = now or "", 0
            current = TokenTree(state["chars"], state["tokens"])
            for step in steps or []:
                if step:
                    now, n = current.edit(
                        now, step["start"] or 0, step["length"] or 0, step["replacement"] or "", count
                    )
                    encoded += n
            out.append((now, (current.chars, current.tokens), encoded))
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", _TREE), ("encoded_chars", pa.int64())]))

    return edited(text, tree, edits)
