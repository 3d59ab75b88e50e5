"""Exact token counts that update incrementally after edits, without re-encoding the whole text.

A text is split into *segments*, short runs of whole pre-tokens whose token counts sum to the total.
They form the leaves of a segment tree of character and token counts. An edit locates the affected
segments by character offset, re-encodes only those, and updates their ancestors' sums.
"""

import base64
import re
from array import array
from collections.abc import Iterable
from functools import cached_property
from operator import add
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from corpusflow.llm.frames import batched_udf, valid_utf8_or_empty, with_struct_fields

# Pre-tokenizer pattern for byte-level BPE. No match crosses from non-whitespace into whitespace
# or uses lookbehind, so a text can safely be split at the start of any whitespace run.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    # Match long whitespace runs in blocks to avoid a stack overflow in the regex engine.
    r"|(?:\s{100}(?=\s\s))*+\s+(?!\S)|\s+"
)

SEGMENT_CHARS = 256

_COUNT_RESULT_FIELDS = {"n_tokens": pa.int64(), "token_tree": pa.binary()}
_EDIT_RESULT_FIELDS = {
    "text": pa.string(),
    **_COUNT_RESULT_FIELDS,
    "reencoded_chars": pa.int64(),
}


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    segment_chars: int = SEGMENT_CHARS,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, counted with a tiktoken rank file, and a ``token_tree`` for later edits.

    Null and empty texts have zero tokens. Special token strings are encoded as ordinary text.
    """
    counter = SegmentCounter(ranks_path, segment_chars)

    def count_batch(texts: pa.Array) -> pa.Array:
        trees = (
            SegmentTree.over(counter.segments(content)) for content in texts.to_pylist()
        )
        return pa.array(
            [(tree.tokens[1], bytes(tree)) for tree in trees],
            pa.struct(_COUNT_RESULT_FIELDS),
        )

    count_udf = batched_udf(count_batch, "n_tokens long, token_tree binary")
    return with_struct_fields(docs, count_udf(valid_utf8_or_empty(text)))


def apply_edits(
    docs: DataFrame,
    ranks_path: str,
    segment_chars: int = SEGMENT_CHARS,
    text: str = "text",
) -> DataFrame:
    """Apply each row's ``edits`` and update its text, ``token_tree`` and ``n_tokens``.

    An edit replaces the code points in ``[start, end)`` with ``replacement``. Edits apply in order,
    so positions refer to the text after earlier edits and are clamped to its bounds. A null
    replacement deletes the range, edits that are null or have a null position are skipped, null
    text is treated as empty, and a null tree is built first. Also adds ``reencoded_chars``, the
    number of characters re-encoded for the edits.
    """
    counter = SegmentCounter(ranks_path, segment_chars)

    def edit_row(
        content: str, tree_bytes: bytes | None, edits: list[dict] | None
    ) -> tuple:
        tree = (
            SegmentTree.parse(tree_bytes)
            if tree_bytes
            else SegmentTree.over(counter.segments(content))
        )
        reencoded_chars = 0
        for edit in filter(None, edits or ()):
            if edit["start"] is not None and edit["end"] is not None:
                span = (edit["start"], edit["end"])
                content, n_chars = counter.edit(
                    content, tree, *span, edit["replacement"] or ""
                )
                reencoded_chars += n_chars
        return content, tree.tokens[1], bytes(tree), reencoded_chars

    def edit_batch(batch: pa.StructArray) -> pa.Array:
        columns = (field.to_pylist() for field in batch.flatten())
        return pa.array(map(edit_row, *columns), pa.struct(_EDIT_RESULT_FIELDS))

    counts_schema = "n_tokens long, token_tree binary, reencoded_chars long"
    edit_udf = batched_udf(edit_batch, f"text string, {counts_schema}")
    result = edit_udf(struct(valid_utf8_or_empty(text), "token_tree", "edits"))
    return with_struct_fields(
        docs, result.cast(f"struct<`{text}` string, {counts_schema}>")
    )


class SegmentTree:
    """Segment tree of character and token counts, stored as two array-backed complete binary trees.

    Node 1 is the root, and node n has children 2n and 2n + 1. Leaves may be empty.
    """

    def __init__(self, chars: array, tokens: array):
        self.chars, self.tokens = chars, tokens

    @staticmethod
    def over(segments: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from per-segment ``(characters, tokens)`` counts."""

        def build_sum_tree(leaves: Iterable[int]) -> array:
            nodes = level = list(leaves)
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return array("I", [0, *nodes])

        padding = [(0, 0)] * ((1 << (len(segments) - 1).bit_length()) - len(segments))
        return SegmentTree(*map(build_sum_tree, zip(*segments, *padding)))

    @staticmethod
    def parse(data: bytes) -> "SegmentTree":
        """Deserialize a tree from the output of ``bytes(tree)``."""
        middle = len(data) // 2
        return SegmentTree(array("I", data[:middle]), array("I", data[middle:]))

    def __bytes__(self) -> bytes:
        return self.chars.tobytes() + self.tokens.tobytes()

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf at ``position`` (the last leaf if past the end) and its start offset."""
        node, start = 1, 0
        while (node := 2 * node) < len(self.chars):
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node // 2, start

    def replace(self, first: int, last: int, segments: list[tuple[int, int]]) -> None:
        """Replace an inclusive range of leaves, rebuilding the tree if the segments do not fit."""
        n_spare = last + 1 - first - len(segments)
        if n_spare < 0:
            nodes = list(zip(self.chars, self.tokens))
            rebuilt = SegmentTree.over(
                nodes[len(nodes) // 2 : first] + segments + nodes[last + 1 :]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for leaf, segment in enumerate(segments + [(0, 0)] * n_spare, start=first):
            self.chars[leaf], self.tokens[leaf] = segment
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


class SegmentCounter:
    """Segments text and counts tokens. Holds the vocabulary, so executors do not need the file."""

    def __init__(self, ranks_path: str, segment_chars: int = SEGMENT_CHARS):
        self._ranks = Path(ranks_path).read_bytes()
        self._segment = re.compile(
            rf".{{{segment_chars}}}.*?(?<=\S)(?=[ \t\r\n])|.+", re.DOTALL
        )

    def segments(self, text: str) -> list[tuple[int, int]]:
        """Return the character and token counts of each segment of a text."""
        encode = self._encoding.encode_ordinary
        return [
            (len(segment), len(encode(segment)))
            for segment in self._segment.findall(text)
        ]

    def edit(
        self, text: str, tree: SegmentTree, start: int, end: int, replacement: str
    ) -> tuple[str, int]:
        """Update the tree for one edit and return the new text and re-encoded character count.

        Whether a segment boundary is valid depends on its two adjacent characters. The re-encoded
        region therefore includes the character on each side of the edit, which keeps the region's
        own boundaries valid.
        """
        if tree.chars[1] != len(text):
            raise ValueError("The token tree was built for another text")
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, first_offset = tree.locate(max(start - 1, 0))
        last, last_offset = tree.locate(end)
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + tree.chars[last]]
        )
        tree.replace(first, last, self.segments(region))
        return text[:start] + replacement + text[end:], len(region)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
        )
