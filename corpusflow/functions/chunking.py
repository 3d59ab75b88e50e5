"""Split text into overlapping chunks at natural boundaries.

Implemented as an Arrow UDF because each chunk's start depends on where the previous one ended.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StringType

from corpusflow.functions.batches import sliced_udf

# Separators in priority order: paragraph, line, sentence, word, character.
SEPARATORS = ("\n\n", "\n", ". ", " ", "")


@dataclass(frozen=True)
class TextSplitter:
    """Recursive text splitter. Sizes are in code points; overlap is zero or more whole splits."""

    chunk_size: int = 1000
    chunk_overlap: int = 100
    separators: tuple[str, ...] = SEPARATORS

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_overlap < self.chunk_size:
            raise ValueError(
                "chunk_overlap must be at least 0 and less than chunk_size"
            )

    def __call__(self, text: Column | str) -> Column:
        """Split a text column into an array of chunks, which is empty for null or blank text."""
        # Mark as nondeterministic so Catalyst does not rerun the UDF to filter out empty arrays.
        return self.udf().asNondeterministic()(text)

    def udf(self) -> Callable[[Column | str], Column]:
        """Return a deterministic splitter UDF that, unlike ``__call__``, allows filter pushdown."""

        @sliced_udf(ArrayType(StringType()))
        def split_into_chunks(batch: pa.Array) -> pa.Array:
            return pa.array(
                [self.split(text) for text in batch.to_pylist()], pa.list_(pa.string())
            )

        return split_into_chunks

    def split(self, text: str | None) -> list[str]:
        """Split one string into trimmed, non-empty chunks."""
        trimmed = (chunk.strip() for chunk in self._cut(text or "", self.separators))
        return [chunk for chunk in trimmed if chunk]

    def _cut(self, text: str, separators: tuple[str, ...]) -> Iterator[str]:
        """Merge consecutive short splits and recursively split long ones on finer separators."""
        if len(text) < self.chunk_size or not separators:
            yield text
            return
        separator = separators[0]
        finer_separators = separators[1:]
        first, *rest = text.split(separator) if separator else text
        lengths = [len(first), *(len(separator) + len(part) for part in rest)]
        offset = 0
        for is_short, group in groupby(
            lengths, key=lambda length: length < self.chunk_size
        ):
            boundaries = list(accumulate(group, initial=offset))
            offset = boundaries[-1]
            if is_short:
                yield from (text[start:end] for start, end in self._pack(boundaries))
            else:
                for start, end in zip(boundaries, boundaries[1:]):
                    yield from self._cut(text[start:end], finer_separators)

    def _pack(self, boundaries: list[int]) -> Iterator[tuple[int, int]]:
        """Greedily merge splits into spans that overlap by at most ``chunk_overlap``."""
        start = boundaries[0]
        while boundaries[-1] - start > self.chunk_size:
            overflow_idx = bisect_right(boundaries, start + self.chunk_size)
            end = boundaries[overflow_idx - 1]
            yield start, end
            min_start = max(
                end - self.chunk_overlap, boundaries[overflow_idx] - self.chunk_size
            )
            start = boundaries[bisect_left(boundaries, min_start)]
        yield start, boundaries[-1]


DEFAULT_SPLITTER = TextSplitter()
