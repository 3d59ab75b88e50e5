"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

A *chunk* is a word with its leading whitespace markers. If no piece in the model crosses a chunk
boundary, a text's token IDs are the concatenation of its chunks' IDs. Each distinct chunk in the
corpus is therefore tokenized once, and its IDs are joined back to every occurrence.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, desc, length
from sentencepiece import SentencePieceProcessor

from corpusflow.llm.arrays import (
    byte_view,
    split_at_offsets,
    iter_batch_slices,
    run_starts,
    to_lists,
)
from corpusflow.llm.frames import batched_udf, valid_utf8_or_empty, with_struct_fields
from corpusflow.sources.scratch import materialize

MARKER = "▁"
TABLE_CHUNKS = 1 << 19

_MAX_TABLE_CHUNK_BYTES = 32
_JOIN_BYTES = 6 << 20
_PROBE_TEXT = " Ａb  ﬁne\té x\n "


def build_chunk_table(
    docs: DataFrame, model_path: str, max_chunks: int = TABLE_CHUNKS, text: str = "text"
) -> DataFrame:
    """Build a ``chunk`` to ``ids`` lookup table of up to ``max_chunks`` most frequent chunks.

    Markers are stored as spaces. Chunks longer than 32 bytes are excluded, which together with
    ``max_chunks`` bounds the size of the table.
    """
    segment_udf = batched_udf(_Model(model_path).checked().segment, "array<int>")

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, _JOIN_BYTES):
            yield pa.record_batch(
                _split_into_chunks(batch[0])[0].value_counts().flatten(),
                ["chunk", "count"],
            )

    counts = materialize(
        docs.select(valid_utf8_or_empty(text))
        .mapInArrow(count_chunks, "chunk binary, count long")
        .filter(length("chunk") <= _MAX_TABLE_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(F.sum("count").alias("count"))
    )
    top_chunks = counts.filter(col("count") > _find_count_cutoff(counts, max_chunks))
    return top_chunks.select("chunk", segment_udf(col("chunk")).alias("ids"))


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    max_chunks: int = TABLE_CHUNKS,
    text: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``ids``, identical to SentencePiece's output without BOS/EOS and empty for null text.

    The lookup table from ``build_chunk_table`` is broadcast to avoid shuffling text. Chunks missing
    from it are tokenized once per batch, so ``max_chunks`` does not affect the result.
    If ``decode`` is set, a ``decoded`` text column is added in the same pass.

    Raises ``ValueError`` if the model normalizes text or has pieces that span chunks.
    """
    model = _Model(model_path)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model_path, max_chunks, text).toArrow().combine_chunks()
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {"ids": model.encode(texts, broadcast_table.value)}
        if decode:
            fields["decoded"] = model.decode(fields["ids"])
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return_type = (
        "struct<ids:array<int>,decoded:string>" if decode else "struct<ids:array<int>>"
    )
    return with_struct_fields(
        docs,
        batched_udf(encode_batch, return_type, _JOIN_BYTES)(valid_utf8_or_empty(text)),
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode each list of token IDs into a ``decoded`` column. Nulls decode to empty text."""
    id_lists = coalesce(array_compact(col(ids).cast("array<int>")), array())
    return df.withColumn(
        "decoded", batched_udf(_Model(model_path).decode, "string")(id_lists)
    )


def _find_count_cutoff(counts: DataFrame, limit: int) -> int:
    """Return the lowest ``count`` threshold that at most ``limit`` rows exceed."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .limit(limit + 1)
    )
    for count, num_rows in histogram.collect():
        limit -= num_rows
        if limit < 0:
            return count
    return 0


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks of a batch in order, and each text's offset into that array."""
    data, offsets = byte_view(pc.replace_substring(texts, MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets[1:] += np.cumsum(is_nonempty)
    starts = run_starts(data == ord(" "), offsets)
    return split_at_offsets(data, starts), np.searchsorted(starts, offsets)


class _Model:
    """A SentencePiece model serialized with the tasks, so executors do not need the model file."""

    def __init__(self, path: str):
        self._proto = Path(path).read_bytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def checked(self) -> "_Model":
        """Validate that the model can encode chunks independently, and return it."""
        processor = SentencePieceProcessor(model_proto=self._proto)
        if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", MARKER):
            raise ValueError(
                "The model must add a leading marker and leave the text as it is"
            )
        pieces = processor.id_to_piece(list(range(len(processor))))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("The model has pieces that cross white-space markers")
        return self

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize each chunk. SentencePiece adds the leading marker, except for empty input."""
        words = (
            pc.binary_replace_slice(chunks, 0, 1, b"")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        marker_ids = [self._processor.piece_to_id(MARKER)]
        encoded = self._processor.encode(words, num_threads=1)
        return pa.array([ids or marker_ids for ids in encoded], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, table: pa.Table) -> pa.ListArray:
        """Encode a batch by looking up its chunks in ``table`` and tokenizing any misses."""
        chunks, offsets = _split_into_chunks(texts)
        indices = pc.index_in(chunks, table["chunk"])
        is_missing = indices.is_null()
        misses = chunks.filter(is_missing).dictionary_encode()
        indices = pc.replace_with_mask(
            indices, is_missing, pc.add(misses.indices, np.int32(len(table)))
        )
        cached_ids = table["ids"].cast(pa.list_(pa.int32())).chunks
        ids = pa.concat_arrays([*cached_ids, self.segment(misses.dictionary)]).take(
            indices
        )
        return to_lists(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        decode = self._processor.decode
        return pa.array(
            [decode(ids.values.to_numpy().tolist()) for ids in id_lists], pa.string()
        )
