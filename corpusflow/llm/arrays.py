"""Vectorized text operations on Arrow batches, using flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and boundary offsets of an array of non-null strings."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer at the given start offsets into a zero-copy Arrow binary array."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    lookup_table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def run_starts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start indices of all texts and all runs of true values in ``mask``."""
    is_start = np.zeros(len(mask) + 1, bool)
    is_start[1:-1] = mask[1:] & ~mask[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at zero."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split hashes at the offsets into sorted, deduplicated lists of signed 64-bit integers."""
    values = hashes.astype(np.int64)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return to_lists(values[unique_indices], np.searchsorted(unique_indices, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the buffer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per ASCII-lowercased word, and each text's offsets into the hashes."""
    data, offsets = byte_view(texts)
    delimited = np.frombuffer(
        np.insert(data, offsets, separators[0]).tobytes().lower(), np.uint8
    )
    is_separator = byte_membership_mask(delimited, separators)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64(delimited)

    def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks[pos] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * ODD_MULTIPLIER
        )

    hashes = hash_block(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    word_idx, block_idx = ragged_indices((lengths[long_word_indices] - 1) // 8)
    word_idx = long_word_indices[word_idx]
    consumed = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_block(starts[word_idx] + consumed, lengths[word_idx] - consumed),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_by_bytes(batch[: len(batch) // 2], max_bytes)
        yield from slice_by_bytes(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def iter_batch_slices(
    batches: Iterable, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split each batch with ``slice_by_bytes`` and yield the slices in order.

    Unused Arrow memory is released after every batch. Python workers are reused across tasks and
    would otherwise retain their peak allocation while later stages fill the executor heap.
    """
    for batch in batches:
        yield from slice_by_bytes(batch, max_bytes)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending
