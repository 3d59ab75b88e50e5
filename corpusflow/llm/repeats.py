"""Exact substring deduplication across a corpus using sparse suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer: the substring with
the lowest hash among those about a third as long. Equal windows therefore have equal anchors at
equal offsets. Consecutive windows that share an anchor form a *fragment*, whose *pivot* is the
midpoint of that anchor.

Only fragments whose anchor occurs more than once are extracted, and they are grouped by anchor.
Each group gets two suffix arrays: one of the suffixes starting at the pivots, and one of the
reversed text before the pivots. Two windows are equal if and only if they share an LCP (longest
common prefix) interval in both arrays. Hashes only select candidates; removal is always decided by
comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from corpusflow.llm.arrays import (
    ODD_MULTIPLIER,
    byte_view,
    sliding_uint64,
    iter_batch_slices,
    mix64,
    rebatch_by_key,
)
from corpusflow.llm.frames import (
    SLICE_BYTES,
    batched_udf,
    join_on_integer_key,
    text_key,
    text_or_empty,
    with_struct_fields,
    join_results,
)
from corpusflow.llm.suffix_sort import deep_shallow_sort
from corpusflow.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

MAX_GROUP_SIZE = 2048

_SPAN_SCHEMA = "key binary, start long, end long"
_ANCHOR_SCHEMA = f"{_SPAN_SCHEMA}, group long, pivot long"
_FRAGMENT_SCHEMA = f"{_ANCHOR_SCHEMA}, crowded boolean, bytes binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_WINDOWS_PER_BATCH = 1 << 15
_BANDS_PER_SPLIT = 6


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    text: str = "text",
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, whether in different rows or the same row, even if they overlap.
    Adds ``repeated_spans``, the maximal removed ranges as UTF-8 byte offsets ``(start, end)``, and
    ``kept_bytes``, the remaining bytes. Nothing is removed from null, empty or short texts;
    duplicate texts of at least ``min_length`` bytes are emptied.

    Groups of more than ``max_group`` fragments are split to limit task skew. This does not affect
    the result.
    """
    annotated, spans_col = _with_repeated_spans(
        docs, text, _Windows(min_length), max_group
    )
    return with_struct_fields(
        annotated, _cut(text, spans_col, whole_characters=False)
    ).drop(spans_col)


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    text: str = "text",
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each document's text.

    Partially covered characters are preserved so the result is valid UTF-8. Rows left with only
    whitespace are dropped. Rows without repeats, including null texts, are unchanged.
    """
    annotated, spans_col = _with_repeated_spans(
        docs, text, _Windows(min_length), max_group
    )
    deduped_text = _cut(text, spans_col, whole_characters=True)["kept_bytes"].cast(
        "string"
    )
    is_unchanged = col(spans_col).isNull()
    return (
        annotated.withColumn(
            text, when(is_unchanged, col(text)).otherwise(deduped_text)
        )
        .filter(is_unchanged | col(text).rlike(r"\S"))
        .drop(spans_col)
    )


def _with_repeated_spans(
    docs: DataFrame, text: str, windows: "_Windows", max_group: int
) -> tuple[DataFrame, str]:
    """Add a column of repeated spans (null if none) and return the DataFrame and column name."""
    content = text_or_empty(text).cast("binary")
    texts = docs.filter(F.length(content) >= windows.length).select(
        text_key(content).alias("key"), content.alias("bytes")
    )
    return join_results(
        docs, text_key(content), _find_repeated_spans(texts, windows, max_group)
    )


def _find_repeated_spans(
    texts: DataFrame, windows: "_Windows", max_group: int
) -> DataFrame:
    """Materialize possibly overlapping ``spans`` per ``key``, packed as ``start << 32 | end``."""
    anchors = materialize(texts.mapInArrow(windows.anchors, _ANCHOR_SCHEMA))
    counts = anchors.groupBy("group").count().filter("count > 1")
    shared_groups = counts.select("group", (col("count") > max_group).alias("crowded"))
    locations = collect_set(struct("start", "end", "group", "pivot", "crowded")).alias(
        "places"
    )
    candidates = materialize(
        join_on_integer_key(anchors, shared_groups, "group")
        .groupBy("key")
        .agg(locations)
    )
    fragments = texts.join(candidates, "key").mapInArrow(
        _extract_fragments, _FRAGMENT_SCHEMA
    )

    # In skewed groups, mark identical fragments as repeats immediately. Then split one copy of each
    # distinct fragment into narrower bands of windows and repeat, down to single windows at worst.
    levels, intermediates, span_dfs, band_width = [], [], [], windows.places
    while True:
        fragments, metrics = materialize_with_metrics(
            fragments, crowded=count_if("crowded")
        )
        levels.append(fragments)
        if not metrics["crowded"]:
            break
        skewed = fragments.filter("crowded")
        dedup_keys = ["group", "pivot", "bytes"]
        first = F.min(struct("key", "start")).alias("first")
        deduped = materialize(
            skewed.groupBy(*dedup_keys).agg(count("*").alias("count"), first)
        )
        intermediates.append(deduped)
        span_dfs.append(
            skewed.join(deduped.filter("count > 1"), dedup_keys, "left_semi")
        )
        if band_width == 1:
            break
        band_width = -(-band_width // _BANDS_PER_SPLIT)
        parts = windows.split(deduped.select("first.*", "pivot", "bytes"), band_width)
        skewed_groups = parts.groupBy("group").count().filter(col("count") > max_group)
        fragments = join_on_integer_key(parts, skewed_groups, "group", "left").select(
            *parts.columns, col("count").isNotNull().alias("crowded")
        )

    columns = ["key", "start", "group", "pivot", "bytes"]
    sortable = reduce(
        DataFrame.union, (df.filter("NOT crowded")[columns] for df in levels)
    )
    grouped = sortable.repartition("group").sortWithinPartitions("group")
    span_dfs += [
        anchors.filter("group IS NULL"),
        levels[0].filter("group IS NULL"),
        grouped.mapInArrow(windows.matches, _SPAN_SCHEMA),
    ]
    packed_span = (shiftleft("start", 32) + col("end")).alias("span")
    spans = reduce(DataFrame.union, (df.select("key", packed_span) for df in span_dfs))
    spans = materialize(spans.groupBy("key").agg(collect_set("span").alias("spans")))
    drop_materialized(anchors, candidates, *levels, *intermediates)
    return spans


@dataclass(frozen=True)
class _Windows:
    """Deduplication steps parameterized by window length."""

    length: int

    def __post_init__(self):
        if self.length < 8:
            raise ValueError("min_length must be at least 8")

    @property
    def anchor(self) -> int:
        """The anchor length, always a power of two."""
        return max(8, 1 << (self.length // 3).bit_length() - 1)

    @property
    def places(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - self.anchor + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield fragment locations. A null ``group`` marks a periodic (self-repeating) span."""
        for batch in iter_batch_slices(batches, SLICE_BYTES):
            data, offsets = byte_view(batch["bytes"])
            base_offsets = range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH)
            fragments = [self._fragments(data, offsets, base) for base in base_offsets]
            start, end, group, pivot, is_periodic = map(np.concatenate, zip(*fragments))
            row_idx = np.searchsorted(offsets, start, "right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "start": start - offsets[row_idx],
                    "end": end - offsets[row_idx],
                    "group": pa.array(group.view(np.int64), mask=is_periodic),
                    "pivot": pivot,
                }
            )

    def _fragments(
        self, data: np.ndarray, offsets: np.ndarray, base: int
    ) -> list[np.ndarray]:
        """Compute fragments for a batch of windows from offset ``base`` in concatenated texts."""
        block = data[base : base + _WINDOWS_PER_BATCH + self.length - 1]
        hashes = mix64(sliding_uint64(block)[:-7].copy())
        width = 8
        while width < self.anchor:
            hashes = (
                hashes[:-width] * (ODD_MULTIPLIER + np.uint64(width)) + hashes[width:]
            )
            width *= 2
        # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.places:
            step = min(width, self.places - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        boundaries = np.concatenate((offsets, offsets - self.length + 1)) - base
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        start = np.flatnonzero(is_start)
        end = np.append(start[1:], len(is_start)) + self.length - 1
        in_bounds = (
            base + end <= offsets[np.searchsorted(offsets, base + start, "right")]
        )
        start, end = start[in_bounds], end[in_bounds]
        anchor_pos = (minimizers[start] & 0xFFFFFFFF).astype(np.int64)
        group = hashes[anchor_pos]
        pivot = anchor_pos - start + self.anchor // 2

        # Text with a short period produces an identical fragment every few bytes. Merge all but
        # the first two of each run into a single span, which needs no further comparison.
        is_dup = np.zeros(len(start) + 1, bool)
        for i in np.flatnonzero(
            (group[1:] == group[:-1]) & (start[1:] < end[:-1])
        ).tolist():
            is_dup[i + 1] = bytes(block[start[i] : end[i]]) == bytes(
                block[start[i + 1] : end[i + 1]]
            )
        is_periodic = is_dup & np.roll(is_dup, 1)
        continues_run = is_periodic & np.roll(is_periodic, 1)
        end[(is_periodic & ~continues_run)[:-1]] = end[
            is_periodic[:-1] & ~is_periodic[1:]
        ]
        columns = (base + start, base + end, group, pivot, is_periodic[:-1])
        return [column[~continues_run[:-1]] for column in columns]

    def split(self, fragments: DataFrame, width: int) -> DataFrame:
        """Split fragments into bands of ``width`` windows by distance from window start to pivot.

        The new group key is a hash of the bytes common to all windows in the band.
        """
        pivot, size = col("pivot"), F.length("bytes")
        bands = sequence(
            floor((pivot + self.length - size) / width), floor(pivot / width)
        )
        min_dist = greatest(col("band") * width, lit(self.anchor // 2))
        max_dist = least(
            col("band") * width + width - 1, lit(self.length - self.anchor // 2)
        )
        start = greatest(pivot - max_dist, lit(0))
        end = least(pivot - min_dist + self.length, size)
        overlap = substring(
            "bytes", pivot - min_dist + 1, self.length - (max_dist - min_dist)
        )
        return fragments.withColumn("band", explode(bands)).select(
            "key",
            (col("start") + start).alias("start"),
            (col("start") + end).alias("end"),
            xxhash64(lit(width), "band", overlap).alias("group"),
            (pivot - start).alias("pivot"),
            substring("bytes", start + 1, end - start).alias("bytes"),
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the span of each fragment's duplicate windows. Input must be sorted by group."""
        for batch in rebatch_by_key(batches, "group"):
            data, offsets = byte_view(batch["bytes"])
            group, pivot, start = (
                batch[name].to_numpy() for name in ("group", "pivot", "start")
            )
            is_start = np.append(True, group[1:] != group[:-1])
            pivot_pos = offsets[:-1] + pivot
            max_depth = self.length - self.anchor // 2
            forward = _SuffixArray(
                data, pivot_pos, offsets[1:] - pivot_pos, is_start, max_depth
            )
            backward = _SuffixArray(
                data[::-1], len(data) - pivot_pos, pivot, is_start, max_depth
            )

            max_left, max_right = np.zeros((2, len(batch)), np.int64)
            for left in range(self.anchor // 2, max_depth + 1):
                right = self.length - left
                active = np.flatnonzero(
                    (backward.longest >= left) & (forward.longest >= right)
                )
                window_ids = backward.intervals(active, left) * len(
                    batch
                ) + forward.intervals(active, right)
                repeated = active[_duplicate_mask(window_ids)]
                max_left[repeated], max_right[repeated] = left, np.maximum(
                    max_right[repeated], right
                )
            spans = {
                "start": start + pivot - max_left,
                "end": start + pivot + max_right,
            }
            yield pa.record_batch({"key": batch["key"], **spans}).filter(max_left > 0)


class _SuffixArray:
    """Sparse suffix array with suffixes truncated to given lengths and sorted within buckets."""

    def __init__(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        is_bucket_start: np.ndarray,
        depth: int,
    ):
        width = -(-depth // 8) * 8
        suffixes = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )[positions]
        suffixes *= np.arange(width) < lengths[:, None]
        order, self._shared = deep_shallow_sort(suffixes, is_bucket_start)
        self._rank = np.argsort(order)
        max_lcp = np.maximum(self._shared, np.roll(self._shared, -1))
        self.longest = np.minimum(max_lcp[self._rank], lengths)

    def intervals(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Return LCP interval IDs, equal for suffixes that share their first ``depth`` bytes."""
        return np.cumsum(self._shared < depth)[self._rank[suffixes]]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_dup = np.zeros(len(values), bool)
    is_dup[order[ties]] = is_dup[order[ties + 1]] = True
    return is_dup


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract candidate fragments. A duplicate of the previous text yields one full-text span."""
    last_key = None
    for batch in iter_batch_slices(batches, SLICE_BYTES):
        keys = batch["key"].to_pylist()
        is_dup = np.array(
            [key == prev_key for key, prev_key in zip(keys, [last_key, *keys])]
        )
        last_key, duplicates, batch = (
            keys[-1],
            batch.filter(is_dup),
            batch.filter(~is_dup),
        )

        texts, row_idx = (
            batch["bytes"].to_pylist(),
            batch["places"].value_parent_indices().to_numpy(),
        )
        locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        bounds = zip(
            row_idx.tolist(),
            *(locations[name].to_numpy().tolist() for name in ("start", "end")),
        )
        slices = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.binary()
        )
        fragments = locations.add_column(
            0, "key", batch["key"].take(row_idx)
        ).append_column("bytes", slices)
        schema = pa.schema(field.with_nullable(True) for field in fragments.schema)
        yield fragments.cast(schema)

        sizes = dict(
            zip(
                duplicates["key"].to_pylist(), map(len, duplicates["bytes"].to_pylist())
            )
        )
        full_spans = [
            {"key": key, "start": 0, "end": size} for key, size in sizes.items()
        ]
        yield pa.RecordBatch.from_pylist(full_spans, schema)


def _cut(text: str, spans_col: str, whole_characters: bool) -> Column:
    def remove_batch_spans(batch: pa.StructArray) -> pa.StructArray:
        results = [
            (
                _remove_spans(data, packed_spans, whole_characters)
                if packed_spans
                else ([], data)
            )
            for data, packed_spans in zip(
                *(field.to_pylist() for field in batch.flatten())
            )
        ]
        fields = [("repeated_spans", _SPAN_LIST_TYPE), ("kept_bytes", pa.binary())]
        return pa.array(results, pa.struct(fields))

    return_type = "repeated_spans array<struct<start:long,end:long>>, kept_bytes binary"
    return batched_udf(remove_batch_spans, return_type)(
        struct(text_or_empty(text).cast("binary"), spans_col)
    )


def _remove_spans(
    data: bytes, packed_spans: list[int], whole_characters: bool
) -> tuple[list[tuple], bytes]:
    merged = []
    for span in sorted(packed_spans):
        start, end = divmod(span, 1 << 32)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    spans, retained_parts, position = [], [], 0
    for start, end in merged:
        while whole_characters and start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        spans.append((start, end))
        retained_parts.append(data[position:start])
        position = end
    return spans, b"".join([*retained_parts, data[position:]])
