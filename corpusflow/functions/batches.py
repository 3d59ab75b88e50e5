"""Working through Arrow batches in slices, so that memory does not follow the batch size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

Rows = pa.Array | pa.RecordBatch
ArrayFunction = Callable[[pa.Array], pa.Array]
ColumnFunction = Callable[[Column | str], Column]

_SLICE_BYTES = 1 << 20
# Rows are bounded too, as even an empty text can turn into a long vector.
_SLICE_ROWS = 2048


def iter_batch_slices(batches: Iterable[Rows]) -> Iterator[Rows]:
    """All rows in order, about a megabyte at a time; a larger row is a slice of its own.

    Python workers outlive their tasks, so freed memory is handed back after every batch.
    """
    for batch in batches:
        yield from _split_to_size_limit(batch)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def sliced_udf(returns: DataType | str) -> Callable[[ArrayFunction], ColumnFunction]:
    """Like ``arrow_udf``, but the function is called on ``small_slices`` of its column."""

    def define(function: ArrayFunction) -> ColumnFunction:
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(function, iter_batch_slices(batches))

        apply.__name__ = function.__name__
        return arrow_udf(apply, returns)

    return define


def _split_to_size_limit(rows: Rows) -> Iterator[Rows]:
    if len(rows) > _SLICE_ROWS or (len(rows) > 1 and rows.nbytes > _SLICE_BYTES):
        yield from _split_to_size_limit(rows[: len(rows) // 2])
        yield from _split_to_size_limit(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows
