"""Size-based broadcast hints and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from corpusflow.sources.scratch import materialize_with_metrics

_REPARTITION_THRESHOLD_BYTES = 256 << 20
_SMALL_INPUT_PARTITIONS = 256
_COALESCE_PARTITIONS = 2048
_MAX_BROADCAST_BYTES = 64 << 20
# A numeric key takes up to 64 bytes in a join's hash table.
_MAX_BROADCAST_KEYS = _MAX_BROADCAST_BYTES // 64


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their size is at most ``max_bytes``.

    Size is measured as JSON, which is closer to the in-memory size than compressed file size is.
    """
    size_bytes = F.sum(octet_length(to_json(struct(*rows.columns))))
    materialized, metrics = materialize_with_metrics(rows, size=size_bytes)
    return (
        broadcast(materialized) if (metrics["size"] or 0) <= max_bytes else materialized
    )


def broadcast_if_few(keys: DataFrame, count_upper_bound: int | None) -> DataFrame:
    """Add a broadcast hint to numeric keys if their count has a known, small upper bound."""
    return (
        broadcast(keys)
        if count_upper_bound is not None and count_upper_bound <= _MAX_BROADCAST_KEYS
        else keys
    )


def repartition_if_small(
    rows: DataFrame, below_bytes: int = _REPARTITION_THRESHOLD_BYTES
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    Spark sizes partitions by bytes, so a few megabytes of compressed text would otherwise run on
    a single core. Larger inputs already have enough partitions and are not shuffled.
    """
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _SMALL_INPUT_PARTITIONS
    )
    return (
        rows.repartition(num_partitions)
        if estimate_size_bytes(rows) < below_bytes
        else rows
    )


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce partitions before a step whose per-task output is large regardless of input size."""
    return rows.coalesce(
        max(4 * rows.sparkSession.sparkContext.defaultParallelism, _COALESCE_PARTITIONS)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
