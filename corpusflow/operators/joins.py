"""Skew-aware joins between requests and their results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode_outer,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from corpusflow.sources.scratch import materialize

_ROWS_PER_PART = 500


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and the downstream
    operator does not rely on its partitioning. An aggregate on the join key, before or after,
    prevents that. Packing the keys into a single struct gives the join its own partitioning.
    The join is null-safe: null keys match each other.
    """
    join_key = struct(*keys)
    return (
        left.withColumn("_key", join_key)
        .join(right.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def filter_requested_keys(df: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    """Keep only rows whose ``key`` matches a request's ``subject``, to avoid unnecessary work."""
    subjects = requests.select(col("subject").alias(key)).distinct()
    return skew_join(df, subjects, [key], "left_semi")


def join_results_or_errors(
    requests: DataFrame,
    results: DataFrame,
    keys: Sequence[str],
    error_message: Column,
    long_results: bool = False,
) -> DataFrame:
    """Left-join requests to results. An unmatched request gets one row with ``error`` set.

    Set ``long_results`` if a single key may have more results than one task should handle. The
    join is then salted to spread those results across tasks. AQE alone would not split them,
    because it detects skew from a task's input size and not from the join's fan-out.
    """
    if long_results:
        results = materialize(results)
        salted_keys = [*keys, "_part"]
        salt_counts = results.groupBy(*keys).agg(
            ceil(count("*") / _ROWS_PER_PART).alias("_parts")
        )
        salted_results = skew_join(results, salt_counts, keys).select(
            *results.columns, pmod(xxhash64(*results.columns), "_parts").alias("_part")
        )
        all_salts = explode_outer(sequence(lit(0), col("_parts") - 1))
        salted_requests = join_results_or_errors(
            requests, salt_counts, keys, error_message
        ).withColumn("_part", all_salts)
        joined = skew_join(salted_requests, salted_results, salted_keys, "left")
        return joined.select(*requests.columns, *results.drop(*keys).columns, "error")
    joined = skew_join(requests, results.withColumn("_found", lit(True)), keys, "left")
    return joined.withColumn("error", when(col("_found").isNull(), error_message)).drop(
        "_found"
    )
