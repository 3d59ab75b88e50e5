"""Skew-resistant ranking within groups that never sends a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from corpusflow.operators.joins import skew_join
from corpusflow.sources.scratch import materialize

# Scores are rounded to this many decimals, so floating-point summation order cannot affect ranks.
SCORE_DECIMALS = 6
# Number of salt buckets used to prune a group with a per-key limit before the final ranking.
RANKING_PARTITIONS = 1024

SortOrder = Sequence[Column | str]


def score_desc(score_column: str = "score", decimals: int = SCORE_DECIMALS) -> Column:
    """Return a descending sort expression on the rounded score."""
    return F.round(score_column, decimals).desc()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as lowest.

    Each task shuffles at most one row per key, with only the columns used downstream.
    """
    descending_order = [desc_nulls_last(column) for column in order]
    return top_per_key(df, keys, descending_order, 1, "_newness").drop("_newness")


def top_rows(
    df: DataFrame, order: SortOrder, limit: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only those rows go to a single partition."""
    first_rows = df.orderBy(*order).limit(limit)
    return first_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order))
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows for each key, ranked from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    Larger limits fall back to ``number_rows``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
    numbered = number_rows(df, keys, order, position=rank_column).filter(
        col(rank_column) < limit
    )
    return numbered.withColumn(rank_column, (col(rank_column) + 1).cast("int")).drop(
        "total_results"
    )


def top_per_key_dynamic_limit(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit_column: str,
    spread_by: str,
) -> DataFrame:
    """Return the top rows for each key, reading the per-key limit from ``limit_column``.

    Spark cannot apply a non-constant limit before a shuffle, so the keys are salted with a hash of
    ``spread_by`` and the limit is first applied within each salt bucket.
    """
    salt = pmod(F.hash(spread_by), lit(RANKING_PARTITIONS))
    for partition_keys in ([*keys, salt], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        df = df.withColumn("rank", row_number).filter(col("rank") <= col(limit_column))
    return df


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, position: str = "position"
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``total_results``.

    ``order`` must have no ties. Rows are range-partitioned evenly, so large groups span partitions.
    A row's position is its index in the group within its partition, plus the group's row count in
    earlier partitions.
    """
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    sorted_rows = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_rows.withColumns(id_columns))
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            "_slice",
            (preceding_count - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("total_results"),
        )
    )
    return skew_join(partitioned, offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(position), "total_results"
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    sequence: Column,
    value: Column,
    output_column: str,
    span: int = 10_000,
) -> DataFrame:
    """Add the last non-null ``value`` among the key's rows with a lower ``sequence``.

    ``sequence`` must be an integer, unique within a key. Long histories are split into buckets of
    width ``span``, and only each bucket's last non-null value is carried forward to later buckets.
    """
    bucketed = df.withColumns(
        {"_step": sequence, "_span": floor(sequence / span), "_value": value}
    )

    def get_previous_non_null(order_column: str, *partition_keys: str) -> Column:
        preceding_window = Window.partitionBy(*partition_keys).orderBy(order_column)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(preceding_window)

    last_value = max_by("_value", when(col("_value").isNotNull(), col("_step")))
    carried_values = (
        bucketed.groupBy(key, "_span")
        .agg(last_value.alias("_value"))
        .select(key, "_span", get_previous_non_null("_span", key).alias("_carried"))
    )
    previous_value = coalesce(get_previous_non_null("_step", key, "_span"), "_carried")
    return bucketed.join(carried_values, [key, "_span"]).select(
        *df.columns, previous_value.alias(output_column)
    )
