"""Shared Spark helpers for the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from corpusflow.llm.arrays import iter_batch_slices

SLICE_BYTES = 1 << 20

ColumnFunction = Callable[[Column], Column]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def text_key(text: Column) -> Column:
    """Return a 128-bit content hash to use as a join key, so joins do not rely on unique IDs."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> ColumnFunction:
    """Create an Arrow UDF that calls ``func`` on slices of up to about ``max_bytes``.

    This bounds its working memory regardless of the session's Arrow batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_batch_slices(batches, max_bytes))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_expr)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in field_names}).drop(
        temp_col
    )


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``(key, value)`` results and return the joined DataFrame and value column name.

    Unmatched keys get a null value. Materialize ``results_df`` first so that adaptive query
    execution (AQE) can split skewed keys.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "result")
    joined_df = df.withColumn(key_col, key).join(
        results_df.toDF(key_col, value_col), key_col, "left"
    )
    return joined_df.drop(key_col), value_col


def join_on_integer_key(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on an integer key in a way that allows AQE skew join optimization.

    Spark does not split a skewed join that shares its partitioning with an aggregate. Joining on
    the key's bitwise complement forces a separate partitioning and, unlike a struct key, preserves
    the fast numeric sort.
    """
    complement = bitwise_not(key)
    right_df = right_df.withColumn("_complement", complement).drop(key)
    return left_df.join(right_df, complement == col("_complement"), how).drop(
        "_complement"
    )
