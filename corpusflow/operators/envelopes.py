"""Aggregate groups of rows into JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_documents(
    df: DataFrame, keys: Sequence[str], document_sql: str, **aggregations: Column
) -> DataFrame:
    """Return one row per key with the named ``aggregations`` and a ``document`` column.

    ``document_sql`` is the aggregate expression that builds the document. Each document is a single
    value, so its group must fit in one task's memory. Filter the input to the requested keys and
    the rows the document needs before calling this.
    """
    agg_columns = [expr.alias(name) for name, expr in aggregations.items()]
    return df.groupBy(*keys).agg(*agg_columns, F.expr(document_sql).alias("document"))
