"""Pagination of ordered result sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    sort_array,
    struct,
)

from corpusflow.operators.joins import skew_join
from corpusflow.operators.ranking import SortOrder, number_rows

# Block size for the range join between pages and rows. Joining on the block number compares a page
# with only a few blocks of a large result set instead of all its rows.
BLOCK_ROWS = 128


def paginate(
    df: DataFrame, key: str, order: SortOrder, page_requests: DataFrame
) -> DataFrame:
    """Return each requested page's rows, with their ``position`` and the key's ``total_results``.

    ``page_requests`` has ``key``, a zero-based ``start_index`` and ``items_per_page``; its other
    columns are passed through. An empty page yields one row with the total and nulls.
    """
    totals = df.groupBy(key).agg(count("*").alias("total_results"))
    blocks = expr(page_blocks_sql("start_index", "items_per_page", "total_results"))
    requested_blocks = (
        skew_join(page_requests, totals, [key], "left")
        .fillna({"total_results": 0})
        .withColumn("_page_block", explode_outer(blocks))
    )
    numbered = (
        number_rows(df, [key], order)
        .drop("total_results")
        .withColumnRenamed(key, "_list")
    )
    join_condition = expr(
        f"`{key}` = _list AND {page_join_condition_sql('start_index', 'items_per_page', '_page_block')}"
    )
    return (
        requested_blocks.join(numbered, join_condition, "left")
        .withColumn("position", col("position").cast("int"))
        .drop("_list", "_page_block")
    )


def paginate_all(
    df: DataFrame, key: str, order: SortOrder, item_column: str, items_per_page: int
) -> DataFrame:
    """Split each key's rows into pages, collecting ``item_column`` in order into ``items``."""
    start_index = col("position") - col("position") % items_per_page
    return (
        number_rows(df, [key], order)
        .groupBy(key, start_index.alias("start_index"))
        .agg(
            count("*").cast("int").alias("item_count"),
            sort_array(collect_list(struct("position", item_column)))[
                item_column
            ].alias("items"),
            F.max("total_results").alias("total_results"),
        )
    )


def page_blocks_sql(offset: str, page_size: str, total_rows: str) -> str:
    """Build SQL for the array of block numbers a page spans, or null for an empty page."""
    first_position = f"greatest({offset}, 0)"
    last_position = f"(least(CAST({offset} AS BIGINT) + {page_size}, {total_rows}) - 1)"
    blocks = (
        f"sequence({first_position} DIV {BLOCK_ROWS}, {last_position} DIV {BLOCK_ROWS})"
    )
    return f"CASE WHEN {first_position} <= {last_position} THEN {blocks} END"


def page_join_condition_sql(offset: str, page_size: str, block: str) -> str:
    """Build the SQL condition that joins one block of a page to its rows by ``position``."""
    return (
        f"position DIV {BLOCK_ROWS} = {block} "
        f"AND position >= {offset} AND position - {offset} < {page_size}"
    )
