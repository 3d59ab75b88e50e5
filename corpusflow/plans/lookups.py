"""A query that replays all logged requests against SQL functions installed in one schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    isnotnull,
    json_array_length,
    lit,
    size,
    when,
)

from corpusflow import sql
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.datasets import read_datasets
from corpusflow.sql import calls


def install_lookup_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the lookups as persistent SQL functions and replay all requests in a new session."""
    warehouse = warehouse or Warehouse.temporary(spark)
    registry_dfs = read_datasets(spark, data_dir, "companies", "officers", "filings")
    market_dfs = read_datasets(
        spark, data_dir, "api_responses", "price_ticks", "symbol_facts"
    )
    sql.register_registry_functions(*registry_dfs, warehouse)
    sql.register_market_functions(*market_dfs, warehouse)
    sql.register_web_functions(*read_datasets(spark, data_dir, "web_pages"), warehouse)

    request_logs = read_datasets(
        spark.newSession(), data_dir, "search_requests", "lookup_requests"
    )
    searches = request_logs[0]
    lookups = calls.split_by_tool(request_logs[1])
    prefix = f"{warehouse.schema}."
    item_count = json_array_length(get_json_object("result", "$.items"))
    record_count = when(isnotnull("error"), 0).otherwise(coalesce(item_count, lit(1)))

    def select_output(df: DataFrame, count_col: Column) -> DataFrame:
        count_col = count_col.cast("long").alias("record_count")
        return df.select("tool", "request_id", count_col, "error", "result")

    results = (
        select_output(
            calls.execute_registry_calls(searches, lookups, prefix), record_count
        )
        .union(
            select_output(
                calls.execute_market_calls(lookups, prefix), col("record_count")
            )
        )
        .union(
            select_output(
                calls.execute_web_calls(searches, lookups, prefix), size("urls")
            )
        )
    )
    warehouse.overwrite_table("answers", results)
    return warehouse.read("answers")
