"""Execute logged tool calls using the SQL functions. ``prefix`` is ``"<schema>."`` or empty."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, from_json

from corpusflow.operators.requests import EXTRACT_DEFAULTS, SEARCH_DEFAULTS
from corpusflow.sources.scratch import materialize_partitioned

# Argument columns for each tool in the lookup request log.
_PAGING = "items_per_page, start_index"
_REGISTRY_LOOKUPS = {
    "get_company_profile": "subject",
    "get_company_officers": f"subject, {_PAGING}",
    "get_filing_history": f"subject, {_PAGING}",
}
_MARKET_LOOKUPS = {
    "get_stock_info": "subject",
    "get_stock_history": "subject, period, interval_val",
    "get_financials": "subject, statement_type",
    "get_recommendations": "subject",
    "get_dividends": "subject",
}
_WEB_LOOKUPS = {"extract": ", ".join(["subject", *EXTRACT_DEFAULTS])}


def split_by_tool(lookups_df: DataFrame) -> DataFrame:
    """Materialize the lookup log partitioned by tool, so each function scans only its own calls.

    A function scans its calls twice: once for the distinct arguments and once to join back results.
    """
    return materialize_partitioned(
        lookups_df, "tool", [*_REGISTRY_LOOKUPS, *_MARKET_LOOKUPS, *_WEB_LOOKUPS]
    )


def execute_registry_calls(
    searches_df: DataFrame, lookups_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return ``result``, ``item_ids``, ``total_results`` and ``error`` for each registry call."""
    responses_df = _execute_calls(
        searches_df, prefix, search_companies=f"search_query, {_PAGING}"
    ).union(_execute_calls(lookups_df, prefix, **_REGISTRY_LOOKUPS))
    item_type = (
        "struct<company_number: string, appointment_id: string, filing_id: string>"
    )
    schema = f"company_number string, items array<{item_type}>, total_results bigint, error string"
    ids = "transform(content.items, i -> coalesce(i.company_number, i.appointment_id, i.filing_id))"
    return responses_df.withColumn("content", from_json("result", schema)).selectExpr(
        "tool",
        "request_id",
        f"coalesce(content.company_number, array_join({ids}, ',')) AS item_ids",
        "if(content.company_number IS NULL, content.total_results, 1) AS total_results",
        "content.error",
        "result",
    )


def execute_market_calls(lookups_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return ``result``, ``record_count`` and ``error`` for each market call."""
    responses_df = _execute_calls(lookups_df, prefix, **_MARKET_LOOKUPS)
    record_count = """CASE
        WHEN error IS NOT NULL THEN 0
        WHEN tool = 'get_stock_info' THEN 1
        WHEN tool = 'get_stock_history' THEN json_array_length(get_json_object(result, '$.data'))
        WHEN tool = 'get_dividends' THEN json_array_length(get_json_object(result, '$.dividends'))
        WHEN tool = 'get_recommendations'
            THEN json_array_length(get_json_object(result, '$.recommendations'))
        ELSE aggregate(
            map_values(from_json(result, 'data map<string, map<string, double>>').data),
            0L, (cells, lines) -> cells + size(lines))
        END"""
    return responses_df.withColumn(
        "error", from_json("result", "error string")["error"]
    ).select(
        "request_id",
        "tool",
        expr(record_count).alias("record_count"),
        "error",
        "result",
    )


def execute_web_calls(
    searches_df: DataFrame, lookups_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return ``result``, ``urls`` and ``error`` for each web search and extract call."""
    search_args = ", ".join(SEARCH_DEFAULTS)
    responses_df = _execute_calls(
        searches_df, f"{prefix}web_", search=f"search_query, {search_args}"
    ).union(_execute_calls(lookups_df, f"{prefix}web_", **_WEB_LOOKUPS))
    content = from_json("result", "results array<struct<url: string>>, error string")
    return responses_df.withColumn("content", content).select(
        "tool",
        "request_id",
        coalesce("content.results.url", array()).alias("urls"),
        "content.error",
        "result",
    )


def _execute_calls(
    requests_df: DataFrame, prefix: str, **args_by_tool: str
) -> DataFrame:
    """Call each tool's SQL function on that tool's requests and union the results."""
    response_dfs = (
        requests_df.filter(col("tool") == tool).selectExpr(
            "tool", "request_id", f"{prefix}{tool}({args_sql}) AS result"
        )
        for tool, args_sql in args_by_tool.items()
    )
    return reduce(DataFrame.union, response_dfs)
