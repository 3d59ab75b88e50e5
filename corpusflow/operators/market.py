"""Lookups and reports over market data.

Lookup requests have ``request_id`` and a symbol as ``subject``, which must match exactly. A
request with no results gets one row with ``error`` set.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from corpusflow.functions.documents import document_or_error
from corpusflow.functions.text import literal_sql
from corpusflow.operators import fundamentals, prices
from corpusflow.operators.envelopes import aggregate_documents
from corpusflow.operators.joins import filter_requested_keys, join_results_or_errors
from corpusflow.operators.ranking import number_rows
from corpusflow.operators.responses import get_priced_quotes
from corpusflow.sources.scratch import materialize

# Error message templates for lookups with no results and for an invalid statement type.
NOT_FOUND_MESSAGES = {
    "get_stock_info": "No data found for symbol: %s",
    "get_stock_history": "No historical data found for symbol: %s",
    "get_financials": "No financial data found for symbol: %s",
    "get_recommendations": "No recommendations found for symbol: %s",
    "get_dividends": "No dividend data found for symbol: %s",
}
INVALID_STATEMENT_TYPE = (
    "Invalid statement_type: %s. Use 'income', 'balance', or 'cashflow'"
)

LOOKUPS = tuple(NOT_FOUND_MESSAGES)

# Section label for each lookup in the ticker report.
REPORT_SECTIONS = {
    "get_stock_info": "Stock Info",
    "get_stock_history": "Stock History",
    "get_financials": "Financials",
    "get_recommendations": "Recommendations",
    "get_dividends": "Dividends",
}


def error_sql(lookup: str) -> str:
    """Return SQL for the error message when a lookup of ``symbol`` has no results."""
    not_found_sql = f"format_string({literal_sql(NOT_FOUND_MESSAGES[lookup])}, symbol)"
    if lookup != "get_financials":
        return not_found_sql
    type_sql = "coalesce(statement_type, 'None')"
    invalid_type_sql = (
        f"format_string({literal_sql(INVALID_STATEMENT_TYPE)}, {type_sql})"
    )
    return f"if(statement_type IN {fundamentals.STATEMENT_TYPES}, {not_found_sql}, {invalid_type_sql})"


def get_stock_info(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest quote document for each requested symbol, if it has a market price."""
    quotes = get_priced_quotes(filter_requested_keys(responses, "subject", requests))
    stock_info = quotes.selectExpr(
        "symbol", "fetched_at", "regular_market_price", "body AS info"
    )
    return _join_lookup_results("get_stock_info", requests, stock_info)


def get_stock_history(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return bars at each request's ``interval_val``, over the ``period`` up to the last trade."""
    symbol_requests = requests.withColumnRenamed("subject", "symbol")
    bars = prices.build_price_histories(ticks, symbol_requests)
    extra_keys = ("period", "interval_val")
    joined = _join_lookup_results(
        "get_stock_history", requests, bars, *extra_keys, long_results=True
    )
    return joined.drop(*extra_keys)


def get_financials(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the statement for each request's ``statement_type``, by date and line item."""
    grids = fundamentals.build_statement_grids(
        filter_requested_keys(facts, "symbol", requests)
    )
    return _join_lookup_results(
        "get_financials", requests, grids, "statement_type", long_results=True
    )


def get_recommendations(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all analyst ratings for each requested symbol."""
    ratings = fundamentals.get_distinct_ratings(
        filter_requested_keys(facts, "symbol", requests)
    )
    return _join_lookup_results(
        "get_recommendations", requests, ratings, long_results=True
    )


def get_dividends(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all dividend payments for each requested symbol."""
    payments = fundamentals.get_dividend_payments(
        filter_requested_keys(facts, "symbol", requests)
    )
    return _join_lookup_results("get_dividends", requests, payments)


def build_ticker_report(
    requests: DataFrame, responses: DataFrame, ticks: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build five labelled JSON sections per requested symbol, each of which can fail independently.

    The sections are the quote, five days of daily bars, income statement, ratings and dividends.
    """
    symbol_requests = requests.select(col("subject").alias("symbol")).distinct()
    params = {"period": "5d", "interval_val": "1d", "statement_type": "income"}
    symbol_requests = symbol_requests.withColumns(
        {name: lit(value) for name, value in params.items()}
    )
    facts = filter_requested_keys(facts, "symbol", requests)

    quotes = get_priced_quotes(filter_requested_keys(responses, "subject", requests))
    bars = prices.build_bar_blocks(prices.build_price_histories(ticks, symbol_requests))
    income = fundamentals.build_statement_documents(facts.filter("kind = 'income'"))
    ratings = fundamentals.build_rating_blocks(facts)
    payments = fundamentals.get_dividend_payments(facts)
    cell_count = col("period_count").cast("long") * col("line_count")

    def build_documents(
        df: DataFrame, document_sql: str, keys: Sequence[str] = ("symbol",)
    ) -> DataFrame:
        record_count = F.sum("block_size") if "block_size" in df.columns else count("*")
        return aggregate_documents(df, keys, document_sql, record_count=record_count)

    documents = {
        "get_stock_info": quotes.selectExpr(
            "symbol", "1L AS record_count", "body AS document"
        ),
        "get_stock_history": build_documents(
            bars, prices.HISTORY_DOCUMENT_SQL, prices.HISTORY_REQUEST_KEYS
        ),
        "get_financials": income.withColumn("record_count", cell_count),
        "get_recommendations": build_documents(
            ratings, fundamentals.RATINGS_DOCUMENT_SQL
        ),
        "get_dividends": build_documents(payments, fundamentals.DIVIDENDS_DOCUMENT_SQL),
    }

    def build_section(lookup: str) -> DataFrame:
        results = documents[lookup].select("symbol", "record_count", "document")
        return join_results_or_errors(
            symbol_requests, results, ["symbol"], expr(error_sql(lookup))
        ).select(
            col("symbol").alias("subject"),
            lit(REPORT_SECTIONS[lookup]).alias("section"),
            coalesce("record_count", lit(0)).alias("record_count"),
            "error",
            document_or_error().alias("result"),
        )

    return reduce(DataFrame.union, map(build_section, LOOKUPS))


def build_stock_screen(
    responses: DataFrame, ticks: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return quoted symbols with sector rank by market cap, one-year change and rating counts."""
    quotes = get_priced_quotes(responses).select(
        "symbol", "sector", "market_cap", "pe_ratio"
    )
    ranked = number_rows(
        materialize(quotes), ["sector"], [desc("market_cap"), "symbol"]
    )
    price_changes = prices.compute_price_change(ticks, "1y").withColumnRenamed(
        "change", "change_1y"
    )
    return (
        ranked.select(
            *quotes.columns, (col("position") + 1).cast("int").alias("sector_rank")
        )
        .join(price_changes, "symbol", "left")
        .join(fundamentals.count_latest_ratings(facts), "symbol", "left")
        .fillna(0, list(fundamentals.RATING_CATEGORIES))
    )


def _join_lookup_results(
    lookup: str,
    requests: DataFrame,
    results: DataFrame,
    *extra_keys: str,
    long_results: bool = False,
) -> DataFrame:
    symbol_requests = requests.select(
        "request_id", col("subject").alias("symbol"), *extra_keys
    )
    keys = ["symbol", *extra_keys]
    joined = join_results_or_errors(
        symbol_requests, results, keys, expr(error_sql(lookup)), long_results
    )
    return joined.withColumnRenamed("symbol", "subject")
