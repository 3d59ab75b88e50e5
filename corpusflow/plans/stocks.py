"""Queries over quotes, trades, statements, ratings and dividends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusflow.operators import fundamentals, market, prices, responses
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.datasets import read_dataset, read_datasets, read_lookups
from corpusflow.sql import register_market_functions
from corpusflow.sql.calls import execute_market_calls

_MARKET_DATASETS = ("api_responses", "price_ticks", "symbol_facts")


def get_stock_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote document for each requested symbol."""
    requests = read_lookups(spark, data_dir, "get_stock_info")
    return market.get_stock_info(
        read_dataset(spark, data_dir, "api_responses"), requests
    )


def get_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLCV bars for each request's symbol, period and interval."""
    requests = read_lookups(spark, data_dir, "get_stock_history")
    return market.get_stock_history(
        read_dataset(spark, data_dir, "price_ticks"), requests
    )


def get_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested financial statement, with a row for every date and line item pair."""
    requests = read_lookups(spark, data_dir, "get_financials")
    return market.get_financials(
        read_dataset(spark, data_dir, "symbol_facts"), requests
    )


def get_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst ratings for each requested symbol."""
    requests = read_lookups(spark, data_dir, "get_recommendations")
    return market.get_recommendations(
        read_dataset(spark, data_dir, "symbol_facts"), requests
    )


def get_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividend payments for each requested symbol."""
    requests = read_lookups(spark, data_dir, "get_dividends")
    return market.get_dividends(read_dataset(spark, data_dir, "symbol_facts"), requests)


def ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of five JSON documents for each symbol in the lookup log."""
    requests = read_lookups(spark, data_dir, *market.LOOKUPS)
    return market.build_ticker_report(
        requests, *read_datasets(spark, data_dir, *_MARKET_DATASETS)
    )


def stock_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted symbols by sector market cap rank, one-year change and analyst ratings."""
    return market.build_stock_screen(*read_datasets(spark, data_dir, *_MARKET_DATASETS))


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of OHLCV bars for every symbol at all 13 intervals."""
    warehouse = Warehouse.temporary(spark)
    bars = prices.build_bars_at_all_intervals(
        read_dataset(spark, data_dir, "price_ticks")
    )
    warehouse.overwrite_table("price_bars", bars)
    return warehouse.read("price_bars")


def history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per symbol with its full daily history, plus a summary."""
    return prices.build_history_documents(read_dataset(spark, data_dir, "price_ticks"))


def history_with_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with trailing dividend yields and dividend-adjusted closes."""
    payments = fundamentals.get_dividend_payments(
        read_dataset(spark, data_dir, "symbol_facts")
    )
    return prices.history_with_dividends(
        read_dataset(spark, data_dir, "price_ticks"), payments
    )


def statement_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per financial statement."""
    return fundamentals.build_statement_documents(
        read_dataset(spark, data_dir, "symbol_facts")
    )


def financials_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot key statement metrics to one row per symbol and year end, with margin and growth."""
    return fundamentals.pivot_financials(read_dataset(spark, data_dir, "symbol_facts"))


def parse_stock_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored quote response into typed columns."""
    raw_responses = read_dataset(spark, data_dir, "api_responses").filter(
        "kind = 'quote'"
    )
    quotes = raw_responses.select("response_id", col("subject").alias("symbol"), "body")
    return responses.parse_stock_info(quotes).drop("body", "regular_market_price")


def response_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored responses by outcome: success, error, or a malformed or missing body."""
    return responses.response_error_summary(
        read_dataset(spark, data_dir, "api_responses")
    )


def sql_market_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged market request through the SQL functions."""
    register_market_functions(*read_datasets(spark, data_dir, *_MARKET_DATASETS))
    return execute_market_calls(read_dataset(spark, data_dir, "lookup_requests"))
