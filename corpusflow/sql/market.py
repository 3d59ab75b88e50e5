"""SQL functions for the five market data lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from corpusflow.functions.periods import first_minute_sql, period_start_sql, time_sql
from corpusflow.operators import fundamentals, prices
from corpusflow.operators.fundamentals import (
    DIVIDENDS_DOCUMENT_SQL,
    RATINGS_DOCUMENT_SQL,
    STATEMENT_DOCUMENT_SQL,
)
from corpusflow.operators.market import error_sql
from corpusflow.operators.responses import get_priced_quotes
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.catalog import Warehouse
from corpusflow.sql.define import Namespace


def register_market_functions(
    responses: DataFrame,
    ticks: DataFrame,
    facts: DataFrame,
    warehouse: Warehouse | None = None,
) -> None:
    """Create or replace the market SQL functions in the warehouse or the session.

    - ``get_stock_info(symbol)``
    - ``get_stock_history(symbol, period, interval_val)``
    - ``get_financials(symbol, statement_type)``
    - ``get_recommendations(symbol)``
    - ``get_dividends(symbol)``
    """
    namespace = Namespace(ticks.sparkSession, warehouse)

    def define_lookup(
        name: str, description: str, df: DataFrame, document_sql: str, *extra_keys: str
    ) -> None:
        comment = f"{description} of a symbol"
        keys = ["symbol", *extra_keys]
        namespace.define_keyed(name, comment, df, keys, document_sql, error_sql(name))

    quotes = get_priced_quotes(responses)
    statements = fundamentals.build_statement_series(facts)
    ratings = fundamentals.build_rating_blocks(facts)
    dividends = fundamentals.get_dividend_payments(facts)
    define_lookup("get_stock_info", "The latest quote", quotes, "max(body)")
    _define_history(namespace, ticks)
    define_lookup(
        "get_financials",
        "A statement",
        statements,
        STATEMENT_DOCUMENT_SQL,
        "statement_type",
    )
    define_lookup(
        "get_recommendations", "The analyst ratings", ratings, RATINGS_DOCUMENT_SQL
    )
    define_lookup(
        "get_dividends", "The dividend payments", dividends, DIVIDENDS_DOCUMENT_SQL
    )


def _define_history(namespace: Namespace, ticks: DataFrame) -> None:
    name = "get_stock_history"
    last_trades = broadcast_if_small(prices.last_trades(ticks))
    # `<=>` has the same effect as `skew_join` and still allows predicate pushdown of a literal symbol.
    ticks_with_as_of = ticks.join(
        last_trades.toDF("traded", "as_of"), expr("symbol <=> traded")
    )
    partial_bars = prices.history_pieces(ticks_with_as_of.drop("traded"), "1m")
    query = f"""
        WITH asked AS (SELECT symbol AS wanted, period AS span, interval_val AS bar_length),
        calls AS (
          SELECT wanted, span AS period, bar_length AS interval_val,
                 {period_start_sql("as_of", "span")} AS since
          FROM asked JOIN {namespace.table("last_trades", last_trades)} traded ON traded.symbol = wanted
        ),
        placed AS (
          SELECT pieces.*, calls.period, calls.interval_val,
                 {first_minute_sql("first_minute", "calls.interval_val")} AS start
          FROM calls JOIN {namespace.table("history_pieces", partial_bars)} pieces
            ON pieces.symbol <=> wanted AND opened_at >= since
        ),
        bars AS (
          SELECT symbol, period, interval_val, {time_sql("start")} AS bar_start,
                 {", ".join(prices.ROLL_UP_SQL)}
          FROM placed WHERE start IS NOT NULL GROUP BY symbol, period, interval_val, start
        ),
        blocks AS (
          SELECT symbol, period, interval_val, {prices.BAR_BLOCK_KEY_SQL} AS block,
                 {", ".join(prices.BAR_BLOCK_SQL)}
          FROM bars GROUP BY symbol, period, interval_val, block
        )
        SELECT max(document) FROM (
          SELECT {prices.HISTORY_DOCUMENT_SQL} AS document
          FROM blocks GROUP BY symbol, period, interval_val
        )"""
    comment = "Open, high, low, close and volume bars of a symbol"
    namespace.define(
        name, comment, prices.HISTORY_REQUEST_KEYS, {}, query, error_sql(name)
    )
