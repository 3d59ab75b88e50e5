"""Aggregate trades into open, high, low, close and volume (OHLCV) bars.

Ticks are aggregated at the finest required interval, and coarser bars are rolled up from those.
The number of bars per symbol is bounded by its time range, regardless of tick count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    product,
    struct,
    try_divide,
    unix_date,
    when,
)

from corpusflow.functions.documents import block_sql, blocked_object_sql, struct_sql
from corpusflow.functions.periods import (
    INTERVALS,
    INTRADAY_INTERVALS,
    PERIODS,
    bar_label_sql,
    first_minute_sql,
    minute_sql,
    period_start_sql,
    time_sql,
)
from corpusflow.operators.envelopes import aggregate_documents
from corpusflow.operators.joins import skew_join
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.scratch import materialize

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
HISTORY_REQUEST_KEYS = ("symbol", "period", "interval_val")

# Aggregations that roll bars up to a coarser interval. `opened_at` is a bar's first tick time.
ROLL_UP_SQL = (
    "min_by(open, opened_at) AS open",
    "max(high) AS high",
    "min(low) AS low",
    "max_by(close, opened_at) AS close",
    "sum(volume) AS volume",
    "sum(tick_count) AS tick_count",
    "min(opened_at) AS opened_at",
)

_BAR_RECORD_SQL = struct_sql(
    Date=bar_label_sql("bar_start", "interval_val"),
    **{name.title(): name for name in OHLCV_COLUMNS},
)
# Bars are serialized to JSON in quarterly blocks, which are then aggregated into one document per
# symbol, period and interval.
BAR_BLOCK_KEY_SQL = "trunc(CAST(bar_start AS DATE), 'QUARTER')"
BAR_BLOCK_SQL = block_sql(_BAR_RECORD_SQL, "bar_start")
HISTORY_DOCUMENT_SQL = blocked_object_sql(
    "data", symbol="symbol", period="period", interval="interval_val"
)


def aggregate_ticks_to_bars(
    ticks: DataFrame, interval: str | None, *keys: Column | str
) -> DataFrame:
    """Aggregate distinct priced ticks into bars per symbol and ``keys``, split at hour boundaries.

    Deduplication and aggregation share one shuffle by symbol and hour. ``tick_id`` breaks timestamp
    ties. If ``interval`` is None, it is read from each tick's ``interval_val``.
    Each bar is identified by its ``first_minute``.
    """
    tick_order = struct("ts", "tick_id")
    start_sql = first_minute_sql(
        minute_sql("ts"), f"'{interval}'" if interval else "interval_val"
    )
    unique_ticks = (
        ticks.filter(isnotnull("price"))
        .withColumn("hour", floor(expr(minute_sql("ts")) / 60))
        .repartition("hour", "symbol")
        .distinct()
    )
    # This is a sort-based aggregation, which is much faster with the higher-cardinality key first.
    bars = unique_ticks.groupBy(
        expr(start_sql).alias("first_minute"), "hour", "symbol", *keys
    ).agg(
        min_by("price", tick_order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", tick_order).alias("close"),
        F.sum(coalesce("volume", lit(0))).alias("volume"),
        count("*").alias("tick_count"),
        F.min("ts").alias("opened_at"),
    )
    return bars.drop("hour")


def bar_start() -> Column:
    """Return the bar's start timestamp."""
    return expr(time_sql("first_minute")).alias("bar_start")


def build_bars_at_all_intervals(ticks: DataFrame) -> DataFrame:
    """Build each symbol's full bar history at all 13 intervals."""

    def resample(bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
        exploded = bars.withColumn("interval_val", explode(lit(list(intervals))))
        return _roll_up(exploded, ["symbol", "interval_val"])

    minute_bars = materialize(aggregate_ticks_to_bars(ticks, "1m")).withColumn(
        "interval_val", lit("1m")
    )
    intraday_bars = resample(
        minute_bars, [code for code in INTRADAY_INTERVALS if code != "1m"]
    )
    coarse_intervals = [code for code in INTERVALS if code not in INTRADAY_INTERVALS]
    return (
        minute_bars.unionByName(intraday_bars)
        .unionByName(resample(resample(minute_bars, ["1d"]), coarse_intervals))
        .select("symbol", "interval_val", bar_start(), *OHLCV_COLUMNS, "tick_count")
    )


def last_trades(ticks: DataFrame) -> DataFrame:
    """Return each symbol's last trade time, ``as_of``, at which all its lookback periods end."""
    return (
        ticks.filter(isnotnull("price"))
        .groupBy("symbol")
        .agg(F.max("ts").alias("as_of"))
    )


def history_pieces(ticks: DataFrame, interval: str | None) -> DataFrame:
    """Build partial bars that never cross a period boundary. ``ticks`` must have ``as_of``.

    Periods look back whole days or months from ``as_of``, so they all start at its time of day.
    Splitting the bars at that time therefore covers every period.
    """
    later_in_day = expr(
        f"{_time_of_day_sql('ts')} > {_time_of_day_sql('as_of')}"
    ).alias("later_in_day")
    return aggregate_ticks_to_bars(ticks, interval, later_in_day).drop("later_in_day")


def build_price_histories(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Build bars for each distinct ``symbol``, ``period`` and ``interval_val`` in ``requests``.

    Unknown codes yield no bars, so a symbol has at most 11 x 13 distinct requests. Its ticks are
    aggregated once for all of them, at only the lookback and granularity they require.
    """
    is_supported = col("period").isin(*PERIODS) & col("interval_val").isin(*INTERVALS)
    any_intraday = bool_or(col("interval_val").isin(*INTRADAY_INTERVALS))
    symbol_requests = broadcast_if_small(
        requests.select(*HISTORY_REQUEST_KEYS)
        .filter(is_supported)
        .distinct()
        .join(last_trades(ticks), "symbol")
        .withColumn("since", expr(period_start_sql("as_of", "period")))
        .groupBy("symbol", "as_of")
        .agg(
            collect_list(struct("period", "interval_val", "since")).alias("calls"),
            F.min("since").alias("earliest"),
            when(any_intraday, "1m").otherwise("1d").alias("interval_val"),
        )
    )
    ticks_in_range = skew_join(ticks, symbol_requests.drop("calls"), ["symbol"]).filter(
        "ts >= earliest"
    )
    partial_bars = history_pieces(ticks_in_range.drop("earliest"), None)
    partial_bars = skew_join(
        partial_bars, symbol_requests.select("symbol", "calls"), ["symbol"]
    )
    period_bars = partial_bars.select("*", inline("calls")).filter("opened_at >= since")
    return _roll_up(period_bars, HISTORY_REQUEST_KEYS).select(
        *HISTORY_REQUEST_KEYS, bar_start(), *OHLCV_COLUMNS
    )


def build_bar_blocks(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Serialize each request's bars into JSON blocks for ``HISTORY_DOCUMENT_SQL``."""
    block_key = expr(BAR_BLOCK_KEY_SQL).alias("block")
    return bars.groupBy(*HISTORY_REQUEST_KEYS, block_key).agg(
        *map(expr, BAR_BLOCK_SQL), *extra_aggs
    )


def build_history_documents(ticks: DataFrame) -> DataFrame:
    """Build one JSON ``document`` of all daily bars per symbol, with summary statistics."""
    request_columns = {"period": lit("max"), "interval_val": lit("1d")}
    blocks = build_bar_blocks(
        _roll_up(
            aggregate_ticks_to_bars(ticks, "1d").withColumns(request_columns),
            HISTORY_REQUEST_KEYS,
        ).select("*", bar_start()),
        F.min("bar_start").alias("first"),
        F.max(struct("bar_start", "close")).alias("last"),
        F.sum("volume").alias("volume"),
    )
    return aggregate_documents(
        blocks,
        HISTORY_REQUEST_KEYS,
        HISTORY_DOCUMENT_SQL,
        bar_count=F.sum("block_size").cast("int"),
        first_date=F.min("first").cast("date"),
        last_date=F.max("last")["bar_start"].cast("date"),
        last_close=F.max("last")["close"],
        total_volume=F.sum("volume"),
    ).drop(*request_columns)


def compute_price_change(ticks: DataFrame, period: str) -> DataFrame:
    """Compute each symbol's relative ``change`` from the first to the last price of a period."""
    priced_ticks = ticks.filter(isnotnull("price"))
    period_start = expr(period_start_sql("max(ts)", f"'{period}'")).alias("since")
    start_by_symbol = broadcast_if_small(
        priced_ticks.groupBy("symbol").agg(period_start)
    )
    tick_order = struct("ts", "tick_id")
    change = try_divide(max_by("price", tick_order), min_by("price", tick_order)) - 1
    period_ticks = skew_join(priced_ticks, start_by_symbol, ["symbol"]).filter(
        "ts >= since"
    )
    return period_ticks.groupBy("symbol").agg(change.alias("change"))


def history_with_dividends(ticks: DataFrame, payments: DataFrame) -> DataFrame:
    """Return daily closes with trailing 365-day dividends, trailing yield and adjusted close.

    Closes and payments are merged into one timeline per symbol with at most one row per day, so
    window functions can replace range joins. Each payment scales all earlier closes by
    ``1 - dividend / previous_close``.
    """
    closes = (
        ticks.filter(isnotnull("price"))
        .groupBy(col("ts").cast("date").alias("trade_date"), "symbol")
        .agg(max_by("price", struct("ts", "tick_id")).alias("close"))
    )
    dividends = payments.filter("dividend > 0").withColumnRenamed(
        "payment_date", "trade_date"
    )
    timeline = closes.join(dividends, ["symbol", "trade_date"], "full")

    date_window = Window.partitionBy("symbol").orderBy(unix_date("trade_date"))
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("trade_date"))
    trailing_dividends = F.sum("dividend").over(date_window.rangeBetween(-364, 0))
    previous_close = last("close", ignorenulls=True).over(preceding_window)
    dividend = col("dividend")
    close = col("close")
    return (
        timeline.withColumns(
            {
                "trailing_dividends": coalesce(trailing_dividends, lit(0.0)),
                "factor": when(
                    previous_close > dividend, 1 - dividend / previous_close
                ),
            }
        )
        .withColumn(
            "scale", coalesce(product("factor").over(following_window), lit(1.0))
        )
        .filter(close.isNotNull())
        .select(
            "symbol",
            "trade_date",
            "close",
            "trailing_dividends",
            when(close > 0, col("trailing_dividends") / close).alias("trailing_yield"),
            (close * col("scale")).alias("adjusted_close"),
        )
    )


def _roll_up(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_minute = expr(first_minute_sql("first_minute", "interval_val")).alias(
        "first_minute"
    )
    return bars.groupBy(*keys, first_minute).agg(*map(expr, ROLL_UP_SQL))


def _time_of_day_sql(time: str) -> str:
    return f"({time} - CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ))"
