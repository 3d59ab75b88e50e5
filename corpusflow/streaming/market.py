"""Incremental updates to price bars and quotes from streams of ticks and service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, trunc

from corpusflow import schemas
from corpusflow.functions.periods import minute_sql
from corpusflow.operators.prices import bar_start, aggregate_ticks_to_bars
from corpusflow.operators.responses import QUOTE_FIELDS, get_latest_quotes
from corpusflow.sources.tables import DELETED, KeyedTable, Table
from corpusflow.streaming.batches import process_available


def bars_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the one-minute bars table maintained by ``follow_ticks``.

    A bar's ``tick_count`` never decreases, so it serves as the version column.
    """
    schema = (
        "symbol string, bar_start timestamp_ntz, open double, high double, low double, "
        "close double, volume bigint, tick_count bigint"
    )
    return KeyedTable(spark, path, schema, ["symbol", "bar_start"], ["tick_count"])


def trades_table(spark: SparkSession, path: str) -> Table:
    """Return the table of received ticks that ``follow_ticks`` uses to recompute bars."""
    schema = f"{schemas.PRICE_TICK}, trade_date date, trade_month date"
    return Table(spark, path, schema, partition_by=["trade_month"])


def quotes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the latest quotes table maintained by ``follow_quotes``."""
    fields = ", ".join(
        f"{name} {data_type}" for name, (_, data_type) in QUOTE_FIELDS.items()
    )
    schema = f"symbol string, fetched_at timestamp_ntz, {fields}, _response_id bigint"
    return KeyedTable(spark, path, schema, ["symbol"], ["fetched_at", "_response_id"])


def follow_ticks(
    ticks: DataFrame, bars: KeyedTable, received: Table, checkpoint: str
) -> list[int]:
    """Maintain one-minute bars, counting each tick once despite late or duplicate arrivals.

    Bars affected by a batch are recomputed from all their ticks. Received ticks are partitioned
    by month and sorted by day, so each batch scans only the affected partitions.
    """
    minute = expr(minute_sql("ts")).alias("minute")
    day = col("ts").cast("date")
    date_columns = {"trade_date": day, "trade_month": trunc(day, "month")}

    def upsert_batch(batch: DataFrame, label: str) -> int:
        new_ticks = batch.filter(isnotnull("price")).withColumns(date_columns)
        affected_dates = new_ticks.select(*date_columns).distinct().collect()
        if not affected_dates:
            return 0
        days_sql, months_sql = (
            ", ".join({f"DATE '{date}'" for date in dates})
            for dates in zip(*affected_dates)
        )
        existing_ticks = (
            received.read()
            .filter(f"trade_month IN ({months_sql}) AND trade_date IN ({days_sql})")
            .select("*", minute)
            .join(
                new_ticks.select("symbol", minute).distinct(),
                ["symbol", "minute"],
                "left_semi",
            )
        )
        recomputed_bars = aggregate_ticks_to_bars(
            new_ticks.unionByName(existing_ticks.drop("minute")), "1m"
        )
        upserted_count = bars.upsert(recomputed_bars.select("*", bar_start()), label)
        rebalanced_ticks = new_ticks.hint("rebalance", "trade_month")
        received.append(
            rebalanced_ticks.sortWithinPartitions("trade_month", "trade_date"), label
        )
        return upserted_count

    return process_available(ticks, checkpoint, upsert_batch)


def follow_quotes(
    responses: DataFrame, quotes: KeyedTable, checkpoint: str
) -> list[int]:
    """Upsert the latest quote per symbol. A quote with no market price deletes the symbol's row."""

    def upsert_batch(batch: DataFrame, label: str) -> int:
        latest_quotes = get_latest_quotes(batch).withColumnRenamed(
            "response_id", "_response_id"
        )
        return quotes.upsert(
            latest_quotes.withColumn(DELETED, isnull("regular_market_price")), label
        )

    return process_available(responses, checkpoint, upsert_batch)
