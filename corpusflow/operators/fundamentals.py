"""Financial statements, analyst ratings and dividends derived from the facts table.

A fact with a higher ``fact_id`` supersedes an earlier statement line or dividend, even if the new
amount is null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    lower,
    map_from_entries,
    map_values,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from corpusflow.functions.documents import (
    block_sql,
    blocked_object_sql,
    json_object_sql,
    ordered_list_sql,
    struct_sql,
)
from corpusflow.functions.text import normalize_whitespace_sql
from corpusflow.operators.envelopes import aggregate_documents
from corpusflow.operators.joins import skew_join
from corpusflow.operators.ranking import latest_per_key

STATEMENT_TYPES = ("income", "balance", "cashflow")

# Maps each annual key metric to its source (statement type, line item).
KEY_METRICS = {
    "total_revenue": ("income", "Total Revenue"),
    "net_income": ("income", "Net Income"),
    "total_assets": ("balance", "Total Assets"),
    "total_debt": ("balance", "Total Debt"),
    "free_cash_flow": ("cashflow", "Free Cash Flow"),
}

# Maps each count column to the rating values it includes.
RATING_CATEGORIES = {
    "buy_count": ("buy", "strong_buy"),
    "hold_count": ("hold",),
    "sell_count": ("sell", "strong_sell"),
}

_STATEMENT_KEYS = ["symbol", "statement_type"]

# SQL aggregates that build a symbol's JSON from its rating blocks, dividends or statement series.
RATINGS_DOCUMENT_SQL = blocked_object_sql("recommendations", symbol="symbol")
DIVIDENDS_DOCUMENT_SQL = json_object_sql(
    symbol="symbol",
    dividends=ordered_list_sql(
        struct_sql(date="payment_date", dividend="dividend"), "payment_date"
    ),
)
_DATES_SQL = "sort_array(array_distinct(flatten(collect_set(map_keys(amounts)))))"
_SERIES_SQL = """array_sort(collect_list(struct(line_item, amounts)),
    (a, b) -> if(a.line_item < b.line_item, -1, if(a.line_item > b.line_item, 1, 0)))"""
STATEMENT_DOCUMENT_SQL = json_object_sql(
    symbol="symbol",
    statement_type="statement_type",
    data=f"""map_from_entries(transform({_DATES_SQL}, day -> (
        CAST(day AS STRING),
        map_from_entries(transform({_SERIES_SQL}, line -> (line.line_item, line.amounts[day]))))))""",
)


def get_statement_lines(facts: DataFrame) -> DataFrame:
    """Return the latest ``amount`` per symbol, statement type, period end and line item."""
    return (
        facts.filter(col("kind").isin(*STATEMENT_TYPES))
        .withColumnsRenamed({"kind": "statement_type", "fact_date": "period_end"})
        .groupBy(*_STATEMENT_KEYS, "period_end", "line_item")
        .agg(max_by("amount", "fact_id").alias("amount"))
    )


def build_statement_series(facts: DataFrame) -> DataFrame:
    """Build an ``amounts`` map, keyed by date, for each statement and non-null ``line_item``."""
    amounts = map_from_entries(sort_array(collect_list(struct("period_end", "amount"))))
    lines = get_statement_lines(facts.filter(isnotnull("line_item")))
    return lines.groupBy(*_STATEMENT_KEYS, "line_item").agg(amounts.alias("amounts"))


def build_statement_grids(facts: DataFrame) -> DataFrame:
    """Densify each statement to one row per date and non-null line item, leaving gaps null."""
    lines = get_statement_lines(facts.filter(isnotnull("line_item")))
    dates = lines.groupBy(*_STATEMENT_KEYS).agg(
        collect_set("period_end").alias("dates")
    )
    return (
        skew_join(build_statement_series(facts), dates, _STATEMENT_KEYS)
        .withColumn("period_end", explode("dates"))
        .selectExpr(
            *_STATEMENT_KEYS, "period_end", "line_item", "amounts[period_end] AS amount"
        )
    )


def build_statement_documents(facts: DataFrame) -> DataFrame:
    """Build a JSON ``document`` (date -> line item -> amount) and summary stats per statement."""
    non_null_count = size(array_compact(map_values("amounts")))
    return aggregate_documents(
        build_statement_series(facts),
        _STATEMENT_KEYS,
        STATEMENT_DOCUMENT_SQL,
        period_count=size(expr(_DATES_SQL)),
        line_count=count("*").cast("int"),
        filled_cells=F.sum(non_null_count).cast("int"),
        latest_period=array_max(expr(_DATES_SQL)),
    )


def pivot_financials(facts: DataFrame) -> DataFrame:
    """Pivot key metrics to one row per symbol and period, adding net margin and revenue growth."""
    line_key = struct("statement_type", "line_item")
    metric_columns = [
        F.max(when(line_key == struct(*map(lit, source)), col("amount"))).alias(name)
        for name, source in KEY_METRICS.items()
    ]
    prev_revenue = lag("total_revenue").over(
        Window.partitionBy("symbol").orderBy("period_end")
    )
    return (
        get_statement_lines(facts)
        .groupBy("symbol", "period_end")
        .agg(*metric_columns)
        .withColumn("net_margin", try_divide("net_income", "total_revenue"))
        .withColumn("revenue_growth", try_divide("total_revenue", prev_revenue) - 1)
    )


def get_distinct_ratings(facts: DataFrame) -> DataFrame:
    """Return the deduplicated analyst ratings."""
    ratings = facts.filter(col("kind") == "rating").withColumnRenamed(
        "fact_date", "rating_date"
    )
    return ratings.select(
        "symbol", "fact_id", "rating_date", "firm", "rating"
    ).distinct()


def build_rating_blocks(facts: DataFrame) -> DataFrame:
    """Serialize each symbol's ratings to JSON, with one ``block`` per month."""
    record_sql = struct_sql(date="rating_date", firm="firm", rating="rating")
    by_month = get_distinct_ratings(facts).groupBy(
        "symbol", trunc("rating_date", "month").alias("block")
    )
    return by_month.agg(*map(expr, block_sql(record_sql, "rating_date, fact_id")))


def count_latest_ratings(facts: DataFrame) -> DataFrame:
    """Count buy, hold and sell ratings per symbol, using only each firm's latest rating."""
    ratings = facts.filter("kind = 'rating' AND firm IS NOT NULL")
    latest_ratings = latest_per_key(
        ratings.select("symbol", "firm", "fact_date", "fact_id", "rating"),
        ["symbol", "firm"],
        ["fact_date", "fact_id"],
    )
    normalized_rating = lower(expr(normalize_whitespace_sql("rating")))
    return latest_ratings.groupBy("symbol").agg(
        *(
            count_if(normalized_rating.isin(*values)).alias(name)
            for name, values in RATING_CATEGORIES.items()
        )
    )


def get_dividend_payments(facts: DataFrame) -> DataFrame:
    """Return the latest ``dividend`` per symbol and payment date, dropping any restated to null."""
    return (
        facts.filter(col("kind") == "dividend")
        .groupBy("symbol", col("fact_date").alias("payment_date"))
        .agg(max_by("amount", "fact_id").alias("dividend"))
        .filter(isnotnull("dividend"))
    )
