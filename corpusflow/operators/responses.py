"""Parse stored JSON API responses into typed rows. A malformed body never fails the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    exists,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from corpusflow import schemas
from corpusflow.functions.documents import validate_json_object, parse_json_fields
from corpusflow.operators.ranking import latest_per_key

# Maps each quote output column to its field name and data type in the API response.
QUOTE_FIELDS = {
    "regular_market_price": ("regularMarketPrice", "double"),
    "company_name": ("shortName", "string"),
    "sector": ("sector", "string"),
    "industry": ("industry", "string"),
    "market_cap": ("marketCap", "bigint"),
    "current_price": ("currentPrice", "double"),
    "pe_ratio": ("trailingPE", "double"),
    "dividend_yield": ("dividendYield", "double"),
    "high_52w": ("fiftyTwoWeekHigh", "double"),
    "low_52w": ("fiftyTwoWeekLow", "double"),
}

_QUOTE_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in QUOTE_FIELDS.values()
)
_COMPANY_SEARCH_SCHEMA = "items array<string>, total_results int"


def is_successful_response(column: str = "body") -> Column:
    """Check whether a response body is a valid JSON object that reports no error."""
    return exists(
        array(validate_json_object(column)),
        lambda body: body.isNotNull() & body["error"].isNull(),
    )


def parse_stock_info(responses: DataFrame, column: str = "body") -> DataFrame:
    """Add the ``QUOTE_FIELDS`` columns, which are all null for error or malformed responses."""
    return _with_quote_fields(
        responses, when(is_successful_response(column), col(column))
    )


def parse_company_search(responses: DataFrame, column: str = "body") -> DataFrame:
    """Explode responses into one row per company, with ``position`` and ``total_results``.

    An empty or malformed response yields one row with null company fields. Items are parsed
    individually, so a malformed item does not affect the others.
    """
    valid_body = when(validate_json_object(column).isNotNull(), col(column))
    return (
        responses.withColumn(
            "_search", parse_json_fields(valid_body, _COMPANY_SEARCH_SCHEMA)
        )
        .select("*", posexplode_outer("_search.items").alias("position", "_item"))
        .withColumn("_company", parse_json_fields("_item", schemas.COMPANY))
        .select(*responses.columns, "position", "_company.*", "_search.total_results")
    )


def get_latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest successful quote response per ``symbol``, parsed into typed columns."""
    valid_quotes = responses.filter(
        (col("kind") == "quote") & is_successful_response()
    ).select(col("subject").alias("symbol"), "fetched_at", "response_id", "body")
    latest_quotes = latest_per_key(
        valid_quotes, ["symbol"], ["fetched_at", "response_id"]
    )
    return _with_quote_fields(latest_quotes, col("body"))


def get_priced_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest quotes that have a market price, without falling back to older quotes."""
    return get_latest_quotes(responses).filter(isnotnull("regular_market_price"))


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Count by kind and outcome: ``missing``, ``malformed``, ``error`` (per message) or ``ok``."""
    outcome = (
        when(isnull("body"), "missing")
        .when(isnull("inspected"), "malformed")
        .when(isnotnull("inspected.error"), "error")
        .otherwise("ok")
    )
    return (
        responses.withColumn("inspected", validate_json_object("body"))
        .select(
            "kind", outcome.alias("outcome"), "inspected.error", "subject", "fetched_at"
        )
        .groupBy("kind", "outcome", "error")
        .agg(
            count("*").alias("response_count"),
            count_distinct("subject").alias("subject_count"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _with_quote_fields(df: DataFrame, body: Column) -> DataFrame:
    field_exprs = [
        f"_quote.{field} AS {name}" for name, (field, _) in QUOTE_FIELDS.items()
    ]
    parsed = df.withColumn("_quote", parse_json_fields(body, _QUOTE_SCHEMA))
    return parsed.selectExpr("*", *field_exprs).drop("_quote")
