"""Read input tables from a data folder with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusflow import schemas

DECLARED_SCHEMAS = {
    "dump_pages": schemas.DUMP_RECORD,
    "article_snapshots": schemas.ARTICLE_SNAPSHOT,
    "article_changes": schemas.ARTICLE_CHANGE,
    "web_pages": schemas.WEB_FETCH,
    "companies": schemas.COMPANY,
    "officers": schemas.OFFICER,
    "filings": schemas.FILING,
    "price_ticks": schemas.PRICE_TICK,
    "symbol_facts": schemas.SYMBOL_FACT,
    "api_responses": schemas.API_RESPONSE,
    "lookup_requests": schemas.LOOKUP_REQUEST,
    "search_requests": schemas.SEARCH_REQUEST,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]


def read_lookups(spark: SparkSession, data_dir: str, *tools: str) -> DataFrame:
    """Read the logged single-key lookup requests for the given tools."""
    return read_dataset(spark, data_dir, "lookup_requests").filter(
        col("tool").isin(*tools)
    )


def read_searches(spark: SparkSession, data_dir: str, tool: str) -> DataFrame:
    """Read the saved text search requests for a tool."""
    return read_dataset(spark, data_dir, "search_requests").filter(col("tool") == tool)
