"""Queries over the company registry."""

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import registry, responses
from corpusflow.operators.paging import paginate_all
from corpusflow.operators.registry import COMPANY_COLUMNS, FILINGS
from corpusflow.sources.datasets import (
    read_dataset,
    read_datasets,
    read_lookups,
    read_searches,
)
from corpusflow.sources.scratch import materialize
from corpusflow.sql import register_registry_functions
from corpusflow.sql.calls import execute_registry_calls

_REGISTRY_DATASETS = ("companies", "officers", "filings")


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of matching companies for each logged name search."""
    requests = read_searches(spark, data_dir, "search_companies")
    return registry.search_companies(
        read_dataset(spark, data_dir, "companies"), requests
    )


def get_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of each requested company."""
    requests = read_lookups(spark, data_dir, "get_company_profile").select(
        "request_id", "subject"
    )
    return registry.get_company_profile(
        read_dataset(spark, data_dir, "companies"), requests
    )


def get_company_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of officers for each company lookup."""
    companies, officers = read_datasets(spark, data_dir, "companies", "officers")
    requests = read_lookups(spark, data_dir, "get_company_officers")
    return registry.get_company_officers(companies, officers, requests)


def get_filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of filings for each company lookup."""
    companies, filings = read_datasets(spark, data_dir, "companies", "filings")
    requests = read_lookups(spark, data_dir, "get_filing_history")
    return registry.get_filing_history(companies, filings, requests)


def company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of four JSON documents for each company in the lookup log."""
    tools = ("get_company_profile", "get_company_officers", "get_filing_history")
    requests = read_lookups(spark, data_dir, *tools)
    return registry.build_company_report(
        requests, *read_datasets(spark, data_dir, *_REGISTRY_DATASETS)
    )


def paginate_filings(
    spark: SparkSession, data_dir: str, items_per_page: int = FILINGS.page_size
) -> DataFrame:
    """Paginate every company's filing history for export or serving."""
    filings = read_dataset(spark, data_dir, "filings")
    deduped = filings.select("company_number", "filing_id", "filing_date").distinct()
    pages = paginate_all(
        deduped, "company_number", FILINGS.order, "filing_id", items_per_page
    )
    return pages.withColumnRenamed("items", "filing_ids")


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize officer counts and filing activity for every company."""
    return registry.build_company_overview(
        *read_datasets(spark, data_dir, *_REGISTRY_DATASETS)
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to a group of companies connected by shared active officers."""
    companies, officers = read_datasets(spark, data_dir, "companies", "officers")
    return registry.find_company_groups(companies, officers)


def link_quotes_to_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered company that best matches the name in each symbol's latest quote."""
    quotes = responses.get_latest_quotes(read_dataset(spark, data_dir, "api_responses"))
    companies = read_dataset(spark, data_dir, "companies")
    company_names = materialize(quotes.select("symbol", "company_name"))
    return registry.link_to_companies(company_names, "company_name", companies)


def parse_company_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the companies listed in each stored search response into typed rows."""
    raw_responses = read_dataset(spark, data_dir, "api_responses").filter(
        "kind = 'company_search'"
    )
    parsed = responses.parse_company_search(raw_responses)
    return parsed.select("response_id", "position", *COMPANY_COLUMNS, "total_results")


def sql_registry_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged registry request through the SQL functions."""
    register_registry_functions(*read_datasets(spark, data_dir, *_REGISTRY_DATASETS))
    return execute_registry_calls(
        *read_datasets(spark, data_dir, "search_requests", "lookup_requests")
    )
