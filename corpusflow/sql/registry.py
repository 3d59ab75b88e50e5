"""SQL functions for the four company registry lookups.

Joins against an aggregate use null-safe equality (``<=>``), which has the same effect as
``skew_join``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpusflow.functions.documents import json_object_sql, ordered_list_sql
from corpusflow.functions.text import literal_sql, term_set_sql
from corpusflow.operators import registry
from corpusflow.operators.paging import page_join_condition_sql, page_blocks_sql
from corpusflow.operators.ranking import number_rows
from corpusflow.sources.catalog import Warehouse
from corpusflow.sql.define import Namespace, or_default_sql, ranked_sql

_COMPANY_NOT_FOUND_SQL = (
    f"{literal_sql(registry.COMPANY_NOT_FOUND_PREFIX)} || company_number"
)


def register_registry_functions(
    companies: DataFrame,
    officers: DataFrame,
    filings: DataFrame,
    warehouse: Warehouse | None = None,
) -> None:
    """Create or replace the registry SQL functions in the warehouse or the session.

    - ``search_companies(query, items_per_page => 10, start_index => 0)``
    - ``get_company_profile(company_number)``
    - ``get_company_officers(company_number, items_per_page => 35, start_index => 0)``
    - ``get_filing_history(company_number, items_per_page => 25, start_index => 0)``
    """
    namespace = Namespace(companies.sparkSession, warehouse)
    _define_search(namespace, companies)
    _define_profile(namespace, companies)
    define_listing = partial(_define_listing, namespace, companies)
    define_listing("get_company_officers", "officers", officers, registry.OFFICERS)
    define_listing("get_filing_history", "filings", filings, registry.FILINGS)


def _define_search(space: Namespace, companies: DataFrame) -> None:
    paging_defaults = {"items_per_page": registry.SEARCH_PAGE_SIZE, "start_index": 0}
    requested_size_sql = or_default_sql("items_per_page", paging_defaults)
    page_size_sql = f"least({requested_size_sql}, {registry.MAX_SEARCH_PAGE_SIZE})"
    postings_table = space.table(
        "title_postings", registry.build_title_postings(companies)
    )
    order_by = ", ".join(registry.MATCH_ORDER)
    items_sql = ordered_list_sql(
        f"struct({', '.join(registry.COMPANY_COLUMNS)})",
        order="place",
        where="place > skipped AND place <= page_end",
    )
    query = f"""
        WITH asked AS (
          SELECT {term_set_sql("query")} AS query_terms,
                 {or_default_sql("start_index", paging_defaults)} AS skipped, {page_size_sql} AS page_size
        ),
        rarest AS (
          SELECT query_terms, skipped, CAST(skipped AS BIGINT) + page_size AS page_end,
                 min(struct(holders, word)).word AS term
          FROM (SELECT *, explode_outer(query_terms) AS word FROM asked)
          LEFT JOIN (SELECT term, count(*) AS holders FROM {postings_table} GROUP BY term)
            ON term <=> word
          GROUP BY query_terms, skipped, page_size
        ),
        matches AS (
          -- The planner takes the postings to be no larger than the registry and might broadcast.
          SELECT /*+ MERGE(postings) */ * FROM rarest JOIN {postings_table} postings USING (term)
          WHERE size(array_except(query_terms, title_terms)) = 0
        )
        SELECT {json_object_sql(items=items_sql, total_results="coalesce(max(total_results), 0)")}
        FROM ({ranked_sql("matches", order_by, limit="page_end", spread_by="company_number")})"""
    comment = "One page of the companies whose name has all words of the query"
    space.define("search_companies", comment, ["query"], paging_defaults, query)


def _define_profile(space: Namespace, companies: DataFrame) -> None:
    fields = {name: f"max({name})" for name in registry.COMPANY_COLUMNS}
    comment = "The registry profile of a company"
    keys = ["company_number"]
    space.define_keyed(
        "get_company_profile",
        comment,
        companies,
        keys,
        json_object_sql(**fields),
        _COMPANY_NOT_FOUND_SQL,
    )


def _define_listing(
    space: Namespace,
    companies: DataFrame,
    name: str,
    listed: str,
    records: DataFrame,
    kind: registry.RecordListSpec,
) -> None:
    paging_defaults = {"items_per_page": kind.page_size, "start_index": 0}
    numbered_records = number_rows(records.distinct(), ["company_number"], kind.order)
    numbered_table = space.table(f"numbered_{listed}", numbered_records)
    first_records = space.spark.table(numbered_table).filter("position = 0")
    counts = first_records.select("company_number", col("total_results").alias("total"))
    totals = (
        companies.select("company_number")
        .join(counts, "company_number", "left")
        .fillna(0)
    )
    items_sql = ordered_list_sql(
        f"struct({', '.join(kind.columns)})",
        order="position",
        where="position IS NOT NULL",
    )
    query = f"""
        WITH asked AS (
          SELECT company_number AS number, {or_default_sql("start_index", paging_defaults)} AS skipped,
                 {or_default_sql("items_per_page", paging_defaults)} AS page_size
        ),
        blocks AS (
          SELECT asked.*, total,
                 explode_outer({page_blocks_sql("skipped", "page_size", "total")}) AS block
          FROM asked JOIN {space.table(f"{listed}_totals", totals)} t ON t.company_number <=> number
        )
        SELECT if(count(*) > 0, {json_object_sql(items=items_sql, total_results="max(total)")}, NULL)
        FROM blocks LEFT JOIN {numbered_table} n
          ON n.company_number = number AND {page_join_condition_sql("skipped", "page_size", "block")}"""
    comment = f"One page of the {listed} of a company, newest first"
    space.define(
        name,
        comment,
        ["company_number"],
        paging_defaults,
        query,
        _COMPANY_NOT_FOUND_SQL,
    )
