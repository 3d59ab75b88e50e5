"""Lookups and reports over a company registry, its officers and its filings.

Lookup requests have ``request_id`` and a company number as ``subject``, which must match exactly.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    split,
    struct,
    when,
)

from corpusflow import schemas
from corpusflow.functions.documents import (
    document_or_error,
    json_object_sql,
    ordered_list_sql,
)
from corpusflow.functions.text import term_set, terms
from corpusflow.operators.graphs import connected_components
from corpusflow.operators.joins import (
    filter_requested_keys,
    skew_join,
    join_results_or_errors,
)
from corpusflow.operators.paging import paginate
from corpusflow.operators.ranking import SortOrder, top_per_key
from corpusflow.operators.requests import with_defaults
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.scratch import materialize

COMPANY_NOT_FOUND_PREFIX = "No data found for company: "
COMPANY_COLUMNS = schemas.column_names(schemas.COMPANY)

# Default and maximum page size for a name search.
SEARCH_PAGE_SIZE, MAX_SEARCH_PAGE_SIZE = 10, 100

# Among names that contain every query term, the one with the fewest terms ranks first.
MATCH_ORDER = ("term_count", "company_number")

_PAGINATION_COLUMNS = ["start_index", "items_per_page"]


@dataclass(frozen=True)
class RecordListSpec:
    """Schema, sort order and default page size for a record type listed per company."""

    schema: str
    key: str
    date: str
    page_size: int

    @property
    def columns(self) -> list[str]:
        """The record's output columns, excluding ``company_number``."""
        return [
            name
            for name in schemas.column_names(self.schema)
            if name != "company_number"
        ]

    @property
    def order(self) -> SortOrder:
        """The sort order: date descending with nulls last, then key."""
        return [desc_nulls_last(self.date), self.key]


OFFICERS = RecordListSpec(
    schemas.OFFICER, "appointment_id", "appointed_on", page_size=35
)
FILINGS = RecordListSpec(schemas.FILING, "filing_id", "filing_date", page_size=25)


def name_search_key(column: str) -> Column:
    """Normalize a name query to a ``search`` key shared by all queries with the same terms."""
    return array_join(term_set(column), " ").alias("search")


def build_title_postings(companies: DataFrame) -> DataFrame:
    """Return one row per company and distinct title ``term``, with the full ``title_terms``."""
    return (
        companies.withColumn("title_terms", terms("title"))
        .withColumn("term_count", F.size("title_terms"))
        .withColumn("term", explode(array_distinct("title_terms")))
    )


def match_companies(companies: DataFrame, searches: DataFrame) -> DataFrame:
    """For each distinct ``search``, return the companies whose title contains all its terms.

    The two rarest terms form the join key, and the rest are checked in a post-join filter. A
    frequent term like LTD therefore adds almost no cost, and a search made up of common terms is
    only compared with titles that contain two of them.
    """
    postings = build_title_postings(companies)
    search_terms = searches.select(
        "search", explode(split("search", " ")).alias("term")
    ).distinct()
    terms_by_frequency = sort_array(collect_list(struct("count", "term")))["term"]
    rarest_terms = broadcast_if_small(
        skew_join(search_terms, postings.groupBy("term").count(), ["term"], "left")
        .groupBy("search")
        .agg(terms_by_frequency.alias("terms"))
        .selectExpr(
            "search",
            "terms[0] AS term",
            "coalesce(get(terms, 1), terms[0]) AS next_term",
        )
    )
    candidates = postings.join(rarest_terms, "term", "left_semi").withColumn(
        "next_term", explode(array_distinct("title_terms"))
    )
    return (
        skew_join(candidates, rarest_terms, ["term", "next_term"])
        .filter(F.size(array_except(split("search", " "), "title_terms")) == 0)
        .select("search", "term_count", *companies.columns)
    )


def search_companies(companies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one page of companies matching each request's ``search_query``, with the total."""
    requests = with_defaults(
        requests, {"start_index": 0, "items_per_page": SEARCH_PAGE_SIZE}
    )
    requests = requests.select(
        "request_id",
        name_search_key("search_query"),
        "start_index",
        least("items_per_page", lit(MAX_SEARCH_PAGE_SIZE)).alias("items_per_page"),
    )
    matches = materialize(match_companies(companies, requests))
    pages = paginate(
        matches, "search", MATCH_ORDER, requests.drop("request_id").distinct()
    )
    return skew_join(requests, pages, ["search", *_PAGINATION_COLUMNS]).select(
        "request_id", "position", *COMPANY_COLUMNS, "total_results"
    )


def link_to_companies(names: DataFrame, column: str, companies: DataFrame) -> DataFrame:
    """Enrich each name with its registry ``match_count`` and its best-matching company."""
    company_columns = ["company_number", "title", "company_status"]
    searches = names.select("*", name_search_key(column))
    best_matches = (
        match_companies(companies.select(*company_columns), searches)
        .groupBy("search")
        .agg(
            count("*").alias("match_count"),
            min_by(struct(*company_columns), struct(*MATCH_ORDER)).alias("company"),
        )
    )
    linked = skew_join(searches, best_matches, ["search"], "left").fillna(
        {"match_count": 0}
    )
    return linked.select(*names.columns, "match_count", "company.*")


def get_company_profile(companies: DataFrame, requests: DataFrame) -> DataFrame:
    """Enrich each request with its company's columns or an ``error``. Supports streaming."""
    profiles = companies.withColumn("subject", col("company_number"))
    return join_results_or_errors(
        requests, profiles, ["subject"], _company_not_found_error()
    )


def get_company_officers(
    companies: DataFrame, officers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one page of current and former officers per request, with the total count."""
    return _paginate_records(companies, officers, OFFICERS, requests)


def get_filing_history(
    companies: DataFrame, filings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one page of filings per request, with the total count."""
    return _paginate_records(companies, filings, FILINGS, requests)


def build_company_report(
    requests: DataFrame, companies: DataFrame, officers: DataFrame, filings: DataFrame
) -> DataFrame:
    """Build four JSON sections per requested company: name matches, profile, officers, filings."""
    subjects = get_company_profile(companies, requests.select("subject").distinct())
    subjects = materialize(subjects.select("*", name_search_key("title")))
    matches = materialize(match_companies(companies, subjects))

    def build_section(records: DataFrame, spec: RecordListSpec) -> DataFrame:
        requested_records = filter_requested_keys(
            records, "company_number", subjects
        ).distinct()
        return _with_first_page_document(
            subjects,
            requested_records,
            "company_number",
            spec.order,
            spec.columns,
            size=10,
        )

    profile_sql = json_object_sql(**{name: name for name in COMPANY_COLUMNS})
    sections = {
        "Search Results": _with_first_page_document(
            subjects, matches, "search", MATCH_ORDER, COMPANY_COLUMNS, 5
        ),
        "Company Profile": subjects.selectExpr(
            "*",
            "company_number AS item_ids",
            "1L AS total_results",
            f"{profile_sql} AS document",
        ),
        "Company Officers": build_section(officers, OFFICERS),
        "Filing History": build_section(filings, FILINGS),
    }
    company_exists = isnull("error")
    labelled_sections = (
        section_df.select(
            "subject",
            lit(label).alias("section"),
            when(company_exists, col("item_ids")).alias("item_ids"),
            when(company_exists, col("total_results")).alias("total_results"),
            "error",
            document_or_error().alias("result"),
        )
        for label, section_df in sections.items()
    )
    return reduce(DataFrame.union, labelled_sections)


def build_company_overview(
    companies: DataFrame, officers: DataFrame, filings: DataFrame
) -> DataFrame:
    """Summarize officer appointments and filing activity for every company."""
    appointment_stats = (
        officers.select(
            "company_number", "appointment_id", "appointed_on", "resigned_on"
        )
        .distinct()
        .groupBy("company_number")
        .agg(
            count("*").alias("appointment_count"),
            count_if(isnull("resigned_on")).alias("active_count"),
            F.max("appointed_on").alias("last_appointed_on"),
        )
    )
    filing_sort_key = struct("filing_date", bitwise_not("filing_id"))
    filing_stats = (
        filings.select("company_number", "filing_id", "filing_date", "filing_type")
        .distinct()
        .groupBy("company_number")
        .agg(
            count("*").alias("filing_count"),
            F.max("filing_date").alias("last_filing_date"),
            max_by("filing_type", filing_sort_key).alias("last_filing_type"),
        )
    )
    return (
        companies.select("company_number", "title", "company_status")
        .join(appointment_stats, "company_number", "left")
        .join(filing_stats, "company_number", "left")
        .fillna(0, ["appointment_count", "active_count", "filing_count"])
    )


def find_company_groups(companies: DataFrame, officers: DataFrame) -> DataFrame:
    """Group companies connected by shared active officers, directly or transitively.

    ``group_id`` is the group's minimum company number. Each of an officer's companies gets an edge
    to the lowest-numbered one, so a nominee with a million companies adds a million edges rather
    than one per pair.
    """
    company_numbers = companies.select("company_number")
    active_appointments = (
        officers.filter("officer_id IS NOT NULL AND resigned_on IS NULL")
        .join(company_numbers, "company_number", "left_semi")
        .select("officer_id", col("company_number").alias("a"))
    )
    min_company_per_officer = active_appointments.groupBy("officer_id").agg(
        F.min("a").alias("b")
    )
    components = connected_components(
        skew_join(active_appointments, min_company_per_officer, ["officer_id"])
    )
    components = materialize(components.withColumnRenamed("node", "company_number"))
    groups = components.groupBy("component").agg(
        F.min("company_number").alias("group_id"), count("*").alias("group_size")
    )
    members = skew_join(components, groups, ["component"])
    return company_numbers.join(members, "company_number", "left").select(
        "company_number",
        coalesce("group_id", "company_number").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _company_not_found_error() -> Column:
    return concat(lit(COMPANY_NOT_FOUND_PREFIX), "subject")


def _paginate_records(
    companies: DataFrame, records: DataFrame, spec: RecordListSpec, requests: DataFrame
) -> DataFrame:
    requests = with_defaults(
        requests, {"start_index": 0, "items_per_page": spec.page_size}
    )
    join_keys = ["subject", *_PAGINATION_COLUMNS]
    requested_records = filter_requested_keys(
        records, "company_number", requests
    ).distinct()
    requested_records = materialize(
        requested_records.withColumnRenamed("company_number", "subject")
    )
    company_numbers = companies.select(col("company_number").alias("subject"))
    page_requests = (
        requests.select(*join_keys)
        .distinct()
        .join(company_numbers, "subject", "left_semi")
    )
    matched = skew_join(
        requests,
        paginate(requested_records, "subject", spec.order, page_requests),
        join_keys,
    )
    unmatched = requests.join(company_numbers, "subject", "left_anti").withColumn(
        "error", _company_not_found_error()
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "request_id", "subject", "position", *spec.columns, "total_results", "error"
    )


def _with_first_page_document(
    subjects: DataFrame,
    records: DataFrame,
    key: str,
    order: SortOrder,
    columns: list[str],
    size: int,
) -> DataFrame:
    """Add each subject's first page as a JSON ``document``. ``columns[0]`` is the item id."""
    items_sql = ordered_list_sql(f"struct({', '.join(columns)})", "rank")
    pages = (
        top_per_key(records, [key], order, size)
        .groupBy(key)
        .agg(expr(items_sql).alias("items"))
        .join(records.groupBy(key).agg(count("*").alias("total_results")), key)
    )
    return (
        skew_join(subjects, pages, [key], "left")
        .withColumn("items", coalesce("items", array()))
        .fillna({"total_results": 0})
        .withColumn(
            "item_ids", array_join(col("items")[columns[0]].cast("array<string>"), ",")
        )
        .withColumn(
            "document",
            expr(json_object_sql(items="items", total_results="total_results")),
        )
    )
