"""DuckDB reference SQL that computes the expected results of the ``companies`` queries."""

from corpusflow.plans.stocks_sql import RESPONSE_CTES

_PROFILE_COLUMNS = (
    "company_number, title, company_status, date_of_creation, address_snippet"
)


def _tokenize_sql(column: str) -> str:
    return (
        rf"[lower(term) FOR term IN regexp_extract_all({column}, '[\p{{L}}\p{{N}}]+')]"
    )


_TITLE_TERMS_CTE = (
    f"titled AS (SELECT *, {_tokenize_sql('title')} AS title_terms FROM companies)"
)
_HAS_ALL_TERMS = "len(query_terms) > 0 AND list_has_all(title_terms, query_terms)"


def _pagination_sql(
    tool: str, table: str, order_by: str, default_page_size: int
) -> str:
    return f"""
WITH numbered AS (
  SELECT CAST(row_number() OVER (PARTITION BY company_number ORDER BY {order_by}) - 1 AS INT)
           AS position, *
  FROM (SELECT DISTINCT * FROM {table})
)
SELECT request_id, subject, n.* EXCLUDE (company_number),
       if(c.company_number IS NULL, NULL,
          (SELECT count(*) FROM numbered WHERE company_number = subject)) AS total_results,
       if(c.company_number IS NULL, 'No data found for company: ' || subject, NULL) AS error
FROM lookup_requests
LEFT JOIN companies c ON c.company_number = subject
LEFT JOIN numbered n ON n.company_number = c.company_number
  AND n.position >= coalesce(start_index, 0)
  AND n.position < CAST(coalesce(start_index, 0) AS BIGINT) + coalesce(items_per_page, {default_page_size})
WHERE tool = '{tool}'
"""


OFFICER_PAGES = _pagination_sql(
    "get_company_officers",
    "officers",
    "appointed_on DESC NULLS LAST, appointment_id",
    35,
)
FILING_PAGES = _pagination_sql(
    "get_filing_history", "filings", "filing_date DESC NULLS LAST, filing_id", 25
)

COMPANY_SEARCH_PAGES = f"""
WITH {_TITLE_TERMS_CTE},
requests AS (
  SELECT request_id, {_tokenize_sql("search_query")} AS query_terms,
         CAST(coalesce(start_index, 0) AS BIGINT) AS skipped,
         least(coalesce(items_per_page, 10), 100) AS page_size
  FROM search_requests WHERE tool = 'search_companies'
),
matches AS (
  SELECT request_id, {_PROFILE_COLUMNS},
         row_number() OVER (PARTITION BY request_id ORDER BY len(title_terms), company_number) - 1
           AS place
  FROM requests JOIN titled ON {_HAS_ALL_TERMS}
)
SELECT r.request_id, CAST(place AS INT) AS position, {_PROFILE_COLUMNS},
       (SELECT count(*) FROM matches WHERE request_id = r.request_id) AS total_results
FROM requests r
LEFT JOIN matches m
  ON m.request_id = r.request_id AND place >= skipped AND place < skipped + page_size
"""

REQUESTED_PROFILES = f"""
SELECT request_id, subject, {_PROFILE_COLUMNS},
       if(company_number IS NULL, 'No data found for company: ' || subject, NULL) AS error
FROM lookup_requests LEFT JOIN companies ON company_number = subject
WHERE tool = 'get_company_profile'
"""

ALL_FILING_PAGES = """
WITH numbered AS (
  SELECT *, count(*) OVER (PARTITION BY company_number) AS total_results,
         row_number() OVER (
           PARTITION BY company_number ORDER BY filing_date DESC NULLS LAST, filing_id) - 1 AS place
  FROM (SELECT DISTINCT * FROM filings)
)
SELECT company_number, place // 25 * 25 AS start_index, CAST(count(*) AS INT) AS item_count,
       list(filing_id ORDER BY place) AS filing_ids, total_results
FROM numbered GROUP BY company_number, start_index, total_results
"""

COMPANY_OVERVIEW = """
WITH appointments AS (
  SELECT company_number, count(*) AS total, count(*) FILTER (resigned_on IS NULL) AS active,
         max(appointed_on) AS last_appointed_on
  FROM (SELECT DISTINCT * FROM officers) GROUP BY company_number
),
activity AS (
  SELECT company_number, count(*) AS filed, max(filing_date) AS last_filing_date,
         first(filing_type ORDER BY filing_date DESC NULLS LAST, filing_id) AS last_filing_type
  FROM (SELECT DISTINCT * FROM filings) GROUP BY company_number
)
SELECT company_number, title, company_status, coalesce(total, 0) AS appointment_count,
       coalesce(active, 0) AS active_count, last_appointed_on, coalesce(filed, 0) AS filing_count,
       last_filing_date, last_filing_type
FROM companies
LEFT JOIN appointments USING (company_number) LEFT JOIN activity USING (company_number)
"""

QUOTED_COMPANIES = f"""
WITH {RESPONSE_CTES}, {_TITLE_TERMS_CTE},
names AS (SELECT symbol, company_name, {_tokenize_sql("company_name")} AS query_terms FROM quotes)
SELECT symbol, company_name, count(company_number) OVER (PARTITION BY symbol) AS match_count,
       company_number, title, company_status
FROM names LEFT JOIN titled ON {_HAS_ALL_TERMS}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY len(title_terms), company_number) = 1
"""

_ITEM_FIELDS = ", ".join(
    f"items[place + 1] ->> '$.{f}' AS {f}" for f in _PROFILE_COLUMNS.split(", ")
)

PARSED_COMPANY_SEARCH = f"""
WITH {RESPONSE_CTES},
lists AS (
  SELECT response_id, json_extract(document, '$.items[*]') AS items,
         CASE WHEN json_type(document, '$.total_results') IN ('BIGINT', 'UBIGINT')
              THEN CAST(document ->> '$.total_results' AS INT) END AS total_results
  FROM responses WHERE kind = 'company_search'
)
SELECT response_id, CAST(place AS INT) AS position, {_ITEM_FIELDS}, total_results
FROM (SELECT *, unnest(if(len(items) > 0, range(len(items)), [NULL])) AS place FROM lists)
"""
