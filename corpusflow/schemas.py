"""DDL schemas for the tables that the jobs read and write."""

_ARTICLE_BASE_FIELDS = (
    "page_id bigint, title string, revision_id bigint, timestamp string, "
    "contributor_id bigint, contributor_name string"
)
ARTICLE = f"{_ARTICLE_BASE_FIELDS}, text string, text_length int, comment string"
CLEANED_ARTICLE = (
    f"{_ARTICLE_BASE_FIELDS}, text_cleaned string, text_length_original int, text_length_cleaned int, "
    "comment string"
)
ARTICLE_SNAPSHOT = f"{ARTICLE}, dump_date date"
ARTICLE_CHANGE = f"{ARTICLE}, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
CHUNK = (
    "chunk_id string, parent_id bigint, title string, chunk_text string, chunk_index string, "
    "revision_id bigint, timestamp string, metadata string"
)
INDEXED_CHUNK = f"{CHUNK}, embedding array<double>"
CHUNK_CHANGE = (
    "chunk_id string, _commit_version bigint, parent_id bigint, chunk_index string, "
    "action string, chunk_text string"
)

DUMP_RECORD = "record_id bigint, dump_date date, page_xml string"
MALFORMED_RECORD = "dump_date date, file_path string, page_xml string"
STAGE_COUNT = "dump_date date, stage string, row_count bigint"
TABLE_REPORT = (
    "dump_date date, table_name string, row_count bigint, page_count bigint, text_chars bigint, "
    "latest_edit string"
)

WEB_FETCH = (
    "fetch_id bigint, url string, fetched_at timestamp_ntz, topic string, html string"
)

COMPANY = (
    "company_number string, title string, company_status string, date_of_creation string, "
    "address_snippet string"
)
OFFICER = (
    "appointment_id bigint, company_number string, officer_id bigint, name string, "
    "officer_role string, appointed_on date, resigned_on date"
)
FILING = (
    "filing_id bigint, company_number string, filing_date date, filing_type string, "
    "description string"
)

PRICE_TICK = (
    "tick_id bigint, symbol string, ts timestamp_ntz, price double, volume bigint"
)
SYMBOL_FACT = (
    "fact_id bigint, symbol string, kind string, fact_date date, line_item string, "
    "amount double, firm string, rating string"
)
API_RESPONSE = "response_id bigint, kind string, subject string, fetched_at timestamp_ntz, body string"

LOOKUP_REQUEST = (
    "request_id bigint, tool string, subject string, requested_at timestamp_ntz, "
    "items_per_page int, start_index int, period string, interval_val string, "
    "statement_type string, query string, chunks_per_source int, extract_depth string, "
    "include_images boolean, include_favicon boolean, format string, timeout string, "
    "include_usage boolean"
)
SEARCH_REQUEST = (
    "request_id bigint, tool string, search_query string, items_per_page int, start_index int, "
    "auto_parameters boolean, topic string, search_depth string, chunks_per_source int, "
    "max_results int, include_answer boolean, include_raw_content boolean, "
    "include_images boolean, include_image_descriptions boolean, include_favicon boolean"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Structs, maps and decimals are not supported."""
    return [column.split()[0] for column in schema.split(",")]
