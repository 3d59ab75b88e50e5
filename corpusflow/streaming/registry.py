"""Stream processing of company registry requests."""

from pyspark.sql import DataFrame, SparkSession

from corpusflow import schemas
from corpusflow.operators.joins import filter_requested_keys
from corpusflow.operators.registry import get_company_profile
from corpusflow.sources.tables import Table
from corpusflow.streaming.batches import process_available


def answers_table(spark: SparkSession, path: str) -> Table:
    """Return the response table that ``answer_profile_requests`` appends to."""
    request_schema = "request_id bigint, requested_at timestamp_ntz, subject string"
    return Table(spark, path, f"{request_schema}, {schemas.COMPANY}, error string")


def answer_profile_requests(
    requests: DataFrame, companies: DataFrame, answers: Table, checkpoint: str
) -> list[int]:
    """Process each ``get_company_profile`` request exactly once, writing a profile or an error."""

    def append_responses(batch: DataFrame, label: str) -> int:
        requested_companies = filter_requested_keys(companies, "company_number", batch)
        return answers.append(get_company_profile(requested_companies, batch), label)

    profile_requests = requests.filter("tool = 'get_company_profile'")
    profile_requests = profile_requests.select("request_id", "requested_at", "subject")
    return process_available(profile_requests, checkpoint, append_responses)
