"""Ingestion jobs for the articles table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from corpusflow import schemas
from corpusflow.operators.pages import select_articles_and_malformed, classify_record
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.dumps import read_dump
from corpusflow.sources.jsonl import read_jsonl, write_jsonl
from corpusflow.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Counts of records read, malformed records quarantined and articles written."""

    records: int
    malformed: int
    articles: int


def ingest_pages(pages_df: DataFrame, warehouse: Warehouse) -> IngestReport:
    """Overwrite ``articles`` and ``malformed_records`` in a single pass over parsed records."""
    path = warehouse.new_folder("records")
    observation = Observation()
    observed_df = pages_df.observe(
        observation,
        count("*").alias("records"),
        count_if(classify_record() == "malformed").alias("malformed"),
        count_if(classify_record() == "article").alias("articles"),
    )
    select_articles_and_malformed(observed_df).write.partitionBy("outcome").parquet(
        path
    )
    warehouse.point_at("articles", schemas.ARTICLE_SNAPSHOT, f"{path}/outcome=article")
    warehouse.point_at(
        "malformed_records", schemas.MALFORMED_RECORD, f"{path}/outcome=malformed"
    )
    report = IngestReport(**observation.get)
    log.info("Read %d records: %d are malformed, %d articles were written", *report)
    return report


def ingest_dump(dump_location: str, warehouse: Warehouse) -> DataFrame:
    """Ingest dump files into ``articles`` and ``malformed_records``, and return ``articles``."""
    ingest_pages(read_dump(warehouse.spark, dump_location), warehouse)
    return warehouse.read("articles")


def load_articles(
    articles_df: DataFrame,
    warehouse: Warehouse,
    name: str = "articles",
    staging: str | None = None,
) -> DataFrame:
    """Stage parsed articles as JSON Lines, load them into the named table and return that table.

    Existing files at ``staging`` are overwritten. By default, files are staged in the scratch
    directory and removed when the application exits.
    """
    staging = staging or new_scratch_path(warehouse.spark, "staging")
    write_jsonl(articles_df, staging)
    staged_df = read_jsonl(warehouse.spark, staging, schemas.ARTICLE_SNAPSHOT)
    log.info(
        "Loaded %d articles into %s", warehouse.overwrite_table(name, staged_df), name
    )
    return warehouse.read(name)
