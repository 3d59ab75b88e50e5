"""Queries over dump records, article snapshots and plain documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from corpusflow.jobs.ingest import load_articles
from corpusflow.operators import chunks, cleaning, pages, profiles
from corpusflow.operators.sizing import repartition_if_small
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.datasets import read_dataset
from corpusflow.sources.scratch import materialize


def pick_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each article record's latest revision, for dumps with multiple revisions per page."""
    latest_revisions = pages.select_revision(
        pages.filter_articles(_read_pages(spark, data_dir)), "latest"
    )
    revision_count = size("revisions").alias("revision_count")
    articles = pages.flatten_articles(latest_revisions, "record_id", revision_count)
    return articles.select(
        "record_id",
        "page_id",
        "title",
        "revision_count",
        "revision_id",
        "timestamp",
        "text",
        "text_length",
    )


def dump_page_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all dump records by outcome: kept as an article, or dropped with a reason."""
    return pages.summarize_page_outcomes(_read_pages(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect targets so that titles dropped at ingest still map to indexed content."""
    return pages.resolve_redirects(_read_pages(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dump at each stage of the article job, to show where pages are dropped."""
    return profiles.count_stage_rows_by_dump(
        materialize(_read_pages(spark, data_dir).drop("page_xml"))
    )


def load_articles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the parsed articles as JSON Lines, load them into a named table and return it."""
    snapshots = read_dataset(spark, data_dir, "article_snapshots")
    return load_articles(snapshots, Warehouse.temporary(spark))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article and contributor counts, text lengths and the edit time range per snapshot."""
    return profiles.corpus_stats(_read_snapshots(spark, data_dir), by=["dump_date"])


def approx_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct contributors and text length percentiles per snapshot."""
    snapshots = read_dataset(spark, data_dir, "article_snapshots")
    return profiles.approx_corpus_stats(snapshots, by=["dump_date"])


def preview_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles with the lowest ids in the latest snapshot, and its row count."""
    snapshots = read_dataset(spark, data_dir, "article_snapshots")
    (latest_date,) = snapshots.agg(F.max("dump_date")).first()
    latest_snapshot = snapshots.filter(col("dump_date") == latest_date).drop(
        "dump_date"
    )
    return profiles.preview_by_key(latest_snapshot, "page_id", n=10)


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text of every article in every snapshot."""
    cleaned = cleaning.clean_articles(
        repartition_if_small(_read_snapshots(spark, data_dir))
    )
    return cleaned.select("page_id", "dump_date", "text_cleaned", "text_length_cleaned")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace to single spaces in the raw text of every article in every snapshot."""
    normalized = cleaning.normalize_whitespace(
        _read_snapshots(spark, data_dir), "text", "text_normalized"
    )
    return normalized.select("page_id", "dump_date", "text_normalized")


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw text of every article in every snapshot into overlapping chunks."""
    texts = _read_snapshots(spark, data_dir).select("page_id", "dump_date", "text")
    exploded = chunks.explode_chunks(chunks.chunk_text(texts, "text"))
    return exploded.withColumn("chunk_size", length("chunk_text"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        repartition_if_small(read_dataset(spark, data_dir, "dump_pages"))
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_dataset(spark, data_dir, "article_snapshots")
    return snapshots.dropDuplicates(["page_id", "dump_date"])
