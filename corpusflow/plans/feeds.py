"""Queries that produce, read, validate and apply the article change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpusflow import schemas
from corpusflow.jobs.latest import LatestArticles, iter_snapshots
from corpusflow.jobs.named_tables import NamedTables, describe_tables
from corpusflow.operators import changes, chunks, cleaning, profiles
from corpusflow.operators.changes import VERSION
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.datasets import read_dataset
from corpusflow.sources.feed import ChangeFeed
from corpusflow.sources.scratch import new_scratch_path
from corpusflow.sources.tables import Table


def sync_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots, oldest first, and return the latest articles table."""
    return _merge_snapshots(spark, data_dir).table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots and return the resulting change feed, one commit per snapshot."""
    return _merge_snapshots(spark, data_dir).feed.read()


def latest_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile counts, text lengths and edit times of the latest articles to verify the merges."""
    return profiles.corpus_stats(sync_snapshot(spark, data_dir))


def maintain_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each snapshot into four catalog tables and report their stats from a new session."""
    tables = NamedTables(Warehouse.temporary(spark))
    reports = Table(spark, new_scratch_path(spark, "reports"), schemas.TABLE_REPORT)
    for snapshot, dump_date in iter_snapshots(
        read_dataset(spark, data_dir, "article_snapshots")
    ):
        tables.load(snapshot, dump_date)
        table_stats = describe_tables(spark.newSession(), tables.warehouse.schema)
        reports.append(
            table_stats.withColumn("dump_date", lit(dump_date)), dump_date.isoformat()
        )
    return reports.read()


def read_changes(
    spark: SparkSession, data_dir: str, starting_version: int = 0
) -> DataFrame:
    """Write the exported changes to a feed and read it from ``starting_version`` onward."""
    feed = ChangeFeed(spark, new_scratch_path(spark, "feed"))
    feed.append(_read_changes(spark, data_dir), label="export")
    return feed.read_changes(starting_version)


def clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes, replacing the raw text of inserts and post-images with cleaned text."""
    return cleaning.clean_changes(_read_changes(spark, data_dir))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest effective change and the change count for each page."""
    feed = _read_changes(spark, data_dir)
    return changes.get_net_changes(feed).join(
        changes.count_changes_per_key(feed), "page_id"
    )


def apply_changes(
    spark: SparkSession, data_dir: str, stored_version: int = 12
) -> DataFrame:
    """Write the articles as of ``stored_version``, then apply all later commits in one batch."""
    feed = _read_changes(spark, data_dir)
    table = Table(spark, new_scratch_path(spark, "articles"), schemas.ARTICLE)
    table.overwrite(
        changes.get_current_rows(feed.filter(col(VERSION) <= stored_version))
    )
    merged = changes.apply_changes(
        table.read(), feed.filter(col(VERSION) > stored_version)
    )
    table.overwrite(merged)
    return table.read().join(merged.select("page_id", "action"), "page_id")


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by type, ranked by descending count."""
    return profiles.change_summary(_read_changes(spark, data_dir))


def sample_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five changes of each type, with the total count for that type."""
    return profiles.sample_changes(_read_changes(spark, data_dir))


def feed_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed for missing or inconsistent changes before downstream use."""
    return changes.audit_feed(_read_changes(spark, data_dir))


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each article, for reading as of any commit version."""
    attribute_cols = ["title", "revision_id", "timestamp", "text_length"]
    feed = _read_changes(spark, data_dir).select(
        "page_id", *attribute_cols, changes.CHANGE_TYPE, VERSION
    )
    return changes.build_scd2_history(feed).select(
        "page_id", "valid_from_version", "valid_to_version", "ended_by", *attribute_cols
    )


def chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that a vector index must embed or delete at each commit."""
    return chunks.compute_chunk_changes(_read_changes(spark, data_dir))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean lengths of the current articles before and after cleaning."""
    return profiles.cleaning_stats(
        cleaning.clean_articles(_read_current_articles(spark, data_dir))
    )


def compare_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current article with its cleaned version."""
    return cleaning.compare_cleaning(_read_current_articles(spark, data_dir))


def top_markup_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten current articles with the most characters removed by cleaning."""
    return cleaning.top_markup_removed(_read_current_articles(spark, data_dir))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "article_changes")


def _read_current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.get_current_rows(_read_changes(spark, data_dir))


def _merge_snapshots(spark: SparkSession, data_dir: str) -> LatestArticles:
    latest_articles = LatestArticles(spark, new_scratch_path(spark, "latest"))
    latest_articles.merge_all(read_dataset(spark, data_dir, "article_snapshots"))
    return latest_articles
