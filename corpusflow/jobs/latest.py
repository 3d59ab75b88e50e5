"""Maintain the latest-articles table and its change feed from full snapshots."""

import logging
from collections.abc import Iterator
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, xxhash64

from corpusflow import schemas
from corpusflow.operators.changes import (
    VERSION,
    apply_commit,
    validate_unique_key,
    compute_snapshot_changes,
)
from corpusflow.sources.feed import ChangeFeed
from corpusflow.sources.tables import Table

log = logging.getLogger(__name__)


def iter_snapshots(snapshots_df: DataFrame) -> Iterator[tuple[DataFrame, date]]:
    """Yield a ``(snapshot, date)`` pair for each ``dump_date``, oldest first."""
    for (snapshot_date,) in sorted(
        snapshots_df.select("dump_date").distinct().collect()
    ):
        yield snapshots_df.filter(col("dump_date") == snapshot_date), snapshot_date


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, including null indicators because ``xxhash64`` skips nulls."""
    return xxhash64(*df.columns, *map(isnull, df.columns))


class LatestArticles:
    """The ``articles_latest`` table and its ``article_changes`` feed, stored under one location.

    The feed acts as a write-ahead log: each commit is appended to it before being applied to the
    table. If a run fails in between, the next run replays the commit, so the table is never ahead
    of the feed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, f"{location}/articles_latest", schemas.ARTICLE)
        self.feed = ChangeFeed(spark, f"{location}/article_changes")

    def merge(
        self, snapshot_df: DataFrame, snapshot_date: date, has_repeats: bool = True
    ) -> int:
        """Merge a full snapshot as one commit and return the change count. Idempotent per date.

        Exact duplicates count once. A null ``page_id`` or conflicting rows for one raise an error.
        If ``has_repeats`` is false, rows are assumed deduplicated and only the keys are validated.
        """
        articles_df = snapshot_df.select(*self.table.schema.names)
        # Compare row hashes to avoid shuffling the article text.
        hashes_df = articles_df.select("page_id", row_hash(articles_df))
        validate_unique_key(
            hashes_df.distinct() if has_repeats else articles_df, "page_id"
        )
        return self.merge_highest(articles_df, snapshot_date)

    def merge_highest(self, snapshot_df: DataFrame, snapshot_date: date) -> int:
        """Like ``merge``, but deduplicate pages by keeping the highest revision."""
        self._apply_recorded_commits()
        commit_dates = self.feed.labels()
        if snapshot_date.isoformat() in commit_dates:
            return 0
        if commit_dates and snapshot_date.isoformat() < commit_dates[-1]:
            raise ValueError(
                f"The snapshot of {snapshot_date} would undo that of {commit_dates[-1]}"
            )
        changes_df = compute_snapshot_changes(
            self.table.read(),
            snapshot_df,
            commit_version=len(commit_dates) + 1,
            commit_timestamp=datetime.combine(snapshot_date, time.min),
        )
        change_count = self.feed.append(changes_df, snapshot_date.isoformat())
        self._apply_recorded_commits(change_count)
        log.info("The snapshot of %s made %d changes", snapshot_date, change_count)
        return change_count

    def adopt(self, articles_df: DataFrame) -> int:
        """Import an existing table as the initial commit, dated before any snapshot."""
        return self.merge(articles_df, date(1970, 1, 1))

    def merge_all(self, snapshots_df: DataFrame) -> None:
        """Merge the snapshot for each ``dump_date``, oldest first."""
        for snapshot_df, snapshot_date in iter_snapshots(snapshots_df):
            self.merge(snapshot_df, snapshot_date)

    def _apply_recorded_commits(self, change_count: int | None = None) -> None:
        last_applied_version = max(map(int, self.table.labels()), default=0)
        for version in range(last_applied_version + 1, len(self.feed.labels()) + 1):
            commit_df = self.feed.read_from(version).filter(col(VERSION) == version)
            merged_df = apply_commit(
                self.table.read(), commit_df, change_count=change_count
            )
            self.table.overwrite(merged_df, label=str(version))
