"""Merging snapshots, deriving their change feed and applying a feed to other tables.

A change is a table row plus ``_change_type``, ``_commit_version`` and ``_commit_timestamp``.
Changes may arrive late, out of order or twice; only the commit version orders them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from corpusflow.operators.ranking import latest_per_key, with_previous_value
from corpusflow.operators.sizing import broadcast_if_few, broadcast_if_small

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TIME = "_commit_timestamp"

# The four change types of a feed.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def change_precedence() -> Column:
    """Which change of a key wins within one commit: post-image over insert over delete."""
    change_type = col(CHANGE_TYPE)
    return when(change_type == POSTIMAGE, 2).when(change_type == INSERT, 1).otherwise(0)


def is_delete() -> Column:
    """Whether a change removes its row."""
    return col(CHANGE_TYPE) == DELETE


def validate_unique_key(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` is null in any row or equal in two."""
    offender = (
        rows.groupBy(key).count().filter(isnull(key) | (col("count") > 1)).first()
    )
    if offender:
        value, count = offender
        raise ValueError(
            f"{key} must be unique and not null, but {count} row(s) have {value!r}"
        )


def sync_snapshot(
    target: DataFrame,
    source: DataFrame,
    key: str = "page_id",
    version: str = "revision_id",
) -> DataFrame:
    """The table that results from merging a full snapshot into ``target``.

    New keys are inserted and keys missing from ``source`` are deleted. A matched row is replaced
    only if both versions are known and differ, even if the new one is lower.
    """
    row = when(isnull("old") | _is_version_changed(version), col("new")).otherwise(
        col("old")
    )
    whole = struct(*target.columns)
    old = target.select(key, whole.alias("old"))
    new = source.select(key, whole.alias("new"))
    return old.join(new, key, "right").select(row.alias("row")).select("row.*")


def compute_snapshot_changes(
    target: DataFrame,
    source: DataFrame,
    commit_version: int,
    commit_timestamp: datetime,
    key: str = "page_id",
    version: str = "revision_id",
) -> DataFrame:
    """The changes that ``sync_snapshot`` makes. Deletes and pre-images carry the old values.

    Only keys and versions are compared, and whole rows are fetched for the changed keys alone. Of
    several source rows with one key, that with the highest version counts.
    """
    state = struct(version)
    before = target.select(key, state.alias("old"))
    after = (
        source.groupBy(key)
        .agg(F.max(version).alias(version))
        .select(key, state.alias("new"))
    )
    changed = broadcast_if_small(
        before.join(after, key, "full")
        .withColumn("_matched", isnotnull("old") & isnotnull("new"))
        .filter(~col("_matched") | _is_version_changed(version))
        .select(key, "_matched")
    )

    # Both sides join the very same keys, so these are read and sent out only once.
    def images(rows: DataFrame, matched: str, unmatched: str) -> DataFrame:
        change_type = when(col("_matched"), matched).otherwise(unmatched)
        return rows.join(changed, key).select(
            *target.columns, change_type.alias(CHANGE_TYPE)
        )

    commit = {
        VERSION: lit(commit_version).cast("long"),
        COMMIT_TIME: lit(commit_timestamp.isoformat()).cast("timestamp_ntz"),
    }
    new = latest_per_key(images(source, POSTIMAGE, INSERT), [key], [version])
    return images(target, PREIMAGE, DELETE).unionByName(new).withColumns(commit)


def deduplicate_changes(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """Each change once, however often it was delivered."""
    return changes.dropDuplicates([key, VERSION, CHANGE_TYPE])


def get_effective_changes(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """The one change per key and commit that decides the row's state after that commit."""
    return latest_per_key(
        _drop_preimages(changes), [key, VERSION], [change_precedence()]
    )


def get_net_changes(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """The last effective change of each key, which may be a delete."""
    return latest_per_key(
        _drop_preimages(changes), [key], [VERSION, change_precedence()]
    )


def count_changes_per_key(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """The ``change_count`` of each key: its distinct changes other than pre-images."""
    counted = deduplicate_changes(_drop_preimages(changes), key)
    return counted.groupBy(key).agg(F.count("*").alias("change_count"))


def get_current_rows(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """The table that a feed describes."""
    return (
        get_net_changes(changes, key)
        .filter(~is_delete())
        .drop(CHANGE_TYPE, VERSION, COMMIT_TIME)
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Apply a batch of any number of commits to a table; each key's last change wins.

    ``action`` tells whether a resulting row was ``kept``, ``updated`` or ``inserted``.
    """
    net = get_net_changes(changes, key)
    kept = target.join(net.select(key), key, "left_anti").withColumn(
        "action", lit("kept")
    )
    known = target.select(key, lit("updated").alias("action"))
    written = (
        net.filter(~is_delete()).join(known, key, "left").fillna({"action": "inserted"})
    )
    columns = [*target.columns, "action"]
    return kept.select(*columns).union(written.select(*columns))


def apply_commit(
    target: DataFrame,
    changes: DataFrame,
    key: str = "page_id",
    change_count: int | None = None,
) -> DataFrame:
    """The table after a batch with at most one change per key, pre-images aside.

    If ``change_count`` shows the batch to be small, the table is not shuffled.
    """
    net = _drop_preimages(changes)
    written = net.filter(~is_delete()).select(*target.columns)
    changed = broadcast_if_few(net.select(key), change_count)
    return written.unionByName(target.join(changed, key, "left_anti"))


def build_scd2_history(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """Every state that a row has had, with the commits it was valid for.

    ``valid_from_version`` is inclusive. ``valid_to_version`` is exclusive and ``ended_by`` says
    whether an ``update`` or a ``delete`` came then; both are null for a current row.
    """
    ending = struct(
        col(VERSION).alias("valid_to_version"),
        when(is_delete(), "delete").otherwise("update").alias("ended_by"),
    )
    return (
        with_previous_value(
            get_effective_changes(changes, key), key, -col(VERSION), ending, "_next"
        )
        .filter(~is_delete())
        .select("*", col(VERSION).alias("valid_from_version"), "_next.*")
        .drop("_next", CHANGE_TYPE, VERSION, COMMIT_TIME)
    )


def audit_feed(
    changes: DataFrame, key: str = "page_id", version: str = "revision_id"
) -> DataFrame:
    """One row per key, commit and ``problem`` that points to lost or wrong changes."""
    image = struct(col(version).alias("version"))
    images = {"inserted": INSERT, "pre": PREIMAGE, "post": POSTIMAGE, "deleted": DELETE}
    commits = changes.groupBy(key, VERSION).agg(
        *(
            F.max(when(col(CHANGE_TYPE) == t, image)).alias(name)
            for name, t in images.items()
        )
    )
    # The state after a commit: a null `row` if it deleted the key, null if it changed nothing.
    state = when(
        coalesce("post", "inserted", "deleted").isNotNull(),
        struct(coalesce("post", "inserted").alias("row")),
    )
    has = isnotnull
    existed = isnotnull("before.row")

    def is_stale(name: str) -> Column:
        return has(name) & ~col(f"{name}.version").eqNullSafe(col("before.row.version"))

    problems = {
        "missing_page": ~existed & (has("pre") | has("post") | has("deleted")),
        "duplicate_insert": existed & has("inserted") & ~has("deleted"),
        "stale_image": existed & (is_stale("pre") | is_stale("deleted")),
        "unpaired_update": has("pre") != has("post"),
    }
    found = array_compact(array(*(when(test, name) for name, test in problems.items())))
    return with_previous_value(commits, key, col(VERSION), state, "before").select(
        key, VERSION, explode(found).alias("problem")
    )


def _drop_preimages(changes: DataFrame) -> DataFrame:
    return changes.filter(col(CHANGE_TYPE) != PREIMAGE)


def _is_version_changed(version: str) -> Column:
    return col("old")[version] != col("new")[version]
