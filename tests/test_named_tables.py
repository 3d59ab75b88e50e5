import pytest

from corpusflow import schemas
from corpusflow.jobs.named_tables import NamedTables
from corpusflow.plans import feeds
from corpusflow.sources.catalog import Warehouse
from tests.awkward_tables import DUMP_DATES, make_article
from tests.brute_force import articles as brute
from tests.support import assert_same_rows, make_df, values


def expected_table_stats(dump_date, table_name, rows, page_id_col, text_col):
    return {
        "dump_date": dump_date,
        "table_name": table_name,
        "row_count": len(rows),
        "page_count": len({row[page_id_col] for row in rows}),
        "text_chars": sum(len(row[text_col] or "") for row in rows),
        "latest_edit": max({row["timestamp"] for row in rows} - {None}, default=None),
    }


def test_each_load_is_visible_in_new_session(spark, data):
    snapshots, latest_by_id, expected = data.rows("article_snapshots"), {}, []
    for dump_date in sorted({row["dump_date"] for row in snapshots}):
        snapshot = {
            row["page_id"]: row for row in snapshots if row["dump_date"] == dump_date
        }
        unchanged = {
            page_id: existing
            for page_id, existing in latest_by_id.items()
            if page_id in snapshot
            and len(
                {existing["revision_id"], snapshot[page_id]["revision_id"]} - {None}
            )
            < 2
        }
        latest_by_id = snapshot | unchanged
        latest = list(latest_by_id.values())
        expected += [
            expected_table_stats(
                dump_date, "articles", snapshot.values(), "page_id", "text"
            ),
            expected_table_stats(dump_date, "latest", latest, "page_id", "text"),
            expected_table_stats(
                dump_date,
                "cleaned",
                [*map(brute.cleaned, latest)],
                "page_id",
                "text_cleaned",
            ),
            expected_table_stats(
                dump_date, "chunks", brute.chunk_rows(latest), "parent_id", "chunk_text"
            ),
        ]
    assert_same_rows(feeds.maintain_named_tables(spark, data.dir), expected)


def test_existing_table_rows_are_preserved_and_load_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, "adopted", str(tmp_path))
    existing_rows = [make_article(1, 1, "kept"), make_article(2, 1, "deleted")]
    make_df(spark, schemas.ARTICLE, existing_rows).write.saveAsTable("adopted.latest")
    cleaned_df = make_df(
        spark, schemas.CLEANED_ARTICLE, map(brute.cleaned, existing_rows)
    )
    cleaned_df.write.saveAsTable("adopted.cleaned")
    NamedTables(warehouse)
    assert_same_rows(warehouse.read("latest"), existing_rows)
    assert_same_rows(warehouse.read("cleaned"), cleaned_df)

    snapshot = make_df(
        spark,
        schemas.ARTICLE,
        [make_article(1, 1, "unseen"), make_article(3, 1, "new")],
    )
    for _ in range(2):
        NamedTables(warehouse).load(snapshot, DUMP_DATES[0])
        assert values(warehouse.read("cleaned"), "text_cleaned") == ["kept", "new"]
        assert values(warehouse.read("chunks"), "chunk_text") == ["kept", "new"]


def test_load_reads_snapshot_once(spark, tmp_path):
    rows = [make_article(1, 1, "twice"), make_article(1, 1, "twice"), {"page_id": 2}]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    warehouse = Warehouse(spark, "read_once", str(tmp_path))
    snapshot = make_df(spark, schemas.ARTICLE, rows).mapInArrow(
        count_rows, schemas.ARTICLE
    )
    NamedTables(warehouse).load(snapshot, DUMP_DATES[0])
    assert rows_read.value == len(rows)
    for table_name in ("articles", "latest"):
        assert values(warehouse.read(table_name), "page_id", "text") == [
            (1, "twice"),
            (2, None),
        ]


def test_rejected_snapshot_is_not_published_and_empty_snapshot_clears_tables(
    spark, tmp_path
):
    warehouse = Warehouse(spark, "refusing", str(tmp_path))
    tables = NamedTables(warehouse)
    tables.load(
        make_df(spark, schemas.ARTICLE, [make_article(1, 1, "kept")]), DUMP_DATES[1]
    )
    invalid_loads = [
        ([{"page_id": None}], DUMP_DATES[2], "page_id"),
        ([make_article(1, 2, "a"), make_article(1, 2, "b")], DUMP_DATES[2], "page_id"),
        ([make_article(1, 2, "older")], DUMP_DATES[0], "would undo"),
    ]
    for rows, dump_date, error_pattern in invalid_loads:
        with pytest.raises(ValueError, match=error_pattern):
            tables.load(make_df(spark, schemas.ARTICLE, rows), dump_date)
        assert values(warehouse.read("articles"), "text") == ["kept"]
    tables.load(make_df(spark, schemas.ARTICLE, []), DUMP_DATES[2])
    for table_name in ("articles", "latest", "cleaned", "chunks"):
        assert warehouse.read(table_name).isEmpty()
