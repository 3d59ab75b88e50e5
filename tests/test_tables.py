import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from corpusflow.jobs.ingest import load_articles
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.jsonl import read_jsonl, list_superseded_exports, write_jsonl
from corpusflow.sources.scratch import materialize, new_scratch_path
from corpusflow.sources.tables import KeyedTable, Table
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, executed_plan, make_df, settings, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, "table_tests", str(tmp_path))


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.overwrite(spark.range(3))
    assert table.overwrite(table.read().filter("id > 0")) == 2
    assert values(table.read(), "id") == [1, 2]
    assert len(table.superseded_folders()) == 1


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert values(table.read(), "id") == [0, 1]
    table.overwrite(spark.range(5, 6))
    assert values(table.read(), "id") == [5]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    assert [table.append(spark.range(2), batch_id) for batch_id in "aba"] == [2, 2, 0]
    assert values(table.read(), "id") == [0, 0, 1, 1]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, warehouse, compact_after
):
    schema = "key int, value string, _version int"
    table = KeyedTable(
        spark, warehouse.path("keyed"), schema, ["key"], ["_version"], compact_after
    )
    batches = [
        (
            [
                (1, "a", 5, False),
                (1, "b", 5, False),
                (2, None, 5, True),
                (3, "c", 1, False),
            ],
            "abc",
        ),
        ([(1, "a", 5, False), (1, "b", 5, False), (4, "d", 1, False)], "abcd"),
        ([(1, "late", 4, False), (3, None, 2, True)], "abd"),
        ([(2, "late", 4, False), (1, "e", 6, False), (3, "f", 3, False)], "def"),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        table.upsert(make_df(spark, f"{schema}, _deleted boolean", rows), str(batch_id))
        warehouse.publish("keyed", table)
        assert values(table.read(), "value") == list(expected)
        assert_same_rows(warehouse.read("keyed"), table.read())
    assert table.read().columns == ["key", "value"]


def test_read_after_small_upsert_avoids_full_table_shuffle(spark, warehouse):
    table = KeyedTable(
        spark, warehouse.path("bulk"), "id long, version int", ["id"], ["version"]
    )
    table.upsert(spark.range(50_000).selectExpr("id", "5 AS version"), "load")
    batch = [(1, 6, False), (2, 4, False), (3, 6, True), (-1, 1, False)]
    table.upsert(
        make_df(spark, "id long, version int, _deleted boolean", batch), "batch"
    )
    warehouse.publish("bulk", table)
    for df in (table.read(), warehouse.read("bulk")):
        assert "LeftAnti" in executed_plan(df)
        assert values(df.filter("id < 4"), "id", "version") == [
            (-1, 1),
            (0, 5),
            (1, 6),
            (2, 5),
        ]


def test_keyed_table_is_scanned_once_for_key_lookup_or_without_broadcast(
    spark, warehouse
):
    table = KeyedTable(
        spark, warehouse.path("once"), "id long, version int", ["id"], ["version"]
    )
    table.upsert(
        spark.range(50_000).selectExpr("nullif(id, 0) AS id", "5 AS version"), "load"
    )
    batch = [
        (1, 6, False),
        (1, 6, False),
        (2, 4, False),
        (3, 6, True),
        (4, None, False),
    ]
    table.upsert(
        make_df(spark, "id long, version int, _deleted boolean", batch), "batch"
    )
    latest_rows = [(1, 6), (1, 6), (2, 5), (4, 5)]
    lookup_df = table.read(spark.range(5))
    assert executed_plan(lookup_df).count("FileScan") == 1
    assert values(lookup_df, "id", "version") == latest_rows
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.publish("once", table)
        for df in (table.read(), warehouse.read("once")):
            assert executed_plan(df).count("FileScan") == 1
            filtered_df = df.filter("id IS NULL OR id < 5")
            assert values(filtered_df, "id", "version") == [(None, 5), *latest_rows]


def test_ensure_table_keeps_existing_rows(spark, warehouse):
    warehouse.ensure_table("kept", "id long")
    assert warehouse.read("kept").isEmpty()
    spark.range(2).write.insertInto("table_tests.kept")
    warehouse.ensure_table("kept", spark.range(0))
    assert values(spark.sql("SELECT * FROM table_tests.kept"), "id") == [0, 1]


def test_managed_table_can_be_preserved_and_overwritten(spark, warehouse):
    spark.range(4).write.saveAsTable("table_tests.ordinary")
    warehouse.ensure_table("ordinary", "other string")
    for expected in ([1, 2, 3], [2, 3]):
        remaining_df = warehouse.read("ordinary").filter(col("id") >= expected[0])
        warehouse.overwrite_table("ordinary", remaining_df)
        assert (
            values(spark.newSession().table("table_tests.ordinary"), "id") == expected
        )
        assert values(warehouse.read("ordinary"), "id") == expected
    assert spark.catalog.getTable("table_tests.ordinary").tableType == "EXTERNAL"
    (backup_table,) = spark.catalog.listTables("table_tests", "ordinary_replaced_*")
    assert warehouse.read(backup_table.name).count() == 4
    with pytest.raises(ValueError, match="did not write"):
        warehouse.publish("ordinary", Table(spark, warehouse.path("other"), "id long"))


def test_published_table_reflects_subsequent_writes(spark, warehouse):
    table = Table(spark, warehouse.path("followed"), "id long")
    warehouse.publish("followed", table)
    for batch_id in range(3):
        assert warehouse.read("followed").count() == 4 * batch_id
        table.append(spark.range(4), str(batch_id))


def test_overwrite_table_replaces_schema(spark, warehouse):
    warehouse.overwrite_table("replaced", spark.range(5))
    warehouse.overwrite_table(
        "replaced", spark.range(1).select(lit("x").alias("other"))
    )
    assert_same_rows(warehouse.read("replaced"), [{"other": "x"}])


def test_jsonl_export_round_trips_in_batches_and_supersedes_previous_export(
    spark, tmp_path
):
    schema = "id long, text string"
    df = make_df(
        spark,
        schema,
        [(2**63 - 1, "é🌲\n"), (1, None), (2, ""), (3, "007"), (4, '"\\')],
    )
    write_jsonl(spark.range(50, 60).toDF("other"), str(tmp_path))
    write_jsonl(df.coalesce(1), str(tmp_path), batch_size=2)
    assert_same_rows(read_jsonl(spark, str(tmp_path), schema), df)
    contents = [
        file.read_text("utf-8")
        for file in sorted(max(tmp_path.iterdir()).glob("*.json"))
    ]
    assert [text.count("\n") for text in contents] == [2, 2, 1]
    assert list_superseded_exports(spark, str(tmp_path)) == [
        f"file:{min(tmp_path.iterdir())}"
    ]
    assert "é🌲" in contents[0] and json.loads(contents[0].splitlines()[1]) == {
        "id": 1,
        "text": None,
    }


def test_load_articles_excludes_rows_from_previous_loads(spark, warehouse):
    staging_path = warehouse.path("staging")
    write_jsonl(spark.range(3).toDF("page_id"), staging_path)
    warehouse.overwrite_table("articles", spark.range(3))
    articles_df = make_df(spark, *EDGE_CASE_TABLES["article_snapshots"])
    for _ in range(2):
        assert_same_rows(
            load_articles(articles_df, warehouse, staging=staging_path), articles_df
        )


def test_materialize_writes_to_configured_scratch_directory(spark):
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or "corpusflow-"
    assert all(
        scratch_root in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
