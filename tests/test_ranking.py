import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, last, row_number, when

from corpusflow.operators.paging import BLOCK_ROWS, paginate
from corpusflow.operators.ranking import (
    latest_per_key,
    number_rows,
    top_per_key,
    top_per_key_dynamic_limit,
    with_previous_value,
)
from tests.support import assert_same_rows, executed_plan, make_df, settings, values

ORDER_COLUMNS = ("value", "id")


@pytest.fixture
def skewed(spark):
    """Return rows where half share a key and most share a value; some keys and values are null."""
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN CAST(id % 50 AS STRING) END AS key",
        "CASE WHEN id % 5 > 1 THEN 3 WHEN id % 5 = 1 THEN id % 11 END AS value",
    )


@pytest.mark.parametrize("merge_slices", ["true", "false"])
def test_number_rows_matches_window_function(spark, skewed, merge_slices):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected = skewed.withColumn(
        "position", row_number().over(window.orderBy(*order_by)) - 1
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_slices}
    ):
        actual = number_rows(skewed, ["key"], order_by)
    assert_same_rows(
        actual, expected.withColumn("total_results", count("*").over(window))
    )


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_key_matches_window_function(skewed, limit):
    rank = row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    expected = skewed.withColumn("rank", rank).filter(col("rank") <= limit)
    assert_same_rows(top_per_key(skewed, ["key"], ORDER_COLUMNS, limit), expected)


def test_dynamic_limit_is_applied_per_key(skewed):
    input_df = skewed.withColumn("most", when(col("key") == "hot", 1200).otherwise(2))
    rank = row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    expected = input_df.withColumn("rank", rank).filter("rank <= most")
    assert_same_rows(
        top_per_key_dynamic_limit(
            input_df, ["key"], ORDER_COLUMNS, "most", spread_by="id"
        ),
        expected,
    )


def test_groups_are_partially_reduced_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in executed_plan(
        top_per_key(skewed, ["key"], ORDER_COLUMNS, 3)
    )
    assert (
        "partial"
        in executed_plan(latest_per_key(skewed, ["key"], ORDER_COLUMNS)).lower()
    )


def test_with_previous_value_forward_fills_across_spans(spark):
    df = spark.range(-200, 200).selectExpr(
        "id % 2 key", "id", "if(id % 37 = 0, id, NULL) value"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("before", last("value", ignorenulls=True).over(window))
    actual = with_previous_value(df, "key", col("id"), col("value"), "before", span=9)
    assert_same_rows(actual, expected)


def test_consecutive_pages_cover_all_results(spark, skewed):
    page_size = BLOCK_ROWS + 13
    request_rows = [("hot", start, page_size) for start in range(0, 1500, page_size)]
    page_requests = make_df(
        spark, "key string, start_index int, items_per_page int", request_rows
    )
    actual = paginate(skewed, "key", ORDER_COLUMNS, page_requests)
    assert values(actual, "position") == list(range(1500))
    assert set(values(actual, "total_results")) == {1500}
