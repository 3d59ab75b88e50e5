from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from corpusflow.operators import market, prices
from corpusflow.operators.joins import skew_join, join_results_or_errors
from corpusflow.operators.sizing import broadcast_if_small, repartition_if_small
from tests.support import executed_plan, settings, values


@pytest.fixture
def skew_at_small_scale(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        },
    ):
        yield


@pytest.fixture
def hot(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )


def test_skew_join_splits_hot_key_when_joining_aggregate(hot, skew_at_small_scale):
    counts = hot.groupBy("key").count()
    assert "skew=true" not in executed_plan(hot.join(counts, "key"))
    assert "skew=true" in executed_plan(skew_join(hot, counts, ["key"]))


def max_task_row_fraction(spark, build_query) -> float:
    """Return the largest fraction of output rows from any one task, with 16 shuffle partitions."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        row_counts = values(
            build_query().groupBy(spark_partition_id()).count(), "count"
        )
    return max(row_counts) / sum(row_counts)


def test_hot_symbol_results_are_distributed_across_tasks(
    spark, hot, skew_at_small_scale
):
    base_df = hot.selectExpr(
        "id",
        "CAST(key AS STRING) symbol",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MINUTE ts",
    )
    ticks = base_df.selectExpr("id tick_id", "symbol", "ts", "1D price", "1L volume")
    facts = base_df.selectExpr(
        "id fact_id",
        "symbol",
        "'rating' kind",
        "date(ts) fact_date",
        "'F' firm",
        "'buy' rating",
    )
    requests = spark.range(20).selectExpr(
        "id request_id",
        "string(id DIV 99) subject",
        "'max' period",
        "'1m' interval_val",
    )
    assert (
        max_task_row_fraction(spark, lambda: market.get_stock_history(ticks, requests))
        < 0.25
    )
    assert (
        max_task_row_fraction(
            spark, lambda: market.get_recommendations(facts, requests)
        )
        < 0.25
    )


def test_long_results_use_skew_join(spark, hot, skew_at_small_scale):
    requests = spark.range(2).toDF("key")
    responses = join_results_or_errors(
        requests, hot, ["key"], lit("none"), long_results=True
    )
    assert "skew=true" in executed_plan(responses)
    assert values(
        responses.groupBy("key", "error").count(), "key", "error", "count"
    ) == [
        (0, None, 27_001),
        (1, "none", 1),
    ]


def test_price_queries_use_skew_join_when_symbols_exceed_broadcast_limit(
    hot, skew_at_small_scale, monkeypatch
):
    monkeypatch.setattr(
        prices, "broadcast_if_small", partial(broadcast_if_small, max_bytes=0)
    )
    ticks = hot.selectExpr(
        "id AS tick_id",
        "CAST(key AS STRING) AS symbol",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 SECOND AS ts",
        "1D AS price",
        "1L AS volume",
    )
    calls = ticks.selectExpr("symbol", "'max' AS period", "'1d' AS interval_val")
    assert "skew=true" in executed_plan(prices.build_price_histories(ticks, calls))
    assert "skew=true" in executed_plan(prices.compute_price_change(ticks, "1y"))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_small_inputs(spark, skew_at_small_scale, rows, is_broadcast):
    compressible_df = spark.range(rows).selectExpr(
        "id", "repeat('x', 100000) AS filler"
    )
    joined_df = spark.range(10).join(broadcast_if_small(compressible_df), "id")
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast


def test_repartitions_only_small_inputs(spark):
    small_df = spark.range(0, 100, 1, 1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df
