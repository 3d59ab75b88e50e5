"""Chain resolution and connected components in O(log n) iterations.

Each iteration is materialized to the shared scratch directory. This truncates the lineage and
limits recomputation after an executor failure to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from corpusflow.operators.joins import skew_join
from corpusflow.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` links (at most one per node) to each chain's terminal node.

    Returns ``node``, ``target`` and ``hops``, where ``target`` is the first reachable node with no
    outgoing link. ``target`` and ``hops`` are null if the chain enters a cycle.

    Uses pointer jumping, so each iteration doubles the distance covered. An unresolved acyclic
    chain always has a shorter suffix that resolves in the next iteration, so once an iteration
    resolves nothing, all remaining chains lead to cycles.
    """
    open_count = count_if(~col("closed"))
    initial_paths = links.select("node", "target", lit(1).cast("long").alias("hops"))
    paths, metrics = materialize_with_metrics(
        initial_paths.withColumn("closed", lit(False)), open=open_count
    )
    prev_metrics = None
    while metrics["open"] and metrics != prev_metrics:
        prev_metrics = metrics
        successors = paths.select(
            col("node").alias("target"), struct("*").alias("onward")
        )
        extended = skew_join(
            paths.filter("NOT closed"), successors, ["target"], "left"
        ).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.closed", lit(True)).alias("closed"),
        )
        paths, metrics = materialize_with_metrics(
            extended.union(paths.filter("closed")), open=open_count
        )
    return paths.select(
        "node",
        *(when(col("closed"), col(name)).alias(name) for name in ("target", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected graph of ``(a, b)`` edges.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks any graph by a constant factor per iteration. Each
    hash seed is used for two iterations, the number needed to collapse a star graph of any size.
    """
    edges, metrics = materialize_with_metrics(_normalize_edges(edges), edges=count("*"))
    leader_maps = []
    while metrics["edges"]:
        leader_maps.append(
            materialize(_select_leaders(edges, seed=len(leader_maps) // 2))
        )
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, leader_maps[-1]), edges=count("*")
        )
        drop_materialized(edges)
        edges = contracted

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = skew_join(leaders, leader_labels, ["leader"], "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = skew_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.withColumn(endpoint, col("leader")).drop("leader")
    return _normalize_edges(edges)
