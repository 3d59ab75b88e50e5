import random

from pyspark.sql.functions import collect_list, sort_array

from corpusflow.operators.graphs import connected_components, resolve_chains
from tests.support import make_df, values


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(1, 70)]
    cyclic_edges = [(100, 100), (101, 102), (102, 101)] + [
        (n, n - 1) for n in range(103, 300)
    ]
    resolved_df = resolve_chains(
        make_df(spark, "node long, target long", chain_edges + cyclic_edges)
    )
    expected = [(n, 0, n) for n, _ in chain_edges] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert values(resolved_df, "node", "target", "hops") == expected


def test_connected_components_using_only_contraction(spark):
    nodes = random.Random(1).sample(range(10**6), 500)
    path = nodes[:120]
    star = nodes[120:490]
    cycle = nodes[490:]
    edges = list(zip(path, path[1:])) + [(node, star[0]) for node in star]
    edges += list(zip(cycle, cycle[1:] + cycle[:1])) * 2
    labels_df = connected_components(make_df(spark, "a long, b long", edges))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == sorted(map(sorted, [path, star, cycle]))
