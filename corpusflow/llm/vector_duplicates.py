"""Near-duplicate embedding detection: cap filters generate candidates, which are verified exactly.

Dense clusters of near-duplicates are first grouped into *balls*. Vectors within half the threshold
angle of the same centre are all linked, so only pairs from different balls need to be compared.

The vectors in each filter are compared in tiles of bounded size, and a pair is counted only in its
first shared filter. Each tile emits link counts and a spanning forest rather than every pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from corpusflow.llm.arrays import to_sets, rebatch_by_key
from corpusflow.llm.cap_filters import CapFilters, normalize_vectors
from corpusflow.llm.frames import (
    ColumnFunction,
    batched_udf,
    join_on_integer_key,
    text_key,
    join_results,
)
from corpusflow.operators.graphs import connected_components
from corpusflow.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def find_vector_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    tile: int = 512,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in
    the connected component) and ``kept`` (whether the row has that id). There are no false
    positives. A pair exactly at the threshold is found with probability ``recall``, closer pairs
    with higher probability, and identical vectors are always found.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, and neither are vectors of different lengths. Duplicate rows link to each other. Rows
    with null ids can be linked, but ``component_id`` is null only if all of a component's ids are.
    """
    vector = col(embedding)
    key = text_key(coalesce(vector.cast("string"), lit("")))
    distinct_vectors, metrics = materialize_with_metrics(
        df.filter(_is_finite_nonzero(vector))
        .select(key.alias("key"), vector.alias("vector"), col(vec_id).alias("id"))
        .groupBy("key")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("id").alias("id"),
        )
        .withColumn("node", monotonically_increasing_id()),
        vectors=count("*"),
    )
    filter_ids = _make_filters_udf(metrics["vectors"], threshold, recall)(col("vector"))
    postings = _shared_postings(distinct_vectors.withColumn("filters", filter_ids))
    nodes = materialize(_assign_balls(distinct_vectors, postings, threshold))
    tiles = (
        _tiles(nodes, postings, tile).repartition("tile").sortWithinPartitions("tile")
    )
    verify = partial(_verify_candidates, threshold=threshold)
    matches = materialize(
        tiles.mapInArrow(verify, "node long, links long, a long, b long")
    )

    balls = (
        nodes.groupBy("ball")
        .agg(F.sum("copies").alias("members"), F.min("id").alias("id"))
        .join(
            connected_components(matches["a", "b"]).toDF("ball", "component"),
            "ball",
            "left",
        )
        .withColumn("component", coalesce("component", "ball"))
    )
    min_ids = balls.groupBy("component").agg(F.min("id").alias("least"))
    n_links = zeroifnull("links") + col("members") - 1
    results = materialize(
        join_on_integer_key(
            nodes, join_on_integer_key(balls, min_ids, "component"), "ball"
        )
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select("key", struct(n_links.alias("links"), "least").alias("result"))
    )
    drop_materialized(distinct_vectors, postings, nodes, matches)

    df, result_col = join_results(df, key, results)
    component_id = coalesce(col(result_col)["least"], col(vec_id))
    output_columns = {
        "n_links": coalesce(col(result_col)["links"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col(vec_id)),
    }
    return df.withColumns(output_columns).drop(result_col)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _make_filters_udf(vectors: int, threshold: float, recall: float) -> ColumnFunction:
    """Build a UDF that returns the ids of the cap filters each vector passes."""
    filters_by_dim: dict[int, CapFilters] = {}

    def assign_filters(embeddings: pa.Array) -> pa.Array:
        matches = []
        for dim, indices in _group_indices_by_length(embeddings).items():
            if dim not in filters_by_dim:
                filters_by_dim[dim] = CapFilters.design(vectors, dim, threshold, recall)
            rows, filter_ids = filters_by_dim[dim].decode(
                _to_unit_matrix(embeddings.take(indices))
            )
            matches.append((indices[rows], filter_ids))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(rows)
        return to_sets(
            filter_ids[order],
            np.searchsorted(rows[order], np.arange(len(embeddings) + 1)),
        )

    return batched_udf(assign_filters, "array<long>", max_bytes=1 << 18)


def _group_indices_by_length(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return normalize_vectors(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _shared_postings(vectors: DataFrame) -> DataFrame:
    """Materialize ``(node, filter)`` postings with the filter's ``size``, dropping singletons."""
    postings = materialize(vectors.select("node", explode("filters").alias("filter")))
    filter_sizes = (
        postings.groupBy("filter").agg(count("*").alias("size")).filter("size > 1")
    )
    shared_postings = materialize(join_on_integer_key(postings, filter_sizes, "filter"))
    drop_materialized(postings)
    return shared_postings


def _assign_balls(nodes: DataFrame, postings: DataFrame, threshold: float) -> DataFrame:
    """Add ``ball``, testing each vector against one random centre from its largest filter."""
    filters = postings.groupBy("filter").agg(
        min_by("node", xxhash64("node")).alias("centre")
    )
    best_centre = F.max(struct("size", "centre"))["centre"].alias("centre")
    node_centres = (
        join_on_integer_key(postings, filters, "filter")
        .groupBy("node")
        .agg(best_centre)
    )
    centre_vectors = nodes.select(
        col("node").alias("centre"), col("vector").alias("middle")
    )
    # The margin prevents rounding errors from linking a pair just below the threshold.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def is_in_ball(pairs: pa.StructArray) -> pa.Array:
        in_ball = np.zeros(len(pairs), bool)
        for indices in _group_indices_by_length(pairs.field("vector")).values():
            vectors, centres = (
                _to_unit_matrix(field.take(indices)) for field in pairs.flatten()
            )
            in_ball[indices] = (vectors * centres).sum(axis=1) >= min_cosine
        return pa.array(in_ball)

    members = (
        join_on_integer_key(nodes.join(node_centres, "node"), centre_vectors, "centre")
        .withColumn(
            "inside", batched_udf(is_in_ball, "boolean")(struct("vector", "middle"))
        )
        .filter("inside")
        .select("node", bitwise_not("centre").alias("ball"))
    )
    return nodes.join(members, "node", "left").withColumn(
        "ball", coalesce("ball", "node")
    )


def _tiles(nodes: DataFrame, postings: DataFrame, tile: int) -> DataFrame:
    """Return one row per vector and tile, with the vector's preceding filters in ``earlier``.

    Filters containing a single ball are dropped, and filters with identical members are
    deduplicated. The rest are split into slices, and each tile holds one or two slices. The
    ``inner`` slices hold a filter's largest ball and are paired only with the ``outer`` slices.
    """
    total_size = F.sum("size")
    inner_size = F.max("size")
    filter_layouts = (
        postings["node", "filter"]
        .join(nodes["node", "ball"], "node")
        .groupBy("filter", "ball")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .groupBy("filter")
        .agg(
            bit_xor("members").alias("members"),
            F.max(struct("size", "ball"))["ball"].alias("largest"),
            ceil(inner_size / tile).alias("inner"),
            ceil((total_size - inner_size) / tile).alias("outer"),
        )
        .filter("outer > 0")
        .groupBy("members", "largest", "inner", "outer")
        .agg(F.min("filter").alias("filter"))
    )
    layouts = collect_list(struct("filter", "largest", "inner", "outer"))
    postings_by_node = join_on_integer_key(postings, filter_layouts, "filter").groupBy(
        "node"
    )
    is_inner = col("ball") == col("at.largest")
    node_hash = xxhash64("node")
    slice_id = when(is_inner, -1 - pmod(node_hash, "at.inner")).otherwise(
        pmod(node_hash, "at.outer")
    )
    paired_slices = sequence(
        when(is_inner, 0).otherwise(-col("at.inner")), col("at.outer") - 1
    )
    return (
        nodes.join(postings_by_node.agg(sort_array(layouts).alias("filters")), "node")
        .select("*", posexplode("filters").alias("place", "at"))
        .withColumn("other", explode(paired_slices))
        .select(
            xxhash64(
                "at.filter", least(slice_id, "other"), greatest(slice_id, "other")
            ).alias("tile"),
            signum(slice_id - col("other")).cast("int").alias("side"),
            F.slice("filters.filter", 1, col("place")).alias("earlier"),
            "node",
            "ball",
            "copies",
            "vector",
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each tile and emit one row per vector with new links.

    ``links`` counts those links, ``a`` is the vector's ball, and ``b`` is the ball of its
    component's root within the tile.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tiles, sides, balls, copies = (
            batch[name].to_numpy() for name in ("tile", "side", "ball", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = balls.copy()
        for start, end in pairwise(
            [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(batch)]
        ):
            unit_vectors = _to_unit_matrix(batch["vector"][start:end])
            tile_sides = sides[start:end]
            tile_balls = balls[start:end]
            is_candidate = (tile_sides[:, None] == -tile_sides) & (
                tile_balls[:, None] < tile_balls
            )
            if (
                adjacency := is_candidate & (unit_vectors @ unit_vectors.T >= threshold)
            ).any():
                adjacency = (adjacency | adjacency.T) & ~_shares_earlier_filter(
                    batch["earlier"][start:end]
                )
                link_counts[start:end] = adjacency @ copies[start:end]
                roots[start:end] = tile_balls[_component_roots(adjacency)]
        columns = {"node": batch["node"], "links": link_counts, "a": balls, "b": roots}
        yield pa.record_batch(columns).filter(link_counts > 0)


def _shares_earlier_filter(earlier: pa.ListArray) -> np.ndarray:
    filter_ids, columns = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(earlier), len(filter_ids)), np.float32)
    membership[np.repeat(np.arange(len(earlier)), earlier.value_lengths()), columns] = 1
    return membership @ membership.T > 0


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of an adjacency matrix to the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
