"""Exact k-nearest-neighbour search by cosine similarity.

Each task scores vectors by matrix multiplication and emits only the top matches per query, so the
full cross product is never materialized as rows. A small query set is broadcast, which avoids
shuffling the candidates. Otherwise both sides are partitioned into blocks of bounded size, and each
pair of blocks forms a tile. A small grid of tiles is populated by a shuffle. A large one would
replicate each vector too many times, so its blocks are written once and read by the tasks that
need them.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpusflow.functions.vectors import (
    is_valid_vector,
    safe_row_norms,
    to_matrix,
    normalize_rows,
)
from corpusflow.operators.joins import skew_join
from corpusflow.operators.ranking import SCORE_DECIMALS, score_desc, top_per_key
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.scratch import materialize

SearchFn = Callable[[DataFrame, DataFrame, int], DataFrame]
CompareFn = Callable[[pa.Table, pa.Table, int], pa.Table]

_SCORES_PER_BATCH = 1 << 18
# Grids with at most this many rows or columns have a low enough replication factor to shuffle.
_SHUFFLED_SIDE = 2
_TASKS_PER_CORE = 4


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shared_ids: bool = False,
    max_broadcast_queries: int = 2048,
    tile_rows: int = 4096,
    compare: CompareFn | None = None,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, ``candidate_id``, ``score`` and ``rank``.

    ``queries`` has ``query_id`` and ``vector``; ``candidates`` has ``candidate_id`` and ``vector``.
    A query is compared with all candidates of the same dimension or, if it has ``buckets``, those
    whose ``bucket`` is among them. A zero vector scores 0, and ties go to the lower id. With
    ``shared_ids``, candidates are deduplicated by id, keeping the highest score. ``compare``
    overrides the exact search within a tile.
    """
    if "buckets" not in queries.columns:
        queries = queries.withColumn("buckets", array(size("vector")))
        candidates = candidates.withColumn("bucket", size("vector"))
    queries = queries.select("query_id", "vector", "buckets")
    candidates = candidates.select("candidate_id", "vector", "bucket")
    dtypes = dict(queries.dtypes + candidates.dtypes)
    schema = f"query_id {dtypes['query_id']}, candidate_id {dtypes['candidate_id']}, score double"

    local_queries = (
        queries.limit(max_broadcast_queries + 1).toArrow()
        if max_broadcast_queries
        else None
    )
    if local_queries is not None and len(local_queries) <= max_broadcast_queries:
        matches = _match_broadcast(local_queries, candidates, k, schema)
    else:
        matches = _match_in_tiles(queries, candidates, k, schema, tile_rows, compare)
    if shared_ids:
        matches = matches.groupBy("query_id", "candidate_id").agg(
            F.max("score").alias("score")
        )
    return top_per_key(matches, ["query_id"], [score_desc(), "candidate_id"], k)


def nearest_in_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Run ``find_nearest_neighbours`` in tiled mode, for query sets that grow with the data."""
    return find_nearest_neighbours(queries, candidates, k, max_broadcast_queries=0)


def fall_back_to_exact_search(
    hits: DataFrame, queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Replace approximate hits with exact results for queries that have fewer than ``k`` hits."""
    hits = materialize(hits)
    incomplete_queries = queries.join(
        hits.filter(col("rank") == k), "query_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return hits
    exact_hits = find_nearest_neighbours(
        incomplete_queries.drop("buckets"), candidates, k
    )
    return hits.join(incomplete_queries, "query_id", "left_anti").union(exact_hits)


def compute_recall(hits: DataFrame, exact_hits: DataFrame) -> float:
    """Compute recall against ``exact_hits``, counting hits with a tied score as correct."""
    min_score = (F.min("score") - 10**-SCORE_DECIMALS).alias("least")
    thresholds = exact_hits.groupBy("query_id").agg(
        min_score, count("*").alias("wanted")
    )
    hit_counts = (
        hits.join(thresholds, "query_id")
        .filter("score >= least")
        .groupBy("query_id", "wanted")
        .count()
    )
    (num_correct,) = hit_counts.agg(F.sum(least("count", "wanted"))).first()
    num_expected = exact_hits.count()
    return (num_correct or 0) / num_expected if num_expected else 1.0


def most_common_dimension(
    vectors: DataFrame, column: str = "vector"
) -> tuple[int, int]:
    """Return the most common vector dimension (the largest on a tie) and its count."""
    dimension_counts = vectors.groupBy(size(column).alias("length")).count()
    return tuple(
        dimension_counts.orderBy(desc("count"), desc("length")).first() or (0, 0)
    )


def build_knn_graph(
    vectors: DataFrame,
    key: str,
    vector_column: str,
    k: int,
    search: SearchFn = nearest_in_tiles,
) -> DataFrame:
    """Build a k-NN graph without self-loops: ``key``, ``rank``, ``neighbour_id`` and ``score``.

    Null, empty and non-finite vectors are ignored. Duplicate vectors are queried once, and because
    ties go to the lower id, only the first ``k + 1`` copies can be neighbours.
    """
    valid_vectors = vectors.filter(is_valid_vector(vector_column)).select(
        md5(col(vector_column).cast("string")).alias("fingerprint"),
        col(key).alias("candidate_id"),
        col(vector_column).alias("vector"),
    )
    candidates = materialize(
        top_per_key(valid_vectors, ["fingerprint"], ["candidate_id"], k + 1, "copy")
    )
    queries = candidates.filter("copy = 1").withColumnRenamed(
        "candidate_id", "query_id"
    )
    hits = search(
        queries.select("query_id", "vector"),
        candidates.select("candidate_id", "vector"),
        k + 1,
    )
    hit_struct = struct("rank", col("candidate_id").alias("neighbour_id"), "score")
    neighbour_lists = materialize(
        hits.groupBy("query_id")
        .agg(sort_array(collect_list(hit_struct)).alias("hits"))
        .join(queries.select("query_id", "fingerprint"), "query_id")
    )
    non_self_hits = F.filter(
        "hits", lambda hit: hit["neighbour_id"] != col("candidate_id")
    )
    return (
        skew_join(valid_vectors.drop("vector"), neighbour_lists, ["fingerprint"])
        .select(
            "candidate_id",
            posexplode(F.slice(non_self_hits, 1, k)).alias("place", "hit"),
        )
        .select(
            col("candidate_id").alias(key),
            (col("place") + 1).alias("rank"),
            "hit.neighbour_id",
            "hit.score",
        )
    )


def _match_broadcast(
    queries: pa.Table, candidates: DataFrame, k: int, schema: str
) -> DataFrame:
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_buckets = pc.list_flatten(broadcast_queries.value["buckets"])
        query_indices = pc.list_parent_indices(broadcast_queries.value["buckets"])
        for batch in batches:
            for bucket in batch["bucket"].unique():
                bucket_queries = broadcast_queries.value.take(
                    query_indices.filter(pc.equal(query_buckets, bucket))
                )
                bucket_candidates = pa.table(
                    batch.filter(pc.equal(batch["bucket"], bucket))
                )
                yield from _top_k_matches(
                    bucket_queries, bucket_candidates, k
                ).to_batches()

    probed_buckets = pc.list_flatten(queries["buckets"]).unique().to_pylist()
    return candidates.filter(col("bucket").isin(probed_buckets)).mapInArrow(
        match_partition, schema
    )


def _match_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    schema: str,
    tile_rows: int,
    compare: CompareFn | None,
) -> DataFrame:
    """Search each bucket as a grid of tiles, hashing queries to rows and candidates to columns."""
    queries = queries.withColumn("bucket", explode("buckets"))
    bucket_entries = queries.select("bucket", lit(True).alias("asks")).union(
        candidates.select("bucket", lit(False))
    )
    grids = bucket_entries.groupBy("bucket").agg(
        ceil(count_if("asks") / tile_rows).alias("height"),
        ceil(count_if(~col("asks")) / tile_rows).alias("width"),
    )
    grids = broadcast_if_small(grids.filter("height > 0 AND width > 0"))
    row = pmod(xxhash64("query_id"), "height")
    column = pmod(xxhash64("candidate_id", "vector"), "width")
    queries = queries.join(grids, "bucket").withColumn("tile_row", row)
    candidates = candidates.join(grids, "bucket").withColumn("tile_column", column)
    if compare:
        return _match_shuffled(queries, candidates, k, schema, compare)

    is_large = least("height", "width") > _SHUFFLED_SIDE
    num_query_blocks, any_small = grids.agg(
        F.sum(when(is_large, col("height"))), bool_or(~is_large)
    ).first()
    if not num_query_blocks:
        return _match_shuffled(queries, candidates, k, schema)
    large_grid_matches = _match_stored(
        queries.filter(is_large),
        candidates.filter(is_large),
        k,
        schema,
        num_query_blocks,
    )
    if not any_small:
        return large_grid_matches
    small_grid_matches = _match_shuffled(
        queries.filter(~is_large), candidates.filter(~is_large), k, schema
    )
    return large_grid_matches.union(small_grid_matches)


def _match_shuffled(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    schema: str,
    compare: CompareFn | None = None,
) -> DataFrame:
    """Replicate each vector to every tile in its row or column, then search each tile."""
    tiled_queries = queries.selectExpr(
        "bucket",
        "tile_row",
        "explode(sequence(0, width - 1)) AS tile_column",
        "query_id",
        "vector",
    )
    tiled_candidates = candidates.selectExpr(
        "bucket AS tile_bucket",
        "explode(sequence(0, height - 1)) AS tile_row",
        "tile_column",
        "candidate_id",
        "vector AS candidate_vector",
    )

    def match_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.rename_columns({"candidate_vector": "vector"})
        return (compare or _top_k_matches)(query_block, candidate_block, k)

    return (
        tiled_queries.groupBy("bucket", "tile_row", "tile_column")
        .cogroup(tiled_candidates.groupBy("tile_bucket", "tile_row", "tile_column"))
        .applyInArrow(match_tile, schema)
    )


def _match_stored(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    schema: str,
    num_query_blocks: int,
) -> DataFrame:
    """Materialize each grid row and column as a block, and join the blocks without a shuffle.

    Each task buffers one file split of queries, streams one partition of candidates, and emits its
    top matches at the end. The number of candidate partitions does not grow with the data.
    """
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = _TASKS_PER_CORE * math.ceil(num_cores / num_query_blocks)
    query_blocks = _materialize_blocks(queries, "tile_row", "query_id", "queries")
    candidate_blocks = _materialize_blocks(
        candidates, "tile_column", "candidate_id", "candidates"
    )
    # Spark streams the left side of this join and buffers a partition of the right side.
    tiles = candidate_blocks.coalesce(num_partitions).join(
        query_blocks.hint("shuffle_replicate_nl"), "bucket"
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = {}
        for batch in batches:
            for bucket, row, query_block, candidate_block in zip(*batch.columns):
                block_key = (bucket.as_py(), row.as_py())
                if block_key not in accumulators:
                    accumulators[block_key] = _TopKAccumulator(k)
                accumulators[block_key].meet(
                    _deserialize_block(query_block), _deserialize_block(candidate_block)
                )
        while accumulators:
            yield from accumulators.popitem()[1].matches().to_batches()

    return tiles.select("bucket", "tile_row", "queries", "candidates").mapInArrow(
        match_partition, schema
    )


def _materialize_blocks(
    vectors: DataFrame, block_column: str, key: str, output_column: str
) -> DataFrame:
    """Materialize keys and vectors as one binary value per ``bucket`` and ``block_column``."""

    def serialize_block(group: pa.Table) -> pa.Table:
        block = group.select([key, "vector"]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_table(block)
        block_key = group.select(["bucket", block_column])[:1]
        return block_key.append_column(
            output_column, pa.array([sink.getvalue().to_pybytes()])
        )

    schema = f"bucket {dict(vectors.dtypes)['bucket']}, {block_column} long, {output_column} binary"
    grouped = vectors.select("bucket", block_column, key, "vector").groupBy(
        "bucket", block_column
    )
    # Write one block per file, because a scan decodes thousands of a file's rows at once.
    return materialize(
        grouped.applyInArrow(serialize_block, schema), maxRecordsPerFile=1
    )


def _deserialize_block(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


class _TopKAccumulator:
    """Running top-k matches for one query block across successive candidate blocks."""

    def __init__(self, k: int):
        self.k = k
        self.found: list[pa.Table] = []
        self.floors: np.ndarray | None = None

    def meet(self, queries: pa.Table, candidates: pa.Table) -> None:
        """Score a candidate block, skipping queries whose ``k``-th best it cannot beat or tie."""
        if self.floors is None:
            self.floors = np.full(len(queries), -np.inf)
        rows = np.flatnonzero(~(_score_upper_bounds(queries, candidates) < self.floors))
        indexed_queries = pa.table(
            {"query_id": rows, "vector": queries["vector"].take(rows)}
        )
        hits = _top_k_matches(indexed_queries, candidates, self.k).rename_columns(
            {"query_id": "row"}
        )
        hits = hits.filter(
            hits["score"].to_numpy() >= self.floors[hits["row"].to_numpy()]
        )
        self.found.append(
            hits.append_column("query_id", queries["query_id"].take(hits["row"]))
        )
        if len(self.found) == 1 or sum(map(len, self.found[1:])) > len(queries):
            self._keep_best()

    def matches(self) -> pa.Table:
        """Return the top ``k`` distinct candidates per query across all blocks processed so far."""
        self._keep_best()
        return self.found[0].select(["query_id", "candidate_id", "score"])

    def _keep_best(self) -> None:
        hits = pa.concat_tables(self.found)
        pairs = hits.group_by(["row", "query_id", "candidate_id"], use_threads=False)
        hits = pairs.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )
        hits = hits.append_column(
            "worse", pa.array(-_quantize_scores(hits["score"].to_numpy()))
        )
        hits = hits.sort_by(
            [(name, "ascending") for name in ("row", "worse", "candidate_id")]
        )
        rows = hits["row"].to_numpy()
        scores = hits["score"].to_numpy()
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        is_kth = ranks == self.k - 1
        self.floors[rows[is_kth]] = scores[is_kth] - 2 * 10**-SCORE_DECIMALS
        self.found = [hits.filter(ranks < self.k).select(self.found[0].column_names)]


def _score_upper_bounds(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return an upper bound per query: its best float32 score plus worst-case rounding error."""
    query_matrix, candidate_matrix = (
        normalize_rows(to_matrix(table["vector"])).astype(np.float32)
        for table in (queries, candidates)
    )
    batch_size = math.isqrt(_SCORES_PER_BATCH)
    max_scores = np.full(len(query_matrix), -np.inf)
    for row in range(0, len(query_matrix), batch_size):
        query_slice = slice(row, row + batch_size)
        for column in range(0, len(candidate_matrix), batch_size):
            scores = (
                candidate_matrix[column : column + batch_size]
                @ query_matrix[query_slice].T
            )
            max_scores[query_slice] = np.maximum(
                max_scores[query_slice], scores.max(axis=0)
            )
    return max_scores + (query_matrix.shape[1] + 2) * float(np.finfo(np.float32).eps)


def _top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` distinct candidates per query by in-memory brute-force search."""
    batch_results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("candidate_id")
        ids = candidates["candidate_id"]
        id_starts = np.flatnonzero(np.append(True, pc.not_equal(ids[1:], ids[:-1])))
        query_matrix = to_matrix(queries["vector"])
        candidate_matrix = to_matrix(candidates["vector"])
        candidate_norms = safe_row_norms(candidate_matrix)
        batch_size = max(1, _SCORES_PER_BATCH // len(candidate_matrix))
        for start in range(0, len(query_matrix), batch_size):
            query_batch = query_matrix[start : start + batch_size]
            scores = query_batch @ candidate_matrix.T
            scores /= np.outer(safe_row_norms(query_batch), candidate_norms)
            if len(id_starts) < len(candidate_matrix):
                scores = np.maximum.reduceat(scores, id_starts, axis=1)
            rows, columns = top_k_per_row(scores, k)
            batch_results.append(
                (start + rows, id_starts[columns], scores[rows, columns])
            )
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "candidate_id": candidates["candidate_id"].take(columns),
            "score": scores,
        }
    )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` scores in each row.

    Scores are rounded as in the final ranking, and ties go to the lower column index.
    """
    scale = 10**SCORE_DECIMALS
    # The k-th largest of a few per-chunk maxima is a cheap lower bound on the k-th best score.
    width = scores.shape[1]
    chunk_maxima = np.maximum.reduceat(
        scores, np.arange(0, width, max(1, width // (3 * k))), axis=1
    )
    lower_bounds = np.sort(chunk_maxima, axis=1)[:, [-min(k, width)]] - 1 / scale
    rows, columns = np.divmod(np.flatnonzero(scores >= lower_bounds), width)
    sort_order = np.lexsort((columns, -_quantize_scores(scores[rows, columns]), rows))
    top_indices = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale scores to whole numbers at the ranking precision, rounding half away from zero."""
    return np.trunc(scores * 10**SCORE_DECIMALS + np.copysign(0.5, scores))
