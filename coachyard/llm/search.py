"""Exact top-k inner product search using tiled matrix multiplication.

Queries are broadcast in fixed-size blocks, so candidates are never shuffled. Each task multiplies
its partition by the block one tile at a time and keeps only the top k per query. A tree merge then
reduces the per-task lists to a single list per query.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import to_list_array, sizes_to_offsets
from coachyard.operators.numbering import assign_ids
from coachyard.sources.scratch import materialize, materialized

QUERY_BLOCK_BYTES = 32 << 20
TILE_QUERIES = 512
TILE_CANDIDATES = 2048
MERGE_FAN_IN = 32
MAX_SCORE = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min
TOP_K_SCHEMA = (
    "query bigint, query_id bigint, top array<struct<cost: bigint, id: bigint>>"
)


@materialized
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, id and ``score``.

    Each component x is quantized to floor(scale * x), so scores are exact integers that saturate
    at 64 bits. Ties go to the smaller id. Rows with a null id, a null vector, or a null or
    non-finite component are skipped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate rows count as separate queries and candidates. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
            "id", "vector"
        )
        return vectors.dropna()

    spark = queries.sparkSession
    shards = select_vectors(candidates)
    indexed = assign_ids(select_vectors(queries), "query", ["id"], 0)
    query_count, width = indexed.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_rows = max(1, block_bytes // (8 * ((width or 0) + 2 * k)))
    shard_count = shards.rdd.getNumPartitions()

    block_results = []
    for start in range(0, max(query_count, 1), block_rows):
        rows = indexed.filter(
            F.col("query").between(start, start + block_rows - 1)
        ).toArrow()
        is_valid, matrix = _quantize_vectors(
            rows["vector"].combine_chunks(), width or 0, scale
        )
        query_indices, ids = (
            rows[name].to_numpy()[is_valid] for name in ("query", "id")
        )
        block = spark.sparkContext.broadcast((query_indices, ids, matrix))
        partial_results = _top_k_per_shard(shards, block, k, scale, skip_own_id)
        block_results.append(materialize(_merge_top_k(partial_results, shard_count, k)))
        block.destroy()
    ranked = reduce(DataFrame.union, block_results).select(
        "query_id", F.posexplode("top")
    )
    ranked = ranked.selectExpr("query_id", "pos + 1", "col.id", "-col.cost")
    return ranked.toDF("query_id", "rank", id_column, "score")


def _top_k_per_shard(
    shards: DataFrame, block: Broadcast, k: int, scale: float, skip_own_id: bool
) -> DataFrame:
    """Compute each query's top k within each partition.

    ``cost`` is the negated score, so the best match sorts first.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_indices, query_ids, queries = block.value
        best_scores = np.full((len(query_indices), k), NO_SCORE)
        best_ids = np.zeros_like(best_scores)
        for ids, tile in _iter_candidate_tiles(batches, queries.shape[1], scale):
            for start in range(0, len(query_indices), TILE_QUERIES):
                query_slice = slice(start, start + TILE_QUERIES)
                scores = _exact_inner_products(queries[query_slice], tile)
                if skip_own_id:
                    scores[query_ids[query_slice, None] == ids] = NO_SCORE
                _update_top_k(
                    best_scores[query_slice], best_ids[query_slice], scores, ids
                )
        has_score = best_scores != NO_SCORE
        if has_score.any():
            entries = pa.StructArray.from_arrays(
                [-best_scores[has_score], best_ids[has_score]], ["cost", "id"]
            )
            top = to_list_array(entries, has_score.sum(axis=1))
            yield pa.record_batch(
                {"query": query_indices, "query_id": query_ids, "top": top}
            )

    return shards.mapInArrow(search_partition, TOP_K_SCHEMA).withColumn(
        "branch", F.spark_partition_id()
    )


def _merge_top_k(partial_results: DataFrame, branch_count: int, k: int) -> DataFrame:
    """Tree-merge each query's top-k lists, combining at most ``MERGE_FAN_IN`` lists per step."""
    merged_top = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias(
        "top"
    )
    while branch_count > MERGE_FAN_IN:
        parent = F.expr(f"branch div {MERGE_FAN_IN} AS branch")
        partial_results = partial_results.groupBy("query", "query_id", parent).agg(
            merged_top
        )
        branch_count = math.ceil(branch_count / MERGE_FAN_IN)
    return partial_results.groupBy("query", "query_id").agg(merged_top)


def _iter_candidate_tiles(
    batches: Iterator[pa.RecordBatch], width: int, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield valid candidates as ``(ids, vectors)`` tiles, each sorted by ascending id."""
    for batch in batches:
        for start in range(0, len(batch), TILE_CANDIDATES):
            tile = batch.slice(start, TILE_CANDIDATES).sort_by("id")
            is_valid, matrix = _quantize_vectors(tile["vector"], width, scale)
            if is_valid.any():
                yield tile["id"].to_numpy()[is_valid], matrix


def _quantize_vectors(
    vectors: pa.ListArray, width: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the valid vectors as a quantized matrix with ``width`` columns.

    ``width`` is the length of the longest query. Further components are truncated, since they
    would only be multiplied by zero.
    """
    values = np.floor(
        scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(values)) - sizes_to_offsets(lengths)[row]
    matrix = np.zeros((len(vectors), width))
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    is_valid = np.ones(len(vectors), bool)
    is_valid[row[~np.isfinite(values)]] = False
    return is_valid, matrix[is_valid]


def _exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all inner products using the narrowest dtype that keeps every partial sum exact."""
    bound = np.abs(queries).sum(axis=1).max() * np.abs(candidates).max(initial=0)
    for float_type in (np.float32, np.float64):
        if bound < 2 ** (np.finfo(float_type).nmant + 1):
            return (
                queries.astype(float_type) @ candidates.astype(float_type).T
            ).astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    products = to_python_ints(queries) @ to_python_ints(candidates).T
    return np.clip(products, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _update_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Merge a tile into the top k in place, using partial selection on queries it can improve."""
    k = best_scores.shape[1]
    to_update = np.flatnonzero(scores.max(axis=1) >= best_scores[:, -1])
    scores = scores[to_update]
    tile_k = min(k, len(ids))
    cutoff = np.partition(scores, -tile_k, axis=1)[:, [-tile_k]]
    above, tied = scores > cutoff, scores == cutoff
    max_ties = tile_k - above.sum(axis=1, keepdims=True)
    selected = np.nonzero(above | (tied & (tied.cumsum(axis=1) <= max_ties)))[
        1
    ].reshape(-1, tile_k)

    all_scores = np.hstack(
        [best_scores[to_update], np.take_along_axis(scores, selected, axis=1)]
    )
    all_ids = np.hstack([best_ids[to_update], ids[selected]])
    order = np.lexsort((all_ids, ~all_scores))[:, :k]
    best_scores[to_update] = np.take_along_axis(all_scores, order, axis=1)
    best_ids[to_update] = np.take_along_axis(all_ids, order, axis=1)
