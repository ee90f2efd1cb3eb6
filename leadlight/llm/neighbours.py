"""Exact top-k inner product search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task joins one query
block with one candidate block, multiplying the int8 codes tile by tile. The quantisation error bounds
how far each approximate product can be from the true score, so most pairs are pruned without exact
scoring. The remaining pairs are rescored in double precision, and each query's per-block results are
combined with a heap merge. The bounds are conservative, so pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from leadlight.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from leadlight.llm.corpus import ColumnBatch, to_list_array, map_groups, map_partitions

BLOCK_COMPONENTS = 1 << 21

_QUERY_TILE, _CANDIDATE_TILE = 256, 4096
_RESCORE_BATCH_COMPONENTS = 1 << 21
# float32 integer sums are exact below this limit, so fast BLAS routines give exact int8 dot products.
_FLOAT32_MAX_EXACT_INT = 1 << 24
# Safety margin on the score bounds, well above the floating-point error in computing them.
_SCORE_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors as ``scale * (codes + residual)``, with the L2 norms of the codes (``length``) and residuals (``error``)."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise vectors to int8 using a per-vector scale."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        code_norms = np.linalg.norm(codes, axis=1)
        residual_norms = (
            np.linalg.norm(scaled - codes, axis=1) + _SCORE_TOLERANCE * code_norms
        )
        return cls(codes.astype(np.int8), max_abs / 127, code_norms, residual_norms)

    def score_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using the Cauchy-Schwarz inequality."""
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * 127**2 < _FLOAT32_MAX_EXACT_INT
            else np.float64
        )
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        max_error = np.outer(self.error, other.length + other.error) + np.outer(
            self.length, other.error
        )
        scale = np.outer(self.scale, other.scale)
        return (products - max_error) * scale, (products + max_error) * scale


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``count`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches by id are
    excluded, ties are broken by the smaller id, and ranks start at 1. Rows are dropped if their id is
    null or their vector is null, empty, all zeros or has a null or non-finite component. Shorter vectors
    are zero-padded. Rows with the same id are deduplicated, keeping the highest score. The result is
    empty if either input is empty. Each block holds about ``block_components`` vector components.
    """
    if count < 1:
        raise ValueError(f"cannot search for {count} neighbours")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (num_queries, query_dim), (num_candidates, candidate_dim) = (
        df.agg(F.count("*"), coalesce(F.max(size("embedding")), lit(1))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim, candidate_dim)
    rows_per_block = max(block_components // dim, 1)
    num_candidate_blocks = num_candidates // rows_per_block + 1
    cores_per_candidate_block = (
        queries.sparkSession.sparkContext.defaultParallelism // num_candidate_blocks
    )
    num_query_blocks = max(
        num_queries // rows_per_block + 1,
        min(cores_per_candidate_block, num_queries // _QUERY_TILE),
    )

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")

    grid = queries.select(
        "*",
        lit(True).alias("asks"),
        hash_to_block(num_query_blocks).alias("row"),
        replicate_to_blocks(num_candidate_blocks).alias("column"),
    ).union(
        candidates.select(
            "*",
            lit(False),
            replicate_to_blocks(num_query_blocks),
            hash_to_block(num_candidate_blocks),
        )
    )
    block_pairs = grid.select(
        (col("row") * num_candidate_blocks + col("column")).alias("cell"),
        "asks",
        "vec_id",
        "embedding",
    )
    partial_results = map_groups(
        block_pairs,
        "cell",
        num_query_blocks * num_candidate_blocks,
        lambda _, block_pair: _block_top_k(block_pair, dim, count),
        "query_id long, scores array<double>, vec_ids array<long>",
    )
    return map_partitions(
        partial_results.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _merge_top_k(batches, count),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .distinct()
    )


def _to_sorted_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded float64 matrix."""
    table = table.sort_by("vec_id")
    embeddings = table["embedding"].combine_chunks()
    vectors = np.zeros((len(table), dim))
    vectors[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), vectors


def _block_top_k(block_pair: pa.Table, dim: int, count: int) -> ColumnBatch:
    """Return each query's top candidates within one block pair, sorted by descending score."""
    is_query = block_pair["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return {"query_id": [], "scores": [], "vec_ids": []}
    query_ids, queries = _to_sorted_matrix(block_pair.filter(is_query), dim)
    candidate_ids, vectors = _to_sorted_matrix(block_pair.filter(~is_query), dim)

    # Score duplicate vectors only once. Over-fetch, since the self-match and duplicate ids may each use a top-k slot.
    fetch_count = count + 1 + len(candidate_ids) - len(np.unique(candidate_ids))
    _, first_idx, vector_idx = np.unique(
        vectors.view(f"V{8 * dim}").ravel(), return_index=True, return_inverse=True
    )
    vectors, ids_per_vector = vectors[first_idx], np.bincount(vector_idx)
    ids_by_vector = candidate_ids[np.argsort(vector_idx, kind="stable")]
    id_offsets = lengths_to_offsets(ids_per_vector)
    tiles = [
        QuantisedVectors.of(vectors[start : start + _CANDIDATE_TILE])
        for start in range(0, len(vectors), _CANDIDATE_TILE)
    ]

    tile_results = []
    for start in range(0, len(queries), _QUERY_TILE):
        query_idx, vector_idx = _prune_candidates(
            QuantisedVectors.of(queries[start : start + _QUERY_TILE]),
            tiles,
            fetch_count,
        )
        query_idx += start
        scores = _rescore(queries, vectors, query_idx, vector_idx)
        repeats = np.minimum(ids_per_vector[vector_idx], count + 1)
        query_idx = np.repeat(query_idx, repeats)
        scores = np.repeat(scores, repeats)
        vec_ids = ids_by_vector[concat_ranges(id_offsets[vector_idx], repeats)]
        not_self = vec_ids != query_ids[query_idx]
        tile_results.append(
            _top_k_per_query(
                query_idx[not_self], scores[not_self], vec_ids[not_self], count
            )
        )
    query_idx, scores, vec_ids = map(np.concatenate, zip(*tile_results))
    lengths = np.bincount(query_idx, minlength=len(queries))
    return {
        "query_id": query_ids,
        "scores": to_list_array(scores, lengths),
        "vec_ids": to_list_array(vec_ids, lengths),
    }


def _prune_candidates(
    queries: QuantisedVectors, tiles: list[QuantisedVectors], fetch_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound is at least the query's ``fetch_count``-th largest lower bound."""
    top_lower_bounds = np.full((len(queries.codes), fetch_count), -np.inf)
    tile_pairs = []
    for tile_idx, tile in enumerate(tiles):
        lower, upper = queries.score_bounds(tile)
        top_lower_bounds = np.partition(
            np.hstack([top_lower_bounds, lower]), -fetch_count, axis=1
        )[:, -fetch_count:]
        query_idx, candidate_idx = np.nonzero(~(upper < top_lower_bounds[:, :1]))
        tile_pairs.append(
            (
                query_idx,
                candidate_idx + tile_idx * _CANDIDATE_TILE,
                upper[query_idx, candidate_idx],
            )
        )
    query_idx, candidate_idx, upper = map(np.concatenate, zip(*tile_pairs))
    keep_mask = ~(upper < top_lower_bounds[query_idx, 0])
    return query_idx[keep_mask], candidate_idx[keep_mask]


def _rescore(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing left to right so that scores do not depend on partitioning or batching."""
    batch_size = max(_RESCORE_BATCH_COMPONENTS // queries.shape[1], 1)
    products = (
        queries[query_idx[start : start + batch_size]]
        * vectors[vector_idx[start : start + batch_size]]
        for start in range(0, len(query_idx), batch_size)
    )
    return np.concatenate([np.cumsum(terms, axis=1)[:, -1] + 0.0 for terms in products])


def _top_k_per_query(
    query_idx: np.ndarray, scores: np.ndarray, vec_ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((-scores, vec_ids, query_idx))
    order = order[run_offsets(query_idx[order], vec_ids[order])[:-1]]
    order = order[np.lexsort((vec_ids[order], -scores[order], query_idx[order]))]
    query_offsets = run_offsets(query_idx[order])
    top_idx = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), count))
    ]
    return query_idx[top_idx], scores[top_idx], vec_ids[top_idx]


def _merge_top_k(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[ColumnBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    by_query = itertools.groupby(rows, key=lambda row: row["query_id"])
    merged = (
        (query_id, _heap_merge(partial_results, count))
        for query_id, partial_results in by_query
    )
    for result_batch in itertools.batched(merged, _QUERY_TILE):
        lengths = np.array([len(top_k) for _, top_k in result_batch])
        yield {
            "query_id": np.array([query_id for query_id, _ in result_batch])[
                parent_indices(lengths)
            ],
            "rank": concat_ranges(1, lengths),
            "vec_id": [vec_id for _, top_k in result_batch for vec_id in top_k],
            "score": [score for _, top_k in result_batch for score in top_k.values()],
        }


def _heap_merge(partial_results: Iterator[dict], count: int) -> dict[int, float]:
    """Merge sorted result lists into a mapping of the top ``count`` distinct ids to scores, highest first."""
    sorted_runs = [zip(row["scores"], row["vec_ids"]) for row in partial_results]
    top_k: dict[int, float] = {}
    for score, vec_id in heapq.merge(
        *sorted_runs, key=lambda pair: (-pair[0], pair[1])
    ):
        top_k.setdefault(vec_id, score)
        if len(top_k) == count:
            break
    return top_k
