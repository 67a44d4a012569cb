"""Exact top-k inner-product search with block-max pruning.

Each dimension is treated as a term. Vectors are sorted by id and split into small blocks that store
each term's maximum and minimum. For a given query, summing the larger of the two contributions per
term gives an upper bound on every score in a block. A query visits blocks in descending bound
order, scores them using their forward index, and stops when the next bound is below its k-th best
score. See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(SIGIR 2024).

Pruning is effective when vectors are sparse or adjacent ids have similar vectors. Dense, unrelated
vectors have loose bounds, so most of their blocks are scored; the result is exact either way.

Each Spark partition is a tile that pairs one corpus stripe (shard) with one query batch. A task
keeps the batch in memory, scans the stripe one segment at a time, and carries each query's k-th
best score across segments. All queries that reach a block in the same round are scored in a single
matrix multiplication with its forward index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.frames import evaluate_once
from riskloom.sources.scratch import materialize_with_metrics

# Per-task memory budgets, in array elements, for the queries, one corpus segment and the scores.
QUERY_BATCH_CELLS = 1 << 21
SEGMENT_CELLS = 1 << 19
SCORE_CELLS = 1 << 22
ROWS_PER_STRIPE = 1_000_000
_FIRST_WAVE, _WAVE_GROWTH = 4, 4
_VACANT = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _select_exact_dtype(width: int, largest: float) -> type[np.number]:
    """Return the fastest dtype that represents every sum of ``width`` products exactly."""
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if width * largest**2 < 2**bits:
            return dtype
    raise OverflowError("the components are too large for exact 64-bit scores")


def _to_matrix(vectors: pa.Array, width: int, number: type[np.number]) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), number)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


class TopK:
    """Running top-k results for a batch of queries: one row per query, in rank order."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), _VACANT)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each candidate into the top-k of the corresponding query in ``query_indices``."""
        kth_ids = self.ids[query_indices, -1]
        kth_scores = self.scores[query_indices, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        is_better &= ids != self.query_ids[query_indices]
        updated_rows = np.unique(query_indices[is_better])
        query_indices = np.append(updated_rows.repeat(self.k), query_indices[is_better])
        ids = np.append(self.ids[updated_rows], ids[is_better])
        scores = np.append(self.scores[updated_rows], scores[is_better])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_rows)[:, None]
            + np.arange(self.k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_indices],
            scores[top_indices],
        )

    def to_arrow(self) -> pa.RecordBatch:
        filled_slots = np.nonzero(self.scores != _VACANT)
        columns = (
            self.query_ids[filled_slots[0]],
            self.ids[filled_slots],
            self.scores[filled_slots],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


class BlockIndex:
    """Block-max index of a segment, with a forward index and term maxima and minima per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        self.ids, self.block_size = ids, block_size
        starts = np.arange(0, len(ids), block_size)
        self.maxima = np.maximum.reduceat(vectors, starts)
        self.minima = np.minimum.reduceat(vectors, starts)
        padded = np.pad(vectors, ((0, -len(ids) % block_size), (0, 0)))
        self.forward = padded.reshape(len(starts), block_size, -1).mT.copy()

    def search(self, top_k: TopK) -> int:
        """Update ``top_k`` from unpruned blocks; return the number of query-block pairs scored."""
        n_queries = len(top_k.queries)
        group_size = max(SCORE_CELLS // len(self.ids), 1)
        groups = (
            slice(start, start + group_size)
            for start in range(0, n_queries, group_size)
        )
        return sum(self._search_group(top_k, group) for group in groups)

    def _search_group(self, top_k: TopK, group: slice) -> int:
        """Score each query's blocks by descending upper bound, in shared rounds of increasing size.

        A block whose bound equals the k-th score is not pruned, since it may contain a smaller id.
        """
        queries = top_k.queries[group]
        bounds = (
            queries.clip(min=0) @ self.maxima.T + queries.clip(max=0) @ self.minima.T
        )
        order = np.argsort(-bounds)
        bounds = np.take_along_axis(bounds, order, axis=1)
        n_scored, round_slice = 0, slice(0, _FIRST_WAVE)
        while True:
            thresholds = top_k.scores[group, -1:].astype(bounds.dtype)
            meets_threshold = bounds[:, round_slice] >= thresholds
            if not meets_threshold.any():
                return n_scored
            should_score = np.zeros(bounds.T.shape, bool)
            np.put_along_axis(
                should_score.T, order[:, round_slice], meets_threshold, axis=1
            )
            block_indices, query_indices = np.divmod(
                np.flatnonzero(should_score), len(queries)
            )
            scores = self._score(queries, block_indices, query_indices)
            pairs, offsets = np.divmod(
                np.flatnonzero(scores >= thresholds[query_indices]), self.block_size
            )
            rows = block_indices[pairs] * self.block_size + offsets
            in_range = rows < len(self.ids)
            candidate_scores = scores[pairs, offsets][in_range].astype(np.int64)
            top_k.offer(
                group.start + query_indices[pairs[in_range]],
                self.ids[rows[in_range]],
                candidate_scores,
            )
            n_scored = n_scored + len(block_indices)
            round_slice = slice(round_slice.stop, _WAVE_GROWTH * round_slice.stop)

    def _score(
        self, queries: np.ndarray, block_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return one row of scores per query-block pair, using one matrix product per block.

        ``block_indices`` must be sorted.
        """
        scores = np.empty((len(block_indices), self.block_size), queries.dtype)
        boundaries = np.searchsorted(
            block_indices, np.arange(len(self.forward) + 1)
        ).tolist()
        for forward_index, (start, stop) in zip(self.forward, pairwise(boundaries)):
            if start < stop:
                np.dot(
                    queries.take(query_indices[start:stop], axis=0),
                    forward_index,
                    out=scores[start:stop],
                )
        return scores


def _search_tile(
    width: int,
    number: type[np.number],
    k: int,
    block_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run top-k search on one tile. Expects query rows first, then corpus rows sorted by id."""

    def to_ids_and_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], width, number)

    top_k_states: list[TopK] = []
    segment_rows = max(SEGMENT_CELLS // width, block_size)
    for batch in batches:
        queries = batch.filter(batch["asks"])
        corpus_rows = batch.filter(pc.invert(batch["asks"]))
        if len(queries):
            top_k_states.append(TopK(*to_ids_and_matrix(queries), k))
        for start in range(0, len(corpus_rows) if top_k_states else 0, segment_rows):
            index = BlockIndex(
                *to_ids_and_matrix(corpus_rows.slice(start, segment_rows)), block_size
            )
            for top_k in top_k_states:
                index.search(top_k)
    yield from map(TopK.to_arrow, top_k_states)


def _filter_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    is_valid = F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
    return (
        evaluate_once(typed_vectors, "vector")
        .filter(is_valid)
        .withColumn("asks", F.lit(is_query))
    )


def _partition_into_tiles(
    rows: DataFrame, n_stripes: int, n_batches: int, block_size: int
) -> DataFrame:
    """Create one partition per stripe and query batch: queries first, then corpus rows by id."""

    def assign_or_replicate(
        should_assign: Column, bucket_hash: Column, n_buckets: int
    ) -> Column:
        all_buckets = F.sequence(F.lit(0), F.lit(n_buckets - 1))
        return F.explode(
            F.when(
                should_assign, F.array(F.pmod(bucket_hash, n_buckets).cast("int"))
            ).otherwise(all_buckets)
        )

    # Co-locate runs of consecutive ids; the salt reduces skew from heavily duplicated ids.
    id_range_hash = F.xxhash64(F.floor(F.col("vec_id") / (16 * block_size)), "salt")
    return (
        rows.withColumn(
            "stripe", assign_or_replicate(~F.col("asks"), id_range_hash, n_stripes)
        )
        .withColumn(
            "batch", assign_or_replicate(F.col("asks"), F.xxhash64("vec_id"), n_batches)
        )
        .repartitionById(
            n_batches * n_stripes, F.col("batch") * n_stripes + F.col("stripe")
        )
        .sortWithinPartitions(F.desc("asks"), "vec_id")
        .select("asks", "vec_id", "vector")
    )


def top_k_inner_products(
    corpus: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 8
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by the smaller id, and corpus rows with the query's own id are excluded. Rows with a null
    id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate corpus rows are
    separate candidates; queries are deduplicated by id, keeping the smallest vector. The result is
    empty if there are no queries or candidates. Raises ``OverflowError`` if a score might not fit
    in 64 bits.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    unique_queries = (
        _filter_valid_vectors(queries, True)
        .groupBy("vec_id", "asks")
        .agg(F.min("vector").alias("vector"))
    )
    abs_extremes = (
        F.abs(array_func("vector").cast("double"))
        for array_func in (F.array_min, F.array_max)
    )
    rows, metrics = materialize_with_metrics(
        _filter_valid_vectors(corpus, False)
        .unionByName(unique_queries)
        .withColumn("salt", F.spark_partition_id()),
        rows=F.count("*"),
        queries=F.count_if("asks"),
        width=F.max(F.size("vector")),
        largest=F.max(F.greatest(*abs_extremes)),
    )
    width = metrics["width"] or 1
    dtype = _select_exact_dtype(width, metrics["largest"] or 0)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        math.ceil(metrics["queries"] * (width + 2 * k) / QUERY_BATCH_CELLS), 1
    )
    n_stripes = math.ceil(
        max(metrics["rows"] / ROWS_PER_STRIPE, parallelism / n_batches)
    )
    search_partition = partial(_search_tile, width, dtype, k, block_size)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _partition_into_tiles(rows, n_stripes, n_batches, block_size)
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
