"""Exact top-k inner product search using an impact-ordered index and score-at-a-time traversal.

Each vector component is indexed by dimension with a quantised impact, and postings with equal
impact form a segment (Anh and Moffat 2006). Segments are accumulated in descending impact order.
A vector's unprocessed residual can change its score by at most the residual norm times the query
norm. A query terminates early once this bound leaves only a few top-k candidates, which are then
rescored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.llm.batches import concat_ranges, find_runs
from tidepress.llm.frames import count_blocks, materialize_with_metrics
from tidepress.operators.ranking import top_n_per_group

_IMPACT_LEVELS = 31
_EARLY_TERMINATION_CHECKS = 6
# A query can terminate early once at most this fraction of a block needs exact rescoring.
_RESCORE_FRACTION = 0.02
_ACCUMULATORS = 1 << 20
_MIN_BLOCK_ROWS = 256


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_components: int = 1 << 20
) -> DataFrame:
    """Return each query's top `k` items as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`. Items with the query's own id are
    excluded, and ties go to the smaller id. Each task indexes one block of items and searches it
    for one block of queries, each about `block_components` values, with no broadcast or collect.

    Rows are dropped if the id, the vector or any component is null, or if the vector's norm is at
    least 2^31, which could overflow 64-bit scores. Short or empty vectors are zero-padded. Neither
    queries nor items are deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    max_width = F.max(F.size("vector"))
    items, item_stats = materialize_with_metrics(
        _filter_valid_vectors(items), width=max_width
    )
    queries, query_stats = materialize_with_metrics(
        _filter_valid_vectors(queries), width=max_width
    )
    width = max(item_stats["width"], query_stats["width"], 1)
    block_rows = max(1, block_components // width)
    query_blocks = count_blocks(query_stats["rows"], block_rows)
    tasks = count_blocks(
        3 * items.sparkSession.sparkContext.defaultParallelism, query_blocks
    )
    item_blocks = max(
        count_blocks(item_stats["rows"], block_rows),
        min(tasks, item_stats["rows"] // _MIN_BLOCK_ROWS),
    )

    def group_by_cell(
        df: DataFrame, blocks: int, copies: int, stride: int, step: int
    ) -> DataFrame:
        first_cell = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int") * stride
        cells = F.explode(
            F.sequence(first_cell, first_cell + (copies - 1) * step, F.lit(step))
        )
        return df.select(cells.alias("cell"), "*").groupBy("cell")

    def search_block(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        query_ids = query_rows["vec_id"].to_numpy()
        results = [np.zeros((3, 0), np.int64)]
        if len(query_rows) and len(item_rows):
            index = ImpactIndex(
                item_rows["vec_id"].to_numpy(), _to_matrix(item_rows["vector"], width)
            )
            results += index.search(
                query_ids, _to_matrix(query_rows["vector"], width), k
            )
        query_idx, vec_id, score = np.concatenate(results, axis=1)
        columns = [
            query_rows["row"].take(query_idx),
            query_ids[query_idx],
            vec_id,
            score,
        ]
        return pa.table(columns, ["row", "query_id", "vec_id", "score"])

    local_top_k = (
        group_by_cell(queries, query_blocks, item_blocks, item_blocks, 1)
        .cogroup(group_by_cell(items, item_blocks, query_blocks, 1, item_blocks))
        .applyInArrow(
            search_block, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )
    )
    top_k = top_n_per_group(local_top_k, ["row"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("rk").alias("rank"), "vec_id", "score")


class ImpactIndex:
    """Impact-ordered index of a block of vectors, split into stages for early termination."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self.postings_read = 0
        scale = max(1, -(-int(np.abs(vectors).max()) // _IMPACT_LEVELS))
        impacts = np.rint(vectors / scale).astype(np.int8)
        rows, dimensions = np.nonzero(impacts)
        postings = impacts[rows, dimensions].astype(np.int64)
        segment_keys = (
            -np.abs(postings) * 2 * vectors.shape[1] + 2 * dimensions + (postings < 0)
        )
        order = np.argsort(segment_keys, kind="stable")
        rows, (starts, lengths) = rows[order], find_runs(segment_keys[order])
        stage_ids = starts * _EARLY_TERMINATION_CHECKS // max(len(rows), 1)

        residuals = vectors.astype(np.float64)
        # Scores accumulate in float32, so the bounds must allow for rounding error.
        rounding_error = (
            np.linalg.norm(residuals, axis=1) * (vectors.shape[1] + 8) * 2.0**-21
        )
        self._stages = []
        for stage in range(_EARLY_TERMINATION_CHECKS):
            segments = []
            for start, length in zip(
                starts[stage_ids == stage], lengths[stage_ids == stage]
            ):
                dimension = dimensions[order[start]]
                value = int(postings[order[start]]) * scale
                segments.append((dimension, value, rows[start : start + length]))
                residuals[segments[-1][2], dimension] -= value
            bounds = (np.linalg.norm(residuals, axis=1) + rounding_error).astype(
                np.float32
            )
            self._stages.append((segments, bounds))

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield arrays with one `(query index, item id, score)` column per top-k match."""
        batch_size = max(1, _ACCUMULATORS // len(self._ids))
        for start in range(0, len(ids), batch_size):
            active = np.arange(start, min(start + batch_size, len(ids)))
            scores = np.zeros((len(self._ids), len(active)), np.float32)
            for stage, (segments, bounds) in enumerate(self._stages, 1):
                weights = np.ascontiguousarray(queries[active].T, np.float32)
                for dimension, value, rows in segments:
                    scores[rows] += value * weights[dimension]
                    self.postings_read += len(rows) * len(active)
                candidates = self._possible(
                    ids[active], queries[active], scores.T.copy(), bounds, k
                )
                is_done = candidates.sum(axis=1) <= max(
                    2 * k, _RESCORE_FRACTION * len(self._ids)
                )
                is_done |= stage == len(self._stages)
                query_idx, item_idx = np.nonzero(candidates[is_done])
                yield self._best(queries, active[is_done][query_idx], item_idx, k)
                active = active[~is_done]
                scores = scores.compress(~is_done, axis=1)
                if not len(active):
                    break

    def _possible(self, ids, queries, scores, bounds, k: int) -> np.ndarray:
        """Flag vectors that could still reach the lowest exact score in a query's current top k."""
        is_self_match = ids[:, None] == self._ids
        if k >= len(self._ids):
            return ~is_self_match
        scores[is_self_match] = -np.inf
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        query_idx = np.repeat(np.arange(len(ids)), k)
        exact = (
            self._exact(queries, query_idx, top_k.ravel())
            .reshape(-1, k)
            .astype(np.float64)
        )
        exact[np.take_along_axis(is_self_match, top_k, axis=1)] = -np.inf
        scores += np.outer(np.linalg.norm(queries, axis=1).astype(np.float32), bounds)
        return (scores >= exact.min(axis=1, keepdims=True)) & ~is_self_match

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(item_idx), np.int64)
        step = max(1, _ACCUMULATORS // queries.shape[1])
        for start in range(0, len(item_idx), step):
            chunk = slice(start, start + step)
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[query_idx[chunk]], self._vectors[item_idx[chunk]]
            )
        return scores

    def _best(
        self, queries: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray, k: int
    ) -> np.ndarray:
        hits = np.stack(
            [query_idx, self._ids[item_idx], self._exact(queries, query_idx, item_idx)]
        )
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        starts, lengths = find_runs(hits[0])
        return hits[:, concat_ranges(starts, np.minimum(lengths, k))]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a valid id and vector, and add a unique `row` id."""
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**62))
    return valid_df.withColumn("row", F.monotonically_increasing_id())


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
