"""Sparse vectors, kept in the columns `indices array<int>` and `values array<double>`.

Models are fitted to them in passes. In each pass the tasks reduce their vectors to one matrix of
the model's size, so the vectors stay where they are and only those matrices travel.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRIPE_SCHEMA = "matrix bigint, first_row bigint, numbers binary"
_BYTES_PER_STRIPE = 1024 * 1024
_MATRICES_PER_MERGE = 32
_BYTES_PER_MERGE = 64 * 1024 * 1024
# Small enough for a block's intermediate arrays to stay in the CPU cache.
_VECTORS_PER_BLOCK = 256
# Large enough to amortize per-iteration overhead across the few vectors that converge slowly.
_CELLS_PER_BATCH = 1 << 18
_CELLS_PER_TILE = 16
_ELEMENTS_PER_CHUNK = 1 << 17


class Block:
    """A batch of vectors as NumPy COO arrays (`rows`, `columns`, `values`) plus their `lengths`."""

    def __init__(self, indices: pa.Array, values: pa.Array):
        self.lengths = indices.value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(indices)), self.lengths)
        self.columns = indices.flatten().to_numpy()
        self.values = values.flatten().to_numpy()

    def __len__(self) -> int:
        return len(self.lengths)

    def row_sums(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum `cell_values`, which has one value per stored cell, by vector."""
        return np.bincount(self.rows, cell_values, len(self))

    def dense(self, dimensions: int) -> np.ndarray:
        """Return a dense matrix with one row per vector."""
        matrix = np.zeros((len(self), dimensions))
        matrix[self.rows, self.columns] = self.values
        return matrix


class Tiles:
    """A batch of sparse vectors split into fixed-size tiles to allow dense array operations.

    `columns` and `values` have one column per tile; vector i spans `per_vector[i]` adjacent tiles.
    A vector's last tile is padded by repeating its last column index with the value 0.
    """

    def __init__(self, indices: pa.Array, values: pa.Array):
        lengths = indices.value_lengths().to_numpy()
        self.per_vector = -(-lengths // _CELLS_PER_TILE)
        padding = self.per_vector * _CELLS_PER_TILE - lengths
        padding_offsets = np.repeat(padding.cumsum() - padding, self.per_vector)
        tile_starts = (
            np.arange(len(padding_offsets)) * _CELLS_PER_TILE - padding_offsets
        )
        positions = tile_starts + np.arange(_CELLS_PER_TILE)[:, None]
        clamped = np.minimum(
            positions, np.repeat(lengths.cumsum() - 1, self.per_vector)
        )
        self.columns = indices.flatten().to_numpy().take(clamped).astype(np.intp)
        self.values = np.where(
            positions == clamped, values.flatten().to_numpy().take(clamped), 0
        )


def list_slices(lists: pa.Array, chunk_size: int = _CELLS_PER_BATCH) -> list[slice]:
    """Return one or more balanced slices of whole lists, each up to about `chunk_size` elements."""
    return balanced_slices(lists.offsets.to_numpy(), chunk_size)


def balanced_slices(offsets: np.ndarray, chunk_size: int) -> list[slice]:
    """Split items delimited by `offsets` into one or more even slices of up to about `chunk_size`."""
    n_chunks = int(offsets[-1] - offsets[0]) // chunk_size + 1
    n_items = len(offsets) - 1
    if n_chunks == 1:
        return [slice(0, n_items)]
    splits = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], n_chunks + 1)[1:-1]
    )
    boundaries = np.unique(splits[splits < n_items]).tolist()
    return [slice(start, stop) for start, stop in pairwise([0, *boundaries, n_items])]


def map_lists(func: Callable[[pa.Array], pa.Array], lists: pa.Array) -> pa.Array:
    """Apply `func` to `lists` in chunks, so working memory doesn't grow with the number of lists."""
    chunks = list_slices(lists, _ELEMENTS_PER_CHUNK)
    result = pa.concat_arrays([func(lists[chunk]) for chunk in chunks])
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return result


def block_slices(n_vectors: int) -> Iterator[slice]:
    """Split `n_vectors` vectors into slices small enough for a `Block`."""
    return (
        slice(i, i + _VECTORS_PER_BLOCK)
        for i in range(0, n_vectors, _VECTORS_PER_BLOCK)
    )


def short_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into batches small enough for a `Block`."""
    return (batch[chunk] for batch in batches for chunk in block_slices(len(batch)))


def rebatch_by_cells(
    batches: Iterator[pa.RecordBatch], target_cells: int = _CELLS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Concatenate or split batches for `Tiles`, so each holds up to about `target_cells` cells."""
    for batch in batches:
        buffered = [batch]
        n_cells = len(batch["indices"].flatten())
        while (
            3 * n_cells < 2 * target_cells
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            n_cells += len(next_batch["indices"].flatten())
        combined = pa.concat_batches(buffered) if len(buffered) > 1 else batch
        yield from (
            combined[chunk] for chunk in list_slices(combined["indices"], target_cells)
        )


def count_vectors(tokens: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace the `tokens` array column with a count vector over `terms`, without a shuffle.

    This suits large vocabularies; MLlib's vectorizer needs a JVM call for every term.
    """
    vocabulary = pa.array(terms, pa.string())
    dimensions = max(len(terms), 1)

    def vectorize_chunk(documents: pa.Array) -> pa.Array:
        columns = pc.index_in(documents.flatten(), vocabulary).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(documents)), documents.value_lengths())
        flat_indices, counts = np.unique(
            (rows * dimensions + columns)[columns >= 0], return_counts=True
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(documents) + 1) * dimensions
        )
        fields = [(flat_indices % dimensions).astype("int32"), counts.astype("float64")]
        lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    @F.arrow_udf("indices array<int>, values array<double>")
    def count_terms(documents: pa.Array) -> pa.Array:
        return map_lists(vectorize_chunk, documents)

    vectorized = tokens.withColumn("tokens", count_terms("tokens"))
    return vectorized.select("*", "tokens.*").drop("tokens")


def explode_vectors(vectors: DataFrame, key: str, value: str) -> DataFrame:
    """Explode the vectors into `(key, term_id, value)` rows, one per stored cell."""
    cells = vectors.select(key, F.inline(F.arrays_zip("indices", "values")))
    return cells.toDF(key, "term_id", value)


def count_cooccurrences(
    vectors: DataFrame, groups: Sequence[Sequence[int]]
) -> np.ndarray:
    """Return a co-occurrence matrix for each group of column indices. Groups must be equal-sized.

    Entry (i, j) counts vectors with both columns, or column i if i == j. All groups share one pass.
    """
    unique_columns = np.unique(groups)
    group_size = len(groups[0])
    if not group_size:
        return np.zeros((len(groups), 0, 0))
    group_indices = np.searchsorted(unique_columns, groups)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((len(group_indices), group_size, group_size))
        for batch in batches:
            block = Block(batch["indices"], batch["values"])
            cells = np.flatnonzero(np.isin(block.columns, unique_columns))
            indicators = np.zeros((len(unique_columns), len(block)), "float32")
            indicators[
                np.searchsorted(unique_columns, block.columns[cells]), block.rows[cells]
            ] = 1
            by_group = indicators[group_indices]
            totals += by_group @ by_group.transpose(0, 2, 1)
        return totals.reshape(-1, group_size)

    return tree_aggregate(vectors.select("indices", "values"), count_partition).reshape(
        -1, group_size, group_size
    )


def tree_aggregate(
    vectors: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    blocks: Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = short_blocks,
) -> np.ndarray:
    """Aggregate each partition into a matrix of doubles in one pass, then tree-reduce the results.

    `aggregate` receives a partition rebatched by `blocks`, which may be empty. Matrices are
    transferred as row stripes that are merged in parallel, so `merge` must operate row-wise.
    """
    result = aggregate(iter(()))
    n_columns = result.shape[1]
    stripe_rows = max(1, _BYTES_PER_STRIPE // result[0].nbytes)

    def decode_stripe(payload: pa.Scalar) -> np.ndarray:
        return np.frombuffer(payload.as_buffer()).reshape(-1, n_columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = aggregate(blocks(batches))
        for start in range(0, len(matrix), stripe_rows):
            yield _stripe_to_batch(
                TaskContext.get().partitionId(),
                start,
                matrix[start : start + stripe_rows],
            )

    def merge_stripes(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripes = (
            decode_stripe(payload) for batch in batches for payload in batch["numbers"]
        )
        yield _stripe_to_batch(key[0].as_py(), key[1].as_py(), reduce(merge, stripes))

    partials = vectors.mapInArrow(aggregate_partition, _STRIPE_SCHEMA)
    n_matrices = vectors.rdd.getNumPartitions()
    while n_matrices > max(
        1, min(_MATRICES_PER_MERGE, _BYTES_PER_MERGE // result.nbytes)
    ):
        n_matrices = -(-n_matrices // _MATRICES_PER_MERGE)
        groups = partials.withColumn("matrix", F.col("matrix") % n_matrices)
        partials = groups.groupBy("matrix", "first_row").applyInArrow(
            merge_stripes, _STRIPE_SCHEMA
        )
    merged = partials.toArrow()
    for start, payload in zip(merged["first_row"].to_pylist(), merged["numbers"]):
        result[start : start + stripe_rows] = merge(
            result[start : start + stripe_rows], decode_stripe(payload)
        )
    return result


def _stripe_to_batch(
    matrix_id: int, first_row: int, stripe: np.ndarray
) -> pa.RecordBatch:
    payload = stripe.astype("float64", copy=False).tobytes()
    return pa.record_batch(
        {"matrix": [matrix_id], "first_row": [first_row], "numbers": [payload]}
    )
