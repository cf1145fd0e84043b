"""TF-IDF passage vectors over hashed words, and their latent space via distributed randomised SVD."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidepress.llm import batches as arrays

PASSAGE_WORDS = 64

_TERM_BITS = 20
_NUM_TERMS = 1 << _TERM_BITS
_PUNCTUATION_TABLE = arrays.make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_OVERSAMPLING, _PASSES = 32, 3
_SLICE_BYTES = 1 << 16
_ROWS_PER_CHUNK = 256


class TermWeights(NamedTuple):
    """Each term's `idf` and its `column` in the TF-IDF matrix. Column 0 means out of vocabulary."""

    idf: np.ndarray
    column: np.ndarray


def tokenize_and_hash(texts: pa.Array) -> arrays.WordHashes:
    """Lowercase the texts, split on ASCII whitespace and punctuation, and hash each word."""
    return arrays.hash_words(pc.utf8_lower(texts), _PUNCTUATION_TABLE)


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to one of about a million term ids."""
    return (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)


def split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most `PASSAGE_WORDS`; return text indices and offsets."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PASSAGE_WORDS)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    positions = arrays.concat_ranges(np.zeros_like(counts), counts)
    return text_ids, np.append(
        offsets[text_ids] + lengths[text_ids] * positions // counts[text_ids],
        offsets[-1],
    )


def compute_tfidf(
    hashes: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passages' L2-normalised TF-IDF vectors as COO arrays `(passage, term, value)`.

    Term frequencies are log-scaled so that stop words don't dominate a passage.
    """
    passage_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys, counts = np.unique(
        passage_ids << _TERM_BITS | to_term_ids(hashes), return_counts=True
    )
    passage_ids = keys >> _TERM_BITS
    term_ids = keys & (_NUM_TERMS - 1)
    values = (1 + np.log(counts)) * idf[term_ids]
    values /= np.sqrt(np.bincount(passage_ids, values**2))[passage_ids]
    return passage_ids, term_ids, values.astype(np.float32)


def sparse_product(
    rows, columns, values, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse COO matrix with `num_rows` rows by `dense`."""
    product = np.zeros((num_rows, dense.shape[1]), np.float32)
    order = np.argsort(rows, kind="stable")
    starts, lengths = arrays.find_runs(rows[order])
    # Rows with the same number of entries share one batched matrix multiplication.
    for length in np.unique(lengths):
        entries = order[starts[lengths == length, None] + np.arange(length)]
        product[rows[entries[:, 0]]] = (
            values[entries][:, None] @ dense[columns[entries]]
        )[:, 0]
    return product


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all rows of the `text` column, and the row count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An extra trailing element stores the row count.
        counts = np.zeros(_NUM_TERMS + 1, np.int64)
        for batch in batches:
            counts[_NUM_TERMS] += len(batch)
            for row_slice in arrays.iter_text_slices(
                batch["text"], most_rows=1 << (32 - _TERM_BITS)
            ):
                hashes, offsets = tokenize_and_hash(batch["text"][row_slice])
                text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                keys = np.sort(
                    (to_term_ids(hashes) << (32 - _TERM_BITS) | text_ids).astype(
                        np.uint32
                    )
                )
                term_ids = keys[arrays.find_runs(keys)[0]] >> (32 - _TERM_BITS)
                starts, doc_frequencies = arrays.find_runs(term_ids)
                counts[term_ids[starts]] += doc_frequencies
        yield _split_into_chunks(counts, 1 << 13)

    counts = _sum_chunks(
        texts.select("text").mapInArrow(count_doc_frequencies, _CHUNK_SCHEMA), np.int64
    )
    counts = counts if len(counts) else np.zeros(_NUM_TERMS + 1, np.int64)
    idf = 1 + np.log((1 + counts[_NUM_TERMS]) / (1 + counts[:_NUM_TERMS]))
    return idf.astype(np.float32), int(counts[_NUM_TERMS])


def fit_latent_space(
    texts: DataFrame, term_weights: TermWeights, rank: int, seed: int
) -> np.ndarray:
    """Return the top right singular vectors (columns x rank) for the passages of `(text, weight)` rows.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp 2011). Passages are never
    shuffled. Each pass broadcasts a basis `Q` and sums the per-partition contributions to `A'AQ`.
    """
    sc = texts.sparkSession.sparkContext
    num_columns = int(term_weights.column.max()) + 1
    broadcast_weights = sc.broadcast(tuple(term_weights))

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = sc.broadcast(basis)

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                total = np.zeros_like(broadcast_basis.value) if total is None else total
                for row_slice in arrays.iter_text_slices(batch["text"], _SLICE_BYTES):
                    _add_gram_product(
                        total,
                        batch[row_slice],
                        TermWeights(*broadcast_weights.value),
                        broadcast_basis.value,
                    )
            if total is not None:
                yield _split_into_chunks(
                    total.ravel(), _ROWS_PER_CHUNK * total.shape[1]
                )

        product = _sum_chunks(
            texts.mapInArrow(multiply_partition, _CHUNK_SCHEMA), np.float32
        )
        broadcast_basis.destroy()
        return product.reshape(basis.shape)

    shape = num_columns, min(num_columns, rank + _OVERSAMPLING)
    product = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(_PASSES):
        basis = np.linalg.qr(product)[0]
        product = compute_gram_product(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max())[::-1][:rank]
    # A'AQ is already computed, so reusing it refines the vectors with a free extra power iteration.
    return np.linalg.qr(product @ eigenvectors[:, top_indices])[0]


def _add_gram_product(
    total, batch: pa.RecordBatch, term_weights: TermWeights, basis
) -> None:
    hashes, offsets = tokenize_and_hash(batch["text"])
    text_ids, offsets = split_passages(offsets)
    passage_weights = batch["weight"].to_numpy().astype(np.float32)[text_ids]
    for row_slice in arrays.iter_row_slices(offsets, _SLICE_BYTES // 4):
        slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
        passage_ids, term_ids, values = compute_tfidf(
            hashes[slice_offsets[0] : slice_offsets[-1]],
            slice_offsets,
            term_weights.idf,
        )
        in_vocab = np.flatnonzero(term_weights.column[term_ids])
        passage_ids = passage_ids[in_vocab]
        columns = term_weights.column[term_ids[in_vocab]]
        values = values[in_vocab]
        projections = (
            sparse_product(passage_ids, columns, values, basis, len(slice_offsets) - 1)
            * passage_weights[row_slice, None]
        )
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        total[unique_columns] += sparse_product(
            inverse, passage_ids, values, projections, len(unique_columns)
        )


_CHUNK_SCHEMA = "stripe bigint, numbers binary"


def _split_into_chunks(values: np.ndarray, chunk_size: int) -> pa.RecordBatch:
    chunks = [
        values[start : start + chunk_size].tobytes()
        for start in range(0, len(values), chunk_size)
    ]
    return pa.record_batch({"stripe": np.arange(len(chunks)), "numbers": chunks})


def _sum_chunks(chunks: DataFrame, dtype: type) -> np.ndarray:
    """Sum the per-partition arrays, with a separate streaming reduction on the executors per chunk."""

    def sum_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (chunk for batch in batches for chunk in batch["numbers"])
        total = sum(np.frombuffer(chunk.as_buffer(), dtype) for chunk in partial_sums)
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "numbers": [total.tobytes()]}
        )

    totals = sorted(
        chunks.groupBy("stripe").applyInArrow(sum_group, _CHUNK_SCHEMA).collect()
    )
    return np.frombuffer(b"".join(chunk for _, chunk in totals), dtype)
