"""Vectorized NumPy operations on Arrow text batches that avoid a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. Text `i` maps to `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and row offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_row_slices(
    offsets: np.ndarray, size: int, most_rows: int = 4_096
) -> Iterator[slice]:
    """Yield row slices spanning at most `size` in `offsets`; a larger row gets its own slice."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop_by_size = (
            int(np.searchsorted(offsets, int(offsets[start]) + size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, size: int = 1 << 19, most_rows: int = 4_096
) -> Iterator[slice]:
    """Yield row slices of about `size` bytes of text to bound memory usage."""
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return iter_row_slices(utf8_buffers(texts)[1], size, most_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(32))
    for shift in (29, 32):
        values *= _HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def make_translation_table(separators: bytes) -> bytes:
    """Build a table for `hash_words` that lowercases A-Z and maps `separators` to spaces."""
    return bytes(
        32 if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def hash_words(texts: pa.Array, table: bytes) -> WordHashes:
    """Translate the texts with `table`, then compute a 64-bit hash of each space-delimited word."""
    data, offsets = utf8_buffers(texts)
    text_bytes = [data[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])]
    # Pad with spaces so that an 8-byte read from any position in a word stays in bounds.
    joined = b" ".join([b"", *text_bytes, b" " * 8]).translate(table)
    in_word = np.frombuffer(joined, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - starts
    blocks = np.ndarray(len(joined) - 7, np.uint64, joined, strides=(1,))

    hashes = mix(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    if len(long_words := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        tail_hashes = mix(mix(tail_blocks) + offset.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return WordHashes(
        hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )
