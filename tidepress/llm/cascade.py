"""Bloom filter cascade for exact set membership using a few bits per member key.

The first filter stores the member keys. The second stores the first filter's false positives, the
third stores the member keys that pass the second, and so on until a filter has no false positives
(Larisch et al. 2017, "CRLite"). A key is a member if the first filter to reject it is
even-numbered, counting from 1. Results are exact for keys in the universe used to build it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.llm.batches import mix
from tidepress.llm.frames import materialize_with_metrics

# These give a false positive rate of about 0.1%, so few levels are needed.
_BITS_PER_KEY, _HASHES = 16, 6
_MAX_FILTER_BYTES = 1 << 28


def build_cascade(members: DataFrame, universe: DataFrame) -> list[np.ndarray]:
    """Build filters that separate `members` from the rest of `universe`, keyed by `(high, low)`.

    The universe is scanned once, and only the few keys that pass the first filter are shuffled.
    Raises `ValueError` if the cascade would exceed 256 MiB, which takes over 100 million keys.
    """
    included, metrics = materialize_with_metrics(members.distinct())
    filters, excluded = [], universe
    while metrics["rows"]:
        num_words = metrics["rows"] * _BITS_PER_KEY // 64 + 2
        if 8 * (num_words + sum(map(len, filters))) > _MAX_FILTER_BYTES:
            raise ValueError("The list is too long for one cascade; apply it in parts.")
        filters.append(_build_bloom_filter(included, len(filters), num_words))
        false_positives = _apply_bloom_filter(excluded, len(filters) - 1, filters[-1])
        if len(filters) == 1:
            false_positives = false_positives.distinct().join(
                included, ["high", "low"], "left_anti"
            )
        excluded, (included, metrics) = included, materialize_with_metrics(
            false_positives
        )
    return filters


def is_listed(
    cascade: list[np.ndarray], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the keys that are members of the cascade's set."""
    is_member = np.zeros(len(high), bool)
    candidates = np.arange(len(high))
    for level, bits in enumerate(cascade):
        candidates = candidates[
            _might_contain(bits, level, high[candidates], low[candidates])
        ]
        is_member[candidates] = level % 2 == 0
    return is_member


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_words: int
) -> Iterator[tuple]:
    """Yield the keys' 64-bit word indices and bit masks for each hash function."""
    for seed in range(level * _HASHES, (level + 1) * _HASHES):
        hashed = mix(mix(high.view(np.uint64) + np.uint64(seed)) + low.view(np.uint64))
        word, bit = np.divmod(hashed % np.uint64(64 * num_words), np.uint64(64))
        yield word.view(np.int64), np.uint64(1) << bit


def _might_contain(
    bits: np.ndarray, level: int, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    return np.all(
        [
            bits[word] & mask
            for word, mask in _bit_positions(high, low, level, len(bits))
        ],
        axis=0,
    )


def _split_keys(keys: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return keys["high"].to_numpy(), keys["low"].to_numpy()


def _build_bloom_filter(keys: DataFrame, level: int, num_words: int) -> np.ndarray:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, mask in _bit_positions(*_split_keys(batch), level, num_words):
                yield pa.record_batch({"word": word, "bits": mask.view(np.int64)})

    masks_by_word = keys.mapInArrow(emit_bit_masks, "word bigint, bits bigint").groupBy(
        "word"
    )
    merged_masks = masks_by_word.agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(num_words, np.uint64)
    bits[merged_masks["word"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bits


def _apply_bloom_filter(keys: DataFrame, level: int, bits: np.ndarray) -> DataFrame:
    broadcast_bits = keys.sparkSession.sparkContext.broadcast(bits)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                _might_contain(broadcast_bits.value, level, *_split_keys(batch))
            )

    return keys.mapInArrow(filter_batches, "high bigint, low bigint")
