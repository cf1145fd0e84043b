"""Word shingling and per-document aggregation of corpus-wide posting lists."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.llm import batches as arrays
from tidepress.llm.frames import count_blocks

_WHITESPACE_TABLE = arrays.make_translation_table(b" \t\n\v\f\r")
_POSTINGS_PER_BUCKET = 3 << 20
_POSTING_BATCH_BYTES = 1 << 23
_MOST_TARGETS = 4_096
_PACKED_POSTINGS_SCHEMA = (
    "target int, keys array<bigint>, sizes array<int>, codes array<{}>"
)
# Minimum sample size for detecting frequent shingles, as a count and as a fraction of all postings.
_SAMPLE_POSTINGS, _SAMPLE_SHARE = 1 << 20, 1e-4
_COMMON_IN_SAMPLE, _MOST_COMMON = 4, 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    results = [_sets(texts[chunk], width) for chunk in arrays.iter_text_slices(texts)]
    return tuple(map(np.concatenate, zip(*results)))


def shingle_count(text: Column, width: int) -> Column:
    """Count the distinct shingles in a text."""

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [
            _sets(texts[chunk], width)[1] for chunk in arrays.iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(sizes))

    return count_shingles(text)


def shingle_hashes(text: Column, width: int) -> Column:
    """Return the distinct shingles of a text as 64-bit hashes."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, width)
        return _to_list_array(shingles.view(np.int64), arrays.lengths_to_offsets(sizes))

    return hash_shingles.asNondeterministic()(text)


def find_shared_shingles(texts: DataFrame, width: int, num_postings: int) -> DataFrame:
    """Summarize the shingles that each `(key, text)` document shares with other documents.

    Each output row means that `weight` shingles of `key` have a posting list of `length` documents
    whose first key is `leader`. A prefix filter only requires that length and leader depend on the
    shingle alone, so frequent shingles take them from a sample and their long posting lists are
    never built. All other lists are built in buckets sized from the corpus total `num_postings`.
    """
    spark = texts.sparkSession
    frequent = spark.sparkContext.broadcast(
        _find_frequent_shingles(texts, width, num_postings)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = num_partitions * count_blocks(
        num_postings, num_partitions * _POSTINGS_PER_BUCKET
    )

    def pack_by_bucket(
        keys: np.ndarray, doc_idx: np.ndarray, shingles: np.ndarray
    ) -> pa.Table:
        assigned = _assign_buckets(
            keys, doc_idx, shingles.view(np.uint64), frequent.value[0], buckets
        )
        return _pack_postings(keys, doc_idx, *assigned)

    def pack_by_relay(
        keys: np.ndarray, doc_idx: np.ndarray, shingles: np.ndarray
    ) -> pa.Table:
        bucket = (
            _assign_buckets(keys, doc_idx, shingles, frequent.value[0], buckets)[0]
            % buckets
        )
        targets = bucket % _MOST_TARGETS * num_relays + int(keys[0] % num_relays)
        return _pack_postings(keys, doc_idx, targets, shingles.view(np.int64))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        is_frequent = bucket["target"].to_numpy() >= buckets
        keys, doc_idx, shingle_idx = _unpack_postings(bucket.filter(is_frequent))
        _, lengths, min_keys = frequent.value
        return pa.concat_tables(
            [
                _count_postings(
                    keys[doc_idx], lengths[shingle_idx], min_keys[shingle_idx]
                ),
                _count_postings(
                    *_group_postings(*_unpack_postings(bucket.filter(~is_frequent)))
                ),
            ]
        )

    # With very many buckets, a direct shuffle would pack only one posting per row. In that case,
    # shuffle in two stages through relay groups that each cover a subset of the buckets.
    num_relays = count_blocks(buckets, _MOST_TARGETS)
    if num_relays == 1:
        postings = _emit_postings(texts, width, pack_by_bucket, "int")
    else:
        relay_groups = _emit_postings(texts, width, pack_by_relay, "bigint").groupBy(
            "target"
        )
        postings = relay_groups.applyInArrow(
            lambda table: pack_by_bucket(*_unpack_postings(table)),
            _PACKED_POSTINGS_SCHEMA.format("int"),
        )
    return (
        postings.withColumn("bucket", F.col("target") % buckets)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            aggregate_bucket, "key bigint, length bigint, leader bigint, weight bigint"
        )
    )


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = arrays.hash_words(texts, _WHITESPACE_TABLE)
    counts = np.diff(bounds)
    # Zero-pad each text so that one with fewer than `width` words still forms a single shingle.
    starts = bounds[:-1] + np.arange(len(counts)) * width
    padded = np.zeros(len(words) + (len(counts) + 1) * width, np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = words
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += padded[offset : offset - width]
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = hashes[arrays.concat_ranges(starts, sizes)]
    bounds = arrays.lengths_to_offsets(sizes)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, bounds))


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _find_frequent_shingles(
    texts: DataFrame, width: int, num_postings: int
) -> tuple[np.ndarray, ...]:
    """Return up to `_MOST_COMMON` sorted frequent shingles with their list lengths and first keys.

    The sampled lengths are offset by `num_postings` so that they exceed any exactly counted length.
    """
    sample_interval = int(
        min(max(1, num_postings / _SAMPLE_POSTINGS), 1 / _SAMPLE_SHARE)
    )
    frequent = (
        texts.filter(F.pmod("key", F.lit(sample_interval)) == 0)
        .dropDuplicates(["key"])
        .select("key", F.explode(shingle_hashes(F.col("text"), width)).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("length"), F.min("key").alias("leader"))
        .filter(F.col("length") >= _COMMON_IN_SAMPLE)
        .orderBy(F.desc("length"), "shingle")
        .limit(_MOST_COMMON)
        .toArrow()
    )
    shingles, lengths, min_keys = (column.to_numpy() for column in frequent)
    order = np.argsort(shingles.view(np.uint64))
    return (
        shingles.view(np.uint64)[order],
        lengths[order] + num_postings,
        min_keys[order],
    )


def _emit_postings(
    texts: DataFrame, width: int, pack: Callable[..., pa.Table], code_type: str
) -> DataFrame:
    """Shingle each chunk of texts and emit the rows from `pack(keys, doc_idx, shingles)`."""

    def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(
                batch["text"], _POSTING_BATCH_BYTES, len(batch)
            ):
                keys, unique_idx = np.unique(
                    batch["key"][chunk].to_numpy(), return_index=True
                )
                shingles, sizes = shingle_sets(
                    batch["text"][chunk].take(unique_idx), width
                )
                doc_idx = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
                yield from pack(keys, doc_idx, shingles).to_batches()

    return texts.mapInArrow(emit_batches, _PACKED_POSTINGS_SCHEMA.format(code_type))


def _assign_buckets(
    keys, doc_idx, shingles, frequent: np.ndarray, buckets: int
) -> tuple:
    """Return the target bucket and 32-bit code of each posting.

    Frequent shingles are bucketed by document key. Their target is offset by `buckets`, and their
    code is their index in `frequent`.
    """
    codes = shingles.astype(np.int32)
    targets = ((shingles >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    if len(frequent):
        shingle_idx = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        hits = np.flatnonzero(frequent[shingle_idx] == shingles)
        codes[hits], targets[hits] = (
            shingle_idx[hits],
            buckets + keys[doc_idx[hits]] % buckets,
        )
    return targets, codes


def _pack_postings(
    keys, doc_idx: np.ndarray, targets: np.ndarray, codes: np.ndarray
) -> pa.Table:
    """Pack postings into one row per target, with document keys, per-document counts and codes."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets, doc_idx = targets[order], doc_idx[order]
    starts, lengths = arrays.find_runs(targets.astype(np.int64) << 32 | doc_idx)
    row_starts, docs_per_row = arrays.find_runs(targets[starts])
    return pa.table(
        {
            "target": targets[starts[row_starts]],
            "keys": _to_list_array(
                keys[doc_idx[starts]], arrays.lengths_to_offsets(docs_per_row)
            ),
            "sizes": _to_list_array(
                lengths.astype(np.int32), arrays.lengths_to_offsets(docs_per_row)
            ),
            "codes": _to_list_array(
                codes[order], np.append(starts[row_starts], len(order))
            ),
        }
    )


def _unpack_postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys and each posting's key index and code, deduplicating documents."""
    keys, sizes, codes = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "sizes", "codes")
    )
    keys, unique_idx = np.unique(keys, return_index=True)
    postings = arrays.concat_ranges(
        arrays.lengths_to_offsets(sizes)[unique_idx], sizes[unique_idx]
    )
    return keys, np.repeat(np.arange(len(keys)), sizes[unique_idx]), codes[postings]


def _group_postings(keys: np.ndarray, doc_idx: np.ndarray, codes: np.ndarray) -> tuple:
    """Return each posting's key with its list's length and first key, skipping singleton lists.

    Shingles with colliding codes share a list, which can add candidates but never drops any.
    """
    entries = np.sort(codes.astype(np.int64) << 32 | doc_idx)
    starts, lengths = arrays.find_runs(entries >> 32)
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    posting_keys = keys[entries[arrays.concat_ranges(starts, lengths)] & 0xFFFFFFFF]
    min_keys = keys[entries[starts] & 0xFFFFFFFF]
    return posting_keys, np.repeat(lengths, lengths), np.repeat(min_keys, lengths)


def _count_postings(
    keys: np.ndarray, lengths: np.ndarray, min_keys: np.ndarray
) -> pa.Table:
    columns = ["key", "length", "leader"]
    grouped = pa.table([keys, lengths, min_keys], columns).group_by(
        columns, use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns([*columns, "weight"])
