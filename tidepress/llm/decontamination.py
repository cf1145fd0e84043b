"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Benchmark passages and document text are represented as TF-IDF vectors and projected into a latent
space. Regions with a high enough cosine similarity to a passage become candidates. Only candidates
are verified exactly, using a count of the passage's rarest terms, the longest common subsequence
(LCS), which tolerates substituted, inserted and deleted words, and a check for the answer.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidepress.llm import batches as arrays
from tidepress.llm import latent
from tidepress.llm.frames import (
    count_blocks,
    fingerprint,
    materialize_with_metrics,
    pack_row,
    unpack_row,
)
from tidepress.operators.joins import Lookup
from tidepress.session import materialize

_LEAKS_TYPE = (
    "array<struct<item_id bigint, cosine double, lcs_share double, has_answer boolean>>"
)
# Retrieval uses non-overlapping windows. Leaks are scored with sliding windows one step apart.
_WINDOW_WORDS, _STEP_WORDS = 16, 8
_WORDS_AT_ONCE = 1 << 15
_WINDOWS_AT_ONCE = 128
_SCORES_AT_ONCE = 1 << 20
# Latent cosines are approximate, so only require this fraction of the weakest leak's cosine.
_COSINE_MARGIN = 0.5
# Rare terms to select beyond the number a leak may omit. Affects performance, not results.
_EXTRA_RARE_TERMS = 3
_HITS_PER_BATCH = 1 << 18
_PLACE_BITS, _PLACE = 32, (1 << 32) - 1
_MIN_ANSWER_WORDS = 3
_MIN_PARAPHRASE_WORDS = 8
_MOST_COLUMNS, _CORPUS_COLUMNS = 1 << 16, 1 << 12
_CORPUS_WEIGHT = 0.25
_RANK_PER_PASSAGE, _MOST_RANK = 0.64, 512


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and index size settings.

    A text region is a leak if it contains `min_share` of a passage's words in order, or
    `min_share_with_answer` of them plus the answer. Regions start one passage length apart and
    span three passage lengths plus 16 words. Each passage's retrieval threshold is derived from
    these shares: it is half the cosine that its lowest-weighted words alone would produce.

    The benchmark is indexed in blocks of about `block_bytes`. A block's latent space has at least
    `rank` dimensions, and more if it has many passages to distinguish. It is fitted on the block
    and on a sample of at most `fit_documents` documents; word frequencies and the search cover
    all documents.

    Each pass over the documents broadcasts at most `pass_bytes` of indexes, but always at least
    one index. A larger benchmark takes more passes, which does not affect the result.
    """

    min_share: float = 0.65
    min_share_with_answer: float = 0.5
    rank: int = 128
    fit_documents: int = 1_000
    block_bytes: int = 1 << 16
    pass_bytes: int = 1 << 26
    seed: int = 0


class _RareTerms(NamedTuple):
    """The rarest terms of each passage, stored as `terms[bounds[i]:bounds[i + 1]]` for passage `i`.

    `others` counts the passage's remaining words. A leak of a passage of `width` words must
    therefore contain at least `fewest` occurrences of the rare terms.
    """

    terms: np.ndarray
    bounds: np.ndarray
    others: np.ndarray
    fewest: np.ndarray
    width: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of the benchmark.

    `passages` holds `(item_id, words, answer)` tuples and `targets` has shape (rank, passages).
    For a long item, one entry covers every run of `clues.width` consecutive words in that entry.
    `floors` holds the minimum dot product with each target for a region to be retrieved.
    """

    idf: np.ndarray
    column: np.ndarray
    word_vectors: np.ndarray
    targets: np.ndarray
    floors: np.ndarray
    passages: list[tuple]
    clues: _RareTerms


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add or replace a `leaks` column listing the benchmark items found anywhere in each text.

    `benchmark` has the columns `(item_id, text[, answer])`. Each leak reports the `item_id`,
    `cosine`, `lcs_share` and `has_answer` of its best match. Case and ASCII punctuation are
    ignored. If an item has no `answer`, its last three words are used. Long items are matched as
    passages of up to 64 words starting at any word. Items under 8 words must match exactly.

    Documents and items with null text or no words never match, and an empty benchmark produces no
    leaks. Items with the same id, including null, are reported as one. All documents are kept,
    including duplicates. Only the sampled texts are shuffled, unless the results of earlier passes
    are too large to broadcast.
    """
    has_answers = "answer" in map(str.lower, benchmark.columns)
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        "text",
        (F.col("answer") if has_answers else F.lit(None))
        .cast("string")
        .alias("answer"),
    ).where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    indexes, pass_results = [], []
    for index in _iter_indexes(items, docs, settings):
        if (
            indexes
            and sum(map(_index_size_bytes, [*indexes, index])) > settings.pass_bytes
        ):
            pass_results.append(_materialize_leaks(docs, indexes, settings))
            indexes = []
        indexes.append(index)
    final_leaks = (
        _search(_broadcast_indexes(docs, indexes), settings)
        if indexes
        else F.array().cast(_LEAKS_TYPE)
    )
    result = (
        _merge_pass_results(docs, pass_results, final_leaks)
        if pass_results
        else docs.withColumn("leaks", final_leaks)
    )
    return result.withColumn("leaks", _best_leak_per_item("leaks"))


def lcs_length(pattern: list, text: list) -> int:
    """Return the length of the longest common subsequence, using one bit per word of `pattern`."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(match_masks.get, text)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _best_leak_per_item(leaks: str) -> Column:
    """Keep the best leak per item id, sorted by id. The same id may appear in several blocks."""

    def select_best_leak(item_id: Column) -> Column:
        item_leaks = F.filter(leaks, lambda leak: leak["item_id"].eqNullSafe(item_id))
        ranked = F.transform(
            item_leaks, lambda leak: F.struct(leak["lcs_share"], leak.alias("leak"))
        )
        return F.array_max(ranked)["leak"]

    return F.transform(
        F.sort_array(F.array_distinct(f"{leaks}.item_id")), select_best_leak
    )


def _materialize_leaks(
    docs: DataFrame, indexes: list[_BenchmarkIndex], settings: DecontaminationConfig
) -> DataFrame:
    """Run one pass and materialize its distinct leaks, keyed by text hash (`high`, `low`)."""
    broadcast, (high, low) = _broadcast_indexes(docs, indexes), fingerprint(
        F.col("text")
    )
    doc_leaks = docs.select(high, low, _search(broadcast, settings)).toDF(
        "high", "low", "leaks"
    )
    materialized = materialize(
        doc_leaks.select("high", "low", F.explode("leaks").alias("leak")).distinct()
    )
    broadcast.destroy()
    return materialized


def _merge_pass_results(
    docs: DataFrame, pass_results: list[DataFrame], final_leaks: Column
) -> DataFrame:
    """Add a `leaks` column combining the results of the earlier passes and the final pass."""
    high, low = fingerprint(F.col("text"))
    grouped = reduce(DataFrame.union, pass_results).groupBy("high", "low")
    leak_lookup = Lookup(
        grouped.agg(F.collect_list("leak").alias("earlier")), "high", "low"
    )
    joined = leak_lookup.join(pack_row(docs, text=F.col("text"), high=high, low=low))
    return unpack_row(
        joined, leaks=F.concat(final_leaks, F.coalesce("earlier", F.array()))
    )


def _iter_indexes(
    items: DataFrame, docs: DataFrame, settings: DecontaminationConfig
) -> Iterator[_BenchmarkIndex]:
    """Lazily build and yield an index for each block of benchmark items."""
    item_bytes = F.octet_length(F.concat_ws(" ", "text", "answer"))
    items, metrics = materialize_with_metrics(items.distinct(), bytes=F.sum(item_bytes))
    if not metrics["rows"]:
        return
    idf, num_docs = latent.compute_idf(docs)
    background = _sample_background_texts(docs, num_docs, settings.fit_documents)
    num_blocks = count_blocks(metrics["bytes"], settings.block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block
        )
        if index := _build_index(block_items, background, idf, settings):
            yield index


def _index_size_bytes(index: _BenchmarkIndex) -> int:
    parts = index.column, index.word_vectors, index.targets, index.floors, *index.clues
    return sum(part.nbytes for part in parts)


def _sample_background_texts(
    docs: DataFrame, documents: int, sample_size: int
) -> DataFrame:
    """Sample distinct texts and add a `weight` column equal to 1 / total sampled bytes."""
    text_hash = F.xxhash64("text")
    candidates = docs.select("text").where(
        F.pmod(text_hash, F.lit(max(1, documents // (sample_size or 1)))) == 0
    )
    num_partitions = min(
        count_blocks(sample_size, 200),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sample = (
        candidates.distinct()
        .orderBy(text_hash)
        .limit(sample_size)
        .repartition(num_partitions)
    )
    sample, metrics = materialize_with_metrics(
        sample, bytes=F.sum(F.octet_length("text"))
    )
    return sample.withColumn("weight", F.lit(1 / max(metrics["bytes"], 1)))


def _build_index(
    items: DataFrame, background: DataFrame, idf, settings: DecontaminationConfig
) -> _BenchmarkIndex | None:
    table = items.toArrow()
    if not len(table):
        return None
    hashes, item_offsets = latent.tokenize_and_hash(table["text"].combine_chunks())
    span_items, starts, lengths, widths = _spans(item_offsets)
    span_hashes = hashes[arrays.concat_ranges(starts, lengths)]
    offsets = arrays.lengths_to_offsets(lengths)
    passage_ids, term_ids, tfidf = latent.compute_tfidf(span_hashes, offsets, idf)

    frequent_terms = np.argsort(idf, kind="stable")[:_CORPUS_COLUMNS]
    vocabulary = np.union1d(term_ids, frequent_terms[idf[frequent_terms] < idf.max()])
    term_to_column = np.zeros(len(idf), np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary)) % _MOST_COLUMNS + 1
    scale = _CORPUS_WEIGHT * table["text"].nbytes
    texts = items.select("text", F.lit(1.0).alias("weight")).coalesce(1)
    texts = materialize(
        texts.union(background.withColumn("weight", F.col("weight") * scale))
    )
    term_weights = latent.TermWeights(idf, term_to_column)
    rank = max(settings.rank, min(int(_RANK_PER_PASSAGE * len(span_items)), _MOST_RANK))
    vectors = latent.fit_latent_space(texts, term_weights, rank, settings.seed)

    # Normalize so that a window contained in the passage, or containing it, scores about 1.
    targets = latent.sparse_product(
        passage_ids, term_to_column[term_ids], tfidf, vectors, len(span_items)
    )
    length_ratio = np.diff(offsets) / (2 * _STEP_WORDS)
    squared_norms = np.maximum((targets**2).sum(axis=1), 1e-12)
    targets *= (np.sqrt(np.maximum(length_ratio, 1 / length_ratio)) / squared_norms)[
        :, None
    ]

    item_ids = table["item_id"].to_pylist()
    answer_words = latent.tokenize_and_hash(table["answer"].combine_chunks())
    pairs = zip(
        np.split(answer_words.hashes, answer_words.bounds[1:]),
        np.split(hashes, item_offsets[1:]),
    )
    answers = [
        (answer if len(answer) else text[-_MIN_ANSWER_WORDS:]).tobytes()
        for answer, text in pairs
    ]
    span_words = np.split(span_hashes, offsets[1:-1])
    passages = [
        (item_ids[item], words.tolist(), answers[item])
        for item, words in zip(span_items, span_words)
    ]
    rare_terms = _select_rare_terms(span_words, widths, idf, settings)
    vectors = np.ascontiguousarray(vectors)
    thresholds = _compute_cosine_thresholds(
        span_words,
        rare_terms.fewest + rare_terms.others,
        term_weights,
        vectors,
        targets,
    )
    return _BenchmarkIndex(
        idf, term_to_column, vectors, targets.T.copy(), thresholds, passages, rare_terms
    )


def _spans(offsets: np.ndarray) -> np.ndarray:
    """Return the item, start, length and passage width of each span.

    Spans overlap so that every passage is fully contained in one of them.
    """
    spans = []
    for item in np.flatnonzero(np.diff(offsets)):
        first, end = offsets[item : item + 2].tolist()
        width = (end - first) // count_blocks(end - first, latent.PASSAGE_WORDS)
        stride = -(-width // 2)
        for start in range(first, end - width + 1, stride):
            spans.append((item, start, min(width + stride - 1, end - start), width))
    return np.array(spans).T


def _select_rare_terms(
    passages: list[np.ndarray], widths: np.ndarray, idf, settings: DecontaminationConfig
) -> _RareTerms:
    """Select enough of each passage's rarest terms that any leak must contain some of them."""
    min_share = min(settings.min_share, settings.min_share_with_answer)
    selected = []
    for words, width in zip(passages, widths):
        min_matches = max(1, bisect_left(np.arange(width) / width, min_share))
        min_matches = width if width < _MIN_PARAPHRASE_WORDS else min_matches
        terms = latent.to_term_ids(words)
        rarest = terms[np.argsort(-idf[terms])][
            : len(terms) - min_matches + _EXTRA_RARE_TERMS
        ]
        other_count = np.count_nonzero(~np.isin(terms, rarest))
        selected.append((np.unique(rarest), other_count, min_matches - other_count))
    terms, other_count, min_hits = zip(*selected)
    offsets = arrays.lengths_to_offsets([len(passage_terms) for passage_terms in terms])
    return _RareTerms(
        np.concatenate(terms),
        offsets,
        np.array(other_count),
        np.array(min_hits),
        widths,
    )


def _compute_cosine_thresholds(
    passages: list[np.ndarray], min_matches, term_weights, vectors, targets
) -> np.ndarray:
    """Compute each passage's retrieval threshold from its `min_matches` lowest-scoring words."""
    min_scores = []
    for words, match_count, target in zip(passages, min_matches, targets):
        terms = latent.to_term_ids(words)
        dot_products = term_weights.idf[terms] * (
            vectors[term_weights.column[terms]] @ target
        )
        min_scores.append(np.sort(dot_products)[:match_count].sum())
    return _COSINE_MARGIN * np.array(min_scores)


def _broadcast_indexes(docs: DataFrame, indexes: list[_BenchmarkIndex]) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast([tuple(index) for index in indexes])


def _search(broadcast: Broadcast, settings: DecontaminationConfig) -> Column:
    """Return the leaks in `text` across all broadcast indexes, tokenizing each text only once."""
    result_type = to_arrow_type(DataType.fromDDL(_LEAKS_TYPE))

    @F.arrow_udf(_LEAKS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        leaks = []
        for batch in arrays.iter_text_slices(texts):
            words = latent.tokenize_and_hash(texts[batch])
            leaks_by_block = [
                _find_verified_leaks(words, _BenchmarkIndex(*index), settings)
                for index in broadcast.value
            ]
            leaks += [list(chain(*text_leaks)) for text_leaks in zip(*leaks_by_block)]
        return pa.array(leaks, result_type)

    # Mark the UDF nondeterministic so that filtering on its result doesn't evaluate it twice.
    return search.asNondeterministic()("text")


def _candidates(
    words: arrays.WordHashes, index: _BenchmarkIndex
) -> Iterator[np.ndarray]:
    """Yield batches of `(text, passage, start, stop)` for regions retrieved in the latent space.

    A region's cosine with a passage is compared to the minimum a leak would have there. Both are
    divided by the norm of the region's vector, so comparing dot products is enough. Negative
    window scores are clipped to zero so that unrelated text cannot mask a leak.
    """
    widths = index.clues.width
    num_words = len(words.hashes)
    passages_by_width = {
        width: np.flatnonzero(widths == width) for width in np.unique(widths).tolist()
    }
    batch_size = min(
        _WORDS_AT_ONCE, _WINDOW_WORDS * count_blocks(_SCORES_AT_ONCE, len(widths))
    )
    for first in range(0, num_words, batch_size):
        last = min(first + batch_size, num_words)
        regions = [
            _find_candidate_regions(words.bounds, first, last, width)
            for width in passages_by_width
        ]
        starts, stops = np.hstack(regions)[1:]
        if not len(starts):
            continue
        window_starts, projected = _project_windows(
            words, starts.min(), stops.max(), index
        )
        prefix_sums = np.zeros((len(widths), len(window_starts) + 1))
        np.cumsum(
            np.maximum(index.targets.T @ projected.T, 0), axis=1, out=prefix_sums[:, 1:]
        )
        candidates = []
        for passages, (text_ids, start, stop) in zip(
            passages_by_width.values(), regions
        ):
            low = np.searchsorted(window_starts, start, "right") - 1
            high = np.searchsorted(window_starts, stop)
            passage_sums = prefix_sums[passages]
            dot_products = passage_sums.take(high, axis=1) - passage_sums.take(
                low, axis=1
            )
            hits = np.flatnonzero(dot_products >= index.floors[passages, None])
            passage_idx, region_idx = np.divmod(hits, len(text_ids))
            candidates.append(
                [
                    text_ids[region_idx],
                    passages[passage_idx],
                    start[region_idx],
                    stop[region_idx],
                ]
            )
        yield np.hstack(candidates)


def _cells(
    offsets: np.ndarray, first: int, last: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and position of every `width`th word of each text in `[first, last)`."""
    texts = np.arange(
        np.searchsorted(offsets, first, "right") - 1, np.searchsorted(offsets, last)
    )
    starts = offsets[texts]
    ends = np.minimum(offsets[texts + 1], last)
    skipped = -((starts - np.maximum(starts, first)) // width)
    counts = -((starts - ends) // width) - skipped
    text_ids = np.repeat(texts, counts)
    return text_ids, offsets[text_ids] + width * arrays.concat_ranges(skipped, counts)


def _find_candidate_regions(
    offsets: np.ndarray, first: int, last: int, width: int
) -> np.ndarray:
    """Return the text id, start and stop of the region around every `width`th word."""
    text_ids, positions = _cells(offsets, first, last, width)
    stops = np.minimum(positions + 2 * width + _WINDOW_WORDS, offsets[text_ids + 1])
    return np.array([text_ids, np.maximum(positions - width, offsets[text_ids]), stops])


def _project_windows(
    words: arrays.WordHashes, first: int, last: int, index: _BenchmarkIndex
) -> tuple[np.ndarray, ...]:
    """Return the start positions and latent vectors of the windows covering `[first, last)`."""
    text_ids, window_starts = _cells(
        words.bounds, max(first - _WINDOW_WORDS + 1, 0), last, _WINDOW_WORDS
    )
    positions = window_starts[:, None] + np.arange(_WINDOW_WORDS)
    terms = latent.to_term_ids(words.hashes.take(positions, mode="clip"))
    weights = index.idf[terms] * (positions < words.bounds[text_ids + 1, None])
    projected = np.empty((len(window_starts), index.word_vectors.shape[1]), np.float32)
    for offset in range(0, len(window_starts), _WINDOWS_AT_ONCE):
        batch = slice(offset, offset + _WINDOWS_AT_ONCE)
        vectors = index.word_vectors.take(index.column[terms[batch]], axis=0)
        projected[batch] = (weights[batch, None] @ vectors)[:, 0]
    return window_starts, projected


def _iter_rare_term_hits(
    hashes: np.ndarray, rare_terms: _RareTerms
) -> Iterator[np.ndarray]:
    """Yield sorted, bit-packed (passage, position) keys of rare-term hits, batched by passage."""
    postings = np.sort(
        latent.to_term_ids(hashes) << _PLACE_BITS | np.arange(len(hashes))
    )
    starts = np.searchsorted(postings, rare_terms.terms << _PLACE_BITS)
    counts = np.searchsorted(postings, (rare_terms.terms + 1) << _PLACE_BITS) - starts
    passage_ids = np.repeat(
        np.arange(len(rare_terms.width)), np.diff(rare_terms.bounds)
    )
    for batch in arrays.iter_row_slices(
        arrays.lengths_to_offsets(counts)[rare_terms.bounds], _HITS_PER_BATCH
    ):
        term_slice = slice(
            rare_terms.bounds[batch.start], rare_terms.bounds[batch.stop]
        )
        positions = (
            postings[arrays.concat_ranges(starts[term_slice], counts[term_slice])]
            & _PLACE
        )
        yield np.sort(
            np.repeat(passage_ids[term_slice] << _PLACE_BITS, counts[term_slice])
            | positions
        )


def _filter_by_rare_terms(
    candidates: Iterator[np.ndarray], hashes, rare_terms: _RareTerms
) -> Iterator[tuple]:
    """Yield `(text, passage, start, stop, max_share)` for candidates with enough rare-term hits."""
    for batch in filter(np.size, candidates):
        _, passage_ids, starts, stops = batch
        low, high = (
            (passage_ids << _PLACE_BITS) + bound - starts.min()
            for bound in (starts, stops)
        )
        hit_counts = sum(
            np.searchsorted(hits, high) - np.searchsorted(hits, low)
            for hits in _iter_rare_term_hits(
                hashes[starts.min() : stops.max()], rare_terms
            )
        )
        selected = np.flatnonzero(hit_counts >= rare_terms.fewest[passage_ids])
        max_shares = (
            hit_counts[selected] + rare_terms.others[passage_ids[selected]]
        ) / rare_terms.width[passage_ids[selected]]
        yield from zip(*batch[:, selected].tolist(), max_shares.tolist())


def _best_relative_cosine(
    hashes: np.ndarray, index: _BenchmarkIndex, passage_id: int
) -> float:
    """Return the highest cosine between any window and the passage, relative to an exact copy."""
    starts = np.arange(0, len(hashes), _STEP_WORDS)
    positions = starts[:, None] + np.arange(2 * _STEP_WORDS)
    terms = latent.to_term_ids(hashes).take(positions, mode="clip")
    weights = index.idf[terms] * (positions < len(hashes))
    squared_norms = np.einsum(
        "wi,wij,wj->w", weights, terms[:, :, None] == terms[:, None], weights
    )
    dot_products = weights * (
        index.word_vectors[index.column[terms]] @ index.targets[:, passage_id]
    )
    return float(
        np.clip((dot_products.sum(axis=1) / np.sqrt(squared_norms)).max(), 0, 1)
    )


def _best_lcs_share(span: list, width: int, region: list, min_share: float) -> float:
    """Return the highest LCS share between `region` and any passage in `span`.

    Results of at least `min_share` are exact; lower results may only be upper bounds.
    """
    upper_bound = lcs_length(span, region) / width
    if upper_bound < min_share or len(span) == width:
        return upper_bound
    starts = range(len(span) - width + 1)
    return (
        max(lcs_length(span[start : start + width], region) for start in starts) / width
    )


def _find_verified_leaks(
    words: arrays.WordHashes, index: _BenchmarkIndex, settings: DecontaminationConfig
) -> list[list[tuple]]:
    """Retrieve and verify candidates, returning a list of leaks for each text."""
    hash_bytes = words.hashes.tobytes()
    offsets = words.bounds.tolist()
    best_matches = [{} for _ in offsets[1:]]
    candidates = _filter_by_rare_terms(
        _candidates(words, index), words.hashes, index.clues
    )
    for text_id, passage_id, start, stop, max_share in candidates:
        item_id, span, answer = index.passages[passage_id]
        end_byte = min(8 * stop + len(answer), 8 * offsets[text_id + 1])
        has_answer = hash_bytes.find(answer, 8 * start, end_byte) >= 0
        min_share = settings.min_share
        if has_answer:
            min_share = min(min_share, settings.min_share_with_answer)
        if max_share < min_share:
            continue
        region = words.hashes[start:stop]
        if (
            len(span) < _MIN_PARAPHRASE_WORDS
            and np.uint64(span).tobytes() not in region.tobytes()
        ):
            continue
        share = _best_lcs_share(
            span, int(index.clues.width[passage_id]), region.tolist(), min_share
        )
        current_best = best_matches[text_id].get(item_id, ())
        if share >= min_share and (share, has_answer) >= current_best[:2]:
            aligned_start = start - (start - offsets[text_id]) % _STEP_WORDS
            cosine = _best_relative_cosine(
                words.hashes[aligned_start:stop], index, passage_id
            )
            best_matches[text_id][item_id] = max(
                current_best, (share, has_answer, cosine)
            )
    return [
        [
            (item, cosine, share, has_answer)
            for item, (share, has_answer, cosine) in matches.items()
        ]
        for matches in best_matches
    ]
