"""Exact and near-duplicate line removal based on edit distance.

If a line is split into `k + 1` segments, `k` edits leave at least one segment unchanged. Each
distinct line is therefore indexed by its segments, and probes the index with the substrings that
could be a segment of a line at most `k` characters shorter (Li, Deng, Wang and Feng 2011,
"Pass-Join"). Lines that share a key form a bucket, and only pairs within a bucket are compared.

Only hashes are shuffled to build the buckets. A line's text is fetched only if the line belongs
to a bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.llm.edit_distance import (
    mismatch_positions,
    common_prefix_length,
    within_edit_distance,
)
from tidepress.llm.frames import ROW, fingerprint, let, pack_row, unpack_row
from tidepress.operators.joins import Lookup
from tidepress.operators.ranking import first_per_group
from tidepress.operators.skew import SALT, salt_hot_keys
from tidepress.session import materialize

_DOCUMENT_KEY_COLUMNS = ("doc_id", "doc_hash")
# Buckets with more lines than this are split before generating candidate pairs.
_BUCKET_SPLIT_THRESHOLD = 8
_PIVOT_SAMPLE_SIZE = 16


def dedup_lines(
    docs_df: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Remove lines from `text` that are within `max_edits` edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then line number. The
    earlier line may itself be removed. Lines shorter than `min_length` code points only match
    exact duplicates, and whitespace-only lines are always kept. Adds or overwrites `n_lines` and
    `n_removed`.

    All rows are kept: null text stays null, and text with every line removed becomes empty. Rows
    with the same ID and text count as one document and get the same result. Different texts with
    the same ID are ordered by hash. Lines are compared in full, regardless of length.
    """
    if min_length <= max_edits:
        raise ValueError(
            "Lines must be longer than the number of edits to be cut into segments."
        )
    keyed_df = pack_row(
        docs_df,
        doc_id=F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)),
        doc_hash=F.xxhash64("text"),
        lines=F.split("text", "\n"),
    ).withColumn(ROW, F.col(ROW).withField("text", F.lit("")))
    unique_df = materialize(_find_first_occurrences(keyed_df, max_edits, min_length))
    if max_edits:
        unique_df = unique_df.join(
            _find_near_duplicates(keyed_df, unique_df, max_edits), "line", "left_anti"
        )
    retained_df = unique_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list("line_no").alias("staying")
    )
    return _rebuild_documents(
        Lookup(retained_df, *_DOCUMENT_KEY_COLUMNS).join(keyed_df)
    )


def segment_keys(line: Column, length: Column, max_edits: int) -> list[Column]:
    """Return a line's probe keys. The first `max_edits + 1` are the keys of its own segments.

    Each key hashes a line length, segment index and segment text. Shifts are bounded because some
    unchanged segment always has no more edits than segments on each side of it.
    """
    num_segments = max_edits + 1
    index_keys = []
    probe_keys = []
    for length_diff in range(num_segments):
        target_len = length - length_diff
        bounds = [
            F.floor(target_len / num_segments * i).cast("int")
            for i in range(num_segments)
        ] + [target_len]
        for segment, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                text = F.substr(line, start + (shift + 1), stop - start)
                key = F.xxhash64(target_len, F.lit(segment), text)
                (probe_keys if length_diff or shift else index_keys).append(key)
    return index_keys + probe_keys


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_first_occurrences(
    docs_df: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct non-blank line's ID (`line`), first position and segment `keys`."""
    text, length = F.col("text"), F.col("length")
    high, low = fingerprint(text)
    keys = F.when(length >= min_length, F.array(*segment_keys(text, length, max_edits)))
    hashed_df = (
        docs_df.select(
            *_DOCUMENT_KEY_COLUMNS, F.posexplode_outer("lines").alias("line_no", "text")
        )
        .filter(~_is_blank(text))
        .withColumn("length", F.length(text))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "line_no",
            high.alias("high"),
            low.alias("low"),
            keys.alias("keys")
        )
    )
    unique_df = first_per_group(
        hashed_df, ["high", "low"], [*_DOCUMENT_KEY_COLUMNS, "line_no"]
    )
    return unique_df.drop("high", "low").withColumn(
        "line", F.monotonically_increasing_id()
    )


def _find_near_duplicates(
    docs_df: DataFrame, unique_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the IDs of distinct lines that are within `max_edits` edits of an earlier line.

    One match is enough, so each line is first compared with the earliest line in each of its
    buckets. This resolves large clusters of near duplicates without an all-pairs comparison.
    """
    members_df = materialize(_bucket_members(unique_df, max_edits))
    texts_df = materialize(
        _texts(docs_df, unique_df.join(members_df, "line", "left_semi"))
    )
    members_df = members_df.join(texts_df.select("line", "place"), "line")
    buckets_df = members_df.groupBy("key").agg(
        F.min_by("line", "place").alias("earliest"), F.count("*").alias("size")
    )
    members_df = materialize(Lookup(buckets_df, "key").join(members_df, "inner"))
    earlier_lookup = Lookup(
        texts_df.selectExpr("line AS earlier", "text AS earlier_text"), "earlier"
    )

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        joined_df = earlier_lookup.join(
            pairs_df.distinct().join(texts_df, "line"), "inner"
        )
        is_match = within_edit_distance(F.col("text"), F.col("earlier_text"), max_edits)
        return (
            joined_df.groupBy("line")
            .agg(F.bool_or(is_match).alias("near"))
            .filter("near")
            .drop("near")
        )

    later_df = members_df.filter(F.col("line") != F.col("earliest"))
    matched_df = materialize(
        verify_pairs(later_df.selectExpr("line", "earliest AS earlier"))
    )
    rebucketed_df = materialize(
        _split_large_buckets(later_df.filter(F.col("size") > 2), texts_df, max_edits)
    )
    earlier_df = rebucketed_df.selectExpr(
        "key", "line AS earlier", "place AS before", "is_indexed AS is_hit"
    )
    pairs_df = _salted_join(
        rebucketed_df.join(matched_df, "line", "left_anti"), earlier_df, "key"
    ).filter(
        (F.col("before") < F.col("place")) & (F.col("is_indexed") | F.col("is_hit"))
    )
    return matched_df.union(verify_pairs(pairs_df.select("line", "earlier")))


def _bucket_members(unique_df: DataFrame, max_edits: int) -> DataFrame:
    """Return `key`, `line` and `is_indexed` for indexed keys shared by multiple lines."""
    probes_df = unique_df.select(
        "line", F.posexplode("keys").alias("number", "key")
    ).select("key", "line", (F.col("number") <= max_edits).alias("is_indexed"))
    index_df = (
        probes_df.filter("is_indexed").groupBy("key").agg(F.min("line").alias("owner"))
    )
    hits_df = _salted_join(probes_df, index_df, "key").filter(
        F.col("line") != F.col("owner")
    )
    pair_members = F.array(
        F.struct("line", "is_indexed"),
        F.struct(F.col("owner").alias("line"), F.lit(True).alias("is_indexed")),
    )
    return hits_df.select("key", F.inline(pair_members)).distinct()


def _texts(docs_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Fetch the ID (`line`), corpus position (`place`) and `text` of the given first occurrences."""
    refs_df = lines_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("line", "line_no")).alias("at")
    )

    def extract_line(ref: Column) -> Column:
        position = F.struct(*_DOCUMENT_KEY_COLUMNS, ref["line_no"].alias("line_no"))
        text = F.col("lines")[ref["line_no"]]
        return F.struct(
            ref["line"].alias("line"), position.alias("place"), text.alias("text")
        )

    source_df = Lookup(refs_df, *_DOCUMENT_KEY_COLUMNS).fetch(
        docs_df.select(*_DOCUMENT_KEY_COLUMNS, "lines")
    )
    return source_df.select(F.inline(F.transform("at", extract_line))).dropDuplicates(
        ["line"]
    )


def _split_large_buckets(
    members_df: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    """Split oversized buckets into sub-buckets without losing any near-duplicate pairs.

    Variants of a line are separated by where they differ from the bucket's pivot, a representative
    line. Templated lines that differ in one field are separated by their characters: with the
    alphabet partitioned into `2k + 1` classes, `k` edits leave some class's subsequence unchanged.
    """
    num_classes = 2 * max_edits + 1

    def hash_char_classes(code_points: Column) -> Column:
        def hash_class(class_id: int) -> Column:
            return F.xxhash64(
                F.lit(class_id),
                F.filter(code_points, lambda cp: cp % num_classes == class_id),
            )

        return F.array(*map(hash_class, range(num_classes)))

    def score_pivot(text: Column) -> Column:
        similarity = F.aggregate(
            "sample",
            F.lit(0.0),
            lambda acc, other: acc + common_prefix_length(text, other),
        )
        return F.struct(similarity, text.alias("text"))

    oversized_df = materialize(
        members_df.filter(F.col("size") > _BUCKET_SPLIT_THRESHOLD).join(
            texts_df["line", "text"], "line"
        )
    )
    pivots_df = (
        oversized_df.filter(F.pmod(F.xxhash64("text"), "size") < _PIVOT_SAMPLE_SIZE)
        .groupBy("key")
        .agg(F.collect_list("text").alias("sample"))
        .select(
            "key",
            F.array_max(F.transform("sample", score_pivot))["text"].alias("pivot"),
        )
    )
    mismatches = mismatch_positions(
        F.col("text"), F.coalesce("pivot", F.lit("")), max_edits
    )
    # A line's mismatch positions in the pivot are usually adjacent, so one bin covers them all.
    mismatch_bins = F.array_distinct(
        F.transform(mismatches, lambda pos: F.floor(pos / (4 * max_edits)))
    )
    code_points = F.transform(F.split("text", ""), F.ascii)
    sub_buckets_df = (
        Lookup(pivots_df, "key")
        .join(oversized_df)
        .withColumn("stretches", mismatch_bins)
        .withColumn("reading", F.explode_outer(let(code_points, hash_char_classes)))
        .withColumn("stretch", F.explode_outer("stretches"))
        .withColumn("key", F.xxhash64("key", "reading", "stretch"))
    )
    dfs = (members_df.filter(F.col("size") <= _BUCKET_SPLIT_THRESHOLD), sub_buckets_df)
    return reduce(
        DataFrame.union, (df.select("key", "line", "place", "is_indexed") for df in dfs)
    )


def _salted_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    left_df, right_df = salt_hot_keys(left_df, right_df, [join_key])
    return left_df.join(right_df, [join_key, SALT]).drop(SALT)


def _rebuild_documents(docs_df: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the line numbers listed in `staying`."""
    lines = F.col("lines")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    docs_df = docs_df.withColumn(
        "staying", F.concat(blank_indices, F.coalesce("staying", F.array()))
    )
    retained_lines = F.transform(
        F.sort_array("staying"), lambda line_no: lines[line_no]
    )
    return unpack_row(
        docs_df,
        text=F.array_join(retained_lines, "\n"),
        n_lines=F.zeroifnull(F.array_size(lines)),
        n_removed=F.zeroifnull(F.array_size(lines) - F.array_size("staying")),
    )
