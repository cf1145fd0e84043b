"""Test line deduplication and banded edit distance against full Levenshtein distance."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows, read_table_rows
from tidepress.llm.edit_distance import mismatch_positions, within_edit_distance
from tidepress.llm.lines import dedup_lines, segment_keys
from tidepress.llm.queries import deduplicated_lines
from tidepress.session import create_local_df


def apply_random_edits(rng, text, num_edits, alphabet="abé🙂 "):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def levenshtein_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_dedup_lines(texts, max_edits, min_length):
    def is_duplicate(line, other):
        is_candidate = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return (
            line == other
            or is_candidate
            and levenshtein_distance(line, other) <= max_edits
        )

    seen, result = set(), []
    for text in texts:
        output_lines = []
        for line in (text or "").split("\n"):
            if not line.strip(" \t\r"):
                output_lines.append(line)
                continue
            if not any(is_duplicate(line, other) for other in seen):
                output_lines.append(line)
            seen.add(line)
        result.append(text and "\n".join(output_lines))
    return result


def make_similar_pairs_df(spark, edit_threshold, min_length=0):
    rng = random.Random(edit_threshold)
    bases = ["".join(rng.choices("ab", k=min_length + n % 90)) for n in range(4000)]
    pairs = [
        (base, apply_random_edits(rng, base, rng.randrange(2 * edit_threshold + 4)))
        for base in bases
    ]
    return create_local_df(spark, "a string, b string", pairs).repartition(4)


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    is_within_distance = within_edit_distance(F.col("a"), F.col("b"), edits)
    actual = rows(
        make_similar_pairs_df(spark, edits).select(
            is_within_distance, F.levenshtein("a", "b") <= edits
        )
    )
    assert set(actual) == {(True, True), (False, False)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_probe_keys_overlap_index_keys_of_shorter_similar_line(spark, edits):
    pairs_df = make_similar_pairs_df(spark, edits, 2 * edits + 1).filter(
        F.levenshtein("a", "b") <= edits
    )
    pairs_df = pairs_df.union(pairs_df["b", "a"]).filter("length(a) >= length(b)")
    probe_keys, index_keys = (
        segment_keys(F.col(column), F.length(column), edits) for column in "ab"
    )
    has_shared_key = F.arrays_overlap(
        F.array(*probe_keys), F.array(*index_keys[: edits + 1])
    )
    assert set(rows(pairs_df.select(has_shared_key))) == {(True,)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_lines_share_mismatch_position_for_any_pivot(spark, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choices("ab", k=n % 30)) for n in range(1500)]
    triples = [
        (base, apply_random_edits(rng, base, edits), apply_random_edits(rng, base, 3))
        for base in bases
    ]
    positions = (
        mismatch_positions(F.col(column), F.col("pivot"), edits) for column in "ab"
    )
    df = create_local_df(
        spark, "a string, b string, pivot string", triples
    ).repartition(4)
    assert set(rows(df.select(F.arrays_overlap(*positions)))) == {(True,)}


@pytest.mark.parametrize(("edits", "size"), [(0, None), (1, None), (2, "as_if_large")])
def test_dedup_lines_matches_brute_force(spark, request, edits, size):
    if size:
        request.getfixturevalue(size)
    rng = random.Random(edits)
    bases = [generate_text(n, 1 + n % 5) for n in range(10)] + [
        "a fixed beginning of a log line: "
    ] * 4
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(7)) for _ in range(330)
    ]
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, 330, 6)
    ] + EDGE_CASE_TEXTS * 2
    actual = sorted(
        rows(dedup_lines(documents(spark, texts), edits, 8)["doc_id", "text"])
    )
    assert actual == list(enumerate(reference_dedup_lines(texts, edits, 8)))


def test_handles_edge_case_ids_long_lines_and_extra_columns(spark):
    long_line = generate_text(1, 30_000)
    short_line = generate_text(2, 9)
    records = [
        *[(5, f"{short_line}\n\n{long_line}")] * 2,
        (None, f"X{long_line}Y\nnew"),
        (7, f"{short_line}!"),
        (7, f"XY{long_line}Z"),
        (8, None),
    ]
    deduped_df = dedup_lines(with_conflicting_columns(documents(spark, records)))
    expected = [
        *[(*records[0], 3, 0)] * 2,
        (None, "new", 2, 1),
        (7, "", 1, 1),
        (*records[4], 1, 0),
    ]
    actual = rows(deduped_df["doc_id", "text", "n_lines", "n_removed"])
    assert_same_rows(actual, [*expected, (8, None, 0, 0)])
    assert_conflicting_columns_preserved(deduped_df)
    assert not re.search("Python|Arrow", get_physical_plan(deduped_df))


def test_handles_empty_input(spark):
    assert rows(dedup_lines(documents(spark, []))) == []


def test_query_removes_duplicates_and_retains_most_distinct_lines(spark, sample_dir):
    input_lines = {
        line
        for row in read_table_rows(sample_dir, "documents")
        for line in row[1].split("\n")
    }
    texts = [row[1] for row in rows(deduplicated_lines(spark, sample_dir))]
    output_lines = [line for text in texts if text for line in text.split("\n")]
    assert (
        len(output_lines) == len(set(output_lines)) >= 0.98 * len(input_lines)
        and set(output_lines) <= input_lines
    )
