"""Test the Jaccard similarity join and its helpers against brute-force references."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tidepress.llm.components import connected_components
from tidepress.llm.divide_skip import divide_skip
from tidepress.llm.duckdb_sql import NEAR_DUPLICATE_COMPONENTS
from tidepress.llm.jaccard import JaccardJoin
from tidepress.llm.queries import near_duplicate_components
from tidepress.operators.joins import Lookup
from tidepress.session import BROADCAST_BYTES, ROWS_PER_TASK, create_local_df, settings


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(sets, threshold_pct):
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n)
        for a, b, n in pairs
        if n and 100 * n >= threshold_pct * len(sets[a] | sets[b])
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicate_corpus():
    """Generate dense and sparse clusters, sliding windows, texts with a shared prefix, and edge cases."""
    texts = [perturb_words(generate_text(1, 120), n, n % 6) for n in range(70)]
    texts += [perturb_words(generate_text(2, 100), n, 2 + n % 2) for n in range(50)]
    texts += [
        " ".join(generate_text(3, 400).split()[8 * n : 8 * n + 80]) for n in range(30)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + n, n % 25)}" for n in range(50)
    ]
    texts += [generate_text(200 + n, n) for n in range(30)]
    texts += [
        "A b",
        "a  B\n",
        "a b c d e f g",
        "a b c d e f g h",
        "a " * 9,
        "a " * 5,
        "É",
        "é",
    ]
    return texts + EDGE_CASE_TEXTS * 2


def test_near_duplicate_components_matches_reference_sql(spark, sample_dir):
    components_df = near_duplicate_components(spark, sample_dir)
    assert_matches_sql(components_df, sample_dir, NEAR_DUPLICATE_COMPONENTS)


@pytest.mark.parametrize(
    ("width", "percent", "piece_texts"), [(5, 75, 8), (2, 90, 500)]
)
def test_components_and_links_match_brute_force(spark, width, percent, piece_texts):
    texts = generate_near_duplicate_corpus()
    shingle_sets = [shingles(text, width) for text in texts]
    edges = reference_similar_pairs(shingle_sets, percent)
    component_ids = reference_components(range(len(texts)), edges)
    with settings(spark, {BROADCAST_BYTES: "-1"} if piece_texts == 8 else {}):
        join = JaccardJoin(documents(spark, texts), width, percent, piece_texts)
        assert_same_rows(
            rows(join.components()),
            [(n, len(shingle_sets[n]), component_ids[n]) for n in component_ids],
        )
    canonical_ids = {
        n: texts.index(text) for n, text in enumerate(texts) if shingle_sets[n]
    }
    assert dict(rows(join.membership())) == canonical_ids
    canonical_edges = [
        (a, b, n)
        for a, b, n in edges
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert_same_rows(rows(join.links()), canonical_edges)


def test_relayed_postings_produce_same_components(spark, monkeypatch):
    monkeypatch.setattr("tidepress.llm.shingles._MOST_TARGETS", 3)
    shingle_sets = [shingles(text, 5) for text in generate_near_duplicate_corpus() * 2]
    expected = reference_components(
        range(len(shingle_sets)), reference_similar_pairs(shingle_sets, 75)
    )
    components_df = JaccardJoin(
        documents(spark, generate_near_duplicate_corpus() * 2)
    ).components()
    assert dict(rows(components_df["doc_id", "component_id"])) == expected


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 50)
    expected = [
        (1, long_text),
        (2, short_text),
        (2, generate_text(3, 9)),
        (None, "alone"),
        (4, None),
        (4, None),
    ]
    expected.append((5, long_text[:1000] + generate_text(4, 5000)))
    duplicates = [
        (9, perturb_words(long_text, 0, 100)),
        (2, short_text),
        (None, short_text.upper()),
        (None, "alone"),
    ]
    deduped_df = JaccardJoin(
        with_conflicting_columns(documents(spark, duplicates + expected))
    ).deduplicated()
    assert_same_rows(rows(deduped_df["doc_id", "text"]), expected)
    assert_conflicting_columns_preserved(deduped_df)


def test_fetches_duplicated_text_only_once(spark, monkeypatch):
    fetched_dfs, original_fetch = [], Lookup.fetch
    monkeypatch.setattr(
        Lookup,
        "fetch",
        lambda *args: fetched_dfs.append(original_fetch(*args)) or fetched_dfs[-1],
    )
    texts = [generate_text(1, 100)] * 300 + [perturb_words(generate_text(1, 100), 0, 1)]
    with settings(spark, {BROADCAST_BYTES: "-1"}):
        components_df = JaccardJoin(documents(spark, texts)).components()
    assert (
        set(rows(components_df.select("component_id"))) == {(0,)}
        and fetched_dfs[0].count() == 2
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    actual = rows(JaccardJoin(documents(spark, texts)).components())
    assert sorted(actual) == [(n, 0, n) for n in range(len(texts))]


def test_divide_skip_matches_brute_force():
    for seed in range(500):
        rng = random.Random(seed)
        posting_lists = [
            sorted(rng.sample(range(40), rng.randint(1, 40))) for _ in range(seed % 15)
        ]
        weighted_lists = [
            (postings, rng.randint(1, 1 + seed % 7))
            for postings in sorted(posting_lists, key=len)
        ]
        candidates, threshold = sorted(
            rng.sample(range(40), rng.randrange(41))
        ), rng.randint(1, 25)
        weights = {
            n: sum(weight for postings, weight in weighted_lists if n in postings)
            for n in candidates
        }
        expected = [
            (n, weight)
            for n, weight in weights.items()
            if weight >= threshold + n // 10
        ]
        assert (
            list(divide_skip(weighted_lists, candidates, lambda n: threshold + n // 10))
            == expected
        )


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(999, n) for n in range(400, 700)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    with settings(spark, {ROWS_PER_TASK: "120"}):
        actual = rows(
            connected_components(create_local_df(spark, "a bigint, b bigint", edges))
        )
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    expected = reference_components(nodes, edges)
    assert reference_components(nodes, actual) == expected
    assert len({component for _, component in actual}) == len(set(expected.values()))
