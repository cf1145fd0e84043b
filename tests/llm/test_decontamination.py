"""Test decontamination on injected benchmark items, and its latent model against dense linear algebra."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, read_table_rows
from tidepress.llm import decontamination, latent
from tidepress.llm.decontamination import DecontaminationConfig, lcs_length, find_leaks
from tidepress.llm.queries import benchmark_leaks
from tidepress.session import create_local_df


def make_benchmark_df(spark, items, schema="item_id bigint, text string"):
    return create_local_df(spark, schema, items)


def find_leaked_pairs(docs_df, benchmark_df, config=DecontaminationConfig()):
    leaks_df = find_leaks(docs_df, benchmark_df, config)
    return set(rows(leaks_df.select("doc_id", F.explode("leaks.item_id"))))


def test_benchmark_leaks_matches_substring_search(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    docs = read_table_rows(sample_dir, "documents")
    expected = sorted(
        (doc[0], item_id) for doc in docs for item_id, item in items if item in doc[1]
    )
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert expected and sorted(rows(leaks_df["doc_id", "item_id"])) == expected


@pytest.mark.parametrize(
    "settings", [DecontaminationConfig(), DecontaminationConfig(block_bytes=30_000)]
)
def test_detects_paraphrased_items_without_false_positives(spark, settings):
    items = [generate_text(n, 15 + n % 45) for n in range(200)]
    paraphrases = [
        perturb_words(item, n, len(item.split()) // 5) for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(2000 + n, n % 70)} {text.upper()}, {generate_text(3000 + n, 40)}"
        for n, text in enumerate(paraphrases)
    ]
    texts += [
        " ".join(sorted(item.split())) for item in items if len(item.split()) > 30
    ]
    texts += [generate_text(1000 + n, 200) for n in range(200)]
    pairs = find_leaked_pairs(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items)), settings
    )
    assert pairs <= {(n, n) for n in range(200)} and len(pairs) >= 0.98 * 200


def test_detects_item_with_all_rare_words_replaced(spark):
    common_words = generate_text("common", 60).split()
    word_samples = [random.Random(n).sample(common_words, 14) for n in range(20)]

    def insert_rare_words(words, prefix):
        return " ".join(
            f"{words[i]} {words[i + 1]} {prefix}x{i}" for i in range(0, 14, 2)
        )

    items = [
        insert_rare_words(words, f"old{n}") for n, words in enumerate(word_samples)
    ]
    texts = [
        insert_rare_words(words, f"new{n}") for n, words in enumerate(word_samples)
    ]
    docs_df = documents(spark, texts + [" ".join(common_words)] * 200)
    assert find_leaked_pairs(docs_df, make_benchmark_df(spark, enumerate(items))) == {
        (n, n) for n in range(20)
    }


def test_compares_only_latent_search_candidates(spark, monkeypatch):
    items = [generate_text(n, 30) for n in range(4)]
    original_build_index = decontamination._build_index

    def build_index_negating_odd_ids(*args):
        index = original_build_index(*args)
        signs = np.float32([(-1) ** item_id for item_id, _, _ in index.passages])
        return index._replace(targets=index.targets * signs)

    monkeypatch.setattr(decontamination, "_build_index", build_index_negating_odd_ids)
    assert find_leaked_pairs(
        documents(spark, items), make_benchmark_df(spark, enumerate(items))
    ) == {(0, 0), (2, 2)}


def test_detects_item_interleaved_with_unrelated_words(spark):
    items = [generate_text(n, 20 + n) for n in range(40)]
    prefixes = [item.split()[: 14 + n * 2 // 3] for n, item in enumerate(items)]
    texts = [
        " ".join(f"{word} {generate_text(word, 2)}" for word in words)
        for words in prefixes
    ]
    pairs = find_leaked_pairs(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert pairs == {(n, n) for n in range(40)}


def test_leaks_match_brute_force_region_comparison(spark):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def sample_letters(size):
        return "".join(rng.choices(letters, [1 / n for n in range(1, 27)], k=size))

    items = [sample_letters(n) for n in range(2, 65, 2)]
    texts = [sample_letters(3 * n) for n in range(100)]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        for offset in range(0, len(text), len(item)):
            start = max(offset - len(item), 0)
            stop = offset + 2 * len(item) + 16
            lcs_ratio = lcs_length(item, text[start:stop]) / len(item)
            has_answer = item[-3:] in text[start : stop + len(item[-3:])]
            is_similar = lcs_ratio >= (0.5 if has_answer else 0.65)
            if is_similar and (len(item) >= 8 or item in text[start:stop]):
                expected[doc_id, item_id] = max(
                    expected.get((doc_id, item_id), ()), (lcs_ratio, has_answer)
                )
    docs_df = documents(spark, map(" ".join, texts))
    leaks = find_leaks(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    leaks = rows(leaks.select("doc_id", F.inline("leaks")))
    assert expected and {row[:2]: row[3:] for row in leaks} == expected
    assert all(0 <= row[2] <= 1 for row in leaks)


@pytest.mark.parametrize(("size", "is_leak"), [(60, True), (42, True), (41, False)])
def test_excerpt_detection_is_independent_of_offset_in_long_item(spark, size, is_leak):
    words = [f"word{n}" for n in range(128)]
    texts = [
        " ".join(["other"] * start + words[start : start + size])
        for start in range(128 - size)
    ]
    pairs = find_leaked_pairs(
        documents(spark, texts), make_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert pairs == {(n, 7) for n in range(len(texts)) if is_leak}


def test_multi_pass_leaks_match_single_pass(spark, any_size):
    items = [(n % 10, generate_text(n, 30)) for n in range(12)]
    texts = [text for _, text in items] * 2 + [
        " ".join(text for _, text in items),
        None,
        "clean",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "tags", F.expr("map(1, 2)")
    )
    single_pass_df, multi_pass_df = (
        find_leaks(
            docs_df,
            make_benchmark_df(spark, items),
            DecontaminationConfig(block_bytes=1_200, pass_bytes=max_bytes),
        )
        for max_bytes in (1 << 30, 1)
    )
    assert "Join" in get_physical_plan(
        multi_pass_df
    ) and "Join" not in get_physical_plan(single_pass_df)
    assert multi_pass_df.dtypes == single_pass_df.dtypes
    expected = [[item_id] for item_id, _ in items] * 2 + [list(range(10)), [], []]
    for leaks_df in (single_pass_df, multi_pass_df):
        assert sorted(rows(leaks_df["doc_id", "leaks.item_id"])) == list(
            enumerate(expected)
        )
    assert_conflicting_columns_preserved(multi_pass_df)


def test_loose_paraphrase_requires_matching_answer(spark):
    words = generate_text(1, 40).split()
    paraphrase = " ".join(words[:22] + generate_text(2, 18).split())
    benchmark_df = make_benchmark_df(
        spark,
        [(7, " ".join(words), "Forty-two")],
        "item_id bigint, text string, answer string",
    )
    docs_df = documents(spark, [f"{paraphrase} forty two", f"{paraphrase} forty three"])
    assert find_leaked_pairs(docs_df, benchmark_df) == {(0, 7)}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 2000)
    items = [
        (1, item),
        (1, item),
        (None, generate_text(3, 20)),
        (2, None),
        (3, "?!"),
        (4, long_item),
    ]
    items.append((5, "quorum of seven zebras"))
    records = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, item),
        *[(1, f"{generate_text(4, 150_000)} {item}")] * 2,
        (2, generate_text(3, 20)),
        (3, " ".join(long_item.split()[900:1050])),
        (4, "A quorum of seven zebras."),
        (5, "A quorum of about seven zebras."),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, records)),
        make_benchmark_df(spark, items),
    )
    pairs = rows(leaks_df.select("doc_id", F.explode("leaks.item_id")))
    assert (
        set(pairs) == {(None, 1), (1, 1), (2, None), (3, 4), (4, 5)} and len(pairs) == 6
    )
    assert_conflicting_columns_preserved(leaks_df)


def test_handles_empty_inputs(spark):
    assert (
        find_leaked_pairs(
            documents(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 20))])
        )
        == set()
    )
    assert rows(find_leaks(documents(spark, ["a"]), make_benchmark_df(spark, []))) == [
        (0, "a", [])
    ]


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(text) + 1)
        for pattern_token in pattern:
            prev_row, row = row, [0]
            for j, text_token in enumerate(text):
                row.append(
                    prev_row[j] + 1
                    if pattern_token == text_token
                    else max(row[j], prev_row[j + 1])
                )
        assert lcs_length(pattern, text) == row[-1]


def test_idf_and_singular_vectors_match_dense_reference(spark, any_size):
    rng = random.Random(0)
    topics = [generate_text(n, 30).split() for n in range(6)]
    texts = [" ".join(rng.choices(topics[n % 6], k=20 + n)) for n in range(120)]
    docs_df = documents(spark, texts).withColumn("weight", F.lit(1.0))
    idf, num_docs = latent.compute_idf(docs_df)
    hashes, bounds = latent.tokenize_and_hash(pa.array(texts))
    doc_freq = sum(texts[0].split()[0] in text.split() for text in texts)
    assert idf[latent.to_term_ids(hashes)[0]] == pytest.approx(
        1 + np.log(121 / (1 + doc_freq))
    )

    passage_ids, term_ids, values = latent.compute_tfidf(
        hashes, latent.split_passages(bounds)[1], idf
    )
    term_to_column = np.zeros(len(idf), np.int32)
    term_to_column[np.unique(term_ids)] = np.arange(len(np.unique(term_ids))) + 1
    dense = np.zeros((passage_ids.max() + 1, term_to_column.max() + 1))
    dense[passage_ids, term_to_column[term_ids]] = values
    vectors = latent.fit_latent_space(
        docs_df, latent.TermWeights(idf, term_to_column), rank=6, seed=0
    )
    assert num_docs == 120
    assert np.abs(np.linalg.svd(dense)[2][:6] @ vectors) == pytest.approx(
        np.eye(6), abs=0.01
    )
