"""Tests for word statistics against SQL or Python references, and for the PDF ingestion jobs."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.samples import make_pdf
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    fetch_sql_rows,
    write_files,
)
from tidepress.plans.corpus import duckdb_sql as sql
from tidepress.plans.corpus import jobs, queries, topics
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.tfidf import fit_tfidf
from tidepress.session import create_local_df
from tidepress.sources.tables import read_table

EXPECTED = {
    queries.corpus_stats: sql.CORPUS_STATS,
    queries.split_words: sql.SPLIT_WORDS,
    queries.doc_lengths: sql.DOC_LENGTHS,
    queries.doc_length_histogram: sql.DOC_LENGTH_HISTOGRAM,
    queries.doc_length_density: sql.DOC_LENGTH_DENSITY,
    queries.doc_length_summary: sql.DOC_LENGTH_SUMMARY,
    queries.doc_length_outline: sql.DOC_LENGTH_OUTLINE,
    queries.word_length_histogram: sql.WORD_LENGTH_HISTOGRAM,
    queries.top_raw_words: sql.TOP_RAW_WORDS,
    queries.top_word_share: sql.TOP_WORD_SHARE,
    queries.lemmatize_vocabulary: sql.LEMMATIZED_VOCABULARY,
    queries.clean_tokens: sql.CLEAN_TOKENS,
    queries.topic_tokens: sql.TOPIC_TOKENS,
    queries.top_clean_words: sql.TOP_CLEAN_WORDS,
    queries.word_collocations: sql.WORD_COLLOCATIONS,
    queries.word_cloud_weights: sql.WORD_CLOUD_WEIGHTS,
    queries.build_dictionary: sql.DICTIONARY,
    queries.bag_of_words: sql.BAG_OF_WORDS,
    queries.tfidf: sql.TFIDF,
}


def documents(spark, *texts):
    return create_local_df(spark, "doc_id int, text string", enumerate(texts))


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


@pytest.mark.parametrize("query", [queries.clean_tokens, queries.word_cloud_weights])
def test_large_input_code_paths_match_sql(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXPECTED[query])


@pytest.mark.parametrize(
    "query",
    [
        queries.corpus_stats,
        queries.doc_length_histogram,
        queries.doc_length_summary,
        queries.bag_of_words,
        queries.tfidf,
    ],
)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED[query])


def test_tokenizes_and_lemmatizes_sentence(spark, odd_dir):
    lexicon = Lexicon.read(spark, odd_dir)
    sentence_df = documents(
        spark, "The Voters, (votes) e-mail 2025 “poll” café ox oxen axes ares"
    )
    assert rows(lexicon.tokens(sentence_df)) == [
        (0, "voter vote café ox ox axis are".split())
    ]
    topic_tokens_df = topics.topic_tokens(sentence_df, lexicon)
    assert rows(topic_tokens_df) == [(0, "voter vote café ox axis are".split())]


def test_dictionary_bounds_are_inclusive_and_size_limit_keeps_most_frequent_terms(
    spark,
):
    doc_freqs = {"two": 2, "three": 3, "tie": 3, "five": 5, "six": 6}
    records = [
        ([term for term, n in doc_freqs.items() if doc < n] * 2,) for doc in range(10)
    ]
    tokens_df = create_local_df(spark, "tokens array<string>", records)
    expected = [(0, "five", 5), (1, "three", 3), (2, "tie", 3)]
    assert rows(topics.build_dictionary(tokens_df, n_documents=10)) == expected
    assert (
        rows(topics.build_dictionary(tokens_df, n_documents=10, size=2)) == expected[:2]
    )


def test_tfidf_applies_fitted_weights_to_new_documents(spark):
    model, _ = fit_tfidf(
        documents(spark, "aa aa bb", "aa"), create_local_df(spark, "word string")
    )
    first, second = rows(
        model.vectors(documents(spark, "BB, aa cc aa", None)).orderBy("doc_id")
    )
    assert first == (0, [0, 1], pytest.approx([0.818180, 0.574962], abs=1e-6))
    assert second == (1, [], [])


def test_approx_frequent_words_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(fetch_sql_rows(data_dir, sql.RAW_WORD_COUNTS))
    total = sum(exact_counts.values())
    estimates = dict(rows(queries.approx_frequent_words(spark, data_dir)))
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[word]) <= 0.0005 * total <= exact_counts[word]
        )


def test_read_pdfs_matches_reference(spark, data_dir):
    expected = [
        (path, bool(pages), pages and len(pages), pages and "".join(pages), bool(pages))
        for path, pages in plain.read_pdf_pages(data_dir).items()
    ]
    actual = rows(jobs.read_pdfs(read_table(spark, data_dir, "submission_files")))
    assert_same_rows([(*row[:4], row[4] is None) for row in actual], expected)


def test_profile_folder_returns_summary_and_writes_tables(spark, db, odd_dir, tmp_path):
    uploads = {
        "a b.pdf": make_pdf("The votes,\nthe vo", "te"),
        "blank.pdf": make_pdf(""),
        "empty.pdf": b"",
        "upper.PDF": make_pdf("skipped"),
        "folder/nested.pdf": make_pdf("skipped"),
    }
    input_dir = write_files(tmp_path / "uploads", uploads)
    totals = {
        "documents": 2,
        "characters": 20,
        "words": 4,
        "mean_words": 2,
        "clean_tokens": 2,
    }
    expected = [
        *(("totals", metric, float(value)) for metric, value in totals.items()),
        *(("raw_words", word, 1.0) for word in ("The", "votes,", "the", "vote")),
        ("clean_words", "vote", 2.0),
    ]
    assert_same_rows(
        rows(jobs.profile_folder(db, input_dir, Lexicon.read(spark, odd_dir))), expected
    )
    assert rows(db.read("unreadable_files").select("file_path")) == [("empty.pdf",)]
    row_counts = {
        "doc_length_histogram": 30,
        "word_length_histogram": 20,
        "doc_length_density": 200,
    }
    assert {table: db.read(table).count() for table in row_counts} == row_counts


def test_extract_folder_limits_arrow_batches_to_about_one_megabyte(spark, db, tmp_path):
    @F.arrow_udf("bigint")
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents))

    def extract(files_df):
        sized_df = files_df.withColumn("size", get_batch_bytes("content"))
        return sized_df.selectExpr(
            "file_path", "true AS readable", "'' AS error", "size"
        )

    # Synthetic test files containing only zero bytes.
    num_files = 20 * spark.sparkContext.defaultParallelism
    input_dir = write_files(
        tmp_path / "in", {f"{n}.pdf": bytes(100_000) for n in range(num_files)}
    )
    batch_sizes = [
        size for *_, size in rows(jobs.extract_folder(db, input_dir, extract))
    ]
    assert len(batch_sizes) == num_files and max(batch_sizes) < 1_200_000
