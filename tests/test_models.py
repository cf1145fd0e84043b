"""Test that topic and cluster models recover synthetic themes and fit as well as NumPy baselines."""

from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tests import plain
from tests.samples import START, make_pdf, generate_topic_texts
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    rows,
    fetch_sql_rows,
    read_table_rows,
    write_files,
    write_table,
)
from tidepress.plans.corpus import duckdb_sql as sql
from tidepress.plans.corpus import jobs, queries
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.topics import TopicModel
from tidepress.session import create_local_df
from tidepress.sources.tables import read_table

TRAINING = generate_topic_texts(per_theme=20, seed=0)
HELD_OUT = generate_topic_texts(per_theme=4, seed=1)


def write_corpus(corpus_dir, texts, uploads=()):
    write_table(corpus_dir, "submission_texts", enumerate(texts))
    files = [(f"{i}.pdf", START, make_pdf(text)) for i, text in enumerate(uploads)]
    write_table(corpus_dir, "submission_files", files)
    write_table(corpus_dir, "stop_words", [("the",)])
    write_table(corpus_dir, "noun_lexicon", [])
    return str(corpus_dir)


@pytest.fixture(scope="module")
def themed_dir(spark, tmp_path_factory):
    texts = [text for _, text in TRAINING] + [None, "the"]
    uploads = [text for _, text in HELD_OUT] + ["unheard of", HELD_OUT[0][1]]
    return write_corpus(tmp_path_factory.mktemp("themed"), texts, uploads)


@pytest.fixture(scope="module")
def sample_vectors(sample_dir):
    doc_ids = sorted(
        doc_id for doc_id, _ in read_table_rows(sample_dir, "submission_texts")
    )
    return plain.to_dense_matrix(fetch_sql_rows(sample_dir, sql.TFIDF), doc_ids)[0]


def cluster_purity(labeled_docs, predicted_labels):
    """Return the fraction of documents whose theme is the most common one in their cluster."""
    theme_counts = defaultdict(Counter)
    for (theme, _), label in zip(labeled_docs, predicted_labels):
        theme_counts[label][theme] += 1
    return sum(max(counts.values()) for counts in theme_counts.values()) / len(
        labeled_docs
    )


def test_topic_model_likelihood_is_close_to_converged_reference(spark, sample_dir):
    bag_of_words = fetch_sql_rows(sample_dir, sql.BAG_OF_WORDS)
    counts, _ = plain.to_dense_matrix(
        bag_of_words, sorted({doc_id for doc_id, _, _ in bag_of_words})
    )
    topics, terms = plain.to_dense_matrix(
        rows(queries.fit_topics(spark, sample_dir)), [1, 2, 3, 4, 5]
    )
    assert terms == sorted(
        term for _, term, _ in fetch_sql_rows(sample_dir, sql.DICTIONARY)
    )
    assert (topics > 0).all() and topics.sum(axis=1) == pytest.approx(1)
    converged_gain = plain.likelihood_gain(
        counts, np.random.default_rng(0).random(topics.shape), True
    )
    assert plain.likelihood_gain(counts, topics) > 0.95 * converged_gain


def test_topic_distribution_has_one_main_topic_and_is_uniform_for_empty_docs(
    spark, themed_dir
):
    doc_topics = sorted(rows(queries.document_topic_mix(spark, themed_dir)))
    topic_probs, is_main = (
        np.array([row[i] for row in doc_topics]).reshape(-1, 5) for i in (2, 3)
    )
    assert len(topic_probs) == len(TRAINING) + 2 and topic_probs.sum(
        axis=1
    ) == pytest.approx(1)
    assert (is_main == np.eye(5)[topic_probs.argmax(axis=1)]).all()
    assert (topic_probs[-2:] == 0.2).all()
    assert cluster_purity(TRAINING, topic_probs.argmax(axis=1)) == 1


def test_saved_topic_model_classifies_held_out_documents(spark, db, tmp_path):
    files = {f"{i}.pdf": make_pdf(text) for i, (_, text) in enumerate(TRAINING)}
    lexicon = Lexicon.basic_english(spark)
    report = sorted(
        rows(jobs.fit_folder_topics(db, write_files(tmp_path / "in", files), lexicon))
    )
    for topic in range(5):
        _, ranks, terms, weights, summaries = zip(*report[10 * topic : 10 * topic + 10])
        assert ranks == tuple(range(1, 11)) and list(weights) == sorted(
            weights, reverse=True
        )
        assert set(summaries) == {", ".join(terms)}

    model = TopicModel.load(db)
    assert_same_rows(rows(model.top_terms()), report)
    held_out_df = create_local_df(
        spark, "doc_id int, text string", enumerate(text for _, text in HELD_OUT)
    )
    doc_topics_df = model.mix(model.encode(held_out_df, lexicon))
    assert (
        cluster_purity(
            HELD_OUT, [row[1] for row in sorted(rows(doc_topics_df.filter("is_main")))]
        )
        == 1
    )


def test_each_topic_has_ten_terms_from_a_distinct_theme(spark, themed_dir):
    actual = sorted(rows(queries.topic_terms(spark, themed_dir)))
    assert [row[:2] for row in actual] == [
        (t, rank) for t in range(1, 6) for rank in range(1, 11)
    ]
    assert len({(topic, term[0]) for topic, _, term, *_ in actual}) == 5
    assert len({term[0] for _, _, term, *_ in actual}) == 5


def test_coherence_matches_reference_and_five_topics_recover_all_themes(
    spark, themed_dir
):
    actual = sorted(rows(queries.choose_topic_count(spark, themed_dir)))
    assert [row[:2] for row in actual] == [
        (k, t) for k in range(2, 9) for t in range(1, k + 1)
    ]
    doc_terms = [set(text.split()) for _, text in TRAINING]
    doc_counts_by_k = Counter()

    def count_docs_containing(*terms):
        return sum(words.issuperset(terms) for words in doc_terms)

    for k, _, terms, coherence, n_docs in actual:
        ratios = [
            (count_docs_containing(a, b) + 1) / count_docs_containing(a)
            for a, b in combinations(terms, 2)
        ]
        assert len(terms) == 10 and coherence == pytest.approx(np.log(ratios).mean())
        doc_counts_by_k[k] += n_docs
    assert set(doc_counts_by_k.values()) == {len(TRAINING)}
    theme_prefixes = [
        "".join({term[0] for term in row[2]}) for row in actual if row[0] == 5
    ]
    assert sorted(theme_prefixes) == list("vwxyz")


def test_pipeline_resumes_after_failure_and_reports_every_file(
    spark, db, tmp_path, monkeypatch
):
    files = {f"{i}.pdf": make_pdf(text) for i, (_, text) in enumerate(TRAINING)}
    edge_cases = {
        "_draft.pdf": make_pdf("the"),
        ".x.pdf": make_pdf(""),
        "Re: inquiry.pdf": b"?",
        "e.pdf": b"",
    }
    input_dir = write_files(
        tmp_path / "in", files | edge_cases | {"old/0.pdf": files["0.pdf"]}
    )
    lexicon = Lexicon.basic_english(spark)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(jobs, "cluster_documents", Mock(side_effect=SimulatedJobFailure))
        jobs.folder_to_themes(db, input_dir, lexicon)
    for completed_step in ("extract_folder", "profile_documents", "learn_topics"):
        monkeypatch.setattr(jobs, completed_step, Mock(side_effect=SimulatedJobFailure))

    report = {
        path: rest
        for path, *rest in rows(jobs.folder_to_themes(db, input_dir, lexicon))
    }
    assert report.keys() == (files | edge_cases).keys()
    assert report["e.pdf"] == report["Re: inquiry.pdf"] == [False, *[None] * 7]
    assert report["_draft.pdf"][:7] == [True, 1, 0, 0, 0, 1, 0.2]
    for path, (_, text) in zip(files, TRAINING):
        terms = [word for word in text.split() if word != "the"]
        assert report[path][1:3] == [len(text.split()), len(terms)]
        assert report[path][4] == len(set(terms)) and 0.2 <= report[path][6] <= 1
    for label_index in (5, 7):
        assert (
            cluster_purity(TRAINING, [report[path][label_index] for path in files]) == 1
        )
    output_tables = "word_cloud_weights topic_terms cluster_terms doc_length_outline unreadable_files"
    assert all(db.read(table).count() for table in output_tables.split())


def test_cluster_report_contains_sizes_and_mean_weights(spark, db, tmp_path):
    files = {"a.pdf": "aa bb", "b.pdf": "aa bb", "c.pdf": "cc", "d.pdf": "cc cc dd"}
    input_dir = write_files(
        tmp_path / "in", {name: make_pdf(text) for name, text in files.items()}
    )
    report = rows(
        jobs.fit_folder_clusters(
            db, input_dir, create_local_df(spark, "word string"), k=2
        )
    )
    cc = 2 * (1 + np.log(5 / 3))
    dd = 1 + np.log(5 / 2)
    expected = {"aa": 0.5**0.5, "bb": 0.5**0.5}
    expected |= {"cc": (1 + cc / np.hypot(cc, dd)) / 2, "dd": dd / np.hypot(cc, dd) / 2}
    assert {
        term: weight for _, _, term, weight, _ in report if weight
    } == pytest.approx(expected)
    assert sum({row[0]: row[4] for row in report}.values()) == len(files)


def test_describe_lengths_writes_doc_length_outline_table(spark, db, themed_dir):
    jobs.describe_lengths(db, read_table(spark, themed_dir, "submission_texts"))
    expected = fetch_sql_rows(themed_dir, sql.DOC_LENGTH_OUTLINE)
    assert expected
    assert_same_rows(rows(db.read("doc_length_outline")), expected)


def test_clusters_converge_with_cost_close_to_reference_kmeans(
    spark, sample_dir, sample_vectors
):
    _, labels = np.array(sorted(rows(queries.cluster_documents(spark, sample_dir)))).T
    distances = plain.squared_distances(
        sample_vectors, plain.cluster_means(sample_vectors, labels)
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() <= 1.05 * plain.best_kmeans_cost(
        sample_vectors, 5
    )


def test_cost_curve_is_close_to_reference_kmeans(spark, sample_dir, sample_vectors):
    curve = sorted(rows(queries.choose_cluster_count(spark, sample_dir)))
    assert [k for k, _, _ in curve] == list(range(1, 9))
    assert curve[0][1] == pytest.approx(
        sample_vectors.var(axis=0).sum() * len(sample_vectors)
    )
    for k, cost, sizes in curve:
        assert cost <= 1.05 * plain.best_kmeans_cost(sample_vectors, k)
        assert len(sizes) <= k and sum(sizes) == len(sample_vectors)
        assert sizes == sorted(sizes, reverse=True)


def test_held_out_files_are_assigned_to_clusters_by_theme(spark, themed_dir):
    assignments = {
        path: rest
        for path, *rest in rows(queries.assign_new_submissions(spark, themed_dir))
    }
    *held_out, out_of_vocab, duplicate = (
        assignments[f"{i}.pdf"] for i in range(len(HELD_OUT) + 2)
    )
    assert cluster_purity(HELD_OUT, [cluster for _, cluster, _ in held_out]) == 1
    assert out_of_vocab[0] == 0 and duplicate == held_out[0]
    assert all(0 <= distance <= 2**0.5 for _, _, distance in assignments.values())


def test_topics_and_clusters_agree_on_synthetic_themes(spark, themed_dir):
    cells = rows(queries.compare_topics_and_clusters(spark, themed_dir))
    contingency_table, _ = plain.to_dense_matrix(cells, [1, 2, 3, 4, 5])
    assert len(cells) == 25 and contingency_table.sum() == len(TRAINING) + 2
    assert contingency_table.max(axis=0).sum() >= len(TRAINING)


def test_small_corpus_caps_cluster_count_and_pads_terms_with_zero_weights(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, ["bb", "BB bb", "aa", None, "the"])
    assert [k for k, _, _ in rows(queries.choose_cluster_count(spark, corpus_dir))] == [
        1,
        2,
        3,
    ]
    assert sorted(n for _, n in rows(queries.cluster_sizes(spark, corpus_dir))) == [
        1,
        2,
        2,
    ]
    expected = [
        (1, "bb", 1.0, 2),
        (2, "aa", 0.0, 2),
        (1, "aa", 1.0, 1),
        (2, "bb", 0.0, 1),
    ]
    expected += [(1, "aa", 0.0, 2), (2, "bb", 0.0, 2)]
    assert_same_rows(
        rows(queries.cluster_top_terms(spark, corpus_dir).drop("cluster")), expected
    )


def test_models_handle_empty_vocabulary(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [None, "the"], uploads=["new words"])
    assert sorted(rows(queries.cluster_documents(spark, corpus_dir))) == [
        (0, 0),
        (1, 0),
    ]
    assert rows(queries.choose_cluster_count(spark, corpus_dir)) == [(1, 0.0, [2])]
    assert [row[2] for row in rows(queries.document_topic_mix(spark, corpus_dir))] == [
        0.2
    ] * 10
    assert rows(queries.topic_terms(spark, corpus_dir)) == []
    assert rows(queries.choose_topic_count(spark, corpus_dir)) == []
    assert rows(queries.assign_new_submissions(spark, corpus_dir)) == []


def test_models_handle_empty_corpus(spark, empty_dir):
    assert rows(queries.compare_topics_and_clusters(spark, empty_dir)) == []
    assert rows(queries.choose_cluster_count(spark, empty_dir)) == []
