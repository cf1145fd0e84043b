"""Corpus queries that run with default parameters on a directory of input tables.

Queries that run a job write its tables and models to a scratch database in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.operators.frequencies import frequent_values, most_frequent, top_k_share
from tidepress.plans.corpus import clusters, jobs, profile, topics
from tidepress.plans.corpus.clusters import ClusterModel
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.phrases import WordCloud
from tidepress.plans.corpus.profile import DocumentLengths
from tidepress.plans.corpus.tfidf import fit_tfidf
from tidepress.plans.corpus.topics import EncodedCorpus
from tidepress.sources.database import Database
from tidepress.sources.tables import read_table, repartition_small_scan


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, character and word counts for the corpus."""
    return profile.corpus_stats(_read_documents(spark, data_dir))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into an array of raw words."""
    return profile.split_words(_read_documents(spark, data_dir))


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count of each document."""
    return profile.doc_lengths(_read_documents(spark, data_dir))


def doc_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths with 30 equal-width bins."""
    return DocumentLengths(_read_documents(spark, data_dir)).histogram()


def doc_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of document lengths."""
    return DocumentLengths(_read_documents(spark, data_dir)).density()


def doc_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document length quartiles and whiskers, and save them with the violin plot outline."""
    return jobs.describe_lengths(
        _scratch_database(spark), _read_documents(spark, data_dir)
    )


def doc_length_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violin plot outline for document lengths."""
    return DocumentLengths(_read_documents(spark, data_dir)).violin_outline()


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences by length in 20 equal-width bins."""
    words = profile.word_occurrences(_read_documents(spark, data_dir))
    return profile.word_length_histogram(words.withColumn("n", F.lit(1)))


def top_raw_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words before cleaning."""
    return most_frequent(_raw_word_counts(spark, data_dir), "word", 20)


def top_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight raw words, each with its percentage of their combined count."""
    return top_k_share(_raw_word_counts(spark, data_dir), "word", 8)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent raw words at 0.1% minimum support without counting every distinct word."""
    return frequent_values(
        profile.word_occurrences(_read_documents(spark, data_dir)), "word", 0.001
    )


def lemmatize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cleaned word with its noun lemma and occurrence count."""
    vocabulary = Lexicon.read(spark, data_dir).vocabulary(
        _raw_word_counts(spark, data_dir)
    )
    return vocabulary.withColumnRenamed("term", "lemma")


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase lemmas with stop words removed."""
    return Lexicon.read(spark, data_dir).tokens(_read_documents(spark, data_dir))


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's lemmas for topic modeling, excluding very short words."""
    return topics.topic_tokens(
        _read_documents(spark, data_dir), Lexicon.read(spark, data_dir)
    )


def top_clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words after cleaning and lemmatization."""
    term_counts = Lexicon.read(spark, data_dir).term_totals(
        _raw_word_counts(spark, data_dir)
    )
    return most_frequent(term_counts, "term", 20)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in the cleaned corpus."""
    return _build_word_cloud(spark, data_dir).collocations()


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word cloud weights for the top 200 words and collocations in the cleaned corpus."""
    return _build_word_cloud(spark, data_dir).weights()


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic model's dictionary of terms and IDs, filtered by document frequency."""
    n_documents = read_table(spark, data_dir, "submission_texts").count()
    return topics.build_dictionary(topic_tokens(spark, data_dir), n_documents)


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each dictionary term per document."""
    return _encode_corpus(spark, data_dir).bag_of_words()


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics and return each topic's probability distribution over dictionary terms."""
    return jobs.learn_topics(
        _scratch_database(spark), _encode_corpus(spark, data_dir)
    ).term_weights()


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics and return each topic's top ten terms by weight."""
    return jobs.learn_topics(
        _scratch_database(spark), _encode_corpus(spark, data_dir)
    ).top_terms()


def document_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distribution over the five topics."""
    corpus = _encode_corpus(spark, data_dir)
    return jobs.learn_topics(_scratch_database(spark), corpus).mix(corpus.vectors)


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic coherence and size for 2 to 8 topics, to help select the topic count."""
    return topics.coherence_curve(_encode_corpus(spark, data_dir))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's TF-IDF weights over the 1,000 most frequent terms."""
    stop_words = read_table(spark, data_dir, "stop_words")
    tfidf_model, vectors = fit_tfidf(_read_documents(spark, data_dir), stop_words)
    return tfidf_model.cells(vectors, "doc_id")


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of five clusters."""
    return _run_clustering(spark, data_dir)["document_clusters"]


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each of the five clusters."""
    return clusters.cluster_sizes(_run_clustering(spark, data_dir)["document_clusters"])


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters and return each cluster's size and top ten terms by weight."""
    return _run_clustering(spark, data_dir)["cluster_terms"]


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering cost for 1 to 8 clusters, to help select the cluster count."""
    stop_words = read_table(spark, data_dir, "stop_words")
    tfidf_model, vectors = fit_tfidf(_read_documents(spark, data_dir), stop_words)
    return clusters.cost_curve(tfidf_model, vectors)


def assign_new_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cluster model on existing texts, then reload it to score uploaded PDFs."""
    db = _scratch_database(spark)
    jobs.train_cluster_model(
        db, _read_documents(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )
    uploads = jobs.read_pdfs(_read_uploads(spark, data_dir))
    scored = ClusterModel.load(db).score(jobs.readable_documents(uploads))
    return scored.withColumnRenamed("doc_id", "file_path")


def compare_topics_and_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate documents by main topic and cluster to show how well the two models agree."""
    lexicon = Lexicon.read(spark, data_dir)
    return jobs.crosstab_topics_and_clusters(
        _scratch_database(spark), _read_documents(spark, data_dir), lexicon
    )


def _scratch_database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "corpus")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "submission_texts"))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "submission_files"))


def _raw_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.raw_word_counts(_read_documents(spark, data_dir))


def _build_word_cloud(spark: SparkSession, data_dir: str) -> WordCloud:
    return WordCloud.of_terms(
        _read_documents(spark, data_dir), Lexicon.read(spark, data_dir)
    )


def _encode_corpus(spark: SparkSession, data_dir: str) -> EncodedCorpus:
    return EncodedCorpus.of(
        _read_documents(spark, data_dir), Lexicon.read(spark, data_dir)
    )


def _run_clustering(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    stop_words = read_table(spark, data_dir, "stop_words")
    return jobs.cluster_documents(
        _scratch_database(spark), _read_documents(spark, data_dir), stop_words
    )
