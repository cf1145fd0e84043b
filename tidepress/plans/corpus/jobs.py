"""Jobs that summarize a large document corpus.

Profiling reports document lengths and word frequencies. Topic modeling describes each document as
a mixture of topics, and clustering groups similar documents. Each job writes its results to
tables, which are overwritten on rerun.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidepress.operators.frequencies import most_frequent
from tidepress.plans.corpus import clusters, profile
from tidepress.plans.corpus.clusters import NUM_CLUSTERS, ClusterModel
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.phrases import WordCloud
from tidepress.plans.corpus.tfidf import fit_tfidf
from tidepress.plans.corpus.topics import NUM_TOPICS, EncodedCorpus, TopicModel
from tidepress.session import materialize, limit_arrow_batch_size, run_concurrently
from tidepress.sources.database import Database
from tidepress.sources.files import folder_fingerprint, scan_binary
from tidepress.sources.pdf import Extractor, extract_pdf_text
from tidepress.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)


def read_pdfs(files: DataFrame, extract: Extractor = extract_pdf_text) -> DataFrame:
    """Return the extracted text or error for each top-level `.pdf` in `(file_path, content)`."""
    path = F.col("file_path")
    return extract(files.filter(path.endswith(".pdf") & ~path.contains("/")))


def readable_documents(pdfs: DataFrame) -> DataFrame:
    """Convert the readable rows from `read_pdfs` to documents, using the path as `doc_id`."""
    return pdfs.filter("readable").select(F.col("file_path").alias("doc_id"), "text")


def extract_folder(
    db: Database, folder: str, extract: Extractor = extract_pdf_text
) -> DataFrame:
    """Extract a folder's PDFs to the `documents` table and list failures in `unreadable_files`."""
    files = scan_binary(db.spark, folder, "*.pdf", recursive=False)
    with limit_arrow_batch_size(db.spark):
        pdfs = db.replace("documents", extract(files))
    db.replace(
        "unreadable_files", pdfs.filter(~F.col("readable")).select("file_path", "error")
    )
    return pdfs


def profile_documents(
    db: Database, documents: DataFrame, lexicon: Lexicon, k: int = 20
) -> DataFrame:
    """Write corpus statistics, length distributions, and raw and cleaned word frequencies.

    Returns a `(section, label, amount)` summary with the totals and the top `k` raw and cleaned
    words. All word-level tables are derived from a single aggregation of the raw words.
    """
    raw_counts, lengths = run_concurrently(
        db.spark,
        lambda: db.replace("raw_word_counts", profile.raw_word_counts(documents)),
        lambda: profile.DocumentLengths(documents),
    )
    tables = db.replace_all(
        {
            "corpus_stats": profile.corpus_stats(documents),
            "clean_word_counts": lexicon.term_totals(raw_counts),
            "word_length_histogram": profile.word_length_histogram(raw_counts),
            "doc_length_histogram": lengths.histogram(),
            "doc_length_density": lengths.density(),
            "doc_length_summary": lengths.summary(),
            "doc_length_outline": lengths.violin_outline(),
        }
    )
    clean_counts = tables["clean_word_counts"]
    totals = (
        tables["corpus_stats"]
        .toDF("documents", "characters", "words", "mean_words")
        .withColumn("clean_tokens", clean_counts.agg(F.zeroifnull(F.sum("n"))).scalar())
        .unpivot([], None, "label", "amount")
    )
    return (
        totals.select(F.lit("totals").alias("section"), "*")
        .union(most_frequent(raw_counts, "word", k).select(F.lit("raw_words"), "*"))
        .union(most_frequent(clean_counts, "term", k).select(F.lit("clean_words"), "*"))
    )


def describe_lengths(db: Database, documents: DataFrame) -> DataFrame:
    """Write the document length summary and violin plot outline, and return the summary."""
    lengths = profile.DocumentLengths(documents)
    tables = db.replace_all(
        {
            "doc_length_summary": lengths.summary(),
            "doc_length_outline": lengths.violin_outline(),
        }
    )
    return tables["doc_length_summary"]


def learn_topics(
    db: Database, corpus: EncodedCorpus, k: int = NUM_TOPICS
) -> TopicModel:
    """Fit and save a topic model."""
    n_terms = corpus.dictionary.num_rows
    log.info(
        "Fitting topics to %d documents over %d terms", corpus.n_documents, n_terms
    )
    return TopicModel.fit(corpus, k).save(db)


def train_cluster_model(
    db: Database, documents: DataFrame, stop_words: DataFrame, k: int = NUM_CLUSTERS
) -> tuple[ClusterModel, DataFrame]:
    """Fit and save a cluster model, and return it with its TF-IDF training vectors."""
    tfidf_model, vectors = fit_tfidf(documents, stop_words)
    model = ClusterModel.fit(tfidf_model, vectors, k)
    model.save(db)
    return model, vectors


def cluster_documents(
    db: Database, documents: DataFrame, stop_words: DataFrame, k: int = NUM_CLUSTERS
) -> dict[str, DataFrame]:
    """Cluster documents, then write and return `document_clusters` and `cluster_terms`."""
    model, vectors = train_cluster_model(db, documents, stop_words, k)
    metrics = Observation()
    assignments = materialize(
        model.assign(vectors).observe(metrics, F.count("*").alias("n"))
    )
    log.info(
        "Clustered %d documents over %d terms",
        metrics.get["n"],
        len(model.weights.terms),
    )
    return db.replace_all(
        {
            "document_clusters": assignments.select("doc_id", "cluster"),
            "cluster_terms": model.top_terms(assignments),
        }
    )


def crosstab_topics_and_clusters(
    db: Database, documents: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Cross-tabulate documents by main topic and cluster.

    Returns no rows if either model has an empty vocabulary.
    """

    def fit_and_assign_topics() -> tuple[int, DataFrame]:
        corpus = EncodedCorpus.of(documents, lexicon)
        return corpus.dictionary.num_rows, learn_topics(db, corpus).with_main_topic(
            corpus.vectors
        )

    (n_topic_terms, doc_topics), (model, vectors) = run_concurrently(
        db.spark,
        fit_and_assign_topics,
        lambda: train_cluster_model(db, documents, lexicon.stop_words),
    )
    crosstab = clusters.topic_cluster_crosstab(
        doc_topics, model.assign(vectors), NUM_TOPICS, NUM_CLUSTERS
    )
    return crosstab.filter(F.lit(bool(n_topic_terms and model.weights.terms)))


def profile_folder(
    db: Database, folder: str, lexicon: Lexicon, extract: Extractor = extract_pdf_text
) -> DataFrame:
    """Profile a folder of PDFs and return the summary from `profile_documents`."""
    return profile_documents(db, _load_folder_documents(db, folder, extract), lexicon)


def fit_folder_topics(
    db: Database,
    folder: str,
    lexicon: Lexicon,
    k: int = NUM_TOPICS,
    extract: Extractor = extract_pdf_text,
) -> DataFrame:
    """Fit topics to a folder of PDFs and write each topic's top ten terms to `topic_terms`."""
    corpus = EncodedCorpus.of(_load_folder_documents(db, folder, extract), lexicon)
    return db.replace("topic_terms", learn_topics(db, corpus, k).top_terms())


def fit_folder_clusters(
    db: Database,
    folder: str,
    stop_words: DataFrame,
    k: int = NUM_CLUSTERS,
    extract: Extractor = extract_pdf_text,
) -> DataFrame:
    """Cluster a folder of PDFs and write cluster sizes and top ten terms to `cluster_terms`."""
    documents = _load_folder_documents(db, folder, extract)
    return cluster_documents(db, documents, stop_words, k)["cluster_terms"]


def describe_files(db: Database, lexicon: Lexicon) -> DataFrame:
    """Write per-file token counts, main topic and cluster to `file_themes` using saved models."""
    files = db.read("documents")
    topic_model = TopicModel.load(db)
    cluster_model = ClusterModel.load(db)
    documents = readable_documents(files)
    has_topics = F.lit(not topic_model.table.isEmpty())
    n_topic_tokens = F.aggregate("values", F.lit(0.0), lambda acc, n: acc + n).cast(
        "bigint"
    )
    feature_dfs = [
        profile.doc_lengths(documents),
        lexicon.tokens(documents).selectExpr(
            "doc_id", "bigint(size(tokens)) AS n_tokens"
        ),
        topic_model.with_main_topic(topic_model.encode(documents, lexicon)).select(
            "doc_id",
            n_topic_tokens.alias("n_topic_tokens"),
            F.when(has_topics, F.col("topic")).alias("topic"),
            F.when(has_topics, F.array_max("shares")).alias("topic_share"),
        ),
        cluster_model.score(documents).drop("distance"),
    ]
    joined = files.select(F.col("file_path").alias("doc_id"), "readable")
    for feature_df in feature_dfs:
        joined = joined.join(feature_df, "doc_id", "left")
    count_columns = (
        "n_words",
        "n_tokens",
        "n_topic_tokens",
        "IF(readable, nvl(n_terms, 0), NULL) n_terms",
    )
    columns = (
        "doc_id AS file_path",
        "readable",
        *count_columns,
        "topic",
        "topic_share",
        "cluster",
    )
    return db.replace("file_themes", joined.selectExpr(*columns))


def folder_to_themes(
    db: Database, folder: str, lexicon: Lexicon, k: int = NUM_TOPICS
) -> DataFrame:
    """Run the full pipeline on a folder of PDFs, extracting text once, and return `file_themes`.

    An interrupted run resumes from its first incomplete stage, unless its inputs have changed.
    """

    def read_documents() -> DataFrame:
        return repartition_small_scan(readable_documents(db.read("documents")))

    def fit_topics() -> None:
        model = learn_topics(db, EncodedCorpus.of(read_documents(), lexicon), k)
        db.replace("topic_terms", model.top_terms())

    def write_word_cloud() -> None:
        db.replace(
            "word_cloud_weights",
            WordCloud.of_terms(read_documents(), lexicon).weights(),
        )

    input_signature = repr(
        (
            folder_fingerprint(db.spark, folder, recursive=False),
            lexicon.fingerprint(),
            k,
        )
    )
    db.run_stages(
        "folder_to_themes",
        hashlib.sha256(input_signature.encode()).hexdigest()[:16],
        {
            "extract": lambda: extract_folder(db, folder),
            "profile": lambda: profile_documents(db, read_documents(), lexicon),
            "cloud": write_word_cloud,
            "topics": fit_topics,
            "clusters": lambda: cluster_documents(
                db, read_documents(), lexicon.stop_words, k
            ),
            "files": lambda: describe_files(db, lexicon),
        },
    )
    return db.read("file_themes")


def _load_folder_documents(db: Database, folder: str, extract: Extractor) -> DataFrame:
    return repartition_small_scan(
        readable_documents(extract_folder(db, folder, extract))
    )
