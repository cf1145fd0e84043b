"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.llm import pieces
from tidepress.llm.decontamination import find_leaks
from tidepress.llm.extraction import extract_main_text
from tidepress.llm.frames import constant_table, limit_batch_bytes
from tidepress.llm.jaccard import JaccardJoin
from tidepress.llm.language import fit_language_model, identify_languages
from tidepress.llm.licenses import NAME_TEMPLATES, scan_licenses
from tidepress.llm.lines import dedup_lines
from tidepress.llm.search import top_inner_products
from tidepress.llm.sharding import shuffle_into_shards
from tidepress.llm.urls import ALLOW, BLOCK, apply_url_rules

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(model_dir: str | None = None) -> pieces.Vocabulary:
    """Load the 32,000-piece model from `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return pieces.Vocabulary.read(
        f"{model_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 25% of documents held out from language model training."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text checksum and position in 40 shuffled shards of equal row count.

    Null text has the same size and checksum as an empty string.
    """
    return shuffle_into_shards(
        table(spark, data_dir, "documents")["doc_id", "text"], 40
    ).select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + 16).alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and all licenses matched by name or notice."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    name_matches = F.filter(
        "licenses", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    scanned_df = scan_licenses(table(spark, data_dir, "documents")).withColumn(
        "named", name_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in a document, omitting uncontaminated documents."""
    leaks_df = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", F.inline("leaks"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, quantizing components to 1/256."""

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")))

    vectors_df = table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules_df = constant_table(
        spark, "verdict string, host string, path string", URL_RULES
    )
    verdicts_df = apply_url_rules(
        table(spark, data_dir, "pages")["page_id", "url"], rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    extracted_df = extract_main_text(table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using 5-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(
        table(spark, data_dir, "documents")["doc_id", "text"]
    ).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out documents."""
    docs_df = table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(F.col("doc_id"))
    )
    model = fit_language_model(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are within two edits of an earlier line in the corpus."""
    return dedup_lines(table(spark, data_dir, "documents")["doc_id", "text"])


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece IDs and check that they decode to the original text."""
    limit_batch_bytes(spark)
    vocabulary = load_default_vocabulary()
    encoded_df = pieces.encode(table(spark, data_dir, "documents"), vocabulary)
    return pieces.decode(encoded_df, vocabulary, text="decoded").select(
        "doc_id",
        "ids",
        F.zeroifnull(F.array_size("ids")).cast("bigint").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )
