"""Schemas and readers for input tables at `<data_dir>/<name>.parquet` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

CHART_SCHEMA = (
    "video_id string, title string, publishedat date, channelid string, channeltitle string, "
    "categoryid bigint, category_title string, trending_date date, view_count bigint, "
    "likes bigint, dislikes bigint, comment_count bigint, country string"
)

SCHEMAS = {
    "trending_history": f"id string, {CHART_SCHEMA}",
    "trending_lines": (
        "line_id bigint, file_path string, line_no bigint, delivered_at timestamp, csv_text string"
    ),
    "category_files": "file_path string, json_text string",
    "feed_batches": (
        "batch_id bigint, fetched_at timestamp, category string, country string, lang string, "
        "payload string"
    ),
    "page_responses": (
        "response_id bigint, url string, fetched_at timestamp, status int, html string, "
        "error string"
    ),
    "page_requests": "request_id bigint, url string, requested_at timestamp",
    "saved_articles": (
        "article_id bigint, title string, url string, source string, author string, "
        "published_date string, description string, content string"
    ),
    "submission_files": "file_path string, modified_at timestamp, content binary",
    "submission_texts": "doc_id bigint, text string",
    "stop_words": "word string",
    "noun_lexicon": "lemma string, irregular_form string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches limited by `batch_bytes`."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores by its first column, before costly per-row work.

    A file with one row group is read by one task. A scan that already has more partitions than
    cores is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
