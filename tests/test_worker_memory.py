"""Tests that worker memory stays bounded in each step from input files to count vectors."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.samples import make_pdf
from tests.support import assert_same_rows, get_physical_plan, rows, write_files
from tidepress.operators.sparse import map_lists
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.plans.corpus.topics import EncodedCorpus, TopicModel
from tidepress.session import settings, limit_arrow_batch_size
from tidepress.sources.files import scan_binary
from tidepress.sources.pdf import extract_pdf_text

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_batch_size(spark):
    """Unset any Arrow batch size that other jobs left in the shared session."""
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        yield


@pytest.mark.parametrize("size", ["8388608", "8192k", "64MB"])
def test_large_batch_size_is_capped_then_restored(spark, size):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, size)
    original_size = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    with limit_arrow_batch_size(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == "1000000"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == original_size


def test_corpus_encoding_limits_arrow_batches_to_one_megabyte(spark):
    @F.arrow_udf("bigint")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = spark.range(0, 1_000, 1, 1).selectExpr(
        "repeat('word ', 1000) || id AS text"
    )
    documents = texts.withColumn("doc_id", get_batch_bytes("text"))
    corpus = EncodedCorpus.of(documents, Lexicon.basic_english(spark))
    batch_sizes = [size for (size,) in rows(corpus.vectors.select("doc_id"))]
    assert len(batch_sizes) == 1_000 and max(batch_sizes) < 1_100_000
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_topic_model_fit_limits_arrow_batches_to_one_megabyte(spark):
    num_batches = spark.sparkContext.accumulator(0)
    num_oversized = spark.sparkContext.accumulator(0)

    @F.arrow_udf("array<double>")
    def count_batches(values: pa.Array) -> pa.Array:
        num_batches.add(1)
        num_oversized.add(int(values.nbytes > 1_100_000))
        return values

    dictionary = pa.table(
        {"term_id": range(1_000), "term": [f"term{n}" for n in range(1_000)]}
    )
    vectors = spark.range(0, 1_000, 1, 1).selectExpr(
        "sequence(0, 999) AS indices", "array_repeat(double(id + 1), 1000) AS values"
    )
    corpus = EncodedCorpus(
        dictionary, vectors.withColumn("values", count_batches("values")), 1_000
    )
    TopicModel.fit(corpus, k=2, passes=1)
    assert num_oversized.value == 0 and 8 <= num_batches.value < 16


def test_smaller_session_batch_size_is_preserved(spark):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "123"}), limit_arrow_batch_size(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "123"


def test_map_lists_processes_large_batch_in_bounded_chunks():
    lists = pa.array([[n] * (n % 200) for n in range(10_000)])[3:]
    chunk_sizes = []

    def record_size(chunk):
        chunk_sizes.append(len(chunk.flatten()))
        return chunk

    assert map_lists(record_size, lists) == lists and max(chunk_sizes) < 140_000
    assert map_lists(record_size, lists[:0]) == lists[:0]


def test_pdf_scan_and_extraction_use_one_python_operator(spark, tmp_path, any_size):
    # Synthetic PDFs, padded so that each task processes several batches.
    num_files = 6 * spark.sparkContext.defaultParallelism
    files = {
        f"{n}.pdf": make_pdf(f"text {n}") + bytes(500_000) for n in range(num_files)
    }
    pdfs = extract_pdf_text(scan_binary(spark, write_files(tmp_path, files), "*.pdf"))
    python_operators = re.findall(
        r"^\(\d+\) \w*(?:Arrow|Python)", get_physical_plan(pdfs), re.MULTILINE
    )
    assert len(python_operators) == 1
    assert_same_rows(
        rows(pdfs), [(f"{n}.pdf", True, 1, f"text {n}", None) for n in range(num_files)]
    )


def test_worker_memory_is_bounded_when_small_files_yield_long_texts(spark):
    def report_memory_as_padded_text(content: bytes) -> list[str]:
        if content == b"0":
            tracemalloc.start()
        traced_bytes, _ = tracemalloc.get_traced_memory()
        if content == b"199":
            tracemalloc.stop()
        return [str(traced_bytes).ljust(200_000)]

    # Synthetic files, each containing only its index.
    files = spark.range(0, 200, 1, 1).selectExpr(
        "id AS file_path", "binary(string(id)) AS content"
    )
    pdfs = extract_pdf_text(files, report_memory_as_padded_text)
    traced_bytes, lengths = zip(
        *rows(pdfs.selectExpr("bigint(trim(text))", "length(text)"))
    )
    assert lengths == (200_000,) * 200 and max(traced_bytes) < 4_000_000
