"""Parse PDF files `(file_path, content)` into rows `(file_path, readable, n_pages, text, error)`.

A corrupt or unsupported file produces a row with an `error` instead of failing the job.
"""

from collections.abc import Callable, Iterator
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidepress.sources.arrays import iter_arrow_chunks
from tidepress.sources.pdf_text import read_pages

Extractor = Callable[[DataFrame], DataFrame]


def extract_pdf_text(
    files: DataFrame, page_reader: Callable[[bytes], list[str]] = read_pages
) -> DataFrame:
    """Extract each file's text in drawing order, concatenating pages without a separator.

    This needs no shuffle, and a worker buffers only a few megabytes of extracted text regardless of
    the compression ratio. For files the built-in reader does not support, pass a `page_reader` that
    extracts per-page text with a PDF library.
    """
    schema = StructType.fromDDL("n_pages int, text string, error string")
    arrow_type = to_arrow_type(schema)

    def try_parse_pdf(content: bytes | None) -> tuple:
        try:
            if content is None:
                raise OSError("the file could not be opened")
            pages = page_reader(content)
            # A reader may return an unpaired surrogate, which would fail the whole Arrow batch.
            return len(pages), "".join(pages).encode(errors="replace"), None
        except Exception as error:
            return None, None, f"{type(error).__name__}: {error}"

    @F.arrow_udf(schema)
    def parse_pdfs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            try_parse_pdf(content.as_py())
            for contents in batches
            for content in contents
        )
        return iter_arrow_chunks(
            results, arrow_type, lambda result: sum(map(getsizeof, result))
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    parsed_df = files.select(
        "file_path", parse_pdfs.asNondeterministic()("content").alias("pdf")
    )
    return parsed_df.select(
        "file_path", F.isnull("pdf.error").alias("readable"), "pdf.*"
    )
