"""Process uploaded files as a stream of `(file_path, content)` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.plans.corpus.counts import term_frequencies
from tidepress.plans.corpus.jobs import read_pdfs, readable_documents
from tidepress.plans.corpus.lexicon import Lexicon
from tidepress.session import materialize, run_concurrently
from tidepress.sources.tables import repartition_small_scan
from tidepress.streaming.job import StreamJob, merge_by_sum


class PdfWordCounts(StreamJob):
    """Appends each PDF to `documents` or `unreadable_files`, and updates term `frequencies`."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self.documents = self._table(
            "documents", "file_path string, n_pages int, text string"
        )
        self.unreadable_files = self._table(
            "unreadable_files", "file_path string, error string"
        )
        self.frequencies = self._table(
            "frequencies",
            "term string, n bigint, doc_freq bigint",
            merge_by_sum("n", "doc_freq"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pdfs_df = materialize(read_pdfs(repartition_small_scan(batch_df)))
        frequencies_df = term_frequencies(
            self._lexicon.tokens(readable_documents(pdfs_df))
        )
        run_concurrently(
            self.spark,
            lambda: self.frequencies.add(frequencies_df, batch_id),
            lambda: self.documents.add(pdfs_df.filter("readable"), batch_id),
            lambda: self.unreadable_files.add(
                pdfs_df.filter(~F.col("readable")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.frequencies.read()
