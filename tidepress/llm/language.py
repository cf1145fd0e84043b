"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.llm.batches import find_runs, iter_text_slices

UNDETERMINED = "und"

_RESULT_COLUMNS = ["lang_pred", "score", "familiarity"]
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Caps the broadcast matrix at 256 MiB.
_MAX_LANGUAGES = 512
_SLICE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Punctuation, numbers and tokens containing a digit, none of which are language-specific.
_NON_WORD_PATTERN = r"(?:[\pL\pM]*\pN[\pL\pM]*|[^\pL\pM])+"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors of the `languages`, and log probabilities by language (row) and n-gram bucket (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit_language_model(
    examples: DataFrame,
    max_ngram: int = 3,
    smoothing: float = 0.1,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the 1- to `max_ngram`-grams of every labelled text that contains a letter.

    Texts are not truncated. Other rows are ignored, and duplicate rows count each time. Counts are
    pre-aggregated per partition, so only model-sized tables are shuffled. Without examples the
    model has no languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
        doc_counts = Counter()
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                doc_counts[language] += len(texts)
                _validate_language_count(len(doc_counts))
                for row_slice in iter_text_slices(texts, 4 * _SLICE_BYTES):
                    buckets = _ngram_keys(texts[row_slice], max_ngram) & np.uint32(
                        _NUM_BUCKETS - 1
                    )
                    ngram_counts[language] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS + 1
                    )
        for language, counts in ngram_counts.items():
            # An extra trailing bucket stores the document count.
            counts[_NUM_BUCKETS] = doc_counts[language]
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    totals = (
        examples.select(
            F.col(label_col).cast("string").alias("language"),
            F.col(text_col).alias("text"),
        )
        .filter(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
        .mapInArrow(count_ngrams, "language string, bucket bigint, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["language"]).to_pylist())
    _validate_language_count(len(languages))
    counts = np.zeros((len(languages), _NUM_BUCKETS + 1))
    rows = pc.index_in(totals["language"], pa.array(languages, pa.string())).to_numpy()
    counts[rows, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :_NUM_BUCKETS] + smoothing
    doc_counts = counts[:, _NUM_BUCKETS]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageModel(languages, log_priors, log_probabilities, max_ngram)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    reject_unknown: bool = False,
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and its probability `score`.

    A text in an unknown language still gets a prediction, so `familiarity` is added too: the
    fraction of its n-grams that are more likely in that language than under a uniform distribution.

    A text that is null or has no letters gets `und` and zero scores, as does every text if the model
    has no languages. Ties go to the language that sorts first. All rows are kept, and existing
    columns with these three names are replaced.

    A shared alphabet alone gives high familiarity. With `reject_unknown`, a text also gets `und` and
    zero scores if the familiarity of its words' highest-order n-grams is significantly below half
    the language's baseline.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_ngram = model.longest_gram
    thresholds = _baseline_familiarity(model) / 2 if reject_unknown else None

    @F.arrow_udf("lang_pred string, score double, familiarity double")
    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        for row_slice in (
            iter_text_slices(texts, _SLICE_BYTES) if len(log_priors) else ()
        ):
            rows = row_slice.start + np.flatnonzero(has_letter[row_slice])
            keys = _ngram_keys(texts.take(rows), max_ngram)
            label_ids[rows], scores[:, rows] = _classify(
                keys, broadcast_matrix.value, log_priors, max_ngram
            )
            if reject_unknown:
                # Skip texts that would pass even if all their unfamiliar n-grams were highest-order.
                rows = rows[
                    1 - max_ngram * (1 - scores[1, rows]) < thresholds[label_ids[rows]]
                ]
                familiarity = _word_familiarity(
                    texts.take(rows), label_ids[rows], broadcast_matrix.value, max_ngram
                )
                rejected = rows[familiarity < thresholds[label_ids[rows]]]
                label_ids[rejected], scores[:, rejected] = len(labels) - 1, 0
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), *scores], _RESULT_COLUMNS
        )

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    predictions = docs.withColumn("lang_pred", predict.asNondeterministic()(text_col))
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in _RESULT_COLUMNS}
    )


def _validate_language_count(num_languages: int) -> None:
    if num_languages > _MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {_MAX_LANGUAGES} languages.")


def _baseline_familiarity(model: LanguageModel) -> np.ndarray:
    """Return a per-language lower bound on the familiarity of its highest-order training n-grams."""
    unfamiliar_mass = [
        np.exp(row[row <= -np.log(_NUM_BUCKETS)]).sum()
        for row in model.log_probabilities
    ]
    return 1 - model.longest_gram * np.array(unfamiliar_mass)


def _word_familiarity(
    texts: pa.Array, label_ids, log_probabilities, max_ngram: int
) -> np.ndarray:
    """Return the familiarity of the highest-order n-grams in each text's words, plus two standard errors."""
    keys = _ngram_keys(
        pc.replace_substring_regex(texts, _NON_WORD_PATTERN, " "), max_ngram, max_ngram
    )
    rows = keys >> _BUCKET_BITS
    buckets = keys & (_NUM_BUCKETS - 1)
    is_familiar = log_probabilities[label_ids[rows], buckets] > -np.log(_NUM_BUCKETS)
    ngram_counts = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
    return np.bincount(
        rows[is_familiar], minlength=len(texts)
    ) / ngram_counts + 1 / np.sqrt(ngram_counts)


def _ngram_keys(texts: pa.Array, max_ngram: int, min_ngram: int = 1) -> np.ndarray:
    """Return `row * _NUM_BUCKETS + bucket` for every n-gram of the lowercased, space-padded texts."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in padded], np.int64)
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32) << _BUCKET_BITS, lengths)
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(max_ngram, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        start_rows = rows[: len(hashes)]
        end_rows = rows[offset:]
        keys.append(
            (end_rows | (hashes >> (32 - _BUCKET_BITS)))[start_rows == end_rows]
        )
    return np.concatenate([rows[:0], *keys[min_ngram - 1 :]])


def _classify(keys: np.ndarray, log_probabilities, log_priors, max_ngram: int) -> tuple:
    """Return each text's language index and `(score, familiarity)` from its sparse n-gram counts."""
    keys = np.sort(keys)
    starts, counts = find_runs(keys)
    keys = keys[starts].astype(np.intp)
    text_ids = keys >> _BUCKET_BITS
    buckets = keys & (_NUM_BUCKETS - 1)
    text_starts = find_runs(text_ids)[0]

    def sum_per_text(values) -> np.ndarray:
        return np.add.reduceat(values * counts, text_starts)

    log_likelihoods = np.stack(
        [sum_per_text(row[buckets]) for row in log_probabilities], axis=1
    )
    # Each character appears in n-grams of every order, so rescale to count it only once.
    log_joint = log_likelihoods / max_ngram + log_priors
    label_ids = log_joint.argmax(axis=1)
    score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    is_familiar = log_probabilities[label_ids[text_ids], buckets] > -np.log(
        _NUM_BUCKETS
    )
    return label_ids, (score, sum_per_text(is_familiar) / sum_per_text(1))
