"""Predicates and normalization helpers for string columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces. Tabs do not count as blank."""
    return text.isNull() | (F.trim(text) == "")


def missing_to_null(column: str) -> Column:
    """Replace values in `column` that exactly match one of `MISSING_MARKERS` with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"if(`{column}` IN ({markers}), NULL, `{column}`)")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether any of `words` is a case-insensitive substring; null for null input."""
    lowered = F.lower(text)
    return reduce(or_, (lowered.contains(word.lower()) for word in words), F.lit(False))


def normalize_token(text: Column) -> Column:
    """Remove double quotes, convert to uppercase and trim spaces."""
    return F.trim(F.upper(F.replace(text, F.lit('"'))))


def label_groups(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching rule, or null if none matches."""
    return F.coalesce(*(F.when(rule, label) for label, rule in rules.items()))


def file_key(path: Column) -> Column:
    """The part of a file's name before its first underscore: `a/b_c/DE_x.csv` gives `DE`."""
    return F.substring_index(F.substring_index(path, "/", -1), "_", 1)
