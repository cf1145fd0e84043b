"""Tokenizers. Each uses a single regular expression and returns an empty array for null text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARACTER = r"\p{L}\p{N}_"


def raw_words(text: Column) -> Column:
    """Split on whitespace, preserving case and punctuation."""
    # Java tests character class members in order, so listing the ASCII range first is faster.
    return _extract_matches(text, f"[!-~[^{_SPACE}]]+")


def letter_words(text: Column, min_length: int = 1) -> Column:
    """Extract lowercased words that are alphabetic after stripping outer ASCII punctuation."""
    letters = rf"\p{{Punct}}*+(\p{{L}}{{{min_length},}}+)\p{{Punct}}*+"
    return _extract_matches(
        F.lower(text), f"(?<![^{_SPACE}]){letters}(?![^{_SPACE}])", group=1
    )


def index_terms(text: Column) -> Column:
    """Extract lowercased tokens of two or more letters, digits or underscores."""
    return _extract_matches(F.lower(text), rf"[{_WORD_CHARACTER}]{{2,}}")


def cloud_words(text: Column) -> Column:
    """Extract words, keeping case and inner apostrophes; drop trailing `'s` and numeric tokens."""
    suffix = rf"(?:'[sS])?(?![{_WORD_CHARACTER}'])"
    number = rf"\p{{Nd}}++{suffix}"
    word = rf"([{_WORD_CHARACTER}]++[{_WORD_CHARACTER}']*?){suffix}"
    # Numbers match outside the capture group, so Spark returns an empty string for them.
    return F.array_remove(_extract_matches(text, f"{number}|{word}", group=1), "")


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)
