"""A lenient HTML tokenizer that accepts any string and never raises on malformed markup."""

import re
from collections.abc import Iterator
from html import unescape

# The HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A trailing slash in an unquoted value is part of the value and does not self-close the tag.
_ATTRIBUTES_PATTERN = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        # A comment, data section, script or style, which holds no text.
        !-- .*? (?:-->|\Z) | !\[CDATA\[ .*? (?:\]\]>|\Z)
        | (script|style) (?=[\s>]) {_ATTRIBUTES_PATTERN} > .*? (?:</\1\s*>|\Z)
        # Any other start or end tag.
        | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) (/?) >?
        # A declaration, such as the document type.
        | [!?/] [^>]* >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{8,})")


def tokenize_html(html: str) -> Iterator[tuple]:
    """Yield `(is_end, name, attribute_text, is_self_closing, trailing_text)` for each tag in order.

    The name is None for the start of the page, and for comments, scripts and similar markup.
    """
    parts = [None] * 5 + _MARKUP_RE.split(html)
    return zip(*(parts[group::6] for group in range(1, 6)))


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Return a tag's decoded attribute values, keyed by lowercase name."""
    matches = _ATTRIBUTE_RE.findall(attribute_text)
    return {
        name.lower(): decode_references("".join(values)) for name, *values in matches
    }


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points become U+FFFD."""
    if "&#" in text:
        # Truncate to avoid Python's int parsing limit; eight digits are already out of range.
        text = _LONG_CHAR_REF_RE.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], text
        )
    return unescape(text)
