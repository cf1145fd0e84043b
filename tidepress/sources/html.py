"""Extract the lead paragraphs, author and publication date from an article page.

HTML parsing dominates the news jobs' runtime, so pages are tokenized with a single regular
expression and attributes are parsed only for the few relevant tags. This is about three times
faster than the standard library's parser, which the tests use as a reference.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepress.sources.markup import (
    VOID_ELEMENTS,
    parse_attributes,
    decode_references,
    tokenize_html,
)

_FIELDS = ("content", "author", "published_date")


def extract_page_fields(html: Column, max_paragraphs: int = 5) -> Column:
    """A struct of the page's `content`, `author` and `published_date`; each is null if absent."""

    @F.arrow_udf(", ".join(f"{name} string" for name in _FIELDS))
    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed = [parse_page(page or "", max_paragraphs) for page in pages.to_pylist()]
        return pa.array(parsed, pa.struct([(name, pa.string()) for name in _FIELDS]))

    return parse_pages(html)


def parse_page(
    html: str, max_paragraphs: int = 5
) -> tuple[str | None, str | None, str | None]:
    """Return the text of the first paragraphs, the author and the raw date string.

    A `meta` element takes precedence over the visible byline or `time`, even if it has no content.
    An unclosed element extends to the end of its parent.
    """
    parser = _PageParser(max_paragraphs)
    for is_end, tag, attribute_text, is_self_closing, text in tokenize_html(html):
        if tag and not is_end:
            parser.start(tag.lower(), attribute_text)
        if tag and (is_end or is_self_closing):
            parser.end(tag.lower())
        if text:
            parser.add_text(text)
    content = (
        " ".join(map("".join, parser.paragraphs)).strip() if parser.paragraphs else None
    )
    return (
        content,
        parser.first_of("author_meta", "span"),
        parser.first_of("date_meta", "time"),
    )


class _PageParser:
    """Collects the text of the target elements in one pass, without building a DOM tree."""

    def __init__(self, max_paragraphs: int):
        self.paragraphs: list[list[str]] = []
        self._wanted_paragraphs = max_paragraphs
        self._found: dict[str, list[str]] = {}
        self._open: list[str] = []
        self._open_counts: dict[str, int] = defaultdict(int)
        self._collecting: dict[int, list[str]] = {}

    def first_of(self, *keys: str) -> str | None:
        return next(
            ("".join(self._found[key]).strip() for key in keys if key in self._found),
            None,
        )

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "meta":
            self._read_meta(parse_attributes(attribute_text))
        if tag in VOID_ELEMENTS:
            return
        self._open.append(tag)
        self._open_counts[tag] += 1
        if tag == "p" and len(self.paragraphs) < self._wanted_paragraphs:
            self.paragraphs.append(self._collect())
        elif tag in ("span", "time") and tag not in self._found:
            attributes = parse_attributes(attribute_text)
            if tag == "time" or "author" in attributes.get("class", "").split():
                content_attr = attributes.get("content")
                self._found[tag] = (
                    self._collect() if content_attr is None else [content_attr]
                )

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            self._collecting.pop(len(self._open), None)
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        for buffer in self._collecting.values():
            buffer.append(decode_references(text))

    def _read_meta(self, attributes: dict[str, str]) -> None:
        if attributes.get("name") == "author":
            self._found.setdefault("author_meta", [attributes.get("content", "")])
        if attributes.get("property") == "article:published_time":
            self._found.setdefault("date_meta", [attributes.get("content", "")])

    def _collect(self) -> list[str]:
        """Return a buffer that accumulates text until the innermost open element closes."""
        return self._collecting.setdefault(len(self._open), [])
