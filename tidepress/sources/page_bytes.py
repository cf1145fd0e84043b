"""Charset detection and decoding for pages stored as raw response bytes."""

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepress.sources.markup import parse_attributes, tokenize_html

_BYTE_ORDER_MARKS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}
_CHARSET_PARAMETER_RE = re.compile(r"""charset\s*=\s*["']?([^\s;"']+)""", re.IGNORECASE)


def decode_page(body: Column) -> Column:
    """Decode a body into a struct of `encoding` and `html`; both are null if the body is null."""

    @F.arrow_udf("encoding string, html string")
    def decode_pages(bodies: pa.Array) -> pa.Array:
        decoded = [
            (None, None) if body is None else decode_body(body)
            for body in bodies.to_pylist()
        ]
        return pa.array(
            decoded, pa.struct([("encoding", pa.string()), ("html", pa.string())])
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each struct field.
    return decode_pages.asNondeterministic()(body)


def decode_body(body: bytes) -> tuple[str, str]:
    """Return the encoding name and decoded text, replacing undecodable bytes with U+FFFD.

    A byte order mark takes precedence, then the first charset declared in a `meta` element, if
    Python supports it. Otherwise try strict UTF-8 and fall back to Windows-1252.
    """
    for encoding, bom in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return encoding, body[len(bom) :].decode(encoding, "replace")
    for encoding, errors in (
        (_find_declared_charset(body), "replace"),
        ("utf-8", "strict"),
    ):
        try:
            if encoding:
                return (
                    encoding,
                    body.decode(encoding, errors).encode(errors="replace").decode(),
                )
        except (LookupError, ValueError):
            continue
    return "windows-1252", body.decode("windows-1252", "replace")


def _find_declared_charset(body: bytes) -> str | None:
    for is_end, tag, attribute_text, _, _ in tokenize_html(body.decode("latin-1")):
        if tag and not is_end and tag.lower() == "meta":
            attributes = parse_attributes(attribute_text)
            charset = attributes.get("charset", "").strip()
            if (
                not charset
                and attributes.get("http-equiv", "").lower() == "content-type"
            ):
                charset = "".join(
                    _CHARSET_PARAMETER_RE.findall(attributes.get("content", ""))[:1]
                )
            if charset:
                return charset.lower()
    return None
