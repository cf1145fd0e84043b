"""A minimal PDF parser that exposes each page's content stream operations and fonts.

Files must be unencrypted, with uncompressed or Flate-compressed streams. Anything else raises.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

_DECOMPRESS_CHUNK_BYTES = 1024 * 1024
_SECTION_RE = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b|trailer")
_ESCAPE_RE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))")
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}

_PARENTHESIS_RE = re.compile(rb"\\.|[()]", re.DOTALL)
_TOKEN_RE = re.compile(
    rb"\((?P<string>(?:[^\\()]++|\\.)*+)\)"
    rb"|(?P<name>/[^\s\0()<>\[\]/%]*)"
    rb"|(?P<link>\d+)\s+\d+\s+R\b"
    rb"|(?P<number>[+-]?(?:\d+\.?\d*|\.\d+))"
    rb"|(?P<constant>true|false|null)"
    rb"|(?P<open>\[|<<)|(?P<close>\]|>>)"
    rb"|<(?P<hex>[^<>]*)>"
    rb"|(?P<skipped>\s{16,}|%[^\r\n]*|ID\s.*?(?:\sEI\b|\Z))"
    rb"|(?P<keyword>[^\s\0()<>\[\]/%]+)"
    rb"|(?P<nested>\()|(?P<unclosed><)",
    re.DOTALL,
)


class _IndirectReference(int):
    """A reference to another PDF object by its object number."""


class ContentContainer(NamedTuple):
    """A page or form XObject: its content streams and the font and form resources they use."""

    streams: list[int]
    resources: object


class PdfFile:
    """The parsed objects of a PDF file. Later definitions of an object override earlier ones."""

    def __init__(self, content: bytes):
        if b"%PDF-" not in content or b"%%EOF" not in content:
            raise ValueError("not a complete PDF file")
        self._objects = {}
        self._streams = {}
        self._trailer = {}
        offset = 0
        while section := _SECTION_RE.search(content, offset):
            keyword, (value, *_), offset = next(iter_operations(content, section.end()))
            if section[1] is None:
                self._trailer |= value
                continue
            self._objects[int(section[1])] = value
            if keyword == b"stream":
                offset = self._add_stream(
                    _IndirectReference(section[1]),
                    content,
                    content.index(b"\n", offset) + 1,
                )
        if "/Encrypt" in self._trailer:
            raise ValueError("the file is encrypted")

    def follow(self, value):
        """Resolve an indirect reference, or return a direct value unchanged."""
        return self._objects[value] if isinstance(value, _IndirectReference) else value

    def get(self, dictionary, key: str, default=None):
        """Look up a key, resolving indirect references to both the dictionary and the value."""
        return self.follow(self.follow(dictionary).get(key, default))

    def stream(self, ref: int) -> bytes:
        """Return the decompressed data of a stream object."""
        return b"".join(self._pieces(ref))

    def program(self, container: ContentContainer) -> Iterator[tuple[bytes, list]]:
        """Yield a container's `(operator, operands)` pairs, reading streams of any size in chunks."""
        buffer, parse_threshold = bytearray(), _DECOMPRESS_CHUNK_BYTES
        for ref in container.streams:
            for chunk in self._pieces(ref):
                buffer += chunk
                if len(buffer) < parse_threshold:
                    continue
                # An operation that reaches the end of the buffer may continue in the next chunk.
                consumed = 0
                with suppress(EOFError):
                    for operator, operands, end in iter_operations(bytes(buffer)):
                        if end < len(buffer):
                            yield operator, operands
                            consumed = end
                del buffer[:consumed]
                parse_threshold = 2 * len(buffer) + _DECOMPRESS_CHUNK_BYTES
            buffer += b"\n"
        yield from (operation[:2] for operation in iter_operations(bytes(buffer)))

    def form(self, container: ContentContainer, name: str) -> ContentContainer | None:
        """Return the container's named form XObject, or None if it is missing or is an image."""
        ref = self.get(container.resources, "/XObject", {}).get(name)
        if ref is None or self.get(ref, "/Subtype") != "/Form":
            return None
        return ContentContainer([ref], self.get(ref, "/Resources", container.resources))

    def pages(self) -> Iterator[ContentContainer]:
        """Yield pages in page tree order, which may differ from object order."""
        visited = set()
        stack = [(self.get(self._trailer, "/Root")["/Pages"], {})]
        while stack:
            ref, parent_resources = stack.pop()
            if ref in visited:
                raise ValueError("the page tree has a cycle")
            visited.add(ref)
            node, resources = self.follow(ref), self.get(
                ref, "/Resources", parent_resources
            )
            if "/Kids" in node:
                stack += (
                    (child, resources) for child in reversed(self.get(node, "/Kids"))
                )
                continue
            contents = self.get(node, "/Contents", [])
            yield ContentContainer(
                contents if isinstance(contents, list) else [node["/Contents"]],
                resources,
            )

    def _pieces(self, ref: int) -> Iterator[bytes]:
        filters = self.get(ref, "/Filter")
        data = self._streams[ref]
        if not filters:
            yield data
            return
        if filters not in ("/FlateDecode", ["/FlateDecode"]):
            raise ValueError(f"a stream is encoded with {filters}")
        decompressor = zlib.decompressobj()
        while not decompressor.eof:
            chunk = decompressor.decompress(data, _DECOMPRESS_CHUNK_BYTES)
            data = decompressor.unconsumed_tail
            if not (chunk or decompressor.eof):
                raise ValueError("a compressed stream is cut off")
            yield chunk

    def _add_stream(self, ref: _IndirectReference, content: bytes, start: int) -> int:
        """Register the stream that begins at `start` and return its end offset."""
        header = self.follow(ref)
        length = (
            0
            if isinstance(header["/Length"], _IndirectReference)
            else int(header["/Length"])
        )
        end = content.index(b"endstream", start + max(length, 0))
        self._streams[ref] = content[start:end]
        if header.get("/Type") == "/XRef":
            self._trailer |= header
        elif header.get("/Type") == "/ObjStm":
            _, values, _ = next(iter_operations(self.stream(ref) + b" end"))
            index_length = 2 * int(header["/N"])
            self._objects |= zip(
                map(int, values[:index_length:2]), values[index_length:]
            )
        return end


def iter_operations(data: bytes, offset: int = 0) -> Iterator[tuple[bytes, list, int]]:
    """Yield `(keyword, preceding_values, end_offset)` for each keyword from `offset` onward."""
    values, stack = [], []
    while match := _TOKEN_RE.search(data, offset):
        token_type, offset = match.lastgroup, match.end()
        if token_type in _TOKEN_PARSERS:
            values.append(_TOKEN_PARSERS[token_type](match[token_type]))
        elif token_type == "keyword":
            yield match[0], values, offset
            values = []
        elif token_type == "open":
            stack.append(values)
            values = []
        elif token_type == "close":
            items, values = values, stack.pop()
            values.append(
                items if match[0] == b"]" else dict(zip(items[::2], items[1::2]))
            )
        elif token_type == "nested":
            offset = _find_string_end(data, offset)
            values.append(_TOKEN_PARSERS["string"](data[match.end() : offset - 1]))
        elif token_type == "unclosed":
            raise EOFError("a string is not closed")


def _find_string_end(data: bytes, start: int) -> int:
    """Return the offset just past a literal string, allowing balanced parentheses of any depth."""
    depth = 1
    for match in _PARENTHESIS_RE.finditer(data, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if not depth:
            return match.end()
    raise EOFError("a string is not closed")


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups(b"")
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )


def _decode_hex(token: bytes) -> bytes:
    digits = b"".join(token.split()).decode("ascii")
    return bytes.fromhex(digits + "0" * (len(digits) % 2))


_TOKEN_PARSERS = {
    "string": lambda token: _ESCAPE_RE.sub(_unescape, token),
    "name": lambda token: token.decode("latin-1"),
    "link": _IndirectReference,
    "number": float,
    "constant": lambda token: token == b"true",
    "hex": _decode_hex,
}
