"""Extract text from the pages of a single PDF file."""

from collections.abc import Iterator
from functools import cache, partial

from tidepress.sources.pdf_objects import ContentContainer, PdfFile, iter_operations

_SHOW_TEXT_OPERATORS = (b"Tj", b"TJ", b"'", b'"')
_NEXT_LINE_OPERATORS = (b"T*", b"'", b'"')
_ENCODINGS = {
    name: dict(enumerate(bytes(range(256)).decode(codec, "replace")))
    for name, codec in (
        ("/WinAnsiEncoding", "cp1252"),
        ("/MacRomanEncoding", "mac_roman"),
    )
}


def read_pages(content: bytes) -> list[str]:
    """Return each page's text in drawing order, with lines separated by newlines."""
    pdf = PdfFile(content)
    pages = [list(_iter_text_strings(pdf, page)) for page in pdf.pages()]
    return [
        "".join(
            "\n" * (breaks if i else 0) + text
            for i, (breaks, text) in enumerate(strings)
        )
        for strings in pages
    ]


class _Font:
    """A font with a standard encoding or ToUnicode CMap. Raises on others instead of guessing."""

    def __init__(self, pdf: PdfFile, fonts: dict, name: str | None):
        font = pdf.follow(fonts.get(name or min(fonts, default=None), {}))
        encoding = str(pdf.get(font, "/Encoding", "/WinAnsiEncoding"))
        self._codec = "utf-16-be" if font.get("/Subtype") == "/Type0" else "latin-1"
        self._characters = _ENCODINGS.get(encoding, {})
        if "/ToUnicode" in font:
            unicode_map = dict(_parse_unicode_cmap(pdf.stream(font["/ToUnicode"])))
            self._characters = self._characters | unicode_map
        elif not self._characters:
            raise ValueError("a font does not say which characters it shows")

    def text(self, encoded: bytes) -> str:
        return encoded.decode(self._codec, "replace").translate(self._characters)


def _parse_unicode_cmap(cmap: bytes) -> Iterator[tuple[int, str]]:
    for operator, operands, _ in iter_operations(cmap):
        if operator == b"endbfchar":
            for code, text in zip(operands[::2], operands[1::2]):
                yield int.from_bytes(code), text.decode("utf-16-be", "replace")
        elif operator == b"endbfrange":
            for low, high, destination in zip(
                operands[::3], operands[1::3], operands[2::3]
            ):
                codes = range(int.from_bytes(low[-2:]), int.from_bytes(high[-2:]) + 1)
                for offset, code in enumerate(codes):
                    yield code, _get_bfrange_entry(destination, offset).decode(
                        "utf-16-be", "replace"
                    )


def _get_bfrange_entry(destination: list[bytes] | bytes, offset: int) -> bytes:
    """Index into a `bfrange` destination array, or increment its base value by `offset`."""
    if isinstance(destination, list):
        return destination[offset]
    return (int.from_bytes(destination) + offset).to_bytes(len(destination))


def _iter_text_strings(
    pdf: PdfFile, container: ContentContainer
) -> Iterator[tuple[int, str]]:
    """Yield `(preceding_line_breaks, text)` for each string drawn by a page or form XObject."""
    get_font = cache(partial(_Font, pdf, pdf.get(container.resources, "/Font", {})))
    line_breaks, font_name = 0, None
    for operator, operands in pdf.program(container):
        if operator in _NEXT_LINE_OPERATORS:
            line_breaks += 1
        elif operator == b"Tm" or (operator in (b"Td", b"TD") and operands[-1] != 0):
            line_breaks = max(line_breaks, 1)
        elif operator == b"Tf":
            font_name = operands[0]
        elif operator == b"Do" and (form := pdf.form(container, operands[-1])):
            for form_line_breaks, text in _iter_text_strings(pdf, form):
                yield max(line_breaks, form_line_breaks), text
                line_breaks = 0
        if operator in _SHOW_TEXT_OPERATORS:
            parts = operands[-1] if operator == b"TJ" else operands[-1:]
            strings = [part for part in parts if isinstance(part, bytes)]
            yield line_breaks, get_font(font_name).text(b"".join(strings))
            line_breaks = 0
