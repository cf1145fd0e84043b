"""Find CSV record boundaries from an arbitrary byte range of a file.

A record ends at an unquoted line feed. A quote opens a field only if its closing quote ends that
field. Any other quote is malformed: its record ends at the end of the line, so no later records
are lost.

Each line therefore either starts a record or continues a quoted field. A file split is a range of
whole lines, and the only state it needs from earlier splits is whether it starts inside quotes.
"""

import re
from collections.abc import Iterator

from pyarrow import NativeFile

_READ_AHEAD = 1 << 16

_QUOTED_CONTENT = rb'(?:[^"]++|"")*+'
_QUOTED_FIELD = rb'"%s"(?=,|\r?\n|\r?\Z)' % _QUOTED_CONTENT
_RECORD_RE = re.compile(
    rb'(?:(?:%s|(?!")[^,\n]*+),)*+(?:%s|(?P<open>(?="%s\Z)))?[^\n]*+\n?'
    % (_QUOTED_FIELD, _QUOTED_FIELD, _QUOTED_CONTENT)
)
_CLOSING_QUOTE_RE = re.compile(
    rb'%s"(?P<rest_of_line>,[^\n]*\n?|\r?\n|\r?\Z)?' % _QUOTED_CONTENT
)


class FileSplit:
    """The lines of a file that start in the byte range [`start`, `stop`)."""

    def __init__(self, file: NativeFile, start: int, stop: int):
        self._file, self._size = file, file.size()
        self._start, self._stop = self._line_start(start), self._line_start(stop)
        self._data = self._read(self._start, self._stop)

    def records(self, starts_quoted: bool) -> Iterator[bytes]:
        """Iterate over the complete records that start in this split, without line terminators."""
        spans = self._spans(starts_quoted)
        if starts_quoted:
            next(spans, None)
        return (record.removesuffix(b"\n").removesuffix(b"\r") for record, _ in spans)

    def ends_quoted(self, starts_quoted: bool) -> bool:
        """Return whether the line after this split continues a quoted field."""
        crosses_boundary = starts_quoted
        for _, crosses_boundary in self._spans(starts_quoted):
            pass
        return crosses_boundary

    def _spans(self, starts_quoted: bool) -> Iterator[tuple[bytes, bool]]:
        """Yield each record, or leading partial record, and whether it extends past the split."""
        if starts_quoted and not _CLOSING_QUOTE_RE.match(self._data):
            return
        data = b'"' * starts_quoted + self._data
        offset, split_length = 0, len(data)
        while offset < split_length:
            record_match = _RECORD_RE.match(data, offset)
            while record_match["open"] is not None:
                if not (
                    continuation := self._rest_of_field(
                        self._stop + len(data) - split_length
                    )
                ):
                    break
                data += continuation
                record_match = _RECORD_RE.match(data, offset)
            offset = record_match.end()
            yield record_match[0], offset > split_length

    def _rest_of_field(self, start: int) -> bytes:
        """Read from `start` through the line that closes an open quoted field.

        Returns empty bytes if the field has no valid closing quote.
        """
        offset = start
        while offset < self._size:
            stop = self._line_start(offset + _READ_AHEAD)
            if closing_match := _CLOSING_QUOTE_RE.match(self._read(offset, stop)):
                is_malformed = closing_match["rest_of_line"] is None
                return (
                    b""
                    if is_malformed
                    else self._read(start, offset + closing_match.end())
                )
            offset = stop
        return b""

    def _line_start(self, offset: int) -> int:
        """Return the first line start at or after `offset`, or the file size if there is none."""
        while 0 < offset < self._size:
            if (
                newline_index := self._read(offset - 1, offset + _READ_AHEAD).find(
                    b"\n"
                )
            ) >= 0:
                return offset + newline_index
            offset += _READ_AHEAD
        return min(offset, self._size)

    def _read(self, start: int, stop: int) -> bytes:
        return self._file.read_at(min(stop, self._size) - start, start)
