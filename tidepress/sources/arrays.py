"""Stream the values read by a task to Spark in Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import pyarrow as pa

_BYTES_PER_ARRAY = 2 * 1024 * 1024
_BYTES_PER_VALUE = 100


def iter_arrow_chunks(
    values: Iterable, arrow_type: pa.DataType, size_of: Callable[..., int] = getsizeof
) -> Iterator[pa.Array]:
    """Yield `values` in order as Arrow arrays, flushing when the estimated size reaches 2 MiB."""
    buffer, buffer_bytes = [], 0
    for value in values:
        buffer.append(value)
        buffer_bytes += _BYTES_PER_VALUE + size_of(value)
        if buffer_bytes >= _BYTES_PER_ARRAY:
            yield pa.array(buffer, arrow_type)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.array(buffer, arrow_type)
