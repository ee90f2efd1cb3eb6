"""Serialization of multiple columns into a single compressed binary value, called a page.

For operators that shuffle only a few bytes per token, the overhead of one Spark row per token is too
high. Instead, each task sends one page to each destination partition.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from leadlight.llm.arrays import lengths_to_offsets

PageColumn = np.ndarray | pa.Array

# Column header: binary flag, integer width in bytes and value count. Frame header: compressed size.
_COLUMN_HEAD, _FRAME_HEAD = "<?BQ", "<Q"


def pack(*columns: PageColumn) -> bytes:
    """Compress NumPy arrays of non-negative integers or Arrow binary arrays into a page. Lengths may differ."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        is_binary = isinstance(column, pa.Array)
        values, content = (
            lengths_and_content(column) if is_binary else (np.asarray(column), None)
        )
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        byte_matrix = _as_byte_matrix(values.astype(_dtype_for_width(byte_width)))
        # Compress each byte plane separately, since bytes of the same significance tend to be similar.
        planes = [byte_matrix[:, byte_idx].tobytes() for byte_idx in range(byte_width)]
        parts.append(struct.pack(_COLUMN_HEAD, is_binary, byte_width, len(values)))
        for frame in map(
            compressor.compress, [*planes, content] if is_binary else planes
        ):
            parts += [struct.pack(_FRAME_HEAD, len(frame)), frame]
    return b"".join(parts)


def unpack_page(page: bytes) -> list[PageColumn]:
    """Deserialize a page into its columns. Integers are returned as int64 with their bit patterns preserved."""
    decompressor, view, offset = zstandard.ZstdDecompressor(), memoryview(page), 0

    def read_frame() -> bytes:
        nonlocal offset
        (size,) = struct.unpack_from(_FRAME_HEAD, view, offset)
        offset += struct.calcsize(_FRAME_HEAD) + size
        return decompressor.decompress(view[offset - size : offset])

    columns = []
    while offset < len(view):
        is_binary, byte_width, count = struct.unpack_from(_COLUMN_HEAD, view, offset)
        offset += struct.calcsize(_COLUMN_HEAD)
        values = np.zeros(count, _dtype_for_width(byte_width))
        for byte_idx in range(byte_width):
            _as_byte_matrix(values)[:, byte_idx] = np.frombuffer(read_frame(), np.uint8)
        column = values.astype(np.int64)
        if is_binary:
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(column)),
                pa.py_buffer(read_frame()),
            ]
            column = pa.Array.from_buffers(pa.large_binary(), count, buffers)
        columns.append(column)
    return columns


def unpack_pages(pages: pa.ChunkedArray) -> Iterable[list[PageColumn]]:
    """Lazily deserialize each page into its columns."""
    return (unpack_page(page.as_py()) for page in pages)


def concat_pages(pages: Iterable[Iterable[PageColumn]]) -> list[PageColumn]:
    """Concatenate the corresponding columns of one or more unpacked pages."""
    return [
        (
            pa.concat_arrays(column_chunks)
            if isinstance(column_chunks[0], pa.Array)
            else np.concatenate(column_chunks)
        )
        for column_chunks in zip(*pages)
    ]


def lengths_and_content(column: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the value lengths and concatenated bytes of a binary array."""
    if len(column) == 0:
        return np.zeros(0, np.int64), b""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return np.diff(offsets), data_buffer[offsets[0] : offsets[-1]].to_pybytes()


def _dtype_for_width(byte_width: int) -> np.dtype:
    """Return the smallest little-endian unsigned dtype with at least ``byte_width`` bytes."""
    return np.min_scalar_type((1 << 8 * byte_width) - 1).newbyteorder("<")


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, values.itemsize)
