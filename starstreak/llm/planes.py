"""Serialize integer columns into a single compressed byte string.

Each column is split into as many byte planes as its maximum value needs. The high-order planes of
small integers are nearly constant, so they compress very well.
"""

import struct
from collections.abc import Iterable

import numpy as np
import zstandard

_LENGTH_STRUCT = struct.Struct("<I")


def pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Compress columns of any lengths. Negative values are supported but need all eight planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        values = column if column.dtype == np.uint8 else column.astype("<u8")
        n_planes = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        parts.append(bytes([n_planes]))
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T[:n_planes]:
            compressed = compressor.compress(np.ascontiguousarray(plane))
            parts += [_LENGTH_STRUCT.pack(len(compressed)), compressed]
    return b"".join(parts)


def unpack_columns(packed: bytes | memoryview) -> list[np.ndarray]:
    """Decompress the output of `pack_columns` into 64-bit integer columns."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    offset = 0
    while offset < len(packed):
        n_planes = packed[offset]
        offset = offset + 1
        byte_matrix = None
        for plane_index in range(n_planes):
            start = offset + _LENGTH_STRUCT.size
            offset = start + _LENGTH_STRUCT.unpack_from(packed, offset)[0]
            plane = np.frombuffer(
                decompressor.decompress(packed[start:offset]), np.uint8
            )
            byte_matrix = (
                np.zeros((len(plane), 8), np.uint8)
                if byte_matrix is None
                else byte_matrix
            )
            byte_matrix[:, plane_index] = plane
        columns.append(byte_matrix.view("<i8").ravel())
    return columns
