"""A minimal PNG writer for indexed-colour tiles."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BIT_DEPTH, _INDEXED_COLOR = 8, 3


def encode(indices: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode palette indices as a PNG. The palette holds at most 256 colours, each given as 0xRRGGBBAA."""

    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width = indices.shape
    channels = palette.astype(">u4").view(np.uint8).reshape(-1, 4)
    unfiltered_scanlines = np.pad(indices.astype(np.uint8), ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(
            ">2I5B", width, height, _BIT_DEPTH, _INDEXED_COLOR, 0, 0, 0
        ),
        b"PLTE": channels[:, :3].tobytes(),
        b"tRNS": channels[:, 3].tobytes(),
        b"IDAT": zlib.compress(unfiltered_scanlines.tobytes()),
        b"IEND": b"",
    }
    return _SIGNATURE + b"".join(
        pack_chunk(chunk_type, data) for chunk_type, data in chunks.items()
    )
