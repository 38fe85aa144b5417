"""Single-band float64 GeoTIFF files in Web Mercator, with Deflate-compressed strips (TIFF 6.0; OGC GeoTIFF 1.1)."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

from terrafold.functions.projection import WEB_MERCATOR

_STRIP_ROWS = 64
_HEADER = struct.Struct("<2sHI")
_IFD_ENTRY = struct.Struct("<HHI4s")
# TIFF field types, followed by the ID and field type of each tag we write.
_ASCII, _SHORT, _LONG, _DOUBLE = 2, 3, 4, 12
_FIELD_DTYPES = {_ASCII: "u1", _SHORT: "<u2", _LONG: "<u4", _DOUBLE: "<f8"}
_TAGS = {
    "width": (256, _LONG),
    "height": (257, _LONG),
    "bits_per_sample": (258, _SHORT),
    "compression": (259, _SHORT),
    "photometric": (262, _SHORT),
    "strip_offsets": (273, _LONG),
    "samples_per_pixel": (277, _SHORT),
    "rows_per_strip": (278, _LONG),
    "strip_bytes": (279, _LONG),
    "sample_format": (339, _SHORT),
    "pixel_scale": (33550, _DOUBLE),
    "tie_point": (33922, _DOUBLE),
    "geo_keys": (34735, _SHORT),
    "nodata": (42113, _ASCII),
}
_DEFLATE = 8
_BLACK_IS_ZERO = 1
_FLOATING_POINT = 3
# GeoTIFF keys: model type (projected), raster type (PixelIsArea) and the projection's EPSG code.
_GEO_KEYS = {1024: 1, 1025: 1, 3072: WEB_MERCATOR}


@dataclass(frozen=True)
class GeoRaster:
    """A row-major raster with the coordinates of its north-west origin and its cell size. NaN marks nodata."""

    pixels: np.ndarray
    west_x: float
    north_y: float
    cell_m: float


def encode(raster: GeoRaster) -> bytes:
    """Serialize a raster as a GeoTIFF: header, strips, out-of-line tag values, then the image file directory (IFD)."""
    height, width = raster.pixels.shape
    pixels = np.ascontiguousarray(raster.pixels, "<f8")
    strips = [
        zlib.compress(pixels[top : top + _STRIP_ROWS], level=1)
        for top in range(0, height, _STRIP_ROWS)
    ]
    strip_sizes = list(map(len, strips))
    fields = {
        "width": width,
        "height": height,
        "bits_per_sample": 64,
        "compression": _DEFLATE,
        "photometric": _BLACK_IS_ZERO,
        "strip_offsets": np.cumsum([_HEADER.size, *strip_sizes[:-1]]),
        "samples_per_pixel": 1,
        "rows_per_strip": _STRIP_ROWS,
        "strip_bytes": strip_sizes,
        "sample_format": _FLOATING_POINT,
        "pixel_scale": [raster.cell_m, raster.cell_m, 0],
        "tie_point": [0, 0, 0, raster.west_x, raster.north_y, 0],
        "geo_keys": [
            (1, 1, 0, len(_GEO_KEYS)),
            *((key, 0, 1, value) for key, value in _GEO_KEYS.items()),
        ],
        "nodata": list(b"nan\0"),
    }
    content = bytearray(_HEADER.size) + b"".join(strips)
    entries = []
    content += bytes(len(content) % 2)
    for name, (tag, field_type) in _TAGS.items():
        values = np.array(fields[name], _FIELD_DTYPES[field_type]).ravel()
        is_inline = values.nbytes <= 4
        value_or_offset = (
            values.tobytes() if is_inline else struct.pack("<I", len(content))
        )
        entries.append(_IFD_ENTRY.pack(tag, field_type, len(values), value_or_offset))
        content += b"" if is_inline else values.tobytes()
    _HEADER.pack_into(content, 0, b"II", 42, len(content))
    return b"".join([content, struct.pack("<H", len(entries)), *entries, bytes(4)])


def decode(content: bytes) -> GeoRaster:
    """Deserialize a GeoTIFF written by `encode`."""
    ifd_offset = _HEADER.unpack_from(content)[2]
    tag_names = {tag: name for name, (tag, _) in _TAGS.items()}
    fields = {}
    for index in range(struct.unpack_from("<H", content, ifd_offset)[0]):
        tag, field_type, count, value = _IFD_ENTRY.unpack_from(
            content, ifd_offset + 2 + index * _IFD_ENTRY.size
        )
        is_inline = count * np.dtype(_FIELD_DTYPES[field_type]).itemsize <= 4
        source, offset = (
            (value, 0) if is_inline else (content, int.from_bytes(value, "little"))
        )
        fields[tag_names[tag]] = np.frombuffer(
            source, _FIELD_DTYPES[field_type], count, offset
        ).tolist()
    strips = (
        content[start : start + size]
        for start, size in zip(fields["strip_offsets"], fields["strip_bytes"])
    )
    pixels = np.frombuffer(b"".join(map(zlib.decompress, strips)), "<f8").reshape(
        *fields["height"], *fields["width"]
    )
    return GeoRaster(pixels, *fields["tie_point"][3:5], fields["pixel_scale"][0])
