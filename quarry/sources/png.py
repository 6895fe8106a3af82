"""A small PNG decoder (zlib + numpy) used inside Spark tasks.

Supports every colour type, bit depth and interlacing. A truncated or malformed file, a bad
checksum or a non-PNG file raises ``ValueError``, which the caller turns into a skipped row.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths that each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column and row, and steps between columns and rows, of the seven interlaced images.
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while pos < len(data):
        if pos + 8 > len(data):
            raise ValueError("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            raise ValueError("truncated chunk")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            raise ValueError("bad chunk checksum")
        yield kind, body
        pos += 12 + length
        if kind == b"IEND":
            return
    raise ValueError("missing end chunk")


def _unfilter(rows: np.ndarray, step: int) -> np.ndarray:
    """Undo the filter named by each row's first byte; ``step`` is the bytes from pixel to pixel."""
    out = np.zeros((len(rows) + 1, rows.shape[1] - 1), dtype=np.uint8)  # starts with a row of zeros
    for r, row in enumerate(rows):
        kind, line, above = int(row[0]), row[1:], out[r]
        if kind == 0:
            out[r + 1] = line
        elif kind == 1:  # difference from the pixel to the left
            out[r + 1] = np.cumsum(line.reshape(-1, step), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:  # from the pixel above
            out[r + 1] = line + above
        elif kind in (3, 4):  # from their mean, or from the neighbour nearest to left + above - corner
            up, done = [0] * step + above.tolist(), [0] * step
            for i, value in enumerate(line.tolist()):
                left, high, corner = done[i], up[i + step], up[i]
                if kind == 3:
                    near = (left + high) >> 1
                else:
                    near = min((left, high, corner), key=lambda v: abs(left + high - corner - v))
                done.append(value + near & 255)
            out[r + 1] = done[step:]
        else:
            raise ValueError("unknown filter")
    return out[1:]


def _samples(rows: np.ndarray, width: int, samples: int, depth: int) -> np.ndarray:
    """Unpack rows of bytes to sample values, ``height x width x samples``."""
    if depth == 16:
        values = rows.reshape(len(rows), -1, 2).astype(np.uint16) @ np.array([256, 1], dtype=np.uint16)
    elif depth == 8:
        values = rows
    else:
        bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
        values = (bits @ (1 << np.arange(depth)[::-1])).astype(np.uint16)
    return values[:, :width * samples].reshape(len(rows), width, samples)


def decode_png(data: bytes) -> tuple[int, int, int, np.ndarray]:
    """Decode to ``(height, width, channels, pixels)``: channels 1 (gray) or 3 (RGB);
    pixels are uint8 values row by row with channels interleaved. Other depths are scaled to
    0-255, transparency is left out. Anything that isn't a valid PNG raises ``ValueError``."""
    if not data or data[:8] != SIGNATURE:
        raise ValueError("not a PNG file")
    header, idat, palette = None, [], None
    for kind, body in _chunks(data):
        if kind == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise ValueError("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
    if header is None or not idat:
        raise ValueError("missing image data")
    width, height, depth, color, compression, filtering, interlace = header
    if depth not in DEPTHS.get(color, ()) or compression or filtering or interlace > 1 or not width or not height:
        raise ValueError("bad header")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise ValueError("bad compressed data") from exc
    samples = CHANNELS[color]
    grids = INTERLACED if interlace else [(0, 0, 1, 1)]
    shapes = [(len(range(y, height, dy)), len(range(x, width, dx))) for x, y, dx, dy in grids]
    strides = [-(-w * samples * depth // 8) + 1 for _, w in shapes]
    sizes = [h * s if w else 0 for (h, w), s in zip(shapes, strides)]
    if raw.size != sum(sizes):
        raise ValueError("wrong data size")
    img, begin = np.zeros((height, width, samples), dtype=np.uint16), 0
    for (x, y, dx, dy), (_, w), stride, size in zip(grids, shapes, strides, sizes):
        if size:
            rows = _unfilter(raw[begin:begin + size].reshape(-1, stride), max(1, samples * depth // 8))
            img[y::dy, x::dx] = _samples(rows, w, samples, depth)
        begin += size
    if color == 3:
        if palette is None or img.max() >= len(palette):
            raise ValueError("colour missing in the palette")
        img = palette[img[:, :, 0]]
    else:
        most = (1 << depth) - 1
        img = ((img[:, :, :3 if samples > 2 else 1].astype(np.uint32) * 255 + most // 2) // most).astype(np.uint8)
    return height, width, img.shape[2], img.reshape(-1)
