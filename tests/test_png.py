"""PNG decoding of every form, against images that the tests encode themselves."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from quarry.sources.png import CHANNELS, DEPTHS, INTERLACED, SIGNATURE, decode_png


def chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def packed_rows(img: np.ndarray, depth: int) -> bytes:
    """Rows of samples as bytes, filtered with each of the five filters in turn."""
    out, step = b"", max(1, img.shape[2] * depth // 8)
    above = None
    for r, row in enumerate(img.reshape(len(img), -1)):
        bits = "".join(f"{v:0{depth}b}" for v in row)
        line = [int(bits[i:i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8)]
        above = above or [0] * len(line)
        coded = []
        for i, v in enumerate(line):
            a, b, c = (line[i - step] if i >= step else 0), above[i], (above[i - step] if i >= step else 0)
            p = a + b - c
            paeth = a if abs(p - a) <= abs(p - b) and abs(p - a) <= abs(p - c) else b if abs(p - b) <= abs(p - c) else c
            coded.append(v - (0, a, b, (a + b) // 2, paeth)[r % 5] & 255)
        out += bytes([r % 5, *coded])
        above = line
    return out


def encode(img: np.ndarray, color: int, depth: int, interlaced: bool, palette: bytes = b"") -> bytes:
    parts = [img[y::dy, x::dx] for x, y, dx, dy in INTERLACED] if interlaced else [img]
    data = b"".join(packed_rows(p, depth) for p in parts if p.size)
    header = struct.pack(">IIBBBBB", img.shape[1], img.shape[0], depth, color, 0, 0, interlaced)
    return (SIGNATURE + chunk(b"IHDR", header) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(("color", "depth"), [(c, d) for c, depths in DEPTHS.items() for d in depths])
def test_every_form(color, depth, interlaced):
    draw = np.random.default_rng(depth)
    for height, width in ((11, 13), (1, 1), (3, 2)):
        img = draw.integers(0, 1 << depth, (height, width, CHANNELS[color]))
        colors = draw.integers(0, 256, (1 << min(depth, 8), 3)).astype(np.uint8)
        got = decode_png(encode(img, color, depth, interlaced, colors.tobytes() if color == 3 else b""))
        want = colors[img[:, :, 0]] if color == 3 else np.floor(img[:, :, :1 if color in (0, 4) else 3] * 255 / ((1 << depth) - 1) + 0.5)
        assert got[:3] == (height, width, want.shape[2]) and got[3].tolist() == want.reshape(-1).tolist()


def test_malformed_files_raise_value_errors():
    img = np.full((2, 2, 1), 3)
    good = encode(img, 3, 8, False, bytes(12))
    bad = [encode(img, 3, 8, False, bytes(6)), encode(img, 3, 8, False, bytes(11)), encode(img, 3, 8, False), b"", b"x",
           SIGNATURE + chunk(b"IHDR", b"short") + chunk(b"IEND", b""), *(good[:n] for n in range(len(good)))]
    decode_png(good)
    for data in bad:
        with pytest.raises(ValueError):
            decode_png(data)
