"""Image tables: decoding, cropping, resizing, augmentation and pooling.

An image row holds ``height, width, channels`` and ``pixels``, an array of floats row
by row from the top, channels interleaved (R, G, B for colour). Decoding, cropping with
nearest-neighbour resizing, and the random affine copies run in Arrow-batched
``mapInPandas`` tasks with a small numpy helper per image (element-by-element array
expressions over 16,875 values per image would be rebuilt inside every consumer).
Pooling for the classifier is a native SQL expression, so it can live in a saved
pipeline.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.png import decode_png

DECODED_SCHEMA = ("path string, split string, label string, height int, width int, channels int, "
                  "pixels array<float>, error string")
FRAME_BYTES = 8 << 20  # pixels that a task hands on at once


def _frames(rows: Iterable[tuple], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """``rows`` in data frames of about ``FRAME_BYTES`` of pixels, one picture at least.

    Thousands of small files fit one batch, and their pixels take many times their space.
    """
    place, held, size = columns.index("pixels"), [], 0
    for row in rows:
        held.append(row)
        size += 0 if row[place] is None else row[place].nbytes
        if size >= FRAME_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _folders(path: str) -> tuple[str | None, str | None]:
    parts = path.split("/")
    if len(parts) < 3:
        return None, None
    return parts[-3], parts[-2]


def _decoded(path: str, content: bytes | None) -> tuple:
    try:
        h, w, c, px = decode_png(bytes(content) if content is not None else b"")
        return path, *_folders(path), h, w, c, px.astype(np.float32), None
    except ValueError as exc:
        return path, *_folders(path), None, None, None, None, str(exc)


def _decode_batches(batches):
    for pdf in batches:
        yield from _frames(map(_decoded, pdf["path"], pdf["content"]),
                           ["path", "split", "label", "height", "width", "channels", "pixels", "error"])


def decode_images(files: DataFrame) -> DataFrame:
    """Decode ``path, content`` rows. Undecodable files keep a row with ``error`` set
    and NULL pixels, so the caller can count and drop them without failing the job."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def _nearest(img: np.ndarray, size: int) -> np.ndarray:
    rows, cols = ((np.arange(size) * m) // size for m in img.shape[:2])
    return img[np.ix_(rows, cols)]


def _bicubic_weights(length: int, size: int) -> np.ndarray:
    """What each of ``length`` pixels adds to each of ``size`` output pixels (cubic convolution, a = -0.5)."""
    scale = length / size
    t = np.abs((np.arange(length) + 0.5 - (np.arange(size)[:, None] + 0.5) * scale) / max(scale, 1.0))
    near, far = 1.5 * t ** 3 - 2.5 * t ** 2 + 1, -0.5 * t ** 3 + 2.5 * t ** 2 - 4 * t + 2
    weights = np.where(t <= 1, near, np.where(t < 2, far, 0.0))
    return weights / weights.sum(axis=1, keepdims=True)


def _bicubic(img: np.ndarray, size: int) -> np.ndarray:
    wide = np.clip(np.einsum("jx,yxc->yjc", _bicubic_weights(img.shape[1], size), img), 0, 255)
    return np.clip(np.einsum("iy,yjc->ijc", _bicubic_weights(img.shape[0], size), wide), 0, 255)


def _bilinear(img: np.ndarray, size: int) -> np.ndarray:
    """Mixes the two nearest pixels on each axis; places beyond the outer pixels take their values."""
    for axis in (0, 1):
        length = img.shape[axis]
        at = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
        low = at.astype(int)
        share = (at - low).reshape((-1, 1, 1) if axis == 0 else (1, -1, 1))
        img = np.take(img, low, axis) * (1 - share) + np.take(img, np.minimum(low + 1, length - 1), axis) * share
    return img


RESIZERS = {"nearest": _nearest, "bilinear": _bilinear, "bicubic": _bicubic}


def crop_box(pixels: np.ndarray, height: int, width: int, channels: int, x: int, y: int, w: int, h: int,
             size: int, resize: str = "nearest", order: str = "rgb") -> np.ndarray | None:
    """Crop to the box (cut to the image), resize to ``size x size``, repeat gray into RGB and
    scale to 0..1. ``None`` when the crop is empty. With ``nearest``, output ``(i, j)`` takes crop
    pixel ``(floor(i ch / size), floor(j cw / size))``; ``bilinear`` and ``bicubic`` are smooth.
    ``order`` is that of the channels, ``rgb`` or ``bgr``."""
    img = pixels.reshape(height, width, channels)[max(y, 0):max(y + h, 0), max(x, 0):max(x + w, 0)]
    if not img.size:
        return None
    out = RESIZERS[resize](img, size)
    if channels == 1:
        out = np.repeat(out, 3, axis=2)
    elif order == "bgr":
        out = out[:, :, ::-1]
    return (out.astype(np.float32) / np.float32(255.0)).reshape(-1)


def crop_faces(files: DataFrame, size: int = 75, resize: str = "nearest", order: str = "rgb") -> DataFrame:
    """Decode each file and crop it to its ``x, y, w, h`` box (NULL without one), in one task.

    One row per file: ``path, split, label, status, pixels``. ``status`` is ``unreadable``,
    ``no_face`` (no box, or an empty crop) or ``face``; only faces have ``pixels``. Encoded
    files and small crops move between tasks, never the decoded images.
    """
    def cropped(path, content, *box):
        status, crop = "no_face", None
        try:
            h, w, c, px = decode_png(bytes(content) if content is not None else b"")
            if not any(pd.isna(v) for v in box):
                crop = crop_box(px.astype(np.float32), h, w, c, *map(int, box), size, resize, order)
        except ValueError:
            status = "unreadable"
        return path, *_folders(path), status if crop is None else "face", crop

    def run(batches):
        for pdf in batches:
            yield from _frames(map(cropped, *(pdf[c] for c in ("path", "content", "x", "y", "w", "h"))),
                               ["path", "split", "label", "status", "pixels"])

    ship_package(files.sparkSession)
    return files.select("path", "content", "x", "y", "w", "h").mapInPandas(
        run, "path string, split string, label string, status string, pixels array<float>")


def pooled_gray_sql(size: int = 75, block: int = 5, prefix: str = "f") -> str:
    """SELECT that averages ``block x block x 3`` cells of a ``size x size`` RGB image into
    ``(size / block)^2`` gray features named ``<prefix>0 ..``; usable in a saved pipeline."""
    cells, row = size // block, size * 3
    # Places of a cell's first value and, from there, of all its values: plain numbers, not worked out again for every value.
    starts = ", ".join(str(r * block * row + c * block * 3) for r in range(cells) for c in range(cells))
    steps = ", ".join(str(r * row + v) for r in range(block) for v in range(block * 3))
    inner = (f"transform(array({starts}), start -> aggregate(array({steps}), CAST(0 AS DOUBLE), "
             f"(acc, step) -> acc + pixels[start + step]) / {block * block * 3})")
    cols = ", ".join(f"_pooled[{i}] AS {prefix}{i}" for i in range(cells * cells))
    return f"SELECT *, {cols} FROM (SELECT *, {inner} AS _pooled FROM __THIS__)"


def _draw(seed: int, path: str, copy: int, what: str) -> float:
    h = int.from_bytes(hashlib.blake2b(f"{seed}|{path}|{copy}|{what}".encode(), digest_size=8).digest(), "big")
    return (h >> 11) / float(1 << 53)


def affine_copy(pixels: np.ndarray, size: int, seed: int, path: str, copy: int) -> np.ndarray:
    """One random affine copy of a ``size x size x 3`` image: rotation up to 15 degrees,
    shifts up to 10%, shear up to 0.1, zoom 0.9-1.1 and a horizontal flip with
    probability 1/2; points outside take the nearest edge pixel."""
    img = pixels.reshape(size, size, 3)
    u = {k: _draw(seed, path, copy, k) for k in ("rot", "tx", "ty", "shear", "zx", "zy", "flip")}
    theta = math.radians((u["rot"] * 2 - 1) * 15)
    tx, ty = (u["tx"] * 2 - 1) * 0.1 * size, (u["ty"] * 2 - 1) * 0.1 * size
    shear = (u["shear"] * 2 - 1) * 0.1
    zx, zy = 0.9 + 0.2 * u["zx"], 0.9 + 0.2 * u["zy"]
    centre = (size - 1) / 2.0
    rot = np.array([[math.cos(theta), -math.sin(theta)], [math.sin(theta), math.cos(theta)]])
    sh = np.array([[1.0, -math.sin(shear)], [0.0, math.cos(shear)]])
    zoom = np.diag([zy, zx])
    m = rot @ sh @ zoom
    rows, cols = np.mgrid[0:size, 0:size].astype(np.float64)
    coords = np.stack([rows.ravel() - centre, cols.ravel() - centre])
    src = m @ coords
    src_r = np.clip(np.rint(src[0] + centre + ty), 0, size - 1).astype(int)
    src_c = np.clip(np.rint(src[1] + centre + tx), 0, size - 1).astype(int)
    out = img[src_r, src_c].reshape(size, size, 3)
    if u["flip"] < 0.5:
        out = out[:, ::-1, :]
    return np.ascontiguousarray(out).reshape(-1).astype(np.float32)


def augment(crops: DataFrame, copies: int = 1, seed: int = 42, size: int = 75) -> DataFrame:
    """``copies`` random affine copies of every crop; draws depend on path, copy and seed."""
    def run(batches):
        for pdf in batches:
            made = ((path, copy, label, affine_copy(np.asarray(px, dtype=np.float32), size, seed, path, copy))
                    for path, label, px in zip(pdf["path"], pdf["label"], pdf["pixels"]) for copy in range(1, copies + 1))
            yield from _frames(made, ["path", "copy", "label", "pixels"])

    ship_package(crops.sparkSession)
    return crops.select("path", "label", "pixels").mapInPandas(
        run, "path string, copy int, label string, pixels array<float>")
