"""Face image analyses on generated PNG files and on the small tables."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import images
from quarry.plans import faces
from quarry.sources.png import decode_png


def _png(pixels: np.ndarray, color: int) -> bytes:
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[r].tobytes() for r in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_decode_generated_png_and_skip_corrupt(spark):
    gray = (np.arange(12, dtype=np.uint8).reshape(3, 4) * 20)
    rgb = np.arange(2 * 2 * 3, dtype=np.uint8).reshape(2, 2, 3)
    h, w, c, px = decode_png(_png(gray, 0))
    assert (h, w, c) == (3, 4, 1) and px.tolist() == gray.ravel().tolist()
    assert decode_png(_png(rgb, 2))[3].tolist() == rgb.ravel().tolist()
    good = _png(gray, 0)
    # Made-up files: one valid image, one truncated copy and one non-image.
    files = spark.createDataFrame([("f/train/joy/a.png", good), ("f/train/joy/b.png", good[:40]),
                                   ("f/train/joy/c.db", b"not an image")], "path string, content binary")
    rows = {r.path: r for r in images.decode_images(files).collect()}
    assert rows["f/train/joy/a.png"].error is None and rows["f/train/joy/a.png"].label == "joy"
    assert rows["f/train/joy/b.png"].error is not None and rows["f/train/joy/c.db"].error is not None


def test_crop_box_nearest_and_bounds():
    img = np.arange(10 * 10, dtype=np.float32)
    crop = images.crop_box(img, 10, 10, 1, 8, 0, 5, 2, 4)
    out = crop.reshape(4, 4, 3)[:, :, 0] * 255
    assert out[0].tolist() == [8, 8, 9, 9] and out[3].tolist() == [18, 18, 19, 19]
    assert images.crop_box(img, 10, 10, 1, 12, 0, 5, 2, 4) is None


def test_label_index_and_weights(spark, sf_dir):
    idx = {r.label: r.label_index for r in faces.emotion_label_index(spark, sf_dir).collect()}
    assert idx == {"anger": 0, "disgust": 1, "fear": 2, "happiness": 3, "neutral": 4, "sadness": 5, "surprise": 6}
    w = faces.emotion_class_weights(spark, sf_dir).collect()
    n = sum(r.n_label for r in w)
    assert sum(r.weight * r.n_label for r in w) == pytest.approx(n)


def test_crops_shape(spark, sf_dir):
    rows = faces.face_crops(spark, sf_dir).limit(3).collect()
    assert all(len(r.pixels) == 75 * 75 * 3 and 0 <= min(r.pixels) <= max(r.pixels) <= 1 for r in rows)


def test_pictures_of_one_stored_block_are_dealt_to_tasks(spark, tmp_path):
    n, picture = 4 * faces.TASK_FILES, _png(np.zeros((4, 4), dtype=np.uint8), 0)
    pd.DataFrame({"path": [f"f/train/joy/{i}.png" for i in range(n)], "content": [picture] * n}).to_parquet(tmp_path / "image_files.parquet")
    tasks = faces.decoded_with_errors(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 4 and sum(r["count"] for r in tasks) == n


def test_pooled_cells_are_means_of_their_pixels(spark):
    pixels = np.random.default_rng(1).random((6, 6, 3)).astype(np.float32)
    spark.createDataFrame([(pixels.ravel().tolist(),)], "pixels array<float>").createOrReplaceTempView("one_picture")
    found = spark.sql(images.pooled_gray_sql(6, 2).replace("__THIS__", "one_picture")).first()
    means = pixels.astype(float).reshape(3, 2, 3, 2, 3).mean(axis=(1, 3, 4)).ravel()
    assert found["_pooled"] == pytest.approx(means.tolist()) and found["f5"] == found["_pooled"][5]


def test_augmented_copies_repeat(spark, sf_dir):
    a = faces.face_augmented_copies(spark, sf_dir, copies=2).orderBy("path", "copy").limit(4).collect()
    b = faces.face_augmented_copies(spark, sf_dir, copies=2).orderBy("path", "copy").limit(4).collect()
    assert [r.pixels for r in a] == [r.pixels for r in b]
    assert [r.copy for r in a[:2]] == [1, 2]


def test_bicubic_resize_follows_the_kernel():
    # A made-up gradient; each output pixel is the weighted mean of the pixels around it.
    img = np.random.default_rng(5).integers(0, 256, (9, 100, 1)).astype(np.float32)

    def kernel(t):
        t = abs(t)
        return 1.5 * t**3 - 2.5 * t**2 + 1 if t <= 1 else -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2 if t < 2 else 0

    def line(values, i, size):
        s = len(values) / size
        w = [kernel((j + 0.5 - (i + 0.5) * s) / max(s, 1)) for j in range(len(values))]
        return min(max(sum(a * b for a, b in zip(w, values)) / sum(w), 0), 255)

    got = images.crop_box(img.reshape(-1), 9, 100, 1, 0, 0, 100, 9, 75, "bicubic").reshape(75, 75, 3)
    for i, j in [(0, 0), (40, 31), (74, 74)]:
        expected = line([line(row[:, 0], j, 75) for row in img], i, 75) / 255
        assert got[i, j] == pytest.approx([expected] * 3, abs=1e-5)
    flat = images.crop_box(np.full(300, 77.0), 10, 10, 3, 2, 2, 5, 5, 75, "bicubic")
    assert flat == pytest.approx(np.full(75 * 75 * 3, 77 / 255))


def test_every_photo_is_scored_or_explained(spark, sf_dir):
    rows = faces.photo_emotion_scoring(spark, sf_dir).collect()
    files = {r.path for r in faces.read_table(spark, sf_dir, "image_files").select("path").collect()}
    assert len(rows) == len(files) and {r.path for r in rows} == files
    known = {r.label for r in faces.emotion_label_index(spark, sf_dir).collect()}
    assert {r.status for r in rows} <= {"scored", "no_face", "unreadable"}
    for r in rows:
        if r.status == "scored":
            assert r.emotion in known and r.confidence_text == f"{r.confidence * 100:.2f}%" and len(r.pixels) == 16875
        else:
            assert r.emotion is None and r.pixels is None and r.confidence is None


def test_classifier_reaches_its_floor(spark, sf_dir):
    rows = {r.split: r for r in faces.emotion_classifier_train(spark, sf_dir).collect()}
    assert rows["test"].accuracy >= 0.45
    scored = faces.emotion_scoring(spark, sf_dir).collect()
    assert len(scored) == rows["test"].n and all(sum(r.probs) == pytest.approx(1) for r in scored)
    classes = faces.emotion_class_probabilities(spark, sf_dir).where("is_top").count()
    assert classes == len(scored)


def test_evaluation_of_the_sample(spark, sf_dir):
    sample = faces.emotion_eval_sample(spark, sf_dir).groupBy("label").count().collect()
    assert all(r["count"] <= 100 for r in sample)
    cells = faces.emotion_confusion_matrix(spark, sf_dir).toPandas()
    assert len(cells) == 49 and cells["n"].sum() == sum(r["count"] for r in sample)
    report = {r.label: r.support for r in faces.emotion_evaluation_report(spark, sf_dir).collect()}
    assert all(report[r.label] == r["count"] for r in sample)


def test_repeated_pictures(spark, odd_dir):
    one, other = np.full((2, 3), 9, np.uint8), np.full((3, 2), 9, np.uint8)  # the same pixels in another shape
    files = spark.createDataFrame([("f/train/joy/b.png", _png(one, 0)), ("f/test/joy/a.png", _png(one, 0) + b"tail"),
                                   ("f/train/fear/c.png", _png(other, 0)), ("f/train/fear/d.png", b"not an image")],
                                  "path string, content binary")
    decoded = images.decode_images(files).where("error is null")
    assert [tuple(r) for r in faces.repeated_pictures(decoded).collect()] == [
        ("f/test/joy/a.png", ["f/test/joy/a.png", "f/train/joy/b.png"], 2, ["joy"], True, False)]
    held = {}
    for r in faces.face_images_decoded(spark, odd_dir).collect():
        held.setdefault((r.height, r.width, tuple(r.pixels)), []).append(r.path)
    found = faces.face_split_leaks(spark, odd_dir).collect()
    assert sorted(r.paths for r in found) == sorted(sorted(p) for p in held.values() if len(p) > 1)


@pytest.mark.parametrize("work", [images.decode_images, images.crop_faces, images.augment])
def test_pixels_leave_a_task_in_small_parts(spark, monkeypatch, work):
    png, count = _png(np.full((75, 75), 9, np.uint8), 0), 3 * images.FRAME_BYTES // (75 * 75 * 4)
    batch = pd.DataFrame({"path": [f"f/train/joy/{i}.png" for i in range(count)], "label": "joy", "content": png, "x": 0, "y": 0,
                          "w": 75, "h": 75, "pixels": [np.zeros(75 * 75 * 3, np.float32)] * count})
    runs, files = [], spark.createDataFrame(batch.head(1))
    monkeypatch.setattr(type(files), "mapInPandas", lambda rows, run, schema: runs.append(run))
    work(files)
    parts = list(runs[0]([batch]))
    assert [path for part in parts for path in part["path"]] == batch["path"].tolist()
    assert all(sum(p.nbytes for p in part["pixels"][:-1]) < images.FRAME_BYTES for part in parts)
