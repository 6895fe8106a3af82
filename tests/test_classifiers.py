"""Classifiers on made-up rows, photo scoring by templates, and draws with replacement."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.images import crop_box
from quarry.plans import climate, faces
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def ring(spark):
    """Points inside a circle, with some labels swapped."""
    rng = np.random.default_rng(6)
    x = rng.uniform(-2, 2, (500, 2))
    inside = (x ** 2).sum(axis=1) < 2
    y = np.where(rng.random(500) < 0.03, ~inside, inside)
    rows = [(float(a), float(b), float(a * a + b * b), int(label)) for (a, b), label in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, square double, y int").checkpoint()


def test_high_impact_flag(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(climate.climate_high_impact_flag(spark, folder), duck(folder, climate.CLIMATE_HIGH_IMPACT_FLAG_SQL))


def test_bilinear_crops_in_other_channel_order():
    image = np.arange(4 * 5 * 3, dtype=np.float32)
    got = crop_box(image, 4, 5, 3, 1, 0, 9, 3, 7, "bilinear", "bgr").reshape(7, 7, 3)
    crop = image.reshape(4, 5, 3)[0:3, 1:5]
    for i in range(7):
        for j in range(7):
            y, x = (min(max((k + 0.5) * m / 7 - 0.5, 0), m - 1) for k, m in ((i, 3), (j, 4)))
            top, left = int(y), int(x)
            low, right = min(top + 1, 2), min(left + 1, 3)
            value = ((1 - y + top) * ((1 - x + left) * crop[top, left] + (x - left) * crop[top, right])
                     + (y - top) * ((1 - x + left) * crop[low, left] + (x - left) * crop[low, right]))
            assert got[i, j] == pytest.approx(value[::-1] / 255, abs=1e-6)


def test_template_scoring(spark, tmp_path):
    photos = spark.createDataFrame([("p1", "joy", [0.0, 1.0]), ("p2", "joy", [1.0, 1.0]), ("p3", "fear", [9.0, 1.0])],
                                   "path string, label string, pixels array<float>")
    names = spark.createDataFrame([("anger", 0), ("fear", 1), ("joy", 2)], "label string, label_index int")
    faces.save_templates(photos, names, str(tmp_path / "model"))
    got = {r.path: r for r in faces.score_by_templates(photos, str(tmp_path / "model")).collect()}
    near, far = np.exp(-0.25 / 10), np.exp(-81 / 10)
    assert got["p1"].probs == pytest.approx([0, far / (near + far), near / (near + far)]) and got["p1"].predicted == "joy"
    assert got["p3"].predicted == "fear" and got["p3"].confidence == max(got["p3"].probs)
    faces.save_templates(photos.limit(0), names, str(tmp_path / "none"))
    assert {(r.probs, r.predicted) for r in faces.score_by_templates(photos, str(tmp_path / "none")).collect()} == {(None, None)}


def test_supplied_model_scores_every_face(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = faces.supplied_model_scoring(spark, folder)
    assert got.count() == faces.face_crops(spark, folder).count()
    assert got.where((F.size("probs") != faces.labels(spark, folder).count()) | F.col("predicted").isNull()).count() == 0
