"""The song catalogue against DuckDB; niches, hit factors and team gains against numpy and small cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.clusters import group_similar
from quarry.plans import songs
from quarry.plans.tracks import AUDIO_FEATURES
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["song_catalog", "collaboration_gains"])
def test_matches_sql(spark, sf_dir, odd_dir, name):
    for d in (sf_dir, odd_dir):
        assert_same_rows(getattr(songs, name)(spark, d), duck(d, getattr(songs, name.upper() + "_SQL")))


def _points(table) -> np.ndarray:
    x = table[AUDIO_FEATURES].to_numpy(float)
    spread = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(spread == 0, 1, spread)


def _plain_k_means(x: np.ndarray, k: int, rng: np.random.Generator) -> float:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(100):
        near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[near == j].mean(axis=0) if (near == j).any() else centres[j] for j in range(k)])
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_niches_are_tight_and_repeat(spark, sf_dir):
    placed = songs.niches(spark, sf_dir).toPandas()
    assert len(placed) == songs.songs(spark, sf_dir).dropna(subset=AUDIO_FEATURES).count()
    x, niche = _points(placed), placed["niche"].to_numpy()
    sizes = np.bincount(niche)[1:]
    assert len(sizes) == songs.NICHES and (np.diff(sizes) <= 0).all() and sizes[-1] > 0
    centres = np.array([x[niche == j].mean(axis=0) for j in range(1, len(sizes) + 1)])
    distances = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    own = distances[np.arange(len(x)), niche - 1]
    assert np.allclose(own, placed["distance"])
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    rng = np.random.default_rng(1)
    assert (own ** 2).sum() <= 1.1 * min(_plain_k_means(x, songs.NICHES, rng) for _ in range(20))
    again = songs.song_niches(spark, sf_dir).toPandas()
    key = [*songs.SONG, "niche"]
    assert placed[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()


def test_clusters_of_few_and_of_no_points(spark):
    rows = spark.createDataFrame([(i, float(i % 3), 7.0) for i in range(9)] + [(9, None, 7.0)], "id int, x double, same double")
    placed = group_similar(rows, ["id"], ["x", "same"], k=5).collect()
    assert len(placed) == 9 and len({r.cluster for r in placed}) == 3 and all(r.distance < 1e-9 for r in placed)
    assert len({(r.x, r.cluster) for r in placed}) == 3
    assert group_similar(rows.where("x is null"), ["id"], ["x"], k=2).count() == 0


def test_niche_growth_by_hand(spark):
    audio = {f: 0.5 for f in AUDIO_FEATURES}
    songs_of = [(1, "2020-01-01", "pop", True), (1, "2020-01-02", "pop", False), (1, None, "rock", False),
                (2, "2020-01-02", "rock", False), (2, "2021-05-05", "jazz", True)]
    rows = spark.createDataFrame([{"niche": n, "day": d, "genre": g, "is_hit": h, **audio} for n, d, g, h in songs_of])
    got = {r.niche: r for r in songs.niche_growth(rows.withColumn("release_date", F.to_date("day"))).collect()}
    # Half of the four dated songs are out by 2 January 2020.
    assert (got[2].newer_share, got[1].newer_share) == (1.0, 0.0) and got[1].older_share == pytest.approx(2 / 3)
    assert (got[2].rank, got[1].rank) == (1, 2) and (got[1].main_genre, got[2].main_genre) == ("pop", "jazz")
    undated = songs.niche_growth(rows.withColumn("release_date", F.lit(None).cast("date"))).orderBy("niche").collect()
    assert [(r.rank, r.growth) for r in undated] == [(1, None), (2, None)]


def test_emerging_niches_keep_their_laws(spark, sf_dir):
    rows = songs.emerging_niches(spark, sf_dir).toPandas()
    assert rows["newer_share"].sum() == pytest.approx(1) and rows["older_share"].sum() == pytest.approx(1)
    assert rows["growth"].sum() == pytest.approx(0, abs=1e-9) and rows["n_songs"].sum() == songs.song_niches(spark, sf_dir).count()
    assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_hit_factors_minimise_the_loss(spark, request, folder):
    catalogue = songs.songs(spark, request.getfixturevalue(folder))
    got = {r.factor: r for r in songs.success_odds(catalogue).collect()}
    table = catalogue.toPandas()
    table["duration_min"] = table["duration_ms"] / 60000
    table["log_followers"] = np.log1p(table["artist_followers"])
    table["co_artists"] = table["artist"].str.contains(" - ", regex=False).astype(float)
    columns = {}
    for c in [*AUDIO_FEATURES, *songs.LYRIC_THEMES, "duration_min", "log_followers", "co_artists"]:
        v = table[c].astype(float)
        assert got[c].n_songs == v.notna().sum()
        columns[c] = ((v - v.mean()) / (v.std(ddof=0) or 1)).fillna(0).to_numpy()
    for c in songs.TEXT_FACTORS:
        for value, n in table[c].value_counts().items():
            assert got[f"{c}: {value}"].n_songs == n
            columns[f"{c}: {value}"] = (table[c] == value).astype(float).to_numpy()
    assert set(columns) == set(got)
    x, y = np.column_stack([*columns.values(), np.ones(len(table))]), table["is_hit"].astype(float).to_numpy()
    penalty = np.r_[np.ones(len(columns)), 0]
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-12), x.T @ (p - y) + penalty * w)
    for name, coefficient in zip(columns, w):
        assert got[name].odds_ratio == pytest.approx(math.exp(coefficient), rel=1e-4), name


def test_no_odds_without_both_outcomes(spark, sf_dir):
    catalogue = songs.songs(spark, sf_dir)
    assert {r.odds_ratio for r in songs.success_odds(catalogue.where("not is_hit")).collect()} == {None}
    assert {r.n_songs for r in songs.success_odds(catalogue.limit(0)).collect()} == {0}
    untold = catalogue.withColumns({c: F.lit(None).cast("string") for c in songs.TEXT_FACTORS})
    assert len(songs.success_odds(untold).collect()) == 18
