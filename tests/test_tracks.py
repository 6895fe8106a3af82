"""Chart track analyses against DuckDB, plus checks of sampling and cleaning rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_ymd, season_of
from quarry.functions.numeric import to_number
from quarry.plans import tracks
from tests.conftest import assert_same_rows, duck

SQL_CHECKED = [
    ("artist_country_reach", tracks.ARTIST_COUNTRY_REACH_SQL),
    ("artist_breakout_ranking", tracks.ARTIST_BREAKOUT_RANKING_SQL),
    ("hit_songs", tracks.HIT_SONGS_SQL),
    ("hit_genre_counts", tracks.HIT_GENRE_COUNTS_SQL),
    ("hits_by_release_date", tracks.HITS_BY_RELEASE_DATE_SQL),
    ("hit_release_seasons", tracks.HIT_RELEASE_SEASONS_SQL),
    ("top_genre_popularity_share", tracks.TOP_GENRE_POPULARITY_SHARE_SQL),
    ("top_genre_country_counts", tracks.TOP_GENRE_COUNTRY_COUNTS_SQL),
    ("release_format_share", tracks.RELEASE_FORMAT_SHARE_SQL),
    ("artist_hit_ranking", tracks.ARTIST_HIT_RANKING_SQL),
    ("regional_hit_profiles", tracks.REGIONAL_HIT_PROFILES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    got = getattr(tracks, name)(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir, sql), abs_tol=1e-7)


def test_clean_matches_sql(spark, sf_dir):
    got = tracks.clean(spark, sf_dir).drop("_row_key")
    assert_same_rows(got, duck(sf_dir, tracks.CHART_TRACKS_CLEAN_SQL))


def test_number_and_date_rules(spark):
    # Made-up tokens, including malformed ones.
    df = spark.createDataFrame([(" 1.5 ", "2017-1-5"), ("n-a", "2017"), ("NaN", "0000-00-00"), ("0.71d", None),
                                ("3:21", "2019-02-30"), ("1e3", "2019-06-01"), (".5", "2019-12-31")],
                               "t string, d string")
    rows = df.select(to_number("t").alias("n"), parse_ymd("d").alias("d"),
                     season_of(parse_ymd("d")).alias("s")).collect()
    assert [r.n for r in rows] == [1.5, None, None, None, None, 1000.0, 0.5]
    assert [r.s for r in rows] == ["Winter", "Winter", "Winter", "Winter", "Winter", "Summer", "Winter"]
    assert rows[0].d is not None and rows[1].d is None and rows[4].d is None


def test_hit_feature_sample_size_and_spread(spark, sf_dir):
    rows = tracks.hit_feature_comparison(spark, sf_dir).collect()
    hits = tracks.hit_songs(spark, sf_dir).count()
    assert len(rows) == 8 and all(r.n_hits == hits == r.n_sample for r in rows)
    # The sample mean must lie near the non-hit mean (within four standard errors).
    rows_all = tracks.clean(spark, sf_dir)
    others = tracks.non_hits(rows_all, tracks.select_hits(rows_all))
    ref = others.agg(F.avg("energy").alias("m"), F.stddev("energy").alias("s")).collect()[0]
    got = [r for r in rows if r.feature == "energy"][0].other_mean
    assert abs(got - ref.m) <= 4 * ref.s / hits ** 0.5


def test_sample_repeats_for_same_seed(spark, sf_dir, tmp_path):
    rows = spark.read.parquet(f"{sf_dir}/chart_tracks.parquet")
    rows.repartition(5, "title").write.parquet(f"{tmp_path}/chart_tracks.parquet")  # stored otherwise
    a, b = (sorted(map(tuple, tracks.hit_feature_comparison(spark, folder, seed=7).collect())) for folder in (sf_dir, str(tmp_path)))
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[2] == pytest.approx(y[2], rel=1e-12)


def test_shares_sum_to_one(spark, sf_dir):
    shares = tracks.top_genre_popularity_share(spark, sf_dir).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)
    per_genre = {}
    for r in tracks.genre_season_shares(spark, sf_dir).collect():
        per_genre[r.genre] = per_genre.get(r.genre, 0) + r.share
    assert all(v == pytest.approx(1.0) for v in per_genre.values())


def test_top_song_comparison_positions(spark, sf_dir):
    rows = tracks.artist_top_song_comparison(spark, sf_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("name", ["artist_song_table", "follower_popularity_scaled", "genre_season_shares"])
def test_more_matches_sql(spark, sf_dir, name):
    got = getattr(tracks, name)(spark, sf_dir)
    assert_same_rows(got, duck(sf_dir, getattr(tracks, name.upper() + "_SQL")), rel=1e-9, abs_tol=1e-9)


def test_preference_trends_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(tracks.hit_preference_trends(spark, d), duck(d, tracks.HIT_PREFERENCE_TRENDS_SQL))
