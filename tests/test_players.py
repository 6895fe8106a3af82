"""Player analyses against DuckDB and hand-computed rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Row

from quarry.plans import players
from tests.conftest import assert_same_rows, duck


def test_leaderboard_matches_sql(spark, sf_dir):
    got = players.player_leaderboard(spark, sf_dir)
    assert_same_rows(got, duck(sf_dir, players.PLAYER_LEADERBOARD_SQL))


def test_leaderboard_worked_example(spark):
    # Made-up rows: equal averages, so only the draft term separates the players.
    rows = [("a", 20.0, 0.5, 0.2, "1"), ("a", 30.0, 0.6, 0.3, "1"), ("b", 25.0, 0.55, 0.25, "1"),
            ("c", 25.0, 0.55, 0.25, "Undrafted"), ("d", 25.0, 0.55, 0.25, "0")]
    df = spark.createDataFrame(rows, "player_name string, pts double, ts_pct double, ast_pct double, draft_number string")
    got = [tuple(r) for r in players.leaderboard(df).orderBy("rank").collect()]
    assert got == [(1, "b", 15.16), (2, "a", 12.66), (3, "c", 10.16), (4, "d", 10.16)]


def test_season_scores_match_sql(spark, sf_dir):
    assert_same_rows(players.player_season_scores(spark, sf_dir),
                     duck(sf_dir, players.PLAYER_SEASON_SCORES_SQL))


def test_leader_colleges_and_teams(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(players.leader_colleges(spark, d), duck(d, players.LEADER_COLLEGES_SQL))
        assert_same_rows(players.leader_teams(spark, d), duck(d, players.LEADER_TEAMS_SQL))


def test_player_profiles_match_sql(spark, odd_dir):
    assert_same_rows(players.player_profiles(spark, odd_dir), duck(odd_dir, players.PLAYER_PROFILES_SQL),
                     abs_tol=1e-6)


def test_leader_profile_and_peak(spark, sf_dir):
    prof = players.leader_profile(spark, sf_dir).orderBy("player_id").collect()
    assert [r.player_id for r in prof] == list(range(1, 16))
    peak = players.leader_peak_season(spark, sf_dir).collect()
    assert len(peak) == 15
    assert len({r.average_best_age for r in peak}) == 1
    assert {r.below_above_avg_best_age for r in peak} <= {"above", "below"}


def test_neighbours_skip_missing_season(spark):
    rows = [Row(player_name="p", age=20.0, season="2000-01", pts=10.0, ts_pct=0.5, ast_pct=0.1, draft_number="5"),
            Row(player_name="p", age=22.0, season="2002-03", pts=20.0, ts_pct=0.5, ast_pct=0.1, draft_number="5")]
    got = players.season_scores(spark.createDataFrame(rows)).orderBy("season").collect()
    assert got[1].prev_score == got[0].weighted_score
    assert got[0].prev_score is None and got[1].next_score is None


def test_clean_quarantines_and_dedupes(spark):
    # Made-up rows: one repeat, one bad draft number and one bad season.
    schema = "player_name string, season string, draft_number string"
    df = spark.createDataFrame([("a", "2001-02", "12"), ("a", "2001-02", "12"), ("b", "2001-02", " 7"),
                                ("c", "2001", None), ("d", "2003-04", "Undrafted")], schema)
    clean, bad = players.split_valid_seasons(df)
    assert sorted(r.player_name for r in clean.collect()) == ["a", "d"]
    assert sorted(r.player_name for r in bad.collect()) == ["b", "c"]


def test_leader_profile_and_peak_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(players.leader_profile(spark, d), duck(d, players.LEADER_PROFILE_SQL), abs_tol=1e-6)
        assert_same_rows(players.leader_peak_season(spark, d), duck(d, players.LEADER_PEAK_SEASON_SQL))


def test_career_arcs(spark):
    # Made-up careers: an early peak met again later, one season, and no score at all.
    rows = [("a", 20.0, "2000-01", 10.0), ("a", 21.0, "2001-02", 30.0), ("a", 23.0, "2003-04", 30.0), ("a", 24.0, "2004-05", None),
            ("b", 30.0, "2000-01", 5.0), ("c", 25.0, "2000-01", None), ("c", 26.0, "2001-02", None)]
    df = spark.createDataFrame([(*r, 0.5, 0.1, "Undrafted") for r in rows],
                               "player_name string, age double, season string, pts double, ts_pct double, ast_pct double, draft_number string")
    got = {r.player_name: tuple(r)[1:] for r in players.career_arcs(df).collect()}
    assert got["a"] == (4, "2001-02", 21.0, 12.12, 1, 2, pytest.approx(1 / 3))
    assert got["b"] == (1, "2000-01", 30.0, 2.12, 0, 0, None)
    assert got["c"] == (2, None, None, None, None, None, None)


def test_success_factors_match_plain_sums(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        seasons = players.read_table(spark, d, "player_seasons")
        score = {r.player_name: r.weighted_score for r in players.weighted_scores(seasons, ["player_name"]).collect()
                 if r.weighted_score is not None}
        rows = seasons.toPandas()
        got = {r.factor: r for r in players.player_success_factors(spark, d).collect()}
        assert set(got) == {"height", "weight", "country", "college", "team"}
        mean = rows.groupby("player_name")["player_height"].mean().dropna()
        mean = mean[mean.index.isin(list(score))]
        assert got["height"].n_points == len(mean)
        assert got["height"].share == pytest.approx(np.corrcoef(mean, [score[p] for p in mean.index])[0, 1] ** 2)
        points = rows.loc[rows.team_abbreviation.notna() & rows.player_name.isin(list(score)), ["player_name", "team_abbreviation"]].drop_duplicates()
        points["score"] = points.player_name.map(score)
        middle = points.score.mean()
        between = sum(len(g) * (g.mean() - middle) ** 2 for _, g in points.groupby("team_abbreviation").score)
        share = between / ((points.score - middle) ** 2).sum()
        n, k = len(points), points.team_abbreviation.nunique()
        assert (got["team"].n_points, got["team"].n_groups) == (n, k)
        assert got["team"].share == pytest.approx(share)
        assert got["team"].adjusted_share == pytest.approx(1 - (1 - share) * (n - 1) / (n - k))


def test_rivalries_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(players.leader_rivalries(spark, d), duck(d, players.LEADER_RIVALRIES_SQL))
