"""Results stay tied to their input: several folders, other file layouts, changed tables."""

from __future__ import annotations

import pytest
from quarry.plans import climate, players, training_log
from quarry.session import output_dir
from quarry.sources.sinks import path_exists
from quarry.sources.tables import read_csv, read_table
from quarry.streaming.jobs import hit_counts_stream, training_curves_stream


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def split_dir(spark, sf_dir, tmp_path_factory):
    """The same tables, each stored as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("farm_climate", "neo_approaches", "chart_tracks", "fit_history"):
        read_table(spark, sf_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_stored_as_folders(spark, sf_dir, split_dir):
    assert rows(hit_counts_stream(spark, split_dir)) == rows(hit_counts_stream(spark, sf_dir))
    assert rows(training_curves_stream(spark, split_dir)) == rows(training_curves_stream(spark, sf_dir))
    # Progress lies outside the folder that each application names anew.
    assert path_exists(spark, f"{output_dir(spark)}/progress/*/metadata")


def test_folders_do_not_share_tables(spark, sf_dir, odd_dir):
    first = climate.climate_enriched(spark, sf_dir)
    before = first.count()
    climate.climate_enriched(spark, odd_dir).count()
    assert first.count() == before
    training_log.training_log_upsert(spark, sf_dir)
    odd = training_log.training_log_upsert(spark, odd_dir)
    assert odd.count() == read_table(spark, odd_dir, "fit_history").select("run", "epoch").distinct().count()


def test_leaders_follow_the_player_table(spark, sf_dir, tmp_path):
    seasons = read_table(spark, sf_dir, "player_seasons")
    seasons.write.parquet(f"{tmp_path}/player_seasons.parquet")
    best = players.player_leaderboard(spark, str(tmp_path)).where("rank = 1").first()["player_name"]
    seasons.where(seasons.player_name != best).write.mode("overwrite").parquet(f"{tmp_path}/player_seasons.parquet")
    assert best not in {r["player_name"] for r in players.player_leaderboard(spark, str(tmp_path)).collect()}


def test_line_breaks_make_a_season_unreadable(spark, sf_dir):
    row = read_table(spark, sf_dir, "player_seasons").where("draft_number rlike '^[0-9]+$'").limit(1)
    for change in ({"season": "2001-02\n"}, {"draft_number": "12\n"}):
        clean, quarantine = players.split_valid_seasons(row.withColumns({k: players.F.lit(v) for k, v in change.items()}))
        assert (clean.count(), quarantine.count()) == (0, 1)


def test_csv_columns_keep_their_types_beside_missing_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('name,score,n,long,flag,none,mixed\n'
                                    '" A, ""b""\nc ",1.5,3,9223372036854775808,true,,1\nNA,NA,N/A,NULL,False,<NA>,x\n')
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert [t for _, t in df.dtypes] == ["string", "double", "bigint", "double", "boolean", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(' A, "b"\nc ', 1.5, 3, 9223372036854775808.0, True, None, "1"),
                                                (None, None, None, None, False, None, "x")]
