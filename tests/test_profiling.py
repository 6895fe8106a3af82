"""Profiles of the odd tables against pandas computations of the same numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.plans import profiling
from tests.conftest import assert_same_rows, duck


def _pdf(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_null_profile_counts(spark, odd_dir):
    got = {(r.table_name, r.column): r.n_missing for r in profiling.null_profile(spark, odd_dir).collect()}
    for table in ("chart_tracks", "farm_climate", "neo_approaches"):
        pdf = _pdf(odd_dir, table)
        for col in pdf.columns:
            assert got[(table, col)] == int(pdf[col].isna().sum()), (table, col)


def test_table_profile_types_and_counts(spark, odd_dir):
    rows = {(r.table_name, r.column): r for r in profiling.table_profile(spark, odd_dir).collect()}
    assert rows[("fit_history", "logged_at")].data_type == "timestamp"
    assert rows[("neo_approaches", "id")].data_type == "bigint"
    pdf = _pdf(odd_dir, "player_seasons")
    assert rows[("player_seasons", "pts")].non_null == int(pdf["pts"].notna().sum())
    assert rows[("player_seasons", "season")].position == 21


def test_numeric_summary_matches_pandas(spark, odd_dir):
    got = {(r.table_name, r.column): r for r in profiling.numeric_summary(spark, odd_dir).collect()}
    pdf = _pdf(odd_dir, "farm_climate")
    for col in ("average_temperature_c", "extreme_weather_events", "year"):
        s = pdf[col].dropna().astype(float)
        r = got[("farm_climate", col)]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(s.mean())
        assert r.std == pytest.approx(s.std())
        assert r.q25 == pytest.approx(np.quantile(s, 0.25))
        assert r.q75 == pytest.approx(np.quantile(s, 0.75))
        assert (r.min, r.max) == (s.min(), s.max())
    assert ("neo_approaches", "sentry_object") not in got


def test_cardinality_counts_null_as_value(spark, odd_dir):
    got = {(r.table_name, r.column): r.n_distinct for r in profiling.column_cardinality(spark, odd_dir).collect()}
    pdf = _pdf(odd_dir, "player_seasons")
    for col in ("college", "draft_number", "pts"):
        assert got[("player_seasons", col)] == pdf[col].nunique(dropna=False)
    assert ("image_files", "content") not in got


def test_value_frequencies_match_sql(spark, odd_dir):
    assert_same_rows(profiling.value_frequencies(spark, odd_dir), duck(odd_dir, profiling.VALUE_FREQUENCIES_SQL))


def test_first_last_rows(spark, odd_dir):
    rows = profiling.first_last_rows(spark, odd_dir).collect()
    pdf = _pdf(odd_dir, "neo_approaches")
    cols = list(pdf.columns)
    ordered = pdf.sort_values(cols, na_position="first", kind="stable")
    heads = [r for r in rows if r.part == "head"]
    assert [r.id for r in sorted(heads, key=lambda r: r.position)] == list(ordered["id"].iloc[:5])
    tails = sorted((r for r in rows if r.part == "tail"), key=lambda r: r.position)
    assert [r.position for r in tails] == list(range(len(pdf) - 4, len(pdf) + 1))
    assert [r.id for r in tails] == list(ordered["id"].iloc[-5:])


def test_sample_rows_exact_and_repeatable(spark, odd_dir):
    a = profiling.sample_rows(spark, odd_dir, n=4, seed=9).collect()
    b = profiling.sample_rows(spark, odd_dir, n=4, seed=9).collect()
    assert len(a) == 4 and sorted(map(str, a)) == sorted(map(str, b))


def test_approximations_within_bounds(spark, sf_dir):
    for r in profiling.approx_distinct_counts(spark, sf_dir).collect():
        exact = duck(sf_dir, f"SELECT count(DISTINCT {r.column}) AS n FROM chart_tracks")["n"][0]
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
    pdf = _pdf(sf_dir, "chart_tracks")["popularity"].dropna().to_numpy()
    for r in profiling.approx_quantiles(spark, sf_dir).collect():
        if r.table_name == "chart_tracks":
            below = (pdf <= r.value).sum()
            assert abs(below - r.p * r.n) <= 0.01 * r.n + 1 and r.n == len(pdf)
