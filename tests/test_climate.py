"""Climate analyses against DuckDB, plus hand-checked geometry and bands."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from quarry.plans import climate
from tests.conftest import assert_same_rows, duck

SQL_CHECKED = [
    ("climate_trend_slopes", climate.CLIMATE_TREND_SLOPES_SQL),
    ("country_centroids", climate.COUNTRY_CENTROIDS_SQL),
    ("climate_enriched", climate.CLIMATE_ENRICHED_SQL),
    ("climate_yearly_trends", climate.CLIMATE_YEARLY_TRENDS_SQL),
    ("climate_period_comparison", climate.CLIMATE_PERIOD_COMPARISON_SQL),
    ("country_crop_lists", climate.COUNTRY_CROP_LISTS_SQL),
    ("country_region_emissions", climate.COUNTRY_REGION_EMISSIONS_SQL),
    ("crop_yield_totals", climate.CROP_YIELD_TOTALS_SQL),
    ("region_target_encoding", climate.REGION_TARGET_ENCODING_SQL),
    ("continent_row_shares", climate.CONTINENT_ROW_SHARES_SQL),
    ("continent_strategy_counts", climate.CONTINENT_STRATEGY_COUNTS_SQL),
    ("economic_outlier_report", climate.ECONOMIC_OUTLIER_REPORT_SQL),
    ("climate_measure_outliers", climate.CLIMATE_MEASURE_OUTLIERS_SQL),
    ("impact_target_scaled", climate.IMPACT_TARGET_SCALED_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    got = getattr(climate, name)(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir, sql), rel=1e-9, abs_tol=1e-7)


def test_latitude_bands_cover_all_bands(spark, sf_dir):
    rows = climate.latitude_band_countries(spark, sf_dir).collect()
    assert sorted((r.band_step, r.band_lo) for r in rows if r.band_step == 40) == [(40, -90), (40, -50), (40, -10), (40, 30)]
    assert len([r for r in rows if r.band_step == 10]) == 18
    assert all(r.n_countries == len(r.countries) for r in rows)


def test_histogram_counts_every_value(spark, sf_dir):
    rows = climate.column_histograms(spark, sf_dir).collect()
    totals = {}
    for r in rows:
        totals[r.column] = totals.get(r.column, 0) + r.n
    expected = duck(sf_dir, "SELECT count(average_temperature_c) AS n FROM farm_climate")["n"][0]
    assert totals["average_temperature_c"] == expected
    assert {r.bin for r in rows} == set(range(30))


def test_box_stats_whiskers_inside_data(spark, sf_dir):
    for r in climate.box_plot_stats(spark, sf_dir).collect():
        assert r.q1 <= r.median <= r.q3
        reach = 1.5 * (r.q3 - r.q1)
        assert r.q1 - reach <= r.whisker_lo <= r.q1 and r.q3 <= r.whisker_hi <= r.q3 + reach


def test_correlations_symmetric(spark, sf_dir):
    rows = {(r.subset, r.col_a, r.col_b): r.corr for r in climate.climate_correlations(spark, sf_dir).collect()}
    for (s, a, b), c in rows.items():
        other = rows[(s, b, a)]
        assert (c is None and other is None) or c == pytest.approx(other)


def test_dimension_values_match_sql(spark, odd_dir):
    assert_same_rows(climate.climate_dimension_values(spark, odd_dir), duck(odd_dir, climate.CLIMATE_DIMENSION_VALUES_SQL))


def test_histograms_match_sql(spark, odd_dir):
    assert_same_rows(climate.column_histograms(spark, odd_dir), duck(odd_dir, climate.COLUMN_HISTOGRAMS_SQL),
                     abs_tol=1e-9)


def test_yield_drivers_match_least_squares(spark, sf_dir):
    rows = climate.farm(spark, sf_dir).select("country", climate.YIELD, *climate.YIELD_FACTORS).toPandas()
    expected = []
    for country, group in rows.groupby("country"):
        group = group.dropna()
        x, y = group[climate.YIELD_FACTORS].to_numpy(float), group[climate.YIELD].to_numpy()
        effects, r2 = [None] * 9, None
        if len(group) > 9:
            design = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
            effects = np.linalg.lstsq(design, y, rcond=None)[0]
            r2 = 1 - ((y - design @ effects) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        expected += [(country, f, e, r2, len(group)) for f, e in zip(climate.YIELD_FACTORS, effects[1:])]
    assert_same_rows(climate.crop_yield_drivers(spark, sf_dir),
                     pd.DataFrame(expected, columns=["country", "factor", "effect", "r2", "n_rows"]), rel=1e-7)


def test_yield_drivers_without_unique_solution(spark):
    # Made-up rows: in "twin" two factors are multiples of each other, "gap" lacks every yield.
    rng = np.random.default_rng(1)
    rows = []
    for country in ("fine", "twin", "gap"):
        for values in rng.normal(size=(30, 9)):
            if country == "twin":
                values[1] = 3 * values[0]
            rows.append((country, *map(float, values[:8]), None if country == "gap" else float(values[8])))
    df = spark.createDataFrame(rows, "country string, " + ", ".join(f"{c} double" for c in [*climate.YIELD_FACTORS, climate.YIELD]))
    got = {(r.country, r.effect is None, r.r2 is None, r.n_rows) for r in climate.yield_drivers(df).collect()}
    assert got == {("fine", False, False, 30), ("twin", True, True, 30), ("gap", True, True, 0)}


def test_strategy_gains(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(climate.adaptation_strategy_gains(spark, d), duck(d, climate.ADAPTATION_STRATEGY_GAINS_SQL))
    # Bases are 2 for rice and 5 for corn; wheat has none.
    rows = spark.createDataFrame([("Peru", c, s, y, None) for c, s, y in [
        ("Rice", "No Adaptation", 2.0), ("Corn", "No Adaptation", 5.0), ("Rice", "Shade", 3.0), ("Rice", "Shade", 4.0),
        ("Corn", "Shade", 5.0), ("Corn", "Shade", float("nan")), ("Wheat", "Wells", 9.0)]],
        "country string, crop_type string, adaptation_strategies string, crop_yield_mt_per_ha double, economic_impact_million_usd double")
    got = sorted(map(tuple, climate.strategy_gains(rows).collect()))
    assert got == [("Peru", "Shade", 1.0, 3, None, 0), ("Peru", "Wells", None, 0, None, 0)]
