"""Declared schemas of the analysed tables.

Reading with a declared schema keeps a job from silently changing types when a
file's inferred schema drifts, and lets Spark prune columns without sampling.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."`` with simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PLAYER_SEASONS = _struct(
    "player_name string, team_abbreviation string, age double, player_height double, "
    "player_weight double, college string, country string, draft_year string, "
    "draft_round string, draft_number string, gp int, pts double, reb double, ast double, "
    "net_rating double, oreb_pct double, dreb_pct double, usg_pct double, ts_pct double, "
    "ast_pct double, season string")

FARM_CLIMATE = _struct(
    "year int, country string, region string, crop_type string, "
    "average_temperature_c double, total_precipitation_mm double, co2_emissions_mt double, "
    "crop_yield_mt_per_ha double, extreme_weather_events int, irrigation_access_pct double, "
    "pesticide_use_kg_per_ha double, fertilizer_use_kg_per_ha double, "
    "soil_health_index double, adaptation_strategies string, "
    "economic_impact_million_usd double")

WORLD_COUNTRIES = _struct(
    "admin string, continent string, iso_a3 string, pop_est bigint")

COUNTRY_OUTLINES = _struct(
    "admin string, polygon int, ring int, seq int, x double, y double")

CHART_TRACKS = _struct(
    "country string, title string, artist string, album string, genre string, "
    "genre_new string, album_single string, release_date string, top10_dummy int, "
    "popularity double, artist_followers string, duration_ms string, danceability string, "
    "energy string, loudness string, tempo string, speechiness string, acoustics string, "
    "instrumentalness string, liveliness string, anticipation_norm2 double, "
    "anger_norm2 double, fear_norm2 double, joy_norm2 double, sadness_norm2 double, "
    "surprise_norm2 double, disgust_norm2 double")

NEO_APPROACHES = _struct(
    "id bigint, name string, est_diameter_min double, est_diameter_max double, "
    "relative_velocity double, miss_distance double, orbiting_body string, "
    "sentry_object boolean, absolute_magnitude double, hazardous boolean")

IMAGE_FILES = _struct(
    "path string, modification_time timestamp, length bigint, content binary")

FACE_BOXES = _struct(
    "path string, box_index int, x int, y int, w int, h int")

FIT_HISTORY = _struct(
    "run string, epoch int, accuracy double, val_accuracy double, loss double, "
    "val_loss double, logged_at timestamp")

SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": PLAYER_SEASONS,
    "farm_climate": FARM_CLIMATE,
    "world_countries": WORLD_COUNTRIES,
    "country_outlines": COUNTRY_OUTLINES,
    "chart_tracks": CHART_TRACKS,
    "neo_approaches": NEO_APPROACHES,
    "image_files": IMAGE_FILES,
    "face_boxes": FACE_BOXES,
    "fit_history": FIT_HISTORY,
}

# The tables profiled as a set by the profiling analyses, in their listed order.
PROFILED_TABLES = list(SCHEMAS)
