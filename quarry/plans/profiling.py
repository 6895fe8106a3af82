"""Profiles of all analysed tables: shape, missing values, numeric summaries,
cardinality, value frequencies, ordered previews, samples and approximate statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile
from quarry.operators.sampling import sample_exact, with_content_key
from quarry.sources.schemas import PROFILED_TABLES
from quarry.sources.tables import ROW_KEY, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f for f in frames if f is not None])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its type, position and non-null count, for every table."""
    return _union([profile.table_info(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent of every column of every table."""
    return _union([profile.null_profile(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    tables = {t: read_table(spark, data_dir, t) for t in PROFILED_TABLES}
    values = _union([profile.unpivot_numeric(df, t) for t, df in tables.items()])
    names = [(t, c) for t, df in tables.items() for c in profile.numeric_columns(df)]
    all_keys = spark.createDataFrame(names, "table_name string, column string")
    return profile.summarize_long(values, ["table_name", "column"], all_keys)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every non-binary column of every table."""
    return _union([profile.cardinality(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES])


# The categorical columns whose value frequencies are reported.
FREQUENCY_COLUMNS = [
    ("player_seasons", "country"), ("player_seasons", "team_abbreviation"),
    ("farm_climate", "country"), ("farm_climate", "crop_type"),
    ("farm_climate", "adaptation_strategies"), ("chart_tracks", "country"),
    ("chart_tracks", "genre_new"), ("chart_tracks", "album_single"),
    ("neo_approaches", "hazardous"),
]


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each value of the main categorical columns."""
    return _union([profile.value_frequencies(read_table(spark, data_dir, t), t, c)
                   for t, c in FREQUENCY_COLUMNS])


def first_last_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` close-approach rows ordered by id, name, then the rest."""
    df = read_table(spark, data_dir, "neo_approaches")
    cols = ["id", "name"] + [c for c in df.columns if c not in ("id", "name")]
    total = df.select(F.count(F.lit(1))).scalar()
    head = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    head = head.select(F.lit("head").alias("part"),
                       F.row_number().over(_window(cols, False)).cast("long").alias("position"), *cols)
    tail = df.orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(n)
    tail = tail.select(F.lit("tail").alias("part"),
                       (total - F.row_number().over(_window(cols, True)) + 1).cast("long").alias("position"),
                       *cols)
    return head.unionByName(tail)


def _window(cols, descending: bool):
    from pyspark.sql import Window
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]
    return Window.orderBy(*order)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` farm climate rows, uniformly without replacement."""
    df = with_content_key(read_table(spark, data_dir, "farm_climate"), ROW_KEY)
    return sample_exact(df, n, seed, ROW_KEY).drop(ROW_KEY)


# Columns whose quartiles are estimated, as (table, column).
APPROX_QUANTILE_COLUMNS = [
    ("chart_tracks", "popularity"),
    ("neo_approaches", "est_diameter_min"), ("neo_approaches", "est_diameter_max"),
    ("neo_approaches", "relative_velocity"), ("neo_approaches", "miss_distance"),
    ("neo_approaches", "absolute_magnitude"),
    ("farm_climate", "economic_impact_million_usd"),
]


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Quartiles from a mergeable sketch: rank error at most ``n / accuracy``."""
    probs = [0.25, 0.5, 0.75]
    frames = []
    for table, column in APPROX_QUANTILE_COLUMNS:
        v = F.col(column).cast("double")
        df = read_table(spark, data_dir, table).select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))
        one = df.agg(F.percentile_approx("v", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
        frames.append(one.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column"),
            F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("z"),
            "n").select("table_name", "column", "z.p", "z.value", "n"))
    return _union(frames)


APPROX_DISTINCT_COLUMNS = ["title", "artist", "album", "country", "genre"]


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches (relative standard error ``rsd``)."""
    df = read_table(spark, data_dir, "chart_tracks")
    one = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.approx_count_distinct(c, rsd).alias(c) for c in APPROX_DISTINCT_COLUMNS])
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("approx_distinct"),
                        F.col("n_rows").cast("long").alias("n_rows")) for c in APPROX_DISTINCT_COLUMNS]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS "column", CAST({c} AS VARCHAR) AS value, count(*) AS n,
        count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in FREQUENCY_COLUMNS)
