"""Song analyses: one catalogue of songs from the charts of all countries, niches of
similar songs, what makes a hit, and what artists gain by working together.

A song is a title with its artist text. Its chart rows often miss values or differ; the
catalogue takes the most frequent value of each column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import season_of
from quarry.functions.numeric import nan_to_null
from quarry.operators.clusters import group_similar
from quarry.operators.features import standardize
from quarry.operators.ordering import rank_rows
from quarry.operators.relational import computed_once
from quarry.plans.tracks import AUDIO_FEATURES, CLEAN_SQL, GLOBAL_CHART, LYRIC_THEMES, MS_PER_MINUTE, clean, hit_threshold
from quarry.session import checkpoint_dir
from quarry.sources.sinks import scoped_name, write_table
from quarry.sources.tables import ROW_KEY

SONG = ["title", "artist"]
USUAL_VALUES = ["album", "genre", "album_single", "release_date", "duration_ms", *AUDIO_FEATURES, *LYRIC_THEMES]
CATALOG_COLUMNS = [*SONG, "album", "genre", "album_single", "release_date", "release_season", "popularity", "artist_followers",
                   "duration_ms", *AUDIO_FEATURES, *LYRIC_THEMES, "n_countries", "is_hit"]
CO_ARTISTS = " - "  # stands between the names of a song's artists


def catalog(rows: DataFrame) -> DataFrame:
    """One row per song of cleaned chart rows; repeated rows count once."""
    is_hit = (F.col("top10_dummy") == 1) & (F.col("popularity") >= hit_threshold(rows))
    marked = rows.drop(ROW_KEY).withColumn("is_hit", F.coalesce(is_hit, F.lit(False)))
    once = marked.withColumn("popularity", nan_to_null("popularity")).distinct()
    songs = once.groupBy(*SONG).agg(
        F.avg("popularity").alias("popularity"),
        F.max(F.when(F.col("artist_followers") >= 0, F.col("artist_followers"))).alias("artist_followers"),
        F.size(F.collect_set(F.when(F.col("country") != GLOBAL_CHART, F.col("country")))).cast("long").alias("n_countries"),
        F.max("is_hit").alias("is_hit"), *(F.mode(c, deterministic=True).alias(c) for c in USUAL_VALUES))
    return songs.withColumn("release_season", season_of("release_date")).select(*CATALOG_COLUMNS)


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of ``data_dir``, computed once per session and reused."""
    checkpoint_dir(spark)
    return computed_once(spark, data_dir, "songs", ["chart_tracks"], lambda: catalog(clean(spark, data_dir)))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chart rows of all countries into one row per song, and write the table."""
    return write_table(songs(spark, data_dir), scoped_name("song_catalog", data_dir))


NICHES = 12


def niches(spark: SparkSession, data_dir: str, k: int = NICHES, seed: int = 42) -> DataFrame:
    """Catalogue rows with all audio features, with their ``niche`` and ``distance`` to its centre."""
    return group_similar(songs(spark, data_dir), SONG, AUDIO_FEATURES, k, seed).withColumnRenamed("cluster", "niche")


def song_niches(spark: SparkSession, data_dir: str, k: int = NICHES, seed: int = 42) -> DataFrame:
    """Songs grouped by how they sound."""
    return niches(spark, data_dir, k, seed).select(*SONG, "niche", "distance")


def niche_growth(placed: DataFrame) -> DataFrame:
    """How each niche sounds, how often it yields hits, and its share of newer and of older releases.

    Newer songs came out after the date by which half of all dated songs were out.
    """
    day = F.unix_date("release_date")
    middle = placed.select(day.alias("day")).select(F.expr("percentile_disc(0.5) within group (order by day)")).scalar()
    per = placed.groupBy("niche").agg(
        F.count(F.lit(1)).alias("n_songs"), F.mode("genre", deterministic=True).alias("main_genre"),
        F.avg(F.col("is_hit").cast("int")).alias("hit_share"), F.count_if(day <= middle).alias("_older"),
        F.count_if(day > middle).alias("_newer"), *(F.avg(f).alias(f) for f in AUDIO_FEATURES))
    every = Window.partitionBy()  # one row per niche
    shares = per.withColumns({f"{age}_share": F.try_divide(f"_{age}", F.sum(f"_{age}").over(every)) for age in ("older", "newer")})
    grown = shares.withColumn("growth", F.col("newer_share") - F.col("older_share")).withColumn("_order", F.round("growth", 6))
    return rank_rows(grown, [F.col("_order").desc_nulls_last(), F.col("niche").asc()], "rank").select(
        "niche", "rank", "n_songs", "main_genre", "hit_share", "older_share", "newer_share", "growth", *AUDIO_FEATURES)


def emerging_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Niches ranked by the growth of their share of new releases."""
    return niche_growth(niches(spark, data_dir).checkpoint())


TEXT_FACTORS = ["genre", "release_season", "album_single"]


def success_odds(catalogue: DataFrame) -> DataFrame:
    """How much each trait multiplies a song's odds of being a hit, the others held equal.

    A ridge-penalised logistic regression on standardised numbers and one indicator per
    text. The odds are NULL if all songs or none are hits.
    """
    numbers = {**{c: F.col(c) for c in [*AUDIO_FEATURES, *LYRIC_THEMES]}, "duration_min": F.col("duration_ms") / MS_PER_MINUTE,
               "log_followers": F.log1p("artist_followers"),
               "co_artists": F.coalesce(F.contains("artist", F.lit(CO_ARTISTS)), F.lit(False)).cast("double")}
    texts = {c: F.concat(F.lit(f"{c}: "), c) for c in TEXT_FACTORS}
    rows = catalogue.select(F.col("is_hit").cast("double").alias("is_hit"), *(c.alias(name) for name, c in (numbers | texts).items()))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("is_hit").alias("hits"), *(F.count(c).alias(c) for c in numbers)).first()
    known = [(c, totals[c]) for c in numbers]
    # One row per distinct text.
    known += [tuple(r) for c in TEXT_FACTORS for r in rows.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(c).collect()]
    odds = {}
    if totals.n and 0 < totals.hits < totals.n:
        used = [c for c in TEXT_FACTORS if any(name.startswith(f"{c}: ") for name, _ in known)]
        # Missing text becomes the last index, which the encoder drops.
        index = StringIndexer(inputCols=used, outputCols=[f"{c}_index" for c in used], handleInvalid="keep", stringOrderType="alphabetAsc")
        flags = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_flags" for c in used], dropLast=True)
        vector = VectorAssembler(inputCols=[*numbers, *flags.getOutputCols()], outputCol="features")
        # The loss is a mean over songs, so the penalty is divided by their number too.
        odds_of = LogisticRegression(labelCol="is_hit", regParam=1 / totals.n, standardization=False, maxIter=1000, tol=1e-12)
        steps = [index, flags, vector, odds_of] if used else [vector, odds_of]
        model = Pipeline(stages=steps).fit(standardize(rows, list(numbers)).fillna(0.0, list(numbers)))
        names = [*numbers, *(label for labels in (model.stages[0].labelsArray if used else []) for label in labels)]
        odds = dict(zip(names, map(float, model.stages[-1].coefficients.toArray())))
    return catalogue.sparkSession.createDataFrame([(name, odds.get(name), n) for name, n in known],
                                                  "factor string, coefficient double, n_songs long").select(
        "factor", F.exp("coefficient").alias("odds_ratio"), "n_songs")


def hit_success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises and what lowers the odds of a hit."""
    return success_odds(songs(spark, data_dir))


def team_gains(catalogue: DataFrame) -> DataFrame:
    """Mean popularity of each artist's songs alone, shared, and shared with someone who has more followers.

    An artist's followers are known from songs alone only; those of a shared song may be anyone's.
    """
    names = F.array_distinct(F.filter(F.split("artist", CO_ARTISTS), lambda name: name != ""))
    credits = (catalogue.where(F.col("popularity").isNotNull()).withColumn("_names", names)
               .select(*SONG, "popularity", "artist_followers", (F.size("_names") > 1).alias("shared"), F.explode("_names").alias("name")))
    alone, shared = credits.where(~F.col("shared")), credits.where("shared")
    solo = alone.groupBy("name").agg(F.max("artist_followers").alias("followers"), F.count(F.lit(1)).alias("songs_alone"),
                                     F.avg("popularity").alias("popularity_alone"))
    most = F.max("followers").over(Window.partitionBy(*SONG))  # a song has few names
    bigger = F.col("most") > F.col("followers")
    joint = (shared.drop("artist_followers").join(solo.select("name", "followers"), "name", "left").withColumn("most", most)
             .groupBy("name").agg(F.count(F.lit(1)).alias("songs_shared"), F.avg("popularity").alias("popularity_shared"),
                                  F.count_if(bigger).alias("songs_with_bigger"),
                                  F.avg(F.when(bigger, F.col("popularity"))).alias("popularity_with_bigger")))
    return solo.join(joint, "name", "full").fillna(0, ["songs_alone", "songs_shared", "songs_with_bigger"]).select(
        "name", "followers", "songs_alone", "popularity_alone", "songs_shared", "popularity_shared",
        (F.col("popularity_shared") - F.col("popularity_alone")).alias("gain"), "songs_with_bigger", "popularity_with_bigger",
        (F.col("popularity_with_bigger") - F.col("popularity_alone")).alias("gain_with_bigger"))


def collaboration_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether it pays artists to team up."""
    return team_gains(songs(spark, data_dir))


# Checking SQL (DuckDB dialect).
def _usual_sql(column: str) -> str:
    return f"""LEFT JOIN (SELECT title, artist, {column} FROM c WHERE {column} IS NOT NULL GROUP BY title, artist, {column}
  QUALIFY row_number() OVER (PARTITION BY title, artist ORDER BY count(*) DESC, {column}) = 1) AS u_{column} USING (title, artist)"""


SONG_CATALOG_SQL = f"""
WITH r AS {CLEAN_SQL},
q AS (SELECT quantile_cont(popularity, 0.75) AS least FROM r WHERE top10_dummy = 1),
c AS (SELECT DISTINCT r.*, top10_dummy = 1 AND popularity >= least AS hit FROM r, q),
s AS (SELECT title, artist, avg(popularity) AS popularity, max(artist_followers) FILTER (artist_followers >= 0) AS artist_followers,
             count(DISTINCT country) FILTER (country <> 'Global') AS n_countries, bool_or(hit) AS is_hit FROM c GROUP BY ALL)
SELECT title, artist, album, genre, album_single, release_date,
       CASE WHEN month(release_date) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(release_date) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(release_date) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS release_season,
       popularity, artist_followers, duration_ms, {", ".join([*AUDIO_FEATURES, *LYRIC_THEMES])}, n_countries, is_hit
FROM s {" ".join(_usual_sql(c) for c in USUAL_VALUES)}
"""

COLLABORATION_GAINS_SQL = f"""
WITH s AS (SELECT title, artist, popularity, artist_followers,
                  list_distinct(list_filter(string_split(artist, ' - '), lambda x: x <> '')) AS names
           FROM ({SONG_CATALOG_SQL}) WHERE popularity IS NOT NULL),
e AS (SELECT *, unnest(names) AS name FROM s),
f AS (SELECT name, max(artist_followers) FILTER (len(names) = 1) AS followers FROM e GROUP BY name),
b AS (SELECT e.*, len(names) > 1 AS shared, f.followers,
             EXISTS (SELECT 1 FROM f AS o WHERE list_contains(e.names, o.name) AND o.followers > f.followers) AS bigger
      FROM e JOIN f USING (name)),
g AS (SELECT name, max(followers) AS followers, count(*) FILTER (NOT shared) AS songs_alone,
             avg(popularity) FILTER (NOT shared) AS popularity_alone, count(*) FILTER (shared) AS songs_shared,
             avg(popularity) FILTER (shared) AS popularity_shared, count(*) FILTER (shared AND bigger) AS songs_with_bigger,
             avg(popularity) FILTER (shared AND bigger) AS popularity_with_bigger FROM b GROUP BY name)
SELECT name, followers, songs_alone, popularity_alone, songs_shared, popularity_shared, popularity_shared - popularity_alone AS gain,
       songs_with_bigger, popularity_with_bigger, popularity_with_bigger - popularity_alone AS gain_with_bigger FROM g
"""
