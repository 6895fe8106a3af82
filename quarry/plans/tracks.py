"""Chart track analyses: cleaning, hit selection, hit versus non-hit comparisons,
genre, season and region breakdowns, and artist rankings.

A hit is a top-10 chart row whose popularity is at or above the 75th percentile
(linear interpolation) of all top-10 rows. Non-hits are chart rows whose title is the
title of no hit; this also removes other artists' songs that share a hit's title.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import SEASON_ORDER, parse_ymd, season_of
from quarry.functions.numeric import nan_to_null, round_half_even, to_number
from quarry.functions.text import contains_text
from quarry.operators.features import standardize
from quarry.operators.ordering import exact_quantiles, rank_rows, top_n
from quarry.operators.relational import zero_filled_counts
from quarry.operators.sampling import resample_with_replacement
from quarry.operators.stats import corr_matrix, pair_bins
from quarry.sources.sinks import scoped_name, write_table
from quarry.sources.tables import ROW_KEY, read_table

AUDIO_FEATURES = ["danceability", "energy", "loudness", "tempo", "speechiness", "acoustics",
                  "instrumentalness", "liveliness"]
LYRIC_THEMES = ["anticipation_norm2", "anger_norm2", "fear_norm2", "joy_norm2", "sadness_norm2",
                "surprise_norm2", "disgust_norm2"]
NUMERIC_TEXT = ["artist_followers", "duration_ms", *AUDIO_FEATURES]
CLEAN_COLUMNS = ["country", "title", "artist", "album", "genre", "album_single", "release_date",
                 "release_season", "top10_dummy", "popularity", "artist_followers", "duration_ms",
                 *AUDIO_FEATURES, *LYRIC_THEMES]
HIT_QUANTILE = 0.75
MS_PER_MINUTE = 60000.0


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Typed chart rows: numbers parsed strictly, dates parsed, season derived and the
    coarse genre in place of the fine one. A ``_row_key`` column is carried along."""
    cols = {c: to_number(c) for c in NUMERIC_TEXT}
    cols.update({c: nan_to_null(c) for c in LYRIC_THEMES})
    out = raw.withColumns(cols).withColumn("release_date", parse_ymd("release_date"))
    out = out.withColumn("release_season", season_of("release_date"))
    out = out.drop("genre").withColumnRenamed("genre_new", "genre")
    extra = [ROW_KEY] if ROW_KEY in raw.columns else []
    return out.select(*CLEAN_COLUMNS, *extra)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tracks(read_table(spark, data_dir, "chart_tracks", row_key=True))


def chart_tracks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every chart row and write the table."""
    return write_table(clean(spark, data_dir).drop(ROW_KEY), scoped_name("chart_tracks_clean", data_dir))


def hit_threshold(rows: DataFrame) -> Column:
    """The least popularity of a hit: the 75th percentile of top-10 rows."""
    top10 = rows.where(F.col("top10_dummy") == 1)
    return exact_quantiles(top10, [], "popularity", [HIT_QUANTILE]).select("value").scalar()


def select_hits(rows: DataFrame) -> DataFrame:
    """Top-10 rows at or above the 75th popularity percentile of top-10 rows."""
    return rows.where((F.col("top10_dummy") == 1) & (F.col("popularity") >= hit_threshold(rows)))


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_hits(clean(spark, data_dir))


def hit_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit rows, with every cleaned column."""
    return hits(spark, data_dir).drop(ROW_KEY)


def non_hits(rows: DataFrame, hit_rows: DataFrame) -> DataFrame:
    """Rows whose title is the title of no hit."""
    return rows.join(hit_rows.select("title").distinct(), "title", "left_anti")


def _features_long(one_row: DataFrame, features: list[str], fields: dict[str, str]) -> DataFrame:
    """Explode per-feature columns ``<field>__<feature>`` of a one-row frame to long form."""
    entries = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{p}__{f}").alias(name) for name, p in fields.items()])
               for f in features]
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def hit_feature_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean audio features of hits against an equal-size sample, with replacement, of non-hits."""
    rows = clean(spark, data_dir)
    hit_rows = select_hits(rows)
    others = non_hits(rows, hit_rows)
    sample = resample_with_replacement(others.select(*AUDIO_FEATURES), hit_rows.count(), seed)
    n_hits = hit_rows.select(F.count(F.lit(1))).scalar()
    # Both sides are whole-table aggregates of one row each; the sample's means enter
    # the hits' row as scalar subqueries.
    o = sample.agg(*[F.avg(f).alias(f"o__{f}") for f in AUDIO_FEATURES])
    one = hit_rows.agg(*[F.avg(f).alias(f"h__{f}") for f in AUDIO_FEATURES]).select(
        "*", *[o.select(f"o__{f}").scalar().alias(f"o__{f}") for f in AUDIO_FEATURES])
    out = _features_long(one, AUDIO_FEATURES, {"hits_mean": "h", "other_mean": "o"})
    return out.select("feature", "hits_mean", "other_mean", n_hits.cast("long").alias("n_hits"),
                      n_hits.cast("long").alias("n_sample"))


def hit_release_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per release season in the order Winter, Spring, Summer, Autumn (NULL if none)."""
    counts = hits(spark, data_dir).groupBy("release_season").agg(F.count(F.lit(1)).alias("n"))
    order = spark.createDataFrame(list(enumerate(SEASON_ORDER, start=1)), "position int, release_season string")
    return order.join(counts, "release_season", "left").select("position", "release_season", "n")


def hits_by_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per non-null release date."""
    return (hits(spark, data_dir).where(F.col("release_date").isNotNull())
            .groupBy("release_date").agg(F.count(F.lit(1)).alias("n")))


def hit_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per non-null genre."""
    return (hits(spark, data_dir).where(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))


TOP_GENRES = 5


def _top_genres(hit_rows: DataFrame) -> DataFrame:
    stats = (hit_rows.where(F.col("genre").isNotNull()).groupBy("genre")
             .agg(F.count(F.lit(1)).alias("hit_count"), F.avg("popularity").alias("mean_popularity")))
    return top_n(stats, [F.col("hit_count").desc(), F.col("genre").asc()], TOP_GENRES, "genre_rank")


def top_genre_popularity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hit popularity of the five genres with most hits, and its share of their sum."""
    top = _top_genres(hits(spark, data_dir))
    # At most five rows: the window sum runs over that bounded result.
    total = F.sum("mean_popularity").over(Window.partitionBy())
    return top.select("genre_rank", "genre", F.col("hit_count").cast("long"), "mean_popularity",
                      (F.col("mean_popularity") / total).alias("share"))


def _hits_in_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    hit_rows = hits(spark, data_dir)
    top = _top_genres(hit_rows).select("genre")
    return hit_rows.join(F.broadcast(top), "genre", "left_semi")


def top_genre_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per country and genre, for the five genres with most hits."""
    return (_hits_in_top_genres(spark, data_dir).groupBy("country", "genre")
            .agg(F.count(F.lit(1)).alias("n")))


def genre_season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each top genre's hits released in each season (0 when none)."""
    counts = zero_filled_counts(_hits_in_top_genres(spark, data_dir), "genre", "release_season")
    total = F.sum("n").over(Window.partitionBy("genre"))
    return counts.select("genre", "release_season", (F.col("n") / total).alias("share"))


# European countries of the regional comparison, as they are written in the charts.
EUROPE = ["Albania", "Andorra", "Austria", "Belarus", "Belgium", "Bosnia and Herzegovina", "Bulgaria",
          "Croatia", "Czech Republic", "Denmark", "Estonia", "Finland", "France", "Germany", "Greece",
          "Hungary", "Iceland", "Ireland", "Italy", "Kosovo", "Latvia", "Liechtenstein", "Lithuania",
          "Luxembourg", "Malta", "Moldova", "Monaco", "Montenegro", "Netherlands", "North Macedonia",
          "Norway", "Poland", "Portugal", "Romania", "Russia", "San Marino", "Serbia", "Slovakia",
          "Slovenia", "Spain", "Sweden", "Switzerland", "Ukraine", "United Kingdom", "Vatican City"]
REGIONAL_FEATURES = ["danceability", "energy", "speechiness", "acoustics", "instrumentalness",
                     "liveliness", "tempo", "loudness"]


def regional_hit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean audio features of hits in four overlapping country cohorts."""
    country = F.col("country")
    in_europe = country.isin(*EUROPE)
    tags = F.array(F.when(country == "USA", F.lit("USA")), F.when(in_europe, F.lit("EU")),
                   F.when((country == "USA") | (country == "Global") | ~in_europe, F.lit("Other")),
                   F.when(country == "Global", F.lit("Global")))
    tagged = (hits(spark, data_dir).withColumn("_tags", tags)
              .withColumn("cohort", F.explode(F.filter("_tags", lambda t: t.isNotNull()))))
    per = tagged.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_rows"),
                                       *[F.avg(f).alias(f"m__{f}") for f in REGIONAL_FEATURES])
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"m__{f}").alias("mean")) for f in REGIONAL_FEATURES]
    return (per.select("cohort", "n_rows", F.explode(F.array(*entries)).alias("e"))
            .select("cohort", "e.feature", "e.mean", "n_rows"))


def _hit_and_non_hit_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = clean(spark, data_dir)
    hit_rows = select_hits(rows)
    return hit_rows, non_hits(rows, hit_rows)


def lyric_theme_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of lyric themes and popularity, for hits and for all non-hits."""
    hit_rows, others = _hit_and_non_hit_rows(spark, data_dir)
    cols = [*LYRIC_THEMES, "popularity"]
    both = (hit_rows.select(F.lit("hits").alias("cohort"), *cols)
            .unionByName(others.select(F.lit("non_hits").alias("cohort"), *cols)))
    return corr_matrix(both, cols, ["cohort"])


def artist_hit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked by distinct hit titles, appearances and followers, and by followers first."""
    per = hits(spark, data_dir).groupBy("artist").agg(
        F.countDistinct("title").alias("unique_hits"), F.count(F.lit(1)).alias("total_appearances"),
        F.max("artist_followers").alias("followers"))
    by_hits = rank_rows(per, [F.col("unique_hits").desc_nulls_last(), F.col("total_appearances").desc_nulls_last(),
                              F.col("followers").desc_nulls_last(), F.col("artist").asc()], "rank_by_hits")
    by_followers = rank_rows(by_hits, [F.col("followers").desc_nulls_last(),
                                       F.col("total_appearances").desc_nulls_last(),
                                       F.col("unique_hits").desc_nulls_last(), F.col("artist").asc()],
                             "rank_by_followers")
    return by_followers.select("artist", "unique_hits", "total_appearances", "followers", "rank_by_hits",
                               "rank_by_followers")


def artist_breakout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked by popularity above what their followers suggest.

    The expectation is a straight line of mean popularity on the logarithm of followers, over
    all artists whose followers are known; the others are listed without a rank.
    """
    followers = F.max(F.when(F.col("artist_followers") >= 0, F.col("artist_followers")))
    artists = (clean(spark, data_dir).groupBy("artist").agg(followers.alias("followers"), F.avg("popularity").alias("popularity"))
               .withColumn("log_followers", F.log1p("followers")))
    known = artists.where("followers is not null")
    slope = F.coalesce(known.select(F.regr_slope("popularity", "log_followers")).scalar(), F.lit(0.0))
    mean_x, mean_y = (known.select(F.avg(c)).scalar() for c in ("log_followers", "popularity"))
    placed = (artists.withColumn("expected_popularity", mean_y + slope * (F.col("log_followers") - mean_x))
              .withColumn("surplus", F.col("popularity") - F.col("expected_popularity"))
              .withColumn("_order", F.round("surplus", 6)))
    ranked = rank_rows(placed, [F.col("_order").desc_nulls_last(), F.col("artist").asc()], "rank")
    return ranked.select("artist", "followers", "log_followers", "popularity", "expected_popularity", "surplus",
                         F.when(F.col("surplus").isNotNull(), F.col("rank")).cast("int").alias("rank"))


def hit_preference_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean audio features and genre shares of hits per release year, with their change.

    A genre has a row in every year, with share 0 where it has no hit.
    """
    dated = hits(spark, data_dir).where(F.col("release_date").isNotNull()).withColumn("release_year", F.year("release_date"))
    # One small row per year and genre, from which shares and counts of years follow.
    counts = dated.groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("n"))
    genres = F.map_from_entries(F.collect_list(F.when(F.col("genre").isNotNull(), F.struct("genre", "n"))))
    years = counts.groupBy("release_year").agg(F.sum("n").alias("n_hits"), genres.alias("of_genre"))
    every = counts.select(F.array_compact(F.collect_set("genre"))).scalar()
    shares = years.select("release_year", "n_hits", "of_genre", F.explode(every).alias("genre")).select(
        "release_year", "n_hits", F.concat(F.lit("genre: "), "genre").alias("measure"),
        (F.coalesce(F.try_element_at("of_genre", F.col("genre")), F.lit(0)) / F.col("n_hits")).alias("value"))
    features = {**{f: F.col(f) for f in AUDIO_FEATURES}, "duration_min": F.col("duration_ms") / MS_PER_MINUTE}
    means = (dated.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_hits"), *(F.avg(c).alias(f) for f, c in features.items()))
             .unpivot(["release_year", "n_hits"], list(features), "measure", "value"))
    before = F.lag("value").over(Window.partitionBy("measure").orderBy("release_year"))
    return means.unionByName(shares).select("release_year", "measure", "value", (F.col("value") - before).alias("change"), "n_hits")


GLOBAL_CHART = "Global"


def artist_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: countries where hits charted, and the share of hits on the global chart."""
    on_global = F.col("country") == GLOBAL_CHART
    return hits(spark, data_dir).groupBy("artist").agg(
        F.countDistinct(F.when(~on_global, F.col("country"))).alias("n_countries"),
        F.countDistinct("title").alias("unique_hits"),
        F.countDistinct(F.when(on_global, F.col("title"))).alias("global_hits")).withColumn(
        "global_share", F.col("global_hits") / F.col("unique_hits"))


SONG_KEYS = ["title", "album_single", "album", "release_season", "genre"]
# Two artists compared by default (names as written in the charts).
DEFAULT_ARTIST_A = "Vela Marrowind"
DEFAULT_ARTIST_B = "Oskan Thulevar"


def song_table(hit_rows: DataFrame, artist: str) -> DataFrame:
    """Per song of one artist's hits: mean popularity, duration in minutes and features."""
    rows = hit_rows.where(F.col("artist") == artist)
    for k in SONG_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*SONG_KEYS).agg(
        F.avg("popularity").alias("popularity"),
        F.avg(F.col("duration_ms") / MS_PER_MINUTE).alias("duration_min"),
        *[F.avg(f).alias(f) for f in AUDIO_FEATURES]).select(F.lit(artist).alias("artist"), "*")


def artist_song_table(spark: SparkSession, data_dir: str, artist_a: str = DEFAULT_ARTIST_A,
                      artist_b: str = DEFAULT_ARTIST_B) -> DataFrame:
    """Per-song summaries of two artists' hits, tagged by artist."""
    hit_rows = hits(spark, data_dir)
    return song_table(hit_rows, artist_a).unionByName(song_table(hit_rows, artist_b))


def artist_top_song_comparison(spark: SparkSession, data_dir: str, artist_a: str = DEFAULT_ARTIST_A,
                               artist_b: str = DEFAULT_ARTIST_B, n: int = 3) -> DataFrame:
    """Popularity of two artists' top songs compared position by position."""
    hit_rows = hits(spark, data_dir)

    def top(artist, suffix):
        songs = top_n(song_table(hit_rows, artist), [F.col("popularity").desc(), F.col("title").asc()], n,
                      "position")
        return songs.select("position", F.col("title").alias(f"title_{suffix}"),
                            F.col("popularity").alias(f"_pop_{suffix}"))
    both = top(artist_a, "a").join(top(artist_b, "b"), "position")
    return both.select("position", "title_a", "title_b",
                       round_half_even("_pop_a").cast("long").alias("pop_a"),
                       round_half_even("_pop_b").cast("long").alias("pop_b"),
                       round_half_even(F.col("_pop_a") - F.col("_pop_b")).cast("long").alias("diff"))


def _pct(flag: Column) -> Column:
    return F.try_divide(F.count_if(flag) * 100.0, F.count(F.lit(1)))


def release_format_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of hits released as singles and as albums, and of rows with co-artists."""
    hit_share = hits(spark, data_dir).agg(
        _pct(contains_text("album_single", "single")).alias("pct_single"),
        _pct(contains_text("album_single", "album")).alias("pct_album"),
        _pct(contains_text("artist", " - ")).alias("pct_feat_hits"))
    all_share = read_table(spark, data_dir, "chart_tracks").agg(
        _pct(contains_text("artist", " - ")).alias("pct_feat_all"))
    return hit_share.select("*", all_share.scalar().alias("pct_feat_all"))


def follower_popularity_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers and popularity standardised over all chart rows."""
    rows = clean(spark, data_dir).select("country", "title", "artist", "artist_followers", "popularity")
    scaled = standardize(rows.withColumn("followers_scaled", F.col("artist_followers"))
                         .withColumn("popularity_scaled", F.col("popularity")),
                         ["followers_scaled", "popularity_scaled"])
    return scaled


def duration_popularity_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """2-D counts of popularity against duration in minutes, for hits and non-hits."""
    hit_rows, others = _hit_and_non_hit_rows(spark, data_dir)
    cols = [F.col("popularity").alias("x"), (F.col("duration_ms") / MS_PER_MINUTE).alias("y")]
    both = (hit_rows.select(F.lit("hits").alias("cohort"), *cols)
            .unionByName(others.select(F.lit("non_hits").alias("cohort"), *cols)))
    out = pair_bins(both, ["x", "y"], ["cohort"], bins, span_by=["cohort"])
    return out.select("cohort", "x_bin", "y_bin", "x_lo", "x_hi", "y_lo", "y_hi", "n")


# Checking SQL (DuckDB dialect) for the analyses whose result SQL can state.
def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END AS {c}")


_DATE_SQL = ("CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN "
             "CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END")

CLEAN_SQL = f"""(
  SELECT country, title, artist, album, genre_new AS genre, album_single, d AS release_date,
         CASE WHEN month(d) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(d) BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month(d) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS release_season,
         top10_dummy, popularity,
         {", ".join(_num_sql(c) for c in NUMERIC_TEXT)},
         {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in LYRIC_THEMES)}
  FROM (SELECT *, {_DATE_SQL} AS d FROM chart_tracks))"""

CHART_TRACKS_CLEAN_SQL = f"SELECT * FROM {CLEAN_SQL}"

_HITS_SQL = f"""(
  WITH t AS (SELECT * FROM {CLEAN_SQL} WHERE top10_dummy = 1)
  SELECT * FROM t WHERE popularity >= (SELECT quantile_cont(popularity, 0.75) FROM t))"""

HIT_SONGS_SQL = f"SELECT * FROM {_HITS_SQL}"

HIT_GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n FROM {_HITS_SQL} WHERE genre IS NOT NULL GROUP BY genre"

HITS_BY_RELEASE_DATE_SQL = f"""
SELECT release_date, count(*) AS n FROM {_HITS_SQL} WHERE release_date IS NOT NULL GROUP BY release_date
"""

HIT_RELEASE_SEASONS_SQL = f"""
WITH c AS (SELECT release_season, count(*) AS n FROM {_HITS_SQL} GROUP BY release_season),
o AS (SELECT * FROM (VALUES (1, 'Winter'), (2, 'Spring'), (3, 'Summer'), (4, 'Autumn')) v(position, release_season))
SELECT CAST(o.position AS INTEGER) AS position, o.release_season, c.n FROM o LEFT JOIN c USING (release_season)
"""

TOP_GENRE_POPULARITY_SHARE_SQL = f"""
WITH g AS (SELECT genre, count(*) AS hit_count, avg(popularity) AS mean_popularity
           FROM {_HITS_SQL} WHERE genre IS NOT NULL GROUP BY genre),
r AS (SELECT CAST(row_number() OVER (ORDER BY hit_count DESC, genre) AS INTEGER) AS genre_rank, * FROM g
      QUALIFY genre_rank <= 5)
SELECT genre_rank, genre, hit_count, mean_popularity, mean_popularity / sum(mean_popularity) OVER () AS share
FROM r
"""

TOP_GENRE_COUNTRY_COUNTS_SQL = f"""
WITH h AS {_HITS_SQL},
g AS (SELECT genre FROM h WHERE genre IS NOT NULL GROUP BY genre
      QUALIFY row_number() OVER (ORDER BY count(*) DESC, genre) <= 5)
SELECT country, genre, count(*) AS n FROM h WHERE genre IN (SELECT genre FROM g) GROUP BY country, genre
"""

RELEASE_FORMAT_SHARE_SQL = f"""
SELECT 100.0 * count(*) FILTER (WHERE contains(album_single, 'single')) / nullif(count(*), 0) AS pct_single,
       100.0 * count(*) FILTER (WHERE contains(album_single, 'album')) / nullif(count(*), 0) AS pct_album,
       100.0 * count(*) FILTER (WHERE contains(artist, ' - ')) / nullif(count(*), 0) AS pct_feat_hits,
       (SELECT 100.0 * count(*) FILTER (WHERE contains(artist, ' - ')) / nullif(count(*), 0)
        FROM chart_tracks) AS pct_feat_all
FROM {_HITS_SQL}
"""

ARTIST_HIT_RANKING_SQL = f"""
WITH a AS (SELECT artist, count(DISTINCT title) AS unique_hits, count(*) AS total_appearances,
                  max(artist_followers) AS followers FROM {_HITS_SQL} GROUP BY artist)
SELECT artist, unique_hits, total_appearances, followers,
       CAST(row_number() OVER (ORDER BY unique_hits DESC, total_appearances DESC, followers DESC NULLS LAST,
                               artist) AS INTEGER) AS rank_by_hits,
       CAST(row_number() OVER (ORDER BY followers DESC NULLS LAST, total_appearances DESC, unique_hits DESC,
                               artist) AS INTEGER) AS rank_by_followers
FROM a
"""

_EUROPE_SQL = ", ".join("'" + c.replace("'", "''") + "'" for c in EUROPE)

REGIONAL_HIT_PROFILES_SQL = f"""
WITH h AS {_HITS_SQL},
t AS (
  SELECT 'USA' AS cohort, * FROM h WHERE country = 'USA'
  UNION ALL SELECT 'EU', * FROM h WHERE country IN ({_EUROPE_SQL})
  UNION ALL SELECT 'Other', * FROM h WHERE country IN ('USA', 'Global') OR country NOT IN ({_EUROPE_SQL})
  UNION ALL SELECT 'Global', * FROM h WHERE country = 'Global'),
l AS (UNPIVOT (SELECT cohort, count(*) OVER (PARTITION BY cohort) AS n_rows,
                      {", ".join(REGIONAL_FEATURES)} FROM t)
      ON {", ".join(REGIONAL_FEATURES)} INTO NAME feature VALUE v)
SELECT cohort, feature, avg(v) AS mean, first(n_rows) AS n_rows FROM l GROUP BY cohort, feature
"""

ARTIST_SONG_TABLE_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS artist, title, album_single, album, release_season, genre, avg(popularity) AS popularity,
       avg(duration_ms / 60000.0) AS duration_min, {", ".join(f"avg({f}) AS {f}" for f in AUDIO_FEATURES)}
FROM {_HITS_SQL}
WHERE artist = '{a}' AND title IS NOT NULL AND album_single IS NOT NULL AND album IS NOT NULL
  AND release_season IS NOT NULL AND genre IS NOT NULL
GROUP BY title, album_single, album, release_season, genre""" for a in (DEFAULT_ARTIST_A, DEFAULT_ARTIST_B))

FOLLOWER_POPULARITY_SCALED_SQL = f"""
WITH c AS {CLEAN_SQL},
s AS (SELECT avg(artist_followers) AS mf, stddev_pop(artist_followers) AS sf,
             avg(popularity) AS mp, stddev_pop(popularity) AS sp FROM c)
SELECT country, title, artist, artist_followers, popularity,
       CASE WHEN artist_followers IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (artist_followers - mf) / sf END
         AS followers_scaled,
       CASE WHEN popularity IS NULL THEN NULL WHEN sp = 0 THEN 0.0 ELSE (popularity - mp) / sp END AS popularity_scaled
FROM c, s
"""

GENRE_SEASON_SHARES_SQL = f"""
WITH h AS {_HITS_SQL},
g AS (SELECT genre FROM h WHERE genre IS NOT NULL GROUP BY genre
      QUALIFY row_number() OVER (ORDER BY count(*) DESC, genre) <= 5),
r AS (SELECT * FROM h WHERE genre IN (SELECT genre FROM g)),
s AS (SELECT DISTINCT release_season FROM r),
n AS (SELECT genre, release_season, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT genre, count(*) AS total FROM r GROUP BY genre)
SELECT g.genre, s.release_season, coalesce(n.n, 0) / t.total AS share
FROM g CROSS JOIN s LEFT JOIN n ON n.genre = g.genre AND n.release_season = s.release_season
JOIN t ON t.genre = g.genre
"""

ARTIST_COUNTRY_REACH_SQL = f"""
SELECT artist, count(DISTINCT country) FILTER (country <> 'Global') AS n_countries, count(DISTINCT title) AS unique_hits,
       count(DISTINCT title) FILTER (country = 'Global') AS global_hits,
       count(DISTINCT title) FILTER (country = 'Global') / count(DISTINCT title) AS global_share
FROM {_HITS_SQL} GROUP BY artist
"""

ARTIST_BREAKOUT_RANKING_SQL = f"""
WITH a AS (
  SELECT artist, max(artist_followers) FILTER (artist_followers >= 0) AS followers, avg(popularity) AS popularity
  FROM {CLEAN_SQL} GROUP BY artist),
b AS (SELECT *, ln(1 + followers) AS log_followers FROM a),
line AS (SELECT regr_slope(popularity, log_followers) AS slope, regr_intercept(popularity, log_followers) AS base FROM b),
c AS (SELECT b.*, base + slope * log_followers AS expected_popularity FROM b, line)
SELECT artist, followers, log_followers, popularity, expected_popularity, popularity - expected_popularity AS surplus,
       CASE WHEN followers IS NOT NULL THEN CAST(row_number() OVER (
         ORDER BY round(popularity - expected_popularity, 6) DESC NULLS LAST, artist) AS INTEGER) END AS rank
FROM c
"""

_MEASURES_SQL = ", ".join([*AUDIO_FEATURES, "duration_ms / 60000 AS duration_min"])
HIT_PREFERENCE_TRENDS_SQL = f"""
WITH h AS (SELECT year(release_date)::INT AS release_year, genre, {_MEASURES_SQL} FROM {_HITS_SQL} WHERE release_date IS NOT NULL),
y AS (SELECT release_year, count(*) AS n_hits, {", ".join(f"avg({f}) AS {f}" for f in [*AUDIO_FEATURES, "duration_min"])}
      FROM h GROUP BY release_year),
g AS (SELECT DISTINCT genre FROM h WHERE genre IS NOT NULL),
v AS (SELECT release_year, measure, value, n_hits
      FROM y UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join([*AUDIO_FEATURES, "duration_min"])}))
      UNION ALL
      SELECT release_year, 'genre: ' || g.genre, (SELECT count(*) FROM h WHERE h.release_year = y.release_year
                                                  AND h.genre = g.genre) / n_hits, n_hits FROM y, g)
SELECT release_year, measure, value, value - lag(value) OVER (PARTITION BY measure ORDER BY release_year) AS change, n_hits FROM v
"""
