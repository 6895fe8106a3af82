"""Player-season analyses: a weighted leaderboard and the analyses of its leaders.

Score of a player (or of a player's season): with P, T and A the means of points,
true shooting and assist percentage, and D the points per summed draft position
(0 for undrafted players or a zero sum), ``0.4P + 0.2T + 0.2A + 0.2D`` rounded half
away from zero to two decimals.

The 15 leaders are computed once per session and data folder and kept as a view, so
the profile, peak-season, college and team analyses of one run share the same cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import nan_to_null, round_half_up, safe_divide
from quarry.operators.ordering import best_per_group, top_n
from quarry.operators.relational import computed_once
from quarry.session import checkpoint_dir
from quarry.sources.sinks import scoped_name, write_table
from quarry.sources.tables import read_table

LEADER_COUNT = 15
UNDRAFTED = "Undrafted"
# Score weights of points, shooting, assists and the draft term.
WEIGHTS = {"points": 0.4, "shooting": 0.2, "assists": 0.2, "draft": 0.2}


def _score_aggregates() -> list[Column]:
    """Aggregates whose combination by ``_score_from_aggregates`` gives the score."""
    draft = F.when(F.col("draft_number") != UNDRAFTED, F.col("draft_number").try_cast("int"))
    return [F.avg("pts").alias("_p"), F.avg("ts_pct").alias("_t"), F.avg("ast_pct").alias("_a"),
            F.sum(draft).alias("_draft_sum")]


def _score_from_aggregates() -> Column:
    p, t, a = F.col("_p"), F.col("_t"), F.col("_a")
    d = F.coalesce(safe_divide(p, F.col("_draft_sum")), F.lit(0.0))
    raw = (F.lit(WEIGHTS["points"]) * p + F.lit(WEIGHTS["shooting"]) * t
           + F.lit(WEIGHTS["assists"]) * a + F.lit(WEIGHTS["draft"]) * d)
    return round_half_up(raw, 2)


def weighted_scores(seasons: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted score per group of ``keys`` (all rows of the group count)."""
    return (seasons.groupBy(*keys).agg(*_score_aggregates())
            .withColumn("weighted_score", _score_from_aggregates())
            .drop("_p", "_t", "_a", "_draft_sum"))


def leaderboard(seasons: DataFrame, n: int = LEADER_COUNT) -> DataFrame:
    """Top ``n`` players by weighted score (NULL last), ties by name."""
    scores = weighted_scores(seasons, ["player_name"])
    ranked = top_n(scores, [F.col("weighted_score").desc_nulls_last(), F.col("player_name").asc()], n)
    return ranked.select("rank", "player_name", "weighted_score")


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard of ``data_dir``, computed once per session and reused."""
    checkpoint_dir(spark)
    return computed_once(spark, data_dir, "player_leaders", ["player_seasons"],
                         lambda: leaderboard(read_table(spark, data_dir, "player_seasons")))


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders(spark, data_dir)


def season_scores(seasons: DataFrame) -> DataFrame:
    """Score of each (player, age, season) group with the previous and next group's score.

    Groups are pre-aggregated before the window, so the window sorts one row per
    season of a player, not the raw rows.
    """
    scores = weighted_scores(seasons, ["player_name", "age", "season"])
    w = Window.partitionBy("player_name").orderBy(F.col("season").asc_nulls_first(),
                                                  F.col("age").asc_nulls_first())
    return scores.select("player_name", "age", "season", "weighted_score",
                         F.lag("weighted_score").over(w).alias("prev_score"),
                         F.lead("weighted_score").over(w).alias("next_score"))


def player_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_scores(read_table(spark, data_dir, "player_seasons"))


def _career_profiles(seasons: DataFrame) -> DataFrame:
    """Per player: college, origin, unrounded body means, seasons, teams, mean points."""
    return seasons.groupBy("player_name").agg(
        F.max("college").alias("college"),
        F.max("country").alias("origin"),
        F.avg("player_height").alias("_height"),
        F.avg("player_weight").alias("_weight"),
        F.countDistinct("season").alias("seasons_played"),
        F.countDistinct("team_abbreviation").alias("nb_of_teams"),
        F.array_join(F.sort_array(F.collect_set("team_abbreviation")), ", ").alias("teams"),
        F.avg("pts").alias("_points"))


def _with_cohort_means(profiles: DataFrame) -> DataFrame:
    """Add the cohort's unweighted mean height and weight and each member's difference."""
    means = profiles.select(F.avg("_height").alias("h"), F.avg("_weight").alias("w"))
    mean_h = means.select("h").scalar()
    mean_w = means.select("w").scalar()
    return (profiles
            .withColumn("height", round_half_up("_height", 2))
            .withColumn("avg_height", round_half_up(mean_h, 2))
            .withColumn("height_diff", round_half_up(F.col("_height") - mean_h, 2))
            .withColumn("weight", round_half_up("_weight", 2))
            .withColumn("avg_weight", round_half_up(mean_w, 2))
            .withColumn("weight_diff", round_half_up(F.col("_weight") - mean_w, 2))
            .withColumn("avg_points", round_half_up("_points", 2)))


PROFILE_COLUMNS = ["college", "origin", "height", "avg_height", "height_diff", "weight",
                   "avg_weight", "weight_diff", "seasons_played", "nb_of_teams", "teams",
                   "avg_points"]


def leader_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each leader against the leaders' mean body measures."""
    top = leaders(spark, data_dir)
    seasons = read_table(spark, data_dir, "player_seasons")
    # The leader table has 15 rows, a fixed bound, so it is broadcast to the scan.
    rows = seasons.join(F.broadcast(top.select("player_name")), "player_name", "left_semi")
    profiles = _with_cohort_means(_career_profiles(rows))
    return (top.join(F.broadcast(profiles), "player_name")
            .select(F.col("rank").alias("player_id"), F.col("player_name").alias("player"),
                    "weighted_score", *PROFILE_COLUMNS))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career profile of every player against the all-player mean body measures."""
    seasons = read_table(spark, data_dir, "player_seasons")
    profiles = _with_cohort_means(_career_profiles(seasons))
    return profiles.select(F.col("player_name").alias("player"), *PROFILE_COLUMNS)


def leader_peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leader's best season, its neighbours' scores and its age against the mean."""
    top = leaders(spark, data_dir)
    seasons = read_table(spark, data_dir, "player_seasons")
    rows = seasons.join(F.broadcast(top.select("player_name")), "player_name", "left_semi")
    scored = season_scores(rows)
    best = best_per_group(scored, ["player_name"],
                          [F.col("weighted_score").desc_nulls_last(),
                           F.col("season").asc_nulls_last(), F.col("age").asc_nulls_last()])
    peak = top.select("rank", "player_name").join(F.broadcast(best), "player_name")
    mean_age = peak.select(F.avg("age")).scalar()
    return peak.select(
        F.col("rank").alias("player_id"), "player_name",
        F.col("age").alias("best_performance_age"),
        round_half_up(mean_age, 0).cast("int").alias("average_best_age"),
        F.when(F.col("age") > mean_age, "above").otherwise("below").alias("below_above_avg_best_age"),
        F.col("season").alias("best_performance_season"),
        F.col("weighted_score").alias("best_score"),
        F.col("prev_score").alias("score_year_before"),
        F.col("next_score").alias("score_year_after"))


def leader_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which leaders played against each other, in how many seasons, and whether in their best ones.

    Players opposed each other in a season if one has a row for one team and the other for another.
    """
    top = leaders(spark, data_dir).select("rank", "player_name")
    rows = read_table(spark, data_dir, "player_seasons").where(F.col("team_abbreviation").isNotNull())
    teams = (rows.join(F.broadcast(top), "player_name", "left_semi").groupBy("player_name", "season")
             .agg(F.collect_set("team_abbreviation").alias("teams")))
    careers = teams.groupBy("player_name").agg(F.map_from_entries(F.collect_list(F.struct("season", "teams"))).alias("teams_in"))
    peaks = leader_peak_season(spark, data_dir).select("player_name", F.col("best_performance_season").alias("peak"))
    none = F.expr("cast(map() as map<string, array<string>>)")
    cohort = (top.join(careers, "player_name", "left").join(peaks, "player_name", "left")
              .select(F.struct("rank", "player_name", "peak", F.coalesce("teams_in", none).alias("teams_in")).alias("player")))
    # The cohort has a fixed, small size: one row holds it whole, and pairs are read from there.
    pairs = (cohort.agg(F.collect_list("player").alias("players")).select("players", F.explode("players").alias("a"))
             .select("a", F.explode("players").alias("b")).where(F.col("a.rank") < F.col("b.rank")))
    a, b = F.col("a.teams_in"), F.col("b.teams_in")
    both = F.array_intersect(F.map_keys(a), F.map_keys(b))
    met = pairs.withColumns({"opposed": F.filter(both, lambda s: F.size(F.array_union(a[s], b[s])) > 1),
                             "together": F.filter(both, lambda s: F.arrays_overlap(a[s], b[s]))})

    def at_peak(player: str) -> Column:
        return F.coalesce(F.array_contains("opposed", F.col(f"{player}.peak")), F.lit(False)).alias(f"opposed_at_peak_{player}")
    return met.select(F.col("a.player_name").alias("player_a"), F.col("b.player_name").alias("player_b"),
                      F.size("opposed").cast("long").alias("seasons_opposed"), F.size("together").cast("long").alias("seasons_together"),
                      F.col("a.peak").alias("peak_a"), F.col("b.peak").alias("peak_b"), at_peak("a"), at_peak("b"))


def leader_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leaders per college, ignoring NULL and the text 'None'."""
    top = leaders(spark, data_dir)
    seasons = read_table(spark, data_dir, "player_seasons")
    rows = (seasons.where(F.col("college").isNotNull() & (F.col("college") != "None"))
            .join(F.broadcast(top.select("player_name")), "player_name", "left_semi"))
    return rows.groupBy("college").agg(F.countDistinct("player_name").alias("nb_of_players"))


def leader_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leaders per team."""
    top = leaders(spark, data_dir)
    seasons = read_table(spark, data_dir, "player_seasons")
    rows = seasons.join(F.broadcast(top.select("player_name")), "player_name", "left_semi")
    return (rows.groupBy(F.col("team_abbreviation").alias("team"))
            .agg(F.countDistinct("player_name").alias("nb_of_top_players")))


def career_arcs(seasons: DataFrame) -> DataFrame:
    """Per player: the best season and how many seasons lie before and after it.

    Seasons count by their distinct texts, also those without a score; a player without any
    score has no peak.
    """
    scores = weighted_scores(seasons, ["player_name", "age", "season"])
    # The smallest struct is the highest score, then the first season, then the lowest age.
    peak = F.min(F.when(F.col("weighted_score").isNotNull(),
                        F.struct((-F.col("weighted_score")).alias("order"), "season", "age", "weighted_score")))
    players = scores.groupBy("player_name").agg(F.sort_array(F.collect_set("season")).alias("seasons"), peak.alias("peak"))
    played, before = F.size("seasons"), F.array_position("seasons", F.col("peak.season")) - 1
    return players.select(
        "player_name", played.cast("long").alias("seasons_played"), F.col("peak.season").alias("peak_season"),
        F.col("peak.age").alias("peak_age"), F.col("peak.weighted_score").alias("peak_score"),
        before.alias("seasons_to_peak"), (played - 1 - before).alias("seasons_after_peak"),
        F.try_divide(before, played - 1).alias("peak_position"))


def player_career_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early and late peaks: seasons from each player's first to the best and on to the last."""
    return career_arcs(read_table(spark, data_dir, "player_seasons"))


BODY_FACTORS = {"height": "player_height", "weight": "player_weight"}
ORIGIN_FACTORS = {"country": "country", "college": "college", "team": "team_abbreviation"}


def success_factors(seasons: DataFrame) -> DataFrame:
    """Share of the variance of players' scores that goes with each factor.

    Body measures: the squared correlation of a player's mean with the score. Origins and
    teams: the variance between their values, one point per player and distinct value.
    The adjusted share takes off what as many random groups would explain.
    """
    scores = (weighted_scores(seasons, ["player_name"]).where(F.col("weighted_score").isNotNull())
              .withColumnRenamed("weighted_score", "score"))
    means = seasons.groupBy("player_name").agg(*(F.avg(nan_to_null(c)).alias(f) for f, c in BODY_FACTORS.items()))
    body = (means.unpivot("player_name", list(BODY_FACTORS), "factor", "x").where(F.col("x").isNotNull())
            .join(scores, "player_name").groupBy("factor").agg(
                F.count(F.lit(1)).alias("n_points"), F.lit(2).cast("long").alias("n_groups"),
                F.when((F.min("x") < F.max("x")) & (F.min("score") < F.max("score")),
                       F.pow(F.corr("x", "score"), 2)).alias("share")))
    values = (seasons.withColumn("college", F.when(F.col("college") != "None", F.col("college")))
              .select("player_name", *(F.col(c).alias(f) for f, c in ORIGIN_FACTORS.items()))
              .unpivot("player_name", list(ORIGIN_FACTORS), "factor", "value").where(F.col("value").isNotNull()).distinct())
    total, points = F.sum("sum"), F.sum("n")
    middle = total * total / points
    origins = (values.join(scores, "player_name").groupBy("factor", "value")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum"), F.sum(F.col("score") * F.col("score")).alias("squares"),
                    F.min("score").alias("lo"), F.max("score").alias("hi"))
               .groupBy("factor").agg(
                   points.alias("n_points"), F.count(F.lit(1)).alias("n_groups"),
                   F.when(F.min("lo") < F.max("hi"), (F.sum(F.col("sum") * F.col("sum") / F.col("n")) - middle)
                          / (F.sum("squares") - middle)).alias("share")))
    factors = seasons.sparkSession.createDataFrame([(f, 2) for f in BODY_FACTORS] + [(f, 0) for f in ORIGIN_FACTORS],
                                                   "factor string, fewest long")
    n, groups = F.coalesce("n_points", F.lit(0)), F.coalesce("n_groups", "fewest")
    return (factors.join(body.unionByName(origins), "factor", "left")
            .select("factor", n.alias("n_points"), groups.alias("n_groups"), "share",
                    F.when(n > groups, 1 - (1 - F.col("share")) * (n - 1) / (n - groups)).alias("adjusted_share")))


def player_success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far height, weight, country, college and team go with the scores of all players."""
    return success_factors(read_table(spark, data_dir, "player_seasons"))


# Season text: four digits, a hyphen and two digits.
SEASON_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"
# Draft number: NULL, exactly 'Undrafted', or ASCII digits only.
DRAFT_PATTERN = r"^[0-9]+\z"


def split_valid_seasons(seasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into distinct valid rows and quarantined rows with a reason."""
    reason = (F.when(F.col("player_name").isNull(), "player_name is missing")
              .when(F.col("season").isNull(), "season is missing")
              .when(~F.col("season").rlike(SEASON_PATTERN), "season is not YYYY-YY")
              .when(F.col("draft_number").isNotNull() & (F.col("draft_number") != UNDRAFTED)
                    & ~F.col("draft_number").rlike(DRAFT_PATTERN), "draft_number is unreadable"))
    tagged = seasons.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").distinct()
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def player_seasons_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw player seasons, write the clean table and the quarantine table."""
    clean, quarantine = split_valid_seasons(read_table(spark, data_dir, "player_seasons"))
    write_table(quarantine, scoped_name("player_seasons_quarantine", data_dir))
    return write_table(clean, scoped_name("player_seasons_clean", data_dir))


# Checking SQL (DuckDB dialect) over the raw table, used to check the leaderboard.
PLAYER_LEADERBOARD_SQL = """
WITH per_player AS (
  SELECT player_name, avg(pts) AS p, avg(ts_pct) AS t, avg(ast_pct) AS a,
         sum(CASE WHEN draft_number <> 'Undrafted' THEN TRY_CAST(draft_number AS INTEGER) END) AS ds
  FROM player_seasons GROUP BY player_name),
scored AS (
  SELECT player_name,
         CAST(round(CAST(0.4 * p + 0.2 * t + 0.2 * a + 0.2 * coalesce(p / nullif(ds, 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM per_player)
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name) AS INTEGER) AS rank,
       player_name, weighted_score
FROM scored
QUALIFY rank <= 15
"""

PLAYER_SEASON_SCORES_SQL = """
WITH g AS (
  SELECT player_name, age, season, avg(pts) AS p, avg(ts_pct) AS t, avg(ast_pct) AS a,
         sum(CASE WHEN draft_number <> 'Undrafted' THEN TRY_CAST(draft_number AS INTEGER) END) AS ds
  FROM player_seasons GROUP BY player_name, age, season),
s AS (
  SELECT player_name, age, season,
         CAST(round(CAST(0.4 * p + 0.2 * t + 0.2 * a + 0.2 * coalesce(p / nullif(ds, 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM g)
SELECT player_name, age, season, weighted_score,
       lag(weighted_score) OVER w AS prev_score,
       lead(weighted_score) OVER w AS next_score
FROM s
WINDOW w AS (PARTITION BY player_name ORDER BY season ASC NULLS FIRST, age ASC NULLS FIRST)
"""

LEADER_COLLEGES_SQL = """
WITH per_player AS (
  SELECT player_name, avg(pts) AS p, avg(ts_pct) AS t, avg(ast_pct) AS a,
         sum(CASE WHEN draft_number <> 'Undrafted' THEN TRY_CAST(draft_number AS INTEGER) END) AS ds
  FROM player_seasons GROUP BY player_name),
scored AS (
  SELECT player_name,
         CAST(round(CAST(0.4 * p + 0.2 * t + 0.2 * a + 0.2 * coalesce(p / nullif(ds, 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM per_player),
top AS (
  SELECT player_name FROM scored
  QUALIFY row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name) <= 15)
SELECT college, count(DISTINCT player_name) AS nb_of_players
FROM player_seasons
WHERE college IS NOT NULL AND college <> 'None' AND player_name IN (SELECT player_name FROM top)
GROUP BY college
"""

LEADER_TEAMS_SQL = """
WITH per_player AS (
  SELECT player_name, avg(pts) AS p, avg(ts_pct) AS t, avg(ast_pct) AS a,
         sum(CASE WHEN draft_number <> 'Undrafted' THEN TRY_CAST(draft_number AS INTEGER) END) AS ds
  FROM player_seasons GROUP BY player_name),
scored AS (
  SELECT player_name,
         CAST(round(CAST(0.4 * p + 0.2 * t + 0.2 * a + 0.2 * coalesce(p / nullif(ds, 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM per_player),
top AS (
  SELECT player_name FROM scored
  QUALIFY row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name) <= 15)
SELECT team_abbreviation AS team, count(DISTINCT player_name) AS nb_of_top_players
FROM player_seasons
WHERE player_name IN (SELECT player_name FROM top)
GROUP BY team_abbreviation
"""

PLAYER_PROFILES_SQL = """
WITH p AS (
  SELECT player_name, max(college) AS college, max(country) AS origin,
         avg(player_height) AS h, avg(player_weight) AS w,
         count(DISTINCT season) AS seasons_played,
         count(DISTINCT team_abbreviation) AS nb_of_teams,
         array_to_string(list_sort(list(DISTINCT team_abbreviation)), ', ') AS teams,
         avg(pts) AS pts
  FROM player_seasons GROUP BY player_name),
m AS (SELECT avg(h) AS mh, avg(w) AS mw FROM p)
SELECT player_name AS player, college, origin,
       CAST(round(CAST(h AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS height,
       CAST(round(CAST(mh AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_height,
       CAST(round(CAST(h - mh AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS height_diff,
       CAST(round(CAST(w AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weight,
       CAST(round(CAST(mw AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_weight,
       CAST(round(CAST(w - mw AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weight_diff,
       seasons_played, nb_of_teams, teams,
       CAST(round(CAST(pts AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_points
FROM p, m
"""

_LEADERS_CTE = """
per_player AS (
  SELECT player_name, avg(pts) AS p, avg(ts_pct) AS t, avg(ast_pct) AS a,
         sum(CASE WHEN draft_number <> 'Undrafted' THEN TRY_CAST(draft_number AS INTEGER) END) AS ds
  FROM player_seasons GROUP BY player_name),
scored AS (
  SELECT player_name,
         CAST(round(CAST(0.4 * p + 0.2 * t + 0.2 * a + 0.2 * coalesce(p / nullif(ds, 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM per_player),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, player_name) AS INTEGER) AS rank,
         player_name, weighted_score
  FROM scored QUALIFY rank <= 15)"""

LEADER_PROFILE_SQL = f"""
WITH {_LEADERS_CTE},
p AS (
  SELECT player_name, max(college) AS college, max(country) AS origin,
         avg(player_height) AS h, avg(player_weight) AS w,
         count(DISTINCT season) AS seasons_played, count(DISTINCT team_abbreviation) AS nb_of_teams,
         coalesce(array_to_string(list_sort(list(DISTINCT team_abbreviation)
                                            FILTER (WHERE team_abbreviation IS NOT NULL)), ', '), '') AS teams,
         avg(pts) AS pts
  FROM player_seasons WHERE player_name IN (SELECT player_name FROM top) GROUP BY player_name),
m AS (SELECT avg(h) AS mh, avg(w) AS mw FROM p)
SELECT top.rank AS player_id, top.player_name AS player, top.weighted_score, college, origin,
       CAST(round(CAST(h AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS height,
       CAST(round(CAST(mh AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_height,
       CAST(round(CAST(h - mh AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS height_diff,
       CAST(round(CAST(w AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weight,
       CAST(round(CAST(mw AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_weight,
       CAST(round(CAST(w - mw AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weight_diff,
       seasons_played, nb_of_teams, teams,
       CAST(round(CAST(pts AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS avg_points
FROM top JOIN p USING (player_name), m
"""

LEADER_PEAK_SEASON_SQL = f"""
WITH {_LEADERS_CTE},
g AS (
  SELECT player_name, age, season,
         CAST(round(CAST(0.4 * avg(pts) + 0.2 * avg(ts_pct) + 0.2 * avg(ast_pct)
                         + 0.2 * coalesce(avg(pts) / nullif(sum(CASE WHEN draft_number <> 'Undrafted'
                                          THEN TRY_CAST(draft_number AS INTEGER) END), 0), 0)
                         AS VARCHAR)::DECIMAL(38, 18), 2) AS DOUBLE) AS weighted_score
  FROM player_seasons WHERE player_name IN (SELECT player_name FROM top) GROUP BY player_name, age, season),
n AS (
  SELECT *, lag(weighted_score) OVER w AS prev_score, lead(weighted_score) OVER w AS next_score
  FROM g WINDOW w AS (PARTITION BY player_name ORDER BY season ASC NULLS FIRST, age ASC NULLS FIRST)),
b AS (
  SELECT * FROM n QUALIFY row_number() OVER (
    PARTITION BY player_name ORDER BY weighted_score DESC NULLS LAST, season ASC NULLS LAST, age ASC NULLS LAST) = 1),
m AS (SELECT avg(age) AS ma FROM b)
SELECT top.rank AS player_id, b.player_name, b.age AS best_performance_age,
       CAST(round(CAST(ma AS VARCHAR)::DECIMAL(38, 18), 0) AS INTEGER) AS average_best_age,
       CASE WHEN b.age > ma THEN 'above' ELSE 'below' END AS below_above_avg_best_age,
       b.season AS best_performance_season, b.weighted_score AS best_score,
       b.prev_score AS score_year_before, b.next_score AS score_year_after
FROM b JOIN top USING (player_name), m
"""

LEADER_RIVALRIES_SQL = f"""
WITH p AS ({LEADER_PEAK_SEASON_SQL}),
t AS (SELECT DISTINCT player_name, season, team_abbreviation AS team FROM player_seasons WHERE team_abbreviation IS NOT NULL),
m AS (SELECT x.player_name AS a, y.player_name AS b, x.season, bool_or(x.team <> y.team) AS opposed, bool_or(x.team = y.team) AS together
      FROM t x JOIN t y USING (season) WHERE x.player_name IN (SELECT player_name FROM p) AND y.player_name IN (SELECT player_name FROM p)
      GROUP BY ALL)
SELECT a.player_name AS player_a, b.player_name AS player_b, count(*) FILTER (opposed) AS seasons_opposed,
       count(*) FILTER (together) AS seasons_together, a.best_performance_season AS peak_a, b.best_performance_season AS peak_b,
       coalesce(bool_or(opposed AND season = a.best_performance_season), false) AS opposed_at_peak_a,
       coalesce(bool_or(opposed AND season = b.best_performance_season), false) AS opposed_at_peak_b
FROM p a JOIN p b ON a.player_id < b.player_id LEFT JOIN m ON m.a = a.player_name AND m.b = b.player_name GROUP BY ALL
"""
