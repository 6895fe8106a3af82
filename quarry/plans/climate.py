"""Farm climate analyses: geographic enrichment, trends, outliers, correlations,
distributions and category summaries.

Country names are recoded before the join to the country dimension ('USA' becomes
'United States of America'); matching is exact, so names with stray white space stay
unmatched and keep NULL continent and coordinates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import nan_to_null
from quarry.operators import stats
from quarry.operators.features import fit_target_encoding, minmax_scale, one_hot_arrays
from quarry.operators.geometry import polygon_centroids
from quarry.operators.relational import zero_filled_counts
from quarry.operators.stats import standardized_effects
from quarry.sources.sinks import scoped_name, write_table
from quarry.sources.tables import read_table

# Whole-value recodes applied to farm country names before matching the dimension.
COUNTRY_RECODES = {"USA": "United States of America"}

MEASURES = ["average_temperature_c", "total_precipitation_mm", "co2_emissions_mt",
            "crop_yield_mt_per_ha", "extreme_weather_events", "irrigation_access_pct",
            "pesticide_use_kg_per_ha", "fertilizer_use_kg_per_ha", "soil_health_index",
            "economic_impact_million_usd"]
TARGET = "economic_impact_million_usd"


def recode_country(df: DataFrame) -> DataFrame:
    expr = F.col("country")
    for old, new in COUNTRY_RECODES.items():
        expr = F.when(F.col("country") == old, F.lit(new)).otherwise(expr)
    return df.withColumn("country", expr)


def farm(spark: SparkSession, data_dir: str, row_key: bool = False) -> DataFrame:
    """Farm records with the country recoded (and their row identity when asked)."""
    return recode_country(read_table(spark, data_dir, "farm_climate", row_key=row_key))


def country_centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    outlines = read_table(spark, data_dir, "country_outlines")
    return (polygon_centroids(outlines, "admin")
            .select("admin", F.col("cy").alias("Latitude"), F.col("cx").alias("Longitude")))


def country_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area-weighted centroid of every country outline, as latitude and longitude."""
    return country_centroid_table(spark, data_dir)


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    countries = read_table(spark, data_dir, "world_countries").select("admin", "continent")
    return (countries.join(country_centroid_table(spark, data_dir), "admin", "left")
            .select(F.col("admin").alias("_admin"), F.col("continent").alias("Continent"),
                    "Latitude", "Longitude"))


def enriched(spark: SparkSession, data_dir: str, row_key: bool = False) -> DataFrame:
    """Farm records with continent and centroid latitude and longitude attached."""
    rows = farm(spark, data_dir, row_key)
    dim = _dimension(spark, data_dir)
    return rows.join(dim, rows["country"] == dim["_admin"], "left").drop("_admin")


def climate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every farm record and write the enriched table."""
    return write_table(enriched(spark, data_dir), scoped_name("climate_enriched", data_dir))


NO_STRATEGY = "No Adaptation"


def strategy_gains(farms: DataFrame) -> DataFrame:
    """Mean yield and impact of each adaptation strategy above farms without one, per country.

    Every farm is compared with the mean of farms that grow the same crop in the same country
    without adaptation. Only means per country, crop and strategy are compared, not rows.
    """
    measures = {"yield": "crop_yield_mt_per_ha", "impact": "economic_impact_million_usd"}
    per_crop = farms.groupBy("country", "crop_type", "adaptation_strategies").agg(
        *(F.avg(nan_to_null(c)).alias(m) for m, c in measures.items()), *(F.count(nan_to_null(c)).alias(f"n_{m}") for m, c in measures.items()))
    without = F.col("adaptation_strategies") == NO_STRATEGY
    crop = Window.partitionBy("country", "crop_type")
    above = per_crop.withColumns({f"{m}_above": F.col(m) - F.max(F.when(without, F.col(m))).over(crop) for m in measures}).where(~without)
    results = []
    for m in measures:
        n = F.when(F.col(f"{m}_above").isNotNull(), F.col(f"n_{m}"))
        results += [F.try_divide(F.sum(F.col(f"{m}_above") * n), F.sum(n)).alias(f"{m}_gain"), F.coalesce(F.sum(n), F.lit(0)).alias(f"n_{m}")]
    return above.groupBy("country", "adaptation_strategies").agg(*results)


def adaptation_strategy_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which adaptation strategies work where."""
    return strategy_gains(farm(spark, data_dir))


def climate_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of crop yield and economic impact per year, for every country and crop."""
    measures = {"yield": nan_to_null("crop_yield_mt_per_ha"), "impact": nan_to_null("economic_impact_million_usd")}
    return farm(spark, data_dir).groupBy("country", "crop_type").agg(
        *(column for name, value in measures.items() for column in (
            F.regr_slope(value, F.col("year")).alias(f"{name}_slope"), F.count(value).alias(f"n_{name}"))))


YIELD = "crop_yield_mt_per_ha"
YIELD_FACTORS = ["average_temperature_c", "total_precipitation_mm", "co2_emissions_mt", "extreme_weather_events",
                 "irrigation_access_pct", "pesticide_use_kg_per_ha", "fertilizer_use_kg_per_ha", "soil_health_index"]


def yield_drivers(rows: DataFrame) -> DataFrame:
    """Per country: the change of crop yield per standard deviation of each factor, the others held equal.

    Without a unique least-squares solution ``effect`` and ``r2`` are NULL.
    """
    values = {c: nan_to_null(F.col(c).cast("double")) for c in [*YIELD_FACTORS, YIELD]}
    complete = reduce(lambda a, b: a & b, (v.isNotNull() for v in values.values()))
    return standardized_effects(
        rows.select("country", *(F.when(complete, v).alias(c) for c, v in values.items())), "country", YIELD_FACTORS, YIELD)


def crop_yield_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which climate and farming factors drive crop yield in each country."""
    return yield_drivers(farm(spark, data_dir))


def latitude_band_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose centroid latitude lies in each right-closed band, for 10- and
    40-degree bands from -90."""
    pairs = enriched(spark, data_dir).select("country", "Latitude").distinct()
    # (band step, last edge): 10-degree bands up to 90, 40-degree bands up to 70.
    band_sets = [(10, 90), (40, 70)]
    frames = []
    for step, top in band_sets:
        n_bands = (top + 90) // step
        idx = (F.ceil((F.col("Latitude") + 90.0) / step) - 1).cast("int")
        placed = (pairs.where((F.col("Latitude") > -90) & (F.col("Latitude") <= top))
                  .withColumn("_i", idx)
                  # Guard against rounding at an edge: the band must hold the value.
                  .withColumn("_i", F.when(F.col("Latitude") <= -90 + F.col("_i") * step, F.col("_i") - 1)
                              .when(F.col("Latitude") > -90 + (F.col("_i") + 1) * step, F.col("_i") + 1)
                              .otherwise(F.col("_i")))
                  .groupBy("_i").agg(F.sort_array(F.collect_set("country")).alias("countries")))
        bands = spark.range(n_bands).select(F.col("id").cast("int").alias("_i"))
        frames.append(bands.join(placed, "_i", "left").select(
            F.lit(step).alias("band_step"), (F.lit(-90) + F.col("_i") * step).cast("int").alias("band_lo"),
            (F.lit(-90) + (F.col("_i") + 1) * step).cast("int").alias("band_hi"),
            F.coalesce("countries", F.array().cast("array<string>")).alias("countries")))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.withColumn("n_countries", F.size("countries").cast("int"))


def climate_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean temperature, precipitation, CO2 and pesticide use, total extreme events."""
    return read_table(spark, data_dir, "farm_climate").groupBy("year").agg(
        F.avg("average_temperature_c").alias("avg_temperature"),
        F.avg("total_precipitation_mm").alias("avg_precipitation"),
        F.avg("co2_emissions_mt").alias("avg_co2"),
        F.avg("pesticide_use_kg_per_ha").alias("avg_pesticide"),
        F.coalesce(F.sum("extreme_weather_events"), F.lit(0)).cast("long").alias("extreme_events"),
        F.count(F.lit(1)).alias("n_rows"))


def climate_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, mean temperature and precipitation in the first and the last year."""
    rows = farm(spark, data_dir)
    span = rows.select(F.min("year").alias("lo"), F.max("year").alias("hi"))
    first, last = span.select("lo").scalar(), span.select("hi").scalar()
    in_first, in_last = F.col("year") == first, F.col("year") == last
    return rows.groupBy("country").agg(
        F.first(first).alias("first_year"), F.first(last).alias("last_year"),
        F.avg(F.when(in_first, F.col("average_temperature_c"))).alias("temp_first"),
        F.avg(F.when(in_last, F.col("average_temperature_c"))).alias("temp_last"),
        F.avg(F.when(in_first, F.col("total_precipitation_mm"))).alias("precip_first"),
        F.avg(F.when(in_last, F.col("total_precipitation_mm"))).alias("precip_last"))


OUTLIER_MEASURES = ["average_temperature_c", "total_precipitation_mm", "extreme_weather_events", TARGET]


def climate_measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside the 1.5 IQR fences of four measures, one row per (measure, row)."""
    rows = read_table(spark, data_dir, "farm_climate")
    long = stats.melt(rows, OUTLIER_MEASURES, keep=["year", "country", "region", "crop_type"],
                      name_col="measure")
    fences = stats.iqr_fences(long, ["measure"])
    # One fence row per measure: a fixed, tiny table.
    return (long.join(F.broadcast(fences), "measure")
            .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
            .select("measure", "year", "country", "region", "crop_type", "value", "lower_fence",
                    "upper_fence"))


def _target_fences(rows: DataFrame) -> DataFrame:
    long = stats.melt(rows, [TARGET], name_col="measure")
    return stats.iqr_fences(long, ["measure"])


def economic_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of economic impact outliers, their fences and the keys they touch."""
    rows = farm(spark, data_dir)
    fences = _target_fences(rows)
    lf, uf = fences.select("lower_fence").scalar(), fences.select("upper_fence").scalar()
    v = F.col(TARGET)
    out = (v < lf) | (v > uf)
    is_out = F.coalesce(out, F.lit(False))
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_out).alias("n_outliers"),
        (F.count_if(is_out) * 100.0 / F.count(F.lit(1))).alias("outlier_pct"),
        F.first(fences.select("q1").scalar()).alias("q1"),
        F.first(fences.select("q3").scalar()).alias("q3"),
        F.first(lf).alias("lower_fence"), F.first(uf).alias("upper_fence"),
        F.countDistinct(F.when(is_out, F.col("country"))).alias("outlier_countries"),
        F.countDistinct("country").alias("all_countries"),
        F.countDistinct(F.when(is_out, F.col("year"))).alias("outlier_years"),
        F.countDistinct("year").alias("all_years"))


def climate_high_impact_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched farm record, marked if its economic impact lies above the upper fence."""
    return stats.flag_outliers(enriched(spark, data_dir), TARGET, "high_impact")


CORRELATION_COLUMNS = [m for m in MEASURES] + ["Latitude", "Longitude"]
# Country subsets compared with the whole table.
CORRELATION_SUBSETS = {"russia_canada": ["Russia", "Canada"],
                       "four": ["China", "France", "Canada", "Russia"]}


def climate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the measures and coordinates, overall and for three subsets."""
    rows = enriched(spark, data_dir)
    fences = _target_fences(farm(spark, data_dir))
    lf, uf = fences.select("lower_fence").scalar(), fences.select("upper_fence").scalar()
    flagged = rows.withColumn("_outlier", F.coalesce((F.col(TARGET) < lf) | (F.col(TARGET) > uf), F.lit(False)))
    tags = [F.lit("all"), F.when(F.col("_outlier"), F.lit("outliers"))]
    tags += [F.when(F.col("country").isin(*names), F.lit(name)) for name, names in CORRELATION_SUBSETS.items()]
    tagged = (flagged.withColumn("_tags", F.array(*tags))
              .withColumn("subset", F.explode(F.filter("_tags", lambda t: t.isNotNull()))))
    return stats.corr_matrix(tagged, CORRELATION_COLUMNS, ["subset"])


def country_crop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the sorted distinct crop types and their number."""
    return (farm(spark, data_dir).groupBy("country")
            .agg(F.sort_array(F.collect_set("crop_type")).alias("crops"))
            .withColumn("n_crops", F.size("crops").cast("int")))


def continent_strategy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of adaptation strategy by continent."""
    rows = enriched(spark, data_dir).where(
        F.col("Continent").isNotNull() & F.col("adaptation_strategies").isNotNull())
    return zero_filled_counts(rows, "Continent", "adaptation_strategies")


def country_region_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 emissions per country and region."""
    return farm(spark, data_dir).groupBy("country", "region").agg(
        F.avg("co2_emissions_mt").alias("avg_co2"), F.count(F.lit(1)).alias("n_rows"))


def crop_yield_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total yield per crop type and per country, and the range of yearly event totals."""
    rows = farm(spark, data_dir)
    total = F.coalesce(F.sum("crop_yield_mt_per_ha"), F.lit(0.0)).alias("total")
    by_crop = rows.groupBy(F.col("crop_type").alias("value")).agg(total).select(
        F.lit("crop_type").alias("dimension"), "value", "total")
    by_country = rows.groupBy(F.col("country").alias("value")).agg(total).select(
        F.lit("country").alias("dimension"), "value", "total")
    yearly = rows.groupBy("year").agg(F.coalesce(F.sum("extreme_weather_events"), F.lit(0)).alias("t"))
    span = yearly.agg(F.min("t").alias("min"), F.max("t").alias("max"))
    years = span.select(F.explode(F.array(
        F.struct(F.lit("min").alias("value"), F.col("min").cast("double").alias("total")),
        F.struct(F.lit("max").alias("value"), F.col("max").cast("double").alias("total")))).alias("e")
    ).select(F.lit("year").alias("dimension"), "e.value", "e.total")
    return by_crop.unionByName(by_country).unionByName(years)


def continent_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enriched records per continent; unmatched records are counted apart."""
    rows = enriched(spark, data_dir)
    matched = rows.where(F.col("Continent").isNotNull())
    remaining = matched.select(F.count(F.lit(1))).scalar()
    unmatched = rows.select(F.count_if(F.col("Continent").isNull())).scalar()
    return matched.groupBy("Continent").agg(F.count(F.lit(1)).alias("n")).select(
        "Continent", "n", (F.col("n") / remaining).alias("share"), unmatched.cast("long").alias("unmatched_rows"))


def region_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean economic impact per region, blended with the overall mean."""
    enc = fit_target_encoding(read_table(spark, data_dir, "farm_climate"), "region", TARGET)
    return enc.select("region", F.col("n").cast("long"), "group_mean", "prior", "encoded")


HISTOGRAM_COLUMNS = MEASURES


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of every numeric farm measure (year excluded)."""
    long = stats.melt(read_table(spark, data_dir, "farm_climate"), HISTOGRAM_COLUMNS)
    return stats.histogram(long, ["column"], bins)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every measure, overall and per country."""
    rows = farm(spark, data_dir)
    scopes = F.explode(F.array(F.lit(None).cast("string"), F.col("country"))).alias("country")
    long = stats.melt(rows.where(F.col("country").isNotNull()).select(scopes, *MEASURES), MEASURES,
                      keep=["country"])
    # The whole-table group is every row once: rows with a NULL country join it too.
    extra = stats.melt(rows.where(F.col("country").isNull()).select(
        F.lit(None).cast("string").alias("country"), *MEASURES), MEASURES, keep=["country"])
    return stats.box_stats(long.unionByName(extra), ["country", "column"])


DIMENSIONS = ["year", "country", "region", "crop_type"]


def climate_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years, countries, regions and crop types with their counts and ends."""
    rows = farm(spark, data_dir)
    lists = rows.agg(
        F.transform(F.sort_array(F.collect_set("year")), lambda y: y.cast("string")).alias("year"),
        *[F.sort_array(F.collect_set(c)).alias(c) for c in DIMENSIONS[1:]])
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("values")) for d in DIMENSIONS]
    return (lists.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .withColumn("n_values", F.size("values").cast("int"))
            .withColumn("first", F.element_at("values", 1))
            .withColumn("last", F.element_at("values", -1)))


ONE_HOT_COLUMNS = ["crop_type", "adaptation_strategies", "country", "Continent"]
ONE_HOT_KEEP = ["year", "region", "average_temperature_c", "total_precipitation_mm", "co2_emissions_mt",
                "crop_yield_mt_per_ha", "extreme_weather_events", "irrigation_access_pct",
                "pesticide_use_kg_per_ha", "fertilizer_use_kg_per_ha", "soil_health_index",
                TARGET, "Latitude", "Longitude"]


def climate_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays of crop, strategy, country and continent for every enriched row."""
    rows = enriched(spark, data_dir)
    return one_hot_arrays(rows, ONE_HOT_COLUMNS).select(*ONE_HOT_KEEP, "category_names", "indicators")


def impact_target_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic impact scaled to 0..1 by its minimum and maximum."""
    rows = read_table(spark, data_dir, "farm_climate")
    return minmax_scale(rows, TARGET, "target_scaled").select(
        "year", "country", "region", "crop_type", TARGET, "target_scaled")


# Checking SQL (DuckDB dialect) for the analyses whose result SQL can state.
_RECODED = """(SELECT * REPLACE (CASE WHEN country = 'USA' THEN 'United States of America'
                                  ELSE country END AS country) FROM farm_climate)"""

_CENTROIDS = """(
  WITH e AS (
    SELECT admin, polygon, ring, x, y,
           lead(x) OVER w AS x1, lead(y) OVER w AS y1
    FROM country_outlines WINDOW w AS (PARTITION BY admin, polygon, ring ORDER BY seq)),
  r AS (
    SELECT admin, ring, sum(x * y1 - x1 * y) / 2.0 AS a,
           sum((x + x1) * (x * y1 - x1 * y)) AS sx, sum((y + y1) * (x * y1 - x1 * y)) AS sy
    FROM e WHERE x1 IS NOT NULL GROUP BY admin, polygon, ring),
  w AS (
    SELECT admin, CASE WHEN ring = 0 THEN 1.0 ELSE -1.0 END AS s, a, sx, sy FROM r)
  SELECT admin,
         CASE WHEN sum(s * abs(a)) <> 0 THEN sum(s * sign(a) * sy / 6.0) / sum(s * abs(a)) END AS Latitude,
         CASE WHEN sum(s * abs(a)) <> 0 THEN sum(s * sign(a) * sx / 6.0) / sum(s * abs(a)) END AS Longitude
  FROM w GROUP BY admin)"""

COUNTRY_CENTROIDS_SQL = f"SELECT * FROM {_CENTROIDS}"

_ENRICHED = f"""(
  SELECT f.*, wc.continent AS Continent, c.Latitude, c.Longitude
  FROM {_RECODED} f
  LEFT JOIN world_countries wc ON f.country = wc.admin
  LEFT JOIN {_CENTROIDS} c ON wc.admin = c.admin)"""

CLIMATE_ENRICHED_SQL = f"SELECT * FROM {_ENRICHED}"

CLIMATE_YEARLY_TRENDS_SQL = """
SELECT year, avg(average_temperature_c) AS avg_temperature, avg(total_precipitation_mm) AS avg_precipitation,
       avg(co2_emissions_mt) AS avg_co2, avg(pesticide_use_kg_per_ha) AS avg_pesticide,
       CAST(coalesce(sum(extreme_weather_events), 0) AS BIGINT) AS extreme_events, count(*) AS n_rows
FROM farm_climate GROUP BY year
"""

CLIMATE_PERIOD_COMPARISON_SQL = f"""
WITH f AS {_RECODED}, s AS (SELECT min(year) AS lo, max(year) AS hi FROM farm_climate)
SELECT country, first(s.lo) AS first_year, first(s.hi) AS last_year,
       avg(CASE WHEN year = s.lo THEN average_temperature_c END) AS temp_first,
       avg(CASE WHEN year = s.hi THEN average_temperature_c END) AS temp_last,
       avg(CASE WHEN year = s.lo THEN total_precipitation_mm END) AS precip_first,
       avg(CASE WHEN year = s.hi THEN total_precipitation_mm END) AS precip_last
FROM f, s GROUP BY country
"""

COUNTRY_CROP_LISTS_SQL = f"""
SELECT country, list_sort(list(DISTINCT crop_type) FILTER (WHERE crop_type IS NOT NULL)) AS crops,
       CAST(count(DISTINCT crop_type) AS INTEGER) AS n_crops
FROM {_RECODED} GROUP BY country
"""

COUNTRY_REGION_EMISSIONS_SQL = f"""
SELECT country, region, avg(co2_emissions_mt) AS avg_co2, count(*) AS n_rows
FROM {_RECODED} GROUP BY country, region
"""

CROP_YIELD_TOTALS_SQL = f"""
WITH f AS {_RECODED},
y AS (SELECT year, coalesce(sum(extreme_weather_events), 0) AS t FROM f GROUP BY year)
SELECT 'crop_type' AS dimension, crop_type AS value, coalesce(sum(crop_yield_mt_per_ha), 0.0) AS total
FROM f GROUP BY crop_type
UNION ALL
SELECT 'country', country, coalesce(sum(crop_yield_mt_per_ha), 0.0) FROM f GROUP BY country
UNION ALL SELECT 'year', 'min', CAST(min(t) AS DOUBLE) FROM y
UNION ALL SELECT 'year', 'max', CAST(max(t) AS DOUBLE) FROM y
"""

REGION_TARGET_ENCODING_SQL = """
WITH r AS (SELECT * FROM farm_climate WHERE economic_impact_million_usd IS NOT NULL
                                         AND NOT isnan(economic_impact_million_usd)),
p AS (SELECT avg(economic_impact_million_usd) AS prior FROM r),
g AS (SELECT region, count(*) AS n, avg(economic_impact_million_usd) AS group_mean FROM r GROUP BY region)
SELECT region, n, group_mean, prior,
       CASE WHEN n = 1 THEN prior
            ELSE prior * (1 - 1 / (1 + exp(-(n - 20) / 10.0)))
                 + group_mean * (1 / (1 + exp(-(n - 20) / 10.0))) END AS encoded
FROM g, p
"""

CONTINENT_ROW_SHARES_SQL = f"""
WITH e AS {_ENRICHED},
t AS (SELECT count(*) FILTER (WHERE Continent IS NOT NULL) AS kept,
             count(*) FILTER (WHERE Continent IS NULL) AS unmatched FROM e)
SELECT Continent, count(*) AS n, count(*) / first(t.kept) AS share, first(t.unmatched) AS unmatched_rows
FROM e, t WHERE Continent IS NOT NULL GROUP BY Continent
"""

CONTINENT_STRATEGY_COUNTS_SQL = f"""
WITH e AS (SELECT * FROM {_ENRICHED} WHERE Continent IS NOT NULL AND adaptation_strategies IS NOT NULL),
c AS (SELECT DISTINCT Continent FROM e), s AS (SELECT DISTINCT adaptation_strategies FROM e),
n AS (SELECT Continent, adaptation_strategies, count(*) AS n FROM e GROUP BY ALL)
SELECT c.Continent, s.adaptation_strategies, coalesce(n.n, 0) AS n
FROM c CROSS JOIN s LEFT JOIN n USING (Continent, adaptation_strategies)
"""

ECONOMIC_OUTLIER_REPORT_SQL = f"""
WITH f AS {_RECODED},
q AS (SELECT quantile_cont(economic_impact_million_usd, 0.25) AS q1,
             quantile_cont(economic_impact_million_usd, 0.75) AS q3 FROM f),
b AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
t AS (SELECT f.*, coalesce(economic_impact_million_usd < lf OR economic_impact_million_usd > uf, false) AS o
      FROM f, b)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE o) AS n_outliers,
       100.0 * count(*) FILTER (WHERE o) / count(*) AS outlier_pct,
       first(b.q1) AS q1, first(b.q3) AS q3, first(b.lf) AS lower_fence, first(b.uf) AS upper_fence,
       count(DISTINCT country) FILTER (WHERE o) AS outlier_countries, count(DISTINCT country) AS all_countries,
       count(DISTINCT year) FILTER (WHERE o) AS outlier_years, count(DISTINCT year) AS all_years
FROM t, b
"""

CLIMATE_HIGH_IMPACT_FLAG_SQL = f"""
SELECT e.*, coalesce(economic_impact_million_usd > (SELECT upper_fence FROM ({ECONOMIC_OUTLIER_REPORT_SQL})), false) AS high_impact
FROM ({CLIMATE_ENRICHED_SQL}) e
"""

CLIMATE_MEASURE_OUTLIERS_SQL = """
WITH l AS (
  UNPIVOT (SELECT year, country, region, crop_type,
                  CAST(average_temperature_c AS DOUBLE) AS average_temperature_c,
                  CAST(total_precipitation_mm AS DOUBLE) AS total_precipitation_mm,
                  CAST(extreme_weather_events AS DOUBLE) AS extreme_weather_events,
                  CAST(economic_impact_million_usd AS DOUBLE) AS economic_impact_million_usd
           FROM farm_climate)
  ON average_temperature_c, total_precipitation_mm, extreme_weather_events, economic_impact_million_usd
  INTO NAME measure VALUE value),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l WHERE NOT isnan(value) GROUP BY measure)
SELECT l.measure, year, country, region, crop_type, value,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM l JOIN q USING (measure)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

IMPACT_TARGET_SCALED_SQL = """
WITH s AS (SELECT min(economic_impact_million_usd) AS lo, max(economic_impact_million_usd) AS hi FROM farm_climate)
SELECT year, country, region, crop_type, economic_impact_million_usd,
       CASE WHEN hi <> lo THEN (economic_impact_million_usd - lo) / (hi - lo) END AS target_scaled
FROM farm_climate, s
"""

CLIMATE_DIMENSION_VALUES_SQL = f"""
WITH f AS {_RECODED},
l AS (
  SELECT 'year' AS dimension,
         list_transform(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), lambda x: CAST(x AS VARCHAR)) AS "values"
  FROM f
  UNION ALL SELECT 'country', list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) FROM f
  UNION ALL SELECT 'region', list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) FROM f
  UNION ALL SELECT 'crop_type', list_sort(list(DISTINCT crop_type) FILTER (WHERE crop_type IS NOT NULL)) FROM f)
SELECT dimension, "values", CAST(len("values") AS INTEGER) AS n_values, "values"[1] AS first, "values"[-1] AS last
FROM l
"""

COLUMN_HISTOGRAMS_SQL = f"""
WITH l AS (UNPIVOT (SELECT {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES)} FROM farm_climate)
           ON {", ".join(MEASURES)} INTO NAME "column" VALUE v),
s AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM l WHERE NOT isnan(v) GROUP BY "column"),
b AS (SELECT l."column", CASE WHEN hi = lo THEN 0
                              ELSE least(greatest(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER), 0), 29) END AS bin
      FROM l JOIN s USING ("column") WHERE NOT isnan(v)),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT "column", lo, hi, CAST(unnest(range(30)) AS INTEGER) AS bin FROM s)
SELECT g."column", g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 30) END AS lo,
       CASE WHEN hi = lo THEN lo WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 30) END AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING ("column", bin)
"""

CLIMATE_TREND_SLOPES_SQL = f"""
WITH f AS (
  SELECT country, crop_type, year, CASE WHEN NOT isnan(crop_yield_mt_per_ha) THEN crop_yield_mt_per_ha END AS y,
         CASE WHEN NOT isnan(economic_impact_million_usd) THEN economic_impact_million_usd END AS i
  FROM {_RECODED})
SELECT country, crop_type,
       CASE WHEN count(DISTINCT year) FILTER (y IS NOT NULL) > 1 THEN regr_slope(y, year) END AS yield_slope, count(y) AS n_yield,
       CASE WHEN count(DISTINCT year) FILTER (i IS NOT NULL) > 1 THEN regr_slope(i, year) END AS impact_slope, count(i) AS n_impact
FROM f GROUP BY country, crop_type
"""

ADAPTATION_STRATEGY_GAINS_SQL = f"""
WITH f AS (SELECT country, crop_type, adaptation_strategies AS strategy,
                  CASE WHEN NOT isnan(crop_yield_mt_per_ha) THEN crop_yield_mt_per_ha END AS y,
                  CASE WHEN NOT isnan(economic_impact_million_usd) THEN economic_impact_million_usd END AS i FROM {_RECODED}),
b AS (SELECT country, crop_type, avg(y) AS y, avg(i) AS i FROM f WHERE strategy = 'No Adaptation' GROUP BY ALL)
SELECT f.country, strategy AS adaptation_strategies, avg(f.y - b.y) AS yield_gain, count(f.y - b.y) AS n_yield,
       avg(f.i - b.i) AS impact_gain, count(f.i - b.i) AS n_impact
FROM f LEFT JOIN b USING (country, crop_type) WHERE strategy <> 'No Adaptation' GROUP BY ALL
"""
