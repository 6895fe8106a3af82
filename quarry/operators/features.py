"""Feature preparation with separate fit and transform steps.

Fitted statistics are small DataFrames or scalar subqueries (means, spreads, category
lists, group encodings), so fitting on training rows and applying to any other rows
is an ordinary lazy plan with no driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import nan_to_null


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of mean and population std per column (NULL and NaN skipped)."""
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    return df.agg(*aggs)


def apply_standard_scaler(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x - mean) / std``; NULL stays NULL; a constant column (std 0) becomes 0."""
    out = df
    for c in columns:
        mean = stats.select(f"{c}__mean").scalar()
        std = stats.select(f"{c}__std").scalar()
        v = nan_to_null(F.col(c).cast("double"))
        out = out.withColumn(c, F.when(v.isNull(), F.lit(None).cast("double"))
                             .when(std == 0, F.lit(0.0)).otherwise((v - mean) / std))
    return out


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit and apply standard scaling on the same rows."""
    return apply_standard_scaler(df, fit_standard_scaler(df, columns), columns)


def minmax_scale(df: DataFrame, column: str, out_col: str, fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` with min and max from ``fit_on`` (default: ``df``);
    NULL when the value is NULL or max = min."""
    src = fit_on if fit_on is not None else df
    v = nan_to_null(F.col(column).cast("double"))
    lo = src.select(F.min(v)).scalar()
    hi = src.select(F.max(v)).scalar()
    return df.withColumn(out_col, F.when(hi != lo, (v - lo) / (hi - lo)))


def fit_target_encoding(df: DataFrame, column: str, target: str, min_leaf: int = 20,
                        smoothing: float = 10.0) -> DataFrame:
    """Smoothed group means: ``w * group mean + (1 - w) * prior`` with
    ``w = 1 / (1 + exp(-(n - min_leaf) / smoothing))``; a group of one row gets the prior.

    Rows with a NULL target are ignored. Returns ``column, n, group_mean, prior, encoded``.
    """
    rows = df.where(F.col(target).isNotNull() & ~F.isnan(target))
    prior = rows.select(F.avg(target)).scalar()
    groups = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("group_mean"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - min_leaf) / F.lit(float(smoothing))))
    return groups.select(column, "n", "group_mean", prior.alias("prior"),
                         F.when(F.col("n") == 1, prior)
                         .otherwise(prior * (1 - w) + F.col("group_mean") * w).alias("encoded"))


def apply_target_encoding(df: DataFrame, encoding: DataFrame, column: str, out_col: str) -> DataFrame:
    """Attach the encoding of ``column``; unseen values (and NULL) get the prior."""
    prior = encoding.select(F.first("prior")).scalar()
    enc = encoding.select(F.col(column).alias("_te_key"), F.col("encoded").alias("_te"))
    joined = df.join(enc, df[column].eqNullSafe(enc["_te_key"]), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_te"), prior)).drop("_te_key", "_te")


def category_lists(df: DataFrame, columns: Sequence[str]) -> Column:
    """Scalar subquery: per column, the ascending list of distinct non-null values.

    The per-column lists are bounded by the number of categories, not by rows.
    """
    return df.select(F.struct(*[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c)
                                for c in columns]).alias("lists")).scalar()


def one_hot_arrays(df: DataFrame, columns: Sequence[str], names_col: str = "category_names",
                   values_col: str = "indicators", fit_on: DataFrame | None = None) -> DataFrame:
    """Indicator encoding of several categorical columns as two arrays.

    ``names_col`` holds ``Column_value`` for every category of every column (ascending
    values per column, columns in the given order); ``values_col`` holds 1 where the
    row's value equals the entry and 0 otherwise (a NULL category is all zeros).
    """
    lists = category_lists(fit_on if fit_on is not None else df, columns)
    # The fitted lists enter as a column first: higher-order functions cannot hold a
    # subquery themselves.
    with_lists = df.withColumn("_lists", lists)
    def prefixed(c):
        return lambda v: F.concat(F.lit(f"{c}_"), v)

    def matches(c):
        return lambda v: F.coalesce((v == F.col(c).cast("string")).cast("int"), F.lit(0))

    names = F.concat(*[F.transform(F.col("_lists")[c], prefixed(c)) for c in columns])
    flags = F.concat(*[F.transform(F.col("_lists")[c], matches(c)) for c in columns])
    return with_lists.withColumn(names_col, names).withColumn(values_col, flags).drop("_lists")


def label_index(df: DataFrame, label_col: str = "label", index_col: str = "label_index") -> DataFrame:
    """Number the distinct labels 0..k-1 in ascending binary order of the text."""
    labels = df.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    # The label table has one row per class; its window runs over those few rows.
    from pyspark.sql import Window
    return labels.withColumn(index_col, (F.row_number().over(Window.orderBy(label_col)) - 1).cast("int"))


def class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced class weights ``n / (k * n_label)``; labels 0,0,0,1 give 2/3 and 2."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_label"))
    totals = counts.select(F.sum("n_label").alias("n"), F.count(F.lit(1)).alias("k"))
    n = totals.select("n").scalar()
    k = totals.select("k").scalar()
    return counts.select(label_col, F.col("n_label").cast("long"),
                         (n / (k * F.col("n_label"))).cast("double").alias("weight"))
