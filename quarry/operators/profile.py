"""Table profiling: shape, types, missing values, summaries, cardinality, frequencies.

Each profile reads a table once with a single aggregate (column counts, missing
counts, distinct counts) and turns the one-row result into long form, one row per
column. Quartiles come from ``exact_quantiles``, which never gathers a column's values
into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer and floating columns (booleans and text excluded)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, position and non-null count, with the table's row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(i + 1).alias("position"), F.col(f"_c{i}").cast("long").alias("non_null"),
                        F.col("_rows").cast("long").alias("n_rows"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows that are NULL, or NaN in a floating column, and their percent."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOAT_TYPES) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column"),
                        F.col(f"_m{i}").cast("long").alias("n_missing"),
                        F.when(F.col("_rows") == 0, F.lit(0.0))
                        .otherwise(F.col(f"_m{i}") * 100.0 / F.col("_rows")).alias("pct_missing"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def unpivot_numeric(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form ``(table_name, column, value)`` of numeric columns, NULL and NaN dropped."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return None
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in cols])
    return (df.select(F.explode(pairs).alias("_p"))
            .select(F.lit(table_name).alias("table_name"), "_p.column", "_p.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def summarize_long(values: DataFrame, keys: Sequence[str], all_keys: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``value`` per key.

    ``all_keys`` lists keys that must appear even without values (their statistics
    are NULL and count 0).
    """
    keys = list(keys)
    moments = values.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(values, keys, "value", [0.25, 0.5, 0.75])
    quart = q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    out = moments.join(quart, keys, "left")
    if all_keys is not None:
        out = all_keys.join(out, keys, "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return out.select(*keys, F.col("count").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def cardinality(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct values per column, NULL counted as one more value; binary columns skipped.

    Each cell becomes a narrow (column, value) row, of which every task keeps the distinct ones
    before they are shuffled.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, T.BinaryType)]
    cells = []
    for i, f in enumerate(fields):
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, FLOAT_TYPES):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 is 0.0
        cells.append(F.struct(F.lit(i).alias("i"), value.cast("string").alias("value")))
    counts = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "i int, column string")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return names.join(counts, "i", "left").select(
        F.lit(table_name).alias("table_name"), "column", n.alias("n_distinct"), (n == 1).alias("is_constant"))


def value_frequencies(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows per non-null value of ``column`` and their share of all rows of the table."""
    total = df.select(F.count(F.lit(1))).scalar()
    value = F.col(f"`{column}`")
    text = F.when(value, "true").otherwise("false") if isinstance(
        df.schema[column].dataType, T.BooleanType) else value.cast("string")
    return (df.where(value.isNotNull()).groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column"),
                    "value", "n", (F.col("n") / total).alias("share")))
