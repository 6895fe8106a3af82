"""Relational helpers: materialised reuse, null-safe anti joins, tagged unions and
zero-filled contingency tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import files_state


def materialize(df: DataFrame, view_name: str) -> DataFrame:
    """Compute ``df`` once, keep it on shared storage and register it as a view.

    Later analyses of the same session read the view instead of recomputing it, the
    way a session temporary table is filled once and read by several statements.
    """
    done = df.checkpoint(eager=True)
    done.createOrReplaceTempView(view_name)
    return done


def reuse_view(spark: SparkSession, view_name: str) -> DataFrame | None:
    """The registered view ``view_name`` if this session already computed it."""
    if spark.catalog.tableExists(view_name):
        return spark.table(view_name)
    return None


def computed_once(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str],
                  compute: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``compute``, shared by all analyses of a session until one of ``tables`` changes."""
    view = f"{name}_{files_state(spark, data_dir, tables)}"
    found = reuse_view(spark, view)
    return materialize(compute(), view) if found is None else found



def zero_filled_counts(df: DataFrame, row_col: str, col_col: str, count_col: str = "n") -> DataFrame:
    """Counts for every (row value, column value) pair of the observed values, 0 if absent.

    The grid is built from the distinct values of each side, which are far fewer than
    the rows; the counts themselves are a partial-then-final hash aggregate.
    """
    counts = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_col))
    # The column values form a small list (a scalar subquery over the distinct values);
    # each distinct row value is expanded by it to build the grid.
    col_values = df.select(F.collect_set(col_col)).scalar()
    grid = (df.select(row_col).distinct()
            .withColumn("_vals", col_values)
            .select(row_col, F.explode("_vals").alias(col_col)))
    return (grid.join(counts, [row_col, col_col], "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long")))
