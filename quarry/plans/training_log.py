"""Training-log analyses: upsert of log rows by (run, epoch) and learning-curve
summaries per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.curves import latest_per_epoch, training_curves as curves, upsert_latest
from quarry.sources.sinks import scoped_name, table_location
from quarry.sources.tables import read_table


def training_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the training log into the table keyed by run and epoch; return the table."""
    return upsert_latest(spark, read_table(spark, data_dir, "fit_history"), table_location(spark, scoped_name("training_log", data_dir)))


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-curve summary of every run from its latest log rows."""
    return curves(latest_per_epoch(read_table(spark, data_dir, "fit_history")))
