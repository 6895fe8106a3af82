"""Loading delivered CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.profile import table_info
from quarry.sources.sinks import scoped_name, write_table
from quarry.sources.tables import read_csv


def load_csv_delivery(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Write a typed table for each ``name: path`` of CSV files; report types and gaps per column."""
    reports = [table_info(write_table(read_csv(spark, path), scoped_name(f"delivered_{name}", path)), name)
               for name, path in files.items()]
    return reduce(DataFrame.unionByName, reports).selectExpr(
        "table_name", "column", "position", "data_type", "n_rows", "n_rows - non_null AS n_missing")
