"""Writers for analysis outputs.

Tables are written with Spark's commit protocol in ``overwrite`` mode, so a rerun, or
a rerun after a failed attempt, replaces the whole table and never leaves duplicates.
The function returns the table read back from storage, which also cuts the lineage of
what follows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.session import output_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``. Any other failure than a missing path is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` under the session's output folder."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def with_known_size(df: DataFrame) -> DataFrame:
    """``df`` written and read back, for a small aggregate that is joined to a large table.

    Spark then knows its bytes beforehand: a small one is broadcast, and the large table is
    not shuffled on keys that a large share of its rows have in common.
    """
    return write_table(df, f"interim/{uuid.uuid4().hex}")


def scoped_name(name: str, data_dir: str) -> str:
    """A table or model name tied to one input folder, so artefacts fitted on one folder
    are never read back for another."""
    return f"{name}_{hashlib.sha1(data_dir.encode()).hexdigest()[:10]}"
