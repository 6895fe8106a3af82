"""Streaming versions of two analyses over tables that arrive as appended files.

Both read the table's files as a file stream with the declared schema, keep their
progress beside the written tables, whose folder outlives the application, and write
their running result to a table, so a stopped job resumes where it stopped: files already
committed are not read again, and a replayed batch rewrites the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.curves import CURVE_SCHEMA, LOG_COLUMNS, latest_per_epoch, training_curves, upsert_latest
from quarry.sources.schemas import SCHEMAS
from quarry.sources.sinks import path_exists, table_location


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


BATCH_BYTES = 1 << 30  # of files in a batch; each batch runs a task for every partition of the running result


def file_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table's files as a stream with the declared schema: ``<name>.parquet`` and
    ``<name>-*.parquet`` in ``data_dir``, each a file or a folder of part files."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"))


def run_hit_counts(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                   name: str = "chart_tracks") -> None:
    """Process every available file: running top-10 and total rows per coarse genre."""
    counts = (file_stream(spark, source_dir, name).groupBy("genre_new")
              .agg(F.count_if(F.col("top10_dummy") == 1).alias("hits"), F.count(F.lit(1)).alias("rows")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        # Complete output: every batch carries the whole running result.
        batch.write.mode("overwrite").parquet(result_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def hit_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of top-10 rows and all rows per coarse genre over arriving chart files."""
    tag = _tag(data_dir)
    result = table_location(spark, f"hit_counts_stream_{tag}")
    run_hit_counts(spark, data_dir, result, table_location(spark, f"progress/hit_counts_{tag}"))
    return spark.read.schema("genre_new string, hits long, rows long").parquet(result)


def run_training_curves(spark: SparkSession, source_dir: str, log_path: str, result_path: str,
                        checkpoint: str, name: str = "fit_history") -> None:
    """Process every available file: upsert the log, then refresh touched runs' summaries."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select(*LOG_COLUMNS)
        runs = rows.select("run").distinct().checkpoint(eager=True)
        log = upsert_latest(session, rows, log_path)
        touched = log.join(runs, "run", "left_semi")
        fresh = training_curves(latest_per_epoch(touched))
        merged = fresh
        if path_exists(session, result_path):
            old = session.read.schema(CURVE_SCHEMA).parquet(result_path).join(runs, "run", "left_anti")
            merged = old.unionByName(fresh)
        merged.checkpoint(eager=True).write.mode("overwrite").parquet(result_path)

    query = (file_stream(spark, source_dir, name).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def training_curves_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run training curve summaries kept current as training-log files arrive."""
    tag = _tag(data_dir)
    result = table_location(spark, f"training_curves_stream_{tag}")
    run_training_curves(spark, data_dir, table_location(spark, f"training_log_stream_{tag}"), result,
                        table_location(spark, f"progress/training_curves_{tag}"))
    return spark.read.schema(CURVE_SCHEMA).parquet(result)
