"""Session helpers: building a session and locating shared storage.

Jobs that cut lineage or write tables need a folder every executor can reach. On a
cluster that is ``spark.checkpoint.dir``; the helpers below read it from the session
and never invent a machine-local folder on their own.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.quarry.output.dir"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors must share.

    A session that runs in one process gets a temporary folder when none is configured;
    on a cluster that is an error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get(CHECKPOINT_CONF, None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session")
    return found.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by analyses.

    ``spark.quarry.output.dir`` when set, else a ``tables`` folder beside the
    checkpoint folder's files, so that written tables live on shared storage.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return root.rstrip("/") + "/quarry-tables"


_SHIPPED_CONF = "spark.quarry.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Arrow-batched Python functions defined in the package are sent to workers by
    name, so workers must be able to import it whatever their working folder.
    The package is zipped and handed to ``addPyFile``, Spark's own code shipping.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="quarry-code-")
    archive = os.path.join(folder, "quarry.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
