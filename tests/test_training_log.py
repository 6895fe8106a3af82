"""Training-log merge laws, curve rules and restart-safe streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from quarry.sources.schemas import FIT_HISTORY
from quarry.streaming import jobs
from quarry.plans import training_log


def _rows(spark, rows):
    return spark.createDataFrame(rows, FIT_HISTORY)


def _write_parts(table, folder: str, name: str, parts: int) -> None:
    """Write the rows of a pyarrow table as ``parts`` files ``<name>-NNN.parquet``."""
    step = max(1, table.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}-{i:03d}.parquet")


def test_curve_stream_survives_restart(spark, sf_dir):
    src = tempfile.mkdtemp(prefix="run-")
    log = pq.read_table(f"{sf_dir}/fit_history.parquet")
    order = pd.Series(range(log.num_rows)).sample(frac=1.0, random_state=3).to_numpy()
    log = log.take(order)
    half = log.num_rows // 2
    first, second = log.slice(0, half), log.slice(half)
    _write_parts(first, src, "fit_history", 2)
    work = tempfile.mkdtemp(prefix="run-")
    args = (f"{work}/log", f"{work}/result", f"{work}/ckpt")
    jobs.run_training_curves(spark, src, *args)
    # Restart with more files, and run once more with nothing new.
    _write_parts(second, src, "fit_history-late", 2)
    jobs.run_training_curves(spark, src, *args)
    jobs.run_training_curves(spark, src, *args)
    got = sorted(map(tuple, spark.read.parquet(args[1]).collect()))
    want = sorted(map(tuple, training_log.training_curves(spark, sf_dir).collect()))
    assert got == want


def test_hit_count_stream_survives_restart(spark, sf_dir):
    src = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(f"{sf_dir}/chart_tracks.parquet")
    rows = table.to_pandas()
    _write_parts(table.slice(0, 3000), src, "chart_tracks", 3)
    _write_parts(table.slice(0, 10), src, "chart_tracks_old", 1)  # another table
    work = tempfile.mkdtemp(prefix="run-")
    jobs.run_hit_counts(spark, src, f"{work}/result", f"{work}/ckpt")
    _write_parts(table.slice(3000), src, "chart_tracks-late", 2)
    jobs.run_hit_counts(spark, src, f"{work}/result", f"{work}/ckpt")
    got = {r.genre_new: (r.hits, r.rows) for r in spark.read.parquet(f"{work}/result").collect()}
    want = rows.assign(h=(rows.top10_dummy == 1).astype(int)).groupby("genre_new", dropna=False).agg(
        hits=("h", "sum"), rows=("h", "size"))
    assert got == {(None if pd.isna(k) else k): (int(v.hits), int(v.rows)) for k, v in want.iterrows()}
    assert os.path.isdir(f"{work}/ckpt")


def test_small_files_share_a_batch(spark, sf_dir):
    src, work = (tempfile.mkdtemp(prefix="run-") for _ in range(2))
    _write_parts(pq.read_table(f"{sf_dir}/chart_tracks.parquet").slice(0, 30), src, "chart_tracks", 3)
    jobs.run_hit_counts(spark, src, f"{work}/result", f"{work}/ckpt")
    assert [name for name in os.listdir(f"{work}/ckpt/commits") if name.isdigit()] == ["0"]
