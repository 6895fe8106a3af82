"""Total orders over whole tables: positions, ranks and exact order statistics.

``with_position`` numbers rows 0..n-1 in a total order without moving all rows to
one task: the table is range-partitioned on the order keys and sorted within each
partition, the per-partition row counts (one small row per partition) give each
partition's starting offset, and a row's position is its offset plus its index inside
the partition. The sorted table is checkpointed to the shared checkpoint folder so the
counting job and the numbering job see the same partitions, and a lost executor
recomputes nothing upstream of it.

``exact_quantiles`` finds linearly interpolated quantiles by selection, per group: a sketch
brackets each quantile, one pass counts the values below the bracket, and only the few values
inside it are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir
from quarry.sources.sinks import with_known_size

SKETCH_ACCURACY = 5000  # ranks of the quantile sketch are off by at most one part in so many


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(df: DataFrame, order: Sequence, pos_col: str = "pos",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the order ``order``.

    ``order`` holds column names or sort expressions (``F.col(x).desc_nulls_last()``).
    Rows equal in every order key get consecutive positions in an unspecified order;
    add a unique key to ``order`` when a repeatable numbering is needed.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [_as_col(c) for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a
    # small input; merged partitions stay contiguous in the order, so numbering holds.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    tagged = (ordered
              .withColumn("_part", pid)
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-task window and a broadcast
    # of the offsets are both safe.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def rank_rows(df: DataFrame, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """Row-number ranks from 1 over the whole table, without a single-task window."""
    ranked = with_position(df, order, pos_col="_pos")
    return ranked.withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_pos")


def top_n(df: DataFrame, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, ranked 1..n.

    Planned as a per-partition top-n merged into one n-row result, so only n rows per
    task cross the network; the final numbering runs on those n rows.
    """
    keys = [_as_col(c) for c in order]
    head = df.orderBy(*keys).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each group in ``order``.

    The filter ``row_number() = 1`` is planned with a per-partition group limit before
    the shuffle, so a hot group sends at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[_as_col(c) for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    For n non-null, non-NaN values sorted ascending, quantile p is
    ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])`` with ``h = p(n-1)``
    (1, 2, 3, 10 gives Q1 = 1.75). Returns ``group_cols, p, value, n``.
    """
    v = F.col(value_col).cast("double")
    # One key for all group columns; structs are equal when their fields are, missing ones too.
    values = (df.select(F.struct(F.lit(0).alias("_all"), *group_cols).alias("_group"), v.alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    found = _select_quantiles(values, probs, 2 / SKETCH_ACCURACY)
    if not found.where(~F.col("_inside")).isEmpty():
        found = _select_quantiles(values, probs, 1.0)  # a bracket missed its quantile: take the whole range
    frac = F.col("_h") - F.floor("_h")
    return found.select(*[F.col("_group")[c].alias(c) for c in group_cols], "p",
                        (F.col("_low") + frac * (F.col("_high") - F.col("_low"))).alias("value"), "n")


def _select_quantiles(values: DataFrame, probs: Sequence[float], margin: float) -> DataFrame:
    """The order statistics on both sides of each quantile, from values within ``margin`` of its rank.

    ``_inside`` tells whether both lie in the bracket.
    """
    ends = [min(max(p + side * margin, 0.0), 1.0) for side in (-1, 1) for p in probs]
    sketch = with_known_size(values.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", ends, SKETCH_ACCURACY).alias("_ends")))
    k = len(probs)
    # Values below a bracket are one NULL entry each, which partial aggregation merges.
    entries = F.filter(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.struct(
        i.alias("i"), F.when(F.col("_v") >= F.col("_ends")[i], F.col("_v")).alias("v"), (F.col("_v") <= F.col("_ends")[i + k]).alias("low"))),
        lambda e: e["low"])
    counted = (values.join(sketch, "_group").select("_group", F.explode(entries).alias("_e"))
               .groupBy("_group", F.col("_e.i").alias("i"), F.col("_e.v").alias("v")).agg(F.count(F.lit(1)).alias("m")))
    upto = F.sum("m").over(Window.partitionBy("_group", "i").orderBy(F.col("v").asc_nulls_first()))
    prob = F.array(*[F.lit(float(p)) for p in probs])[F.col("i")]
    ranked = (counted.withColumn("_upto", upto).join(sketch.select("_group", "n"), "_group")
              .withColumn("p", prob).withColumn("_h", F.col("p") * (F.col("n") - 1)))
    below = F.coalesce(F.max(F.when(F.col("v").isNull(), F.col("_upto"))), F.lit(0))
    return with_known_size(ranked.groupBy("_group", "p", "n", "_h").agg(
        F.min(F.when(F.col("_upto") > F.floor("_h"), F.col("v"))).alias("_low"),
        F.min(F.when(F.col("_upto") > F.ceil("_h"), F.col("v"))).alias("_high"), below.alias("_below"))
        .withColumn("_inside", (F.col("_below") <= F.floor("_h")) & F.col("_high").isNotNull()))
