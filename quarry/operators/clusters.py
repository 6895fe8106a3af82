"""Groups of similar rows: k-means with several starts, numbered by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import standardize

STARTS = 5
MOST_STEPS = 200


def group_similar(rows: DataFrame, keys: Sequence[str], features: Sequence[str], k: int, seed: int = 42) -> DataFrame:
    """``rows`` with ``cluster`` (from 1, largest first) and ``distance`` to the cluster's mean.

    Rows that lack a feature are left out. Features are standardised first. Of several
    starts the one with the smallest sum of squared distances counts. Rows are put in
    order by ``keys``, which identify them, so a seed gives the same clusters again.
    """
    full = rows.dropna(subset=list(features))
    scaled = {f: f"_scaled_{f}" for f in features}
    points = VectorAssembler(inputCols=list(scaled.values()), outputCol="_point").transform(
        standardize(full.withColumns({name: F.col(f) for f, name in scaled.items()}), list(scaled.values())))
    points = points.drop(*scaled.values()).repartition(*keys).sortWithinPartitions(*keys).checkpoint()
    if points.isEmpty():
        return points.drop("_point").withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    # More sampling steps than usual, so that few distinct points still give k centres.
    start = KMeans(featuresCol="_point", predictionCol="_centre", k=k, initSteps=5, maxIter=MOST_STEPS)
    models = [start.copy({start.seed: seed + i}).fit(points) for i in range(STARTS)]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    placed = best.transform(points)
    # One row per cluster.
    centres = placed.groupBy("_centre").agg(F.count(F.lit(1)).alias("_n"), vector_to_array(Summarizer.mean(F.col("_point"))).alias("_mean"))
    numbered = centres.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("_n"), "_mean")))
    squares = F.zip_with(vector_to_array("_point"), "_mean", lambda a, b: (a - b) * (a - b))
    return (placed.join(F.broadcast(numbered), "_centre")
            .withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s)))
            .drop("_point", "_centre", "_n", "_mean"))
