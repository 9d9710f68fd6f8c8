"""Segments of customers with similar recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURES = ("recency_days", "frequency", "monetary")
SEGMENTS = 4
#: K-means runs from different starts, of which the closest fit is taken.
STARTS = 5


def customer_segments(figures: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """The rows of ``customer_rfm_all`` with a ``segment``, 1 for the highest average spend.

    Customers are compared by the logarithms of their three figures, each with
    mean 0 and standard deviation 1. Those without a dated sale get no segment.
    There are fewer segments where fewer customers differ. The figures are read
    several times, so pass a stored table.
    """
    logs = {f"log_{c}": F.log1p(F.col(c).cast("double")) for c in FIGURES}
    dated = figures.where("recency_days is not null").withColumns(logs)
    scale = dated.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in logs for f in (F.mean, F.stddev_pop))).first()
    scaled = [
        (F.col(c) - scale[f"mean_{c}"]) / scale[f"stddev_pop_{c}"] if scale[f"stddev_pop_{c}"] else F.lit(0.0)
        for c in logs
    ]
    points = dated.select(*figures.columns, array_to_vector(F.array(*scaled)).alias("features"))
    undated = figures.where("recency_days is null").withColumn("segment", F.lit(None).cast("int"))
    if not any(scale[f"stddev_pop_{c}"] for c in logs):
        # No customers, or all alike.
        return dated.select(*figures.columns, F.lit(1).alias("segment")).unionByName(undated)
    fits = [KMeans(k=segments, seed=seed, maxIter=50).fit(points) for seed in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = best.transform(points).drop("features")
    spend = placed.groupBy("prediction").agg(F.avg("monetary").alias("spend"))
    numbered = spend.select(
        "prediction", F.row_number().over(Window.orderBy(F.col("spend").desc(), "prediction")).alias("segment")
    )
    return placed.join(F.broadcast(numbered), "prediction").select(*figures.columns, "segment").unionByName(undated)
