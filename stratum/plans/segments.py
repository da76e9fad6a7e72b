"""Behavioural customer segments by k-means over recency, frequency and spend.

Features are the RFM figures of ``reports`` (one row per customer, built
with distributed aggregates), standardised so no feature dominates by
scale; MLlib's k-means then iterates over the partitioned feature vectors
(k-means|| initialisation, Lloyd iterations), with a fixed seed so a rerun
gives the same segments.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .reports import _customer_rfm

SEGMENTS = 4
SEED = 7
MAX_ITER = 40


def kmeans_segments(rfm: DataFrame, k: int = SEGMENTS, seed: int = SEED, max_iter: int = MAX_ITER) -> DataFrame:
    """Add ``segment`` (0..k-1) to per-customer recency/frequency/monetary rows.

    A customer without a dated order gets the largest recency seen, i.e. it
    is treated as the least recent, rather than being dropped. Frequency and
    spend are taken as logarithms, or one very large account would be a segment.
    """
    worst = rfm.agg(F.max("recency_days")).scalar()
    feats = rfm.select(
        "*",
        F.coalesce(F.col("recency_days"), worst).cast("double").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_x", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(*rfm.columns, F.col("segment").cast("int"))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered into behavioural segments from recency, frequency and spend."""
    return kmeans_segments(_customer_rfm(spark, folder).checkpoint())
