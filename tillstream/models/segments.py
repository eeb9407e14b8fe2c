"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.revenue import aggregate_orders_by_buyer
from tillstream.scratch import materialize
from tillstream.sources.archive import Archive
from tillstream.sources.topics import ORDER

_RFM_FEATURES = ("recency_days", "ln(n_orders)", "log1p(spend)")


def with_segments(buyers: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add each buyer's ``segment`` using k-means on standardised RFM features. ``buyers`` is read multiple times."""
    stats = buyers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _RFM_FEATURES)
    ).first()
    if stats[0][0] is None:
        return buyers.withColumn("segment", F.lit(0))
    z_scores = F.array(
        *(
            (F.expr(feature) - mean) / (stddev or 1)
            for feature, (mean, stddev) in zip(_RFM_FEATURES, stats)
        )
    )
    features_df = buyers.withColumn("features", array_to_vector(z_scores))
    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=50,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all buyers into five segments by recency, frequency and spend."""
    buyers = aggregate_orders_by_buyer(
        Archive(spark, data_dir).latest(ORDER, "user_id", "total_amount")
    ).selectExpr(
        "user_id",
        "recency_days",
        "n_orders",
        "CAST(greatest(spend, 0) AS DOUBLE) AS spend",
    )
    return with_segments(materialize(buyers))
