"""RFM segmentation of buyers by recency, order count and spend."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tallyhouse.periods import REPORT_TIME
from tallyhouse.plans.sales.buyers import buyer_profiles
from tallyhouse.sources.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_table

_RFM_COLUMNS = ("recency_days", "n_orders", "spend")


def with_feature_vector(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the saved model's input vector. Log scaling keeps outliers from dominating."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    return profiles.withColumn("point", array_to_vector(array(*log_features)))


def segment_buyers(
    order_headers: DataFrame,
    path: str,
    n_segments: int = 5,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return buyer profiles with a k-means ``segment``, saving the scaler and centroids to ``path``."""
    profiles = materialize(buyer_profiles(order_headers, as_of), "buyer-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = with_feature_vector(profiles)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(predictionCol="segment", k=n_segments, maxIter=50, tol=0.01, seed=1)
    model = Pipeline(stages=[scaler, kmeans]).fit(features)
    model.save(path)
    return model.transform(features).select(*profiles.columns, "segment")


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers in the stored orders into five segments."""
    path = f"{create_scratch_dir(spark, 'buyer-segments')}/model"
    return segment_buyers(read_table(spark, data_dir, "dwd_order_info"), path)
