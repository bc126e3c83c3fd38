"""K-means user segmentation by activity, purchases and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from shoptally.functions.actions import PURCHASE, is_event_type
from shoptally.functions.calendar import utc_date
from shoptally.models.evaluation import ConvergenceError
from shoptally.sources.scratch import materialize

MEASURES = ("event_count", "active_days", "purchases", "idle_days")
MAX_ITERATIONS = 1000


def segment_users(events: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered from least to most active.

    Features are log1p-transformed and standardised across all users before clustering.
    """
    users = materialize(_build_user_features(events))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    dataset = users.withColumn(
        "features", array_to_vector(array(*_standardise_features(users)))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01, solver="row"
    )
    model = kmeans.fit(dataset)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ConvergenceError(f"k-means took {MAX_ITERATIONS} iterations")
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    return model.transform(dataset).select(
        *users.columns, segment.cast("int").alias("segment")
    )


def _build_user_features(events: DataFrame) -> DataFrame:
    latest_date = events.select(utc_date(F.max("event_time"))).scalar()
    return (
        events.withColumn("date1", utc_date())
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("date1").alias("active_days"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.max("date1").alias("last_active"),
        )
        .withColumn("idle_days", datediff(latest_date, "last_active"))
        .drop("last_active")
    )


def _standardise_features(users: DataFrame) -> list[Column]:
    log_features = [log1p(name) for name in MEASURES]
    stats = users.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
