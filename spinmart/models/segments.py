"""Listener segmentation using k-means on time-of-day and weekend listening shares."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    struct,
)

from spinmart.functions.calendar import weekday

# Four six-hour dayparts starting at midnight, followed by the weekend (Saturday and Sunday).
SHARE_COLUMNS = [
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
    "weekend_share",
]


def compute_listening_time_shares(facts: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each daypart and at weekends."""
    conditions = [floor(hour("start_time") / 6) == daypart for daypart in range(4)] + [
        weekday("start_time").isin(0, 6)
    ]
    return facts.groupBy("user_id").agg(
        *[
            (count_if(condition) / count("*")).alias(name)
            for name, condition in zip(SHARE_COLUMNS, conditions)
        ]
    )


def fit_centroids(users: DataFrame, n_segments: int = 6) -> DataFrame:
    """Return one centroid per ``segment``, with fewer than ``n_segments`` if there are too few distinct points."""
    centroids = sorted(users.select(*SHARE_COLUMNS).distinct().take(n_segments + 1))
    if len(centroids) > n_segments:
        points = users.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
        centroids = (
            KMeans(k=n_segments, maxIter=50, tol=2e-3, seed=0)
            .fit(points)
            .clusterCenters()
        )
    schema = pa.schema(
        {"segment": pa.int32()} | dict.fromkeys(SHARE_COLUMNS, pa.float64())
    )
    rows = [
        dict(zip(schema.names, (segment, *centroid)))
        for segment, centroid in enumerate(centroids)
    ]
    return users.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    ).coalesce(1)


def assign_segments(users: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each user the ``segment`` of the nearest centroid."""
    distances = [
        struct(
            sum((col(name) - centroid[name]) ** 2 for name in SHARE_COLUMNS),
            lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids.collect()
    ]
    nearest_segment = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast("int")
    )
    return users.withColumn("segment", nearest_segment)
