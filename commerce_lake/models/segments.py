"""Segment buyers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from commerce_lake.functions.money import as_double
from commerce_lake.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "frequency", "spend")


def segment_buyers(
    profiles: DataFrame, nb_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to each buyer profile, numbered by ascending spend.

    Features are log-transformed and standardized so that one outlier does not form its own cluster.
    """
    profiles = materialize(profiles.withColumn("spend", as_double("spend")))
    log_features = [log1p(feature) for feature in RFM_FEATURES]
    moments = profiles.agg(
        *(struct(avg(c), stddev_pop(c)) for c in log_features)
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (c - mean) / (std or 1.0) for c, (mean, std) in zip(log_features, moments)
    ]
    dataset = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=nb_segments, seed=seed, maxIter=40, tol=0.01).fit(dataset)

    cluster_spend = [
        centroid[RFM_FEATURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(dataset).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
