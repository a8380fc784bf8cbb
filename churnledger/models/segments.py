"""K-means customer segmentation by usage, payment behaviour and monthly charges."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, desc, lit, sqrt

from churnledger.models.encoding import FEATURES_COLUMN
from churnledger.models.preparation import (
    prepare_training_rows,
    standard_scores,
    reduce_precision,
)
from churnledger.operators.ordering import top_n_per_group
from churnledger.rules import SEED
from churnledger.runtime import checkpoint

SEGMENT_FEATURES = (
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "avg_days_to_pay_90d",
    "monthly_charges",
)

_MAX_PASSES = 10_000
_MAX_STARTS = 100
# Below this mean squared distance to the centroids, MLlib's absolute tolerance stops training too early.
_TIGHT_CLUSTERS = 0.01


def usage_segments(
    inputs_df: DataFrame, n_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each customer's ``segment`` (numbered by descending size) and ``distance`` to its centroid.

    Clusters on the standardised ``SEGMENT_FEATURES``. All segments are populated if there are enough
    distinct points. A clustering that has an empty cluster or has not converged is never returned.
    """
    customers_df = checkpoint(inputs_df.select("customer_id", *SEGMENT_FEATURES))
    scaled_features = array(*standard_scores(customers_df, SEGMENT_FEATURES).values())
    points_df = (
        customers_df.withColumn("point", scaled_features)
        .withColumns(
            {feature: reduce_precision(feature) for feature in SEGMENT_FEATURES}
        )
        .withColumn("rounded", scaled_features)
    )
    # Deduplicate and weight the points so that identical customers cannot dominate centroid initialisation.
    distinct_df = points_df.groupBy("rounded").agg(
        F.min("customer_id").alias("customer_id"), count("*").alias("weight")
    )
    training_df = prepare_training_rows(
        checkpoint(distinct_df).withColumn(FEATURES_COLUMN, array_to_vector("rounded")),
        "weight",
    )
    n_clusters = min(n_segments, training_df.count())
    if n_clusters <= 1:
        return customers_df.select(
            "customer_id", lit(1).alias("segment"), lit(0.0).alias("distance")
        )

    clustered_df = _fit_kmeans(training_df, n_clusters, seed).transform(
        points_df.withColumn(FEATURES_COLUMN, array_to_vector("rounded"))
    )
    coordinates = [col("point")[i] for i in range(len(SEGMENT_FEATURES))]
    centroid = array(*map(avg, coordinates))
    centroids_df = clustered_df.groupBy("cluster").agg(
        count("*").alias("size"), centroid.alias("centre")
    )
    ranked_df = checkpoint(
        top_n_per_group(
            centroids_df, [], [desc("size"), "cluster"], n_segments, "segment"
        )
    )
    distance = sqrt(
        sum((value - col("centre")[i]) ** 2 for i, value in enumerate(coordinates))
    )
    return clustered_df.join(broadcast(ranked_df), "cluster").select(
        "customer_id", "segment", distance.alias("distance")
    )


def _fit_kmeans(training_df: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    # An extreme outlier can consume an entire initialisation step, so use one step per cluster.
    kmeans = KMeans(
        featuresCol=FEATURES_COLUMN,
        predictionCol="cluster",
        weightCol="weight",
        k=n_clusters,
        initSteps=n_clusters,
        maxIter=_MAX_PASSES,
    )
    # A run can end with an empty cluster; if so, retry with a different seed.
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(training_df)
        if model.summary.trainingCost < _TIGHT_CLUSTERS * sum(
            model.summary.clusterSizes
        ):
            model = kmeans.fit(training_df, {kmeans.tol: 0.0})
        if (
            sum(map(bool, model.summary.clusterSizes)) == n_clusters
            and model.summary.numIter < _MAX_PASSES
        ):
            return model
    raise ArithmeticError(
        f"no start of the clustering converged to {n_clusters} segments"
    )
