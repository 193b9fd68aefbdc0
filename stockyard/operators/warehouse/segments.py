"""Client segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import switch
from stockyard.functions.decimals import sum_or_zero
from stockyard.functions.times import day
from stockyard.operators.warehouse.calendar import Calendar
from stockyard.session import materialize

_RFM_COLUMNS = ("recency_days", "line_count", "total_amount")


def compute_client_activity(
    lines: DataFrame, clients: DataFrame, period: Calendar
) -> DataFrame:
    """Compute days since the last sale, line count and revenue for each known client with sales in the period."""
    activity = (
        lines.filter(period.holds("doc_date"))
        .groupBy("client_code")
        .agg(
            F.datediff(day(period.last), F.max("doc_date")).alias("recency_days"),
            F.count("*").alias("line_count"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )
    return activity.join(clients.select("client_code").distinct(), "client_code")


def segment_clients(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add `segment_id` using k-means on the log-transformed, standardised RFM features.

    The log transform prevents a few very large clients from forming their own clusters. Segments are numbered
    from 0 in ascending order of revenue, so that IDs are comparable across runs.
    """
    activity = materialize(activity)
    if activity.isEmpty():
        return activity.withColumn("segment_id", F.lit(0))
    features_df = activity.withColumn("features", _standardised_log_features(activity))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.005, solver="row").fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster][::-1])
    )
    segment_id = switch(
        "prediction",
        {cluster: rank for rank, cluster in enumerate(clusters_by_revenue)},
    )
    return model.transform(features_df).select(
        *activity.columns, segment_id.alias("segment_id")
    )


def _standardised_log_features(activity: DataFrame) -> Column:
    features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    feature_stats = activity.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    scaled_features = (
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(features, feature_stats)
    )
    return array_to_vector(F.array(*scaled_features))
