"""Cluster flow channels by daily profile so that minimum flows can be compared across similar channels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.quantiles import compute_exact_quantiles
from mainsight.operators.sensors.readings import is_suspect, filter_by_kind
from mainsight.session import materialize

HOURS_PER_DAY = 24


def build_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Return each channel's 24 hourly median flows, normalised by their mean, and its `peak_hour`.

    Suspect readings are ignored. Channels with a missing hour or a zero mean are omitted.
    """
    flows = (
        filter_by_kind(readings, "DEBIT")
        .filter(~is_suspect())
        .withColumn("hour", F.hour("read_at"))
    )
    hourly_medians = compute_exact_quantiles(
        flows, ["point_code", "channel", "hour"], "flow", {"median": 0.5}
    )
    channel_medians = (
        hourly_medians.groupBy("point_code", "channel")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "median")))["median"].alias(
                "medians"
            )
        )
        .withColumn("mean", _array_sum(F.col("medians")) / HOURS_PER_DAY)
    )
    return channel_medians.filter(
        (F.size("medians") == HOURS_PER_DAY) & (F.col("mean") != 0)
    ).select(
        "point_code",
        "channel",
        (F.array_position("medians", F.array_max("medians")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("medians", lambda median: median / F.col("mean")).alias("profile"),
    )


def cluster_flow_profiles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return each profiled channel's k-means cluster and its Euclidean distance from the cluster centroid."""
    profiles = materialize(
        build_hourly_profiles(readings).withColumn(
            "features", array_to_vector("profile")
        )
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        # Unlike the default solver, the row solver handles having fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            solver="row",
            predictionCol="cluster_no",
        )
        clustered = k_means.fit(profiles).transform(profiles)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids = clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of channels.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        "point_code",
        "channel",
        "cluster_no",
        "peak_hour",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
