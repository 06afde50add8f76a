"""Reliability profiles: applications clustered by test volume, failure rate and typical duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed
from faultlake.scratch import materialize

_FEATURES = ("log_runs", "failure_share", "mean_log_duration")
# Treat a feature as constant if its standard deviation is within floating-point error.
_MIN_STDDEV = 1e-12


def application_clusters(
    runs: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each application's features and `cluster_id`, assigned by k-means on the standardised features.

    K-means can converge to a poor local optimum, so it is run with `n_init` seeds and the lowest-cost model is used.
    """
    apps = materialize(
        runs.groupBy("app_id").agg(
            F.log(F.count("*")).alias("log_runs"),
            (F.count_if(is_failed()) / F.count("*")).alias("failure_share"),
            F.avg(F.log("duration_ms")).alias("mean_log_duration"),
        )
    )
    feature_stats = apps.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return apps.withColumn("cluster_id", F.lit(0))
    standardised = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    features_df = apps.withColumn("features", array_to_vector(F.array(*standardised)))
    # Only the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=n_clusters, maxIter=50, solver="row", predictionCol="cluster_id")
    models = [k_means.fit(features_df, {k_means.seed: seed}) for seed in range(n_init)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
