"""Cluster client IPs by behaviour to distinguish shoppers, gateways, request floods and proxies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expm1,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from portcullis.functions.aggregates import num_requests, share_if
from portcullis.functions.conditions import (
    is_blocked,
    is_endpoint_request,
    all_not_null,
    has_session,
)
from portcullis.operators.lineage import checkpoint_measuring

COUNT_FEATURES = ("num_requests", "user_agents", "sessions")
SHARE_FEATURES = ("blocked_share", "product_share")


def address_behaviour(log: DataFrame) -> DataFrame:
    """Aggregate request, user agent and session counts and blocked/product-view shares per IP."""
    return (
        log.filter(all_not_null("client_ip"))
        .groupBy("client_ip")
        .agg(
            num_requests(),
            count_distinct("user_agent").alias("user_agents"),
            count_distinct(when(has_session(), col("c_session"))).alias("sessions"),
            share_if(is_blocked()).alias("blocked_share"),
            share_if(is_endpoint_request()).alias("product_share"),
        )
    )


def cluster_addresses(behaviour: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Add each address's standardised feature array, ``point``, and its k-means ``cluster``."""
    features = _feature_columns()
    moments = array(*(array(avg(feature), stddev_pop(feature)) for feature in features))
    addresses, (n_rows, stats) = checkpoint_measuring(
        behaviour, struct(count("*"), moments)
    )
    standardised = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    points = addresses.withColumn("point", array(*standardised))
    if not n_rows:
        return points.withColumn("cluster", lit(0).cast("long"))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_clusters, maxIter=50, tol=1e-2, seed=0, solver="row").fit(
        vectors
    )
    cluster = col("prediction").cast("long").alias("cluster")
    return model.transform(vectors).select(*points.columns, cluster)


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and ``centre``, plus the centroid in the original units."""
    centre = array(
        *(avg(col("point")[index]) for index in range(len(_feature_columns())))
    )
    return clustered.groupBy("cluster").agg(
        count("*").alias("size"),
        centre.alias("centre"),
        *(expm1(avg(log1p(name))).alias(name) for name in COUNT_FEATURES),
        *(avg(name).alias(name) for name in SHARE_FEATURES),
    )


def _feature_columns() -> list[Column]:
    """Return the feature columns, log-scaling the counts because they span orders of magnitude."""
    return [*map(log1p, COUNT_FEATURES), *map(col, SHARE_FEATURES)]
