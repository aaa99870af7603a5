"""Score each IP address's daily activity by its Mahalanobis distance from normal behaviour."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    isnull,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import (
    is_allowed,
    is_endpoint_request,
    all_not_null,
    has_session,
    is_unlisted_traffic,
)
from portcullis.functions.times import bucket_number
from portcullis.operators.lineage import checkpoint
from portcullis.operators.projections import select_once

FEATURES = (
    "num_requests",
    "peak_rate",
    "active_buckets",
    "user_agents",
    "sessions",
    "paths",
    "product_views",
    "posts",
    "without_session",
    "without_referer",
)

# Added to each variance so that a feature that is constant in normal traffic can't dominate scores.
_RIDGE = 0.05


class NormalBehaviour(NamedTuple):
    """Mean and inverse covariance of the log-transformed features."""

    mean: np.ndarray
    precision: np.ndarray

    def contributions(self) -> list[Column]:
        """Return each feature's contribution to the squared Mahalanobis distance of ``point``."""
        deviations = [
            col("point")[index] - float(mean) for index, mean in enumerate(self.mean)
        ]
        return [
            deviation
            * sum(float(weight) * other for weight, other in zip(weights, deviations))
            for deviation, weights in zip(deviations, self.precision)
        ]


def daily_address_features(log: DataFrame) -> DataFrame:
    """Compute features per day and IP address, flagging rule or bot matches as ``described``."""
    is_labelled = (
        ~is_allowed()
        | ~is_unlisted_traffic()
        | col("signal_nobrowser")
        | all_not_null("bot_name")
    )
    count_conditions = {
        "product_views": is_endpoint_request(),
        "posts": col("method") == "POST",
        "without_session": ~coalesce(has_session(), lit(False)),
        "without_referer": isnull("referer"),
        "described": is_labelled,
    }
    distinct_fields = {
        "active_buckets": bucket_number("unixtime"),
        "user_agents": xxhash64("user_agent"),
        "sessions": when(has_session(), xxhash64("c_session")),
        "paths": xxhash64("uri"),
    }
    requests = select_once(
        log.filter(all_not_null("client_ip")),
        "day",
        "client_ip",
        array(*distinct_fields.values()).alias("values"),
        *(condition.alias(name) for name, condition in count_conditions.items()),
    )
    field_filters = {
        name: col("field") == index for index, name in enumerate(distinct_fields)
    }
    is_bucket_row = field_filters["active_buckets"]
    counts = (
        count_if(is_bucket_row & col(name)).alias(name) for name in count_conditions
    )
    return (
        requests.select("*", posexplode("values").alias("field", "value"))
        .groupBy("day", "client_ip", "field", "value")
        .agg(num_requests(), *counts)
        .groupBy("day", "client_ip")
        .agg(
            F.sum(when(is_bucket_row, col("num_requests"))).alias("num_requests"),
            F.max(when(is_bucket_row, col("num_requests"))).alias("peak_rate"),
            *(
                count_if(is_field & all_not_null("value")).alias(name)
                for name, is_field in field_filters.items()
            ),
            *map(total, count_conditions),
        )
        .withColumn("described", col("described") > 0)
    )


def address_anomaly_scores(
    log: DataFrame, threshold_quantile: float = 0.99
) -> DataFrame:
    """Return an anomaly ``score`` per day and IP address, with its top feature as ``reason``.

    The model is fitted on unlabelled addresses (no rule or bot label matches), then refitted
    without their outliers, since those are the abuse to detect. A row is ``anomalous`` if its
    score exceeds the ``threshold_quantile`` of the unlabelled scores.
    """
    daily_features = checkpoint(
        daily_address_features(log).withColumn("point", array(*map(log1p, FEATURES)))
    )
    is_unlabelled = ~col("described")
    threshold_expr = percentile_approx("score", threshold_quantile)

    def fit_and_score(train_df: DataFrame) -> DataFrame:
        terms = array(*fit_normal_behaviour(train_df).contributions())
        squared_distance = aggregate("terms", lit(0.0), lambda acc, term: acc + term)
        scored = daily_features.withColumn("terms", terms).withColumn(
            "score", sqrt(F.abs(squared_distance))
        )
        (threshold,) = scored.filter(is_unlabelled).agg(threshold_expr).first()
        is_anomalous = coalesce(col("score") > lit(threshold), lit(False))
        return scored.withColumn("anomalous", is_anomalous)

    initial_scores = fit_and_score(daily_features.filter(is_unlabelled))
    top_feature_position = array_position("terms", array_max("terms")).cast("int")
    return fit_and_score(
        initial_scores.filter(is_unlabelled & ~col("anomalous"))
    ).select(
        "day",
        "client_ip",
        *FEATURES,
        "described",
        "score",
        element_at(lit(list(FEATURES)), top_feature_position).alias("reason"),
        "anomalous",
    )


def fit_normal_behaviour(train_df: DataFrame) -> NormalBehaviour:
    """Fit a multivariate Gaussian to the ``point`` column in a single aggregation."""
    num_features = len(FEATURES)
    feature_cols = [col("point")[index] for index in range(num_features)]
    upper_indices = np.triu_indices(num_features)
    products = [
        feature_cols[row] * feature_cols[column] for row, column in zip(*upper_indices)
    ]
    moments = np.nan_to_num(
        np.array(train_df.agg(*map(avg, feature_cols + products)).first(), float)
    )
    mean = moments[:num_features]
    second_moments = np.zeros((num_features, num_features))
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
        num_features:
    ]
    covariance = second_moments - np.outer(mean, mean) + _RIDGE * np.eye(num_features)
    return NormalBehaviour(mean, np.linalg.inv(covariance))
