"""Forecast hourly shopper traffic per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
    unix_date,
    zeroifnull,
)

from portcullis.analyses.scrapers import detect_scrapers
from portcullis.functions.aggregates import total, sum_if
from portcullis.functions.conditions import all_not_null, has_session
from portcullis.functions.times import HOUR_MS, bucket_number, day_to_date

HOURS_PER_DAY = 24


def hourly_traffic_forecast(log: DataFrame, horizon_days: int = 2) -> DataFrame:
    """Return hourly ``actual``, ``baseline`` and ``forecast`` per country for the log's last days.

    Shopper requests come from browser-like sessions that are not flagged as scrapers. The baseline
    is the country's historical mean for that hour of the day. Both the baseline and the forecast
    use only requests from before the forecast period.
    """
    hour = bucket_number("unixtime", HOUR_MS).alias("hour")
    activity = detect_scrapers(log, "country", hour).activity
    epoch_day = unix_date(day_to_date("day"))
    first_date, last_date = (
        activity.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).first()
    )
    forecast_start_date = last_date + 1 - horizon_days
    hourly_counts = (
        activity.filter(col("as_browser") & has_session() & ~col("scraper"))
        .filter(all_not_null("country", "hour"))
        .groupBy("country", "hour")
        .agg(total("num_requests"))
    )
    forecast_hours = sequence(
        forecast_start_date * HOURS_PER_DAY + col("hour_of_day"),
        last_date * HOURS_PER_DAY + col("hour_of_day"),
        lit(HOURS_PER_DAY),
    )
    return (
        daily_profiles(hourly_counts, first_date, forecast_start_date)
        .withColumn("hour", explode(forecast_hours))
        .join(hourly_counts, ["country", "hour"], "left")
        .select(
            "country",
            timestamp_millis(col("hour").cast("long") * HOUR_MS).alias("hour_start"),
            zeroifnull("num_requests").alias("actual"),
            "baseline",
            "forecast",
        )
    )


def daily_profiles(
    hourly_counts: DataFrame, first_date: int, end_date: int
) -> DataFrame:
    """Compute ``baseline`` and ``forecast`` per country and hour of the day.

    Only dates before ``end_date`` are used. Hourly means are noisy for low-volume countries, so
    James-Stein-style shrinkage pulls them towards the pooled daily profile, scaled to the country's
    volume. Each country retains only the deviation that its day-to-day variance cannot explain.
    """
    num_dates = max(end_date - first_date, 1)
    history = hourly_counts.filter(col("hour") < end_date * HOURS_PER_DAY)
    hour_of_day = col("hour_of_day")
    is_observed = (pmod("hour", lit(HOURS_PER_DAY)) == hour_of_day) & (
        col("hour") >= first_date * HOURS_PER_DAY
    )
    means = (
        history.withColumn("hour_of_day", explode(lit(list(range(HOURS_PER_DAY)))))
        .withColumn("squared", F.pow("num_requests", 2))
        .groupBy("country", "hour_of_day")
        .agg(
            (sum_if(is_observed) / num_dates).alias("baseline"),
            (sum_if(is_observed, "squared") / num_dates).alias("mean_square"),
        )
    )
    baseline = col("baseline")
    pooled = col("pooled")
    country_window = Window.partitionBy("country")
    volume_share = try_divide(
        F.sum(baseline).over(country_window), F.sum("curve").over(country_window)
    )
    sampling_variance = (col("mean_square") - baseline**2) / max(num_dates - 1, 1)
    squared_deviation = (baseline - pooled) ** 2
    shrinkage = try_divide(
        F.sum(sampling_variance).over(country_window),
        F.sum(squared_deviation).over(country_window),
    )
    baseline_weight = least(greatest(1 - shrinkage, lit(0.0)), lit(1.0))
    return (
        means.withColumn(
            "curve", F.sum(baseline).over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("pooled", col("curve") * zeroifnull(volume_share))
        .withColumn(
            "forecast", baseline_weight * baseline + (1 - baseline_weight) * pooled
        )
        .select("country", "hour_of_day", "baseline", "forecast")
    )
