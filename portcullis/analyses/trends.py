"""Daily trends in the peak bot request rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from portcullis import settings
from portcullis.sources.scopes import SCOPE_COLUMNS


def daily_peak_bot_rate(history: DataFrame) -> DataFrame:
    """Return the maximum request count in each stored daily ranking, or 0 if it is empty."""
    return history.groupBy(*SCOPE_COLUMNS).agg(
        coalesce(F.max("num_requests"), lit(0)).alias("peak")
    )


def scaled_peak_trend(
    peaks: DataFrame, height: int = settings.TREND_HEIGHT
) -> DataFrame:
    """Add ``scaled``, normalizing each site's maximum to ``height``. All-zero series stay at 0."""
    peak_ratio = try_divide("peak", F.max("peak").over(Window.partitionBy("site")))
    return peaks.withColumn("scaled", coalesce(peak_ratio * height, lit(0.0)))


def sort_by_site_and_day(df: DataFrame) -> DataFrame:
    """Sort rows by site and day."""
    return df.orderBy(*SCOPE_COLUMNS)
