"""Select the top N rows per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

# For limits up to this threshold, Spark applies the per-group limit before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 64


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the standard tie-breaking order: ascending, strings by code point, nulls last."""
    return [col(name).asc_nulls_last() for name in columns]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group.

    Large limits use two stages: rows are first salted by row hash and ranked within each salt
    bucket, then the top ``limit`` rows of each bucket are ranked across the group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            candidates.withColumn("_position", row_number)
            .filter(col("_position") <= limit)
            .drop("_position")
        )

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        )
    return take_top_n(df, *group_cols)


def top_by_requests(
    counts: DataFrame,
    group_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return each group's top rows by ``num_requests``, breaking ties by ``tiebreak_cols``."""
    return top_n_per_group(
        counts, group_cols, [desc("num_requests"), *ascending(tiebreak_cols)], limit
    )
