"""Data quality checks and deduplication for delivered logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    min_by,
    struct,
    unix_date,
)

from portcullis.analyses.enrichment import REQUEST_KEY
from portcullis.functions.times import DAY_MS, bucket_number, day_to_date
from portcullis.sources.scopes import SCOPE_COLUMNS

# Maps each null-count column in the audit to the field it checks. A label flag is null if and only
# if the record's label array is null.
_MISSING_FIELDS = {
    "no_time": "unixtime",
    "no_ip": "client_ip",
    "no_rule": "terminating_rule",
    "no_agent": "user_agent",
    "no_labels": "bot_verified",
}


def log_quality_audit(log: DataFrame) -> DataFrame:
    """Count total rows, duplicates, event date mismatches and null fields per site and day."""
    is_date_mismatch = bucket_number("unixtime", DAY_MS) != unix_date(
        day_to_date("day")
    )
    return log.groupBy(*SCOPE_COLUMNS).agg(
        count("*").alias("num_rows"),
        (count("*") - count_distinct("request_id")).alias("repeated_rows"),
        count_if(is_date_mismatch).alias("off_day"),
        *(
            count_if(isnull(field)).alias(name)
            for name, field in _MISSING_FIELDS.items()
        ),
    )


def find_duplicate_requests(records: DataFrame) -> DataFrame:
    """Return the site and id of each request that was delivered more than once."""
    return records.groupBy(*REQUEST_KEY).count().filter(col("count") > 1).drop("count")


def deduplicate_requests(records: DataFrame) -> DataFrame:
    """Deduplicate requests, keeping the record from the earliest day and adding a ``copies`` count.

    Accepts raw or enriched records. All columns are shuffled, so select only the required ones
    first. Partial aggregation merges duplicates before the shuffle, however many there are.
    """
    value_cols = [name for name in records.columns if name not in REQUEST_KEY]
    # This is a sort-based aggregation, which is fastest with the high-cardinality key first.
    return (
        records.groupBy("request_id", "site")
        .agg(
            min_by(struct(*value_cols), "day").alias("kept"), count("*").alias("copies")
        )
        .select(*REQUEST_KEY, "kept.*", "copies")
    )
