"""Read, validate and parse the JSON lines delivered by the firewall."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substr,
    try_parse_json,
    try_variant_get,
    url_decode,
    when,
    xxhash64,
)

from portcullis import settings
from portcullis.functions.times import strict_date
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup
from portcullis.sources import schemas
from portcullis.sources.folders import Folder

# The unique key of a line, and the sort key that defines delivery order.
LINE_KEY = ("file_path", "line_no")
DELIVERY_ORDER = ("delivered_at", *LINE_KEY)


def read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read plain or compressed files into a DataFrame of delivered lines.

    Paths are relative to ``root``, and ``delivered_at`` is the file's modification time. Large
    files are read in multiple splits, with line numbers continuing across splits.
    """
    prefix = Folder(spark, root).uri_path()
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    lines_df = checkpoint(
        spark.read.text(root, recursiveFileLookup=True).select(
            substr(path, lit(len(f"{prefix}/") + 1)).alias("file_path"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("position"),
            col("_metadata.file_modification_time").alias("delivered_at"),
            col("value").alias("body"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("piece")
    )
    offsets_df = lines_df.groupBy("file_path", "piece").agg(
        (running_count - F.max("position")).alias("offset")
    )
    line_no = (col("position") + col("offset")).alias("line_no")
    joined_df = Lookup(offsets_df, ["file_path", "piece"]).join(lines_df)
    return joined_df.select("file_path", line_no, "delivered_at", "body")


def raw_columns(record: Column, day: Column) -> list[Column]:
    """Map a record with the firewall's JSON keys to the raw log columns."""
    return [
        record["requestId"].alias("request_id"),
        record["timestamp"].alias("timestamp"),
        day.alias("day"),
        record["action"].alias("action"),
        record["terminatingRuleId"].alias("terminatingruleid"),
        record["httpRequest"].cast(schemas.HTTP_REQUEST).alias("httprequest"),
        record["labels"].alias("labels"),
    ]


def parse_lines(
    lines_df: DataFrame, sites: Sequence[str] = settings.SITES
) -> DataFrame:
    """Parse each delivered line once and validate it independently.

    A valid line gets its ``site``, ``day`` and ``record``. An invalid line keeps its ``body`` and
    gets the first rejection ``reason`` that applies:

    - ``bad_path``: the path is not site/yyyy/MM/dd/name with a known site and a valid date;
    - ``bad_json``: the body is not exactly one well-formed JSON object;
    - ``bad_field``: ``requestId`` or ``timestamp`` is not a 64-bit JSON integer.
    """
    path_pattern = rf"\A({'|'.join(map(re.escape, sites))})/([0-9/]{{10}})/[^/]+\z"
    # Spark's JSON parser ignores content after the first value. To detect it, wrap the body in an
    # array followed by a sentinel: the body's own hash, which the body cannot forge.
    sentinel = xxhash64("body")
    wrapped_body = concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    parsed_df = lines_df.withColumns(
        {
            "site": regexp_extract("file_path", path_pattern, 1),
            "day": regexp_extract("file_path", path_pattern, 2),
            "json": try_parse_json(wrapped_body),
        }
    )

    def is_integer(key: str) -> Column:
        value = try_variant_get("json", f"$[0].{key}", "variant")
        return schema_of_variant(value).eqNullSafe("BIGINT")

    is_single_value = try_variant_get("json", "$[1]", "bigint").eqNullSafe(sentinel)
    reason = (
        when(strict_date(col("day"), "/").isNull(), "bad_path")
        .when(~(is_single_value & col("body").rlike(r"\A\s*\{")), "bad_json")
        .when(~(is_integer("requestId") & is_integer("timestamp")), "bad_field")
    )
    # Extract fields individually so that Spark can prune those unused downstream.
    record_fields = (
        try_variant_get("json", f"$[0].{key}", dtype).alias(key)
        for key, dtype in schemas.JSON_FIELD_TYPES.items()
    )
    return parsed_df.withColumn("reason", reason).select(
        *DELIVERY_ORDER,
        "site",
        "day",
        "reason",
        when(col("reason").isNotNull(), col("body")).alias("body"),
        struct(*record_fields).alias("record"),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as raw log rows, with their site and delivery metadata."""
    columns = raw_columns(col("record"), col("day"))
    return parsed_df.filter(col("reason").isNull()).select(
        "site", *columns, *DELIVERY_ORDER
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their original body and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        *DELIVERY_ORDER, "body", "reason"
    )
