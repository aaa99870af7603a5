"""Streaming file sources with explicit schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portcullis.sources import schemas
from portcullis.sources.folders import Folder
from portcullis.sources.logs import Sources, check_site

# By default Spark ignores files over a week older than the newest, which could skip restored files.
_DEFAULT_STREAM_OPTIONS = {"maxFileAge": "3650000d"}


def stream_sites(
    spark: SparkSession, sources: Sources, sites: Iterable[str], **options: str
) -> DataFrame:
    """Read the sites' raw logs as a single stream.

    ``options`` are passed to the reader, e.g. ``maxFilesPerTrigger`` to limit the input rate.
    """
    streams = []
    for site in sites:
        check_site(site, sources)
        source = sources[site]
        if source.format not in ("parquet", "orc"):
            raise ValueError(
                f"only Parquet and ORC logs can be streamed, not {source.format}"
            )
        raw_stream = _read_file_stream(
            spark, source.location, source.format, schemas.RAW_LOG_SCHEMA, options
        )
        streams.append(raw_stream.withColumn("site", lit(site)))
    return reduce(DataFrame.unionByName, streams)


def stream_lines(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read a Parquet table of delivered lines as a stream."""
    return _read_file_stream(
        spark, location, "parquet", schemas.TABLE_SCHEMAS["delivered_lines"], options
    )


def _read_file_stream(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: str,
    options: dict[str, str],
) -> DataFrame:
    if Folder(spark, location).is_file():
        # File streams require a directory or a glob, so pass a single file as a glob pattern.
        parent, separator, filename = location.rpartition("/")
        location = f"{parent}{separator}{{{filename}}}"
    return spark.readStream.options(**_DEFAULT_STREAM_OPTIONS).load(
        location, file_format, schema, **options
    )
