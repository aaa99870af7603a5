"""Readers for the raw logs and auxiliary tables."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import StructType

from portcullis import settings
from portcullis.sources import schemas
from portcullis.sources.deliveries import raw_columns
from portcullis.sources.folders import Folder
from portcullis.sources.frames import literal_frame
from portcullis.sources.scopes import Scope, group_dates_by_site, log_day

LOG_FORMATS = ("parquet", "orc", "json", "table")


@dataclass(frozen=True)
class LogSource:
    """The location and format of a site's raw log.

    For ``parquet`` or ``orc``, the location is a dataset with ``day`` as a data or partition
    column. For ``table``, it is the name of an equivalent catalog table. For ``json``, it is a
    directory of files as delivered by the firewall, in yyyy/MM/dd subdirectories.
    """

    location: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in LOG_FORMATS:
            raise ValueError(
                f"unknown log format {self.format!r}; expected one of {LOG_FORMATS}"
            )


Sources = Mapping[str, LogSource]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an auxiliary table from the data directory using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def sources_in(data_dir: str) -> Sources:
    """Map each site to its raw log source in the data directory."""
    tables = settings.SITE_TABLES
    return {
        site: LogSource(table_path(data_dir, name)) for site, name in tables.items()
    }


def check_site(site: str, known_sites: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``site`` is not in ``known_sites``."""
    if site not in known_sites:
        raise ValueError(
            f"unknown site {site!r}; expected one of {', '.join(known_sites)}"
        )


def read_raw_log(
    spark: SparkSession, source: LogSource, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Read the nested log records for the given dates, or for all dates by default."""
    if source.format == "json":
        return _read_dated_json(spark, source.location, dates)
    if source.format == "table":
        df = spark.table(source.location).to(StructType.fromDDL(schemas.RAW_LOG_SCHEMA))
    else:
        df = (
            spark.read.schema(schemas.RAW_LOG_SCHEMA)
            .format(source.format)
            .load(source.location)
        )
    return df if dates is None else df.filter(col("day").isin(*map(log_day, dates)))


def read_site(
    spark: SparkSession,
    sources: Sources,
    site: str,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Read a site's raw log and add a ``site`` column. Raise ``ValueError`` for unknown sites."""
    check_site(site, sources)
    return read_raw_log(spark, sources[site], dates).withColumn("site", lit(site))


def read_sites(
    spark: SparkSession, sources: Sources, scopes: Iterable[Scope] | None = None
) -> DataFrame:
    """Read and union the raw logs for the given scopes, or for all sites and days by default."""
    dates_by_site = (
        dict.fromkeys(sources) if scopes is None else group_dates_by_site(scopes)
    )
    if not dates_by_site:
        return literal_frame(spark, [], f"{schemas.RAW_LOG_SCHEMA}, site string")
    site_dfs = (
        read_site(spark, sources, site, dates) for site, dates in dates_by_site.items()
    )
    return reduce(DataFrame.unionByName, site_dfs)


def _read_dated_json(
    spark: SparkSession, location: str, dates: Sequence[dt.date] | None
) -> DataFrame:
    """Read JSON logs, listing only the requested date directories. Fail on malformed records."""
    folder = Folder(spark, location)
    if dates is None:
        days = folder.glob("[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]")
    else:
        days = [day for day in map(log_day, dates) if folder.exists(day)]
    if not days:
        return literal_frame(spark, [], schemas.RAW_LOG_SCHEMA)
    records_df = spark.read.schema(schemas.JSON_RECORD_SCHEMA).json(
        [folder.path(day) for day in days], mode="FAILFAST", recursiveFileLookup=True
    )
    day = regexp_extract("_metadata.file_path", r".*/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return records_df.select(*raw_columns(struct(*records_df.columns), day))
