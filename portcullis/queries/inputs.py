"""Input readers and output path resolution for the predefined jobs."""

from pyspark.sql import DataFrame, SparkSession

from portcullis import settings
from portcullis.analyses.enrichment import enrich_requests
from portcullis.operators.lineage import new_scratch_path
from portcullis.sources.logs import read_site, read_sites, sources_in
from portcullis.sources.scopes import Scope, collect_scopes


def main_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log of the default site."""
    return read_site(spark, sources_in(data_dir), settings.DEFAULT_SITE)


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs of all sites."""
    return read_sites(spark, sources_in(data_dir))


def main_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the log of the default site."""
    return enrich_requests(main_raw_log(spark, data_dir))


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the logs of all sites."""
    return enrich_requests(raw_logs(spark, data_dir))


def logged_days(spark: SparkSession, data_dir: str) -> list[Scope]:
    """Return the (site, day) scopes present in the raw logs."""
    return collect_scopes(raw_logs(spark, data_dir))


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path on the cluster's shared storage."""
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark)
