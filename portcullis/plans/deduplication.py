"""Write a deduplicated copy of the raw logs with one record per request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from portcullis.analyses.enrichment import REQUEST_KEY
from portcullis.analyses.quality import deduplicate_requests, find_duplicate_requests
from portcullis.operators.lookups import Lookup
from portcullis.operators.tasks import small_tasks
from portcullis.sources import schemas
from portcullis.sources.scopes import SCOPE_COLUMNS, collect_scopes
from portcullis.sources.tables import PartitionedTable

DEDUPLICATED_SCHEMA = f"site string, {schemas.RAW_LOG_SCHEMA}, copies bigint"


def store_deduplicated(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write each request's earliest record with its number of ``copies``, and return the table.

    Duplicates are usually rare, so they are first detected from the IDs alone. Only candidate
    duplicates are shuffled; all other records are written directly from the scan.
    """
    table = PartitionedTable(
        raw.sparkSession, f"{out_dir}/deduplicated", DEDUPLICATED_SCHEMA, SCOPE_COLUMNS
    )
    with small_tasks(raw):
        candidates, unique_records = Lookup(
            find_duplicate_requests(raw), REQUEST_KEY
        ).sieve(raw)
        deduplicated = table.clustered(deduplicate_requests(candidates))
        output = unique_records.withColumn("copies", lit(1)).unionByName(deduplicated)
        # On a rerun, a partition can become empty if all its records now have copies on earlier days.
        table.replace(
            output,
            [scope.key for scope in collect_scopes(raw)] if table.partitions() else [],
        )
    return table.read()
