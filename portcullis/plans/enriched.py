"""The materialized enriched table, parsed once and read by all downstream jobs.

A day's requests come from its raw log and from merged deliveries. The two are stored separately,
so rebuilding a day cannot drop merged requests, and a merge cannot mark a day as built. If a merged
request later appears in the raw log, the raw log's rows take precedence.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from portcullis.analyses.enrichment import REQUEST_KEY, enrich_requests
from portcullis.operators.lookups import find_new_rows
from portcullis.operators.tasks import small_tasks
from portcullis.sources import schemas
from portcullis.sources.logs import Sources, check_site, read_sites
from portcullis.sources.scopes import Force, Scope, get_forced_scopes
from portcullis.sources.tables import DailyTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichedTable:
    """Combined view of the rows ``built`` from raw logs and the append-only ``merged`` rows."""

    built: DailyTable
    merged: DailyTable

    def read(self, scopes: Sequence[Scope] | None = None) -> DataFrame:
        """Read the stored requests for the given days, or for all days by default."""
        base_rows = self.built.read(
            None if scopes is None else [scope.key for scope in scopes]
        )
        return self._with_merged(base_rows, scopes, lambda _: self.built.read())

    def read_current(
        self, sources: Sources, scopes: Sequence[Scope] | None = None
    ) -> DataFrame:
        """Like ``read``, but enrich the current raw logs instead of reading the ``built`` table."""
        spark = self.built.spark

        def read_full_logs(sites: set[str]) -> DataFrame:
            return read_sites(
                spark, {site: sources[site] for site in sources if site in sites}
            )

        base_rows = enrich_requests(read_sites(spark, sources, scopes))
        return self._with_merged(base_rows, scopes, read_full_logs)

    def _with_merged(
        self,
        base_rows: DataFrame,
        scopes: Sequence[Scope] | None,
        read_full_logs: Callable[[set[str]], DataFrame],
    ) -> DataFrame:
        days = [
            day for day in self.merged.with_files() if scopes is None or day in scopes
        ]
        if not days:
            return base_rows
        merged = self.merged.read(day.key for day in days)
        return base_rows.unionByName(
            find_new_requests(merged, read_full_logs({day.site for day in days}))
        )


def enriched_table(spark: SparkSession, out_dir: str) -> EnrichedTable:
    """Return the enriched table under an output directory."""
    paths = (f"{out_dir}/enriched", f"{out_dir}/merged")
    return EnrichedTable(
        *(DailyTable(spark, root, schemas.ENRICHED_LOG_SCHEMA) for root in paths)
    )


def find_new_requests(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows whose request key is not in ``existing`` on any day.

    ``incoming`` is evaluated multiple times.
    """
    # When IDs increase over time, the range filter lets the scan skip the files of all other days.
    id_range = incoming.agg(F.min("request_id"), F.max("request_id")).first()
    return find_new_rows(
        incoming, existing.filter(col("request_id").between(*id_range)), REQUEST_KEY
    )


def materialize_days(
    table: EnrichedTable,
    sources: Sources,
    scopes: Sequence[Scope],
    force: Force = False,
) -> list[Scope]:
    """Enrich and write the incomplete or forced days, and return their scopes.

    Days whose logs had not arrived by the previous run are retried. All days are processed in one
    job without a shuffle. Tasks are kept small because a task that writes to more day partitions
    than it can keep files open for falls back to sorting its remaining rows.
    """
    for scope in scopes:
        check_site(scope.site, sources)
    built = table.built
    pending = set(scopes) - (built.finished() & built.with_files())
    pending = sorted(pending | get_forced_scopes(scopes, force))
    if pending:
        raw = read_sites(built.spark, sources, pending)
        with small_tasks(raw):
            built.rebuild(enrich_requests(raw), pending)
    logger.info("enriched %d of %d days", len(pending), len(scopes))
    return pending


def read_enriched(table: EnrichedTable, scopes: Sequence[Scope]) -> DataFrame:
    """Read the given days, raising ``FileNotFoundError`` if any is missing or incomplete."""
    if missing := set(scopes) - table.built.finished():
        site, date = min(missing)
        raise FileNotFoundError(
            f"the enriched log of {site} on {date} is missing or unfinished"
        )
    return table.read(scopes)
