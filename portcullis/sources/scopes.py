"""Scopes: the (site, day) partitions used for log storage and reporting."""

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set

from portcullis.operators.lineage import materialize_with_metric

SCOPE_COLUMNS = ("site", "day")


def log_day(date: dt.date) -> str:
    """Format a date as yyyy/MM/dd, the format used in the logs."""
    return date.isoformat().replace("-", "/")


def parse_day(text: str) -> dt.date:
    """Parse a date in log format (yyyy/MM/dd) or result path format (yyyy-MM-dd)."""
    return dt.date.fromisoformat(text.replace("/", "-"))


class Scope(NamedTuple):
    """A single (site, day) partition."""

    site: str
    date: dt.date

    @property
    def key(self) -> tuple[str, str]:
        """The ``site`` and ``day`` column values for this scope."""
        return self.site, log_day(self.date)


# Which completed scopes a job recomputes: all (True), none (False) or those listed.
Force = bool | Collection[Scope]


def collect_scopes(df: DataFrame) -> list[Scope]:
    """Collect the distinct scopes, sorted. The result is bounded by the site and day counts."""
    scope_keys = df.select(*SCOPE_COLUMNS).distinct().collect()
    return sorted(Scope(site, parse_day(day)) for site, day in scope_keys)


def spill_with_scopes(df: DataFrame) -> tuple[DataFrame, list[Scope]]:
    """Materialize the DataFrame and collect its scopes in the same pass."""
    materialized_df, keys = materialize_with_metric(
        df, collect_set(array(*SCOPE_COLUMNS))
    )
    return materialized_df, sorted(Scope(site, parse_day(day)) for site, day in keys)


def scopes_between(sites: Iterable[str], start: dt.date, end: dt.date) -> list[Scope]:
    """Return a scope for each site and each date from ``start`` to ``end``, inclusive."""
    dates = [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    return [Scope(site, date) for site in sites for date in dates]


def get_forced_scopes(scopes: Iterable[Scope], force: Force) -> set[Scope]:
    """Return the scopes to recompute even if they are already complete."""
    if isinstance(force, bool):
        return set(scopes) if force else set()
    return set(scopes) & set(force)


def group_dates_by_site(scopes: Iterable[Scope]) -> dict[str, list[dt.date]]:
    """Return the sorted, distinct dates for each site."""
    dates_by_site = defaultdict(list)
    for site, date in sorted(set(scopes)):
        dates_by_site[site].append(date)
    return dates_by_site
