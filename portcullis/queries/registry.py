"""Registry for looking up the predefined jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from portcullis.queries import (
    logs,
    models,
    rates,
    reports,
    scrapers,
    sessions,
    streams,
    traffic,
)


def jobs_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            reports,
            logs,
            rates,
            scrapers,
            sessions,
            traffic,
            streams,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
