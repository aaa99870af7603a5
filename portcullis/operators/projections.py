"""Projection helpers for avoiding repeated expression evaluation and unpivoting columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the columns so that each is evaluated once per row.

    Spark pushes filters, including the null checks it infers for joins, below a projection by
    copying the projected expression. For a field parsed from the headers, that doubles the most
    expensive part of a scan. The single-row generator used here blocks predicate pushdown.
    """
    return df.select(inline(array(struct(*columns))))


def unpivot_fields(
    fields: Sequence[str], name_col: str = "field", value_col: str = "value"
) -> Column:
    """Return a generator column that emits one row per field, with its name and string value."""
    pairs = (
        struct(lit(field).alias(name_col), col(field).cast("string").alias(value_col))
        for field in fields
    )
    return inline(array(*pairs))
