"""Column expressions for parsing the firewall labels on a request."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    lit,
    reverse,
    when,
)

# This byte never occurs in valid UTF-8, so it is a safe label delimiter.
_SEPARATOR = b"\xff"


def has_label(labels: Column, name: str) -> Column:
    """Check for a label with exactly this name. The result is null only if the array is null."""
    return array_position(labels["name"], name) > 0


def label_suffix(labels: Column, prefix: str) -> Column:
    """Return the suffix of the first label that starts with ``prefix``, or null.

    The labels are searched as one concatenated string. Filtering the array with a lambda would
    disable whole-stage codegen for the entire projection and slow down the scan.
    """
    separator = lit(_SEPARATOR).cast("string")
    delimited_prefix = concat(separator, lit(prefix))
    reversed_labels = call_function(
        "concat_ws", separator, lit(""), reverse(labels["name"])
    )
    after_prefix = call_function(
        "substring_index", reversed_labels, delimited_prefix, lit(-1)
    )
    suffix = call_function("substring_index", after_prefix, separator, lit(1))
    return when(reversed_labels.contains(delimited_prefix), suffix)
