"""Skew-resistant ordered window calculations per key.

A window partitioned by session or IP address sends all rows of a hot key to a single task.
Here the rows are range-partitioned by key and sort order into evenly sized slices, so a hot key
spans several slices. Windows then run per key and slice, and a carry-over row passes the state of
each slice to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id, struct

from portcullis.operators.lineage import checkpoint_measuring

SLICE = "_slice"
_CARRY_OVER = "_handed_over"


class Sequences:
    """Ordered rows per key. The key and order columns together must uniquely identify a row."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
        # Range boundaries are nondeterministic across evaluations, so checkpoint to pin them.
        self._rows, last_slice = checkpoint_measuring(sliced, F.max(SLICE))
        self._num_slices = (last_slice or 0) + 1

    def within_slice(self) -> WindowSpec:
        """Return the window partitioned by key and slice, which needs no additional shuffle."""
        return Window.partitionBy(*self._keys, SLICE).orderBy(*self._order)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the order columns and ``columns``, lagged per key."""
        current = struct(*self._order, *columns)
        last_rows = self._handovers(
            self._rows.withColumn("_last", current), {"_last": F.max}
        )
        carry_over = last_rows.select("*", "_last.*").drop("_last")
        return self._continued(
            carry_over, {"previous": lag(current).over(self.within_slice())}
        )

    def accumulate(self, **aggregates: Callable[[str], Column]) -> DataFrame:
        """Replace each named column with its running sum, minimum or maximum per key."""
        window = self.within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_cols = {
            name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()
        }
        return self._continued(self._handovers(self._rows, aggregates), running_cols)

    def _handovers(
        self, df: DataFrame, aggregates: dict[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Aggregate a key's preceding slices into one carry-over row per slice after its first."""
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE)
        return (
            df.groupBy(*self._keys, SLICE)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
            .select(
                *self._keys,
                lead(SLICE).over(slice_window).alias(SLICE),
                *(
                    agg_fn(name).over(slice_window).alias(name)
                    for name, agg_fn in aggregates.items()
                ),
                lit(True).alias(_CARRY_OVER),
            )
            .filter(col(SLICE).isNotNull())
        )

    def _continued(
        self, carry_over: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        """Evaluate window columns in one task per slice, with the carry-over row sorted first."""
        return (
            self._rows.unionByName(carry_over, allowMissingColumns=True)
            .repartitionById(self._num_slices, SLICE)
            .withColumns(columns)
            .filter(col(_CARRY_OVER).isNull())
            .drop(_CARRY_OVER)
        )


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Add a ``latest`` struct to each probe row with its key's last change at or before its time.

    Both sides must have the ``keys`` and ``time_col`` columns, and key matching is null-safe. Ties
    between changes with the same timestamp resolve to the greatest, compared column by column.
    ``id_cols`` must uniquely identify probe rows that share a key and timestamp.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, time_col)]
    timeline = probes.withColumn("_probe", lit(True)).unionByName(
        changes.select(
            *keys,
            time_col,
            lit(False).alias("_probe"),
            struct(time_col, *value_cols).alias("latest"),
        ),
        allowMissingColumns=True,
    )
    return (
        Sequences(timeline, keys, [time_col, "_probe", *id_cols])
        .accumulate(latest=F.max)
        .filter("_probe")
        .select(*probes.columns, "latest")
    )
