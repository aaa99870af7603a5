"""Join large fact tables to lookup tables, handling any lookup size and key skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from portcullis.operators.lineage import checkpoint, checkpoint_measuring

BROADCAST_BYTES_SETTING = "spark.portcullis.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.portcullis.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_TASK = 1_000_000

# When all of these are enabled, AQE splits skewed join partitions across multiple tasks.
_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)

# Lower bound on the per-task row limit, as a fraction of all rows. Only a limited number of keys
# can exceed this fraction, which bounds the size of the hot key list.
_MIN_SHARE_PER_TASK = 1e-5

_FIELD_OVERHEAD_BYTES = 16
_BITS_PER_KEY = 3


class Lookup:
    """The smaller side of a join, checkpointed with a size estimate. Columns must not be nested.

    A lookup of up to ``spark.portcullis.broadcastBytes`` is broadcast to avoid shuffling the facts.
    Above that, both sides are shuffled and hot keys are split. With the recommended session config,
    AQE does this from shuffle statistics. Otherwise, an extra pass counts the facts, and each key
    with more than ``spark.portcullis.rowsPerTask`` rows is salted across as many tasks as needed.

    ``total`` is the sum of ``weight`` over all rows, which is the row count by default.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ) -> None:
        self.keys = list(keys)
        sums = (
            zeroifnull(F.sum(value)) for value in (_estimate_row_bytes(df), lit(weight))
        )
        self.rows, (self.size_bytes, self.total) = checkpoint_measuring(
            df, array(*sums)
        )

    def is_empty(self) -> bool:
        """Return whether the lookup has no rows, without triggering a Spark job."""
        return self.size_bytes == 0

    def is_small(self) -> bool:
        """Return whether the lookup is small enough to broadcast and avoid shuffling the facts."""
        broadcast_threshold = _get_int_setting(
            self.rows, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
        )
        return self.size_bytes <= broadcast_threshold

    def join(
        self, facts: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``facts`` (left side) to the lookup on its join keys and optional ``condition``."""
        return self._join(facts, self.rows, how, condition)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key is in the lookup (left semi join)."""
        return self.join(facts, "left_semi")

    def missing(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key is not in the lookup (left anti join)."""
        return self.join(facts, "left_anti")

    def mark(self, facts: DataFrame, flag_col: str) -> DataFrame:
        """Flag the fact rows whose key is in the lookup. Lookup keys must be unique."""
        flagged = self._join(
            facts, self.rows.select(*self.keys, lit(True).alias(flag_col)), "left"
        )
        return flagged.withColumn(flag_col, col(flag_col).isNotNull())

    def sieve(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the facts into possible matches and definite non-matches without shuffling them.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead.
        False positives are possible, but all rows for a key end up in the same output. The join
        keys must have the same types on both sides.
        """
        if self.is_small():
            return self.matching(facts), self.missing(facts)
        broadcast_threshold = _get_int_setting(
            self.rows, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
        )
        num_words = max(1, broadcast_threshold // (3 * _FIELD_OVERHEAD_BYTES))
        key_hash = xxhash64(*self.keys)
        word_index = pmod(key_hash, lit(num_words))
        positions = (
            pmod(F.hash(key_hash, lit(seed)), lit(64)) for seed in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("long")
        masks = (call_function("shiftleft", one, position) for position in positions)
        key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        bloom_filter = checkpoint(
            self.rows.groupBy(word_index.alias("_word")).agg(
                bit_or(key_mask).alias("_set")
            )
        )
        probed = facts.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        might_match = col("_set").bitwiseAND(key_mask).eqNullSafe(key_mask)
        candidates, unmatched = (
            probed.filter(predicate).drop("_word", "_set")
            for predicate in (might_match, ~might_match)
        )
        return candidates, unmatched

    def _join(
        self,
        facts: DataFrame,
        lookup_df: DataFrame,
        how: str,
        condition: Column | None = None,
    ) -> DataFrame:
        if self.is_small():
            return _join_on(facts, broadcast(lookup_df), self.keys, how, condition)
        if all(
            facts.sparkSession.conf.get(name) == "true" for name in _SKEW_JOIN_SETTINGS
        ):
            return _join_on(facts, lookup_df.hint("merge"), self.keys, how, condition)
        facts, salted_lookup = _salt_hot_keys(facts, lookup_df, self.keys)
        return _join_on(
            facts, salted_lookup, [*self.keys, "_salt"], how, condition
        ).drop("_salt")


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``. Reads ``incoming_df`` twice.

    A plain anti join would shuffle the much larger existing table, so it is only scanned for the
    incoming keys. If there are too many to broadcast, only existing keys that pass a Bloom filter
    of the incoming keys are shuffled.
    """
    incoming_keys = Lookup(incoming_df.select(*keys), keys)
    candidates = existing_df.select(*keys)
    if not incoming_keys.is_small() and candidates.dtypes == incoming_keys.rows.dtypes:
        candidates, _ = incoming_keys.sieve(candidates)
    return Lookup(incoming_keys.matching(candidates).distinct(), keys).missing(
        incoming_df
    )


def rows_per_task(df: DataFrame) -> int:
    """Return the configured limit on rows per task for a single key."""
    return _get_int_setting(df, ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK)


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper-bound estimate of each row's in-memory size in bytes."""
    size = lit(_FIELD_OVERHEAD_BYTES * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            raise TypeError(f"a lookup cannot measure the nested column {field.name!r}")
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
    return size


def _join_on(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [col(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = facts.join(
        lookup_df.withColumnsRenamed(aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*aliases.values())


def _salt_hot_keys(
    facts: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate its lookup rows for every salt value."""
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    key_counts = facts.groupBy(key_hash.alias("_hash")).count()
    min_task_rows = key_counts.agg(F.sum("count") * _MIN_SHARE_PER_TASK).scalar()
    target_task_rows = greatest(min_task_rows, lit(rows_per_task(facts)))
    salt_counts = key_counts.select(
        "_hash", ceil(col("count") / target_task_rows).alias("_ways")
    )
    hot_keys = checkpoint(salt_counts.filter(col("_ways") > 1))
    num_salts = coalesce("_ways", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hash"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salting by input partition ID distributes even identical rows and is stable on task retries.
    return (
        with_salt(facts, pmod(spark_partition_id(), num_salts)),
        with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))),
    )
