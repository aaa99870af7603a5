"""SimHash fingerprints of word windows and a Hamming index, using only native Spark expressions.

Bit k of a fingerprint is the majority vote of bit k of the window's word hashes (Charikar, 2002).
All 64 bits are counted in parallel with bit-sliced counters: each binary digit is a column, and
each word's hash is added with bitwise full adders. This takes a few machine instructions per word.
"""

import itertools
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    shiftleft,
    shiftrightunsigned,
    transform,
)

_BITS = 64


def with_fingerprint(windows: DataFrame, max_size: int) -> DataFrame:
    """Replace the ``window`` array of at most ``max_size`` hashes with its ``fingerprint``.

    A bit is set if it is set in more than half of the hashes. All other columns must be integers.
    """
    other_cols = windows.drop("window").columns
    msb = (max_size // 2).bit_length()
    # Bias the counter so its most significant bit is set exactly when the count is a majority.
    bias = f"{2**msb - 1}L - shiftright(size(window), 1)"
    digits = defaultdict(list, {bit: [_replicate_bit(bias, bit)] for bit in range(msb)})
    digits[0] += (
        f"coalesce(get(window, {position}), 0L)" for position in range(max_size)
    )

    while True:
        names = {
            bit: [f"d{bit}_{i}" for i in range(len(digits[bit]))] for bit in digits
        }
        layer = (
            f"{term} AS {name}"
            for bit in digits
            for term, name in zip(digits[bit], names[bit])
        )
        windows = windows.selectExpr(
            *(f"{_force_codegen_split(name)} AS {name}" for name in other_cols), *layer
        )
        if all(len(terms) == 1 for terms in names.values()):
            return windows.select(*other_cols, col(names[msb][0]).alias("fingerprint"))
        digits = _build_adder_layer(names, msb)


def _replicate_bit(expr: str, bit: int) -> str:
    """Return SQL that copies the given bit of ``expr`` to all 64 bit positions."""
    return (
        f"shiftright(shiftleft(coalesce({expr}, 0L), {_BITS - 1 - bit}), {_BITS - 1})"
    )


def _force_codegen_split(column: str) -> str:
    """Return an identity expression that references the column twice.

    Spark generates a separate Java method for a projection only if it reads every input more than
    once. A single method containing all layers would be too large for the JVM to JIT-compile.
    """
    return f"{column} | {column}"


def _build_adder_layer(digits: dict[int, list[str]], msb: int) -> dict[int, list[str]]:
    """Build one layer of adders, each reducing up to three terms to a sum and a carry."""
    outputs = defaultdict(list)
    for bit, terms in sorted(digits.items()):
        for start in range(0, len(terms), 3):
            match terms[start : start + 3]:
                case [a, b, c]:
                    outputs[bit].append(f"{a} ^ {b} ^ {c}")
                    outputs[bit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
                case [a, b] if len(terms) == 2:
                    outputs[bit].append(f"{a} ^ {b}")
                    outputs[bit + 1].append(f"{a} & {b}")
                case rest:
                    outputs[bit] += map(_force_codegen_split, rest)
    return {bit: terms for bit, terms in outputs.items() if bit <= msb}


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``blocks``. Two within Hamming distance ``radius`` differ in at
    most ``radius // blocks`` bits of some block. So if one side is indexed by every variant of
    its blocks within that distance, an equi-join with the other side's blocks finds every match.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.blocks <= _BITS:
            raise ValueError(
                f"the radius must not be negative, and blocks be 2 to 64: {self}"
            )

    def probes(self, fingerprint: Column, table_id: Column) -> Column:
        """Return the join keys used to look up a fingerprint in the given table."""
        return array(
            *(self._key(fingerprint, table_id, block) for block in range(self.blocks))
        )

    def entries(self, fingerprint: Column, table_id: Column) -> Column:
        """Return the join keys used to index a fingerprint in the given table."""

        def build_variant_keys(block: int) -> Column:
            bits = [1 << bit for bit in range(len(self._bits(block)))]
            distances = range(self.radius // self.blocks + 1)
            masks = [
                sum(subset)
                for n in distances
                for subset in itertools.combinations(bits, n)
            ]
            key = self._key(fingerprint, table_id, block)
            mask_array = F.expr(f"array({', '.join(map(str, masks))})")
            return transform(mask_array, lambda mask: key.bitwiseXOR(mask))

        return concat(*map(build_variant_keys, range(self.blocks)))

    def is_near(self, left: Column, right: Column) -> Column:
        """Check whether the Hamming distance between two fingerprints is at most ``radius``."""
        return bit_count(left.bitwiseXOR(right)) <= self.radius

    def _bits(self, block: int) -> range:
        return range(block * _BITS // self.blocks, (block + 1) * _BITS // self.blocks)

    def _key(self, fingerprint: Column, table_id: Column, block: int) -> Column:
        bits = self._bits(block)
        value = shiftrightunsigned(fingerprint, bits.start).bitwiseAND(
            2 ** len(bits) - 1
        )
        max_width = -(-_BITS // self.blocks)
        return shiftleft(
            table_id.cast("long") * self.blocks + block, max_width
        ).bitwiseOR(value)
