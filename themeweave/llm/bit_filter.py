"""A filter of bounded size for keys that are looked for in a much larger table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the filter, as powers of two. A crowded filter lets more rows through to the
#: join that follows but never loses one.
LEAST_BITS, MOST_BITS = 12, 21


def key_filter(keys: DataFrame, name: str, most_bits: int = MOST_BITS) -> Callable[[Column], Column]:
    """A test that is true for every bigint in column ``name`` and for few others.

    What the driver gathers is at most ``2 ** most_bits`` bits, whatever the number of keys.
    """
    wanted = 16 * keys.select(name).distinct().count()
    bits = 1 << min(most_bits, max(LEAST_BITS, wanted.bit_length()))
    bit = F.pmod(F.xxhash64(name), F.lit(bits)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(63))
    filled = [0] * (bits // 64)
    for row in keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).collect():
        filled[row["at"]] = row["bits"]
    table = F.split(F.lit(",".join(map(str, filled))), ",").cast("array<bigint>")

    def passes(value: Column) -> Column:
        at = F.pmod(F.xxhash64(value), F.lit(bits)).cast("int")
        return F.getbit(F.get(table, F.shiftright(at, 6)), at.bitwiseAND(63)) == 1

    return passes
