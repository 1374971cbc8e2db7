"""A bit table of fixed size that tells which hashes can't be in a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table always takes 2 MB. A set that fills it makes it let more through, never less.
BITS = 24


class BitTable:
    def __init__(self, table: np.ndarray):
        self.table = table

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - BITS)
        return (self.table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) > 0


def bit_table(hashes: DataFrame, column: str) -> BitTable:
    """Build the table in Spark from a column of 64-bit hashes; at most 2**21 bytes reach the driver."""
    slot = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.expr(f"shiftleft(1, cast(shiftrightunsigned({column}, {64 - BITS}) & 7 as int))")
    rows = (hashes.select(F.shiftright(slot, 6).cast("int").alias("word"), (F.shiftright(slot, 3) % 8).alias("byte"), bit.alias("bit"))
            .groupBy("word", "byte").agg(F.bit_or("bit").alias("bits"))
            .groupBy("word").agg(F.sum(F.expr("shiftleft(cast(bits as long), cast(8 * byte as int))")).alias("bits")))
    found = rows.toPandas()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return BitTable(table.view(np.uint8))
