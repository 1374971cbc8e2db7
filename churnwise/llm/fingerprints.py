"""SimHash fingerprints of documents, and a search for all that differ in few bits.

Each pair of neighbouring words is a term. It is hashed to as many bits as the fingerprint has,
and votes on every one of them, for a 1 or for a 0, with a weight that grows slowly with how often the
term occurs. The majority decides, so that texts with many terms in common get similar bits.

Two fingerprints that differ in at most r bits are equal in one of r + 1 blocks. So a table for
each block, keyed by its value, holds everything within that radius next to the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import SPACE_SEPARATED, Words, changes, mix, order_by, text_bytes, text_groups

BITS = 256
_DIGITS = BITS // 4
_START = np.uint64(0x5851F42D4C957F2D)
_KEYS = mix(np.arange(1, BITS // 64 + 1, dtype=np.uint64))
#: Terms whose votes are counted at once.
_SLICE = 1 << 14


def _of_texts(column: pa.Array) -> list[str]:
    words = Words(*text_bytes(column), SPACE_SEPARATED, lower=True)
    hashes, owners = words.hashes, words.owners
    before = np.roll(hashes, 1)
    before[words.bounds[:-1][words.counts > 0]] = _START
    terms = mix(mix(before) + hashes)
    order = order_by(owners, terms)
    owners, terms = owners[order], terms[order]
    new = changes(owners, terms)
    times = np.diff(np.append(new, len(terms)))
    owners, terms = owners[new], terms[new]
    weights = np.rint(16 * (1 + np.log2(times))).astype(np.int32)  # whole numbers add up alike in any order
    votes = np.zeros((len(column), BITS), np.int64)
    for at in range(0, len(terms), _SLICE):
        part, owner, weight = terms[at:at + _SLICE], owners[at:at + _SLICE], weights[at:at + _SLICE]
        bits = np.unpackbits(mix(part[:, None] ^ _KEYS).view(np.uint8), axis=1).astype(np.int32)
        first = changes(owner)
        votes[owner[first]] += np.add.reduceat((2 * bits - 1) * weight[:, None], first)
    return [row.tobytes().hex() for row in np.packbits(votes > 0, axis=1)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: {text column: name of the new column}.

    A fingerprint is a string of 64 hexadecimal digits. Words are runs of anything but ASCII white
    space, with A-Z in lower case; so equal texts have equal fingerprints. A text without words, or
    null, has all bits 0. Other columns stay; one that has a new column's name is replaced.
    """
    others = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def fingerprint(batches):
        for batch in batches:
            for part in text_groups(batch, next(iter(columns)), 1 << 19):
                yield pa.record_batch([*(part.column(c) for c in others), *(pa.array(_of_texts(part.column(c)), pa.string()) for c in columns)],
                                      names=[*others, *columns.values()])

    rows = docs.select(*others, *columns)
    schema = docs.select(*others, *[F.lit("").alias(name) for name in columns.values()]).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(fingerprint, schema)


def distance(a: str | Column, b: str | Column) -> Column:
    """In how many bits two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, at: F.conv(F.substring(x, at, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, at).bitwiseXOR(part(b, at))) for at in range(1, _DIGITS, 8)), F.lit(0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal bits: about a half for unrelated texts, 1 for equal ones."""
    return 1 - distance(a, b) / float(BITS)


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 7, column: str = "fingerprint") -> DataFrame:
    """All different fingerprints of `table` that differ from one of `queries` in at most `radius` bits.

    Returns each such pair once: query, fingerprint and distance. Nulls match nothing. The radius is less than 64.
    """
    blocks = radius + 1
    cuts = [_DIGITS * k // blocks for k in range(blocks + 1)]
    values = lambda x: F.array(*[F.substring(x, a + 1, b - a) for a, b in zip(cuts[:-1], cuts[1:])])

    def tables(rows: DataFrame, name: str) -> DataFrame:
        found = rows.select(F.col(column).alias(name)).dropna().distinct()
        return found.select(name, F.posexplode(values(F.col(name))).alias("block", "value"))

    pairs = tables(queries, "query").join(tables(table, "fingerprint"), ["block", "value"])
    # a pair that is equal in several blocks counts in the first of them
    equal = F.transform(F.arrays_zip(values(F.col("query")).alias("x"), values(F.col("fingerprint")).alias("y")), lambda v: v.x == v.y)
    return pairs.withColumn("distance", distance("query", "fingerprint")).filter(
        (F.col("distance") <= radius) & (F.array_position(equal, True) == F.col("block") + 1)).select("query", "fingerprint", "distance")
