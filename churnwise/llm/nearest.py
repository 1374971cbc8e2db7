"""Nearest neighbours by inner product with multi-index hashing.

Vectors become binary codes: rotated so that the signs lose as little as possible, with a
rotation learned on a bounded sample, and cut at 0. Codes are split into substrings, and
each substring is indexed by its value. Two codes that differ in at most r bits differ in at
most r // substrings bits in one of them, so probing the values that close to the query's
finds every code within the radius. These are compared as the original vectors.

The index consists of blocks of rows; queries come in blocks too, and each block of queries
meets each block of the index once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

#: Bits per substring, and so values per substring index.
WIDTH = 16


@dataclass
class Codes:
    """A learned code: rotations of the centred vectors, whose signs are the bits, and the search radius."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as 16-bit substrings, one row per vector."""
        signs = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(">u2").astype(np.uint16)


_ONES = np.array([bin(k).count("1") for k in range(1 << WIDTH)], np.uint8)


def _rotation(data: np.ndarray, bits: int, random: np.random.Generator, steps: int = 30) -> np.ndarray:
    """Rotations that bring vectors close to the corners of a cube. A code longer than the
    vectors takes several, each from its own start."""
    size, parts = data.shape[1], []
    while sum(p.shape[1] for p in parts) < bits:
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.sign(data @ turn).T @ data)
            turn = (u @ v).T
        parts.append(turn)
    return np.concatenate(parts, axis=1)[:, :bits]


def learn_codes(vectors: np.ndarray, bits: int = 128, nearest: int = 20, recall: float = 0.94, seed: int = 5) -> Codes:
    """Learn a code from sample vectors, and the radius that holds `recall` of their nearest neighbours.

    In a larger table the nearest neighbours are nearer, so that the radius holds more of them there.
    """
    random = np.random.default_rng(seed)
    if not len(vectors):
        return Codes(np.zeros(1), np.zeros((1, bits)), bits)
    centre = vectors.mean(0)
    codes = Codes(centre, _rotation(vectors - centre, bits, random), bits)
    own = codes.bits(vectors)
    apart = []
    for k in random.permutation(len(vectors))[:500]:
        near = vectors @ vectors[k]
        near[k] = -np.inf
        best = np.argsort(-near)[:min(nearest, len(vectors) - 1)]
        apart.append(_ONES[own[best] ^ own[k]].sum(1))
    apart = np.concatenate(apart)
    codes.radius = int(np.quantile(apart, recall, method="higher")) if len(apart) else bits
    return codes


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector (doubles) of the rows that can take part: no null, zero, NaN or infinite vector, and an id."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _packed(rows: DataFrame, block_rows: int, total: int, name: str) -> DataFrame:
    """Rows gathered in blocks: block, ids and vectors as bytes."""
    blocks = max(1, -(-total // block_rows))

    def pack(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for block, own, vector in zip(*(batch.column(c).to_pylist() for c in ("block", "id", "vector")), strict=True):
                held.setdefault(block, []).append((own, vector))
                if len(held[block]) == block_rows:
                    yield bundle(block, held.pop(block))
        for block, found in held.items():
            yield bundle(block, found)

    def bundle(block, found):
        found.sort()
        ids, vectors = zip(*found, strict=True)
        return pa.record_batch([pa.array([block]), pa.array([np.array(ids, np.int64).tobytes()]),
                                pa.array([np.array(vectors, np.float64).tobytes()])], names=["block", "ids", "vectors"])

    numbered = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return saved(numbered.repartition(blocks, "block").mapInArrow(pack, "block long, ids binary, vectors binary"), name)


class _Index:
    """One block: for each substring, the values that occur and the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes.T)
        self.substrings = []
        for column in self.codes:
            order = np.argsort(column, kind="stable")
            values, counts = np.unique(column, return_counts=True)
            self.substrings.append((values, counts, order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from `code` in at most `radius` bits."""
        close, near = np.zeros(self.codes.shape[1], bool), radius // len(code)
        for value, (values, counts, order) in zip(code, self.substrings, strict=True):
            hit = _ONES[values ^ value] <= near
            close[order[np.repeat(hit, counts)]] = True
        rows = np.flatnonzero(close)
        away = np.zeros(len(rows), np.uint16)
        for value, column in zip(code, self.codes, strict=True):
            away += _ONES[column[rows] ^ value]
        return rows[away <= radius]


def search(table: DataFrame, queries: DataFrame, nearest: int = 20, bits: int = 128, sample: int = 5000,
           block_rows: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's `nearest` rows of the table by inner product: query_id, rank, id and score.

    A row isn't its own neighbour. Ties go to the smaller id. Vectors that are null, zero or hold
    a null or non-finite number take no part. Vectors have one length. Rows with the same id and
    vector count once. If fewer than `nearest` codes lie within the radius, it is widened until
    enough do, up to all rows.

    sample: vectors on which the code and its radius are learned; every vector is indexed.
    """
    rows = saved(usable_vectors(table, id_column, vector_column).distinct(), "vectors")
    asked = usable_vectors(queries, id_column, vector_column).distinct()
    drawn = rows.orderBy(F.xxhash64("id", F.lit(11)), "id").limit(sample).select("vector").collect()
    codes = learn_codes(np.array([r["vector"] for r in drawn], np.float64), bits, nearest)
    index = _packed(rows, block_rows, rows.count(), "index")
    blocks = _packed(asked, 1024, asked.count(), "queries")
    # every block of queries visits every block of the index
    visits = blocks.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")).withColumn(
        "block", F.explode(F.array(*[F.lit(r["block"]) for r in index.select("block").distinct().collect()]) if drawn
                           else F.array().cast("array<long>")))

    def compare(batches):
        last, built = None, None
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, query_ids, query_vectors = (batch.column(c)[row].as_buffer() for c in (
                    "ids", "vectors", "query_ids", "query_vectors"))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                vectors = np.frombuffer(vectors).reshape(len(ids), -1)
                query_vectors = np.frombuffer(query_vectors).reshape(len(query_ids), -1)
                if last != (key := (len(ids), int(ids[0]), int(ids[-1]))):
                    last, built = key, _Index(codes.bits(vectors))
                found = []
                for query, vector, code in zip(query_ids, query_vectors, codes.bits(query_vectors), strict=True):
                    radius = codes.radius
                    while len(near := built.within(code, radius)) <= nearest and radius < bits:
                        radius += max(1, bits // 16)
                    near = near[ids[near] != query]
                    score = (vectors[near] * vector).sum(1)
                    best = np.lexsort((ids[near], -score))[:nearest]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                      names=["query_id", "id", "score"])

    pairs = index.join(visits, "block").select("ids", "vectors", "query_ids", "query_vectors").mapInArrow(
        compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
        "query_id", "rank", "id", "score")
