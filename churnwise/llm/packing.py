"""Pack tokenised documents into as few fixed-length sequences as possible (best two fit).

A sequence is filled greedily, each time with the longest piece that still fits.
Then its shortest piece is taken out again if two unpacked pieces fill the wider gap
more tightly. Pieces of one length can stand in for each other, so the whole plan
follows from how many pieces there are of each length: at most `capacity` numbers,
however many documents there are. Sequences that would come out alike are planned at
once. Spark then numbers the pieces of each length and looks up their places; texts are
tokenised once and never shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A very long stretch of white space without its last character, which goes with the word that follows.
_WIDE_GAP = re.compile(f"([{_SPACE}]{{10000,}})(?=[{_SPACE}][^{_SPACE}])")


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, ranks_file: str) -> bytes:
    """Token ids of a whole text as little-endian 32-bit integers."""
    encoding = _encoding(ranks_file)
    try:
        parts = [encoding.encode_to_numpy(text or "", allowed_special="all")]
    except ValueError:  # the split pattern can't look ahead over so much white space
        parts = [encoding.encode_to_numpy(part, allowed_special="all") for part in _WIDE_GAP.split(text)]
    return b"".join(part.astype("<u4").tobytes() for part in parts)


def token_pieces(docs: DataFrame, ranks_file: str, end_id: int, capacity: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and its number `nth`
    among the pieces of that length in the same task (`task`)."""
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"
    arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                       ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), ranks_file) + end
                total, start = len(ids) // 4, 0
                until = (total - 1) % capacity + 1  # only the first piece may be shorter
                piece = 0
                while start < total:
                    length = until - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * until]), task, seen[length]))
                    seen[length] += 1
                    piece, start, until = piece + 1, until, until + capacity
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow, strict=True)]
                                  if rows else [pa.array([], f.type) for f in arrow], schema=arrow)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(cut, schema)


def _largest(lengths: list[int], counts: dict[int, int], used: Counter, at_most: int) -> int | None:
    """The longest length up to `at_most` of which a piece is left; lengths are sorted."""
    k = bisect_right(lengths, at_most) - 1
    while k >= 0 and counts[lengths[k]] <= used[lengths[k]]:
        k -= 1
    return lengths[k] if k >= 0 else None


def _fuller_pair(lengths: list[int], counts: dict[int, int], used: Counter, over: int, at_most: int):
    """Two unpacked lengths with the largest sum that is over `over` and up to `at_most`."""
    best, found, low, high = over, None, 0, bisect_right(lengths, at_most) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if counts[a] <= used[a]:
            low += 1
        elif counts[b] <= used[b] or a + b > at_most or low == high and counts[a] < used[a] + 2:
            high -= 1
        else:
            if a + b > best:
                best, found = a + b, (a, b)
            low += 1
    return found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best two fit over {length: number of pieces}: [(lengths in one sequence, how many such sequences)]."""
    counts = {k: n for k, n in counts.items() if n}
    plan = []
    while counts:
        lengths = sorted(counts)
        used: Counter = Counter()
        inside: list[int] = []
        gap = capacity
        while (fits := _largest(lengths, counts, used, gap)) is not None:
            inside.append(fits)
            used[fits] += 1
            gap -= fits
        if gap and len(inside) > 1:
            shortest = inside[-1]
            if pair := _fuller_pair(lengths, counts, used, shortest, gap + shortest):
                used[shortest] -= 1
                used.update(pair)
                inside[-1:] = [pair[1], pair[0]]
        times = min(counts[k] // n for k, n in used.items() if n)
        plan.append((inside, times))
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def _places(plan: list[tuple[list[int], int]]):
    """For each length: numbers of pieces from which a place in the plan holds, with the
    first sequence, the offset in it and how far apart the sequences of one piece each are."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    numbered: Counter = Counter()
    first = 0
    for inside, times in plan:
        offset = 0
        for length in inside:
            found.setdefault(length, []).append((numbered[length], first, offset))
            numbered[length] += times
            offset += length
        first += times
    return {k: tuple(np.array(x, np.int64) for x in zip(*v, strict=True)) for k, v in found.items()}


def pack(docs: DataFrame, ranks_file: str | None = None, capacity: int = 1024, end_id: int = 2,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in a sequence of at most `capacity` tokens.

    A document is its token ids and then `end_id`; a null or empty text is `end_id` alone.
    Documents longer than `capacity` are cut into full pieces, of which the first may be
    shorter. Rows with equal or null ids are separate documents. Returns doc_id, piece,
    start, length, ids_crc32, sequence_id and offset.

    ranks_file: a byte-level BPE vocabulary as ranks, readable on every executor; by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. Its ids are those of the
    byte_bpe_50k.json beside it, and it encodes several times as fast.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = saved(token_pieces(docs, ranks_file, end_id, capacity, id_column, text_column), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))

    def place(batches):
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(length, kind="stable")
            edges = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1)) if len(batch) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True) if len(batch) else ():
                rows = order[a:b]
                begins, first, at = places[int(length[rows[0]])]
                k = np.searchsorted(begins, number[rows], "right") - 1
                sequence[rows], offset[rows] = first[k] + number[rows] - begins[k], at[k]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("nth") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
