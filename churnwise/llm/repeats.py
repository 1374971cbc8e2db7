"""Remove passages that already stand in an earlier document (super-k-mer partitioning).

Every window of `size` consecutive words has a minimiser, its `part` words with the
smallest hash. Neighbouring windows often share it, so they travel together as one
packed string to the bucket of that minimiser. Equal windows have equal minimisers and
meet there, where sorting tells exactly which documents hold each window.

Each task first settles the windows that repeat within the texts it reads; a passage that
many documents share then reaches its bucket once per block of text, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.filters import BitTable, bit_table
from churnwise.llm.storage import saved
from churnwise.llm.words import SPACE_SEPARATED, Words, changes, mix, order_by, runs, text_bytes, text_groups

#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max
#: Text per bucket, before neighbouring windows' common words are added.
BUCKET_BYTES = 3 << 20
_SECOND = np.uint64(0x5851F42D4C957F2D)


def _not_first(windows: np.ndarray, check: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True for windows that also stand in a document with a smaller id. Two hashes name a window."""
    _, rank = np.unique(docs, return_inverse=True)
    order = order_by(windows, rank)
    windows, check, rank = windows[order], check[order], rank[order]
    new = changes(windows, check)
    least = np.repeat(rank[new], np.diff(np.append(new, len(rank))))
    later = np.zeros(len(order), bool)
    later[order] = rank > least
    return later


def _minimisers(hashes: np.ndarray, size: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its minimiser stands and its hash."""
    grams, n = runs(hashes, part), len(hashes) - size + 1
    best, at = grams[:n].copy(), np.arange(n)
    for k in range(1, size - part + 1):
        other = grams[k:n + k]
        better = other < best
        best = np.where(better, other, best)
        at = np.where(better, np.arange(k, n + k), at)
    return at, best


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `length` numbers each."""
    skipped = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - skipped, lengths)


def _packed(values: np.ndarray | bytes) -> bytes:
    return pa.compress(values if isinstance(values, bytes) else values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


_MARKS = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])
_ROWS = pa.schema([("bucket", pa.int32()), ("runs", pa.int32()), ("bytes", pa.int32()), ("id", pa.binary()),
                   ("text_hash", pa.binary()), ("start", pa.binary()), ("length", pa.binary()), ("words", pa.binary())])


def _stretches(flags: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 of neighbouring rows that are flagged and equal in the other columns."""
    rows = np.flatnonzero(flags)
    if not len(rows):
        return rows, rows
    new = np.ones(len(rows), bool)
    new[1:] = np.diff(rows) > 1
    for column in same:
        new[1:] |= column[rows[1:]] != column[rows[:-1]]
    first = np.flatnonzero(new)
    return rows[first], rows[np.append(first[1:], len(rows)) - 1] + 1


def _send(buckets: int, size: int, part_size: int):
    """Per block of text: windows settled within it (bucket -1), and packed strings for the buckets."""
    def send(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = Words(data, offsets, SPACE_SEPARATED, lower=False)
                hashes, owners = words.hashes, words.owners
                n = len(hashes) - size + 1
                if n <= 0:
                    continue
                ids = part.column("id").fill_null(NO_ID).to_numpy()
                text_hash = part.column("text_hash").to_numpy()
                valid = np.flatnonzero(owners[:n] == owners[size - 1:])
                repeated, needed = np.zeros(n, bool), np.zeros(n, bool)
                if len(valid):
                    repeated[valid] = _not_first(runs(hashes, size)[valid], runs(mix(hashes ^ _SECOND), size)[valid],
                                                 ids[owners[valid]])
                needed[valid] = ~repeated[valid]
                position = np.arange(len(hashes)) - words.bounds[owners]
                at, minimiser = _minimisers(hashes, size, part_size)
                target = (minimiser % np.uint64(buckets)).astype(np.int64)
                found = [(-1, *_stretches(repeated, owners[:n]))]
                first, last = _stretches(needed, owners[:n], at)
                order = order_by(target[first])
                first, last = first[order], last[order]
                edges = np.append(changes(target[first]), len(first))
                found += [(int(target[first[a]]), first[a:b], last[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                raw, rows = data.tobytes(), []
                for bucket, a, b in found:
                    if len(a):
                        text = b"" if bucket < 0 else b"\n".join(
                            [raw[x:y] for x, y in zip(words.starts[a].tolist(), words.ends[b + size - 2].tolist(), strict=True)])
                        rows.append((bucket, len(a), len(text), _packed(ids[owners[a]]), _packed(text_hash[owners[a]]),
                                     _packed(position[a].astype(np.int32)), _packed((b - a).astype(np.int32)), _packed(text)))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ROWS, strict=True)]
                                      if rows else [pa.array([], f.type) for f in _ROWS], schema=_ROWS)
    return send


def _settle(size: int):
    """In each bucket, mark the windows that also stand in a document with a smaller id."""
    def runs_of(rows):
        columns = [np.concatenate([np.frombuffer(_unpacked(r[name], r["runs"] * width), kind) for r in rows])
                   for name, kind, width in (("id", np.int64, 8), ("text_hash", np.int64, 8),
                                             ("start", np.int32, 4), ("length", np.int32, 4))]
        return columns, b"\n".join([_unpacked(r["words"], r["bytes"]) for r in rows])

    def marks(rows):
        (ids, text_hash, start, length), text = runs_of(rows)
        if rows[0]["bucket"] >= 0:
            data = np.frombuffer(text, np.uint8)
            hashes = Words(data, np.array([0, len(data)]), SPACE_SEPARATED, lower=False).hashes
            skipped = np.cumsum(length + size - 1) - (length + size - 1)
            at, run = _spread(skipped, length), np.repeat(np.arange(len(length)), length)
            later = _not_first(runs(hashes, size)[at], runs(mix(hashes ^ _SECOND), size)[at], ids[run])
            first, last = _stretches(later, run)
            within = first - (np.cumsum(length) - length)[run[first]]
            ids, text_hash, start, length = (ids[run[first]], text_hash[run[first]],
                                             start[run[first]] + within, last - first)
        return pa.record_batch([pa.array(ids, mask=ids == NO_ID), pa.array(text_hash), pa.array(start.astype(np.int32)),
                                pa.array((length + size - 1).astype(np.int32))], schema=_MARKS)

    def settle(batches):
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (held[0]["bucket"] != row["bucket"] or row["bucket"] < 0):
                    yield marks(held)
                    held = []
                held.append(row)
        if held:
            yield marks(held)

    return settle


def repeated_spans(texts: DataFrame, size: int = 13, part: int = 4) -> DataFrame:
    """Stretches of words (id, text_hash, start, n) whose windows also stand in a document with a
    smaller id. texts: id, text_hash and text. Stretches may overlap."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    fields = "bucket int, runs int, bytes int, id binary, text_hash binary, start binary, length binary, words binary"
    sent = texts.mapInArrow(_send(buckets, size, part), fields)
    # rows that are settled already are spread evenly, with their own numbers below zero
    dealt = sent.repartition(F.when(F.col("bucket") < 0, F.xxhash64("id", "start")).otherwise(F.col("bucket").cast("long")))
    return dealt.sortWithinPartitions("bucket").mapInArrow(
        _settle(size), "id long, text_hash long, start int, n int")


def remove_repeats(docs: DataFrame, size: int = 13, part: int = 4, keep_layout: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take every word out of a text that lies in `size` words which a document with a smaller id also has.

    Words are runs of anything but ASCII white space, and windows are judged on the texts as
    they come in. Returns all columns of docs with the shorter text, and n_words and n_removed
    (replacing columns of these names). keep_layout: leave the white space between kept words
    as it is, and texts that lose nothing unchanged; otherwise kept words are joined by one space.
    A null text has no words; it stays null with keep_layout and is empty without. Rows with the
    same id don't shorten each other. A row without an id counts as later than all that have one.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = [F.col(c) for c in kept if c != text_column]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    spans = saved(repeated_spans(rows.select("id", "text_hash", "text"), size, part), "repeats")
    touched = bit_table(spans.select(F.xxhash64("id", "text_hash").alias("hash")).distinct(), "hash")

    keyed = rows.withColumn("key", F.xxhash64("id", "text_hash"))
    out = rows.select("row", "text").withColumns(
        {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    shorten, untouched = _shorten(keep_layout), _select(touched, False)
    clean = keyed.mapInArrow(lambda batches: shorten(untouched(batches)), out)
    by_text = spans.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    maybe = keyed.mapInArrow(_select(touched, True), keyed.schema).drop("key")
    cut = maybe.join(by_text, on=F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how="left")
    done = clean.union(cut.select("row", "text", "spans").mapInArrow(shorten, out))
    return done.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in kept],
                       "n_words", "n_removed")


def _select(touched: BitTable, inside: bool):
    """Rows that the table may hold, or those it surely doesn't."""
    def select(batches):
        for batch in batches:
            held = touched.may_hold(batch.column("key").to_numpy().view(np.uint64))
            yield batch.filter(pa.array(held if inside else ~held))
    return select


def _shorten(keep_layout: bool):
    def shorten(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = Words(data, offsets, SPACE_SEPARATED, lower=False)
                gone = np.zeros(len(words) + 1, np.int64)
                if "spans" in part.schema.names:
                    spans = part.column("spans")
                    lists = spans.value_lengths().fill_null(0).to_numpy()
                    flat = spans.flatten()
                    start = flat.field("start").to_numpy() + np.repeat(words.bounds[:-1], lists)
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + flat.field("n").to_numpy(), -1)
                gone = np.cumsum(gone)[:-1] > 0
                removed = np.bincount(words.owners, gone, len(part)).astype(np.int64)
                raw, texts = data.tobytes(), []
                for k in range(len(part)):
                    a, b = words.bounds[k], words.bounds[k + 1]
                    if keep_layout and not removed[k]:
                        texts.append(raw[offsets[k]:offsets[k + 1]])
                    elif keep_layout:  # a removed stretch goes with the white space after it
                        first, last = _stretches(gone[a:b])
                        begin = [offsets[k], *np.append(words.starts, offsets[-1])[a + last].tolist()]
                        if last[-1] == b - a:
                            begin[-1] = offsets[k + 1]
                        texts.append(b"".join(raw[x:y] for x, y in zip(
                            begin, [*words.starts[a + first].tolist(), offsets[k + 1]], strict=True)))
                    else:
                        stay = np.flatnonzero(~gone[a:b]) + a
                        texts.append(b" ".join([raw[x:y] for x, y in zip(
                            words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
                text = pa.array(texts, pa.binary()).cast(pa.string())
                if keep_layout:
                    text = pa.compute.if_else(part.column("text").is_null(), pa.scalar(None, pa.string()), text)
                yield pa.record_batch([part.column("row"), text, pa.array(words.counts.astype(np.int64)), pa.array(removed)],
                                      names=["row", "text", "n_words", "n_removed"])
    return shorten
