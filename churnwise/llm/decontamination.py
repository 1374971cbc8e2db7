"""Find benchmark passages in training documents by winnowing.

Of every `span - gram + 1` consecutive word n-grams the one with the smallest hash is
kept as a fingerprint. The choice depends on these words alone, so a span of `span`
words that a document shares with an item has the same fingerprint in both, and a join
finds it. Each match is then extended word by word, and counts if it covers at least
`span` words. An item shorter than that is one span of its own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.filters import BitTable, bit_table
from churnwise.llm.storage import saved
from churnwise.llm.words import ALPHANUMERIC, Words, runs, text_bytes, text_groups


def _fingerprints(hashes: np.ndarray, owners: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the fingerprints of all spans that lie in one text."""
    grams = runs(hashes, gram)
    width = span - gram + 1
    spans = len(hashes) - span + 1
    if spans <= 0:
        return grams[:0], np.zeros(0, np.int64)
    best, at = grams[:spans].copy(), np.arange(spans)
    for k in range(1, width):  # of equal hashes, the last
        other = grams[k:spans + k]
        better = other <= best
        best = np.where(better, other, best)
        at = np.where(better, np.arange(k, spans + k), at)
    at = np.unique(at[owners[:spans] == owners[span - 1:]])
    return grams[at], at


def _around(hashes: np.ndarray, owners: np.ndarray, at: np.ndarray, gram: int, span: int, beyond: int) -> np.ndarray:
    """The word hashes that a span around each fingerprint can have; `beyond` where its text has ended."""
    where = at[:, None] + np.arange(gram - span, span)
    inside = (where >= 0) & (where < len(hashes))
    where = np.where(inside, where, 0)
    inside &= owners[where] == owners[at][:, None]
    return np.where(inside, hashes[where], np.uint64(beyond))


def _spans(texts: DataFrame, gram: int, span: int, exactly: bool, beyond: int, wanted: BitTable | None = None):
    """One row per fingerprint: id, text_hash, gram, position and the words around it."""
    def find(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                words = Words(*text_bytes(part.column("text")), ALPHANUMERIC, lower=True)
                hashes, owners = words.hashes, words.owners
                if exactly:  # only texts of just this length
                    kept = (words.counts == span)[owners]
                    hashes, owners = hashes[kept], owners[kept]
                grams, at = _fingerprints(hashes, owners, gram, span)
                if wanted is not None:
                    hit = wanted.may_hold(grams)
                    grams, at = grams[hit], at[hit]
                rows = pa.array(owners[at])
                first = words.bounds[owners[at]] if not exactly else at
                around = _around(hashes, owners, at, gram, span, beyond)
                yield pa.record_batch(
                    [part.column("id").take(rows), part.column("text_hash").take(rows), pa.array(grams.view(np.int64)),
                     pa.array(at - first), pa.array([x.tobytes() for x in around], pa.binary())],
                    names=["id", "text_hash", "gram", "position", "around"])

    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(find, f"id {kind}, text_hash long, gram long, position long, around binary")


def _extend(matches: DataFrame, gram: int, span: int) -> DataFrame:
    """Keep matches that extend to `span` words; give where the shared words start and how many there are."""
    def compare(batches):
        for batch in batches:
            if not len(batch):
                continue
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1)
                            for c in ("around", "item_around"))
            same = ours == theirs
            before = np.minimum.accumulate(same[:, :span - gram][:, ::-1], axis=1).sum(1)
            after = np.minimum.accumulate(same[:, span - gram:], axis=1).sum(1)
            long = before + after >= span
            kept = batch.filter(pa.array(long))
            yield pa.record_batch([kept.column("id"), kept.column("text_hash"), kept.column("item_id"),
                                   pa.array(kept.column("position").to_numpy() - before[long]),
                                   pa.array((before + after)[long])],
                                  names=["id", "text_hash", "item_id", "start", "length"])

    kinds = dict(matches.dtypes)
    return matches.mapInArrow(
        compare, f"id {kinds['id']}, text_hash long, item_id {kinds['item_id']}, start long, length long")


def shared_spans(docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5, id_column: str = "doc_id",
                 text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every stretch of words that a document shares with an item: id, text_hash, item_id, start, length.

    Stretches cover at least `span` words, or a whole shorter item. They may overlap and repeat.
    Words are runs of digits, letters a-z (A-Z are lower-cased) and non-ASCII characters.
    Texts that are null or without words share nothing.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        F.col(text_column).alias("text"))
    targets = items.select(F.col(item_id_column).alias("id"), F.lit(0).cast("long").alias("text_hash"),
                           F.col(item_text_column).alias("text")).filter("text is not null")
    lengths = targets.mapInArrow(_word_counts, "n long").filter(f"n between 1 and {span - 1}").distinct().collect()
    found = None
    for length in [span, *sorted(r["n"] for r in lengths)]:
        size = min(gram, length)
        marks = _spans(targets, size, length, length < span, beyond=1).select(
            "gram", F.col("id").alias("item_id"), F.col("around").alias("item_around")).distinct()
        ours = _spans(texts, size, length, False, beyond=2, wanted=bit_table(marks, "gram"))
        spans = _extend(ours.join(marks, "gram"), size, length)
        found = spans if found is None else found.unionByName(spans)
    return found


def _word_counts(batches):
    for batch in batches:
        for part in text_groups(batch, "text"):
            counts = Words(*text_bytes(part.column("text")), ALPHANUMERIC, lower=True).counts
            yield pa.record_batch([pa.array(counts.astype(np.int64))], names=["n"])


def contamination(docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5, id_column: str = "doc_id",
                  text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: id, text_hash, n_words, n_hit (words inside shared spans) and items,
    the sorted ids, as text, of the items found in it.

    Rows with the same id and text count as one document and get equal results; rows with
    the same id and other texts are told apart. An item without an id marks words but isn't listed.
    """
    spans = saved(shared_spans(docs, items, span, gram, id_column, text_column, item_id_column, item_text_column)
                  .distinct(), "spans")
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                       F.col(text_column).alias("text"))

    def count(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                counts = Words(*text_bytes(part.column("text")), ALPHANUMERIC, lower=True).counts
                yield pa.record_batch([part.column("id"), part.column("text_hash"), pa.array(counts.astype(np.int64))],
                                      names=["id", "text_hash", "n_words"])

    sizes = rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, text_hash long, n_words long")
    words = (spans.select("id", "text_hash", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
             .distinct().groupBy("id", "text_hash").agg(F.count("*").alias("n_hit")))
    named = (spans.select("id", "text_hash", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list("item")).alias("items")))
    hits = words.join(named, on=words["id"].eqNullSafe(named["id"]) & (words["text_hash"] == named["text_hash"])).select(
        words["id"].alias("hit_id"), words["text_hash"].alias("hit_hash"), "n_hit", "items")
    same = sizes["id"].eqNullSafe(hits["hit_id"]) & (sizes["text_hash"] == hits["hit_hash"])
    return sizes.join(hits, on=same, how="left").select(
        "id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
