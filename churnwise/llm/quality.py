"""Document quality classifier on averaged subword vectors.

Words and character n-grams are hashed to buckets, each with a learned vector. A
document is the mean of its vectors, and a softmax layer turns that into class
probabilities. Vectors and layer are learned together by stochastic gradient descent in
numpy. As the layer is linear, scoring needs only each bucket's dot product with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved
from churnwise.llm.words import SPACE_SEPARATED, Words, changes, mix, order_by, runs, text_bytes, text_groups

BUCKETS = 1 << 16
#: Lengths of character n-grams.
CHARACTERS = (2, 4)
#: The word pair "same word again", whichever word it is.
SAID_TWICE = np.uint64(0x9D8A5C3B7E6F1024)


@dataclass
class Classifier:
    """What each bucket adds to the log-odds of label 1, and the log-odds of a document without text."""

    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text that each feature comes from, and the feature's bucket."""
    words = Words(*text_bytes(column), SPACE_SEPARATED, lower=False)
    texts = column.to_pylist()
    codes = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = mix(codes.astype(np.uint64) + np.uint64(1))
    owner = np.repeat(np.arange(len(texts)), [len(t or "") for t in texts])
    owners, hashes = [words.owners], [words.hashes]
    again = hashes[0][1:] == hashes[0][:-1]
    again &= owners[0][1:] == owners[0][:-1]
    owners.append(owners[0][1:][again])
    hashes.append(np.full(again.sum(), SAID_TWICE))
    for size in CHARACTERS:
        grams = runs(letters, size)
        same = owner[: len(grams)] == owner[size - 1:][: len(grams)]
        owners.append(owner[: len(grams)][same])
        hashes.append(grams[same])
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(48)).astype(np.int64)


def _sample_features(batches):
    for batch in batches:
        for part in text_groups(batch, "text", 1 << 19):
            owners, buckets = _features(part.column("text"))
            order = order_by(owners, buckets)
            owners, buckets = owners[order], buckets[order]
            new = changes(owners, buckets)
            counts = np.diff(np.append(new, len(owners)))
            edges = np.searchsorted(owners[new], np.arange(len(part) + 1))
            rows = [(buckets[new[a:b]].astype(np.uint16).tobytes(), counts[a:b].astype(np.float32).tobytes())
                    for a, b in zip(edges[:-1], edges[1:], strict=True)]
            ids, sizes = zip(*rows, strict=True)
            yield pa.record_batch([part.column("label"), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary())],
                                  names=["label", "buckets", "counts"])


def training_texts(docs: DataFrame, labels: DataFrame, max_rows: int, seed: int, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Columns text and label of at most max_rows labelled documents, chosen by a hash of their ids.

    Only ids and labels are shuffled; texts are fetched for the chosen ids alone.
    """
    named = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.max("label").alias("label"))
    known = saved(named.join(docs.select(F.col(id_column).alias("id")), "id", "left_semi").withColumn(
        "turn", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40))), "labels")
    # twice the expected share, so that not many more rows than are needed get sorted
    share = (1 << 41) * max_rows // max(known.count(), 1)
    chosen = known.filter(F.col("turn") <= share).orderBy("turn", "id").limit(max_rows).select("id", "label")
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("text", "label"))


def fit(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "quality", id_column: str = "doc_id",
        max_rows: int = 4000, dimensions: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> Classifier:
    """Learn from documents that `labels` rates by id.

    Labels that are null or have no document are left out. Of several labels for an id the
    largest counts, of several texts the smallest.

    max_rows bounds the training set: of more labelled documents, some are chosen by a hash of
    their ids, whole texts and all. That keeps the gradient descent, which runs in one process,
    at the same size for any corpus.
    """
    chosen = training_texts(docs, labels, max_rows, seed, id_column, text_column, label_column)
    found = chosen.mapInArrow(_sample_features, "label int, buckets binary, counts binary").collect()
    found.sort(key=lambda r: (r["label"], r["buckets"], r["counts"]))
    examples = []
    for row in found:
        counts = np.frombuffer(row["counts"], np.float32)
        if len(counts):
            examples.append((np.frombuffer(row["buckets"], np.uint16), counts / counts.sum(), row["label"]))
    return _descend(examples, dimensions, epochs, rate, seed)


def _descend(examples, dimensions: int, epochs: int, rate: float, seed: int) -> Classifier:
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            buckets, shares, label = examples[k]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            scores = mean @ layer + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            # scaled so that the document's mean moves by the full step, however long it is
            vectors[buckets] -= np.outer(shares / (shares @ shares), now * back)
    return Classifier((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Classifier, text_column: str = "text") -> DataFrame:
    """Add `score`, the probability of label 1, replacing a column of that name.

    A text that is null or empty gets the score that the bias alone gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # always 512 kB

    def predict(batches):
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            for part in text_groups(batch, text_column, 1 << 19):
                owners, buckets = _features(part.column(text_column))
                total = np.bincount(owners, weights[buckets], len(part))
                odds = total / np.maximum(np.bincount(owners, minlength=len(part)), 1) + bias
                yield pa.record_batch([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))],
                                      names=[*part.schema.names, "score"])

    kept = [c for c in docs.columns if c != "score"]
    return docs.select(*kept).mapInArrow(
        predict, docs.select(*kept).withColumn("score", F.lit(0.0)).schema)
