"""Language-model scores from the words before and from mixed bit predictors.

A text is its words in lower case, each followed by a space, and an end mark. A word's chance
comes from what followed the same two words in the training texts, with a part left for what
followed the last of them, and of that a part for the word's spelling (absolute discounting).

The spelling is predicted bit by bit. Each predictor looks at another stretch of the word so far and has,
for the 64-bit hash of what it sees, how often a 0 and a 1 followed in the training texts. Their
log-odds are added with weights that depend on how many predictors know their context and
on the place of the bit. A last table corrects the result by how such predictions turned out.
Weights and corrections are learned online, one small batch after another. The counts are a
table that grows with the corpus; blocks of words are joined to those of their contexts.

The spelling's contexts end at the word's start. So it is rated once per different word, and
its training counts follow from the corpus's word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved
from churnwise.llm.words import SPACE_SEPARATED, Words, changes, mix, text_bytes, text_groups

#: How many bytes before the next one a predictor sees; the last sees the whole word so far.
REACH = (1, 2, 3, 5, 1 << 30)
#: Words whose contexts are looked up together, in one task.
BLOCK_WORDS = 1 << 15
END = b"\n"
_START_HASH, _END_HASH = np.uint64(1), np.uint64(2)
_TRIPLE = ["triple", "pair", "before", "word"]
_PRIOR = 0.3
_STEPS = 33


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z in lower case, and the end mark."""
    return [*(text or "").encode().lower().split(), END]


class _Bytes:
    """The bytes of some words, each followed by a space: what every predictor sees before them, and their word."""

    def __init__(self, words: list[bytes]):
        ended = [w if w == END else w + b" " for w in words]
        sizes = np.array([len(w) for w in ended])
        data = np.frombuffer(b"".join(ended), np.uint8)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(len(data))
        letters = mix(data.astype(np.uint64) + np.uint64(1))
        contexts = np.zeros((len(REACH), len(data)), np.uint64)
        seen = np.zeros(len(data), np.uint64)
        for back in range(1, max(REACH[:-1]) + 1):
            there = at - back >= start
            seen = np.where(there, mix(seen ^ letters[np.maximum(at - back, 0)] + np.uint64(back)), mix(seen + np.uint64(99)))
            if back in REACH:
                contexts[REACH.index(back)] = seen
        total = np.zeros(len(data) + 1, np.uint64)  # the whole word so far, by place and byte
        np.cumsum(mix(letters + (at - start).astype(np.uint64)), out=total[1:])
        contexts[-1] = mix(total[at] - total[start])
        self.contexts = mix(contexts + np.arange(len(REACH), dtype=np.uint64)[:, None])
        self.data, self.word = data, np.repeat(np.arange(len(words)), sizes)


class _Counts:
    """How often each byte followed a context."""

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, times: np.ndarray):
        self.contexts, number = np.unique(contexts, return_inverse=True)
        keys = number * 256 + followers
        order = np.argsort(keys)
        self.keys, self.sums = keys[order], np.append(0, np.cumsum(times[order]))

    def bits(self, data: _Bytes):
        """For each of the 8 bits: zeros and ones seen (predictor x byte), and the bits."""
        number = np.searchsorted(self.contexts, data.contexts)
        if len(self.contexts):
            number[self.contexts[np.minimum(number, len(self.contexts) - 1)] != data.contexts] = len(self.contexts)
        first = number * 256
        below, above = (self.sums[np.searchsorted(self.keys, first + k)] for k in (0, 256))
        for place in range(8):
            bit = (data.data >> (7 - place)) & 1
            start = data.data.astype(np.int64) >> (8 - place) << (8 - place)
            middle = self.sums[np.searchsorted(self.keys, first + start + (1 << (7 - place)))]
            yield middle - below, above - middle, bit
            below, above = np.where(bit, middle, below), np.where(bit, above, middle)


@dataclass
class Model:
    """weights by known predictors and bit; corrections by both and log-odds; letters: how often each byte
    followed a predictor's context; triples: how often each word followed which two."""

    weights: np.ndarray
    corrections: np.ndarray
    letters: DataFrame
    triples: DataFrame


def _log10(words: list[bytes], counts: _Counts, weights: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """The log10 probability of each word's spelling."""
    out, at = np.zeros(len(words)), 0
    while at < len(words):  # a few thousand words at a time, or one long one
        until, size = at + 1, len(words[at])
        while until < len(words) and size + len(words[until]) < 1 << 15:
            size += len(words[until])
            until += 1
        data = _Bytes(words[at:until])
        total = np.zeros(len(data.data))
        for place, (zeros, ones, bit) in enumerate(counts.bits(data)):
            _, _, chance = _predict(_log_odds(zeros, ones), place, weights, corrections)
            total += np.log10(np.where(bit, chance, 1 - chance))
        out[at:until] = np.bincount(data.word, total, until - at)
        at = until
    return out


def _predict(odds: np.ndarray, place: int, weights: np.ndarray, corrections: np.ndarray):
    """How many predictors know their context, the mixed log-odds' step, and the chance of a 1."""
    known = (odds != 0).sum(0)
    mixed = np.clip(np.einsum("kn,nk->n", odds, weights[known, place]), -11.9, 11.9)
    step = np.rint((mixed + 12) * ((_STEPS - 1) / 24)).astype(np.int64)
    chance = (1 / (1 + np.exp(-mixed)) + corrections[known, place, step]) / 2
    return known, step, np.clip(chance, 1e-6, 1 - 1e-6)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR) / (zeros + _PRIOR)).astype(np.float32)


def _untrained() -> tuple[np.ndarray, np.ndarray]:
    kinds = len(REACH)
    centres = 1 / (1 + np.exp(-(np.arange(_STEPS) * (24 / (_STEPS - 1)) - 12)))
    return np.full((kinds + 1, 8, kinds), 0.3), np.tile(centres, (kinds + 1, 8, 1))


def _learn_mixing(counts: _Counts, words: list[bytes], seed: int, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Learn from different training words, each judged by the counts without one occurrence of itself."""
    weights, corrections = _untrained()
    squares = np.full_like(weights, 1e-3)
    order = np.random.default_rng(seed).permutation(len(words))
    for at in range(0, len(order), 64):
        for place, (zeros, ones, bit) in enumerate(counts.bits(_Bytes([words[k] for k in order[at:at + 64]]))):
            odds = _log_odds(np.maximum(zeros - (bit == 0), 0), np.maximum(ones - (bit == 1), 0))
            known, step, _ = _predict(odds, place, weights, corrections)
            mixed = np.clip(np.einsum("kn,nk->n", odds, weights[known, place]), -11.9, 11.9)
            error = bit - 1 / (1 + np.exp(-mixed))
            slope = np.zeros_like(weights[:, place])
            np.add.at(slope, known, (error * odds).T)
            squares[:, place] += slope**2
            weights[:, place] += rate * slope / np.sqrt(squares[:, place])
            np.add.at(corrections[:, place], (known, step), 0.02 * (bit - corrections[known, place, step]))
            np.clip(corrections, 1e-6, 1 - 1e-6, out=corrections)
    return weights, corrections


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, and the end mark, occurs in a column `text`: word (binary) and n."""
    def count(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                counted: dict[bytes, int] = {}
                for text in part.column("text"):
                    for word in tokens(text.as_py()):
                        counted[word] = counted.get(word, 0) + 1
                yield pa.record_batch([pa.array(counted.keys(), pa.binary()), pa.array(counted.values(), pa.int64())],
                                      names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sequences(texts: DataFrame) -> DataFrame:
    """Each word of columns `text_hash` and `text` and each end mark, with hashes of what stands before it:
    the word before, the pair of words before, and that pair with the word itself as `triple`."""
    def find(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                words = Words(*text_bytes(part.column("text")), SPACE_SEPARATED, lower=True)
                ends = words.bounds[1:]
                word = np.insert(words.hashes, ends, _END_HASH)
                owner = np.insert(words.owners, ends, np.arange(len(part)))
                first = np.ones(len(word), bool)
                first[1:] = owner[1:] != owner[:-1]
                before = np.where(first, _START_HASH, np.roll(word, 1))
                pair = mix(mix(np.where(first, _START_HASH, np.roll(before, 1))) + before)
                yield pa.record_batch([part.column("text_hash").take(pa.array(owner)),
                                       *(pa.array(x.view(np.int64)) for x in (mix(pair + word), pair, before, word))],
                                      names=["text_hash", *_TRIPLE])

    return texts.select("text_hash", "text").mapInArrow(find, "text_hash long, triple long, pair long, before long, word long")


def _letters(counts: DataFrame) -> DataFrame:
    """How often each byte followed each predictor's context: context, follower and n."""
    def count(batches):
        for batch in batches:
            words, times = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for at in range(0, len(words), 10_000):
                data = _Bytes(words[at:at + 10_000])
                weight = times[at:at + 10_000][data.word]
                for contexts in data.contexts:
                    order = np.lexsort((data.data, contexts))
                    new = changes(contexts[order], data.data[order])
                    yield pa.record_batch([pa.array(contexts[order][new].view(np.int64)), pa.array(data.data[order][new].astype(np.int32)),
                                           pa.array(np.add.reduceat(weight[order], new))], names=["context", "follower", "n"])

    return counts.mapInArrow(count, "context long, follower int, n long").groupBy("context", "follower").agg(F.sum("n").alias("n"))


def _by_block(words: DataFrame, letters: DataFrame, use, schema: str) -> DataFrame:
    """Call use(words, their counts as _Counts) for blocks of different words: each gets just the contexts it has."""
    blocks = words.count() // BLOCK_WORDS + 1
    words = words.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)))

    def ask(batches):
        for batch in batches:
            block = batch.column("block").to_numpy()
            data = _Bytes(batch.column("word").to_pylist())
            for contexts in data.contexts:
                order = np.lexsort((contexts, block[data.word]))
                new = order[changes(block[data.word][order], contexts[order])]
                yield pa.record_batch([pa.array(block[data.word][new]), pa.array(contexts[new].view(np.int64))], names=["block", "context"])

    found = words.select("word", "block").mapInArrow(ask, "block long, context long").distinct().join(letters, "context")

    def call(own: pa.Table, seen: pa.Table) -> pa.Table:
        return use(own, _Counts(seen.column("context").to_numpy().view(np.uint64), seen.column("follower").to_numpy().astype(np.int64),
                                seen.column("n").to_numpy()))

    return words.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(call, schema)


def _rated(words: DataFrame, model: Model) -> DataFrame:
    """Words by hash, with how often they were seen, their bytes and the log10 chance of their spelling."""
    weights, corrections = model.weights, model.corrections

    def rate(own, counts):
        spelled = own.column("word").to_pylist()
        found = Words(*text_bytes(pa.array(spelled, pa.binary()).cast(pa.string())), SPACE_SEPARATED, lower=True)
        hashes = np.full(len(spelled), _END_HASH)
        hashes[found.owners] = found.hashes
        return pa.table({"word": hashes.view(np.int64), "seen": own.column("n"), "size": pa.array([len(w) + (w != END) for w in spelled], pa.int64()),
                         "chance": _log10(spelled, counts, weights, corrections)})

    return _by_block(words.select("word", "n"), model.letters, rate, "word long, seen long, size long, chance double")


def learn(texts: DataFrame, counts: DataFrame, seed: int = 3) -> Model:
    """Learn from a column `text` and its word counts.

    Mixing weights and corrections are learned on each block of different words, and averaged.
    """
    letters = saved(_letters(counts), "letters")

    def fit(own, seen):
        words = sorted(own.column("word").to_pylist())
        values = np.concatenate([x.ravel() for x in _learn_mixing(seen, words, seed)])
        return pa.table({"place": np.arange(len(values)), "value": values, "words": np.full(len(values), len(words))})

    learned = _by_block(counts.select("word"), letters, fit, "place long, value double, words long").groupBy("place").agg(
        (F.sum(F.col("value") * F.col("words")) / F.sum("words")).alias("value")).orderBy("place").collect()
    weights, corrections = _untrained()
    if learned:
        values = np.array([row["value"] for row in learned])
        weights, corrections = values[:weights.size].reshape(weights.shape), values[weights.size:].reshape(corrections.shape)
    triples = _sequences(texts.select("text", F.lit(0).cast("long").alias("text_hash"))).groupBy(*_TRIPLE).agg(F.count("*").alias("n"))
    return Model(weights, corrections, letters, saved(triples, "triples"))


def _discounted(lower: Column, n: Column, total: Column, kinds: Column, discount: float) -> Column:
    """log10 of a word's chance after a context: its share of what followed there, each kind of follower
    reduced by the discount, which is dealt out by `lower`, the log10 chance in the shorter context."""
    rest = F.lit(discount) * kinds / total
    return (F.when(total.isNull(), lower).when(n == 0, F.log10(rest) + lower)
            .otherwise(F.log10((n - discount) / total + rest * F.pow(F.lit(10.0), lower))))


def _discount(counts: DataFrame) -> float:
    """How much more often followers were seen than to be expected, by those seen once and twice."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5


def _followers(counts: DataFrame, context: str) -> DataFrame:
    return counts.filter("n > 0").groupBy(context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))


def score(docs: DataFrame, model: Model, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    score is the model's log10 probability of the text in its own word order. base_score is that
    of a unigram model with one added to each count and to the number of different tokens. A null
    text is empty: just the end mark. Rows with the same id are scored by their own texts.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"),
                       F.col(text_column).alias("text"))
    asked = saved(word_counts(rows.select("text")).select("word").join(counts, "word", "left").fillna(0, ["n"]), "asked")
    words = saved(_rated(asked, model), "words")
    found = _sequences(rows)
    triples = saved(model.triples.unionByName(found.select(*_TRIPLE).distinct().withColumn("n", F.lit(0).cast("long")))
                    .groupBy(*_TRIPLE).agg(F.sum("n").alias("n")), "triples")
    pairs = saved(triples.groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs")
    after_one = pairs.join(words, "word").join(_followers(pairs, "before"), "before", "left").select(
        "before", "word", "seen", "size", _discounted(F.col("chance"), F.col("n"), F.col("total"), F.col("kinds"), _discount(pairs)).alias("chance"))
    after_two = triples.join(after_one, ["before", "word"]).join(_followers(triples, "pair"), "pair", "left").select(
        "triple", "seen", "size", _discounted(F.col("chance"), F.col("n"), F.col("total"), F.col("kinds"), _discount(triples)).alias("chance"))
    sums = found.select("text_hash", "triple").join(after_two, "triple").groupBy("text_hash").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("seen") > 0).alias("n_known"), F.sum(F.log10(F.col("seen") + 1.0)).alias("base"),
        F.sum("chance").alias("score"), F.sum("size").alias("bytes"))
    copies = rows.groupBy("text_hash").agg(F.count("*").alias("copies"))  # each copy of a text has added to its sums
    each = sums.join(copies, "text_hash").select("text_hash", *[(F.col(c) / F.col("copies")).alias(c) for c in sums.columns[1:]])
    return rows.drop("text").join(each, "text_hash").select(
        "id", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))
