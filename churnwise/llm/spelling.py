"""Group spelling variants: words that differ from a much more frequent one by a single letter.

Letters are dealt into groups, and a word is arranged in a trie by how many letters of each group it has,
one group after another. One inserted letter is a surplus of one in some group; a replaced one is a surplus
in one group and a deficit in another, or neither. So a depth-first search that may spend one of each finds
every word that can be near, and these are compared letter by letter. Of two near words, only the shorter
searches; of equally long ones, the one with its surplus first.

The trie's upper levels decide which task holds a subtree. They reach down as far as it takes for
subtrees to stay small, and each word is sent to all subtrees that its search enters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 12
_BITS = 5  # for a group's letter count; higher counts are taken as 31, which loses no near word
#: Words in the largest subtree that a task gets, unless all of them have equal letter counts.
SUBTREE_WORDS = 20_000
#: Letters compared as arrays; longer words are compared one pair at a time.
_WIDTH = 32


def words_of(docs: DataFrame, text_column: str = "text", min_letters: int = 7) -> DataFrame:
    """Each occurrence of a word with so many letters or more, as `word`, beside the other columns.

    Words are runs of ASCII and Latin-1 letters; A-Z become lower case, others stay. A null text has none.
    """
    upper = "".join(map(chr, range(65, 91)))
    found = F.regexp_extract_all(F.translate(text_column, upper, upper.lower()), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text_column, "word")], F.explode(found).alias("word"))


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' letters, one byte each, and each word's length."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.array([len(t) for t in texts], np.int64)


def _letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each letter, so that all groups are about equally frequent."""
    found = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()  # 256 rows at most
    sums, group = np.zeros(GROUPS), np.zeros(256, np.int64)
    for row in sorted(found, key=lambda r: (-r["count"], r["letter"])):
        if row["letter"]:
            group[ord(row["letter"])] = sums.argmin()
            sums[sums.argmin()] += row["count"]
    return group


def _paths(words: pa.Array, group: np.ndarray) -> np.ndarray:
    """Each word's letter counts, the first group's in the highest bits."""
    letters, sizes = _spelled(words)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * GROUPS + group[letters], minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    shifts = _BITS * np.arange(GROUPS - 1, -1, -1)
    return (np.minimum(counts, 31) << shifts).sum(1)


class _Search:
    """Paths that searches have taken so far; each may still have its surplus and its deficit to spend."""

    def __init__(self, paths: np.ndarray):
        self.owner, self.paths, self.at = np.arange(len(paths)), paths, np.zeros(len(paths), np.int64)
        self.spent = np.zeros(len(paths), np.int8)  # 1: the surplus, 2: the deficit too

    def descend(self, level: int, known: np.ndarray | None = None) -> None:
        """Go down one level, to nodes that exist if `known` lists that level's nodes in order."""
        shift = _BITS * (GROUPS - 1 - level)
        own = self.paths[self.owner] >> shift & 31
        steps = [(np.ones(len(own), bool), 0, 0), ((self.spent == 0) & (own < 31), 1, 1), ((self.spent == 1) & (own > 0), -1, 1)]
        taken = [(self.owner[may], (self.at[may] << _BITS) + own[may] + more, self.spent[may] + cost) for may, more, cost in steps]
        self.owner, self.at, self.spent = (np.concatenate(x) for x in zip(*taken, strict=True))
        if known is not None:
            there = known[np.minimum(np.searchsorted(known, self.at), len(known) - 1)] == self.at
            self.owner, self.at, self.spent = self.owner[there], self.at[there], self.spent[there].astype(np.int8)


def _one_letter_apart(a: str, b: str) -> bool:
    """True if b is a with one letter replaced or inserted."""
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return len(b) - len(a) in (0, 1) and a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def _near(words: list[str], rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of word numbers: whether word b is word a with one letter replaced or inserted."""
    longer = sizes[b] - sizes[a]
    out = np.zeros(len(a), bool)
    short = np.maximum(sizes[a], sizes[b]) <= _WIDTH
    same = np.flatnonzero(short & (longer == 0))
    out[same] = (rows[a[same]] != rows[b[same]]).sum(1) == 1
    more = np.flatnonzero(short & (longer == 1))
    x, y = rows[a[more]], rows[b[more]]
    begins = np.argmin(np.concatenate([x == y, np.zeros((len(more), 1), bool)], axis=1), axis=1)
    ends = np.argmin(np.concatenate([x[:, ::-1][:, 1:] == y[:, ::-1][:, :-1], np.zeros((len(more), 1), bool)], axis=1), axis=1)
    out[more] = begins + ends >= _WIDTH - 1
    for k in np.flatnonzero(~short & ((longer == 0) | (longer == 1))):
        out[k] = _one_letter_apart(words[a[k]], words[b[k]])
    return out


def _within(depth: int):
    """Find the near words of one subtree: both words of each pair with the other and its count."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        asks, path = rows.column("asks").to_numpy(), rows.column("path").to_numpy()
        members = np.flatnonzero(~asks)
        members = members[np.argsort(path[members], kind="stable")]
        leaves, asking, found = path[members], np.flatnonzero(asks), []
        if not len(members) or not len(asking):
            return schema.empty_table()
        region = rows.column("region")[0].as_py()
        words = rows.column("word").to_pylist()
        letters, sizes = _spelled(rows.column("word"))
        table = np.zeros((len(words), _WIDTH), np.uint8)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = place < _WIDTH
        table[np.repeat(np.arange(len(words)), sizes)[inside], place[inside]] = letters[inside]
        nodes = [np.unique(leaves >> (_BITS * (GROUPS - 1 - level))) for level in range(GROUPS)]
        for at in range(0, len(asking), 4096):
            own = asking[at:at + 4096]
            search = _Search(path[own])
            for level in range(GROUPS):
                search.descend(level, nodes[level] if level >= depth else np.array([region >> (_BITS * (depth - 1 - level))]))
            first, last = np.searchsorted(leaves, search.at), np.searchsorted(leaves, search.at, "right")
            hits = last - first
            a = np.repeat(own[search.owner], hits)
            b = members[np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
            for part in range(0, len(a), 1 << 18):
                x, y = a[part:part + (1 << 18)], b[part:part + (1 << 18)]
                good = _near(words, table, sizes, x, y)
                found += [(i, j) for i, j in zip(x[good].tolist(), y[good].tolist())
                          if path[i] != path[j] or sizes[i] != sizes[j] or words[i] < words[j]]  # equal counts: both ask
        if not found:
            return schema.empty_table()
        a, b = np.array(found).T
        word, n = rows.column("word"), rows.column("n")
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table([word.take(one), word.take(other), n.take(other)], schema=schema)

    return search


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one inserted, deleted or replaced letter apart, both ways round.

    words: distinct `word` of the letters in LETTERS, and `n`. Returns word, near and near_n.
    """
    group = _letter_groups(words)

    def arrange(batches):
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(_paths(batch.column("word"), group))], names=["word", "n", "path"])

    arranged = saved(words.select("word", "n").mapInArrow(arrange, "word string, n long, path long"), "paths")
    depth, largest = 2, SUBTREE_WORDS + 1
    while largest > SUBTREE_WORDS and depth < GROUPS:
        depth += 1
        region = F.shiftright("path", _BITS * (GROUPS - depth))
        largest = arranged.groupBy(region).count().agg(F.max("count")).first()[0] or 0

    def ask(batches):
        for batch in batches:
            for at in range(0, len(batch), 1 << 15):
                part = batch.slice(at, 1 << 15)
                search = _Search(part.column("path").to_numpy())
                for level in range(depth):
                    search.descend(level)
                yield pa.record_batch([pa.array(search.at), *part.take(pa.array(search.owner)).columns, pa.array(np.ones(len(search.at), bool))],
                                      names=["region", "word", "n", "path", "asks"])

    schema = "region long, word string, n long, path long, asks boolean"
    members = arranged.select(region.alias("region"), "word", "n", "path", F.lit(False).alias("asks"))
    return members.union(arranged.mapInArrow(ask, schema)).groupBy("region").applyInArrow(_within(depth), "word string, near string, near_n long")


def spelling_forms(occurrences: DataFrame, word_column: str = "word", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual form of each word that occurs at least min_count times and has min_letters letters.

    It is the most frequent of the words one letter apart, if that occurs at least `times` times as often;
    of equally frequent ones, the first in code-point order. Rows that are null or hold anything but LETTERS are left out.

    Returns word, form (or null), root (where following forms ends, or the word itself), n, n_near (how many
    words are one letter apart) and form_n.
    """
    words = saved(occurrences.select(F.col(word_column).alias("word")).filter(
        F.col("word").rlike(f"^[{LETTERS}]{{{min_letters},}}$")).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots, open_ends = forms.filter("form is not null").select("word", F.col("form").alias("root")), 1
    while open_ends:  # each round doubles the steps taken; a form is several times as frequent, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                 F.col("beyond").isNotNull().alias("moved")), "roots")
        open_ends = roots.filter("moved").count()
        roots = roots.drop("moved")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
