"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams, most frequent first. A
document gets the language whose profile its own list is least out of place with: each
n-gram counts by how far its two ranks lie apart, and as a full profile length where
the language lacks it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.words import changes, order_by, text_groups

UNDETERMINED = "und"
#: Letters in the longest n-gram; three characters of 21 bits fit one integer.
MAX_LETTERS = 3
_BITS = 21
#: Bytes of text whose n-grams are sorted at once.
PART_BYTES = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _ngrams(texts: list[str | None], owner_of=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each owner's words with their counts: owners, n-grams, counts,
    in the order of owner, most frequent first, n-gram. By default a text is an owner;
    owner_of[i] may name another for text i. Word ends are part of n-grams."""
    sizes = [len(t) + 1 if t else 1 for t in texts]
    codes = np.frombuffer("\0".join([*(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[codes]
    owner = np.repeat(np.arange(len(texts)) if owner_of is None else owner_of, sizes)
    keep = chars > 0
    keep[1:] |= keep[:-1]  # one gap after each word
    chars, owner = chars[keep], owner[keep]
    present = np.zeros(0x110000, bool)
    present[chars] = True
    present[0] = True
    letters = np.flatnonzero(present)
    number = np.zeros(0x110000, np.int64)
    number[letters] = np.arange(len(letters))
    chars = number[chars]
    base, found = len(letters), []
    for n in range(1, MAX_LETTERS + 1):
        size = len(chars) - n + 1
        if size <= 0:
            break
        code = chars[:size]
        for k in range(1, n):
            code = code * base + chars[k:size + k]
        within = chars[:size] > 0  # starts at a letter; a gap may only be last
        for k in range(1, n - 1):
            within = within & (chars[k:size + k] > 0)
        found.append((owner[:size][within], code[within] + base**n))
    owners, codes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (owner, chars)
    width = 2 * base**MAX_LETTERS
    if len(codes) and (owners.max() + 1) * width <= 4 * len(codes):  # few owners: a table of counts is short
        counts = np.bincount(owners * width + codes)
        new = np.flatnonzero(counts)
        owners, codes, counts = new // width, new % width, counts[new]
    else:
        order = order_by(owners, codes)
        owners, codes = owners[order], codes[order]
        new = changes(owners, codes)
        counts = np.diff(np.append(new, len(codes)))
        owners, codes = owners[new], codes[new]
    order = order_by(owners, counts.max() - counts, codes) if len(new) else new
    return owners[order], _spelled(codes[order], letters), counts[order]


def _spelled(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """N-grams numbered by the letters of one batch, as integers that hold for any batch."""
    base, out = len(letters), np.zeros(len(codes), np.int64)
    for n in range(1, MAX_LETTERS + 1):
        of_size = (codes >= base**n) & (codes < 2 * base**n)
        rest = codes[of_size] - base**n
        for k in range(n):
            out[of_size] |= letters[rest // base**k % base] << (_BITS * k)
    return out


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                   profile_size: int = 400) -> dict[str, np.ndarray]:
    """Each language's `profile_size` most frequent n-grams over all its documents.

    Rows without a language or text are left out. Tasks count the n-grams of what they
    read, so that only distinct ones are shuffled.
    """
    def count(batches):
        for batch in batches:
            for part in text_groups(batch, "text", PART_BYTES):
                languages = part.column("lang").dictionary_encode()
                owners, grams, counts = _ngrams(part.column("text").to_pylist(), languages.indices.to_numpy())
                yield pa.record_batch([languages.dictionary.take(pa.array(owners)), pa.array(grams),
                                       pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    rows = docs.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    counts = (rows.filter("lang is not null and text is not null").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in ranked.filter(F.col("rank") <= profile_size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text",
             profile_size: int = 400) -> DataFrame:
    """Add lang_pred and score to documents, replacing columns of these names.

    lang_pred is `und` with score 0 for texts that are null or have no letter, or if no
    profile was learned. Otherwise score says how close the nearest profile is: 1 if it
    agrees in every rank, 0 if it has none of the text's n-grams. Ties go to the first
    language in the alphabet.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, name in zip(ranks, names, strict=True):
        row[np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def predict(batches):
        for batch in batches:
            for part in text_groups(batch, text_column, PART_BYTES):
                languages, scores = np.full(len(part), -1), np.zeros(len(part))
                owners, grams, _ = _ngrams(part.column(text_column).to_pylist())
                if len(grams) and names:
                    first = changes(owners)
                    place = np.arange(len(grams)) - np.repeat(first, np.diff(np.append(first, len(grams))))
                    top = place < profile_size
                    owners, grams, place = owners[top], grams[top], place[top]
                    at = np.searchsorted(known, grams)
                    at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
                    there = ranks[:, at]
                    away = np.where(there < 0, profile_size, np.abs(there - place))
                    first = changes(owners)
                    total = np.add.reduceat(away, first, axis=1)
                    best, rows = total.argmin(0), owners[first]
                    languages[rows] = best
                    most = profile_size * np.diff(np.append(first, len(owners)))
                    scores[rows] = 1 - total[best, np.arange(len(rows))] / most
                found = [names[k] if k >= 0 else UNDETERMINED for k in languages]
                yield pa.record_batch([*part.columns, pa.array(found, pa.string()), pa.array(scores)],
                                      names=[*part.schema.names, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*kept).mapInArrow(predict, schema)


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo `divisor`: a fold that doesn't depend on the rows around it."""
    return F.crc32(F.col(id_column).cast("string")) % divisor
