"""Spelling variants against a comparison of all words; the words are made up for the test."""

import random
from collections import Counter

from churnwise.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def _words(rng, letters="abcdeéß"):
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 10))) for _ in range(60)] + ["a" * 40, "ab" * 20, "a" * 33 + "b"]
    found = Counter({"abcabcab": 2, "abcabcaa": 30, "abcabdaa": 400})
    for k, word in enumerate(base):
        found[word] += rng.choice([1, 5, 80, 900])
        for _ in range(8):
            at, how = rng.randrange(len(word)), rng.randrange(3)
            found[word[:at] + rng.choice(letters) * (how > 0) + word[at + (how < 2):]] += rng.choice([1, 2, 3, 40])
    return found


def _expected(counts):
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if _near(w, v)] for w in kept}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 10 * kept[w] else None
    out = []
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, kept[w], len(near[w]), kept.get(forms[w])))
    return sorted(out)


def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch):
    counts = _words(random.Random(5))
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x"), ("not one", "x"), ("абвгдежз", "x")] * 2
    table = spark.createDataFrame(rows, "word string, near string").repartition(3)
    want = _expected(counts)
    assert any(r[2] not in (r[0], r[1]) for r in want)  # some forms have a form themselves
    assert sorted(tuple(r) for r in spelling.spelling_forms(table).collect()) == want
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 20)  # many subtrees
    assert sorted(tuple(r) for r in spelling.spelling_forms(table).collect()) == want


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Überlang ÀBCDEFG short x-abcdefgh1abcdefg", 3), (2, None, 3), (3, "", 3)], "doc_id long, text string, word int")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, "Überlang"), (1, "Àbcdefg"), (1, "abcdefgh"), (1, "abcdefg")]
    assert spelling.spelling_forms(spelling.words_of(docs.limit(0))).count() == 0
