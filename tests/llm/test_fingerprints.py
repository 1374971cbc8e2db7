"""Document fingerprints and the search within a radius, against comparisons of all pairs."""

import random

from churnwise.llm import fingerprints


def _differ(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_similar_texts_have_similar_fingerprints(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [[word() for _ in range(200)] for _ in range(20)]
    made = [(k, " ".join(t), " ".join(t[:190] + [word() for _ in range(10)]), "clash") for k, t in enumerate(texts)]
    made += [(50, " ".join(texts[0]).upper().replace(" ", "\n"), None, None), (51, None, "", None), (52, "one", "one two", None), (53, "x " * 90_000, "x", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, other string, a string")
    got = {r.doc_id: r for r in fingerprints.with_fingerprints(table, {"text": "a", "other": "b"}).select(
        "*", fingerprints.likeness("a", "b").alias("alike")).collect()}
    assert len(got) == len(made) and all(len(r.a) == 64 for r in got.values())
    assert got[50].a == got[0].a and got[51].a == got[51].b == "0" * 64 and got[52].a != "0" * 64
    for k in range(20):
        assert got[k].alike == 1 - _differ(got[k].a, got[k].b) / 256
        assert got[k].alike > 0.8 > 0.7 > 1 - _differ(got[k].a, got[(k + 1) % 20].a) / 256


def test_search_finds_everything_within_the_radius(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(256) for _ in range(6)] + [0]
    def near(x):
        for bit in rng.sample(range(256), rng.randint(0, 14)):
            x ^= 1 << bit
        return f"{x:064x}"
    codes = [near(rng.choice(centres)) for _ in range(300)]
    table = spark.createDataFrame([(c, "clash") for c in codes] + [(None, ""), (codes[0], "")], "fingerprint string, block string")
    for radius in (0, 3, 7, 12):
        want = {(a, b, _differ(a, b)) for a in codes[:40] for b in codes if _differ(a, b) <= radius}
        queries = spark.createDataFrame([(c,) for c in codes[:40]] * 2 + [(None,)], "fingerprint string")
        got = [tuple(r) for r in fingerprints.within_radius(queries, table, radius).collect()]
        assert len(got) == len(want) and set(got) == want
    assert fingerprints.within_radius(table.limit(0), table).count() == 0
