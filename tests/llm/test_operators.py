"""Corpus operators against plain versions on small made-up rows, odd ones included."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import captures, decontamination, language, mixing, nearest, neardup, packing, quality, repeats, sharding
from churnwise.llm.storage import shared_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, component_id int"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, found = text(60), []
    for _ in range(60):
        found.append(text(rng.randint(1, 120)))
    for k in range(15):
        words = found[k].split()
        words[len(words) // 2] = "Changed"
        found += [found[k], " ".join(words), f"{text(20)}\n{passage}\t{text(9)}"]
    found += ["", None, " \n ", "one", "ONE", "!!! 123", "x" * 5000, "a " * 3000]
    made = [(7 * k % 1009, t, ["xx", "yy", None][k % 3], "clash", k) for k, t in enumerate(found)]
    return made + [made[3], (made[5][0], "another text under the same id", None, None, 0), (None, passage, None, None, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_removes_passages_that_an_earlier_document_has(spark, docs, rows):
    late = lambda i: 1 << 62 if i is None else i
    first = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            first[key] = min(late(i), first.get(key, 1 << 63))
    want = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < late(i) for j in range(k, k + 13)}
        want.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = repeats.remove_repeats(docs, keep_layout=False)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got.collect()) == sorted(want)
    kept = {(r.doc_id, r.text) for r in repeats.remove_repeats(docs).filter("n_removed = 0").collect()}
    assert kept <= {(i, t) for i, t, *_ in rows}


def test_near_duplicate_groups_are_complete(docs, rows):
    sets = []
    for i, text, *_ in rows:
        words = WORD.findall(_lower(text))
        sets.append((i, {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()))
    group = list(range(len(sets)))
    for _ in sets:  # the smallest label spreads along links until nothing changes
        before = list(group)
        for a, (i, x) in enumerate(sets):
            for b, (j, y) in enumerate(sets[:a]):
                if x and y and i is not None and j is not None and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    least = {}
    for g, (i, _) in zip(group, sets):
        least[g] = i if i is None else min(i, least.get(g, i))
    want = sorted((str(i), len(s), str(least[g])) for g, (i, s) in zip(group, sets))
    got = neardup.near_duplicates(docs, shingle=3, percent=85).collect()
    assert sorted((str(r.id), r.n_shingles, str(r.component_id)) for r in got) == want


def test_many_variants_of_one_text_are_grouped_completely(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, sets, made = [word() for _ in range(120)], [], []
    for k in range(700):  # near the border: some are linked only to a few others
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 6)):
            words[at] = word()
        made.append((k, " ".join(words)))
        sets.append({tuple(words[j:j + 3]) for j in range(118)})
    group = list(range(700))
    def top(k):
        while group[k] != k:
            k = group[k]
        return k
    for a in range(700):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    want = [top(k) for k in range(700)]
    assert 2 < len(set(want)) < 600
    got = neardup.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(4), shingle=3, percent=85)
    assert [r.component_id for r in got.orderBy("id").collect()] == want


def test_neighbours_are_paired_across_batches_but_not_across_regions():
    place = [1] * 7 + [2] * 3 + [3]
    batches = [pa.record_batch([pa.array(x, pa.int64()) for x in (place[a:b], range(a, b), range(10 + a, 10 + b))], names=["place", "id", "n"])
               for a, b in ((0, 1), (1, 1), (1, 6), (6, 11))]
    got = [(r["a"], r["b"], r["n"], r["m"]) for batch in neardup._neighbours(batches) for r in batch.to_pylist()]
    assert sorted(got) == [(a, b, 10 + a, 10 + b) for a in range(11) for b in range(max(0, a - neardup.NEIGHBOURS), a) if place[a] == place[b]]


def test_contamination_counts_every_shared_word(spark, docs, rows):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    source = [t for _, t, *_ in rows if t and len(t.split()) > 40]
    items = [(1, " ".join(source[0].split()[5:30])), (2, source[1]), (3, "one"), (4, None), (5, ""), (6, " ".join(source[2].split()[3:9])), (None, source[0])]
    windows = {}
    for i, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k:k + 10]), set()).add(i)
    want = []
    for i, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        want.append((str(i), len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), span=10).collect()
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)


def test_packing_is_gapless_and_cuts_only_long_documents(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [*[t or "" for _, t, *_ in rows], "a  b \n c", " <|endoftext|> it's", " x y"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert packing.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")) == np.array(ids, "<u4").tobytes()
    got = packing.pack(docs, capacity=64).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in got)
    assert total == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert len(sequences) <= 1.02 * total / 64 + 2
    assert all(r.length == 64 for r in got if r.piece > 0)
    want = []
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(str(i), k, a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.ids_crc32) for r in got) == sorted(want)


def test_packing_plan_uses_every_piece_once():
    counts = Counter(random.Random(1).choices(range(1, 101), k=5000))
    plan = packing.plan_sequences(dict(counts), 100)
    used = Counter()
    for inside, times in plan:
        assert sum(inside) <= 100
        for length in inside:
            used[length] += times
    assert used == counts


def test_shards_are_even_and_slots_gapless(docs, rows):
    got = sharding.assign_shards(docs, shards=4, ranges=16, sample=64).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example.org/x?q=1", "body"), (1, "https://b.example.org:80/", "body"), (2, None, None),
             (5, "bad [url", ""), (5, "bad [url", ""), (9, "http://a.example.org/x?q=1", "other é"), (None, "http://c/\n", "other é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_path(spark, "test")
    index = captures.build_index(captures.write_archives(table, folder), folder, block_lines=2)
    got = captures.read_records(folder, captures.find_captures(index, table, id_column="page_id")).collect()
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(x for x in (i, first.get(html or "")) if x is not None)
    want = [(str(i), len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
             "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""]) for i, _, h in pages]
    assert sorted(map(str, ((str(r.page_id), *r[1:]) for r in got))) == sorted(map(str, want))
    by_url = captures.find_captures(index, spark.createDataFrame([("http://A.example.org/x?q=1",)], "url string"))
    assert by_url.count() == 2


def test_nearest_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16))
    table = [(k, v.tolist()) for k, v in enumerate(data)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.search(frame, frame.filter("vec_id % 50 = 0"), nearest=10, block_rows=400).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    hits = 0
    for query, found in got.items():
        score = data @ data[query]
        score[query] = -np.inf
        hits += len({i for _, i, _ in found} & set(np.argsort(-score)[:10].tolist()))
        assert [n for n, _, _ in sorted(found)] == list(range(1, 11))
        assert all(abs(s - score[i]) < 1e-9 for _, i, s in found)
    assert len(got) == 30 and hits >= 0.9 * 300


def test_languages_quality_and_likelihood_on_held_out_texts(spark):
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
    made = [(k, " ".join(word("abcde" if k % 2 else "defgh") for _ in range(60)) + (" $$ ##" * 20 if k % 3 == 0 else ""),
             "xx" if k % 2 else "yy", int(k % 3 != 0)) for k in range(300)]
    table = spark.createDataFrame(made + [(900, None, "xx", None), (901, "12 !", None, None)], "doc_id long, text string, lang string, quality int")
    train, test = table.filter("doc_id < 200"), table.filter("doc_id >= 200")
    found = language.identify(test, language.learn_profiles(train)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    scores = quality.score(test, quality.fit(train, train)).filter("quality is not null").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scores) >= 0.95 * len(scores)
    texts = train.select("text")
    counts = mixing.word_counts(texts)
    rated = mixing.score(test, mixing.learn(texts, counts), counts).filter("id < 900").agg(F.avg("bits_per_byte")).first()[0]
    assert rated < 3.5  # letters alone take about 8 bits each


def test_quality_learns_from_a_bounded_number_of_labelled_documents(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "clash") for k in range(300)] + [(1, "a second text", ""), (2, None, ""), (None, "x", "")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 600, 2)] + [(1, 1), (1, 0), (3, None), (None, 1)], "doc_id long, quality int")
    every = quality.training_texts(docs, labels, max_rows=1000, seed=1).collect()
    want = {(f"text {k}", 0) for k in range(4, 300, 2)} | {("text 0", 0), ("a second text", 1), ("", 0)}
    assert len(every) == len(want) and {tuple(r) for r in every} == want
    some = quality.training_texts(docs, labels, max_rows=40, seed=1).collect()
    assert len(some) == 40 and {tuple(r) for r in some} < want


def test_texts_without_words_get_the_quality_score_of_the_bias(spark):
    model = quality.Classifier(np.zeros(quality.BUCKETS), 0.7)
    found = quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert [r.score for r in found] == [pytest.approx(1 / (1 + np.exp(-0.7)))] * 2


def test_likelihood_depends_on_word_order(spark):
    rng = random.Random(6)
    follows = {w: rng.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}
    def text(n):
        words = [rng.choice("abcdefghijklmnop")]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return words
    texts = spark.createDataFrame([(" ".join(text(50)),) for _ in range(60)], "text string")
    fluent = [text(50) for _ in range(10)]
    made = [(k, " ".join(w)) for k, w in enumerate(fluent)] + [(100 + k, " ".join(rng.sample(w, 50))) for k, w in enumerate(fluent)]
    counts = mixing.word_counts(texts)
    found = {r.id: r for r in mixing.score(spark.createDataFrame(made + made[:1], "doc_id long, text string"), mixing.learn(texts, counts), counts).collect()}
    assert len(found) == 20 and all(r.n_tokens == r.n_known == 51 for r in found.values())
    assert all(found[k].score > found[100 + k].score + 10 for k in range(10))


def test_letter_counts_of_many_words_are_exact(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))).encode() for _ in range(40_000)})
    table = mixing._letters(spark.createDataFrame([(w, 1) for w in words], "word binary, n long")).toArrow()
    counts = mixing._Counts(table.column("context").to_numpy().view(np.uint64), table.column("follower").to_numpy().astype(np.int64), table.column("n").to_numpy())
    begins = Counter(w[:k] for w in words for k in range(len(w) + 1))
    zeros, ones, _ = next(counts.bits(mixing._Bytes(words)))
    assert (zeros + ones)[-1].tolist() == [begins[w[:k]] for w in words for k in range(len(w) + 1)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert neardup.near_duplicates(none).count() == 0
    assert packing.pack(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert language.identify(none, language.learn_profiles(none)).count() == 0
    assert quality.score(none, quality.fit(none, none, label_column="component_id")).count() == 0
    counts = mixing.word_counts(none)
    assert mixing.score(none, mixing.learn(none.select("text"), counts), counts).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.search(vectors, vectors).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, items).filter("n_hit > 0").count() == 0
