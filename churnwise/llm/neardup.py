"""Near-duplicate groups of documents by word shingles, with an LSH forest.

A document is its set of distinct word n-grams; equal sets are handled once. Each tree of
the forest has its own sequence of min-hashes, and sets are compared where they share a
prefix of it. How long that prefix must be depends on the region: where few sets share
`DEPTHS[0]` values, all of them are compared; where many do, every set is compared with the
region's most central one, and the region is split by the following values. There every set is
also compared with its neighbours in the order of the tree's values, which share the longest
prefixes with it. That connects nearly all sets of a large group of near copies, with a number of
comparisons that grows with the number of sets. The few sets left outside of it are then
compared with their whole region.

Links are confirmed on full sets. First every set is held against central ones; pairs that
are already connected after that need no further comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.llm.storage import saved
from churnwise.llm.words import SPACE_SEPARATED, Words, mix, runs, text_bytes, text_groups

TREES = 16
#: Numbers of leading values by which regions are formed, one after another.
DEPTHS = (4, 6, 8)
#: A region with so many sets is small: all are compared with each other.
SMALL_REGION = 16
#: In larger regions, each set is compared with so many before it in each tree's order.
NEIGHBOURS = 4
#: Sets of a large region that are compared with as many others in one task.
PART_SETS = 500
_KEYS = mix(np.arange(1, TREES * DEPTHS[-1] + 1, dtype=np.uint64))


def _shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin and the last's end."""
    words = Words(*text_bytes(column), SPACE_SEPARATED, lower=True)
    hashes = words.hashes
    grams, found = runs(hashes, size), [np.zeros(0, np.uint64)]
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found.append(np.unique(grams[a:b - size + 1]))
        else:  # fewer words are one shingle
            found.append(runs(hashes[a:b], b - a) if b > a else found[0])
    return np.concatenate(found), np.cumsum([len(x) for x in found])


def _names(sets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set that doesn't depend on the order of its members."""
    total = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets ^ _KEYS[0]), out=total[1:])
    return mix(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _signatures(size: int):
    """Per text: the set's name, its size and each tree's values."""
    def sign(batches):
        for batch in batches:
            for part in text_groups(batch, "text", 1 << 19):
                sets, edges = _shingle_sets(part.column("text"), size)
                counts = np.diff(edges)
                full = np.flatnonzero(counts)
                values = np.zeros((len(part), len(_KEYS)), ">u2")
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k, key in enumerate(_KEYS if len(full) else ()):
                    shuffled = (short ^ np.uint32(key >> np.uint64(32))) * np.uint32(key & np.uint64(0xFFFFFFFF) | np.uint64(1))
                    least = np.minimum.reduceat(shuffled, edges[:-1][full])
                    values[full, k] = (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
                yield pa.record_batch([part.column("id"), pa.array(_names(sets, edges)), pa.array(counts.astype(np.int64)),
                                       pa.array([row.tobytes() for row in values], pa.binary())],
                                      names=["id", "name", "n", "paths"])
    return sign


def _sets_of(size: int):
    """Per text with words: the set's name and its members."""
    def sets_of(batches):
        for batch in batches:
            for part in text_groups(batch, "text"):
                sets, edges = _shingle_sets(part.column("text"), size)
                yield pa.record_batch([pa.array(_names(sets, edges)), pa.array(
                    [sets[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())],
                    names=["name", "shingles"])
    return sets_of


def _similar(percent: int):
    """Keep pairs whose sets share at least `percent` hundredths of their union."""
    def similar(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, keep = batch.slice(at, 256), []
                for x, y in zip(part.column("ours"), part.column("theirs"), strict=True):
                    both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                    total = len(both)
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * shared >= percent * (total - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return similar


def _neighbours(batches):
    """Pair each row of a sorted table with those shortly before it in the same region."""
    before = None
    for batch in batches:
        now = [batch.column(name).to_numpy() for name in ("place", "id", "n")]
        held = 0 if before is None else len(before[0])
        place, ids, sizes = now if before is None else [np.concatenate(x) for x in zip(before, now, strict=True)]
        for k in range(1, min(NEIGHBOURS, len(place) - 1) + 1):
            later = np.arange(max(k, held), len(place))
            later = later[place[later] == place[later - k]]
            yield pa.record_batch([pa.array(x) for x in (ids[later], ids[later - k], sizes[later], sizes[later - k])],
                                  names=["a", "b", "n", "m"])
        before = [x[-NEIGHBOURS:] for x in (place, ids, sizes)]


def _candidates(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs (a, b) of sets: with central ones; all pairs of small regions and neighbours in others; and the sets of these others."""
    values = 2 * DEPTHS[-1]
    leaves = sets.select("id", "n", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths").select(
        "id", "n", "tree", F.expr(f"substring(paths, tree * {values} + 1, {values})").alias("path"))
    region = ["tree", "region"]

    def regions(rows: DataFrame, depth: int) -> DataFrame:
        return rows.withColumn("region", F.substring("path", 1, 2 * depth))

    top = regions(leaves, DEPTHS[0])
    shared = top.groupBy(region).agg(F.count("*").alias("members")).filter("members > 1")
    crowd = saved(top.join(shared, region).drop("region", "members"), "forest")
    # a set is central if many others follow the same paths to the end
    same_path = crowd.groupBy("tree", "path").agg(F.count("*").alias("together"))
    central = crowd.join(same_path, ["tree", "path"]).groupBy("id").agg(F.sum("together").alias("rank"))
    rest = saved(crowd.join(central, "id"), "forest")
    stars, pairs = None, None
    close = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent  # sets of other sizes can't be similar enough
    for depth in DEPTHS:
        rows = regions(rest, depth)
        middle = rows.groupBy(region).agg(F.count("*").alias("members"),
                                          F.max(F.struct("rank", "id", "n")).alias("middle"))
        joined = rows.join(middle.filter("members > 1"), region).withColumns(
            {"b": F.col("middle.id"), "m": F.col("middle.n")})
        star = joined.filter((F.col("id") != F.col("b")) & close).select(F.col("id").alias("a"), "b")
        small = joined.filter(F.col("members") <= SMALL_REGION).groupBy(region).agg(
            F.collect_list(F.struct("id", "n")).alias("all"))  # SMALL_REGION rows at most
        pair = small.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")).filter("x.id > y.id").select(
            F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n"), F.col("y.n").alias("m")).filter(close).select("a", "b")
        stars = star if stars is None else stars.union(star)
        pairs = pair if pairs is None else pairs.union(pair)
        rest = joined.filter(F.col("members") > SMALL_REGION).select(rest.columns)
        if depth == DEPTHS[0]:
            rest = saved(rest, "forest")
            crowded = regions(rest, depth).select(*region, "id", "n")
            order = ["tree", "path", "id"]
            beside = rest.repartitionByRange(*order).sortWithinPartitions(*order).select(
                F.xxhash64("tree", F.substring("path", 1, 2 * depth)).alias("place"), "id", "n").mapInArrow(
                _neighbours, "a long, b long, n long, m long")
            pairs = pairs.union(beside.filter(close).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    ordered = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return saved(ordered, "stars"), saved(pairs.distinct(), "pairs"), crowded


def _linked(percent: int):
    """Compare each set of one table with all of another, unless both are in one group already."""
    def linked(outside: pa.Table, inside: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(outside) and len(inside):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in inside.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            ids, groups = inside.column("id").to_numpy(), inside.column("group").to_numpy()
            for own, group, x in zip(*(outside.column(c) for c in ("id", "group", "shingles")), strict=True):
                x = np.frombuffer(x.as_buffer(), np.uint64)  # in order
                there = x[np.minimum(np.searchsorted(x, shingles), len(x) - 1)] == shingles
                shared = np.bincount(owner[there], minlength=len(sets))
                near = (100 * shared >= percent * (sizes + len(x) - shared)) & (groups != group.as_py())
                found += [(own.as_py(), other) for other in ids[near].tolist()]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return linked


def _across(crowded: DataFrame, members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one large region that aren't connected yet.

    Most of a region's sets are in one group by now. One of each such pair is outside of it, so only those
    few sets are compared with the whole region. Both sides come in parts of about PART_SETS sets.
    """
    region = ["tree", "region"]
    placed = saved(crowded.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *region, "id", F.coalesce("component", "id").alias("group")), "regions")
    sizes = placed.groupBy(*region, "group").agg(F.count("*").alias("n")).groupBy(region).agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
    parts = lambda n: F.ceil(n / PART_SETS).cast("int")
    every = placed.join(sizes.select(*region, F.col("main.group").alias("main"), parts(F.col("n")).alias("rows"),
                                     parts(F.col("n") - F.col("main.n")).alias("columns")), region)
    every = saved(every.join(members.withColumnRenamed("name", "id"), "id"), "regions")
    part, place = (lambda n: F.pmod(F.xxhash64("id"), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    kept = ["id", "group", "shingles"]
    outside = every.filter("group <> main").select(*region, *kept, part(F.col("columns")).alias("column"), place("rows").alias("row"))
    inside = every.select(*region, *kept, part(F.col("rows")).alias("row"), place("columns").alias("column"))
    key = [*region, "row", "column"]
    found = outside.groupBy(*key).cogroup(inside.groupBy(*key)).applyInArrow(_linked(percent), "a long, b long")
    return saved(found.distinct(), "similar")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    ours = sets.select(F.col("name").alias("a"), F.col("shingles").alias("ours"))
    theirs = sets.select(F.col("name").alias("b"), F.col("shingles").alias("theirs"))
    return saved(pairs.join(ours, "a").join(theirs, "b").select("a", "b", "ours", "theirs").mapInArrow(
        _similar(percent), "a long, b long"), "similar")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two documents are
    linked if their sets of `shingle`-word sequences share at least `percent` hundredths of
    their union. Fewer words are one sequence; a text without words, or null, is linked with
    nothing, and so is a row without an id. Rows with the same id are judged by their own texts.

    Returns one row per document: id, n_shingles and component_id, the smallest id in its group.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = saved(texts.mapInArrow(_signatures(shingle), "id long, name long, n long, paths binary"), "signatures")
    sets = saved(signed.filter("id is not null and n > 0").groupBy("name").agg(
        F.min("id").alias("first"), F.max("n").alias("n"), F.max("paths").alias("paths")), "sets")
    stars, pairs, crowded = _candidates(sets.select(F.col("name").alias("id"), "n", "paths"), percent)

    every = stars.union(pairs)
    wanted = saved(every.select("a").union(every.select("b")).union(crowded.select("id")).distinct().withColumnRenamed("a", "name"), "wanted")
    readers = sets.join(wanted, "name").select(F.col("first").alias("id")).distinct()
    members = texts.join(readers, "id", "left_semi").mapInArrow(_sets_of(shingle), "name long, shingles binary")
    members = saved(members.join(wanted, "name", "left_semi").dropDuplicates(["name"]), "shingles")

    links = _confirmed(stars, members, percent)
    groups = saved(components(links), "groups")
    left, right = (groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    apart = pairs.join(left, "a", "left").join(right, "b", "left").filter(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    links = saved(links.union(_confirmed(apart, members, percent)), "links")
    groups = saved(components(links), "groups")
    more = _across(crowded, members, groups, percent)
    if not more.isEmpty():
        groups = saved(components(links.union(more)), "groups")

    named = sets.select("name", "first").join(groups, F.col("name") == F.col("node"), "left").select(
        "name", "first", F.coalesce("component", "name").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("name", "component_id")
    alone = F.col("id").isNull() | (F.col("n") == 0)
    found = signed.filter(~alone).join(named, "name").select("id", "n", "component_id")
    return found.union(signed.filter(alone).select("id", "n", F.col("id"))).select(
        "id", F.col("n").alias("n_shingles"), "component_id")
