"""Property tests against plain-Python reference implementations."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.functions.numbers import parse_decimal
from churnwise.operators.ranking import holdout_quotas

_GRAMMAR = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if _GRAMMAR.fullmatch(t) else None


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,+-eE xNa\t", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})? ?\Z"),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_decimal_parsing_matches_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", parse_decimal(F.col("v")).alias("p")).collect()}
    for i, v in enumerate(values):
        want = reference_parse(v)
        if want is None or math.isinf(want):
            assert got[i] is None or math.isinf(got[i]), (v, got[i])
        else:
            assert got[i] == want, (v, got[i], want)


@given(st.integers(min_value=1, max_value=10_000), st.data())
def test_split_quotas_sum_and_stay_in_range(n, data):
    n1 = data.draw(st.integers(min_value=0, max_value=n))
    q0, q1 = holdout_quotas(n, n1)
    assert q0 + q1 == math.ceil(n / 5)
    assert 0 <= q1 <= n1 and 0 <= q0 <= n - n1


weekly_rows = st.lists(st.tuples(
    st.integers(1, 2), st.integers(1, 3), st.sampled_from([0, 7, 14]), st.integers(0, 5),
    st.one_of(st.none(), st.integers(-500, 500)), st.one_of(st.none(), st.integers(0, 99)),
    st.integers(0, 6)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(weekly_rows)
def test_latest_versions_matches_brute_force(spark, raw):
    import datetime as dt
    from decimal import Decimal
    from churnwise.operators.validation import latest_versions
    from churnwise.sources.tables import WEEKLY_SCHEMA
    rows = {}
    for company, customer, week, count, total, disc, load in raw:
        key = (company, customer, dt.date(2024, 12, 1) + dt.timedelta(days=week), dt.datetime(2024, 12, 2, load))
        # Rows equal in key and load time are copies, as in the weekly table.
        rows.setdefault(key, (count, None if total is None else Decimal(total) / 100,
                              None if disc is None else Decimal(disc) / 10000, count * 10))
    data = [(k[0], k[1], k[2], v[0], v[1], v[2], v[3], k[3]) for k, v in rows.items()]
    data = data + data[: len(data) // 2]
    df = spark.createDataFrame(data, WEEKLY_SCHEMA)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    best = {}
    for r in data:
        k = r[:3]
        if k not in best or r[7] > best[k][7]:
            best[k] = r
    assert got == sorted(best.values())


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_rank_within_is_dense_and_ordered(spark, rows, partitions):
    from churnwise.operators.ranking import rank_within
    df = spark.createDataFrame(rows, "g int, v int")
    out = rank_within(df, ["v"], group="g", partitions=partitions).collect()
    assert len(out) == len(rows)
    for g in {r.g for r in out}:
        mine = sorted((r._rank, r.v) for r in out if r.g == g)
        assert [r for r, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted(v for gg, v in rows if gg == g)
