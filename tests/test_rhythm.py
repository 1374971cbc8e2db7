"""The buying rhythm fit and the chance that a customer will order again."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from churnwise.operators import rhythm

SCHEMA = "company_id long, customer_id long, repeat_orders long, bought double, watched double"


def _plain(x, t, T, r, c, a, b):
    """The likelihood of one customer, written out with beta functions."""
    beta = lambda p, q: math.exp(math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q))
    stayed = beta(a, b + x) / beta(a, b) / (c + T) ** (r + x)
    left = beta(a + 1, b + x - 1) / beta(a, b) / (c + t) ** (r + x) if x else 0
    return math.log(math.gamma(r + x) / math.gamma(r) * c**r * (stayed + left))


def _histories(n, r=0.8, c=6.0, a=0.9, b=2.5):
    """Invented customers who behave as the model says."""
    rng, out = random.Random(5), []
    for k in range(n):
        rate, leave, watched = rng.gammavariate(r, 1 / c), rng.betavariate(a, b), rng.uniform(20, 100)
        at = last = x = 0
        while (at := at + rng.expovariate(rate)) < watched:
            last, x = at, x + 1
            if rng.random() < leave:
                break
        out.append((1, k, x, float(last), watched))
    return out


def test_log_gamma():
    z = np.array([1e-9, 0.1, 1, 1.5, 7, 300, 1e7])
    assert rhythm.log_gamma(z) == pytest.approx([math.lgamma(v) for v in z], rel=1e-12, abs=1e-11)


def test_no_nearby_parameters_are_likelier(spark):
    rows = _histories(3000)
    found = rhythm.fit_rhythm(spark.createDataFrame(rows, SCHEMA))
    mean = lambda p: math.fsum(_plain(*row[2:], *p) for row in rows) / len(rows)
    best = (found.r, found.c, found.a, found.b)
    at_best, rng = mean(best), random.Random(1)
    assert at_best >= mean((0.8, 6.0, 0.9, 2.5))
    for size in (1e-3, 1e-2, 0.1, 1):
        for _ in range(12):
            assert mean([v * math.exp(rng.gauss(0, size)) for v in best]) <= at_best + 1e-8


def test_chance_falls_with_silence_relative_to_the_own_rhythm(spark):
    rows = [(1, 1, 0, 0.0, 90.0), (1, 2, 20, 50.0, 60.0), (1, 3, 20, 58.0, 60.0), (1, 4, 2, 50.0, 60.0), (1, 5, 9000, 1.0, 200.0)]
    got = {r.customer_id: r.alive_probability for r in rhythm.alive_probability(spark.createDataFrame(rows, SCHEMA), rhythm.Rhythm(0.8, 6.0, 0.9, 2.5)).collect()}
    assert got[1] == 1 and got[2] < got[3] and got[2] < got[4] and got[5] == 0
    assert got[4] == pytest.approx(1 / (1 + 0.9 / 3.5 * (66 / 56) ** 2.8))


def test_order_history_in_weeks_with_fractions(spark):
    day = dt.datetime(2024, 3, 30)
    rows = [(1, 1, day, day + dt.timedelta(days=7, hours=84), 3), (1, 2, day, day + dt.timedelta(days=21), 1), (1, 3, None, None, 0)]
    summary = spark.createDataFrame(rows, "company_id long, customer_id long, earliest_tx_date timestamp_ntz, latest_tx_date timestamp_ntz, order_count long")
    got = rhythm.order_history(summary, day + dt.timedelta(days=14)).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 1.5, 2.0), (1, 2, 0, 3.0, 3.0)]
    none = rhythm.order_history(summary.limit(0), day)
    assert rhythm.alive_probability(none, rhythm.fit_rhythm(none)).count() == 0
