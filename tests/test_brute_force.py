"""Queries without SQL checks, compared with plain-Python or per-date brute force."""

import datetime as dt
import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators.importance import coefficient_importance
from churnwise.plans import report_jobs
from churnwise.plans.training import trained
from churnwise.profiles import LIFETIME_FEATURES
from churnwise.sources import tables

_GRAMMAR = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) or math.isinf(f) else f
    if isinstance(v, str):
        t = v.strip(" \t\n\r\f\v")
        return float(t) if _GRAMMAR.fullmatch(t) else None
    return None


def python_problems(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return ["payload"]
    if not isinstance(obj, dict):
        return ["payload"]
    return [f for f in LIFETIME_FEATURES if _value(obj.get(f)) is None]


def test_backfill_matches_per_date_windows(spark, sf_small):
    model = trained(spark, sf_small, "weekly").model
    weekly = tables.weekly(spark, sf_small)
    got = report_jobs.report_backfill(spark, sf_small)
    for d in report_jobs.sundays(dt.date(2024, 12, 29), 8):
        cut = weekly.where(F.col("week_end_date") <= F.lit(d))
        totals = feat.trailing_totals(cut, dt.datetime.combine(d, dt.time()))
        want = model.predict(totals).where("churn_prediction = 1").select("company_id", "customer_id",
                                                                        "last12weeks_order_total")
        mine = got.where(F.col("report_date") == F.lit(d)).select("company_id", "customer_id",
                                                                 "last12weeks_order_total")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, want.collect())), d


def _newton_logistic(x, y, w, c=1.0, iters=100):
    """Weighted logistic regression, L2 penalty 1/2 ||b||^2 with loss scaled by c, intercept free."""
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[k, k] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + reg @ beta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta[:k]


def test_coefficient_importance_matches_newton_solver(spark, sf_small):
    result = trained(spark, sf_small, "lifetime")
    train = result.split.where("split = 'train'")
    counts = {r.churned: r["count"] for r in train.groupBy("churned").count().collect()}
    n = sum(counts.values())
    weights = {k: n / (2 * v) for k, v in counts.items()}
    weighted = train.withColumn("_weight", F.when(F.col("churned") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))
    got = coefficient_importance(weighted, LIFETIME_FEATURES, result.model.scaler)
    pdf = train.toPandas()
    s = result.model.scaler
    x = np.column_stack([(pdf[f].astype(float) - m) / sc for f, m, sc in zip(LIFETIME_FEATURES, s.means, s.scales)])
    y = pdf["churned"].to_numpy(dtype=float)
    w = np.array([weights[int(v)] for v in y])
    want = np.abs(_newton_logistic(x, y, w))
    assert np.allclose(got, want, rtol=2e-3, atol=2e-3), (got, want)
