"""How likely each customer still is one, judged by their own buying rhythm.

A customer orders at a steady rate until they quietly leave; after each repeat order they
leave with some chance. Rates follow a gamma distribution over all customers and chances to leave a beta
distribution. Four parameters describe both, and are fitted to all customers at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import as_timestamp

#: Distance of the points that slopes are measured between, in the logarithm of a parameter.
_STEP = 1e-3
_PAIRS = [(i, j) for i in range(4) for j in range(i)]
#: The current parameters and those around them that a pass over the customers rates together.
_AROUND = _STEP * np.array([np.zeros(4), *np.eye(4), *-np.eye(4),
                            *[s * (np.eye(4)[i] + np.eye(4)[j]) for s in (1, -1) for i, j in _PAIRS]])


@dataclass(frozen=True)
class Rhythm:
    """Order rates: gamma(r, rate c per week). Chance to leave after a repeat order: beta(a, b)."""

    r: float
    c: float
    a: float
    b: float


def _weeks(start: Column, end: Column) -> Column:
    """Weeks with fractions. Subtracting keeps the session's time zone out of it."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / F.lit(7 * 86400.0)


def order_history(summary: DataFrame, as_of) -> DataFrame:
    """Customers with an order: repeat_orders, weeks from the first to the last order (`bought`) and to as_of
    or the last order, whichever is later (`watched`). Customers without both dates are left out."""
    first, last = F.col("earliest_tx_date"), F.col("latest_tx_date")
    return summary.where((F.col("order_count") >= 1) & first.isNotNull() & last.isNotNull()).select(
        "company_id", "customer_id", (F.col("order_count") - 1).cast("long").alias("repeat_orders"),
        _weeks(first, last).alias("bought"), _weeks(first, F.greatest(last, as_timestamp(as_of))).alias("watched"))


def log_gamma(z: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from z + 8 on."""
    far = z + 8
    series = (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - 1 / (1680 * far**7)
    return series - sum(np.log(z + k) for k in range(8))


def log_likelihood(x: np.ndarray, bought: np.ndarray, watched: np.ndarray, rhythm: Rhythm) -> np.ndarray:
    """Of each customer with x repeat orders."""
    r, c, a, b = rhythm.r, rhythm.c, rhythm.a, rhythm.b
    shared = (log_gamma(r + x) - log_gamma(np.array(r)) + r * np.log(c)
              + log_gamma(b + x) + log_gamma(np.array(a + b)) - log_gamma(np.array(b)) - log_gamma(a + b + x))
    stayed = -(r + x) * np.log(c + watched)
    left = np.where(x > 0, np.log(a / np.where(x > 0, b + x - 1, 1)) - (r + x) * np.log(c + bought), -np.inf)
    return shared + np.logaddexp(stayed, left)


def _mean_log_likelihoods(customers: DataFrame, points: np.ndarray) -> np.ndarray:
    """For each row of logarithms of parameters, in one pass; only sums leave the tasks."""
    def rate(batches):
        total, rows = np.zeros(len(points)), 0
        for batch in batches:
            x, bought, watched = (batch.column(c).to_numpy().astype(float) for c in ("repeat_orders", "bought", "watched"))
            total += [log_likelihood(x, bought, watched, Rhythm(*np.exp(p))).sum() for p in points]
            rows += len(batch)
        yield pa.record_batch([pa.array(np.arange(len(points))), pa.array(total), pa.array(np.full(len(points), rows))], names=["point", "total", "rows"])

    sums = customers.mapInArrow(rate, "point long, total double, rows long").groupBy("point").agg((F.sum("total") / F.sum("rows")).alias("mean"))
    return np.array([row["mean"] for row in sums.orderBy("point").collect()])


def fit_rhythm(history: DataFrame, tolerance: float = 1e-10, max_passes: int = 200) -> Rhythm:
    """The parameters under which the order histories are likeliest, by Newton's method over all customers."""
    customers = history.select("repeat_orders", "bought", "watched").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if customers.isEmpty():
            return Rhythm(1.0, 1.0, 1.0, 1.0)
        at, best, damping = np.zeros(4), None, 1e-2
        for _ in range(max_passes):
            f = _mean_log_likelihoods(customers, at + _AROUND)
            if best is None or f[0] >= best[0]:
                up, down, both, neither = f[1:5], f[5:9], f[9:15], f[15:21]
                slope = (up - down) / (2 * _STEP)
                bend = np.diag((up + down - 2 * f[0]) / _STEP**2)
                for k, (i, j) in enumerate(_PAIRS):
                    bend[i, j] = bend[j, i] = (both[k] + neither[k] + 2 * f[0] - up[i] - up[j] - down[i] - down[j]) / (2 * _STEP**2)
                best, damping = (f[0], at, slope, *np.linalg.eigh(bend)), damping / 10
            else:
                damping *= 10
            _, start, slope, bends, axes = best
            step = axes @ ((axes.T @ slope) / (np.abs(bends) + damping))
            if slope @ step < tolerance and (damping <= 1 or np.abs(step).max() < 1e-9):
                return Rhythm(*map(float, np.exp(start)))
            at = start + step * min(1.0, 2 / np.abs(step).max())
        raise ArithmeticError(f"the buying rhythm did not settle within {max_passes} passes")
    finally:
        customers.unpersist()


def alive_probability(history: DataFrame, rhythm: Rhythm) -> DataFrame:
    """Per customer, the chance that they will order again. Without a repeat order it is 1, as customers leave after repeat orders only."""
    x, c = F.col("repeat_orders"), F.lit(rhythm.c)
    odds = F.lit(rhythm.a) / (F.lit(rhythm.b) + x - 1) * F.pow((c + F.col("watched")) / (c + F.col("bought")), F.lit(rhythm.r) + x)
    return history.select("company_id", "customer_id", "repeat_orders", F.when(x == 0, F.lit(1.0)).otherwise(1 / (1 + odds)).alias("alive_probability"))
