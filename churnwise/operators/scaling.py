"""Standardisation with population statistics.

The mean and population standard deviation of each feature come from one
global aggregation (partial per task, merged on the driver: two numbers per
feature). A feature whose deviation is 0 gets scale 1, so it standardises to 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    features: tuple
    means: tuple
    scales: tuple

    def as_rows(self):
        return [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]


def fit_scaler(df: DataFrame, features) -> ScalerStats:
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means, scales = [], []
    for i, _ in enumerate(features):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(1.0 if s is None or s == 0 else float(s))
    return ScalerStats(tuple(features), tuple(means), tuple(scales))


def scaler_frame(spark, stats: ScalerStats) -> DataFrame:
    return spark.createDataFrame(stats.as_rows(), "feature string, position int, mean double, scale double")


def scaled_expressions(stats: ScalerStats, suffix: str = ""):
    """(value - mean) / scale per feature, as Spark SQL text (used by the
    model's SQLTransformer stage) and as columns."""
    return [f"(CAST({f} AS DOUBLE) - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE)"
            for f, m, s in zip(stats.features, stats.means, stats.scales)]


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each feature by its standardised value, keeping column names."""
    exprs = dict(zip(stats.features, scaled_expressions(stats)))
    return df.select(*[F.expr(exprs[c]).alias(c) if c in exprs else F.col(c) for c in df.columns])
