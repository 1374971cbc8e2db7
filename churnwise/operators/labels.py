"""Rule labels and label statistics.

A rule label marks a customer as churned from its own features. A NULL or NaN
side of a comparison counts as false, so a label is never NULL; rows with
missing features are dropped only later, when a training set is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numbers import false_if_null, nan_to_null
from churnwise.profiles import LIFETIME_FEATURES, WEEKLY_FEATURES, LifetimeRule, WeeklyRule

KEYS = ["company_id", "customer_id"]


def lifetime_condition(rule: LifetimeRule = LifetimeRule()) -> Column:
    return (false_if_null(nan_to_null(F.col("days_since_last_order")) > F.lit(rule.recency_limit))
            | false_if_null(nan_to_null(F.col("avg_order_count_weekly")) < F.lit(rule.rate_limit)))


def weekly_condition(rule: WeeklyRule = WeeklyRule()) -> Column:
    return (false_if_null(nan_to_null(F.col("last12weeks_order_count")) < F.lit(rule.order_limit))
            | false_if_null(nan_to_null(F.col("last12weeks_order_total")) < F.lit(rule.spend_limit)))


def as_label(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_lifetime_label(features: DataFrame, rule: LifetimeRule = LifetimeRule(),
                        name: str = "churned") -> DataFrame:
    return features.withColumn(name, as_label(lifetime_condition(rule)))


def with_weekly_label(totals: DataFrame, rule: WeeklyRule = WeeklyRule(),
                      name: str = "churned") -> DataFrame:
    return totals.withColumn(name, as_label(weekly_condition(rule)))


def label_lifetime(features: DataFrame, rule: LifetimeRule = LifetimeRule()) -> DataFrame:
    """Keys and the lifetime rule label of each lifetime feature row."""
    return with_lifetime_label(features, rule).select(*KEYS, "churned")


def label_weekly(totals: DataFrame, rule: WeeklyRule = WeeklyRule()) -> DataFrame:
    """Keys and the weekly rule label of each customer's trailing totals."""
    return with_weekly_label(totals, rule).select(*KEYS, "churned")


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Drop rows with a NULL or NaN in any of `columns`."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & nan_to_null(F.col(c)).isNotNull()
    return df.where(cond)


def lifetime_training_set(features: DataFrame, rule: LifetimeRule = LifetimeRule()) -> DataFrame:
    """Lifetime features plus the rule label, rows with a missing feature dropped."""
    return drop_incomplete(with_lifetime_label(features, rule), LIFETIME_FEATURES)


def weekly_training_set(totals: DataFrame, rule: WeeklyRule = WeeklyRule()) -> DataFrame:
    """Trailing totals plus the rule label, customers with a missing sum dropped."""
    return drop_incomplete(with_weekly_label(totals, rule), WEEKLY_FEATURES)


def churn_rate(labelled: DataFrame, profile: str) -> DataFrame:
    """One row: profile, labelled rows, churners and their share (before any drop)."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("churned").cast("bigint").alias("churned"),
    ).select(
        F.lit(profile).alias("profile"), "rows",
        F.coalesce(F.col("churned"), F.lit(0).cast("bigint")).alias("churned"),
        F.try_divide(F.coalesce(F.col("churned"), F.lit(0)).cast("double"), F.col("rows")).alias("churn_rate"),
    )


# Lifetime rule thresholds compared side by side for rule selection.
GRID_RECENCY_LIMITS = (30, 60, 90, 180, 365, 730)
GRID_RATE_LIMITS = (0.02, 0.05, 0.1, 0.2, 0.5)


def label_threshold_grid(features: DataFrame, recency_limits=GRID_RECENCY_LIMITS,
                         rate_limits=GRID_RATE_LIMITS) -> DataFrame:
    """Churner counts under every (recency limit, rate limit) pair, in one scan.

    All pairs are counted by one global aggregation with map-side partial
    counts; the grid is then unpivoted into one row per pair.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = []
    for i, r in enumerate(recency_limits):
        for j, q in enumerate(rate_limits):
            name = f"c_{i}_{j}"
            names.append((name, r, q))
            aggs.append(F.count_if(lifetime_condition(LifetimeRule(r, q))).alias(name))
    wide = features.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(r).cast("bigint").alias("recency_limit"),
                 F.lit(q).cast("double").alias("rate_limit"),
                 F.col(name).cast("bigint").alias("churned"))
        for name, r, q in names])
    return (wide.select("rows", F.inline(cells))
            .select("recency_limit", "rate_limit", "rows", "churned",
                    F.try_divide(F.col("churned").cast("double"), F.col("rows")).alias("churn_rate")))
