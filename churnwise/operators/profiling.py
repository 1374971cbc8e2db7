"""Customer-level views that combine the lifetime and weekly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import as_timestamp, day_diff
from churnwise.operators import features as feat
from churnwise.operators import labels as lab
from churnwise.profiles import DEFAULT_AS_OF, LIFETIME_FEATURES, WEEKLY_FEATURES

KEYS = ["company_id", "customer_id"]


def customer_profile(summary: DataFrame, weekly: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer in either profile: lifetime features and label,
    trailing totals and label; the absent side is NULL.

    Both sides are keyed by (company_id, customer_id), so this is one full
    outer join shuffled on the key.
    """
    life = (lab.with_lifetime_label(feat.lifetime_features(summary.distinct(), as_of), name="lifetime_churned"))
    week = lab.with_weekly_label(feat.trailing_totals(weekly, as_of), name="weekly_churned")
    return (life.join(week, KEYS, "full")
            .select(*KEYS, *LIFETIME_FEATURES, "lifetime_churned", *WEEKLY_FEATURES, "weekly_churned"))


def label_disagreement(summary: DataFrame, weekly: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers present in both profiles whose two rule labels differ."""
    life = (lab.label_lifetime(feat.lifetime_features(summary.distinct(), as_of))
            .withColumnRenamed("churned", "lifetime_churned").distinct())
    week = lab.label_weekly(feat.trailing_totals(weekly, as_of)).withColumnRenamed("churned", "weekly_churned")
    return (life.join(week, KEYS, "inner")
            .where(F.col("lifetime_churned") != F.col("weekly_churned"))
            .select(*KEYS, "lifetime_churned", "weekly_churned"))


def window_absentees(summary: DataFrame, weekly: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers who ordered but have no weekly row in the trailing window."""
    ordered = summary.where(F.col("latest_tx_date").isNotNull()).select(*KEYS, "latest_tx_date").distinct()
    # Distinct keys first: partial aggregation shrinks ~one row per active
    # week to one per customer before the shuffle the anti join reuses.
    active = feat.trailing_window_filter(weekly, as_of).select(*KEYS).distinct()
    return (ordered.join(active, KEYS, "left_anti")
            .select(*KEYS, "latest_tx_date",
                    day_diff(F.col("latest_tx_date"), as_timestamp(as_of)).alias("days_since_last_order")))


def churn_rate_by_company(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime rule churn rate per company over distinct customers."""
    labelled = lab.label_lifetime(feat.lifetime_features(summary, as_of))
    per_customer = labelled.groupBy(*KEYS).agg(F.max("churned").alias("churned"))
    return _rate_by_company(per_customer)


def weekly_churn_rate_by_company(weekly: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly rule churn rate per company among customers active in the window."""
    return _rate_by_company(lab.label_weekly(feat.trailing_totals(weekly, as_of)))


def _rate_by_company(per_customer: DataFrame) -> DataFrame:
    return (per_customer.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers")))
