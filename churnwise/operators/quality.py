"""Data-quality reports over the raw summary, weekly and request tables.

Each report first folds exact copies into (distinct row, multiplicity) with a
hash aggregation, then aggregates per key and per company. All steps are
mergeable aggregates, so a company or key holding a large share of rows is
pre-aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import as_timestamp, day_diff
from churnwise.operators.validation import SUMMARY_COLUMNS, WEEKLY_COLUMNS
from churnwise.profiles import DEFAULT_AS_OF

LATE_AFTER_DAYS = 8


def _week_start_ts():
    return F.col("week_end_date").cast("timestamp_ntz")


def late_condition(days: int = LATE_AFTER_DAYS):
    """Loaded `days` or more days after 00:00 of the row's week-end date."""
    return F.col("loaded_at") >= _week_start_ts() + F.make_dt_interval(F.lit(days))


def late_weekly_rows(weekly: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Weekly rows loaded late, with complete days from the week-end date to loading."""
    return (weekly.where(late_condition(days))
            .select("company_id", "customer_id", "week_end_date", "loaded_at",
                    day_diff(_week_start_ts(), F.col("loaded_at")).alias("days_late")))


def _with_multiplicity(df: DataFrame, columns) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))


def weekly_corrections(weekly: DataFrame) -> DataFrame:
    """Customer-weeks delivered in two or more different versions."""
    # Versions with equal loaded_at are identical, so min_by/max_by pick the
    # figures of the first and last load unambiguously (hash aggregation).
    distinct = weekly.select(*WEEKLY_COLUMNS).distinct()
    loaded = F.col("loaded_at")
    return (distinct.groupBy("company_id", "customer_id", "week_end_date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(loaded).alias("first_loaded"), F.max(loaded).alias("last_loaded"),
                 F.min_by("order_total", loaded).alias("first_order_total"),
                 F.max_by("order_total", loaded).alias("last_order_total"))
            .where(F.col("versions") >= 2))


def weekly_quality_report(weekly: DataFrame) -> DataFrame:
    """Per company: rows, exact repeats, corrected weeks, late, refund and NULL counts."""
    m = F.col("_m")
    rows = _with_multiplicity(weekly, WEEKLY_COLUMNS)

    def msum(cond):
        return F.sum(F.when(cond, m).otherwise(0))

    per_week = rows.groupBy("company_id", "customer_id", "week_end_date").agg(
        F.sum(m).alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        msum(late_condition()).alias("late_rows"),
        msum(F.col("order_total") < 0).alias("refund_rows"),
        msum(F.col("order_total").isNull()).alias("null_total"),
        msum(F.col("discount_total").isNull()).alias("null_discount"),
        msum(F.col("loyalty_earned").isNull()).alias("null_loyalty"),
    )
    return per_week.groupBy("company_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("corrected_weeks"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ["late_rows", "refund_rows", "null_total", "null_discount", "null_loyalty"]],
    )


def summary_quality_report(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company: rows, customers, repeated rows, never-ordered, zero-span,
    future-dated and shared-id customers."""
    m = F.col("_m")
    rows = _with_multiplicity(summary, SUMMARY_COLUMNS)
    span = day_diff(F.col("earliest_tx_date"), F.col("latest_tx_date"))
    per_customer = rows.groupBy("company_id", "customer_id").agg(
        F.sum(m).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("latest_tx_date").isNull()).alias("never_ordered"),
        F.max(F.coalesce(span == 0, F.lit(False))).alias("zero_span"),
        F.max(F.coalesce(F.col("latest_tx_date") > as_timestamp(as_of), F.lit(False))).alias("after_as_of"),
    )
    shared = (per_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_companies"))
              .where(F.col("_companies") > 1).select("customer_id", F.lit(True).alias("shared")))
    flagged = per_customer.join(shared, "customer_id", "left")
    return flagged.groupBy("company_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("customers"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if("never_ordered").alias("never_ordered"),
        F.count_if("zero_span").alias("zero_span"),
        F.count_if("after_as_of").alias("after_as_of"),
        F.count_if(F.coalesce(F.col("shared"), F.lit(False))).alias("shared_ids"),
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Request ids received more than once; same payload (retry) or not (id reuse)."""
    return (requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_distinct("payload").alias("distinct_payloads"))
        .where(F.col("copies") > 1)
        .withColumn("same_payload", F.col("distinct_payloads") == 1))


def approx_active_customers(weekly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active customers per company and calendar month.

    HyperLogLog++ sketches merge across tasks, so the count needs no shuffle of
    customer ids; the exact row count comes from the same aggregation.
    """
    return (weekly.groupBy("company_id", F.trunc("week_end_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.count(F.lit(1)).alias("rows")))


QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_feature_quantiles(features: DataFrame, columns, probabilities=QUANTILE_PROBABILITIES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each feature in one pass.

    `percentile_approx` keeps a mergeable quantile summary per task; with
    accuracy 10,000 the rank error is at most n/10,000, and every returned
    value is an actual value of the column.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q_{c}"))
        aggs.append(F.count(c).alias(f"n_{c}"))
    wide = features.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"q_{c}").alias("values"), F.col(f"n_{c}").alias("n"))
        for c in columns])
    return (wide.select(F.inline(cells))
            .select("feature", "n", F.posexplode(F.arrays_zip(probs.alias("probability"),
                                                              F.col("values").alias("value"))))
            .select("feature", F.col("col.probability").alias("probability"),
                    F.col("col.value").alias("value"), "n"))
