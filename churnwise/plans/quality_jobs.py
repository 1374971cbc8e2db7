"""Validation, ingestion, data-quality and customer-profile jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.dates import as_timestamp
from churnwise.operators import features as feat
from churnwise.operators import history
from churnwise.operators import profiling as prof
from churnwise.operators import quality as qual
from churnwise.operators import validation as val
from churnwise.plans import ingest
from churnwise.plans.feature_jobs import (LIFETIME_FEATURES_VIEW_SQL, TRAILING_TOTALS_VIEW_SQL,
                                          _LIFETIME_LABEL_EXPR, _WEEKLY_LABEL_EXPR)
from churnwise.profiles import DEFAULT_AS_OF, LIFETIME_FEATURES
from churnwise.sources import tables
from churnwise.sources.store import output_path


def summary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean one-row-per-customer summary and its quarantine; return the clean table."""
    clean = output_path(spark, data_dir, "summary_clean")
    rejects = output_path(spark, data_dir, "summary_rejects")
    ingest.ingest_summary(spark, tables.summary(spark, data_dir), clean, rejects)
    return spark.read.parquet(clean)


def summary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined summary rows (exact copies once) with the first failing check."""
    clean = output_path(spark, data_dir, "summary_clean")
    rejects = output_path(spark, data_dir, "summary_rejects")
    ingest.ingest_summary(spark, tables.summary(spark, data_dir), clean, rejects)
    return spark.read.parquet(rejects)


_SUMMARY_CHECKS_CTE = """
WITH d AS (SELECT DISTINCT * FROM customer_tx_summary),
v AS (SELECT company_id, customer_id, count(*) AS versions FROM d
      WHERE company_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
c AS (SELECT d.*, CASE
        WHEN d.company_id IS NULL OR d.customer_id IS NULL THEN 'null_key'
        WHEN (earliest_tx_date IS NULL) <> (latest_tx_date IS NULL) THEN 'one_date'
        WHEN earliest_tx_date > latest_tx_date THEN 'date_order'
        WHEN order_count IS NULL OR order_count < 0 OR (order_count = 0 AND earliest_tx_date IS NOT NULL)
             OR (order_count > 0 AND earliest_tx_date IS NULL) THEN 'bad_count'
        WHEN order_total IS NULL THEN 'null_total'
        WHEN v.versions > 1 THEN 'conflict' END AS reason
      FROM d LEFT JOIN v ON d.company_id = v.company_id AND d.customer_id = v.customer_id)
"""
SUMMARY_INGEST_SQL = _SUMMARY_CHECKS_CTE + """
SELECT company_id, customer_id, earliest_tx_date, latest_tx_date, order_count, order_total
FROM c WHERE reason IS NULL
"""
SUMMARY_REJECTS_SQL = _SUMMARY_CHECKS_CTE + """
SELECT company_id, customer_id, earliest_tx_date, latest_tx_date, order_count, order_total, reason
FROM c WHERE reason IS NOT NULL
"""


def weekly_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows failing validation (copies kept) with the first failing check."""
    return val.weekly_rejects(tables.weekly(spark, data_dir))


_WEEKLY_REASON_SQL = """CASE
  WHEN company_id IS NULL OR customer_id IS NULL OR week_end_date IS NULL THEN 'null_key'
  WHEN dayofweek(week_end_date) <> 0 THEN 'not_sunday'
  WHEN order_count IS NULL OR order_count < 0 THEN 'bad_count'
  WHEN order_total IS NULL THEN 'null_total'
  WHEN loaded_at IS NULL THEN 'no_load_time' END"""
WEEKLY_REJECTS_SQL = f"""
SELECT * FROM (SELECT *, {_WEEKLY_REASON_SQL} AS reason FROM customer_tx_weekly) WHERE reason IS NOT NULL
"""


def _upsert(spark: SparkSession, data_dir: str) -> str:
    table = output_path(spark, data_dir, "weekly_current")
    rejects = output_path(spark, data_dir, "weekly_quarantine")
    # The whole table is one load, whose quarantine is replaced each time.
    ingest.merge_weekly_load(spark, tables.weekly(spark, data_dir), table, rejects, load_id="full")
    return table


def weekly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer-week table: the latest-loaded valid version of each week."""
    return ingest.read_current_weekly(spark, _upsert(spark, data_dir))


_CURRENT_WEEKLY_CTE = f"""
WITH cur AS (
  SELECT company_id, customer_id, week_end_date, order_count, order_total, discount_total, loyalty_earned, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, customer_id, week_end_date
                                     ORDER BY loaded_at DESC) AS rn
        FROM customer_tx_weekly WHERE {_WEEKLY_REASON_SQL} IS NULL)
  WHERE rn = 1)
"""
WEEKLY_UPSERT_SQL = _CURRENT_WEEKLY_CTE + "SELECT * FROM cur"


def trailing_totals_current(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing 12-week totals over the current table: corrections replace, repeats count once."""
    return feat.trailing_totals(ingest.read_current_weekly(spark, _upsert(spark, data_dir)), as_of)


TRAILING_TOTALS_CURRENT_SQL = _CURRENT_WEEKLY_CTE + """
SELECT company_id, customer_id,
       CAST(sum(order_count) AS BIGINT) AS last12weeks_order_count,
       CAST(sum(order_total) AS DOUBLE) AS last12weeks_order_total,
       CAST(sum(discount_total) AS DOUBLE) AS last12weeks_discount_total,
       CAST(sum(loyalty_earned) AS BIGINT) AS last12weeks_loyalty_earned
FROM cur WHERE week_end_date >= DATE '2024-10-09' GROUP BY company_id, customer_id
"""


def late_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows loaded 8 or more days after their week-end date."""
    return qual.late_weekly_rows(tables.weekly(spark, data_dir))


LATE_WEEKLY_ROWS_SQL = """
SELECT company_id, customer_id, week_end_date, loaded_at,
       date_sub('day', CAST(week_end_date AS TIMESTAMP), loaded_at) AS days_late
FROM customer_tx_weekly
WHERE loaded_at >= CAST(week_end_date AS TIMESTAMP) + INTERVAL 8 DAY
"""


def weekly_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-weeks with more than one version, with first and last loaded totals."""
    return qual.weekly_corrections(tables.weekly(spark, data_dir))


WEEKLY_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_tx_weekly),
g AS (SELECT company_id, customer_id, week_end_date, count(*) AS versions,
             min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM d GROUP BY ALL HAVING count(*) >= 2)
SELECT g.company_id, g.customer_id, g.week_end_date, CAST(g.versions AS BIGINT) AS versions,
       g.first_loaded, g.last_loaded, f.order_total AS first_order_total, l.order_total AS last_order_total
FROM g
JOIN d f ON f.company_id = g.company_id AND f.customer_id = g.customer_id
        AND f.week_end_date = g.week_end_date AND f.loaded_at = g.first_loaded
JOIN d l ON l.company_id = g.company_id AND l.customer_id = g.customer_id
        AND l.week_end_date = g.week_end_date AND l.loaded_at = g.last_loaded
"""


def weekly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company counts of repeated, corrected, late, refund and incomplete weekly rows."""
    return qual.weekly_quality_report(tables.weekly(spark, data_dir))


WEEKLY_QUALITY_REPORT_SQL = """
WITH w AS (SELECT company_id, count(*) AS rows,
                  count(*) FILTER (WHERE loaded_at >= CAST(week_end_date AS TIMESTAMP) + INTERVAL 8 DAY) AS late_rows,
                  count(*) FILTER (WHERE order_total < 0) AS refund_rows,
                  count(*) FILTER (WHERE order_total IS NULL) AS null_total,
                  count(*) FILTER (WHERE discount_total IS NULL) AS null_discount,
                  count(*) FILTER (WHERE loyalty_earned IS NULL) AS null_loyalty
           FROM customer_tx_weekly GROUP BY company_id),
d AS (SELECT company_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customer_tx_weekly) GROUP BY company_id),
c AS (SELECT company_id, count(*) AS corrected_weeks FROM (
        SELECT company_id, customer_id, week_end_date FROM (SELECT DISTINCT * FROM customer_tx_weekly)
        GROUP BY ALL HAVING count(*) >= 2) GROUP BY company_id)
SELECT w.company_id, CAST(w.rows AS BIGINT) AS rows, CAST(w.rows - d.distinct_rows AS BIGINT) AS exact_repeats,
       CAST(coalesce(c.corrected_weeks, 0) AS BIGINT) AS corrected_weeks,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(refund_rows AS BIGINT) AS refund_rows,
       CAST(null_total AS BIGINT) AS null_total, CAST(null_discount AS BIGINT) AS null_discount,
       CAST(null_loyalty AS BIGINT) AS null_loyalty
FROM w JOIN d USING (company_id) LEFT JOIN c USING (company_id)
"""


def summary_quality_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company counts of repeated, never-ordering, single-day and future-dated customers."""
    return qual.summary_quality_report(tables.summary(spark, data_dir), as_of)


SUMMARY_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM customer_tx_summary),
k AS (SELECT company_id, customer_id,
             bool_or(latest_tx_date IS NULL) AS never_ordered,
             bool_or(coalesce(date_sub('day', earliest_tx_date, latest_tx_date) = 0, false)) AS zero_span,
             bool_or(coalesce(latest_tx_date > TIMESTAMP '2025-01-01 00:00:00', false)) AS after_as_of
      FROM s GROUP BY ALL),
sh AS (SELECT customer_id FROM k GROUP BY customer_id HAVING count(*) > 1),
r AS (SELECT company_id, count(*) AS rows FROM s GROUP BY company_id),
d AS (SELECT company_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM s) GROUP BY company_id)
SELECT k.company_id, CAST(max(r.rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS customers,
       CAST(max(r.rows) - max(d.distinct_rows) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE never_ordered) AS BIGINT) AS never_ordered,
       CAST(count(*) FILTER (WHERE zero_span) AS BIGINT) AS zero_span,
       CAST(count(*) FILTER (WHERE after_as_of) AS BIGINT) AS after_as_of,
       CAST(count(*) FILTER (WHERE k.customer_id IN (SELECT customer_id FROM sh)) AS BIGINT) AS shared_ids
FROM k JOIN r USING (company_id) JOIN d USING (company_id) GROUP BY k.company_id
"""


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids received more than once: retries (same payload) versus id reuse."""
    return qual.duplicate_requests(tables.requests(spark, data_dir))


DUPLICATE_REQUESTS_SQL = """
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received, CAST(count(DISTINCT payload) AS BIGINT) AS distinct_payloads,
       count(DISTINCT payload) = 1 AS same_payload
FROM score_requests GROUP BY request_id HAVING count(*) > 1
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per company and calendar month."""
    return qual.approx_active_customers(tables.weekly(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate percentiles of each lifetime feature, for drift monitoring."""
    features = feat.lifetime_features(tables.summary(spark, data_dir), as_of)
    return qual.approx_feature_quantiles(features, LIFETIME_FEATURES)


def customer_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with lifetime features, trailing totals and both labels."""
    return prof.customer_profile(tables.summary(spark, data_dir), tables.weekly(spark, data_dir), as_of)


CUSTOMER_PROFILE_SQL = f"""
WITH lf AS ({LIFETIME_FEATURES_VIEW_SQL.replace('FROM customer_tx_summary', 'FROM (SELECT DISTINCT * FROM customer_tx_summary)')}),
tt AS ({TRAILING_TOTALS_VIEW_SQL})
SELECT coalesce(lf.company_id, tt.company_id) AS company_id, coalesce(lf.customer_id, tt.customer_id) AS customer_id,
       lf.days_since_last_order, lf.avg_order_count_weekly, lf.avg_order_count_monthly,
       lf.avg_order_total_weekly, lf.avg_order_total_monthly,
       CASE WHEN lf.customer_id IS NOT NULL THEN CAST(coalesce(lf.days_since_last_order > 90, false)
            OR coalesce(lf.avg_order_count_weekly < 0.1, false) AS INTEGER) END AS lifetime_churned,
       tt.last12weeks_order_count, tt.last12weeks_order_total, tt.last12weeks_discount_total,
       tt.last12weeks_loyalty_earned,
       CASE WHEN tt.customer_id IS NOT NULL THEN CAST(coalesce(tt.last12weeks_order_count < 2, false)
            OR coalesce(tt.last12weeks_order_total < 50, false) AS INTEGER) END AS weekly_churned
FROM lf FULL OUTER JOIN tt ON lf.company_id = tt.company_id AND lf.customer_id = tt.customer_id
"""


def label_disagreement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose lifetime and weekly rule labels differ at the same as_of."""
    return prof.label_disagreement(tables.summary(spark, data_dir), tables.weekly(spark, data_dir), as_of)


LABEL_DISAGREEMENT_SQL = f"""
WITH lf AS ({LIFETIME_FEATURES_VIEW_SQL}), tt AS ({TRAILING_TOTALS_VIEW_SQL}),
l AS (SELECT DISTINCT company_id, customer_id, {_LIFETIME_LABEL_EXPR} AS lifetime_churned FROM lf),
w AS (SELECT company_id, customer_id, {_WEEKLY_LABEL_EXPR} AS weekly_churned FROM tt)
SELECT l.company_id, l.customer_id, l.lifetime_churned, w.weekly_churned
FROM l JOIN w USING (company_id, customer_id) WHERE l.lifetime_churned <> w.weekly_churned
"""


def window_absentees(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers who ordered but have no weekly row in the trailing window."""
    return prof.window_absentees(tables.summary(spark, data_dir), tables.weekly(spark, data_dir), as_of)


WINDOW_ABSENTEES_SQL = """
SELECT DISTINCT s.company_id, s.customer_id, s.latest_tx_date,
       date_sub('day', s.latest_tx_date, TIMESTAMP '2025-01-01 00:00:00') AS days_since_last_order
FROM customer_tx_summary s
WHERE s.latest_tx_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM customer_tx_weekly w WHERE w.company_id = s.company_id AND w.customer_id = s.customer_id
    AND w.week_end_date >= DATE '2024-10-09')
"""


def churn_rate_by_company(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime rule churn rate per company."""
    return prof.churn_rate_by_company(tables.summary(spark, data_dir), as_of)


CHURN_RATE_BY_COMPANY_SQL = f"""
WITH lf AS ({LIFETIME_FEATURES_VIEW_SQL}),
k AS (SELECT company_id, customer_id, max({_LIFETIME_LABEL_EXPR}) AS churned FROM lf GROUP BY ALL)
SELECT company_id, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate
FROM k GROUP BY company_id
"""


def weekly_churn_rate_by_company(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly rule churn rate per company among customers active in the window."""
    return prof.weekly_churn_rate_by_company(tables.weekly(spark, data_dir), as_of)


WEEKLY_CHURN_RATE_BY_COMPANY_SQL = f"""
WITH tt AS ({TRAILING_TOTALS_VIEW_SQL}),
k AS (SELECT company_id, customer_id, {_WEEKLY_LABEL_EXPR} AS churned FROM tt)
SELECT company_id, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate
FROM k GROUP BY company_id
"""


def feature_drift(spark: SparkSession, data_dir: str, before: dt.datetime = dt.datetime(2024, 9, 30),
                  after: dt.datetime = dt.datetime(2024, 12, 30), accuracy: int = 10_000) -> DataFrame:
    """Shift of each lifetime feature's quantiles between two dated copies of the customer summary.

    A large shift says that the lifetime model now sees other values than it was
    trained on. Quantiles are actual values with a rank error of at most
    rows / accuracy; their summaries merge, so each copy is read once.
    """
    probabilities = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    copies = spark.read.parquet(tables.table_path(data_dir, "customer_tx_snapshots"))
    sides = []
    for side, as_of in (("before", before), ("after", after)):
        rows = feat.lifetime_features(copies.where(F.col("snapshot_at") == as_timestamp(as_of)), as_of)
        quantiles = rows.agg(*[F.struct(
            F.lit(f).alias("feature"), F.count(f).alias(f"n_{side}"),
            F.percentile_approx(F.col(f).cast("double"), probabilities, accuracy).alias("_q")).alias(f)
            for f in LIFETIME_FEATURES])
        listed = quantiles.select(F.inline(F.array(*LIFETIME_FEATURES)))
        values = F.inline(F.array(*[F.struct(F.lit(p).alias("probability"), F.get("_q", F.lit(i)).alias(f"value_{side}"))
                                    for i, p in enumerate(probabilities)]))
        sides.append(listed.select("feature", f"n_{side}", values))
    return sides[0].join(sides[1], ["feature", "probability"]).select(
        "feature", "probability", "value_before", "value_after",
        (F.col("value_after") - F.col("value_before")).alias("shift"), "n_before", "n_after")


#: The Monday on which the weekly history starts; customers from before it have orders that it lacks.
WEEKLY_HISTORY_START = dt.datetime(2020, 12, 28)


def summary_reconciliation(spark: SparkSession, data_dir: str, history_start: dt.datetime = WEEKLY_HISTORY_START) -> DataFrame:
    """Customers whose lifetime summary and current weekly history disagree on orders or money.

    The lifetime model trusts one table and the weekly model the other. Customers whose first order
    is older than the weekly history are left out; those that only one table knows are kept.
    """
    current = ingest.read_current_weekly(spark, _upsert(spark, data_dir))
    return reconcile(tables.summary(spark, data_dir), current, history_start)


def reconcile(summary: DataFrame, weekly: DataFrame, history_start: dt.datetime) -> DataFrame:
    """Customers of either table whose orders or money differ, compared exactly; NULL differs from every number.

    A customer without weekly rows has 0 there, one without a summary row NULL.
    """
    keys = ["company_id", "customer_id"]
    whole = summary.distinct().select(*keys, "earliest_tx_date", F.col("order_count").alias("summary_orders"),
                                      F.col("order_total").alias("summary_total"))
    weeks = weekly.groupBy(*keys).agg(F.sum("order_count").alias("weekly_orders"), F.sum("order_total").alias("weekly_total"),
                                      F.lit(True).alias("has_weeks"))
    none = F.col("has_weeks").isNull()
    both = whole.join(weeks, keys, "full").where(
        F.col("earliest_tx_date").isNull() | (F.col("earliest_tx_date") >= F.lit(history_start).cast("timestamp_ntz")))
    both = both.withColumns({c: F.when(none, F.lit(0)).otherwise(F.col(c)).cast(weeks.schema[c].dataType) for c in ("weekly_orders", "weekly_total")})
    differs = lambda a, b: F.coalesce(F.col(a) != F.col(b), F.lit(True))
    return both.where(differs("summary_orders", "weekly_orders") | differs("summary_total", "weekly_total")).select(
        *keys, "summary_orders", "weekly_orders", "summary_total", "weekly_total")


SUMMARY_RECONCILIATION_SQL = "WITH w AS (" + WEEKLY_UPSERT_SQL + """),
sums AS (SELECT company_id, customer_id, CAST(sum(order_count) AS BIGINT) AS weekly_orders,
                CAST(sum(order_total) AS DECIMAL(28,2)) AS weekly_total FROM w GROUP BY ALL),
s AS (SELECT DISTINCT * FROM customer_tx_summary)
SELECT coalesce(s.company_id, sums.company_id) AS company_id, coalesce(s.customer_id, sums.customer_id) AS customer_id,
       s.order_count AS summary_orders, CASE WHEN sums.company_id IS NULL THEN 0 ELSE weekly_orders END AS weekly_orders,
       s.order_total AS summary_total, CASE WHEN sums.company_id IS NULL THEN 0 ELSE weekly_total END AS weekly_total
FROM s FULL JOIN sums ON s.company_id = sums.company_id AND s.customer_id = sums.customer_id
WHERE (s.earliest_tx_date IS NULL OR s.earliest_tx_date >= TIMESTAMP '2020-12-28')
  AND (s.order_count IS NULL OR weekly_orders IS DISTINCT FROM s.order_count AND NOT (sums.company_id IS NULL AND s.order_count = 0)
       OR s.order_total IS NULL OR weekly_total IS DISTINCT FROM s.order_total AND NOT (sums.company_id IS NULL AND s.order_total = 0))
"""


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late and corrected rows have changed what each weekly report said on the Tuesday after it."""
    return history.restated_reports(tables.weekly(spark, data_dir), dt.date(2021, 3, 28), dt.date(2024, 12, 29))


REPORT_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT company_id, customer_id, week_end_date, order_count, order_total, loaded_at
           FROM customer_tx_weekly WHERE {_WEEKLY_REASON_SQL} IS NULL),
d AS (SELECT CAST(range AS DATE) AS report_date FROM range(TIMESTAMP '2021-03-28', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)),
w AS (SELECT *, loaded_at < report_date + INTERVAL 2 DAY AS early
      FROM d JOIN v ON week_end_date BETWEEN report_date - 84 AND report_date),
n AS (SELECT *, row_number() OVER (PARTITION BY report_date, company_id, customer_id, week_end_date, early
                                   ORDER BY loaded_at DESC) = 1 AS last_of_both,
             row_number() OVER (PARTITION BY report_date, company_id, customer_id, week_end_date
                                ORDER BY loaded_at DESC) = 1 AS newest FROM w),
c AS (SELECT report_date, company_id, customer_id,
             sum(order_count) FILTER (WHERE early AND last_of_both) AS orders_then,
             sum(order_total) FILTER (WHERE early AND last_of_both) AS spent_then,
             sum(order_count) FILTER (WHERE newest) AS orders_now, sum(order_total) FILTER (WHERE newest) AS spent_now
      FROM n GROUP BY ALL),
l AS (SELECT *, orders_then < 2 OR spent_then < 50 AS lost_then, orders_now < 2 OR spent_now < 50 AS lost_now FROM c)
SELECT d.report_date, count(orders_then) AS customers_then, count(orders_now) AS customers_now,
       count(*) FILTER (WHERE lost_then) AS churned_then, count(*) FILTER (WHERE lost_now) AS churned_now,
       count(*) FILTER (WHERE lost_then <> lost_now) AS relabelled,
       CAST(coalesce(sum(spent_then), 0) AS DECIMAL(38, 2)) AS order_total_then,
       CAST(coalesce(sum(spent_now), 0) AS DECIMAL(38, 2)) AS order_total_now
FROM d LEFT JOIN l ON d.report_date = l.report_date GROUP BY d.report_date
"""
