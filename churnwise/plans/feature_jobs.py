"""Feature, window and label jobs over the summary and weekly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators import labels as lab
from churnwise.profiles import DEFAULT_AS_OF, DISPLAY_NAMES, LIFETIME_FEATURES, WEEKLY_FEATURES
from churnwise.functions.names import display_name
from churnwise.sources import tables


def recency_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each customer's last order to as_of."""
    return feat.recency_days(tables.summary(spark, data_dir), as_of)


RECENCY_DAYS_SQL = """
SELECT company_id, customer_id, latest_tx_date,
       date_sub('day', latest_tx_date, TIMESTAMP '2025-01-01 00:00:00') AS days_since_last_order
FROM customer_tx_summary
"""


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active span in whole days with its started weeks and 30-day months."""
    return feat.active_periods(tables.summary(spark, data_dir))


ACTIVE_PERIODS_SQL = """
WITH s AS (SELECT company_id, customer_id,
                  date_sub('day', earliest_tx_date, latest_tx_date) AS span_days
           FROM customer_tx_summary)
SELECT company_id, customer_id, span_days,
       CAST(ceil(span_days / 7) AS BIGINT) AS active_weeks,
       CAST(ceil(span_days / 30) AS BIGINT) AS active_months
FROM s
"""

_RATES_CTE = """
WITH s AS (SELECT *, date_sub('day', earliest_tx_date, latest_tx_date) AS span,
                  ceil(date_sub('day', earliest_tx_date, latest_tx_date) / 7) AS wk,
                  ceil(date_sub('day', earliest_tx_date, latest_tx_date) / 30) AS mo
           FROM customer_tx_summary)
"""


def order_count_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per started week and per started 30-day month of the active span."""
    return feat.order_count_rates(tables.summary(spark, data_dir))


ORDER_COUNT_RATES_SQL = _RATES_CTE + """
SELECT company_id, customer_id,
  CASE WHEN span = 0 THEN 0.0 WHEN wk <> 0 THEN CAST(order_count AS DOUBLE) / wk END AS avg_order_count_weekly,
  CASE WHEN span = 0 THEN 0.0 WHEN mo <> 0 THEN CAST(order_count AS DOUBLE) / mo END AS avg_order_count_monthly
FROM s
"""


def order_total_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money spent per started week and per started 30-day month of the active span."""
    return feat.order_total_rates(tables.summary(spark, data_dir))


ORDER_TOTAL_RATES_SQL = _RATES_CTE + """
SELECT company_id, customer_id,
  CASE WHEN span = 0 THEN 0.0 WHEN wk <> 0 THEN CAST(order_total AS DOUBLE) / wk END AS avg_order_total_weekly,
  CASE WHEN span = 0 THEN 0.0 WHEN mo <> 0 THEN CAST(order_total AS DOUBLE) / mo END AS avg_order_total_monthly
FROM s
"""


def lifetime_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency and the four order rates of every summary row as of as_of."""
    return feat.lifetime_features(tables.summary(spark, data_dir), as_of)


LIFETIME_FEATURES_VIEW_SQL = _RATES_CTE + """
SELECT company_id, customer_id,
  date_sub('day', latest_tx_date, TIMESTAMP '2025-01-01 00:00:00') AS days_since_last_order,
  CASE WHEN span = 0 THEN 0.0 WHEN wk <> 0 THEN CAST(order_count AS DOUBLE) / wk END AS avg_order_count_weekly,
  CASE WHEN span = 0 THEN 0.0 WHEN mo <> 0 THEN CAST(order_count AS DOUBLE) / mo END AS avg_order_count_monthly,
  CASE WHEN span = 0 THEN 0.0 WHEN wk <> 0 THEN CAST(order_total AS DOUBLE) / wk END AS avg_order_total_weekly,
  CASE WHEN span = 0 THEN 0.0 WHEN mo <> 0 THEN CAST(order_total AS DOUBLE) / mo END AS avg_order_total_monthly
FROM s
"""
LIFETIME_FEATURES_SQL = LIFETIME_FEATURES_VIEW_SQL


def _lf(sql_body: str) -> str:
    """Wrap a query over the lifetime features (default as_of) as a CTE named lf."""
    return "WITH lf AS (" + LIFETIME_FEATURES_VIEW_SQL + ")\n" + sql_body


def label_lifetime(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime rule label (recency > 90 or weekly rate < 0.1) of each feature row."""
    return lab.label_lifetime(feat.lifetime_features(tables.summary(spark, data_dir), as_of))


_LIFETIME_LABEL_EXPR = ("CAST(coalesce(days_since_last_order > 90, false) "
                        "OR coalesce(avg_order_count_weekly < 0.1, false) AS INTEGER)")
LABEL_LIFETIME_SQL = _lf(f"SELECT company_id, customer_id, {_LIFETIME_LABEL_EXPR} AS churned FROM lf")


def trailing_window_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly rows whose week ends at most 12 weeks before as_of, no upper bound."""
    return feat.trailing_window_filter(tables.weekly(spark, data_dir), as_of)


TRAILING_WINDOW_FILTER_SQL = """
SELECT * FROM customer_tx_weekly WHERE week_end_date >= DATE '2024-10-09'
"""


def trailing_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer trailing 12-week sums of orders, spend, discounts and points."""
    return feat.trailing_totals(tables.weekly(spark, data_dir), as_of)


TRAILING_TOTALS_VIEW_SQL = """
SELECT company_id, customer_id,
       CAST(sum(order_count) AS BIGINT) AS last12weeks_order_count,
       CAST(sum(order_total) AS DOUBLE) AS last12weeks_order_total,
       CAST(sum(discount_total) AS DOUBLE) AS last12weeks_discount_total,
       CAST(sum(loyalty_earned) AS BIGINT) AS last12weeks_loyalty_earned
FROM customer_tx_weekly WHERE week_end_date >= DATE '2024-10-09'
GROUP BY company_id, customer_id
"""
TRAILING_TOTALS_SQL = TRAILING_TOTALS_VIEW_SQL


def _tt(sql_body: str) -> str:
    return "WITH tt AS (" + TRAILING_TOTALS_VIEW_SQL + ")\n" + sql_body


_WEEKLY_LABEL_EXPR = ("CAST(coalesce(last12weeks_order_count < 2, false) "
                      "OR coalesce(last12weeks_order_total < 50, false) AS INTEGER)")


def label_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly rule label (< 2 orders or < 50 spent in 12 weeks) per active customer."""
    return lab.label_weekly(feat.trailing_totals(tables.weekly(spark, data_dir), as_of))


LABEL_WEEKLY_SQL = _tt(f"SELECT company_id, customer_id, {_WEEKLY_LABEL_EXPR} AS churned FROM tt")


def lifetime_training_set(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime features and rule label, rows with a missing feature dropped."""
    return lab.lifetime_training_set(feat.lifetime_features(tables.summary(spark, data_dir), as_of))


LIFETIME_TRAINING_SET_VIEW_SQL = _lf(f"""
SELECT *, {_LIFETIME_LABEL_EXPR} AS churned FROM lf
WHERE days_since_last_order IS NOT NULL AND avg_order_count_weekly IS NOT NULL
  AND avg_order_count_monthly IS NOT NULL AND avg_order_total_weekly IS NOT NULL
  AND avg_order_total_monthly IS NOT NULL
  AND NOT isnan(avg_order_count_weekly) AND NOT isnan(avg_order_count_monthly)
  AND NOT isnan(avg_order_total_weekly) AND NOT isnan(avg_order_total_monthly)
""")
LIFETIME_TRAINING_SET_SQL = LIFETIME_TRAINING_SET_VIEW_SQL


def weekly_training_set(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing totals and rule label, customers with a missing sum dropped."""
    return lab.weekly_training_set(feat.trailing_totals(tables.weekly(spark, data_dir), as_of))


WEEKLY_TRAINING_SET_VIEW_SQL = _tt(f"""
SELECT *, {_WEEKLY_LABEL_EXPR} AS churned FROM tt
WHERE last12weeks_order_count IS NOT NULL AND last12weeks_order_total IS NOT NULL
  AND last12weeks_discount_total IS NOT NULL AND last12weeks_loyalty_earned IS NOT NULL
""")
WEEKLY_TRAINING_SET_SQL = WEEKLY_TRAINING_SET_VIEW_SQL


def churn_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Labelled rows and churn share per profile, counted before rows are dropped."""
    life = lab.with_lifetime_label(feat.lifetime_features(tables.summary(spark, data_dir), as_of))
    week = lab.with_weekly_label(feat.trailing_totals(tables.weekly(spark, data_dir), as_of))
    return lab.churn_rate(life, "lifetime").unionByName(lab.churn_rate(week, "weekly"))


CHURN_RATE_SQL = f"""
WITH lf AS ({LIFETIME_FEATURES_VIEW_SQL}), tt AS ({TRAILING_TOTALS_VIEW_SQL}),
l AS (SELECT 'lifetime' AS profile, count(*) AS rows, sum({_LIFETIME_LABEL_EXPR}) AS churned FROM lf
      UNION ALL
      SELECT 'weekly', count(*), sum({_WEEKLY_LABEL_EXPR}) FROM tt)
SELECT profile, CAST(rows AS BIGINT) AS rows, CAST(coalesce(churned, 0) AS BIGINT) AS churned,
       CAST(coalesce(churned, 0) AS DOUBLE) / rows AS churn_rate FROM l
"""


def label_threshold_grid(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churner counts under 30 alternative lifetime rule thresholds."""
    return lab.label_threshold_grid(feat.lifetime_features(tables.summary(spark, data_dir), as_of))


LABEL_THRESHOLD_GRID_SQL = _lf("""
, g AS (SELECT r.recency_limit, q.rate_limit
        FROM (VALUES (30), (60), (90), (180), (365), (730)) r(recency_limit),
             (VALUES (0.02), (0.05), (0.1), (0.2), (0.5)) q(rate_limit))
SELECT CAST(g.recency_limit AS BIGINT) AS recency_limit, CAST(g.rate_limit AS DOUBLE) AS rate_limit,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(lf.days_since_last_order > g.recency_limit, false)
                               OR coalesce(lf.avg_order_count_weekly < g.rate_limit, false)) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE coalesce(lf.days_since_last_order > g.recency_limit, false)
                               OR coalesce(lf.avg_order_count_weekly < g.rate_limit, false)) AS DOUBLE) / count(*) AS churn_rate
FROM g, lf GROUP BY g.recency_limit, g.rate_limit
""")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every column name of the two customer tables and the nine features."""
    names = list(dict.fromkeys(
        tables.summary(spark, data_dir).columns + tables.weekly(spark, data_dir).columns
        + list(LIFETIME_FEATURES) + list(WEEKLY_FEATURES)))
    df = spark.createDataFrame([(n,) for n in names], "feature string")
    return df.select("feature", display_name(F.col("feature")).alias("display_name"))


def _display_names_sql() -> str:
    cols = ["company_id", "customer_id", "earliest_tx_date", "latest_tx_date", "order_count", "order_total",
            "week_end_date", "discount_total", "loyalty_earned", "loaded_at"]
    rows = [(c, c) for c in cols] + list(DISPLAY_NAMES.items())
    values = ", ".join(f"('{a}', '{b}')" for a, b in rows)
    return f"SELECT DISTINCT feature, display_name FROM (VALUES {values}) t(feature, display_name)"


DISPLAY_NAMES_SQL = _display_names_sql()
