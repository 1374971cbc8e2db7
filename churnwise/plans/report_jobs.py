"""The next-week churn report, its summary, backfills and rolling totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.advice import prompts
from churnwise.errors import EmptyInputError
from churnwise.functions.dates import TRAILING_WEEKS
from churnwise.operators import features as feat
from churnwise.operators.importance import top_factor_names
from churnwise.operators.models import RuleModel, dealt_for_scoring
from churnwise.operators.scoring import churn_count as count_churners, churner_filter as keep_churners
from churnwise.plans.feature_jobs import TRAILING_TOTALS_VIEW_SQL
from churnwise.plans.training import trained
from churnwise.profiles import DEFAULT_AS_OF, DISPLAY_NAMES, WEEKLY_FEATURES
from churnwise.sources import tables
from churnwise.sources.store import output_path
from churnwise.sources.uploads import CSV_OPTIONS

KEYS = ["company_id", "customer_id"]
REPORT_COLUMNS = ["customer_id", *WEEKLY_FEATURES, "top_factor_1", "top_factor_2"]

# Fixed-rule weekly scorer: churn when fewer than 3 orders in 12 weeks. It makes
# the report operators reproducible without a trained forest.
ORDER_COUNT_RULE = RuleModel(WEEKLY_FEATURES, "last12weeks_order_count < 3", [0.3, 0.3, 0.1, 0.3],
                             name="order_count_rule")


def _factors(model) -> list:
    return top_factor_names(list(model.features), model.importances(), 2)


def with_top_factors(rows: DataFrame, model) -> DataFrame:
    names = _factors(model)
    return (rows.withColumn("top_factor_1", F.lit(DISPLAY_NAMES.get(names[0], names[0])))
            .withColumn("top_factor_2", F.lit(DISPLAY_NAMES.get(names[1], names[1]))))


def report_rows(totals: DataFrame, model) -> DataFrame:
    """Predicted churners among customers with complete trailing totals, with top factors."""
    scored = model.predict(dealt_for_scoring(totals))
    return with_top_factors(keep_churners(scored), model).select(*KEYS, *WEEKLY_FEATURES, "top_factor_1",
                                                                  "top_factor_2")


def report_summary_frame(spark: SparkSession, churners: int, model, advice_fn=None,
                         template: str = prompts.COHORT_TEMPLATE) -> DataFrame:
    """One row: churn count, the model's top factor names and cohort advice.

    The advice function is called at most once, on the driver, with one
    prompt built from two column names; it is skipped when nobody churns.
    """
    names = _factors(model)
    if churners == 0:
        text, status = "", "skipped"
    elif advice_fn is None:
        from churnwise.advice.enrich import NOT_CONFIGURED
        text, status = NOT_CONFIGURED, "not_configured"
    else:
        try:
            text, status = str(advice_fn(prompts.cohort_prompt(names, template))).strip(), "ok"
        except Exception as exc:
            text, status = f"{type(exc).__name__}: {exc}", "error"
    return spark.createDataFrame([(churners, names, text, status)],
                                 "churn_count bigint, top_factors array<string>, recommendations string, "
                                 "advice_status string")


def churn_report(spark: SparkSession, weekly: DataFrame, model, as_of=DEFAULT_AS_OF, csv_path: str | None = None,
                 advice_fn=None, keep_company: bool = True):
    """The next-week report: (rows, summary).

    Fails with EmptyInputError when no weekly row falls in the window. The
    rows are written as headed CSV ordered by company and customer when
    `csv_path` is given (the sort happens only at this sink).
    """
    from churnwise.session import checkpoint_root
    checkpoint_root(spark)
    window = feat.trailing_window_filter(weekly, as_of)
    if window.isEmpty():
        raise EmptyInputError("no weekly rows in the trailing window")
    rows = report_rows(feat.trailing_totals(weekly, as_of), model).checkpoint()
    if csv_path:
        cols = (KEYS[:1] if keep_company else []) + REPORT_COLUMNS
        rows.orderBy(*KEYS).select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(csv_path)
    summary = report_summary_frame(spark, rows.count(), model, advice_fn)
    return rows, summary


def next_week_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers the weekly model predicts to churn, with trailing totals and top factors."""
    model = trained(spark, data_dir, "weekly").model
    rows, _ = churn_report(spark, tables.weekly(spark, data_dir), model, as_of,
                           csv_path=output_path(spark, data_dir, "next_week_report_csv"))
    return rows


def report_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, advice_fn=None) -> DataFrame:
    """The report's churner count, top factor names and cohort advice."""
    model = trained(spark, data_dir, "weekly").model
    _, summary = churn_report(spark, tables.weekly(spark, data_dir), model, as_of, advice_fn=advice_fn)
    return summary


def cohort_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one advice request about all predicted churners, with the weekly model's two top factors."""
    names = _factors(trained(spark, data_dir, "weekly").model)
    return spark.createDataFrame([(names, prompts.cohort_prompt(names))], "top_factors array<string>, prompt string")


# ---- fixed-rule scorer over trailing totals -------------------------------

def _rule_scored(spark, data_dir) -> DataFrame:
    return ORDER_COUNT_RULE.predict(feat.trailing_totals(tables.weekly(spark, data_dir)))


def churn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers the order-count rule predicts to churn (0 when none)."""
    return count_churners(_rule_scored(spark, data_dir))


def churner_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers the order-count rule predicts to churn, with features and prediction."""
    return keep_churners(_rule_scored(spark, data_dir)).select(*KEYS, *WEEKLY_FEATURES, "churn_prediction")


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churners shaped into the seven report columns with top factor labels."""
    rows = keep_churners(_rule_scored(spark, data_dir))
    return with_top_factors(rows, ORDER_COUNT_RULE).select(*REPORT_COLUMNS)


_RULE_CTE = "WITH tt AS (" + TRAILING_TOTALS_VIEW_SQL + """),
s AS (SELECT *, CASE WHEN last12weeks_order_count IS NOT NULL AND last12weeks_order_total IS NOT NULL
                      AND last12weeks_discount_total IS NOT NULL AND last12weeks_loyalty_earned IS NOT NULL
                     THEN CAST(last12weeks_order_count < 3 AS INTEGER) END AS churn_prediction FROM tt)
"""
CHURN_COUNT_SQL = _RULE_CTE + "SELECT CAST(count(*) FILTER (WHERE churn_prediction = 1) AS BIGINT) AS churn_count FROM s"
CHURNER_FILTER_SQL = _RULE_CTE + "SELECT * FROM s WHERE churn_prediction = 1"
REPORT_PROJECTION_SQL = _RULE_CTE + """
SELECT customer_id, last12weeks_order_count, last12weeks_order_total, last12weeks_discount_total,
       last12weeks_loyalty_earned, 'Last 12 Weeks Order Count' AS top_factor_1,
       'Last 12 Weeks Order Total' AS top_factor_2
FROM s WHERE churn_prediction = 1
"""


# ---- history -------------------------------------------------------------

def sundays(last: dt.date, count: int) -> list:
    return [last - dt.timedelta(days=7 * i) for i in range(count - 1, -1, -1)]


def _totals_as_of(spark: SparkSession, data_dir: str, dates: list) -> DataFrame:
    """Trailing totals as of the given report dates; only the weeks that they need are read."""
    first = min(dates) - dt.timedelta(days=7 * TRAILING_WEEKS)
    weekly = tables.weekly(spark, data_dir).where(F.col("week_end_date").between(first, max(dates)))
    return feat.windowed_totals(weekly, spark.createDataFrame([(d,) for d in dates], "report_date date"))


def report_backfill(spark: SparkSession, data_dir: str, last_report: dt.date = dt.date(2024, 12, 29),
                    reports: int = 8) -> DataFrame:
    """The next-week report as it would have read at each of the last eight week ends.

    Each report date D sees week ends from D - 84 days to D; later rows are
    cut off. All eight windows are aggregated in one pass.
    """
    model = trained(spark, data_dir, "weekly").model
    totals = _totals_as_of(spark, data_dir, sundays(last_report, reports))
    scored = keep_churners(model.predict(totals))
    return with_top_factors(scored, model).select("report_date", *KEYS, *WEEKLY_FEATURES,
                                                  "top_factor_1", "top_factor_2")


def retention_uplift_by_company(spark: SparkSession, data_dir: str, before: dt.date = dt.date(2024, 9, 29),
                                after: dt.date = dt.date(2024, 12, 29)) -> DataFrame:
    """Each company's predicted churn share at two report dates and its change.

    One weekly model scores both dates, so a negative change means that a
    smaller share of the company's active customers is predicted to churn.
    """
    scored = trained(spark, data_dir, "weekly").model.predict(_totals_as_of(spark, data_dir, [before, after]))
    sides = []
    for side, date in (("before", before), ("after", after)):
        here = F.col("report_date") == F.lit(date)
        sides += [F.count_if(here).alias(f"active_{side}"),
                  F.count_if(here & F.col("churn_prediction").isNotNull()).alias(f"scored_{side}"),
                  F.count_if(here & (F.col("churn_prediction") == 1)).alias(f"predicted_churners_{side}")]
    counts = scored.groupBy("company_id").agg(*sides)
    for side in ("before", "after"):
        counts = counts.withColumn(f"churn_share_{side}", F.try_divide(
            F.col(f"predicted_churners_{side}").cast("double"), F.col(f"scored_{side}")))
    return counts.select(
        "company_id", *[f"{c}_{side}" for side in ("before", "after")
                        for c in ("active", "scored", "predicted_churners", "churn_share")],
        (F.col("churn_share_after") - F.col("churn_share_before")).alias("share_change"))


def rolling_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-week totals as of every week end in the history, in one aggregation."""
    weekly = tables.weekly(spark, data_dir)
    return feat.windowed_totals(weekly, feat.week_ends(weekly))


ROLLING_TRAILING_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT week_end_date AS report_date FROM customer_tx_weekly WHERE week_end_date IS NOT NULL)
SELECT d.report_date, w.company_id, w.customer_id,
       CAST(sum(w.order_count) AS BIGINT) AS last12weeks_order_count,
       CAST(sum(w.order_total) AS DOUBLE) AS last12weeks_order_total,
       CAST(sum(w.discount_total) AS DOUBLE) AS last12weeks_discount_total,
       CAST(sum(w.loyalty_earned) AS BIGINT) AS last12weeks_loyalty_earned
FROM d JOIN customer_tx_weekly w
  ON w.week_end_date <= d.report_date AND w.week_end_date >= d.report_date - INTERVAL 84 DAY
GROUP BY d.report_date, w.company_id, w.customer_id
"""


def weekly_churn_trend(spark: SparkSession, data_dir: str, rule=None) -> DataFrame:
    """Weekly-rule churn share among active customers as of every week end.

    For each week end D in the history, customers with a weekly row from
    D - 84 days to D are labelled by the weekly rule (fewer than 2 orders or
    under 50 spent in those 12 weeks); the result counts them per date. It
    shows how the at-risk share moves over time, which a single report date
    cannot.
    """
    from churnwise.operators import labels as lab
    from churnwise.profiles import WeeklyRule
    weekly = tables.weekly(spark, data_dir)
    totals = feat.windowed_totals(weekly, feat.week_ends(weekly))
    labelled = lab.with_weekly_label(totals, rule or WeeklyRule())
    return (labelled.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers")))


WEEKLY_CHURN_TREND_SQL = "WITH r AS (" + ROLLING_TRAILING_TOTALS_SQL + """)
SELECT report_date, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CAST(coalesce(last12weeks_order_count < 2, false) OR coalesce(last12weeks_order_total < 50, false)
                     AS INTEGER)) AS BIGINT) AS churned,
       sum(CAST(coalesce(last12weeks_order_count < 2, false) OR coalesce(last12weeks_order_total < 50, false)
                AS INTEGER)) / count(*) AS churn_rate
FROM r GROUP BY report_date
"""


def weekly_feature_drift(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each trailing 12-week feature among active
    customers at every week end, with the change since the previous week end.

    The windowed totals for all week ends come from one aggregation; the
    percentiles are mergeable approximate quantile summaries per report date
    (rank error at most n / accuracy, every value an actual value). The change
    is taken over the small (report date x feature) table.
    """
    from pyspark.sql import Window
    weekly = tables.weekly(spark, data_dir)
    totals = feat.windowed_totals(weekly, feat.week_ends(weekly))
    # A task that meets more than 128 dates would sort all of its rows, and spill them. So each gets a few dates' rows.
    part = F.pmod(F.xxhash64(*KEYS), F.lit(4))
    totals = totals.select("report_date", *WEEKLY_FEATURES, part.alias("_part")).repartition("report_date", "_part")
    probs = F.array(F.lit(0.5), F.lit(0.9))
    per_date = totals.groupBy("report_date").agg(*[
        F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f) for f in WEEKLY_FEATURES])
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("q")) for f in WEEKLY_FEATURES])
    long = per_date.select("report_date", F.inline(cells)).select(
        "report_date", "feature", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    prev = Window.partitionBy("feature").orderBy("report_date")
    return (long.withColumn("p50_change", F.col("p50") - F.lag("p50").over(prev))
            .withColumn("p90_change", F.col("p90") - F.lag("p90").over(prev)))
