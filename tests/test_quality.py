import datetime as dt
from decimal import Decimal as D

import pytest

from churnwise.plans import quality_jobs as jobs

ORACLE_CASES = [
    (jobs.summary_ingest, jobs.SUMMARY_INGEST_SQL),
    (jobs.summary_rejects, jobs.SUMMARY_REJECTS_SQL),
    (jobs.weekly_rejects, jobs.WEEKLY_REJECTS_SQL),
    (jobs.weekly_upsert, jobs.WEEKLY_UPSERT_SQL),
    (jobs.trailing_totals_current, jobs.TRAILING_TOTALS_CURRENT_SQL),
    (jobs.late_weekly_rows, jobs.LATE_WEEKLY_ROWS_SQL),
    (jobs.weekly_corrections, jobs.WEEKLY_CORRECTIONS_SQL),
    (jobs.weekly_quality_report, jobs.WEEKLY_QUALITY_REPORT_SQL),
    (jobs.summary_quality_report, jobs.SUMMARY_QUALITY_REPORT_SQL),
    (jobs.duplicate_requests, jobs.DUPLICATE_REQUESTS_SQL),
    (jobs.report_restatement, jobs.REPORT_RESTATEMENT_SQL),
    (jobs.customer_profile, jobs.CUSTOMER_PROFILE_SQL),
    (jobs.label_disagreement, jobs.LABEL_DISAGREEMENT_SQL),
    (jobs.window_absentees, jobs.WINDOW_ABSENTEES_SQL),
    (jobs.churn_rate_by_company, jobs.CHURN_RATE_BY_COMPANY_SQL),
    (jobs.weekly_churn_rate_by_company, jobs.WEEKLY_CHURN_RATE_BY_COMPANY_SQL),
    (jobs.summary_reconciliation, jobs.SUMMARY_RECONCILIATION_SQL),
]


def test_reconciliation_reports_every_kind_of_difference(spark):
    # Made-up customers: equal, different orders, different money, missing on either side, too old, never ordered.
    old, new = dt.datetime(2020, 12, 27, 23, 59), dt.datetime(2020, 12, 28)
    summary = [(1, 1, new, 3, D("9.50")), (1, 2, new, 3, D("9.50")), (1, 3, new, 3, D("9.50")), (1, 4, new, 3, D("9.50")),
               (1, 6, old, 8, D("9.50")), (1, 7, None, 0, D("0.00")), (2, 1, new, 1, D("5.00")), (2, 1, new, 1, D("5.00"))]
    weekly = [(1, 1, 1, D("9.00")), (1, 1, 2, D("0.50")), (1, 2, 4, D("9.50")), (1, 3, 3, D("9.51")), (1, 5, 1, D("2.00")),
              (1, 6, 1, D("2.00")), (2, 1, 1, None)]
    got = jobs.reconcile(
        spark.createDataFrame(summary, "company_id long, customer_id long, earliest_tx_date timestamp_ntz, order_count long, order_total decimal(18,2)"),
        spark.createDataFrame(weekly, "company_id long, customer_id long, order_count long, order_total decimal(18,2)"), new)
    assert got.schema["weekly_total"].dataType.simpleString() == "decimal(28,2)"
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 3, 4, D("9.50"), D("9.50")), (1, 3, 3, 3, D("9.50"), D("9.51")), (1, 4, 3, 0, D("9.50"), D("0.00")),
        (1, 5, None, 1, None, D("2.00")), (2, 1, 1, 1, D("5.00"), None)]
