"""Churn periods, survival, active customers and calibration against plain versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import active_customers as act
from churnwise.operators import features, history
from churnwise.operators.features import windowed_totals
from tests.test_features import _histories

FIRST, LAST = dt.date(2024, 4, 7), dt.date(2024, 12, 29)
WEEK = dt.timedelta(7)


def _churned_at(rows, date):
    inside = [r for r in rows if date - 12 * WEEK <= r[2] <= date]
    orders, spent = ([r[k] for r in inside if r[k] is not None] for k in (3, 4))
    return not inside or bool(orders and sum(orders) < 2) or bool(spent and sum(spent) < 50)


def _plain_periods(rows):
    """{customer: (first observed, [(churned from, returned on, weeks)])}, one report date after another."""
    out = {}
    for key in {r[:2] for r in rows}:
        own, date, observed, spells, since = [r for r in rows if r[:2] == key], FIRST, None, [], None
        while date <= LAST:
            if any(r[2] <= date - 12 * WEEK for r in own):
                observed = observed or date
                if _churned_at(own, date):
                    since = since or date
                elif since:
                    spells.append((since, date, (date - since).days // 7))
                    since = None
            date += WEEK
        if since:
            spells.append((since, None, (date - since).days // 7))
        if observed:
            out[key] = (observed, spells)
    return out


@pytest.fixture(scope="module")
def periods(spark):
    rows, weekly = _histories(spark, seed=4, customers=60)
    return _plain_periods(rows), history.churn_periods(weekly, FIRST, LAST)


def test_churn_periods_equal_a_walk_over_all_dates(periods):
    want, found = periods
    assert any(len(spells) > 1 for _, spells in want.values()) and any(not spells for _, spells in want.values())
    assert {tuple(r[:2]): (r.observed_from, [tuple(p) for p in r.periods]) for r in found.collect()} == want


def test_survival_counts_active_customers_as_censored(periods):
    want = []
    for company in range(3):
        ends = [((spells[0][0] if spells else LAST) - observed, bool(spells)) for (c, _), (observed, spells) in periods[0].items() if c == company]
        share, week = 1.0, 0
        while at_risk := sum(end.days // 7 >= week for end, _ in ends):
            now = [left for end, left in ends if end.days // 7 == week]
            share *= 1 - sum(now) / at_risk
            want.append((company, week, at_risk, sum(now), len(now) - sum(now), pytest.approx(share)))
            week += 1
    assert sorted(map(tuple, history.survival(periods[1], LAST).collect())) == want


def test_survival_of_a_hand_computed_company(spark):
    # Four made-up customers: one churns at once, one a week later, two stay for one and two weeks.
    rows = [(1, LAST - 2 * WEEK, [(LAST - 2 * WEEK,)]), (1, LAST - 2 * WEEK, [(LAST - WEEK,)]), (1, LAST - WEEK, []), (1, LAST - 2 * WEEK, [])]
    table = spark.createDataFrame(rows, "company_id long, observed_from date, periods array<struct<churned_from: date>>")
    got = [tuple(r) for r in history.survival(table, LAST).orderBy("week").collect()]
    assert got == [(1, 0, 4, 1, 0, 0.75), (1, 1, 3, 1, 1, 0.5), (1, 2, 1, 0, 1, 0.5)]


def test_active_customers_stay_close_and_weeks_can_be_added(spark, tmp_path):
    ends = [dt.date(2024, 1, 7) + k * WEEK for k in range(13)]
    own = F.date_add(F.lit(ends[0]), (F.col("id") % 13 * 7).cast("int"))
    rows = spark.range(40_000).select(F.lit(1).alias("company_id"), F.col("id").alias("customer_id"),
                                      F.explode(F.array(own, F.lit(ends[12]))).alias("week_end_date"))
    path = str(tmp_path / "sketches")
    for part in (F.col("week_end_date") < ends[6], F.col("week_end_date") >= ends[6], F.col("week_end_date") == ends[3]):
        act.store_sketches(act.weekly_sketches(rows.where(part)), path)
    got = {(r.week_end, r.weeks): r.active_customers for r in act.rolling_active(spark.read.parquet(path), ends[0], ends[12]).collect()}
    for k in range(12):
        for weeks in (4, 12):
            exact = 40_000 * min(k + 1, weeks) / 13
            assert abs(got[ends[k], weeks] - exact) < 0.05 * exact
    assert abs(got[ends[12], 4] - 40_000) < 2000


def test_running_totals_forget_a_week_and_keep_one_row_per_week_while_sorting(spark):
    weekly = spark.createDataFrame([
        (1, 1, dt.date(2024, 1, 7), 3, Decimal("10.25"), Decimal("0.5000"), None),
        (1, 1, dt.date(2024, 1, 14), 2, None, Decimal("0.2500"), 7),
    ], "company_id long, customer_id long, week_end_date date, order_count long, order_total decimal(18,2), discount_total decimal(20,4), loyalty_earned long")
    dates = spark.createDataFrame([(dt.date(2024, 1, 7) + dt.timedelta(days=d),) for d in (-1, 0, 84, 85, 91, 92)], "report_date date")
    totals = windowed_totals(weekly, dates)
    assert [tuple(r)[3:] for r in totals.orderBy("report_date").collect()] == [
        (3, 10.25, 0.5, None), (5, 10.25, 0.75, 7), (2, None, 0.25, 7), (2, None, 0.25, 7)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # nothing is summed after weeks were copied to their report dates


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 5)
    _, weekly = _histories(spark, seed=5, customers=40)
    assert windowed_totals(weekly, features.week_ends(weekly)).rdd.getNumPartitions() >= weekly.count() / 5 > 20


def test_active_dates_are_marked_and_not_listed(spark):
    _, weekly = _histories(spark, seed=5, customers=5)
    plan = history.churn_periods(weekly, FIRST, LAST)._jdf.queryExecution().executedPlan().toString()
    assert "bit_or" in plan and "ObjectHashAggregate" not in plan


def test_survival_reads_its_periods_once(spark):
    made = spark.createDataFrame([(1, 1, FIRST, [(FIRST + WEEK, None, 3)]), (1, 2, FIRST, [])],
                                 "company_id long, customer_id long, observed_from date, periods array<struct<churned_from date, returned_on date, weeks long>>")
    found = history.survival(made, FIRST + 2 * WEEK)
    assert [tuple(r)[1:] for r in found.orderBy("week").collect()] == [(0, 2, 0, 0, 1.0), (1, 2, 1, 0, 0.5), (2, 1, 0, 1, 0.5)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_restated_reports_share_customers_among_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 5)
    _, weekly = _histories(spark, seed=5, customers=40)
    plan = history.restated_reports(weekly.withColumn("loaded_at", F.col("week_end_date").cast("timestamp_ntz")), FIRST, LAST)._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-weekly.count() // 5)}), REPARTITION_BY_NUM" in plan
