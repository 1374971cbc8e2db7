"""The quality reports on small invented tables whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from churnwise.operators import quality as qual
from churnwise.operators.history import restated_reports

SUNDAY = dt.date(2024, 6, 2)
NEXT = SUNDAY + dt.timedelta(7)
WEEKLY = ("company_id long, customer_id long, week_end_date date, order_count long, order_total decimal(18,2), "
          "discount_total decimal(20,4), loyalty_earned long, loaded_at timestamp_ntz")


def _loaded(days, hours=0):
    return dt.datetime(2024, 6, 2) + dt.timedelta(days=days, hours=hours)


def _weekly(spark):
    zero = D("0.0000")
    return spark.createDataFrame([
        (1, 1, SUNDAY, 2, D("20.00"), zero, 1, _loaded(1)),
        (1, 1, SUNDAY, 2, D("20.00"), zero, 1, _loaded(1)),  # delivered twice
        (1, 1, SUNDAY, 3, D("25.00"), zero, 1, _loaded(8)),  # corrected, and late to the hour
        (1, 1, SUNDAY, 3, D("19.00"), zero, 1, _loaded(5)),
        (1, 1, NEXT, 1, D("-4.00"), None, 1, _loaded(14, 23)),  # a refund, one hour before it is late
        (1, 2, SUNDAY, 1, None, zero, None, _loaded(30)),
        (2, 1, SUNDAY, 1, D("5.00"), zero, 0, _loaded(1)),
    ], WEEKLY)


def test_weekly_quality_report(spark):
    found = qual.weekly_quality_report(_weekly(spark)).orderBy("company_id").collect()
    assert [r.asDict() for r in found] == [
        {"company_id": 1, "rows": 6, "exact_repeats": 1, "corrected_weeks": 1, "late_rows": 2, "refund_rows": 1,
         "null_total": 1, "null_discount": 1, "null_loyalty": 1},
        {"company_id": 2, "rows": 1, "exact_repeats": 0, "corrected_weeks": 0, "late_rows": 0, "refund_rows": 0,
         "null_total": 0, "null_discount": 0, "null_loyalty": 0}]


def test_weekly_corrections_show_the_first_and_last_load(spark):
    found = qual.weekly_corrections(_weekly(spark)).collect()
    assert [tuple(r) for r in found] == [(1, 1, SUNDAY, 3, _loaded(1), _loaded(8), D("20.00"), D("25.00"))]


def test_summary_quality_report(spark):
    day = dt.datetime(2024, 6, 2, 12)
    rows = [
        (1, 1, day, day + dt.timedelta(hours=23), 2, D("9.00")),  # less than a day between its orders
        (1, 1, day, day + dt.timedelta(hours=23), 2, D("9.00")),
        (1, 2, day, day + dt.timedelta(days=40), 2, D("9.00")),  # last order after the reference time
        (1, 3, None, None, 0, D("0.00")),
        (2, 3, day, day + dt.timedelta(days=1), 2, D("9.00")),  # an id that company 1 has too
    ]
    summary = spark.createDataFrame(rows, "company_id long, customer_id long, earliest_tx_date timestamp_ntz, "
                                          "latest_tx_date timestamp_ntz, order_count long, order_total decimal(18,2)")
    found = qual.summary_quality_report(summary, dt.datetime(2024, 7, 1)).orderBy("company_id").collect()
    assert [r.asDict() for r in found] == [
        {"company_id": 1, "rows": 4, "customers": 3, "repeated_rows": 1, "never_ordered": 1, "zero_span": 1, "after_as_of": 1, "shared_ids": 1},
        {"company_id": 2, "rows": 1, "customers": 1, "repeated_rows": 0, "never_ordered": 0, "zero_span": 0, "after_as_of": 0, "shared_ids": 1}]


def test_duplicate_requests_tell_retries_from_reused_ids(spark):
    rows = [(1, _loaded(0), "a"), (1, _loaded(2), "a"), (2, _loaded(1), "a"), (2, _loaded(0), "b"), (2, _loaded(3), "a"), (3, _loaded(0), "a")]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, payload string")
    found = qual.duplicate_requests(requests).orderBy("request_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, _loaded(0), _loaded(2), 1, True), (2, 3, _loaded(0), _loaded(3), 2, False)]


def test_restated_reports_follow_each_version(spark):
    weekly = _weekly(spark).where("company_id = 1")
    got = [tuple(r) for r in restated_reports(weekly, SUNDAY, NEXT).collect()]
    # Read on Tuesday 4 June, the first version counts. On 11 June it is the one loaded on 10 June, and the refund isn't
    # there yet. Customer 2's row has no total and is not valid.
    assert sorted(got) == [(SUNDAY, 1, 1, 1, 1, 0, D("20.00"), D("25.00")), (NEXT, 1, 1, 1, 1, 0, D("25.00"), D("21.00"))]
