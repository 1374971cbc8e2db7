import csv
import datetime as dt
import glob
import hashlib
import os

import pytest

from churnwise.advice.enrich import NOT_CONFIGURED, with_advice
from churnwise.errors import EmptyInputError
from churnwise.plans import report_jobs
from churnwise.plans.report_jobs import ORDER_COUNT_RULE, churn_report
from churnwise.sources import requests as req
from churnwise.sources.tables import REQUEST_SCHEMA, WEEKLY_SCHEMA

ORACLE_CASES = [
    (report_jobs.churn_count, report_jobs.CHURN_COUNT_SQL),
    (report_jobs.churner_filter, report_jobs.CHURNER_FILTER_SQL),
    (report_jobs.report_projection, report_jobs.REPORT_PROJECTION_SQL),
    (report_jobs.rolling_trailing_totals, report_jobs.ROLLING_TRAILING_TOTALS_SQL),
]


F5 = ["days_since_last_order", "avg_order_count_weekly", "avg_order_count_monthly",
      "avg_order_total_weekly", "avg_order_total_monthly"]


def _payloads(spark, payloads):
    t = dt.datetime(2024, 12, 1)
    return spark.createDataFrame([(i, t, "api", p) for i, p in enumerate(payloads)], REQUEST_SCHEMA)


def test_request_parse_cases(spark):
    # Made-up payloads for the test, one per case.
    good = '"avg_order_count_weekly": 1, "avg_order_count_monthly": 2, "avg_order_total_weekly": 3, "avg_order_total_monthly": 4'
    cases = {
        0: ('{"days_since_last_order": 70, ' + good + '}', 70.0, []),
        1: ('{"days_since_last_order": "70", ' + good + ', "extra": [1, 2]}', 70.0, []),
        2: ('{"days_since_last_order": " 7e1 ", ' + good + '}', 70.0, []),
        3: ('{' + good + '}', None, ["days_since_last_order"]),
        4: ('{"DAYS_SINCE_LAST_ORDER": 70, ' + good + '}', None, ["days_since_last_order"]),
        5: ('{"days_since_last_order": "abc", ' + good + '}', None, ["days_since_last_order"]),
        6: ('{"days_since_last_order": true, ' + good + '}', None, ["days_since_last_order"]),
        7: ('{"days_since_last_order": NaN, ' + good + '}', None, ["days_since_last_order"]),
        8: ('{"days_since_last_order": {"a": 1}, ' + good + '}', None, ["days_since_last_order"]),
        9: ('{"days_since_last_order": -5e6, ' + good + '}', -5e6, []),
        10: ('{"days_since_last_order": 70, ' + good, None, ["payload"]),
        11: ("[]", None, ["payload"]),
        12: ("null", None, ["payload"]),
        13: ("", None, ["payload"]),
        14: ("{}", None, F5),
        15: ('{"days_since_last_order": Infinity, ' + good + '}', None, ["days_since_last_order"]),
        16: ("{'days_since_last_order': 70}", None, ["payload"]),
        17: ('{"days_since_last_order": 70, ' + good + '} trailing', None, ["payload"]),
        18: ('{"days_since_last_order": 70, ' + good + '}{"a": 1}', None, ["payload"]),
        20: ('{"days_since_last_order": 70, ' + good + '},{"_end":"1"}] and more', None, ["payload"]),
        19: ('{"days_since_last_order": 70, ' + good + '}, {"a": 1}', None, ["payload"]),
    }
    out = {r.request_id: r for r in req.parse_requests(_payloads(spark, [c[0] for c in cases.values()])).collect()}
    for i, (_p, days, errors) in cases.items():
        assert out[i].days_since_last_order == days, i
        assert list(out[i].errors) == errors, i


def test_advice_only_once_per_prompt_and_errors_isolated(spark, tmp_path):
    calls = str(tmp_path / "calls")
    os.makedirs(calls)

    def advice(prompt):
        # Made-up advice service for the test: records each call in a file.
        digest = hashlib.md5(prompt.encode("utf-8")).hexdigest()
        with open(os.path.join(calls, digest), "a") as fh:
            fh.write("x")
        if prompt == "boom":
            raise RuntimeError("service down")
        return "  advice:" + digest + "\n"

    rows = spark.createDataFrame([(i, p) for i, p in enumerate(["a", "b", "a", "boom", "a"])], "id int, prompt string")
    out = {r.id: r for r in with_advice(rows, advice).collect()}
    assert out[0].recommendations == "advice:" + hashlib.md5(b"a").hexdigest()
    assert out[0].advice_status == "ok" and out[3].advice_status == "error" and "service down" in out[3].recommendations
    assert sorted(os.path.getsize(os.path.join(calls, f)) for f in os.listdir(calls)) == [1, 1, 1]
    none = with_advice(rows, None).collect()
    assert {r.advice_status for r in none} == {"not_configured"} and none[0].recommendations == NOT_CONFIGURED


def test_saved_replies_are_not_asked_for_again(spark, tmp_path):
    calls, replies = str(tmp_path / "calls"), "file://" + str(tmp_path / "replies")
    os.makedirs(calls)

    class TaskStopped(BaseException):
        """Made up for the test: ends the task, as a lost executor would."""

    def advice(prompt):
        with open(os.path.join(calls, prompt), "a") as fh:
            fh.write("x")
        return "tip " + prompt

    def stopping(prompt):
        if len(os.listdir(calls)) == 3:
            raise TaskStopped
        return advice(prompt)

    rows = spark.createDataFrame([(i, f"p{i}") for i in range(6)], "id int, prompt string")
    with pytest.raises(Exception):
        with_advice(rows, stopping, parallel_calls=1, reply_dir=replies)
    out = with_advice(rows, advice, parallel_calls=1, reply_dir=replies).collect()
    assert sorted(r.recommendations for r in out) == [f"tip p{i}" for i in range(6)]
    assert [os.path.getsize(os.path.join(calls, f)) for f in sorted(os.listdir(calls))] == [1] * 6


def test_report_fails_on_empty_window(spark):
    from decimal import Decimal
    rows = [(1, 1, dt.date(2020, 1, 5), 1, Decimal("10.00"), None, None, dt.datetime(2020, 1, 6))]
    weekly = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    with pytest.raises(EmptyInputError):
        churn_report(spark, weekly, ORDER_COUNT_RULE)


def test_report_summary_statuses(spark):
    s = report_jobs.report_summary_frame(spark, 0, ORDER_COUNT_RULE, lambda p: "never").first()
    assert (s.churn_count, s.recommendations, s.advice_status) == (0, "", "skipped")
    s = report_jobs.report_summary_frame(spark, 3, ORDER_COUNT_RULE, None).first()
    assert s.advice_status == "not_configured" and list(s.top_factors) == ["last12weeks_order_count", "last12weeks_order_total"]

    def fail(_):
        raise ValueError("no")
    s = report_jobs.report_summary_frame(spark, 3, ORDER_COUNT_RULE, fail).first()
    assert s.advice_status == "error" and "no" in s.recommendations


def test_report_history_jobs_agree(spark, sf_small):
    trend = {r.report_date: r for r in report_jobs.weekly_churn_trend(spark, sf_small).collect()}
    rolling = report_jobs.rolling_trailing_totals(spark, sf_small)
    per_date = {r.report_date: r["count"] for r in rolling.groupBy("report_date").count().collect()}
    assert per_date == {d: r.customers for d, r in trend.items()}


def test_factor_importances_print_to_three_decimals():
    from churnwise.advice.prompts import factor_lines
    text = factor_lines([("Days Since Last Order", 0.0625), ("Average Weekly Order Count", 0.4)])
    assert text == "- Days Since Last Order (importance 0.062)\n- Average Weekly Order Count (importance 0.400)"


def test_weekly_feature_drift_values_are_near_their_rank(spark, sf_small):
    import math
    drift = report_jobs.weekly_feature_drift(spark, sf_small).collect()
    rolling = report_jobs.rolling_trailing_totals(spark, sf_small).toPandas()
    by_key = {(r.report_date, r.feature): r for r in drift}
    dates = sorted({r.report_date for r in drift})
    for (d, f), r in list(by_key.items())[:60]:
        values = sorted(v for v in rolling.loc[rolling.report_date == d, f].dropna().tolist())
        if not values:
            continue
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(i - math.ceil(p * n)) for i in positions) <= max(1, 0.01 * n)
        i = dates.index(d)
        if i > 0 and (dates[i - 1], f) in by_key and by_key[(dates[i - 1], f)].p50 is not None and r.p50 is not None:
            assert r.p50_change == r.p50 - by_key[(dates[i - 1], f)].p50


def test_cohort_prompt_names_the_factors_in_order():
    from churnwise.advice.prompts import cohort_prompt
    text = cohort_prompt(["last12weeks_order_total", "last12weeks_order_count"])
    assert 0 < text.index("last12weeks_order_total") < text.index("last12weeks_order_count")
    assert cohort_prompt(["b", "a"]) == cohort_prompt(["b", "a"]) != cohort_prompt(["a", "b"])
