import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators import labels as lab
from churnwise.plans import feature_jobs as jobs
from churnwise.sources.tables import SUMMARY_SCHEMA, WEEKLY_SCHEMA

ORACLE_CASES = [
    (jobs.recency_days, jobs.RECENCY_DAYS_SQL),
    (jobs.active_periods, jobs.ACTIVE_PERIODS_SQL),
    (jobs.order_count_rates, jobs.ORDER_COUNT_RATES_SQL),
    (jobs.order_total_rates, jobs.ORDER_TOTAL_RATES_SQL),
    (jobs.lifetime_features, jobs.LIFETIME_FEATURES_SQL),
    (jobs.label_lifetime, jobs.LABEL_LIFETIME_SQL),
    (jobs.trailing_window_filter, jobs.TRAILING_WINDOW_FILTER_SQL),
    (jobs.trailing_totals, jobs.TRAILING_TOTALS_SQL),
    (jobs.label_weekly, jobs.LABEL_WEEKLY_SQL),
    (jobs.lifetime_training_set, jobs.LIFETIME_TRAINING_SET_SQL),
    (jobs.weekly_training_set, jobs.WEEKLY_TRAINING_SET_SQL),
    (jobs.churn_rate, jobs.CHURN_RATE_SQL),
    (jobs.label_threshold_grid, jobs.LABEL_THRESHOLD_GRID_SQL),
    (jobs.display_names, jobs.DISPLAY_NAMES_SQL),
]


AS_OF = dt.datetime(2024, 6, 30, 12, 0, 0)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat("2024-" + s if len(s) <= 11 else s)


# Hand-made summary rows with the expected lifetime features and default label.
EDGE_ROWS = [
    # earliest, latest, orders, total, recency, span, count rates, total rates, churned
    ("06-29 12:00", "06-29 12:00", 1, "40", 1, 0, (0, 0), (0, 0), 1),
    ("06-28 23:00", "06-29 01:00", 2, "80", 1, 0, (0, 0), (0, 0), 1),
    ("06-01 12:00", "06-08 12:00", 4, "100", 22, 7, (4, 4), (100, 100), 0),
    ("06-01 12:00", "06-09 12:00", 4, "100", 21, 8, (2, 4), (50, 100), 0),
    ("03-02 12:00", "04-01 12:00", 10, "500", 90, 30, (2, 10), (100, 500), 0),
    ("02-29 12:00", "03-31 12:00", 10, "500", 91, 31, (2, 5), (100, 250), 1),
    ("02-11 12:00", "06-30 12:00", 2, "200", 0, 140, (0.1, 0.4), (10, 40), 0),
    ("02-10 12:00", "06-30 12:00", 2, "210", 0, 141, (2 / 21, 0.4), (10, 42), 1),
    (None, None, 0, "0", None, None, (None, None), (None, None), 0),
]


def test_lifetime_edge_cases(spark):
    from decimal import Decimal
    rows = [(1, i, _ts(e), _ts(l), n, Decimal(t)) for i, (e, l, n, t, *_r) in enumerate(EDGE_ROWS)]
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    out = {r.customer_id: r for r in lab.with_lifetime_label(feat.lifetime_features(summary, AS_OF)).collect()}
    periods = {r.customer_id: r for r in feat.active_periods(summary).collect()}
    for i, (_e, _l, _n, _t, rec, span, (cw, cm), (tw, tm), churned) in enumerate(EDGE_ROWS):
        r = out[i]
        assert r.days_since_last_order == rec, i
        assert periods[i].span_days == span, i
        for got, want in [(r.avg_order_count_weekly, cw), (r.avg_order_count_monthly, cm),
                          (r.avg_order_total_weekly, tw), (r.avg_order_total_monthly, tm)]:
            assert (got is None and want is None) or got == pytest.approx(want), (i, got, want)
        assert r.churned == churned, i
    # The never-ordered row is labelled 0 and then dropped from the training set.
    assert lab.lifetime_training_set(feat.lifetime_features(summary, AS_OF)).count() == len(EDGE_ROWS) - 1


def test_negative_span_gives_null_rates(spark):
    from decimal import Decimal
    rows = [(1, 1, dt.datetime(2024, 6, 5), dt.datetime(2024, 6, 1), 3, Decimal("-5.00"))]
    r = feat.lifetime_features(spark.createDataFrame(rows, SUMMARY_SCHEMA), AS_OF).first()
    assert r.avg_order_count_weekly is None and r.avg_order_total_monthly is None


def test_weekly_window_cases(spark):
    from decimal import Decimal as D
    d = lambda s: dt.date.fromisoformat("2024-" + s)
    load = dt.datetime(2024, 7, 8)
    rows = [
        (1, 1, d("04-07"), 2, D("50.00"), D("1"), 5, load),       # on the start date, both thresholds
        (1, 2, d("03-31"), 9, D("900"), D("0"), 5, load),         # only before the window
        (1, 3, d("03-31"), 9, D("900"), D("0"), 5, load),
        (1, 3, d("04-07"), 1, D("100"), D("0"), 5, load),         # partly inside
        (1, 4, d("06-02"), 1, D("20"), D("0"), 5, load),
        (1, 4, d("06-09"), 1, D("29.99"), D("0"), 5, load),       # low spend
        (1, 5, d("07-07"), 3, D("90"), D("0"), 5, load),          # after as_of
        (1, 6, d("06-02"), 3, D("90"), D("0"), 5, load),
        (2, 6, d("06-02"), 3, D("90"), D("0"), 5, load),          # same id, other company
        (1, 7, d("06-02"), 3, D("90"), None, 5, load),            # every discount NULL
    ]
    weekly = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    out = {(r.company_id, r.customer_id): r
           for r in lab.with_weekly_label(feat.trailing_totals(weekly, AS_OF)).collect()}
    assert (1, 2) not in out
    assert out[(1, 1)].churned == 0
    assert out[(1, 3)].last12weeks_order_count == 1 and out[(1, 3)].churned == 1
    assert out[(1, 4)].last12weeks_order_total == pytest.approx(49.99) and out[(1, 4)].churned == 1
    assert out[(1, 5)].churned == 0
    assert (2, 6) in out and (1, 6) in out
    assert out[(1, 7)].last12weeks_discount_total is None
    assert lab.weekly_training_set(feat.trailing_totals(weekly, AS_OF)).where("customer_id = 7").count() == 0


def test_window_filter_is_pushed_to_scan(spark, sf_small):
    plan = jobs.trailing_totals(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "week_end_date" in plan.split("PushedFilters")[1][:200]
    assert "discount_total" in plan and "loaded_at" not in plan.split("ReadSchema")[1][:300]


def test_lifetime_features_have_no_shuffle(spark, sf_small):
    plan = jobs.lifetime_features(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_money_sum_is_exact_beyond_double_and_long_range(spark):
    from decimal import Decimal
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("m", T.DecimalType(20, 4))])
    rows = [(1, Decimal("0.1000")), (1, Decimal("0.2000")), (2, Decimal("9999999999999999.9999")),
            (2, Decimal("1.0001")), (3, None), (4, Decimal("123456789012.3456")), (4, Decimal("-0.0001"))]
    df = spark.createDataFrame(rows, schema)
    got = {r.k: r.s for r in df.groupBy("k").agg(feat.money_sum(df, "m").alias("s")).collect()}
    want = {r.k: r.s for r in df.groupBy("k").agg(F.sum("m").cast("double").alias("s")).collect()}
    assert got == want


def test_extreme_money_sums_are_exact(spark):
    from decimal import Decimal
    most = Decimal("9999999999999999.99")
    for kind, values in (("decimal(18,2)", [most] * 12 + [-most, Decimal("0.01")]), ("decimal(20,4)", [most] * 2000)):
        df = spark.createDataFrame([(v,) for v in values], "m decimal(20,4)").select(F.col("m").cast(kind).alias("m"))
        assert df.agg(feat.money_sum(df, "m")).first()[0] == float(sum(values))


def _outcomes(rows, date, days=84):
    """Plain version: totals up to a report date and whether the customer churned after it."""
    import datetime as dt
    add = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    out = {}
    for key in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == key]
        before = [r for r in own if date - dt.timedelta(days) <= r[2] <= date]
        after = [r for r in own if date < r[2] <= date + dt.timedelta(days)]
        if before:
            orders, spent = add([r[3] for r in after]), add([r[4] for r in after])
            churned = not after or (orders is not None and orders < 2) or (spent is not None and spent < 50)
            out[date, *key] = (*[None if (x := add([r[k] for r in before])) is None else float(x) for k in (3, 4, 5, 6)], int(churned))
    return out


def _histories(spark, seed=1, customers=40):
    """Made-up weekly histories with gaps, repeated weeks and missing figures."""
    import datetime as dt
    import random
    from decimal import Decimal
    rng, rows = random.Random(seed), []
    maybe = lambda v: None if rng.random() < 0.1 else v
    for customer in range(customers):
        for _ in range(rng.randint(1, 14)):
            rows.append((customer % 3, customer, dt.date(2024, 1, 7) + dt.timedelta(7 * rng.randint(0, 50)), maybe(rng.randint(0, 3)),
                         maybe(Decimal(rng.randint(-500, 9000)) / 100), maybe(Decimal(rng.randint(0, 90000)) / 10000), maybe(rng.randint(0, 9))))
    schema = ("company_id long, customer_id long, week_end_date date, order_count long, order_total decimal(18,2), "
              "discount_total decimal(20,4), loyalty_earned long")
    return rows, spark.createDataFrame(rows, schema)


def test_totals_with_outcome_equal_a_loop_over_dates(spark):
    import datetime as dt
    rows, weekly = _histories(spark)
    dates = [dt.date(2024, 4, 28), dt.date(2024, 6, 30), dt.date(2024, 7, 3), dt.date(2025, 9, 1)]
    want = {}
    for date in dates:
        want |= _outcomes(rows, date)
    found = feat.totals_with_outcome(weekly, spark.createDataFrame([(d,) for d in dates + dates[:1]], "report_date date")).collect()
    assert {tuple(r[:3]): tuple(None if v is None else v for v in r[3:]) for r in found} == want and len(found) == len(want)


def test_rows_after_the_report_date_change_only_the_outcome(spark):
    import datetime as dt
    _, weekly = _histories(spark)
    date = dt.date(2024, 6, 30)
    dates = spark.createDataFrame([(date,)], "report_date date")
    def found(rows):
        return {tuple(r[:3]): r for r in feat.totals_with_outcome(rows, dates).collect()}
    whole, cut = found(weekly), found(weekly.where(F.col("week_end_date") <= date))
    assert {k: r[3:7] for k, r in whole.items()} == {k: r[3:7] for k, r in cut.items()}
    assert all(r.churned == 1 for r in cut.values()) and any(r.churned == 0 for r in whole.values())


def test_nan_counts_as_missing_in_labels(spark):
    # Made-up feature rows for the test, with NaN where a rate would be.
    rows = [(1, 1, 5, float("nan"), 1.0, 1.0, 1.0), (1, 2, 500, float("nan"), 1.0, 1.0, 1.0),
            (1, 3, None, 0.05, 1.0, 1.0, 1.0)]
    cols = ("company_id long, customer_id long, days_since_last_order long, avg_order_count_weekly double, "
            "avg_order_count_monthly double, avg_order_total_weekly double, avg_order_total_monthly double")
    df = spark.createDataFrame(rows, cols)
    got = {r.customer_id: r.churned for r in lab.label_lifetime(df).collect()}
    assert got == {1: 0, 2: 1, 3: 1}
    assert lab.lifetime_training_set(df).count() == 0
