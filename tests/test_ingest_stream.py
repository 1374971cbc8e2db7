import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from churnwise.operators import validation as val
from churnwise.plans import ingest
from churnwise.sources.tables import REQUEST_SCHEMA, WEEKLY_SCHEMA
from churnwise.streaming import requests as sreq
from churnwise.streaming import weekly as sweek
from churnwise.operators.models import RuleModel
from churnwise.profiles import LIFETIME_FEATURES


def _t(day, hour=2):
    return dt.datetime(2024, 12, day, hour)


# Made-up weekly deliveries for the tests: repeats, corrections, late rows and invalid rows.
ROWS = [
    (1, 10, dt.date(2024, 12, 1), 2, D("20.00"), D("1.0000"), 5, _t(2)),
    (1, 10, dt.date(2024, 12, 1), 2, D("20.00"), D("1.0000"), 5, _t(2)),      # exact re-delivery
    (1, 10, dt.date(2024, 12, 1), 3, D("25.00"), D("1.0000"), 6, _t(9)),      # corrected later
    (1, 10, dt.date(2024, 12, 8), 1, D("5.00"), None, None, _t(9)),
    (1, 11, dt.date(2024, 12, 1), 1, D("-4.00"), D("0.0000"), -1, _t(2)),     # refund week
    (2, 10, dt.date(2024, 12, 1), 4, D("40.00"), None, 8, _t(16)),            # late row
    (2, 10, dt.date(2024, 12, 1), 9, D("90.00"), None, 8, _t(3)),             # older version arrives later
    (2, 12, dt.date(2024, 12, 3), 1, D("1.00"), None, 1, _t(4)),              # not a Sunday
    (2, 13, dt.date(2024, 12, 8), -1, D("1.00"), None, 1, _t(10)),            # bad count
    (2, 14, dt.date(2024, 12, 8), 1, None, None, 1, _t(10)),                  # null total
]


def _df(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*val.WEEKLY_COLUMNS).collect())


def test_merge_is_independent_of_load_grouping_and_replay(spark, tmp_path):
    expected = _rows(val.latest_versions(val.weekly_valid(_df(spark, ROWS))))
    assert len(expected) == 4
    one = str(tmp_path / "one")
    ingest.merge_weekly_load(spark, _df(spark, ROWS), one, one + "_q", "all")
    assert _rows(ingest.read_current_weekly(spark, one)) == expected
    many = str(tmp_path / "many")
    order = [ROWS[5:], ROWS[:2], ROWS[2:5]]
    for i, part in enumerate(order):
        ingest.merge_weekly_load(spark, _df(spark, part), many, many + "_q", f"load-{i}")
    assert _rows(ingest.read_current_weekly(spark, many)) == expected
    ingest.merge_weekly_load(spark, _df(spark, order[0]), many, many + "_q", "load-0")
    assert _rows(ingest.read_current_weekly(spark, many)) == expected
    rejects = spark.read.parquet(many + "_q")
    assert sorted(r.reason for r in rejects.collect()) == ["bad_count", "not_sunday", "null_total"]
    assert os.path.isdir(os.path.join(many, "week_end_date=2024-12-01"))


def test_summary_ingest_rerun_is_stable(spark, tmp_path):
    from churnwise.sources.tables import SUMMARY_SCHEMA
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, 1, ts, ts, 1, D("5.00")), (1, 1, ts, ts, 1, D("5.00")), (1, 2, ts, ts, 1, D("5.00")),
            (1, 2, ts, ts, 2, D("5.00")), (1, 3, None, ts, 1, D("5.00")), (1, 4, None, None, 0, D("0.00")),
            (1, 5, ts, ts, 0, D("1.00")), (None, 6, ts, ts, 1, D("1.00"))]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    clean, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    for _ in range(2):
        ingest.ingest_summary(spark, df, clean, rejects)
        got_clean = sorted(r.customer_id for r in spark.read.parquet(clean).collect())
        got_rejects = sorted((r.customer_id, r.reason) for r in spark.read.parquet(rejects).collect())
        assert got_clean == [1, 4]
        assert got_rejects == [(2, "conflict"), (2, "conflict"), (3, "one_date"), (5, "bad_count"), (6, "null_key")]


def _land(spark, rows, folder, name):
    _df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_ingest_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table, rejects, ckpt = str(tmp_path / "cur"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    src = os.path.join(landing, "files")
    os.makedirs(src)
    _df(spark, ROWS[:4]).coalesce(1).write.mode("append").parquet(src)
    sweek.run_weekly_ingest(spark, src, table, rejects, ckpt, max_files_per_trigger=1)
    _df(spark, ROWS[4:7]).coalesce(1).write.mode("append").parquet(src)
    _df(spark, ROWS[7:]).coalesce(1).write.mode("append").parquet(src)
    sweek.run_weekly_ingest(spark, src, table, rejects, ckpt, max_files_per_trigger=1)
    expected = _rows(val.latest_versions(val.weekly_valid(_df(spark, ROWS))))
    assert _rows(ingest.read_current_weekly(spark, table)) == expected
    sweek.run_weekly_ingest(spark, src, table, rejects, ckpt)   # nothing new: unchanged
    assert _rows(ingest.read_current_weekly(spark, table)) == expected
    assert spark.read.parquet(rejects).count() == 3


def test_stream_totals_match_batch(spark, tmp_path):
    from churnwise.operators import features as feat
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    _df(spark, ROWS[:5]).coalesce(1).write.mode("append").parquet(src)
    sweek.run_weekly_totals(spark, src, out, ckpt, as_of=dt.datetime(2024, 12, 20))
    _df(spark, ROWS[5:]).coalesce(1).write.mode("append").parquet(src)
    sweek.run_weekly_totals(spark, src, out, ckpt, as_of=dt.datetime(2024, 12, 20))
    got = sorted(tuple(r) for r in sweek.current_totals(spark, out).collect())
    want = sorted(tuple(r) for r in feat.trailing_totals(_df(spark, ROWS), dt.datetime(2024, 12, 20)).collect())
    assert got == want


def test_request_stream_scores_each_id_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    p = '{"days_since_last_order": %d, "avg_order_count_weekly": 1, "avg_order_count_monthly": 1, "avg_order_total_weekly": 1, "avg_order_total_monthly": 1}'
    t = dt.datetime(2024, 12, 1)
    first = [(1, t, "api", p % 300), (1, t + dt.timedelta(seconds=5), "api", p % 300), (2, t, "form", "[]"),
             (4, t + dt.timedelta(hours=1), "api", p % 300)]
    second = [(1, t + dt.timedelta(minutes=3), "api", p % 300), (3, t + dt.timedelta(minutes=4), "api", p % 5),
              (4, t + dt.timedelta(minutes=1), "form", p % 7)]
    model = RuleModel(LIFETIME_FEATURES, "days_since_last_order > 270", [1, 0, 0, 0, 0])
    spark.createDataFrame(first, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    sreq.run_request_scoring(spark, src, out, ckpt, model)
    spark.createDataFrame(second, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    sreq.run_request_scoring(spark, src, out, ckpt, model)
    rows = sreq.scored_requests(spark, out).collect()
    got = {r.request_id: r for r in rows}
    assert sorted(r.request_id for r in rows) == [1, 2, 3, 4]
    assert got[1].received_at == t and got[1].churn_prediction == 1
    assert list(got[2].errors) == ["payload"] and got[2].churn_prediction is None
    assert got[3].churn_prediction == 0
    # The earlier arrival of request 4 is in the later file.
    assert got[4].received_at == t + dt.timedelta(minutes=1) and got[4].churn_prediction == 0


def test_latest_versions_keeps_wide_decimals_exact(spark):
    rows = [
        (1, 1, dt.date(2024, 12, 1), 1, D("-1.25"), D("-1.2345"), None, _t(1)),
        (1, 1, dt.date(2024, 12, 1), 2, D("9.99"), D("9999999999999999.9999"), 7, _t(3)),
        (1, 2, dt.date(2024, 12, 1), 3, None, D("-9999999999999999.9999"), -4, _t(2)),
        (1, 2, dt.date(2024, 12, 1), 4, D("1.00"), None, 1, _t(1)),
        (1, 3, dt.date(2024, 12, 8), 5, D("0.01"), D("-0.0001"), 0, _t(5)),
    ]
    df = _df(spark, rows)
    got = _rows(val.latest_versions(df))
    # The same choice through the struct path (a string column forces it).
    forced = df.withColumn("tag", F.lit("x"))
    via_struct = sorted(tuple(r)[:-1] for r in val.latest_versions(forced).select(*val.WEEKLY_COLUMNS, "tag").collect())
    assert got == via_struct
    assert got == sorted([tuple(r) for r in [rows[1], rows[2], rows[4]]])


def test_stream_replay_after_a_stop_inside_a_batch(spark, tmp_path):
    # A stop after the merge but before the stream recorded the batch: the
    # restarted stream replays batch 0, which is in the table already.
    src = str(tmp_path / "src")
    table, rejects, ckpt = str(tmp_path / "cur"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    _df(spark, ROWS).coalesce(1).write.mode("append").parquet(src)
    ingest.merge_weekly_load(spark, _df(spark, ROWS), table, rejects, load_id=sweek.batch_load_id(ckpt, 0))
    before = _rows(ingest.read_current_weekly(spark, table))
    sweek.run_weekly_ingest(spark, src, table, rejects, ckpt)
    assert _rows(ingest.read_current_weekly(spark, table)) == before
    assert spark.read.parquet(rejects).count() == 3


def test_second_stream_and_second_load_add_their_rows(spark, tmp_path):
    table, rejects = str(tmp_path / "cur"), str(tmp_path / "q")
    for k, rows in enumerate((ROWS[:5], ROWS[5:])):
        src = str(tmp_path / f"src{k}")
        _df(spark, rows).coalesce(1).write.parquet(src)
        sweek.run_weekly_ingest(spark, src, table, rejects, str(tmp_path / f"ckpt{k}"))
    expected = _rows(val.latest_versions(val.weekly_valid(_df(spark, ROWS))))
    assert _rows(ingest.read_current_weekly(spark, table)) == expected
    other = str(tmp_path / "other")
    for rows in (ROWS[:5], ROWS):
        ingest.merge_weekly_load(spark, _df(spark, rows), other, rejects, load_id="full")
    assert _rows(ingest.read_current_weekly(spark, other)) == expected


def test_merge_stopped_while_it_replaces_weeks_loses_nothing(spark, tmp_path, monkeypatch):
    table, rejects = str(tmp_path / "cur"), str(tmp_path / "q")
    ingest.merge_weekly_load(spark, _df(spark, ROWS[:5]), table, rejects, "first")
    write = ingest._write_by_week

    def stop(rows, path):
        # Made-up stop: one touched week has lost its rows and the new ones are not there yet.
        write(rows.where("week_end_date <> DATE '2024-12-01'"), path)
        shutil.rmtree(os.path.join(path, "week_end_date=2024-12-01"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "_write_by_week", stop)
    with pytest.raises(RuntimeError):
        ingest.merge_weekly_load(spark, _df(spark, ROWS[5:]), table, rejects, "second")
    monkeypatch.setattr(ingest, "_write_by_week", write)
    assert len(_rows(ingest.read_current_weekly(spark, table))) < 4
    ingest.merge_weekly_load(spark, _df(spark, ROWS[5:]), table, rejects, "second")
    assert _rows(ingest.read_current_weekly(spark, table)) == _rows(val.latest_versions(val.weekly_valid(_df(spark, ROWS))))


def test_a_merge_shuffles_its_rows_once_and_keeps_weeks_together(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_PART", 10)
    rows = [(1, k % 25, dt.date(2024, 1, 7 + 7 * (k % 2)), k, D(k), None, None, dt.datetime(2024, 2, 1) + dt.timedelta(hours=k)) for k in range(100)]
    merged = ingest._newest_by_week(spark.createDataFrame(rows, WEEKLY_SCHEMA))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.order_count for r in merged.collect()) == list(range(50, 100))
    homes = merged.withColumn("home", F.spark_partition_id()).groupBy("week_end_date").agg(F.count_distinct("home").alias("n")).collect()
    assert all(r.n <= 6 for r in homes)
