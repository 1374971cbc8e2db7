"""Invariants of the jobs that train and use forests (smallest data set)."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import importance as imp
from churnwise.operators import models
from churnwise.operators.models import LinearModel
from churnwise.operators.scaling import ScalerStats
from churnwise.plans import model_jobs, quality_jobs, report_jobs
from churnwise.plans.model_jobs import RECENCY_RULE
from churnwise.plans.training import trained
from churnwise.profiles import LIFETIME_FEATURES
from churnwise.sources import tables


def test_forest_facts_and_importances(spark, sf_small):
    facts = {r.profile: r for r in model_jobs.forest_fit(spark, sf_small).collect()}
    assert facts["lifetime"].trees == 200 and facts["weekly"].trees == 200
    assert facts["lifetime"].importance_sum == pytest.approx(1.0)
    assert list(facts["weekly"].features)[0] == "last12weeks_order_count"
    imps = model_jobs.impurity_importance(spark, sf_small).where("profile = 'lifetime'").orderBy(F.desc("importance"))
    top = [r.feature for r in imps.limit(2).collect()]
    assert "days_since_last_order" in top


def test_top_factors_shares(spark, sf_small):
    rows = model_jobs.model_top_factors(spark, sf_small).collect()
    for profile in ("lifetime", "weekly"):
        mine = [r for r in rows if r.profile == profile]
        assert [r.rank for r in mine] == [1, 2] or sorted(r.rank for r in mine) == [1, 2]
        assert sum(r.share for r in mine) == pytest.approx(100.0)


def test_top_factor_ties_and_zero_total(spark):
    df = imp.importance_frame(spark, ["a", "b", "c", "d", "e"], [0.2, 0.4, 0.2, 0.1, 0.1], "p")
    rows = imp.top_factors(df).orderBy("rank").collect()
    assert [r.feature for r in rows] == ["b", "a"]
    assert [round(r.share, 1) for r in rows] == [66.7, 33.3]
    zero = imp.top_factors(imp.importance_frame(spark, ["a", "b"], [0.0, 0.0], "p")).collect()
    assert all(r.share is None for r in zero)


def test_bundle_roundtrip_scores_identically(spark, sf_small):
    rows = {r.profile: r for r in model_jobs.model_bundle_roundtrip(spark, sf_small).collect()}
    assert rows["lifetime"].mismatches == 0 and rows["weekly"].mismatches == 0
    assert list(rows["lifetime"].features) == list(LIFETIME_FEATURES) and rows["lifetime"].trees == 200


def test_weekly_report_is_consistent(spark, sf_small):
    table = model_jobs.score_weekly_table(spark, sf_small)
    report = report_jobs.next_week_report(spark, sf_small)
    churners = table.where("churn_prediction = 1").select("company_id", "customer_id")
    assert sorted(map(tuple, churners.collect())) == sorted(
        map(tuple, report.select("company_id", "customer_id").collect()))
    summary = report_jobs.report_summary(spark, sf_small).first()
    assert summary.churn_count == report.count()
    by_company = model_jobs.at_risk_by_company(spark, sf_small)
    assert by_company.agg(F.sum("predicted_churners")).first()[0] == summary.churn_count
    factors = {(r.top_factor_1, r.top_factor_2) for r in report.collect()}
    assert len(factors) <= 1


def test_cross_validated_auc(spark, sf_small):
    rows = {r.fold: r for r in model_jobs.cross_validated_auc(spark, sf_small).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    sizes = [rows[f].test_rows for f in range(1, 6)]
    assert max(sizes) - min(sizes) <= 2 and rows[0].test_rows == sum(sizes)
    aucs = [rows[f].auc for f in range(1, 6)]
    assert rows[0].auc == pytest.approx(sum(aucs) / 5)
    assert rows[0].spread == pytest.approx(pd.Series(aucs).std(ddof=0))


def test_permutation_importance_matches_brute_force(spark):
    # Made-up rows for the test; the rule model only looks at days_since_last_order.
    rows = [(float(d), 1.0, 2.0, 3.0, 4.0) for d in [10, 300, 500, 20, 700, 280, 5, 900, 100, 271]]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in LIFETIME_FEATURES))
    out = {r.feature: r for r in imp.permutation_importance(RECENCY_RULE, df, list(LIFETIME_FEATURES), 10, 42).collect()}
    for f in LIFETIME_FEATURES[1:]:
        assert out[f].importance_mean == 0.0 and out[f].importance_std == 0.0
    # Brute force with the same permutations over the same row order.
    indexed = sorted((r._row, r.days_since_last_order) for r in
                     imp.row_index(RECENCY_RULE.predict(df).select(*LIFETIME_FEATURES, F.col("churn_prediction").alias("_base")),
                                   42, "_row").collect())
    days = [d for _, d in indexed]
    base = [int(d > 270) for d in days]
    perms = imp._affine_permutations(len(days), len(LIFETIME_FEATURES) * 10, 42)[:10]
    losses = []
    for a, b in perms:
        pred = [int(days[(a * i + b) % len(days)] > 270) for i in range(len(days))]
        losses.append(1 - sum(p == q for p, q in zip(pred, base)) / len(days))
    assert out["days_since_last_order"].importance_mean == pytest.approx(sum(losses) / 10)
    assert out["days_since_last_order"].importance_std == pytest.approx(pd.Series(losses).std(ddof=0))


def test_permuted_rows_are_dealt_by_how_many_are_scored(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(imp, "forest_tasks", lambda rows: asked.append(rows) or 13)
    df = spark.createDataFrame([(float(k), 1.0, 2.0, 3.0, 4.0) for k in range(20)], ", ".join(f"{f} double" for f in LIFETIME_FEATURES))
    out = imp.permutation_importance(RECENCY_RULE, df, list(LIFETIME_FEATURES), 10, 42)
    assert asked == [20 * 10 * 5] and ", 13)" in out._jdf.queryExecution().toString()


def test_scored_rows_of_one_block_are_dealt_to_many_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(tables, "summary", lambda spark, data_dir, read=tables.summary: read(spark, data_dir).coalesce(1))
    found = models.dealt_for_scoring(tables.summary(spark, sf_small))
    sizes = [len(part) for part in found.rdd.glom().collect()]
    assert sum(sizes) == tables.summary(spark, sf_small).count() and len(sizes) >= 12 and max(sizes) <= 12


def test_feature_drift_deals_rows_by_date_before_the_percentiles(spark, sf_small):
    plan = report_jobs.weekly_feature_drift(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_single_row_permutation_is_zero(spark):
    df = spark.createDataFrame([(300.0, 1.0, 2.0, 3.0, 4.0)], ", ".join(f"{f} double" for f in LIFETIME_FEATURES))
    out = imp.permutation_importance(RECENCY_RULE, df, list(LIFETIME_FEATURES)).collect()
    assert all(r.importance_mean == 0.0 for r in out)


def test_coefficient_importance_is_nonnegative(spark, sf_small):
    rows = model_jobs.coefficient_importance(spark, sf_small).collect()
    assert len(rows) == 9 and all(r.importance >= 0 for r in rows)
    life = sorted((r for r in rows if r.profile == "lifetime"), key=lambda r: -r.importance)
    assert life[0].feature in ("days_since_last_order", "avg_order_count_weekly")


def test_report_csv_is_written_in_key_order(spark, sf_small):
    import csv
    import glob
    import os
    from churnwise.session import local_fs_path
    from churnwise.sources.store import output_path
    rows = report_jobs.next_week_report(spark, sf_small).count()
    folder = local_fs_path(output_path(spark, sf_small, "next_week_report_csv"))
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as fh:
            data = list(csv.reader(fh))
        assert data[0][:2] == ["company_id", "customer_id"]
        lines += [(int(r[0]), int(r[1])) for r in data[1:]]
    assert len(lines) == rows and lines == sorted(lines)


def test_model_calibration_bins(spark, sf_small):
    rows = model_jobs.model_calibration(spark, sf_small).collect()
    m = model_jobs.train_lifetime(spark, sf_small).first()
    assert sum(r.rows for r in rows) == m.test_rows
    for r in rows:
        assert 1 <= r.decile <= 10 and r.lower <= r.mean_probability <= r.upper
        assert 0.0 <= r.churn_share <= 1.0


def test_calibration_on_known_scores(spark):
    from churnwise.operators import evaluation as ev
    # Made-up scores for the test.
    df = spark.createDataFrame([(1, 0.95), (1, 0.91), (0, 0.92), (0, 0.05), (1, 1.0), (0, 0.0)],
                               "churned int, churn_probability double")
    got = {r.decile: (r.rows, round(r.churn_share, 6)) for r in ev.calibration(df).collect()}
    assert got == {10: (4, 0.75), 1: (2, 0.0)}


def test_training_report_follows_from_the_confusion_counts(spark, sf_small):
    rows = {(r.profile, r.label): r for r in model_jobs.training_report(spark, sf_small).collect()}
    assert len(rows) == 10
    for name in ("lifetime", "weekly"):
        result = trained(spark, sf_small, name)
        c = result.confusion
        one = rows[name, "1"]
        assert one.support == result.test_churned == c[1, 0] + c[1, 1]
        assert one.precision == pytest.approx(c[1, 1] / (c[1, 1] + c[0, 1])) and one.recall == pytest.approx(c[1, 1] / one.support)
        assert rows[name, "accuracy"].f1 == pytest.approx(result.accuracy) and rows[name, "accuracy"].support == result.test_rows
        assert spark.read.parquet(result.bundle_path + "/report").count() == 5


def test_linear_model_keeps_its_scores_when_reloaded(spark, tmp_path):
    scaler = ScalerStats(("a", "b"), (1.0, 10.0), (2.0, 5.0))
    LinearModel("made up", ["a", "b"], scaler, [0.5, -2.0], 0.25).save(spark, str(tmp_path / "linear"))
    model = LinearModel.load(spark, str(tmp_path / "linear"))
    rows = spark.createDataFrame([(1, 3.0, 10.0), (2, 1.0, 20.0), (3, None, 1.0)], "id int, a double, b double")
    got = {r.id: r for r in model.predict(rows).collect()}
    assert got[1].churn_probability == pytest.approx(1 / (1 + math.exp(-0.75))) and got[1].churn_prediction == 1
    assert got[2].churn_probability == pytest.approx(1 / (1 + math.exp(3.75))) and got[2].churn_prediction == 0
    assert got[3].churn_probability is None and got[3].churn_prediction is None
    assert model.importances() == [0.5, 2.0]


def test_linear_scoring_is_one_linear_function(spark, sf_small):
    rows = model_jobs.linear_scoring(spark, sf_small).toPandas()
    full = rows.dropna(subset=["churn_probability"])
    full = full[full.churn_probability.between(1e-9, 1 - 1e-9)]
    sums = full[[c for c in rows.columns if c.startswith("last12weeks")]].astype(float)
    x = np.column_stack([(sums - sums.mean()) / sums.std(), np.ones(len(full))])
    odds = np.log(full.churn_probability / (1 - full.churn_probability))
    fitted, *_ = np.linalg.lstsq(x, odds, rcond=None)
    assert np.abs(x @ fitted - odds).max() < 1e-4
    assert len(rows[["top_factor_1", "top_factor_2"]].drop_duplicates()) == 1


def test_feature_drift_values_and_counts(spark, tmp_path):
    # Made-up dated copies: recency is 0 to 99 days before, 10 days more after; one row without dates.
    rows = []
    for as_of, more in ((dt.datetime(2024, 9, 30), 0), (dt.datetime(2024, 12, 30), 10)):
        rows += [(1, i, as_of, as_of - dt.timedelta(days=i + more + 7), as_of - dt.timedelta(days=i + more), 2, None) for i in range(100)]
        rows += [(1, 200, as_of, None, None, 0, None)]
    spark.createDataFrame(rows, "company_id long, customer_id long, snapshot_at timestamp_ntz, earliest_tx_date timestamp_ntz, "
                                "latest_tx_date timestamp_ntz, order_count long, order_total decimal(18,2)"
                          ).write.parquet(str(tmp_path / "customer_tx_snapshots.parquet"))
    got = {(r.feature, r.probability): r for r in quality_jobs.feature_drift(spark, str(tmp_path)).collect()}
    assert len(got) == 35
    median = got["days_since_last_order", 0.5]
    assert (median.value_before, median.value_after, median.shift, median.n_before, median.n_after) == (49, 59, 10, 100, 100)
    assert got["avg_order_count_weekly", 0.95].value_after == 2.0
    assert got["avg_order_total_weekly", 0.5].n_after == 0 and got["avg_order_total_weekly", 0.5].shift is None


def test_retention_uplift_counts_both_dates(spark, sf_small):
    uplift = report_jobs.retention_uplift_by_company(spark, sf_small).collect()
    swapped = {r.company_id: r for r in report_jobs.retention_uplift_by_company(
        spark, sf_small, dt.date(2024, 12, 29), dt.date(2024, 9, 29)).collect()}
    weekly = spark.read.parquet(sf_small + "/customer_tx_weekly.parquet").toPandas()
    for date, column in ((dt.date(2024, 9, 29), "active_before"), (dt.date(2024, 12, 29), "active_after")):
        inside = weekly[(weekly.week_end_date >= date - dt.timedelta(days=84)) & (weekly.week_end_date <= date)]
        assert sum(r[column] for r in uplift) == len(inside[["company_id", "customer_id"]].drop_duplicates())
    assert len(uplift) == len(swapped) > 0
    for r in uplift:
        assert r.active_before + r.active_after > 0
        assert swapped[r.company_id].share_change == (None if r.share_change is None else -r.share_change)
