import math

import pytest

from churnwise.operators import evaluation as ev
from churnwise.operators import ranking
from churnwise.operators.models import RULE_FOREST, ForestModel, ForestSettings, forest_tasks
from churnwise.operators.scaling import apply_scaler, fit_scaler
from churnwise.plans import model_jobs as jobs

ORACLE_CASES = [
    (jobs.scaler_fit, jobs.SCALER_FIT_SQL),
    (jobs.scaler_apply, jobs.SCALER_APPLY_SQL),
    (jobs.class_weights, jobs.CLASS_WEIGHTS_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
]


def test_split_quotas_and_stability(spark, sf_mid):
    out = jobs.stratified_split(spark, sf_mid)
    counts = {(r["split"], r["churned"]): r["count"] for r in out.groupBy("split", "churned").count().collect()}
    n = sum(counts.values())
    n1 = counts.get(("train", 1), 0) + counts.get(("test", 1), 0)
    t = math.ceil(n / 5)
    assert counts[("test", 0)] + counts[("test", 1)] == t
    assert counts[("test", 1)] == (2 * t * n1 + n) // (2 * n)
    # Same choice whatever the partitioning.
    again = ranking.stratified_split(jobs._training_set(spark, sf_mid).repartition(3), "churned", 42)
    a = sorted(map(tuple, out.collect()))
    b = sorted(map(tuple, again.select("company_id", "customer_id", "churned", "split").collect()))
    assert a == b


def test_rank_handles_a_large_group_of_copies(spark):
    # Made-up rows for the test: one value repeated many times plus distinct ones.
    rows = [(1, 7)] * 500 + [(1, i) for i in range(100)] + [(0, i) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, v int")
    ranked = ranking.rank_within(df, ["v"], group="g", partitions=6)
    got = sorted((r.g, r._rank, r.v) for r in ranked.collect())
    for g in (0, 1):
        ranks = [x[1] for x in got if x[0] == g]
        assert ranks == list(range(len(ranks)))
        vals = [x[2] for x in sorted((x for x in got if x[0] == g), key=lambda x: x[1])]
        assert vals == sorted(vals)


def test_quota_rounding():
    assert ranking.holdout_quotas(10, 2) == (2, 0) or ranking.holdout_quotas(10, 2) == (1, 1)
    assert sum(ranking.holdout_quotas(101, 30)) == 21


def test_scaler_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = fit_scaler(df, ["a", "b"])
    assert stats.means == (2.0, 5.0)
    assert stats.scales[0] == pytest.approx(0.816496580927726) and stats.scales[1] == 1.0
    assert [r.b for r in apply_scaler(df, stats).collect()] == [0.0, 0.0, 0.0]


def test_class_weights_small(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "churned int")
    w = {r.churned: r.weight for r in ev.class_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "churned int, score double")
    assert ev.roc_auc(df).first().auc == pytest.approx(0.875)
    assert ev.roc_auc_binned(df).first().auc == pytest.approx(0.875)


def test_report_when_class_never_predicted(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "churned int, churn_prediction int")
    rep = {r.label: r for r in ev.classification_report(ev.confusion_matrix(df)).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].f1 == 0.0
    assert rep["accuracy"].precision is None and rep["accuracy"].f1 == pytest.approx(1 / 3)


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = jobs.roc_auc(spark, sf_mid).first()
    binned = jobs.roc_auc_binned(spark, sf_mid).first()
    assert abs(exact.auc - binned.auc) <= 0.005
    assert (exact.positives, exact.negatives) == (binned.positives, binned.negatives)


def test_exact_auc_agrees_with_spark_ml(spark, sf_mid):
    scored = jobs._recency_scored(spark, sf_mid)
    auc, pos, neg = ev.exact_auc(scored, "churned", "score")
    assert auc == pytest.approx(ev.evaluator_auc(scored, "churned", "score"), abs=1e-12)


def test_a_filter_on_predictions_does_not_run_the_forest_again(spark):
    rows = spark.createDataFrame([(float(k % 7), float(k % 5), k % 2) for k in range(100)] + [(None, 1.0, 0)], "a double, b double, churned int")
    train = rows.dropna()
    model = ForestModel.fit(train, "small", ["a", "b"], fit_scaler(train, ["a", "b"]), ForestSettings(num_trees=2, max_depth=2))
    scored = model.predict(rows)
    calls = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("UDF(")
    assert calls(scored.where("churn_prediction = 1")) == calls(scored) > 0
    assert scored.count() == 101 and [tuple(r)[3:] for r in scored.where("a is null").collect()] == [(None, None)]


def test_rule_forests_keep_no_table_of_nodes_and_are_the_same_trees(spark):
    train = spark.createDataFrame([(float(k % 37), float(k % 11), int(k % 37 > 20)) for k in range(400)], "a double, b double, churned int")
    scaler = fit_scaler(train, ["a", "b"])
    fit = lambda keep: ForestModel.fit(train, "small", ["a", "b"], scaler, ForestSettings(num_trees=5, keep_nodes=keep)).forest
    kept, sent = fit(True), fit(False)
    assert kept.getCacheNodeIds() and not sent.getCacheNodeIds() and not RULE_FOREST.keep_nodes
    assert kept.toDebugString.split("\n")[1:] == sent.toDebugString.split("\n")[1:]
    assert all(forest_tasks(n) % 12 == 0 for n in (0, 1, 1_700_000, 10_000_000))
