"""Physical-plan checks: pushdown, pruning, no needless shuffles, no Python in the hot path."""

from churnwise.plans import feature_jobs, model_jobs, report_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_scoring_has_no_shuffle(spark, sf_small):
    p = plan(model_jobs.predict_probability(spark, sf_small))
    assert "Exchange" not in p and not any(n in p for n in PYTHON_NODES)


def test_report_scan_is_pruned_and_filtered(spark, sf_small):
    p = plan(report_jobs.churner_filter(spark, sf_small))
    scan = p[p.index("PushedFilters"):]
    assert "GreaterThanOrEqual(week_end_date,2024-10-09)" in scan
    assert "loaded_at" not in p[p.index("ReadSchema"):][:400]


def test_trailing_totals_single_shuffle_with_partial_aggregation(spark, sf_small):
    p = plan(feature_jobs.trailing_totals(spark, sf_small))
    assert p.count("Exchange") == 1
    assert "partial_sum" in p


def test_rolling_totals_shuffle_weekly_rows_once_before_pairing(spark, sf_small):
    p = plan(report_jobs.rolling_trailing_totals(spark, sf_small))
    by_customer = [at for at in range(len(p)) if p.startswith("Exchange hashpartitioning(company_id", at)]
    # weekly rows travel once, already summed per customer and week; these sums move to their customer's task
    assert len(by_customer) == 2
    assert "partial_sum" in p[by_customer[1]:] and "partial_sum" not in p[by_customer[0]:by_customer[1]]
    assert p.index("BroadcastHashJoin") < by_customer[0]
