"""Choosing between forecast models and keeping track of the one in use."""

import pytest
from churnwise.operators.models import ForestModel, ForestSettings, forest_tasks
from churnwise.operators.scaling import fit_scaler
from churnwise.profiles import WEEKLY_FEATURES

SCHEMA = "churned int, " + ", ".join(f"{f} double" for f in WEEKLY_FEATURES)


def _rows(spark, flip=0):
    """Invented customers: those with few orders churn, or the other way round."""
    return spark.createDataFrame([(int(k < 30) ^ flip, *[float(k * n) for n in (1, 2, 3, 4)]) for k in range(60)] + [(1, None, 1.0, 2.0, 3.0)], SCHEMA)


def test_a_forest_is_unpacked_by_few_tasks_and_does_not_depend_on_where_its_rows_are(spark):
    rows = _rows(spark).dropna()
    scaler = fit_scaler(rows, WEEKLY_FEATURES)
    fit = lambda train: ForestModel.fit(train, "weekly", WEEKLY_FEATURES, scaler, ForestSettings(num_trees=3, max_depth=2))
    train = rows.repartition(64)
    model = fit(train)
    assert model.forest.toDebugString.split("\n")[1:] == fit(rows.repartition(3)).forest.toDebugString.split("\n")[1:]
    columns = [*WEEKLY_FEATURES, "churn_probability"]
    once = model.predict_once(train, columns)
    assert once.rdd.getNumPartitions() == forest_tasks(60) < forest_tasks(1 << 24)
    assert sorted(once.collect()) == sorted(model.predict(train).select(*columns).collect())
    assert "UDF" not in once._jdf.queryExecution().toString()  # readers don't score again
