"""Scoring helpers shared by the table, upload and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def risk_verdict(scored: DataFrame, prediction: str = "churn_prediction") -> DataFrame:
    """'high' for prediction 1, 'low' for 0, NULL otherwise."""
    p = F.col(prediction)
    return scored.withColumn("risk", F.when(p == 1, F.lit("high")).when(p == 0, F.lit("low")))


def churner_filter(scored: DataFrame, prediction: str = "churn_prediction") -> DataFrame:
    """Rows predicted to churn; 0 and NULL predictions are dropped."""
    return scored.where(F.col(prediction) == 1)


def churn_count(scored: DataFrame, prediction: str = "churn_prediction") -> DataFrame:
    """One row with the number of predicted churners (0 when none)."""
    return scored.agg(F.count_if(F.col(prediction) == 1).cast("bigint").alias("churn_count"))
