"""Intermediate tables that outlive executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from churnwise.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it read back.

    It cuts the lineage: a later stage that loses an executor reads the files again
    instead of repeating the work before them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_path(spark, name: str) -> str:
    """A new folder for this run in the shared folder named by spark.checkpoint.dir."""
    return work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")
