"""Loading raw tables into clean, durable tables.

`ingest_summary` writes the clean customer summary and its quarantine.
`merge_weekly_load` merges one load of weekly rows into the current
customer-week table, stored partitioned by week_end_date: only the week
partitions a load touches are read and rewritten (dynamic partition
overwrite). The merge keeps, per customer-week, the valid row with the
greatest loaded_at, so replaying a load or merging loads in another grouping
gives the same table.

Merged weeks are first written whole to a side table and copied into the
current table from there. A merge that stops while it replaces partitions
leaves the side table behind, and the next merge copies it again before it
reads the current table, so no earlier load's rows are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import validation as val
from churnwise.session import checkpoint_root
from churnwise.sources.store import overwrite_table, table_exists
from churnwise.sources.tables import WEEKLY_SCHEMA

#: Rows of one week that are merged and written together.
ROWS_PER_PART = 1 << 18


def ingest_summary(spark: SparkSession, summary: DataFrame, clean_path: str, rejects_path: str) -> None:
    """Write the clean summary (one row per customer) and the quarantine.

    The checked rows are checkpointed once, so both outputs come from the same
    computation and the input is read once.
    """
    checkpoint_root(spark)
    checked = val.summary_checks(summary).checkpoint()
    overwrite_table(val.summary_clean(checked), clean_path)
    overwrite_table(val.summary_rejects(checked), rejects_path)


def merge_weekly_load(spark: SparkSession, load: DataFrame, table_path: str, rejects_path: str,
                      load_id: str) -> None:
    """Merge one load into the current weekly table; one merge at a time per table.

    Merging a load again changes nothing, so every load is merged in full,
    whatever its id. Invalid rows are written to the quarantine under the load's id, replacing
    any earlier attempt of the same load, so a retried load never duplicates
    them.
    """
    # A load is read several times below; it must be a deterministic source
    # (files, or a streaming micro-batch, which Spark can re-read exactly).
    load = load.select(*val.WEEKLY_COLUMNS)
    (val.weekly_rejects(load).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(rejects_path))
    valid = val.weekly_valid(load)
    merged_path = _merged_path(table_path)
    _finish_stopped_merge(spark, table_path, merged_path)
    if not table_exists(spark, table_path):
        _write_by_week(_newest_by_week(valid), table_path)
        return
    # One row per calendar date at most, so the list of weeks is small enough to broadcast,
    # and Spark prunes the other week partitions with it. Valid week ends are Sundays.
    weeks = valid.where(F.dayofweek("week_end_date") == 1).select("week_end_date").distinct()
    touched = read_current_weekly(spark, table_path).join(F.broadcast(weeks), "week_end_date", "left_semi")
    overwrite_table(_newest_by_week(valid.unionByName(touched)), merged_path)
    _publish(spark, merged_path, table_path)


def _newest_by_week(rows: DataFrame) -> DataFrame:
    """The latest version of each customer-week, a week's rows in as few partitions as they need.

    Rows are shuffled once, by week and part of its customers, for the merge and for the files by week alike.
    """
    count, busiest = rows.groupBy("week_end_date").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    part = F.pmod(F.xxhash64("company_id", "customer_id"), F.lit(busiest // ROWS_PER_PART + 1))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_PART))
    dealt = rows.withColumn("_part", part).repartition(tasks, "week_end_date", "_part")
    return val.latest_versions(dealt, keys=[*val.WEEKLY_KEYS, "_part"]).drop("_part")


def _merged_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_merged"


def _publish(spark: SparkSession, merged_path: str, table_path: str) -> None:
    """Replace the weeks found in the side table, then empty it to mark them as done."""
    merged = spark.read.schema(WEEKLY_SCHEMA).parquet(merged_path)
    _write_by_week(merged, table_path)
    overwrite_table(spark.createDataFrame([], WEEKLY_SCHEMA), merged_path)


def _finish_stopped_merge(spark: SparkSession, table_path: str, merged_path: str) -> None:
    """Publish what an earlier merge wrote in full but may not have copied in full.

    Without Spark's success mark the side table is incomplete; the current
    table was then not touched yet.
    """
    if (table_exists(spark, f"{merged_path}/_SUCCESS")
            and not spark.read.schema(WEEKLY_SCHEMA).parquet(merged_path).isEmpty()):
        _publish(spark, merged_path, table_path)


def _write_by_week(rows: DataFrame, table_path: str) -> None:
    """Overwrite the touched week partitions with `rows`, which should come with a week's rows in few partitions."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_end_date").parquet(table_path))


def _stored_schema():
    fields = [f for f in WEEKLY_SCHEMA.fields if f.name != "week_end_date"]
    return T.StructType(fields + [T.StructField("week_end_date", T.DateType())])


def read_current_weekly(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table with columns in the weekly table's order."""
    return spark.read.schema(_stored_schema()).parquet(table_path).select(*val.WEEKLY_COLUMNS)
