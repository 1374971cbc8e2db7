"""Streaming ingestion of weekly loads and streaming trailing totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.operators.validation import latest_versions
from churnwise.plans.ingest import merge_weekly_load
from churnwise.profiles import DEFAULT_AS_OF
from churnwise.sources.store import dataset_tag
from churnwise.sources.tables import WEEKLY_SCHEMA

KEYS = ["company_id", "customer_id"]


def _run(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def weekly_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEEKLY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def batch_load_id(checkpoint_path: str, batch_id: int) -> str:
    """Name of one micro-batch of the stream that keeps its progress in `checkpoint_path`."""
    return f"{dataset_tag(checkpoint_path)}-{batch_id:012d}"


def run_weekly_ingest(spark: SparkSession, source_path: str, table_path: str, rejects_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Merge every arriving micro-batch into the current customer-week table.

    Each micro-batch is one load: invalid rows go to the quarantine under the
    batch's id and valid rows are merged (latest loaded_at wins). A batch
    replayed after a restart leaves both as they are. Batch ids hold the
    stream's checkpoint folder, so several streams can feed one table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_weekly_load(spark, batch, table_path, rejects_path, load_id=batch_load_id(checkpoint_path, batch_id))

    writer = (weekly_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now)


def run_weekly_totals(spark: SparkSession, source_path: str, totals_path: str, checkpoint_path: str,
                      as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Keep trailing 12-week totals per customer up to date as rows arrive.

    A streaming aggregation holds the running sums in the state store; in
    update mode each micro-batch emits only the customers whose totals
    changed, and they are written to a changelog partitioned by batch id
    (replacing that partition on a replay). `current_totals` reads the
    newest row per customer.
    """
    window = feat.trailing_window_filter(weekly_stream(spark, source_path, max_files_per_trigger), as_of)
    sums = window.groupBy(*KEYS).agg(*feat.sum_weekly_columns(window))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(totals_path))

    writer = (sums.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now)


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Newest totals per customer from the changelog."""
    log = spark.read.parquet(totals_path)
    latest = latest_versions(log, keys=KEYS, order_col="batch_id")
    return latest.select(*KEYS, "last12weeks_order_count", "last12weeks_order_total",
                         "last12weeks_discount_total", "last12weeks_loyalty_earned")
