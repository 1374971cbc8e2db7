"""Scoring requests as they arrive, once per request id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root
from churnwise.sources.requests import earliest_per_request, parse_requests
from churnwise.sources.tables import REQUEST_SCHEMA
from churnwise.streaming.weekly import _run

OUTPUT_COLUMNS = ["request_id", "received_at", "days_since_last_order", "avg_order_count_weekly",
                  "avg_order_count_monthly", "avg_order_total_weekly", "avg_order_total_monthly",
                  "errors", "churn_prediction"]


def run_request_scoring(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                        model, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Parse and score each request id's earliest arrival.

    A streaming aggregation keeps the earliest arrival per id in the state
    store, across micro-batches and restarts. Each micro-batch emits the ids
    that it holds, and their rows are written under the batch id, replacing
    that partition if the batch is replayed. An earlier arrival that comes
    late thus replaces the row; `scored_requests` reads the newest per id.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    earliest = earliest_per_request(reader.parquet(source_path))

    def score(batch: DataFrame, batch_id: int) -> None:
        # A request with a problem has a NULL feature, so the model gives it
        # a NULL prediction while the parsed values stay as parsed.
        scored = model.predict(parse_requests(batch))
        (scored.select(*OUTPUT_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_path))

    writer = earliest.writeStream.outputMode("update").foreachBatch(score).option("checkpointLocation", checkpoint_path)
    return _run(writer, available_now)


def scored_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """The scored requests, one row per request id: the one of its last micro-batch."""
    rows = F.struct(*[c for c in OUTPUT_COLUMNS if c != "request_id"])
    return (spark.read.parquet(output_path).groupBy("request_id").agg(F.max_by(rows, "batch_id").alias("_r"))
            .select("request_id", "_r.*").select(*OUTPUT_COLUMNS))
