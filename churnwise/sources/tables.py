"""Typed access to the four input tables.

Tables are read from Parquet by name under a data folder. Only the columns a
job selects are read (Catalyst prunes the scan) and filters on plain columns
reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise.errors import MissingColumnError

SUMMARY_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("earliest_tx_date", T.TimestampNTZType()),
    T.StructField("latest_tx_date", T.TimestampNTZType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_total", T.DecimalType(18, 2)),
])

WEEKLY_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("week_end_date", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_total", T.DecimalType(18, 2)),
    T.StructField("discount_total", T.DecimalType(20, 4)),
    T.StructField("loyalty_earned", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("days_since_last_order", T.StringType()),
    T.StructField("avg_order_count_weekly", T.StringType()),
    T.StructField("avg_order_count_monthly", T.StringType()),
    T.StructField("avg_order_total_weekly", T.StringType()),
    T.StructField("avg_order_total_monthly", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("notes", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "customer_tx_summary": SUMMARY_SCHEMA,
    "customer_tx_weekly": WEEKLY_SCHEMA,
    "score_batch": UPLOAD_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and check that it carries the expected columns.

    The file's own types are kept; the declared schema is only checked by
    column name, so a wider stored type never silently truncates.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected = SCHEMAS.get(name)
    if expected is not None:
        require_columns(df, expected.fieldNames())
        df = df.select(*expected.fieldNames())
    return df


def require_columns(df: DataFrame, columns) -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(missing)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_tx_summary")


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_tx_weekly")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_batch")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")
