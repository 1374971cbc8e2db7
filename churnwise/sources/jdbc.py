"""Reading a table from a relational database in parallel key ranges.

Spark's JDBC source splits the read into `num_partitions` queries over
ranges of `partition_column` between the bounds; the first range also takes
NULL keys and keys below the lower bound, the last range keys above the
upper bound, so every stored row is read exactly once whatever the bounds.
Bounds only shape the ranges. A filter on plain columns, such as a date
window, is pushed into each range's WHERE clause. A connection or query error
fails the job; it never turns into an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.tables import WEEKLY_SCHEMA

WEEKLY_CUSTOM_SCHEMA = ("company_id BIGINT, customer_id BIGINT, week_end_date DATE, order_count BIGINT, "
                        "order_total DECIMAL(18,2), discount_total DECIMAL(20,4), loyalty_earned BIGINT, "
                        "loaded_at TIMESTAMP_NTZ")


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """(min, max) of the key column, computed by the database in one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def read_ranges(spark: SparkSession, url: str, table: str, column: str = "customer_id",
                num_partitions: int = 64, bounds: tuple | None = None, properties: dict | None = None,
                custom_schema: str | None = WEEKLY_CUSTOM_SCHEMA, fetch_size: int = 10_000) -> DataFrame:
    """Every row of `table`, read by `num_partitions` parallel range queries."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if custom_schema:
        props.setdefault("customSchema", custom_schema)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def read_weekly(spark: SparkSession, url: str, table: str = "customer_tx_weekly", since=None,
                **kwargs) -> DataFrame:
    """The weekly table from a database, typed like the Parquet table; with
    `since`, only weeks ending on or after that date (pushed to the database)."""
    df = read_ranges(spark, url, table, **kwargs).select(*WEEKLY_SCHEMA.fieldNames())
    if since is not None:
        df = df.where(F.col("week_end_date") >= F.lit(since))
    return df
