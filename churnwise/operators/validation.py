"""Input validation, quarantine and the current (latest-version) weekly table.

Summary rows and weekly rows are checked in a fixed order; a failing row keeps
all its columns and gains the code of the first check it fails. Exact copies
are collapsed by a hash aggregation on all columns (map-side partial
aggregation folds a large group of copies before it is shuffled); conflicts are
found by counting distinct versions per key and joining that count back,
rather than a window over the key, so one hot key never has to be sorted in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.tables import SUMMARY_SCHEMA, WEEKLY_SCHEMA

SUMMARY_KEYS = ["company_id", "customer_id"]
WEEKLY_KEYS = ["company_id", "customer_id", "week_end_date"]
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()
WEEKLY_COLUMNS = WEEKLY_SCHEMA.fieldNames()


def _summary_row_reason() -> Column:
    e, l, n = F.col("earliest_tx_date"), F.col("latest_tx_date"), F.col("order_count")
    return (F.when(F.col("company_id").isNull() | F.col("customer_id").isNull(), "null_key")
            .when(e.isNull() != l.isNull(), "one_date")
            .when(e > l, "date_order")
            .when(n.isNull() | (n < 0) | ((n == 0) & e.isNotNull()) | ((n > 0) & e.isNull()), "bad_count")
            .when(F.col("order_total").isNull(), "null_total"))


def summary_checks(summary: DataFrame) -> DataFrame:
    """Distinct summary rows, each with `reason` (NULL when it passes every check)."""
    distinct = summary.select(*SUMMARY_COLUMNS).distinct()
    versions = (distinct.where(F.col("company_id").isNotNull() & F.col("customer_id").isNotNull())
                .groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("_versions")))
    checked = distinct.join(versions, SUMMARY_KEYS, "left")
    reason = F.coalesce(_summary_row_reason(), F.when(F.col("_versions") > 1, F.lit("conflict")))
    return checked.select(*SUMMARY_COLUMNS, reason.alias("reason"))


def summary_clean(checked: DataFrame) -> DataFrame:
    """One row per customer among rows that pass every check."""
    return checked.where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS)


def summary_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def weekly_row_reason() -> Column:
    """First failing check of a weekly row, or NULL. Refund weeks and NULL
    discounts or points are valid."""
    n = F.col("order_count")
    return (F.when(F.col("company_id").isNull() | F.col("customer_id").isNull()
                   | F.col("week_end_date").isNull(), "null_key")
            # dayofweek: 1 is Sunday.
            .when(F.dayofweek("week_end_date") != 1, "not_sunday")
            .when(n.isNull() | (n < 0), "bad_count")
            .when(F.col("order_total").isNull(), "null_total")
            .when(F.col("loaded_at").isNull(), "no_load_time"))


def weekly_rejects(weekly: DataFrame) -> DataFrame:
    """Failing weekly rows (copies kept) with the first failing check's code."""
    return (weekly.select(*WEEKLY_COLUMNS, weekly_row_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def weekly_valid(weekly: DataFrame) -> DataFrame:
    return weekly.select(*WEEKLY_COLUMNS).where(weekly_row_reason().isNull())


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def _carriers(df: DataFrame, column: str):
    """Fixed-width columns that carry `column` exactly through an aggregation
    buffer, and the expression that rebuilds it; None when there are none."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, _FIXED_WIDTH) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18):
        return [(column, c)], lambda: F.col(column)
    if isinstance(dtype, T.DecimalType) and dtype.precision - dtype.scale <= 18:
        # Integer part and fraction in units of 10^-scale, both exact bigints.
        whole = F.floor(c)
        hi, lo = f"_{column}_hi", f"_{column}_lo"
        parts = [(hi, whole.cast("bigint")), (lo, ((c - whole) * F.lit(10 ** dtype.scale)).cast("bigint"))]
        wide = T.DecimalType(38, dtype.scale)
        return parts, lambda: (F.col(hi).cast(wide) + F.col(lo).cast(wide) / F.lit(10 ** dtype.scale)).cast(dtype)
    return None


def latest_versions(rows: DataFrame, keys=WEEKLY_KEYS, order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest `order_col`.

    Rows of one key with equal `order_col` must be identical (re-deliveries).
    Each other column is taken with max_by over `order_col`, a mergeable
    aggregate with fixed-width buffers, so Spark runs it as a hash aggregation
    with map-side partial results; wide decimals travel as two exact bigints.
    Columns that cannot travel that way fall back to max over a struct led by
    `order_col` (a sort-based aggregation, also partial on the map side).
    """
    others = [c for c in rows.columns if c not in keys and c != order_col]
    carried = {c: _carriers(rows, c) for c in others}
    if any(v is None for v in carried.values()) or _carriers(rows, order_col) is None:
        best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
        return (rows.groupBy(*keys).agg(best)
                .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col] + others])
                .select(*rows.columns))
    staged = rows.select(*keys, order_col, *[expr.alias(name) for c in others for name, expr in carried[c][0]])
    o = F.col(order_col)
    aggs = [F.max(o).alias(order_col)]
    aggs += [F.max_by(name, o).alias(name) for c in others for name, _ in carried[c][0]]
    out = staged.groupBy(*keys).agg(*aggs)
    return out.select(*[F.col(c) if c in keys or c == order_col else carried[c][1]().alias(c) for c in rows.columns])
