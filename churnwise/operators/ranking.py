"""Exact, reproducible ranks over large tables, and the stratified split built on them.

A global rank per group is usually written as `row_number()` over a window
partitioned by the group; with a two-valued group (a class label) that puts
all rows in two tasks. Here the rows are range-partitioned on
(group, order columns, salt) instead, each range partition is sorted and
checkpointed, and a row's rank is its position inside its partition plus the
number of rows of its group in all earlier partitions. The offsets come from a
count per (partition, group), a table bounded by partitions x groups, joined
back by broadcast. The salt (a per-row id) only orders rows that are equal in
every order column, i.e. exact copies, which are interchangeable; it lets a
large group of copies spread over several range partitions.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def rank_within(df: DataFrame, order_cols, group: str | None = None, name: str = "_rank",
                partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based rank of each row within its group by `order_cols`."""
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keyed = (df.withColumn("_grp", F.col(group) if group else F.lit(0))
             .withColumn("_salt", F.monotonically_increasing_id()))
    ordered = keyed.repartitionByRange(partitions, F.col("_grp"), *order, F.col("_salt"))
    frozen = ordered.sortWithinPartitions(F.col("_grp"), *order, F.col("_salt")).checkpoint()
    located = (frozen.withColumn("_id", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright("_id", _POS_BITS))
               .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    blocks = located.groupBy("_pid", "_grp").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", "_grp", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = located.join(F.broadcast(offsets), ["_pid", "_grp"])
    return (ranked.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_offset")).cast("bigint"))
            .drop("_grp", "_salt", "_id", "_pid", "_pos", "_first", "_offset"))


def row_hash(columns, seed: int) -> list:
    """Order columns that shuffle rows reproducibly for a seed: two independent
    64-bit hashes of the row's values."""
    cols = [F.col(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *cols), F.hash(F.lit(seed), *cols).cast("bigint")]


def holdout_quotas(n: int, n1: int, test_fraction: float = 0.2) -> tuple:
    """Test rows per class (class 0, class 1) for an exact stratified split.

    t = ceil(n * fraction) test rows in all; class 1 gets its share rounded
    half up, floor((2 t n1 + n) / (2 n)), and class 0 the rest.
    """
    if n == 0:
        return 0, 0
    t = math.ceil(n * Fraction(test_fraction).limit_denominator(10 ** 6))
    t1 = (2 * t * n1 + n) // (2 * n)
    return t - t1, t1


def stratified_split(df: DataFrame, label: str = "churned", seed: int = 42,
                     test_fraction: float = 0.2, name: str = "split") -> DataFrame:
    """Add `name` ('train' or 'test'): exact per-class test quotas, the same on
    every run with the same seed and rows, whatever the partitioning.

    Within each class the rows with the smallest seeded hash are the test rows.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n1 = int(counts.get(1, 0))
    n = int(sum(counts.values()))
    q0, q1 = holdout_quotas(n, n1, test_fraction)
    ranked = rank_within(df, row_hash(df.columns, seed), group=label, name="_class_rank")
    quota = F.when(F.col(label) == 1, F.lit(q1)).otherwise(F.lit(q0))
    return (ranked.withColumn(name, F.when(F.col("_class_rank") < quota, F.lit("test")).otherwise(F.lit("train")))
            .drop("_class_rank"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "churned", seed: int = 42,
                     name: str = "fold") -> DataFrame:
    """Add `name` in 1..k: rows dealt round-robin in seeded-hash order within
    each class, so each class's fold sizes differ by at most one."""
    ranked = rank_within(df, row_hash(df.columns, seed), group=label, name="_class_rank")
    return ranked.withColumn(name, (F.col("_class_rank") % k + 1).cast("int")).drop("_class_rank")


def row_index(df: DataFrame, seed: int = 42, name: str = "_row") -> DataFrame:
    """A dense 0..n-1 index in seeded-hash order (copies take adjacent values)."""
    return rank_within(df, row_hash(df.columns, seed), name=name)
