"""Approximate numbers of active customers from stored weekly summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**12 registers of a byte: a standard error of 1.6%, and 4 kB per company and week at most.
PRECISION = 12
#: Longer spans are merged from spans of so many weeks.
STEP = 4


def weekly_sketches(weekly: DataFrame) -> DataFrame:
    """One distinct-count summary per company and week: company_id, week_end and sketch.

    A week ends on its Sunday. Repeated and corrected rows count once.
    """
    return weekly.groupBy("company_id", F.next_day(F.date_sub("week_end_date", 1), "Sunday").alias("week_end")).agg(
        F.hll_sketch_agg("customer_id", PRECISION).alias("sketch"))


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Write each week's summaries, replacing those of the same weeks and leaving all others."""
    sketches.repartition("week_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_end").parquet(path)


def rolling_active(sketches: DataFrame, first, last, spans=(4, 12, 52)) -> DataFrame:
    """Active customers per company over the last `spans` weeks (multiples of 4) at every Sunday from first to last.

    Spans are merged from the summaries alone. Those of 4 weeks are merged first, and longer ones from them.
    """
    def merged(rows: DataFrame, steps: int, days: int) -> DataFrame:
        """Each week end's union with the summaries 1 to steps - 1 times so many days before it."""
        ends = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda k: F.date_add("week_end", k * days))
        return (rows.select("company_id", F.explode(ends).alias("week_end"), "sketch").where(F.col("week_end") <= F.lit(last))
                .groupBy("company_id", "week_end").agg(F.hll_union_agg("sketch").alias("sketch")))

    short = merged(sketches, STEP, 7)
    found = None
    for span in spans:
        rows = (short if span == STEP else merged(short, span // STEP, 7 * STEP)).select(
            "company_id", "week_end", F.lit(span).alias("weeks"), F.hll_sketch_estimate("sketch").alias("active_customers"))
        found = rows if found is None else found.union(rows)
    return found.where(F.col("week_end") >= F.lit(first))
