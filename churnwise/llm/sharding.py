"""Deal documents into shards of near equal bytes with sampled splitters.

Records are ordered by a hash of their text and then their id, so that equal texts lie
side by side. A size-weighted sample of these keys gives quantile boundaries for many
more ranges than there are shards. Each range is summed exactly, and a range that is
overfull is subdivided where its running total crosses a shard's share. Only ids, sizes
and hashes are shuffled.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

#: What a record takes besides its text.
ROW_BYTES = 8


def _range_of(records: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """Add `part`, the number of the key range that a record falls in."""
    def find(batches):
        for batch in batches:
            keys = zip(batch.column("text_hash").to_pylist(), batch.column("row_hash").to_pylist(), strict=True)
            parts = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield pa.record_batch([*batch.columns, parts], names=[*batch.schema.names, "part"])

    return records.mapInArrow(find, records.withColumn("part", F.lit(0)).schema)


def assign_shards(docs: DataFrame, shards: int = 24, ranges: int = 1024, sample: int = 65_536,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give each document a shard and a gapless slot in it.

    Size is the text's UTF-8 bytes plus 8, and shards' sizes differ by about one document
    at most. A null text has no bytes. Rows with equal or null ids are separate records.
    Returns doc_id, size, text_crc32, shard and slot.

    ranges: key ranges that are summed and numbered in parallel; raise it with the data,
    so that a range of ids and sizes fits a task comfortably. sample: keys drawn for their
    boundaries. Both change how evenly tasks are loaded, not how even shards are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = saved(docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)), F.lit(1)).alias("row_hash"),
    ), "records")
    # the smallest values of -log(u) / size are a sample weighted by size, without replacement
    uniform = (F.pmod(F.xxhash64("row_hash", F.lit(2)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = (records.select("text_hash", "row_hash", (-F.log(uniform) / F.col("size")).alias("turn"))
             .orderBy("turn").limit(sample).select("text_hash", "row_hash").collect())
    keys = sorted(map(tuple, drawn))
    splitters = sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []

    placed = _range_of(records, splitters)
    inside = Window.partitionBy("part").orderBy("text_hash", "row_hash", "doc_id", "size")
    placed = placed.withColumns({"until": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
                                 "nth": F.row_number().over(inside)})
    placed = saved(placed, "ranges")
    sums = sorted(placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    total = sum(r["bytes"] for r in sums)
    starts, before, rows = [], 0, 0
    for part in sums:
        starts.append((part["part"], before, rows))
        before, rows = before + part["bytes"], rows + part["n"]
    starts = docs.sparkSession.createDataFrame(starts, "part int, bytes_before long, rows_before long")
    middle = F.col("bytes_before") + F.col("until") - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / float(max(total, 1))), F.lit(shards - 1)).cast("int")
    dealt = placed.join(starts, "part").select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("nth"))
    first = dealt.groupBy("shard").agg(F.min("nth").alias("first"))
    return dealt.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                             (F.col("nth") - F.col("first")).alias("slot"))
