"""Writing job outputs as Parquet tables under the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import work_path


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep outputs of
    different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "tables", dataset_tag(data_dir), name)


def overwrite_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the table at `path` with `df`. Re-running with the same input
    leaves the same table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def table_version(spark: SparkSession, path: str) -> str:
    """A short name for the present content of a table: it changes when files are added or replaced."""
    fs, hpath = _file_system(spark, path)
    files = sorted(spark.read.parquet(path).inputFiles())
    return dataset_tag(repr((files, fs.getContentSummary(hpath).getLength(), fs.getFileStatus(hpath).getModificationTime())))
