"""Table layout helpers for plain Parquet folders: partition replacement and versions.

A table that must be replaced atomically is written as a new version folder
``<table>/v=<n>``; Spark's commit protocol writes ``_SUCCESS`` only after every
task committed, so readers take the highest version that has it. A writer that is
stopped midway leaves an uncommitted folder that readers never see, and the next
run writes a higher version. Old versions are kept; retention is the operator's
choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop path object and file system of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark output."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    p, fs = hadoop_fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and committed(spark, f"{table.rstrip('/')}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:06d}"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the latest committed version, or None when there is none."""
    vs = versions(spark, table)
    return version_path(table, vs[-1]) if vs else None


def next_version_path(spark: SparkSession, table: str) -> str:
    """Folder for a new version, above every existing folder (committed or not)."""
    p, fs = hadoop_fs(spark, table)
    highest = 0
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                highest = max(highest, int(name[2:]))
    return version_path(table, highest + 1)


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` clustered on ``columns`` for a partitioned write (Spark's REBALANCE hint)."""
    return df.hint("rebalance", *columns)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it writes.

    With dynamic partition overwrite a rerun over the same input replaces its
    partitions instead of appending, and partitions it does not touch are kept.

    The rows are first rebalanced on the partition columns, so each task writes few
    partitions and each partition gets few files; AQE splits a partition larger
    than the advisory size (a busy date) over several tasks instead of one.
    """
    (
        rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a Parquet table and restore a column order (partition columns come last on read)."""
    return spark.read.parquet(path).select(*columns)
