"""Idempotent writes to partitioned Parquet tables.

Plain Parquet has no transactions, so every job writes whole partitions that
include a run or batch id, with dynamic partition overwrite: rerunning the same
batch replaces exactly what that batch wrote before and touches nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` to ``path``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clustered(df: DataFrame, partition_cols: list[str], order_cols: list[str] = ()) -> DataFrame:
    """Rows range-partitioned by the folder columns (then ``order_cols``) and sorted.

    Each task then holds a contiguous slice of folders, so a write produces
    few, large, sorted files per folder instead of one file per task and folder.
    """
    cols = [*partition_cols, *order_cols]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_csv_folders(df: DataFrame, path: str, label_col: str = "label") -> None:
    """One CSV folder per label value, with a header and no row index."""
    df.write.mode("overwrite").option("header", True).partitionBy(label_col).csv(path)
