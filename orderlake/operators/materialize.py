"""Cutting lineage of intermediates that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.config import new_work_dir


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    The table is computed a single time, survives the loss of the executors
    that computed it, and later plans start from stored columns (with pushdown
    and pruning) instead of the full lineage. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/data")
    return spark.read.parquet(f"{path}/data")
