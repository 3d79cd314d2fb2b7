"""Reading the stored input tables of a warehouse folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.config import ensure_utc

SOURCE_TABLE = "shop_orders"
CHANGES_TABLE = "order_changes"
LANDED_LINES_TABLE = "landed_lines"
MANIFEST_TABLE = "batch_manifest"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any readable file (listing only, no data is read)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


@dataclass(frozen=True)
class Inputs:
    """The four order tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Inputs":
        ensure_utc(spark)
        return cls(spark, folder)

    @property
    def source(self) -> DataFrame:
        return read_table(self.spark, self.folder, SOURCE_TABLE)

    @property
    def changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, CHANGES_TABLE)

    @property
    def landed_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, LANDED_LINES_TABLE)

    @property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.folder, MANIFEST_TABLE)
