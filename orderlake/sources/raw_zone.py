"""Landed batches under one root, with a record of which of them count and of the capture mark.

A batch counts once it is noted, which happens after all its files are written. A full load
replaces the batches before it: readers leave them out from the moment it is noted, and their
files stay. So a failed extract changes nothing, whatever it has written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.extract import batch_folder, batch_id_for, land, read_landed
from orderlake.sources.tables import path_exists

NOTED = "batch_id string, mode string, folder string, landed_at timestamp, mark timestamp"


def _utc(at: dt.datetime) -> dt.datetime:
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at


@dataclass(frozen=True)
class RawZone:
    """The landed batches under ``root``; one row per batch is noted in ``<root>/_landed``."""

    spark: SparkSession
    root: str

    def noted(self) -> DataFrame:
        path = f"{self.root}/_landed"
        if path_exists(self.spark, path):
            return self.spark.read.schema(NOTED).parquet(path)
        return self.spark.createDataFrame([], NOTED)

    def batches(self) -> DataFrame:
        """The batches that count: the last full load and those after it, or all without one."""
        noted = self.noted()
        full = noted.where("mode = 'full'").agg(F.max("landed_at")).first()[0]
        return noted if full is None else noted.where(F.col("landed_at") >= F.lit(_utc(full)))

    def read(self) -> DataFrame | None:
        """Rows of the batches that count, in one scan, or None before the first."""
        folders = [r[0] for r in self.batches().select("folder").collect()]  # one row per batch
        return read_landed(self.spark, folders) if folders else None

    def mark(self) -> dt.datetime | None:
        """The capture mark saved with the last batch."""
        return self.noted().agg(F.max_by("mark", "landed_at")).first()[0]

    def land(self, rows: DataFrame, mode: str, at: dt.datetime, mark: dt.datetime | None = None) -> tuple[str, dt.datetime | None]:
        """Land ``rows`` as one batch and note it with its new mark; returns its folder and mark.

        The mark is the batch's newest change time, for an incremental batch not below ``mark``.
        A batch that is noted already is not written again.
        """
        batch_id = batch_id_for(mode, at)
        done = self.noted().where(F.col("batch_id") == batch_id).select("folder", "mark").first()
        if done is not None:
            return done["folder"], done["mark"]
        first = folder = batch_folder(self.root, mode, at)
        tries = 1
        while path_exists(self.spark, folder):  # left by an extract that stopped
            tries += 1
            folder = f"{first}_{tries}"
        land(rows, folder)
        newest = read_landed(self.spark, folder).agg(F.max("updated_at")).first()[0]
        marks = [_utc(m) for m in (newest, None if mode == "full" else mark) if m is not None]
        new_mark = max(marks) if marks else None
        line = [(batch_id, mode, folder, _utc(at), new_mark)]
        self.spark.createDataFrame(line, NOTED).coalesce(1).write.mode("append").parquet(f"{self.root}/_landed")
        return folder, new_mark
