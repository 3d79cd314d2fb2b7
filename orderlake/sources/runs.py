"""Runs: one per landed batch, in capture order, from the batch manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batches(manifest: DataFrame) -> DataFrame:
    """One row per batch: batch_id, run_id, mode, landed_at, file_path.

    The manifest holds one row per processing attempt; the batch-level fields
    are the same on every attempt of a batch.
    """
    return manifest.groupBy("batch_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("mode").alias("mode"),
        F.min("landed_at").alias("landed_at"),
        F.min("file_path").alias("file_path"),
    )


def sequence_runs(batch_rows: DataFrame) -> DataFrame:
    """Number batches 1..n in landed_at order (batch id breaks ties).

    The window has no partition key on purpose: its input has one row per
    batch, which grows with the capture cadence only, never with the data.
    """
    order = Window.orderBy("landed_at", "batch_id")
    return batch_rows.withColumn("run_seq", F.row_number().over(order))


def runs_of(manifest: DataFrame) -> DataFrame:
    """Every manifest batch as a run, in landed_at order.

    Columns: batch_id, pipeline_run_id, _extracted_at (load time), mode, run_seq.
    ``run_seq`` orders runs; a batch without landed rows only leaves a gap in
    it. The table has one row per batch, so joins broadcast it (its size is
    bounded by the capture cadence, and Spark's planner sees the small files).
    """
    return sequence_runs(batches(manifest)).select(
        "batch_id",
        F.col("run_id").alias("pipeline_run_id"),
        F.col("landed_at").alias("_extracted_at"),
        "mode",
        "run_seq",
    )
