"""Run-level jobs: bootstrap from history, scheduled and full runs, recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.warehouse import RunInfo, Warehouse, runs_in_order, utc
from orderlake.plans.capture import next_watermark
from orderlake.plans.landing import landed_changes, pending_batches, validate_landed_batches
from orderlake.schemas import RAW_FIELDS, RUN_SUMMARY_COLUMNS
from orderlake.sources.extract import batch_id_for, extract_changed, extract_full, initial_mark, read_landed
from orderlake.sources.raw_zone import RawZone


def bootstrap(wh: Warehouse, changes: DataFrame, manifest: DataFrame, as_of: str) -> None:
    """Store every landed batch as a run, with its capture mark, in one set-based pass.

    The tables equal what storing the runs one by one gives.
    """
    marks = {r[0]: r[1] for r in next_watermark(changes, manifest).select("batch_id", "mark_after").collect()}
    runs = [i for i in runs_in_order(manifest) if i.batch_id in marks]  # one row per batch
    wh.store_runs(changes.select("batch_id", *RAW_FIELDS), manifest, runs, {i.run_id: marks[i.batch_id] for i in runs},
                  as_of)


def _empty_summary(spark: SparkSession) -> DataFrame:
    schema = ", ".join(f"{c} {'string' if c in ('pipeline_run_id', 'batch_id') else 'bigint'}"
                       for c in RUN_SUMMARY_COLUMNS)
    return spark.createDataFrame([], schema)


def incremental_run(wh: Warehouse, source: DataFrame, run_id: str, load_time: dt.datetime,
                    lookback: dt.timedelta = dt.timedelta(0),
                    mark_override: dt.datetime | None = None) -> DataFrame:
    """One scheduled run: extract after the mark, gate, curate, merge, refresh, check, audit.

    An empty extract writes nothing and keeps the mark; the result is then
    empty. The new mark (never below the old one) is committed last.
    """
    spark = wh.spark
    if wh.is_committed(run_id):
        return wh.run_summaries([run_id])
    mark = mark_override or wh.stored_mark() or initial_mark()
    rows = extract_changed(source, utc(mark), lookback)
    if rows.isEmpty():
        return _empty_summary(spark)
    folder, new_mark = RawZone(spark, wh.raw_root).land(rows, "incremental", load_time, utc(mark))
    info = RunInfo(batch_id_for("incremental", load_time), run_id, load_time, "incremental",
                   folder + "/")
    return wh.apply_run(read_landed(spark, folder), info, mark=new_mark)


def full_load_run(wh: Warehouse, source: DataFrame, run_id: str,
                  load_time: dt.datetime) -> DataFrame:
    """Manual full reload: land a new snapshot, then curate and merge it as one run.

    The snapshot replaces the landed batches before it, once it is written, so
    a failed extract leaves them intact. Known orders come back as UPDATE; the
    mark becomes the snapshot's newest change time.
    """
    spark = wh.spark
    if wh.is_committed(run_id):
        return wh.run_summaries([run_id])
    rows = extract_full(source)
    if rows.isEmpty():
        return _empty_summary(spark)
    folder, mark = RawZone(spark, wh.raw_root).land(rows, "full", load_time)
    info = RunInfo(batch_id_for("full", load_time), run_id, load_time, "full", folder + "/")
    return wh.apply_run(read_landed(spark, folder), info, mark=mark)


def process_pending(wh: Warehouse, changes: DataFrame, lines: DataFrame,
                    manifest: DataFrame) -> list[str]:
    """Curate, in landed_at order, every batch whose last attempt failed or never ran.

    Rows come from the stored change rows of the batch, else from its landed
    lines (malformed lines quarantine as missing_order_id). A landed batch
    first passes the gate; one without readable rows stops the recovery with
    no writes for it or any later batch. Each batch is marked processed (a new
    manifest attempt and the run log) only after all its writes; a rerun after
    a stop redoes only the unfinished batches. Returns the run ids applied now.
    """
    states = pending_batches(manifest).select("batch_id", "final_status").collect()
    pending = {r["batch_id"] for r in states}
    gate = {r["batch_id"]: r["passed"]
            for r in validate_landed_batches(lines, manifest).select("batch_id", "passed").collect()}
    rows = changes.select("batch_id", *RAW_FIELDS).unionByName(landed_changes(lines, manifest))
    applied = []
    done = wh.committed_ids()
    for info in runs_in_order(manifest):
        if info.batch_id not in pending or info.run_id in done:
            continue
        if gate.get(info.batch_id) is False:
            break
        batch = rows.where(F.col("batch_id") == info.batch_id).drop("batch_id")
        wh.apply_run(batch, info)
        wh.record_attempt(info, manifest, "processed")
        applied.append(info.run_id)
    return applied
