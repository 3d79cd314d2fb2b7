"""Extract-and-land jobs: source rows become a noted batch, and the capture mark moves with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import new_work_dir
from orderlake.sources.extract import as_source_types, extract_changed, extract_full, initial_mark, read_landed
from orderlake.sources.raw_zone import RawZone


def _utc(at: dt.datetime) -> dt.datetime:
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at


def newest_change(changes: DataFrame) -> dt.datetime | None:
    """The newest landed change time: the mark where none was saved."""
    return changes.agg(F.max("updated_at")).first()[0]


def extract_full_load(raw: RawZone, source: DataFrame, at: dt.datetime) -> DataFrame:
    """Land every source row as one full-load batch, which replaces the batches before it.

    An empty source lands nothing and leaves them as they are. Returns the rows as landed.
    """
    rows = extract_full(source)
    if rows.isEmpty():
        return rows
    folder, _ = raw.land(rows, "full", at)
    return as_source_types(read_landed(raw.spark, folder))


def extract_incremental(raw: RawZone, source: DataFrame, at: dt.datetime, lookback: dt.timedelta = dt.timedelta(0),
                        mark: dt.datetime | None = None) -> DataFrame:
    """Land source rows changed after the mark (minus ``lookback``) as one batch.

    The mark is ``mark`` if given, else the one saved with the last batch. It moves to the newest
    extracted change time once the batch has landed, never back. An empty extract lands nothing
    and keeps the mark. Returns the rows as landed.
    """
    mark = _utc(mark or raw.mark() or initial_mark())
    rows = extract_changed(source, mark, lookback)
    if rows.isEmpty():
        return rows
    folder, _ = raw.land(rows, "incremental", at, mark)
    return as_source_types(read_landed(raw.spark, folder))


def extract_query(spark: SparkSession, source: DataFrame, changes: DataFrame, mode: str,
                  lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """One extract after the stored changes, into a raw zone under the shared folder; its rows."""
    raw = RawZone(spark, f"{new_work_dir(spark, 'extract')}/raw")
    at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if mode == "full":
        return extract_full_load(raw, source, at)
    return extract_incremental(raw, source, at, lookback, newest_change(changes))
