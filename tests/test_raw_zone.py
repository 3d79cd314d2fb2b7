"""Extracts save their mark; a full load replaces earlier batches only once it has landed."""

import datetime as dt

import pytest

from orderlake.config import new_work_dir
from orderlake.jobs.extracts import extract_full_load, extract_incremental
from orderlake.sources import raw_zone
from orderlake.sources.raw_zone import RawZone
from tests.helpers import t

SOURCE = ("order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
          "status string, created_at timestamp, updated_at timestamp")


def _source(spark, *days: int):
    # Source orders made up for the test, one per day of change.
    return spark.createDataFrame([(d, 7, 3, 1, None, "pending", t(1), t(d)) for d in days], SOURCE)


def _ids(df) -> list[int]:
    return sorted(int(r.order_id) for r in df.collect())


def test_the_next_extract_starts_from_the_saved_mark(spark):
    raw = RawZone(spark, new_work_dir(spark, "raw"))
    assert _ids(extract_incremental(raw, _source(spark, 2, 3), t(4))) == [2, 3]
    assert _ids(extract_incremental(raw, _source(spark, 2, 3, 5), t(6))) == [5]
    mark = raw.mark()
    assert extract_incremental(raw, _source(spark, 5), t(7)).isEmpty() and raw.mark() == mark
    assert _ids(extract_incremental(raw, _source(spark, 3, 4), t(8), dt.timedelta(days=2))) == [4]
    assert raw.mark() == mark and _ids(raw.read()) == [2, 3, 4, 5]


def test_a_full_load_replaces_earlier_batches_when_it_is_complete(spark, monkeypatch):
    raw = RawZone(spark, new_work_dir(spark, "raw"))
    extract_incremental(raw, _source(spark, 2, 3), t(4))
    real = raw_zone.land

    def stopped(rows, folder):
        real(rows.limit(1), folder)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(raw_zone, "land", stopped)
        with pytest.raises(RuntimeError):
            extract_full_load(raw, _source(spark, 3, 5), t(6))
    assert _ids(raw.read()) == [2, 3]
    assert _ids(extract_full_load(raw, _source(spark, 3, 5), t(6))) == [3, 5]
    assert _ids(raw.read()) == [3, 5]
    assert extract_full_load(raw, _source(spark), t(7)).isEmpty() and _ids(raw.read()) == [3, 5]
