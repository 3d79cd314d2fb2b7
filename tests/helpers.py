"""Small tables built by the tests; every row in them is made up."""

from __future__ import annotations

import datetime as dt
from orderlake.schemas import RAW_SCHEMA

CHANGES_DDL = "batch_id string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)


def t(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def changes(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, CHANGES_DDL)
