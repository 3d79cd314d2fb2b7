"""Validation of landed rows: parse, normalise and give each row one verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import is_valid_status, normalize_status, parse_id
from orderlake.schemas import INVALID_STATUS, INVALID_VALUES, MISSING_ORDER_ID


def rejection_reason(order_key: Column, quantity: Column, unit_price: Column,
                     status_norm: Column) -> Column:
    """The first failing test, or null when the row is accepted.

    Tests run in order: the id parses; quantity > 0 and unit_price >= 0
    (null fails); the normalised status is one of the five.
    """
    return (
        F.when(order_key.isNull(), F.lit(MISSING_ORDER_ID))
        .when(~F.coalesce((quantity > 0) & (unit_price >= 0), F.lit(False)),
              F.lit(INVALID_VALUES))
        .when(~is_valid_status(status_norm), F.lit(INVALID_STATUS))
    )


def classify(raw: DataFrame) -> DataFrame:
    """Add ``order_key``, ``customer_key``, ``product_key``, ``status_norm``, ``reason``.

    One narrow projection: no shuffle, runs inside whole-stage code generation.
    """
    return (
        raw.withColumn("order_key", parse_id(F.col("order_id")))
        .withColumn("customer_key", parse_id(F.col("customer_id")))
        .withColumn("product_key", parse_id(F.col("product_id")))
        .withColumn("status_norm", normalize_status(F.col("status")))
        .withColumn("reason", rejection_reason(F.col("order_key"), F.col("quantity"),
                                               F.col("unit_price"), F.col("status_norm")))
    )
