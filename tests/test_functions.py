"""Column functions on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions import (
    hour_boundaries_between, is_valid_status, normalize_status, parse_id, to_cents,
)
from orderlake.functions.ratios import percent, quotient
from orderlake.plans.analytics import customer_segment
from orderlake.plans.models import product_category


def test_parse_id_trims_control_characters_and_rejects_other_text(spark):
    rows = [(" 12",), ("\t7",), ("+5",), ("-3",), (" 271828  ",), ("12x",), ("",), ("n/a",),
            ("#271828",), ("1e3",), ("0x1F",), ("99999999999999999999",), (None,), ("1 2",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_id(F.col("s"))).collect()]
    assert got == [12, 7, 5, -3, 271828, None, None, None, None, None, None, None, None, None]


def test_normalize_status_rules_and_laws(spark):
    rows = [(" Shipped ",), ("PENDING",), ("canceled",), ("done",), ("Complete ",), ("pending\t",),
            ("shipped ",), ("ＰＥＮＤＩＮＧ",), (None,),
            ("completed",), (" CANCELED",)]
    df = spark.createDataFrame(rows, "s string")
    once = normalize_status(F.col("s"))
    out = df.select(once.alias("n"), is_valid_status(once).alias("v"),
                    normalize_status(once).alias("twice")).collect()
    assert [r.n for r in out] == ["shipped", "pending", "cancelled", "completed", "completed",
                                  "pending\t", "shipped ",
                                  "ｐｅｎｄｉｎｇ", None,
                                  "completed", "cancelled"]
    assert [r.v for r in out] == [True, True, True, False, False, False, False, False, False,
                                  False, True]
    assert all(r.n == r.twice for r in out)


def test_to_cents_rounds_decimal_text_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (19.990000000000002,), (-1.005,), (0.004,)],
                               "p double")
    got = [r[0] for r in df.select(to_cents(F.col("p"))).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("19.99"), Decimal("-1.01"),
                   Decimal("0.00")]


def test_hour_boundaries_count_crossed_hours(spark):
    t = dt.datetime
    rows = [(t(2024, 1, 1, 10, 59), t(2024, 1, 1, 11, 1)), (t(2024, 1, 1, 10, 1), t(2024, 1, 1, 10, 59)),
            (t(2024, 1, 1, 12, 0), t(2024, 1, 1, 9, 30))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(hour_boundaries_between(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 0, -3]


def test_product_categories_by_id_range(spark):
    df = spark.createDataFrame([(0,), (50,), (51,), (101,), (200,), (201,), (None,)], "p bigint")
    got = [r[0] for r in df.select(product_category(F.col("p"))).collect()]
    assert got == ["Other", "Electronics", "Clothing", "Home & Garden", "Sports", "Other", "Other"]


def test_customer_segments_by_order_count(spark):
    df = spark.createDataFrame([(1,), (3,), (4,), (7,), (8,)], "n bigint")
    got = [r[0] for r in df.select(customer_segment(F.col("n"))).collect()]
    assert got == ["1 order (one-time)", "2-3 orders (occasional)", "4-7 orders (regular)",
                   "4-7 orders (regular)", "8+ orders (loyal)"]


def test_quotients_are_rounded_once(spark):
    rows = [(1, 20001), (1, 800), (-1, 800), (1, 3), (5, 0), (2, 3)]
    table = spark.createDataFrame(rows, "part bigint, whole bigint")
    got = [r[0] for r in table.select(percent(F.col("part"), F.col("whole"))).collect()]
    assert got == [0.0, 0.13, -0.13, 33.33, None, 66.67]
    mean = spark.sql("SELECT cast(5000 * 1.01 + 5001 * 1.00 as decimal(20,2)) AS total, 10001 AS n")
    assert str(mean.select(quotient(F.col("total"), F.col("n"))).first()[0]) == "1.00"
