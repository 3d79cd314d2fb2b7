"""The modelled tables: staging, enriched, quality flags, fact and dimensions.

All are rebuilt from the curated zone (``Curation``). The order fact equals
what merging every run into a stored fact gives; ``orderlake.jobs`` does that
merge one run at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.ratios import quotient
from orderlake.functions import amount, day_abbrev, is_weekend_day
from orderlake.plans.curation import Curation
from orderlake.schemas import (
    BUSINESS_KEY, CALENDAR_START, CURATED_COLUMNS, ENRICHED_COLUMNS, FACT_COLUMNS, INSERT,
    OTHER_CATEGORY, PRODUCT_CATEGORIES, SALES_COLUMNS, UPDATE,
)

DEFAULT_AS_OF = "2024-03-31"


def stg_orders(zone: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows: status trimmed of spaces and lowercased, record_type upper.

    ``carry`` names extra zone columns passed through unchanged.
    """
    return zone.select(*[
        F.lower(F.trim("status")).alias("status") if c == "status"
        else F.upper(F.trim("record_type")).alias("record_type") if c == "record_type"
        else F.col(c)
        for c in CURATED_COLUMNS
    ], *carry)


def fulfillment_days(status: Column, created_at: Column, updated_at: Column) -> Column:
    """Calendar days from the UTC creation day to the UTC change day, for shipped or
    delivered orders; null otherwise."""
    days = F.datediff(F.to_date(updated_at), F.to_date(created_at))
    return F.when(status.isin("shipped", "delivered"), days)


def orders_enriched(stg: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows with recomputed amount, fulfillment days and calendar labels."""
    return stg.select(
        *[amount(F.col("quantity"), F.col("unit_price")).alias("total_amount")
          if c == "total_amount" else F.col(c) for c in CURATED_COLUMNS],
        fulfillment_days(F.col("status"), F.col("created_at"), F.col("updated_at"))
        .alias("fulfillment_days"),
        day_abbrev(F.col("order_date")).alias("day_of_week"),
        F.trunc("order_date", "month").alias("order_month"),
        F.year("order_date").alias("order_year"),
        *carry,
    )


def group_sizes(df: DataFrame, group: list[str], name: str = "group_size") -> DataFrame:
    """``df`` with the number of rows sharing its ``group`` values (nulls equal).

    Counted by an aggregate (combined map-side, so a hot group costs no single
    task more than its share) joined back null-safely; adaptive execution
    splits a skewed join partition.
    """
    sizes = df.groupBy(*group).agg(F.count("*").alias(name))
    sizes = sizes.select(*[F.col(c).alias(f"_k_{c}") for c in group], name)
    cond = None
    for c in group:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    return df.join(sizes, cond).drop(*[f"_k_{c}" for c in group])


def orders_quality_flags(enriched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Enriched rows with validity and business-duplicate flags; no row dropped."""
    return flag_rows(group_sizes(enriched, BUSINESS_KEY, "_same_key"), carry)


def flag_rows(sized: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flags of enriched rows that carry ``_same_key``, the number of orders with their business key."""
    valid_q = F.coalesce(F.col("quantity") > 0, F.lit(False))
    valid_p = F.coalesce(F.col("unit_price") >= 0, F.lit(False))
    dup = F.col("_same_key") > 1
    return sized.select(
        *ENRICHED_COLUMNS,
        valid_q.alias("is_valid_quantity"),
        valid_p.alias("is_valid_price"),
        dup.alias("is_duplicate"),
        (valid_q & valid_p & ~dup).alias("is_valid_overall"),
        F.when(~valid_q, F.lit("invalid_quantity"))
        .when(~valid_p, F.lit("invalid_price"))
        .when(dup, F.lit("duplicate")).alias("rejection_reason"),
        *carry,
    )


def product_category(product_id: Column) -> Column:
    """Category by product id range; any other id, or null, is Other."""
    out = None
    for low, high, name in PRODUCT_CATEGORIES:
        cond = product_id.between(low, high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OTHER_CATEGORY))


def dim_product(enriched: DataFrame) -> DataFrame:
    """One row per product id (null is its own row) with lifetime sales metrics.

    Cancelled orders count. The input holds one row per order, so counting
    order ids counts distinct orders without a second aggregation.
    """
    money = "decimal(38,2)"
    stats = enriched.groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.round(F.sum("total_amount"), 2).cast(money).alias("total_revenue"),
        quotient(F.sum("unit_price"), F.count("unit_price")).alias("avg_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return stats.select(
        "product_id",
        F.when(F.col("product_id").isNotNull(),
               F.concat(F.lit("Product "), F.col("product_id").cast("string"))).alias("product_name"),
        product_category(F.col("product_id")).alias("product_category"),
        "total_orders", "total_revenue", "avg_unit_price", "min_unit_price", "max_unit_price",
        "first_order_date", "last_order_date",
    )


def dim_date(spark: SparkSession, as_of: str = DEFAULT_AS_OF,
             start: str = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` up to one year after ``as_of`` (end excluded).

    ``day_of_week_number`` counts from Sunday = 0; weekends are Saturday and Sunday.
    """
    first = dt.date.fromisoformat(start)
    as_of_day = dt.date.fromisoformat(str(as_of)[:10])
    try:
        end = as_of_day.replace(year=as_of_day.year + 1)
    except ValueError:
        end = as_of_day.replace(year=as_of_day.year + 1, day=28)
    days = max((end - first).days, 0)
    d = F.col("date_id")
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_id")).select(
        d,
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week_number"),
        day_abbrev(d).alias("day_of_week_name"),
        is_weekend_day(d).alias("is_weekend"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
    )


def fact_from_flags(flags: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """The order fact from flagged current rows carrying ``first_seen_at``.

    Rows without flags give ``SALES_COLUMNS``.
    """
    return flags.select(*[
        (F.col("record_type") == INSERT).alias("is_insert") if c == "is_insert"
        else (F.col("record_type") == UPDATE).alias("is_update") if c == "is_update"
        else F.col("_extracted_at").alias("last_updated_at") if c == "last_updated_at"
        else F.col(c)
        for c in columns
    ])


class Models:
    """The modelled tables over one ``Curation``."""

    def __init__(self, curation: Curation, as_of: str = DEFAULT_AS_OF):
        self.curation = curation
        self.as_of = as_of

    @cached_property
    def stg(self) -> DataFrame:
        return stg_orders(self.curation.zone())

    @cached_property
    def enriched(self) -> DataFrame:
        return orders_enriched(self.stg)

    @cached_property
    def flags(self) -> DataFrame:
        return orders_quality_flags(self.enriched)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    def fact_with(self, *extra: str) -> DataFrame:
        """The order fact with further columns of the zone."""
        carry = ("first_seen_at", *extra)
        return fact_from_flags(orders_quality_flags(self._enriched_with(carry), carry), [*FACT_COLUMNS, *extra])

    @cached_property
    def sales(self) -> DataFrame:
        """The order fact without quality flags, which need a join on the business key."""
        return fact_from_flags(self._enriched_with(("first_seen_at",)), SALES_COLUMNS)

    def _enriched_with(self, carry: tuple[str, ...]) -> DataFrame:
        return orders_enriched(stg_orders(self.curation.zone_with_history, carry), carry)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.enriched)

    def dim_date(self) -> DataFrame:
        return dim_date(self.curation.runs.sparkSession, self.as_of)


# DuckDB SQL stating the modelled tables over the curation CTEs, used to test
# the plans above.
MODEL_CTES = """
stg AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, lower(trim(status, ' ')) AS status,
    created_at, updated_at, order_date, hour_of_day, total_amount, is_weekend,
    upper(trim(record_type, ' ')) AS record_type, pipeline_run_id, _extracted_at, first_seen_at
  FROM zone
),
enriched AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
    order_date, hour_of_day, CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS total_amount,
    is_weekend, record_type, pipeline_run_id, _extracted_at,
    CASE WHEN status IN ('shipped', 'delivered') THEN CAST(date_diff('day',
      CAST(created_at AT TIME ZONE 'UTC' AS DATE), CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER)
    END AS fulfillment_days,
    strftime(order_date, '%a') AS day_of_week,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(year(order_date) AS INTEGER) AS order_year,
    first_seen_at
  FROM stg
),
flagged AS (
  SELECT *, coalesce(quantity > 0, false) AS is_valid_quantity,
    coalesce(unit_price >= 0, false) AS is_valid_price,
    count(*) OVER (PARTITION BY customer_id, product_id, quantity, unit_price, status) > 1
      AS is_duplicate
  FROM enriched
),
flags AS (
  SELECT *, is_valid_quantity AND is_valid_price AND NOT is_duplicate AS is_valid_overall,
    CASE WHEN NOT is_valid_quantity THEN 'invalid_quantity' WHEN NOT is_valid_price THEN 'invalid_price'
         WHEN is_duplicate THEN 'duplicate' END AS rejection_reason
  FROM flagged
),
fact AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status, order_date,
    hour_of_day, is_weekend, day_of_week, order_month, order_year, fulfillment_days, record_type,
    pipeline_run_id, record_type = 'INSERT' AS is_insert, record_type = 'UPDATE' AS is_update,
    created_at, updated_at, _extracted_at, first_seen_at, _extracted_at AS last_updated_at,
    is_valid_quantity, is_valid_price, is_duplicate, is_valid_overall, rejection_reason
  FROM flags
),
products AS (
  SELECT product_id,
    CASE WHEN product_id IS NOT NULL THEN 'Product ' || CAST(product_id AS VARCHAR) END AS product_name,
    CASE WHEN product_id BETWEEN 1 AND 50 THEN 'Electronics'
         WHEN product_id BETWEEN 51 AND 100 THEN 'Clothing'
         WHEN product_id BETWEEN 101 AND 150 THEN 'Home & Garden'
         WHEN product_id BETWEEN 151 AND 200 THEN 'Sports' ELSE 'Other' END AS product_category,
    count(order_id) AS total_orders,
    CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue,
    CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(unit_price))
         // (2 * count(unit_price)) AS DECIMAL(38,2)) * 0.01 AS avg_unit_price,
    min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM enriched GROUP BY product_id
)"""

_ENRICHED_SELECT = ", ".join(ENRICHED_COLUMNS)


def _with_models(final: str) -> str:
    from orderlake.plans.curation import CURATION_CTES
    return f"WITH {CURATION_CTES},{MODEL_CTES}\n{final}"


STG_ORDERS_SQL = _with_models(f"SELECT {', '.join(CURATED_COLUMNS)} FROM stg")
ORDERS_ENRICHED_SQL = _with_models(f"SELECT {_ENRICHED_SELECT} FROM enriched")
ORDERS_QUALITY_FLAGS_SQL = _with_models(
    f"SELECT {_ENRICHED_SELECT}, is_valid_quantity, is_valid_price, is_duplicate, "
    "is_valid_overall, rejection_reason FROM flags")
FACT_ORDERS_SQL = _with_models(f"SELECT {', '.join(FACT_COLUMNS)} FROM fact")
DIM_PRODUCT_SQL = _with_models(
    "SELECT product_id, product_name, product_category, total_orders, total_revenue, "
    "CAST(avg_unit_price AS DECIMAL(38,2)) AS avg_unit_price, min_unit_price, max_unit_price, "
    "first_order_date, last_order_date FROM products")
