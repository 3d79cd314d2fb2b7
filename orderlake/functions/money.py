"""Money arithmetic on decimals, so sums never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"


def to_cents(price: Column) -> Column:
    """A binary floating-point price rounded half up to cents, as decimal(10,2).

    The cast rounds the decimal text of the double (1.005 gives 1.01); values
    that do not fit become null instead of failing the job.
    """
    return price.try_cast(PRICE_TYPE)


def amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as decimal(18,2)."""
    return (quantity.cast("decimal(10,0)") * unit_price).try_cast(AMOUNT_TYPE)


def round_half_up(value: Column, scale: int) -> Column:
    """Round half up (away from zero on ties) at ``scale`` decimals, as double.

    Decimal inputs round exactly; doubles are rounded on their decimal text,
    which is what ``round`` does for both in Spark.
    """
    return F.round(value, scale).cast("double")
