"""Business reports over the order fact and the dimensions.

None filters on the quality flags, so flagged duplicates count as revenue.
Grand totals are scalar subqueries (one partial aggregate each), never a
window without a partition key over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import hour_boundaries_between, week_start
from orderlake.functions.ratios import percent, quotient
from orderlake.schemas import BUSINESS_KEY, CUSTOMER_SEGMENTS, LIFECYCLE_ORDER

DEFAULT_AS_OF = "2024-03-31"


def not_cancelled(status: str = "status") -> Column:
    """True unless the status is cancelled (a null status is kept)."""
    return F.coalesce(F.col(status) != F.lit("cancelled"), F.lit(True))


def since(as_of: str, days: int) -> Column:
    """order_date on or after ``as_of`` minus ``days``; no upper bound."""
    return F.col("order_date") >= F.date_sub(F.to_date(F.lit(as_of)), days)


def _double(c: Column) -> Column:
    return c.cast("double")


def mean_of(column: str) -> Column:
    """Mean of a decimal column: exact decimal sum over count, as double.

    ``avg`` on decimals keeps only a few extra decimals; this keeps full
    double precision and does not depend on how rows are partitioned.
    """
    return F.sum(column).cast("double") / F.count(column)


def daily_revenue(fact: DataFrame, dim_date: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily non-cancelled revenue since as_of - 30 days, with a seven-row rolling sum.

    The calendar is broadcast: its size is fixed by its date range. The rolling
    window runs over one row per day.
    """
    recent = fact.where(not_cancelled() & F.col("order_date").isNotNull() & since(as_of, 30))
    days = F.broadcast(dim_date.select("date_id", "day_of_week_name"))
    daily = (
        recent.join(days, recent["order_date"] == days["date_id"])
        .groupBy("order_date", F.col("day_of_week_name").alias("day_name"))
        .agg(F.count("*").alias("total_orders"),
             F.sum("total_amount").alias("_revenue"),
             mean_of("total_amount").alias("_avg"))
    )
    seven = Window.orderBy("order_date").rowsBetween(-6, 0)
    return daily.select(
        "order_date", "day_name", "total_orders",
        _double(F.col("_revenue")).alias("daily_revenue"),
        _double(F.col("_avg")).alias("avg_order_value"),
        _double(F.sum("_revenue").over(seven)).alias("revenue_7d_rolling"),
    )


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest non-cancelled revenue and their revenue share.

    The share is taken over all joined products, before the limit; ties at
    the limit go to the smaller product id.
    """
    per_product = fact.where(not_cancelled()).groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("total_amount").alias("_revenue"),
        mean_of("unit_price").alias("_avg_price"),
    ).join(dim_product.select("product_id", "product_category"), "product_id")
    grand = per_product.agg(F.sum("_revenue")).scalar()
    ranked = per_product.orderBy(F.desc("_revenue"), F.asc("product_id")).limit(k)
    return ranked.select(
        "product_id", "product_category", "total_orders", "total_units_sold",
        _double(F.col("_revenue")).alias("total_revenue"),
        _double(F.col("_avg_price")).alias("avg_unit_price"),
        percent(F.col("_revenue"), grand).alias("revenue_share_pct"),
    )


def lifecycle_rank(status: Column) -> Column:
    """Position of a status in the order lifecycle; unknown statuses last."""
    out = None
    for name, pos in LIFECYCLE_ORDER.items():
        out = F.when(status == name, F.lit(pos)) if out is None else out.when(status == name, F.lit(pos))
    return out.otherwise(F.lit(len(LIFECYCLE_ORDER)))


def status_funnel(fact: DataFrame) -> DataFrame:
    """Orders, revenue, share and mean hours from creation to last change per status."""
    per_status = fact.groupBy("status").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("_revenue"),
        F.avg(hour_boundaries_between(F.col("created_at"), F.col("updated_at")))
        .alias("avg_hours_in_status"),
    )
    everyone = fact.agg(F.count("*")).scalar()
    return per_status.orderBy(lifecycle_rank(F.col("status")), "status").select(
        "status", "order_count",
        _double(F.col("_revenue")).alias("total_revenue"),
        percent(F.col("order_count"), everyone).alias("pct_of_total"),
        _double(F.col("avg_hours_in_status")).alias("avg_hours_in_status"),
    )


def cdc_audit(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Insert and update counts per run among current fact rows, with the run's quality row."""
    per_run = fact.groupBy("pipeline_run_id").agg(
        F.min("last_updated_at").alias("run_date"),
        F.count("*").alias("total_records"),
        F.count_if("is_insert").alias("insert_count"),
        F.count_if("is_update").alias("update_count"),
    )
    quality = mart.select(
        "pipeline_run_id", "quarantine_rows", "quarantine_rate_pct", "dbt_test_status")
    return (
        per_run.join(quality, "pipeline_run_id", "left")
        .orderBy(F.desc("run_date"), "pipeline_run_id")
        .select("pipeline_run_id", "run_date", "total_records", "insert_count", "update_count",
                percent(F.col("update_count"), F.col("total_records")).alias("update_rate_pct"),
                "quarantine_rows", "quarantine_rate_pct", "dbt_test_status")
    )


def rejection_breakdown(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows of all runs by reason, with share and creation-time range."""
    per_reason = quarantine.groupBy("rejection_reason").agg(
        F.count("*").alias("rejected_rows"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    everyone = quarantine.agg(F.count("*")).scalar()
    return per_reason.orderBy(F.desc("rejected_rows"), "rejection_reason").select(
        "rejection_reason", "rejected_rows",
        percent(F.col("rejected_rows"), everyone).alias("pct_of_quarantine"),
        "first_seen", "last_seen",
    )


def category_wow(fact: DataFrame, dim_product: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly non-cancelled revenue per category over four weeks, with week-on-week change."""
    per_product = fact.where(not_cancelled() & since(as_of, 28)).groupBy(
        "product_id", week_start(F.col("order_date")).alias("week_start")) \
        .agg(F.sum("total_amount").alias("_revenue"))
    weekly = per_product.join(dim_product.select("product_id", "product_category"), "product_id") \
        .groupBy("product_category", "week_start").agg(F.sum("_revenue").alias("_weekly"))
    prev = F.lag("_weekly").over(Window.partitionBy("product_category").orderBy("week_start"))
    with_prev = weekly.withColumn("_prev", prev)
    return with_prev.orderBy(F.desc("week_start"), F.desc("_weekly")).select(
        "product_category", "week_start",
        _double(F.col("_weekly")).alias("weekly_revenue"),
        _double(F.col("_prev")).alias("prev_week_revenue"),
        percent(F.col("_weekly") - F.col("_prev"), F.col("_prev")).alias("wow_change_pct"),
    )


def customer_segment(total_orders: Column) -> Column:
    """Purchase-frequency segment from a customer's count of orders."""
    out = None
    for low, name in CUSTOMER_SEGMENTS:
        cond = total_orders >= low
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def customer_stats(fact: DataFrame) -> DataFrame:
    """Per-customer non-cancelled order count, lifetime value, mean value and segment."""
    per_customer = fact.where(not_cancelled()).groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("_ltv"),
        mean_of("total_amount").alias("_aov"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_customer.select(
        "customer_id", "total_orders",
        _double(F.col("_ltv")).alias("lifetime_value"),
        _double(F.col("_aov")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        customer_segment(F.col("total_orders")).alias("customer_segment"),
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers grouped by segment: count, mean of customer means, mean lifetime value."""
    per_customer = fact.where(not_cancelled()).groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("_ltv"),
        mean_of("total_amount").alias("_aov"),
    ).withColumn("customer_segment", customer_segment(F.col("total_orders")))
    per_segment = per_customer.groupBy("customer_segment").agg(
        F.count("customer_id").alias("customer_count"),
        F.round(F.avg("_aov"), 2).alias("_aov"),
        quotient(F.sum("_ltv"), F.count("_ltv")).alias("_ltv"),
        quotient(F.sum("total_orders"), F.count("*"), 1).alias("_orders"),
    )
    return per_segment.orderBy(F.desc("_ltv"), "customer_segment").select(
        "customer_segment", "customer_count",
        _double(F.col("_aov")).alias("avg_order_value"),
        _double(F.col("_ltv")).alias("avg_lifetime_value"),
        _double(F.col("_orders")).alias("avg_orders_per_customer"),
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per week of first order, how many of its customers order in each week from then on.

    Orders are summed per customer and week first, so the window sees at most one row per
    week of a customer. Cancelled orders and orders without customer or day do not count.
    """
    per_week = fact.where(not_cancelled() & F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull()) \
        .groupBy("customer_id", week_start(F.col("order_date")).alias("week")) \
        .agg(F.sum("total_amount").alias("_revenue"))
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    active = per_week.withColumn("cohort_week", cohort).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    ).agg(F.count("*").alias("active_customers"),
          F.sum("_revenue").cast("decimal(38,2)").alias("revenue"))
    first = F.max(F.when(F.col("week_number") == 0, F.col("active_customers")))
    return active.withColumn(
        "cohort_customers", first.over(Window.partitionBy("cohort_week"))
    ).select("cohort_week", "week_number", "cohort_customers", "active_customers", "revenue",
             percent(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Orders, cancellations, non-cancelled revenue and distinct buyers per order month."""
    live = not_cancelled()
    per_month = fact.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
        F.sum(F.when(live, F.col("total_amount"))).alias("_revenue"),
        F.count_distinct(F.when(live, F.col("customer_id"))).alias("customers"),
    )
    return per_month.select(
        "order_month", F.year("order_month").alias("order_year"), "orders", "cancelled_orders",
        _double(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"), "customers",
    )


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Non-cancelled orders and revenue by weekday and UTC hour of creation."""
    live = fact.where(not_cancelled() & F.col("order_date").isNotNull())
    per_slot = live.groupBy("day_of_week", "hour_of_day").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("_revenue"),
        mean_of("total_amount").alias("_avg"),
    )
    return per_slot.select(
        "day_of_week", "hour_of_day",
        F.col("day_of_week").isin("Sat", "Sun").alias("is_weekend"),
        "orders",
        _double(F.col("_revenue")).alias("revenue"),
        _double(F.col("_avg")).alias("avg_order_value"),
    )


def _fulfilled(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return fact.where(F.col("fulfillment_days").isNotNull()).join(
        dim_product.select("product_id", "product_category"), "product_id")


def fulfillment_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fulfillment days of shipped and delivered orders per category and status."""
    days = F.col("fulfillment_days")
    return _fulfilled(fact, dim_product).groupBy("product_category", "status").agg(
        F.count("*").alias("orders"),
        F.avg(days).cast("double").alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        F.count_if(days == 0).alias("same_day_orders"),
    )


def fulfillment_days_quantiles(fact: DataFrame, dim_product: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fulfillment days per category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and returns values taken from the data.
    """
    q = F.percentile_approx("fulfillment_days", [0.5, 0.9], accuracy)
    per_cat = _fulfilled(fact, dim_product).groupBy("product_category").agg(
        F.count("*").alias("orders"), q.alias("_q"))
    return per_cat.select("product_category", "orders",
                          F.col("_q")[0].cast("int").alias("p50_days"),
                          F.col("_q")[1].cast("int").alias("p90_days"))


def approx_customer_reach_by_product(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct buying customers per product, capped by orders.

    One sketch per product, whatever its size; with ``2 ** log_buckets`` buckets its relative
    error is below 1%, and small sets are counted almost exactly.
    """
    live = fact.where(not_cancelled() & F.col("product_id").isNotNull()
                      & F.col("customer_id").isNotNull())
    return live.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).alias("_customers"),
    ).select("product_id", "orders", F.least("_customers", "orders").alias("customers_approx"))


def duplicate_groups(fact: DataFrame) -> DataFrame:
    """Business keys held by two or more orders, with their sorted order ids.

    The id list is the point of the report, so each group's ids end up in
    one row; they are gathered by a partial aggregate before the shuffle.
    """
    groups = fact.where("is_duplicate").groupBy(*BUSINESS_KEY).agg(
        F.count("*").alias("order_count"),
        F.collect_list("order_id").alias("_ids"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return groups.select(
        *BUSINESS_KEY, "order_count", F.sort_array("_ids").alias("order_ids"),
        "first_created_at", "last_created_at")


def status_transitions(curated: DataFrame) -> DataFrame:
    """Status moves between consecutive curated versions of each order.

    ``curated`` holds one row per run and order (with ``run_seq``), so the
    per-order window is bounded by the number of runs.
    """
    versions = curated.where(F.col("updated_at").isNotNull())
    w = Window.partitionBy("order_id").orderBy("updated_at", "run_seq")
    pairs = versions.select(
        "order_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("updated_at").over(w).alias("_prev_at"),
        "updated_at",
    ).where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    hours = (F.unix_micros("updated_at") - F.unix_micros("_prev_at")) / F.lit(3_600_000_000.0)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(hours).alias("avg_hours"),
    )


def quarantine_breakdown_per_run(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per run and reason, with share of the run and rank."""
    per = quarantine.groupBy("pipeline_run_id", "rejection_reason").agg(F.count("*").alias("rows"))
    run = Window.partitionBy("pipeline_run_id")
    ranked = Window.partitionBy("pipeline_run_id").orderBy(F.desc("rows"), "rejection_reason")
    return per.select(
        "pipeline_run_id", "rejection_reason", "rows",
        percent(F.col("rows"), F.sum("rows").over(run)).alias("share_pct"),
        F.row_number().over(ranked).alias("reason_rank"),
    )



# DuckDB SQL stating each report over the modelled tables, used to test the
# plans above. Rounded ratios use integer arithmetic (exact half up).
def _sql(final: str) -> str:
    from orderlake.plans.models import _with_models
    return _with_models(final)


def _ratio(num: str, den: str, scale: int = 2) -> str:
    from orderlake.functions.sql_text import half_up_ratio_sql
    return half_up_ratio_sql(num, den, scale)


_LIVE = "coalesce(status <> 'cancelled', true)"
_CATEGORY = """CASE WHEN product_id BETWEEN 1 AND 50 THEN 'Electronics'
  WHEN product_id BETWEEN 51 AND 100 THEN 'Clothing' WHEN product_id BETWEEN 101 AND 150 THEN 'Home & Garden'
  WHEN product_id BETWEEN 151 AND 200 THEN 'Sports' ELSE 'Other' END"""

DAILY_REVENUE_SQL = _sql(f"""
, daily AS (
  SELECT order_date, strftime(order_date, '%a') AS day_name, count(*) AS total_orders,
    sum(total_amount) AS rev, avg(total_amount) AS aov
  FROM fact
  WHERE {_LIVE} AND order_date >= DATE '{DEFAULT_AS_OF}' - 30
    AND order_date >= DATE '2020-01-01' AND order_date < DATE '{DEFAULT_AS_OF}' + INTERVAL 1 YEAR
  GROUP BY order_date
)
SELECT order_date, day_name, total_orders, CAST(rev AS DOUBLE) AS daily_revenue,
  CAST(aov AS DOUBLE) AS avg_order_value,
  CAST(sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS revenue_7d_rolling
FROM daily""".replace("\n, daily", "SELECT * FROM (WITH daily", 1) + ")")

TOP_PRODUCTS_SQL = _sql(f"""SELECT * FROM (
  WITH per AS (
    SELECT f.product_id, p.product_category, count(f.order_id) AS total_orders,
      CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, sum(f.total_amount) AS rev,
      avg(f.unit_price) AS avg_unit_price
    FROM fact f JOIN products p ON f.product_id = p.product_id
    WHERE coalesce(f.status <> 'cancelled', true)
    GROUP BY f.product_id, p.product_category
  ), grand AS (SELECT sum(rev) AS g FROM per)
  SELECT product_id, product_category, total_orders, total_units_sold,
    CAST(rev AS DOUBLE) AS total_revenue, CAST(avg_unit_price AS DOUBLE) AS avg_unit_price,
    {_ratio("rev * 100 * 100", "(SELECT g FROM grand) * 100")} AS revenue_share_pct
  FROM per ORDER BY rev DESC, product_id LIMIT 10)""")

STATUS_FUNNEL_SQL = _sql(f"""SELECT status, count(*) AS order_count,
  CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
  {_ratio("count(*) * 100", "(SELECT count(*) FROM fact)")} AS pct_of_total,
  avg(date_diff('hour', date_trunc('hour', created_at AT TIME ZONE 'UTC'),
                        date_trunc('hour', updated_at AT TIME ZONE 'UTC'))) AS avg_hours_in_status
FROM fact GROUP BY status""")

REJECTION_BREAKDOWN_SQL = _sql(f"""SELECT rejection_reason, count(*) AS rejected_rows,
  {_ratio("count(*) * 100", "(SELECT count(*) FROM quarantined)")} AS pct_of_quarantine,
  min(created_at) AS first_seen, max(created_at) AS last_seen
FROM quarantined GROUP BY rejection_reason""")

CATEGORY_WOW_SQL = _sql(f"""SELECT * FROM (
  WITH weekly AS (
    SELECT p.product_category, CAST(date_trunc('week', f.order_date) AS DATE) AS week_start,
      sum(f.total_amount) AS w
    FROM fact f JOIN products p ON f.product_id = p.product_id
    WHERE coalesce(f.status <> 'cancelled', true) AND f.order_date >= DATE '{DEFAULT_AS_OF}' - 28
    GROUP BY 1, 2
  ), lagged AS (
    SELECT *, lag(w) OVER (PARTITION BY product_category ORDER BY week_start) AS pw FROM weekly
  )
  SELECT product_category, week_start, CAST(w AS DOUBLE) AS weekly_revenue,
    CAST(pw AS DOUBLE) AS prev_week_revenue,
    {_ratio("(w - pw) * 100 * 100", "pw * 100")} AS wow_change_pct
  FROM lagged)""")

_CUSTOMER_SEGMENT_SQL = """CASE WHEN total_orders >= 8 THEN '8+ orders (loyal)'
  WHEN total_orders >= 4 THEN '4-7 orders (regular)' WHEN total_orders >= 2 THEN '2-3 orders (occasional)'
  ELSE '1 order (one-time)' END"""

CUSTOMER_STATS_SQL = _sql(f"""SELECT customer_id, total_orders, CAST(ltv AS DOUBLE) AS lifetime_value,
  CAST(aov AS DOUBLE) AS avg_order_value, first_order_date, last_order_date,
  {_CUSTOMER_SEGMENT_SQL} AS customer_segment
FROM (SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS ltv, avg(total_amount) AS aov,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM fact WHERE {_LIVE} GROUP BY customer_id)""")

CUSTOMER_SEGMENTS_SQL = _sql(f"""SELECT customer_segment, count(customer_id) AS customer_count,
  round(avg(aov), 2) AS avg_order_value, round(avg(ltv), 2) AS avg_lifetime_value,
  round(avg(total_orders), 1) AS avg_orders_per_customer
FROM (SELECT customer_id, count(*) AS total_orders, CAST(sum(total_amount) AS DOUBLE) AS ltv,
        avg(total_amount) AS aov, {_CUSTOMER_SEGMENT_SQL.replace('total_orders', 'count(*)')} AS customer_segment
      FROM fact WHERE {_LIVE} GROUP BY customer_id)
GROUP BY customer_segment""")

CUSTOMER_RETENTION_SQL = _sql(f"""SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_number,
  any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
  sum(total_amount) AS revenue,
  {_ratio("count(DISTINCT customer_id) * 100", "any_value(cohort_customers)")} AS retention_pct
FROM (
  SELECT o.*, f.cohort_week, count(DISTINCT o.customer_id) OVER (PARTITION BY f.cohort_week) AS cohort_customers
  FROM (SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week FROM fact
        WHERE {_LIVE} AND customer_id IS NOT NULL AND order_date IS NOT NULL) o
  JOIN (SELECT customer_id, CAST(date_trunc('week', min(order_date)) AS DATE) AS cohort_week FROM fact
        WHERE {_LIVE} AND order_date IS NOT NULL GROUP BY customer_id) f ON o.customer_id = f.customer_id)
GROUP BY cohort_week, week""")

MONTHLY_REVENUE_SQL = _sql(f"""SELECT order_month, CAST(year(order_month) AS INTEGER) AS order_year,
  count(*) AS orders, count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
  CAST(coalesce(sum(total_amount) FILTER (WHERE {_LIVE}), 0) AS DOUBLE) AS revenue,
  count(DISTINCT customer_id) FILTER (WHERE {_LIVE}) AS customers
FROM fact WHERE order_month IS NOT NULL GROUP BY order_month""")

WEEKDAY_HOUR_PROFILE_SQL = _sql(f"""SELECT day_of_week, hour_of_day, day_of_week IN ('Sat', 'Sun') AS is_weekend,
  count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS revenue,
  CAST(avg(total_amount) AS DOUBLE) AS avg_order_value
FROM fact WHERE {_LIVE} AND order_date IS NOT NULL GROUP BY day_of_week, hour_of_day""")

FULFILLMENT_BY_CATEGORY_SQL = _sql("""SELECT p.product_category, f.status, count(*) AS orders,
  avg(f.fulfillment_days) AS avg_days, min(f.fulfillment_days) AS min_days,
  max(f.fulfillment_days) AS max_days, count(*) FILTER (WHERE f.fulfillment_days = 0) AS same_day_orders
FROM fact f JOIN products p ON f.product_id = p.product_id
WHERE f.fulfillment_days IS NOT NULL GROUP BY p.product_category, f.status""")

DUPLICATE_GROUPS_SQL = _sql("""SELECT customer_id, product_id, quantity, unit_price, status,
  count(*) AS order_count, list_sort(list(order_id)) AS order_ids,
  min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM fact GROUP BY customer_id, product_id, quantity, unit_price, status HAVING count(*) >= 2""")

STATUS_TRANSITIONS_SQL = _sql("""SELECT from_status, to_status, count(*) AS transitions,
  count(DISTINCT order_id) AS orders,
  avg((epoch_us(updated_at) - epoch_us(prev_at)) / 3600000000.0) AS avg_hours
FROM (SELECT order_id, status AS to_status, updated_at,
        lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, run_seq) AS from_status,
        lag(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, run_seq) AS prev_at
      FROM curated WHERE updated_at IS NOT NULL)
WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status""")

QUARANTINE_BREAKDOWN_PER_RUN_SQL = _sql(f"""SELECT pipeline_run_id, rejection_reason, rows,
  {_ratio("rows * 100", "sum(rows) OVER (PARTITION BY pipeline_run_id)")} AS share_pct,
  CAST(row_number() OVER (PARTITION BY pipeline_run_id ORDER BY rows DESC, rejection_reason)
       AS INTEGER) AS reason_rank
FROM (SELECT pipeline_run_id, rejection_reason, count(*) AS rows FROM quarantined GROUP BY 1, 2)""")


def run_rejection_trend(mart: DataFrame, window_runs: int = 7,
                        jump_points: float = 5.0) -> DataFrame:
    """Each run's quarantine rate against the mean rate of the previous runs.

    ``prev_avg_rate_pct`` is the mean over up to ``window_runs`` earlier runs
    (null for the first run); ``flagged`` marks a rate more than
    ``jump_points`` percentage points above that mean. The window runs over
    one row per run.
    """
    earlier = Window.orderBy("run_timestamp", "pipeline_run_id").rowsBetween(-window_runs, -1)
    avg_prev = F.avg("quarantine_rate_pct").over(earlier)
    with_prev = mart.select("pipeline_run_id", "run_timestamp", "total_rows", "quarantine_rows",
                            "quarantine_rate_pct", avg_prev.alias("prev_avg_rate_pct"))
    jump = F.col("quarantine_rate_pct") - F.col("prev_avg_rate_pct")
    return with_prev.select(
        "pipeline_run_id", "run_timestamp", "total_rows", "quarantine_rows", "quarantine_rate_pct",
        "prev_avg_rate_pct", jump.alias("jump_pct_points"),
        F.coalesce(jump > F.lit(jump_points), F.lit(False)).alias("flagged"),
    )
