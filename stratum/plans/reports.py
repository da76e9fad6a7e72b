"""Business reports over the current state of the feeds.

Revenue is always taken at the true line grain (``retail.line_fact`` or the
order-line join below), never from the staff-inflated wide table. Grouped
figures use map-side combined aggregates; ranks and percentiles use the
skew-safe helpers in ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, hours_between, money_sum, month_start, ratio, strip_lower, ts
from ..operators.current import current_rows
from ..operators.ranking import exact_percentiles, ntile, top_k_per_group
from ..schema import SPECS
from ..sources.tables import read_all_bronze, read_bronze
from . import retail
from .silver import RUN_AT

# Precision of the distinct-count sketch (log2 of its buckets): about 0.8 %
# standard error, exact while a group is small.
HLL_LG_K = 14
# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _current(spark: SparkSession, folder: str, entity: str, *columns: str) -> DataFrame:
    """Key and ``columns`` of the current rows; the scan reads no more."""
    return current_rows(read_bronze(spark, folder, entity), SPECS[entity].key, columns)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders LEFT JOIN their current lines, with the order's own
    references (not checked against the customer or product tables)."""
    o = _current(spark, folder, "orders", "customer_id", "order_timestamp", "total_amount")
    li = _current(spark, folder, "order_items", "order_id", "product_id", "line_amount").withColumnRenamed("order_id", "_l_order")
    return o.join(li, F.col("order_id") == F.col("_l_order"), "left").drop("_l_order")


def line_fact(spark: SparkSession, folder: str) -> DataFrame:
    return retail.line_fact_from_bronze(read_all_bronze(spark, folder))


def _store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return line_fact(spark, folder).groupBy("store_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
        money_sum(F.col("line_amount")).alias("revenue"),
    )


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per store at line grain, with the store name."""
    stores = _current(spark, folder, "stores", "store_name").withColumnRenamed("store_id", "_s_id")
    rev = _store_revenue(spark, folder)
    return rev.join(stores, F.col("store_id") == F.col("_s_id"), "left").select(
        "store_id", "store_name", "orders", "lines", "revenue"
    )


def revenue_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and distinct orders per store."""
    return (
        line_fact(spark, folder)
        .withColumn("month", month_start(F.col("order_timestamp")))
        .groupBy("store_id", "month")
        .agg(F.count_distinct("order_id").alias("orders"), money_sum(F.col("line_amount")).alias("revenue"))
    )


def _with_category(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    products = _current(spark, folder, "products", "category").withColumnRenamed("product_id", "_p_id")
    return rows.join(products, F.col("product_id") == F.col("_p_id"), "left").drop("_p_id")


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units and revenue per product category."""
    rows = line_fact(spark, folder).where(F.col("order_item_id").isNotNull())
    return (
        _with_category(spark, folder, rows)
        .withColumn("month", month_start(F.col("order_timestamp")))
        .groupBy("category", "month")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_sum(F.col("line_amount")).alias("revenue"),
        )
    )


TOP_PRODUCTS = 10


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most revenue in each category."""
    rows = line_fact(spark, folder).where(F.col("product_id").isNotNull())
    per_product = rows.groupBy("product_id").agg(money_sum(F.col("line_amount")).alias("revenue"))
    ranked = top_k_per_group(
        _with_category(spark, folder, per_product),
        ["category"],
        [F.col("revenue").desc(), F.col("product_id").asc()],
        TOP_PRODUCTS,
        salt_of=["product_id"],
    )
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "revenue")


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer orders, lines, revenue and first/last order time."""
    rows = order_lines(spark, folder).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
        money_sum(F.col("line_amount")).alias("revenue"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort ordering again in later months."""
    orders = _current(spark, folder, "orders", "customer_id", "order_timestamp").where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    active = orders.select("customer_id", month_start(F.col("order_timestamp")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .withColumn("months_since", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "active_customers", "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def payment_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders by payment method within each store."""
    counts = _current(spark, folder, "orders", "store_id", "payment_method").groupBy("store_id", "payment_method").agg(
        F.count(F.lit(1)).alias("orders")
    )
    per_store = F.sum("orders").over(Window.partitionBy("store_id"))
    return counts.select("store_id", "payment_method", "orders", (F.col("orders") / per_store).alias("share"))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by normalised current status and month of ordering."""
    return (
        _current(spark, folder, "orders", "order_timestamp", "order_status")
        .select(month_start(F.col("order_timestamp")).alias("month"), strip_lower(F.col("order_status")).alias("status"))
        .groupBy("month", "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from placement to first delivery, median and 90th percentile per store."""
    feed = read_bronze(spark, folder, "orders")
    delivered = (
        feed.where(F.col("order_id").isNotNull() & (strip_lower(F.col("order_status")) == "delivered"))
        .groupBy("order_id")
        .agg(F.min("updated_timestamp").alias("delivered_at"))
    )
    orders = current_rows(feed, "order_id", ["store_id", "order_timestamp"])
    leads = orders.join(delivered, "order_id").select(
        "store_id", hours_between(F.col("order_timestamp"), F.col("delivered_at")).alias("lead_hours")
    )
    pct = exact_percentiles(leads, ["store_id"], "lead_hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return pct.select("store_id", F.col("n").alias("delivered_orders"), "median_hours", "p90_hours")


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders by number of lines (0 for orders without lines)."""
    per_order = order_lines(spark, folder).groupBy("order_id").agg(F.count("order_item_id").alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


MIN_PAIR_SUPPORT = 3


def product_pair_affinity(spark: SparkSession, folder: str, min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` orders, with lift.

    A pair can only reach the support if both products do, so baskets are
    first reduced to products with enough support; pairs are then formed
    within each basket (at most n(n-1)/2 for a basket of n products).
    """
    baskets = (
        order_lines(spark, folder)
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    frequent = support.where(F.col("n_orders") >= min_support)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select(F.col("order_id"), F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("_b_order"), F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, (F.col("order_id") == F.col("_b_order")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_support)
    )
    sa = support.select(F.col("product_id").alias("_pa"), F.col("n_orders").alias("orders_a"))
    sb = support.select(F.col("product_id").alias("_pb"), F.col("n_orders").alias("orders_b"))
    return (
        pairs.join(sa, F.col("product_a") == F.col("_pa"))
        .join(sb, F.col("product_b") == F.col("_pb"))
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * n_baskets / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


ROLLING_DAYS = 7


def daily_revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and its trailing seven-day total, every day in range.

    The trailing sum is computed by sending each day's revenue to the seven
    days whose window contains it and grouping again, which needs no
    ordered window over the whole calendar.
    """
    rows = line_fact(spark, folder).where(F.col("order_timestamp").isNotNull())
    daily = rows.groupBy(F.to_date("order_timestamp").alias("day")).agg(
        money_sum(F.col("line_amount")).alias("revenue")
    )
    spine = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), ROLLING_DAYS - 1))).alias("day"), "revenue"
    )
    trailing = spread.groupBy("day").agg(F.sum("revenue").cast(MONEY).alias("revenue_7d"))
    zero = F.lit(0).cast(MONEY)
    return (
        spine.join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("revenue"), zero).alias("revenue"),
            F.coalesce(F.col("revenue_7d"), zero).alias("revenue_7d"),
        )
    )


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder, "employees", "store_id", "job_title", "salary", "is_active").where(F.col("store_id").isNotNull())


def store_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Current staff per store, active staff and their average salary."""
    active = F.col("is_active") == "Y"
    return _staff(spark, folder).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(active, 1)).alias("active_employees"),
        F.avg(F.when(active, F.col("salary"))).cast("double").alias("avg_salary"),
    )


def revenue_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue at line grain divided by current headcount."""
    rev = _store_revenue(spark, folder).where(F.col("store_id").isNotNull()).select("store_id", "revenue")
    heads = _staff(spark, folder).groupBy("store_id").agg(F.count(F.lit(1)).alias("_heads"))
    return rev.join(heads, "store_id", "left").select(
        "store_id", "revenue",
        F.coalesce(F.col("_heads"), F.lit(0)).cast("bigint").alias("employees"),
        ratio(F.col("revenue"), F.col("_heads")).alias("revenue_per_employee"),
    )


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with lines whose header total differs from the sum of the lines."""
    rows = order_lines(spark, folder).where(F.col("order_item_id").isNotNull())
    totals = rows.groupBy("order_id", "total_amount").agg(money_sum(F.col("line_amount")).alias("lines_total"))
    return totals.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total"))).select(
        "order_id", "total_amount", "lines_total",
        (F.col("total_amount") - F.col("lines_total")).cast(MONEY).alias("difference"),
    )


def line_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines whose amount is not quantity times unit price."""
    lines = _current(spark, folder, "order_items", "quantity", "unit_price", "line_amount").where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("line_amount").isNotNull()
    )
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(MONEY)
    return lines.select(
        "order_item_id", "quantity", "unit_price", "line_amount", expected.alias("expected")
    ).where(F.col("line_amount") != F.col("expected"))


RFM_BUCKETS = 5


def _customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    rows = order_lines(spark, folder).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.datediff(F.to_date(ts(RUN_AT)), F.to_date(F.max("order_timestamp"))).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum(F.col("line_amount")).alias("monetary"),
    )


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    # One row per customer; checkpointed so the three quintile passes read it
    # back instead of recomputing the order-line join.
    base = _customer_rfm(spark, folder).checkpoint()
    cid = F.col("customer_id").asc()
    scored = ntile(base, [F.col("recency_days").desc_nulls_first(), cid], RFM_BUCKETS, "r_score")
    scored = ntile(scored, [F.col("frequency").asc(), cid], RFM_BUCKETS, "f_score")
    scored = ntile(scored, [F.col("monetary").asc(), cid], RFM_BUCKETS, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue from first-time, returning and unknown customers."""
    rows = order_lines(spark, folder).where(F.col("order_timestamp").isNotNull()).withColumn(
        "month", month_start(F.col("order_timestamp"))
    )
    first = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("month").alias("_first_month")
    )
    seg = (
        rows.join(first, "customer_id", "left")
        .withColumn(
            "segment",
            F.when(F.col("customer_id").isNull(), "unknown")
            .when(F.col("month") == F.col("_first_month"), "new")
            .otherwise("returning"),
        )
    )
    return seg.groupBy("month", "segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        money_sum(F.col("line_amount")).alias("revenue"),
    )


def returns_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's lines whose order ended returned or cancelled."""
    orders = _current(spark, folder, "orders", "order_status").select(
        F.col("order_id").alias("_o_id"), strip_lower(F.col("order_status")).alias("_status")
    )
    lines = _current(spark, folder, "order_items", "order_id", "product_id").where(F.col("product_id").isNotNull())
    joined = lines.join(orders, F.col("order_id") == F.col("_o_id"))
    agg = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_status") == "returned", 1)).alias("returned_lines"),
        F.count(F.when(F.col("_status") == "cancelled", 1)).alias("cancelled_lines"),
    )
    return agg.withColumn(
        "return_rate", (F.col("returned_lines") + F.col("cancelled_lines")) / F.col("lines")
    )


def store_revenue_rank_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of current stores by line-grain revenue within each province."""
    stores = _current(spark, folder, "stores", "province")
    rev = _store_revenue(spark, folder).where(F.col("store_id").isNotNull()).select(
        F.col("store_id").alias("_r_id"), F.col("revenue").alias("_rev")
    )
    joined = stores.join(rev, F.col("store_id") == F.col("_r_id"), "left").select(
        "store_id", "province", F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY)).alias("revenue")
    )
    w = Window.partitionBy("province").orderBy(F.col("revenue").desc())
    return joined.withColumn("rank", F.dense_rank().over(w).cast("int"))


def employee_salary_by_store_title(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and salary range per store and job title."""
    return (
        _staff(spark, folder)
        .where(F.col("job_title").isNotNull())
        .groupBy("store_id", "job_title")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.avg("salary").cast("double").alias("avg_salary"),
        )
    )


def approx_distinct_customers_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per store and month from mergeable HLL sketches."""
    orders = _current(spark, folder, "orders", "customer_id", "store_id", "order_timestamp").where(F.col("customer_id").isNotNull())
    return (
        orders.withColumn("month", month_start(F.col("order_timestamp")))
        .groupBy("store_id", "month")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch"))
        .select("store_id", "month", F.hll_sketch_estimate("_sketch").alias("customers"))
    )


def approx_line_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    lines = _current(spark, folder, "order_items", "product_id", "line_amount").where(F.col("line_amount").isNotNull())
    rows = _with_category(spark, folder, lines)
    q = F.percentile_approx(F.col("line_amount"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def customer_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails shared by two or more current customers. Ids are
    collected only for emails that are shared."""
    cur = _current(spark, folder, "customers", "email").where(F.col("email").isNotNull())
    norm = cur.select("customer_id", strip_lower(F.col("email")).alias("email_norm"))
    shared = norm.groupBy("email_norm").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return (
        norm.join(shared, "email_norm", "left_semi")
        .groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    )


HOT_KEYS = 5
HOT_KEY_COLUMNS = (("orders", "customer_id"), ("orders", "store_id"), ("order_items", "order_id"), ("order_items", "product_id"))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent values of each join key in the order feeds."""
    parts = []
    for table in ("orders", "order_items"):
        feed = read_bronze(spark, folder, table)
        cols = [c for t, c in HOT_KEY_COLUMNS if t == table]
        total = feed.agg(F.count(F.lit(1))).scalar()
        stacked = feed.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_kv")
        ).select("_kv.column_name", "_kv.value").where(F.col("value").isNotNull())
        counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        top = top_k_per_group(
            counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], HOT_KEYS, salt_of=["value"]
        )
        parts.append(
            top.select(
                F.lit(table).alias("table_name"), "column_name", F.col("rank").cast("int"), "value", "rows",
                (F.col("rows") / total).alias("share"),
            )
        )
    return parts[0].unionByName(parts[1])
