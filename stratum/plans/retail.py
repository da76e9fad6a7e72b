"""The retail model: silver tables, the wide table, facts and dimensions.

Layers:

* silver   one table per entity, the current row per key (``current``)
* obt      orders LEFT JOIN customers, lines, products, store staff, stores;
           grain order x line x employee (``wide_table``)
* gold     ``fact_orders`` (projection of the wide table), the line-grain
           fact, distinct-entity projections and the type 2 dimensions
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END
from ..operators.current import current_keys, current_rows
from ..operators.history import VALID_FROM, VALID_TO, daily_states, daily_versions, scd2_merge
from ..operators.incremental import PROCESSED_AT, stamp
from ..operators.wide import JoinSpec, distinct_entity, wide_join
from ..schema import SPECS


def _audit(prefix: str) -> list[tuple[str, str]]:
    return [
        (f"{prefix}_created_timestamp", "created_timestamp"),
        (f"{prefix}_updated_timestamp", "updated_timestamp"),
        (f"{prefix}_is_active", "is_active"),
        (f"{prefix}_processed_at", PROCESSED_AT),
    ]


# Wide-table names of each entity's columns, (output, source), in table order.
WIDE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "orders": [
        ("order_id", "order_id"),
        ("store_id", "store_id"),
        ("order_timestamp", "order_timestamp"),
        ("payment_method", "payment_method"),
        ("order_status", "order_status"),
        ("total_amount", "total_amount"),
        *_audit("order"),
    ],
    "customers": [
        ("customer_id", "customer_id"),
        ("customer_first_name", "first_name"),
        ("customer_last_name", "last_name"),
        ("customer_email", "email"),
        ("customer_phone", "phone"),
        ("customer_city", "city"),
        ("customer_province", "province"),
        ("customer_country", "country"),
        *_audit("customer"),
    ],
    "order_items": [
        ("order_item_id", "order_item_id"),
        ("quantity", "quantity"),
        ("unit_price", "unit_price"),
        ("line_amount", "line_amount"),
        *_audit("order_item"),
    ],
    "products": [
        ("product_id", "product_id"),
        ("product_name", "product_name"),
        ("category", "category"),
        ("brand", "brand"),
        ("price", "price"),
        *_audit("product"),
    ],
    "employees": [
        ("employee_id", "employee_id"),
        ("employee_first_name", "first_name"),
        ("employee_last_name", "last_name"),
        ("employee_email", "email"),
        ("job_title", "job_title"),
        ("salary", "salary"),
        *_audit("employee"),
    ],
    "stores": [
        ("store_name", "store_name"),
        ("store_city", "city"),
        ("store_province", "province"),
        ("store_country", "country"),
        *_audit("store"),
    ],
}


def names(entity: str) -> list[str]:
    return [o for o, _ in WIDE_COLUMNS[entity]]


# What each feed is joined on besides its own key.
JOIN_COLUMNS = {
    "orders": ["customer_id", "store_id"],
    "order_items": ["order_id", "product_id"],
    "employees": ["store_id"],
}


def _wanted(entity: str, columns: Sequence[str] | None) -> list[tuple[str, str]]:
    return [(o, s) for o, s in WIDE_COLUMNS[entity] if columns is None or o in columns]


def current(
    bronze: dict[str, DataFrame], at: Column, columns: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Silver stand-ins: each feed's current rows, stamped ``processed_at``.

    With ``columns``, names of the wide table, feeds are read only as far as
    those columns and the joins need.
    """

    def needed(entity: str) -> list[str] | None:
        return None if columns is None else JOIN_COLUMNS.get(entity, []) + [s for _, s in _wanted(entity, columns)]

    return {e: stamp(current_rows(df, SPECS[e].key, needed(e)), at) for e, df in bronze.items()}


def wide_table(
    silver: dict[str, DataFrame], at: Column, with_staff: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """The one-big-table at order x line x employee grain (58 columns, or those
    of ``columns``).

    Order of joins: products join the lines before these join the orders, so
    that the fan-out is spread by order and not by product, of which one may
    have a large share of the lines; staff and stores come last, as small
    reference tables that the planner broadcasts, so the fan-out is not shuffled.
    For all columns, lines and orders meet in as many tasks as a shuffle has
    partitions: their size says little of the work that the fan-out makes of them.
    ``customer_id`` and ``product_id`` come from the joined side, so an
    unknown reference reads NULL; ``store_id`` comes from the order.
    """
    order_cols = _wanted("orders", columns)
    if columns is None or "obt_b_processed_at" in columns:
        order_cols.append(("obt_b_processed_at", at))
    products = JoinSpec(silver["products"], "p", _wanted("products", columns),
                        lambda: F.col("oi.product_id") == F.col("p.product_id"))
    specs = [
        JoinSpec(silver["orders"], "o", order_cols),
        JoinSpec(silver["customers"], "c", _wanted("customers", columns),
                 lambda: F.col("o.customer_id") == F.col("c.customer_id")),
        JoinSpec(silver["order_items"], "oi", _wanted("order_items", columns),
                 lambda: F.col("o.order_id") == F.col("oi.order_id"), own=[products],
                 spread=("o.order_id", "oi.order_id") if columns is None else None),
    ]
    if with_staff:
        specs.append(
            JoinSpec(silver["employees"], "e", _wanted("employees", columns),
                     lambda: F.col("o.store_id") == F.col("e.store_id"))
        )
    specs.append(
        JoinSpec(silver["stores"], "s", _wanted("stores", columns),
                 lambda: F.col("o.store_id") == F.col("s.store_id"))
    )
    return wide_join(specs)


FACT_ORDERS_COLUMNS = [
    "order_id", "order_item_id", "product_id", "store_id", "employee_id", "customer_id",
    "total_amount", "quantity", "unit_price", "line_amount",
]


def fact_orders(wide: DataFrame) -> DataFrame:
    """Six keys and four measures at the wide table's grain, unfiltered."""
    return wide.select(*FACT_ORDERS_COLUMNS)


LINE_FACT_COLUMNS = [
    "order_id", "order_item_id", "product_id", "store_id", "customer_id",
    "order_timestamp", "total_amount", "quantity", "unit_price", "line_amount",
]


# What the line-grain fact takes from the two order feeds.
FACT_ORDER_INPUTS = ["customer_id", "store_id", "order_timestamp", "total_amount"]
FACT_LINE_INPUTS = ["order_id", "product_id", "quantity", "unit_price", "line_amount"]


def line_fact(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Fact at the true order-line grain, without the staff fan-out.

    ``orders`` and ``lines`` are current rows; ``customers`` and ``products``
    need only hold the current keys. One row per order and matching line, or
    one with NULL line columns for an order without lines.
    """
    o = orders.select("order_id", *FACT_ORDER_INPUTS)
    c = customers.select(F.col("customer_id").alias("_c_id"))
    oc = o.join(c, F.col("customer_id") == F.col("_c_id"), "left")
    li = lines.select(
        F.col("order_id").alias("_l_order"), "order_item_id", F.col("product_id").alias("_l_product"),
        "quantity", "unit_price", "line_amount",
    )
    ol = oc.join(li, F.col("order_id") == F.col("_l_order"), "left")
    p = products.select(F.col("product_id").alias("_p_id"))
    olp = ol.join(p, F.col("_l_product") == F.col("_p_id"), "left")
    return olp.select(
        "order_id", "order_item_id", F.col("_p_id").alias("product_id"), "store_id",
        F.col("_c_id").alias("customer_id"), "order_timestamp", "total_amount",
        "quantity", "unit_price", "line_amount",
    )


def line_fact_from_bronze(bronze: dict[str, DataFrame]) -> DataFrame:
    return line_fact(
        current_rows(bronze["orders"], "order_id", FACT_ORDER_INPUTS),
        current_rows(bronze["order_items"], "order_item_id", FACT_LINE_INPUTS),
        current_keys(bronze["customers"], "customer_id"),
        current_keys(bronze["products"], "product_id"),
    )


# Distinct-entity projections of the wide table: the snapshot inputs.
EPH_COLUMNS = {
    "customers": (names("customers"), "customers_gold_processed_at"),
    "employees": (
        ["employee_id", "employee_first_name", "employee_last_name", "employee_email", "job_title",
         "salary", "store_id", "employee_created_timestamp", "employee_updated_timestamp",
         "employee_is_active", "employee_processed_at"],
        "employees_gold_processed_at",
    ),
    "orders": (
        ["order_id", "order_item_id", "payment_method", "order_status", "order_timestamp",
         "order_created_timestamp", "order_updated_timestamp", "order_is_active",
         "order_processed_at", "obt_b_processed_at"],
        "order_gold_processed_at",
    ),
    "products": (
        ["product_id", "product_name", "category", "brand", "price", "product_created_timestamp",
         "product_updated_timestamp", "product_is_active"],
        "products_gold_processed_at",
    ),
    "stores": (["store_id"] + names("stores"), "stores_gold_processed_at"),
}


def distinct_projection(wide: DataFrame, entity: str, at: Column) -> DataFrame:
    cols, stamp_name = EPH_COLUMNS[entity]
    return distinct_entity(wide, cols, stamp_name, at)


# Dimension columns: the distinct projection's columns plus the validity pair.
def _dimension_select(feed: DataFrame, entity: str, columns: Sequence[str] | None) -> DataFrame:
    key = SPECS[entity].key
    day_stamp = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    sources = dict(WIDE_COLUMNS[entity])
    names, stamp_name = EPH_COLUMNS[entity]
    cols = {c: sources.get(c, c) for c in names if columns is None or c == key or c in columns}
    versions = daily_versions(feed, key, columns=list(cols.values()))
    out = [day_stamp.alias(c) if src == PROCESSED_AT else F.col(src).alias(c) for c, src in cols.items()]
    if columns is None or stamp_name in columns:
        out.append(day_stamp.alias(stamp_name))
    out += [F.col(VALID_FROM), F.col(VALID_TO)]
    return versions.select(*out)


def dimension_feeds(entity: str) -> list[str]:
    """Feeds a dimension's history is built from (orders also need lines)."""
    return ["orders", "order_items"] if entity == "orders" else [entity]


def dimension(bronze: dict[str, DataFrame], entity: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Type 2 history of one entity recorded by daily snapshots of its feed.

    Stamps are the day after the snapshot that recorded the version. With
    ``columns`` only the key, those and the validity pair are built (the order
    history always has all its columns).
    """
    if entity == "orders":
        return order_dimension(bronze["orders"], bronze["order_items"])
    return _dimension_select(bronze[entity], entity, columns)


ORDER_DIM_COLUMNS = EPH_COLUMNS["orders"][0]


def order_dimension(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order history with one row per line current on the day of each version.

    Each order version (recorded on day D) is joined to the line states valid
    on D whose ``order_id`` is the order's: an equi-join on ``order_id`` with a
    day-interval condition. An order without lines that day keeps one row
    with a NULL ``order_item_id``.
    """
    versions = daily_versions(
        orders, "order_id",
        columns=["payment_method", "order_status", "order_timestamp", "created_timestamp", "updated_timestamp", "is_active"],
    )
    states = daily_states(order_items, "order_item_id", columns=["order_id"]).select(
        F.col("order_id").alias("_s_order"), "order_item_id", "_from_day", "_to_day"
    )
    cond = (
        (F.col("order_id") == F.col("_s_order"))
        & (F.col("_from_day") <= F.col("_day"))
        & (F.col("_to_day").isNull() | (F.col("_day") < F.col("_to_day")))
    )
    joined = versions.join(states, cond, "left")
    day_stamp = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    return joined.select(
        "order_id", "order_item_id", "payment_method", "order_status", "order_timestamp",
        F.col("created_timestamp").alias("order_created_timestamp"),
        F.col("updated_timestamp").alias("order_updated_timestamp"),
        F.col("is_active").alias("order_is_active"),
        day_stamp.alias("order_processed_at"),
        day_stamp.alias("obt_b_processed_at"),
        day_stamp.alias("order_gold_processed_at"),
        VALID_FROM, VALID_TO,
    )


def dimension_snapshot(bronze: dict[str, DataFrame], entity: str, at: Column) -> DataFrame:
    """Today's current rows in a dimension's layout, stamped ``at``."""
    cur = current({e: bronze[e] for e in dimension_feeds(entity)}, at)
    if entity == "orders":
        lines = cur["order_items"].select(F.col("order_id").alias("_l_order"), "order_item_id")
        o = cur["orders"].join(lines, F.col("order_id") == F.col("_l_order"), "left")
        cols = WIDE_COLUMNS["orders"] + [("order_item_id", "order_item_id")]
        src = o.select(*[F.col(s).alias(d) for d, s in cols], at.alias("obt_b_processed_at"))
    else:
        cols = list(WIDE_COLUMNS[entity])
        if entity in ("stores", "employees"):
            cols.append(("store_id", "store_id"))
        src = cur[entity].select(*[F.col(s).alias(d) for d, s in cols])
    names, stamp_name = EPH_COLUMNS[entity]
    return src.select(*names).withColumn(stamp_name, at)


def next_dimension(history: DataFrame, bronze: dict[str, DataFrame], entity: str, at: Column) -> DataFrame:
    """A stored history after one more snapshot, taken ``at``."""
    prefix = "order" if entity == "orders" else SPECS[entity].prefix
    snapshot = dimension_snapshot(bronze, entity, at)
    return scd2_merge(history, snapshot, SPECS[entity].key, f"{prefix}_updated_timestamp", OPEN_END)
