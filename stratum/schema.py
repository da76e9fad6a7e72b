"""Declared schemas of the six retail entities.

Each entity has one business key, its business columns and three audit
columns. Text columns carry a maximum length in characters that the load
checks enforce; Spark itself has no bounded string type for Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AUDIT_COLUMNS = (
    ("created_timestamp", "timestamp_ntz"),
    ("updated_timestamp", "timestamp_ntz"),
    ("is_active", "string"),
)
LANDED_AT = "landed_at"
UPDATED_AT = "updated_timestamp"

# Maximum lengths of text columns, in characters. Columns not listed here are
# bounded at DEFAULT_TEXT_BOUND.
TEXT_BOUNDS = {
    "email": 255,
    "store_name": 255,
    "product_name": 255,
    "phone": 50,
    "payment_method": 50,
    "order_status": 50,
    "is_active": 1,
}
DEFAULT_TEXT_BOUND = 100


@dataclass(frozen=True)
class TableSpec:
    """Schema of one entity as its source system exports it."""

    entity: str
    key: str
    business: tuple[tuple[str, str], ...]
    prefix: str

    @property
    def columns(self) -> tuple[tuple[str, str], ...]:
        return self.business + AUDIT_COLUMNS

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def bronze_names(self) -> list[str]:
        return self.names + [LANDED_AT]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.columns)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    def text_bound(self, column: str) -> int | None:
        types = dict(self.columns)
        if types.get(column) != "string":
            return None
        return TEXT_BOUNDS.get(column, DEFAULT_TEXT_BOUND)

    @property
    def text_columns(self) -> list[str]:
        return [n for n, t in self.columns if t == "string"]


CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("city", "string"),
        ("province", "string"),
        ("country", "string"),
    ),
    "customer",
)
STORES = TableSpec(
    "stores",
    "store_id",
    (
        ("store_id", "bigint"),
        ("store_name", "string"),
        ("city", "string"),
        ("province", "string"),
        ("country", "string"),
    ),
    "store",
)
PRODUCTS = TableSpec(
    "products",
    "product_id",
    (
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("brand", "string"),
        ("price", "decimal(10,2)"),
    ),
    "product",
)
EMPLOYEES = TableSpec(
    "employees",
    "employee_id",
    (
        ("employee_id", "bigint"),
        ("store_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("job_title", "string"),
        ("salary", "decimal(10,2)"),
    ),
    "employee",
)
ORDERS = TableSpec(
    "orders",
    "order_id",
    (
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("store_id", "bigint"),
        ("order_timestamp", "timestamp_ntz"),
        ("payment_method", "string"),
        ("order_status", "string"),
        ("total_amount", "decimal(12,2)"),
    ),
    "order",
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_id",
    (
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("unit_price", "decimal(10,2)"),
        ("line_amount", "decimal(12,2)"),
    ),
    "order_item",
)

# The entities in load order (masters before the feeds that refer to them).
SPECS: dict[str, TableSpec] = {
    s.entity: s for s in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
}
ENTITIES = tuple(SPECS)


def bronze_table(entity: str) -> str:
    return f"bronze_{entity}"
