"""Schemas for the shop's three tables and the constraints enforced on every load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(38, 2)

# Every feed row has a sequence number (higher is newer) and a delivery timestamp.
RECORD_NO = "record_no"
DELIVERED_AT = "delivered_at"

# Valid order statuses, and the synonyms that source systems use for two of them.
STATUSES = ("placed", "shipped", "cancelled", "refunded")
STATUS_SYNONYMS = {"complete": "placed", "processing": "shipped"}

# Statuses that count as sales and as lost revenue, respectively.
SOLD_STATUSES = ("placed", "shipped")
LOST_STATUSES = ("cancelled", "refunded")


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``max_length`` applies to short codes and ignores trailing spaces."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ValueRule:
    """A single-column SQL predicate that is portable between Spark and relational databases.

    Like a CHECK constraint, it is violated only when it evaluates to false; null passes.
    """

    name: str
    column: str
    predicate: str

    @property
    def broken(self) -> str:
        return f"({self.predicate}) IS FALSE"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints. Foreign key columns are named after the parent's primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    rules: tuple[ValueRule, ...] = ()
    parent: TableSpec | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def identities(self) -> dict[str, tuple[str, ...]]:
        """The columns of each uniqueness constraint, by label: the primary key, then unique columns."""
        return {"key": self.key, **{name: (name,) for name in self.unique}}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )


CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ColumnSpec("customer_id", LongType(), required=True),
        ColumnSpec("email", StringType(), required=True),
        ColumnSpec("full_name", StringType()),
        ColumnSpec("signup_date", DateType(), required=True),
        ColumnSpec("country_code", StringType(), max_length=2),
        ColumnSpec("is_active", BooleanType()),
    ),
    key=("customer_id",),
    unique=("email",),
    rules=(ValueRule("email_lowercase", "email", "email = lower(email)"),),
)

ORDERS = TableSpec(
    name="orders",
    columns=(
        ColumnSpec("order_id", LongType(), required=True),
        ColumnSpec("customer_id", LongType(), required=True),
        ColumnSpec("order_ts", TimestampType(), required=True),
        ColumnSpec("status", StringType(), required=True),
        ColumnSpec("total_amount", MONEY),
        ColumnSpec("currency", StringType(), max_length=3),
    ),
    key=("order_id",),
    rules=(ValueRule("status_allowed", "status", f"status IN {STATUSES}"),),
    parent=CUSTOMERS,
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=(
        ColumnSpec("order_id", LongType(), required=True),
        ColumnSpec("line_no", IntegerType(), required=True),
        ColumnSpec("sku", StringType(), required=True),
        ColumnSpec("quantity", IntegerType(), required=True),
        ColumnSpec("unit_price", MONEY, required=True),
        ColumnSpec("category", StringType()),
    ),
    key=("order_id", "line_no"),
    rules=(
        ValueRule("quantity_positive", "quantity", "quantity > 0"),
        ValueRule("price_not_negative", "unit_price", "unit_price >= 0"),
    ),
    parent=ORDERS,
)

# Listed in load order: parent tables before their children.
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
