"""Table specifications of the retail model.

A ``TableSpec`` holds everything the bronze checks and the silver cleaning
need for one entity, so the seven silver builds are one function applied to
seven specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from starling.functions.scalars import ALLOWED_SHIPMENT_STATUSES


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    entity: str
    key: str
    required: tuple[str, ...]
    positive: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    status: str | None = None
    allowed_status: tuple[str, ...] = ()
    line_total: bool = False
    foreign_keys: tuple[ForeignKey, ...] = ()
    # A table whose size does not grow with the order volume (the catalogue);
    # its key set may be broadcast behind a size check.
    bounded: bool = False
    declared_types: dict[str, str] = field(default_factory=dict)

    @property
    def parents(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(fk.parent for fk in self.foreign_keys))

    @property
    def rule_columns(self) -> tuple[str, ...]:
        return self.positive + ((self.status,) if self.status else ())


CUSTOMERS = TableSpec(
    entity="customers",
    key="customer_id",
    required=("customer_id", "city", "signup_date"),
    dates=("signup_date",),
    declared_types={"customer_id": "bigint", "city": "string", "signup_date": "string", "email": "string",
                    "ingestion_timestamp": "timestamp"},
)
PRODUCTS = TableSpec(
    entity="products",
    key="product_id",
    required=("product_id", "category_id", "supplier_id", "price"),
    positive=("price",),
    money=("price",),
    bounded=True,
    declared_types={"product_id": "bigint", "category_id": "int", "supplier_id": "bigint", "price": "double",
                    "product_name": "string", "ingestion_timestamp": "timestamp"},
)
ORDERS = TableSpec(
    entity="orders",
    key="order_id",
    required=("order_id", "customer_id", "store_id", "order_date", "promotion_id"),
    dates=("order_date",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    declared_types={"order_id": "bigint", "customer_id": "bigint", "store_id": "bigint", "order_date": "string",
                    "promotion_id": "bigint", "ingestion_timestamp": "timestamp"},
)
ORDER_ITEMS = TableSpec(
    entity="order_items",
    key="order_item_id",
    required=("order_item_id", "order_id", "product_id", "qty", "price"),
    positive=("price", "qty"),
    money=("price",),
    line_total=True,
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    declared_types={"order_item_id": "bigint", "order_id": "bigint", "product_id": "bigint", "qty": "int",
                    "price": "double", "ingestion_timestamp": "timestamp"},
)
PAYMENTS = TableSpec(
    entity="payments",
    key="payment_id",
    required=("payment_id", "order_id", "amount"),
    positive=("amount",),
    money=("amount",),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
    declared_types={"payment_id": "bigint", "order_id": "bigint", "amount": "double", "payment_method": "string",
                    "ingestion_timestamp": "timestamp"},
)
SHIPMENTS = TableSpec(
    entity="shipments",
    key="shipment_id",
    required=("shipment_id", "order_id", "status"),
    status="status",
    allowed_status=ALLOWED_SHIPMENT_STATUSES,
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
    declared_types={"shipment_id": "bigint", "order_id": "bigint", "status": "string", "carrier": "string",
                    "ingestion_timestamp": "timestamp"},
)
RETURNS = TableSpec(
    entity="returns",
    key="return_id",
    required=("return_id", "order_item_id", "refund"),
    positive=("refund",),
    money=("refund",),
    foreign_keys=(ForeignKey("order_item_id", "order_items", "order_item_id"),),
    declared_types={"return_id": "bigint", "order_item_id": "bigint", "refund": "double", "reason": "string",
                    "ingestion_timestamp": "timestamp"},
)

# Parents before children, the order the silver layer builds them in.
SPECS: dict[str, TableSpec] = {
    s.entity: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPMENTS, RETURNS)
}
