"""Declared schemas and keys of the nine marketplace tables.

Each extract is loaded into a typed table with exactly one key. A ``unique``
key lets rows with a null key part through (each such row conflicts with
nothing); a ``primary`` key rejects the whole load when any key part is null.
Column order matters: extracts bind to these schemas by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Name, schema, key and reading options of one warehouse table."""

    name: str
    extract: str
    ddl: str
    key: tuple[str, ...]
    key_kind: str = "unique"
    multiline_text: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def is_primary(self) -> bool:
        return self.key_kind == "primary"


CUSTOMERS = TableSpec(
    name="customers",
    extract="customers",
    ddl=("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
         "customer_city string, customer_state string"),
    key=("customer_unique_id",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    extract="order_items",
    ddl=("order_id string, order_item_id int, product_id string, seller_id string, "
         "shipping_limit_date timestamp_ntz, price float, freight_value float"),
    key=("order_id", "order_item_id"),
)

ORDERS = TableSpec(
    name="orders",
    extract="shop_orders",
    ddl=("order_id string, customer_id string, order_status string, "
         "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
         "order_delivered_carrier_date timestamp_ntz, "
         "order_delivered_customer_date timestamp_ntz, "
         "order_estimated_delivery_date timestamp_ntz"),
    key=("order_id",),
    key_kind="primary",
)

GEOLOCATION = TableSpec(
    name="geolocation",
    extract="geolocation",
    ddl=("geolocation_zip_code_prefix string, geolocation_lat float, geolocation_lng float, "
         "geolocation_city string, geolocation_state string"),
    key=("geolocation_lat", "geolocation_lng"),
)

ORDER_PAYMENTS = TableSpec(
    name="order_payments",
    extract="order_payments",
    ddl=("order_id string, payment_sequential int, payment_type string, "
         "payment_installments int, payment_value float"),
    key=("order_id",),
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    extract="order_reviews",
    ddl=("review_id string, order_id string, review_score int, review_comment_title string, "
         "review_comment_message string, review_creation_date timestamp_ntz, "
         "review_answer_timestamp timestamp_ntz"),
    key=("review_id",),
    key_kind="primary",
    multiline_text=True,
)

PRODUCTS = TableSpec(
    name="products",
    extract="products",
    ddl=("product_id string, product_category_name string, product_name_lenght int, "
         "product_description_lenght int, product_photos_qty int, product_weight_g float, "
         "product_length_cm float, product_height_cm float, product_width_cm float"),
    key=("product_id",),
    key_kind="primary",
)

SELLERS = TableSpec(
    name="sellers",
    extract="sellers",
    ddl="seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    key=("seller_id",),
    key_kind="primary",
)

CATEGORY_TRANSLATION = TableSpec(
    name="product_category_name_translation",
    extract="category_translation",
    ddl="product_category_name string, product_category_name_english string",
    key=("product_category_name",),
)

# Load order of the warehouse build.
ALL_SPECS = (CUSTOMERS, ORDER_ITEMS, ORDERS, GEOLOCATION, ORDER_PAYMENTS, ORDER_REVIEWS,
             PRODUCTS, SELLERS, CATEGORY_TRANSLATION)

SPECS_BY_NAME = {spec.name: spec for spec in ALL_SPECS}

FACT_DDL = ("order_id string, order_item_id int, product_id string, seller_id string, "
            "customer_id string, price decimal(10,2), order_status string, "
            "order_delivered_customer_date date")
