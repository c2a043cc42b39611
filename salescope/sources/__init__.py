"""Readers of the landed tables and ingest jobs for raw sheets."""

from salescope.sources.tables import (
    CATEGORY_SCHEMA,
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    ORDER_TEXT_SCHEMA,
    PRODUCT_SCHEMA,
    WORKER_SCHEMA,
    SalesTables,
    read_categories,
    read_customers,
    read_order_text,
    read_orders,
    read_products,
    read_workers,
)

__all__ = [
    "CATEGORY_SCHEMA",
    "CUSTOMER_SCHEMA",
    "ORDER_SCHEMA",
    "ORDER_TEXT_SCHEMA",
    "PRODUCT_SCHEMA",
    "WORKER_SCHEMA",
    "SalesTables",
    "read_categories",
    "read_customers",
    "read_order_text",
    "read_orders",
    "read_products",
    "read_workers",
]
