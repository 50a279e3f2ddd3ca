"""Hand-sized retail landings with one row for each cleaning rule; made up for the tests."""

import datetime as dt

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)

SCHEMAS = {
    "customers": "customer_id BIGINT, city STRING, signup_date STRING, email STRING, ingestion_timestamp TIMESTAMP",
    "products": "product_id BIGINT, category_id INT, supplier_id BIGINT, price DOUBLE, product_name STRING, "
                "ingestion_timestamp TIMESTAMP",
    "orders": "order_id BIGINT, customer_id BIGINT, store_id BIGINT, order_date STRING, promotion_id BIGINT, "
              "ingestion_timestamp TIMESTAMP",
    "order_items": "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, qty INT, price DOUBLE, "
                   "ingestion_timestamp TIMESTAMP",
    "payments": "payment_id BIGINT, order_id BIGINT, amount DOUBLE, payment_method STRING, "
                "ingestion_timestamp TIMESTAMP",
    "shipments": "shipment_id BIGINT, order_id BIGINT, status STRING, carrier STRING, ingestion_timestamp TIMESTAMP",
    "returns": "return_id BIGINT, order_item_id BIGINT, refund DOUBLE, reason STRING, ingestion_timestamp TIMESTAMP",
}

ROWS = {
    "customers": [
        (1, "Lisbon", "2020-01-15", None, T1),
        (1, "Porto", "2020-01-15 08:30:00", None, T2),   # newer version wins
        (1, "Porto", "2020-01-15 08:30:00", None, T2),   # the same load landed twice
        (2, None, "2021-02-28", "b@example.test", T1),
        (3, "Oslo", None, None, T1),
    ],
    "products": [
        (10, 1, 100, 19.99, "widget", T1),
        (11, 1, 100, 5.00, "gadget", T1),
        (11, 1, 100, -5.00, "gadget", T2),               # newest version fails: product vanishes
        (12, 2, 101, 0.004, "tiny", T1),                 # passes > 0, rounds to 0.00
        (13, 2, 101, 1.005, "half", T1),                 # rounds half up to 1.01
        (14, 2, 101, None, "unpriced", T1),              # NULL price fails
    ],
    "orders": [
        (100, 1, 7, "2020-02-29", None, T1),
        (101, 2, 7, "2024-02-01", 5, T1),
        (102, 99, 7, "2021-01-01", None, T1),            # unknown customer
        (103, None, 7, "2021-01-01", None, T1),          # guest order: NULL customer
        (104, 3, 8, None, None, T1),                     # NULL date kept
    ],
    "order_items": [
        (1000, 100, 10, 2, 19.99, T1),
        (1001, 100, 13, 3, 1.005, T1),
        (1002, 101, 10, 1, 20.00, T1),
        (1003, 102, 10, 1, 19.99, T1),                   # its order is dropped
        (1004, 100, 11, 1, 5.00, T1),                    # its product is dropped
        (1005, 100, 10, 0, 19.99, T1),                   # zero quantity
        (1006, 104, 12, 1, 0.004, T1),
    ],
    "payments": [
        (1, 100, 43.01, "card", T1),
        (2, 101, 0.0, "Card ", T1),
        (3, 102, 19.99, " PayPal", T1),
        (4, 100, 999.00, None, T1),
    ],
    "shipments": [
        (1, 100, " Delivered ", "ACME", T1),
        (2, 101, "LATE", None, T1),
        (3, 104, "pending", "ACME", T1),
        (4, 102, "shipped", "ACME", T1),
        (5, 100, None, "ACME", T1),
        (6, 101, "Late\t", "ACME", T1),                 # tab is not trimmed
    ],
    "returns": [
        (1, 1000, 19.99, "broken", T1),
        (2, 1003, 19.99, None, T1),
        (3, 1002, -1.0, None, T1),
        (4, 1001, 500.00, "too much", T1),
    ],
}


def frames(spark, overrides=None):
    rows = {**ROWS, **(overrides or {})}
    return {e: spark.createDataFrame(rows[e], SCHEMAS[e]) for e in SCHEMAS}
