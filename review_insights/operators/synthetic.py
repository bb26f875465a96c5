"""Synthetic orders and reviews, for demos and load tests.

Both are row-level: orders come from ``spark.range`` and reviews from a seeded filter and a
projection of an orders table, with no shuffle. Every draw is a hash of the seed and the row, so
the same parameters give the same rows under any partitioning and on any cluster size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.functions.draws import uniform, uniform_int

# The six default products of the order generator.
DEFAULT_PRODUCTS = ("Desk Lamp", "Footrest", "Cable Tray", "Monitor Arm", "Trackball", "Seat Cushion")


def generate_orders(
    spark: SparkSession,
    n_orders: int = 500,
    n_customers: int = 50,
    products: Sequence[str] = DEFAULT_PRODUCTS,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    max_day_offset: int = 200,
    min_amount: float = 15.0,
    max_amount: float = 250.0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n_orders`` orders under the bronze orders schema.

    ``order_id`` is ``ORD`` and the row number from 0 padded to five digits, ``customer_id`` is
    ``CUST`` and a uniform number from 1 to ``n_customers`` padded to four digits (ids wider than
    their padding keep every digit), the product is uniform over ``products``, the order date is
    ``start`` plus a uniform ``0..max_day_offset`` whole days, and the amount is uniform over the
    cents from ``min_amount`` to ``max_amount``.
    """
    if n_orders < 0 or n_customers < 1 or not products:
        raise ValueError("need n_orders >= 0, n_customers >= 1 and at least one product")
    low, high = round(min_amount * 100), round(max_amount * 100)
    if high < low:
        raise ValueError("max_amount must not be below min_amount")
    ids = spark.range(0, n_orders, numPartitions=num_partitions).select(F.format_string("ORD%05d", "id").alias("order_id"))
    key = ["order_id"]
    day = uniform_int(seed, "day", key, 0, max_day_offset)
    return ids.select(
        "order_id",
        F.format_string("CUST%04d", uniform_int(seed, "customer", key, 1, n_customers)).alias("customer_id"),
        F.element_at(F.array(*[F.lit(p) for p in products]), uniform_int(seed, "product", key, 1, len(products))).alias("product"),
        (F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz") + F.make_dt_interval(days=day)).alias("order_date"),
        (uniform_int(seed, "amount", key, low, high).cast("double") / F.lit(100.0)).alias("amount"),
    )

# The eight default review templates, each with one {product} slot.
DEFAULT_TEMPLATES = (
    "My {product} has been in daily use since spring and still looks new.",
    "I sent the {product} back: one screw hole was drilled in the wrong place.",
    "The {product} does its job, though the colour is darker than in the photo.",
    "Nobody answers my questions about the {product}, I am really annoyed.",
    "Unpacked the {product}, plugged it in, done. Wonderful.",
    "For this money I had hoped for a better {product}.",
    "The box of the {product} was torn open and the manual missing.",
    "A colleague has the same {product}, that is why I ordered one too.",
)


def generate_reviews(
    orders: DataFrame,
    seed: int = 42,
    rate: float = 0.6,
    templates: Sequence[str] = DEFAULT_TEMPLATES,
    min_lag_days: int = 1,
    max_lag_days: int = 14,
) -> DataFrame:
    """Each order row yields one review with probability ``rate``.

    The review copies ``order_id``, ``customer_id`` and ``product`` (nulls included), fills a
    uniformly chosen template with the product (null when the product is null) and is dated a
    uniform ``min_lag_days..max_lag_days`` whole days after the order.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    columns = orders.columns
    template = F.element_at(
        F.array(*[F.lit(t) for t in templates]),
        uniform_int(seed, "template", columns, 1, len(templates)),
    )
    lag = uniform_int(seed, "lag", columns, min_lag_days, max_lag_days)
    return orders.where(uniform(seed, "review", columns) < F.lit(rate)).select(
        "order_id",
        "customer_id",
        "product",
        F.replace(template, F.lit("{product}"), F.col("product")).alias("review_text"),
        (F.col("order_date") + F.make_dt_interval(days=lag)).alias("review_date"),
    )
