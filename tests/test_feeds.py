"""Feed readers: declared schemas, column projection, and refusal of drifted column types."""

import datetime as dt

import pytest

from review_insights import schemas
from review_insights.sources import feeds


def test_feed_is_read_under_the_declared_schema(spark, scratch_dir):
    rows = [("o1", "c1", "p", dt.datetime(2026, 1, 1), 10.5, dt.datetime(2026, 1, 1, 1), "extra")]
    spark.createDataFrame(rows, "order_id string, customer_id string, product string, order_date timestamp_ntz, amount double, ingested_at timestamp_ntz, note string").write.parquet(f"{scratch_dir}/orders")
    plain = feeds.read_orders(spark, f"{scratch_dir}/orders")
    assert plain.schema == schemas.ORDERS
    with_time = feeds.read_orders(spark, f"{scratch_dir}/orders", with_ingested_at=True)
    assert with_time.schema == schemas.ORDERS_FEED
    assert plain.first()["amount"] == 10.5


def test_drifted_column_type_fails_the_read(spark, scratch_dir):
    rows = [("o1", "c1", "p", dt.datetime(2026, 1, 1), "10.50")]
    spark.createDataFrame(rows, "order_id string, customer_id string, product string, order_date timestamp_ntz, amount string").write.parquet(f"{scratch_dir}/drifted")
    with pytest.raises(Exception):
        feeds.read_orders(spark, f"{scratch_dir}/drifted").collect()
