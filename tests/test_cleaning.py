"""Cleaned feeds and review timing: SQL comparisons on the shared tables and hand-built cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from review_insights import jobs, schemas
from review_insights.operators import cleaning, verification

from .conftest import data_dir
from .test_data_queries import assert_same, duck


def ts(d, h=0):
    return dt.datetime(2026, 1, d, h)


def test_latest_version_keeps_newest_correction(spark):
    rows = [
        ("o1", "a", "lamp", ts(1), 10.0, ts(1, 1)),
        ("o1", "a", "lamp", ts(1), 10.0, ts(1, 1)),
        ("o1", "a", "lamp", ts(1), 12.5, ts(3)),
        ("o2", "b", "mug", ts(2), None, ts(2, 5)),
        (None, "c", "pad", ts(2), 1.0, ts(2, 6)),
        (None, "c", "pad", ts(2), 1.0, ts(2, 6)),
        (None, "d", "pad", ts(2), 2.0, ts(2, 7)),
    ]
    out = cleaning.orders_latest_version(spark.createDataFrame(rows, schemas.ORDERS_FEED)).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["order_id"], []).append(r)
    assert [r["amount"] for r in by_id["o1"]] == [12.5]
    assert by_id["o2"][0]["amount"] is None
    assert sorted(r["customer_id"] for r in by_id[None]) == ["c", "d"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_feeds_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    assert_same(jobs.orders_latest_version(spark, folder), cleaning.ORDERS_LATEST_VERSION_SQL, con)
    assert_same(jobs.reviews_deduplicated(spark, folder), cleaning.REVIEWS_DEDUPLICATED_SQL, con)


def test_daily_sentiment_adds_up(spark):
    folder = data_dir("odd")
    daily = jobs.daily_review_sentiment(spark, folder)
    assert daily.agg(F.sum("reviews")).first()[0] == jobs.reviews(spark, folder).count()
    assert daily.where((F.col("negative_share") < 0) | (F.col("negative_share") > 1)).count() == 0


def test_review_latency_median_within_rank_error(spark):
    folder = data_dir("odd")
    con = duck(folder)
    pairs = con.execute(
        """
        WITH o AS (
            SELECT order_id, customer_id, order_date FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST,
                    product DESC NULLS LAST, order_date DESC NULLS LAST, amount DESC NULLS LAST) AS rn
                FROM bronze_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
        SELECT r.customer_id, date_diff('day', CAST(o.order_date AS DATE), CAST(r.review_date AS DATE)) AS d
        FROM bronze_reviews r JOIN o ON r.order_id = o.order_id AND r.customer_id = o.customer_id
        WHERE r.review_date IS NOT NULL
        """
    ).fetchall()
    by_customer = {}
    for customer, d in pairs:
        by_customer.setdefault(customer, []).append(d)
    got = {r["customer_id"]: r for r in jobs.customer_review_latency(spark, folder).collect()}
    assert set(got) == set(by_customer)
    for customer, values in by_customer.items():
        values.sort()
        row = got[customer]
        assert row["matched_reviews"] == len(values)
        target = math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == row["median_days_to_review"]]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(values))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_summary_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.customer_summary_clean(spark, folder), cleaning.CUSTOMER_SUMMARY_CLEAN_SQL, duck(folder))


def test_product_trend_adds_up(spark):
    folder = data_dir("odd")
    trend = jobs.product_sentiment_trend(spark, folder)
    per_product = {r["product"]: r["n"] for r in trend.groupBy("product").agg(F.sum("reviews").alias("n")).collect()}
    raw = {r["product"]: r["count"] for r in jobs.reviews(spark, folder).groupBy("product").count().collect()}
    assert per_product == raw
    assert trend.where(F.col("review_month").isNotNull() & (F.dayofmonth("review_month") != 1)).count() == 0


def test_repeat_purchase_after_complaint(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "a", "p", ts(1), 1.0, ts(1)),
            ("o2", "a", "p", ts(10), 1.0, ts(10)),
            ("o2", "a", "p", ts(10), 2.0, ts(13)),
            ("o3", "a", "p", ts(12), 1.0, ts(12)),
            ("o3", "a", "p", ts(12), 1.0, ts(12)),
            ("o4", "b", "p", ts(2), 1.0, ts(2)),
            ("o5", None, "p", ts(20), 1.0, ts(20)),
        ],
        schemas.ORDERS_FEED,
    )
    enriched = spark.createDataFrame(
        [
            ("o1", "a", ts(5, 3), "negative"),
            ("o2", "a", ts(11), "negative"),
            ("o4", "b", ts(4), "negative"),
            ("o4", "b", ts(3), "positive"),
            ("o6", "c", ts(1), "negative"),
            ("o7", None, ts(1), "negative"),
            ("o8", "d", None, "negative"),
        ],
        "order_id string, customer_id string, review_date timestamp_ntz, sentiment string",
    )
    got = {r["customer_id"]: (r["orders_after"], r["days_to_next_order"]) for r in cleaning.repeat_purchase_after_complaint(orders, enriched).collect()}
    assert got == {"a": (2, 5), "b": (0, None), "c": (0, None)}


def test_reviews_are_checked_against_one_order_row(spark):
    orders = spark.createDataFrame([("o1", "a", "lamp", None, 1.0), ("o1", "b", "desk", None, 1.0), ("o1", "a", "lamp", None, 2.0)], schemas.ORDERS)
    given = [(" O1", "A ", "Lamp"), ("o1", "a", "desk"), ("o1", "c", "lamp"), ("o1", None, None), ("o2", "a", "lamp"), (None, "a", "lamp")]
    reviews = spark.createDataFrame([(*g, str(i), None) for i, g in enumerate(given)], schemas.REVIEWS)
    got = {int(r["review_text"]): r["purchase_check"] for r in verification.verified_reviews(orders, reviews).collect()}
    assert [got[i] for i in range(6)] == ["verified", "other product", "other customer", "other customer", "unknown order", "unknown order"]


def test_first_days_end_after_90_days(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [("o1", "a", "p", day(0), 1.005, day(0)), ("o2", "a", "p", day(89), 2.0, day(89)), ("o2", "a", "p", day(89), 3.0, day(95)), ("o3", "a", "p", day(90), 9.0, day(90)),
            (None, "a", "p", day(5), 1.0, day(5)), ("o4", "b", "p", day(1), None, day(1))]
    gold = spark.createDataFrame([("a", 4)], "customer_id string, negative_review_count long")
    got = {r["customer_id"]: tuple(r)[2:] for r in verification.first_days(spark.createDataFrame(rows, schemas.ORDERS_FEED), gold).collect()}
    assert got == {"a": (2, 5.01, 4), "b": (1, None, 0)}
