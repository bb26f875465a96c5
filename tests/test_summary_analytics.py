"""Customer summary and gold analytics on small hand-built tables, including every null and join
edge case, checked against values worked out by hand and against a brute-force Python version."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from review_insights import schemas
from review_insights.operators import analytics, selection, summary


def day(n):
    return dt.datetime(2026, 1, n)


ORDERS = [
    ("o1", "a", "p", day(1), 10.00),
    ("o2", "a", "p", day(5), 10.01),
    ("o3", "b", "p", day(2), 40.00),
    ("o4", "b", "p", day(9), None),
    ("o5", "c", "p", day(3), 5.50),
    (None, "c", "p", day(4), 4.50),
    ("o7", None, "p", day(6), 7.00),
    ("o8", "d", "p", day(7), None),
]

ENRICHED = [
    ("o1", "a", "negative"),
    ("o2", "a", "negative"),
    ("o3", "b", "negative"),
    ("o4", "b", "negative"),
    ("o4", "b", "positive"),
    ("o7", None, "negative"),
    ("o9", "z", "negative"),
    ("o8", "d", None),
    ("o8", "d", "Negative"),
    (None, "d", "negative"),
]


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(ORDERS, schemas.ORDERS)


@pytest.fixture
def enriched(spark):
    return spark.createDataFrame(ENRICHED, "order_id string, customer_id string, sentiment string")


def as_dict(df, key="customer_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_summary_edge_cases(orders):
    got = as_dict(summary.customer_summary(orders))
    assert set(got) == {"a", "b", "c", "d", None}
    assert (got["a"]["total_orders"], got["a"]["total_spend"], got["a"]["avg_order_value"]) == (2, 20.01, 10.01)
    assert (got["b"]["total_orders"], got["b"]["total_spend"], got["b"]["avg_order_value"]) == (2, 40.0, 40.0)
    assert (got["c"]["total_orders"], got["c"]["total_spend"], got["c"]["avg_order_value"]) == (1, 10.0, 5.0)
    assert (got["d"]["total_orders"], got["d"]["total_spend"], got["d"]["avg_order_value"]) == (1, None, None)
    assert (got[None]["total_orders"], got[None]["total_spend"]) == (1, 7.0)
    assert got["b"]["last_order_date"] == day(9)
    assert got["c"]["last_order_date"] == day(4)


def test_customer_analytics_edge_cases(orders, enriched):
    gold = analytics.customer_analytics(summary.customer_summary(orders), enriched)
    got = as_dict(gold)
    assert gold.columns == schemas.CUSTOMER_ANALYTICS.fieldNames()
    assert set(got) == {"a", "b", "c", "d", None}
    counts = {k: (v["review_count"], v["negative_review_count"]) for k, v in got.items()}
    assert counts == {"a": (2, 2), "b": (3, 2), "c": (0, 0), "d": (2, 1), None: (0, 0)}


def test_gold_counts_equal_counts_over_the_rows(orders, enriched):
    gold = as_dict(analytics.customer_analytics(summary.customer_summary(orders), enriched))
    judged = [r.asDict() for r in enriched.collect()]
    for customer, row in gold.items():
        own = [r for r in judged if customer is not None and r["customer_id"] == customer]
        assert row["review_count"] == len([r for r in own if r["order_id"] is not None])
        assert row["negative_review_count"] == len([r for r in own if r["sentiment"] == "negative"])


def test_sentiment_counts_match_gold(orders, enriched):
    silver = summary.customer_summary(orders)
    counts = as_dict(analytics.customer_sentiment_counts(silver, enriched))
    gold = as_dict(analytics.customer_analytics(silver, enriched))
    for key, row in counts.items():
        assert row["negative_reviews"] == gold[key]["negative_review_count"]
    assert counts["d"]["unlabelled_reviews"] == 1
    assert counts["b"]["positive_reviews"] == 1
    assert counts[None]["negative_reviews"] == 0


def test_unhappy_customers_threshold_and_order(orders, enriched):
    gold = analytics.customer_analytics(summary.customer_summary(orders), enriched)
    rows = [tuple(r) for r in selection.unhappy_customers(gold).collect()]
    assert rows == [("a", 2), ("b", 2)]
    assert [tuple(r) for r in selection.unhappy_customers(gold, limit=1).collect()] == [("a", 2)]
    assert selection.unhappy_customers(gold, min_negative=3).count() == 0


def test_customers_without_reviews_and_orphans(spark, orders, enriched):
    silver = summary.customer_summary(orders)
    reviews = enriched.select("order_id", "customer_id")
    without = {r["customer_id"] for r in analytics.customers_without_reviews(silver, reviews).collect()}
    assert without == {"c", None}
    full_reviews = spark.createDataFrame(
        [(o, c, "p", "t", day(10)) for o, c, _ in ENRICHED], schemas.REVIEWS
    )
    orphans = sorted((r["order_id"], r["customer_id"]) for r in analytics.orphan_reviews(orders, full_reviews).collect())
    assert orphans == [("o7", None), ("o9", "z")]


def test_top_spenders_skips_null_spend_and_null_customer(orders):
    rows = [r["customer_id"] for r in selection.top_spenders(summary.customer_summary(orders)).collect()]
    assert rows == ["b", "a", "c"]


def test_half_cent_means_round_away_from_zero(spark):
    rows = [
        ("x1", "up", "p", day(1), 0.01),
        ("x2", "up", "p", day(1), 0.02),
        ("x3", "down", "p", day(1), -0.01),
        ("x4", "down", "p", day(1), -0.02),
        ("x5", "third", "p", day(1), 0.01),
        ("x6", "third", "p", day(1), 0.02),
        ("x7", "third", "p", day(1), 0.02),
    ]
    got = as_dict(summary.customer_summary(spark.createDataFrame(rows, schemas.ORDERS)))
    assert got["up"]["avg_order_value"] == 0.02
    assert got["down"]["avg_order_value"] == -0.02
    assert got["third"]["avg_order_value"] == 0.02
    assert got["third"]["total_spend"] == 0.05


def _python_summary(rows):
    groups = {}
    for order_id, customer, _, when, amount in rows:
        g = groups.setdefault(customer, {"n": 0, "amounts": [], "last": None})
        g["n"] += order_id is not None
        if amount is not None:
            g["amounts"].append(Decimal(f"{amount:.2f}"))
        g["last"] = when if g["last"] is None else max(g["last"], when)
    out = {}
    for customer, g in groups.items():
        total = sum(g["amounts"]) if g["amounts"] else None
        mean = None
        if g["amounts"]:
            exact = total / len(g["amounts"])
            mean = float(abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact))
        out[customer] = (g["n"], float(total) if total is not None else None, mean, g["last"])
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["k1", "k2", None]),
            st.sampled_from(["c1", "c2", " c1", "C1", None]),
            st.integers(min_value=1, max_value=28),
            st.one_of(st.none(), st.integers(min_value=-5_000, max_value=5_000_000)),
        ),
        max_size=40,
    )
)
def test_summary_matches_exact_decimal_arithmetic(spark, rows):
    orders = [(o, c, "p", day(d), (cents / 100 if cents is not None else None)) for o, c, d, cents in rows]
    expected = _python_summary(orders)
    df = spark.createDataFrame(orders, schemas.ORDERS).repartition(3)
    got = {r["customer_id"]: (r["total_orders"], r["total_spend"], r["avg_order_value"], r["last_order_date"]) for r in summary.customer_summary(df).collect()}
    assert got == expected


def test_summary_ignores_partitioning(spark):
    rng = random.Random(7)
    rows = [(f"o{i}", f"c{rng.randrange(20)}", "p", day(1 + rng.randrange(28)), rng.randrange(-100, 100_000) / 100) for i in range(500)]
    df = spark.createDataFrame(rows, schemas.ORDERS)
    one = sorted(map(tuple, summary.customer_summary(df.coalesce(1)).collect()))
    many = sorted(map(tuple, summary.customer_summary(df.repartition(7)).collect()))
    assert one == many
