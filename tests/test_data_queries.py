"""Queries over the shared test tables, checked against DuckDB running the SQL kept beside each
query, against brute-force exact answers, or against the laws each result obeys."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from review_insights import jobs, schemas
from review_insights.operators import analytics, approx, sampling, selection, summary, synthetic
from review_insights.plans import refresh

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    for table in ("bronze_orders", "bronze_reviews", "review_labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def frame(df):
    out = df.toPandas() if hasattr(df, "toPandas") else df
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime"):
            out[c] = out[c].astype("datetime64[us]")
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same(spark_df, sql, con):
    got = frame(spark_df)
    want = frame(con.execute(sql).df()[list(got.columns)])
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


@pytest.mark.parametrize("scale", SCALES)
def test_summaries_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    orders = jobs.orders(spark, folder)
    assert_same(summary.customer_summary(orders), summary.CUSTOMER_SUMMARY_SQL, con)
    assert_same(summary.product_summary(orders), summary.PRODUCT_SUMMARY_SQL, con)


@pytest.mark.parametrize("scale", SCALES)
def test_side_outputs_match_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    orders, reviews = jobs.orders(spark, folder), jobs.reviews(spark, folder)
    assert_same(analytics.customers_without_reviews(summary.customer_summary(orders), reviews), analytics.CUSTOMERS_WITHOUT_REVIEWS_SQL, con)
    assert_same(analytics.orphan_reviews(orders, reviews), analytics.ORPHAN_REVIEWS_SQL, con)
    assert_same(selection.top_spenders(summary.customer_summary(orders)), selection.TOP_SPENDERS_SQL, con)


def test_refresh_counts_match_sql(spark):
    folder = data_dir("odd")
    con = duck(folder)
    assert_same(jobs.full_refresh(spark, folder), refresh.FULL_REFRESH_SQL, con)
    assert_same(jobs.bronze_load(spark, folder), refresh.BRONZE_LOAD_SQL, con)
    assert_same(jobs.overwrite_schema_check(spark, folder), jobs.OVERWRITE_SCHEMA_CHECK_SQL, con)


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment_laws(spark, scale):
    folder = data_dir(scale)
    reviews = jobs.reviews(spark, folder)
    enriched = jobs.enrich_reviews(spark, folder)
    assert enriched.columns == schemas.ENRICHED_REVIEWS.fieldNames()
    assert enriched.count() == reviews.count()
    bad = enriched.where(
        F.col("review_text").isNull() & (F.col("sentiment").isNotNull() | F.col("category").isNotNull() | F.col("review_summary").isNotNull())
        | F.col("review_text").isNotNull()
        & (~F.col("sentiment").isin(*schemas.SENTIMENTS) | ~F.col("category").isin(*schemas.CATEGORIES) | F.col("review_summary").rlike("[\\r\\n]"))
    )
    assert bad.count() == 0
    copied = enriched.select(*schemas.REVIEWS.fieldNames()).exceptAll(reviews)
    assert copied.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_gold_and_breakdowns_are_consistent(spark, scale):
    folder = data_dir(scale)
    gold = jobs.customer_analytics(spark, folder)
    silver = summary.customer_summary(jobs.orders(spark, folder))
    assert gold.count() == silver.count()
    assert gold.select(*silver.columns).exceptAll(silver).count() == 0
    enriched = jobs._enriched(spark, folder)
    dist = jobs.sentiment_distribution(spark, folder).collect()
    assert sum(r["reviews"] for r in dist) == enriched.count()
    assert math.isclose(sum(r["share"] for r in dist), 1.0)
    matrix = jobs.category_sentiment_matrix(spark, folder)
    assert matrix.agg(F.sum("reviews")).first()[0] == enriched.count()
    counts = jobs.customer_sentiment_counts(spark, folder).join(gold, "customer_id", "inner")
    assert counts.where(F.col("negative_reviews") != F.col("negative_review_count")).count() == 0
    unhappy = jobs.unhappy_customers(spark, folder).collect()
    everyone = jobs.unhappy_customers_all(spark, folder).collect()
    counts_all = sorted((r["negative_review_count"] for r in everyone), reverse=True)
    assert [r["negative_review_count"] for r in unhappy] == counts_all[:5]
    assert all(r["negative_review_count"] >= 2 for r in everyone)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_approximate_distinct_customers(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute("SELECT product, count(*), count(DISTINCT customer_id) FROM bronze_orders GROUP BY product").fetchall()
    }
    got = approx.approx_customers_per_product(jobs.orders(spark, folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[r["product"]]
        assert r["orders"] == rows
        assert abs(r["approx_customers"] - distinct) <= max(1, 0.05 * distinct)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_approximate_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    orders = jobs.orders(spark, folder)
    amounts = {}
    for r in orders.select("product", "amount").collect():
        amounts.setdefault(r["product"], [])
        if r["amount"] is not None:
            amounts[r["product"]].append(r["amount"])
    got = approx.approx_amount_quantiles(orders).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[r["product"]])
        assert r["amounts"] == len(values)
        if not values:
            assert r["p50"] is None and r["p90"] is None and r["p99"] is None
            continue
        assert r["p50"] <= r["p90"] <= r["p99"]
        n = len(values)
        allowed = math.ceil(0.01 * n)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be one of the amounts"
            assert min(abs(rank - target) for rank in ranks) <= allowed


def test_generated_reviews_ignore_partitioning(spark):
    folder = data_dir("odd")
    orders = jobs.orders(spark, folder)
    one = synthetic.generate_reviews(orders.coalesce(1))
    many = synthetic.generate_reviews(orders.repartition(9))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    n, k = orders.count(), one.count()
    assert abs(k - 0.6 * n) <= 5 * math.sqrt(n * 0.6 * 0.4)
    unique = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    dated = synthetic.generate_reviews(unique).join(unique.select("order_id", F.col("order_date").alias("placed")), "order_id")
    days = F.date_diff(F.to_date("review_date"), F.to_date("placed"))
    assert dated.where(~days.between(1, 14)).count() == 0
    assert dated.where(F.col("review_date") != F.col("placed") + F.make_dt_interval(days=days)).count() == 0
    texts = one.where(F.col("product").isNotNull()).select(F.instr("review_text", "{product}").alias("slot"), F.instr("review_text", F.col("product")).alias("filled"))
    assert texts.where((F.col("slot") > 0) | (F.col("filled") == 0)).count() == 0
    assert one.where(F.col("product").isNull() & F.col("review_text").isNotNull()).count() == 0


def test_sampled_shares_within_bounds(spark):
    folder = data_dir("sf0.01")
    reviews = jobs.reviews(spark, folder)
    with_text = reviews.where(F.col("review_text").isNotNull())
    n = with_text.count()
    full = {r["sentiment"]: r["share"] for r in analytics.sentiment_distribution(jobs._enriched(spark, folder).where(F.col("review_text").isNotNull())).collect()}
    got = sampling.sampled_sentiment_share(reviews, 0.1, seed=42).collect()
    m = sum(r["sampled_reviews"] for r in got)
    assert abs(m - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    for r in got:
        s = full[r["sentiment"]]
        assert abs(r["estimated_share"] - s) <= 4 * math.sqrt(s * (1 - s) / m) + 1 / m
    again = sampling.sampled_sentiment_share(reviews.repartition(5), 0.1, seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


@pytest.mark.parametrize("scale", SCALES)
def test_agreement_laws(spark, scale):
    folder = data_dir(scale)
    labels = jobs.review_labels(spark, folder)
    total = labels.count()
    sent = jobs.sentiment_agreement(spark, folder)
    cat = jobs.category_agreement(spark, folder)
    assert sent.agg(F.sum("texts")).first()[0] == total
    assert cat.agg(F.sum("texts")).first()[0] == total
    per_hand = {r["sentiment"]: r["count"] for r in labels.groupBy("sentiment").count().collect()}
    got = {r["hand_sentiment"]: r["t"] for r in sent.groupBy("hand_sentiment").agg(F.sum("texts").alias("t")).collect()}
    assert got == per_hand
    assert cat.where(F.col("model_category").isNull() | ~F.col("model_category").isin(*schemas.CATEGORIES)).count() == 0


def test_custom_labels_keep_rows_and_labels(spark):
    folder = data_dir("odd")
    out = jobs.classify_reviews_custom(spark, folder)
    assert out.count() == jobs.reviews(spark, folder).count()
    labels = set(jobs.CUSTOM_LABELS)
    rows = out.select("review_text", "label").distinct().collect()
    assert all((r["label"] is None) == (r["review_text"] is None) for r in rows)
    assert {r["label"] for r in rows if r["label"] is not None} <= labels


def test_generated_orders_follow_their_parameters(spark):
    orders = synthetic.generate_orders(spark, n_orders=2000, n_customers=50, num_partitions=3)
    again = synthetic.generate_orders(spark, n_orders=2000, n_customers=50, num_partitions=11)
    assert orders.schema == schemas.ORDERS or orders.columns == schemas.ORDERS.fieldNames()
    assert orders.exceptAll(again).count() == 0 and again.exceptAll(orders).count() == 0
    rows = orders.collect()
    assert [r["order_id"] for r in rows[:3]] == ["ORD00000", "ORD00001", "ORD00002"]
    assert {r["customer_id"] for r in rows} <= {f"CUST{i:04d}" for i in range(1, 51)}
    assert len({r["customer_id"] for r in rows}) == 50
    assert {r["product"] for r in rows} == set(synthetic.DEFAULT_PRODUCTS)
    assert all(15.0 <= r["amount"] <= 250.0 and abs(r["amount"] * 100 - round(r["amount"] * 100)) < 1e-6 for r in rows)
    days = {(r["order_date"] - rows[0]["order_date"].replace(month=1, day=1)).days for r in rows}
    assert min(days) >= 0 and max(days) <= 200
    wide = synthetic.generate_orders(spark, n_orders=100_001, n_customers=20_000).where(F.col("order_id") == "ORD100000").first()
    assert wide is not None and len(wide["customer_id"]) >= 8
    reviews = synthetic.generate_reviews(orders)
    assert abs(reviews.count() - 0.6 * 2000) <= 5 * math.sqrt(2000 * 0.24)


def test_product_review_summary_matches_brute_force(spark):
    folder = data_dir("odd")
    rows = jobs._enriched(spark, folder).select("product", "order_id", "sentiment").collect()
    expected = {}
    for r in rows:
        e = expected.setdefault(r["product"], [0, 0, 0])
        e[0] += r["order_id"] is not None
        e[1] += r["sentiment"] == "negative"
        e[2] += r["sentiment"] is not None
    got = {r["product"]: r for r in jobs.product_review_summary(spark, folder).collect()}
    assert set(got) == set(expected)
    for product, (count, negative, judged) in expected.items():
        row = got[product]
        assert (row["review_count"], row["negative_review_count"]) == (count, negative)
        assert row["negative_share"] == (None if judged == 0 else pytest.approx(negative / judged))


def test_unhappy_lists_match_brute_force(spark):
    folder = data_dir("odd")
    gold = jobs.customer_analytics(spark, folder).select("customer_id", "negative_review_count").collect()
    qualifying = sorted(((r["negative_review_count"], r["customer_id"]) for r in gold if r["negative_review_count"] >= 2), key=lambda x: (-x[0], x[1]))
    everyone = [(r["negative_review_count"], r["customer_id"]) for r in jobs.unhappy_customers_all(spark, folder).collect()]
    assert sorted(everyone) == sorted(qualifying)
    assert [n for n, _ in everyone] == sorted((n for n, _ in qualifying), reverse=True)
    top = [(r["negative_review_count"], r["customer_id"]) for r in jobs.unhappy_customers(spark, folder).collect()]
    assert top == qualifying[:5]


def test_repeated_rows_never_change_the_distinct_estimate(spark):
    orders = jobs.orders(spark, data_dir("odd"))
    once = {r["product"]: r["approx_customers"] for r in approx.approx_customers_per_product(orders).collect()}
    twice = {r["product"]: (r["approx_customers"], r["orders"]) for r in approx.approx_customers_per_product(orders.unionAll(orders)).collect()}
    rows = {r["product"]: r["count"] for r in orders.groupBy("product").count().collect()}
    assert {p: v[0] for p, v in twice.items()} == once
    assert {p: v[1] for p, v in twice.items()} == {p: 2 * n for p, n in rows.items()}


@pytest.mark.parametrize("copies", [1, 40, 1000, 4000])
def test_repeated_rows_are_sampled_one_by_one(spark, copies):
    """However often the rows repeat, the number kept stays within five deviations of what is due."""
    rows = spark.range(12_000 // copies).select(F.concat(F.lit("It broke. "), "id").alias("review_text"))
    repeated = rows.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("i")
    kept = [sampling.sampled_sentiment_share(repeated.repartition(1 + seed % 3), 0.1, seed).first()["sampled_reviews"] for seed in range(6)]
    assert all(abs(k - 1200) < 5 * 1080**0.5 for k in kept) and len(set(kept)) > 1
    assert kept[0] == sampling.sampled_sentiment_share(repeated.repartition(7), 0.1, 0).first()["sampled_reviews"]
