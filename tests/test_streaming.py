"""Streaming jobs: the feed arrives file by file, the query stops part-way and restarts from its
checkpoint, and the final tables must equal the batch results."""

import os
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from review_insights import jobs, schemas
from review_insights.functions import generation
from review_insights.operators import analytics, enrichment, selection, summary
from review_insights.sources import feeds
from review_insights.streaming import customers
from review_insights.streaming.customers import CustomerTables, start_customer_analytics, start_customer_summary
from review_insights.streaming.enrich import start_enrich_reviews
from review_insights.streaming.ingest import read_table, start_append

from .conftest import data_dir


def split_feed(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one per call, so a stream sees them arrive."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i:02d}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, feed_dir, upto):
    """Move the first ``upto`` written pieces into the watched feed folder."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(feed_dir, f"piece{i:02d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd_feeds(spark, tmp_path_factory):
    folder = data_dir("odd")
    base = str(tmp_path_factory.mktemp("feeds"))
    orders = feeds.read_orders(spark, feeds.table_path(folder, "bronze_orders"), with_ingested_at=True)
    reviews = feeds.read_reviews(spark, feeds.table_path(folder, "bronze_reviews"), with_ingested_at=True)
    return {
        "orders": orders,
        "reviews": reviews,
        "order_parts": split_feed(orders, f"{base}/order_parts", 4),
        "review_parts": split_feed(reviews, f"{base}/review_parts", 4),
    }


def test_ingest_survives_restart(spark, odd_feeds, scratch_dir):
    feed = f"{scratch_dir}/feed"
    arrive(odd_feeds["order_parts"], feed, 2)
    stream = feeds.stream_orders(spark, feed, max_files_per_trigger=1)
    start_append(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt").awaitTermination()
    first = read_table(spark, f"{scratch_dir}/table").count()
    arrive(odd_feeds["order_parts"], feed, 4)
    stream = feeds.stream_orders(spark, feed, max_files_per_trigger=1)
    start_append(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt").awaitTermination()
    stored = read_table(spark, f"{scratch_dir}/table")
    assert 0 < first < stored.count()
    assert multiset(stored) == multiset(odd_feeds["orders"])


def test_streamed_summary_and_gold_equal_batch(spark, odd_feeds, scratch_dir):
    order_feed, review_feed = f"{scratch_dir}/orders", f"{scratch_dir}/reviews"
    tables = CustomerTables(spark, f"{scratch_dir}/tables", compact_every=3)
    enriched_dir = f"{scratch_dir}/tables/reviews_enriched"

    def run(upto_orders, upto_reviews):
        arrive(odd_feeds["order_parts"], order_feed, upto_orders)
        arrive(odd_feeds["review_parts"], review_feed, upto_reviews)
        start_enrich_reviews(feeds.stream_reviews(spark, review_feed, max_files_per_trigger=1), enriched_dir, f"{scratch_dir}/ck_enrich").awaitTermination()
        orders = feeds.stream_orders(spark, order_feed, max_files_per_trigger=1)
        start_customer_summary(orders, tables, f"{scratch_dir}/ck_summary").awaitTermination()
        enriched = spark.readStream.schema(schemas.ENRICHED_REVIEWS).option("maxFilesPerTrigger", "1").parquet(enriched_dir)
        orders = feeds.stream_orders(spark, order_feed, max_files_per_trigger=1)
        start_customer_analytics(orders, enriched, tables, f"{scratch_dir}/ck_gold", draft=True).awaitTermination()

    # Reviews first, orders later: reviews of customers without an order yet must wait.
    run(1, 3)
    early_gold = {r["customer_id"]: r for r in tables.current_gold().collect()}
    run(4, 4)

    batch_orders = odd_feeds["orders"].select(*schemas.ORDERS.fieldNames())
    batch_summary = summary.customer_summary(batch_orders)
    assert multiset(tables.current_summary()) == multiset(batch_summary)

    batch_gold = analytics.customer_analytics(batch_summary, enrichment.enrich_reviews(odd_feeds["reviews"].select(*schemas.REVIEWS.fieldNames())))
    final_gold = tables.current_gold()
    assert multiset(final_gold) == multiset(batch_gold)
    for row in final_gold.collect():
        before = early_gold.get(row["customer_id"])
        if before is not None:
            assert row["review_count"] >= before["review_count"]
            assert row["negative_review_count"] >= before["negative_review_count"]

    want_top = [r["negative_review_count"] for r in selection.unhappy_customers(batch_gold).collect()]
    assert [r["negative_review_count"] for r in tables.current_top().collect()] == want_top

    drafts = tables.all_drafts()
    qualifying = batch_gold.where(F.col("negative_review_count") >= 2)
    assert drafts.count() == drafts.select("customer_id").distinct().count() == qualifying.count()
    joined = drafts.alias("d").join(qualifying.alias("g"), "customer_id")
    assert joined.where((F.col("d.negative_review_count") < 2) | (F.col("d.negative_review_count") > F.col("g.negative_review_count"))).count() == 0
    assert drafts.where(F.col("draft_email").isNull() == F.col("error").isNull()).count() == 0


def test_stream_jobs_run_on_whole_tables(spark):
    folder = data_dir("sf0.001")
    assert jobs.stream_reviews_ingest(spark, folder).count() == jobs.reviews(spark, folder).count()
    streamed = jobs.stream_customer_summary(spark, folder)
    assert multiset(streamed) == multiset(summary.customer_summary(jobs.orders(spark, folder)))


def test_changelog_snapshots_and_replays(spark, scratch_dir):
    from review_insights.streaming.changelog import Changelog

    log = Changelog(spark, scratch_dir, "kv", keys=["k"], compact_every=3)
    for batch in range(7):
        rows = [(f"k{batch % 4}", batch), (None, batch)]
        assert log.append(batch, spark.createDataFrame(rows, "k string, v long"))
    assert log.snapshot_id() == 5
    assert sorted(os.listdir(os.path.join(scratch_dir, "kv"))) == ["g000000000", "g000000001", "g000000002", "snapshots"]
    assert not log.append(1, spark.createDataFrame([("k1", 99)], "k string, v long"))
    assert not log.append(6, spark.createDataFrame([("k1", 99)], "k string, v long"))
    current = {r["k"]: r["v"] for r in log.current(["k", "v"]).collect()}
    assert current == {"k0": 4, "k1": 5, "k2": 6, "k3": 3, None: 6}
    entries = Changelog(spark, scratch_dir, "entries", compact_every=2)
    for batch in range(5):
        entries.append(batch, spark.createDataFrame([(batch,)], "v long"))
    assert sorted(r["v"] for r in entries.current(["v"]).collect()) == [0, 1, 2, 3, 4]


def test_streamed_daily_sentiment_equals_batch(spark, odd_feeds, scratch_dir):
    from review_insights.operators.cleaning import daily_review_sentiment
    from review_insights.streaming.daily import current_daily, start_daily_review_sentiment

    review_feed = f"{scratch_dir}/reviews"
    enriched_dir = f"{scratch_dir}/enriched"
    for upto in (2, 4):
        arrive(odd_feeds["review_parts"], review_feed, upto)
        start_enrich_reviews(feeds.stream_reviews(spark, review_feed, max_files_per_trigger=1), enriched_dir, f"{scratch_dir}/ck_enrich").awaitTermination()
        enriched = spark.readStream.schema(schemas.ENRICHED_REVIEWS).option("maxFilesPerTrigger", "1").parquet(enriched_dir)
        start_daily_review_sentiment(enriched, f"{scratch_dir}/tables", f"{scratch_dir}/ck_daily").awaitTermination()
    batch = daily_review_sentiment(enrichment.enrich_reviews(odd_feeds["reviews"].select(*schemas.REVIEWS.fieldNames())))
    assert multiset(current_daily(spark, f"{scratch_dir}/tables")) == multiset(batch)


class CountingModel:
    """Notes every customer it is asked about; stops the whole task at one of them while ``crash`` exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, prompts):
        for prompt in prompts:
            customer = prompt.split("customer with ID ")[1].split()[0]
            if customer == "C07" and os.path.exists(f"{self.folder}/crash"):
                time.sleep(4)  # let the other tasks end
                os._exit(1)
            with open(f"{self.folder}/asked", "a") as log:
                log.write(customer + "\n")
        return ["Sorry!"] * len(prompts)


def test_no_answered_customer_is_asked_again_after_a_crash(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(customers, "DRAFTS_PER_TASK", 5)
    generation.register_model("counting", partial(CountingModel, scratch_dir))
    tables = CustomerTables(spark, f"{scratch_dir}/tables")
    batch = lambda *ids: spark.createDataFrame([(f"C{i:02d}", 2) for i in ids], "customer_id string, negative_review_count bigint")
    open(f"{scratch_dir}/crash", "w").close()
    with pytest.raises(Exception):
        customers.draft_once(tables, 0, batch(*range(20)), "counting")
    first = open(f"{scratch_dir}/asked").read().split()
    assert len(first) >= 15 and tables.all_drafts().count() == 0
    os.rename(f"{scratch_dir}/crash", f"{scratch_dir}/mended")
    customers.draft_once(tables, 0, batch(99), "counting")  # the batch's customers are fixed
    asked = open(f"{scratch_dir}/asked").read().split()
    assert sorted(r["customer_id"] for r in tables.all_drafts().collect()) == [f"C{i:02d}" for i in range(20)]
    assert len(asked) - len(first) <= 5 and "C99" not in asked
    customers.draft_once(tables, 1, batch(3, 30), "counting")
    customers.draft_once(tables, 1, batch(3, 30), "counting")
    assert open(f"{scratch_dir}/asked").read().split()[len(asked) :] == ["C30"]
    assert tables.all_drafts().count() == 21


def test_a_large_audience_is_drafted_by_a_bounded_number_of_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(customers, "DRAFTS_PER_TASK", 1)
    monkeypatch.setattr(customers, "MOST_DRAFT_TASKS", 4, raising=False)
    tables = CustomerTables(spark, f"{scratch_dir}/tables")
    customers.draft_once(tables, 0, spark.range(40).selectExpr("concat('C', id) AS customer_id", "2L AS negative_review_count"))
    assert tables.all_drafts().where("draft_email IS NOT NULL").select("customer_id").distinct().count() == 40
    written = [name for name in os.listdir(f"{scratch_dir}/tables/outreach_answers/b{0:012d}") if name.endswith(".parquet")]
    assert len(written) <= 5  # one a task, and an empty one
