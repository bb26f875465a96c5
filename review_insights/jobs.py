"""Ready-to-run jobs over a data folder holding the shop's Parquet tables.

Each job takes a ``SparkSession`` and the folder that holds ``bronze_orders.parquet``,
``bronze_reviews.parquet`` and ``review_labels.parquet``, and returns its result as a DataFrame.
Jobs that store tables write them to a fresh folder under the session's warehouse folder
(``spark.sql.warehouse.dir``), which on a cluster is shared storage, as Parquet or the ``table_format`` given.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.functions.text import classify_expr, sentiment_expr
from review_insights.operators import agreement, analytics, approx, classifiers, enrichment, sampling, selection, summary, synthetic
from review_insights.operators import complaints, outreach, sentiment_model
from review_insights.operators.outreach import DEFAULT_MODEL
from review_insights.plans import refresh
from review_insights.sources import feeds
from review_insights.sources.tables import SchemaMismatchError, TableStore

log = logging.getLogger("review_insights")

# Example topic set for the zero-shot classifier: none of these is a built-in category.
CUSTOM_LABELS = ("delivery", "refund", "build quality", "value for money")

# Customers who asked to be erased, unless the caller names others.
PRIVACY_REQUEST = ("CUST0042", "CUST0007")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed under the bronze orders schema."""
    return feeds.read_orders(spark, feeds.table_path(data_dir, "bronze_orders"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed under the bronze reviews schema."""
    return feeds.read_reviews(spark, feeds.table_path(data_dir, "bronze_reviews"))


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-labelled review texts."""
    return feeds.read_review_labels(spark, feeds.table_path(data_dir, "review_labels"))


def run_store(spark: SparkSession, job: str, schema: str = "review_insights_runs", table_format: str = "parquet") -> TableStore:
    """A table store in a new folder under the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return TableStore(spark, f"{warehouse}/review_insights_runs/{job}-{uuid.uuid4().hex[:12]}", schema, table_format)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_reviews(reviews(spark, data_dir))


def _analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_analytics(summary.customer_summary(orders(spark, data_dir)), _enriched(spark, data_dir))


# -- silver and gold -------------------------------------------------------------------------------


def customer_summary(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Silver: per-customer order summary, stored and read back."""
    store = run_store(spark, "customer_summary", table_format=table_format)
    store.write(refresh.SILVER, summary.customer_summary(orders(spark, data_dir)))
    return store.read(refresh.SILVER)


def enrich_reviews(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Every review with sentiment, category and summary, stored and read back."""
    store = run_store(spark, "enrich_reviews", table_format=table_format)
    store.write(refresh.ENRICHED, _enriched(spark, data_dir))
    return store.read(refresh.ENRICHED)


def enrich_reviews_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment as one SQL statement over the registered text functions."""
    return enrichment.enrich_reviews_sql(reviews(spark, data_dir))


def customer_analytics(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Gold: the summary plus review counts, built from the stored silver and enriched tables."""
    store = run_store(spark, "customer_analytics", table_format=table_format)
    store.write(refresh.SILVER, summary.customer_summary(orders(spark, data_dir)))
    store.write(refresh.ENRICHED, _enriched(spark, data_dir))
    store.write(refresh.GOLD, analytics.customer_analytics(store.read(refresh.SILVER), store.read(refresh.ENRICHED)))
    return store.read(refresh.GOLD)


def customer_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's matched reviews broken down by sentiment label."""
    return analytics.customer_sentiment_counts(summary.customer_summary(orders(spark, data_dir)), _enriched(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per sentiment label and each label's share of all reviews."""
    return analytics.sentiment_distribution(_enriched(spark, data_dir))


def category_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per (topic, sentiment) pair: which topics draw complaints."""
    return analytics.category_sentiment_matrix(_enriched(spark, data_dir))


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, negative reviews and negative share per reviewed product."""
    return analytics.product_review_summary(_enriched(spark, data_dir))


def product_complaint_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One short text per product on what its negative reviews complain about."""
    return complaints.complaint_digest(_enriched(spark, data_dir))


def refund_pressure_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product and month, and how many of their writers want or await a refund."""
    return complaints.refund_pressure(enrichment.spread_for_text_work(reviews(spark, data_dir)))


def customers_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with orders but no review, with their order figures."""
    return analytics.customers_without_reviews(summary.customer_summary(orders(spark, data_dir)), reviews(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews the gold table drops because their customer has no order."""
    return analytics.orphan_reviews(orders(spark, data_dir), reviews(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product order count, spend, mean order value and latest order date."""
    return summary.product_summary(orders(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest total spend."""
    return selection.top_spenders(summary.customer_summary(orders(spark, data_dir)))


# -- selection and outreach ----------------------------------------------------------------------


def unhappy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the most negative reviews, at least two each."""
    return selection.unhappy_customers(_analytics(spark, data_dir))


def unhappy_customers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with at least two negative reviews: the outreach audience."""
    return selection.unhappy_customers_all(_analytics(spark, data_dir))


def outreach_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outreach prompt for each of the five unhappiest customers."""
    return outreach.outreach_prompts(selection.unhappy_customers(_analytics(spark, data_dir)))


def outreach_drafts(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """A drafted outreach email (or the reason it failed) for each of the five unhappiest customers."""
    return outreach.draft_outreach(outreach.outreach_prompts(selection.unhappy_customers(_analytics(spark, data_dir))), model)


def _audience_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outreach.spread_requests(outreach.outreach_prompts(selection.unhappy_customers_all(_analytics(spark, data_dir))))


def outreach_drafts_all(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """A drafted outreach email (or the reason it failed) for every unhappy customer."""
    return outreach.draft_outreach(_audience_prompts(spark, data_dir), model)


# -- loading, refresh and table safety -----------------------------------------------------------


def bronze_load(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Store both feeds as the bronze tables and report their row counts."""
    store = run_store(spark, "bronze_load", table_format=table_format)
    counts = refresh.bronze_load(store, orders(spark, data_dir), reviews(spark, data_dir))
    return spark.createDataFrame(list(counts.items()), refresh.ROW_COUNTS)


def full_refresh(spark: SparkSession, data_dir: str, schema: str = "review_insights_refresh", table_format: str = "parquet") -> DataFrame:
    """Run every stage, store the five tables in ``schema`` and report their row counts.

    The outreach drafts are stored beside them as ``outreach_drafts``.
    """
    store = run_store(spark, "full_refresh", schema, table_format)
    return refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir)).row_counts_frame(spark)


def refresh_after_failure(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Refreshes interrupted twice, then a clean rerun in the same store.

    The first run stops after the silver table; the second fails at the enrichment, because its model
    is unavailable. The rerun needs no cleanup and reports what one
    uninterrupted run reports.
    """
    store = run_store(spark, "refresh_after_failure", table_format=table_format)
    refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir), stop_after="customer_summary")
    try:
        refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir), enrichment_backend="unavailable-model")
    except Exception as exc:
        log.info("refresh stopped as expected: %s", type(exc).__name__)
    else:
        raise RuntimeError("an enrichment with an unavailable model must fail the refresh")
    result = refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir))
    return result.row_counts_frame(spark)


def overwrite_schema_check(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Store bronze orders, then try to overwrite them with ``order_date`` as a date: refused by
    default, accepted when schema replacement is allowed."""
    store = run_store(spark, "overwrite_schema_check", table_format=table_format)
    source = orders(spark, data_dir)
    store.write(refresh.BRONZE_ORDERS, source)
    as_dates = source.withColumn("order_date", F.to_date("order_date"))
    rows = []
    for attempt, allow in (("default", False), ("opt_in", True)):
        try:
            store.write(refresh.BRONZE_ORDERS, as_dates, overwrite_schema=allow)
            replaced = True
        except SchemaMismatchError:
            replaced = False
        stored = store.read(refresh.BRONZE_ORDERS)
        rows.append((attempt, replaced, stored.schema["order_date"].dataType.simpleString(), stored.count()))
    return spark.createDataFrame(rows, "attempt string, replaced boolean, order_date_type string, row_count bigint")


def erase_customers(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] = PRIVACY_REQUEST, table_format: str = "parquet") -> DataFrame:
    """Refresh all tables, then erase the customers of a privacy request from them, drafts and older versions included."""
    store = run_store(spark, "erase_customers", table_format=table_format)
    refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir))
    erased = refresh.erase_customers(store, customer_ids)
    rows = [(e.table, e.removed_rows, e.row_count) for e in erased if e.table in refresh.TABLES]
    return spark.createDataFrame(rows, "table_name string, removed_rows bigint, row_count bigint")


def replace_table_from_query(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Create a table from a query, replace it by a query on itself, and try a query that fails while it runs.

    Reports for each attempt whether the table was replaced, and its columns and rows afterwards.
    """
    store = run_store(spark, "replace_table_from_query", table_format=table_format)
    store.write(refresh.BRONZE_ORDERS, orders(spark, data_dir))
    table = f"`{store.schema}`.product_orders"
    rows = []
    for attempt, query in (
        ("create", f"SELECT order_id, product, amount FROM `{store.schema}`.{refresh.BRONZE_ORDERS}"),
        ("replace", f"SELECT product, count(*) AS orders FROM {table} GROUP BY product"),
        ("fail", f"SELECT raise_error(concat('stopped after ', count(*), ' products')) AS product FROM {table}"),
    ):
        try:
            store.replace_from_query("product_orders", query)
            replaced = True
        except PySparkException as error:
            log.info("%s: the table stays as it is: %s", attempt, type(error).__name__)
            replaced = False
        stored = store.read("product_orders")
        rows.append((attempt, replaced, stored.columns, stored.count()))
    return spark.createDataFrame(rows, "attempt string, replaced boolean, column_names array<string>, row_count bigint")


def store_in_format(spark: SparkSession, data_dir: str, table_formats: Sequence[str] = ("parquet", "orc")) -> DataFrame:
    """The review feed stored once in each format and read back by table name."""
    source = _reviews_feed(spark, data_dir)
    stores = [run_store(spark, "store_in_format", table_format=f) for f in table_formats]  # all formats are tried first
    halves = []
    for store in stores:
        store.write(f"reviews_{store.table_format}", source)
        halves.append(spark.table(f"`{store.schema}`.`reviews_{store.table_format}`").select(F.lit(store.table_format).alias("table_format"), "*"))
    return reduce(DataFrame.unionByName, halves)


def generate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic reviews drawn from every order row; the draws hash all feed columns."""
    return synthetic.generate_reviews(_orders_feed(spark, data_dir))


# -- text models and estimates -------------------------------------------------------------------


def classify_reviews_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review classified into the example label set, with no training step."""
    return enrichment.spread_for_text_work(reviews(spark, data_dir)).select("order_id", "customer_id", "review_text", classify_expr("review_text", CUSTOM_LABELS).alias("label"))


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows per (hand sentiment, rule-based sentiment) pair."""
    return agreement.sentiment_agreement(review_labels(spark, data_dir))


def category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows per (hand topic, rule-based topic) pair."""
    return agreement.category_agreement(review_labels(spark, data_dir))


def _report(kind: str, trained: classifiers.TrainedClassifier | sentiment_model.SentimentModel) -> None:
    log.warning("%s model: held-out accuracy %s on %d rows", kind, trained.holdout_accuracy, trained.holdout_rows)


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model (reporting held-out accuracy) and label every review."""
    trained = sentiment_model.train_sentiment_model(review_labels(spark, data_dir))
    _report("sentiment", trained)
    return trained.predict(enrichment.spread_for_text_work(reviews(spark, data_dir)), "predicted_sentiment").select(
        "order_id", "customer_id", "review_text", "predicted_sentiment"
    )


def switch_sentiment_model(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Refresh all tables, then offer two new sentiment models in turn: one that always answers neutral, and the trained one.

    Reports both accuracies of each attempt, whether the new model took over, and the complaints stored afterwards.
    """
    store = run_store(spark, "switch_sentiment_model", table_format=table_format)
    refresh.full_refresh(store, orders(spark, data_dir), reviews(spark, data_dir), stop_after="customer_analytics")
    labels = review_labels(spark, data_dir)
    rows = []
    for attempt, model in (("constant", sentiment_model.SentimentModel("'neutral'")), ("trained", sentiment_model.train_sentiment_model(labels))):
        outcome = refresh.switch_sentiment_model(store, labels, model)
        rows.append((attempt, *outcome, store.read(refresh.ENRICHED).where("sentiment = 'negative'").count()))
    return spark.createDataFrame(rows, "attempt string, present_accuracy double, new_accuracy double, published boolean, negative_reviews bigint")


def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the topic model (reporting held-out accuracy) and label every review."""
    trained = classifiers.train_category_classifier(review_labels(spark, data_dir))
    _report("category", trained)
    return trained.predict(enrichment.spread_for_text_work(reviews(spark, data_dir)), "predicted_category").select(
        "order_id", "customer_id", "review_text", "predicted_category"
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of both trained models next to the rule-based functions' accuracy on
    the same held-out rows."""
    labels = review_labels(spark, data_dir)
    rows = []
    for kind, trained, truth, rule in (
        ("sentiment", sentiment_model.train_sentiment_model(labels), "sentiment", sentiment_expr("review_text")),
        ("category", classifiers.train_category_classifier(labels), "category", classify_expr("review_text")),
    ):
        _report(kind, trained)
        held = labels.where(classifiers.is_holdout() & F.col(truth).isNotNull())
        rule_right = held.where(rule == F.col(truth)).count()
        rows.append((kind, trained.holdout_rows, trained.holdout_accuracy, rule_right / trained.holdout_rows if trained.holdout_rows else None))
    return spark.createDataFrame(rows, "model string, holdout_rows bigint, trained_accuracy double, rule_accuracy double")


def sampled_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment shares from a 10% seeded sample; the draws hash all feed columns, so copies of a
    review that arrived at different times are kept or dropped independently."""
    return sampling.sampled_sentiment_share(_reviews_feed(spark, data_dir))


def approx_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and an estimate of distinct customers per product."""
    return approx.approx_customers_per_product(orders(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order amount per product."""
    return approx.approx_amount_quantiles(orders(spark, data_dir))



# What store_in_format returns for both formats, as SQL over the bronze reviews feed (used to test it).
STORE_IN_FORMAT_SQL = """
SELECT f.table_format, r.order_id, r.customer_id, r.product, r.review_text, r.review_date, r.ingested_at
FROM bronze_reviews r, (VALUES ('parquet'), ('orc')) f (table_format)
"""

# What replace_table_from_query reports, as SQL over the bronze orders feed (used to test it).
REPLACE_TABLE_FROM_QUERY_SQL = """
SELECT 'create' AS attempt, true AS replaced, ['order_id', 'product', 'amount'] AS column_names, CAST(count(*) AS BIGINT) AS row_count FROM bronze_orders
UNION ALL
SELECT a.attempt, a.replaced, ['product', 'orders'], CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product FROM bronze_orders), (VALUES ('replace', true), ('fail', false)) a (attempt, replaced)
GROUP BY a.attempt, a.replaced
"""

# What overwrite_schema_check reports, as SQL over the bronze orders feed (used to test it).
OVERWRITE_SCHEMA_CHECK_SQL = """
SELECT 'default' AS attempt, false AS replaced, 'timestamp_ntz' AS order_date_type, CAST(count(*) AS BIGINT) AS row_count
FROM bronze_orders
UNION ALL
SELECT 'opt_in', true, 'date', CAST(count(*) AS BIGINT) FROM bronze_orders
"""


# -- streaming -------------------------------------------------------------------------------------


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming progress: the session's checkpoint folder, else the configured
    streaming checkpoint location, else a folder under the warehouse."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    run = f"{job}-{uuid.uuid4().hex[:12]}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/review_insights_streams/{run}", f"{stream_checkpoint_root(spark)}/review_insights_streams/{run}"


def _order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.stream_orders(spark, feeds.feed_glob(data_dir, "bronze_orders"))


def _review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.stream_reviews(spark, feeds.feed_glob(data_dir, "bronze_reviews"))


def stream_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order feed to the bronze orders table as a stream, then read the table."""
    from review_insights.streaming.ingest import read_table, start_append

    tables, checkpoints = _stream_run(spark, "stream_orders_ingest")
    start_append(_order_stream(spark, data_dir), f"{tables}/bronze_orders", f"{checkpoints}/bronze_orders").awaitTermination()
    return read_table(spark, f"{tables}/bronze_orders")


def stream_reviews_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review feed to the bronze reviews table as a stream, then read the table."""
    from review_insights.streaming.ingest import read_table, start_append

    tables, checkpoints = _stream_run(spark, "stream_reviews_ingest")
    start_append(_review_stream(spark, data_dir), f"{tables}/bronze_reviews", f"{checkpoints}/bronze_reviews").awaitTermination()
    return read_table(spark, f"{tables}/bronze_reviews")


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the customer summary current from the order stream; return it once caught up."""
    from review_insights.streaming.customers import CustomerTables, start_customer_summary

    tables, checkpoints = _stream_run(spark, "stream_customer_summary")
    stored = CustomerTables(spark, tables)
    start_customer_summary(_order_stream(spark, data_dir), stored, f"{checkpoints}/summary").awaitTermination()
    return stored.current_summary()


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the review stream into the enriched reviews table; return it once caught up."""
    from review_insights.streaming.enrich import start_enrich_reviews
    from review_insights.streaming.ingest import read_table

    tables, checkpoints = _stream_run(spark, "stream_enrich_reviews")
    start_enrich_reviews(_review_stream(spark, data_dir), f"{tables}/reviews_enriched", f"{checkpoints}/enrich").awaitTermination()
    return read_table(spark, f"{tables}/reviews_enriched")


def _stream_gold(spark: SparkSession, data_dir: str, job: str, *, draft: bool):
    from review_insights import schemas
    from review_insights.streaming.customers import CustomerTables, start_customer_analytics
    from review_insights.streaming.enrich import start_enrich_reviews

    tables, checkpoints = _stream_run(spark, job)
    enriched_dir = f"{tables}/reviews_enriched"
    start_enrich_reviews(_review_stream(spark, data_dir), enriched_dir, f"{checkpoints}/enrich").awaitTermination()
    enriched = spark.readStream.schema(schemas.ENRICHED_REVIEWS).parquet(enriched_dir)
    stored = CustomerTables(spark, tables)
    start_customer_analytics(_order_stream(spark, data_dir), enriched, stored, f"{checkpoints}/gold", draft=draft).awaitTermination()
    return stored


def stream_daily_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily complaint share current from the enriched review stream."""
    from review_insights import schemas
    from review_insights.streaming.daily import current_daily, start_daily_review_sentiment
    from review_insights.streaming.enrich import start_enrich_reviews

    tables, checkpoints = _stream_run(spark, "stream_daily_review_sentiment")
    enriched_dir = f"{tables}/reviews_enriched"
    start_enrich_reviews(_review_stream(spark, data_dir), enriched_dir, f"{checkpoints}/enrich").awaitTermination()
    enriched = spark.readStream.schema(schemas.ENRICHED_REVIEWS).parquet(enriched_dir)
    start_daily_review_sentiment(enriched, tables, f"{checkpoints}/daily").awaitTermination()
    return current_daily(spark, tables)


def stream_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the gold rows current from the order and enriched-review streams."""
    return _stream_gold(spark, data_dir, "stream_customer_analytics", draft=False).current_gold()


def stream_unhappy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the five unhappiest customers current while reviews stream in."""
    return _stream_gold(spark, data_dir, "stream_unhappy_customers", draft=False).current_top()


def stream_outreach_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft once per customer as soon as they reach two negative reviews."""
    return _stream_gold(spark, data_dir, "stream_outreach_drafts", draft=True).all_drafts()


# -- cleaned feeds and time statistics -------------------------------------------------------------


def _orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_orders(spark, feeds.table_path(data_dir, "bronze_orders"), with_ingested_at=True)


def _reviews_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_reviews(spark, feeds.table_path(data_dir, "bronze_reviews"), with_ingested_at=True)


def orders_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order at its newest version, redeliveries removed."""
    from review_insights.operators import cleaning

    return cleaning.orders_latest_version(_orders_feed(spark, data_dir))


def reviews_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with resubmitted copies collapsed."""
    from review_insights.operators import cleaning

    return cleaning.reviews_deduplicated(_reviews_feed(spark, data_dir))


def daily_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, negative reviews and negative share per review day."""
    from review_insights.operators import cleaning

    return cleaning.daily_review_sentiment(_enriched(spark, data_dir))


def customer_review_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, matched reviews and the approximate median days from order to review."""
    from review_insights.operators import cleaning

    return cleaning.customer_review_latency(_orders_feed(spark, data_dir), reviews(spark, data_dir))


def customer_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary over the newest version of each order."""
    from review_insights.operators import cleaning

    return cleaning.customer_summary_clean(_orders_feed(spark, data_dir))


def repeat_purchase_after_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether, and how soon, each complaining customer ordered again after their first complaint."""
    from review_insights.operators import cleaning

    return cleaning.repeat_purchase_after_complaint(_orders_feed(spark, data_dir), _enriched(spark, data_dir))


def verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the result of checking it against the orders."""
    from review_insights.operators import verification

    return verification.verified_reviews(orders(spark, data_dir), reviews(spark, data_dir))


def customer_first_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders and spend in the 90 days from their first order, next to their complaints."""
    from review_insights.operators import verification

    return verification.first_days(_orders_feed(spark, data_dir), _analytics(spark, data_dir))


def product_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and negative share per product and review month."""
    from review_insights.operators import cleaning

    return cleaning.product_sentiment_trend(_enriched(spark, data_dir))


# -- the text functions one by one ---------------------------------------------------------------


def analyze_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment function alone over every review."""
    return enrichment.spread_for_text_work(reviews(spark, data_dir)).select(
        "order_id", "customer_id", "review_text", sentiment_expr("review_text").alias("sentiment")
    )


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic classifier alone over every review, with the four standard topics."""
    return enrichment.spread_for_text_work(reviews(spark, data_dir)).select(
        "order_id", "customer_id", "review_text", classify_expr("review_text").alias("category")
    )


def summarize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line summary alone over every review."""
    from review_insights.functions.text import summary_expr

    return enrichment.spread_for_text_work(reviews(spark, data_dir)).select(
        "order_id", "customer_id", "review_text", summary_expr("review_text").alias("review_summary")
    )


def query_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach drafts for every customer with two or more negative reviews, asked through the
    SQL generation function, with failures recorded per row."""
    from review_insights.functions.generation import register_generation_functions

    register_generation_functions(spark)
    _audience_prompts(spark, data_dir).createOrReplaceTempView("outreach_prompts")
    return spark.sql(QUERY_MODEL_SQL)


# Drafting written in SQL with the registered generation function.
QUERY_MODEL_SQL = """
SELECT customer_id, negative_review_count, g.response AS draft_email, g.error AS error
FROM (
    SELECT customer_id, negative_review_count, query_model_or_error('outreach-template', prompt) AS g
    FROM outreach_prompts
)
"""
