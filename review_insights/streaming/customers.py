"""Customer summary, gold analytics, unhappy customers and outreach drafts kept current from streams.

All of them rest on one stateful streaming aggregation keyed by ``customer_id``. Its state keeps
exact running figures per customer (order count, cent sum, amount count, latest order date, review
counts); update mode emits only the customers a micro-batch touched, and those rows are appended to
a :class:`~review_insights.streaming.changelog.Changelog`. No watermark is set: a row arriving late,
however late, still updates its customer, as in the batch summary. The state holds one small row per
customer, whatever the number of orders or reviews; a hot customer is combined map-side before the
state shuffle like any other key.

For the gold table both feeds are unioned into one aggregation, so a review that arrives before
its customer's first order waits in the state and is counted once the customer has an order. The
review counts only grow, which makes the running top five exact when computed from the previous
five and the customers a batch touched. Outreach drafts are requested once per customer, in the
batch where their negative count first reaches the threshold; the drafted customers are read back
from storage, so a restart never drafts anyone twice. Whom a batch writes to is stored before the model is
asked, and so is every answer as soon as its task ends: after a crash in between, only the customers still
without an answer are asked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from review_insights import schemas
from review_insights.functions.money import cents_to_amount, rounded_mean, to_cents
from review_insights.operators.outreach import DEFAULT_MODEL, draft_outreach, outreach_prompts
from review_insights.sources.tables import TableStore
from review_insights.streaming.changelog import Changelog

SUMMARY_COLUMNS = schemas.CUSTOMER_SUMMARY.fieldNames()
GOLD_COLUMNS = schemas.CUSTOMER_ANALYTICS.fieldNames()
DRAFT_COLUMNS = ["customer_id", "negative_review_count", "draft_email", "error"]
DRAFTS_SCHEMA = "customer_id string, negative_review_count bigint, draft_email string, error string"

# Customers whose drafts one task asks for, and so the most answers that a crash can cost a task. A batch that would
# need more tasks than the most allowed deals its customers out to that many, as each task and its file cost time.
DRAFTS_PER_TASK, MOST_DRAFT_TASKS = 20, 512


def _finish(running: DataFrame, extra: list[str]) -> DataFrame:
    return running.select(
        "customer_id",
        "total_orders",
        cents_to_amount("_cents").alias("total_spend"),
        rounded_mean("_cents", "_n_amounts").alias("avg_order_value"),
        "last_order_date",
        *extra,
    )


def customer_summary_updates(orders: DataFrame) -> DataFrame:
    """Streaming aggregation whose update-mode output is the changed summary rows."""
    running = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum(to_cents("amount")).alias("_cents"),
        F.count("amount").alias("_n_amounts"),
        F.max("order_date").alias("last_order_date"),
    )
    return running


def customer_analytics_updates(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Streaming aggregation over orders and enriched reviews together, keyed by customer."""
    order_rows = orders.select(
        "customer_id",
        F.lit(True).alias("_is_order"),
        F.col("order_id").alias("_order_id"),
        to_cents("amount").alias("_cents_in"),
        F.col("amount").isNotNull().alias("_has_amount"),
        "order_date",
        F.lit(None).cast("string").alias("_review_order_id"),
        F.lit(False).alias("_negative"),
    )
    review_rows = enriched.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(False).alias("_is_order"),
        F.lit(None).cast("string").alias("_order_id"),
        F.lit(None).cast("long").alias("_cents_in"),
        F.lit(False).alias("_has_amount"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.col("order_id").alias("_review_order_id"),
        (F.col("sentiment") == F.lit("negative")).alias("_negative"),
    )
    both = order_rows.unionByName(review_rows)
    return both.groupBy("customer_id").agg(
        F.count_if(F.col("_is_order")).alias("_orders_seen"),
        F.count("_order_id").alias("total_orders"),
        F.sum("_cents_in").alias("_cents"),
        F.count_if(F.col("_has_amount")).alias("_n_amounts"),
        F.max("order_date").alias("last_order_date"),
        F.count("_review_order_id").alias("review_count"),
        F.count_if(F.coalesce(F.col("_negative"), F.lit(False))).alias("negative_review_count"),
    )


@dataclass
class CustomerTables:
    """Where the streamed customer tables live."""

    spark: SparkSession
    root: str

    compact_every: int = 50

    @property
    def summary(self) -> Changelog:
        """Changelog of the per-customer order summary."""
        return Changelog(self.spark, self.root, "customer_summary", keys=["customer_id"], compact_every=self.compact_every)

    @property
    def gold(self) -> Changelog:
        """Changelog of the gold customer rows."""
        return Changelog(self.spark, self.root, "customer_analytics", keys=["customer_id"], compact_every=self.compact_every)

    @property
    def drafts(self) -> Changelog:
        """Append-only log of the outreach drafts."""
        return Changelog(self.spark, self.root, "outreach_drafts", compact_every=self.compact_every)

    @property
    def claims(self) -> Changelog:
        """Append-only log of the customers each batch writes to, stored before the model is asked."""
        return Changelog(self.spark, self.root, "outreach_claims", compact_every=self.compact_every)

    @property
    def top(self) -> TableStore:
        """Store holding the current five unhappiest customers."""
        return TableStore(self.spark, self.root, schema="unhappy_customers")

    def current_summary(self) -> DataFrame:
        """The per-customer summary as it stands."""
        got = self.summary.current(SUMMARY_COLUMNS)
        return got if got is not None else self.spark.createDataFrame([], schemas.CUSTOMER_SUMMARY)

    def current_gold(self) -> DataFrame:
        """The gold customer rows as they stand."""
        got = self.gold.current(GOLD_COLUMNS)
        return got if got is not None else self.spark.createDataFrame([], schemas.CUSTOMER_ANALYTICS)

    def current_top(self) -> DataFrame:
        """The current five unhappiest customers, largest count first."""
        if self.top.exists("current"):
            return self.top.read("current").orderBy(F.desc("negative_review_count"), "customer_id")
        return self.spark.createDataFrame([], "customer_id string, negative_review_count bigint")

    def all_drafts(self) -> DataFrame:
        """Every stored outreach draft, one per customer."""
        got = self.drafts.current(DRAFT_COLUMNS)
        return got if got is not None else self.spark.createDataFrame([], DRAFTS_SCHEMA)


def start_customer_summary(orders: DataFrame, tables: CustomerTables, checkpoint_dir: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep the stored per-customer summary current while orders stream in."""
    changelog = tables.summary

    def apply(batch: DataFrame, batch_id: int) -> None:
        changelog.append(batch_id, _finish(batch, []))

    writer = customer_summary_updates(orders).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def draft_once(tables: CustomerTables, batch_id: int, qualifying: DataFrame, model: str = DEFAULT_MODEL) -> None:
    """Store a draft for every customer in ``qualifying`` (``customer_id, negative_review_count``) who has none.

    Can be repeated after a stop at any point. The first call fixes the batch's customers. Each finished task
    leaves its answers in the batch's folder, which needs a file committer that publishes per task; customers
    found there are not asked again.
    """
    claims, drafts = tables.claims, tables.drafts
    if drafts.has_batch(batch_id):
        return
    if not claims.has_batch(batch_id):
        done = drafts.current(["customer_id"])
        if done is not None:
            # The batch's candidates are few and the drafts log can be large: find the drafted
            # ones with the candidates as the (broadcastable) right side of a semi join, so the
            # log is scanned but never shuffled, then drop them from the candidates.
            drafted = done.join(qualifying.select("customer_id"), "customer_id", "left_semi")
            qualifying = qualifying.join(drafted, "customer_id", "left_anti")
        claims.append(batch_id, qualifying)
    spark, folder = tables.spark, f"{tables.root.rstrip('/')}/outreach_answers/b{batch_id:012d}"
    spark.createDataFrame([], DRAFTS_SCHEMA).write.mode("append").parquet(folder)  # so that it can be read
    answers = lambda: spark.read.schema(DRAFTS_SCHEMA).parquet(folder)
    left = claims.read_batch(batch_id).select("customer_id", "negative_review_count").join(answers(), "customer_id", "left_anti")
    tasks = min(-(-left.count() // DRAFTS_PER_TASK) or 1, MOST_DRAFT_TASKS)
    prompts = outreach_prompts(left).repartition(tasks)
    per_task = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    draft_outreach(prompts, model).write.options(**per_task).mode("append").parquet(folder)
    drafts.append(batch_id, answers())


def start_customer_analytics(
    orders: DataFrame,
    enriched: DataFrame,
    tables: CustomerTables,
    checkpoint_dir: str,
    *,
    keep_top: bool = True,
    draft: bool = False,
    min_negative: int = 2,
    limit: int = 5,
    model: str = DEFAULT_MODEL,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the gold rows current; optionally also the top ``limit`` unhappy customers and one
    outreach draft per customer on reaching ``min_negative`` negative reviews."""
    gold, top = tables.gold, tables.top

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = _finish(batch.where(F.col("_orders_seen") > 0), ["review_count", "negative_review_count"])
        gold.append(batch_id, changed)
        touched = gold.read_batch(batch_id).select(*GOLD_COLUMNS)
        qualifying = touched.where(F.col("negative_review_count") >= F.lit(min_negative)).select("customer_id", "negative_review_count")
        if keep_top:
            previous = tables.current_top()
            candidates = previous.unionByName(qualifying).groupBy("customer_id").agg(F.max("negative_review_count").alias("negative_review_count"))
            five = candidates.orderBy(F.desc("negative_review_count"), "customer_id").limit(limit)
            top.write("current", five, count=False)
        if draft:
            draft_once(tables, batch_id, qualifying, model)

    updates = customer_analytics_updates(orders, enriched)
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
