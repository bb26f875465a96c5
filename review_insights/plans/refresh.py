"""The full refresh: bronze, silver, enrichment, gold, then outreach drafts.

Each stage reads the stored output of the one before it, so every table is written once and the
lineage is cut at each table (a lost executor re-runs one stage, not the whole refresh). Tables are
stored through :class:`~review_insights.sources.tables.TableStore`, which replaces each one
all-or-nothing. A rerun after a stop at any point therefore needs no cleanup and ends with the same
five tables as one uninterrupted run.

Draft failures never fail the refresh: they are rows with an error. Any other failure stops it.

Each stage after the bronze load can also run alone (:func:`run_stage`). It reads whatever its input tables
hold now, so a later table can be rebuilt, say after labels were corrected by hand, without judging any
review again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights import schemas
from review_insights.operators.analytics import customer_analytics
from review_insights.operators.enrichment import RULES, enrich_reviews
from review_insights.operators.outreach import DEFAULT_MODEL, draft_outreach, outreach_prompts
from review_insights.operators.selection import unhappy_customers
from review_insights.operators.sentiment_model import RULES_MODEL, SentimentModel, accuracy
from review_insights.operators.summary import customer_summary
from review_insights.sources.tables import Erasure, TableStore

BRONZE_ORDERS = "bronze_orders"
BRONZE_REVIEWS = "bronze_reviews"
SILVER = "silver_customer_summary"
ENRICHED = "reviews_enriched"
GOLD = "gold_customer_analytics"
DRAFTS = "outreach_drafts"
# Holds the expression that judges sentiments instead of the rules, if one was published.
SENTIMENT_MODEL = "sentiment_model"
TABLES = (BRONZE_ORDERS, BRONZE_REVIEWS, SILVER, ENRICHED, GOLD)


@dataclass(frozen=True)
class Settings:
    """What the stages can be told: the models that write drafts and judge reviews, and whom to write to."""

    model: str = DEFAULT_MODEL
    enrichment_backend: str = RULES
    min_negative: int = 2
    limit: int = 5


@dataclass(frozen=True)
class Stage:
    """The tables a stage reads, what it makes of them, and the table it replaces, if it has one."""

    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    table: str | None


def _unhappy(settings: Settings, gold: DataFrame) -> DataFrame:
    return unhappy_customers(gold, settings.min_negative, settings.limit)


STORED_STAGES = {
    "customer_summary": Stage((BRONZE_ORDERS,), lambda settings, orders: customer_summary(orders), SILVER),
    "enrich_reviews": Stage((BRONZE_REVIEWS,), lambda settings, reviews: enrich_reviews(reviews, backend=settings.enrichment_backend), ENRICHED),
    "customer_analytics": Stage((SILVER, ENRICHED), lambda settings, orders, reviews: customer_analytics(orders, reviews), GOLD),
    "unhappy_customers": Stage((GOLD,), _unhappy, None),
    "outreach_drafts": Stage((GOLD,), lambda settings, gold: draft_outreach(outreach_prompts(_unhappy(settings, gold)), settings.model), DRAFTS),
}
STAGES = ("bronze_load", *STORED_STAGES)

ROW_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


@dataclass
class RefreshResult:
    """What a refresh stored and delivered."""

    row_counts: dict[str, int]
    unhappy: DataFrame | None
    drafts: DataFrame | None
    completed: tuple[str, ...]

    def row_counts_frame(self, spark: SparkSession) -> DataFrame:
        """The stored row counts as a (table_name, row_count) DataFrame."""
        return spark.createDataFrame(list(self.row_counts.items()), ROW_COUNTS)


def bronze_load(store: TableStore, orders_feed: DataFrame, reviews_feed: DataFrame) -> dict[str, int]:
    """Store both feeds as the bronze tables, replacing earlier content; rows are kept as they
    come. Returns the stored row count of each table."""
    orders = orders_feed.select(*schemas.ORDERS.fieldNames())
    reviews = reviews_feed.select(*schemas.REVIEWS.fieldNames())
    return {
        BRONZE_ORDERS: store.write(BRONZE_ORDERS, orders).row_count,
        BRONZE_REVIEWS: store.write(BRONZE_REVIEWS, reviews).row_count,
    }


def _run(store: TableStore, name: str, settings: Settings) -> tuple[DataFrame, int | None]:
    """Run a stage; its result, as stored if it has a table, and the number of rows stored."""
    if name not in STORED_STAGES:
        raise ValueError(f"unknown stage {name!r}; stages are {', '.join(STORED_STAGES)}")
    stage = STORED_STAGES[name]
    result = stage.build(settings, *[store.read(table) for table in stage.reads])
    if stage.table == ENRICHED and settings.enrichment_backend == RULES and store.exists(SENTIMENT_MODEL):
        result = result.withColumn("sentiment", present_model(store).column("review_text"))
    if stage.table is None:
        return result, None
    rows = store.write(stage.table, result).row_count
    return store.read(stage.table), rows


def run_stage(store: TableStore, name: str, settings: Settings = Settings()) -> DataFrame:
    """Run one stage on the stored tables and replace its own table, and no other.

    ``name`` is one of ``STORED_STAGES``. A missing input table is a ``FileNotFoundError`` that names it.
    """
    return _run(store, name, settings)[0]


def full_refresh(
    store: TableStore,
    orders_feed: DataFrame,
    reviews_feed: DataFrame,
    *,
    model: str = DEFAULT_MODEL,
    enrichment_backend: str = RULES,
    min_negative: int = 2,
    limit: int = 5,
    stop_after: str | None = None,
) -> RefreshResult:
    """Run the stages in order and store the five tables in ``store``'s schema.

    ``model`` writes the outreach drafts; ``enrichment_backend`` judges the reviews (the rules by
    default, or a registered model, whose failure stops the refresh before the enriched table is
    replaced).

    ``stop_after`` names a stage after which to stop early (for staged runs and drills); a later
    full run picks up from the stored tables without cleanup. The drafts are computed once and
    stored beside the tables as ``outreach_drafts``, so reading them again calls no model.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {', '.join(STAGES)}")
    settings = Settings(model, enrichment_backend, min_negative, limit)
    store.create_schema()
    counts = bronze_load(store, orders_feed, reviews_feed)
    results: dict[str, DataFrame] = {}
    last = len(STAGES) if stop_after is None else STAGES.index(stop_after) + 1
    for name in STAGES[1:last]:
        results[name], rows = _run(store, name, settings)
        if STORED_STAGES[name].table in TABLES:
            counts[STORED_STAGES[name].table] = rows
    return RefreshResult(counts, results.get("unhappy_customers"), results.get("outreach_drafts"), STAGES[:last])


def present_model(store: TableStore) -> SentimentModel:
    """The sentiment model in use in this store; the rules if none was ever published."""
    return SentimentModel(store.read(SENTIMENT_MODEL).first()["expression"]) if store.exists(SENTIMENT_MODEL) else RULES_MODEL


def switch_sentiment_model(store: TableStore, labels: DataFrame, new: SentimentModel) -> tuple[float | None, float | None, bool]:
    """Take ``new`` into use if it beats the present model on the held-out labels.

    Then every stored review's sentiment is judged anew, the gold table follows, and later refreshes use the
    model; topics and summaries stay. The tables change together once all are written, or not at all.
    Returns the accuracy of the present and of the new model, and whether the new one took over.
    """
    before, after = accuracy(labels, present_model(store), new)
    if after is None or after <= before:
        return before, after, False
    reviews = store.read(ENRICHED)
    with store.together():
        store.write(SENTIMENT_MODEL, store.spark.createDataFrame([(new.expression,)], "expression string"))
        judged = store.write(ENRICHED, new.predict(reviews, "sentiment"))
        store.write(GOLD, customer_analytics(store.read(SILVER), store.read_version(judged)))
    return before, after, True


def erase_customers(store: TableStore, customer_ids: Sequence[str]) -> list[Erasure]:
    """Erase customers from the stored tables and the outreach drafts, older versions included.

    Ids match with any surrounding spaces and with A to Z in either case. Rows without a customer id stay.
    Returns what happened to each table that is stored. Every order or review of a customer is a row of
    theirs alone, so the five tables end as a refresh without these customers would have left them.
    """
    plain = lambda column: F.translate(F.trim(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    theirs = F.exists(F.array(*[F.lit(i) for i in customer_ids]).cast("array<string>"), lambda i: plain(i) == plain(F.col("customer_id")))
    return [store.erase(table, theirs) for table in (*TABLES, DRAFTS) if store.exists(table)]


# What bronze_load and full_refresh report, as SQL over the two feeds (used to test them).
BRONZE_LOAD_SQL = """
SELECT 'bronze_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_orders
UNION ALL
SELECT 'bronze_reviews', CAST(count(*) AS BIGINT) FROM bronze_reviews
"""

FULL_REFRESH_SQL = """
SELECT 'bronze_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_orders
UNION ALL
SELECT 'bronze_reviews', CAST(count(*) AS BIGINT) FROM bronze_reviews
UNION ALL
SELECT 'silver_customer_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM bronze_orders)
UNION ALL
SELECT 'reviews_enriched', CAST(count(*) AS BIGINT) FROM bronze_reviews
UNION ALL
SELECT 'gold_customer_analytics', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM bronze_orders)
"""
