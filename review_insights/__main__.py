"""Command-line runner.

    python -m review_insights refresh --data DIR --warehouse URI [--schema NAME] [--model NAME] [--format NAME]
    python -m review_insights stage NAME --warehouse URI [--schema NAME] [--model NAME] [--format NAME]
    python -m review_insights erase CUSTOMER_ID... --warehouse URI [--schema NAME] [--format NAME]
    python -m review_insights query NAME --data DIR [--output PATH] [--show N]
    python -m review_insights stream --orders PATH --reviews PATH --tables URI --checkpoints URI [--continuous]

``refresh`` stores the five tables in ``<warehouse>/<schema>`` and prints their row counts and the
outreach drafts. ``stage`` runs one of its stages again on the stored tables. ``erase`` removes customers from
all stored tables, and lists the older version folders that still hold them and have to be deleted by the
owner of the storage. ``query`` runs one job (see ``review_insights.jobs``) and writes its result as
Parquet or shows it. ``stream`` keeps the enriched reviews, customer summary, gold rows, top five
and outreach drafts current from the two feed folders; by default it processes what has arrived
and stops, with ``--continuous`` it keeps running.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def build_session(app_name: str = "review-insights") -> SparkSession:
    """A session with adaptive execution, including skew-join splitting, switched on.

    Settings given on the command line (``spark-submit --conf``) take precedence.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.session.timeZone", "UTC"),
    ):
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    from review_insights import jobs
    from review_insights.plans.refresh import full_refresh
    from review_insights.sources.tables import TableStore

    store = TableStore(spark, args.warehouse, args.schema, args.format)
    result = full_refresh(store, jobs.orders(spark, args.data), jobs.reviews(spark, args.data), model=args.model, stop_after=args.stop_after)
    for table, rows in result.row_counts.items():
        print(f"{table}\t{rows}")
    if result.drafts is not None:
        result.drafts.show(truncate=False)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    from review_insights.plans.refresh import Settings, run_stage
    from review_insights.sources.tables import TableStore

    run_stage(TableStore(spark, args.warehouse, args.schema, args.format), args.name, Settings(model=args.model)).show(truncate=False)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    from review_insights.plans.refresh import erase_customers
    from review_insights.sources.tables import TableStore

    for erased in erase_customers(TableStore(spark, args.warehouse, args.schema, args.format), args.customers):
        print(f"{erased.table}\t{erased.removed_rows} removed\t{erased.row_count} left")
        for folder in erased.left:
            print(f"to delete\t{folder}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    from review_insights import jobs

    job = getattr(jobs, args.name, None)
    is_job = (
        callable(job)
        and not args.name.startswith("_")
        and getattr(job, "__module__", None) == jobs.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    )
    if not is_job:
        raise SystemExit(f"unknown query {args.name!r}")
    df = job(spark, args.data)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from review_insights import schemas
    from review_insights.sources import feeds
    from review_insights.streaming.customers import CustomerTables, start_customer_analytics, start_customer_summary
    from review_insights.streaming.enrich import start_enrich_reviews

    once = not args.continuous
    enriched_dir = f"{args.tables.rstrip('/')}/reviews_enriched"
    tables = CustomerTables(spark, args.tables)
    enrich = start_enrich_reviews(feeds.stream_reviews(spark, args.reviews), enriched_dir, f"{args.checkpoints}/enrich", available_now=once)
    if once:
        enrich.awaitTermination()
    summary = start_customer_summary(feeds.stream_orders(spark, args.orders), tables, f"{args.checkpoints}/summary", available_now=once)
    enriched = spark.readStream.schema(schemas.ENRICHED_REVIEWS).parquet(enriched_dir)
    gold = start_customer_analytics(
        feeds.stream_orders(spark, args.orders), enriched, tables, f"{args.checkpoints}/gold", draft=True, model=args.model, available_now=once
    )
    summary.awaitTermination()
    gold.awaitTermination()
    tables.current_top().show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command in a new session."""
    parser = argparse.ArgumentParser(prog="review_insights", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="run the full refresh and store the five tables")
    refresh.add_argument("--data", required=True, help="folder holding bronze_orders.parquet and bronze_reviews.parquet")
    refresh.add_argument("--model", default="outreach-template")
    refresh.add_argument("--stop-after", default=None)

    stage = sub.add_parser("stage", help="run one stage on the stored tables")
    stage.add_argument("name")
    stage.add_argument("--model", default="outreach-template")

    erase = sub.add_parser("erase", help="erase customers from all stored tables")
    erase.add_argument("customers", nargs="+", metavar="CUSTOMER_ID")

    for command in (refresh, stage, erase):
        command.add_argument("--warehouse", required=True, help="shared folder for the stored tables")
        command.add_argument("--schema", default="review_insights")
        command.add_argument("--format", default="parquet", help="format of newly stored tables")

    query = sub.add_parser("query", help="run one query")
    query.add_argument("name")
    query.add_argument("--data", required=True)
    query.add_argument("--output", default=None, help="write the result here as Parquet instead of showing it")
    query.add_argument("--show", type=int, default=20)

    stream = sub.add_parser("stream", help="keep the customer tables current from the feeds")
    stream.add_argument("--orders", required=True, help="folder or glob the order feed files arrive in")
    stream.add_argument("--reviews", required=True, help="folder or glob the review feed files arrive in")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--model", default="outreach-template")
    stream.add_argument("--continuous", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session()
    {"refresh": _refresh, "stage": _stage, "erase": _erase, "query": _query, "stream": _stream}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
