"""Table replacement safety, schema checks, and the full refresh with reruns after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.operators.synthetic import generate_reviews
from review_insights.plans import refresh
from review_insights.sources.tables import SchemaMismatchError, TableStore


def orders_frame(spark, n=60):
    rows = [(f"ORD{i:05d}", f"CUST{i % 7:04d}", f"P{i % 3}", dt.datetime(2026, 1, 1 + i % 28), 10.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_second_write_replaces_the_first(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t_replace")
    store.write("x", spark.range(5))
    result = store.write("x", spark.range(3))
    assert result.row_count == 3
    assert sorted(r.id for r in store.read("x").collect()) == [0, 1, 2]
    assert spark.table("t_replace.x").count() == 3


def test_type_change_refused_then_allowed(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t_schema")
    orders = orders_frame(spark)
    store.write("bronze_orders", orders)
    as_dates = orders.withColumn("order_date", F.to_date("order_date"))
    with pytest.raises(SchemaMismatchError, match="bronze_orders.*order_date"):
        store.write("bronze_orders", as_dates)
    assert store.read("bronze_orders").schema["order_date"].dataType.simpleString() == "timestamp_ntz"
    store.write("bronze_orders", as_dates, overwrite_schema=True)
    assert store.read("bronze_orders").schema["order_date"].dataType.simpleString() == "date"
    store.write("bronze_orders", as_dates)


def test_failed_write_keeps_previous_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t_fail")
    store.write("x", spark.range(4))
    failing = spark.range(100).select(F.when(F.col("id") == 57, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write("x", failing)
    assert store.read("x").count() == 4
    store.write("x", spark.range(2))
    assert store.read("x").count() == 2


def test_full_refresh_twice_gives_the_same_tables(spark, scratch_dir):
    orders = orders_frame(spark)
    reviews = generate_reviews(orders)
    store = TableStore(spark, scratch_dir, "t_refresh")
    first = refresh.full_refresh(store, orders, reviews)
    snapshot = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in refresh.TABLES}
    second = refresh.full_refresh(store, orders, reviews)
    assert first.row_counts == second.row_counts
    assert first.row_counts[refresh.SILVER] == first.row_counts[refresh.GOLD] == 7
    assert first.row_counts[refresh.ENRICHED] == first.row_counts[refresh.BRONZE_REVIEWS]
    for t in refresh.TABLES:
        assert sorted(map(tuple, store.read(t).collect()), key=repr) == snapshot[t]
    assert second.drafts is not None and second.drafts.count() == second.unhappy.count()


def test_rerun_after_stop_matches_uninterrupted_run(spark, scratch_dir):
    orders = orders_frame(spark, 80)
    reviews = generate_reviews(orders)
    clean = TableStore(spark, scratch_dir + "/clean", "t_clean")
    expected = refresh.full_refresh(clean, orders, reviews)
    stopped = TableStore(spark, scratch_dir + "/stopped", "t_stopped")
    partial = refresh.full_refresh(stopped, orders, reviews, stop_after="enrich_reviews")
    assert partial.completed[-1] == "enrich_reviews" and not stopped.exists(refresh.GOLD)
    rerun = refresh.full_refresh(stopped, orders, reviews)
    assert rerun.row_counts == expected.row_counts
    for t in refresh.TABLES:
        assert sorted(map(tuple, stopped.read(t).collect()), key=repr) == sorted(map(tuple, clean.read(t).collect()), key=repr)


def test_refresh_with_unknown_model_still_stores_tables(spark, scratch_dir):
    orders = orders_frame(spark)
    store = TableStore(spark, scratch_dir, "t_badmodel")
    result = refresh.full_refresh(store, orders, generate_reviews(orders), model="missing-model")
    assert all(store.exists(t) for t in refresh.TABLES)
    drafts = result.drafts.collect()
    assert all(r["draft_email"] is None and r["error"] for r in drafts)


def test_no_reviews_gives_zero_counts_and_no_drafts(spark, scratch_dir):
    orders = orders_frame(spark, 10)
    empty = spark.createDataFrame([], schemas.REVIEWS)
    store = TableStore(spark, scratch_dir, "t_noreviews")
    result = refresh.full_refresh(store, orders, empty)
    gold = store.read(refresh.GOLD).collect()
    assert gold and all(r["review_count"] == 0 and r["negative_review_count"] == 0 for r in gold)
    assert result.drafts.count() == 0


def feeds(spark, rows):
    """Order and review feeds with one row of each per (order id, customer id)."""
    day = dt.datetime(2026, 3, 1)
    orders = spark.createDataFrame([(o, c, "lamp", day, 20.0) for o, c in rows], schemas.ORDERS)
    reviews = spark.createDataFrame([(o, c, "lamp", "It broke.", day) for o, c in rows], schemas.REVIEWS)
    return orders, reviews


def stored(store):
    return {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in refresh.TABLES}


def test_erased_customers_leave_no_trace(spark, scratch_dir):
    others = [("o1", "C1"), ("o1", "C1"), ("o2", None), ("o3", "C10"), ("o4", "C 2")]
    theirs = [("o5", "C2"), ("o6", " c2 "), ("o7", "c2"), ("o8", "C2")]
    store = TableStore(spark, f"{scratch_dir}/a", "t_erase")
    for _ in range(2):  # so that each table has an older version
        refresh.full_refresh(store, *feeds(spark, others + theirs))
    assert "C2" in [r["customer_id"] for r in store.read(refresh.DRAFTS).collect()]
    erased = {e.table: (e.removed_rows, e.row_count, e.left) for e in refresh.erase_customers(store, ["C2 ", "nobody"])}
    assert erased == {
        refresh.BRONZE_ORDERS: (4, 5, ()), refresh.BRONZE_REVIEWS: (4, 5, ()), refresh.ENRICHED: (4, 5, ()),
        refresh.SILVER: (3, 4, ()), refresh.GOLD: (3, 4, ()), refresh.DRAFTS: (1, 1, ()),
    }
    plain = TableStore(spark, f"{scratch_dir}/b", "t_without")
    refresh.full_refresh(plain, *feeds(spark, others))
    assert stored(store) == stored(plain)
    left = spark.read.option("recursiveFileLookup", "true").schema("customer_id string").parquet(f"{scratch_dir}/a/t_erase")
    assert not {r[0].strip().lower() for r in left.dropna().collect()} & {"c2"}
    assert all(e.removed_rows == 0 and not e.left for e in refresh.erase_customers(store, ["C2"]))


def test_folders_of_another_run_are_named_not_deleted(spark, scratch_dir):
    TableStore(spark, scratch_dir, "t_left").write("x", spark.range(5))
    later = TableStore(spark, scratch_dir, "t_left")
    erased = later.erase("x", F.col("id") == 3)
    assert (erased.removed_rows, erased.row_count) == (1, 4) and [p.rsplit("/", 1)[1] for p in erased.left] == ["v0000000001"]
    assert spark.read.parquet(erased.left[0]).count() == 5


def test_any_stage_runs_alone_on_stored_tables(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t_stage")
    with pytest.raises(FileNotFoundError, match="silver_customer_summary"):
        refresh.run_stage(store, "customer_analytics")
    with pytest.raises(ValueError, match="unknown stage"):
        refresh.run_stage(store, "bronze_load")
    refresh.full_refresh(store, *feeds(spark, [("o1", "C1"), ("o2", "C1"), ("o3", "C2"), (None, "C2")]))
    before = {t: store.current_path(t) for t in refresh.TABLES}
    # Labels corrected by hand: no review complains any more, but for those of C2.
    store.write(refresh.ENRICHED, store.read(refresh.ENRICHED).withColumn("sentiment", F.when(F.col("customer_id") == "C2", "negative")))
    corrected = store.current_path(refresh.ENRICHED)
    gold = {r["customer_id"]: (r["review_count"], r["negative_review_count"]) for r in refresh.run_stage(store, "customer_analytics").collect()}
    assert gold == {"C1": (2, 0), "C2": (1, 2)}
    assert [r["customer_id"] for r in refresh.run_stage(store, "unhappy_customers").collect()] == ["C2"]
    assert [r["customer_id"] for r in refresh.run_stage(store, "outreach_drafts").collect()] == ["C2"]
    assert store.current_path(refresh.ENRICHED) == corrected
    assert all(store.current_path(t) == before[t] for t in (refresh.BRONZE_ORDERS, refresh.BRONZE_REVIEWS, refresh.SILVER))
    refresh.run_stage(store, "enrich_reviews")
    refresh.run_stage(store, "customer_summary")
    assert {r["negative_review_count"] for r in refresh.run_stage(store, "customer_analytics").collect()} == {2}


def test_formats_keep_values_and_unknown_ones_store_nothing(spark, scratch_dir):
    texts = [None, "", "  ", "a\nb\r\n\"c\"", "é😀", "x" * 100_000]
    times = [dt.datetime(2024, 3, 31, 2, 30, 0, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None]
    rows = [(t, times[i % 3], 0.1 * i) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "t string, at timestamp_ntz, x double")
    for fmt in ("parquet", "orc"):
        store = TableStore(spark, scratch_dir, "t_format", fmt)
        assert store.write("x", df).row_count == 12
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        try:
            back = spark.table("t_format.x")
            assert back.dtypes == df.dtypes and sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert TableStore(spark, scratch_dir, "t_format").write("x", df.limit(0)).row_count == 0
    for fmt in ("no_such_format", "csv"):
        with pytest.raises(ValueError, match=fmt):
            TableStore(spark, f"{scratch_dir}/none", "t_none", fmt)
    assert TableStore(spark, f"{scratch_dir}/none", "t_none").tables() == []
