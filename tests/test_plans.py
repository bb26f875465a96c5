"""Physical plans: the properties that keep the stages cheap at scale."""

import datetime as dt

from review_insights import schemas
from review_insights.operators import analytics, enrichment, outreach, selection, summary
from review_insights.sources.tables import TableStore


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small_inputs(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i % 9}", "p", dt.datetime(2026, 1, 1 + i % 20), 10.0 + i) for i in range(90)], schemas.ORDERS
    )
    reviews = spark.createDataFrame(
        [(f"o{i}", f"c{i % 9}", "p", "Broken and late." if i % 2 else "Great lamp.", None) for i in range(90)], schemas.REVIEWS
    )
    return orders, reviews


def test_top_five_has_no_global_sort(spark):
    orders, reviews = small_inputs(spark)
    gold = analytics.customer_analytics(summary.customer_summary(orders), enrichment.enrich_reviews(reviews))
    plan = plan_of(selection.unhappy_customers(gold))
    assert "TakeOrderedAndProject" in plan
    # Local sorts of a sort-merge join print as "Sort [...], false"; a global sort would be "true".
    assert "], true, 0" not in plan


def test_generation_runs_only_on_selected_rows(spark):
    orders, reviews = small_inputs(spark)
    gold = analytics.customer_analytics(summary.customer_summary(orders), enrichment.enrich_reviews(reviews))
    drafts = outreach.draft_outreach(outreach.outreach_prompts(selection.unhappy_customers(gold)))
    plan = plan_of(drafts)
    python_at = plan.find("ArrowEvalPython")
    top_at = plan.find("TakeOrderedAndProject")
    assert python_at != -1 and top_at != -1
    # Plans print parents first: the Python node sits above the top-k, so only k rows reach it.
    assert python_at < top_at
    assert plan.count("ArrowEvalPython") == 1


def test_gold_join_inputs_are_aggregated_first(spark):
    orders, reviews = small_inputs(spark)
    gold = analytics.customer_analytics(summary.customer_summary(orders), enrichment.enrich_reviews(reviews))
    plan = gold._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at != -1
    below = plan[join_at:]
    assert below.count("Aggregate") == 2


def test_enrichment_plan_has_no_python(spark):
    _, reviews = small_inputs(spark)
    plan = plan_of(enrichment.enrich_reviews(reviews))
    assert "Python" not in plan


def test_replace_from_query_changes_columns(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "t_query")
    store.write("t", spark.range(3))
    spark.range(4).createOrReplaceTempView("numbers_for_replace")
    store.replace_from_query("t", "SELECT CAST(id AS STRING) AS name, id * 2 AS doubled FROM numbers_for_replace")
    stored = store.read("t")
    assert stored.columns == ["name", "doubled"] and stored.count() == 4


def test_sampling_judges_only_kept_rows(spark):
    from review_insights.operators.sampling import sampled_sentiment_share

    _, reviews = small_inputs(spark)
    plan = plan_of(sampled_sentiment_share(reviews, 0.1))
    sample_at = plan.find("xxhash64")
    judge_at = plan.find("regexp_extract_all")
    assert sample_at != -1 and judge_at != -1
    # Parents print first: the sentiment projection sits above the sample filter.
    assert judge_at < sample_at
