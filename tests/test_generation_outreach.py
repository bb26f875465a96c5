"""Outreach prompts and drafts: exact prompt text, one request per customer, per-row failures."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from review_insights.functions.generation import generate
from review_insights.operators.outreach import draft_outreach, outreach_prompts, spread_requests


class RecordingModel:
    """Fake model made up for the test: records every request in a folder and fails on ids
    that contain 'bad'."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, prompts):
        import uuid

        out = []
        for prompt in prompts:
            with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
                f.write(prompt)
            out.append(ValueError("model refused") if "bad" in prompt else f"Hello! {prompt[-20:]}")
        return out


class RecordingFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return RecordingModel(self.folder)


def test_prompt_text_is_exact(spark):
    customers = spark.createDataFrame([("O'Neil \"x\" ü", 3), ("CUST0042", 12)], "customer_id string, negative_review_count bigint")
    rows = {r["customer_id"]: r["prompt"] for r in outreach_prompts(customers).collect()}
    assert rows["O'Neil \"x\" ü"] == (
        "Write a short, empathetic customer service outreach email to a customer with ID O'Neil \"x\" ü "
        "who has left 3 negative reviews. Keep it under 100 words."
    )
    assert rows["CUST0042"].endswith("who has left 12 negative reviews. Keep it under 100 words.")


def test_template_model_drafts_short_emails(spark):
    customers = spark.createDataFrame([("CUST0001", 4), ("CUST0002", 2)], "customer_id string, negative_review_count bigint")
    drafts = draft_outreach(outreach_prompts(customers)).collect()
    assert len(drafts) == 2
    for row in drafts:
        assert row["error"] is None
        assert row["customer_id"] in row["draft_email"]
        assert len(row["draft_email"].split()) < 100


def test_one_request_per_customer_and_isolated_failures(spark, scratch_dir):
    customers = spark.createDataFrame(
        [(f"CUST{i:04d}", 2 + i % 3) for i in range(30)] + [("bad-1", 5)],
        "customer_id string, negative_review_count bigint",
    ).repartition(4)
    prompts = outreach_prompts(customers)
    generated = prompts.select("customer_id", generate("prompt", "recording", registry={"recording": RecordingFactory(scratch_dir)}).alias("g"))
    rows = {r["customer_id"]: r for r in generated.select("customer_id", "g.response", "g.error").collect()}
    assert len(glob.glob(os.path.join(scratch_dir, "*"))) == 31
    assert rows["bad-1"]["response"] is None and "refused" in rows["bad-1"]["error"]
    for key, row in rows.items():
        if key != "bad-1":
            assert row["response"] and row["error"] is None


def test_an_audience_is_spread_over_tasks_with_one_request_each(spark, scratch_dir):
    customers = spark.range(200).selectExpr("concat('C', id) AS customer_id", "2 + id % 5 AS negative_review_count").orderBy("negative_review_count")
    prompts = spread_requests(outreach_prompts(customers), 8)
    generated = prompts.select(F.spark_partition_id().alias("task"), generate("prompt", "recording", registry={"recording": RecordingFactory(scratch_dir)}).alias("g"))
    assert len({r["task"] for r in generated.collect()}) == 8
    assert len(glob.glob(os.path.join(scratch_dir, "*"))) == 200


def test_unknown_model_fails_every_row_without_stopping(spark):
    customers = spark.createDataFrame([("a", 2), ("b", 3)], "customer_id string, negative_review_count bigint")
    rows = draft_outreach(outreach_prompts(customers), model="no-such-model").collect()
    assert len(rows) == 2
    assert all(r["draft_email"] is None and "no-such-model" in r["error"] for r in rows)


def test_null_prompt_makes_no_request(spark, scratch_dir):
    df = spark.createDataFrame([(None,), ("hello",)], "prompt string")
    rows = df.select(generate("prompt", "recording", registry={"recording": RecordingFactory(scratch_dir)}).alias("g")).collect()
    assert sorted((r["g"]["response"] is None, r["g"]["error"] is None) for r in rows) == [(False, True), (True, True)]
    assert len(glob.glob(os.path.join(scratch_dir, "*"))) == 1


def test_no_customers_no_rows(spark):
    empty = spark.createDataFrame([], "customer_id string, negative_review_count bigint")
    assert draft_outreach(outreach_prompts(empty)).count() == 0


class KeywordModel:
    """Fake enrichment model made up for the test: answers from keywords in the prompt."""

    def __call__(self, prompts):
        out = []
        for p in prompts:
            review = p.rsplit("Review:\n", 1)[-1].lower()
            if p.startswith("Classify the sentiment"):
                out.append("Negative." if "broke" in review else "positive")
            elif p.startswith("Which one of these topics"):
                out.append("shipping" if "parcel" in review else "Product Quality")
            else:
                out.append(review.upper() + "\nsecond line")
        return out


class BrokenModel:
    """Fake model made up for the test: answers outside the label set."""

    def __call__(self, prompts):
        return ["no idea"] * len(prompts)


def test_enrichment_with_a_model_backend(spark, scratch_dir):
    from review_insights import schemas
    from review_insights.functions.generation import register_model
    from review_insights.operators.enrichment import enrich_reviews
    from review_insights.sources.tables import TableStore

    register_model("test-keywords", KeywordModel)
    register_model("test-broken", BrokenModel)
    rows = [("o1", "c", "p", "It broke.", None), ("o2", "c", "p", "The parcel was fine.", None), ("o3", "c", "p", None, None), ("o4", "c", "p", "It broke.", None)]
    reviews = spark.createDataFrame(rows, schemas.REVIEWS)
    out = {r["order_id"]: r for r in enrich_reviews(reviews, backend="test-keywords").collect()}
    assert len(out) == 4
    assert (out["o1"]["sentiment"], out["o1"]["category"], out["o1"]["review_summary"]) == ("negative", "product quality", "IT BROKE. second line")
    assert (out["o2"]["sentiment"], out["o2"]["category"]) == ("positive", "shipping")
    assert (out["o3"]["sentiment"], out["o3"]["category"], out["o3"]["review_summary"]) == (None, None, None)
    store = TableStore(spark, scratch_dir, "t_model")
    store.write("reviews_enriched", enrich_reviews(reviews, backend="test-keywords"))
    with pytest.raises(Exception):
        store.write("reviews_enriched", enrich_reviews(reviews, backend="test-broken"))
    assert store.read("reviews_enriched").count() == 4


def test_generation_from_sql(spark):
    from review_insights.functions.generation import register_generation_functions

    register_generation_functions(spark)
    row = spark.sql(
        "SELECT query_model('outreach-template', 'Write to a customer with ID X1 who has left 3 negative reviews.') AS a, "
        "query_model_or_error('missing', 'hello') AS b"
    ).first()
    assert "X1" in row["a"]
    assert row["b"]["response"] is None and "missing" in row["b"]["error"]
    with pytest.raises(Exception):
        spark.sql("SELECT query_model('missing', 'hello')").collect()
