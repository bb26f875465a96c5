"""Outreach to unhappy customers: the generation prompt and the drafted email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions.generation import generate

# The outreach prompt, around the customer id and the negative-review count.
PROMPT_OPENING = "Write a short, empathetic customer service outreach email to a customer with ID "
PROMPT_MIDDLE = " who has left "
PROMPT_CLOSING = " negative reviews. Keep it under 100 words."

DEFAULT_MODEL = "outreach-template"

#: Tasks that ask the model at the same time when a whole audience is drafted.
PARALLEL_REQUESTS = 32


def outreach_prompts(customers: DataFrame) -> DataFrame:
    """One prompt per customer row. The id is inserted exactly as stored, with nothing escaped;
    no review text or other column enters the prompt."""
    prompt = F.concat(
        F.lit(PROMPT_OPENING),
        F.col("customer_id"),
        F.lit(PROMPT_MIDDLE),
        F.col("negative_review_count").cast("string"),
        F.lit(PROMPT_CLOSING),
    )
    return customers.select("customer_id", "negative_review_count", prompt.alias("prompt"))


def spread_requests(prompts: DataFrame, parallel: int = PARALLEL_REQUESTS) -> DataFrame:
    """Deal the prompts out to ``parallel`` tasks by customer, in no particular order.

    A ranked audience is small in bytes, so Spark would merge it into one task, which would then make
    all requests in turn.
    """
    return prompts.repartition(parallel, "customer_id")


def draft_outreach(prompts: DataFrame, model: str = DEFAULT_MODEL, batch_size: int = 1) -> DataFrame:
    """Ask ``model`` for one email per prompt row.

    ``draft_email`` holds the answer, or ``error`` says why generation failed for that customer;
    one failure never stops the others. The generation column is projected once and its fields
    read afterwards, so each customer costs exactly one request.
    """
    generated = prompts.select("customer_id", "negative_review_count", generate("prompt", model, batch_size).alias("_g"))
    return generated.select(
        "customer_id",
        "negative_review_count",
        F.col("_g.response").alias("draft_email"),
        F.col("_g.error").alias("error"),
    )
