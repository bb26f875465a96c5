"""A sentiment model that is one SQL expression, and training one.

The model is a multinomial logistic regression over a text's words, its word pairs and what the clause rules of
:mod:`review_insights.functions.text` make of it. Words seen in training correct the rules; on words never seen
the rules decide. Terms are hashed, so the model has a fixed size.

Trained or not, a model is a SQL expression over ``text`` that gives one of the four sentiments. It can be
stored as text, and the same expression serves stored tables, streams and SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.functions.text import TOKEN_OR_BREAK_RE, TOKEN_RE, _leaning_sql, _ref, _strip_markup, sentiment_sql
from review_insights.operators.classifiers import is_holdout

BUCKETS = 1 << 13
# The rules' label counts as so many terms, so that few labels teach the model to follow the rules first.
RULE_TERMS = 6


def _terms_sql(text: str) -> str:
    """SQL: the hashed terms of ``text``: words, word pairs, and how many clauses lean each way by the rules."""
    clean = f"lower({_strip_markup(text)})"
    ways = _leaning_sql(
        f"regexp_extract_all({clean}, '{TOKEN_OR_BREAK_RE}', 0)",
        "concat('<', least(acc.p + IF(acc.cur > 0, 1, 0), 2), least(acc.n + IF(acc.cur < 0, 1, 0), 2), '>')",
    )
    pairs = "transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w))"
    # The rules' label follows from whether any clause leans each way.
    ruled = f"transform(array({ways}), w -> array_append(transform(sequence(1, {RULE_TERMS}), i -> concat(translate(w, '2', '1'), i)), w))[0]"
    terms = f"concat(words, IF(size(words) > 1, {pairs}, array()), {ruled})"
    hashed = f"array_distinct(transform({terms}, t -> CAST(pmod(xxhash64(t), {BUCKETS}) AS INT)))"
    return f"transform(array(regexp_extract_all({clean}, '{TOKEN_RE}', 0)), words -> {hashed})[0]"


@dataclass(frozen=True)
class SentimentModel:
    """A model by its expression over ``text``, with its accuracy on held-out labels if it was trained."""

    expression: str
    holdout_rows: int = 0
    holdout_accuracy: float | None = None

    def column(self, text_column: str) -> Column:
        """The sentiment of a text column; null for null."""
        return F.expr(f"IF({_ref(text_column)} IS NULL, NULL, transform(array({_ref(text_column)}), text -> {self.expression})[0])")

    def predict(self, df: DataFrame, output: str, text_column: str = "review_text") -> DataFrame:
        """``df`` with the sentiment as the column ``output``."""
        return df.withColumn(output, self.column(text_column))

    def register(self, spark: SparkSession, name: str = "analyze_sentiment") -> None:
        """Let SQL statements of this session call the model by ``name``."""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING RETURN IF(text IS NULL, NULL, {self.expression})")


RULES_MODEL = SentimentModel(sentiment_sql("text"))


def accuracy(labels: DataFrame, *models: SentimentModel) -> list[float | None]:
    """The share of held-out rows whose hand-given sentiment each model gives; None without such rows."""
    held = labels.where(is_holdout() & F.col("sentiment").isNotNull())
    right = [F.avg((F.coalesce(m.column("review_text"), F.lit("")) == F.col("sentiment")).cast("int")) for m in models]
    return list(held.agg(*[r.alias(str(i)) for i, r in enumerate(right)]).first())


def train_sentiment_model(labels: DataFrame) -> SentimentModel:
    """Fit on ``label_id, review_text, sentiment`` without the held-out rows, and measure on these.

    Rows without a text or with another sentiment are passed over. Without two sentiments to tell apart the
    rules remain the model.
    """
    usable = labels.where(~is_holdout() & F.col("review_text").isNotNull() & F.col("sentiment").isin(*schemas.SENTIMENTS))
    rows = usable.select(
        F.transform(F.expr(_terms_sql("review_text")), lambda t: t.cast("string")).alias("terms"),
        F.array_position(F.lit(list(schemas.SENTIMENTS)), F.col("sentiment")).cast("double").alias("label") - 1,
    ).toDF("terms", "label").coalesce(labels.sparkSession.sparkContext.defaultParallelism).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return SentimentModel(RULES_MODEL.expression, *_measured(labels, RULES_MODEL))
        vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(BUCKETS)], "terms", "features").transform(rows)
        fitted = LogisticRegression(family="multinomial", maxIter=30, regParam=0.002, standardization=False).fit(vectors)
    finally:
        rows.unpersist()
    scores = []
    for k, (weights, bias) in enumerate(zip(fitted.coefficientMatrix.toArray(), fitted.interceptVector)):
        # A literal that Spark parses once per query.
        table = f"CAST(split('{','.join(f'{w:.3g}' for w in weights)}', ',') AS ARRAY<DOUBLE>)"
        score = f"aggregate(terms, CAST({bias:.6g} AS DOUBLE), (score, t) -> score + get({table}, t))"
        scores.append(f"named_struct('score', {score}, 'rank', {-k}, 'label', '{schemas.SENTIMENTS[k]}')")
    model = SentimentModel(f"transform(array({_terms_sql('text')}), terms -> array_max(array({', '.join(scores)})).label)[0]")
    return SentimentModel(model.expression, *_measured(labels, model))


def _measured(labels: DataFrame, model: SentimentModel) -> tuple[int, float | None]:
    return labels.where(is_holdout() & F.col("sentiment").isNotNull()).count(), accuracy(labels, model)[0]
