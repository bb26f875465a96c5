"""Supervised topic classifiers trained on hand-labelled review texts with Spark ML.

The texts are cleaned with the same markup rules as the rule-based functions, tokenized, extended
with word pairs, hashed into a fixed-width feature vector, weighted by inverse document frequency
and fed to a multinomial logistic regression. Training is distributed (the optimizer aggregates
gradients across partitions); the fitted model is a fixed-size coefficient matrix, so scoring the
reviews is a map-only pass with no shuffle, whatever the number of reviews.

Rows whose ``label_id`` is divisible by 5 are held out: they never reach training and serve to
measure accuracy. Texts labelled twice are kept with both labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.functions.text import _strip_markup

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 16


@dataclass
class TrainedClassifier:
    """A fitted text model with its label set and held-out accuracy."""

    model: PipelineModel
    classes: tuple[str, ...]
    holdout_rows: int
    holdout_accuracy: float | None

    def predict(self, df: DataFrame, output: str, text_column: str = "review_text") -> DataFrame:
        """Add ``output``: the predicted class, null where the text is null."""
        return predict(self, df, output, text_column)


def is_holdout(label_id: str = "label_id") -> Column:
    """Rows kept out of training to measure accuracy."""
    return F.pmod(F.col(label_id), F.lit(HOLDOUT_MODULUS)) == 0


def _pipeline(label: str, text_column: str) -> Pipeline:
    text = f"coalesce(`{text_column}`, '')"
    clean = SQLTransformer(statement=f"SELECT *, lower({_strip_markup(text)}) AS _clean FROM __THIS__")
    words = RegexTokenizer(inputCol="_clean", outputCol="_words", pattern=r"[\p{L}\p{N}']+", gaps=False, toLowercase=False)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    terms = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="error")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        family="multinomial",
        maxIter=30,
        regParam=0.01,
        elasticNetParam=0.0,
    )
    return Pipeline(stages=[clean, words, pairs, terms, tf, idf, indexer, lr])


def predict(trained: TrainedClassifier, df: DataFrame, output: str, text_column: str = "review_text") -> DataFrame:
    """Score ``df`` row by row; the original columns are kept and ``output`` is appended."""
    classes = F.array(*[F.lit(c) for c in trained.classes])
    predicted = F.when(F.col(text_column).isNotNull(), F.element_at(classes, F.col("_prediction").cast("int") + 1))
    return trained.model.transform(df).select(*[F.col(c) for c in df.columns], predicted.alias(output))


def train_text_classifier(
    labelled: DataFrame,
    label: str,
    classes: Sequence[str],
    text_column: str = "review_text",
) -> TrainedClassifier:
    """Fit on the non-held-out rows with a label in ``classes``; measure on the held-out ones."""
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(label).isin(*classes))
    training = usable.where(~is_holdout())
    holdout = usable.where(is_holdout())
    model = _pipeline(label, text_column).fit(training)
    trained = TrainedClassifier(model, tuple(model.stages[-2].labels), 0, None)
    scored = predict(trained, holdout, "_predicted", text_column)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_predicted") == F.col(label)).alias("right"),
    ).first()
    trained.holdout_rows = int(row["n"])
    trained.holdout_accuracy = (row["right"] / row["n"]) if row["n"] else None
    return trained


def train_category_classifier(labels: DataFrame) -> TrainedClassifier:
    """Topic model over the four review categories; rows without a hand category are skipped."""
    return train_text_classifier(labels.where(F.col("category").isNotNull()), "category", schemas.CATEGORIES)
