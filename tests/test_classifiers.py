"""Trained sentiment and topic models: held-out accuracy, label sets and repeatability."""

import pytest
from pyspark.sql import functions as F

from review_insights import jobs, schemas
from review_insights.operators import classifiers, sentiment_model
from review_insights.plans import refresh
from review_insights.sources.tables import TableStore

from .conftest import data_dir


@pytest.fixture(scope="module")
def labelled(spark):
    return jobs.review_labels(spark, data_dir("sf0.1"))


@pytest.fixture(scope="module")
def trained(labelled):
    return sentiment_model.train_sentiment_model(labelled)


def test_sentiment_model_beats_the_rules(spark, labelled, trained):
    assert trained.holdout_rows == labelled.where(classifiers.is_holdout()).count()
    rules, new = sentiment_model.accuracy(labelled, sentiment_model.RULES_MODEL, trained)
    assert trained.holdout_accuracy == new >= 0.9 and new > rules
    rows = trained.predict(jobs.reviews(spark, data_dir("odd")), "predicted").select("review_text", "predicted").collect()
    by_text = {}
    for text, label in rows:
        assert (label is None) == (text is None) and (text is None or label in schemas.SENTIMENTS)
        assert by_text.setdefault(text, label) == label


def test_trained_model_understands_texts_unlike_its_labels(spark, trained):
    """Sentences made up for this test, none of them like the labelled ones."""
    cases = {
        "negative": ["The handle came off and nobody replied.", "Der Stoff stinkt.", "Passt nicht.", "No lo recomiendo.", "Nunca llegó.", "Ça ne me plaît pas.", "Ne fonctionne pas."],
        "positive": ["Best purchase this year.", "Ohne Fehler, sehr zufrieden.", "Me encanta.", "Je le recommande."],
    }
    trained.register(spark, "published_sentiment")
    for label, texts in cases.items():
        spark.createDataFrame([(t,) for t in texts], "t string").createOrReplaceTempView("unlike_texts")
        assert {r[0]: r[1] for r in spark.sql("SELECT t, published_sentiment(t) FROM unlike_texts").collect()} == dict.fromkeys(texts, label)


def test_model_is_published_only_if_better(spark, scratch_dir, labelled, trained):
    store = TableStore(spark, scratch_dir, "t_switch")
    folder = data_dir("sf0.001")
    feeds = jobs.orders(spark, folder), jobs.reviews(spark, folder)
    refresh.full_refresh(store, *feeds, stop_after="customer_analytics")
    before = store.current_path(refresh.ENRICHED), store.current_path(refresh.GOLD)
    assert refresh.switch_sentiment_model(store, labelled, sentiment_model.SentimentModel("'neutral'"))[2] is False
    failing = sentiment_model.SentimentModel(f"IF(text LIKE '%a%', raise_error('no model'), {trained.expression})")
    with pytest.raises(Exception):
        refresh.switch_sentiment_model(store, labelled, failing)
    assert (store.current_path(refresh.ENRICHED), store.current_path(refresh.GOLD)) == before
    assert refresh.switch_sentiment_model(store, labelled, trained)[2] is True
    judged = trained.predict(store.read(refresh.BRONZE_REVIEWS), "s").where("s = 'negative' AND customer_id IS NOT NULL").count()
    complaints = store.read(refresh.ENRICHED).where("sentiment = 'negative' AND customer_id IS NOT NULL").count()
    refresh.run_stage(store, "enrich_reviews")
    assert judged == complaints == store.read(refresh.ENRICHED).where("sentiment = 'negative' AND customer_id IS NOT NULL").count()


def test_category_model_holdout_accuracy(spark, labelled):
    trained = classifiers.train_category_classifier(labelled)
    assert trained.holdout_rows == labelled.where(classifiers.is_holdout() & F.col("category").isNotNull()).count()
    assert trained.holdout_accuracy >= 0.75
    out = trained.predict(jobs.reviews(spark, data_dir("odd")), "predicted_category")
    assert out.where(F.col("review_text").isNotNull() & ~F.col("predicted_category").isin(*schemas.CATEGORIES)).count() == 0


def test_held_out_rows_never_reach_training(spark):
    """Other labels on the held-out rows change the accuracy, but not the model."""
    rows = [(i, f"word{i % 7} and word{i % 3}", ("positive", "negative")[i % 3 == 0]) for i in range(60)]
    schema = "label_id long, review_text string, sentiment string"
    first = sentiment_model.train_sentiment_model(spark.createDataFrame(rows, schema))
    turned = [(i, t + " turned" if i % 5 == 0 else t, "neutral" if i % 5 == 0 else s) for i, t, s in rows]
    second = sentiment_model.train_sentiment_model(spark.createDataFrame(turned, schema))
    assert first.expression == second.expression and first.holdout_accuracy > second.holdout_accuracy == 0
