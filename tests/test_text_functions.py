"""Rule-based sentiment, classification and summary: hand-labelled sentences, odd inputs, label
sets never seen before, and equality between the DataFrame and SQL forms."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

from review_insights import schemas
from review_insights.functions import text as tx
from review_insights.operators.enrichment import ENRICH_REVIEWS_SQL, enrich_reviews

LONG_TEXT = ("The stand wobbles a little. " * 400) + "\n" + ("Second paragraph. " * 100)

CASES = [
    ("This is not good.", "negative"),
    ("Great screen, awful battery.", "mixed"),
    ("Great Desk Lamp, no complaints at all.", "positive"),
    ("The Desk Lamp died after a week.", "negative"),
    ("Got the Desk Lamp as described.", "neutral"),
    ("Friendly agent sorted out my refund without fuss.", "positive"),
    ("Not worth the money, a rip-off.", "negative"),
    ("DELIVERY WAS FAST &amp; THE LAMP WAS PACKED WELL.<br>", "positive"),
    ("Der Monitorarm war nach drei Tagen kaputt.", "negative"),
    ("El soporte me ayudó enseguida.", "positive"),
    ("Livraison rapide, emballage soigné.", "positive"),
    ("Build quality is excellent. But the parcel arrived late and soaking wet.", "mixed"),
]


def judge(spark, texts, labels=schemas.CATEGORIES):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(
        "t",
        tx.sentiment_expr("t").alias("sentiment"),
        tx.classify_expr("t", labels).alias("category"),
        tx.summary_expr("t").alias("summary"),
    ).collect()


def test_hand_labelled_sentiments(spark):
    rows = judge(spark, [t for t, _ in CASES])
    assert [r["sentiment"] for r in rows] == [label for _, label in CASES]


def test_everyday_complaints_and_praise(spark):
    cases = {
        "negative": ["The zip jammed and the shop ignored me.", "I can’t recommend this kettle.", "It stopped working overnight.", "What a waste.", "I hate the smell."],
        "positive": ["Never had any trouble with it.", "My kids love the tent.", "No issues so far, thanks."],
        "neutral": ["I bought it on Monday.", "It has four legs."],
    }
    for label, texts in cases.items():
        assert {r["t"]: r["sentiment"] for r in judge(spark, texts)} == dict.fromkeys(texts, label)


def test_complaints_in_four_languages(spark):
    """Sentences made up for this test; what comes after a word can turn it as well as what comes before."""
    cases = {
        "negative": [
            "Doesn't work.", "Would not buy again.", "Could be better.", "I want my money back.", "It won't charge.", "Too small for my desk.", "I expected a better finish.",
            "Funktioniert nicht.", "Passt nicht.", "Gefällt mir nicht.", "Das Paket ist nie angekommen.", "Ich kann es nicht empfehlen.",
            "No funciona.", "Nunca llegó.", "No me gusta.", "Ne fonctionne pas.", "Je n'ai jamais reçu mon colis.", "Ça ne me plaît pas.", "Le produit ne marche plus.",
        ],
        "positive": ["Could not be better.", "Nothing wrong with it.", "Funktioniert einwandfrei.", "Me encanta.", "Je le recommande."],
        "mixed": ["Schnelle Lieferung, aber das Gerät ist defekt.", "Joli et solide, mais trop cher."],
        "neutral": ["Ich habe es am Montag bestellt.", "Lo compré ayer.", "Il est noir."],
    }
    for label, texts in cases.items():
        assert {r["t"]: r["sentiment"] for r in judge(spark, texts)} == dict.fromkeys(texts, label)


def test_the_whole_text_counts(spark):
    rows = judge(spark, [
        "Hello all! Long story. The kettle leaks and the staff refused a refund. Bye.",
        "The box came on Friday. The staff was rude, then the hotline hung up, and support blamed me.",
        "Noise < 30 dB was promised, <b>but</b> it is > 60 and awful.",
    ])
    assert rows[0]["summary"] == "The kettle leaks and the staff refused a refund."
    assert rows[1]["category"] == "customer service"
    assert rows[2]["summary"] == "Noise < 30 dB was promised, but it is > 60 and awful." and rows[2]["sentiment"] == "negative"


def test_null_blank_and_odd_texts(spark):
    rows = judge(spark, [None, "", "   \n\t ", "🔌📦", LONG_TEXT, "Zeile eins\nZeile zwei."])
    assert (rows[0]["sentiment"], rows[0]["category"], rows[0]["summary"]) == (None, None, None)
    for blank in rows[1:3]:
        assert (blank["sentiment"], blank["category"], blank["summary"]) == ("neutral", "product quality", "")
    assert rows[3]["summary"] == "🔌📦"
    for row in rows[1:]:
        assert row["sentiment"] in schemas.SENTIMENTS
        assert row["category"] in schemas.CATEGORIES
        assert "\n" not in row["summary"] and "\r" not in row["summary"]
    assert rows[4]["summary"] == "The stand wobbles a little."
    assert rows[5]["summary"] == "Zeile eins"


def test_topics(spark):
    texts = [
        "The courier lost my parcel for ten days.",
        "Support never answered my emails.",
        "Way overpriced for what it is.",
        "Cheap plastic, it snapped on day two.",
        "It is an ordinary lamp.",
    ]
    assert [r["category"] for r in judge(spark, texts)] == [
        "shipping",
        "customer service",
        "price",
        "product quality",
        "product quality",
    ]


def test_words_match_whole_and_line_breaks_go(spark):
    rows = judge(spark, ["A priceless gift.", "The prices rose.", "One\u0085two\u2028three"], ["gift", "price"])
    assert [r["category"] for r in rows[:2]] == ["gift", "price"]
    assert not set(rows[2]["summary"]) & set("\u0085\u2028\r\n")
    tx.register_text_functions(spark)
    labels = ["price", "arrival_time"]
    via_sql = spark.sql("SELECT classify_text('It came at that time', ARRAY('price', 'arrival_time'))").first()[0]
    assert judge(spark, ["It came at that time"], labels)[0]["category"] == via_sql == "arrival_time"


def test_unseen_labels_are_returned_as_given(spark):
    labels = ["screen", "Battery Life"]
    rows = judge(spark, ["The battery died.", "Nice screen.", "Nothing to add."], labels)
    assert [r["category"] for r in rows] == ["Battery Life", "screen", "screen"]
    custom = ["delivery", "refund", "build quality", "value for money"]
    rows = judge(spark, ["Delivery was late.", "Still waiting for the refund.", "Build feels cheap.", "Good value for the money."], custom)
    assert [r["category"] for r in rows] == custom


def test_label_order_only_changes_ties(spark):
    texts = ["The courier lost my parcel.", "Nothing to say.", "Rude support and the parcel was late."]
    a = [r["category"] for r in judge(spark, texts, ["shipping", "customer service"])]
    b = [r["category"] for r in judge(spark, texts, ["customer service", "shipping"])]
    assert a[0] == b[0] == "shipping"
    assert a[1] == "shipping" and b[1] == "customer service"
    assert set(a + b) <= {"shipping", "customer service"}


def test_bad_label_lists_are_errors(spark):
    with pytest.raises(ValueError):
        tx.classify_expr("t", [])
    with pytest.raises(ValueError):
        tx.classify_expr("t", ["a", "a"])
    tx.register_text_functions(spark)
    spark.createDataFrame([("text",)], "t string").createOrReplaceTempView("label_errors")
    for labels in ("CAST(NULL AS ARRAY<STRING>)", "CAST(ARRAY() AS ARRAY<STRING>)"):
        with pytest.raises((PySparkException, AnalysisException)):
            spark.sql(f"SELECT classify_text(t, {labels}) FROM label_errors").collect()


def test_sql_functions_equal_dataframe_functions(spark):
    texts = [t for t, _ in CASES] + [None, "", LONG_TEXT, "Mixed: great price, rude agent."]
    reviews = spark.createDataFrame(
        [(f"o{i}", "c", "p", t, None) for i, t in enumerate(texts)], schemas.REVIEWS
    )
    tx.register_text_functions(spark)
    reviews.createOrReplaceTempView("reviews_for_sql")
    via_sql = spark.sql(ENRICH_REVIEWS_SQL.format(view="reviews_for_sql"))
    via_df = enrich_reviews(reviews)
    assert via_sql.columns == via_df.columns == schemas.ENRICHED_REVIEWS.fieldNames()
    assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, via_df.collect()), key=repr)


def test_enrichment_runs_in_the_jvm(spark):
    reviews = spark.createDataFrame([("o", "c", "p", "Great lamp.", None)], schemas.REVIEWS)
    plan = enrich_reviews(reviews)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.text(max_size=200),
            st.text(alphabet=st.sampled_from(list("abc .,!?\n\r\t<>&;'\"\\$€ü😀")), max_size=300),
            st.sampled_from(["&amp;<br>", "<b>bold</b>", "but but but", "not not good", "...", "  "]),
        ),
        min_size=1,
        max_size=20,
    ),
    st.lists(st.text(min_size=1, max_size=20), min_size=1, max_size=5, unique=True),
)
def test_any_text_gets_labels_from_the_sets(spark, texts, labels):
    rows = judge(spark, texts, labels)
    for row in rows:
        assert row["sentiment"] in schemas.SENTIMENTS
        assert row["category"] in labels
        assert "\n" not in row["summary"] and "\r" not in row["summary"]


def test_prefixed_registration(spark):
    names = tx.register_text_functions(spark, prefix="shop_")
    assert names == ["shop_analyze_sentiment", "shop_classify_text", "shop_summarize_text"]
    row = spark.sql(
        "SELECT shop_analyze_sentiment('Rude agent.') AS s, shop_classify_text('Rude agent.', ARRAY('price', 'customer service')) AS c, "
        "shop_summarize_text('One. Two.') AS m"
    ).first()
    assert (row["s"], row["c"], row["m"]) == ("negative", "customer service", "One.")
