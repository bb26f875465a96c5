"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from review_insights.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    length = sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in counts:
            m = 100 - 75 + (75 * n * len(counts)) // length
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block_characters", [lexical_search.BLOCK_CHARACTERS, 300])
def test_search_equals_scoring_everything(spark, block_characters):
    rng = random.Random(6)
    words = ["the", "The", "of", "É", "é", "x1", "😀", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "-", "\x00", "\n"]).join(rng.choices(words, [20, 20, 10, *[1] * 64], k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 30, 200]))) for i in range(300)]
    docs += [(400 + i, "the w1 of w2") for i in range(120)] + [(500, None), (501, ""), (502, "!?"), (None, "the w1 of w2"), (7, "w3 w3"), (7, "w3 w3"), (503, "w5 " * 20_000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(30, "w1 w1 W2"), (31, None), (32, "?"), (33, "unheard"), (34, "the"), (None, "w4")]
    got = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, m int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, block int"),
        block_characters=block_characters,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items)


def test_large_strata_are_split(spark, monkeypatch):
    docs = [(i, "a b c" if i % 3 else "a b d") for i in range(40)]
    batch = spark.createDataFrame(docs, "doc_id long, text string").toArrow().to_batches()
    queries = lexical_search.Queries.of([1], ["a d"])
    monkeypatch.setattr(lexical_search, "STRATUM_ROWS", 16)
    counted = [b.append_column("m", b.column("n")) for b in lexical_search._count(iter(batch), queries.vocabulary)]
    rows = list(lexical_search._group(iter([b.slice(i, 7) for b in counted for i in range(0, len(b), 7)])))
    assert sorted(i for r in rows for i in r.column("doc_id")[0].as_py()) == list(range(40))
    assert max(len(r.column("doc_id")[0]) for r in rows) <= 16


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
