"""The filter audit against a plain recount of every order."""

import itertools
import random
import re

from review_insights.llm import filter_audit

ORDERS = ["".join(o) for o in itertools.permutations("ABCDE")]


def expected(docs, labels):
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }
        good = any(i == doc_id is not None and q == 1 for i, q, _ in labels)
        toxic = any(i == doc_id is not None and t == 1 for i, _, t in labels)
        failed.append((source or "", {f for f in fails if fails[f]}, good, toxic))
    rows = {}
    for part in {p for p, *_ in failed}:
        mine = [f for f in failed if f[0] == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in ORDERS:
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                removed_in_all[letter] += len(gone)
                fails = [f for f in mine if letter in f[1]]
                alone = sum(f[1] == {letter} for f in mine)
                rows[part, order, step] = [len(left), len(gone), len(fails) - len(gone), alone, sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for order in ORDERS:
            for step, letter in enumerate(order, 1):
                rows[part, order, step].append(removed_in_all[letter])
    return rows


def test_audit_equals_a_recount(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "GAMMA", "d#", "é", "😀", "x|y", *(f"w{i}" for i in range(80))]
    texts = [" \t".join(rng.choices(words, k=rng.choice([0, 3, 49, 50, 51, 90]))) for _ in range(40)] + [None, "", " \n", "A\x0b\x0cb"]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(150)]
    # Ids that are missing or shared, and one text that holds a third of the rows.
    docs += [(None, texts[0], "web"), (7, texts[1], "books"), (7, texts[1], "books"), *((1000 + i, texts[2], "web") for i in range(80))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 170, 2)] + [(4, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, failed int, digest long")
    judged = filter_audit.failed_filters(table)
    got = filter_audit.audit_orders(judged, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected(docs, labels)
    assert len(got) == 3 * 600


def test_audit_of_nothing(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_filters(table), labels).collect() == []
