"""Packing in tiers: every token comes back once, and no sequence has padding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from review_insights.llm import tiered_packing


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_windows_are_full_and_hold_every_token_once():
    rng = random.Random(8)
    for tiers in ((4096, 2048, 1024, 512), (64, 16), (8,)):
        lengths = [rng.choice([1, 2, 7, 64, 65, rng.randint(1, 9000)]) for _ in range(300)]
        sequences = list(tiered_packing.fill_windows(lengths, tiers))
        tokens = [(d, start + i) for s in sequences for d, start, n in s for i in range(n)]
        assert len(set(tokens)) == len(tokens) == sum(lengths)
        sizes = [sum(n for *_, n in s) for s in sequences]
        assert all(n & (n - 1) == 0 and n <= tiers[0] for n in sizes)
        assert sum(n not in tiers for n in sizes) <= tiers[0].bit_length()


def test_documents_that_fit_stay_whole():
    # 40 + 24 and 30 + 34 fill two windows; the two short ones fill a window of the next tier.
    sequences = list(tiered_packing.fill_windows([40, 30, 34, 24, 20, 12], (64, 32)))
    assert sorted(sorted(d for d, *_ in s) for s in sequences) == [[0, 3], [1, 2], [4, 5]]


def test_steps_cost_alike():
    rng = random.Random(2)
    sequences = [[(0, 0, 64)] if rng.random() < 0.3 else [(0, 0, 8)] * 8 for _ in range(64)]
    steps = tiered_packing._steps(sequences, 8 * 64)
    cost = np.bincount(steps, [sum(n * n for *_, n in s) for s in sequences])
    assert np.bincount(steps).tolist() == [8] * 8
    assert cost.max() - cost.min() <= 64 * 64


def test_sequences_give_the_ids_back(spark, tokenizer):
    rng = random.Random(1)
    word = lambda: rng.choice(["kalo", "miren", "tuvas", "é", "😀", "x#y"])
    texts = [None, "", " \n\t", "one", "x" * 50_000] + [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, "an extra column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], (None, "nameless", "")], "doc_id long, text string, ids string").repartition(3)
    got = tiered_packing.pack_in_tiers(docs, tokenizer, tiers=(128, 64, 32), bundle_tokens=2000).collect()
    library = Tokenizer.from_file(tokenizer)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in [*enumerate(texts), (None, "nameless")]}
    found, sequences = {i: [] for i in want}, {}
    for r in sorted(got, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == want[r["doc_id"]][r["start"] : r["start"] + r["length"]] and r["doc_tokens"] == len(want[r["doc_id"]])
        found[r["doc_id"]] += ids
        sequences.setdefault((r["sequence_id"], r["window"], r["step"]), []).append((r["offset"], r["length"]))
    assert all(sorted(found[i]) == sorted(want[i] * (1 + (i == 9))) for i in want)
    assert len({s for s, *_ in sequences}) == len(sequences)
    for (_, window, _), parts in sequences.items():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] == window


def test_packing_nothing(spark, tokenizer):
    assert tiered_packing.pack_in_tiers(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_odd_context_sizes_are_refused(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for tiers in ((100,), (512, 1024)):
        with pytest.raises(ValueError):
            tiered_packing.pack_in_tiers(docs, tokenizer, tiers=tiers)
