"""Log-probabilities of texts under a log-bilinear language model.

The model predicts units: the most frequent words, one class of words for each hash of their last
letters, and the end of a text. A word that is not a unit itself has the probability of its class
times its smoothed share of the class, so every word of any text has a normalised probability. The
number of words that are units grows with the corpus, a little slower than the root of its tokens:
the normalising sums over all pairs of units then never outgrow the corpus.

Context and target vectors are trained with noise-contrastive estimation. As the context is the
unit before, the corpus enters training as sparse counts of unit pairs, gathered from all training
texts and stored in lots, which are dealt to tasks by file: only vectors are shuffled in training. In
each round, several tasks start from the same vectors, go once through their share of the pairs in
batches, each against noise drawn for it, and the vectors they arrive at are averaged.
Training ends when a slice of the training texts, kept out of the pairs, is no longer predicted
noticeably better. It starts from word frequencies, so that it can't end below them on that slice.

Word counts are looked up in a table of the most frequent words that each task holds; the others
are joined with the full counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace

#: Units 0 .. CLASSES-1 are classes, then the end of a text, then words.
CLASSES = 256
END_UNIT, END_TOKEN = CLASSES, np.uint64(1)
#: Words whose counts every task holds (24 bytes each), if no more are units; the others' counts are joined.
FREQUENT_WORDS = 1 << 18
#: Pairs that a task gathers before it counts them and passes them on, and distinct pairs of one training step.
GATHERED_PAIRS, STEP_PAIRS = 1 << 21, 10_000
#: Parts in which a task meets the pairs of one context. The fewer, the fewer contexts a step has to hold against noise.
CONTEXT_PARTS = 8
#: Tokens of the corpus for each lot of pairs.
LOT_TOKENS = 1 << 19
_PAIRS = "lot long, held boolean, pairs binary, n binary"
#: Noise units drawn for a step, and how many times more likely noise is than data.
DRAWN, NOISE = 512, 20
#: Tokens scored at a time.
SCORED = 1 << 16
#: One text in so many is kept out of training and decides when it ends.
HELD_SLICE = 16


def word_units(tokens: int) -> int:
    """How many words are units of their own in a corpus of so many tokens."""
    return int(16 * tokens**0.4)


@dataclass
class Tokens:
    """The tokens of a block, an end after each text's words: owner, hash and class."""

    text: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray


def tokens(block: ts.Block) -> Tokens:
    words = block.words(lower=True)
    tail = np.zeros(len(words.ends), np.uint64)
    lower = ts.LOWER[block.data].astype(np.uint64)
    for i in (1, 2, 3):
        inside = words.ends - i >= words.starts
        tail = tail * ts.U64(257) + np.where(inside, lower[np.maximum(words.ends - i, 0)] + ts.U64(1), ts.U64(0))
    ends = np.cumsum(np.bincount(words.text, minlength=len(block)))
    return Tokens(
        np.insert(words.text, ends, np.arange(len(block))), np.insert(words.hashes, ends, END_TOKEN),
        np.insert((ts.mix(tail) % ts.U64(CLASSES)).astype(np.int64), ends, END_UNIT),
    )


@dataclass
class Vocabulary:
    """Sorted hashes of the frequent words with their counts, and the unit of those that are one (else -1)."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 if it is not among the frequent words) and unit."""
        at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == found.hashes
        units = np.where(known, self.units[at], -1)
        return np.where(known, self.counts[at], -1), np.where(units < 0, found.classes, units)


def _previous(found: Tokens, units: np.ndarray) -> np.ndarray:
    """The unit before each token; texts begin after an end."""
    before = np.full(len(units), END_UNIT)
    before[1:] = units[:-1]
    return before


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            found = tokens(block)
            hashes, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(found.classes[first]), pa.array(counts)], names=["token", "class", "n"])


def _to_bytes(values: np.ndarray) -> bytes:
    """Numbers from 0 as the count of bytes that the largest needs, all lowest bytes, all second ones and so on: this compresses well."""
    used = -(-int(values.max(initial=1)).bit_length() // 8)
    return bytes([used]) + values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:used].tobytes()


def _from_bytes(stored: pa.BinaryScalar) -> np.ndarray:
    stored = np.frombuffer(stored.as_buffer(), np.uint8)
    rows = stored[1:].reshape(int(stored[0]), -1)
    octets = np.zeros((rows.shape[1], 8), np.uint8)
    octets[:, : len(rows)] = rows.T
    return octets.view("<i8").reshape(-1)


def _pair_row(lot: int, held: bool, pairs: np.ndarray, n: np.ndarray) -> tuple:
    return lot, held, _to_bytes(np.diff(pairs, prepend=0)), _to_bytes(n)


def _pairs_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted pairs of each row and their counts."""
    for pairs, n in zip(batch.column("pairs"), batch.column("n")):
        yield np.cumsum(_from_bytes(pairs)), _from_bytes(n)


def _pair_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"lot": pa.int64(), "held": pa.bool_(), "pairs": pa.binary(), "n": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))


def _context_parts(pairs: np.ndarray, size: int, corpus: int) -> np.ndarray:
    """A number for the part of a context's pairs that each pair belongs to; there are more parts if more tasks share them."""
    parts = CONTEXT_PARTS * int(np.ceil(np.sqrt(corpus / (8 * LOT_TOKENS))) or 1)
    return (pairs // size).astype(np.uint64) * ts.U64(parts) + ts.mix(pairs.astype(np.uint64)) % ts.U64(parts)


def _deal(pairs: np.ndarray, held: np.ndarray, n: np.ndarray, size: int, corpus: int) -> pa.RecordBatch:
    """Sorted pairs, ``context * size + target``, by lot. Lots get whole parts of a context's pairs, whichever task found them."""
    lots = -(-corpus // LOT_TOKENS) or 1
    lot = ts.mix(_context_parts(pairs, size, corpus)) % ts.U64(lots)
    key = (lot * ts.U64(2) + held.astype(np.uint64)).astype(np.min_scalar_type(2 * lots))
    order = np.argsort(key, kind="stable")
    key = key[order].astype(np.int64)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    shares = zip(key[first].tolist(), np.split(pairs[order], first[1:]), np.split(n[order], first[1:]))
    return _pair_rows([_pair_row(k >> 1, bool(k & 1), *share) for k, *share in shares])


def _count_pairs(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, size: int, corpus: int) -> Iterator[pa.RecordBatch]:
    """Counts of unit pairs by lot, apart for texts that are held out of training."""
    gathered: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *gathered]), return_counts=True)
        gathered.clear()
        return _deal(pairs >> 1, pairs & 1, counts, size, corpus)

    for batch in batches:
        held = np.asarray(batch.column("held")).astype(np.int64)
        for block in ts.blocks(batch.column("text")):
            found = tokens(block)
            _, units = vocabulary.look_up(found)
            gathered.append((_previous(found, units) * size + units) * 2 + held[block.rows][found.text])
            if sum(map(len, gathered)) > GATHERED_PAIRS:
                yield counted()
    yield counted()


def _deal_rows(batches: Iterator[pa.RecordBatch], size: int, corpus: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("pair")
        yield _deal(*(np.asarray(batch.column(c)) for c in ("pair", "held", "n")), size, corpus)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each lot, from its rows one after another; equal pairs are added up."""
    key, gathered = None, []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        pairs, n = map(np.concatenate, zip(*gathered))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(n[order], first)

    for batch in batches:
        for lot, held, found in zip(batch.column("lot").to_pylist(), batch.column("held").to_pylist(), _pairs_of(batch)):
            if key != (lot, held):
                if gathered:
                    yield _pair_rows([_pair_row(*key, *merged())])
                key, gathered = (lot, held), []
            gathered.append(found)
            if sum(len(pairs) for pairs, _ in gathered) > GATHERED_PAIRS:
                gathered = [merged()]
    if gathered:
        yield _pair_rows([_pair_row(*key, *merged())])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [(len(n), int(n.sum())) for _, n in _pairs_of(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("held"), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))], names=["held", "pairs", "n"])


@dataclass
class Vectors:
    """Each unit's vector as a context, and as a target with its bias in the last column."""

    context: np.ndarray
    target: np.ndarray

    @classmethod
    def start(cls, unigram: np.ndarray, dimensions: int) -> Vectors:
        """Almost the word frequencies: the vectors are small, and the biases do the work."""
        rng = np.random.default_rng(11)
        draw = lambda: rng.normal(0, 0.1, (len(unigram), dimensions)).astype(np.float32)
        return cls(draw(), np.column_stack([draw(), np.log(unigram)]).astype(np.float32))

    def scores(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Of each context with the target beside it, before normalising."""
        return np.einsum("ij,ij->i", self.context[contexts], self.target[targets, :-1]) + self.target[targets, -1]

    def normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Logarithms of the sums over all targets after each context."""
        found = np.zeros(len(contexts), np.float32)
        rows = max(1, (1 << 23) // len(self.target))
        for i in range(0, len(contexts), rows):
            scores = self.context[contexts[i : i + rows]] @ self.target[:, :-1].T + self.target[:, -1]
            most = scores.max(1, keepdims=True)
            found[i : i + rows] = most[:, 0] + np.log(np.exp(scores - most).sum(1))
        return found


def _climb(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray, step: float) -> None:
    """Move ``weights[rows]`` along the gradient, each weight the less the more it has moved before."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    gradient, rows = np.add.reduceat(gradient[order], first), rows[first]
    squares[rows] += gradient**2
    weights[rows] += step * gradient / np.sqrt(squares[rows])


def _train(batches: Iterator[pa.RecordBatch], weights: Broadcast, unigram: np.ndarray, corpus: int, seed: int, step: float = 0.1) -> Iterator[pa.RecordBatch]:
    """One pass of noise-contrastive estimation over a task's pairs; yields the units it moved."""
    size, cumulative, log_noise = len(unigram), np.cumsum(unigram), np.log(NOISE * unigram).astype(np.float32)
    vectors, squares = weights.value
    context, target = vectors.context.copy(), np.array(vectors.target)
    vectors, squares = Vectors(context, target), Vectors(squares.context.copy(), squares.target.copy())
    moved = np.zeros(size, np.int64)
    rng = None
    likely = lambda margin: 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    with_bias = lambda x: np.column_stack([x, np.ones(len(x), np.float32)])
    for all_pairs, all_n in chain.from_iterable(map(_pairs_of, batches)):
        rng = rng or np.random.default_rng([seed, all_pairs[0]])
        # The parts of a lot in another order each time, the pairs of each together.
        order = np.argsort(ts.mix(_context_parts(all_pairs, size, corpus) ^ ts.U64((seed + 1) << 48)), kind="stable")
        for start in range(0, len(order), STEP_PAIRS):
            part = order[start : start + STEP_PAIRS]
            before, after = np.divmod(all_pairs[part], size)
            n = all_n[part].astype(np.float32)
            missed = (n * (1 - likely(vectors.scores(before, after) - log_noise[after])))[:, None]
            first = np.flatnonzero(np.diff(before, prepend=-1))
            contexts, at = before[first], np.repeat(np.arange(len(first)), np.diff(first, append=len(before)))
            # One draw from each of many equal shares of the distribution: frequent units always get their part.
            drawn = np.searchsorted(cumulative, (np.arange(DRAWN) + rng.random(DRAWN)) / DRAWN)
            noise, times = np.unique(np.minimum(drawn, size - 1), return_counts=True)
            x, y = context[contexts], target[noise]
            weight = (NOISE / DRAWN * np.bincount(at, n)).astype(np.float32)[:, None] * times.astype(np.float32)
            fooled = -weight * likely(x @ y[:, :-1].T + y[:, -1] - log_noise[noise])
            to_context = np.add.reduceat(missed * target[after, :-1], first) + fooled @ y[:, :-1]
            to_target = np.concatenate([missed * with_bias(context[before]), fooled.T @ with_bias(x)])
            _climb(context, squares.context, contexts, to_context, step)
            _climb(target, squares.target, np.concatenate([after, noise]), to_target, step)
            moved += np.bincount(np.concatenate([before, after, noise]), minlength=size)
    units = np.flatnonzero(moved)
    values = np.concatenate([context[units], target[units], squares.context[units], squares.target[units]], 1)
    yield _weight_rows(units, moved[units], values)


def _weight_rows(units: np.ndarray, moved: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """Each unit's weights as the bytes of 32-bit numbers."""
    weights = pa.array([w.tobytes() for w in weights.astype(np.float32)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(units), pa.array(moved), weights], names=["unit", "moved", "weights"])


def _weights(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width)


def _average(batches: Iterator[pa.RecordBatch], size: int, width: int) -> Iterator[pa.RecordBatch]:
    """The mean of each unit's weights over the tasks, by how often each task moved it."""
    total, moved = np.zeros((size, width), np.float32), np.zeros(size, np.int64)
    for batch in batches:
        units, times = np.asarray(batch.column("unit")), np.asarray(batch.column("moved"))
        np.add.at(total, units, _weights(batch.column("weights"), width) * times[:, None].astype(np.float32))
        np.add.at(moved, units, times)
    units = np.flatnonzero(moved)
    yield _weight_rows(units, moved[units], total[units] / moved[units, None])


def _normalise(batches: Iterator[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    vectors, _ = weights.value
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(vectors.normalisers(np.asarray(batch.column("id"))))], names=["unit", "log_sum"])


def _likelihood(batches: Iterator[pa.RecordBatch], weights: Broadcast, log_sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    vectors, _ = weights.value
    for batch in batches:
        for pairs, n in _pairs_of(batch):
            before, after = np.divmod(pairs, len(log_sums))
            total = n @ (vectors.scores(before, after) - log_sums[before]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])


def fit_vectors(pairs: DataFrame, unigram: np.ndarray, **settings: float) -> tuple[Vectors, np.ndarray]:
    """``fit_lots`` for a table ``pair, held, n`` with a row for each pair, ``context * len(unigram) + target``; rows may repeat."""
    corpus = pairs.agg(F.sum("n")).first()[0] or 0
    return fit_lots(pairs.mapInArrow(partial(_deal_rows, size=len(unigram), corpus=corpus), _PAIRS), unigram, **settings)


def fit_lots(found: DataFrame, unigram: np.ndarray, dimensions: int = 32, rounds: int = 8, least_gain: float = 0.002) -> tuple[Vectors, np.ndarray]:
    """Vectors trained on pairs dealt to lots, and the logarithm of each context's normalising sum.

    ``unigram`` holds the units' probabilities. Both the tasks of a round and the pairs of each task
    grow with the root of all pairs. The pairs of a corpus of any size are gone through up to ``rounds`` times.
    Training ends earlier after a round that gains less than ``least_gain`` in the mean natural log-probability
    of the held-out pairs. Without any of these, the word frequencies are the model.
    """
    spark, size = found.sparkSession, len(unigram)
    ordered = found.repartition("lot").sortWithinPartitions("lot", "held")
    pairs = Workspace(spark, "unit-pairs").store(ordered.mapInArrow(_merge, _PAIRS))
    seen, held = pairs.where("NOT held"), pairs.where("held")
    sizes = pairs.mapInArrow(_sizes, "held boolean, pairs long, n long").groupBy("held").agg(F.sum("pairs").alias("pairs"), F.sum("n").alias("n"))
    sizes = {r["held"]: r for r in sizes.collect()}
    corpus, held_tokens = sum(r["n"] for r in sizes.values()), sizes[True]["n"] if True in sizes else 0
    tasks = int(np.ceil(np.sqrt(sizes[False]["pairs"] / (1 << 19)))) if False in sizes else 1

    def judge(weights: Broadcast) -> tuple[float, np.ndarray]:
        sums = spark.range(size).mapInArrow(partial(_normalise, weights=weights), "unit long, log_sum float").toArrow()
        log_sums = np.zeros(size, np.float32)
        log_sums[np.asarray(sums.column("unit"))] = np.asarray(sums.column("log_sum"))
        total = held.mapInArrow(partial(_likelihood, weights=weights, log_sums=log_sums), "total double").agg(F.sum("total")).first()[0]
        return total / held_tokens if held_tokens else 0.0, log_sums

    vectors = Vectors.start(unigram, dimensions)
    squares = Vectors(np.full_like(vectors.context, 0.01), np.full_like(vectors.target, 0.01))
    shared = spark.sparkContext.broadcast((vectors, squares))
    best, log_sums = judge(shared)
    chosen = vectors, log_sums
    for seed in range(rounds if held_tokens else 0):
        learn = partial(_train, weights=shared, unigram=unigram, corpus=corpus, seed=seed)
        columns, width = "unit long, moved long, weights binary", 4 * dimensions + 2
        learned = seen.coalesce(tasks).mapInArrow(learn, columns).repartition(tasks, "unit")
        averaged = learned.mapInArrow(partial(_average, size=size, width=width), columns).toArrow()
        units, weights = np.asarray(averaged.column("unit")), _weights(averaged.column("weights"), width)
        parts = [vectors.context.copy(), vectors.target.copy(), squares.context.copy(), squares.target.copy()]
        for part, new in zip(parts, np.split(weights, np.cumsum([p.shape[1] for p in parts])[:-1], 1)):
            part[units] = new
        vectors, squares = Vectors(*parts[:2]), Vectors(*parts[2:])
        shared.destroy()  # or the driver would hold the vectors of every round
        shared = spark.sparkContext.broadcast((vectors, squares))
        likelihood, log_sums = judge(shared)
        gain, best = likelihood - best, max(likelihood, best)
        if gain > 0:
            chosen = vectors, log_sums
        if gain < least_gain:
            break
    shared.destroy()
    return chosen


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, vectors: Vectors, log_sums: np.ndarray, log_class: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            found = tokens(block)
            counts, units = vocabulary.look_up(found)
            rare = counts < 0
            total = lambda values: np.bincount(found.text, weights=values, minlength=len(block))
            log_count = np.log10(np.maximum(counts, 0) + 1)
            before = _previous(found, units)
            model = np.concatenate([np.zeros(0), *(vectors.scores(before[i : i + SCORED], units[i : i + SCORED]) for i in range(0, len(units), SCORED))])
            model = (model - log_sums[before]) / np.log(10) + np.where(units < CLASSES, log_count - log_class[np.minimum(units, CLASSES - 1)], 0)
            yield pa.RecordBatch.from_arrays(
                [*(c[block.rows] for c in batch.columns[:2]), pa.array(np.bincount(found.text, minlength=len(block))), pa.array(total(counts > 0).astype(np.int64)),
                 pa.array(total(log_count)), pa.array(total(model)), ts.list_array(found.hashes[rare].view(np.int64), total(rare).astype(np.int64))],
                names=["doc_id", "row", "n_tokens", "known", "log_counts", "log_model", "rare"],
            )


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all whole texts of ``docs`` (``doc_id, text``), learned from those of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words with A to
    Z in lower case, then one end. ``n_known`` counts tokens that occur in training, ``base_score`` is
    the smoothed unigram model's value and ``score`` this model's. A null or empty text is an end
    alone. An empty ``training`` makes all words unknown. Repeated rows get equal results.
    """
    work = Workspace(docs.sparkSession, "language-model")
    training = training.select(F.col("text").cast("string"), (F.pmod(F.xxhash64("text"), F.lit(HELD_SLICE)) == 0).alias("held"))
    words = work.store(training.mapInArrow(_count_words, "token long, class long, n long").groupBy("token").agg(F.first("class").alias("class"), F.sum("n").alias("n")))

    magnitude = F.floor(F.log2("n") * 16)
    sizes = words.groupBy(magnitude.alias("magnitude")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("magnitude")).collect()
    train_tokens, distinct = sum(r["n"] for r in sizes), sum(r["words"] for r in sizes)
    wanted = word_units(train_tokens)
    fitting = [r["magnitude"] for r, held in zip(sizes, np.cumsum([r["words"] for r in sizes])) if held <= max(FREQUENT_WORDS, 2 * wanted)]
    frequent = words.where(magnitude >= (min(fitting) if fitting else 1 << 40)).select("token", "n", "class").toArrow()
    hashes, counts, classes = (np.array(frequent.column(c), np.int64) for c in ("token", "n", "class"))
    units = np.full(len(hashes), -1)
    ranked = np.lexsort((hashes, -counts))
    ranked = ranked[(classes[ranked] != END_UNIT) & (counts[ranked] > 1)][:wanted]
    units[ranked] = END_UNIT + 1 + np.arange(len(ranked))
    units[classes == END_UNIT] = END_UNIT
    size = END_UNIT + 1 + len(ranked)

    in_class = words.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    class_size, unit_tokens = np.ones(size), np.full(size, 0.1)
    for r in in_class:
        class_size[r["class"]] += r["words"] + r["n"]
        unit_tokens[r["class"]] += r["n"]
    np.subtract.at(class_size, classes[ranked], counts[ranked] + 1)  # words that are units themselves
    np.subtract.at(unit_tokens, classes[ranked], counts[ranked])
    unit_tokens[units[ranked]] += counts[ranked]
    log_class = np.log10(class_size[:CLASSES])

    if not len(hashes):
        hashes, counts, units = np.array([1]), np.array([0]), np.array([END_UNIT])
    order = np.argsort(hashes.view(np.uint64))
    vocabulary = Vocabulary(hashes.view(np.uint64)[order], counts[order], units[order])
    pairs = training.mapInArrow(partial(_count_pairs, vocabulary=vocabulary, size=size, corpus=train_tokens), _PAIRS)
    vectors, log_sums = fit_lots(pairs, unit_tokens / unit_tokens.sum())

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string"))
    scored = rows.mapInArrow(partial(_score, vocabulary=vocabulary, vectors=vectors, log_sums=log_sums, log_class=log_class), "doc_id long, row long, n_tokens long, known long, log_counts double, log_model double, rare array<long>")
    scored = work.store(scored)
    rare = scored.select("row", F.explode("rare").alias("token")).join(words.select("token", "n"), "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))
    rare = rare.join(copies, "row").select("row", (F.col("rare_known") / F.col("copies")).cast("long").alias("rare_known"), (F.col("rare_log") / F.col("copies")).alias("rare_log"))
    result = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["rare_known", "rare_log"])
    return result.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_log") - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("log_model") + F.col("rare_log")).alias("score"),
    )
