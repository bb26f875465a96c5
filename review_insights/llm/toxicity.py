"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters that only look Latin, styled letters and digits or signs standing
for letters become the plain letters they pass for. An Aho-Corasick automaton then finds all lexicon entries in
one pass. Entries are word beginnings, so that inflected forms count. Exception phrases are entries
that cancel the match they contain. What a text collects is set against its length by a logistic
function.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace, ship_package

#: Documents with at least this score count as toxic.
TOXIC_SCORE = 0.3
#: Labelled documents that the lexicon is learned from, at most about so many.
TRAINING_DOCUMENTS = 20_000
LEXICON_SIZE = 5_000
#: Cyrillic and Greek letters and the Latin ones they pass for.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһкмтвнαεορνκτυιχ", "aeopcyxijsdqwhkmtbhaeopvktuix"))
#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases that hold an insult.
EXCEPTIONS = ("idiot proof", "clown fish", "trash can", "trash bin", "trash bag")


def _folding() -> dict[int, str]:
    table = {i: " " for i in range(0x2100) if not chr(i).isalnum() and not unicodedata.combining(chr(i))}
    for i in [*range(0x2100, 0x2190), *range(0x2460, 0x2500), *range(0xFF00, 0xFF5F), *range(0x1D400, 0x1D800)]:
        plain = unicodedata.normalize("NFKC", chr(i)).lower()
        if len(plain) == 1 and plain.isascii():
            table[i] = SUBSTITUTES.get(plain, plain if plain.isalnum() else " ")
    return table | {ord(k): v for k, v in (LOOKALIKES | SUBSTITUTES).items()}


_FOLDING = _folding()


def fold(text: str) -> str:
    """Lower-case letters and single separators, with a space at either end."""
    return f" {text.lower().translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights, exception phrases, and the logistic function's parameters."""

    lexicon: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, ...] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            found.add_word(entry, weight)
        for phrase in self.exceptions:
            cancelled = sum(w for entry, w in self.lexicon.items() if entry in f" {phrase}")
            if cancelled:
                found.add_word(f" {phrase}", found.get(f" {phrase}", 0.0) - cancelled)
        if len(found):
            found.make_automaton()
        return found


def measures(texts: list[str], automaton: ahocorasick.Automaton) -> np.ndarray:
    """Per text: 1, the logarithm of the weight found, and that of the weight per thousand words."""
    rows = np.zeros((len(texts), 3))
    rows[:, 0] = 1
    if len(automaton):
        for i, text in enumerate(texts):
            text = fold(text)
            weight = max(0.0, sum(w for _, w in automaton.iter(text)))
            if weight:
                rows[i, 1:] = np.log1p(weight), np.log1p(1000 * weight / (50 + text.count(" ")))
    return rows


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts have each word beginning; whole words end in a space."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {f" {w} " for w in fold(text or "").split()}
            counts[toxic].update({w[:n] for w in words for n in range(4, min(len(w), 14) + 1)} | words)
    entries = list(counts[1] | counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(entries, pa.string()), *(pa.array([c[e] for e in entries], pa.int64()) for c in (counts[1], counts[0]))], names=["entry", "toxic", "clean"]
    )


def _lexicon(rows: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the beginnings that are toxic beyond chance, given how many there are.

    Of entries that begin alike the most telling ones are kept; among equals, the longest that still
    covers nearly all of the texts.
    """
    share = toxic / (toxic + clean)
    entries = 2 * np.log(max(len(rows), 2))

    def surprise(t: int, c: int) -> float:
        """Log-likelihood ratio of the entry's toxic and clean texts against the labels' overall shares."""
        return 2 * (t * np.log(t / ((t + c) * share)) + (c * np.log(c / ((t + c) * (1 - share))) if c else 0))

    odds = lambda t, c: float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))
    counts = {e: (t, c) for e, t, c in rows}
    longest: dict[str, int] = {}
    for entry, (t, _) in counts.items():
        if not entry.endswith(" "):
            longest[entry[:-1]] = max(longest.get(entry[:-1], 0), t)
    strong = {e: odds(t, c) for e, (t, c) in counts.items() if odds(t, c) >= 2 and surprise(t, c) > 1.5 * entries and longest.get(e, 0) < 0.9 * t}
    lexicon: dict[str, float] = {}
    inside: set[str] = set()  # beginnings of the entries taken
    for entry in sorted(strong, key=lambda e: (-surprise(*counts[e]), e)):
        beginnings = {entry[:n] for n in range(4, len(entry))}
        if entry not in inside and not beginnings & lexicon.keys():
            lexicon[entry] = strong[entry]
            inside |= beginnings
    return dict(sorted(lexicon.items(), key=lambda e: -e[1])[:LEXICON_SIZE])


def fit_toxicity(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon, exceptions and scale from ``doc_id, text, toxic`` (1 toxic, 0 clean).

    At most about ``max_documents`` are used, picked by a hash of the id. Rows with another label or
    a null text are passed over. Without toxic or without clean rows the lexicon is empty.
    """
    spark = labelled.sparkSession
    work = Workspace(spark, "toxicity")
    labelled = labelled.where("toxic IN (0, 1) AND text IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int"))
    share = max_documents / max(1, labelled.count())
    sample = work.store(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    least = max(2, sizes[1] // 500)
    counted = sample.select("text", "toxic").mapInArrow(_beginnings, "entry string, toxic long, clean long")
    counted = work.store(counted.groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    purest = counted.where((F.col("t") >= least) & (F.col("c") * sizes[1] * 5 < F.col("t") * sizes[0]))
    lexicon = _lexicon([tuple(r) for r in purest.orderBy(F.desc("t"), "entry").limit(20 * LEXICON_SIZE).collect()], sizes[1], sizes[0])
    stems = spark.createDataFrame([(e,) for e in lexicon], "stem string")
    clean_words = counted.where("t = 0 AND c > 1 AND endswith(entry, ' ')")
    clean_words = clean_words.withColumn("stem", F.explode(F.expr("transform(sequence(4, greatest(4, length(entry) - 1)), n -> left(entry, n))")))
    exceptions = clean_words.join(F.broadcast(stems), "stem").orderBy(F.desc("c"), "entry").limit(LEXICON_SIZE).collect()
    model = ToxicityModel(lexicon, (*EXCEPTIONS, *(r["entry"].strip() for r in exceptions)))

    measure = partial(_measured, automaton=model.automaton())
    points = np.array(sample.select("text", "toxic").mapInArrow(measure, "toxic int, weight double, density double").collect(), float)
    model.scale = _logistic(np.column_stack([np.ones(len(points)), points[:, 1:]]), points[:, 0])
    return model


def _measured(batches: Iterator[pa.RecordBatch], automaton: ahocorasick.Automaton) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = measures(batch.column("text").to_pylist(), automaton)
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=["toxic", "weight", "density"])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Ridge-regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return tuple(w.tolist())


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            texts = [block.data[a:b].tobytes().decode() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            score = 1 / (1 + np.exp(-np.clip(measures(texts, automaton) @ model.scale, -30, 30)))
            arrays = [c[block.rows] for c in batch.columns] + [pa.array(score)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (all columns) with a ``score`` from 0 to 1 for each whole ``text``.

    A null or empty text gets the score of a text without matches. A column that is already called
    ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    schema = StructType(docs.schema.fields + [StructField("score", DoubleType())])
    return docs.mapInArrow(partial(_scores, model=model), schema)
