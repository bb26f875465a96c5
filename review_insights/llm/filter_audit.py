"""How document filters interact: what each removes alone, and what it adds after the others.

A filter's yield depends on the filters before it. The audit judges every document by every filter
once, and then works out each order of the filters from the counts of documents by the combination
of filters they fail, of which there are few however many documents there are.

The filters are conditions on the text, except the last, which a document fails if an earlier one has
the same text. These are found by a left semi join of the documents with themselves. Only texts whose
hash occurs more than once take part, and each text comes with its smallest id alone, so a group of
copies costs one comparison per copy.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm.storage import Workspace

_WORDS = r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"

#: Conditions on ``text`` under which a document fails a filter, by the filter's letter.
CONDITIONS = {
    "A": f"size({_WORDS}) < 50",
    "B": f"100 * size(array_distinct({_WORDS})) < 65 * size({_WORDS})",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 5 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The filter for texts that an earlier document has.
COPY = "E"
#: Copies of a text that a hundredth of the documents share are compared by so many tasks.
SPREAD = 64


def _earlier_copies(docs: DataFrame, marked: DataFrame, work: Workspace) -> DataFrame:
    """``doc_id, part, digest`` of the rows of ``docs`` whose text a row with a smaller id has."""
    by_digest = marked.where("doc_id IS NOT NULL").groupBy("digest")
    shared = work.store(by_digest.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows")).where("first < last"))
    common = shared.where(F.col("rows") * 100 >= marked.count())
    hot = [r["digest"] for r in common.select("digest").collect()]  # at most 100
    salts = F.when(F.col("digest").isin(hot), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(F.col("digest").isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).cast("int")
    rows = docs.where("doc_id IS NOT NULL").withColumn("salt", salt)
    rows = rows.join(shared.select("digest", F.explode(salts).alias("salt")), ["digest", "salt"], "left_semi")
    texts = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("first")).withColumn("salt", F.explode(salts))
    same = (rows["digest"] == texts["digest"]) & (rows["salt"] == texts["salt"]) & (rows["text"] == texts["text"])
    return rows.join(texts, same & (texts["first"] < rows["doc_id"]), "left_semi").select("doc_id", "part", "digest")


def failed_filters(docs: DataFrame, part: str = "source", conditions: dict[str, str] = CONDITIONS) -> DataFrame:
    """The filters that each document fails, as ``doc_id, part, failed, rows``.

    ``failed`` has bit i for the i-th condition, and the next bit for a text that a smaller id has. A
    null text counts as empty, a null ``part`` as the empty string. Rows that are alike in all but other
    columns come as one, with their number in ``rows``. A row without an id neither is a copy nor has any.
    """
    work = Workspace(docs.sparkSession, "filter-audit")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    bits = " + ".join(f"IF({condition}, {1 << i}, 0)" for i, condition in enumerate(conditions.values()))
    marked = work.store(docs.select("doc_id", "part", "digest", F.expr(bits).alias("failed"), F.lit(1).alias("rows")))
    copies = _earlier_copies(docs, marked, work).select("*", F.lit(1 << len(conditions)).alias("failed"), F.lit(0).alias("rows"))
    return marked.union(copies).groupBy("doc_id", "part", "digest").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("digest")


def _steps(letters: str) -> list[tuple[str, int, int, int]]:
    """Every step of every order of the filters: the order, the step, its filter's bit and those before."""
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    return [
        ("".join(order), step + 1, bit[letter], sum(bit[b] for b in order[:step]))
        for order in permutations(letters)
        for step, letter in enumerate(order)
    ]


def audit_orders(failed: DataFrame, labels: DataFrame, letters: str = "".join(CONDITIONS) + COPY) -> DataFrame:
    """What each filter does at each step of each order, for every part of the documents.

    ``failed`` comes from :func:`failed_filters`; ``labels`` has ``doc_id, quality, toxic``, and a document
    labelled more than once is good or toxic if any label says so. Counts are of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail it, but went earlier), ``unique_fails`` (fail it alone),
    ``good_lost`` and ``toxic_lost`` (removed, with that label), and ``shapley``, what the filter removes
    summed over all orders. Without documents there are no rows.
    """
    flags = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    named = failed.where("doc_id IS NOT NULL").join(flags, "doc_id", "left")
    nameless = failed.where("doc_id IS NULL").select("*", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    total = lambda flag: F.coalesce(F.sum(F.col("rows") * F.col(flag)), F.lit(0)).alias(flag)
    groups = named.unionByName(nameless).groupBy("part", "failed").agg(F.sum("rows").alias("docs"), total("good"), total("toxic"))
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("groups"))  # one per combination
    steps = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(b).alias("bit"), F.lit(e).alias("earlier")) for o, s, b, e in _steps(letters)])
    rows = parts.select("part", "groups", F.inline(steps))
    orders = len(_steps(letters)) // len(letters)

    def count(condition: str, value: str = "g.docs"):
        return F.expr(f"aggregate(groups, 0L, (total, g) -> total + IF({condition}, {value}, 0L))")

    removed = "g.failed & bit != 0 AND g.failed & earlier = 0"
    return rows.select(
        "part",
        "filter_order",
        "step",
        count("g.failed & (earlier | bit) = 0").alias("kept"),
        count(removed).alias("removed"),
        count("g.failed & bit != 0 AND g.failed & earlier != 0").alias("redundant"),
        count("g.failed = bit").alias("unique_fails"),
        count(removed, "g.good").alias("good_lost"),
        count(removed, "g.toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        count("g.failed & bit != 0", f"g.docs * ({orders} div bit_count(g.failed))").alias("shapley"),
    )
