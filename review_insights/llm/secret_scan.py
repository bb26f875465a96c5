"""Secrets in texts: known forms by pattern, other credentials by how random they look.

Everything is a Spark SQL expression. Patterns find assignments of passwords and tokens, access keys
and long hexadecimal strings. Any other long string of letters, with or without digits, is a candidate:
its encoding is inferred from the characters it uses, and four tests look for departures from
randomness in that alphabet: chi-squared uniformity of the characters, the number of runs above and
below the alphabet's middle, the correlation of neighbours, and the share of letter pairs that
are common in written words. Ordinary words, names, paths and numbers fail them. As many candidates are tested, and short ones fail by chance more often than long ones
do for a reason, the Benjamini-Hochberg procedure decides within each length class which failures
count; the candidates that remain are reported as secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.llm.storage import Workspace

#: Kinds in the order in which spans with the same start are listed, with their patterns.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
#: Share of truly random strings among those that the tests may wrongly turn down.
FALSE_DISCOVERIES = 0.01

#: Encodings from the narrowest on: the pattern of a string in it, and its alphabet.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: The most common pairs of letters in English words, which make up most of any text.
PAIRS = (
    "th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur ro ri io ic ne me li co ce "
    "ll ma om ch ta el la ec ca di ns ut un us ac em pe tr ho ee so il ss be no na ge ot ly ie op pr ad ol po ct mo wh ai im ul id ir ni am ow ts rs "
    "ap ab ag"
)
#: Matches that are placed together in a text.
BLOCK = 300
_SPAN = "struct<start:int,kind:int,stop:int,value:string>"


def _blocks(items: str) -> str:
    """SQL cutting an array into arrays of ``BLOCK`` items.

    Adding to an array copies it, and finding a place in a text passes over all before it. Block by block, both
    stay cheap in texts with very many matches.
    """
    return f"transform(array({items}), items -> transform(sequence(1, greatest(1, size(items)), {BLOCK}), i -> slice(items, i, {BLOCK})))[0]"


def _matches(pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """The pattern's matches in ``text`` as spans in code points; ``value`` is the given group, of ``least`` characters."""
    quoted = "r'" + pattern.replace("'", r"\x27") + "'"
    found = f"regexp_extract_all(text, {quoted}, 0)"
    values = found if not group else f"regexp_extract_all(text, {quoted}, {group})"
    parts = f"arrays_zip({found}, {values}, slice(split(text, {quoted}, -1), 1, size({found})))"
    span = f"cast(struct(a.at + length(x.`2`), {KINDS.index(kind)}, a.at + length(x.`2`) + length(x.`0`), x.`1`) AS {_SPAN})"
    none = f"cast(array() AS array<{_SPAN}>) AS spans"
    block = f"aggregate(block, struct(whole.at AS at, {none}), (a, x) -> struct(a.at + length(x.`2`) + length(x.`0`) AS at, concat(a.spans, array({span})) AS spans))"
    blocks = f"aggregate({_blocks(parts)}, struct(0 AS at, {none}), (whole, block) -> transform(array({block}), b -> struct(b.at AS at, concat(whole.spans, b.spans) AS spans))[0], whole -> whole.spans)"
    spans = f"filter({blocks}, x -> length(x.value) >= {least})"
    return F.expr(f"CASE WHEN text RLIKE {quoted} THEN {spans} ELSE cast(array() AS array<{_SPAN}>) END")


def _tail(z: str) -> str:
    """Probability of a standard normal value above ``z``, by a logistic approximation."""
    return f"1 / (1 + exp(least(700, 1.5976 * ({z}) + 0.07056 * pow({z}, 3))))"


def randomness(value: str) -> str:
    """SQL for the battery's combined p-value of the string expression ``value``: small if it is not random."""
    body = f"translate(rtrim('=', {value}), '-_', '+/')"
    alphabet = "CASE " + " ".join(f"WHEN {body} RLIKE '{p}' THEN '{a}'" for p, a in ENCODINGS[:-1]) + f" ELSE '{ENCODINGS[-1][1]}' END"
    let = lambda name, of, then: f"element_at(transform(array({of}), {name} -> {then}), 1)"
    codes = "transform(filter(split(b, ''), c -> c <> ''), c -> instr(a, c) - 1)"
    squares = "aggregate(array_distinct(x), 0D, (s, c) -> s + pow(size(filter(x, y -> y = c)), 2))"
    uniformity = f"(pow(greatest(0, (k / n * {squares} - n) / (k - 1)), 1 / 3D) - 1 + 2 / (9D * (k - 1))) / sqrt(2 / (9D * (k - 1)))"
    high = "size(filter(x, c -> 2 * c >= k))"
    runs = "1D + size(filter(sequence(1, n - 1), i -> (2 * x[i] >= k) <> (2 * x[i - 1] >= k)))"
    expected = let("h", f"cast({high} AS double)", "1 + 2 * h * (n - h) / n")
    runs_z = let("m", expected, f"abs({runs} - m) / sqrt(greatest(0.25, (m - 1) * (m - 2) / (n - 1)))")
    mean = "aggregate(x, 0D, (s, c) -> s + c) / n"
    serial_z = let("m", mean, "abs(aggregate(sequence(1, n - 1), 0D, (s, i) -> s + (x[i] - m) * (x[i - 1] - m))) / greatest(1e-9, aggregate(x, 0D, (s, c) -> s + (c - m) * (c - m))) * sqrt(n)")
    share = math.asin(math.sqrt(len(PAIRS.split()) / 26**2))
    common = f"size(filter(sequence(1, length(w) - 1), i -> instr('{PAIRS}', substr(w, i, 2)) > 0)) / (length(w) - 1)"
    pairs_z = let("w", "regexp_replace(lower(b), '[^a-z]', '')", f"CASE WHEN k > 16 AND length(w) > 1 THEN 2 * sqrt(length(w) - 1) * (asin(sqrt({common})) - {share}D) ELSE 0D END")
    p = let("u", uniformity, let("r", runs_z, let("s", serial_z, let("q", pairs_z, f"least(1, 4 * least({_tail('u')}, 2 * {_tail('r')}, 2 * {_tail('s')}, {_tail('q')}))"))))
    return let("b", body, let("a", alphabet, let("x", codes, let("n", "size(x)", let("k", "length(a)", p)))))


def _thresholds(candidates: DataFrame) -> dict[int, int]:
    """Per length class, the least step of evidence (tenths of -ln p) that counts as a failed test."""
    counts = candidates.groupBy("length_class", "evidence").count().orderBy("length_class", F.desc("evidence")).collect()  # bounded by classes and steps
    totals: dict[int, int] = {}
    for r in counts:
        totals[r["length_class"]] = totals.get(r["length_class"], 0) + r["count"]
    least, rank = {}, dict.fromkeys(totals, 0)
    for r in counts:
        c = r["length_class"]
        rank[c] += r["count"]
        if math.exp(-r["evidence"] / 10) <= FALSE_DISCOVERIES * rank[c] / totals[c]:
            least[c] = r["evidence"]
    return least


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (all columns) with ``secrets``, an array of spans ``start, kind, stop, value``, by start and kind.

    Positions are code points from 0, ``stop`` is exclusive, and ``kind`` is an index of ``KINDS``. A
    null or empty text has none. Strings inside a known form are not reported again as random. A
    column that is already called ``secrets`` is replaced.
    """
    work = Workspace(docs.sparkSession, "secret-scan")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    known = F.concat(_matches(ASSIGN, "assign", 2, 6), _matches(ACCESS, "access"), _matches(HEX, "hex"))
    kept = docs.drop("secrets", "_known", "_random")
    found = kept.withColumn("_text", F.col("text")).withColumn("text", text).withColumn("_known", known).withColumn("_random", _matches(CANDIDATE, "random"))
    tested = f"""transform(filter(_random, c -> NOT exists(_known, k -> k.start < c.stop AND c.start < k.stop)),
        c -> struct(c AS span, cast(floor(log2(c.stop - c.start)) AS int) AS length_class, cast(floor(-10 * ln(greatest(1e-300, {randomness("c.value")}))) AS int) AS evidence))"""
    found = work.store(found.withColumn("text", F.col("_text")).drop("_text").withColumn("_random", F.expr(tested)))
    least = _thresholds(found.select(F.inline("_random")))
    limit = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else F.lit(None).cast("map<int,int>")
    random = F.filter("_random", lambda c: c["evidence"] < F.coalesce(F.try_element_at(limit, c["length_class"]), F.lit(1 << 30)))
    spans = F.array_sort(F.concat("_known", F.transform(random, lambda c: c["span"])))
    return found.withColumn("secrets", spans).drop("_known", "_random")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def mask_secrets(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The result of ``find_secrets`` with each span of its texts replaced by ``mask``, without ``secrets``."""
    quoted = "'" + mask.replace("\\", "\\\\").replace("'", "\\'") + "'"
    part = "substr(text, whole.at + 1, array_max(transform(block, s -> s.stop)) - whole.at)"
    block = f"""transform(array({part}), part -> aggregate(block, struct(whole.at AS at, '' AS done),
        (a, s) -> CASE WHEN s.start >= a.at THEN struct(s.stop AS at, a.done || substr(part, a.at - whole.at + 1, s.start - a.at) || {quoted} AS done)
                       ELSE struct(greatest(a.at, s.stop) AS at, a.done AS done) END))[0]"""
    masked = F.expr(f"""aggregate({_blocks("secrets")}, struct(0 AS at, '' AS done),
        (whole, block) -> transform(array({block}), b -> struct(b.at AS at, whole.done || b.done AS done))[0],
        whole -> whole.done || substr(text, whole.at + 1))""")
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")
