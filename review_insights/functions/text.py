"""Rule-based text functions: sentiment, zero-shot topic classification and one-line summaries.

Each function is one Spark SQL expression built from the word lists in
:mod:`review_insights.functions.lexicon`. The same expression text serves the DataFrame API
(:func:`sentiment_expr` and friends) and SQL (:func:`register_text_functions`), so a query written
either way gives identical values. Everything runs inside the JVM as built-in string, regex and
higher-order array functions: no Python worker, no shuffle, one pass per row.

These are heuristics, not language models: they read word lists with a three-token negation window,
judged clause by clause. Swap the word lists, or use a model backend from
:mod:`review_insights.functions.generation`, where that is not good enough.

Rules, for a non-null text (null text gives null everywhere):

* sentiment: the text is split into clauses at sentence punctuation, commas and "but". A clause scores +1 per
  positive word and -1 per negative word, plus +1 or -1 per listed two-word phrase. A negator among the three tokens
  before a word turns its score, and so does a word like "could" or "expected"; two of them cancel out. German and
  French negators can also come up to two tokens later. Words for what a buyer takes for granted ("fits", "arrived")
  count only if negated, as a complaint. Clauses that lean both ways make the text ``mixed``; otherwise the side that
  occurs wins, and a text with no leaning clause is ``neutral``.
* classification: each label scores one point per token of the whole text that is one of the
  label's own words, in any of their forms, or one of the keywords listed for those words. The highest score
  wins; ties, including no match at all, go to the earliest label. An empty or null label list is
  an error.
* summary: the sentence of the whole text that says most, that is with the most sentiment and topic
  words, then the most words, then the earliest; with HTML remnants removed and white space
  collapsed to single spaces (so never a line break).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.functions import lexicon

# Token: a run of letters, digits and apostrophes (Java regex, as written in a SQL literal).
TOKEN_RE = r"[\\p{L}\\p{N}\']+"
# Token or clause break (Java regex, as written in a SQL literal).
TOKEN_OR_BREAK_RE = r"[\\p{L}\\p{N}\']+|[.!?;,:\\r\\n]"
# What ends a clause for sentiment: sentence punctuation, commas, line breaks and "but".
CLAUSE_BREAKS = (".", "!", "?", ";", ",", ":", "\r", "\n", "but", "aber", "pero", "mais")
# Endings with which a word of a label still is that word.
ENDINGS = ("", "s", "es", "'s", "d", "ed", "ing")
# Sentence breaks for summaries: after sentence punctuation, or at a line break.
SENTENCE_RE = r"(?<=[.!?])[\\s\\p{Z}]+|[\\r\\n\\u0085\\u2028\\u2029]+"

# HTML elements that review forms let through; other text between angle brackets is the writer's own.
HTML_TAGS = ("a", "b", "blockquote", "div", "em", "font", "h[1-6]", "hr", "i", "img", "li", "ol", "p", "small", "span", "strong", "sub", "sup", "table", "td", "th", "tr", "u", "ul")


def _quote(word: str) -> str:
    return "'" + word.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(words: Iterable[str]) -> str:
    return "(" + ", ".join(_quote(w) for w in dict.fromkeys(words)) + ")"


def _array(words: Iterable[str]) -> str:
    return "array(" + ", ".join(_quote(w) for w in dict.fromkeys(words)) + ")"


def _strip_markup(text: str) -> str:
    """SQL: HTML line breaks to new lines, other tags to spaces, common entities decoded."""
    s = f"regexp_replace({text}, '(?i)<br[\\\\s]*/?>', '\\n')"
    s = f"regexp_replace({s}, '(?i)</?({'|'.join(HTML_TAGS)})(\\\\s[^<>]*)?/?>', ' ')"
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("’", "'"), ("&amp;", "&")):
        s = f"replace({s}, {_quote(entity)}, {_quote(char)})"
    # Most texts have neither tags nor entities.
    return f"IF(contains({text}, '<') OR contains({text}, '&'), {s}, replace({text}, '’', {_quote("'")}))"


def _leaning_sql(tokens: str, finish: str) -> str:
    """SQL: one pass over ``tokens`` (tokens and clause breaks), then ``finish`` on the state ``acc``.

    The state has the number of clauses that lean each way (``p``, ``n``), the score of the open clause
    (``cur``), whether each of the last three tokens turns what follows (``b1`` to ``b3``), what the last
    two tokens lose if a negator still comes (``g1``, ``g2``), and the last token (``w1``). Most tokens are
    in no list; they only move the state on.
    """
    turning = (*lexicon.NEGATORS, *lexicon.UNREAL_WORDS)
    ends = [p.rsplit(" ", 1)[-1] for p in (*lexicon.POSITIVE_PHRASES, *lexicon.NEGATIVE_PHRASES)]
    listed = _in_list((*CLAUSE_BREAKS, *lexicon.POSITIVE_WORDS, *lexicon.NEGATIVE_WORDS, *lexicon.EXPECTED_WORDS, *lexicon.LATE_NEGATORS, *turning, *ends))
    polarity = f"(CASE WHEN t IN {_in_list(lexicon.POSITIVE_WORDS)} THEN 1 WHEN t IN {_in_list(lexicon.NEGATIVE_WORDS)} THEN -1 ELSE 0 END)"
    pair = "concat(acc.w1, ' ', t)"
    phrase = f"(CASE WHEN {pair} IN {_in_list(lexicon.POSITIVE_PHRASES)} THEN 1 WHEN {pair} IN {_in_list(lexicon.NEGATIVE_PHRASES)} THEN -1 ELSE 0 END)"
    turned = "((acc.b1 <=> acc.b2) <=> acc.b3)"  # an odd number of them
    expected = f"IF(t IN {_in_list(lexicon.EXPECTED_WORDS)}, 1, 0)"
    late = f"IF(t IN {_in_list(lexicon.LATE_NEGATORS)}, acc.g1 + acc.g2, 0)"
    empty = "'cur', 0, 'b1', false, 'b2', false, 'b3', false, 'g1', 0, 'g2', 0, 'w1', ''"
    step = (
        f"(acc, t) -> CASE WHEN NOT t IN {listed} THEN named_struct('p', acc.p, 'n', acc.n, 'cur', acc.cur, "
        "'b1', false, 'b2', acc.b1, 'b3', acc.b2, 'g1', 0, 'g2', acc.g1, 'w1', t) "
        f"WHEN t IN {_in_list(CLAUSE_BREAKS)} "
        f"THEN named_struct('p', acc.p + IF(acc.cur > 0, 1, 0), 'n', acc.n + IF(acc.cur < 0, 1, 0), {empty}) "
        f"ELSE transform(array(named_struct('v', {polarity}, 'e', {expected})), w -> named_struct('p', acc.p, 'n', acc.n, "
        f"'cur', acc.cur + IF({turned}, -w.v - w.e, w.v) + {phrase} - {late}, "
        f"'b1', t IN {_in_list(turning)}, 'b2', acc.b1, 'b3', acc.b2, "
        f"'g1', IF({turned}, 0, greatest(2 * w.v, w.e, 0)), 'g2', IF(t IN {_in_list(lexicon.LATE_NEGATORS)}, 0, acc.g1), 'w1', t))[0] END"
    )
    return f"aggregate({tokens}, named_struct('p', 0, 'n', 0, {empty}), {step}, acc -> {finish})"


def sentiment_sql(text: str) -> str:
    """SQL expression labelling ``text`` positive, negative, neutral or mixed."""
    good, bad = "acc.p + IF(acc.cur > 0, 1, 0) > 0", "acc.n + IF(acc.cur < 0, 1, 0) > 0"
    finish = f"CASE WHEN {good} AND {bad} THEN 'mixed' WHEN {good} THEN 'positive' WHEN {bad} THEN 'negative' ELSE 'neutral' END"
    tokens = f"regexp_extract_all(lower({_strip_markup(text)}), '{TOKEN_OR_BREAK_RE}', 0)"
    return f"CASE WHEN {text} IS NULL THEN CAST(NULL AS STRING) ELSE {_leaning_sql(tokens, finish)} END"


def _matches(match: str) -> str:
    """SQL: the number of ``toks`` that satisfy ``match`` (a condition on ``t``)."""
    return f"size(filter(toks, t -> {match}))"


def _with_tokens(text: str, body: str) -> str:
    """SQL binding ``toks``, the tokens of ``text``, around ``body``."""
    return f"transform(array(regexp_extract_all(lower({_strip_markup(text)}), '{TOKEN_RE}', 0)), toks -> {body})[0]"


def classify_sql(
    text: str,
    labels: str,
    keywords: Mapping[str, Sequence[str]] = lexicon.TOPIC_KEYWORDS,
    stopwords: Sequence[str] = lexicon.LABEL_STOPWORDS,
) -> str:
    """SQL expression picking the best-fitting label of the array expression ``labels``."""
    kw_map = "map(" + ", ".join(f"{_quote(k)}, {_array(v)}" for k, v in keywords.items()) + ")"
    own = f"filter(regexp_extract_all(lower(l), '{TOKEN_RE}', 0), w -> NOT w IN {_in_list(stopwords)})"
    forms = ", ".join(f"concat(w, {_quote(e)})" for e in ENDINGS)
    label_keywords = f"flatten(transform({own}, w -> concat(array({forms}), coalesce(try_element_at({kw_map}, w), array()))))"
    # Each label's word sets are bound once (a one-element transform), then every token is scored.
    match = "array_contains(k.kws, t)"
    per_label = (
        f"transform({labels}, (l, i) -> transform(array(named_struct('kws', {label_keywords})), "
        f"k -> named_struct('score', {_matches(match)}, 'rank', -i, 'label', l))[0])"
    )
    return (
        f"CASE WHEN {text} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {labels} IS NULL OR size({labels}) = 0 "
        "THEN raise_error('classification needs a non-empty list of labels') "
        f"ELSE {_with_tokens(text, f'array_max({per_label}).label')} END"
    )


def classify_known_labels_sql(
    text: str,
    labels: Sequence[str],
    keywords: Mapping[str, Sequence[str]] = lexicon.TOPIC_KEYWORDS,
    stopwords: Sequence[str] = lexicon.LABEL_STOPWORDS,
) -> str:
    """:func:`classify_sql` for a label list known when the query is built.

    Same rule, but each label's keyword set is worked out here once, so the per-row test is a
    hashed set lookup instead of rebuilding the keyword arrays for every row.
    """
    import re

    scored = []
    for rank, label in enumerate(labels):
        own = [w for w in re.findall(r"(?:[^\W_]|')+", label.lower()) if w not in stopwords]
        kws = [k for w in own for k in (*(w + e for e in ENDINGS), *keywords.get(w, ()))]
        condition = f"t IN {_in_list(kws)}" if kws else "false"
        score = _matches(condition)
        scored.append(f"named_struct('score', {score}, 'rank', {-rank}, 'label', {_quote(label)})")
    best = f"array_max(array({', '.join(scored)})).label"
    return f"CASE WHEN {text} IS NULL THEN CAST(NULL AS STRING) ELSE {_with_tokens(text, best)} END"


def summary_sql(text: str) -> str:
    """SQL expression giving the most telling sentence of ``text`` on one line."""
    telling = [*lexicon.POSITIVE_WORDS, *lexicon.NEGATIVE_WORDS, *(k for words in lexicon.TOPIC_KEYWORDS.values() for k in words)]
    lines = f"transform(split({_strip_markup(text)}, '{SENTENCE_RE}'), s -> trim(regexp_replace(s, '[\\\\s\\\\p{{Z}}\\\\x85]+', ' ')))"
    toks = f"regexp_extract_all(lower(s), '{TOKEN_RE}', 0)"
    ranked = f"transform({lines}, (s, i) -> transform(array({toks}), w -> struct(size(filter(w, t -> t IN {_in_list(telling)})), size(w), length(s) > 0, -i, s AS line))[0])"
    return f"CASE WHEN {text} IS NULL THEN CAST(NULL AS STRING) ELSE array_max({ranked}).line END"


def _ref(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def sentiment_expr(column: str) -> Column:
    """Sentiment label of a text column: positive, negative, neutral or mixed."""
    return F.expr(sentiment_sql(_ref(column)))


def classify_expr(column: str, labels: Sequence[str] = schemas.CATEGORIES) -> Column:
    """The best-fitting of ``labels`` for a text column, as given (case and spelling kept)."""
    labels = list(labels)
    if not labels:
        raise ValueError("classification needs a non-empty list of labels")
    if any(not isinstance(label, str) or not label for label in labels):
        raise ValueError("labels must be non-empty strings")
    if len(set(labels)) != len(labels):
        raise ValueError("labels must be distinct")
    return F.expr(classify_known_labels_sql(_ref(column), labels))


def summary_expr(column: str) -> Column:
    """One-line summary of a text column."""
    return F.expr(summary_sql(_ref(column)))


# Names under which the text functions are registered for SQL.
SQL_FUNCTION_NAMES = ("analyze_sentiment", "classify_text", "summarize_text")


def register_text_functions(spark: SparkSession, prefix: str = "") -> list[str]:
    """Register the three text functions as temporary SQL functions of ``spark``.

    ``analyze_sentiment(text)``, ``classify_text(text, labels)`` and ``summarize_text(text)``
    (each name preceded by ``prefix``) are SQL functions whose bodies are the expressions used by
    the DataFrame API, so both give equal results. Several may be used in one SELECT.
    Returns the registered names.
    """
    bodies = {
        "analyze_sentiment": ("text STRING", sentiment_sql("text")),
        "classify_text": ("text STRING, labels ARRAY<STRING>", classify_sql("text", "labels")),
        "summarize_text": ("text STRING", summary_sql("text")),
    }
    names = []
    for name, (params, body) in bodies.items():
        full = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {full}({params}) RETURNS STRING RETURN {body}")
        names.append(full)
    return names
