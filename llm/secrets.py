r"""Find secrets in texts through a trigram index.

A regular expression can only match a text that holds certain trigrams: ``AKIA[A-Z0-9]+`` needs
``aki`` and ``kia``.  ``required_trigrams`` derives that Boolean query from the expression.  The
index lists, for every trigram that any rule needs, the documents that hold it; intersecting those
lists leaves the candidates of each rule, and only they are searched with the expression itself.  A
rule without necessary trigrams searches every text.  Everything that touches documents is a Spark
expression.

Null texts count as empty and have no spans.  Rows repeated under one id get the same spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.running_sums import computed_once, running_sums

MAX_EXPANSIONS = 64  # strings followed in parallel while deriving trigrams; more only weaken the query


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` must mean the same to Python and Java.  A match counts when group ``group``
    has at least ``min_length`` characters; matches that fall short still use up their text."""

    kind: str
    pattern: str
    group: int
    min_length: int


# A run of hex digits or key characters that falls short holds no longer run, so the least length
# stands in the pattern itself; a short password does use up its text, so there it is checked after.
DEFAULT_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that every match holds: all clauses must hold, a clause holds when one
    of its sets is wholly present.  An empty list says nothing about the text."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    def follow(parts, strings: set[str]) -> set[str]:
        for name, value in parts:
            options = choices(str(name), value)
            if options is not None and len(options) * len(strings) <= MAX_EXPANSIONS:
                strings = {s + o for s in strings for o in options}
            else:
                close(strings)
                strings = {""}
        return strings

    def choices(name: str, value) -> set[str] | None:
        """Every string a part can match, or None when they are too many to list."""
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            return {chr(code).lower() for _, code in value}
        if name == "SUBPATTERN":
            return joined(value[-1])
        if name == "BRANCH":
            branches = [joined(branch) for branch in value[1]]
            return None if None in branches else set().union(*branches)
        if name == "MAX_REPEAT" and value[1] == 1:
            once = joined(value[2])
            return once if once is None or value[0] else once | {""}
        return None

    def joined(parts) -> set[str] | None:
        strings = {""}
        for name, value in parts:
            options = choices(str(name), value)
            if options is None or len(options) * len(strings) > MAX_EXPANSIONS:
                return None
            strings = {s + o for s in strings for o in options}
        return strings

    close(follow(re._parser.parse(pattern), {""}))
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], id_column: str, text_column: str) -> DataFrame:
    """The inverted index over the given trigrams: ``trigram``, document id."""
    lower = docs.select(F.col(id_column), F.lower(text_column).alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.col("_lower").contains(t), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), F.col(id_column))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], id_column: str, text_column: str) -> DataFrame | None:
    """Documents that may match a rule with necessary trigrams: id, ``rules`` (kinds)."""
    terms = [(rule.kind, c, s, t, len(needed)) for rule in rules
             for c, clause in enumerate(required_trigrams(rule.pattern))
             for s, needed in enumerate(clause) for t in sorted(needed)]
    if not terms:
        return None
    clause_counts = {rule.kind: len(required_trigrams(rule.pattern)) for rule in rules}
    query = docs.sparkSession.createDataFrame(terms, "kind string, clause int, choice int, trigram string, needed int")
    postings = trigram_postings(docs, sorted({t[3] for t in terms}), id_column, text_column).distinct()
    whole = (postings.join(F.broadcast(query), "trigram")  # a few dozen rows: the rules' own trigrams
             .groupBy(id_column, "kind", "clause", "choice", "needed").count().where("count = needed"))
    clauses = F.create_map(*[F.lit(x) for item in clause_counts.items() for x in item])
    return (whole.groupBy(id_column, "kind").agg(F.count_distinct("clause").alias("held"))
            .where(F.col("held") == clauses[F.col("kind")])
            .groupBy(F.col(id_column).alias("_id")).agg(F.collect_set("kind").alias("_kinds")))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches, placed by the lengths of the matches and the texts between them."""
    pattern = F.lit(rule.pattern)
    found = F.zip_with(F.split(text, rule.pattern, -1), F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part")),
        lambda before, m: F.struct(F.length(before).alias("before"), F.coalesce(F.length(m["match"]), F.lit(0)).alias("length"),
                                   F.coalesce(F.length(m["part"]) >= rule.min_length, F.lit(False)).alias("counts")))

    def placed(matches: Column) -> Column:
        ends = running_sums(F.transform(matches, lambda m: m["before"] + m["length"]))
        spans = F.zip_with(matches, ends, lambda m, end: F.when(m["counts"], F.struct(
            (end - m["length"]).alias("start"), F.lit(order).alias("kind"), end.alias("end"))))
        return F.array_compact(spans)

    return computed_once(found, placed)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = DEFAULT_RULES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, kind, end) by start, where
    kind is the rule's position and positions count characters, the end exclusive."""
    texts = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    possible = candidates(docs, rules, id_column, text_column)
    if possible is None:
        texts = texts.withColumn("_kinds", F.array().cast("array<string>"))
    else:
        texts = texts.join(possible, F.col(id_column).eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("_text"), rule, order)
        if required_trigrams(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(none)
        found.append(spans)
    return texts.select(F.col(id_column), F.array_sort(F.concat(*found)).alias("spans"))


def span_text(spans: Column, rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
