"""Text rules over rider posts: mentions, hashtags and keyword sets.

A post's tokens are the matches of ``TOKEN_PATTERN`` in its lower-cased text: runs of
letters, digits and underscores, optionally led by ``@`` or ``#`` when that sign does not
follow a letter, digit or underscore.  An ``@`` or ``#`` token also counts as its bare word.
A mention rule needs the ``@handle`` token, a hashtag rule the ``#tag`` token and a keyword
rule every keyword as a token, in any order.  Case never matters; there is no stemming.
Null text has no tokens and matches nothing.

A term is a token exactly when it occurs in the lower-cased text with no letter, digit or
underscore right before or after it (for ``@x`` and ``#x`` that also means the sign does not
follow such a character).  So a rule is a conjunction of one regular-expression test per
term with look-behind and look-ahead: no token array is built, every rule is a plain
predicate that the optimizer can push down to the scan, and everything runs inside
whole-stage code generation.  A cheap substring test guards each regular expression.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?:(?<![\p{L}\p{N}_])[@#])?[\p{L}\p{N}_]+"
_WORD = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class Rule:
    """One text rule.  ``kind`` is ``mention``, ``hashtag`` or ``keywords``."""

    number: int
    kind: str
    terms: tuple[str, ...] = field(default_factory=tuple)

    @staticmethod
    def mention(number: int, handle: str) -> "Rule":
        return Rule(number, "mention", ("@" + handle.lstrip("@").lower(),))

    @staticmethod
    def hashtag(number: int, tag: str) -> "Rule":
        return Rule(number, "hashtag", ("#" + tag.lstrip("#").lower(),))

    @staticmethod
    def keywords(number: int, *words: str) -> "Rule":
        return Rule(number, "keywords", tuple(w.lower() for w in words))


# The operator's rule set: its handle as a mention, its name as a hashtag, and two
# keyword pairs for delay complaints (short form and full name).
DEFAULT_HANDLE = "MarrowickRail"
DEFAULT_RULES = (
    Rule.mention(1, DEFAULT_HANDLE),
    Rule.hashtag(2, DEFAULT_HANDLE),
    Rule.keywords(3, "mrr", "delay"),
    Rule.keywords(4, "marrowickrail", "delay"),
)


def lowered(text: Column) -> Column:
    return F.lower(text)


def _is_word(text: str) -> bool:
    return bool(text) and all(ch == "_" or unicodedata.category(ch)[0] in "LN" for ch in text)


def term_is_token(low: Column, term: str) -> Column:
    """True when the lower-cased text ``low`` has ``term`` (a word, ``@word`` or ``#word``)
    as a token.  A term that no token can equal never matches."""
    word = term[1:] if term[:1] in "@#" else term
    if not _is_word(word):
        return F.lit(False)
    pattern = f"(?<!{_WORD})\\Q{term}\\E(?!{_WORD})"
    return low.contains(term) & low.rlike(pattern)


def rule_matches(text: Column, rule: Rule) -> Column:
    """True when ``rule`` matches ``text``; false for null text."""
    low = lowered(text)
    hit = F.lit(True)
    for term in rule.terms:
        hit = hit & term_is_token(low, term)
    return F.coalesce(text.isNotNull() & hit, F.lit(False))


def mentions(text: Column, handle: str = DEFAULT_HANDLE) -> Column:
    """The text mentions ``@handle`` as a whole token."""
    return rule_matches(text, Rule.mention(0, handle))


def has_hashtag(text: Column, tag: str = DEFAULT_HANDLE) -> Column:
    """The text carries ``#tag`` as a whole token."""
    return rule_matches(text, Rule.hashtag(0, tag))


def has_keywords(text: Column, words: tuple[str, ...] = ("mrr", "delay")) -> Column:
    """The text holds every word as a whole token; an empty list matches any non-null text."""
    return rule_matches(text, Rule.keywords(0, *words))


def matched_rules(text: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Ascending numbers of the rules ``text`` matches (empty when none or no rules)."""
    if not rules:
        return F.array().cast("array<int>")
    hits = [F.when(rule_matches(text, rule), F.lit(rule.number)) for rule in rules]
    return F.sort_array(F.array_compact(F.array(*hits)))


def any_rule(text: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """True when at least one rule matches."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule_matches(text, rule)
    return cond


def with_rule_matches(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = DEFAULT_RULES,
                      out: str = "rules") -> DataFrame:
    """Add ``out``: the ascending numbers of the rules each row's ``text`` matches."""
    return df.withColumn(out, matched_rules(F.col(text), rules))


def matching_rows(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows whose ``text`` matches at least one rule (columns unchanged)."""
    return df.where(any_rule(F.col(text), rules))
