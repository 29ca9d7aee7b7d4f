"""Many text rules at once: posts meet only the rules whose rarest terms they hold.

A rule is a row: its terms stand in ``value`` between white space, and it is in force from ``added_at``
until before ``deleted_at`` (null: for good).  A post matches when every term is one of its tokens (see
``rules``).  Instead of testing each rule on each post, every rule is filed under its three rarest terms,
those that the fewest rules share.  A post looks up its own tokens as first terms, then which of the second
and third terms filed there it holds too, and meets only the rules that are left.  The plan is a few joins,
so it stays the same for four rules and for a million.

Case, order and repeats of terms don't matter.  A rule with a term that no single token can equal, and
one whose value is null or blank, never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.operators.rules import lowered

WHOLE_TOKEN = r"\A[@#]?[\p{L}\p{N}_]+\z"
WHITE_SPACE = r"(?U)\s+"
WORD = r"[\p{L}\p{N}_]+"
SIGNED_WORD = r"[@#](?<![\p{L}\p{N}_][@#])[\p{L}\p{N}_]+"  # the sign follows no letter, digit or underscore
FILED_UNDER = ("term_1", "term_2", "term_3")


def index_rules(rules: DataFrame) -> DataFrame:
    """Each rule that can match, with its ``terms`` and those it is filed under, the rarest first.
    A rule of fewer terms is filed under its last one again."""
    terms = F.array_distinct(F.filter(F.split(lowered(F.col("value")), WHITE_SPACE), lambda term: term != ""))
    known = rules.select("rule_id", "added_at", "deleted_at", terms.alias("terms")).where(
        (F.size("terms") > 0) & F.forall("terms", lambda term: term.rlike(WHOLE_TOKEN)))
    filed = known.withColumn("term", F.explode("terms"))
    sharing = filed.groupBy("term").agg(F.count("*").alias("_sharing"))
    by_rarity = F.array_sort(F.collect_list(F.struct("_sharing", (-F.length("term")).alias("_length"), "term")))
    ranked = filed.join(sharing, "term").groupBy("rule_id", "added_at", "deleted_at", "terms").agg(by_rarity["term"].alias("_ranked"))
    return ranked.select("rule_id", "added_at", "deleted_at", "terms", *(
        F.element_at("_ranked", F.least(F.lit(place), F.size("_ranked"))).alias(name) for place, name in enumerate(FILED_UNDER, 1)))


def post_tokens(text: Column) -> Column:
    """The distinct tokens of a text; ``@`` and ``#`` tokens count as their bare words too."""
    low = lowered(text)
    return F.array_union(F.regexp_extract_all(low, F.lit(WORD), F.lit(0)), F.regexp_extract_all(low, F.lit(SIGNED_WORD), F.lit(0)))


def filed_rules(tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Rows with ``_tokens``, each with every rule whose first terms, those it is filed under, are among them."""
    # An outer explode, since Spark would find all tokens a second time to leave out rows without any.
    met = tokens.withColumn(FILED_UNDER[0], F.explode_outer("_tokens"))
    for place in range(1, len(FILED_UNDER)):
        known, following = list(FILED_UNDER[:place]), FILED_UNDER[place]
        filed = index.groupBy(*known).agg(F.collect_set(following).alias("_following"))
        met = met.join(filed, known).withColumn(following, F.explode(F.array_intersect("_following", "_tokens"))).drop("_following")
    return met.join(index, list(FILED_UNDER))


def route_posts(posts: DataFrame, index: DataFrame) -> DataFrame:
    """``id``, ``rule_id`` and ``received_at`` of every post and each rule that it matches."""
    tokens = posts.select("id", "received_at", post_tokens(F.col("text")).alias("_tokens"))
    in_force = (F.col("added_at") <= F.col("received_at")) & (F.col("deleted_at").isNull() | (F.col("received_at") < F.col("deleted_at")))
    met = filed_rules(tokens, index).where(in_force)
    return met.where(F.size(F.array_except("terms", "_tokens")) == 0).select("id", "rule_id", "received_at")
