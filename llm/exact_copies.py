"""Exact copies: documents whose texts are equal once white space is left out.

Rows are grouped by a 128-bit content hash together with the normalised text itself, so the
aggregate compares the bytes inside each hash group and a collision can never merge two texts.
Copies collapse before the shuffle, so a text that makes up a third of all rows costs one row
per task.

Null texts count as empty; all empty texts are copies of each other.  Of equal texts the longest
original stays, then the smallest id; null ids come last.  ``copy_groups`` names the id that stays,
so it marks every row repeated under that id; ``without_copies`` keeps exactly one row of a group.
Further columns of the input are ignored by ``copy_groups`` and kept by ``without_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The best row of a group is the greatest of length * 2**65 - (id + 2**63): a number, unlike a
# struct, lets Spark aggregate by hash instead of sorting whole texts.  A null id counts as 2**63.
_RANK = ("cast(length as decimal(12,0)) * 36893488147419103232BD"
         " - coalesce(cast(id as decimal(20,0)), 9223372036854775808BD) - 9223372036854775808BD")
_BEST_ID = "pmod(-best, 36893488147419103232BD) - 9223372036854775808BD"


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the copy that stays), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.length(text).alias("length"),
                       F.translate(text, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("sha256", F.sha2("content", 256))
    groups = (rows.withColumn("rank", F.expr(_RANK))
              .groupBy(F.substring("sha256", 1, 32).alias("hash128"), "content", "sha256")
              .agg(F.max("rank").alias("best"), F.count(F.lit(1)).alias("group_size"))
              .select("sha256", "group_size",
                      F.expr(f"try_cast(nullif({_BEST_ID}, 9223372036854775808BD) as long)").alias("keep_id")))
    return rows.select("id", "sha256").join(groups, "sha256").select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group, with all its columns.  Rows that tie are ordered by their columns."""
    text, number = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column).cast("long")
    best = F.min(F.struct(-F.length(text), number.isNull(), number, F.struct(*docs.columns).alias("row")))
    content = F.sha2(F.translate(text, WHITE_SPACE, ""), 256)
    return docs.groupBy(content.alias("_content")).agg(best.alias("_best")).select("_best.row.*")


EXACT_COPIES_SQL = r"""
with t as (
  select doc_id, length(coalesce(text, '')) as n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents),
best as (
  select text_sha256, count(*) as group_size, arg_min(doc_id, (-n, doc_id)) as keep_id
  from t group by text_sha256)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256
from t join best using (text_sha256)
"""
