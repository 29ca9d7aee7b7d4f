"""From raw documents to mixed training blocks.

Each stage takes the documents that the one before it kept, as a table of their own, and passes on the
same columns; the last one returns the blocks of the training mix.  ``run`` applies them all to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import benchmark_overlap, exact_copies, language_id, mixing, similar_documents
from llm.queries import is_contaminated
from llm.tables import stored
from railpulse.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Texts with their whole row in place of an id, so that each row is judged for itself, whatever
    its id."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no language clearly fits.  When no row names its
    language, none can be learned, and all texts with letters stay."""
    found = language_id.identify(_whole_rows(docs), language_id.fit(docs), id_column="row")
    return found.where((F.col("score") > 0) & ~F.col("ambiguous")).select("row.*")  # without letters the score is 0


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts differ in white space at most."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of similar ones."""
    return similar_documents.without_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = benchmark_overlap.overlaps(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), id_column="row")
    return found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training blocks, with each source at its target weight."""
    return mixing.block_texts(mixing.mix_sources(docs), docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
