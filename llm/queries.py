"""The document operators as jobs: each takes a session and a folder of Parquet tables, runs over the
whole tables and returns one row per document with figures and digests that tell what was done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import (benchmark_overlap, collocations, earlier_passages, exact_copies, fill_in_middle, language_id, mixing,
                 repeated_passages, secrets, similar_documents, subword_classifier)
from llm.ngram_features import FeatureSet
from llm.similar_documents import SimilaritySettings
from llm.subword_classifier import TrainingSettings
from railpulse.sources.tables import read_table

TOXICITY = TrainingSettings(FeatureSet((3, 4, 5), False, 18), documents_per_class=2500, epochs=8)
QUALITY = TrainingSettings(FeatureSet((2, 3), True, 18), documents_per_class=2500, epochs=8)
NEAR_COPIES = SimilaritySettings(ngram_words=4, percent=85)
CONTAMINATED_SHARE = 20  # a document is contaminated when at least one word in so many is hit


def part_of(id_column: Column, parts: int) -> Column:
    """A stable split of documents into parts, by checksum of the id's text."""
    return F.crc32(id_column.cast("string").cast("binary")) % parts


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixing.words_taken(mix).withColumnRenamed("id", "doc_id")


def _label_scores(spark: SparkSession, data_dir: str, label: str, settings: TrainingSettings, threshold: float) -> DataFrame:
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = part_of(F.col("doc_id"), 5) == 0
    model = subword_classifier.fit(docs, labels.where(~held_out), label, settings)
    return subword_classifier.scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out from learning."""
    return _label_scores(spark, data_dir, "toxic", TOXICITY, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out from learning."""
    return _label_scores(spark, data_dir, "quality", QUALITY, 0.3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = part_of(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hex strings in each document, by position."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    found = found.withColumn("text_spans", secrets.span_text(F.col("spans")))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2("text_spans", 256).alias("base_sha256"), F.col("text_spans").alias("spans"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur elsewhere too."""
    left = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, white space aside."""
    return exact_copies.copy_groups(read_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the component of near copies that it belongs to."""
    return similar_documents.similar_groups(read_table(spark, data_dir, "documents"), NEAR_COPIES)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and how much of it they cover."""
    found = benchmark_overlap.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged to learn filling gaps, with digests of the result and of the text
    read back from it."""
    pieces = fill_in_middle.arrange(read_table(spark, data_dir, "documents"))
    return fill_in_middle.digests(pieces).select(F.col("id").alias("doc_id"), F.col("n_chars").alias("n"), "form", "prefix_chars",
                                                 "middle_chars", "output_sha256", "restored_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occurred earlier."""
    left = earlier_passages.without_earlier(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
