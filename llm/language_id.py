"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and every bit has its own linear classifier over byte
n-grams.  A text belongs to the language whose codeword costs the least under the classifiers'
margins, so a few wrong bits don't change the answer.  Bits count by how well they were learned.  A
text whose two best languages cost nearly the same is flagged as ambiguous.

A text that is null or has no letter is ``und``.  Rows without a language or text teach nothing; when
nothing can be learned, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.ngram_features import FeatureSet, feature_shares, mean_weights
from llm.tables import share_code

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    features: FeatureSet = FeatureSet((2, 3), False, 16)
    #: At most so many documents of each language are learned from.
    documents_per_language: int = 400
    steps: int = 40
    rate: float = 1.0
    #: A text is ambiguous when its best language is less likely than this.
    sure: float = 0.5
    seed: int = 3


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit, 1 or -1
    trust: np.ndarray  # weight of each bit
    weights: np.ndarray  # bit x feature
    bias: np.ndarray
    features: FeatureSet

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """How likely each language is for each text: text x language."""
        margins = mean_weights(texts, self.features, self.weights) + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]) @ self.trust
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        return likely / likely.sum(1, keepdims=True)


def codewords(languages: int, seed: int) -> np.ndarray:
    """One row of 1 and -1 for each language.  Up to five languages get every way to split them in
    two; more get random bits, about ten for each doubling."""
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(seed)
    while True:
        codes = rng.choice((-1, 1), (languages, int(np.ceil(10 * np.log2(languages)))))
        apart = (codes[:, None, :] != codes[None, :, :]).sum(2) + codes.shape[1] * np.eye(languages, dtype=int)
        if apart.min() >= codes.shape[1] // 4 and (abs(codes.sum(0)) < languages).all():
            return codes


def train(texts: pa.Array, languages: list[str], settings: LanguageSettings) -> LanguageModel:
    names = sorted(set(languages))
    codes = codewords(len(names), settings.seed)
    truth = codes[np.searchsorted(names, languages)].astype(np.float32) if names else np.empty((0, 0), np.float32)
    bounds, ids, shares = feature_shares(texts, settings.features)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    weights = np.zeros((codes.shape[1], 1 << settings.features.bits), dtype=np.float32)
    bias, trust = np.zeros(codes.shape[1]), np.ones(codes.shape[1])
    for bit in range(codes.shape[1]):
        own, want = weights[bit], truth[:, bit]
        seen, seen_bias = np.full(len(own), 1e-8), 1e-8
        margin = np.zeros(len(counts))
        for _ in range(settings.steps):
            slope = -want / (1 + np.exp(np.clip(want * margin, -60, 60))) / max(len(want), 1)
            step = np.bincount(ids, shares * slope[owner], len(own))
            seen += step ** 2
            seen_bias += slope.sum() ** 2
            own -= settings.rate * step / np.sqrt(seen)
            bias[bit] -= 0.1 * settings.rate * slope.sum() / np.sqrt(seen_bias)
            margin[:] = bias[bit]
            margin[full] += np.add.reduceat(own[ids] * shares, bounds[full])
        trust[bit] = max((want * margin > 0).mean() - 0.5, 0.01) * 2
    return LanguageModel(names, codes, trust, weights, bias, settings.features)


def fit(docs: DataFrame, settings: LanguageSettings = LanguageSettings(), id_column: str = "doc_id",
        text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from a bounded sample: the first documents of each language in the order of a hash."""
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    chosen = (known.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_lang"))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= settings.documents_per_language)
              .select("_id").distinct())
    rows = (known.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_lang"), F.col(text_column).alias("_text"))
            .join(F.broadcast(chosen), "_id")  # bounded by documents_per_language
            .toPandas().sort_values(["_id", "_lang", "_text"]))
    return train(pa.array(rows._text, pa.string()), rows._lang.tolist(), settings)


def identify(docs: DataFrame, model: LanguageModel, sure: float = LanguageSettings.sure,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (how likely it is, 0 to 1) and
    ``ambiguous``.  The whole text counts."""
    share_code(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(held.value.languages or [UNDETERMINED], pa.string())
        for batch in batches:
            likely = held.value.likelihoods(batch.column(1)) if held.value.languages else np.ones((len(batch), 1))
            best = likely.argmax(1) if len(batch) else np.empty(0, dtype=int)
            yield pa.RecordBatch.from_arrays([batch.column(0), names.take(pa.array(best)), pa.array(likely.max(1, initial=0)), batch.column(2)],
                                             names=[id_column, "lang_pred", "score", "_letters"])

    rows = docs.select(F.col(id_column), F.col(text_column), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = rows.select(id_column).schema.add("lang_pred", "string").add("score", "double").add("_letters", "boolean")
    found = rows.mapInArrow(predict, schema)
    return found.select(
        id_column, F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("_letters") & (F.col("score") < sure)).alias("ambiguous"))
