"""A two-class text classifier over averaged subword embeddings.

Every hashed n-gram (and word, if asked) has a learned vector; a document is the mean of the vectors
of all its features, and a softmax layer turns that mean into a probability.  Vectors and softmax are
trained together by stochastic gradient descent.  As everything before the softmax is linear, the
trained model folds into one number per feature, and scoring a text is one pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.ngram_features import FeatureSet, feature_shares, mean_weights
from llm.tables import share_code


@dataclass(frozen=True)
class TrainingSettings:
    features: FeatureSet
    dimensions: int = 8
    epochs: int = 12
    rate: float = 0.5
    batch: int = 64
    #: At most so many labelled documents of each class are learned from.
    documents_per_class: int = 4000
    seed: int = 5


@dataclass
class SubwordModel:
    features: FeatureSet
    weights: np.ndarray  # log-odds that a text of this feature alone would have, less the bias
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        margin = mean_weights(texts, self.features, self.weights[None, :])[:, 0] + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -60, 60)))


def train(texts: pa.Array, labels: np.ndarray, positive_share: float, settings: TrainingSettings) -> SubwordModel:
    """Learn from labelled texts.  ``positive_share`` is the share of label 1 in all labelled rows,
    which the sample's own share may differ from."""
    bounds, ids, shares = feature_shares(texts, settings.features)
    rng = np.random.default_rng(settings.seed)
    vectors = rng.normal(0, 0.1, (1 << settings.features.bits, settings.dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.5, (settings.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    seen = np.full(len(vectors), 1e-8, dtype=np.float32)  # squared gradients, for a rate per feature
    seen_layer, seen_bias = np.full_like(layer, 1e-8), np.full_like(bias, 1e-8)
    truth = np.eye(2, dtype=np.float32)[labels]
    sample_share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    for _ in range(settings.epochs):
        order = rng.permutation(len(labels))
        for part in (order[i:i + settings.batch] for i in range(0, len(order), settings.batch)):
            part = part[bounds[part + 1] > bounds[part]]
            if not len(part):
                continue
            counts = bounds[part + 1] - bounds[part]
            begin = np.cumsum(counts) - counts
            at = np.arange(counts.sum()) + np.repeat(bounds[part] - begin, counts)
            feature, share = ids[at], shares[at]
            mean = np.add.reduceat(vectors[feature] * share[:, None], begin)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - truth[part]) / len(part)
            to_mean = error @ layer.T
            distinct, slot = np.unique(feature, return_inverse=True)
            owner = np.repeat(np.arange(len(part)), counts)
            step = np.stack([np.bincount(slot, share * to_mean[owner, d], len(distinct)) for d in range(settings.dimensions)], 1).astype(np.float32)
            seen[distinct] += (step ** 2).mean(1)
            vectors[distinct] -= settings.rate * step / np.sqrt(seen[distinct])[:, None]
            for value, slope, total in ((layer, mean.T @ error, seen_layer), (bias, error.sum(0), seen_bias)):
                total += slope ** 2
                value -= 0.1 * settings.rate * slope / np.sqrt(total)
    odds_shift = np.log(positive_share / (1 - positive_share)) - np.log(sample_share / (1 - sample_share))
    return SubwordModel(settings.features, vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0] + odds_shift))


def fit(docs: DataFrame, labels: DataFrame, label_column: str, settings: TrainingSettings,
        id_column: str = "doc_id", text_column: str = "text") -> SubwordModel:
    """Learn from a bounded sample of the labelled documents: the first ``documents_per_class`` of
    each class in the order of a hash of the id.  Rows without a label, id or text teach nothing."""
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
    counts = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    sample = None
    for label in (0, 1):
        rows = known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(settings.documents_per_class)
        sample = rows if sample is None else sample.unionByName(rows)
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).where("_text is not null")
            .join(F.broadcast(sample.distinct()), "_id")  # at most twice documents_per_class rows
            .select("_id", "_label", "_text").toPandas().sort_values(["_id", "_label", "_text"]))
    positive = (counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2)
    return train(pa.array(rows._text, pa.string()), rows._label.to_numpy(dtype=np.int64), positive, settings)


def scores(docs: DataFrame, model: SubwordModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability of label 1.  The whole text counts;
    null and empty texts get the score of a text without features."""
    share_code(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held.value.score(batch.column(1)))], names=[id_column, "score"])

    rows = docs.select(F.col(id_column), F.col(text_column))
    return rows.mapInArrow(score, f"{id_column} {rows.dtypes[0][1]}, score double")
