"""Score text quality with logistic regression over hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013), whose L1 penalty leaves most weights at exactly zero. In each epoch, shards of the examples are
trained in parallel from the same initial state, and Spark averages their updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, rint, xxhash64

from opsmart.llm.frames import broadcast_if_small, sample_by_hash, with_fields
from opsmart.llm.words import (
    ngram_hashes,
    record_slices,
    sorted_distinct,
    split_words,
    text_slices,
    word_hashes,
)
from opsmart.llm.workers import ship_library
from opsmart.sources.scratch import materialize

_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode(),
    b"a" * 26 + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Maps a text to a sparse vector of `2**bits` hashed features and a few fixed ones.

    The hashed features are word n-grams of length 1 to `order`, preserving case and punctuation, and word
    shapes such as 'Aaa00!'. Each value is the square root of the feature's relative frequency, so the hashed
    features have unit L2 norm. Feature 0 is the intercept, followed by the fraction of duplicate n-grams for
    each order. Shape and repetition features generalize to words not seen in training.
    """

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of features."""
        return 1 + self.order + 2**self.bits

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct feature indices and their values for each text."""
        fixed_indices = np.arange(1 + self.order)
        words = split_words(texts)
        shapes = words._replace(
            vocabulary=[
                b" " + word.translate(_WORD_SHAPE_TABLE) for word in words.vocabulary
            ]
        )
        for hashes, shape_hashes in zip(word_hashes(words), word_hashes(shapes)):
            ngrams_by_order = [
                ngram_hashes(hashes, n) for n in range(1, self.order + 1)
            ]
            repeat_ratios = [
                1 - len(sorted_distinct(ngrams)) / len(ngrams) if len(ngrams) else 0
                for ngrams in ngrams_by_order
            ]
            buckets = (
                np.concatenate((*ngrams_by_order, shape_hashes)) >> (64 - self.bits)
            ).astype(np.int32)
            hashed_indices, counts = np.unique(buckets, return_counts=True)
            values = np.sqrt(counts / max(len(buckets), 1))
            yield np.concatenate(
                (fixed_indices, hashed_indices + len(fixed_indices))
            ), np.concatenate(([1, *repeat_ratios], values))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate `alpha / (beta + sqrt(sum of squared gradients))` and L1/L2 penalties."""

    alpha: float = 6.0
    beta: float = 0.3
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss, given FTRL's per-feature accumulators `z` and `n`."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the two rows of `state` (`z` and `n`) in place with one example."""
        z, n = state[0, indices], state[1, indices]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = updated_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A sparse linear model: the nonzero `weights` and their indices in `features`."""

    hashing: HashedNgrams
    features: np.ndarray
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "label",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 40_000,
    shard_examples: int = 4_000,
    epochs: int = 3,
    hashing: HashedNgrams = HashedNgrams(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit the model on the documents that `labels` marks as good (1) or bad (0).

    At most `max_examples` labelled keys are sampled by hash, each with its full text. The model does not
    depend on input partitioning. Null keys and labels other than 0 and 1 are ignored, multiple labels for
    a key are averaged, and null text is treated as empty. With no training examples, every score is 0.5.
    """
    ship_library(documents.sparkSession)
    valid_labels_df = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    valid_labels_df = valid_labels_df.filter(
        col("key").isNotNull() & col("label").isin(0, 1)
    )
    mean_labels_df = valid_labels_df.groupBy("key").agg(avg("label").alias("label"))
    sampled_labels_df = materialize(
        sample_by_hash(mean_labels_df, xxhash64("key"), max_examples)
    )
    num_labels = sampled_labels_df.count()
    num_shards = max(1, math.ceil(num_labels / shard_examples))
    examples_df = materialize(
        documents.select(col(key).alias("key"), col(text).alias("text"))
        .join(broadcast_if_small(sampled_labels_df, num_labels), "key")
        .withColumn("shard", pmod(F.hash("key"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", xxhash64("key"), "text")
    )

    state = np.zeros((2, hashing.size))
    for _ in range(epochs):
        state += _train_epoch(examples_df, state, hashing, ftrl) / num_shards
    weights = ftrl.weights(*state)
    nonzero_indices = np.flatnonzero(weights)
    return QualityModel(hashing, nonzero_indices, weights[nonzero_indices])


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add `score` (the probability that the full text is good) and `predicted` (1 if `score >= threshold`).

    The score depends only on the text, so identical texts get identical scores. Null or empty text is scored
    by the intercept alone. Returns one row per input row, without a shuffle. Existing columns with the same
    names are overwritten.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("struct<score:double,predicted:int>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(model.hashing.size)
        weights[model.features] = model.weights
        for texts in text_slices(batches):
            scores = np.array(
                [
                    _logistic(weights[indices] @ values)
                    for indices, values in model.hashing.vectors(texts)
                ]
            )
            yield pa.StructArray.from_arrays(
                [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
            )

    return with_fields(documents, score(col(text)))


def _train_epoch(
    examples_df: DataFrame, state: np.ndarray, hashing: HashedNgrams, ftrl: FtrlParams
) -> np.ndarray:
    """Run one epoch and return the `state` deltas summed over all shards. Collects at most one row per feature."""
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in record_slices(batches)
            for row in zip(
                batch["shard"].to_pylist(),
                batch["label"].to_pylist(),
                hashing.vectors(batch["text"]),
            )
        )
        for _, shard_rows in groupby(rows, lambda row: row[0]):
            local_state = broadcast_state.value.copy()
            for _, label, (indices, values) in shard_rows:
                ftrl.learn(local_state, indices, values, label)
            local_state -= broadcast_state.value
            changed = np.flatnonzero(local_state.any(axis=0))
            yield pa.record_batch(
                [changed, local_state[0, changed], local_state[1, changed]],
                ["feature", "pull", "squares"],
            )

    deltas_df = examples_df.select("shard", "label", "text").mapInArrow(
        train_partition, "feature long, pull double, squares double"
    )
    # Sum as fixed-point integers so that the result does not depend on the order in which shards arrive.
    scale = 2.0**32
    sum_exprs = [
        (F.sum(rint(col(name) * scale).cast("long")) / scale).alias(name)
        for name in ("pull", "squares")
    ]
    totals = deltas_df.groupBy("feature").agg(*sum_exprs).toArrow()
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, totals["feature"].to_numpy()] = [
        totals["pull"].to_numpy(),
        totals["squares"].to_numpy(),
    ]
    return total_delta


def _logistic(margin: float) -> float:
    return 1 / (1 + math.exp(min(-margin, 700)))
