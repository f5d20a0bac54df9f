"""A quality classifier on subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A text is represented
by its mean embedding, which a softmax layer maps to label probabilities. Both layers are trained with
stochastic gradient descent on a bounded sample. Scoring uses the full text and requires no shuffle.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tunemart.llm.arrays import code_points
from tunemart.llm.examples import sample_labelled_documents
from tunemart.llm.expressions import null_to_empty
from tunemart.storage.scratch import materialize, release

BUCKET_BITS = 18
CHAR_NGRAM_SIZES = (3, 4, 5)
WORD_NGRAM_SIZES = (1, 2)
# Mean pooling cannot detect repetition, so from its third occurrence an n-gram also counts toward a reserved feature.
REPETITION_NGRAM_SIZES = (2, 3, 4)

_NUM_FEATURES = (1 << BUCKET_BITS) + len(REPETITION_NGRAM_SIZES)
# Features take ten times the memory of their text, so only a few examples are cached between gradient steps.
_CACHED_BAGS = 400
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` and ``max_bytes`` cap the sample; ``updates`` is the number of gradient steps."""

    max_examples: int = 5000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    updates: int = 10_000
    learning_rate: float = 4.0
    seed: int = 0


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature embeddings and the output weights that map a mean embedding to logits for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), where 1 is high quality. With no labels, all scores are 0.5."""
    sample = materialize(
        sample_labelled_documents(documents, labels, config.max_examples)
    )
    sizes = sample.select("doc_id", octet_length("text").alias("bytes")).filter(
        col("bytes") <= config.max_bytes
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= config.max_bytes
    )
    examples = (
        sample.join(broadcast(within_budget), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    release(sample)
    return _fit_sgd(examples["text"], examples["label"].to_pylist(), config)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the row's ``text``. Null or empty text scores 0.5."""
    return documents.withColumn("score", _score_column(documents.sparkSession, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)


def get_feature_indices(text: str) -> np.ndarray:
    """Return the embedding index of each feature in the text, with one entry per occurrence."""
    word_hashes = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint32)
    word_ngrams = _hash_ngrams(
        word_hashes, max(*WORD_NGRAM_SIZES, *REPETITION_NGRAM_SIZES)
    )
    char_ngrams = _hash_ngrams(code_points(f" {text} "), max(CHAR_NGRAM_SIZES))
    hashes = np.concatenate(
        [
            *(word_ngrams[n] for n in WORD_NGRAM_SIZES),
            *(char_ngrams[n] for n in CHAR_NGRAM_SIZES),
        ]
    )
    sorted_ngrams = (np.sort(word_ngrams[n]) for n in REPETITION_NGRAM_SIZES)
    repeat_counts = [
        np.count_nonzero(ngrams[2:] == ngrams[:-2]) for ngrams in sorted_ngrams
    ]
    reserved_indices = np.arange(1 << BUCKET_BITS, _NUM_FEATURES, dtype=np.uint32)
    return np.concatenate(
        [
            hashes >> np.uint32(32 - BUCKET_BITS),
            np.repeat(reserved_indices, repeat_counts),
        ]
    )


def _hash_ngrams(symbols: np.ndarray, max_n: int) -> dict[int, np.ndarray]:
    ngrams = {1: symbols * _HASH_MULTIPLIER}
    for n in range(2, max_n + 1):
        ngrams[n] = (ngrams[n - 1][:-1] ^ symbols[n - 1 :]) * _HASH_MULTIPLIER
    return ngrams


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


def _fit_sgd(
    texts: pa.ChunkedArray, labels: Sequence[int], config: TrainingConfig
) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((_NUM_FEATURES, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    get_features = lru_cache(_CACHED_BAGS)(
        lambda example_idx: _bag_of_features(texts[example_idx].as_py())
    )
    order = rng.permutation(config.updates) % len(labels) if labels else ()
    for step, example_idx in enumerate(order):
        (indices, weights), learning_rate = get_features(
            example_idx
        ), config.learning_rate * (1 - step / config.updates)
        vectors = embeddings.take(indices, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[labels[example_idx]] -= 1
        embeddings[indices] = vectors - np.outer(
            weights, learning_rate * (output @ error)
        )
        output -= learning_rate * np.outer(mean, error)
    return QualityModel(embeddings, output)


def _bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = np.unique(get_feature_indices(text), return_counts=True)
    return indices, (counts / max(counts.sum(), 1)).astype(np.float32)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    # Both layers are linear, so broadcast only their product, whose size is fixed by BUCKET_BITS.
    broadcast_logits = spark.sparkContext.broadcast(
        np.ascontiguousarray((model.embeddings @ model.output).T)
    )

    def predict_probability(text: str) -> float:
        indices = get_feature_indices(text)
        logit_sums = np.array(
            [logits.take(indices).sum(dtype=float) for logits in broadcast_logits.value]
        )
        return _softmax(logit_sums / max(len(indices), 1))[1]

    @arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [predict_probability(text.as_py()) for text in texts], pa.float64()
        )

    return quality_udf(null_to_empty("text"))
