"""A text classifier based on learned subword embeddings, used to score document quality.

Word and character n-grams are hashed into an embedding table. A document is represented by its mean
embedding, which a softmax layer maps to class probabilities (Joulin, Grave, Bojanowski and Mikolov,
"Bag of tricks for efficient text classification", 2017). Both layers are trained with stochastic
gradient descent: in each epoch, tasks train on shards of the sample and their models are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod

from tillbook.llm.batches import map_texts, hash_char_ngrams, hash_words
from tillbook.llm.examples import sample_training_examples


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``per_label`` caps the number of documents sampled per label."""

    per_label: int = 4_000
    bucket_bits: int = 17
    dimensions: int = 8
    ngram_sizes: range = range(3, 6)
    epochs: int = 6
    learning_rate: float = 0.5
    # Number of examples per label that one task trains on in an epoch.
    shard_size: int = 1_000
    seed: int = 42


@dataclass(frozen=True)
class SubwordModel:
    """A model with one embedding per hash bucket and one output layer column per label."""

    labels: list
    ngram_sizes: range
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def subwords(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, hash buckets) for words, bigrams and character n-grams.

        A bigram's hash is the difference of its word hashes, so all bigrams that repeat a word
        share one embedding.
        """
        bucket_bits = len(self.embeddings).bit_length() - 1
        rows, hashes = hash_words(texts)
        yield rows, (hashes >> (64 - bucket_bits)).astype(np.uint32)
        is_same_row = rows[1:] == rows[:-1]
        yield rows[1:][is_same_row], (
            np.diff(hashes)[is_same_row] >> (64 - bucket_bits)
        ).astype(np.uint32)
        for rows, hashes in hash_char_ngrams(texts, self.ngram_sizes):
            yield rows, hashes >> (32 - bucket_bits)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with one row per text and one column per label."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros((len(texts), 1))
        for rows, buckets in self.subwords(texts):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            vectors = self.embeddings.take(buckets, axis=0)
            for row, start, stop in zip(rows[starts], starts, [*starts[1:], len(rows)]):
                sums[row] += np.ones(stop - start, np.float32) @ vectors[start:stop]
                counts[row] += stop - start
        return _softmax(sums / np.maximum(counts, 1) @ self.output + self.bias)

    def learn(self, text: pa.Array, label: int, learning_rate: float) -> None:
        """Apply one in-place SGD step on the cross-entropy loss of a single text."""
        all_buckets = np.concatenate([buckets for _, buckets in self.subwords(text)])
        buckets, counts = np.unique(all_buckets, return_counts=True)
        weights = (counts / max(len(all_buckets), 1)).astype(np.float32)
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ self.output + self.bias)
        error[label] -= 1
        # Normalize so that the update to the mean embedding is independent of text length.
        step_sizes = (
            learning_rate * weights / max(weights @ weights, np.finfo(np.float32).tiny)
        )
        self.embeddings[buckets] = vectors - np.outer(step_sizes, self.output @ error)
        self.output[:] -= (
            learning_rate * np.outer(hidden, error) / max(1.0, hidden @ hidden)
        )
        self.bias[:] -= learning_rate * error

    def flat(self) -> np.ndarray:
        """Return a copy of all parameters, flattened into one vector."""
        return np.concatenate([self.embeddings, self.output, self.bias], axis=None)

    def with_flat(self, params: np.ndarray) -> "SubwordModel":
        """Return a model of the same shape, loaded from a vector in the layout of ``flat``."""
        split_indices = np.cumsum([self.embeddings.size, self.output.size])
        embeddings, output, bias = np.split(params.astype(np.float32), split_indices)
        embeddings = embeddings.reshape(self.embeddings.shape)
        output = output.reshape(-1, len(bias))
        return replace(self, embeddings=embeddings, output=output, bias=bias)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model to predict ``label`` from document text, given (doc_id, label) rows.

    Null labels and labels with no matching document are ignored. The bias is corrected so that
    labels downsampled by the ``per_label`` cap retain their true prior.
    """
    examples = sample_training_examples(docs, labels, config.per_label)
    output_shape = config.dimensions, len(examples.labels)
    output = np.random.default_rng(config.seed).normal(
        0, output_shape[0] ** -0.5, output_shape
    )
    model = SubwordModel(
        examples.labels,
        config.ngram_sizes,
        np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        output.astype(np.float32),
        np.zeros(len(examples.labels), np.float32),
    )
    sample_counts = np.minimum(examples.counts, config.per_label)
    num_shards = -(-int(sample_counts.max(initial=1)) // config.shard_size)
    for epoch in range(config.epochs):
        sharded_df = examples.rows.withColumn(
            "shard", pmod(F.hash("draw", lit(epoch)), num_shards)
        )
        model = _train_epoch(sharded_df, model, epoch, config)
    return replace(
        model, bias=model.bias + np.log(np.divide(examples.counts, sample_counts))
    )


def score_documents(
    docs: DataFrame, model: SubwordModel, label: object = 1, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of ``label``, and ``predicted``: 1 if score >= threshold, else 0.

    The score depends only on the full text, so null ids and duplicate rows do not affect it. A null
    or empty text has no subwords and is scored by the bias alone. A label not seen in training
    scores 0, or 0.5 if the model has no labels at all.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts)[:, model.labels.index(label)])

    default_score = lit(0.0 if model.labels else 0.5)
    scored_df = docs.withColumn(
        "score",
        (
            map_texts(score_batch, "double", "text")
            if label in model.labels
            else default_score
        ),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train_epoch(
    sharded_df: DataFrame, model: SubwordModel, epoch: int, config: TrainingConfig
) -> SubwordModel:
    """Train a copy of the model on each shard and average the copies, weighted by example count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("label", "draw", "text")]
        )
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        local_model = model.with_flat(model.flat())
        order = np.random.default_rng([config.seed, epoch]).permutation(len(shard))
        for step, row in enumerate(order):
            progress = (epoch + step / len(order)) / config.epochs
            local_model.learn(
                texts[row : row + 1], labels[row], config.learning_rate * (1 - progress)
            )
        return pa.table(
            {"examples": [len(shard)], "parameters": [local_model.flat().tobytes()]}
        )

    shards = sharded_df.withColumn("text", make_valid_utf8("text")).groupBy("shard")
    results = shards.applyInArrow(
        train_shard, "examples bigint, parameters binary"
    ).collect()
    if not results:
        return model
    shard_params = [
        np.frombuffer(result["parameters"], np.float32) for result in results
    ]
    return model.with_flat(
        np.average(shard_params, 0, [result["examples"] for result in results])
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
