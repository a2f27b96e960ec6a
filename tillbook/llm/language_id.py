"""Language identification using string-kernel ridge regression.

The kernel counts the character n-grams, of all lengths up to a maximum, that two texts share,
normalised so that self-similarity is 1 (the blended-spectrum presence kernel of Ionescu, Popescu
and Cahill, 2014). One one-vs-rest regression is fitted per language. Texts are compared only with a
few landmark texts (the Nyström method), which keeps the linear system small and lets the executors
compute its partial sums.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct, when

from tillbook.llm.batches import (
    byte_lengths,
    map_texts,
    hash_char_ngrams,
    iter_batch_slices,
)
from tillbook.llm.documents import unpack_rows
from tillbook.llm.examples import sample_training_examples

UNDETERMINED = "und"

_BATCH_BYTES = 1 << 20
_MATRIX_CELLS = 1 << 22
# The training sample is bounded, so also cap the number of partial sums collected to the driver.
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class SpectrumKernelConfig:
    """Kernel feature settings: lowercase n-grams up to length ``longest``, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    @property
    def batch_rows(self) -> int:
        return max(1, _MATRIX_CELLS >> self.bits)

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean presence matrix with one row per text and one column per n-gram hash."""
        matrix = np.zeros(len(texts) << self.bits, bool)
        for row_indices, hashes in hash_char_ngrams(
            pc.utf8_lower(texts), range(1, self.longest + 1)
        ):
            matrix[row_indices << self.bits | hashes >> (32 - self.bits)] = True
        return matrix.reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageModel:
    """Regression coefficients, projected from the landmarks to per-n-gram weights."""

    spectrum: SpectrumKernelConfig
    languages: list[str]
    weights: np.ndarray
    known: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the language with the highest response and a confidence score for each text.

        The score is that language's share of all positive responses, capped at the fraction of the
        text's n-grams seen in the landmarks. A script not seen in training therefore scores near 0.
        """
        presence = self.spectrum.presence(texts)
        responses = presence.astype(np.float32) @ self.weights
        positive = np.maximum(responses, 0).astype(np.float64)
        shares = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1)

        # Some unseen n-grams collide with known columns, so scale up the observed unseen fraction.
        bits = np.packbits(presence, axis=1)
        unseen_mask = np.packbits(~self.known)
        n_unseen, n_total = (
            np.bitwise_count(x).sum(axis=1) for x in (bits & unseen_mask, bits)
        )
        oov_rate = n_unseen / n_total / max(1 - self.known.mean(), np.finfo(float).eps)
        scores = pa.array(np.clip(1 - oov_rate, 0, shares))
        predictions = pa.array(self.languages, pa.string()).take(
            responses.argmax(axis=1)
        )
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    max_per_language: int = 3_000,
    num_landmarks: int = 256,
    reg_param: float = 1e-4,
    spectrum: SpectrumKernelConfig = SpectrumKernelConfig(),
) -> LanguageModel:
    """Fit a model predicting ``lang`` from ``text`` on up to ``max_per_language`` documents each.

    ``num_landmarks`` is split evenly across languages. Rows with a null id, a null language or no
    letters are ignored. If no rows remain, the model predicts undetermined for every text.
    """
    labels = labelled_docs.select("doc_id", col("lang").alias("label"))
    examples = sample_training_examples(
        labelled_docs.filter(_has_letter("text")), labels, max_per_language
    )
    train_df = examples.rows.withColumn("text", make_valid_utf8("text"))
    landmark_quota = max(1, num_landmarks // max(1, len(examples.labels)))
    landmarks = _collect_presence_vectors(
        train_df.filter(col("draw") <= landmark_quota), spectrum
    )
    known = landmarks.any(axis=0)
    if not len(landmarks):
        return LanguageModel(
            spectrum, [UNDETERMINED], np.zeros((len(known), 1), "f4"), known
        )

    active_cols = np.flatnonzero(known)
    landmarks = landmarks[:, active_cols]
    gram, moments, count = _compute_normal_equations(
        train_df, landmarks, active_cols, len(examples.labels), spectrum
    )
    features = _l2_normalize_rows(landmarks, landmarks)
    penalty = reg_param * count * (features @ features.T)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    weights = np.zeros((1 << spectrum.bits, len(examples.labels)))
    weights[active_cols] = features.T @ coefficients.astype(np.float32)
    # Quantise to small integers, which sum exactly in float32, so scores do not depend on batching.
    weights = np.trunc(weights * 2**24 / np.abs(weights).sum(axis=0).max())
    return LanguageModel(spectrum, examples.labels, weights.astype(np.float32), known)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full text.

    Null texts and texts with no letters get ``und`` with score 0. Ties go to the language that
    sorts first. Rows are scored independently, so null ids and duplicates do not affect the result.
    """
    prediction = map_texts(
        model.classify,
        "struct<language: string, score: double>",
        "text",
        _BATCH_BYTES,
        model.spectrum.batch_rows,
    )
    has_letter = _has_letter("row.text")
    outputs = {
        "lang_pred": when(has_letter, col("found.language")).otherwise(UNDETERMINED),
        "score": when(has_letter, col("found.score")).otherwise(0.0),
    }
    return unpack_rows(
        docs.select(struct("*").alias("row"), prediction.alias("found")), outputs
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` with at least ``min_score``.

    Defaults to all the model's languages. Null texts and texts with no letters are always dropped.
    """
    accepted = set(model.languages if languages is None else languages) - {UNDETERMINED}
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return unpack_rows(
        scored.filter(col("lang_pred").isin(accepted) & (col("score") >= min_score))
    )


def _has_letter(col_name: str) -> Column:
    return col(col_name).rlike(r"\p{L}")


def _l2_normalize_rows(submatrix: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Divide a column subset of a presence matrix by the L2 norms of the full matrix's rows."""
    return submatrix / np.sqrt(
        np.count_nonzero(matrix, axis=1, keepdims=True), dtype=np.float32
    )


def _collect_presence_vectors(
    df: DataFrame, spectrum: SpectrumKernelConfig
) -> np.ndarray:
    """Collect the distinct presence vectors of a small DataFrame, sent as packed bits, not text."""

    def pack_presence(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(spectrum.presence(batch), axis=1)), pa.binary()
        )

    bits = map_texts(pack_presence, "binary", "text", _BATCH_BYTES, spectrum.batch_rows)
    buffer = b"".join(sorted({bytes(row[0]) for row in df.select(bits).collect()}))
    return (
        np.unpackbits(np.frombuffer(buffer, np.uint8))
        .view(bool)
        .reshape(-1, 1 << spectrum.bits)
    )


def _compute_normal_equations(
    df: DataFrame,
    landmarks: np.ndarray,
    active_cols: np.ndarray,
    num_languages: int,
    spectrum: SpectrumKernelConfig,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return K'K, K'Y and the example count, for example-landmark kernels K and one-hot labels Y."""
    size = len(landmarks)
    packed_landmarks = np.packbits(landmarks, axis=1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        presence = np.unpackbits(packed_landmarks, axis=1, count=len(active_cols))
        features = _l2_normalize_rows(presence, presence).T
        total = np.zeros((size + num_languages,) * 2)
        for batch in batches:
            for chunk in iter_batch_slices(
                byte_lengths(batch["text"]), _BATCH_BYTES, spectrum.batch_rows
            ):
                presence = spectrum.presence(batch["text"][chunk])
                kernels = (
                    _l2_normalize_rows(presence.take(active_cols, axis=1), presence)
                    @ features
                )
                augmented = np.hstack(
                    [kernels, np.eye(num_languages)[batch["label"][chunk].to_numpy()]]
                )
                total += augmented.T @ augmented
        yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = (
        df.coalesce(_TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row["sums"]) for row in partial_sums).reshape(
        size + num_languages, -1
    )
    return total[:size, :size], total[:size, size:], np.trace(total[size:, size:])
