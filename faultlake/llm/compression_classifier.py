"""Score text quality by comparing compression ratios under dictionaries trained on good and bad examples.

Text that resembles the good examples compresses better with their Zstandard dictionary. The size difference per input
byte is converted to a probability by logistic calibration on labelled documents held out from both dictionaries. The
compression ratio itself is a second feature: text that repeats one word compresses to almost nothing with either
dictionary, so its size difference is uninformative. No tokenizer is used, so the classifier is language-agnostic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.llm.batches import map_texts, get_utf8_buffers
from faultlake.llm.columns import null_to_empty
from faultlake.scratch import rewritten

# In a long text, back-references soon outweigh the dictionary, so compress in chunks and sum the sizes.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training data and dictionaries.

    Up to `sample_size` labelled documents are sampled by ID hash. Half of each class trains that class's dictionary,
    using excerpts of up to `excerpt_chars` characters. The full texts of the other half are used for calibration.
    """

    sample_size: int = 8000
    excerpt_chars: int = 4096
    dictionary_bytes: int = 32768


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: the bytes saved by the good dictionary and the smaller compressed size.

        Both are normalized by the text's length in bytes and are 0 for an empty text.
        """
        compressors = [
            _create_compressor(dictionary).compress
            for dictionary in (self.bad, self.good)
        ]
        data, offsets = get_utf8_buffers(texts)
        compressed_sizes = []
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            chunks = _split_into_chunks(data.data[start:end])
            compressed_sizes.append(
                [
                    sum(len(compress(chunk)) for chunk in chunks)
                    for compress in compressors
                ]
            )
        bad_ratio, good_ratio = np.array(compressed_sizes).T / np.maximum(
            np.diff(offsets), 1
        )
        return np.array([bad_ratio - good_ratio, np.minimum(bad_ratio, good_ratio)])


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    weights: tuple[float, float]
    intercept: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each document, returning `doc_id`, a `score` from 0 to 1 and the compression ratio `difference`.

        The score is based solely on the full text, with nulls treated as empty. Duplicate rows are each scored, and
        `doc_id` may be null.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = self.dictionaries.evidence(texts)
            # Avoid a matrix product, whose floating-point rounding would depend on a text's position in the batch.
            log_odds = self.intercept + sum(
                weight * values for weight, values in zip(self.weights, features)
            )
            return [_sigmoid(log_odds), features[0]]

        return map_texts(
            docs_df,
            "text",
            score_batch,
            "score double, difference double",
            keep=["doc_id"],
        )


def train_classifier(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Train a classifier from `labels_df`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    Other label values, null IDs, IDs with conflicting labels and IDs with no matching document are excluded. If an ID
    has multiple texts, the first in sort order is used. A class with no examples gets an empty dictionary; with no
    examples at all, every score is 0.5. The corpus is scanned once and is not shuffled.
    """
    valid_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    sample = (
        valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.sample_size)
        .toArrow()
    )
    is_good = sample["label"].to_numpy() == 1
    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    sample_df = docs_df.sparkSession.createDataFrame(
        sample.append_column("calibrates", pa.array(rank_in_class % 2 == 0))
    )
    examples_df = rewritten(
        docs_df.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label", "calibrates")
        .agg(F.min("text").alias("text"))
    )

    dictionaries = _build_dictionaries(examples_df.filter("NOT calibrates"), config)
    features_df = map_texts(
        examples_df.filter("calibrates"),
        "text",
        dictionaries.evidence,
        "difference double, size double",
        keep=["label"],
    )
    calibration_data = np.array(sorted(features_df.collect()), float).reshape(-1, 3)
    *weights, intercept = _calibrate(
        calibration_data[:, 1:], calibration_data[:, 0]
    ).tolist()
    return CompressionClassifier(dictionaries, tuple(weights), intercept)


def _build_dictionaries(
    examples_df: DataFrame, config: TrainingConfig
) -> CompressionDictionaries:
    n_start_positions = (
        F.greatest(F.length("text") - config.excerpt_chars, F.lit(0)) + 1
    )
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), n_start_positions) + 1, config.excerpt_chars
    ).cast("binary")
    rows = sorted(
        examples_df.select(F.xxhash64("text"), "label", excerpt).distinct().collect()
    )

    def build_dictionary(target_label: int) -> bytes:
        chunks = [
            chunk
            for _, label, text in rows
            if label == target_label
            for chunk in _split_into_chunks(bytes(text))
        ]
        if sum(map(len, chunks)) < 4 * config.dictionary_bytes:
            # Not enough data to train on, so use the raw text as the dictionary.
            return b"".join(chunks)[-config.dictionary_bytes :]
        return zstandard.train_dictionary(
            config.dictionary_bytes, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()

    return CompressionDictionaries(bad=build_dictionary(0), good=build_dictionary(1))


def _split_into_chunks(text: bytes | memoryview) -> list:
    """Split `text` into nearly equal chunks to avoid a short final chunk dominated by frame overhead."""
    n_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_dict_id=False,
        write_content_size=False,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to labels smoothed by class size (Platt scaling). Return the weights and intercept."""
    if len(labels) == 0:
        return np.zeros(features.shape[1] + 1)
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    ridge = 0.1 * np.eye(design_matrix.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = _sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + ridge
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + ridge @ weights
        )
        weights -= step / max(1, np.abs(step).max())
    return np.append(weights[:-1] / std, weights[-1] - weights[:-1] @ (mean / std))
