"""A text classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Word unigrams, bigrams and character n-grams are hashed into an embedding table. Each document is represented by the
weighted average of its embeddings, which a softmax layer maps to class probabilities. Both layers are trained with
stochastic gradient descent (SGD) on a bounded sample. Scoring maps over full texts and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from cartwarden.llm import arrays
from cartwarden.workspace import Scratch

# Two embedding rows are reserved. One is a bias feature in every document, so even empty documents have a vector.
# The other represents any word trigram already seen in the document, which captures repetition even for
# out-of-vocabulary words.
_DOCUMENT_ROW = 0
_REPEAT_ROW = 1
_RESERVED_ROWS = 2

# A document's sparse features: its distinct embedding row indices and their weights in the average.
_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: the n-gram sizes to extract and the number of embedding table rows."""

    table_rows: int = 2**18
    word_grams: tuple[int, ...] = (1, 2)
    character_grams: tuple[int, ...] = (2, 3, 4)

    def occurrences(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (embedding row per occurrence, per-text offsets, per-text weights) for each feature group.

        All n-gram groups are weighted equally in a document's average, so character n-grams don't dominate word
        n-grams. The weight of a text's repeated fraction is assigned to `_REPEAT_ROW` instead.
        """
        data, offsets = arrays.to_utf8_bytes(texts)
        # Pad each text with spaces so that every word has a boundary marker on both sides.
        data = np.insert(
            np.where(arrays.is_whitespace(data), np.uint8(0x20), data), offsets, 0x20
        )
        offsets = offsets + np.arange(len(offsets))
        hasher, (starts, ends) = arrays.SpanHasher(data), arrays.find_word_spans(
            data, offsets
        )
        word_hasher = arrays.SpanHasher(hasher.spans(starts, ends))
        word_offsets = np.searchsorted(starts, offsets)

        ngram_groups = [
            _hash_word_ngrams(word_hasher, word_offsets, size)
            for size in self.word_grams
        ]
        ngram_groups += _hash_char_ngrams(hasher, data, offsets, self.character_grams)
        group_weight = 1 / (len(ngram_groups) + 1)
        repetition_ratio = _repetition_ratio(
            *_hash_word_ngrams(word_hasher, word_offsets, 3)
        )
        for hashes, group_offsets in ngram_groups:
            yield self._rows(hashes), group_offsets, group_weight * (
                1 - repetition_ratio
            ) / np.maximum(np.diff(group_offsets), 1)
        unit_offsets = np.arange(len(texts) + 1)
        yield np.full(len(texts), _REPEAT_ROW), unit_offsets, (
            1 - group_weight
        ) * repetition_ratio
        yield np.full(len(texts), _DOCUMENT_ROW), unit_offsets, np.full(
            len(texts), group_weight
        )

    def bags(self, texts: pa.Array) -> Iterator[_FeatureBag]:
        for text_slice in arrays.iter_text_slices(texts):
            feature_groups = list(self.occurrences(texts[text_slice]))
            for doc_index in range(text_slice.stop - text_slice.start):
                doc_rows = [
                    rows[offsets[doc_index] : offsets[doc_index + 1]]
                    for rows, offsets, _ in feature_groups
                ]
                feature_weights = np.repeat(
                    [weights[doc_index] for _, _, weights in feature_groups],
                    [len(rows) for rows in doc_rows],
                )
                unique_rows, inverse_indices = np.unique(
                    np.concatenate(doc_rows), return_inverse=True
                )
                yield unique_rows.astype(np.int32), np.bincount(
                    inverse_indices, feature_weights
                ).astype(np.float32)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        high_bits = (hashes >> np.uint64(32)).view(np.int64)
        return _RESERVED_ROWS + (high_bits * (self.table_rows - _RESERVED_ROWS) >> 32)


def _hash_word_ngrams(
    word_hasher: arrays.SpanHasher, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = arrays.expand_ranges(offsets[:-1], counts)
    return word_hasher.spans(starts, starts + size), arrays.lengths_to_offsets(counts)


def _hash_char_ngrams(
    hasher: arrays.SpanHasher,
    data: np.ndarray,
    offsets: np.ndarray,
    sizes: tuple[int, ...],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    spaces_before = arrays.lengths_to_offsets(data[char_offsets[:-1]] == 0x20)
    for size in sizes:
        count = max(len(char_offsets) - size, 0)
        within_word_indices = np.flatnonzero(
            spaces_before[size - 1 :][:count] <= spaces_before[1:][:count]
        )
        starts = char_offsets[within_word_indices]
        yield hasher.spans(
            starts, char_offsets[within_word_indices + size]
        ), np.searchsorted(starts, offsets)


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    distinct_counts = [
        np.count_nonzero(np.diff(np.sort(doc_hashes))) + 1
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    return 1 - distinct_counts / np.maximum(np.diff(offsets), 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    Whole labeled documents are sampled in hash order, up to `max_documents` documents and `max_bytes` of text.
    These limits bound training time and memory regardless of corpus size.
    """

    max_documents: int = 20_000
    max_bytes: int = 12 * 2**20
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 8_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: an embedding table and a softmax layer that maps document vectors to labels 0 and 1."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as an empty text."""
        # Averaging and the output layer are both linear, so tasks only need each embedding's log-odds contribution.
        features = self.features
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            logits = np.zeros(len(texts))
            for text_slice in arrays.iter_text_slices(texts):
                for rows, offsets, weights in features.occurrences(texts[text_slice]):
                    doc_indices = arrays.offsets_to_row_indices(offsets)
                    logits[text_slice] += weights * np.bincount(
                        doc_indices, log_odds[rows[: len(doc_indices)]], len(weights)
                    )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return quality_score(text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the rows of `docs` (doc_id, text) whose `label_col` in `labels` is 0 or 1.

    Other labels, null ids and extra columns are ignored. Rows are deduplicated, and conflicting labels resolve
    to 0. If no documents are labeled, the model scores every text 0.5. Training is deterministic regardless of
    input partitioning.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for batch in batches:
            bags += features.bags(batch["text"])
            targets += batch["label"].to_pylist()
        layers = _descend(bags, np.array(targets), features.table_rows, training)
        yield pa.record_batch(
            [[layer.tobytes()] for layer in layers], ["embeddings", "output"]
        )

    with Scratch(docs.sparkSession) as scratch:
        sample_df = _sample_training_data(
            docs.select("doc_id", "text"), valid_labels, training, scratch
        )
        # SGD is sequential, so train on the bounded sample in a single task and collect only the model.
        sorted_df = sample_df.repartition(1).sortWithinPartitions("doc_id")
        model_rows = sorted_df.mapInArrow(
            fit, "embeddings binary, output binary"
        ).collect()
    if not model_rows:
        return SubwordClassifier(
            features, *_descend([], np.array([]), features.table_rows, training)
        )
    embeddings, output_weights = (
        np.frombuffer(layer, np.float32) for layer in model_rows[0]
    )
    return SubwordClassifier(
        features,
        embeddings.reshape(features.table_rows, -1),
        output_weights.reshape(-1, 2),
    )


def filter_by_quality(
    docs: DataFrame, model: SubwordClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows of `docs` whose text scores at least `min_score`, regardless of text length.

    Rows are scored independently, so duplicates are all kept or all dropped. Empty input returns no rows.
    """
    return docs.filter(model.score("text") >= min_score)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig, scratch: Scratch
) -> DataFrame:
    """Sample (doc_id, label, text) within the training limits. Only ids and sizes are collected to the driver."""
    sort_keys = xxhash64("doc_id", lit(training.seed)), "doc_id"
    sampled_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(training.max_documents)
    )
    texts = (
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    texts = scratch.keep(texts)
    selected_ids = []
    remaining_bytes = training.max_bytes
    for _, doc_id, size in sorted(
        texts.select(*sort_keys, coalesce(octet_length("text"), lit(0))).collect()
    ):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": selected_ids}), texts.select("doc_id").schema
    )
    return texts.join(broadcast(selected_ids_df), "doc_id")


def _descend(
    bags: list[_FeatureBag],
    labels: np.ndarray,
    table_rows: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, ...]:
    """Run SGD with one document per step and a learning rate that decays linearly to zero.

    An embedding's gradient is proportional to its feature weight, which varies by orders of magnitude. Each
    embedding's update is therefore scaled using its accumulated squared gradients (AdaGrad).
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((table_rows, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    if not bags:
        return embeddings, output_weights

    grad_sq_sums = np.full(table_rows, 1e-6, np.float32)
    epochs = max(training.epochs, -(-training.min_steps // len(bags)))
    doc_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, doc_index in enumerate(doc_order):
        rows, feature_weights = bags[doc_index]
        learning_rate = training.learning_rate * (1 - step / len(doc_order))
        vectors = embeddings.take(rows, axis=0)
        hidden = feature_weights @ vectors
        logits = hidden @ output_weights
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[doc_index]] -= 1

        gradient = output_weights @ error
        grad_sq_sums[rows] = row_sq_sums = grad_sq_sums.take(
            rows
        ) + feature_weights**2 * (gradient @ gradient)
        embeddings[rows] = vectors - np.outer(
            learning_rate * feature_weights / np.sqrt(row_sq_sums), gradient
        )
        output_weights -= (
            learning_rate / (1 + hidden @ hidden) * np.outer(hidden, error)
        )
    return embeddings, output_weights
