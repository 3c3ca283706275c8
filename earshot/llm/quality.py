"""Quality classifier using a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs equals half the difference between the squared sum and the sum of squares, so scoring is
linear in the text length. The model has a fixed size, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asinh, col, lit, pmod, rint, xxhash64
from pyspark.sql.types import NumericType, StructType

from earshot.llm.batches import (
    TokenizedTexts,
    hash_strings,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    offsets_to_row_indices,
    iter_text_slices,
)
from earshot.llm.model_files import load_fields, save_fields
from earshot.llm.selection import sample_labelled_documents

# Word types whose relative frequency in a text separates prose from low-quality content.
WORD_TYPE_PATTERNS = {
    "short": r"^\pL{1,3}$",
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "without letters": r"^\PL*$",
    "with digits": r"\pN",
    "with symbols": r"[^\pL\pM\pN.,;:!?'\"()-]",
    "ending a sentence": r"\pL[.!?]$",
    "ending a clause": r"[,;:]$",
}
# Feature vector layout: structure features first, followed by hashed word and metadata features.
NUM_STRUCTURE_FEATURES = len(WORD_TYPE_PATTERNS) + 8
NUM_HASHED_FEATURES = 2**15


class SparseFeatures(NamedTuple):
    """CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``slots`` (feature indices) and ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        starts = self.offsets[rows]
        ends = self.offsets[rows + 1]
        entries = concat_ranges(starts, ends)
        return SparseFeatures(
            lengths_to_offsets(ends - starts), self.slots[entries], self.values[entries]
        )


@dataclass
class FactorisationMachine:
    """Binary classifier. Row 0 of ``parameters`` holds the linear weights; the other rows hold the latent factors."""

    bias: float
    parameters: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(self.standardised(features))[0]

    def standardised(self, features: SparseFeatures) -> SparseFeatures:
        values = (features.values - self.centres[features.slots]) / self.spreads[
            features.slots
        ]
        return features._replace(values=np.clip(values, -5, 5))

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        rank: int,
        steps: int,
        l2_penalty: float,
        seed: int,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with Adam, using mini-batches of 128 examples."""
        rng = np.random.default_rng(seed)
        num_features = NUM_STRUCTURE_FEATURES + NUM_HASHED_FEATURES
        prior_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        model = cls(
            prior_log_odds,
            np.zeros((1 + rank, num_features)),
            np.zeros(num_features),
            np.ones(num_features),
        )
        if len(np.unique(labels)) < 2:
            return model
        structure_features = features.values[
            features.slots < NUM_STRUCTURE_FEATURES
        ].reshape(-1, NUM_STRUCTURE_FEATURES)
        model.centres[:NUM_STRUCTURE_FEATURES] = structure_features.mean(axis=0)
        model.spreads[:NUM_STRUCTURE_FEATURES] = structure_features.std(axis=0) + 0.01
        model.parameters[1:] = rng.normal(0, 0.01, (rank, num_features))

        momentum, variance = np.zeros((2, *model.parameters.shape))
        for step in range(1, steps + 1):
            batch_rows = rng.integers(len(labels), size=128)
            bias_gradient, gradient = model._gradients(
                features.take(batch_rows), labels[batch_rows]
            )
            gradient += l2_penalty * model.parameters
            momentum += 0.1 * (gradient - momentum)
            variance += 0.01 * (gradient**2 - variance)
            lr_scale = 1 - step / steps
            model.parameters -= (
                0.03
                * lr_scale
                * momentum
                / (1 - 0.9**step)
                / np.sqrt(variance / (1 - 0.99**step) + 1e-8)
            )
            model.bias -= lr_scale * bias_gradient
        return model

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the per-entry terms (value times parameters), and their sums per example."""
        terms = self.parameters.take(features.slots, axis=1) * features.values
        sums = np.add.reduceat(terms, features.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            (terms[1:] ** 2).sum(axis=0), features.offsets[:-1]
        )
        logits = (
            self.bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def _gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        features, rows = self.standardised(features), offsets_to_row_indices(
            features.offsets
        )
        probabilities, terms, sums = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        entry_gradients = sums.take(rows, axis=1) - terms
        entry_gradients[0] = 1
        entry_gradients *= errors[rows] * features.values
        return errors.sum(), np.stack(
            [
                np.bincount(features.slots, row, len(self.centres))
                for row in entry_gradients
            ]
        )


@dataclass
class QualityClassifier:
    """A trained model and the names of the ``metadata`` columns it uses in addition to ``text``."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        rank: int = 8,
        steps: int = 300,
        l2_penalty: float = 0.003,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Features are extracted on the executors, so the texts are never collected to the driver. If either class is
        missing, the model predicts the smoothed positive rate for every text.
        """

        def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(batches):
                offsets, indices, values = extract_text_features(
                    texts, batch["metadata"]
                )
                feature_columns = {
                    "slots": to_list_array(offsets, indices),
                    "values": to_list_array(offsets, values),
                }
                yield pa.record_batch(
                    {
                        "order": batch["order"],
                        "label": batch["label"],
                        **feature_columns,
                    }
                )

        sample = sample_labelled_documents(
            _prepare_inputs(documents, metadata), labels, max_examples
        )
        sample = sample.withColumn("order", xxhash64("text", "metadata", "label"))
        examples = map_batches(
            sample,
            featurise,
            "order long, label int, slots array<int>, values array<float>",
        )
        examples = examples.toArrow().sort_by("order")
        indices, values = (
            examples[name].combine_chunks() for name in ("slots", "values")
        )
        features = SparseFeatures(
            lengths_to_offsets(indices.value_lengths()),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        model = FactorisationMachine.fit(
            features, examples["label"].to_numpy(), rank, steps, l2_penalty, seed
        )
        return cls(model, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        fields = load_fields(spark, path)
        return cls(
            metadata=fields.pop("metadata"), machine=FactorisationMachine(**fields)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_fields(
            spark, path, {"metadata": list(self.metadata), **vars(self.machine)}
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

        Texts are never truncated, and null text is treated as empty. Null metadata is treated as a separate
        category. Identical inputs get identical scores regardless of id. Other columns are ignored, and empty
        input produces an empty result.
        """
        model = self.machine
        get_model = cache_per_worker(documents.sparkSession, lambda: model)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(batches):
                scores = get_model().probabilities(
                    extract_text_features(texts, batch["metadata"])
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        schema = (
            StructType([documents.schema["doc_id"]]).add("score", "double").toNullable()
        )
        return map_batches(
            _prepare_inputs(documents, self.metadata), score_batches, schema
        )


def extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Build each text's features: structure statistics, hashed ``metadata`` and square-root hashed term frequencies."""
    words = TokenizedTexts.words(texts)
    word_buckets = (
        hash_strings(pc.ascii_lower(words.distinct)) % np.uint64(NUM_HASHED_FEATURES)
    ).astype(np.int64)
    rows, indices, counts = _count_row_value_pairs(
        words.rows(), word_buckets[words.codes], NUM_HASHED_FEATURES
    )
    sqrt_term_freqs = np.sqrt(counts / np.diff(words.offsets)[rows])

    metadata_rows = metadata.value_parent_indices().to_numpy()
    rows = np.concatenate(
        [np.repeat(np.arange(len(texts)), NUM_STRUCTURE_FEATURES), metadata_rows, rows]
    )
    hashed_indices = NUM_STRUCTURE_FEATURES + np.append(
        metadata.flatten().to_numpy(), indices
    )
    indices = np.append(
        np.tile(np.arange(NUM_STRUCTURE_FEATURES), len(texts)), hashed_indices
    )
    values = np.concatenate(
        [
            _extract_structure_features(texts, words).ravel(),
            np.ones(len(metadata_rows)),
            sqrt_term_freqs,
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseFeatures(
        lengths_to_offsets(np.bincount(rows)),
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _extract_structure_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute ``NUM_STRUCTURE_FEATURES`` statistics per text, covering word type ratios, lengths and repetition."""
    rows = words.rows()
    codes = words.codes.astype(np.int64)
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    word_count, line_count = (
        np.maximum(np.diff(tokens.offsets), 1) for tokens in (words, lines)
    )
    vocab_size = len(words.distinct) + 1

    def rate_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / word_count

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        return rate_per_word(rows, vocab_values.to_numpy(zero_copy_only=False)[codes])

    word_rows, _, word_freqs = _count_row_value_pairs(rows, codes, vocab_size)
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigram_rows, _, bigram_freqs = _count_row_value_pairs(
        rows[bigram_starts],
        codes[bigram_starts] * vocab_size + codes[bigram_starts + 1],
        vocab_size**2,
    )
    line_rows, _, line_freqs = _count_row_value_pairs(
        lines.rows(), lines.codes, len(lines.distinct) + 1
    )
    statistics = {
        "words": np.log(word_count),
        "words per line": np.log(word_count / line_count),
        "word length": np.log1p(mean_over_words(pc.utf8_length(words.distinct))),
        "distinct words": rate_per_word(word_rows),
        "concentration": np.sqrt(
            rate_per_word(word_rows, word_freqs * (word_freqs - 1)) / word_count
        ),
        "doubled words": rate_per_word(
            rows[bigram_starts], codes[bigram_starts] == codes[bigram_starts + 1]
        ),
        "repeated pairs": rate_per_word(bigram_rows, bigram_freqs - 1),
        "repeated lines": np.bincount(line_rows, line_freqs - 1, len(texts))
        / line_count,
    }
    word_type_ratios = [
        mean_over_words(pc.match_substring_regex(words.distinct, pattern))
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    return np.column_stack([*word_type_ratios, *statistics.values()])


def _count_row_value_pairs(
    rows: np.ndarray, values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts. Values must be less than ``upper_bound``."""
    pairs, counts = np.unique(rows * upper_bound + values, return_counts=True)
    return *np.divmod(pairs, upper_bound), counts


def _prepare_inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select ``doc_id``, ``text`` and hashed metadata indices. Numeric values are bucketed by order of magnitude."""

    def hash_feature(column_name: str) -> Column:
        value = col(column_name)
        if isinstance(documents.schema[column_name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(xxhash64(lit(column_name), value), lit(NUM_HASHED_FEATURES))

    return documents.select(
        "doc_id",
        "text",
        array(*map(hash_feature, metadata)).cast("array<long>").alias("metadata"),
    )
