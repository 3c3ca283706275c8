"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

Each sentence is a bag of spans: its words, with any symbols or spaces inserted between their letters removed.
Scores are max-pooled over spans and then over sentences, so clean text cannot dilute a toxic term. Training
follows multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every span of a clean sentence
must be classified as negative, and one span of each toxic sentence (the witness) as positive.

Some toxic terms also have benign meanings, so any sufficiently long text contains one. These terms count only
where their local density is higher than in clean text; see ``AmbiguityModel``.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    isnull,
    lit,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from earshot.llm.ambiguity import AmbiguityModel
from earshot.llm.batches import (
    ArrowCache,
    TokenizedTexts,
    to_byte_strings,
    filter_texts,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    offsets_to_row_indices,
)
from earshot.llm.model_files import load_fields, save_fields
from earshot.llm.selection import sample_labelled_documents
from earshot.llm.shingles import build_shingle_sets
from earshot.llm.string_kernel import KernelMachine, LandmarkKernel
from earshot.operators.joins import lookup_join
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope

# Maximum span length. Longer words are split into sliding windows with 50% overlap.
SPAN_LETTERS = 24
# Prefix lengths used to group possible variants of the same toxic term.
STEM_LETTERS = (3, 5, 7)
# Rate at which texts containing a toxic term are labelled clean, relative to the overall clean rate.
LABEL_NOISE = 0.05
# Limits on the solver's input: total positive spans, and clean spans per pass.
MAX_POSITIVE_SPANS = 2000
CLEAN_SPANS_PER_PASS = 3000
MINING_PASSES = 2
# Number of synthetic misspellings per positive span, and the SVM misclassification cost.
MISSPELLINGS = 8
COST = 10.0
# The log odds per unit of margin.
SLOPE = 4.0

_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_PUNCTUATION = punctuation.encode()


@dataclass
class ToxicityClassifier:
    """Scores and filters texts by toxicity without a shuffle.

    Texts are never truncated. Null texts and texts without letters score 0. Identical texts get identical
    scores regardless of their ids, and rows are not deduplicated. Other columns do not affect the score, and
    empty input produces an empty result.
    """

    machine: KernelMachine
    ambiguity: AmbiguityModel = field(default_factory=AmbiguityModel)

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        num_landmarks: int = 384,
        seed: int = 0,
    ) -> ToxicityClassifier:
        """Train on at most ``max_examples`` texts labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Examples may be single sentences or whole documents. A toxic document's label is propagated to the
        sentences containing a span typical of toxic texts; its other sentences are excluded. If either class
        has no examples, the model classifies everything as clean.
        """
        with scratch_scope():
            examples = sample_labelled_documents(
                documents.select("doc_id", "text"), labels, max_examples
            )
            sentences = materialize(_extract_sentence_spans(examples))
            family_counts = dict(
                sentences.groupBy("label").agg(count_distinct("family")).collect()
            )
            if len(family_counts) == 2:
                toxic_prior = family_counts[1] / sum(family_counts.values())
                spans = _compute_span_evidence(sentences, toxic_prior)
                if positive_spans := _select_positive_spans(
                    sentences.filter("label = 1"), spans.filter("typical")
                ):
                    machine = _fit(
                        positive_spans,
                        spans.filter("clean > 0 AND evidence < 0"),
                        num_landmarks,
                        seed,
                    )
                    return cls(machine, _ambiguity(spans, machine, toxic_prior))
        return cls(KernelMachine([], np.zeros(0), bias=-1.0))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityClassifier:
        fields = load_fields(spark, path)
        ambiguity = AmbiguityModel(**fields.pop("ambiguity", {}))
        return cls(KernelMachine(**fields), ambiguity)

    def save(self, spark: SparkSession, path: str) -> None:
        save_fields(
            spark, path, {**vars(self.machine), "ambiguity": vars(self.ambiguity)}
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. The SVM decision boundary is at 0.5."""
        return _score_texts(
            documents.select("doc_id", "text"), self.machine, self.ambiguity
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        get_scorer = _get_worker_scorer(
            documents.sparkSession, self.machine, self.ambiguity
        )
        return filter_texts(
            documents, lambda texts: get_scorer().scores(texts) < threshold
        )


class TextScorer:
    """Scores arrays of texts with the SVM, caching the margin of each distinct word."""

    def __init__(self, machine: KernelMachine, ambiguity: AmbiguityModel):
        self._machine = machine
        self._kernel = LandmarkKernel(machine.landmarks)
        self._ambiguity = ambiguity
        self._margins = ArrowCache(self._word_margins)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, codes, row_indices = _extract_words(texts)
        logits = SLOPE * np.array(self._margins(words))
        is_ambiguous = logits >= 0
        is_ambiguous[is_ambiguous] = self._ambiguity.covers(
            word_spans(words[code])[0] for code in np.flatnonzero(is_ambiguous)
        )
        logits = logits[codes]
        positions = np.flatnonzero(is_ambiguous[codes])
        logits[positions] = np.minimum(
            logits[positions], self._ambiguity.log_odds(positions, row_indices)
        )
        return (1 + np.tanh(_max_by_group(logits, row_indices, len(texts)) / 2)) / 2

    def _word_margins(self, words: list[bytes]) -> list[float]:
        spans = [word_spans(word) for word in words]
        margins = self._kernel.times(
            [span for group in spans for span in group], self._machine.coefficients
        )
        # Round off floating-point noise, which depends on the other words in the batch.
        margins = np.round(margins + self._machine.bias, 6)
        return _max_by_group(
            margins,
            offsets_to_row_indices(lengths_to_offsets(list(map(len, spans)))),
            len(words),
        ).tolist()


def word_spans(word: bytes) -> list[str]:
    """Return lowercase, letter-only spans for a word and for any of its symbol-delimited parts."""
    parts = _LETTERS.findall(
        unicodedata.normalize("NFKC", word.decode(errors="replace")).lower()
    )
    if len(parts) == 1 and len(parts[0]) <= SPAN_LETTERS:
        return parts
    stride = SPAN_LETTERS // 2
    terms = filter(
        None,
        dict.fromkeys(["".join(parts), *(part for part in parts if len(part) > 2)]),
    )
    return [
        term[start : start + SPAN_LETTERS]
        for term in terms
        for start in range(0, max(1, len(term) - stride), stride)
    ]


def _extract_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the vocabulary index and row index of each token in order.

    Runs of three or more single letters are also joined into an additional word.
    """
    tokens = TokenizedTexts.words(texts)
    words = [
        word.strip(_PUNCTUATION).lower() for word in to_byte_strings(tokens.distinct)
    ]
    row_indices = tokens.rows()
    is_single_letter = pc.match_substring_regex(
        tokens.distinct, r"^\PL*\pL\PL*$"
    ).to_numpy(zero_copy_only=False)[tokens.codes]
    continues_run = (
        is_single_letter[1:]
        & is_single_letter[:-1]
        & (row_indices[1:] == row_indices[:-1])
    )
    runs = np.flatnonzero(np.diff(continues_run, prepend=False, append=False)).reshape(
        -1, 2
    )
    runs = runs[runs[:, 1] - runs[:, 0] >= 2]
    joined_words = [
        b"".join(words[code] for code in tokens.codes[first : last + 1])
        for first, last in runs
    ]
    codes = np.insert(tokens.codes, runs[:, 0], len(words) + np.arange(len(runs)))
    return (
        words + joined_words,
        codes,
        np.insert(row_indices, runs[:, 0], row_indices[runs[:, 0]]),
    )


def _max_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    max_values = np.full(num_groups, -np.inf)
    np.maximum.at(max_values, groups, values)
    return max_values


def _get_worker_scorer(
    spark: SparkSession, machine: KernelMachine, ambiguity: AmbiguityModel
) -> Callable[[], TextScorer]:
    return cache_per_worker(spark, lambda: TextScorer(machine, ambiguity))


def _extract_sentence_spans(examples: DataFrame) -> DataFrame:
    """Return each sentence's ``spans`` with its text's ``label`` and ``family``, a key shared by near-duplicates."""

    def tokenize_batch(texts: pa.Array) -> tuple:
        offsets, shingles = build_shingle_sets(texts, 3)
        sentences = pc.split_pattern(
            pc.replace_substring_regex(texts, r"(\pL\pL[.!?])\s", "\\1\n"), "\n"
        )
        words, codes, row_indices = _extract_words(sentences.flatten())
        spans = [word_spans(word) for word in words]
        sentence_spans = [[] for _ in range(len(sentences.flatten()))]
        for code, row_index in zip(codes.tolist(), row_indices.tolist()):
            sentence_spans[row_index] += spans[code]
        document_spans = pa.ListArray.from_arrays(
            sentences.offsets, pa.array(sentence_spans, pa.list_(pa.string()))
        )
        return np.append(shingles, 0)[offsets[:-1]], document_spans

    texts = map_texts(
        examples.select("label", "text"),
        tokenize_batch,
        "family long, sentences array<array<string>>",
    )
    return texts.select("label", "family", explode("sentences").alias("spans")).filter(
        size("spans") > 0
    )


def _compute_span_evidence(sentences: DataFrame, toxic_prior: float) -> DataFrame:
    """Return each ``span`` with its ``clean`` family count, ``evidence`` score and ``typical`` flag.

    The evidence is the log-likelihood ratio of the labels of the texts containing the span, assuming it is toxic
    versus neutral. A span is typical of toxic texts if its evidence exceeds what any span would reach by chance
    or, in a small sample, half the maximum. Any positive evidence is enough for a span with a toxic ``stem``.
    ``toxic_uses`` and ``clean_uses`` count all occurrences, including repeats.
    """
    label = col("label")
    occurrences = col("count")
    counts = (
        sentences.withColumn("span", explode("spans"))
        .groupBy("label", "family", "span")
        .count()
        .groupBy("span")
        .agg(
            F.sum(label),
            F.sum(1 - label),
            F.sum(label * occurrences),
            F.sum((1 - label) * occurrences),
        )
        .toDF("span", "toxic", "clean", "toxic_uses", "clean_uses")
    )
    toxic_log_ratio = math.log((1 - LABEL_NOISE * (1 - toxic_prior)) / toxic_prior)
    spans = counts.withColumn(
        "evidence",
        col("toxic") * toxic_log_ratio + col("clean") * math.log(LABEL_NOISE),
    )
    spans, observation = observe_metrics(
        spans, spans=count("*"), best=F.max("evidence")
    )
    spans = materialize(spans)
    chance_level = math.log(observation.get["spans"])
    stem = get(
        array_intersect(
            _stems(),
            lit(_find_toxic_stems(spans, 2 * chance_level)).cast("array<string>"),
        ),
        0,
    )
    threshold = when(
        isnull("stem"), max(0.0, min(chance_level, observation.get["best"] / 2))
    ).otherwise(0)
    return spans.withColumn("stem", stem).withColumn(
        "typical", col("evidence") > threshold
    )


def _stems() -> Column:
    return array_distinct(
        array(*(substring("span", 1, length) for length in STEM_LETTERS))
    )


def _find_toxic_stems(spans: DataFrame, threshold: float) -> list[str]:
    """Return stems whose pooled evidence exceeds ``threshold``, even if each variant is too rare on its own.

    The top variant is excluded so that one toxic term cannot flag unrelated words with the same prefix. At least
    one variant must occur in two toxic families, so a single text's vocabulary is not enough.
    """
    pooled_evidence = (F.sum("evidence") - F.max("evidence")).alias("pooled")
    stems = (
        spans.withColumn("stem", explode(_stems()))
        .groupBy("stem")
        .agg(pooled_evidence, F.max("toxic").alias("toxic"))
    )
    toxic_stems = stems.filter((col("pooled") > threshold) & (col("toxic") > 1))
    return [
        row.stem
        for row in toxic_stems.orderBy(desc("pooled"), "stem").take(MAX_POSITIVE_SPANS)
    ]


def _select_positive_spans(
    toxic_sentences: DataFrame, typical_spans: DataFrame
) -> list[str]:
    """Select each sentence's highest-evidence typical span, if any, ordered by descending sentence count."""
    keyed_sentences = toxic_sentences.select(
        xxhash64("spans").alias("sentence"), "spans"
    )
    occurrences = lookup_join(
        keyed_sentences.select("sentence", explode("spans").alias("span")),
        typical_spans,
        "span",
        "inner",
    )
    top_spans = occurrences.groupBy("sentence").agg(
        F.max(struct("evidence", "span"))["span"].alias("span")
    )
    return [
        row.span
        for row in top_spans.groupBy("span")
        .count()
        .orderBy(desc("count"), "span")
        .take(MAX_POSITIVE_SPANS)
    ]


def _fit(
    positive_spans: list[str], clean_spans: DataFrame, num_landmarks: int, seed: int
) -> KernelMachine:
    """Fit the SVM against the most frequent clean spans, then refit with distributed hard negative mining."""

    def collect_top_spans(spans: DataFrame, order_by: Column) -> dict[str, int]:
        return {
            row.span: row.clean
            for row in spans.orderBy(order_by.desc(), "span").take(CLEAN_SPANS_PER_PASS)
        }

    def fit_svm(negatives: dict[str, int]) -> KernelMachine:
        weights = {
            span: 1 / MISSPELLINGS for span in misspellings if span not in negatives
        }
        weights |= dict.fromkeys(positive_spans, MISSPELLINGS)
        labels = np.repeat([1, -1], [len(weights), len(negatives)])
        weights |= {
            span: math.sqrt(family_count) for span, family_count in negatives.items()
        }
        landmarks = [*positive_spans[: num_landmarks // 2], *negatives][:num_landmarks]
        return KernelMachine.fit(
            list(weights), labels, COST * np.array(list(weights.values())), landmarks
        )

    misspellings = _generate_misspellings(positive_spans, random.Random(seed))
    negatives = collect_top_spans(clean_spans, col("clean"))
    machine = fit_svm(negatives)
    candidates = clean_spans.select("span", "clean", col("span").alias("text"))
    for _ in range(MINING_PASSES):
        # Put the hardest negatives first so they are selected as landmarks.
        negatives = (
            collect_top_spans(
                _score_texts(candidates, machine, AmbiguityModel()), col("score")
            )
            | negatives
        )
        machine = fit_svm(negatives)
    return machine


def _ambiguity(
    spans: DataFrame, machine: KernelMachine, toxic_prior: float
) -> AmbiguityModel:
    """Build an ``AmbiguityModel`` from the SVM's false-positive spans and the rate of toxic terms in each class."""
    clean_spans = spans.filter("clean > 0").select(
        "span", "stem", "clean_uses", col("span").alias("text")
    )
    false_positives = _score_texts(clean_spans, machine, AmbiguityModel()).filter(
        "score >= 0.5"
    )
    ambiguous_rows = false_positives.orderBy(desc("clean_uses"), "span").take(
        CLEAN_SPANS_PER_PASS
    )
    toxic_term_count = F.sum(when(col("typical"), col("toxic_uses")))
    toxic_rate, clean_occurrences = spans.agg(
        toxic_term_count / F.sum("toxic_uses"), F.sum("clean_uses")
    ).first()
    return AmbiguityModel(
        spans=[row.span for row in ambiguous_rows],
        stems=sorted({row.stem for row in ambiguous_rows if row.stem}),
        clean_rate=max(1, sum(row.clean_uses for row in ambiguous_rows))
        / clean_occurrences,
        toxic_rate=toxic_rate,
        toxic_share=toxic_prior,
    )


def _score_texts(
    df: DataFrame, machine: KernelMachine, ambiguity: AmbiguityModel
) -> DataFrame:
    get_scorer = _get_worker_scorer(df.sparkSession, machine, ambiguity)
    return map_texts(df, lambda texts: [get_scorer().scores(texts)], "score double")


def _generate_misspellings(spans: list[str], rng: random.Random) -> list[str]:
    """Augment spans by inserting one random letter, so the SVM learns how much obfuscation to tolerate."""
    alphabet = sorted(set("".join(spans)))
    insertion_points = (
        (span, rng.randrange(1, len(span)))
        for span in spans
        if len(span) > 1
        for _ in range(MISSPELLINGS)
    )
    return [
        span[:index] + rng.choice(alphabet) + span[index:]
        for span, index in insertion_points
    ]
