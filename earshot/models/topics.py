"""Sentence topic modelling with a mixture of unigrams (Nigam, McCallum, Thrun and Mitchell, 2000).

Sentences are too short to mix topics, so each is assumed to have exactly one. Word weights are stored in a
DataFrame with one row per word, so the model covers the full vocabulary regardless of its size.

The weights of a bounded number of the most common words are broadcast, so each bag of words (the distinct words
of a sentence) is scored within its partition. Only occurrences of the remaining rare words require a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    log,
    md5,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from earshot.functions.text import words
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import number_rows
from earshot.operators.python_tasks import list_entries
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope

# Additive smoothing pseudocount for each word in each topic.
SMOOTHING = 0.1
# Per-task memory limit for the broadcast common words and their weights.
MAX_COMMON_BYTES = 32 * 2**20
# Recomputing topic posteriors is cheaper than storing them, so materialize only after this many iterations.
MAX_REPEATED_PASSES = 4
_MAX_COMMON_WORD_LENGTH = 48


class _TopicModel(NamedTuple):
    """Per-topic common word counts (``seen``), bag counts (``bags``) and smoothed total word counts (``uses``)."""

    seen: np.ndarray
    bags: np.ndarray
    uses: np.ndarray


def assign_topics(
    sentences: DataFrame,
    topics: int = 10,
    num_top_words: int = 8,
    min_gain: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Return the most likely ``topic``, its probability (``weight``) and its ``topic_words`` per ``sentence_id``.

    Training uses all distinct sentences and the full vocabulary, and iterates until the log likelihood per word
    improves by less than ``min_gain``. The topic is null only for sentences without words.
    """
    names = [f"topic_{topic_id}" for topic_id in range(topics)]
    spark = sentences.sparkSession
    with scratch_scope() as keep, ExitStack() as broadcasts:

        def create_broadcast(value: object) -> Broadcast:
            broadcast = spark.sparkContext.broadcast(value)
            broadcasts.callback(broadcast.destroy)
            return broadcast

        texts = sentences.groupBy("sentence_id").agg(
            min_by("sentence", "batch_id").alias("sentence")
        )
        text = array_join(
            sort_array(array_distinct(array_remove(words("sentence"), ""))), " "
        )
        texts = materialize(texts.select("sentence_id", text.alias("text")))
        non_empty_texts = texts.select("text").filter(col("text") != "")
        tokens = split("text", " ")
        bag_key = unhex(md5(to_json(tokens))).alias("bag")
        common_words = _select_common_words(
            non_empty_texts.select(explode(tokens).alias("word")), topics
        )
        bags = (
            non_empty_texts.repartition(get_parallelism(spark), "text")
            .distinct()
            .select(bag_key, tokens.alias("words"))
        )
        bags = materialize(
            _split_rare_words(
                bags, create_broadcast(common_words.toArrow().sort_by("place")["word"])
            )
        )
        initial_topic = pmod(xxhash64(lit(seed), "bag"), lit(topics))
        posteriors = bags.withColumns(
            {
                name: (initial_topic == topic_id).cast("double")
                for topic_id, name in enumerate(names)
            }
        )
        posteriors = posteriors.withColumn("likelihood", lit(-np.inf))
        common_only_bags, rare_word_bags = posteriors.filter(
            size("rare") == 0
        ), posteriors.filter(size("rare") > 0)

        prev_log_likelihood, models = None, []
        while True:
            counts, bag_totals, word_totals = _count_words_by_topic(posteriors, names)
            tolerance = min_gain * sum(word_totals[name] for name in names)
            if not word_totals["count"] or (
                prev_log_likelihood is not None
                and bag_totals["likelihood"] - prev_log_likelihood < tolerance
            ):
                break
            if len(models) == MAX_REPEATED_PASSES:
                common_only_bags, models = (
                    materialize(_reassign_topics(common_only_bags, models, names)),
                    [],
                )
            models = [
                *models,
                create_broadcast(_model(counts, bag_totals, word_totals, names)),
            ]
            rare_word_bags = materialize(
                _reassign_topics(
                    _with_rare_word_scores(rare_word_bags, counts, names),
                    models[-1:],
                    names,
                )
            )
            posteriors, prev_log_likelihood = (
                _reassign_topics(common_only_bags, models, names).unionByName(
                    rare_word_bags
                ),
                bag_totals["likelihood"],
            )

        weight = array_max(array(*names))
        topic = (array_position(array(*names), weight) - 1).cast("int")
        bag_topics = posteriors.select(
            "bag", topic.alias("topic"), weight.alias("weight")
        )
        sentence_topics = lookup_join(
            texts.select("sentence_id", bag_key), bag_topics.hint("merge"), "bag"
        )
        counts = (
            counts.drop("word")
            .join(common_words, "place")
            .unionByName(counts.filter(isnull("place")))
        )
        result = lookup_join(
            sentence_topics,
            materialize(
                _get_top_topic_words(counts, word_totals, names, num_top_words)
            ),
            "topic",
        )
        return keep(result.select("sentence_id", "topic", "weight", "topic_words"))


def _select_common_words(occurrences: DataFrame, topics: int) -> DataFrame:
    """Return the most frequent words that fit in ``MAX_COMMON_BYTES``, each with a zero-based index, ``place``."""
    counts = (
        occurrences.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("word")
        .count()
    )
    ranked, _ = number_rows(counts, [desc("count"), "word"], "place")
    max_words = MAX_COMMON_BYTES // (_MAX_COMMON_WORD_LENGTH + 8 * topics)
    return ranked.filter(col("place") < max_words).select(
        "word", col("place").cast("int")
    )


def _split_rare_words(bags: DataFrame, common_words: Broadcast) -> DataFrame:
    """Split each ``bag`` into common word indices (``places``) and ``rare`` word strings."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, row_indices = list_entries(batch["words"])
            word_indices = pc.index_in(tokens, value_set=common_words.value)
            is_rare = word_indices.is_null().to_numpy(zero_copy_only=False)
            columns = {"bag": batch["bag"]}
            for name, values, mask in [
                ("places", word_indices, ~is_rare),
                ("rare", tokens, is_rare),
            ]:
                offsets = np.searchsorted(row_indices[mask], np.arange(len(batch) + 1))
                columns[name] = pa.ListArray.from_arrays(offsets, values.filter(mask))
            yield pa.record_batch(columns)

    return bags.mapInArrow(
        encode_batches, "bag binary, places array<int>, rare array<string>"
    )


def _count_words_by_topic(
    posteriors: DataFrame, names: list[str]
) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """Return per-topic counts for each common word (``place``) and rare ``word``, plus bag and word totals."""
    # Pad each bag with one extra null entry. These aggregate into a bag totals row with null place and word.
    padded_indices = concat(
        "places", array_repeat(lit(None).cast("int"), size("rare") + 1)
    )
    occurrences = posteriors.select(
        "*", posexplode(padded_indices).alias("at", "place")
    )
    occurrences = occurrences.groupBy(
        "place", get("rare", col("at") - size("places")).alias("word")
    )
    is_bag_total = isnull("place") & isnull("word")
    sums = occurrences.agg(
        *(F.sum(name).alias(name) for name in [*names, "likelihood"])
    )
    sums, observation = observe_metrics(
        sums,
        count=count_if(~is_bag_total),
        **{name: F.sum(when(~is_bag_total, col(name))) for name in names},
        **{
            f"bags_{name}": F.sum(when(is_bag_total, col(name)))
            for name in [*names, "likelihood"]
        },
    )
    counts = materialize(sums.drop("likelihood")).filter(~is_bag_total)
    totals = {name: total or 0 for name, total in observation.get.items()}
    return (
        counts,
        {name: totals[f"bags_{name}"] for name in [*names, "likelihood"]},
        totals,
    )


def _model(
    counts: DataFrame, bag_totals: dict, word_totals: dict, names: list[str]
) -> _TopicModel:
    common_counts = (
        counts.filter(isnull("word")).select("place", *names).toArrow().sort_by("place")
    )
    return _TopicModel(
        np.array([common_counts[name].to_numpy() for name in names]),
        np.array([[bag_totals[name]] for name in names]),
        np.array(
            [[word_totals[name] + SMOOTHING * word_totals["count"]] for name in names]
        ),
    )


def _with_rare_word_scores(
    posteriors: DataFrame, counts: DataFrame, names: list[str]
) -> DataFrame:
    """Add a column per topic with the leave-one-out log score of each bag's rare words."""
    rare_counts = counts.filter(isnull("place")).select(
        "word", *(col(name).alias(f"seen_{name}") for name in names)
    )
    occurrences = lookup_join(
        posteriors.select("bag", explode("rare").alias("word"), *names),
        rare_counts,
        "word",
    )
    score_cols = [
        F.sum(log(col(f"seen_{name}") - col(name) + SMOOTHING)).alias(f"fit_{name}")
        for name in names
    ]
    return posteriors.join(occurrences.groupBy("bag").agg(*score_cols), "bag")


def _reassign_topics(
    posteriors: DataFrame, models: list[Broadcast], names: list[str]
) -> DataFrame:
    """Update topic posteriors using leave-one-out counts, so a bag's own rare words cannot lock in its topic.

    The ``models`` are applied in order. Bags with rare words carry precomputed scores, valid for one model only.
    """
    passthrough_cols = ["bag", "places", "rare"]

    def update_posteriors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, row_indices = list_entries(batch["places"])
            bag_sizes = (
                batch["places"].value_lengths().to_numpy()
                + batch["rare"].value_lengths().to_numpy()
            )
            topic_probs = np.array([batch[name].to_numpy() for name in names])
            rare_scores = [
                batch[name].to_numpy()
                for name in batch.schema.names
                if name.startswith("fit_")
            ] or 0.0
            for model in (broadcast.value for broadcast in models):
                leave_one_out_counts = (
                    counts[word_indices.to_numpy()] - probs[row_indices]
                    for counts, probs in zip(model.seen, topic_probs)
                )
                common_scores = np.array(
                    [
                        np.bincount(row_indices, np.log(counts + SMOOTHING), len(batch))
                        for counts in leave_one_out_counts
                    ]
                )
                logits = (
                    np.log(model.bags - topic_probs + 1)
                    + common_scores
                    + rare_scores
                    - bag_sizes * np.log(model.uses - bag_sizes * topic_probs)
                )
                max_logits = logits.max(axis=0)
                log_likelihood = max_logits + np.log(
                    np.exp(logits - max_logits).sum(axis=0)
                )
                topic_probs = np.exp(logits - log_likelihood)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *topic_probs, log_likelihood],
                [*passthrough_cols, *names, "likelihood"],
            )

    return posteriors.mapInArrow(
        update_posteriors,
        posteriors.select(*passthrough_cols, *names, "likelihood").schema.toNullable(),
    )


def _get_top_topic_words(
    counts: DataFrame, word_totals: dict, names: list[str], count: int
) -> DataFrame:
    """Return the most distinctive words per ``topic``, ranked by contribution to its KL divergence from the corpus."""
    smoothing_total = SMOOTHING * max(word_totals["count"], 1)
    topic_rates = array(
        *(
            (col(name) + SMOOTHING) / (word_totals[name] + smoothing_total)
            for name in names
        )
    )
    overall_rate = sum(map(col, names)) / max(
        sum(word_totals[name] for name in names), 1
    )
    rates = counts.select(
        "word",
        overall_rate.alias("overall"),
        posexplode(topic_rates).alias("topic", "rate"),
    )
    rank_window = Window.partitionBy("topic").orderBy(
        expr("-rate * ln(rate / overall)"), "word"
    )
    top_words = rates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= count
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(sorted_words.alias("topic_words"))
