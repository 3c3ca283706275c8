import random
from collections import Counter
from itertools import cycle

import pytest

from earshot.llm.mixing import SourceMix, cyclic_weights, fixed_weights
from earshot.llm.queries import build_default_mix
from tests.llm.support import EDGE_CASE_TEXTS, corpus, split, with_conflicting_columns
from tests.support import bag, final_plan

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "", "￿", "😀", None], [12, 1, 2, 1, 3, 3, 2], k=6000
    )
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(0, 40) for _ in sources)]
    return [*zip(range(len(sources)), sources, texts), (-1, "wordless", " ")]


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = dict.fromkeys(sizes, 0.0)
    excess, uncapped_sources = 1.5 * sum(sizes.values()), set(sizes)
    while excess > 1e-9:
        total_weight = sum(weights[source] for source in uncapped_sources)
        proposed = {
            source: targets[source] + excess * weights[source] / total_weight
            for source in uncapped_sources
        }
        targets |= {
            source: min(target, 2 * sizes[source])
            for source, target in proposed.items()
        }
        excess = sum(proposed[source] - targets[source] for source in proposed)
        uncapped_sources = {
            source for source in proposed if targets[source] < 2 * sizes[source]
        }
    return targets


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    documents = with_conflicting_columns(corpus(spark, rows, SCHEMA))
    mix = build_default_mix(documents)
    report = {row.doc_id: row for row in mix.report().collect()}

    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, text in rows:
        source_sizes[source] += len(split(text))
        sampled_sizes[source] += report[doc_id].taken
    targets = reference_targets(source_sizes)
    for doc_id, source, text in rows:
        row = report[doc_id]
        assert (row.size, row.source_size) == (len(split(text)), source_sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )

    mixed_df = mix.documents()
    assert bag(mixed_df) == bag(
        row for row in documents.collect() for _ in range(report[row.doc_id].copies)
    )
    assert "Sort" not in final_plan(mixed_df)


def test_samples_are_nested_and_independent_of_partitioning(spark, rows):
    def sample_documents(budget, partitions):
        mix = SourceMix(
            corpus(spark, rows, SCHEMA).repartition(partitions),
            fixed_weights({"hot": 3, None: 1}),
            budget,
        )
        return bag(mix.documents())

    small_sample = sample_documents(0.3, 1)
    large_sample = sample_documents(0.9, 5)
    assert small_sample == sample_documents(0.3, 7) and small_sample < large_sample
    assert {source for _, source, _ in large_sample} == {"hot", None}


def test_duplicate_ids_get_the_same_copy_count(spark):
    rows = [(1, "a", "x")] * 3 + [(None, "a", "x")] * 3 + [(2, "a", "x " * 100_000)]
    report = SourceMix(
        corpus(spark, rows, SCHEMA), cyclic_weights([1]), budget=1.6
    ).report()
    assert (
        report.count() == 7
        and report.select("doc_id", "copies").distinct().count() == 3
    )


def test_empty_input_returns_no_rows(spark):
    mix = build_default_mix(corpus(spark, [], SCHEMA))
    assert mix.report().collect() == mix.documents().collect() == []
