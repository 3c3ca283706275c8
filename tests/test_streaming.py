"""Tests for the intermediate results and concurrent execution of the streaming jobs."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.jobs.word_counts import get_counts_table
from earshot.plans.requests import word_sum_latest_stream
from earshot.sources.tables import SCHEMAS, read_stream
from earshot.storage.scratch import create_scratch_dir
from earshot.storage.state_table import StateTable
from earshot.streaming.job import Job, Running
from earshot.streaming.matches import start_match_count
from earshot.streaming.postings import start_url_bursts
from earshot.streaming.reach import start_reach_service, start_running_reach
from earshot.streaming.word_counts import (
    start_trending_words,
    start_versioned_word_count,
    start_word_count,
)
from earshot.streaming.word_sums import (
    WordSumService,
    start_latest_word_sum,
    sum_words_as_of,
)
from tests.sample_data import TABLES, Posting, Request, Sentence, at
from tests.support import (
    StreamInputDir,
    bag,
    make_df,
    reference_split_words,
    write_tables,
)


def make_sentence(text: str, batch: int = 0, minute: int = 0) -> Sentence:
    return Sentence(1, batch, "east", "ann", at(minute), text)


def make_word_request(request_id: int, batch: int, args: str) -> Request:
    return Request(request_id, batch, at(0), "words", args)


@pytest.fixture
def job(tmp_path) -> Job:
    return Job("test", str(tmp_path / "output"))


@pytest.fixture
def sentences(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path, "sentences")


@pytest.fixture
def requests(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path, "requests")


def test_continuous_job_publishes_after_each_batch(tmp_path, sentences):
    job = Job("test", str(tmp_path / "output"), interval="50 milliseconds")
    with start_match_count(job, sentences.stream, target="hello") as running_job:
        assert running_job.read().first().match_count == 0
        for expected in (2, 4):
            sentences.deliver(
                [make_sentence("hello"), make_sentence("Hello"), make_sentence("hello")]
            )
            running_job.catch_up()
            assert running_job.read().first().match_count == expected


def test_max_pending_splits_backlog_into_micro_batches(spark, tmp_path, job, sentences):
    for _ in range(3):
        sentences.deliver([make_sentence("a b a")])
    rate_limited_stream = read_stream(
        spark, str(tmp_path / "inbox_sentences"), SCHEMAS["sentences"], max_pending=2
    )
    start_word_count(job, rate_limited_stream).wait()

    counts_table = StateTable.open(spark, job.path("counts"))
    snapshots = [
        dict(counts_table.read(version).collect())
        for version in counts_table.versions()
    ]
    assert snapshots == [{"a": 4, "b": 2}, {"a": 6, "b": 3}]


def test_job_rejects_output_dir_owned_by_another_job(job, sentences):
    start_match_count(job, sentences.stream).wait()
    with pytest.raises(ValueError, match="belongs to the job 'test'"):
        start_match_count(Job("other", job.output), sentences.stream)


def test_job_rejects_resume_with_different_parameters(job, sentences):
    start_match_count(job, sentences.stream, target="one").wait()
    with pytest.raises(ValueError, match="was started with {'target': 'one'}"):
        start_match_count(job, sentences.stream, target="another")


def test_job_rejects_existing_output_without_checkpoint(spark, job, sentences):
    counts_table = get_counts_table(spark, job.path("counts"))
    counts_table.upsert(spark.createDataFrame([("a", 1)], counts_table.schema), 0)
    with pytest.raises(ValueError, match="no record of progress"):
        start_word_count(job, sentences.stream)


def test_starting_job_leaves_session_config_unchanged(spark, job, sentences):
    original_conf = spark.conf.getAll
    start_match_count(job, sentences.stream).wait()
    assert spark.conf.getAll == original_conf


def test_scratch_dirs_are_deleted_after_each_micro_batch(spark, job, sentences):
    dirs = []
    sentences.deliver([make_sentence("a")])
    Running(
        [
            job.start(
                sentences.stream,
                lambda *_: dirs.append(create_scratch_dir(spark, "test")),
            )
        ],
        list,
    ).wait()
    assert [Path(scratch_dir).exists() for scratch_dir in dirs] == [False]


def test_request_stays_pending_until_its_batch_is_processed(
    spark, job, sentences, requests
):
    service = WordSumService(spark, job)
    sentences.deliver([make_sentence("a", batch=0)])
    requests.deliver(
        [
            make_word_request(1, 0, "a a"),
            make_word_request(2, 1, "a"),
            make_word_request(3, 7, "a"),
        ]
    )
    assert dict(
        service.start(sentences.stream, requests.stream).result().collect()
    ) == {1: 2}

    sentences.deliver([make_sentence("a a", batch=1), make_sentence("a", batch=2)])
    assert dict(
        service.start(sentences.stream, requests.stream).result().collect()
    ) == {1: 2, 2: 3}

    assert dict(service.close().collect()) == {1: 2, 2: 3, 3: 4}
    with pytest.raises(RuntimeError, match="was closed"):
        service.start(sentences.stream, requests.stream)


def test_service_must_resume_before_close_after_mid_batch_failure(
    spark, job, sentences, requests, monkeypatch
):
    service = WordSumService(spark, job)
    requests.deliver([make_word_request(1, 7, "a")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            service.waiting, "replace", Mock(side_effect=OSError("simulated crash"))
        )
        service.start(sentences.stream, requests.stream).wait()

    with pytest.raises(RuntimeError, match="resume it before closing it"):
        service.close()
    service.start(sentences.stream, requests.stream).wait()
    assert service.close().collect() == [(1, 0)]


def test_request_for_version_removed_by_compaction_expires(
    spark, job, sentences, requests
):
    service = WordSumService(spark, job)
    sentences.deliver([make_sentence("a", batch) for batch in range(3)])
    service.start(sentences.stream, requests.stream).wait()
    service.counts.compact(keep=2)

    requests.deliver([make_word_request(1, 1, "a")])
    assert service.start(sentences.stream, requests.stream).result().collect() == [
        (1, 2)
    ]
    requests.deliver([make_word_request(2, 0, "a"), make_word_request(3, 2, "a")])
    assert dict(
        service.start(sentences.stream, requests.stream).result().collect()
    ) == {1: 2, 3: 3}
    assert service.expired.read().collect() == [(2, 0, "a")]


def test_service_compacts_counts_and_retains_recent_versions(
    spark, job, sentences, requests
):
    service = WordSumService(spark, job, kept_versions=5)
    sentences.deliver([make_sentence("a", batch) for batch in range(40)])
    service.start(sentences.stream, requests.stream).wait()
    assert service.counts.versions() == [35, 36, 37, 38, 39]


def test_word_sum_reads_only_buckets_of_requested_words(spark, job, sentences):
    sentences.deliver(
        [make_sentence(" ".join(map(str, range(200))), batch) for batch in range(3)]
    )
    start_versioned_word_count(job, sentences.stream).wait()
    counts_table = StateTable.open(spark, job.path("counts"))

    # Corrupt every file that does not contain the requested word, so any unnecessary read fails.
    files = list(Path(job.path("counts")).rglob("*.parquet"))
    unrelated_files = [
        file
        for file in files
        if "7" not in pq.ParquetFile(file).read()["word"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_bytes(b"unreadable")
    assert len(unrelated_files) == len(files) - 3 > 0
    assert sum_words_as_of(
        make_df(spark, "requests", [make_word_request(1, 1, "7 7")]), counts_table
    ).collect() == [(1, 4)]


def test_latest_word_sum_times_out_without_counts(spark, tmp_path, job, requests):
    with pytest.raises(TimeoutError, match="is the counting job running"):
        start_latest_word_sum(
            job,
            requests.stream,
            get_counts_table(spark, str(tmp_path / "counts")),
            wait_seconds=0.2,
        )


def test_word_count_and_word_sum_jobs_stop_and_resume_independently(
    spark, tmp_path, job, sentences, requests
):
    def process_request(request_id: int):
        requests.deliver([make_word_request(request_id, 0, "a")])
        counts_table = StateTable.open(spark, job.path("counts"))
        return start_latest_word_sum(
            Job("answers", str(tmp_path / "answers")), requests.stream, counts_table
        ).result()

    sentences.deliver([make_sentence("a", batch=3)])
    start_versioned_word_count(job, sentences.stream).wait()
    process_request(1)
    sentences.deliver([make_sentence("a a", batch=5)])
    process_request(2)
    start_versioned_word_count(job, sentences.stream).wait()

    assert bag(process_request(3)) == bag([(1, 3, 1), (2, 3, 1), (3, 5, 3)])


def test_each_concurrent_response_reflects_exactly_one_version(spark, sample_dir):
    responses = {
        row.request_id: row
        for row in word_sum_latest_stream(spark, sample_dir, max_pending=2).collect()
    }

    word_requests = [req for req in TABLES["requests"] if req.function_name == "words"]
    assert responses.keys() == {req.request_id for req in word_requests}
    for req in word_requests:
        response = responses[req.request_id]
        processed_sentences = (
            row.sentence
            for row in TABLES["sentences"]
            if row.batch_id <= response.version
        )
        counts = Counter(
            word
            for sentence in processed_sentences
            for word in reference_split_words(sentence)
        )
        assert response.sum == sum(
            counts[word] for word in reference_split_words(req.args)
        )
    versions = [
        v
        for _, v in sorted(
            (req.batch_id, responses[req.request_id].version) for req in word_requests
        )
    ]
    assert versions == sorted(versions)
    assert (
        versions[0] < versions[-1]
    ), "answering began while counting was still under way"


def test_response_version_is_null_without_sentences(spark, tmp_path):
    data_dir = write_tables(tmp_path, requests=[make_word_request(1, 0, "a")])
    assert bag(word_sum_latest_stream(spark, data_dir)) == bag([(1, None, 0)])


def test_late_row_updates_only_affected_windows(spark, job, sentences):
    sentences.deliver([make_sentence("a", minute=60 * hour) for hour in range(12)])
    start_trending_words(job, sentences.stream).wait()
    sentences.deliver([make_sentence("a", minute=60 * 5)])
    start_trending_words(job, sentences.stream).wait()

    changes_df = (
        StateTable.open(spark, job.path("trending"))
        .changes(1)
        .select("window_start", "count", "previous")
    )
    expected = [(3, 4, 3), (4, 4, 3), (5, 4, 3), (6, 3, 4), (7, 3, 4), (8, 3, 4)]
    assert bag(changes_df) == bag(
        [(at(60 * hour), count, previous) for hour, count, previous in expected]
    )


def test_late_posting_merges_two_bursts(spark, tmp_path, job):
    postings = StreamInputDir(spark, tmp_path, "url_posts")
    postings.deliver(
        [Posting(1, 0, at(0), "u", "ann"), Posting(2, 0, at(60), "u", "bob")]
    )
    assert start_url_bursts(job, postings.stream).result().count() == 2

    postings.deliver(
        [Posting(3, 1, at(30), "u", "ann"), Posting(4, 1, at(90.01), "u", None)]
    )
    expected = [("u", at(0), at(60), 3, 2), ("u", at(90.01), at(90.01), 1, 0)]
    assert bag(start_url_bursts(job, postings.stream).result()) == bag(expected)


def test_previously_seen_urls_and_postings_skip_follower_lookup(
    spark, tmp_path, job, requests
):
    valid_df = make_df(spark, "tweeter_followers", [("ann", ["bob", "cy"])])
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('read')) AS tweeter", "array('') AS followers"
    )
    urls_df = make_df(spark, "url_tweeters", [("u", ["ann"])])
    postings = StreamInputDir(spark, tmp_path, "url_posts")
    for batch, followers_df in enumerate([valid_df, unreadable_df]):
        requests.deliver(
            [
                Request(2 * batch + i, batch, at(0), "reach", url)
                for i, url in enumerate(["u", "unknown"])
            ]
        )
        postings.deliver([Posting(batch, batch, at(0), "u", "ann")])
        responses_df = start_reach_service(
            job, requests.stream, urls_df, followers_df
        ).result()
        reach_df = start_running_reach(
            Job("running", str(tmp_path / "running")), postings.stream, followers_df
        ).result()
    assert dict(responses_df.collect()) == {
        0: 2,
        1: 0,
        2: 2,
        3: 0,
    } and reach_df.collect() == [("u", 2, None)]
