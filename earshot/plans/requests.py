"""Batch and streaming queries that serve word-sum and reach requests."""

from __future__ import annotations

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.reach import compute_request_reach
from earshot.analytics.reach_history import reach_as_of
from earshot.analytics.sketches import CountMinSketch
from earshot.analytics.words import (
    count_words_by_batch,
    count_words,
    running_counts,
    sum_words,
)
from earshot.jobs.dispatch import dispatch, build_default_handlers
from earshot.operators.joins import total_as_of
from earshot.operators.requests import (
    REACH_FUNCTION,
    WORDS_FUNCTION,
    filter_by_function,
)
from earshot.operators.rows import split_words
from earshot.plans.sql import (
    REQUEST_WORDS_CTE,
    COUNTS_CTE,
    PATHS_CTE,
    REACH_CTE,
    VERSIONS_CTE,
    split_sql,
)
from earshot.sources.tables import MAX_PENDING, Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.storage.state_table import StateTable, publish_table
from earshot.streaming.job import Job
from earshot.streaming.ordered_feed import OrderedFeed
from earshot.streaming.reach import start_reach_service
from earshot.streaming.word_counts import start_versioned_word_count
from earshot.streaming.word_sums import (
    WordSumService,
    start_latest_word_sum,
    start_standing_word_sums,
)


def word_sum_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all word-sum requests from the full word counts."""
    tables = Tables(spark, data_dir)
    responses = sum_words(
        filter_by_function(tables.read("requests"), WORDS_FUNCTION),
        count_words(tables.read("sentences")),
    )
    return publish_table(
        responses, create_scratch_dir(spark, "word_sums"), ["request_id"]
    ).read()


WORD_SUMS_SQL = f"""
WITH {COUNTS_CTE}, {REQUEST_WORDS_CTE}
SELECT request_id, count(word) AS words_asked, count(count) AS words_found,
       coalesce(sum(count), 0)::BIGINT AS sum
FROM word_requests LEFT JOIN asked USING (request_id) LEFT JOIN counts USING (word) GROUP BY request_id
"""


def word_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested word's count as of the request's batch, keeping unmatched words."""
    tables = Tables(spark, data_dir)
    request_words = split_words(
        filter_by_function(tables.read("requests"), WORDS_FUNCTION),
        "args",
        "request_id",
        "batch_id",
    )
    versions = running_counts(count_words_by_batch(tables.read("sentences")))
    return total_as_of(request_words, versions, "word", "count").select(
        "request_id", "pos", "word", "count"
    )


LIVE_WORD_LOOKUP_SQL = f"""
WITH {VERSIONS_CTE}, {REQUEST_WORDS_CTE}
SELECT request_id, pos, asked.word, count
FROM asked ASOF LEFT JOIN versions ON asked.word = versions.word AND asked.batch_id >= versions.batch_id
"""


def word_sum_stream(
    spark: SparkSession, data_dir: str, max_pending: int = MAX_PENDING
) -> DataFrame:
    """Answer each word-sum request as of its batch while ingesting the sentence stream."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "word_sum")
    sentence_feed = OrderedFeed(
        tables.read("sentences").select("batch_id", "sentence"), max_pending
    )
    sentence_feed.run(
        job,
        lambda job, stream: WordSumService(spark, job).start(
            stream, tables.stream("requests")
        ),
    )
    return WordSumService(spark, job).close()


LIVE_WORD_SUMS_SQL = f"""
SELECT request_id, coalesce(sum(count), 0)::BIGINT AS sum
FROM requests LEFT JOIN ({LIVE_WORD_LOOKUP_SQL}) USING (request_id)
WHERE function_name = 'words' GROUP BY request_id
"""


def standing_word_sums_stream(
    spark: SparkSession, data_dir: str, max_pending: int = MAX_PENDING
) -> DataFrame:
    """Compute the word sum of every watched sentence after each batch."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "standing_word_sums")
    sentence_feed = OrderedFeed(
        tables.read("sentences").select("batch_id", "sentence"), max_pending
    )
    return sentence_feed.run(
        job,
        partial(
            start_standing_word_sums, watched_sentences=tables.read("watched_sentences")
        ),
    )


STANDING_WORD_SUMS_SQL = f"""
WITH {VERSIONS_CTE},
standing AS (SELECT *, unnest((SELECT list(DISTINCT batch_id) FROM sentences)) AS batch_id FROM watched_sentences),
asked AS (SELECT watch_id, batch_id, unnest(coalesce({split_sql("sentence")}, [NULL])) AS word FROM standing)
SELECT watch_id, asked.batch_id, coalesce(sum(added), 0)::BIGINT AS sum
FROM asked LEFT JOIN versions ON asked.word = versions.word AND versions.batch_id <= asked.batch_id
GROUP BY watch_id, asked.batch_id
"""


def word_sum_latest_stream(
    spark: SparkSession, data_dir: str, max_pending: int = 4
) -> DataFrame:
    """Answer word-sum requests from the latest version committed by a concurrent word-count job."""
    tables = Tables(spark, data_dir)
    sentence_feed = OrderedFeed(
        tables.read("sentences").select("batch_id", "sentence"), max_pending
    )
    request_feed = OrderedFeed(
        filter_by_function(tables.read("requests"), WORDS_FUNCTION), max_pending
    )
    count_job = Job.in_scratch(spark, "word_versions", interval="50 milliseconds")
    response_job = Job.in_scratch(spark, "latest_word_sum", interval="50 milliseconds")
    feed_steps = zip_longest(sentence_feed, request_feed)
    next(feed_steps, None)
    with start_versioned_word_count(count_job, sentence_feed.stream) as count_query:
        count_query.catch_up()
        counts_table = StateTable.open(spark, count_job.path("counts"))
        with start_latest_word_sum(
            response_job, request_feed.stream, counts_table, wait_seconds=None
        ) as response_query:
            response_query.catch_up()
            for _ in feed_steps:
                response_query.catch_up()
                count_query.catch_up()
    return response_query.read()


def word_sum_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer word-sum requests with estimates from a fixed-size count-min sketch."""
    tables = Tables(spark, data_dir)
    sketch = CountMinSketch()
    cells = sketch.build(tables.read("sentences"))
    stored_cells = publish_table(
        cells, create_scratch_dir(spark, "word_sketch"), ["cell"]
    ).read()
    return sketch.sum_words(
        filter_by_function(tables.read("requests"), WORDS_FUNCTION), stored_cells
    )


def reach_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all reach requests, distinguishing unknown URLs from those with zero reach."""
    tables = Tables(spark, data_dir)
    responses = compute_request_reach(
        filter_by_function(tables.read("requests"), REACH_FUNCTION), *tables.lookups()
    )
    return publish_table(
        responses, create_scratch_dir(spark, "reach_responses"), ["request_id"]
    ).read()


REACH_ANSWERS_SQL = f"""
WITH {REACH_CTE}
SELECT request_id, args AS url, reaches.url IS NOT NULL AS known, coalesce(reach, 0) AS reach
FROM requests LEFT JOIN reaches ON reaches.url = args WHERE function_name = 'reach'
"""


def reach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of reach requests, emitting one response per request."""
    tables = Tables(spark, data_dir)
    return start_reach_service(
        Job.in_scratch(spark, "reach"), tables.stream("requests"), *tables.lookups()
    ).result()


REACH_RESPONSES_SQL = f"SELECT request_id, reach FROM ({REACH_ANSWERS_SQL})"


def reach_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each reach request from the stored posters plus the posts as of the request's batch."""
    tables = Tables(spark, data_dir)
    return reach_as_of(
        filter_by_function(tables.read("requests"), REACH_FUNCTION),
        tables.read("url_posts"),
        *tables.lookups(),
    )


LIVE_REACH_SQL = f"""
WITH {PATHS_CTE},
arrivals AS (
    SELECT url, follower, min(batch_id) AS batch_id FROM (
        SELECT url, follower, (SELECT min(batch_id) FROM requests) AS batch_id FROM paths
        UNION ALL SELECT url, follower, batch_id FROM url_posts JOIN edges USING (tweeter)
    ) GROUP BY url, follower
),
gains AS (SELECT url, batch_id, count(*) AS people FROM arrivals GROUP BY url, batch_id)
SELECT request_id, coalesce(sum(people), 0)::BIGINT AS reach
FROM requests LEFT JOIN gains ON url = args AND gains.batch_id <= requests.batch_id
WHERE function_name = 'reach' GROUP BY request_id
"""


def request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to a handler by function name, rejecting those with no handler."""
    tables = Tables(spark, data_dir)
    handlers = build_default_handlers(
        count_words(tables.read("sentences")), *tables.lookups()
    )
    return dispatch(
        tables.read("requests"), handlers, create_scratch_dir(spark, "dispatch")
    )


DISPATCHED_REQUESTS_SQL = f"""
SELECT request_id, 'answered' AS status, sum AS result FROM ({WORD_SUMS_SQL})
UNION ALL SELECT request_id, 'answered', reach FROM ({REACH_ANSWERS_SQL})
UNION ALL SELECT request_id, 'rejected', NULL FROM requests
WHERE function_name IS NULL OR function_name NOT IN ('words', 'reach')
"""
