"""Queries that run example user-defined code through the extension hooks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from earshot.extensions.examples import (
    MATCH_GAPS,
    TEXT_LENGTHS,
    USAGE_SPAN,
    find_tags,
    is_repetitive,
)
from earshot.extensions.lookups import (
    BucketStore,
    bulk_lookup,
    compute_reach_via_lookups,
)
from earshot.extensions.rows import flat_map, filter_rows
from earshot.extensions.sources import ParquetSource, read_source
from earshot.functions.lists import list_length, coalesce_to_empty
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.operators.rows import drop_nulls, split_words
from earshot.plans.sql import OCCURRENCES_CTE, utc_sql
from earshot.sources.generator import TARGET_SENTENCE
from earshot.sources.tables import SCHEMAS, Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.storage.state_table import publish_table
from earshot.streaming.custom_state import start_combiner, start_processor
from earshot.streaming.job import Job, Running
from earshot.streaming.matches import start_source_totals
from earshot.streaming.ordered_feed import OrderedFeed


def user_function_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each sentence with a user-defined function."""
    sentences_df = (
        Tables(spark, data_dir)
        .read("sentences")
        .select("sentence_id", "tweeter", "sentence")
    )
    return flat_map(
        sentences_df, ["sentence"], find_tags, "tag string, tag_offset int"
    ).drop("sentence")


SENTENCE_TAGS_SQL = """
SELECT sentence_id, tweeter, tag, (length(array_to_string(pieces[:place], ' ')) - length(tag))::INTEGER AS tag_offset
FROM (
    SELECT *, unnest(pieces) AS tag, generate_subscripts(pieces, 1) AS place
    FROM (SELECT sentence_id, tweeter, string_split(sentence, ' ') AS pieces FROM sentences)
)
WHERE tag LIKE '#%' AND tag <> '#'
"""


def user_filter_repetitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to repetitive sentences that have an author, using a user-defined predicate."""
    sentences_df = (
        Tables(spark, data_dir)
        .read("sentences")
        .select("sentence_id", "batch_id", "tweeter", "sentence")
    )
    return filter_rows(sentences_df, ["tweeter", "sentence"], is_repetitive)


REPETITIVE_SENTENCES_SQL = """
WITH pieces AS (
    SELECT sentence, unnest(string_split(sentence, ' ')) AS piece FROM (SELECT DISTINCT sentence FROM sentences)
)
SELECT sentence_id, batch_id, tweeter, sentence FROM sentences
WHERE tweeter IS NOT NULL
  AND sentence IN (SELECT sentence FROM pieces WHERE piece <> '' GROUP BY sentence, piece HAVING count(*) >= 3)
"""


def user_combiner_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentence length statistics per account with a user-defined combiner."""
    sentences_df = drop_nulls(Tables(spark, data_dir).read("sentences"), "tweeter")
    return TEXT_LENGTHS.aggregate(sentences_df, ["tweeter"], ["sentence"])


TWEETER_LENGTH_STATS_SQL = """
SELECT tweeter, count(*) AS row_count, sum(size)::BIGINT AS total_length, max(size) AS longest
FROM (SELECT tweeter, coalesce(length(sentence), 0) AS size FROM sentences WHERE tweeter IS NOT NULL)
GROUP BY tweeter
"""


def user_combiner_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each word's count and first and last occurrence in the stream with a user-defined combiner."""
    sentences_df = Tables(spark, data_dir).stream("sentences")
    occurrences_df = split_words(
        sentences_df, "sentence", unix_micros("emitted_at").alias("micros")
    )
    spans_df = start_combiner(
        Job.in_scratch(spark, "word_spans"),
        occurrences_df,
        ["word"],
        ["micros"],
        USAGE_SPAN,
    ).result()
    first_seen = timestamp_micros("first_micros")
    last_seen = timestamp_micros("last_micros")
    return spans_df.select(
        "word", "count", first_seen.alias("first_seen"), last_seen.alias("last_seen")
    )


WORD_SPANS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT word, count(*) AS count,
       {utc_sql("min(emitted_at)")} AS first_seen, {utc_sql("max(emitted_at)")} AS last_seen
FROM occurrences GROUP BY word
"""


def user_stateful_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's match count and longest run of non-matches with a user-defined stateful processor."""

    def start_match_gaps(job: Job, stream_df: DataFrame) -> Running:
        flagged_df = drop_nulls(stream_df, "tweeter").withColumn(
            "is_match", col("sentence").eqNullSafe(TARGET_SENTENCE)
        )
        return start_processor(
            job, flagged_df, ["tweeter"], ["sentence_id"], ["is_match"], MATCH_GAPS
        )

    sentences_df = (
        Tables(spark, data_dir).read("sentences").drop("source_name", "emitted_at")
    )
    return OrderedFeed(sentences_df).run(
        Job.in_scratch(spark, "match_gaps"), start_match_gaps
    )


MATCH_GAPS_SQL = f"""
WITH marked AS (
    SELECT tweeter, sentence IS NOT DISTINCT FROM '{TARGET_SENTENCE}' AS is_match,
           sum(is_match::INTEGER) OVER (PARTITION BY tweeter ORDER BY batch_id, sentence_id) AS run
    FROM sentences WHERE tweeter IS NOT NULL
),
runs AS (SELECT tweeter, count(*) AS size, count(*) FILTER (is_match) AS matches FROM marked GROUP BY tweeter, run)
SELECT tweeter, sum(size)::BIGINT AS row_count, sum(matches)::BIGINT AS match_count,
       max(size - matches) AS longest_gap
FROM runs GROUP BY tweeter
"""


def user_source_stream(
    spark: SparkSession, data_dir: str, instances: int = 10, batches: int = 3
) -> DataFrame:
    """Compute totals per feed, reading from parallel instances of a user-defined source."""
    job = Job.in_scratch(spark, "source_totals")
    source = ParquetSource(
        spark, Tables(spark, data_dir).path("sentences"), SCHEMAS["sentences"]
    )
    rows_per_batch = math.ceil(source.row_count / (instances * batches))
    return start_source_totals(
        job, read_source(spark, source, job, instances, rows_per_batch)
    ).result()


SOURCE_TOTALS_SQL = f"""
SELECT source_name, count(*) AS row_count, count(*) FILTER (sentence = '{TARGET_SENTENCE}') AS match_count,
       max(sentence_id) AS last_sentence_id
FROM sentences GROUP BY source_name
"""


def user_lookup_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the number of poster entries for each requested URL with a user-defined bulk lookup."""
    tables = Tables(spark, data_dir)
    entry_counts_df = tables.read("url_tweeters").select("url", list_length("tweeters"))
    store = BucketStore.write(
        entry_counts_df, f"{create_scratch_dir(spark, 'poster_entries')}/buckets"
    )
    requests_df = filter_by_function(tables.read("requests"), REACH_FUNCTION).select(
        "request_id", col("args").alias("url")
    )
    return bulk_lookup(
        store.arrange(requests_df, "url"), "url", store.connect, "entries bigint"
    )


POSTER_ENTRIES_SQL = """
SELECT request_id, args AS url, entries
FROM requests LEFT JOIN (SELECT url AS key, coalesce(len(tweeters), 0) AS entries FROM url_tweeters) ON key = args
WHERE function_name = 'reach'
"""


def user_lookup_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all reach requests, fetching posters and followers with two user-defined bulk lookups."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "looked_up_reach")
    url_tweeters_df, tweeter_followers_df = tables.lookups()
    poster_store = BucketStore.write(
        url_tweeters_df.select("url", coalesce_to_empty("tweeters")),
        f"{output_dir}/posters",
    )
    follower_store = BucketStore.write(
        tweeter_followers_df.select("tweeter", coalesce_to_empty("followers")),
        f"{output_dir}/followers",
    )
    responses_df = compute_reach_via_lookups(
        filter_by_function(tables.read("requests"), REACH_FUNCTION),
        poster_store.connect,
        follower_store.connect,
        poster_store.arrange,
        follower_store.arrange,
    )
    return publish_table(responses_df, f"{output_dir}/responses", ["request_id"]).read()
