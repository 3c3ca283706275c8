"""Tests that compare the built-in queries with their DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from earshot.cli import discover_queries
from earshot.operators import audience
from earshot.plans import (
    audits,
    basics,
    extensions,
    feeds,
    graph,
    lookups,
    matches,
    postings,
    reach,
    requests,
    word_streams,
    words,
)
from earshot.storage.scratch import materialize
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    matches.match_count_stream: matches.MATCH_COUNT_SQL,
    matches.match_log_stream: matches.MATCH_LOG_SQL,
    matches.match_rate_alerts_stream: matches.MATCH_RATE_ALERTS_SQL,
    matches.watchlist_match_counts: matches.WATCHLIST_MATCH_COUNTS_SQL,
    words.split_words: words.SPLIT_WORDS_SQL,
    words.word_count_documents: words.DOCUMENT_WORD_COUNTS_SQL,
    words.word_count_merge: words.WORD_COUNT_MERGE_SQL,
    words.word_state_compaction: words.COMPACTED_COUNTS_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.word_pair_counts: words.WORD_PAIR_COUNTS_SQL,
    words.vocabulary_growth: words.VOCABULARY_GROWTH_SQL,
    word_streams.word_count_stream: word_streams.WORD_COUNTS_SQL,
    word_streams.word_state_versions: word_streams.WORD_VERSIONS_SQL,
    word_streams.word_count_dedup_stream: word_streams.DEDUPLICATED_WORD_COUNTS_SQL,
    word_streams.word_count_hourly_stream: word_streams.HOURLY_WORD_COUNTS_SQL,
    word_streams.trending_words_stream: word_streams.TRENDING_WORDS_SQL,
    requests.word_sum_bulk: requests.WORD_SUMS_SQL,
    requests.word_lookup_live: requests.LIVE_WORD_LOOKUP_SQL,
    requests.word_sum_stream: requests.LIVE_WORD_SUMS_SQL,
    requests.reach_bulk: requests.REACH_ANSWERS_SQL,
    requests.reach_stream: requests.REACH_RESPONSES_SQL,
    requests.reach_lookup_live: requests.LIVE_REACH_SQL,
    requests.request_dispatch: requests.DISPATCHED_REQUESTS_SQL,
    reach.reach_all_urls: reach.URL_REACH_SQL,
    reach.reach_audience: reach.REQUESTED_AUDIENCES_SQL,
    reach.site_reach: reach.SITE_REACH_SQL,
    reach.word_reach: reach.WORD_REACH_SQL,
    reach.poster_contribution: reach.POSTER_CONTRIBUTION_SQL,
    reach.audience_overlap: reach.AUDIENCE_OVERLAP_SQL,
    reach.follower_exposure: reach.FOLLOWER_EXPOSURE_SQL,
    reach.exposure_frequency: reach.EXPOSURE_FREQUENCY_SQL,
    reach.second_degree_audience: reach.SECOND_DEGREE_AUDIENCE_SQL,
    postings.reach_growth: postings.REACH_GROWTH_SQL,
    postings.reach_at_post_time: postings.REACH_AT_POST_TIME_SQL,
    postings.reach_refresh: postings.REACH_CHANGES_SQL,
    postings.reach_running_stream: postings.RUNNING_REACH_SQL,
    postings.url_bursts_stream: postings.URL_BURSTS_SQL,
    postings.recent_posts_stream: postings.RECENT_POSTS_SQL,
    lookups.url_lookup_build: lookups.URL_LOOKUP_SQL,
    lookups.expand_followers: lookups.FOLLOWER_ENTRIES_SQL,
    lookups.lookup_followers: lookups.POSTING_FOLLOWERS_SQL,
    lookups.url_lookup_merge: lookups.MERGED_URL_LOOKUP_SQL,
    lookups.follower_lookup_merge: lookups.MERGED_FOLLOWER_LOOKUP_SQL,
    lookups.follower_churn: lookups.FOLLOWER_CHURN_SQL,
    feeds.replay_batches: feeds.REPLAYED_BATCHES_SQL,
    feeds.queue_ingest_stream: feeds.VALIDATED_MESSAGES_SQL,
    feeds.queue_word_count_stream: feeds.QUEUE_WORD_COUNTS_SQL,
    audits.lookup_audit: audits.LOOKUP_AUDIT_SQL,
    audits.delivery_audit: audits.DELIVERY_AUDIT_SQL,
    audits.request_misses: audits.REQUEST_MISSES_SQL,
    graph.similar_audiences_approx: graph.SIMILAR_AUDIENCES_SQL,
    extensions.user_function_tags: extensions.SENTENCE_TAGS_SQL,
    extensions.user_filter_repetitive: extensions.REPETITIVE_SENTENCES_SQL,
    extensions.user_combiner_lengths: extensions.TWEETER_LENGTH_STATS_SQL,
    extensions.user_combiner_stream: extensions.WORD_SPANS_SQL,
    extensions.user_stateful_stream: extensions.MATCH_GAPS_SQL,
    extensions.user_source_stream: extensions.SOURCE_TOTALS_SQL,
    extensions.user_lookup_posters: extensions.POSTER_ENTRIES_SQL,
    requests.standing_word_sums_stream: requests.STANDING_WORD_SUMS_SQL,
    postings.repost_chains: postings.REPOST_CHAINS_SQL,
    lookups.follower_history_stream: lookups.FOLLOW_INTERVALS_SQL,
    feeds.replay_word_count_stream: feeds.REPLAYED_WORD_COUNTS_SQL,
    extensions.user_lookup_reach: requests.REACH_ANSWERS_SQL,
    basics.project_fields: basics.RENAMED_SENTENCES_SQL,
    basics.filter_equals: basics.MATCHING_DELIVERIES_SQL,
    basics.running_count: basics.NUMBERED_MATCHES_SQL,
    basics.request_source: basics.REACH_CALLS_SQL,
    basics.filter_null: basics.WORD_LOOKUP_SQL,
    basics.distinct_per_request: basics.DISTINCT_REQUEST_WORDS_SQL,
    basics.count_distinct: basics.DISTINCT_WORD_COUNTS_SQL,
}

QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if query not in REFERENCE_SQL
]


@pytest.fixture(scope="module")
def folders(sample_dir, empty_dir, generated_tables) -> dict[str, str]:
    return {
        "awkward": sample_dir,
        "empty": empty_dir,
        "generated": str(generated_tables / "sf0.001"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently ahead of their tests, since a single query leaves most cores idle."""

    def run_query(query, data: str) -> DataFrame:
        return materialize(query(spark, folders[data]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["awkward", "generated", "empty"])
def test_query_matches_reference_sql(results, folders, query, data):
    assert_matches_sql(
        results[query, data].result(), REFERENCE_SQL[query], folders[data]
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_query_returns_no_rows_for_empty_input(results, query, data):
    assert results[query, data].result().collect() == []


@pytest.mark.parametrize(
    "query",
    [
        reach.reach_all_urls,
        reach.site_reach,
        reach.word_reach,
        reach.poster_contribution,
        reach.follower_exposure,
        reach.exposure_frequency,
        reach.second_degree_audience,
        postings.reach_growth,
        postings.reach_at_post_time,
        postings.reach_refresh,
        requests.reach_lookup_live,
    ],
)
def test_hub_and_hot_key_plan_matches_reference_sql(
    spark, sample_dir, monkeypatch, query
):
    # With these thresholds, the sample covers both hot and regular keys with zero, one and multiple anchors.
    monkeypatch.setattr(audience, "MIN_HUB_FOLLOWERS", 5)
    monkeypatch.setattr(audience, "MAX_GATHERED_ENTRIES", 6)
    monkeypatch.setattr(audience, "MAX_ANCHORS", 3)
    monkeypatch.setattr("earshot.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("earshot.analytics.reach_history.MIN_COUNTED_SPELLS", 2)
    monkeypatch.setattr("earshot.analytics.reach_history.MAX_PART_FOLLOWERS", 4)
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)
