"""Data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.audits import audit_deliveries, find_missing_keys
from earshot.jobs.lookups import audit_lookups
from earshot.plans.sql import REQUEST_WORDS_CTE, COUNTS_CTE, utc_sql
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both lookup tables for null or empty lists, null or duplicate entries, and unknown accounts."""
    return audit_lookups(
        *Tables(spark, data_dir).lookups(), create_scratch_dir(spark, "lookup_findings")
    )


LOOKUP_AUDIT_SQL = """
WITH lists AS (
    SELECT 'url_tweeters' AS table_name, url AS key, tweeters AS names FROM url_tweeters
    UNION ALL SELECT 'tweeter_followers', tweeter, followers FROM tweeter_followers
),
entries AS (SELECT table_name, key, unnest(names) AS name FROM lists),
found AS (
    SELECT table_name, key, 'null_list' AS check_name FROM lists WHERE names IS NULL
    UNION ALL SELECT table_name, key, 'empty_list' FROM lists WHERE len(names) = 0
    UNION ALL SELECT table_name, key, 'null_entry' FROM entries WHERE name IS NULL
    UNION ALL SELECT table_name, key, 'repeated_entry' FROM entries WHERE name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY table_name, key, name) > 1
    UNION ALL SELECT table_name, key, 'unknown_name'
        FROM entries ANTI JOIN tweeter_followers ON name = tweeter WHERE name IS NOT NULL
),
checks AS (
    SELECT table_name,
           unnest(['null_list', 'empty_list', 'null_entry', 'repeated_entry', 'unknown_name']) AS check_name
    FROM (SELECT unnest(['url_tweeters', 'tweeter_followers']) AS table_name)
)
SELECT table_name, check_name, count(key) AS findings, count(DISTINCT key) AS keys_affected
FROM checks LEFT JOIN found USING (table_name, check_name) GROUP BY table_name, check_name
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and incomplete sentences per source and batch."""
    return audit_deliveries(Tables(spark, data_dir).read("sentences"))


DELIVERY_AUDIT_SQL = """
WITH batches AS (SELECT batch_id, max(emitted_at) AS newest FROM sentences GROUP BY batch_id),
marks AS (
    SELECT batch_id, (SELECT max(newest) FROM batches WHERE batch_id < this.batch_id) AS mark FROM batches this
)
SELECT source_name, batch_id, count(*) AS row_count, count(*) FILTER (delivery > 1) AS redelivered,
       count(*) FILTER (emitted_at < mark - INTERVAL 60 MINUTE) AS late,
       count(*) FILTER (sentence IS NULL) AS null_sentences, count(*) FILTER (emitted_at IS NULL) AS null_times
FROM (SELECT *, row_number() OVER (PARTITION BY sentence_id ORDER BY batch_id) AS delivery FROM sentences)
JOIN marks USING (batch_id) GROUP BY source_name, batch_id
"""


def request_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested words and URLs that have no match, with the request count for each."""
    tables = Tables(spark, data_dir)
    return find_missing_keys(
        tables.read("requests"), tables.read("sentences"), tables.read("url_tweeters")
    )


REQUEST_MISSES_SQL = f"""
WITH {COUNTS_CTE}, {REQUEST_WORDS_CTE},
misses AS (
    SELECT function_name, word AS missed_key, request_id, requested_at FROM asked ANTI JOIN counts USING (word)
    UNION ALL SELECT function_name, args, request_id, requested_at
    FROM requests ANTI JOIN url_tweeters ON url = args WHERE function_name = 'reach' AND args IS NOT NULL
)
SELECT function_name, missed_key, count(DISTINCT request_id) AS request_count,
       {utc_sql("max(requested_at)")} AS last_requested
FROM misses GROUP BY function_name, missed_key
"""
