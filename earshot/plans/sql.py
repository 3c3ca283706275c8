"""DuckDB SQL fragments shared across queries. The ``*_CTE`` constants belong in a WITH clause."""


def split_sql(text_col: str) -> str:
    """Build a SQL expression that splits ``text_col`` into a list of words."""
    return f"CASE WHEN {text_col} = '' OR rtrim({text_col}, ' ') <> '' THEN string_split(rtrim({text_col}, ' '), ' ') END"


def utc_sql(timestamp_expr: str) -> str:
    """Build a SQL expression for a naive UTC timestamp, independent of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


OCCURRENCES_CTE = f"""
occurrences AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS word, unnest(range(len(pieces)))::INTEGER AS pos
    FROM (SELECT * EXCLUDE (sentence), {split_sql("sentence")} AS pieces FROM sentences)
)"""

COUNTS_CTE = f"""{OCCURRENCES_CTE},
counts AS (SELECT word, count(*) AS count FROM occurrences GROUP BY word)"""

REQUEST_WORDS_CTE = f"""
word_requests AS (SELECT * FROM requests WHERE function_name = 'words'),
asked AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS word, unnest(range(len(pieces)))::INTEGER AS pos
    FROM (SELECT * EXCLUDE (args), {split_sql("args")} AS pieces FROM word_requests)
)"""

VERSIONS_CTE = f"""{OCCURRENCES_CTE},
versions AS (
    SELECT batch_id, word, count(*) AS added,
           sum(count(*)) OVER (PARTITION BY word ORDER BY batch_id)::BIGINT AS count
    FROM occurrences GROUP BY batch_id, word
)"""

EDGES_CTE = """
edges AS (
    SELECT DISTINCT * FROM (SELECT tweeter, unnest(followers) AS follower FROM tweeter_followers)
    WHERE follower IS NOT NULL
)"""

PATHS_CTE = f"""{EDGES_CTE},
posters AS (
    SELECT DISTINCT * FROM (SELECT url, unnest(tweeters) AS tweeter FROM url_tweeters)
    WHERE tweeter IS NOT NULL
),
paths AS (SELECT url, tweeter, follower FROM posters JOIN edges USING (tweeter))"""

REACH_CTE = f"""{PATHS_CTE},
reaches AS (
    SELECT url, count(DISTINCT follower) AS reach FROM url_tweeters LEFT JOIN paths USING (url) GROUP BY url
)"""

VALID_CHANGES_CTE = """
valid_changes AS (
    SELECT DISTINCT * FROM follow_changes
    WHERE changed_at IS NOT NULL AND tweeter IS NOT NULL AND follower IS NOT NULL
      AND change_type IN ('follow', 'unfollow')
)"""

# Must come after EDGES_CTE in the WITH clause.
CURRENT_EDGES_CTE = f"""{VALID_CHANGES_CTE},
verdicts AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY tweeter, follower ORDER BY changed_at DESC, change_id DESC) = 1
),
current_edges AS (
    SELECT tweeter, follower FROM edges ANTI JOIN verdicts USING (tweeter, follower)
    UNION ALL SELECT tweeter, follower FROM verdicts WHERE change_type = 'follow'
)"""

DATED_POSTS_CTE = """
dated_posts AS (
    SELECT DISTINCT url, tweeter, posted_at FROM url_posts
    WHERE url IS NOT NULL AND tweeter IS NOT NULL AND posted_at IS NOT NULL
)"""
