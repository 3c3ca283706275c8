"""Reach over time, accounting for new posts and follower changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    equal_null,
    explode,
    flatten,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from earshot.analytics.lookups import (
    build_lookup_from_distinct,
    is_valid_change,
    is_valid_post,
    get_latest_changes,
)
from earshot.analytics.reach import filter_requested_urls
from earshot.functions.integers import floor_div
from earshot.functions.lists import coalesce_to_empty
from earshot.functions.times import HOUR, MINUTE, utc_day
from earshot.operators.audience import Audiences, follower_edges, url_posters
from earshot.operators.joins import lookup_join, build_join_prefilter, total_as_of
from earshot.operators.ordering import running
from earshot.operators.rows import drop_nulls
from earshot.operators.tiles import fan_out, tiled_join
from earshot.storage.scratch import materialize, observe_metrics
from earshot.storage.state_table import RowFilter

# Followers collected from rows may not fit in a single array. They are hashed into salt buckets
# of about this size, and each bucket is then treated as a separate account.
MAX_PART_FOLLOWERS = 1_000_000

# With at least this many follow intervals, an account's changed followers are counted instead of collected per URL.
MIN_COUNTED_SPELLS = 64

# Sentinels below and above every valid batch ID and microsecond timestamp.
_MIN_TIMESTAMP = -(2**62)
_MAX_TIMESTAMP = 2**62

_FOLLOW_KEYS = ["tweeter", "follower"]


def filter_timestamped_posts(url_posts: DataFrame) -> DataFrame:
    """Return posts with a non-null URL, account and timestamp."""
    return drop_nulls(url_posts, "url", "tweeter", "posted_at")


def daily_reach(url_posts: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return ``new_people`` and cumulative ``reach`` for each URL and UTC ``day`` with a post."""
    posts = filter_timestamped_posts(url_posts).select(
        "url", "tweeter", utc_day("posted_at").alias("day")
    )
    posters = posts.groupBy("url", "tweeter").agg(F.min("day").alias("day"))
    return Audiences(posters, tweeter_followers, ["url"]).growth("day", posts)


def get_first_posts(posts: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of the first post for each ``url`` and ``tweeter``."""
    return posts.groupBy("url", "tweeter").agg(F.min("batch_id").alias("batch_id"))


def reach_as_of(
    requests: DataFrame,
    url_posts: DataFrame,
    url_tweeters: DataFrame,
    tweeter_followers: DataFrame,
) -> DataFrame:
    """Return the ``reach`` of each request's URL, using the stored posters and the posts up to its ``batch_id``."""
    stored_posters = url_posters(url_tweeters).withColumn(
        "batch_id", lit(_MIN_TIMESTAMP)
    )
    posts = stored_posters.unionByName(
        url_posts.filter(is_valid_post()).select(*stored_posters.columns)
    )
    posters = materialize(get_first_posts(filter_requested_urls(requests, posts)))
    growth = Audiences(posters, tweeter_followers, ["url"]).growth("batch_id", posters)
    url_requests = requests.select("request_id", "batch_id", col("args").alias("url"))
    return (
        total_as_of(url_requests, growth, "url", "reach")
        .select("request_id", "reach")
        .fillna(0, "reach")
    )


def recompute_affected_reach(
    url_tweeters: DataFrame,
    tweeter_followers: DataFrame,
    url_posts: DataFrame,
    follow_changes: DataFrame,
) -> DataFrame:
    """Apply all posts and follow changes, and recompute ``reach`` for each URL they may have affected."""
    changes = materialize(get_latest_changes(follow_changes))
    salt_counts = materialize(_compute_salt_counts(changes, "tweeter"))

    def explode_salts(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "part", explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
        )

    deltas = (
        lookup_join(changes, salt_counts, "tweeter")
        .groupBy("tweeter", _follower_salt(col("follower")).alias("part"))
        .agg(
            collect_list(when(col("follows"), col("follower"))).alias("added"),
            collect_list(when(~col("follows"), col("follower"))).alias("removed"),
        )
    )
    bucket_followers = F.filter(
        "followers", lambda follower: _follower_salt(follower) == col("part")
    )
    stored_followers = when(col("parts") > 1, bucket_followers).otherwise(
        col("followers")
    )
    followers = concat(
        array_except(coalesce_to_empty(stored_followers), coalesce_to_empty("removed")),
        coalesce_to_empty("added"),
    )
    follower_lists = explode_salts(
        tweeter_followers.join(salt_counts, "tweeter", "left")
    ).join(deltas, ["tweeter", "part"], "full")
    follower_lists = follower_lists.select(
        _salted_key("tweeter"), followers.alias("followers")
    )

    new_posts = url_posts.filter(is_valid_post()).select("url", "tweeter")
    changed_posters = lookup_join(
        url_posters(url_tweeters), salt_counts, "tweeter", "left_semi"
    )
    affected_urls = (
        changed_posters.select("url").union(new_posts.select("url")).distinct()
    )
    posters = (
        url_posters(url_tweeters.join(affected_urls, "url", "left_semi"))
        .union(new_posts)
        .distinct()
    )
    posters = explode_salts(
        lookup_join(drop_nulls(posters, "tweeter"), salt_counts, "tweeter")
    ).select("url", _salted_key("tweeter"))
    return (
        Audiences(materialize(posters), materialize(follower_lists), ["url"])
        .reach()
        .select("url", "reach")
    )


def reach_when_posted(
    url_posts: DataFrame, tweeter_followers: DataFrame, follow_changes: DataFrame
) -> DataFrame:
    """Return point-in-time reach per URL: the number of distinct people following a poster when it posted.

    Most follows never change and apply to every post, so they stay in their arrays. Only pairs with changes
    are converted to follow intervals and compared with post timestamps. The matching followers are attached
    to each URL through a synthetic poster.

    If a URL's busiest poster has at least ``MIN_COUNTED_SPELLS`` intervals, those containing its first post
    are counted from a running total instead of collected. People the URL already reaches are subtracted.
    """
    changes = follow_changes.filter(is_valid_change())
    changed_pairs, observation = observe_metrics(
        changes.select(*_FOLLOW_KEYS).distinct(), count=count("*")
    )
    changed_pairs = materialize(changed_pairs)
    prefilter = build_join_prefilter(changed_pairs, observation.get["count"])
    changed_edges = materialize(
        prefilter(follower_edges(tweeter_followers)).join(
            changed_pairs, _FOLLOW_KEYS, "left_semi"
        )
    )
    # These arrays are subsets of the stored ones, so they stay within the same size limits.
    static_followers = tweeter_followers.join(
        build_lookup_from_distinct(changed_edges, "tweeter", "follower", "unsettled"),
        "tweeter",
        "left",
    )
    static_followers = static_followers.select(
        "tweeter",
        array_except("followers", coalesce_to_empty("unsettled")).alias("followers"),
    )
    static_followers = materialize(static_followers)
    intervals = materialize(build_follow_intervals(changed_edges, changes))

    posts = filter_timestamped_posts(url_posts).select(
        "url", "tweeter", unix_micros("posted_at").alias("at")
    )
    # URLs are long and repeated in every step below, so use a numeric surrogate key until the final join.
    url_ids = materialize(
        posts.select("url")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    posts = materialize(
        lookup_join(posts, url_ids, "url").select(
            col("number").alias("url"), "tweeter", "at"
        )
    )
    high_churn_accounts = materialize(
        intervals.groupBy("tweeter").count().filter(col("count") >= MIN_COUNTED_SPELLS)
    )
    busiest_posters = materialize(_select_busiest_posters(posts, high_churn_accounts))
    posters = materialize(
        _get_post_time_ranges(posts, high_churn_accounts, busiest_posters)
    )
    dynamic_followers = materialize(
        _get_followers_at_post_time(posters, posts, intervals)
    )
    high_churn_intervals = materialize(
        lookup_join(intervals, high_churn_accounts, "tweeter", "left_semi")
    )
    reach_deltas = _count_busiest_poster_followers(
        busiest_posters,
        posters,
        high_churn_intervals,
        static_followers,
        dynamic_followers,
        prefilter,
    )

    # Salted keys start with a number and real account keys with a colon, so they cannot collide.
    account_key = concat(lit(":"), "tweeter").alias("tweeter")
    follower_lists = dynamic_followers.select(_salted_key("url"), "followers").union(
        static_followers.select(account_key, "followers")
    )
    audiences = Audiences(
        posters.select("url", account_key).union(
            dynamic_followers.select("url", _salted_key("url"))
        ),
        follower_lists,
        ["url"],
    )
    partial_counts = audiences.reach().select("url", "reach").union(reach_deltas)
    reach = partial_counts.groupBy(col("url").alias("number")).agg(
        F.sum("reach").alias("reach")
    )
    return url_ids.join(reach, "number").drop("number")


def build_follow_intervals(stored_pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the half-open intervals ``[since, until)`` during which each follower followed a tweeter."""
    deduplicated_changes = changes.groupBy(
        *_FOLLOW_KEYS, unix_micros("changed_at").alias("at")
    ).agg(max_by(col("change_type") == "follow", "change_id").alias("follows"))
    events = deduplicated_changes.unionByName(
        stored_pairs.withColumns({"at": lit(_MIN_TIMESTAMP), "follows": lit(True)})
    )
    events = events.withColumn("until", when(~col("follows"), col("at")))
    return (
        _with_suffix_min(events, _FOLLOW_KEYS, "until")
        .filter("follows")
        .groupBy(*_FOLLOW_KEYS, coalesce("until", lit(_MAX_TIMESTAMP)).alias("until"))
        .agg(F.min("at").alias("since"))
    )


def build_numbered_follow_intervals(
    stored_pairs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build follow intervals with a 1-based ``spell_no`` per pair; unbounded ``started_at``/``ended_at`` are null."""
    intervals = build_follow_intervals(stored_pairs, changes).withColumn(
        "spell_no", lit(1)
    )
    return running(
        materialize(intervals), _FOLLOW_KEYS, "since", {"spell_no": F.sum}, HOUR
    ).select(
        *_FOLLOW_KEYS,
        col("spell_no").cast("int"),
        timestamp_micros(nullif("since", lit(_MIN_TIMESTAMP))).alias("started_at"),
        timestamp_micros(nullif("until", lit(_MAX_TIMESTAMP))).alias("ended_at"),
    )


def _select_busiest_posters(
    posts: DataFrame, high_churn_accounts: DataFrame
) -> DataFrame:
    """Select each URL's high-churn ``tweeter`` with the most intervals, if any, and its first post time as ``at``."""
    busiest = F.max(struct("count", "tweeter", (-col("at")).alias("countdown")))
    candidates = lookup_join(posts, high_churn_accounts, "tweeter", "inner")
    return candidates.groupBy("url").agg(
        busiest["tweeter"].alias("tweeter"), (-busiest["countdown"]).alias("at")
    )


def _get_post_time_ranges(
    posts: DataFrame, high_churn_accounts: DataFrame, busiest_posters: DataFrame
) -> DataFrame:
    """Return the ``first`` and ``last`` post times for each ``url`` and ``tweeter``.

    ``max_spells`` is an upper bound on the tweeter's interval count. ``busiest`` is the URL's busiest poster, if any.
    """
    time_ranges = posts.groupBy("url", "tweeter").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    time_ranges = lookup_join(
        time_ranges, high_churn_accounts.toDF("tweeter", "max_spells"), "tweeter"
    ).fillna(MIN_COUNTED_SPELLS, "max_spells")
    return lookup_join(
        time_ranges,
        busiest_posters.select("url", col("tweeter").alias("busiest")),
        "url",
    )


def _count_busiest_poster_followers(
    busiest_posters: DataFrame,
    posters: DataFrame,
    intervals: DataFrame,
    static_followers: DataFrame,
    dynamic_followers: DataFrame,
    sieve: RowFilter,
) -> DataFrame:
    """Return deltas per ``url`` that sum to the number of people reached only by its busiest poster's first post.

    ``intervals`` must cover the busiest posters, and the ``sieve`` prefilter must keep every pair with an interval.
    """
    deltas = intervals.selectExpr(
        "tweeter", "stack(2, since, 1, until, -1) AS (at, people)"
    )
    timeline = deltas.union(busiest_posters.select("tweeter", "at", lit(0))).groupBy(
        "tweeter", "at"
    )
    totals = running(
        timeline.agg(F.sum("people").alias("people")),
        ["tweeter"],
        "at",
        {"people": F.sum},
        MINUTE,
    )

    # Join a co-poster's static followers to the intervals once per pair of posters rather than once per URL.
    co_posters = (
        posters.filter("tweeter != busiest")
        .select("url", "busiest", "tweeter")
        .toDF("url", "tweeter", "other")
    )
    co_posters = materialize(co_posters)
    poster_pairs = co_posters.select("tweeter", "other").distinct()
    pair_key = struct("tweeter", "other").alias("pair")
    shared_followers = sieve(
        fan_out(
            poster_pairs,
            static_followers.toDF("other", "followers"),
            "other",
            "followers",
            "follower",
        )
    )
    shared_followers = materialize(
        shared_followers.join(
            intervals.select(*_FOLLOW_KEYS).distinct(), _FOLLOW_KEYS, "left_semi"
        ).select(pair_key, "follower")
    )
    dynamic_audience = dynamic_followers.select("url", explode("followers"))
    already_reached = (
        tiled_join(co_posters.select("url", pair_key), shared_followers, "pair")
        .select("url", "follower")
        .union(dynamic_audience)
    )
    double_counted = (
        lookup_join(already_reached.distinct(), busiest_posters, "url", "inner")
        .join(intervals, _FOLLOW_KEYS)
        .filter("since <= at AND at < until")
    )
    return (
        lookup_join(busiest_posters, totals, ["tweeter", "at"])
        .select("url", "people")
        .union(double_counted.select("url", lit(-1)))
    )


def _get_followers_at_post_time(
    posters: DataFrame, posts: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Collect, per ``url`` and ``part``, the ``followers`` who were following an account when it posted the URL.

    A follower appears once per matching interval. Salt buckets are sized from the posters' interval counts, so
    the arrays can be collected directly from the join.

    A URL's busiest poster is joined only to intervals starting after its first post, in hourly bins up to its last.
    """
    first, last, since, until = (
        col(name) for name in ("first", "last", "since", "until")
    )
    is_busiest = col("counted")
    wildcard_hour = lit(_MAX_TIMESTAMP)
    join_key = struct("tweeter", "hour")
    posters = posters.withColumn("counted", equal_null("tweeter", "busiest")).filter(
        ~is_busiest | (first < last)
    )
    salt_counts = materialize(
        _compute_salt_counts(posters, "url", col("max_spells")).filter("parts > 1")
    )

    hour_bins = when(
        is_busiest, sequence(floor_div(first, HOUR), floor_div(last, HOUR))
    ).otherwise(array(wildcard_hour))
    posters = (
        posters.drop("busiest", "max_spells")
        .withColumn("hour", explode(hour_bins))
        .withColumn("slot", join_key)
    )
    intervals = intervals.withColumn(
        "hour", explode(array(wildcard_hour, floor_div(since, HOUR)))
    ).withColumn("slot", join_key)
    contains_endpoint = (since <= first) | (last < until)
    overlapping = (
        tiled_join(posters.drop("hour"), intervals.drop("tweeter", "hour"), "slot")
        .filter((since <= last) & (first < when(is_busiest, since).otherwise(until)))
        .select(
            "url",
            "follower",
            when(~contains_endpoint, struct("tweeter", "since", "until")).alias(
                "doubt"
            ),
        )
    )
    overlapping = materialize(
        lookup_join(overlapping, salt_counts, "url")
        .fillna(1, "parts")
        .groupBy("url", _follower_salt(col("follower")).alias("part"), "doubt")
        .agg(collect_list("follower").alias("followers"))
    )
    # An interval strictly between the first and last posts must be checked against the next post after its start.
    candidate_intervals = drop_nulls(overlapping, "doubt").select(
        "url", "part", "followers", "doubt.*"
    )
    interval_starts = candidate_intervals.select(
        "url", "tweeter", since.alias("at"), lit(True).alias("is_start")
    )
    candidate_posts = lookup_join(
        posts,
        interval_starts.select("url", "tweeter").distinct(),
        ["url", "tweeter"],
        "left_semi",
    )
    timeline = interval_starts.unionByName(
        candidate_posts.withColumn("next_posting", col("at")), allowMissingColumns=True
    )
    next_posts = _with_suffix_min(
        timeline.distinct(), ["url", "tweeter"], "next_posting"
    ).filter("is_start")
    confirmed = lookup_join(
        candidate_intervals,
        next_posts.withColumnRenamed("at", "since"),
        ["url", "tweeter", "since"],
    )
    # Negative salts keep these buckets separate from the others, which then avoid a second shuffle.
    confirmed = (
        confirmed.filter(col("next_posting") < until)
        .groupBy("url", (-1 - col("part")).alias("part"))
        .agg(flatten(collect_list("followers")).alias("followers"))
    )
    return overlapping.filter(isnull("doubt")).drop("doubt").unionByName(confirmed)


def _with_suffix_min(events: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Replace ``column`` with its minimum over events with the same key and an equal or later ``at``."""
    with_sort_key = events.withColumn("countdown", -col("at"))
    return running(with_sort_key, keys, "countdown", {column: F.min}, MINUTE).drop(
        "countdown"
    )


def _compute_salt_counts(
    rows: DataFrame, owner: str, followers_per_row: Column | int = 1
) -> DataFrame:
    return rows.groupBy(owner).agg(
        ceil(F.sum(lit(followers_per_row)) / MAX_PART_FOLLOWERS).alias("parts")
    )


def _follower_salt(follower: Column) -> Column:
    return pmod(xxhash64(follower), col("parts"))


def _salted_key(owner: str) -> Column:
    return concat_ws(":", "part", owner).alias("tweeter")
