"""Streaming jobs that answer reach requests and incrementally maintain reach and the follower lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from earshot.analytics.lookups import (
    build_follower_lookup,
    is_valid_change,
    is_valid_post,
    get_latest_changes,
)
from earshot.analytics.reach import compute_request_reach
from earshot.analytics.reach_history import (
    get_first_posts,
    build_numbered_follow_intervals,
)
from earshot.operators.audience import Audiences, follower_edges
from earshot.operators.joins import lookup_join, build_join_prefilter
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.operators.rows import drop_nulls
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import materialize
from earshot.storage.state_table import StateTable, delete_if
from earshot.streaming.job import Job, Running


def start_reach_service(
    job: Job, requests: DataFrame, url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> Running:
    """Write one response per reach request to the ``responses`` table.

    The lookups are read-only and must not change during the job's lifetime. Each URL's reach is computed once
    and cached in the ``reach`` table, so a micro-batch with no new URLs does not read the lookups.

    Only a prefilter of the requested URLs is broadcast. Broadcasts of the URLs would accumulate across micro-batches.
    """
    spark = requests.sparkSession
    responses = AppendTable(
        spark, job.path("responses"), "request_id bigint, reach bigint"
    )
    reach_cache = StateTable(
        spark, job.path("reach"), "args string, reach bigint", ["args"], bucketed=True
    )

    def process_batch(batch: DataFrame, epoch: int) -> None:
        if responses.has(epoch):
            return
        requested_urls = materialize(
            drop_nulls(batch, "args").select("args").distinct()
        )
        prefilter = build_join_prefilter(requested_urls)

        def read_cached_reach() -> DataFrame:
            return reach_cache.read(matching=requested_urls, sieve=prefilter).hint(
                "merge"
            )

        if not reach_cache.has_reached(epoch):
            new_urls = materialize(
                requested_urls.join(read_cached_reach(), "args", "left_anti")
            )
            if not new_urls.isEmpty():
                filtered_url_tweeters = prefilter(
                    url_tweeters.withColumn("args", col("url"))
                ).drop("args")
                reach = compute_request_reach(
                    new_urls.withColumn("request_id", lit(0)).hint("merge"),
                    filtered_url_tweeters,
                    tweeter_followers,
                )
                reach_cache.upsert(reach.withColumnRenamed("url", "args"), epoch)
        responses.append(
            lookup_join(batch, read_cached_reach(), "args").fillna(0, "reach"), epoch
        )
        reach_cache.tidy()

    return Running(
        [
            job.start(
                filter_by_function(requests, REACH_FUNCTION).select(
                    "request_id", "args"
                ),
                process_batch,
            )
        ],
        responses.read,
    )


def start_running_reach(
    job: Job, url_posts: DataFrame, tweeter_followers: DataFrame, milestone: int = 100
) -> Running:
    """Maintain each URL's exact reach in the ``reach`` table, along with the batch in which it met ``milestone``.

    The state records which tweeter posted which URL in which batch, which is far smaller than the set of users
    reached. Reach is recomputed from that state only for URLs that gain a poster, so no user is counted twice,
    and a micro-batch of previously seen posts reads no follower lists.
    """
    spark = url_posts.sparkSession
    job.pin(spark, milestone=milestone)
    posters = AppendTable(
        spark, job.path("posters"), "url string, tweeter string, batch_id bigint"
    )
    reach_table = StateTable(
        spark,
        job.path("reach"),
        "url string, reach bigint, crossed_batch bigint",
        ["url"],
    )

    def process_batch(batch: DataFrame, epoch: int) -> None:
        join_keys = ["url", "tweeter"]
        batch_posts = materialize(get_first_posts(batch))
        existing_posts = get_first_posts(
            posters.read(before=epoch).join(batch_posts, join_keys, "left_semi")
        ).toDF(*join_keys, "known_since")
        posters.append(
            batch_posts.join(existing_posts, join_keys, "left").filter(
                "known_since IS NULL OR batch_id < known_since"
            ),
            epoch,
        )
        if reach_table.has_reached(epoch) or posters.read_epoch(epoch).isEmpty():
            return
        affected_urls = posters.read_epoch(epoch).select("url").distinct()
        history = materialize(
            get_first_posts(
                lookup_join(posters.read(), affected_urls, "url", "left_semi")
            )
        )
        growth = Audiences(history, tweeter_followers, ["url"]).growth(
            "batch_id", history
        )
        crossed_batch = F.min(when(col("reach") >= milestone, col("batch_id")))
        reach_table.upsert(
            growth.groupBy("url").agg(
                F.max("reach").alias("reach"), crossed_batch.alias("crossed_batch")
            ),
            epoch,
        )
        reach_table.tidy()

    return Running(
        [
            job.start(
                url_posts.filter(is_valid_post()).select(*posters.schema.names),
                process_batch,
            )
        ],
        reach_table.read,
    )


def start_follower_merge(
    job: Job, tweeter_followers: DataFrame, follow_changes: DataFrame
) -> Running:
    """Apply follows and unfollows to the ``follows`` table. Invalid changes go to ``quarantine``.

    The table has one row per (tweeter, follower) edge, so a change never rewrites a popular account's whole list.
    The timestamp of each edge's latest change is kept in streaming state, so an older change that arrives late
    cannot overwrite it. The job's result aggregates the edges into follower lists.
    """
    schema = "tweeter string, follower string"
    follows_table = StateTable(
        follow_changes.sparkSession,
        job.path("follows"),
        schema,
        ["tweeter", "follower"],
    )
    follows_table.replace(follower_edges(tweeter_followers), version=0)

    latest_changes = get_latest_changes(follow_changes).select(
        *follows_table.keys, delete_if(~col("follows"))
    )
    merge_query = job.keep_current(latest_changes, follows_table, first_version=1)
    quarantine_query = job.quarantine(follow_changes.filter(~is_valid_change()))
    return Running(
        [merge_query, quarantine_query],
        lambda: build_follower_lookup(follows_table.read()),
    )


def start_follower_history(
    job: Job, tweeter_followers: DataFrame, follow_changes: DataFrame
) -> Running:
    """Maintain each edge's follow intervals in the ``spells`` table. Changes may arrive out of order.

    A follow in the initial snapshot is an interval with a null start. Valid changes are appended to ``follow_log``.
    Each micro-batch recomputes the intervals of its affected edges from that log and writes only the differences.
    Other edges are filtered out on read, so shuffle volume scales with the size of the micro-batch.
    """
    spark = follow_changes.sparkSession
    edge_keys = ["tweeter", "follower"]
    schema = "tweeter string, follower string, spell_no int, started_at timestamp, ended_at timestamp"
    intervals = StateTable(spark, job.path("spells"), schema, [*edge_keys, "spell_no"])
    initial_interval_columns = {
        "spell_no": lit(1),
        "started_at": lit(None),
        "ended_at": lit(None),
    }
    intervals.replace(
        follower_edges(tweeter_followers).withColumns(initial_interval_columns),
        version=0,
    )
    valid_changes = follow_changes.filter(is_valid_change()).drop("batch_id")
    change_log = AppendTable(spark, job.path("follow_log"), valid_changes.schema)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        change_log.append(batch, epoch)
        if intervals.has_reached(epoch + 1):
            return
        affected_edges = materialize(
            change_log.read_epoch(epoch).select(*edge_keys).distinct()
        )
        prefilter = build_join_prefilter(affected_edges)
        old_intervals = materialize(
            intervals.read(matching=affected_edges, sieve=prefilter)
        )
        initial_edges = old_intervals.filter(isnull("started_at")).select(*edge_keys)
        new_intervals = materialize(
            build_numbered_follow_intervals(
                initial_edges,
                lookup_join(
                    prefilter(change_log.read()), affected_edges, edge_keys, "left_semi"
                ),
            )
        )
        deletes = old_intervals.join(new_intervals, intervals.keys, "left_anti").select(
            "*", delete_if(lit(True))
        )
        intervals.upsert(
            new_intervals.subtract(old_intervals).unionByName(
                deletes, allowMissingColumns=True
            ),
            epoch + 1,
        )
        intervals.tidy()

    return Running([job.start(valid_changes, process_batch)], intervals.read)
