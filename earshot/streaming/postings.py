"""Streaming jobs that analyze post timing. All posts are retained, so any late row can still correct a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
)

from earshot.analytics.activity import sessionize_spans, add_recent_post_stats
from earshot.functions.times import HOUR, MINUTE, period_number
from earshot.operators.joins import lookup_join, filter_to_batch_range
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.operators.rows import drop_nulls
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import cached, materialize
from earshot.storage.state_table import StateTable, delete_if
from earshot.streaming.job import Job, Running


def start_url_bursts(job: Job, url_posts: DataFrame, gap_minutes: int = 30) -> Running:
    """Sessionize each URL's posts into the ``bursts`` table. A gap longer than ``gap_minutes`` starts a new burst.

    Time is bucketed into slots of ``gap_minutes``, so a URL's posts within one slot always share a burst. Each
    micro-batch merges its slots with the stored bursts, recounts the bursts that received new posts, and
    deletes the stored bursts that were merged into them.
    """
    spark = url_posts.sparkSession
    gap = gap_minutes * MINUTE
    job.pin(spark, gap_minutes=gap_minutes)
    valid_posts = drop_nulls(url_posts, "url", "posted_at").select(
        "post_id",
        "url",
        "tweeter",
        "posted_at",
        period_number("posted_at", gap).alias("slot"),
    )
    posts_table = AppendTable(spark, job.path("postings"), valid_posts.schema)
    schema = "url string, started_at timestamp, ended_at timestamp, post_count bigint, tweeter_count bigint"
    bursts = StateTable(spark, job.path("bursts"), schema, ["url", "started_at"])

    def process_batch(batch: DataFrame, epoch: int) -> None:
        posts_table.append(batch, epoch)
        new_posts = posts_table.read_epoch(epoch)
        stored_bursts = bursts.read(matching=new_posts.select("url"))
        updated_bursts, superseded_bursts = _merge_with_stored_bursts(
            new_posts, stored_bursts, gap
        )
        deletes = superseded_bursts.select(*bursts.keys, delete_if(lit(True)))
        bursts.upsert(
            _recount_bursts(updated_bursts, posts_table.read(), gap).unionByName(
                deletes, allowMissingColumns=True
            ),
            epoch,
        )
        bursts.tidy()

    return Running([job.start(valid_posts, process_batch)], bursts.read)


def start_recent_posts(job: Job, requests: DataFrame, url_posts: DataFrame) -> Running:
    """For each reach request, maintain its URL's post count over the preceding hour in the ``responses`` table.

    Both streams run as one query. Each micro-batch answers its own requests and recomputes earlier requests
    whose URL has new posts in the same or the preceding clock hour.
    """
    spark = requests.sparkSession
    reach_requests = filter_by_function(requests, REACH_FUNCTION).select(
        col("args").alias("url"),
        period_number("requested_at", HOUR).alias("hour"),
        "request_id",
        "requested_at",
    )
    valid_posts = drop_nulls(url_posts, "url", "posted_at").select(
        "url", period_number("posted_at", HOUR).alias("hour"), "post_id", "posted_at"
    )
    posts_table = AppendTable(spark, job.path("postings"), valid_posts.schema)
    schema = (
        f"{reach_requests.schema.toDDL()}, post_count bigint, last_posted timestamp"
    )
    responses = StateTable(
        spark, job.path("responses"), schema, ["url", "hour", "request_id"]
    )

    def expand_to_adjacent_hour(df: DataFrame, offset: int) -> DataFrame:
        return df.select(
            "url", explode(array("hour", col("hour") + offset)).alias("hour")
        )

    def process_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            posts_table.append(drop_nulls(batch, "post_id"), epoch)
            pending_requests = drop_nulls(batch, "request_id").select(
                *reach_requests.columns
            )
            if responses.versions():
                affected_keys = expand_to_adjacent_hour(
                    posts_table.read_epoch(epoch), 1
                )
                pending_requests = pending_requests.union(
                    filter_to_batch_range(
                        responses.read(matching=affected_keys), affected_keys, "hour"
                    ).select(*reach_requests.columns)
                )
            pending_requests = materialize(pending_requests)
        lookup_keys = expand_to_adjacent_hour(pending_requests, -1)
        candidate_posts = lookup_join(
            filter_to_batch_range(posts_table.read(), lookup_keys, "hour"),
            lookup_keys.distinct(),
            ["url", "hour"],
            "left_semi",
        )
        responses.upsert(
            add_recent_post_stats(pending_requests, candidate_posts), epoch
        )
        responses.tidy()

    query = job.start(
        reach_requests.unionByName(valid_posts, allowMissingColumns=True), process_batch
    )
    return Running(
        [query],
        lambda: responses.read().select("request_id", "post_count", "last_posted"),
    )


def _merge_with_stored_bursts(
    new_posts: DataFrame, stored_bursts: DataFrame, gap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the bursts with new posts, spanning ``first`` to ``last``, and the stored bursts they supersede."""
    slots = new_posts.groupBy("url", "slot").agg(
        F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at")
    )
    spans = slots.unionByName(
        stored_bursts.select("url", "started_at", "ended_at"), allowMissingColumns=True
    )
    spans = materialize(sessionize_spans(spans, gap))
    updated_bursts = (
        spans.groupBy("url", "burst")
        .agg(
            F.min("started_at").alias("first"),
            F.max("ended_at").alias("last"),
            count("slot").alias("new_slots"),
        )
        .filter(col("new_slots") > 0)
    )
    stored_spans = spans.filter(isnull("slot")).join(updated_bursts, ["url", "burst"])
    return updated_bursts, stored_spans.filter(col("started_at") > col("first"))


def _recount_bursts(bursts: DataFrame, posts: DataFrame, gap: int) -> DataFrame:
    """Count the distinct posts and tweeters in each burst spanning ``first`` to ``last``."""
    burst_slots = bursts.select(
        "url",
        explode(
            sequence(period_number("first", gap), period_number("last", gap))
        ).alias("slot"),
        col("first").alias("started_at"),
        col("last").alias("ended_at"),
    )
    burst_slots = materialize(burst_slots)
    candidate_posts = filter_to_batch_range(posts, burst_slots, "slot").select(
        "post_id", "url", "tweeter", "slot"
    )
    burst_posts = lookup_join(candidate_posts, burst_slots, ["url", "slot"], "inner")
    return (
        burst_posts.distinct()
        .groupBy("url", "started_at", "ended_at")
        .agg(
            count("*").alias("post_count"),
            count_distinct("tweeter").alias("tweeter_count"),
        )
    )
