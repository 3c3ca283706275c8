"""Time-based analytics: trending words, post sessionization and lookback statistics for requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from earshot.functions.times import HOUR, MINUTE, hour_start, period_number
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import running
from earshot.session import get_parallelism


def find_trending_words(
    hourly_counts: DataFrame, hours: int = 3, top: int = 10
) -> DataFrame:
    """Return the ``top`` words by ``lift`` for each sliding window of length ``hours`` that starts on the hour.

    ``lift`` is the ratio of the window's ``count`` to that of the ``previous`` period of the same length, with
    add-one smoothing. Counts are shuffled once, by word, and the windows are computed within each partition.
    Frequent words do not cause skew, since a word has at most one input row per hour. Spark applies the rank
    limit before the next shuffle, so no task processes a window's entire vocabulary.
    """
    word_window = Window.partitionBy("word").orderBy("start")
    current_count = F.sum("uses").over(word_window.rangeBetween(0, 0))
    previous_count = coalesce(
        F.sum("uses").over(word_window.rangeBetween(-hours, -hours)), lit(0)
    )
    # All hourly rows for a given word and window get the same sums, so keep only the first.
    is_first = row_number().over(word_window) == F.rank().over(word_window)
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("lift"), "word")
    )
    return (
        hourly_counts.select(
            "word",
            period_number("hour_start", HOUR).alias("hour"),
            col("count").alias("uses"),
        )
        .repartition(get_parallelism(hourly_counts.sparkSession), "word")
        .withColumn("back", explode(sequence(lit(0), lit(hours - 1))))
        .select("word", (col("hour") - col("back")).alias("start"), "uses")
        .withColumns(
            {"count": current_count, "previous": previous_count, "is_first": is_first}
        )
        .filter("is_first AND count > 0")
        .withColumn("window_start", hour_start(col("start")))
        .withColumn("lift", (col("count") + 1) / (col("previous") + 1))
        .select("window_start", rank.alias("rank"), "word", "count", "previous", "lift")
        .filter(col("rank") <= top)
    )


def sessionize_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Assign a session number, ``burst``, to each URL's spans, splitting on gaps longer than ``gap_micros``.

    A span runs from ``started_at`` to ``ended_at``. The caller pre-aggregates posts into spans, so each
    URL has only a few rows per ``gap_micros`` interval regardless of its post volume.
    """
    url_window = Window.partitionBy("url").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("started_at") - unix_micros(previous_end) > gap_micros
    return spans.withColumn("burst", is_new_session).withColumn(
        "burst", count_if("burst").over(url_window)
    )


def add_recent_post_stats(
    requests: DataFrame, posts: DataFrame, lookback_micros: int = HOUR
) -> DataFrame:
    """Add ``post_count`` and ``last_posted`` for each request's ``url`` over a lookback window.

    The window is ``(requested_at - lookback_micros, requested_at]``. The count is the difference between the
    URL's running totals at the two boundaries, which avoids a range join between requests and posts.
    """
    request_micros = unix_micros("requested_at")
    post_events = posts.select(
        "post_id", "url", unix_micros("posted_at").alias("at")
    ).distinct()
    post_events = (
        post_events.groupBy("url", "at")
        .agg(count("*").alias("posts"))
        .withColumn("latest", col("at"))
    )
    bounds = (
        requests.select("url", "requested_at")
        .distinct()
        .withColumn(
            "at", explode(array(request_micros - lookback_micros, request_micros))
        )
        .withColumn("posts", lit(0))
    )
    timeline = running(
        post_events.unionByName(bounds, allowMissingColumns=True),
        ["url"],
        "at",
        {"posts": F.sum, "latest": F.max},
        MINUTE,
    )
    post_count = F.max("posts") - F.min("posts")
    last_posted = when(post_count > 0, timestamp_micros(F.max("latest")))
    post_stats = (
        timeline.filter(col("requested_at").isNotNull())
        .groupBy("url", "requested_at")
        .agg(post_count.alias("post_count"), last_posted.alias("last_posted"))
    )
    return lookup_join(requests, post_stats, ["url", "requested_at"]).fillna(
        0, "post_count"
    )
