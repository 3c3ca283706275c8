"""Route requests to handlers by function name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from earshot.analytics.reach import compute_request_reach
from earshot.analytics.words import sum_words
from earshot.operators.requests import (
    REACH_FUNCTION,
    WORDS_FUNCTION,
    filter_by_function,
)
from earshot.storage.append_table import AppendTable

# Takes a DataFrame of requests and returns one row per request, with ``request_id`` and a bigint result.
RequestHandler = Callable[[DataFrame], DataFrame]


def build_default_handlers(
    word_counts: DataFrame, url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> dict[str, RequestHandler]:
    """Return the word-sum and reach handlers, keyed by function name. Add entries to register custom handlers."""
    return {
        WORDS_FUNCTION: lambda requests: sum_words(requests, word_counts).select(
            "request_id", "sum"
        ),
        REACH_FUNCTION: lambda requests: compute_request_reach(
            requests, url_tweeters, tweeter_followers
        ).select("request_id", "reach"),
    }


def dispatch(
    requests: DataFrame, handlers: Mapping[str, RequestHandler], output: str
) -> DataFrame:
    """Write handler results to ``output/responses`` and requests for unknown functions to ``output/rejected``.

    Requests already in either table are skipped, so a rerun processes only new ones. Returns the ``status``
    and ``result`` of every request processed so far.
    """
    spark = requests.sparkSession
    responses = AppendTable(
        spark, f"{output}/responses", "request_id bigint, result bigint"
    )
    rejected = AppendTable(spark, f"{output}/rejected", requests.schema)

    def read_processed_requests() -> DataFrame:
        answered_df = responses.read().select(
            "request_id", lit("answered").alias("status"), "result"
        )
        return answered_df.union(
            rejected.read().select("request_id", lit("rejected"), lit(None))
        )

    pending_df = requests.join(read_processed_requests(), "request_id", "left_anti")
    results = [
        handler(filter_by_function(pending_df, name)).toDF(*responses.schema.names)
        for name, handler in handlers.items()
    ]
    if results:
        responses.append(reduce(DataFrame.union, results), responses.next_epoch())
    has_handler = coalesce(col("function_name").isin(list(handlers)), lit(False))
    rejected.append(pending_df.filter(~has_handler), rejected.next_epoch())
    return read_processed_requests()
