"""Command-line interface: ``python -m earshot COMMAND --help``.

A job's CLI options are derived from its function's parameters. A parameter named after an input table takes
that table's path, and ``job`` expands to ``--name``, ``--output`` and ``--interval``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earshot import plans
from earshot.analytics.reach import compute_request_reach
from earshot.jobs.dispatch import dispatch, build_default_handlers
from earshot.jobs.lookups import (
    audit_lookups,
    merge_url_lookup,
    store_follower_lookup,
    store_url_lookup,
)
from earshot.jobs.reach import refresh_reach, store_reach, store_site_sketches
from earshot.jobs.word_counts import (
    merge_word_counts,
    store_word_counts,
    sum_stored_words,
)
from earshot.operators.requests import create_single_request
from earshot.session import build_session
from earshot.sources.generator import SentenceFeed
from earshot.sources.replay import read_replay, write_replay
from earshot.sources.tables import MAX_PENDING, SCHEMAS, read_stream, read_table
from earshot.storage.append_table import AppendTable
from earshot.storage.paths import StorePath
from earshot.storage.state_table import StateTable
from earshot.streaming import ingest, matches, postings, reach, word_counts
from earshot.streaming.job import Job, Running
from earshot.streaming.word_sums import (
    WordSumService,
    start_latest_word_sum,
    start_standing_word_sums,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``earshot.plans`` that take a session and a data directory, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a predefined query on a directory of tables, optionally writing the result to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if not output:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def count_texts(
    spark: SparkSession, table: str, output: str, text_column: str = "text"
) -> DataFrame:
    """Count the words in one column of any Parquet table."""
    return store_word_counts(spark.read.parquet(table), text_column, output)


def answer_requests(
    requests: DataFrame,
    counts: str,
    url_tweeters: DataFrame,
    tweeter_followers: DataFrame,
    output: str,
) -> DataFrame:
    """Process a table of word-sum and reach requests using stored word counts and the lookup tables."""
    stored_counts = StateTable.open(requests.sparkSession, counts).read()
    return dispatch(
        requests,
        build_default_handlers(stored_counts, url_tweeters, tweeter_followers),
        output,
    )


def ask_word_sum(spark: SparkSession, counts: str, words: str) -> DataFrame:
    """Show the sum of the current counts of the given space-separated words."""
    return sum_stored_words(
        create_single_request(spark, words), StateTable.open(spark, counts)
    ).drop("request_id")


def ask_reach(
    url: str, url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Show the reach of one URL."""
    request = create_single_request(url_tweeters.sparkSession, url)
    return compute_request_reach(request, url_tweeters, tweeter_followers).drop(
        "request_id"
    )


def generate_sentences(
    spark: SparkSession, job: Job, rows_per_batch: int = 100_000, seed: int = 42
) -> Running:
    """Append a micro-batch of synthetic data to the ``sentences`` table, either once or on every interval."""
    feed = SentenceFeed(seed).stream(spark, rows_per_batch)
    table = AppendTable(spark, job.path("sentences"), feed.schema)
    return Running([job.start(feed, table.append)], table.read)


def count_replayed_words(
    job: Job,
    sentences: DataFrame,
    batch_size: int = 3,
    cycles: int = 2,
    max_pending: int = MAX_PENDING,
) -> Running:
    """Count the words in a stored table replayed in small batches for a number of cycles (0 loops indefinitely)."""
    spark = sentences.sparkSession
    job.pin(spark, batch_size=batch_size, cycles=cycles)
    output = StorePath(spark, job.output)
    if not (output / "replay").exists():
        with output.draft() as staging_dir:
            replay_df = sentences.select("batch_id", "sentence_id", "sentence")
            write_replay(
                replay_df,
                ["batch_id", "sentence_id"],
                str(staging_dir / "replay"),
                batch_size,
                max(cycles, 1),
            )
            staging_dir.publish("replay", output / "replay")
    replay_stream = read_replay(
        spark, job.path("replay"), job, max_pending, endless=cycles == 0
    )
    return word_counts.start_replay_word_count(job, replay_stream)


def serve_word_sums(
    job: Job, sentences: DataFrame, requests: DataFrame, close: bool = False
) -> DataFrame:
    """Count the words in a sentence stream and serve each word-sum request from the counts as of its batch."""
    service = WordSumService(sentences.sparkSession, job)
    responses = service.start(sentences, requests).result()
    return service.close() if close else responses


def serve_latest_word_sums(job: Job, requests: DataFrame, counts: str) -> Running:
    """Serve word-sum requests from the latest version of a counts table maintained by another job."""
    return start_latest_word_sum(
        job, requests, StateTable.open(requests.sparkSession, counts)
    )


def compact_table(spark: SparkSession, table: str, keep: int = 3) -> DataFrame:
    """Compact old versions of a state table into a snapshot and list the obsolete directories."""
    state_table = StateTable.open(spark, table)
    state_table.compact(keep)
    print(*state_table.retired_folders(), sep="\n")
    return state_table.read()


@dataclass(frozen=True)
class Command:
    """A CLI subcommand backed by a function.

    ``streams`` lists the inputs to read as streams. Their micro-batches are limited by file count unless
    ``whole_batches`` is set.
    """

    function: Callable[..., DataFrame | Running]
    streams: Sequence[str] = ()
    whole_batches: bool = False

    def add_options(self, parser: argparse.ArgumentParser) -> None:
        for name, parameter in inspect.signature(self.function).parameters.items():
            flag = f"--{name.replace('_', '-')}"
            if name == "job":
                parser.add_argument(
                    "--name", required=True, help="progress is recorded under this name"
                )
                parser.add_argument(
                    "--output", required=True, help="folder for the job's tables"
                )
                parser.add_argument(
                    "--interval",
                    help="keep running, e.g. '10 seconds'; else stop when caught up",
                )
            elif parameter.default is False:
                parser.add_argument(flag, action="store_true")
            elif parameter.default is not parameter.empty:
                parser.add_argument(
                    flag, type=type(parameter.default), default=parameter.default
                )
            elif name != "spark":
                parser.add_argument(flag, required=True, help=SCHEMAS.get(name))
        if self.streams and not self.whole_batches:
            parser.add_argument(
                "--max-pending",
                type=int,
                default=MAX_PENDING,
                help="files per micro-batch",
            )

    def run(self, spark: SparkSession, options: dict) -> DataFrame:
        def resolve_argument(name: str):
            if name == "spark":
                return spark
            if name == "job":
                return Job(options["name"], options["output"], options["interval"])
            if name in self.streams:
                max_files = None if self.whole_batches else options["max_pending"]
                return read_stream(spark, options[name], SCHEMAS[name], max_files)
            return (
                read_table(spark, options[name], SCHEMAS[name])
                if name in SCHEMAS
                else options[name]
            )

        result = self.function(
            *map(resolve_argument, inspect.signature(self.function).parameters)
        )
        return result.result() if isinstance(result, Running) else result


COMMANDS = {
    "match-count": Command(matches.start_match_count, ["sentences"]),
    "match-log": Command(matches.start_match_log, ["sentences"], whole_batches=True),
    "match-alerts": Command(matches.start_match_rate_alerts, ["sentences"]),
    "word-count": Command(word_counts.start_word_count, ["sentences"]),
    "word-count-once": Command(
        word_counts.start_deduplicated_word_count, ["sentences"]
    ),
    "word-count-hourly": Command(word_counts.start_hourly_word_count, ["sentences"]),
    "word-versions": Command(
        word_counts.start_versioned_word_count, ["sentences"], whole_batches=True
    ),
    "trending-words": Command(word_counts.start_trending_words, ["sentences"]),
    "frequent-words": Command(word_counts.start_frequent_words, ["sentences"]),
    "word-sum": Command(serve_word_sums, ["sentences", "requests"], whole_batches=True),
    "standing-word-sums": Command(
        start_standing_word_sums, ["sentences"], whole_batches=True
    ),
    "replay-word-count": Command(count_replayed_words),
    "word-sum-latest": Command(serve_latest_word_sums, ["requests"]),
    "reach": Command(reach.start_reach_service, ["requests"]),
    "running-reach": Command(reach.start_running_reach, ["url_posts"]),
    "follower-merge": Command(reach.start_follower_merge, ["follow_changes"]),
    "follower-history": Command(reach.start_follower_history, ["follow_changes"]),
    "url-bursts": Command(postings.start_url_bursts, ["url_posts"]),
    "recent-posts": Command(postings.start_recent_posts, ["requests", "url_posts"]),
    "queue-ingest": Command(ingest.start_queue_ingest, ["queue_messages"]),
    "generate": Command(generate_sentences),
    "ask-word-sum": Command(ask_word_sum),
    "ask-reach": Command(ask_reach),
    "count-texts": Command(count_texts),
    "merge-counts": Command(merge_word_counts),
    "dispatch": Command(answer_requests),
    "build-url-lookup": Command(store_url_lookup),
    "merge-url-lookup": Command(merge_url_lookup),
    "build-follower-lookup": Command(store_follower_lookup),
    "audit-lookups": Command(audit_lookups),
    "store-reach": Command(store_reach),
    "refresh-reach": Command(refresh_reach),
    "site-sketches": Command(store_site_sketches),
    "compact": Command(compact_table),
    "query": Command(run_query),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Stream counts and audience reach on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.function).replace("``", "")
        command.add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    COMMANDS[options["command"]].run(
        build_session(f"earshot {options['command']}"), options
    ).show(truncate=80)
