"""Tests for the command-line interface."""

import pytest

from earshot import cli
from earshot.plans.requests import DISPATCHED_REQUESTS_SQL
from earshot.plans.words import TOP_WORDS_SQL
from earshot.sources.generator import SentenceFeed
from earshot.storage.state_table import StateTable
from tests.support import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, sample_dir, empty_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands {sample} and {empty} to input directories and {out} to a new temporary one."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    directories = {"sample": sample_dir, "empty": empty_dir, "out": tmp_path}
    return lambda command: cli.main(
        [arg.format(**directories) for arg in command.split()]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(run, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"earshot {command}" in capsys.readouterr().out


def test_streaming_job_accepts_parameters_and_resumes(spark, run, sample_dir, tmp_path):
    for _ in range(2):
        run(
            "match-count --name cows --sentences {sample}/sentences.parquet --output {out} --target cow"
        )

    expected = run_sql(
        "SELECT count(*) FROM sentences WHERE sentence = 'cow'", sample_dir
    )[1]
    assert (
        StateTable.open(spark, str(tmp_path / "count")).read().collect()
        == expected
        != [(0,)]
    )


def test_dispatch_reads_tables_published_by_upstream_jobs(
    spark, run, sample_dir, tmp_path
):
    run(
        "word-count --name words --sentences {sample}/sentences.parquet --output {out}/words --max-pending 5"
    )
    run("compact --table {out}/words/counts --keep 1")
    run(
        "merge-url-lookup --url-tweeters {sample}/url_tweeters.parquet --url-posts {empty}/url_posts.parquet"
        " --output {out}"
    )
    run(
        "follower-merge --name follows --tweeter-followers {sample}/tweeter_followers.parquet"
        " --follow-changes {empty}/follow_changes.parquet --output {out}/merge"
    )
    run("build-follower-lookup --follows {out}/merge/follows --output {out}/followers")
    run(
        "dispatch --requests {sample}/requests.parquet --counts {out}/words/counts --url-tweeters {out}/lookup"
        " --tweeter-followers {out}/followers --output {out}/answers"
    )

    expected_sql = f"SELECT request_id, result FROM ({DISPATCHED_REQUESTS_SQL}) WHERE status = 'answered'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "answers/responses")).drop("epoch"),
        expected_sql,
        sample_dir,
    )


def test_generated_sentences_can_be_counted_and_queried(spark, run, capsys):
    for _ in range(2):
        run("generate --name feed --output {out}/feed --rows-per-batch 500")
    run("word-count --name words --sentences {out}/feed/sentences --output {out}/words")
    capsys.readouterr()
    run("ask-word-sum --counts {out}/words/counts --words Vrelu")

    expected_count = (
        SentenceFeed().table(spark, 1_000).filter("sentence LIKE 'Vrelu %'").count()
    )
    assert f"|1|1|{expected_count}|" in capsys.readouterr().out.replace(" ", "")


def test_ask_reach_prints_reach_for_single_url(run, capsys):
    run(
        "ask-reach --url no/one --url-tweeters {sample}/url_tweeters.parquet"
        " --tweeter-followers {sample}/tweeter_followers.parquet"
    )
    assert "|no/one|true|0|" in capsys.readouterr().out.replace(" ", "")


def test_runs_predefined_query_by_name(spark, run, sample_dir, tmp_path):
    run("query --name top_words --data-dir {sample} --output {out}/top")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top")), TOP_WORDS_SQL, sample_dir
    )
    with pytest.raises(SystemExit, match="choose from: audience_overlap"):
        run("query --name nonsense --data-dir {sample}")
