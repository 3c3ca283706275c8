"""Queries that train and apply models on the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.reach import filter_requested_urls, url_reach
from earshot.models.forecast import forecast_counts
from earshot.models.reach_model import ReachModel
from earshot.models.suggestions import count_hits, explode_suggestions, suggest_follows
from earshot.models.topics import assign_topics
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.plans.sql import OCCURRENCES_CTE, REACH_CTE
from earshot.plans.words import split_latest_batch
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.storage.state_table import publish_table

log = logging.getLogger(__name__)


def reach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the requested URLs and predict the reach of all unrequested URLs."""
    tables = Tables(spark, data_dir)
    model_path = f"{create_scratch_dir(spark, 'reach_model')}/model"
    url_tweeters_df, tweeter_followers_df = tables.lookups()
    requested_urls_df = filter_requested_urls(
        filter_by_function(tables.read("requests"), REACH_FUNCTION), url_tweeters_df
    )
    model = ReachModel.fit(
        url_reach(requested_urls_df, tweeter_followers_df),
        requested_urls_df,
        tweeter_followers_df,
    )
    model.save(model_path)
    return model.predict(
        url_tweeters_df.join(requested_urls_df.select("url"), "url", "left_anti"),
        tweeter_followers_df,
    )


# For evaluation: the actual reach of the same URLs, and a naive baseline that sums their follower list lengths.
UNREQUESTED_REACH_SQL = f"""
WITH {REACH_CTE}
SELECT url, reach, coalesce(sum(len(followers)), 0)
FROM reaches LEFT JOIN posters USING (url) LEFT JOIN tweeter_followers USING (tweeter)
WHERE NOT EXISTS (SELECT 1 FROM requests WHERE function_name = 'reach' AND args = url) GROUP BY url, reach
"""


def word_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each frequent word's count in the latest batch from the preceding batches."""
    history_df, _ = split_latest_batch(Tables(spark, data_dir).read("sentences"))
    return forecast_counts(history_df, min_count=20)


# For evaluation: the actual counts of the same words in the latest batch and in the previous batch.
LATEST_WORD_COUNTS_SQL = f"""
WITH {OCCURRENCES_CTE},
aged AS (SELECT word, dense_rank() OVER (ORDER BY batch_id DESC) AS age FROM occurrences)
SELECT word, count(*) FILTER (age = 1), count(*) FILTER (age = 2) FROM aged
GROUP BY word HAVING count(*) FILTER (age > 1) >= 20
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten accounts for each user to follow.

    Later follow events are held out and used only to count hits for the model and a popularity baseline. The counts
    are logged and written to the ``hits`` table alongside ``suggestions``.
    """
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "follow_suggestions")
    suggestions_df = suggest_follows(tables.read("tweeter_followers"))
    suggestions_df = publish_table(
        suggestions_df, f"{output_dir}/suggestions", ["follower"]
    ).read()
    hit_counts = (
        publish_table(
            count_hits(suggestions_df, tables.read("follow_changes")),
            f"{output_dir}/hits",
            keys=[],
        )
        .read()
        .first()
    )
    log.info(
        "model: %d hits, baseline: %d hits",
        hit_counts.model_hits,
        hit_counts.baseline_hits,
    )
    return explode_suggestions(suggestions_df)


def sentence_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's dominant topic and that topic's top terms."""
    return assign_topics(Tables(spark, data_dir).read("sentences"))
