"""Predict a URL's reach from its posters' follower counts, without reading individual follower names."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from earshot.functions.lists import list_length
from earshot.operators.audience import url_posters
from earshot.operators.joins import lookup_join
from earshot.storage.paths import StorePath
from earshot.storage.scratch import materialize


@dataclass(frozen=True)
class ReachModel:
    """Log-scale linear regression of the reach lost to audience overlap.

    The sum of follower counts is an upper bound on reach. Overlap grows with the portion of that sum outside
    the largest follower list.
    """

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(
        cls,
        known_reach: DataFrame,
        url_tweeters: DataFrame,
        tweeter_followers: DataFrame,
    ) -> ReachModel:
        """Train on ``known_reach`` (``url``, ``reach``). With no training examples, the model assumes no overlap."""
        examples = _aggregate_list_lengths(url_tweeters, tweeter_followers).join(
            known_reach, "url"
        )
        label = (log1p("reach") - log1p("total")).alias("label")
        training_data = materialize(
            examples.select(
                array_to_vector(array(*_feature_columns())).alias("features"), label
            )
        )
        if training_data.isEmpty():
            return cls(0.0, [0.0] * len(_feature_columns()))
        regression = LinearRegression(regParam=1e-4, solver="normal").fit(training_data)
        return cls(regression.intercept, regression.coefficients.toArray().tolist())

    @classmethod
    def load(cls, path: str) -> ReachModel:
        return cls(**StorePath(SparkSession.active(), path).read_json())

    def save(self, path: str) -> None:
        """Save the model as JSON. The file must not already exist."""
        StorePath(SparkSession.active(), path).write_json(asdict(self))

    def predict(
        self, url_tweeters: DataFrame, tweeter_followers: DataFrame
    ) -> DataFrame:
        """Return the ``predicted_reach`` of each URL."""
        log_ratio = self.intercept + sum(
            weight * feature
            for weight, feature in zip(self.coefficients, _feature_columns())
        )
        reach = greatest(expm1(log1p("total") + least(log_ratio, lit(0.0))), lit(0.0))
        return _aggregate_list_lengths(url_tweeters, tweeter_followers).select(
            "url", reach.alias("predicted_reach")
        )


def _aggregate_list_lengths(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    follower_counts = tweeter_followers.select(
        "tweeter", list_length("followers").alias("length")
    )
    return (
        lookup_join(url_posters(url_tweeters), follower_counts, "tweeter")
        .fillna(0, "length")
        .groupBy("url")
        .agg(
            F.sum("length").alias("total"),
            F.max("length").alias("longest"),
            count_if(col("length") > 0).alias("lists"),
        )
    )


def _feature_columns() -> list[Column]:
    log_total = log1p("total")
    log_num_lists = log1p("lists")
    log_excess = log_total - log1p("longest")
    return [
        log_excess,
        log_excess * log_excess,
        log_total,
        log_num_lists,
        log_excess * log_total,
        log_excess * log_num_lists,
    ]
