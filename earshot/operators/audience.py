"""Exact audiences: the distinct users who follow at least one poster of a key.

The naive plan joins posters to followers and takes a distinct count. It shuffles one row per path from a key
to a follower, so one account with a million followers that posts a million URLs produces 10**12 rows. This
module shuffles follower lists as arrays, and avoids copying those of such accounts, a key's *anchors*, per key:

    reach = followers of the anchors + followers of the other posters who follow no anchor

The first anchor contributes its follower count. Each later anchor is compared with the preceding ones once, and
the result is reused by all keys with the same anchor prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_min,
    array_position,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    explode_outer,
    expr,
    get,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from earshot.functions.lists import distinct_names, list_length, coalesce_to_empty
from earshot.operators.joins import (
    broadcast_within_limit,
    lookup_join,
    build_join_prefilter,
)
from earshot.operators.ordering import number_rows
from earshot.operators.tiles import attach_slices, fan_out
from earshot.operators.unions import compute_union_sizes
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize, observe_metrics
from earshot.storage.state_table import RowFilter

# Maximum number of list entries merged in a single task for one key (about 50 MB).
MAX_GATHERED_ENTRIES = 500_000
# An account with at least this many followers is a hub.
MIN_HUB_FOLLOWERS = 500
# Each anchor of a key uses one bit of a bigint mask. Hubs beyond this limit are treated as regular posters.
MAX_ANCHORS = 63
_ROW_BYTES = 48


def follower_sets(tweeter_followers: DataFrame) -> DataFrame:
    """Remove duplicates and nulls from each list in the follower lookup."""
    # Exploding a single-element array forces evaluation here. Spark would defer a plain expression into the
    # downstream joins and deduplicate a hub's list again for every matching row.
    return tweeter_followers.select(
        "tweeter", explode(array(distinct_names("followers"))).alias("followers")
    )


def follower_edges(tweeter_followers: DataFrame) -> DataFrame:
    """Return one row per distinct pair of ``tweeter`` and non-null ``follower``."""
    return tweeter_followers.select(
        "tweeter", explode(distinct_names("followers")).alias("follower")
    )


def url_posters(url_tweeters: DataFrame) -> DataFrame:
    """Return one row per ``url`` and distinct ``tweeter``. A URL without posters gets one row with a null tweeter."""
    return url_tweeters.select(
        "url", explode_outer(distinct_names("tweeters")).alias("tweeter")
    )


def filter_follower_lookup(
    posters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Filter the follower lookup to the accounts in ``posters``. With few posters, the lookup is not shuffled."""
    return tweeter_followers.join(
        posters.select("tweeter").distinct(), "tweeter", "left_semi"
    )


class Audiences:
    """Compute the audiences of many keys (URLs, sites, words).

    The input ``posters`` has one row per non-null key and ``tweeter``, and may have extra columns. The
    ``posters`` attribute adds ``follower_count`` and, for anchors, a zero-based ``anchor`` index.

    A hub is an anchor of a key if it has more followers than the key's non-hub posters combined, so that probing
    its list is cheaper than copying it. A key whose remaining lists are still too large for one task is flagged
    as ``crowded``: its lists are exploded and merged across the cluster. For every other key, the lists are
    merged within a single task. ``reach`` needs only counts and does not copy any lists.

    Callers that already store the accounts separately can pass a prefilter as ``sieve`` to save a scan of ``posters``.
    """

    def __init__(
        self,
        posters: DataFrame,
        tweeter_followers: DataFrame,
        keys: Sequence[str],
        sieve: RowFilter | None = None,
    ):
        self._keys, self._given = list(keys), posters
        self._lists, self._census = _materialize_follower_sets(
            sieve or _build_account_prefilter(posters), tweeter_followers
        )

    @cached_property
    def posters(self) -> DataFrame:
        return lookup_join(self._sized, self._layouts, self._keys).withColumns(
            {
                "anchor": _anchor_index(),
                "anchors": coalesce_to_empty("anchors"),
                "crowded": coalesce("crowded", lit(False)),
            }
        )

    def reach(self) -> DataFrame:
        """Return ``tweeter_count``, ``exposures`` (sum of follower counts) and distinct ``reach`` per key.

        Beyond its first anchor, a key's reach is a sum of *shares*: one for its non-anchor posters, and one per later
        anchor, common to all keys with the same ``sequence`` of anchors. Both kinds are counted in a single pass.
        """
        posters = self._given.select(*self._keys, "tweeter")
        anchored_keys = materialize(
            self._anchored_keys(posters).withColumn("has_later", size("anchors") > 1)
        )
        shares = anchored_keys.unionByName(
            self._sequences(anchored_keys).select("sequence").distinct(),
            allowMissingColumns=True,
        )
        # Sort keys with later anchors first and sequences last, so a scan for either can skip the rows in between.
        shares, num_shares = number_rows(
            shares, [desc("has_later"), desc("tweeter_count")], "share"
        )
        shares = shares.withColumn(
            "share", col("share").cast("int" if num_shares < 2**31 else "bigint")
        )
        key_shares = shares.filter(isnotnull("has_later"))
        sequence_shares = shares.filter(isnull("has_later"))

        share_ids = key_shares.select(
            *(col(key).alias(f"_own_{key}") for key in self._keys), "share", "anchors"
        )
        terms = posters.join(
            share_ids.hint("merge"),
            [equal_null(key, f"_own_{key}") for key in self._keys],
        )
        terms = terms.select(
            "share",
            "tweeter",
            array_contains("anchors", col("tweeter")).alias("excluded"),
        )
        sequence_terms = sequence_shares.select(
            "share", size("sequence").alias("length"), posexplode("sequence")
        )
        sizes = compute_union_sizes(
            terms.union(
                sequence_terms.select("share", "col", col("pos") < col("length") - 1)
            ),
            self._lists,
        )

        contributions = lookup_join(
            self._sequences(key_shares),
            sequence_shares.select("sequence", "share"),
            "sequence",
        ).drop("sequence")
        contributions = key_shares.drop("anchors", "has_later", "sequence").unionByName(
            contributions, allowMissingColumns=True
        )
        return (
            lookup_join(contributions, sizes.hint("merge"), "share")
            .groupBy(*self._keys)
            .agg(
                F.sum("tweeter_count").alias("tweeter_count"),
                (F.sum("first_anchor") + coalesce(F.sum("exposures"), lit(0))).alias(
                    "exposures"
                ),
                (F.sum("first_anchor") + coalesce(F.sum("people"), lit(0))).alias(
                    "reach"
                ),
            )
        )

    def segments(self, *aggregates: Column) -> DataFrame:
        """Split each key's audience into segments. The ``people`` counts can be negative and must be summed.

        ``anchor_mask`` is a bitmask of the anchors that a segment follows. ``followed`` is the number of
        non-anchor posters it follows, and ``aggregates`` are evaluated over those posters' rows.
        """
        non_anchor = self._reached_by_others(aggregates).drop("anchors", "follower")
        non_anchor = non_anchor.groupBy(*non_anchor.columns).agg(
            count("*").alias("people")
        )
        # Add users to the segment of the posters they follow, and subtract them from the anchor segment that counted them.
        deltas = non_anchor.unionByName(
            self._anchor_overlaps(), allowMissingColumns=True
        )
        deltas = deltas.withColumn("enters", explode(lit([True, False]))).filter(
            "enters OR anchor_mask != 0"
        )
        is_addition = col("enters")
        anchor_bit = coalesce(expr("shiftleft(1L, anchor)"), lit(0))
        agg_cols = [
            name
            for name in non_anchor.columns
            if name not in (*self._keys, "followed", "anchor_mask", "people")
        ]
        return deltas.select(
            *self._keys,
            (col("anchor_mask") + when(is_addition, anchor_bit).otherwise(0)).alias(
                "anchor_mask"
            ),
            coalesce(when(is_addition, col("followed")), lit(0)).alias("followed"),
            *(when(is_addition, col(name)).alias(name) for name in agg_cols),
            when(is_addition, col("people")).otherwise(-col("people")).alias("people"),
        )

    def keys_per_person(self) -> DataFrame:
        """Return partial ``keys`` counts per ``follower``, which sum to the number of keys that reach them."""
        first_anchors = (
            self.posters.filter("anchor = 0")
            .groupBy("tweeter")
            .agg(count("*").alias("keys"))
        )
        by_first_anchor = first_anchors.join(self._lists, "tweeter").select(
            explode("followers").alias("follower"), "keys"
        )
        by_later_anchor = (
            self._later_anchor_followers()
            .filter("anchor_mask = 0")
            .select("follower", "keys")
        )
        by_non_anchor = (
            self._reached_by_others([])
            .filter("anchor_mask = 0")
            .select("follower", lit(1))
        )
        return by_first_anchor.union(by_later_anchor).union(by_non_anchor)

    def growth(self, period_col: str, periods: DataFrame) -> DataFrame:
        """Return the newly reached users (``new_people``) and cumulative ``reach`` per key and period.

        ``period_col`` holds the period in which each poster first posted the key. ``periods`` lists the keys
        and periods to report, and must include all of those first periods.
        """
        keys = self._keys
        ordered_periods = sort_array(collect_list(struct("anchor", period_col)))[
            period_col
        ]
        anchor_periods = (
            self.posters.filter("anchor >= 0")
            .groupBy(*keys)
            .agg(ordered_periods.alias("anchor_periods"))
        )
        followed_periods = F.filter(
            "anchor_periods", lambda _, anchor: getbit("anchor_mask", anchor) == 1
        )
        new_people = (
            lookup_join(
                self.segments(F.min(period_col).alias(period_col)), anchor_periods, keys
            )
            .select(
                *keys,
                least(period_col, array_min(followed_periods)).alias(period_col),
                "people",
            )
            .unionByName(periods.select(*keys, period_col, lit(0).alias("people")))
            .groupBy(*keys, period_col)
            .agg(F.sum("people").alias("new_people"))
        )
        return new_people.withColumn(
            "reach",
            F.sum("new_people").over(Window.partitionBy(*keys).orderBy(period_col)),
        )

    @cached_property
    def _sized(self) -> DataFrame:
        return materialize(
            lookup_join(self._given, self._lists.drop("followers"), "tweeter").fillna(
                0, "follower_count"
            )
        )

    @cached_property
    def _layouts(self) -> DataFrame:
        return materialize(_layouts(self._sized, self._keys))

    @cached_property
    def _crowded(self) -> DataFrame:
        # The inner join lets Spark prune the downstream plan at runtime if no key is crowded.
        return lookup_join(
            self._sized, self._layouts.filter("crowded"), self._keys, "inner"
        ).filter(isnull(_anchor_index()))

    def _anchored_keys(self, posters: DataFrame) -> DataFrame:
        """Return each key with its ``tweeter_count``, ``anchors`` and the follower count of its ``first_anchor``.

        Anchor selection affects only performance, so non-hub follower counts are estimated by their mean to save a join.
        """
        keys = self._keys
        hubs = self._hub_lists().drop("followers")
        hubs = lookup_join(
            posters,
            broadcast_within_limit(hubs, self._census["hub_name_bytes"]),
            "tweeter",
            "inner",
        )
        non_hub_entries = (col("tweeter_count") - size("hubs")) * self._census[
            "small_size"
        ]
        anchors = F.filter("hubs", lambda hub: hub["follower_count"] >= non_hub_entries)
        first_anchor_size = coalesce(get(anchors, 0)["follower_count"], lit(0))
        return (
            posters.groupBy(*keys)
            .agg(count("tweeter").alias("posters"))
            .unionByName(_find_anchor_candidates(hubs, keys), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.sum("posters").alias("tweeter_count"),
                sort_array(collect_list("hub"), asc=False).alias("hubs"),
            )
            .select(
                *keys,
                "tweeter_count",
                anchors["tweeter"].alias("anchors"),
                first_anchor_size.alias("first_anchor"),
            )
        )

    def _sequences(self, keys: DataFrame) -> DataFrame:
        """Return one row per key and anchor after the first, with the anchor prefix ending there as ``sequence``."""
        anchors = keys.filter("has_later").select(
            "*", posexplode("anchors").alias("anchor", "tweeter")
        )
        return anchors.filter("anchor > 0").select(
            *self._keys, expr("slice(anchors, 1, anchor + 1) AS sequence")
        )

    def _reached_by_others(self, aggregates: Sequence[Column]) -> DataFrame:
        """Return one row per key and ``follower`` of a non-anchor poster."""

        def aggregate_by_follower(paths: DataFrame) -> DataFrame:
            grouped = paths.groupBy(*self._keys, "anchors", "follower")
            return self._with_anchor_mask(
                grouped.agg(count("*").alias("followed"), *aggregates)
            )

        non_anchors = self.posters.filter("anchor IS NULL AND NOT crowded").drop(
            "anchor", "crowded", "follower_count"
        )
        slices = attach_slices(non_anchors, self._lists, "tweeter", "followers")
        partitioned = slices.repartition(
            get_parallelism(non_anchors.sparkSession), *self._keys
        )
        crowded_paths = fan_out(
            self._crowded, self._lists, "tweeter", "followers", "follower"
        )
        return aggregate_by_follower(
            partitioned.withColumn("follower", explode("followers"))
        ).union(aggregate_by_follower(crowded_paths))

    def _anchor_overlaps(self) -> DataFrame:
        """Count followers per key and ``anchor``, grouped by their ``anchor_mask`` over the preceding anchors."""
        join_keys = ["anchors", "tweeter"]
        overlaps = (
            self._later_anchor_followers()
            .groupBy(*join_keys, "anchor_mask")
            .agg(count("*").alias("people"))
        )
        later_overlaps = (
            self._later_anchors()
            .join(overlaps, join_keys)
            .select(*self._keys, "anchor", "anchor_mask", "people")
        )
        return later_overlaps.union(
            self.posters.filter("anchor = 0").select(
                *self._keys, "anchor", lit(0), "follower_count"
            )
        )

    def _later_anchors(self) -> DataFrame:
        """Return each key's anchors after the first, with the ``anchors`` that precede them."""
        anchors = self._layouts.select(
            *self._keys, "anchors", posexplode("anchors").alias("anchor", "tweeter")
        )
        return anchors.filter("anchor > 0").withColumn(
            "anchors", F.slice("anchors", 1, col("anchor"))
        )

    def _later_anchor_followers(self) -> DataFrame:
        """Return the followers of ``_later_anchors`` once per anchor sequence, with the number of ``keys`` sharing it."""
        sequences = (
            self._later_anchors()
            .groupBy("anchors", "tweeter")
            .agg(count("*").alias("keys"))
        )
        return self._with_anchor_mask(
            fan_out(sequences, self._hub_lists(), "tweeter", "followers", "follower")
        )

    def _with_anchor_mask(self, people: DataFrame) -> DataFrame:
        """Add ``anchor_mask``, a bitmask of the ``anchors`` that each user follows. Input rows must be distinct."""
        probes = people.select("*", posexplode_outer("anchors").alias("_bit", "_hub"))
        mask = bit_or(expr("IF(_follows, shiftleft(1L, _bit), 0L)")).alias(
            "anchor_mask"
        )
        return (
            lookup_join(probes, self._hub_edges(), ["_hub", "follower"])
            .groupBy(*people.columns)
            .agg(mask)
        )

    def _hub_lists(self) -> DataFrame:
        return self._lists.filter(_is_hub())

    def _hub_edges(self) -> DataFrame:
        edges = self._hub_lists().select("tweeter", explode("followers"), lit(True))
        return broadcast_within_limit(
            edges.toDF("_hub", "follower", "_follows"), self._census["hub_edge_bytes"]
        )


def _is_hub() -> Column:
    return col("follower_count") >= MIN_HUB_FOLLOWERS


def _anchor_index() -> Column:
    return (nullif(array_position("anchors", col("tweeter")), lit(0)) - 1).cast("int")


def _build_account_prefilter(posters: DataFrame) -> RowFilter:
    accounts, metrics = observe_metrics(
        posters.select("tweeter").distinct(), count=count("*")
    )
    accounts = materialize(accounts)
    return build_join_prefilter(accounts, metrics.get["count"])


def _materialize_follower_sets(
    prefilter: RowFilter, tweeter_followers: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return the posters' follower sets with ``follower_count``, plus hub byte sizes and the mean non-hub list size.

    This is the only scan of the follower lookup, and does not shuffle it. The prefilter may keep a few false positives.
    """
    follower_lists = follower_sets(prefilter(tweeter_followers)).withColumn(
        "follower_count", list_length("followers")
    )
    name_bytes = octet_length(array_join("followers", ""))
    edge_bytes = name_bytes + col("follower_count").cast("bigint") * (
        octet_length("tweeter") + _ROW_BYTES
    )
    follower_lists, metrics = observe_metrics(
        follower_lists,
        hub_edge_bytes=F.sum(when(_is_hub(), edge_bytes)),
        hub_name_bytes=F.sum(when(_is_hub(), octet_length("tweeter") + _ROW_BYTES)),
        small_size=avg(when(~_is_hub(), col("follower_count"))),
    )
    return materialize(follower_lists), {
        name: value or 0 for name, value in metrics.get.items()
    }


def _find_anchor_candidates(hub_posters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``MAX_ANCHORS`` largest hubs, one row per key and ``hub``."""
    follower_count = col("follower_count")
    size_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(follower_count.desc(), desc("tweeter"))
    )
    hubs = hub_posters.withColumn("_rank", size_rank).filter(
        col("_rank") <= MAX_ANCHORS
    )
    return hubs.select(*keys, struct(follower_count, "tweeter").alias("hub"))


def _layouts(sized_posters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``anchors`` (largest first) and the ``crowded`` flag for each key that has anchors or is crowded."""
    follower_count = col("follower_count")
    is_hub = _is_hub()
    anchors = F.filter("hubs", lambda hub: hub["follower_count"] >= col("small_load"))
    anchor_entries = aggregate(
        anchors["follower_count"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        sized_posters.select(*keys, follower_count)
        .unionByName(
            _find_anchor_candidates(sized_posters.filter(is_hub), keys),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.sum(follower_count).alias("load"),
            F.sum(when(~is_hub, follower_count).otherwise(0)).alias("small_load"),
            sort_array(collect_list("hub"), asc=False).alias("hubs"),
        )
        .select(
            *keys,
            anchors["tweeter"],
            col("load") - anchor_entries > MAX_GATHERED_ENTRIES,
        )
        .toDF(*keys, "anchors", "crowded")
        .filter("crowded OR size(anchors) > 0")
    )
