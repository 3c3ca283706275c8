"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from earshot.analytics import graph
from earshot.analytics.reposts import trace_reposts
from earshot.analytics.similarity import find_similar_accounts
from earshot.analytics.spread import choose_seeds
from earshot.plans.graph import (
    best_seed_accounts,
    cascade_reach,
    follower_communities,
    follower_components,
    influence_rank,
)
from earshot.storage.scratch import materialize
from tests.sample_data import TABLES, Posting, at, make_communities
from tests.support import bag, make_df, write_tables


def follower_sets(follower_lists) -> dict[str, set]:
    return {tweeter: set(names or []) - {None} for tweeter, names in follower_lists}


FOLLOWERS = follower_sets(TABLES["tweeter_followers"])
ACCOUNTS = set(FOLLOWERS).union(*FOLLOWERS.values())


@pytest.fixture(params=["whole lists", "sliced hubs"])
def slicing(request, monkeypatch):
    if request.param == "sliced hubs":
        monkeypatch.setattr("earshot.operators.links.SLICE_SIZE", 3)


def test_influence_rank_matches_reference_pagerank(spark, sample_dir, slicing):
    scores = dict.fromkeys(ACCOUNTS, 1 / len(ACCOUNTS))
    for _ in range(20):
        contributions = Counter()
        for account, score in scores.items():
            followed = [
                other
                for other, names in FOLLOWERS.items()
                if account in names - {other}
            ] or ACCOUNTS
            contributions.update(dict.fromkeys(followed, score / len(followed)))
        scores = {
            account: 0.15 / len(ACCOUNTS) + 0.85 * contributions[account]
            for account in ACCOUNTS
        }

    assert dict(influence_rank(spark, sample_dir).collect()) == pytest.approx(
        scores, rel=1e-12
    )


def test_cascade_reach_matches_breadth_first_search(spark, sample_dir):
    posters = follower_sets(TABLES["url_tweeters"])
    request_counts = Counter(
        row.args
        for row in TABLES["requests"]
        if row.function_name == "reach" and row.args in posters
    )
    assert len(request_counts) > 10
    expected = []
    for url in sorted(request_counts, key=lambda url: (-request_counts[url], url))[:10]:
        frontier, visited, hop = posters[url], set(), 0
        while (
            frontier := set().union(*(FOLLOWERS.get(name, ()) for name in frontier))
            - visited
        ):
            visited, hop = visited | frontier, hop + 1
            expected.append((url, hop, len(frontier), len(visited)))

    assert bag(cascade_reach(spark, sample_dir)) == bag(expected)


def brute_force_components(followers: dict[str, set]) -> list[tuple]:
    components: list[set] = []
    for tweeter, names in followers.items():
        nodes = names | {tweeter}
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    return [
        (account, min(component), len(component))
        for component in components
        for account in component
    ]


def test_connected_components_match_brute_force(spark, sample_dir):
    assert bag(follower_components(spark, sample_dir)) == bag(
        brute_force_components(FOLLOWERS)
    )


def test_long_chains_are_contracted_without_python_udfs_or_single_partition_stages(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr("earshot.operators.components.materialize", materialize_spy)
    follower_lists = [
        (f"n{number}", [f"n{number + 1}"]) for number in range(400) if number % 150
    ]
    components_df = graph.components(
        make_df(spark, "tweeter_followers", follower_lists)
    )
    assert bag(components_df) == bag(
        brute_force_components(follower_sets(follower_lists))
    )
    assert 4 < len(plans) < 50 and not re.search(
        "Python|Arrow|SinglePartition|Coalesce 1", "".join(plans)
    )


def test_long_repost_chain_is_traced_to_its_origin(spark):
    followers_df = make_df(
        spark,
        "tweeter_followers",
        [(f"n{number}", [f"n{number + 1}", "bot"]) for number in range(99)],
    )
    posts = [Posting(number, 0, at(number), "u", f"n{number}") for number in range(100)]
    posts += [
        Posting(100, 0, at(0), "v", "n7"),
        Posting(101, 0, at(0), "v", "n3"),
        Posting(102, 0, at(1), "v", "bot"),
    ]
    expected = [
        ("u", f"n{number}", f"n{number - 1}" if number else None, "n0", number)
        for number in range(100)
    ]
    expected += [
        ("v", "n7", None, "n7", 0),
        ("v", "n3", None, "n3", 0),
        ("v", "bot", "n3", "n3", 1),
    ]
    assert bag(
        trace_reposts(make_df(spark, "url_posts", posts), followers_df).drop(
            "first_posted"
        )
    ) == bag(expected)


def brute_force_seeds(followers: dict[str, set], max_seeds: int) -> list[tuple]:
    seeds, reached = [], set()
    for rank in range(1, max_seeds + 1):
        best_account = min(
            followers, key=lambda name: (-len(followers[name] - reached), name)
        )
        if newly_reached := followers[best_account] - reached:
            reached |= newly_reached
            seeds.append((rank, best_account, len(newly_reached), len(reached)))
    return seeds


def test_seed_selection_matches_brute_force(spark, sample_dir):
    assert bag(best_seed_accounts(spark, sample_dir)) == bag(
        brute_force_seeds(FOLLOWERS, 10)
    )


def test_seed_selection_considers_small_accounts_and_stops_at_zero_marginal_gain(spark):
    shared_followers = [f"fan{number}" for number in range(20)]
    follower_lists = [(f"big{number}", shared_followers) for number in range(80)] + [
        ("small", ["x", "y"]),
        ("tiny", ["z", "fan1"]),
    ]
    seeds_df = choose_seeds(
        make_df(spark, "tweeter_followers", follower_lists), picks=5
    )
    assert sorted(seeds_df.collect()) == [
        (1, "big0", 20, 20),
        (2, "small", 2, 22),
        (3, "tiny", 1, 23),
    ]


@pytest.mark.parametrize(
    ("threshold", "part_size"), [(0.5, 100), (0.8, 100), (0.8, 11), (1.0, 3)]
)
def test_similar_accounts_match_brute_force_jaccard(
    spark, monkeypatch, threshold, part_size
):
    monkeypatch.setattr("earshot.analytics.similarity.PART_SIZE", part_size)
    rng = random.Random(3)
    users = [f"p{number}" for number in range(14)]
    follower_lists = [
        (f"a{number:02}", ["bot", *rng.sample(users, rng.randint(7, 14))])
        for number in range(60)
    ]
    followers = {name: set(names) for name, names in follower_lists if len(names) >= 10}
    overlaps = [
        (a, b, len(followers[a] & followers[b])) for a, b in combinations(followers, 2)
    ]
    pairs = [
        (a, b, shared, shared / len(followers[a] | followers[b]))
        for a, b, shared in overlaps
    ]

    similar_df = find_similar_accounts(
        make_df(spark, "tweeter_followers", follower_lists), threshold
    )
    assert bag(similar_df) == bag([pair for pair in pairs if pair[3] >= threshold])


def test_recovers_planted_communities_despite_a_hub(spark, tmp_path):
    follower_lists = make_communities(count=8, size=15, follows=7)
    follower_lists += [
        ("hub", [name for name, _ in follower_lists]),
        ("loner", ["loner", None]),
        ("unknown", None),
    ]
    rows = follower_communities(
        spark, write_tables(tmp_path, tweeter_followers=follower_lists)
    ).collect()

    members = defaultdict(set)
    followers = follower_sets(follower_lists)
    for row in rows:
        members[row.community].add(row.account)
    assert sorted(row.account for row in rows) == sorted(followers)
    expected = [
        {f"c{community_id}-{member_id}" for member_id in range(15)}
        for community_id in range(8)
    ] + [{"loner"}, {"unknown"}]
    assert sorted(
        sorted(community - {"hub"}) for community in members.values()
    ) == sorted(map(sorted, expected))
    for row in rows:
        community = members[row.community]
        member_followers = [name for member in community for name in followers[member]]
        assert (row.community, row.community_size) == (min(community), len(community))
        assert row.community_reach == len(set(member_followers))
        assert row.inside_share == pytest.approx(
            sum(name in community for name in member_followers)
            / max(len(member_followers), 1)
        )


def test_label_propagation_stops_when_modularity_gain_falls_below_threshold(
    spark, monkeypatch
):
    original_move = graph._move_to_best_group
    modularities = []

    def move_spy(labels, links, link_ends, step):
        updated_df = materialize(original_move(labels, links, link_ends, step))
        modularities.append(
            sum(row.surplus for row in updated_df.collect()) / link_ends
        )
        return updated_df

    monkeypatch.setattr(graph, "_move_to_best_group", move_spy)
    graph.compute_community_labels(
        make_df(
            spark, "tweeter_followers", make_communities(count=4, size=100, follows=4)
        ),
        min_gain=0.001,
    )
    *gains, last_gain = (
        after - before
        for before, after in pairwise(modularities[graph.SYNCHRONOUS_PASSES :])
    )
    assert last_gain < 0.001 <= min(gains)
