import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.support import to_multiset, make_df, read_rows
from wordkin.operators import graphs
from wordkin.plans import matches, matches_sql

EDGE_SCHEMA = "src BIGINT, dst BIGINT"


def compute_hop_distances(start, edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def reference_greedy_matching(edges) -> list[tuple]:
    matching, matched_nodes = [], set()
    for a, b, weight in sorted(edges, key=lambda edge: (-edge[2], edge)):
        if matched_nodes.isdisjoint((a, b)):
            matching.append((a, b, weight))
            matched_nodes |= {a, b}
    return matching


def test_connected_components_with_long_chains_and_hub(spark):
    shuffled_nodes = random.Random(10).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(range(60)),
        *itertools.pairwise(shuffled_nodes),
        (300, 300),
        (7, 6),
    ]
    edges += [(250, leaf) for leaf in range(200, 250)]
    components = {
        node: min(compute_hop_distances(node, edges)) for edge in edges for node in edge
    }
    result_df = graphs.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert to_multiset(result_df) == to_multiset(
        item for item in components.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("max_hops", [0, 1, 5])
def test_distances_with_two_hubs(spark, max_hops):
    rng = random.Random(11)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    edges += [(hub, leaf) for hub in (0, 1) for leaf in rng.sample(range(2, 80), 12)]
    pairs = list(itertools.product(range(0, 84, 3), range(84)))
    distances = {a: compute_hop_distances(a, edges) for a in range(84)}
    expected = [
        (a, b, distances[a][b]) for a, b in pairs if distances[a].get(b, 99) <= max_hops
    ]
    assert to_multiset(
        graphs.distances(
            make_df(spark, edges, EDGE_SCHEMA),
            make_df(spark, pairs, EDGE_SCHEMA),
            max_hops,
        )
    ) == to_multiset(expected)


def test_greedy_matching_with_ties(spark):
    rng = random.Random(12)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)}
    edges = [(a, b, rng.randrange(3)) for a, b in pairs] + [
        (n, n + 1, 1) for n in range(59, 72)
    ]
    assert to_multiset(
        graphs.greedy_matching(make_df(spark, edges, f"{EDGE_SCHEMA}, weight INT"))
    ) == to_multiset(reference_greedy_matching(edges))


def test_greedy_matching_handles_long_chain_across_partitions(spark):
    result_df = graphs.greedy_matching(
        spark.range(200_000).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    )
    assert sorted(result_df.toArrow()["src"].to_pylist()) == list(range(0, 200_000, 2))
    assert result_df.rdd.getNumPartitions() > 1


def test_one_to_one_pairing(spark, data_dir, duck):
    edges = {
        (min(a, b), max(a, b), overlap)
        for a, b, overlap, _ in duck.sql(matches_sql.TOP_MATCHES).fetchall()
    }
    assert to_multiset(matches.one_to_one_pairing(spark, data_dir)) == to_multiset(
        reference_greedy_matching(edges)
    )


def test_match_popularity_equals_weighted_pagerank(spark, data_dir, duck):
    uids = [row["uid"] for row in read_rows(data_dir, "stored_user_vocab")]
    out_edges = defaultdict(dict)
    for uid, target, overlap, _ in duck.sql(matches_sql.TOP_MATCHES).fetchall():
        out_edges[uid][target] = overlap
    scores = dict.fromkeys(uids, 1 / len(uids))
    for _ in range(20):
        contributions = Counter()
        for uid in uids:
            targets = out_edges.get(uid) or dict.fromkeys(uids, 1)
            score_per_weight = scores[uid] / sum(targets.values())
            contributions.update(
                {
                    target: score_per_weight * weight
                    for target, weight in targets.items()
                }
            )
        scores = {uid: 0.15 / len(uids) + 0.85 * contributions[uid] for uid in uids}

    result_rows = matches.match_popularity(spark, data_dir).collect()
    assert {row.uid: row.score for row in result_rows} == pytest.approx(
        scores, rel=1e-9
    )
    in_degrees = Counter(target for targets in out_edges.values() for target in targets)
    assert to_multiset((row.uid, row.n_listed) for row in result_rows) == to_multiset(
        (uid, in_degrees[uid]) for uid in uids
    )
