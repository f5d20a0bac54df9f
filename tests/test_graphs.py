"""Tests for connected components, PageRank and community detection against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, run_sql
from tests.samples import local
from tunemart.analytics.queries import artist_communities, artist_flow_rank
from tunemart.operators.communities import detect_communities
from tunemart.operators.components import find_component_roots
from tunemart.operators.pagerank import pagerank
from tunemart.plain_sql import with_common_ctes

ARTIST_TRANSITIONS_SQL = """
    SELECT artist, target, count(target)
    FROM (
        SELECT artist, nullif(lead(artist) OVER (
            PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, artist
        ), artist) AS target
        FROM session_plays
        WHERE artist IS NOT NULL
    )
    GROUP BY ALL
"""
ARTIST_EDGES_SQL = """
    WITH members AS (SELECT DISTINCT userid, sessionid, artist FROM plays)
    SELECT a.artist, b.artist, count(*)
    FROM members a JOIN members b USING (userid, sessionid)
    WHERE a.artist < b.artist
    GROUP BY ALL
    HAVING count(*) >= 3
"""


def test_connected_components_handle_long_chains_and_hubs(spark):
    nodes = random.Random(3).sample(range(1000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    ring = nodes[490:499]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges.append((nodes[499], nodes[499]))
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_component_roots(local(spark, "one other", edges))
    ) == sorted(expected)


def assert_is_pagerank(rows, edges):
    nodes = sorted({node for edge in edges for node in edge[:2] if node is not None})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        if dst is not None:
            weights[nodes.index(src), nodes.index(dst)] = weight
    row_sums = weights.sum(axis=1, keepdims=True)
    transition = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / len(nodes)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition.T, np.full(len(nodes), 0.15 / len(nodes))
    )

    actual_nodes, scores, in_weights, out_weights = map(list, zip(*rows, strict=True))
    assert actual_nodes == nodes
    assert scores == pytest.approx(expected_scores.tolist(), rel=0.001)
    assert sum(scores) == pytest.approx(1, abs=1e-9)
    assert (in_weights, out_weights) == (
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
    )


def test_pagerank_handles_dangling_nodes_spider_traps_and_isolated_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (2, 3, 1), (3, 2, 5), (4, None, 0), (20, 0, 2)]
    edges += [(n, n + 1, 1) for n in range(5, 20)]
    assert_is_pagerank(
        collect_sorted_rows(pagerank(local(spark, "source target weight", edges))),
        edges,
    )


def test_artist_flow_rank_matches_exact_pagerank_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    edges = run_sql(with_common_ctes(ARTIST_TRANSITIONS_SQL), data_dir)[1]
    assert_is_pagerank(collect_sorted_rows(artist_flow_rank(spark, data_dir)), edges)


def validate_and_compute_modularity(rows, edges):
    """Assert that the rows form a valid partition of the graph and return its modularity."""
    strengths = Counter()
    communities = defaultdict(list)
    for src, dst, weight in edges:
        strengths.update({src: weight, dst: weight})
    for node, _, community_id, _ in rows:
        communities[community_id].append(node)
    expected = [
        (node, strengths[node], min(members), len(members))
        for members in communities.values()
        for node in members
    ]
    assert rows == sorted(expected)
    assert len(rows) == len(strengths)

    community_by_node = {row[0]: row[2] for row in rows}
    total_strength = strengths.total()
    internal_strength = sum(
        2 * weight
        for src, dst, weight in edges
        if community_by_node[src] == community_by_node[dst]
    )
    return internal_strength / total_strength - sum(
        (sum(strengths[node] for node in members) / total_strength) ** 2
        for members in communities.values()
    )


def test_community_detection_recovers_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[-1], right[0], 1) for left, right in pairwise(cliques)] + [
        (40, 41, 5)
    ]
    rows = collect_sorted_rows(
        detect_communities(local(spark, "source target weight", edges))
    )
    assert validate_and_compute_modularity(rows, edges) > 0.75
    assert [row[2] for row in rows] == [
        clique[0] for clique in cliques for _ in clique
    ] + [40, 40]


def test_community_detection_is_independent_of_edge_order(spark):
    rng = random.Random(5)
    edges = [
        (a, b, rng.randint(1, 4))
        for a, b in combinations(range(60), 2)
        if rng.random() < (0.4 if a % 3 == b % 3 else 0.04)
    ]
    baseline_df = detect_communities(local(spark, "source target weight", edges))
    reordered_df = detect_communities(
        local(spark, "source target weight", edges[::-1]).repartition(5)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(reordered_df)
    assert (
        validate_and_compute_modularity(collect_sorted_rows(baseline_df), edges) > 0.4
    )


def test_artist_communities_have_high_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    edges = run_sql(with_common_ctes(ARTIST_EDGES_SQL), data_dir)[1]
    assert (
        validate_and_compute_modularity(
            collect_sorted_rows(artist_communities(spark, data_dir)), edges
        )
        > 0.45
    )
