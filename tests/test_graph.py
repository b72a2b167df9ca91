"""Tests for PageRank and connected components against brute-force results."""

import random
from itertools import pairwise

import pytest

from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.graph import connected_components, pagerank
from moodmarket.queries import equivalent_sql
from moodmarket.queries.buzz import comention_rank
from moodmarket.sources.inputs import Inputs
from tests.compare import connect_duckdb, rows_of


def make_graph(spark, nodes, weights):
    edges = create_literal_df(
        spark,
        [(*pair, weights[pair]) for pair in weights],
        "a string, b string, weight int",
    )
    return create_literal_df(spark, zip(nodes), "node string"), edges


def assert_is_pagerank(ranks, nodes, weights, damping, tolerance):
    """Assert that the scores are the unique PageRank fixed point: one more iteration leaves them unchanged."""
    adjacency = {node: {} for node in nodes}
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = {node: score for node, _, score in ranks}
    next_scores = dict.fromkeys(nodes, (1 - damping) / len(nodes))
    for node in nodes:
        targets = adjacency[node] or dict.fromkeys(nodes, 1)
        for target, weight in targets.items():
            next_scores[target] += (
                damping * scores[node] * weight / sum(targets.values())
            )
    assert scores == pytest.approx(next_scores, abs=tolerance)
    assert sum(scores.values()) == pytest.approx(1)
    assert {node: degree for node, degree, _ in ranks} == {
        node: len(adjacency[node]) for node in nodes
    }


def test_pagerank_with_weighted_edges_and_isolated_node(spark):
    weights = {("a", "b"): 5, ("a", "c"): 1, ("b", "c"): 2, ("c", "d"): 1}
    ranks = pagerank(*make_graph(spark, "abcde", weights))
    assert_is_pagerank(rows_of(ranks), "abcde", weights, 0.85, 1e-12)


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(3).sample([f"n{number:02d}" for number in range(40)], 40)
    weights = dict.fromkeys([*pairwise(chain), ("é", "Z")], 1)
    components = dict(
        rows_of(
            connected_components(
                *make_graph(spark, [*chain, "é", "Z", "alone"], weights)
            )
        )
    )
    assert components == dict.fromkeys(chain, "n00") | {
        "é": "Z",
        "Z": "Z",
        "alone": "alone",
    }


def test_graph_without_edges(spark):
    assert_is_pagerank(
        rows_of(pagerank(*make_graph(spark, "abc", {}))), "abc", {}, 0.85, 1e-12
    )


def test_empty_graph(spark):
    assert pagerank(*make_graph(spark, [], {})).isEmpty()
    assert connected_components(*make_graph(spark, [], {})).isEmpty()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_comention_rank_is_pagerank_of_comention_graph(spark, request, data):
    folder = request.getfixturevalue(data)
    with connect_duckdb(folder) as conn:
        weights = {
            (a, b): post_count
            for a, b, post_count in conn.sql(
                equivalent_sql("comention_links")
            ).fetchall()
        }
    nodes = set(Inputs(spark, folder).keywords.values())
    assert_is_pagerank(
        rows_of(comention_rank(spark, folder)), nodes, weights, 0.85, 1e-12
    )
