"""Tests for connected components and PageRank against brute-force reference results."""

import numpy as np
import pytest

from clinifeed.history.queries import rank_doctors_by_handovers
from clinifeed.operators.components import components
from clinifeed.operators.pagerank import pagerank
from clinifeed.session import overridden
from tests.support import run_reference_sql, make_df, parametrize_data_dirs


def solve_pagerank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@parametrize_data_dirs("typical", "awkward")
def test_doctor_scores_match_exact_pagerank_within_tolerance(spark, data_dir):
    edges = run_reference_sql(
        data_dir,
        """WITH days AS (
            SELECT customer_id, last_consulted_date AS day, arg_max(doctor, id) AS doctor
            FROM (SELECT *, trim(dr_name, {{functions/white_space}}) AS doctor FROM staging_rows)
            WHERE doctor <> '' AND last_consulted_date IS NOT NULL GROUP BY ALL
        )
        SELECT previous, doctor, count(*)
        FROM (SELECT *, lag(doctor) OVER (PARTITION BY customer_id ORDER BY day) previous FROM days)
        WHERE previous <> doctor GROUP BY ALL""",
    )
    rows = rank_doctors_by_handovers(spark, data_dir).collect()
    scores = {row.dr_name: row.score for row in rows}
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    for row in rows:
        assert row.handovers_in == sum(
            count for _, doctor, count in edges if doctor == row.dr_name
        )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 1, 1)], id="one edge"),
        pytest.param([(n, n + 1, 1) for n in range(30)], id="chain into a dead end"),
        pytest.param([(0, n, n) for n in range(1, 30)], id="nearly all dead ends"),
        pytest.param(
            [(0, 1, 1), *((n, 0, 1) for n in range(1, 30))], id="swinging pair"
        ),
    ],
)
def test_pagerank_converges_on_slow_mixing_graphs(spark, tmp_path, edges):
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores = dict(pagerank(edges_df, str(tmp_path), edges_per_task=8).collect())
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-3)


def test_large_star_graph_is_one_component_with_auto_broadcast_disabled(
    spark, tmp_path
):
    star_df = spark.range(12_000).selectExpr("id AS a", "12000L AS b")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        component_sizes = (
            components(star_df, str(tmp_path)).groupBy("component").count().collect()
        )
    assert [size for _, size in component_sizes] == [12_001]


def test_long_chains_and_large_stars_become_single_components(spark, tmp_path):
    chain_df = spark.range(600).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1_000, 3_000).selectExpr("id AS a", "3000L AS b")
    self_loop_df = spark.range(5_000, 5_001).selectExpr("id AS a", "id AS b")
    components_df = components(
        chain_df.union(star_df).union(self_loop_df), str(tmp_path)
    )
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(601)),
        list(range(1_000, 3_001)),
    ]
