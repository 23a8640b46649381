import pytest

from clinifeed.llm import linking
from clinifeed.session import overridden


def group_by_label(labels):
    nodes_by_component = {}
    for node, component in labels.select("node", "component").collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.fixture
def two_chains(spark):
    return (
        spark.range(399, numPartitions=4)
        .filter("id != 149")
        .selectExpr("id AS a", "id + 1 AS b")
    )


def test_union_find_is_distributed_across_tasks(
    spark, two_chains, tmp_path, monkeypatch
):
    def union_find_spy(batches):
        task_count.add(1)
        return union_find(batches)

    task_count = spark.sparkContext.accumulator(0)
    union_find = linking._union_find
    monkeypatch.setattr(linking, "_union_find", union_find_spy)
    labels = linking.assign_components(two_chains, str(tmp_path))
    assert group_by_label(labels) == [list(range(150)), list(range(150, 400))]
    assert task_count.value == 4


def test_processing_partition_in_chunks_preserves_all_edges(
    spark, two_chains, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "TASK_LINKS", 40)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        labels = linking.assign_components(two_chains, str(tmp_path))
    assert group_by_label(labels) == [list(range(150)), list(range(150, 400))]
