"""Record linkage follows chains of any length."""

from veil.operators.linking import connected_components, link_components


def test_long_chain_is_one_cluster(spark):
    edges = spark.createDataFrame([(i, v) for i in range(300) for v in (f"v{i}", f"v{i + 1}")], "node long, value string")
    found = connected_components(edges).collect()
    assert len(found) == 300
    assert {r["cluster_id"] for r in found} == {0}


def test_separate_groups_and_null_links(spark):
    links = spark.createDataFrame([(5, 3), (3, 9), (8, 7), (4, None), (6, 6), (5, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in link_components(links).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_a_value_shared_by_very_many_records(spark):
    """Two chains meet in one value that 100,000 records have."""
    shared = spark.range(10, 100_010).selectExpr("id AS node", "'shared' AS value")
    more = spark.createDataFrame([(100_009, "a"), (3, "a"), (3, "b"), (2, "b"), (500_000, "c"), (1, None)], "node long, value string")
    found = connected_components(shared.union(more)).groupBy("cluster_id").count().collect()
    assert {r["cluster_id"]: r["count"] for r in found} == {2: 100_002, 500_000: 1, 1: 1}
