from caudal.operators.graph import connected_components


def test_a_long_chain_settles_in_one_component(spark):
    edges = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    labels = connected_components(edges).collect()
    assert len(labels) == 1001 and {r.label for r in labels} == {0}


def test_separate_components_loops_and_no_edges(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (5, 4), (7, 7), (None, 3)], "a int, b int")
    assert {(r.node, r.label) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (4, 4), (5, 4)}
    assert connected_components(edges.limit(0)).count() == 0
