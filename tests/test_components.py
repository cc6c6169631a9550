from stackmine.operators import components
from stackmine.sources.scratch import materialize
from tests.compare import assert_same_rows


def test_trims_tree_downstream_of_cycle_before_region_search(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 10)
    edge_counts = []
    original_regions = components._regions
    monkeypatch.setattr(
        components,
        "_regions",
        lambda edges: edge_counts.append(edges.count()) or original_regions(edges),
    )
    tree = spark.range(1, 128).selectExpr("id div 2 AS src", "id AS dst")
    edges = materialize(tree.union(spark.sql("SELECT 3L, 0L")))
    components_df = components.strongly_connected_components(
        spark.range(128).toDF("node"), edges
    )
    assert_same_rows(components_df, [(n, 0 if n in (1, 3) else n) for n in range(128)])
    assert max(edge_counts) <= 10
