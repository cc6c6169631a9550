from stackmine.operators import reports
from stackmine.operators.graph import EDGE_COLUMNS
from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.tables import create_input_df


def test_audit_joins_apt_dependencies_as_one_array_per_pip_package(spark):
    """Each of 100 files installs two pip packages that depend on the same 50 apt packages."""
    edges = (
        spark.range(100)
        .selectExpr("'pip'", "'p' || id % 2", "'apt'", "'a' || id div 2")
        .toDF(*EDGE_COLUMNS)
    )
    mentions_expr = "stack(5, 'pip', 'p0', 'pip', 'P1', 'pip', 'p2', 'apt', 'a0', 'apt', 'vim') AS (pkg_system, mention)"
    mentions = spark.range(100).selectExpr(
        "id AS file_id", "'pkg' AS kind", mentions_expr
    )
    audit = reports.audit_apt_packages(
        mentions, create_input_df(spark, "packages", [(1, "pip", "p0")]), edges
    )
    missing = sorted(f"a{n}" for n in range(1, 50))
    assert_same_rows(audit, [(n, 3, 2, ["a0"], missing, ["vim"]) for n in range(100)])
    assert count_shuffled_rows(audit) < 1_000
