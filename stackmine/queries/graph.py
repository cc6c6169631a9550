"""Queries that load, maintain and analyse the package graph and the registry."""

from pyspark.sql import DataFrame, SparkSession

from stackmine.functions.names import PACKAGE_KEY_COLUMNS
from stackmine.operators import graph, pairs, registry, reports
from stackmine.operators.baskets import to_itemsets
from stackmine.operators.graph import EDGE_COLUMNS, PackageGraph
from stackmine.operators.topology import Topology
from stackmine.plans import association_graph, loading, recrawl
from stackmine.sources import graph_files
from stackmine.sources.scratch import scratch_path
from stackmine.sources.tables import Tables


def _load_package_graph(spark: SparkSession, data_dir: str) -> PackageGraph:
    return PackageGraph.load(Tables(spark, data_dir))


def _build_topology(spark: SparkSession, data_dir: str) -> Topology:
    return Topology.build(
        Tables(spark, data_dir).read("packages"), dependency_edges(spark, data_dir)
    )


def _load_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_itemsets(Tables(spark, data_dir).read_spread("install_baskets"))


def graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported graph into clean tables, and count each type of data quality issue."""
    associations = Tables(spark, data_dir).read("associations")
    return loading.load_graph(
        _load_package_graph(spark, data_dir), associations, scratch_path(spark)
    )


def registry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current registry name and release status of each pip package."""
    return loading.load_registry(
        Tables(spark, data_dir).read_spread("registry_log"), scratch_path(spark)
    )


def normalize_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each node to its canonical package by normalizing its name."""
    return graph.normalize_packages(Tables(spark, data_dir).read("packages"))


def validate_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which packages in the graph are installable, and under which name."""
    tables = Tables(spark, data_dir)
    packages = graph.deduplicate_packages(tables.read("packages")).select(
        *PACKAGE_KEY_COLUMNS
    )
    return registry.validate_packages(
        packages, registry.registry_snapshot(tables.read_spread("registry_log"))
    )


def resource_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dependency edges from the modules that packages need and provide."""
    return graph.resource_edges(_load_package_graph(spark, data_dir))


def association_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dependency edges from the stored associations."""
    tables = Tables(spark, data_dir)
    return graph.build_association_edges(
        tables.read("packages"), tables.read("associations")
    )


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the resource and association edges into one graph, with the origin of each edge."""
    package_graph = _load_package_graph(spark, data_dir)
    associations = Tables(spark, data_dir).read("associations")
    return graph.build_dependency_edges(
        package_graph, graph.resolve_associations(package_graph.packages, associations)
    )


def strong_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-confidence associations whose lift is high relative to others from the same source package."""
    return graph.filter_strong_associations(
        Tables(spark, data_dir).read("associations")
    )


def resource_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find modules that have multiple providers or no provider."""
    return graph.find_resource_conflicts(_load_package_graph(spark, data_dir))


def association_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the baskets still support each stored association."""
    baskets = Tables(spark, data_dir).read_spread("install_baskets")
    return reports.association_evidence(association_edges(spark, data_dir), baskets)


def rules_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules and store them as package nodes and weighted edges."""
    return association_graph.mine_graph(
        _load_basket_sets(spark, data_dir), scratch_path(spark)
    ).named_edges()


def recrawl_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new crawl into the corpus, mine a new graph, and report which edges were added, dropped or kept."""
    inputs = map(
        Tables(spark, data_dir).read, ("manifest_rows", "fetch_log", "build_files")
    )
    return recrawl.recrawl_to_graph(*inputs, scratch_path(spark))


def graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph as CSV files for a graph database, and read its nodes and relationships back."""
    path = scratch_path(spark)
    graph_files.write_graph_files(
        _load_package_graph(spark, data_dir),
        Tables(spark, data_dir).read("associations"),
        path,
    )
    return graph_files.read_graph_files(spark, path)


def graph_association_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly mined rules into the stored associations, and return each edge with its merge action."""
    tables = Tables(spark, data_dir)
    store = association_graph.GraphStore(spark, scratch_path(spark))
    store.create(tables.read("packages"), tables.read("associations"))
    store.upsert(pairs.mine_package_rules(_load_basket_sets(spark, data_dir)))
    return (
        store.read()
        .current_edges()
        .select(*EDGE_COLUMNS, "confidence", "lift", "merge_action")
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of mutually dependent packages (strongly connected components)."""
    return _build_topology(spark, data_dir).cycles()


def install_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each package a topological layer, so that each layer can be built after the lower ones."""
    return _build_topology(spark, data_dir).layers()


def package_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each package in the dependency graph."""
    return _build_topology(spark, data_dir).ranks()


def approx_closure_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each package's transitive dependency closure."""
    return _build_topology(spark, data_dir).approx_closure_sizes()


def association_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of packages connected by strong associations."""
    packages = Tables(spark, data_dir).read("packages")
    return Topology.build(
        packages,
        graph.build_association_edges(packages, strong_associations(spark, data_dir)),
    ).families()
