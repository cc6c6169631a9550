"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from stackmine.models import apt_needs, import_resolver, recommender, stacks
from stackmine.operators import python_sources, reports, resolution
from stackmine.operators.baskets import to_itemsets
from stackmine.operators.graph import PackageGraph
from stackmine.sources.scratch import materialize, scratch_path
from stackmine.sources.tables import Tables


def learned_package_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five predictions for the package masked in each held-out basket."""
    return recommender.predict_hidden_tokens(
        Tables(spark, data_dir).read_spread("install_baskets")
    )


def learned_apt_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probabilities of the ten most common apt packages from each held-out basket's pip packages."""
    return apt_needs.predict_held_out(
        Tables(spark, data_dir).read_spread("install_baskets")
    )


def learned_stack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the baskets into twenty typical stacks and write a description of each cluster."""
    clustered_baskets = materialize(
        stacks.cluster_stacks(
            to_itemsets(Tables(spark, data_dir).read_spread("install_baskets"))
        )
    )
    stacks.describe_clusters(clustered_baskets).write.json(scratch_path(spark))
    return clustered_baskets


def learned_import_resolver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's provider learned from declared requirements, alongside its known providers in the graph."""
    tables = Tables(spark, data_dir)
    projects_with_requirements = materialize(
        reports.extract_declared_requirements(
            tables.read("projects"), tables.read("source_files")
        )
    )
    parsed_files = python_sources.parse_projects(
        projects_with_requirements, tables.read_spread("source_files")
    )
    imports = python_sources.extract_third_party_imports(
        parsed_files, tables.read("stdlib_modules")
    )
    predictions = materialize(
        import_resolver.learn_providers(imports, projects_with_requirements)
    )
    return import_resolver.with_known_providers(
        predictions, resolution.get_provided_modules(PackageGraph.load(tables))
    )
