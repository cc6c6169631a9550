"""Queries that parse Python projects and infer their package dependencies."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from stackmine.ecosystems import Ecosystems, Language, PackageSystem
from stackmine.operators import (
    graph,
    python_sources,
    registry,
    rendering,
    reports,
    resolution,
)
from stackmine.operators.baskets import to_itemsets
from stackmine.operators.graph import PackageGraph
from stackmine.plans import end_to_end, exports
from stackmine.plans import inference as jobs
from stackmine.plans.inference import InferencePipeline
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.plans.plan_store import PlanStore
from stackmine.plans.stored_graph import build_stored_graph
from stackmine.sources import metadata_files
from stackmine.sources.scratch import materialize, scratch_path
from stackmine.sources.tables import Tables

LAST_PLANNED_AT = datetime(2024, 2, 15, tzinfo=UTC)
WITH_CONDA_AND_PYTHON_3 = Ecosystems(
    systems={
        "conda": PackageSystem(
            "conda",
            ["install", "-y"],
            setup_args=["update", "-y", "conda"],
            trusted=True,
        )
    },
    languages={
        "py3": Language(
            "pip", image_name="python", image_version="3.13", run_command="python3"
        )
    },
)


def _read_projects_and_files(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("projects"), tables.read_spread("source_files")


def _parse_projects(
    tables: Tables, with_calls: bool = False, recover: bool = False
) -> DataFrame:
    return python_sources.parse_projects(
        *_read_projects_and_files(tables), with_calls, recover
    )


def _start_inference(
    spark: SparkSession, data_dir: str, explain: bool = False
) -> InferencePipeline:
    tables = Tables(spark, data_dir)
    return InferencePipeline.start(
        *_read_projects_and_files(tables), KnowledgeBase.load(tables), explain=explain
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's effective options or its validation error."""
    requests = jobs.check_requests(
        Tables(spark, data_dir).read("projects"), scratch_path(spark)
    )
    return requests.select("project_id", "lang", "out_format", "only_rules", "error")


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's source files with their parse status."""
    return _parse_projects(Tables(spark, data_dir)).drop("events")


def python_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modules imported by each file, flagging those outside the standard library."""
    tables = Tables(spark, data_dir)
    return python_sources.extract_python_imports(
        _parse_projects(tables), tables.read("stdlib_modules")
    )


def third_party_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's imports, excluding standard library modules."""
    tables = Tables(spark, data_dir)
    return python_sources.extract_third_party_imports(
        _parse_projects(tables), tables.read("stdlib_modules")
    )


def recovered_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imports recovered from files with syntax errors, such as Python 2 sources."""
    tables = Tables(spark, data_dir)
    unparsable_files = _parse_projects(tables, recover=True).where(
        col("parse_status") == "syntax_error"
    )
    return python_sources.extract_python_imports(
        unparsable_files, tables.read("stdlib_modules")
    )


def project_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's distinct third-party imports."""
    tables = Tables(spark, data_dir)
    return python_sources.aggregate_project_imports(
        _parse_projects(tables), tables.read("stdlib_modules")
    )


def python_call_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's call sites as a root name and an attribute path."""
    return python_sources.extract_python_call_sites(
        _parse_projects(Tables(spark, data_dir), with_calls=True)
    )


def qualify_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's calls to qualified names using its aliases and imports."""
    tables = Tables(spark, data_dir)
    return python_sources.qualify_calls(
        _parse_projects(tables, with_calls=True), tables.read("stdlib_modules")
    )


def api_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most widely used functions and classes of each third-party library."""
    tables = Tables(spark, data_dir)
    parsed_files = materialize(_parse_projects(tables, with_calls=True))
    return python_sources.api_usage_ranking(parsed_files, tables.read("stdlib_modules"))


def lookup_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pip packages for each imported module."""
    module_index = resolution.build_module_index(
        PackageGraph.load(Tables(spark, data_dir))
    )
    return resolution.lookup_packages(
        third_party_imports(spark, data_dir), module_index
    )


def unresolved_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imports that resolve to no installable package, with the number of affected projects."""
    tables = Tables(spark, data_dir)
    module_index = resolution.build_module_index(PackageGraph.load(tables))
    snapshot = registry.registry_snapshot(tables.read_spread("registry_log"))
    return resolution.unresolved_imports(
        materialize(project_imports(spark, data_dir)), module_index, snapshot
    )


def direct_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installable pip packages that each project depends on directly."""
    return _start_inference(spark, data_dir).direct.drop("pkg_system", "only_rules")


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of each project's direct dependencies."""
    return _start_inference(spark, data_dir).closure()


def dependency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path from a direct dependency to each installed package."""
    return _start_inference(spark, data_dir).paths()


def install_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's packages in install order, dependencies first."""
    return _start_inference(spark, data_dir).install_order()


def inference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's imports, resolved packages and transitive dependencies."""
    return _start_inference(spark, data_dir).summary()


def install_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan as executable steps, both unpinned and pinned to the latest known versions."""
    return _start_inference(spark, data_dir).install_steps(
        graph.get_latest_versions(PackageGraph.load(Tables(spark, data_dir)))
    )


def render_install_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each project's install commands as a single line."""
    return rendering.render_install_commands(_start_inference(spark, data_dir).plans)


def render_dockerfiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Dockerfile for every project."""
    return exports.export_dockerfiles(
        _start_inference(spark, data_dir).plans, scratch_path(spark)
    ).drop("n_packages")


def render_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a requirements file for every project."""
    return exports.export_requirements(
        _start_inference(spark, data_dir).unstored_plans(), scratch_path(spark)
    )


def render_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON document that explains each project's inference, and read the documents back."""
    path = scratch_path(spark)
    metadata_files.write_metadata(
        _start_inference(spark, data_dir, explain=True).metadata(), path
    )
    return metadata_files.read_metadata(spark, path)


def infer_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full inference pipeline, producing each project's requested Dockerfile, install commands or metadata."""
    tables = Tables(spark, data_dir)
    return jobs.infer_environments(
        *_read_projects_and_files(tables),
        KnowledgeBase.load(tables),
        scratch_path(spark)
    )


def infer_from_stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly mined rules into the exported graph, persist it, and write all Dockerfiles from the stored graph."""
    tables = Tables(spark, data_dir)
    graph_path = scratch_path(spark)
    basket_sets = to_itemsets(tables.read_spread("install_baskets"))
    build_stored_graph(
        PackageGraph.load(tables), tables.read("associations"), basket_sets, graph_path
    )
    knowledge_base = KnowledgeBase.load(tables, stored_graph=graph_path)
    return jobs.infer_dockerfiles(
        *_read_projects_and_files(tables), knowledge_base, scratch_path(spark)
    )


def infer_legacy_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all Dockerfiles with import recovery enabled for Python 2 files, and report what recovery added."""
    tables = Tables(spark, data_dir)
    job_args = (
        *_read_projects_and_files(tables),
        KnowledgeBase.load(tables),
        scratch_path(spark),
    )
    report = jobs.infer_dockerfiles(*job_args, recover_imports=True)
    return report.select("project_id", "n_unparsed", "recovered", "dockerfile")


def infer_with_added_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all Dockerfiles with conda as an additional package system and Python 3 registered as language py3."""
    tables = Tables(spark, data_dir)
    knowledge_base = KnowledgeBase.load(tables, ecosystems=WITH_CONDA_AND_PYTHON_3)
    return jobs.containerize_projects(
        *_read_projects_and_files(tables), knowledge_base, scratch_path(spark)
    )


def corpus_to_dockerfiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extraction, mining and inference end to end to produce a Dockerfile for every project."""
    return end_to_end.corpus_to_dockerfiles(
        Tables(spark, data_dir), scratch_path(spark)
    )


def stale_plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plans as of mid-February 2024, then refresh those made stale by later registry updates."""
    tables = Tables(spark, data_dir)
    store = PlanStore(spark, scratch_path(spark))
    current_kb = KnowledgeBase.load(tables)
    previous_kb = current_kb.with_registry(
        tables.read("registry_log").where(col("fetched_at") < lit(LAST_PLANNED_AT))
    )
    store.add(tables.read("projects"), tables.read_spread("source_files"), previous_kb)
    return store.refresh(current_kb)


def rule_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packages each project would install under each rule source."""
    pipeline = _start_inference(spark, data_dir)
    associations = Tables(spark, data_dir).read("associations")
    package_graph = pipeline.knowledge.package_graph
    snapshot = pipeline.knowledge.snapshot()
    return reports.rule_source_comparison(
        pipeline.requests, pipeline.direct, package_graph, associations, snapshot
    )


def declared_vs_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's unused requirements and undeclared dependencies."""
    tables = Tables(spark, data_dir)
    valid_requests = resolution.validate_requests(tables.read("projects")).where(
        isnull("error")
    )
    projects_with_requirements = materialize(
        reports.extract_declared_requirements(
            valid_requests, tables.read("source_files")
        )
    )
    pipeline = InferencePipeline.start(
        projects_with_requirements,
        tables.read_spread("source_files"),
        KnowledgeBase.load(tables),
    )
    return reports.declared_vs_inferred(projects_with_requirements, pipeline.closure())


def shared_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of projects that could share one image."""
    return reports.shared_environments(
        _start_inference(spark, data_dir).closure(nested=True)
    )


def package_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packages and projects that would be affected if a given package broke."""
    direct_deps, routes, _ = _start_inference(spark, data_dir).walk_inputs()
    return reports.package_impact(
        Tables(spark, data_dir).read("packages"), direct_deps, routes
    )
