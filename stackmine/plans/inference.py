"""Infer the dependencies and install order for each project in a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from stackmine.functions.arrays import coalesce_empty
from stackmine.functions.render import lookup_setting
from stackmine.operators import closure, python_sources, rendering, resolution
from stackmine.operators.joins import skew_join, union_all
from stackmine.operators.key_filters import build_bloom_filter
from stackmine.plans.concurrency import run_concurrently
from stackmine.plans.exports import export_dockerfiles
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.scratch import scratch_folder

RESULT_SCHEMA = "project_id bigint, out_format string, error string, output_text string"


@dataclass(frozen=True)
class InstallPlanner:
    """Builds install plans from accepted ``requests`` and their ``imports``.

    Stages that are read more than once are checkpointed to ``folder`` on first use. Existing
    checkpoints are reused.
    """

    requests: DataFrame
    imports: DataFrame
    knowledge: KnowledgeBase
    folder: Folder

    def _imports_by_system(self) -> DataFrame:
        """Return the imports with a ``pkg_system`` column derived from each project's language."""
        ecosystems = self.knowledge.ecosystems
        if len(ecosystems.importable) == 1:
            return self.imports.withColumn("pkg_system", lit(ecosystems.importable[0]))
        system = lookup_setting(
            col("lang"), ecosystems.languages, lambda language: language.system
        )
        return skew_join(
            self.imports,
            self.requests.select("project_id", system.alias("pkg_system")),
            "project_id",
        )

    @cached_property
    def direct(self) -> DataFrame:
        """The result of ``resolution.direct_dependencies``, joined with each project's ``only_rules``."""

        def build() -> DataFrame:
            knowledge = self.knowledge
            imports = self._imports_by_system()
            lookup_args = (
                knowledge.index(),
                knowledge.snapshot(),
                knowledge.whole_segments,
                knowledge.ecosystems,
            )
            dependencies = resolution.direct_dependencies(imports, *lookup_args)
            return skew_join(
                dependencies,
                self.requests.select("project_id", "only_rules"),
                "project_id",
            )

        return (self.folder / "direct").table(build)

    def walk_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the inputs to the ``closure`` operators: direct dependencies, routes and the registry snapshot."""
        direct, routes = run_concurrently(
            self.folder.spark, lambda: self.direct, self.knowledge.routes
        )
        return direct, routes, self.knowledge.snapshot()

    def closure(self, nested: bool = False) -> DataFrame:
        return closure.dependency_closure(
            *self.walk_inputs(), self.knowledge.ecosystems, nested
        )

    def paths(self) -> DataFrame:
        return closure.dependency_paths(*self.walk_inputs(), self.knowledge.ecosystems)

    def install_order(self) -> DataFrame:
        planned_packages = closure.plan_packages(
            *self.walk_inputs(), self.knowledge.ecosystems
        )
        return closure.install_order(planned_packages, self.knowledge.routes())

    def _plans(self, details: DataFrame | None = None) -> DataFrame:
        package_lists = closure.plan_package_lists(
            *self.walk_inputs(), self.knowledge.ecosystems, details
        )
        return rendering.build_install_plans(self.requests, package_lists)

    @cached_property
    def plans(self) -> DataFrame:
        return (self.folder / "plans").table(self._plans)

    def unstored_plans(self) -> DataFrame:
        """Return ``plans`` without writing a checkpoint, for callers that read them only once."""
        return self.plans if (self.folder / "plans").is_published() else self._plans()

    def install_steps(self, versions: DataFrame) -> DataFrame:
        """Return the install steps of every plan, including pins from ``versions (pkg_system, pkg_key, version)``."""
        return rendering.install_steps(self._plans(versions), self.knowledge.ecosystems)

    def summary(self) -> DataFrame:
        return rendering.inference_summary(
            self.unstored_plans(), self.imports, self.direct
        )


@dataclass(frozen=True)
class InferencePipeline(InstallPlanner):
    """An ``InstallPlanner`` that also holds the ``parsed`` files and ``rejected`` requests needed for complete results."""

    parsed: DataFrame
    rejected: DataFrame

    @classmethod
    def start(
        cls,
        projects: DataFrame,
        source_files: DataFrame,
        knowledge: KnowledgeBase,
        folder: Folder | None = None,
        explain: bool | None = False,
        recover_imports: bool = False,
    ) -> InferencePipeline:
        """Validate the requests and parse their source files into ``folder``, which defaults to a scratch folder.

        Extracting calls is slower than extracting imports, and only the metadata uses them. ``explain``
        therefore controls which projects can get metadata: all (``True``), none (``False``), or those that
        request it (``None``). With ``recover_imports``, files that fail to parse are scanned for imports.
        """
        folder = folder or scratch_folder(projects.sparkSession)
        validated = resolution.validate_requests(projects, knowledge.ecosystems)
        is_accepted = isnull("error")
        is_explained = (
            col("out_format") == "metadata" if explain is None else lit(explain)
        )
        accepted = (
            validated.where(is_accepted)
            .drop("error")
            .withColumn("is_explained", is_explained)
        )

        def parse_sources() -> DataFrame:
            explained_ids = accepted.where("is_explained").select("project_id")
            project_id = col("project_id")
            with_calls = not explained_ids.isEmpty()
            if with_calls and explain is None:
                # Use a Bloom filter, as a join would shuffle the file contents. False positives only extract unused calls.
                with_calls = (
                    build_bloom_filter(explained_ids)(project_id) | project_id.isNull()
                )
            return python_sources.parse_projects(
                accepted, source_files, with_calls, recover_imports
            )

        stages = (
            lambda: (folder / "sources").table(parse_sources),
            knowledge.index,
            knowledge.snapshot,
        )
        parsed, _, _ = run_concurrently(folder.spark, *stages)
        imports = python_sources.aggregate_project_imports(
            parsed, knowledge.stdlib
        ).drop("n_files")
        return cls(
            accepted, imports, knowledge, folder, parsed, validated.where(~is_accepted)
        )

    def metadata(self, plans: DataFrame | None = None) -> DataFrame:
        """Return ``(project_id, metadata_json)`` for projects with ``is_explained`` set, optionally limited to ``plans``."""
        plans = (self.plans if plans is None else plans).where("is_explained")
        imports, direct, parsed = (
            skew_join(df, plans, "project_id", "left_semi")
            for df in (self.imports, self.direct, self.parsed)
        )
        parse_results = rendering.collect_parse_results(parsed, self.knowledge.stdlib)
        return rendering.render_metadata(
            plans, imports, direct, parse_results, self.knowledge.ecosystems
        )

    def failures(self) -> DataFrame:
        """Return ``(project_id, out_format, error)`` for invalid requests and plans that need an unsupported system."""
        unsupported = self.plans.where("needs_other_system").withColumn(
            "error", lit("system")
        )
        return union_all(
            df.select("project_id", "out_format", "error")
            for df in (self.rejected, unsupported)
        )

    def outputs(self) -> DataFrame:
        """Return ``(project_id, out_format, output_text)`` for each successful project, in its requested format."""
        plans = self.plans.where(~col("needs_other_system"))
        out_format = col("out_format")
        output_text = when(out_format == "dockerfile", col("dockerfile")).otherwise(
            col("install_commands")
        )
        text_outputs = rendering.with_rendered_outputs(
            plans.where(out_format != "metadata"), self.knowledge.ecosystems
        )
        metadata_outputs = self.metadata(plans.where(out_format == "metadata"))
        return text_outputs.select(
            "project_id", out_format, output_text.alias("output_text")
        ).union(metadata_outputs.select("project_id", lit("metadata"), "metadata_json"))


def combine_results(failures: DataFrame, outputs: DataFrame) -> DataFrame:
    """Union failures and outputs into one row per project, with either an ``error`` or its output."""
    return failures.unionByName(outputs, allowMissingColumns=True)


def check_requests(projects: DataFrame, output: str) -> DataFrame:
    """Return the result of ``resolution.validate_requests``, and write the ``rejected`` requests under ``output``."""
    requests = resolution.validate_requests(projects)
    (Folder(projects.sparkSession, output) / "rejected").publish(
        requests.where(isnotnull("error")).write.parquet
    )
    return requests


def infer_environments(
    projects: DataFrame,
    source_files: DataFrame,
    knowledge: KnowledgeBase,
    output: str,
    recover_imports: bool = False,
) -> DataFrame:
    """Render each project in its requested format, and return ``(project_id, out_format, error, output_text)``.

    Each stage is checkpointed to a folder under ``output``, and a rerun skips completed stages:

    - ``sources`` and ``direct``: the parsed files and each project's direct dependencies
    - ``plans``: each accepted project's packages in install order
    - ``failed``: the failed projects and their errors
    - ``outputs``: the rendered outputs, partitioned by format
    """
    job_folder = open_job_folder(
        projects.sparkSession, output, "inference", recover_imports, knowledge.options()
    )
    inference = InferencePipeline.start(
        projects,
        source_files,
        knowledge,
        job_folder,
        explain=None,
        recover_imports=recover_imports,
    )
    failures = (job_folder / "failed").table(inference.failures)
    (job_folder / "outputs").publish(
        lambda path: inference.outputs().write.partitionBy("out_format").parquet(path)
    )
    return combine_results(
        failures,
        job_folder.spark.read.schema(RESULT_SCHEMA).parquet(
            (job_folder / "outputs").path
        ),
    )


def infer_dockerfiles(
    projects: DataFrame,
    source_files: DataFrame,
    knowledge: KnowledgeBase,
    output: str,
    recover_imports: bool = False,
) -> DataFrame:
    """Write ``dockerfiles`` for all accepted projects, and return ``(project_id, n_packages, dockerfile)``.

    With ``recover_imports`` the result also has ``n_unparsed``, the number of files in the project that
    failed to parse, and ``recovered``, the third-party modules imported only by those files.
    """
    job_folder = open_job_folder(
        projects.sparkSession,
        output,
        "dockerfiles",
        recover_imports,
        knowledge.options(),
    )
    inference = InferencePipeline.start(
        projects,
        source_files,
        knowledge,
        job_folder / "inference",
        recover_imports=recover_imports,
    )
    dockerfiles = export_dockerfiles(
        inference.plans, (job_folder / "dockerfiles").path, knowledge.ecosystems
    )
    if not recover_imports:
        return dockerfiles
    report = dockerfiles.join(
        python_sources.build_recovery_report(inference.parsed, knowledge.stdlib),
        "project_id",
        "left",
    )
    return report.withColumns(
        {
            "n_unparsed": zeroifnull("n_unparsed"),
            "recovered": coalesce_empty("recovered"),
        }
    )


def containerize_projects(
    projects: DataFrame,
    source_files: DataFrame,
    knowledge: KnowledgeBase,
    output: str,
    recover_imports: bool = False,
) -> DataFrame:
    """Produce a Dockerfile or an error for every project, regardless of its requested format.

    ``knowledge.ecosystems`` defines the supported package systems and languages. A project that needs a package
    from any other system fails with the error ``system``. The job writes ``failed`` and ``dockerfiles`` under
    ``output``, and returns ``(project_id, error, n_packages, dockerfile)``.
    """
    job_folder = open_job_folder(
        projects.sparkSession,
        output,
        "dockerfiles",
        "complete",
        recover_imports,
        knowledge.options(),
    )
    inference = InferencePipeline.start(
        projects,
        source_files,
        knowledge,
        job_folder / "inference",
        recover_imports=recover_imports,
    )
    failures = (job_folder / "failed").table(
        lambda: inference.failures().drop("out_format")
    )
    supported_plans = inference.plans.where(~col("needs_other_system"))
    return combine_results(
        failures,
        export_dockerfiles(
            supported_plans, (job_folder / "dockerfiles").path, knowledge.ecosystems
        ),
    )
