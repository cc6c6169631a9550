"""Keep stored install plans up to date as the registry and the package graph change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, explode, struct, transform

from stackmine.ecosystems import DEFAULT_LANGUAGE, Ecosystems
from stackmine.functions import render
from stackmine.functions.arrays import collect_sorted, size_as_long, coalesce_empty
from stackmine.functions.names import package_label
from stackmine.plans.inference import InferencePipeline, InstallPlanner
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize, scratch_folder
from stackmine.sources.stores import UpsertTable

_REQUEST_COLUMNS = ["project_id", "lang", "only_rules", "imports"]
_SCHEMA = (
    "project_id bigint, lang string, only_rules string, imports array<string>, packages array<string>, "
    "install_commands string"
)


def _to_storage_schema(plans: DataFrame, ecosystems: Ecosystems) -> DataFrame:
    labels = transform(
        "packages",
        lambda package: package_label(package["pkg_system"], package["pkg_key"]),
    )
    rendered_plans = plans.withColumn(
        "install_commands", render.install_commands(col("packages"), ecosystems)
    )
    return rendered_plans.select(
        *_REQUEST_COLUMNS, labels.alias("packages"), "install_commands"
    )


class PlanStore:
    """Store one install plan per project, along with its imports so that a refresh need not read source files."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(Folder(spark, path), _SCHEMA, ["project_id"])

    def add(
        self,
        projects: DataFrame,
        source_files: DataFrame,
        knowledge: KnowledgeBase,
        recover_imports: bool = False,
    ) -> None:
        """Infer and upsert the install plans of the accepted projects.

        With ``recover_imports``, imports from files that fail to parse are included, both now and in later refreshes.
        """
        inference = InferencePipeline.start(
            projects, source_files, knowledge, recover_imports=recover_imports
        )
        imports = inference.imports.groupBy("project_id").agg(
            collect_sorted("module_name").alias("imports")
        )
        plans = inference.unstored_plans().join(imports, "project_id", "left")
        plans = plans.withColumn("imports", coalesce_empty("imports"))
        self._table.upsert(
            self._table.next_number(), _to_storage_schema(plans, knowledge.ecosystems)
        )

    def refresh(self, knowledge: KnowledgeBase) -> DataFrame:
        """Recompute the plans with ``knowledge`` and upsert those that changed, skipping the write if none did.

        Returns ``(project_id, old_commands, new_commands, n_added, n_removed)`` for plans whose commands changed.
        Plans for languages that ``knowledge`` does not support are left unchanged.
        """
        stored_plans = (
            self.read()
            .fillna(DEFAULT_LANGUAGE, "lang")
            .where(col("lang").isin(*knowledge.ecosystems.languages))
        )
        imports = stored_plans.select(
            "project_id", explode("imports").alias("module_name")
        )
        planner = InstallPlanner(
            stored_plans.select(*_REQUEST_COLUMNS),
            imports,
            knowledge,
            scratch_folder(stored_plans.sparkSession),
        )
        old_plans = stored_plans.select(
            "project_id", struct("packages", "install_commands").alias("old")
        )
        changed_plans = _to_storage_schema(
            planner.unstored_plans(), knowledge.ecosystems
        ).join(old_plans, "project_id")
        changed_plans = materialize(
            changed_plans.where(struct("packages", "install_commands") != col("old"))
        )
        if not changed_plans.isEmpty():
            self._table.upsert(self._table.next_number(), changed_plans.drop("old"))
        report = changed_plans.select(
            "project_id",
            col("old.install_commands").alias("old_commands"),
            col("install_commands").alias("new_commands"),
            size_as_long(array_except("packages", "old.packages")).alias("n_added"),
            size_as_long(array_except("old.packages", "packages")).alias("n_removed"),
        )
        return report.where(col("old_commands") != col("new_commands"))

    def read(self) -> DataFrame:
        return self._table.read()
