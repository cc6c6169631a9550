"""Run the full pipeline in one job: extract baskets, mine associations, and generate Dockerfiles from them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators import pairs
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold, to_itemsets
from stackmine.operators.graph import PackageGraph
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.plans.association_graph import AssociationGraph, rules_to_graph
from stackmine.plans.concurrency import run_concurrently
from stackmine.plans.exports import export_dockerfiles
from stackmine.plans.extraction import extract_baskets
from stackmine.plans.inference import InferencePipeline
from stackmine.plans.knowledge import KnowledgeBase, read_registry_log
from stackmine.sources.folders import open_job_folder
from stackmine.sources.rule_files import write_rules_json
from stackmine.sources.tables import Tables


def corpus_to_dockerfiles(
    tables: Tables,
    output: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
    recover_imports: bool = False,
) -> DataFrame:
    """Return ``(project_id, n_packages, dockerfile)``, using associations mined from the corpus itself.

    The stored associations are not read. The job writes ``extraction``, ``rules``, ``rules_json``,
    ``graph``, ``inference`` and ``dockerfiles`` under ``output``, and a rerun skips completed stages.
    With ``recover_imports``, files that fail to parse are scanned for imports.
    """
    job_folder = open_job_folder(
        tables.spark,
        output,
        "end_to_end",
        threshold,
        min_confidence,
        ecosystems,
        recover_imports,
    )
    package_graph = replace(PackageGraph.load(tables), ecosystems=ecosystems)
    knowledge = KnowledgeBase.of(
        tables.read("stdlib_modules"), package_graph, read_registry_log(tables)
    )

    def mine_corpus() -> AssociationGraph:
        files = tables.read_spread("build_files")
        fetch_log = tables.read("fetch_log")
        itemsets = to_itemsets(
            extract_baskets(files, fetch_log, (job_folder / "extraction").path)
        )
        rules = (job_folder / "rules").table(
            lambda: pairs.mine_package_rules(itemsets, threshold, min_confidence)
        )
        rule_columns = array("src").alias("antecedent"), array("dst").alias(
            "consequent"
        )
        write_rules_json(
            rules.select(*rule_columns, "freq", "support", "confidence", "lift"),
            (job_folder / "rules_json").path,
        )
        return rules_to_graph(rules, output)

    def start_inference() -> InferencePipeline:
        projects = tables.read("projects")
        source_files = tables.read_spread("source_files")
        return InferencePipeline.start(
            projects,
            source_files,
            knowledge,
            job_folder / "inference",
            recover_imports=recover_imports,
        )

    mined_graph, inference = run_concurrently(
        job_folder.spark, mine_corpus, start_inference
    )
    inference = replace(
        inference,
        knowledge=knowledge.with_associations(
            mined_graph.packages, mined_graph.associations
        ),
    )
    return export_dockerfiles(
        inference.plans, (job_folder / "dockerfiles").path, ecosystems
    )
